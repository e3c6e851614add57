"""Column expressions for parsing dirty strings. All run in the JVM and return null instead of raising.

Expressions that are long, or are applied to dozens of columns, take a column name and are built as SQL
strings. This needs one JVM call, where the Column API would make hundreds.
"""
