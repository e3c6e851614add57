"""Helpers for validating, selecting and reshaping columns while building a query plan."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from creditloom.errors import SchemaError
from creditloom.functions.names import array_of, quoted
from creditloom.functions.numbers import to_finite_double


def normalize_name_list(names: Iterable[str]) -> list[str]:
    """Trim and lower-case the names, raising ``SchemaError`` if the result has duplicates."""
    normalized = [name.strip().lower() for name in names]
    duplicates = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if duplicates:
        raise SchemaError(
            f"column names collide once trimmed and lower-cased: {', '.join(duplicates)}"
        )
    return normalized


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names."""
    names = normalize_name_list(df.columns)
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``SchemaError`` listing all missing required columns."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise SchemaError(
            f"required columns are absent from {table_name}: {', '.join(missing_cols)}"
        )
    return df


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each ``schema`` field missing from ``df``."""
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def cast_to_double(
    df: DataFrame, columns: Sequence[str], parser: Callable[[Column], Column]
) -> DataFrame:
    """Cast ``columns`` to double, parsing strings with ``parser`` and skipping missing columns."""
    numeric_cols = set(numeric_columns(df))
    existing_cols = set(df.columns)
    cast_exprs = {
        name: to_finite_double(name) for name in columns if name in numeric_cols
    }
    string_cols = [name for name in columns if name in existing_cols - numeric_cols]
    if string_cols:
        # Inlining ``parser`` for each column would generate a method too large for the JVM to compile.
        df = df.withColumn("_numbers", F.transform(array_of(string_cols), parser))
        cast_exprs |= {
            name: F.expr(f"_numbers[{index}]") for index, name in enumerate(string_cols)
        }
    return df.withColumns(cast_exprs).drop("_numbers")


def with_columns_no_pushdown(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so that filters don't re-evaluate expensive expressions.

    Catalyst inlines a projected expression into every predicate pushed below it, so a range filter on
    a parsed date parses each string four times. Predicates on a generator's output are never pushed down.
    """
    computed = F.explode(
        F.array(F.struct(*(expr.alias(name) for name, expr in expressions.items())))
    )
    unpacked = {name: F.col("_computed")[name] for name in expressions}
    return df.withColumn("_computed", computed).withColumns(unpacked).drop("_computed")


def unpivot_features(
    df: DataFrame, feature_cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``feature_cols`` to long format, returning ``id_cols``, ``feature`` and ``value``."""
    return df.unpivot(
        list(id_cols), [quoted(name) for name in feature_cols], "feature", "value"
    )
