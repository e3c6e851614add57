"""Brute-force DuckDB SQL reference implementations of the queries.

The statements live in the ``sql`` directory next to each package's queries and read the input tables by
name. Tests compare the Spark jobs against them, and they also serve as a precise specification. Two
conventions keep them short:

* A ``-- uses: a, b`` line makes the statements ``a`` and ``b`` available as CTEs.
* The macro ``@rule(column)`` expands to the expression in ``rule.sql`` applied to that column, or to ``COLUMNS(...)``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"@(\w+)\(([\w.]+|COLUMNS\('[^']+'\))\)")
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


def render_sql(name: str, *extra_dirs: Path) -> str:
    """Render the named statement as a self-contained query, searching the package and ``extra_dirs``."""
    sql_files = {
        path.stem: path
        for directory in (_PACKAGE_DIR, *extra_dirs)
        for path in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def expand_macros(sql: str) -> str:
        def expand_match(match: re.Match) -> str:
            return f"({expand_macros(sql_files[match[1]].read_text(encoding='utf-8').replace('$value', match[2]))})"

        return _MACRO_PATTERN.sub(expand_match, _COMMENT_PATTERN.sub("", sql).strip())

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
                add_cte(dependency)
            ctes[cte_name] = expand_macros(sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
