"""Reference DuckDB SQL that defines each job's expected output independently of Spark.

Each package keeps its statements in `sql/<name>.sql`. They can reference the archive tables and
each other. They specify results rather than execution plans, and are used to test the jobs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

from lendmart.schemas import NUMERIC_FEATURES

SQL_DIRS = tuple(sorted(Path(__file__).parent.glob("*/sql")))

# Macros are invoked as $name(argument); {0} is the placeholder for the argument.
SQL_MACROS = {
    "text": "nullif({0}, '')",
    "int": r"""CASE WHEN regexp_full_match({0}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*')
        THEN try_cast(regexp_replace({0}, '^[\s\v]*([+-]?)(\d*)\.?\d*[\s\v]*$', '\10\2') AS INTEGER) END""",
    "float": r"""CASE WHEN regexp_full_match({0}, '(?i)[\s\v]*[+-]?nan[\s\v]*') THEN 'nan'::FLOAT
        WHEN regexp_full_match({0}, '(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)[\s\v]*')
        THEN coalesce(try_cast(try_cast({0} AS DOUBLE) AS FLOAT),
                      (regexp_extract({0}, '^[\s\v]*(-?)', 1) || 'inf')::FLOAT) END""",
    "date": r"""CASE WHEN regexp_full_match({0}, '(?s)[\s\v]*\d{{4}}(-\d\d?(-\d\d?([ T].*)?)?)?[\s\v]*')
        THEN try_cast(regexp_extract(regexp_extract({0}, '[\d-]+') || '-1-1', '^\d+-\d+-\d+') AS DATE) END""",
    "finite": "CASE WHEN isfinite(({0})::DOUBLE) THEN ({0})::DOUBLE END",
    "in_calendar": "({0} BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day({0}) = 1)",
    "bucket": """CASE WHEN {0} IS NULL THEN 'unknown' WHEN {0} = 0 THEN 'current' WHEN {0} < 30 THEN '1-29'
        WHEN {0} < 60 THEN '30-59' WHEN {0} < 90 THEN '60-89' ELSE '90+' END""",
    "numeric_features": ", ".join(NUMERIC_FEATURES),
}

MACRO_CALL_PATTERN = re.compile(r"\$(\w+)\(((?:[^()]|\((?:[^()]|\([^()]*\))*\))*)\)")
TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def find_sql_files(extra_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path
        for sql_dir in (*SQL_DIRS, *extra_dirs)
        for path in sql_dir.glob("*.sql")
    }


def definition(name: str, extra_dirs: Iterable[Path] = ()) -> str:
    """Return the named statement as a single query, with its dependencies prepended as CTEs."""
    files = find_sql_files(extra_dirs)
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = MACRO_CALL_PATTERN.sub(
            lambda match: SQL_MACROS[match[1]].format(match[2]),
            files[cte_name].read_text(),
        )
        for table in TABLE_NAME_PATTERN.findall(sql):
            if table in files and table != cte_name and table not in statements:
                add_cte(table)
        statements[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(f"{table} AS (\n{sql})" for table, sql in statements.items())
    return f"WITH {ctes}\nSELECT * FROM {name}"
