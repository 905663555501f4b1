"""Strict parsing of CSV text into records, and of records into fields.

Spark's `from_csv` requires a known field count and tolerates stray quotes, so it cannot identify
malformed lines. The patterns never backtrack, so matching takes linear time for any line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmart.functions.sqltext import literal, quoted

QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
UNQUOTED_FIELD_PATTERN = r'[^,"]*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|{UNQUOTED_FIELD_PATTERN})'
WELL_FORMED_LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
FIELD_CAPTURE_PATTERN = (
    rf'\G"?+((?<="){QUOTED_CONTENT_PATTERN}|{UNQUOTED_FIELD_PATTERN})"?+,'
)
RECORD_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|[^,"\r\n]*+)'


def has_field_count(column: str, num_fields: int) -> Column:
    """Check that the line is well-formed and has `num_fields` fields. Lines without quotes skip the regex."""
    line = quoted(column)
    pattern = literal(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{num_fields - 1}}}+\z")
    prefix_len, last_len = (
        f"octet_length(substring_index({line}, ',', {count}))"
        for count in (num_fields - 1, -1)
    )
    lengths_match = (
        f"{prefix_len} + {int(num_fields > 1)} + {last_len} = octet_length({line})"
    )
    return F.expr(
        f"""IF(contains({line}, '"'), {line} RLIKE {pattern}, {lengths_match})"""
    )


def count_empty_fields(column: str, num_fields: int) -> Column:
    """Count the empty fields in the line, or return null if it fails `has_field_count`.

    Only lines that may contain an empty field are split.
    """
    line = quoted(column)
    may_have_empty = F.expr(
        f"""contains(concat(',', {line}, ','), ',,') OR contains({line}, '""')"""
    )
    empty_count = num_fields - F.array_size(F.array_remove(split_csv_line(column), ""))
    return F.when(
        has_field_count(column, num_fields),
        F.when(may_have_empty, empty_count).otherwise(0),
    )


def extract_last_field(column: str) -> Column:
    """Return the raw last field, including any quotes. The line must be well-formed and have at least two fields."""
    line = quoted(column)
    pattern = literal(rf"\A(?:{FIELD_PATTERN},)++({FIELD_PATTERN})\z")
    quoted_field = f"regexp_extract({line}, {pattern}, 1)"
    unquoted_field = f"substring_index({line}, ',', -1)"
    return F.expr(f"""IF(endswith({line}, '"'), {quoted_field}, {unquoted_field})""")


def unquote_field(column: str) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    field = quoted(column)
    content = f"substring({field}, 2, length({field}) - 2)"
    return F.expr(
        f"""IF(startswith({field}, '"'), replace({content}, '""', '"'), {field})"""
    )


def split_csv_records(text: Column, num_fields: Column) -> Column:
    """Split CSV text into records without line terminators, allowing multiline quoted values.

    A record spans lines only if the result is well-formed and has `num_fields` fields. Otherwise its
    first line becomes a record of its own, so a malformed quote does not affect other lines.
    """
    record_pattern = rf"\G({RECORD_FIELD_PATTERN}(?:,{RECORD_FIELD_PATTERN}){{%d}}|[^\r\n]*+)(?:[\r\n]++|\z)"
    return F.regexp_extract_all(
        text, F.format_string(record_pattern, num_fields - 1), 1
    )


def split_csv_line(column: str) -> Column:
    """Split the line into unquoted fields, or return null if it has a stray or unclosed quote."""
    line = quoted(column)
    fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(FIELD_CAPTURE_PATTERN)}, 1)"
    )
    return F.expr(f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN NOT {line} RLIKE {literal(WELL_FORMED_LINE_PATTERN)} THEN NULL
                 WHEN NOT contains({line}, '""') THEN {fields}
                 ELSE transform({fields}, field -> replace(field, '""', '"')) END""")
