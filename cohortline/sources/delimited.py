"""Strict parsing of comma-separated numeric records.

Spark's CSV reader is too permissive for study data (it accepts ``1d`` and ``Infinity``), supports
only one null token, and does not report why a line was rejected.
"""

import re

from pyspark.sql import DataFrame

from cohortline.functions.expressions import all_of, codegen_barrier, text
from cohortline.functions.numeric import is_finite
from cohortline.sources.tables import Schema

STATUS_OK = "ok"
STATUS_WRONG_FIELD_COUNT = "field_count"
STATUS_BAD_VALUE = "bad_value"

# Possessive quantifiers never backtrack, so matching is linear even on very long lines.
_WHITESPACE_PATTERN = r"[ \t\r]*+"
_NULL_PATTERN = "nan|na|null"
_NON_NUMERIC_PATTERN = "[^0-9,.eE+-]++"
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:e[+-]?+[0-9]++)?+",
}


def parse_lines(lines_df: DataFrame, line_column: str, schema: Schema) -> DataFrame:
    """Parse the text in ``line_column``, adding ``status`` and the columns in ``schema``.

    Null lines, blank lines and headers (which start with the first column's name) are skipped.
    Fields may be padded with whitespace. Empty fields and na, nan and null (case-insensitive) parse
    as null. The status is 'field_count' if a line has the wrong number of fields, or 'bad_value' if
    a field is not a plain finite number of its type. All parsed columns are null for invalid lines.
    """
    unsupported_types = sorted(set(schema.values()) - set(_NUMBER_PATTERNS))
    if unsupported_types:
        raise ValueError(f"cannot parse fields of type {', '.join(unsupported_types)}")

    first_column = re.escape(next(iter(schema)))
    blank_or_header_pattern = rf"(?i)\A{_WHITESPACE_PATTERN}(?:\z|{first_column}{_WHITESPACE_PATTERN}(?:,|\z))"
    field_patterns = (
        f"{_WHITESPACE_PATTERN}(?:{_NUMBER_PATTERNS[dtype]}|{_NULL_PATTERN})?+{_WHITESPACE_PATTERN}"
        for dtype in schema.values()
    )
    record_pattern = rf"(?i)\A{','.join(field_patterns)}\z"

    input_columns = lines_df.columns
    split_df = lines_df.filter(
        f"NOT {line_column} RLIKE {text(blank_or_header_pattern)}"
    ).selectExpr(
        *input_columns,
        f"""CASE WHEN {line_column} RLIKE {text(record_pattern)}
            THEN split(regexp_replace({line_column}, {text(_NON_NUMERIC_PATTERN)}, ''), ',') END AS _fields""",
    )
    typed_df = codegen_barrier(split_df).selectExpr(
        "*",
        *(
            f"try_cast(nullif(_fields[{index}], '') AS {dtype}) AS {name}"
            for index, (name, dtype) in enumerate(schema.items())
        ),
    )
    # A well-formed number can still overflow its type.
    in_range_condition = all_of(
        f"_fields[{index}] = '' OR {is_finite(f'double({name})')}"
        for index, name in enumerate(schema)
    )
    validated_df = codegen_barrier(typed_df).selectExpr(
        "*",
        f"""CASE WHEN {in_range_condition} THEN {text(STATUS_OK)}
                 WHEN size(split({line_column}, ',')) = {len(schema)} THEN {text(STATUS_BAD_VALUE)}
                 ELSE {text(STATUS_WRONG_FIELD_COUNT)} END AS status""",
    )
    return codegen_barrier(validated_df).selectExpr(
        *input_columns,
        "status",
        *(f"if(status = {text(STATUS_OK)}, {name}, NULL) AS {name}" for name in schema),
    )
