"""JSON parsing and serialization."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Randomize the wrapper and sentinel field names so the input cannot spoof them.
_FOUND, _END = (f"{name}_{secrets.token_hex(8)}" for name in ("found", "end"))

STRING_MARKER = " "
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, fields_ddl: str
) -> DataFrame:
    """Parse ``text`` into the struct column ``output_col``, using the schema in ``fields_ddl``.

    The struct is null unless ``text`` is exactly one complete JSON object. A type mismatch nulls only that field.

    On its own, ``from_json`` ignores trailing content and returns partial results after a syntax error. To detect
    this, the input is wrapped in an array with a trailing sentinel, which is the second element only if the input
    is exactly one value. The few records flagged as corrupt are parsed again without the field schema, to
    distinguish syntax errors from type mismatches.
    """
    wrapped_json = F.concat(
        F.lit(f'{{"{_FOUND}":['), text, F.lit(f',{{"{_END}":true}}],"closed":true}}')
    )
    schema = f"{_FOUND} array<struct<{fields_ddl}, {_END}: boolean>>, closed boolean, faulty string"
    parse_expr = F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    parsed = F.col(output_col)
    is_well_formed = (
        parsed["faulty"].isNull()
        | F.from_json(wrapped_json, "closed boolean", _STRICT_JSON_OPTIONS)["closed"]
    )
    is_valid = parsed["closed"] & F.get(parsed[_FOUND], 1)[_END] & is_well_formed
    value = F.when(is_valid, F.get(parsed[_FOUND], 0).dropFields(_END))
    # explode blocks predicate pushdown, which would otherwise reparse the JSON in every downstream filter.
    return df.withColumn(output_col, F.explode(F.array(parse_expr))).withColumn(
        output_col, value
    )


def to_lossless_json(value: Column) -> Column:
    """Serialize to JSON, preserving null fields and microsecond timestamp precision."""
    return F.to_json(value, LOSSLESS_JSON_OPTIONS)


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON document, including keys, with ``STRING_MARKER``.

    ``from_json`` reads ``"1"`` and ``1`` as the same string; the marker lets ``infer_marked_json_type`` distinguish
    them. The marker is whitespace, which is harmless after a closing quote, so only input with escapes needs a regex.
    """
    regex_marked = F.regexp_replace(text, _STRING_LITERAL, f'"{STRING_MARKER}$1"')
    return F.when(text.contains("\\"), regex_marked).otherwise(
        F.replace(text, F.lit('"'), F.lit(f'"{STRING_MARKER}'))
    )


def strip_string_marker(marked: Column) -> Column:
    return F.substr(marked, F.lit(2))


def infer_marked_json_type(value: Column) -> Column:
    """Infer the JSON type of a value extracted as a string from the output of ``mark_strings``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
