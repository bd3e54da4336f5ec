"""Parse typed values from unvalidated strings. Unparseable values become null."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, from_json, lit, size, when

from threadlens import schemas
from threadlens.functions.arrays import let

# Spark's built-in cast is more lenient: it also accepts 'NaN', 'inf', '1d' and hexadecimal floats.
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,4})?\s*$"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < math.inf, number)


def parse_double(text: Column) -> Column:
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an integer, also accepting whole numbers written as '12.0' or '1.2e3'."""
    as_decimal = when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    return coalesce(
        text.try_cast("bigint"),
        when(as_decimal % 1 == 0, as_decimal.try_cast("bigint")),
    )


def parse_boolean(text: Column) -> Column:
    return when(text.isin("True", "true", "TRUE"), True).when(
        text.isin("False", "false", "FALSE"), False
    )


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse the text as `data_type`, which must be one of the types in the post and comment schemas."""
    match data_type:
        case "string":
            return text
        case "double":
            return parse_double(text)
        case "bigint" | "int":
            return parse_integer(text).try_cast(data_type)
        case "boolean":
            return parse_boolean(text)
    raise ValueError(f"cannot read text as {data_type}")


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse `fields` into a struct, or return null unless the text is exactly one complete JSON object.

    Fields are kept as strings, so quoted numbers can be parsed and a type mismatch affects only that field.

    Spark's parser returns partial results for a truncated object and ignores text after a complete one. To detect
    both, the text is wrapped in an envelope whose last field is only reached after complete values. Because the
    text could inject fields into that envelope, it must also parse as a single-element array when put in brackets.
    """
    envelope = concat(lit('{"value":'), text, lit(',"complete":true}'))
    schema = f"value struct<{schemas.to_ddl(dict.fromkeys(fields, 'string'))}>, complete boolean"
    parsed = from_json(envelope, schema, _STRICT_JSON_OPTIONS)
    is_single = (
        size(
            from_json(
                concat(lit("["), text, lit("]")),
                "array<struct<>>",
                _STRICT_JSON_OPTIONS,
            )
        )
        == 1
    )
    return when(
        is_single, let(parsed, lambda result: when(result["complete"], result["value"]))
    )
