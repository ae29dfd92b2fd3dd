"""Strict JSON parsing of message payloads and log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    json_object_keys,
    lit,
    ltrim,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DataType, StructType

from visitmart.functions.planning import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_FIELD_AFTER_CONTAINER = r'[}\]]\s*+,\s*+"'


def decode_payload(value: Column) -> Column:
    """Decode a binary payload to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def parse_json(
    text: Column, object_schema: DataType, array_schema: DataType | None = None
) -> Column:
    """Parse ``text`` as a JSON object using ``object_schema``, or as a JSON array using ``array_schema`` if given.

    The result is a struct with these fields:

    * ``object`` and ``array``: the parsed value, in the field matching its JSON type. Fields with a type
      mismatch are null.
    * ``whole``: true only if the entire text is a single JSON value. Spark ignores content after the first
      value, so the text is wrapped in an object whose last field is only reached if there is no trailing content.
    * ``misfit``: the corrupt record column, non-null if any part of the text does not match the schema.
    """
    return _parse_wrapped(_wrapped(text), object_schema, array_schema)


def with_parsed_json(
    df: DataFrame,
    text: Column,
    object_schema: DataType,
    array_schema: DataType | None = None,
) -> DataFrame:
    """Add the result of :func:`parse_json` as ``parsed``, evaluated once regardless of how many filters use it."""
    # Wrap in a separate projection because Spark skips codegen for expressions that contain a JSON parser.
    wrapped = df.withColumn("parsed", _wrapped(text))
    return wrapped.withColumn(
        "parsed",
        evaluate_once(_parse_wrapped(col("parsed"), object_schema, array_schema)),
    )


def _wrapped(text: Column) -> Column:
    """Embed a JSON object or array in a wrapper object. Return null for other text or text that would inject fields."""
    trimmed = ltrim(text, lit(" \t\r\n"))
    prefix = when(trimmed.startswith("{"), '{"object":').when(
        trimmed.startswith("["), '{"array":'
    )
    # Input such as {...},"x":1 is valid JSON once wrapped. Only the few inputs that match this pattern
    # are parsed again, in a second wrapper, to check for injected fields.
    keys = json_object_keys(concat(lit('{"first":'), text, lit(',"last":0}')))
    is_single_value = ~text.rlike(_FIELD_AFTER_CONTAINER) | (
        keys == lit(["first", "last"])
    )
    return when(is_single_value, concat(prefix, text, lit(',"whole":true}')))


def _parse_wrapped(
    wrapped: Column, object_schema: DataType, array_schema: DataType | None
) -> Column:
    wrapper_schema = (
        StructType()
        .add("object", object_schema)
        .add("whole", "boolean")
        .add("misfit", "string")
    )
    if array_schema is not None:
        wrapper_schema.add("array", array_schema)
    return from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)


def row_to_json() -> Column:
    """Serialise the entire row as a JSON object, omitting null fields."""
    return to_json(struct("*"), {"ignoreNullFields": "true"})
