"""Strict parsing of strings that must contain exactly one JSON object.

On its own, ``from_json`` ignores trailing content after the first value, and does not distinguish
type mismatches from syntax errors. This module wraps the input in an array, followed by a sentinel.
The sentinel is the second element only if the input is exactly one complete value, so a single pass
both validates the input and extracts its fields.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from gameflow.functions.text import prevent_inlining
from gameflow.schemas import text_fields

# Randomized so that input cannot inject its own sentinel, or close and reopen the wrapper array.
_SENTINEL_FIELD = f"_end_{uuid.uuid4().hex[:12]}"
_WRAPPER_FIELD = f"_list_{uuid.uuid4().hex[:12]}"
_CORRUPT_RECORD_FIELD = "_error"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add the struct column ``name``, which is null unless ``text`` is one well-formed JSON object.

    Duplicate keys take the last value. On a type mismatch, a string field gets the value as compact
    JSON, and an array or struct field becomes null without affecting the other fields.
    """
    df = df.withColumn(name, _parse(text, schema))
    parsed = F.col(name)
    value = F.when(
        _is_well_formed(parsed), _get_payload(parsed).dropFields(_SENTINEL_FIELD)
    )
    if schema != _to_string_schema(schema):
        # Only the rare failed rows are reparsed, with an all-string schema that accepts any type.
        reparsed = _parse(_mask_leading_brackets(text), _to_string_schema(schema))
        value = value.when(
            _is_well_formed(reparsed),
            _nullify_mismatched_fields(
                _get_payload(parsed), _get_payload(reparsed), schema
            ),
        )
    return df.withColumn(name, prevent_inlining(value))


def _parse(text: Column, schema: StructType) -> Column:
    element = StructType([*schema.fields, *text_fields([_SENTINEL_FIELD])])
    envelope = StructType(
        [
            StructField(_WRAPPER_FIELD, ArrayType(element)),
            *text_fields([_CORRUPT_RECORD_FIELD]),
        ]
    )
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_FIELD}":['), text, F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    return F.from_json(wrapped, envelope, _JSON_OPTIONS)


def _mask_leading_brackets(text: Column) -> Column:
    """Prefix strings that start with a bracket so they are not mistaken for arrays or objects.

    In valid JSON an opening bracket never follows a closing quote, so only string contents change.
    """
    return F.regexp_replace(text, r'"(?=[\[{]|\\u00[57][bB])', '"_')


def _is_well_formed(parsed: Column) -> Column:
    return (
        parsed[_CORRUPT_RECORD_FIELD].isNull()
        & F.get(parsed[_WRAPPER_FIELD], 1)[_SENTINEL_FIELD].isNotNull()
    )


def _get_payload(parsed: Column) -> Column:
    return F.get(parsed[_WRAPPER_FIELD], 0)


def _to_string_schema(schema: StructType) -> StructType:
    return StructType(text_fields(schema.names))


def _nullify_mismatched_fields(
    typed: Column, raw: Column, schema: StructType
) -> Column:
    """Null out the fields of ``typed`` whose last JSON value does not match the schema type."""
    fields = [
        _nullify_if_type_mismatch(
            typed[field.name], raw[field.name], field.dataType
        ).alias(field.name)
        for field in schema
    ]
    return F.when(typed.isNotNull(), F.struct(*fields))


def _nullify_if_type_mismatch(
    value: Column, text: Column, data_type: DataType
) -> Column:
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, StructType):
        value = _nullify_mismatched_fields(
            value, F.from_json(text, _to_string_schema(data_type)), data_type
        )
    return F.when(
        text.startswith("[" if isinstance(data_type, ArrayType) else "{"), value
    )
