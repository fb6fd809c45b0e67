"""Strict JSON parsing against a declared schema.

A document is accepted only if the entire string is valid JSON. A field with the wrong type becomes
null without affecting other fields. `from_json` alone guarantees neither: it ignores trailing content,
reports truncated documents and type mismatches the same way, and coerces numbers in string fields.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from tickspark.functions.times import parse_timestamp_sql

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# Randomized so that input documents cannot spoof any part of the envelope that wraps them.
_SENTINEL_KEY = f"documents_{secrets.token_hex(8)}"


def parse_json_object(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse the JSON object in `json_col` and add its fields as columns.

    All rows are retained. `is_object` indicates whether the input was a valid object; if not, all fields are null.
    """
    # The generator blocks predicate pushdown, which would make filters on the fields re-parse the JSON.
    parsed_df = df.select(
        "*", F.explode(_parse_document(json_col, schema)).alias("_json")
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_json)", "_json IS NOT NULL AS is_object", *_members(schema)
    )


def explode_json_array(
    df: DataFrame, json_col: str, schema: StructType, field_name: str | None = None
) -> DataFrame:
    """Explode the JSON array in `json_col` into one row per element, adding `entry_index` and dropping `json_col`.

    The array is read from `field_name` if given, otherwise from the document root. Input that is not
    a valid array of objects produces no rows.
    """
    array_type = ArrayType(schema)
    document = (
        _parse_document(json_col, StructType().add(field_name, array_type))[field_name]
        if field_name
        else _parse_document(json_col, array_type)
    )
    entries = F.flatten(
        F.filter(document, lambda elements: F.forall(elements, F.isnotnull))
    )
    exploded_df = df.select("*", F.posexplode(entries).alias("entry_index", "_json"))
    return exploded_df.selectExpr(f"* EXCEPT (_json, `{json_col}`)", *_members(schema))


def extract_json_path(
    df: DataFrame, json_col: str, field_name: str, path: str = "$"
) -> DataFrame:
    """Replace the JSON object in `json_col` with the JSON at `path` within `field_name`, or null if missing or invalid."""
    value = _parse_document(json_col, StructType().add(field_name, VariantType()))[0][
        field_name
    ]
    return df.withColumn(json_col, F.to_json(F.try_variant_get(value, path, "variant")))


def _parse_document(json_col: str, data_type: DataType) -> Column:
    """Parse a document as `_get_parser_type(data_type)` into a single-element array; the element is null if invalid.

    The input is wrapped in a JSON array and followed by a sentinel, which is the second element only
    if the input is exactly one value. A record flagged as corrupt may just have a type mismatch, so
    it is re-parsed without the schema. Validity therefore never depends on the requested fields.
    """
    is_array = isinstance(data_type, ArrayType)
    schema_with_sentinel = StructType(
        [*(data_type.elementType if is_array else data_type)]
    ).add(_SENTINEL_KEY, DoubleType())
    sentinel = f'[{{"{_SENTINEL_KEY}":1}}]' if is_array else f'{{"{_SENTINEL_KEY}":1}}'
    untyped_values = F.from_json(
        F.concat(F.lit("["), json_col, F.lit(f',"{_SENTINEL_KEY}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        document, next_element = (
            F.get(envelope[_SENTINEL_KEY], index) for index in (0, 1)
        )
        has_sentinel = (F.get(next_element, 0) if is_array else next_element)[
            _SENTINEL_KEY
        ].isNotNull()
        is_valid = F.when(envelope.flawed.isNull(), has_sentinel).otherwise(
            F.get(untyped_values, 1) == _SENTINEL_KEY
        )
        return F.when(is_valid, document)

    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), json_col, F.lit(f",{sentinel}]}}")
    )
    envelope_schema = f"{_SENTINEL_KEY} array<{_get_parser_type(ArrayType(schema_with_sentinel) if is_array else schema_with_sentinel)}>, flawed string"
    return F.transform(
        F.array(F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )


def _get_parser_type(data_type: DataType) -> str:
    """Return the DDL type to pass to `from_json`: the fastest one that allows strict conversion to `data_type`."""
    match data_type:
        case StructType():
            return f"struct<{','.join(f'`{field.name}`:{_get_parser_type(field.dataType)}' for field in data_type)}>"
        case ArrayType(elementType=StructType()):
            return f"array<{_get_parser_type(data_type.elementType)}>"
        case DoubleType() | IntegerType():
            return "double"
        case TimestampType():
            return "string"
        case (
            StringType()
            | LongType()
            | DecimalType()
            | VariantType()
            | ArrayType(elementType=DoubleType())
        ):
            return "variant"
    raise TypeError(f"JSON members cannot be read as {data_type.simpleString()}")


def _members(schema: StructType) -> list[str]:
    return [
        f"{_build_cast_sql(f'_json.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in schema
    ]


def _build_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL to cast a parsed value to `data_type`. BIGINT truncates fractions, while INT requires a whole number."""
    match data_type:
        case StructType():
            field_exprs = (
                f"'{field.name}', {_build_cast_sql(f'{expr}.`{field.name}`', field.dataType)}"
                for field in data_type
            )
            return f"named_struct({', '.join(field_exprs)})"
        case ArrayType():
            # A direct cast would also coerce strings and booleans to numbers.
            needs_type_check = f"schema_of_variant({expr}) IN ('ARRAY<STRING>', 'ARRAY<BOOLEAN>', 'ARRAY<VARIANT>')"
            elementwise_cast = f"transform(try_cast({expr} AS ARRAY<VARIANT>), item -> {_number('item', 'DOUBLE')})"
            return f"IF({needs_type_check}, {elementwise_cast}, try_cast({expr} AS ARRAY<DOUBLE>))"
        case StringType():
            return f"IF(schema_of_variant({expr}) = 'STRING', CAST({expr} AS STRING), NULL)"
        case TimestampType():
            return parse_timestamp_sql(expr)
        case LongType() | DecimalType():
            return _number(expr, data_type.simpleString())
        case IntegerType():
            return f"IF({expr} = rint({expr}), try_cast({expr} AS INT), NULL)"
    return expr


def _number(variant_expr: str, sql_type: str) -> str:
    return f"IF(schema_of_variant({variant_expr}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant_expr} AS {sql_type}))"
