"""Strict JSON decoding on top of ``from_json``.

By default, ``from_json`` ignores trailing text, coerces any value in a string field to a string, and drops
an entire map if one entry is invalid. Here a type mismatch yields null without affecting other values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Return whether a string is exactly one well-formed JSON object, ignoring surrounding whitespace.

    The string is wrapped in a JSON array that ends with a sentinel containing its hash. The sentinel
    is parsed as the second element only if there is no trailing content after the object.
    """
    digest = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(',{"_digest":'), digest.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped, "array<struct<_digest: bigint>>", _STRICT_JSON_OPTIONS
    )
    return F.coalesce(
        text.rlike(r"^\s*\{") & (F.get(elements, 1)["_digest"] == digest), F.lit(False)
    )


def decode(text: Column, schema: StructType | MapType) -> Column:
    """Parse a JSON string with the given schema. Missing, null and mistyped values become null."""
    return _validate_value(
        F.from_json(text, _to_parse_schema(schema), _STRICT_JSON_OPTIONS), schema
    )


def encode(*fields: Column | str) -> Column:
    """Serialize fields as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def variant_as_string(value: Column) -> Column:
    """Cast a variant to a string if it holds a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def prune_schema(
    schema: StructType | MapType, paths: Iterable[str]
) -> StructType | MapType:
    """Prune a schema to the given dotted paths so that the parser skips all other fields.

    Paths traverse map values: ``stations.capacity`` selects ``capacity`` in every entry of ``stations``.
    """
    if isinstance(schema, MapType):
        return MapType(schema.keyType, prune_schema(schema.valueType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return StructType(
        [
            (
                schema[name]
                if "" in subpaths
                else StructField(name, prune_schema(schema[name].dataType, subpaths))
            )
            for name, subpaths in subpaths_by_field.items()
        ]
    )


def _to_parse_schema(schema: DataType) -> DataType:
    """Build the ``from_json`` schema, reading strings and map values as variants for separate validation."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, _to_parse_schema(field.dataType))
                for field in schema
            ]
        )
    if isinstance(schema, MapType):
        return MapType(StringType(), VariantType())
    return VariantType() if isinstance(schema, StringType) else schema


def _validate_value(value: Column, schema: DataType) -> Column:
    if isinstance(schema, MapType):
        return F.transform_values(
            value, lambda _, entry: _validate_map_entry(entry, schema.valueType)
        )
    if isinstance(schema, StringType):
        return variant_as_string(value)
    if isinstance(schema, StructType) and _to_parse_schema(schema) != schema:

        def validate_struct(parsed: Column) -> Column:
            fields = [
                _validate_value(parsed[field.name], field.dataType).alias(field.name)
                for field in schema
            ]
            return F.when(parsed.isNotNull(), F.struct(*fields))

        # Bind the parsed value to a lambda variable so it is evaluated once instead of once per field.
        return F.transform(F.array(value), validate_struct)[0]
    return value


def _validate_map_entry(entry: Column, schema: DataType) -> Column:
    """Convert a variant map value to a struct, nested map or integer; null on a type mismatch."""
    if isinstance(schema, (StructType, MapType)):
        # Re-serializing keeps strings quoted, so a string containing JSON is not mistaken for an object.
        return decode(F.to_json(entry), schema)
    return F.when(F.schema_of_variant(entry) == "BIGINT", entry.try_cast(schema))
