"""Validate JSON values against a JSON Schema with built-in Spark functions."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each JSON Schema type to a regex for the prefix of its Spark variant type name.
_TYPE_NAMES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
    "number": "BIGINT|DECIMAL|DOUBLE",
}
# Maps each bound keyword to the type it applies to and the comparison that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
SUPPORTED_KEYWORDS = frozenset(
    {
        "type",
        "enum",
        "pattern",
        "anyOf",
        *_BOUND_KEYWORDS,
        *_STRUCTURAL_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }
)


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's schema violations as `<path>: <keyword>` strings. SQL NULL has none.

    Keywords outside `SUPPORTED_KEYWORDS` raise ValueError, since ignoring them would let invalid
    values pass.
    """
    if unsupported := schema.keys() - SUPPORTED_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    direct_violations = [
        F.when(is_violated, f"{path}: {keyword}")
        for keyword, is_violated in _build_keyword_checks(value, schema)
    ]
    violation_arrays = F.array(
        F.array(*direct_violations).cast("array<string>"),
        *_find_nested_violations(value, schema, path),
    )
    violations = F.array_distinct(
        F.array_compact(F.flatten(F.array_compact(violation_arrays)))
    )
    return F.when(value.isNotNull(), violations).otherwise(F.array())


def has_type(value: Column, type_name: str) -> Column:
    """Check whether a variant has a JSON Schema type. Whole numbers such as `1.0` are integers."""
    if type_name == "integer":
        return has_type(value, "number") & (
            _get_bounded_quantity(value, "number") % 1 == 0
        )
    return F.schema_of_variant(value).rlike(f"^({_TYPE_NAMES[type_name]})")


def _build_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, violation condition) for each keyword that applies directly to the value."""
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~reduce(
            operator.or_, (has_type(value, type_name) for type_name in type_names)
        )
    if "enum" in schema:
        allowed_values = [
            F.to_json(F.parse_json(F.lit(json.dumps(item)))) for item in schema["enum"]
        ]
        yield "enum", ~F.to_json(value).isin(allowed_values)
    if "pattern" in schema:
        yield "pattern", has_type(value, "string") & ~value.cast("string").rlike(
            schema["pattern"]
        )
    if "anyOf" in schema:
        failures = (
            F.size(find_schema_violations(value, subschema)) > 0
            for subschema in schema["anyOf"]
        )
        yield "anyOf", reduce(operator.and_, failures)
    for keyword, (type_name, violates) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield keyword, has_type(value, type_name) & violates(
                _get_bounded_quantity(value, type_name), schema[keyword]
            )
    for property_name in schema.get("required", ()):
        yield f"required {property_name}", ~F.map_contains_key(
            _as_variant_map(value), property_name
        )
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", F.size(
            _get_additional_properties(value, schema)
        ) > 0


def _find_nested_violations(
    value: Column, schema: Mapping, path: str
) -> Iterator[Column]:
    """Yield violation arrays for object properties and array items, null where not applicable."""

    def validate_elements(values: Column, subschema: Mapping, subpath: str) -> Column:
        return F.flatten(
            F.transform(
                values, lambda item: find_schema_violations(item, subschema, subpath)
            )
        )

    for name, subschema in schema.get("properties", {}).items():
        yield validate_elements(
            F.array(_as_variant_map(value)[name]), subschema, f"{path}.{name}"
        )
    if isinstance(schema.get("additionalProperties"), Mapping):
        yield validate_elements(
            _get_additional_properties(value, schema),
            schema["additionalProperties"],
            f"{path}.*",
        )
    if "items" in schema:
        yield validate_elements(
            value.try_cast("array<variant>"), schema["items"], f"{path}[]"
        )


def _as_variant_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _get_additional_properties(value: Column, schema: Mapping) -> Column:
    declared_properties = list(schema.get("properties", ()))
    return F.map_values(
        F.map_filter(
            _as_variant_map(value), lambda name, _: ~name.isin(declared_properties)
        )
    )


def _get_bounded_quantity(value: Column, type_name: str) -> Column:
    if type_name == "number":
        return value.try_cast("double")
    if type_name == "string":
        return F.length(value.cast("string"))
    return F.size(value.try_cast("array<variant>"))
