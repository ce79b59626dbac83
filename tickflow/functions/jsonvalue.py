"""Strictly typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` turns text into a binary variant once; ``variant_get`` then
looks paths up without re-parsing. Variant casts are lenient (the string "5" casts
to 5.0), so every accessor first checks the JSON type with ``schema_of_variant``
on the extracted scalar: a value of the wrong JSON type reads as null, as the
payload rules require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_WRAPPER = "tickflow_value"
_INTEGRAL_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def parse(text: Column) -> Column:
    """Variant of JSON text; null when the text is null or not exactly one JSON value.

    The parser stops after the first value, so the text is read as the only element of
    an array inside an object: text after the value then breaks the array or adds to it.
    Of a repeated key the last value counts (``spark.sql.variant.allowDuplicateKeys``).
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"' + _WRAPPER + '":['), text, F.lit("]}")))
    alone = lambda v: (
        (F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 1)
        & (F.array_size(F.try_variant_get(v, f"$.{_WRAPPER}", "array<variant>")) == 1))
    return F.transform(F.array(wrapped), lambda v: F.when(
        alone(v), F.try_variant_get(v, f"$.{_WRAPPER}[0]", "variant")))[0]


def starts_object(text: Column) -> Column:
    """JSON text whose first non-blank character opens an object."""
    return text.rlike(r"^\s*\{")


def starts_array(text: Column) -> Column:
    """JSON text whose first non-blank character opens an array."""
    return text.rlike(r"^\s*\[")


def node(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``), null when absent."""
    return F.try_variant_get(v, path, "variant")


def kind(x: Column) -> Column:
    """JSON type name of a variant node: object, array, string, number, boolean, null."""
    t = F.schema_of_variant(x)
    return (F.when(x.isNull(), F.lit(None))
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .when(t.rlike(_NUMBER_TYPES), "number"))


def is_number(x: Column) -> Column:
    return F.coalesce(F.schema_of_variant(x).rlike(_NUMBER_TYPES), F.lit(False))


def as_double(x: Column) -> Column:
    """The node as double when it is a JSON number, else null."""
    return F.when(is_number(x), F.try_variant_get(x, "$", "double"))


def as_string(x: Column) -> Column:
    """The node as text when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def as_int(x: Column) -> Column:
    """The node as int when it is an integral JSON number within int range, else null."""
    integral = F.schema_of_variant(x).rlike(_INTEGRAL_TYPES)
    decimal_whole = is_number(x) & (F.try_variant_get(x, "$", "double")
                                    == F.floor(F.try_variant_get(x, "$", "double")))
    return F.when(integral | decimal_whole, F.try_variant_get(x, "$", "int"))


def as_double_array(x: Column, default_empty: bool = True) -> Column:
    """A JSON array of numbers as ``array<double>``.

    Missing or null gives ``[]`` (or null when ``default_empty`` is false); a
    node that is not an array gives null; non-number elements become null.
    """
    items = F.try_variant_get(x, "$", "array<variant>")
    typed = F.transform(items, as_double)
    absent = x.isNull() | (F.schema_of_variant(x) == "VOID")
    empty = F.array().cast("array<double>")
    return F.when(absent, empty if default_empty else F.lit(None).cast("array<double>")) \
        .otherwise(typed)


def get_double(v: Column, path: str) -> Column:
    return as_double(node(v, path))


def get_string(v: Column, path: str) -> Column:
    return as_string(node(v, path))


def get_int(v: Column, path: str) -> Column:
    return as_int(node(v, path))


def truthy_node(x: Column) -> Column:
    """Truthiness of a JSON value: non-zero number, non-empty string, true,
    non-empty array or object. Missing and null are false."""
    k = kind(x)
    return F.coalesce(
        F.when(k == "number", F.try_variant_get(x, "$", "double") != 0)
        .when(k == "string", F.length(F.try_variant_get(x, "$", "string")) > 0)
        .when(k == "boolean", F.try_variant_get(x, "$", "boolean"))
        .when(k == "array", F.array_size(F.try_variant_get(x, "$", "array<variant>")) > 0)
        .when(k == "object", F.size(F.try_variant_get(x, "$", "map<string,variant>")) > 0),
        F.lit(False))
