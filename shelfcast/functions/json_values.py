"""Strict JSON parsing with Spark's VARIANT type, which distinguishes cases that ``from_json`` collapses to null."""

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_SIGNED_FRACTIONAL_OR_HUGE_VALUE = r":\s*+(?:-|[0-9]++[.eE]|[0-9]{19})"


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single ``data_type`` literal from a nested Python value, avoiding ``F.lit``'s JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys, which JSON allows. As in other parsers, the last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a document for :func:`get_path`, or null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content, the text is
    wrapped in an array between two sentinels. Each is the text's own hash, which trailing content cannot forge.
    """
    starts_with_brace = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), sentinel, F.lit(","), text, F.lit(","), sentinel, F.lit("]")
    )
    return F.when(starts_with_brace, F.try_parse_json(wrapped_json))


def is_well_formed(document: Column) -> Column:
    """Check whether :func:`parse_object` consumed its entire input."""
    start_sentinel, end_sentinel = (
        F.try_variant_get(document, f"$[{index}]", "long") for index in (0, 2)
    )
    return (start_sentinel == end_sentinel).eqNullSafe(True)


def get_path(document: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the value at a dotted, case-sensitive ``path``; null if missing or not castable to ``data_type``.

    When extracted as a variant, a JSON null is a value and can be distinguished from a missing key.
    """
    return F.try_variant_get(document, f"$[1].{path}", data_type)


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``; null for a missing value."""
    json_type_by_prefix = {
        "STR": "string",
        "BIG": "number",
        "DEC": "number",
        "DOU": "number",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_map = F.create_map(
        *[F.lit(text) for pair in json_type_by_prefix.items() for text in pair]
    )
    return type_map[F.substring(F.schema_of_variant(value), 1, 3)]


def scalar_or_null(text_sql: str, value_sql: str) -> Column:
    """Return the string form of a value, or null if the value is an object or an array."""
    starts_with_bracket = f"startswith({text_sql}, '{{') OR startswith({text_sql}, '[')"
    return F.expr(
        f"IF(({starts_with_bracket}) AND schema_of_variant({value_sql}) != 'STRING', NULL, {text_sql})"
    )


def quote_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of ``keys`` in JSON ``text`` when parsing could change their formatting.

    Type conversion uses the original text, but the parser would normalise ``1e3`` to ``1000.0`` and
    ``1.50`` to ``1.5``. Text whose numbers are all plain non-negative integers is left unchanged.
    """
    key_number_pattern = (
        rf'("(?:{"|".join(map(re.escape, keys))})"\s*+:\s*+)({_NUMBER})'
    )
    quoted = F.regexp_replace(text, key_number_pattern, '$1"$2"')
    return F.when(text.rlike(_SIGNED_FRACTIONAL_OR_HUGE_VALUE), quoted).otherwise(text)
