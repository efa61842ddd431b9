"""Shared type conversion rules for workbook cells, CSV fields and JSON values.

Every source yields *parsed rows*: a ``raw`` struct holding each field's original text, plus one
typed column per field. A field is **missing** if its raw text is null, and **invalid** if it has
raw text but no typed value. Spark's built-in casts are too lenient for this: they trim whitespace,
truncate ``1.5`` to 1 and accept ``2020`` as a date.

Per-field expressions are built as SQL strings so that they need only one JVM call.
"""

from string import Template

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfcast.schemas import BOOLEAN, DATE, INTEGER, TEXT

_CAST_TEMPLATES = {
    TEXT: "$text",
    INTEGER: r"IF($text RLIKE r'\A-?\d{1,18}(\.0+)?\z', try_cast(substring_index($text, '.', 1) AS BIGINT), NULL)",
    DATE: r"IF($text RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d\z', try_cast($text AS DATE), NULL)",
    BOOLEAN: r"IF($text RLIKE r'(?i)\A(true|false)\z', try_cast($text AS BOOLEAN), NULL)",
}
_ERROR_REASON_SQL = "nvl2(raw.`$name`, 'invalid', 'missing')"


def render_sql_per_field(
    schema: StructType, template: str, separator: str = ", "
) -> str:
    """Render ``template`` for each field of ``schema``, substituting ``$name``, and join the results."""
    return separator.join(
        Template(template).substitute(name=name) for name in schema.names
    )


def parse_value(text_sql: str, data_type: DataType) -> Column:
    """Strictly cast the string expression ``text_sql`` to ``data_type`` without trimming; null if invalid."""
    return F.expr(Template(_CAST_TEMPLATES[data_type]).substitute(text=text_sql))


def parse_fields(schema: StructType) -> dict[str, Column]:
    """Build the typed columns of a parsed row from its ``raw`` struct."""
    return {
        field.name: parse_value(f"raw.`{field.name}`", field.dataType)
        for field in schema
    }


def parse_day_serial(raw_serial: Column, epoch: Column) -> Column:
    """Convert a serial number of days since ``epoch`` to a date; null if fractional or outside years 1 to 9999."""
    serial = raw_serial.try_cast("double")
    min_serial, max_serial = (
        F.datediff(F.lit(bound).cast(DATE), epoch)
        for bound in ("0001-01-01", "9999-12-31")
    )
    return F.when(
        serial.between(min_serial, max_serial) & (serial % 1 == 0),
        F.date_add(epoch, serial.try_cast("int")),
    )


def is_complete(schema: StructType) -> Column:
    """Check whether every field of ``schema`` is non-null."""
    return F.expr(render_sql_per_field(schema, "`$name` IS NOT NULL", " AND "))


def field_errors(schema: StructType) -> Column:
    """Return a parsed row's validation errors as an array of ``(field_name, reason, raw_value)`` structs."""
    error_template = f"IF(`$name` IS NULL, struct('$name' AS field_name, {_ERROR_REASON_SQL} AS reason, raw.`$name` AS raw_value), NULL)"
    return F.expr(
        f"array_compact(array({render_sql_per_field(schema, error_template)}))"
    )


def first_error_message(schema: StructType) -> Column:
    """The first fault of a parsed row in words, such as ``qtd_venda is invalid``; null for a valid row."""
    when_clauses = render_sql_per_field(
        schema, f"WHEN `$name` IS NULL THEN '$name is ' || {_ERROR_REASON_SQL}", " "
    )
    return F.expr(f"CASE {when_clauses} END")
