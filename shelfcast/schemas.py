"""Schemas for sales, shows and episodes. Every field is required, and schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INTEGER = LongType()
ORDINAL = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Brand id and name, product line id and name, sale date, units sold.
SALE = record(
    id_marca=INTEGER,
    marca=TEXT,
    id_linha=INTEGER,
    linha=TEXT,
    data_venda=DATE,
    qtd_venda=INTEGER,
)

SHOW = record(id=TEXT, name=TEXT, description=TEXT, total_episodes=INTEGER)

EPISODE = record(
    id=TEXT,
    name=TEXT,
    description=TEXT,
    release_date=DATE,
    duration_ms=INTEGER,
    language=TEXT,
    explicit=BOOLEAN,
    type=TEXT,
)
