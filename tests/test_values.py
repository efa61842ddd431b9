from datetime import date
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.functions.text import matches, mentions, contains_any_sql
from shelfcast.functions.values import parse_value
from shelfcast.operators.checks import enforce_schema
from shelfcast.schemas import BOOLEAN, DATE, INTEGER, SALE
from tests.brute_force.values import typed
from tests.support.rows import collect_rows

VALID_RAW_SALE = ("1", " Alfa", "2.0", "", "2020-02-29", "-3")


def create_raw_sales_df(spark, *rows):
    return spark.createDataFrame(
        rows, ", ".join(f"{name} string" for name in SALE.names)
    )


@pytest.mark.parametrize(
    ("kind", "python_type", "seeds"),
    [
        (INTEGER, int, ["3", "-3.00", "9" * 18, "1e3"]),
        (DATE, date, ["2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]),
        (BOOLEAN, bool, ["true", "FALSE", "t", "1"]),
    ],
)
def test_parse_value_matches_reference_on_fuzzed_input(spark, kind, python_type, seeds):
    rng, texts = Random(1), [None, *seeds]
    for seed in seeds * 300:
        pos = rng.randrange(len(seed) + 1)
        texts.append(
            seed[:pos]
            + rng.choice([*"0139-+. \nTe٣", ""])
            + seed[pos + rng.randint(0, 1) :]
        )
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(parse_value("text", kind))
    assert collect_rows(parsed_df) == [(typed(text, python_type),) for text in texts]


def test_enforce_schema_casts_valid_strings(spark):
    assert collect_rows(
        enforce_schema(create_raw_sales_df(spark, VALID_RAW_SALE), SALE)
    ) == [(1, " Alfa", 2, "", date(2020, 2, 29), -3)]


@pytest.mark.parametrize(
    ("field", "text", "message"),
    [
        ("qtd_venda", "1.5", "qtd_venda is invalid"),
        ("data_venda", "2020-05", "data_venda is invalid"),
        ("marca", None, "marca is missing"),
    ],
)
def test_enforce_schema_reports_invalid_field_despite_column_pruning_and_filtering(
    spark, field, text, message
):
    invalid_row = dict(zip(SALE.names, VALID_RAW_SALE, strict=True)) | {field: text}
    validated_df = enforce_schema(
        create_raw_sales_df(spark, VALID_RAW_SALE, tuple(invalid_row.values())), SALE
    )
    with pytest.raises(PySparkException, match=message):
        validated_df.filter("id_marca = 5").count()


def test_keyword_matching_is_case_insensitive_and_accent_sensitive(spark):
    expected = {
        "o Diário": True,
        "DIÁRIO": True,
        "a\ndiarios": True,
        "díario": False,
        "dia\u0301rio": False,
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    result_df = texts_df.select(
        "text", mentions("text", ["Diário", "diario"]), matches("text", "di[áa]rio")
    )
    assert collect_rows(result_df) == [
        (text, match, match) for text, match in expected.items()
    ]


@pytest.mark.parametrize(
    "spelling", ["d'or", "a\\", "${spark.master}", "%_", "x') OR true OR ('"]
)
def test_spellings_are_matched_literally(spark, spelling):
    texts_df = spark.range(1).select(
        F.explode(F.lit([f"<{spelling}>", "other"])).alias("text")
    )
    assert collect_rows(texts_df.filter(mentions("text", [spelling]))) == [
        (f"<{spelling}>",)
    ]


@pytest.mark.parametrize("spellings", [[], [""], "diario"])
def test_contains_any_sql_rejects_empty_spellings_or_bare_string(spellings):
    with pytest.raises(ValueError, match="non-empty spellings"):
        contains_any_sql("text", spellings)
