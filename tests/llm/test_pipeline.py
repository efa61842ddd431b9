import textwrap

from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.steps import keep
from shelfcast.llm.tables import read_corpus_table
from tests.llm.corpus import CLASHING_COLUMNS, random_text, write_corpus
from tests.support.rows import assert_same_rows


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path, pieces):
    texts = [
        (1, f"{random_text(1, 80)}\nsubscribe to our letter"),
        (2, f"{random_text(2, 80)}\nsubscribe to our letters"),
        (3, "12345"),
        (4, None),
        (5, random_text(1, 80)),
        (6, textwrap.fill(random_text(2, 78))),
        (7, f"{random_text(7, 50)} {random_text(99, 20)}"),
        *[(8, random_text(8, 30_000))] * 2,
        (None, random_text(9, 40)),
    ]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text))
        for doc_id, text in texts
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, random_text(99, 30))]
    )
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "lang_pred", "lines_removed", "contaminated"], F.lit("mine")
    )
    docs = input_df = read_corpus_table(spark, corpus_dir, "documents").withColumns(
        extra_columns
    )

    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    expected_ids_by_stage = [
        [1, 2, 5, 6, 7, 8, 8, None],
        [1, 2, 6, 7, 8, 8, None],
        [1, 2, 7, 8, None],
        [1, 2, 8, None],
    ]
    for (_, stage), expected_ids in zip(
        cleaning_stages, expected_ids_by_stage, strict=True
    ):
        docs = keep(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        assert_same_rows(
            docs.drop("text", "lang", "source", "n_chars"),
            [(doc_id, *["mine"] * len(extra_columns)) for doc_id in expected_ids],
        )

    expected = [texts[0], (2, random_text(2, 80)), *texts[-2:]]
    decoded_df = pieces.decode(encode(spark, docs, corpus_dir)).select(
        "doc_id", "decoded", "n_chars"
    )
    assert_same_rows(
        decoded_df, [(doc_id, text, len(text)) for doc_id, text in expected]
    )


def test_pipeline_retains_most_sample_documents(spark, sample_dir, sample_docs):
    rows = corpus_pipeline.run(spark, sample_dir).drop("token_ids").collect()
    assert 0.85 * sample_docs.count() < len(rows) < 0.95 * sample_docs.count()
    assert all(row.round_trip and row.n_tokens for row in rows)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
