"""Pipeline stages that clean a training corpus and tokenize it, in execution order.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages but the
last preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import decontaminate
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.minhash import BottomKMinHash
from shelfcast.llm.pieces import PieceModel
from shelfcast.llm.rows import temp_column_name
from shelfcast.llm.steps import CheckpointScope, keep
from shelfcast.llm.tables import read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and keep documents written mostly in one of those languages.

    Documents whose text is null or has no letters are dropped. Those with a null ``lang`` are classified as usual.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and update ``n_chars``.

    Documents left blank as a result are dropped. Those that were already null or blank pass through unchanged.
    """
    removed_count_col = temp_column_name()
    deduped_df = remove_repeated_lines(docs, count_column=removed_count_col)
    deduped_df = deduped_df.filter(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(r"(?U)\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(F.col(removed_count_col) > 0, F.length("text")).otherwise(
                F.col("n_chars")
            ),
        )
    return deduped_df.drop(removed_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of any duplicate row.

    Documents with no id or no words are not clustered and are always kept.
    """
    return BottomKMinHash().deduplicate(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose overlap with passages in the ``benchmark`` table reaches 5% of their words.

    Documents with null or empty text have no overlap and are kept.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text``, replacing it with ``token_ids``, ``n_tokens`` and ``round_trip``. Null text gives null ids."""
    return PieceModel.load().encode_checked(docs).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with CheckpointScope() as checkpoints:
        for _, stage in cleaning_stages:
            docs = checkpoints.store(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir))
