"""Corpus-level reports with one row per document. Each applies one operator with its default settings.

Reports that train on the corpus exclude one fold from training and flag it as ``held_out``, so the output
can also be used to evaluate the model on unseen documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import with_contamination
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.language_model import LanguageModel, WordEncoder
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.minhash import BottomKMinHash
from shelfcast.llm.personal_data import PATTERN_KINDS, PersonalDataTagger
from shelfcast.llm.personal_examples import generate_synthetic_examples
from shelfcast.llm.pieces import PieceModel
from shelfcast.llm.quality import QualityClassifier
from shelfcast.llm.spot_signatures import SpotSignatures
from shelfcast.llm.steps import keep
from shelfcast.llm.tables import in_fold, read_corpus_table
from shelfcast.llm.toxicity import ToxicityClassifier
from shelfcast.llm.word_readers import with_word_features
from shelfcast.llm.word_unigrams import WordUnigramModel


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *more
    )


def _select_predictions(
    scored_df: DataFrame, score_col: str, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), F.col(score_col).alias("score"), predicted
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's toxicity probability and whether it meets ``threshold``."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, of=3)
    classifier = ToxicityClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(classifier.score(docs), "toxicity", held_out, threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets ``threshold``."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, of=5)
    classifier = QualityClassifier.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(classifier.score(docs), "quality", held_out, threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = _read_documents(spark, data_dir, "lang")
    held_out = in_fold(1, of=3)
    predictions_df = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, token count, and whether the encoding round-trips."""
    encoded_df = PieceModel.load(model_path).encode_checked(
        _read_documents(spark, data_dir)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match count per pattern, a SHA-256 digest of those matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagged_df = PersonalDataTagger.fit(generate_synthetic_examples(spark)).find(
        _read_documents(spark, data_dir)
    )
    pattern_spans = F.filter("personal_spans", lambda span: span.by_pattern)
    return tagged_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("personal_spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under the attention model and the word unigram baseline."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, of=5)
    tokenizer = PieceModel.load(model_path)
    unigram_model = WordUnigramModel.fit(docs.filter(~held_out))
    features_df = with_word_features(
        docs, subwords=WordEncoder(tokenizer), frequent=unigram_model.frequent_words()
    )
    materialized_df = keep(
        features_df.drop("text").withColumn("serial", F.monotonically_increasing_id())
    )
    baseline_df = keep(
        unigram_model.with_rare_words(materialized_df.select("serial", "frequent"))
    )
    encoded_df = materialized_df.drop("frequent")
    scored_df = LanguageModel.fit(encoded_df.filter(~held_out), tokenizer).score(
        encoded_df
    )
    return scored_df.join(baseline_df, "serial").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10").alias("base_score"),
        F.col("lm_log10").alias("score"),
        "n_subwords",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with MinHash and flag the one to keep in each cluster."""
    return (
        BottomKMinHash()
        .classes(_read_documents(spark, data_dir))
        .withColumnRenamed("set_size", "n_shingles")
    )


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by spot signature similarity and flag the one to keep in each cluster."""
    return (
        SpotSignatures()
        .classes(_read_documents(spark, data_dir))
        .withColumnRenamed("set_size", "n_signatures")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a SHA-256 digest of the matched item ids."""
    flagged_df = with_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        "contaminated",
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and return each document's text and removed line count."""
    return remove_repeated_lines(_read_documents(spark, data_dir))
