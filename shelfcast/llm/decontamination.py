"""Detect benchmark contamination with a prefix-filtered set join, using only DataFrame functions.

A *window* is a sequence of consecutive words from a benchmark item. A document that contains a window contains
all of its shingles, so the prefix filter needs only one shingle per window: the rarest in the corpus. These
shingles are joined to their occurrences. The shingle's offset in the window gives a candidate start position,
which is bounds-checked against the document length and then verified by an exact word comparison.
Common phrases in an item therefore add no candidates, as long as the enclosing window has one rare shingle.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.rows import (
    join_on_row_key,
    filter_by_keys,
    row_key,
    with_text,
    exclude_by_keys,
)
from shelfcast.llm.steps import CheckpointScope, keep
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.sizing import spread

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters. Java matches a named character
# class with a single lookup, but checks a list of ranges one at a time.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_SHINGLE_WORDS = 5


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13
) -> DataFrame:
    """Return every window match: the document's ``row`` key and ``n_words``, plus ``start``, ``length``, ``phrase``.

    ``benchmark`` must have ``item_id`` and ``text``. An item shorter than ``window_words`` words yields one window,
    and an item with no words yields none. Matching ignores ASCII case, and ``start`` is a zero-based word index.
    """
    texts = spread(docs.select(row_key(), "text"))
    with CheckpointScope() as checkpoints:
        phrases = (
            _build_benchmark_windows(benchmark, window_words)
            .select("phrase")
            .distinct()
        )
        windows = checkpoints.store(_window_shingles(phrases))
        occurrences = checkpoints.store(
            _find_shingle_occurrences(checkpoints, texts, windows)
        )
        start = F.col("position") - F.col("offset")
        candidates = (
            lookup_join(
                occurrences,
                checkpoints.store(_select_rarest_shingles(windows, occurrences)),
                ["shingle"],
            )
            .filter((start >= 0) & (start + F.col("length") <= F.col("n_words")))
            .groupBy("row")
            .agg(
                F.collect_set(F.struct(start.alias("start"), "length", "phrase")).alias(
                    "candidates"
                )
            )
        )
        candidate_docs = with_text(checkpoints.store(candidates), texts).select(
            "row", "candidates", _words()
        )
        matches = F.filter(
            "candidates",
            lambda x: F.array_join(F.slice("words", x["start"] + 1, x["length"]), " ")
            == x["phrase"],
        )
        return keep(
            candidate_docs.select(
                "row", F.size("words").alias("n_words"), F.inline(matches)
            )
        )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a match), the sorted matching ``item_ids``, and ``contaminated``.

    A document is contaminated if it has matches covering at least ``min_percent`` of its words. Null text has no
    words. Item ids are deduplicated. Items with a null id count towards ``n_hit`` but are not listed.
    """
    passages = find_benchmark_passages(docs, benchmark, window_words)
    with CheckpointScope() as checkpoints:
        windows = checkpoints.store(
            _build_benchmark_windows(benchmark, window_words).distinct()
        )
        items = lookup_join(
            passages.select("row", "phrase").distinct(), windows, ["phrase"]
        )
        items = items.groupBy("row").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        match_stats = keep(
            _count_matched_words(passages).drop("n_words").join(items, "row")
        )
    result = docs.withColumn(
        "n_words",
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast("long"),
    )
    result = join_on_row_key(result, match_stats).withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )
    return result.withColumn("contaminated", _is_contaminated(min_percent))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Drop the documents that :func:`with_contamination` would flag, leaving the rest unchanged."""
    hits = _count_matched_words(find_benchmark_passages(docs, benchmark, window_words))
    return exclude_by_keys(
        docs, row_key(), keep(hits.filter(_is_contaminated(min_percent)).select("row"))
    )


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    windows = benchmark.select("item_id", _words()).select(
        "item_id", F.explode(phrases).alias("phrase")
    )
    return windows.filter(F.col("phrase") != "")


def _explode_ngrams() -> Column:
    """Explode ``words`` into one row per ``position``, with the n-gram starting there in ``run``."""
    shifted = [
        F.slice("words", i + 1, F.size("words")).alias(f"word{i}")
        for i in range(_SHINGLE_WORDS)
    ]
    return F.posexplode(F.arrays_zip(*shifted)).alias("position", "run")


def _shingle_hash(width: int) -> Column:
    """Hash the first ``width`` words of ``run``. Null words do not affect the hash."""
    return F.xxhash64(*(F.col("run")[f"word{i}"] for i in range(width)))


def _window_shingles(phrases: DataFrame) -> DataFrame:
    """Return each window's shingles with their ``offset``. A window shorter than a shingle is hashed whole."""
    return (
        phrases.withColumn("words", F.split("phrase", " "))
        .withColumn("length", F.size("words"))
        .select("phrase", "length", _explode_ngrams())
        .filter(
            (F.col("position") == 0)
            | (F.col("position") + _SHINGLE_WORDS <= F.col("length"))
        )
        .select(
            "phrase",
            "length",
            F.col("position").alias("offset"),
            _shingle_hash(_SHINGLE_WORDS).alias("shingle"),
        )
    )


def _find_shingle_occurrences(
    checkpoints: CheckpointScope, texts: DataFrame, windows: DataFrame
) -> DataFrame:
    """Find every occurrence of the windows' shingles in the corpus."""
    short_lengths = (
        windows.filter(F.col("length") < _SHINGLE_WORDS)
        .select("length")
        .distinct()
        .collect()
    )
    widths = [_SHINGLE_WORDS, *(row.length for row in short_lengths)]
    hashes = [
        F.when(F.col("position") + width <= F.col("n_words"), _shingle_hash(width))
        for width in widths
    ]
    shingles = (
        texts.select("row", _words())
        .select("row", F.size("words").alias("n_words"), "words")
        .select("row", "n_words", _explode_ngrams())
        .select(
            "row", "n_words", "position", F.explode(F.array(*hashes)).alias("shingle")
        )
    )
    return filter_by_keys(
        shingles, checkpoints.store(windows.select("shingle").distinct())
    )


def _select_rarest_shingles(windows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle. Windows with a shingle not in the corpus cannot match and are dropped."""
    counts = lookup_join(
        windows, occurrences.groupBy("shingle").count(), ["shingle"], "left"
    ).fillna({"count": 0})
    rarest = counts.groupBy("phrase", "length").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    )
    return rarest.filter(F.col("rarest.count") > 0).select(
        "phrase", "length", "rarest.shingle", "rarest.offset"
    )


def _count_matched_words(passages: DataFrame) -> DataFrame:
    covered = passages.select(
        "row",
        "n_words",
        F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)),
    )
    return covered.distinct().groupBy("row", "n_words").agg(F.count("*").alias("n_hit"))


def _is_contaminated(min_percent: float) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words").cast("long")
    )
