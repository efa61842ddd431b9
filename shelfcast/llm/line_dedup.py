"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence.

If two lines are within edit distance k, deleting at most k characters from each can make them equal (Bocek,
Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Hashed deletion variants therefore serve
as join keys for finding candidate pairs, which are then verified by edit distance.

A line has as many variants as characters, so two lossless filters run first. Exact duplicates are removed. Then,
since k edits leave one of k + 1 segments intact, lines that share no segment with another line are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfcast.llm.ragged import RaggedArray, chunk_by_size, concat_ranges, splitmix64
from shelfcast.llm.rows import (
    join_on_row_key,
    filter_by_keys,
    row_key,
    temp_column_name,
    with_text,
)
from shelfcast.llm.steps import CheckpointScope, keep
from shelfcast.llm.texts import sliced_udf, iter_slices, text_column
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.sizing import spread

# Base of the polynomial hash. It must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_VARIANTS_PER_BATCH = 500_000
_LINE_SIGNATURES_SCHEMA = (
    "array<struct<number: int, digest: binary, segments: array<long>>>"
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``."""
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int = 1,
    count_column: str = "lines_removed",
) -> DataFrame:
    """Remove lines of ``text`` that are within ``max_edits`` of any earlier line, and count them in ``count_column``.

    Lines are split on line feeds and compared without normalisation. They are ordered by ``doc_id`` (nulls first),
    then by line number. Rows with the same id are ordered by text hash, and count as one document if that also
    matches. Lines with fewer than ``min_chars`` characters after stripping whitespace, such as blank lines, are
    always kept. Null text stays null, and a text with all its lines removed becomes empty.
    """
    texts = spread(docs.select(row_key(), text_column().alias("text")))
    signatures_udf = sliced_udf(
        partial(_compute_line_signatures, max_edits, min_chars), _LINE_SIGNATURES_SCHEMA
    )
    with CheckpointScope() as checkpoints:
        lines = texts.select("row", F.inline(signatures_udf(F.col("text"))))
        first_occurrence = F.min(F.struct("row", "number", "segments")).alias("first")
        distinct_lines = checkpoints.store(
            lines.groupBy("digest").agg(first_occurrence).select("first.*")
        )
        retained_lines = distinct_lines.select("row", "number")
        if max_edits:
            near_duplicates = _find_near_duplicate_lines(
                checkpoints,
                _find_candidate_lines(checkpoints, distinct_lines, texts),
                max_edits,
            )
            retained_lines = retained_lines.join(
                checkpoints.store(near_duplicates), ["row", "number"], "left_anti"
            )
        temp_column = temp_column_name()
        retained_lines = keep(
            retained_lines.groupBy("row").agg(
                F.collect_list("number").alias(temp_column)
            )
        )
    rewrite_udf = sliced_udf(
        partial(_rewrite_texts, min_chars), "struct<text: string, removed: long>"
    )
    rewritten = join_on_row_key(docs, retained_lines).withColumn(
        temp_column, rewrite_udf(text_column(), F.col(temp_column))
    )
    return rewritten.withColumns(
        {
            "text": F.col(temp_column)["text"],
            count_column: F.col(temp_column)["removed"],
        }
    ).drop(temp_column)


def _compute_line_signatures(
    max_edits: int, min_chars: int, texts: pa.Array
) -> list[list[tuple]]:
    """Return the line number, digest and segment keys of each line eligible for deduplication.

    A line gets a key for each position where it could contain a segment of a near-duplicate of equal or shorter
    length (Li, Deng, Wang and Feng, "Pass-Join", 2011). The equal-length keys include the line's own segments.
    """
    num_segments = max_edits + 1
    probes = [
        (length_diff, i, shift)
        for length_diff in range(num_segments)
        for i in range(num_segments)
        for shift in range(
            max(-i, length_diff - max_edits + i),
            min(i, length_diff + max_edits - i) + 1,
        )
    ]

    def compute_segment_keys(line: str) -> list[int]:
        keys = set()
        for length_diff, i, shift in probes:
            if (length := len(line) - length_diff) >= 0:
                segment = line[
                    i * length // num_segments
                    + shift : (i + 1) * length // num_segments
                    + shift
                ]
                keys.add(
                    xxh3_64_intdigest(segment.encode(), length * num_segments + i) >> 1
                )
        return list(keys)

    return [
        [
            (line_number, xxh3_128_digest(line.encode()), compute_segment_keys(line))
            for line_number, line in enumerate(
                text.split("\n") if text is not None else ()
            )
            if len(line.strip()) >= min_chars
        ]
        for text in texts.to_pylist()
    ]


def _find_candidate_lines(
    checkpoints: CheckpointScope, distinct_lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each distinct ``line`` that shares a segment with another, with a ``place`` increasing in corpus order."""
    segments = distinct_lines.select(
        "row", "number", F.explode("segments").alias("segment")
    )
    shared_segments = checkpoints.store(
        segments.groupBy("segment").count().filter(F.col("count") > 1).select("segment")
    )
    candidates = filter_by_keys(segments, shared_segments)
    candidates = checkpoints.store(
        candidates.groupBy("row").agg(F.collect_set("number").alias("numbers"))
    )
    selected_lines = F.transform(
        "numbers",
        lambda i: F.struct(i.alias("number"), F.col("lines")[i].alias("line")),
    )
    split_docs = with_text(candidates, texts).select(
        "row", "numbers", F.split("text", "\n").alias("lines")
    )
    lines = checkpoints.store(split_docs.select("row", F.inline(selected_lines)))
    sorted_lines = lines.orderBy("row.doc_id", "row.text_hash", "number")
    return checkpoints.store(
        sorted_lines.withColumn("place", F.monotonically_increasing_id())
    )


def _find_near_duplicate_lines(
    checkpoints: CheckpointScope, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``row`` and ``number`` for each candidate line within ``max_edits`` of an earlier candidate.

    Lines that produce a variant from the same deletion positions (``gaps``) are equally close to any other line,
    so only the earliest is joined, which avoids an all-pairs join. The number of distinct lines sharing a variant
    is bounded by the number of possible character insertions.
    """

    def generate_variants(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines, line_ids in iter_slices(batch["line"], batch["place"]):
                for line_idx, variants, gaps in iter_deletion_variants(
                    lines.to_pylist(), max_edits
                ):
                    yield pa.record_batch(
                        {
                            "place": line_ids.take(line_idx),
                            "variant": variants,
                            "gaps": gaps,
                        }
                    )

    variants = spread(candidates.select("place", "line")).mapInArrow(
        generate_variants, "place long, variant long, gaps long"
    )
    variant_count = F.count("*").over(Window.partitionBy("variant"))
    shared_variants = checkpoints.store(
        variants.withColumn("holders", variant_count)
        .filter(F.col("holders") > 1)
        .drop("holders")
    )
    earliest = (
        shared_variants.groupBy("variant", "gaps")
        .agg(F.min("place").alias("earlier"))
        .drop("gaps")
    )
    pairs = shared_variants.join(earliest, "variant").filter(
        F.col("earlier") < F.col("place")
    )
    pairs = checkpoints.store(pairs.select("place", "earlier").distinct())
    earlier_lines = candidates.select(
        F.col("place").alias("earlier"), F.col("line").alias("earlier_line")
    )

    def verify_pairs(left: pa.Array, right: pa.Array) -> list[bool]:
        return [
            is_within_edit_distance(*pair, max_edits)
            for pair in zip(left.to_pylist(), right.to_pylist())
        ]

    line_pairs = lookup_join(pairs, earlier_lines, ["earlier"]).join(
        candidates, "place"
    )
    return line_pairs.filter(
        sliced_udf(verify_pairs, "boolean")(F.col("line"), F.col("earlier_line"))
    ).select("row", "number")


def iter_deletion_variants(
    lines: list[str], max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of line indices, deletion variant hashes and gap (deletion position) hashes.

    Hashes are computed from prefix sums without materialising the variants. In a run of equal characters, only
    the leading ones are deleted. Such a gap could be anywhere in the run, so its hash includes the character.
    """
    code_points = RaggedArray.from_code_points(lines)
    char_hashes = splitmix64(code_points.values)
    is_repeat = code_points.repeats()
    powers = np.cumprod(np.full(code_points.lengths.max(), _HASH_BASE, np.uint64))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(char_hashes * powers[code_points.positions])]
    )
    gap_keys = code_points.positions.astype(np.uint64) + char_hashes * (
        is_repeat | np.roll(is_repeat, -1)
    )

    def expand(
        line_idx: np.ndarray,
        hashes: np.ndarray,
        gaps: np.ndarray,
        starts: np.ndarray,
        depth: int,
    ):
        yield line_idx, hashes.view(np.int64), gaps.view(np.int64)
        if depth == max_edits:
            return
        shift, next_shift = (
            np.uint64(pow(_HASH_BASE, -exponent, 2**64))
            for exponent in (depth, depth + 1)
        )
        ends = code_points.offsets[line_idx + 1]
        for chunk in chunk_by_size(ends - starts, _VARIANTS_PER_BATCH):
            counts = ends[chunk] - starts[chunk]
            parents = np.repeat(np.arange(chunk.start, chunk.stop), counts)
            delete_idx = concat_ranges(starts[chunk], counts)
            keep_mask = ~is_repeat[delete_idx] | (delete_idx == starts[parents])
            parents = parents[keep_mask]
            delete_idx = delete_idx[keep_mask]
            end_sums = prefix_sums[ends[parents]]
            child_hashes = (
                hashes[parents]
                - (end_sums - prefix_sums[delete_idx]) * shift
                + (end_sums - prefix_sums[delete_idx + 1]) * next_shift
            )
            yield from expand(
                line_idx[parents],
                child_hashes,
                splitmix64(gaps[parents]) + gap_keys[delete_idx],
                delete_idx + 1,
                depth + 1,
            )

    no_gaps = np.zeros(len(code_points), np.uint64)
    return expand(
        np.arange(len(code_points)),
        np.diff(prefix_sums[code_points.offsets]),
        no_gaps,
        code_points.offsets[:-1],
        0,
    )


def _rewrite_texts(
    min_chars: int, texts: pa.Array, staying: pa.Array
) -> list[tuple[str | None, int]]:
    def filter_lines(text: str, line_numbers: set[int]) -> tuple[str, int]:
        lines = text.split("\n")
        retained_lines = [
            line
            for i, line in enumerate(lines)
            if i in line_numbers or len(line.strip()) < min_chars
        ]
        return "\n".join(retained_lines), len(lines) - len(retained_lines)

    pairs = zip(texts.to_pylist(), staying.to_pylist())
    return [
        (None, 0) if text is None else filter_lines(text, set(line_numbers or ()))
        for text, line_numbers in pairs
    ]
