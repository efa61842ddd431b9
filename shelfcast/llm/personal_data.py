"""Detect and redact personal data (PII).

Regular expressions with validators detect fixed-format values. A conditional random field (CRF) over token shapes
adds what they miss: national phone formats, mistyped card numbers, obfuscated addresses, secrets, and names
after a title.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.crf import ChainCrf, PackedSequences
from shelfcast.llm.personal_patterns import Span, pattern_spans
from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.texts import sliced_udf, text_column
from shelfcast.operators.sizing import spread

PATTERN_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# Character class bit flags. Whitespace has no flag set.
_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
# A token's shape encodes its character classes, whether it is capitalised and whether it adjoins the previous token.
_NUM_TOKEN_SHAPES = 64
_LENGTH_BIN_EDGES = np.array([1, 2, 3, 4, 5, 6, 8, 12, 15, 16, 19, 31])
_FIRST_WORD_FEATURE = 1 + _NUM_TOKEN_SHAPES * (len(_LENGTH_BIN_EDGES) + 2)
# Minimum number of examples that must contain a word or symbol for it to become a feature.
_MIN_EXAMPLES = 5


def _build_character_classes() -> np.ndarray:
    """Build the class table for the Basic Multilingual Plane. Higher code points clip to its last entry, a symbol."""

    def classify(character: str) -> int:
        if character.isspace():
            return 0
        if unicodedata.category(character)[0] in "LM":
            return _UPPER if character.isupper() else _LOWER
        return _DIGIT if character.isdecimal() else _SIGN

    return np.array(
        [classify(chr(code_point)) for code_point in range(2**16)], np.uint8
    )


class _Tokens:
    """A batch of texts tokenised into alphanumeric runs and single symbols, with one sequence per line."""

    def __init__(self, texts: list[str], class_table: np.ndarray):
        self.texts = RaggedArray.from_code_points([f"{text}\n" for text in texts])
        code_points = self.texts.values
        classes = class_table.take(code_points, mode="clip")
        non_space = classes > 0
        is_alnum = (classes > 0) & (classes != _SIGN)
        self.starts = np.flatnonzero(non_space & ~(is_alnum & np.roll(is_alnum, 1)))
        self.ends = np.flatnonzero(non_space & ~(is_alnum & np.roll(is_alnum, -1))) + 1
        token_classes = RaggedArray.from_lengths(
            classes[non_space], self.ends - self.starts
        )
        # Setting bit 0x20 case-folds Latin letters.
        self.words = token_classes.like(
            (code_points | 32 * is_alnum.astype(np.uint32))[non_space]
        ).hashes()
        is_capitalised = classes[self.starts] == _UPPER
        is_adjacent = non_space[self.starts - 1]
        self._shapes = (
            token_classes.reduce(np.bitwise_or) + 16 * is_capitalised + 32 * is_adjacent
        )
        self.line_offsets = np.append(
            0, np.searchsorted(self.starts, np.flatnonzero(code_points == ord("\n")))
        )

    def sequences(self, vocabulary: np.ndarray) -> PackedSequences:
        """Return one sequence per line, with three features per token: shape, shape and length, and word if known."""
        shape_lengths = self._shapes + _NUM_TOKEN_SHAPES * (
            1 + np.searchsorted(_LENGTH_BIN_EDGES, self.ends - self.starts)
        )
        word_ids = 1 + pc.index_in(self.words, pa.array(vocabulary)).fill_null(
            -1
        ).to_numpy().astype(int)
        encoded = pa.array(
            word_ids * _FIRST_WORD_FEATURE + shape_lengths
        ).dictionary_encode()
        word_ids, shape_lengths = np.divmod(
            encoded.dictionary.to_numpy(), _FIRST_WORD_FEATURE
        )
        features = np.column_stack(
            [
                1 + shape_lengths % _NUM_TOKEN_SHAPES,
                1 + shape_lengths,
                _FIRST_WORD_FEATURE + word_ids,
            ]
        )
        return PackedSequences(
            RaggedArray(encoded.indices.to_numpy(), self.line_offsets), features
        )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PersonalDataTagger:
    """PII tagger using BIO tags: 0 is outside any span, ``2k + 1`` begins and ``2k + 2`` continues ``kinds[k]``."""

    kinds: tuple[str, ...]
    class_table: np.ndarray
    known_words: np.ndarray
    crf: ChainCrf

    @classmethod
    def fit(cls, examples: DataFrame, max_examples: int = 5_000) -> PersonalDataTagger:
        """Train on at most ``max_examples`` rows, each with a short ``text`` and its ``spans`` (kind, start, end).

        Rows with a null in either column are ignored. Without examples, detection relies on the patterns alone.
        """
        sample = (
            examples.select("text", "spans")
            .dropna()
            .orderBy(F.xxhash64("text"), "spans")
            .limit(max_examples)
        )
        rows = sample.toArrow().to_pylist()
        spans = [
            (row_idx, span) for row_idx, row in enumerate(rows) for span in row["spans"]
        ]
        kinds = (
            *PATTERN_KINDS,
            *sorted({span["kind"] for _, span in spans} - set(PATTERN_KINDS)),
        )
        class_table = _build_character_classes()
        tokens = _Tokens([row["text"] for row in rows], class_table)
        tags = np.zeros(len(tokens.starts), int)
        for row_idx, span in spans:
            start, stop = np.searchsorted(
                tokens.starts,
                tokens.texts.offsets[row_idx] + [span["start"], span["end"]],
            )
            tags[start:stop] = (
                2 * kinds.index(span["kind"]) + 1 + (np.arange(start, stop) > start)
            )
        words_by_example = RaggedArray(
            tokens.words, np.searchsorted(tokens.starts, tokens.texts.offsets)
        )
        words, counts = np.unique(words_by_example.to_sets().values, return_counts=True)
        vocab = words[counts >= _MIN_EXAMPLES]
        crf = ChainCrf.fit(
            tokens.sequences(vocab),
            tags,
            _FIRST_WORD_FEATURE + 1 + len(vocab),
            1 + 2 * len(kinds),
        )
        return cls(kinds, class_table, vocab, crf)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``personal_spans``: kind, start and exclusive end in code points, and a ``by_pattern`` flag.

        Spans are sorted in ``kinds`` order, then by start. CRF spans that overlap a pattern match are dropped.
        A null text yields no spans.
        """
        spans_udf = sliced_udf(
            lambda texts: self._spans(texts.fill_null("").to_pylist()), _SPANS_SCHEMA
        )
        return spread(docs).withColumn("personal_spans", spans_udf(text_column()))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``, merging overlaps and preserving nulls."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            strings = texts.fill_null("").to_pylist()
            return pc.if_else(
                texts.is_valid(),
                pa.array(map(_mask_spans, strings, self._spans(strings))),
                None,
            )

        return spread(docs).withColumn(
            "text", sliced_udf(redact_batch, "string")(text_column())
        )

    def _tagged_spans(self, texts: list[str]) -> list[list[Span]]:
        tokens = _Tokens(texts, self.class_table)
        tags = self.crf.decode(tokens.sequences(self.known_words))
        kind_ids = (tags - 1) // 2
        continues = np.append(
            RaggedArray(kind_ids, tokens.line_offsets).repeats() & (tags % 2 == 0),
            False,
        )
        first = np.flatnonzero((tags > 0) & ~continues[:-1])
        last = np.flatnonzero((tags > 0) & ~continues[1:])
        rows = np.searchsorted(tokens.texts.offsets, tokens.starts[first], "right") - 1
        offsets = tokens.texts.offsets[rows]
        spans = [[] for _ in texts]
        entities = np.column_stack(
            [
                rows,
                kind_ids[first],
                tokens.starts[first] - offsets,
                tokens.ends[last] - offsets,
            ]
        )
        for row_idx, kind_id, start, end in entities.tolist():
            spans[row_idx].append((self.kinds[kind_id], start, end))
        return spans

    def _spans(self, texts: list[str]) -> list[list[tuple]]:
        combined = []
        for text, crf_spans in zip(texts, self._tagged_spans(texts)):
            spans, covered = [(*span, True) for span in pattern_spans(text)], np.zeros(
                len(text), bool
            )
            for _, start, end, _ in spans:
                covered[start:end] = True
            spans += [
                (kind, start, end, False)
                for kind, start, end in crf_spans
                if not covered[start:end].any()
            ]
            combined.append(
                sorted(spans, key=lambda span: (self.kinds.index(span[0]), span[1]))
            )
        return combined
