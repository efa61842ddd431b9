"""SentencePiece unigram encoding and decoding (Kudo, "Subword regularization", 2018).

Each text is encoded as the sequence of pieces with the highest total log score. No normalisation is applied, and
out-of-vocabulary characters fall back to byte pieces, so every text round-trips exactly.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ragged import RaggedArray, chunk_by_size
from shelfcast.llm.rows import with_struct_fields
from shelfcast.llm.texts import to_struct_array, sliced_udf, text_column
from shelfcast.llm.trie import DoubleArrayTrie
from shelfcast.operators.sizing import spread

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_SPACE = ord(" ")
_BYTE_PIECES = {f"<0x{byte:02X}>": byte for byte in range(256)}
# A character encoded by byte fallback scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
# Bytes of text per lattice, small enough for the lattice to fit in the CPU cache.
_LATTICE_BYTES = 48 * 2**10


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. BPE scores are integers that only rank the pieces, so convert
    those ranks to log probabilities using Zipf's law."""
    if (scores != np.rint(scores)).any():
        return scores
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    return -np.log(ranks * (1 / ranks).sum())


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary that stores the marker ``▁`` as a plain space.

    A literal ``▁`` in a text therefore matches no piece, uses byte fallback and is not decoded as a space.
    """

    spellings: RaggedArray
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    inseparable: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[str], scores: Sequence[float]) -> PieceModel:
        """Build a model where id ``i`` is ``pieces[i]``. Requires ``<0x00>`` to ``<0xFF>``; control ids are ``""``."""
        ids = {piece: idx for idx, piece in enumerate(pieces)}
        if not ids.keys() >= _BYTE_PIECES.keys():
            raise ValueError("the vocabulary has no byte pieces to fall back on")
        piece_bytes = [
            (
                bytes([_BYTE_PIECES[piece]])
                if piece in _BYTE_PIECES
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece in pieces
        ]
        entries = {
            piece_bytes[idx]: idx
            for piece, idx in ids.items()
            if piece and piece not in _BYTE_PIECES
        }
        # Byte pairs that pre-tokenisation must not split: those inside a character or any piece.
        inseparable = np.tile(~_is_utf8_start_byte(np.arange(256)), 256)
        inseparable[
            [first << 8 | second for key in entries for first, second in pairwise(key)]
        ] = True
        return cls(
            RaggedArray.from_bytes(pa.array(piece_bytes, pa.binary())),
            np.asarray(scores, float),
            np.array([ids[piece] for piece in _BYTE_PIECES], np.int32),
            DoubleArrayTrie.of(entries),
            inseparable,
        )

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a ``.model`` file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        Only the driver reads the file; the model is serialised with the tasks.
        """
        sp = sentencepiece.SentencePieceProcessor(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        ids = list(range(len(sp)))
        is_special = np.any(
            [sp.is_control(ids), sp.is_unknown(ids), sp.is_unused(ids)], axis=0
        )
        is_normal = ~is_special & ~np.array(sp.is_byte(ids))
        scores = np.zeros(len(ids))
        scores[is_normal] = _to_log_probabilities(
            np.array(sp.get_score(ids))[is_normal]
        )
        return cls.of(
            [
                "" if skip else piece
                for piece, skip in zip(sp.id_to_piece(ids), is_special)
            ],
            scores,
        )

    def __len__(self) -> int:
        return len(self.scores)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, which is null for a null text and empty for an empty one.

        Non-empty texts are prefixed with a space so that the first word is tokenised like the rest. Ties are
        broken in favour of the longest last piece, then the longest piece before it, and so on.
        """
        return spread(docs).withColumn(
            "token_ids", sliced_udf(self._id_lists, "array<int>")(text_column())
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the text decoded from ``token_ids``, preserving nulls.

        Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        decoded_bytes = sliced_udf(self._decode_batch, "binary")(F.col("token_ids"))
        return encoded.withColumn(
            "decoded", F.make_valid_utf8(decoded_bytes.cast("string"))
        )

    def encode_checked(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, their count ``n_tokens``, and ``round_trip``: whether they decode to the original text."""

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self._id_lists(texts)
            round_trip = pc.equal(
                self._decode_batch(ids), texts.cast(pa.large_binary())
            ).fill_null(True)
            return to_struct_array(
                token_ids=ids,
                n_tokens=ids.value_lengths().fill_null(0),
                round_trip=round_trip,
            )

        encode_udf = sliced_udf(
            encode_and_verify,
            "struct<token_ids: array<int>, n_tokens: long, round_trip: boolean>",
        )
        return with_struct_fields(spread(docs), encode_udf(text_column()))

    def encode_batch(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids, splitting where no piece can span and encoding each distinct segment once."""
        raw = RaggedArray.from_bytes(texts)
        non_empty = raw.lengths > 0
        data = np.insert(raw.values, raw.offsets[:-1][non_empty], _SPACE)
        prefixed = RaggedArray.from_lengths(data, raw.lengths + non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.inseparable[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[prefixed.offsets] = True
        # Runs of spaces are pieces, but no piece has a space after a letter, so segments are roughly words.
        boundaries = np.flatnonzero(is_boundary)
        segments = RaggedArray(data, boundaries).to_bytes().dictionary_encode()
        chunks = list(
            chunk_by_size(
                pc.binary_length(segments.dictionary).to_numpy(), _LATTICE_BYTES
            )
        ) or [slice(0)]
        ids = RaggedArray.concatenate(
            [
                self._viterbi(RaggedArray.from_bytes(segments.dictionary[c]))
                for c in chunks
            ]
        )
        return ids.take(segments.indices.to_numpy()).merge_rows(
            np.searchsorted(boundaries, prefixed.offsets)
        )

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        ids = self.encode_batch(texts).to_lists()
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def _lattice(self, segments: RaggedArray) -> list[np.ndarray]:
        """Return the start, stop, id and score of every lattice edge: matching pieces and required byte fallbacks."""
        data, edges = segments.values, []
        is_start_byte = _is_utf8_start_byte(data)
        char_index = np.append(np.cumsum(is_start_byte) - 1, is_start_byte.sum())
        is_piece = np.zeros(len(data) + 1, bool)
        remaining_bytes = np.repeat(segments.offsets[1:], segments.lengths) - np.arange(
            len(data)
        )
        for length, starts, ids in self.trie.matches(data, remaining_bytes):
            edges.append((starts, starts + length, ids, self.scores[ids]))
            first_char = char_index[starts]
            is_piece[first_char[char_index[starts + length] == first_char + 1]] = True
        starts = np.flatnonzero(~is_piece[char_index[:-1]])
        penalties = is_start_byte[starts] * (self.scores.min() - _FALLBACK_PENALTY)
        edges.append((starts, starts + 1, self.byte_ids[data[starts]], penalties))
        return [np.concatenate(column) for column in zip(*edges)]

    def _viterbi(self, segments: RaggedArray) -> RaggedArray:
        """Return each segment's highest-scoring token ids, advancing all segments together one byte at a time."""
        starts, stops, ids, scores = self._lattice(segments)
        depths = segments.positions.astype(
            np.min_scalar_type(segments.lengths.max(initial=0))
        )[starts]
        edges_by_depth = RaggedArray.from_lengths(
            np.argsort(depths, kind="stable"), np.bincount(depths)
        )
        best_scores = np.full(len(segments.values) + 1, -np.inf)
        backpointers = np.zeros(len(segments.values) + 1, int)
        for depth in range(len(edges_by_depth)):
            edges = edges_by_depth[depth]
            path_scores = scores[edges] + (best_scores[starts[edges]] if depth else 0)
            ends = stops[edges]
            improved = np.flatnonzero(path_scores > best_scores[ends])
            best_scores[ends[improved]], backpointers[ends[improved]] = (
                path_scores[improved],
                edges[improved],
            )
        path_ids = np.full(len(segments.values), -1, np.int32)
        ends = segments.offsets[1:]
        while len(ends):
            edges = backpointers[ends]
            path_ids[starts[edges]] = ids[edges]
            ends = starts[edges[depths[edges] > 0]]
        return segments.like(path_ids).keep(path_ids >= 0)

    def _decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        ids = RaggedArray.from_lists(id_lists)
        ids = ids.keep((ids.values >= 0) & (ids.values < len(self)))
        decoded = self.spellings.take(ids.values).merge_rows(ids.offsets).to_bytes()
        return pc.if_else(
            id_lists.is_valid(),
            pc.replace_substring_regex(decoded, "^ ", "", max_replacements=1),
            None,
        )
