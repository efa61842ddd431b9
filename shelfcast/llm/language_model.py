"""Score texts with a causal self-attention language model trained on the whole corpus.

Training runs for one epoch, using local SGD with periodic weight averaging (Stich, "Local SGD converges
fast and communicates little", 2019). Documents are hash-partitioned into phases and replicas. In each phase,
every replica trains on its own shard, and the next phase starts from the averaged weights.
The model therefore depends only on the documents, not on the file layout or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.attention import CausalAttention
from shelfcast.llm.descent import Adam
from shelfcast.llm.pieces import PieceModel
from shelfcast.llm.ragged import RaggedArray, concat_ranges
from shelfcast.llm.rows import with_struct_fields
from shelfcast.llm.steps import shuffles_released
from shelfcast.llm.texts import TokenizedTexts, to_struct_array, sliced_udf, iter_slices
from shelfcast.llm.word_readers import with_word_features
from shelfcast.operators.sizing import spread

_WINDOWS_PER_STEP = 500
_WINDOWS_PER_SCORING_BATCH = 2_500
_TOKENS_PER_REPLICA = 1_000_000
# Once all cores are in use, each task trains several replicas sequentially, on up to this many tokens in total.
_TOKENS_PER_TASK = 16_000_000
# Once this limit is reached, each replica streams a larger shard.
_MAX_REPLICAS = 4_096
# Maximum number of tasks that sum the replica weights before they are collected to the driver.
_NUM_REDUCERS = 16
_LEARNING_RATE = 0.04
# Replicas with small shards use fewer windows per step in order to reach this many steps.
_MIN_STEPS = 125
_WORD_CACHE_BYTES = 2 * 2**20


def _id_dtype(tokenizer: PieceModel) -> np.dtype:
    return np.min_scalar_type(len(tokenizer) + 1)


class WordEncoder:
    """Encodes texts word by word. Each task caches the first words it sees, which include the frequent ones."""

    returns = "binary"

    def __init__(self, tokenizer: PieceModel):
        self._pieces = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = RaggedArray.from_lengths(np.zeros(0, _id_dtype(tokenizer)), [])

    def __call__(self, words: TokenizedTexts) -> pa.Array:
        cache_idx = (
            pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = words.vocabulary.filter(pa.array(cache_idx < 0))
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        encodings = RaggedArray.concatenate(
            [self._ids, self._pieces.encode_batch(new_words)]
        )
        if self._words.nbytes < _WORD_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                encodings,
            )
        ids = encodings.take(cache_idx[words.codes.values]).merge_rows(
            words.codes.offsets
        )
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], len(self._pieces))
        return RaggedArray.from_lengths(ids_with_eos, ids.lengths + 1).to_bytes()


def with_subwords(docs: DataFrame, tokenizer: PieceModel) -> DataFrame:
    """Add ``subwords``, the model input: the text's packed subword ids followed by an end-of-sequence (EOS) id.

    Words are split on ASCII whitespace and A-Z is lowercased. Null text is treated as empty.
    """
    return with_word_features(docs, subwords=WordEncoder(tokenizer))


def _unpack_ids(
    dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    return (
        RaggedArray.from_bytes(part, dtype).values
        for batch in batches
        for [part] in iter_slices(batch["subwords"])
    )


def _count_ids(encoded: DataFrame, dtype: np.dtype, size: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (np.bincount(ids, minlength=size) for ids in _unpack_ids(dtype, batches)),
            np.zeros(size, int),
        )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        encoded.select("subwords")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _train_replica(
    start: CausalAttention, stream: Iterable[np.ndarray], rate: float, windows: int
) -> np.ndarray:
    """Train on documents terminated by EOS (token 0). Return the token count followed by the weights scaled by it."""
    network = replace(
        start, weights={name: weight.copy() for name, weight in start.weights.items()}
    )
    optimiser = Adam(network.weights)
    tokens_per_step = windows * network.context
    buffer, tokens_seen = np.zeros(1, int), 0

    def train_step(tokens: np.ndarray) -> int:
        count = len(tokens) - 1
        shape = (math.ceil(count / network.context), network.context)
        # Warm up the learning rate while the optimiser estimates the scale of the gradients.
        current_rate = rate * min(1, (tokens_seen + count) / (10 * tokens_per_step))
        optimiser.step(
            network.gradients(
                np.resize(tokens[:-1], shape), np.resize(tokens[1:], shape)
            ),
            current_rate,
        )
        return count

    for tokens in stream:
        buffer = np.concatenate([buffer, tokens])
        while len(buffer) > tokens_per_step:
            tokens_seen += train_step(buffer[: tokens_per_step + 1])
            buffer = buffer[tokens_per_step:]
    if len(buffer) > 1:
        tokens_seen += train_step(buffer)
    return tokens_seen * np.concatenate(
        [[1.0], *(weight.ravel() for weight in network.weights.values())]
    )


def _sum_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(vector.as_buffer())
        for batch in batches
        for vector in batch["vector"]
    )
    if np.ndim(total):
        yield pa.record_batch({"vector": [total.tobytes()]})


def _split_batches_by_replica(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["replica"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:stop] for start, stop in pairwise(boundaries.tolist()))


def _train_phase(
    network: CausalAttention,
    docs: DataFrame,
    num_tasks: int,
    tokens: np.ndarray,
    rate: float,
    windows: int,
) -> CausalAttention:
    """Train each ``replica`` on its shard in ``lot`` (hash) order, then average them weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            _split_batches_by_replica(batches),
            lambda batch: batch["replica"][0].as_py(),
        ):
            stream = (tokens.take(ids) for ids in _unpack_ids(tokens.dtype, shard))
            yield pa.record_batch(
                {"vector": [_train_replica(network, stream, rate, windows).tobytes()]}
            )

    shards = docs.repartitionById(
        num_tasks, F.col("replica") % num_tasks
    ).sortWithinPartitions("replica", "lot")
    num_reducers = min(math.ceil(num_tasks / _NUM_REDUCERS), _NUM_REDUCERS)
    sums = (
        shards.mapInArrow(train_partition, "vector binary")
        .repartition(num_reducers)
        .mapInArrow(_sum_vectors, "vector binary")
    )
    with shuffles_released(shards.sparkSession):
        total = sum((np.frombuffer(row.vector) for row in sums.collect()), np.zeros(1))
    if not total[0]:
        return network
    mean = np.split(
        (total[1:] / total[0]).astype(np.float32),
        np.cumsum([w.size for w in network.weights.values()]),
    )
    weights = {
        name: flat.reshape(old.shape)
        for (name, old), flat in zip(network.weights.items(), mean)
    }
    return replace(network, weights=weights)


@dataclass(frozen=True)
class LanguageModel:
    """Subword language model. ``tokens`` maps subword ids to tokens: 0 is EOS, then the subwords seen in training.

    Unseen subwords map to a final unknown token, whose probability ``log_shares`` splits evenly among them.
    """

    tokens: np.ndarray
    log_shares: np.ndarray
    network: CausalAttention

    @classmethod
    def fit(
        cls,
        encoded: DataFrame,
        tokenizer: PieceModel,
        width: int = 8,
        context: int = 16,
        phases: int = 4,
    ) -> LanguageModel:
        """Train on the full output of :func:`with_subwords`. Persist it first, since every phase scans it.

        With empty input, all subwords are equally likely.
        """
        counts = _count_ids(encoded, _id_dtype(tokenizer), len(tokenizer) + 1)
        seen_ids = np.argsort(-counts[:-1], kind="stable")[
            : np.count_nonzero(counts[:-1])
        ]
        tokens = np.full(len(counts), len(seen_ids) + 1, _id_dtype(tokenizer))
        tokens[[len(tokenizer), *seen_ids]] = np.arange(len(seen_ids) + 1)
        smoothed_counts = np.bincount(tokens, counts + 0.5)
        network = CausalAttention.initial(
            smoothed_counts / smoothed_counts.sum(), width, context
        )

        hashed_docs = encoded.select(
            F.xxhash64("doc_id", "subwords").alias("lot"), "subwords"
        )
        num_replicas = min(
            max(math.ceil(counts.sum() / phases / _TOKENS_PER_REPLICA), 1),
            _MAX_REPLICAS,
        )
        windows = min(
            1 + int(counts.sum() / (phases * num_replicas * context * _MIN_STEPS)),
            _WINDOWS_PER_STEP,
        )
        num_cores = encoded.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            max(math.ceil(counts.sum() / phases / _TOKENS_PER_TASK), num_cores),
            num_replicas,
        )
        hashed_docs = hashed_docs.withColumn(
            "replica", F.pmod(F.hash("lot"), F.lit(num_replicas))
        )
        for phase in range(phases):
            phase_docs = hashed_docs.filter(F.pmod("lot", F.lit(phases)) == phase)
            network = _train_phase(
                network,
                phase_docs,
                num_tasks,
                tokens,
                _LEARNING_RATE * (1 - phase / phases),
                windows,
            )
        return cls(tokens, -np.log(np.bincount(tokens)), network)

    def score(self, encoded: DataFrame, overlap: int = 4) -> DataFrame:
        """Add ``lm_log10``, the log10 probability of ``subwords``, and ``n_subwords``. Both include the EOS token.

        Each sliding window starts with the last ``overlap`` tokens of the previous one. These are used only
        as context, so every token is scored exactly once.
        """
        if not 0 <= overlap < self.network.context:
            raise ValueError(
                f"overlap must be below the context of {self.network.context} tokens"
            )
        score_udf = sliced_udf(
            partial(self._score_batch, overlap),
            "struct<lm_log10: double, n_subwords: long>",
        )
        return with_struct_fields(spread(encoded), score_udf(F.col("subwords")))

    def _score_batch(self, overlap: int, subwords: pa.Array) -> pa.Array:
        ids = RaggedArray.from_bytes(subwords, self.tokens.dtype)
        tokens = self.tokens.astype(np.intp).take(ids.values)
        positions = np.arange(self.network.context)
        stride = len(positions) - overlap
        # Shift right so each text starts with the previous text's EOS token. The first wraps around to the last.
        inputs = np.roll(tokens, 1)
        window_counts = np.maximum(-(-(ids.lengths - overlap) // stride), 1)
        doc_indices = np.repeat(np.arange(len(ids)), window_counts)
        window_indices = concat_ranges(0, window_counts)
        log_probs = self.log_shares[tokens]
        for offset in range(0, len(doc_indices), _WINDOWS_PER_SCORING_BATCH):
            doc_idx, window_idx = (
                x[offset : offset + _WINDOWS_PER_SCORING_BATCH, None]
                for x in (doc_indices, window_indices)
            )
            token_idx = ids.offsets[doc_idx] + stride * window_idx + positions
            valid_idx = np.flatnonzero(
                (token_idx < ids.offsets[doc_idx + 1])
                & ((positions >= overlap) | (window_idx == 0))
            )
            target_idx = token_idx.ravel()[valid_idx]
            log_probs[target_idx] += self.network.log_probabilities(
                inputs.take(token_idx, mode="clip"), valid_idx, tokens[target_idx]
            )
        return to_struct_array(
            lm_log10=ids.like(log_probs).sums() / np.log(10), n_subwords=ids.lengths
        )
