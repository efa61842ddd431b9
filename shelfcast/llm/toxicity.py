"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

No static word list covers every language, so a short English list is supplemented by a lexicon of words and
stems learned in Spark from the labelled documents. Training features use out-of-fold lexicons to prevent
target leakage, so the trees see lexicon hits that are representative of unseen text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.boosting import TreeEnsemble, IsotonicCalibrator, sigmoid
from shelfcast.llm.examples import (
    collect_feature_matrix,
    sample_labelled_documents,
    with_features,
)
from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.steps import CheckpointScope
from shelfcast.llm.texts import TokenizedTexts, to_numpy_mask, sliced_udf, text_column
from shelfcast.operators.sizing import spread

# Common English insults and profanity.
INSULTS = tuple("""
    asshole bastard bitch cretin disgusting dumb fool fuck fucking idiot idiots imbecile jerk loser losers
    moron morons pathetic scum shit stupid ugly worthless
    """.split())
# English, German, French and Spanish second-person pronouns, excluding any that are common words in another of these.
SECOND_PERSON = tuple(
    "you your yours yourself you're u ur dich dir dein deine euch tu toi vous votre tú usted".split()
)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_OBFUSCATED_WORD_PATTERN = r"\pL[0-9@$!*#]+\pL|\pL[._-]\pL[._-]\pL"

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_MAX_WORD_LENGTH = 40
_PROXIMITY_WINDOW = 4
_NUM_FOLDS = 5


def _deobfuscate(words: TokenizedTexts) -> TokenizedTexts:
    vocab_bytes = RaggedArray.from_bytes(words.vocabulary)
    cleaned = vocab_bytes.like(_LEETSPEAK_TABLE[vocab_bytes.values]).keep(
        ~np.isin(vocab_bytes.values, list(b"._-*"))
    )
    return words.respell(cleaned.to_bytes().cast(pa.string()))


def _terms_by_entry(words: TokenizedTexts) -> list[pa.Array]:
    """Return the lexicon terms for each vocabulary entry: the space-terminated word and its prefixes."""
    terminated = pc.binary_join_element_wise(words.vocabulary, "", " ")
    return [
        pc.utf8_slice_codeunits(terminated, 0, length)
        for length in (*_STEM_LENGTHS, _MAX_WORD_LENGTH)
    ]


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = _deobfuscate(TokenizedTexts.split(texts).bare())
    term_arrays = _terms_by_entry(words)
    distinct_codes = words.codes.to_sets()
    encoded = pa.concat_arrays(term_arrays).dictionary_encode()
    term_ids = (
        encoded.indices.to_numpy().reshape(len(term_arrays), len(words.vocabulary)).T
    )
    terms = RaggedArray(
        term_ids[distinct_codes.values].ravel(),
        distinct_codes.offsets * len(term_arrays),
    ).to_sets()
    return pa.ListArray.from_arrays(
        pa.array(terms.offsets, pa.int32()), encoded.dictionary.take(terms.values)
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems found mostly in toxic texts, weighted by the log odds that a text containing them is toxic."""

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, terms: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> Lexicon:
        """Build a lexicon of terms found in at least three toxic texts and fewer than half as many clean texts."""
        is_predictive = (toxic_counts >= 3) & (toxic_counts > 2 * clean_counts)
        return cls(
            terms.filter(pa.array(is_predictive)),
            np.log(toxic_counts[is_predictive] / (clean_counts[is_predictive] + 1)),
        )

    def weigh(self, words: TokenizedTexts) -> RaggedArray:
        """Return the maximum weight among each word's matching terms, or zero if none match."""
        weights = np.append(self.weights, 0.0)
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in _terms_by_entry(words)
        ]
        return words.each(weights[np.stack(term_indices)].max(axis=0))


def _fit_lexicons(
    sample_df: DataFrame, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on the full sample and an out-of-fold lexicon for each fold."""
    label, fold = F.col("label"), F.col("fold")
    occurrences_df = sample_df.select(
        label,
        fold,
        F.explode(sliced_udf(_distinct_terms, "array<string>")(F.col("text"))),
    )
    counts = (
        occurrences_df.groupBy(F.col("col").alias("term"))
        .agg(
            F.count_if(label == 1).alias("toxic"),
            F.count_if(label == 0).alias("clean"),
            F.array(
                *(
                    F.count_if(2 * fold + label == cell)
                    for cell in range(2 * _NUM_FOLDS)
                )
            ).alias("cells"),
        )
        .filter("toxic >= 3 AND toxic >= clean")
        .orderBy(F.expr("(clean + 1) / toxic"), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = counts["term"].combine_chunks().cast(pa.string())
    clean_by_fold, toxic_by_fold = (
        counts["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS, 2)
        .T
    )
    total_toxic = toxic_by_fold.sum(axis=0)
    total_clean = clean_by_fold.sum(axis=0)
    oof_lexicons = [
        Lexicon.from_counts(
            terms, total_toxic - fold_counts[0], total_clean - fold_counts[1]
        )
        for fold_counts in zip(toxic_by_fold, clean_by_fold)
    ]
    return Lexicon.from_counts(terms, total_toxic, total_clean), oof_lexicons


def _proximity_scores(is_hit: RaggedArray, is_target: RaggedArray) -> RaggedArray:
    """Return each hit's inverse distance to the nearest target word in the same text, or zero if there is none."""
    # Offset each text's positions so that targets in adjacent texts are always beyond the distance limit.
    distance_limit = len(is_hit.values) + 1
    positions = np.arange(len(is_hit.values)) + 2 * distance_limit * is_hit.rows
    hit_positions = is_hit.like(positions).keep(is_hit.values)
    target_positions = np.concatenate(
        [[-np.inf], positions[is_target.values], [np.inf]]
    )
    next_index = np.searchsorted(target_positions, hit_positions.values)
    distances = np.minimum(
        target_positions[next_index] - hit_positions.values,
        hit_positions.values - target_positions[next_index - 1],
    )
    return hit_positions.like(
        np.where(distances < distance_limit, 1 / np.maximum(distances, 1), 0)
    )


def compute_toxicity_features(
    lexicon: Lexicon, texts: pa.Array
) -> dict[str, np.ndarray]:
    """Compute features for abusive vocabulary, second-person targeting and tone. All are zero for empty texts."""
    raw_words = TokenizedTexts.split(texts)
    normalised_words = raw_words.bare()
    words = _deobfuscate(normalised_words)
    is_insult = words.among(INSULTS)
    weights = lexicon.weigh(words)
    is_second_person = words.among(SECOND_PERSON)
    is_hit = is_insult.like(is_insult.values | (weights.values > 0))
    is_strong_hit = is_insult.like(
        is_insult.values
        | (weights.values >= max(1.5, 0.6 * lexicon.weights.max(initial=0)))
    )
    proximity = _proximity_scores(is_hit, is_second_person)
    return {
        "insult_density": is_insult.means(),
        "strong_hit_density": is_strong_hit.means(),
        "strong_hits": is_strong_hit.sums(),
        "hit_density": is_hit.means(),
        "distinct_hits": words.codes.keep(is_hit.values).to_sets().lengths,
        "weight_density": weights.like(weights.values**2).means(),
        "greatest_weight": weights.reduce(np.maximum),
        "second_person_density": is_second_person.means(),
        "closeness_to_second_person": proximity.reduce(np.maximum),
        "hits_near_second_person": proximity.like(
            proximity.values >= 1 / _PROXIMITY_WINDOW
        ).sums(),
        "shouted_words": raw_words.each(
            to_numpy_mask(pc.utf8_is_upper(raw_words.vocabulary))
        ).means(),
        "capitalised_words": raw_words.each(
            to_numpy_mask(pc.utf8_is_title(raw_words.vocabulary))
        ).means(),
        "exclaimed_words": raw_words.matching("[!?]").means(),
        "punctuation_runs": raw_words.matching("[[:punct:]]{2}").means(),
        "masked_words": normalised_words.matching(_OBFUSCATED_WORD_PATTERN).means(),
        "disguised_insults": (is_insult.sums() - normalised_words.among(INSULTS).sums())
        / np.maximum(words.codes.lengths, 1),
        "words": words.codes.lengths,
    }


def _extract_features(lexicon: Lexicon, texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_toxicity_features(lexicon, texts).values()))


@dataclass(frozen=True)
class ToxicityClassifier:
    """Predicts the probability that a document is labelled toxic, using only its text."""

    lexicon: Lexicon
    forest: TreeEnsemble
    calibration: IsotonicCalibrator

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        label_col: str = "toxic",
        max_examples: int = 20_000,
        max_terms: int = 20_000,
    ) -> ToxicityClassifier:
        """Train on up to ``max_examples`` documents whose ``label_col`` in ``labels_df`` is 0 or 1.

        The lexicon has at most ``max_terms`` entries. With no training examples, every text scores 0.5.
        """
        with CheckpointScope() as checkpoints:
            sample_df = spread(
                checkpoints.store(
                    sample_labelled_documents(docs, labels_df, label_col, max_examples)
                )
            )
            sample_df = sample_df.withColumn(
                "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
            )
            lexicon, oof_lexicons = _fit_lexicons(sample_df, max_terms)
            feature_dfs = [
                with_features(
                    sample_df.filter(F.col("fold") == fold),
                    partial(_extract_features, oof_lexicon),
                )
                for fold, oof_lexicon in enumerate(oof_lexicons)
            ]
            matrix = collect_feature_matrix(
                reduce(DataFrame.union, feature_dfs),
                _extract_features(lexicon, pa.array([""])).shape[1],
            )
        features = matrix[:, :-2]
        labels = matrix[:, -2]
        folds = matrix[:, -1]
        models, oof_margins = [], np.zeros(len(features))
        for fold in range(_NUM_FOLDS):
            models.append(
                TreeEnsemble.fit(
                    features[folds != fold],
                    labels[folds != fold],
                    trees=40,
                    depth=3,
                    rate=0.25,
                )
            )
            oof_margins[folds == fold] = models[-1].margins(features[folds == fold])
        return cls(
            lexicon,
            TreeEnsemble.average(models),
            IsotonicCalibrator.fit(oof_margins, labels),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``toxicity`` probability column. Null texts are treated as empty."""
        return spread(docs).withColumn(
            "toxicity", sliced_udf(self._probabilities, "double")(text_column())
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        margins = self.forest.margins(_extract_features(self.lexicon, texts))
        # Blend in a small fraction of the raw score to break ties where the calibration curve is flat.
        return pa.array(0.999 * self.calibration(margins) + 0.001 * sigmoid(margins))
