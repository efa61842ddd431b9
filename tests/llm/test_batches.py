"""Test that texts give the same results individually and in a batch, so batch boundaries do not affect output."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.minhash import BottomKMinHash
from shelfcast.llm.quality import compute_document_statistics
from shelfcast.llm.spot_signatures import SpotSignatures
from shelfcast.llm.texts import to_struct_array, iter_slices
from shelfcast.llm.toxicity import Lexicon, compute_toxicity_features
from tests.llm.corpus import EDGE_CASE_TEXTS

# The last two texts are synthetic and place an insult and a pronoun on opposite sides of a document boundary.
TEXTS = pa.array([*EDGE_CASE_TEXTS, "what an idiot", "you there"])
LEXICON = Lexicon(pa.array(["blan", "two "]), np.array([1.0, 2.0]))


@pytest.mark.parametrize(
    "function",
    [
        lambda texts, pieces: to_struct_array(**compute_document_statistics(texts)),
        lambda texts, pieces: to_struct_array(
            **compute_toxicity_features(LEXICON, texts)
        ),
        lambda texts, pieces: BottomKMinHash().sets(texts).to_lists(),
        lambda texts, pieces: SpotSignatures().sets(texts).to_lists(),
        lambda texts, pieces: pieces.encode_batch(texts).to_lists(),
    ],
    ids=["statistics", "toxicity", "shingles", "signatures", "pieces"],
)
def test_batch_results_match_per_row_results(function, pieces):
    per_row_results = [
        function(TEXTS[row : row + 1], pieces)[0].as_py() for row in range(len(TEXTS))
    ]
    assert function(TEXTS, pieces).to_pylist() == per_row_results


def test_slices_limit_size_without_splitting_texts():
    texts = pa.array(["a" * 900_000] * 3 + [None, "b" * 3_000_000, ""])
    assert [len(chunk) for [chunk] in iter_slices(texts)] == [2, 2, 1, 1]
