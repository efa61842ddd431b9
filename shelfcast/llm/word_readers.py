"""Extract word features for several models in one pass, since tokenization costs more than most of the models."""

from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.rows import with_struct_fields
from shelfcast.llm.texts import TokenizedTexts, to_struct_array, sliced_udf, text_column
from shelfcast.operators.sizing import spread

# Most work is done once per distinct word in a slice, so larger slices reduce the total cost.
WORD_SLICE_BYTES = 8 * 2**20


class WordFeatureExtractor(Protocol):
    """Computes one value of the Spark type ``returns`` for each tokenized text."""

    returns: str

    def __call__(self, words: TokenizedTexts) -> pa.Array: ...


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts have no tokens."""
    return TokenizedTexts.split(pc.ascii_lower(texts))


def with_word_features(
    docs: DataFrame, **extractors: WordFeatureExtractor
) -> DataFrame:
    """Tokenize ``text`` once with :func:`tokenize_lowercase` and add a column for each extractor."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = tokenize_lowercase(texts)
        return to_struct_array(
            **{name: extractor(words) for name, extractor in extractors.items()}
        )

    fields_ddl = ", ".join(
        f"{name}: {extractor.returns}" for name, extractor in extractors.items()
    )
    return with_struct_fields(
        spread(docs),
        sliced_udf(extract_features, f"struct<{fields_ddl}>", WORD_SLICE_BYTES)(
            text_column()
        ),
    )
