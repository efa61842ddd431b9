"""Arrow UDF helpers and word tokenization for text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.ragged import RaggedArray, chunk_by_size

# Vectorised code uses tens of bytes of memory per byte of text, so batches are processed in slices of this size.
_SLICE_BYTES = 2 * 2**20

# The most frequent articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
STOP_WORDS = tuple("""
    the a an and or of to in on at by for from with as that this it is are was were be been has have had not will can
    der die das den dem des ein eine einer und oder von zu mit auf im für aus bei ist sind war wird hat nicht sich
    le la les un une du de et ou dans pour sur avec au par que qui ne pas est sont il elle ce
    el los las una del al y en con por para su se lo no es son como más
    """.split())


def iter_slices(
    *columns: pa.Array, budget: int = _SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Slice a batch, limiting the total size of the first column's strings or lists. Values are never split."""
    sizes = (
        columns[0].value_lengths()
        if pa.types.is_list(columns[0].type)
        else pc.binary_length(columns[0])
    )
    return (
        [column[chunk] for column in columns]
        for chunk in chunk_by_size(sizes.fill_null(0).to_numpy(), budget)
    )


def sliced_udf(
    func: Callable[..., pa.Array | list], return_type: str, budget: int = _SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` over :func:`iter_slices`. ``func`` must return one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(
                *(batch if isinstance(batch, tuple) else [batch]), budget=budget
            ):
                values = func(*batch_slice)
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    # Mark as nondeterministic so the optimiser does not inline the UDF into downstream filters and evaluate it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def text_column(name: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD, so that it is safe to decode."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_numpy_mask(mask: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean mask to NumPy, treating nulls as false."""
    return mask.fill_null(False).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Per-word operations run once per vocabulary entry."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def split(cls, texts: pa.Array, separator: str | None = None) -> TokenizedTexts:
        """Split each text on ``separator`` or ASCII whitespace and drop empty tokens. Null texts have no tokens."""
        texts = texts.fill_null("")
        tokens = (
            pc.split_pattern(texts, separator)
            if separator
            else pc.ascii_split_whitespace(texts)
        )
        encoded = tokens.flatten().dictionary_encode()
        codes = RaggedArray.from_lengths(
            encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
        )
        return cls(encoded.dictionary, codes)._without_empty()

    def respell(self, spellings: pa.Array) -> TokenizedTexts:
        """Replace the vocabulary entries with ``spellings``, merging duplicate entries and dropping empty words."""
        encoded = spellings.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary, self.each(encoded.indices.to_numpy())
        )._without_empty()

    def bare(self) -> TokenizedTexts:
        """Lowercase each word and strip leading and trailing punctuation and symbols."""
        return self.respell(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), r"^[\pP\pS]+|[\pP\pS]+$", ""
            )
        )

    def each(self, vocab_values: np.ndarray) -> RaggedArray:
        """Map each word to its value in ``vocab_values``, which has one value per vocabulary entry."""
        return self.codes.like(vocab_values[self.codes.values])

    def matching(self, pattern: str) -> RaggedArray:
        """Return a mask of the words that contain a match for the regex ``pattern``."""
        return self.each(
            to_numpy_mask(pc.match_substring_regex(self.vocabulary, pattern))
        )

    def among(self, words: tuple[str, ...]) -> RaggedArray:
        """Return a mask indicating whether each word is in ``words``."""
        return self.each(
            to_numpy_mask(
                pc.is_in(self.vocabulary, pa.array(words, self.vocabulary.type))
            )
        )

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each word that is stable across batches."""
        return self.each(RaggedArray.from_bytes(self.vocabulary).hashes())

    def _without_empty(self) -> TokenizedTexts:
        empty_code = self.vocabulary.index("").as_py()
        return (
            self
            if empty_code < 0
            else TokenizedTexts(
                self.vocabulary, self.codes.keep(self.codes.values != empty_code)
            )
        )
