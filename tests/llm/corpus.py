"""Small test corpora and helpers. All texts, addresses and numbers are synthetic."""

import re
import string
import zlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "row",
    "words",
    "label",
    "fold",
    "count",
    "node",
    "component",
    "kept",
    "lot",
    "_block",
    "a.b",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def hash_bucket(doc_id, n_buckets):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % n_buckets


def random_words(rng, count, letters=string.ascii_lowercase):
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(seed, count, letters=string.ascii_lowercase):
    return " ".join(random_words(Random(seed), count, letters))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "1234 !!!",
    "x",
    "ÉTÉ İ ß K \x00 a b \x1c 😀 漢字 ▁ <s> <0x41>",
    "  two  spaces \n\nand a blank line\r\n",
    "a" * 5_000,
    random_text(1, 40_000),
    random_text(2, 60),
    random_text(2, 60),
    random_text(2, 60).upper(),
]
# The texts above, followed by a duplicate row, a duplicate ID, null IDs and the int64 boundary IDs.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, random_text(3, 30))] * 2,
    (21, random_text(4, 30)),
    (21, random_text(5, 30)),
    (None, random_text(6, 30)),
    (None, None),
    (2**63 - 1, random_text(7, 30)),
    (-(2**63), random_text(8, 30)),
]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, coalesced to two partitions."""
    return _create_df(
        spark, rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )


def table(spark, name, rows):
    return _create_df(spark, rows, SCHEMAS[name])


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def brute_force_clusters(sets, threshold_pct=75):
    """Map each ID in ``sets`` to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    labels = {doc_id: doc_id for doc_id in sets}
    for left in sets:
        for right in sets:
            if sets[left] and 100 * len(
                sets[left] & sets[right]
            ) >= threshold_pct * len(sets[left] | sets[right]):
                low, high = sorted([labels[left], labels[right]])
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return labels


def assert_gradients(weights, gradients, loss_fn):
    """Check ``gradients`` against finite differences of ``loss_fn`` at sampled entries of each weight array."""
    rng = Random(0)
    for name, values in weights.items():
        nonzero_indices = list(zip(*gradients[name].nonzero()))
        assert nonzero_indices, name
        for index in rng.sample(nonzero_indices, min(8, len(nonzero_indices))):
            losses, original = [], values[index]
            for step in (1e-5, -1e-5):
                values[index] = original + step
                losses.append(loss_fn())
            values[index] = original
            assert (
                abs((losses[0] - losses[1]) / 2e-5 - gradients[name][index]) < 1e-5
            ), (name, index)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _create_df(spark, rows, schema):
    return spark.createDataFrame(_to_arrow_table(rows, schema)).coalesce(2)
