"""A small synthetic training set for the PII tagger, for use until you have labelled examples of your own.

All values are randomly generated rather than taken from real people.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.texts import STOP_WORDS

# Each entry is (kind, value templates, contexts), where ``_`` marks the value's position in a context. ``9`` is a
# digit, ``{o}`` a number up to 255, ``{w}`` a word and ``{W}`` a capitalised word. ``{h}`` is a long hexadecimal
# string, ``{k}`` an alphanumeric one, and ``{K}`` an uppercase alphanumeric one.
_PII_TEMPLATES = [
    (
        "email",
        [
            "{w}.{w}@{w}.com",
            "{w}.99@{w}9.{w}.org",
            "{w} [at] {w} [dot] com",
            "{w}(at){w}.net",
            "{w} @ {w}.com",
        ],
        ["_", "_", "mail _", "<_>"],
    ),
    ("ip", ["{o}.{o}.{o}.{o}"], ["_", "_", "host _", "(_)"]),
    (
        "card",
        [
            "9999999999999999",
            "9999 9999 9999 9999",
            "9999-9999-9999-9999",
            "9999 999999 99999",
        ],
        ["_", "_", "card _"],
    ),
    (
        "phone",
        [
            "+9 (999) 999-9999",
            "(999) 999-9999",
            "999-999-9999",
            "999.999.9999",
            "+99 99 9999 9999",
        ],
        ["_", "_", "call _", "tel: _", "phone _"],
    ),
    ("national_id", ["999-99-9999"], ["_", "SSN _", "ssn: _"]),
    (
        "secret",
        ["{h}", "{k}"],
        ['token = "_"', "key=_", "secret: _", "password=_", "Bearer _", '"key": "_"'],
    ),
    ("secret", ["{K}"], ["_", "_", "key _"]),
    (
        "name",
        ["{W} {W}", "{W}"],
        ["Mr. _", "Mrs. _", "Ms. _", "Dr. _", "my name is _", "Dear _,"],
    ),
]
# Templates for values that resemble PII but are not.
_HARD_NEGATIVE_TEMPLATES = [
    "9",
    "99",
    "999",
    "9999",
    "99999999",
    "9.9",
    "version 9.9",
    "version 9",
    "v9.9.9",
    "9.99.9",
    "9999-99-99",
    "99.99.9999",
    "99/99/9999",
    "99:99:99",
    "$9,999.99",
    "9,999,999",
    "99%",
    "9999-9999",
    "(9999)",
    "pages 999-999",
    "999 999",
    "ISBN 999-9-99-999999-9",
    "commit {h}",
    "www.{w}.com",
    "{w}.org",
    "@{w}",
    '{w} = "{w}"',
    "{w}=99",
    "{W} {W}",
    "the {W} {W}",
    "{w}. {W} {W}",
    "is {W}",
    "{w}-{w}",
    "{w}{w}{w}{w}{w}",
    "the name of {W}",
    "key {w}",
    "At {W} {W}",
    "{w} at {w}",
    "{W} {W} {W} {W} {W}",
    "{W}. {W}",
    "{W}. {W}. {W}",
    "Is {W} {W}",
]
_TRAILING_PUNCTUATION = ["", "", "", "", "", "", "", "", ".", ".", ","]
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(string.ascii_lowercase, k=rng.randint(2, rng.choice([3, 12])))
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "{o}": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "{w}": lambda: _random_word(rng),
        "{W}": lambda: _random_word(rng).title(),
        "{h}": lambda: rng.randbytes(rng.choice([8, 10, 16, 20, 32])).hex(),
        "{k}": lambda: "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 48))
        ),
        "{K}": lambda: "".join(
            rng.sample(string.ascii_uppercase, 17) + rng.sample(string.digits, 3)
        ),
    }
    return re.sub(r"9|\{\w}", lambda match: generators[match[0]](), template)


def _generate_example(rng: random.Random) -> dict:
    """Generate a line of filler words, hard negatives and PII, sometimes title-cased, uppercased or noisy."""
    use_title_case = rng.random() < 0.12
    add_noise = rng.random() < 0.2
    text, spans = "", []
    for _ in range(rng.randint(1, 14)):
        draw = rng.random()
        if draw < 0.16:
            kind, templates, contexts = rng.choice(_PII_TEMPLATES)
            prefix, suffix = rng.choice(contexts).split("_")
            value = _fill_template(rng.choice(templates), rng)
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value + suffix
        elif draw < 0.32:
            text += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        else:
            word = rng.choice(STOP_WORDS) if draw < 0.5 else _random_word(rng)
            text += word.title() if use_title_case or text[-2:] in ("", ". ") else word
        symbol = rng.choice(string.punctuation)
        text += (
            rng.choice(
                [2 * symbol, 3 * symbol, f" {symbol}"]
                if add_noise
                else _TRAILING_PUNCTUATION
            )
            + " "
        )
    return {"text": text.upper() if rng.random() < 0.08 else text, "spans": spans}


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 1_500
) -> DataFrame:
    """Generate ``num_examples`` deterministic rows of ``text`` and its labelled ``spans``."""
    rng = random.Random(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [_generate_example(rng) for _ in range(num_examples)], _SCHEMA
        )
    )
