"""Substring matching of text against a list of literal keywords, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.json_values import typed_literal
from shelfcast.operators.relational import with_columns_once

# Maximum number of keywords to inline in the query plan. Longer lists are joined.
INLINE_LIMIT = 1_000


def match_keywords(
    df: DataFrame,
    text_col: str,
    keywords: DataFrame,
    label_col: str,
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Return one row per distinct input row and label whose ``spelling`` in ``keywords`` occurs in ``text_col``.

    Both sides are lower-cased but not otherwise normalized. Matches may overlap or occur inside words.
    The result has ``label_col`` and all columns of ``df`` except ``text_col``; those must uniquely identify a row.
    """
    spellings = keywords.select(label_col, F.lower("spelling").alias("spelling"))
    spellings = spellings.filter(
        F.col(label_col).isNotNull() & (F.col("spelling") != "")
    ).distinct()
    id_cols = [name for name in df.columns if name != text_col]
    lowered = with_columns_once(df, {text_col: F.lower(text_col)})

    collected = spellings.limit(inline_limit + 1).collect()
    if len(collected) <= inline_limit:
        entries = [
            {"label": label, "spelling": spelling}
            for label, spelling in sorted(collected)
        ]
        keyword_array = typed_literal(
            entries, "array<struct<label: string, spelling: string>>"
        )
        matches = F.filter(
            keyword_array, lambda entry: F.contains(F.col(text_col), entry["spelling"])
        )
        return lowered.select(
            F.explode(F.array_distinct(matches["label"])).alias(label_col), *id_cols
        )

    # At each text position, extract one character n-gram per keyword length and equi-join on it. The
    # cost grows with the number of distinct lengths, not with the number of keywords.
    lengths = sorted(
        row[0] for row in spellings.select(F.length("spelling")).distinct().collect()
    )
    lookaheads = F.regexp_extract_all(
        text_col, F.lit(rf"(?s)(?=(.{{1,{lengths[-1]}}}))."), 1
    )
    ngram = F.explode(
        F.array(*[F.substring("_ahead", 1, length) for length in lengths])
    )
    ngrams = lowered.select(*id_cols, F.explode(lookaheads).alias("_ahead")).select(
        *id_cols, ngram.alias("spelling")
    )
    return ngrams.join(spellings, "spelling").select(label_col, *id_cols).distinct()
