"""Keyword-matching predicates and SQL quoting helpers for view and table DDL."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


class Regex(str):
    """A keyword spelling given as a Java regex. It matches lowercased text, so accented letters must be lowercase."""


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaped to prevent ``${...}`` variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def sql_name(*parts: str) -> str:
    """Build a backtick-quoted, dot-separated Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def contains_any_sql(column: str, spellings: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether ``column`` contains any of ``spellings`` (literal or :class:`Regex`).

    Matching is case-insensitive across all of Unicode, which Java's ``(?i)`` flag alone does not provide.
    It is still sensitive to accents and Unicode normalisation form.
    """
    if isinstance(spellings, str) or not spellings or not all(spellings):
        raise ValueError("a keyword is a list of one or more non-empty spellings")

    def build_predicate(spelling: str) -> str:
        if isinstance(spelling, Regex):
            return (
                f"lower({sql_name(column)}) RLIKE {quote_sql_string(f'(?i){spelling}')}"
            )
        return (
            f"contains(lower({sql_name(column)}), lower({quote_sql_string(spelling)}))"
        )

    return " OR ".join(map(build_predicate, spellings))


def mentions(column: str, spellings: Sequence[str]) -> Column:
    """Return :func:`contains_any_sql` as a boolean column; null where the text is null."""
    return F.expr(contains_any_sql(column, spellings))


def matches(column: str, pattern: str, ignore_case: bool = True) -> Column:
    """Check whether a Java regex matches anywhere in ``column``. ``ignore_case`` also covers accented letters."""
    return F.col(column).rlike(f"(?iu){pattern}" if ignore_case else pattern)
