from itertools import product
from random import Random

import pytest

from shelfcast.llm.line_dedup import remove_repeated_lines, is_within_edit_distance
from shelfcast.llm.queries import texts_without_repeated_lines
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support.rows import assert_same_rows


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_line_dedup(texts, max_edits, min_chars):
    seen_lines = set()
    for doc_id, text in sorted(texts.items()):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            is_eligible = len(line.strip()) >= min_chars
            if not is_eligible or all(
                edit_distance(line, seen_line) > max_edits for seen_line in seen_lines
            ):
                kept_lines.append(line)
            seen_lines |= {line} if is_eligible else set()
        yield doc_id, "\n".join(kept_lines), len(lines) - len(kept_lines)


def test_bounded_edit_distance_matches_full_edit_distance():
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    for left, right, max_edits in product(words, words, range(3)):
        assert is_within_edit_distance(left, right, max_edits) == (
            edit_distance(left, right) <= max_edits
        )


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "longest"), [(0, 1, 4), (1, 1, 9), (2, 3, 13)]
)
def test_line_dedup_matches_brute_force(
    spark, as_if_large, max_edits, min_chars, longest
):
    rng = Random(max_edits)

    def random_line():
        return "".join(rng.choices("aé😀 ", [6, 4, 2, 1], k=rng.randint(0, longest)))

    texts = {
        doc_id: "\n".join(random_line() for _ in range(8))
        for doc_id in rng.sample(range(-99, 99), 60)
    }
    result = remove_repeated_lines(
        documents(spark, texts.items()), max_edits, min_chars
    )
    assert_same_rows(result, brute_force_line_dedup(texts, max_edits, min_chars))


def test_handles_long_lines_repeated_characters_and_ambiguous_edit_positions(spark):
    long_line = random_text(0, 20_000)
    repeated_chars = "=" * 50_000
    texts = [
        f"{long_line}\n{repeated_chars}\nca\nxy",
        f"{long_line[:777]}{long_line[778:]}\n{repeated_chars}=\n{long_line}!!\naa\nab\nyx",
    ]
    expected = [(0, texts[0], 0), (1, f"{long_line}!!\nyx", 4)]
    assert_same_rows(
        remove_repeated_lines(documents(spark, enumerate(texts))), expected
    )


def test_edge_case_documents(odd_docs, odd_results):
    rows = odd_results(remove_repeated_lines(odd_docs))
    expected = [
        (doc_id, "", 1) if doc_id == 10 else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.lines_removed) for row in rows], expected
    )


def test_removes_duplicate_lines_from_sample_corpus(
    spark, sample_dir, sample_docs, empty_corpus
):
    before, after = (
        [
            line
            for row in docs.collect()
            for line in row.text.split("\n")
            if line.strip()
        ]
        for docs in (sample_docs, texts_without_repeated_lines(spark, sample_dir))
    )
    assert 0.9 * len(set(before)) < len(after) == len(set(after)) and set(after) < set(
        before
    )
    assert texts_without_repeated_lines(spark, empty_corpus).collect() == []
