"""Tests for suffix arrays and repetition rules against brute-force implementations."""

import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.repetition import apply_repetition_rules
from clicktide.llm.suffix_array import lcp_array, maximal_repeats, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql


def brute_force_maximal_repeats(items: list, min_length: int) -> dict[tuple, list[int]]:
    starts = defaultdict(list)
    for start in range(len(items)):
        for end in range(start + min_length, len(items) + 1):
            starts[tuple(items[start:end])].append(start)
    padded = [*items, object()]
    return {
        ngram: positions
        for ngram, positions in starts.items()
        if len({padded[pos - 1] for pos in positions}) > 1
        and len({padded[pos + len(ngram)] for pos in positions}) > 1
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffix_array_lcp_and_maximal_repeats_match_brute_force(items, min_length):
    padded = [*items, 0]
    symbols = np.array(padded)
    suffixes = suffix_array(symbols)
    assert suffixes.tolist() == sorted(
        range(len(padded)), key=lambda start: padded[start:]
    )
    expected_lcp = [
        len(commonprefix([padded[left:], padded[right:]]))
        for left, right in zip(suffixes, suffixes[1:])
    ]
    assert lcp_array(symbols, suffixes).tolist() == [0, *expected_lcp]

    actual = maximal_repeats(symbols, min_length)
    expected = brute_force_maximal_repeats(items, min_length)
    assert len(actual.examples) == len(expected)
    longest = [
        max((len(ngram) for ngram in expected if pos in expected[ngram]), default=0)
        for pos in range(len(padded))
    ]
    assert actual.longest.tolist() == longest


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(["a ", "bé ", "#\n"], k=rng.randrange(60)))
        for _ in range(80)
    ]
    for text, row in zip(
        texts,
        records(apply_repetition_rules(make_documents_df(spark, texts))),
        strict=True,
    ):
        words = split_words(text)
        repeats = brute_force_maximal_repeats(words, 5)
        covered = sorted(
            {
                start + offset
                for ngram in repeats
                for start in repeats[ngram]
                for offset in range(len(ngram))
            }
        )
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        assert [
            pos
            for span in row["repeat_spans"]
            for pos in range(span["start"], span["end"])
        ] == covered
        assert (row["n_repeat_words"], row["repeat_chars"]) == (
            len(covered),
            sum(len(words[pos]) for pos in covered),
        )
        assert (row["n_maximal_repeats"], row["longest_repeat"]) == (
            len(repeats),
            max(map(len, repeats), default=0),
        )
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert (row["n_symbols"], row["n_dup_lines"]) == (
            words.count("#"),
            len(lines) - len(set(lines)),
        )


def test_each_threshold_rejects_independently(spark):
    def make_text(num_repeated: int, num_unique: int) -> str:
        passage = [f"p{i:04}" for i in range(num_repeated)]
        return " ".join([*passage, *(f"w{i:04}" for i in range(num_unique)), *passage])

    texts = [
        make_text(10, 80),
        make_text(10, 79),
        make_text(100, 5000),
        make_text(101, 5000),
        None,
    ]
    rows = records(apply_repetition_rules(make_documents_df(spark, texts)))
    assert [row["kept"] for row in rows] == [True, False, True, False, True]


def test_very_long_texts(spark):
    passage = " one two three four five six"
    texts = [
        "x " * 300_000,
        passage + " " + generate_text(random.Random(2), 200_000) + passage,
    ]
    first, second = records(apply_repetition_rules(make_documents_df(spark, texts)))
    assert (first["n_repeat_words"], first["longest_repeat"]) == (300_000, 299_999)
    assert second["repeat_spans"][-1] == {"start": 200_006, "end": 200_012}


def test_empty_table_and_conflicting_columns(spark):
    assert records(apply_repetition_rules(make_documents_df(spark, []))) == []
    (row,) = records(
        apply_repetition_rules(
            with_conflicting_columns(
                make_documents_df(spark, ["a b"]), "kept", "n_words"
            )
        )
    )
    assert (row["kept"], row["n_words"], row["odd.name"]) == (True, 2, "extra")


def test_query_matches_reference_sql(spark, small_shop):
    result = queries.document_repetition(spark, small_shop)
    assert_matches_sql(
        result.select(result.columns[:6]), queries.REPETITION_COUNTS_SQL, small_shop
    )
    assert result.filter("kept and base_failed").isEmpty()
