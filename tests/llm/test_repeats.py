"""Compare repeated-passage removal against a brute-force reference."""

import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from clicksieve.llm.repeats import drop_repeats, find_repeats
from clicksieve.llm.suffix_array import (
    longest_previous_factors,
    minimizers,
    sort_suffixes,
)
from tests.build import make_df
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    replace_random_words,
    generate_text,
    check_and_drop_colliding_columns,
)

BYTES = st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=80).map(bytes)


def brute_force_remove_repeats(rows, min_length, keep_first):
    """Return the removed byte ranges and remaining bytes for each distinct row."""
    substring_index = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (row[1] or "").encode()
        for start in range(len(data) - min_length + 1):
            substring_index.setdefault(data[start : start + min_length], []).append(
                (row, start)
            )
    removal_masks = {row: np.zeros(len((row[1] or "").encode()), bool) for row in rows}
    for occurrences in substring_index.values():
        for row, start in occurrences:
            if (row, start) != occurrences[0] if keep_first else len(occurrences) > 1:
                removal_masks[row][start : start + min_length] = True
    results = {}
    for row, mask in removal_masks.items():
        ranges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining_bytes = np.frombuffer((row[1] or "").encode(), np.uint8)[
            ~mask
        ].tobytes()
        results[row] = [
            {"start": start, "end": end} for start, end in ranges.tolist()
        ], remaining_bytes
    return results


def make_edge_case_corpus():
    passage = generate_text("passage", 60)
    original = generate_text("original", 300)
    long_text = generate_text("long", 25_000)
    at_threshold = generate_text("exact", 60, "abcdef")[:200]
    below_threshold = generate_text("short", 60, "abcdef")[:199]
    texts = [None, "", "tiny", "tiny", "a" * 700, "ab€" * 150, original, original]
    texts += [
        f"1{at_threshold}1",
        f"2{at_threshold}2",
        f"3{below_threshold}3",
        f"4{below_threshold}4",
    ]
    texts += [
        passage[:150],
        passage[150:],
        long_text + long_text[65_400:65_900],
        long_text[1_000:70_000],
    ]
    texts += [replace_random_words(original, seed, 3) for seed in range(6)]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 20)}"
        for seed in range(1, 30)
    ]
    duplicate_text = generate_text("twice", 80)
    id_edge_cases = [
        (None, original),
        (None, generate_text("null", 50)),
        (500, duplicate_text),
        (500, duplicate_text),
        (500, "x"),
    ]
    return [*reversed(list(enumerate(texts, -2))), *id_edge_cases]


@given(BYTES, st.integers(1, 12))
def test_longest_previous_factors_match_brute_force(data, depth):
    starts = np.arange(len(data) - depth + 1)
    positions, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
    prefixes = [data[start : start + depth] for start in starts]
    assert [prefixes[position] for position in positions] == sorted(prefixes)
    for position, factor in zip(positions, longest_previous_factors(positions, lcp)):
        previous_matches = (
            os.path.commonprefix([prefixes[position], p]) for p in prefixes[:position]
        )
        assert factor == max(map(len, previous_matches), default=0)


@given(BYTES, st.integers(1, 12))
def test_equal_strings_have_equal_minimizers(data, ngram_size):
    anchors, hashes = minimizers(np.frombuffer(data * 2, np.uint8), 12, ngram_size)
    first = anchors[: len(data) - 11]
    second = anchors[len(data) :]
    assert (first + len(data) == second).all() and (
        hashes[first] == hashes[second]
    ).all()


def assert_matches_brute_force(spark, min_length, keep_first, **options):
    rows = make_edge_case_corpus()
    actual = check_and_drop_colliding_columns(
        find_repeats(
            make_df_with_colliding_columns(spark, DOCS_SCHEMA, rows),
            min_length,
            keep_first,
            **options,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    expected = brute_force_remove_repeats(rows, min_length, keep_first)
    for row in actual:
        assert (row["removed"], row["kept"]) == expected[row["doc_id"], row["text"]]


def test_removes_all_occurrences(spark):
    assert_matches_brute_force(spark, 200, keep_first=False, bucket_limit=8)


def test_keeps_first_occurrence(spark):
    assert_matches_brute_force(spark, 200, keep_first=True)


def test_skewed_and_oversized_buckets_do_not_affect_results(spark, as_if_huge):
    assert_matches_brute_force(spark, 30, keep_first=True, bucket_limit=2)


def test_passage_repeated_in_every_document(spark, as_if_huge):
    rows = [
        (doc_id, f"{doc_id:03d}{'-the same words-'}{doc_id:03d}")
        for doc_id in range(300)
    ]
    expected = brute_force_remove_repeats(rows, 18, keep_first=True)
    for row in (
        find_repeats(make_df(spark, DOCS_SCHEMA, rows), 18).toArrow().to_pylist()
    ):
        assert (row["removed"], row["kept"]) == expected[row["doc_id"], row["text"]]


def test_drop_repeats_preserves_valid_utf8_and_drops_fully_repeated_documents(spark):
    passage = generate_text("shared", 60, "abcdef")
    # The characters around the passage differ in only one of their two UTF-8 bytes.
    rows = [(1, f"é{passage}é"), (2, f"ĩ{passage}è"), (3, passage), (4, None), (5, "")]
    actual = check_and_drop_colliding_columns(
        drop_repeats(make_df_with_colliding_columns(spark, DOCS_SCHEMA, rows))
    )
    assert {row["doc_id"]: row["text"] for row in actual} == {
        1: rows[0][1],
        2: "ĩè",
        4: None,
        5: "",
    }
