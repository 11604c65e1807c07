"""Compare the Jaccard similarity join against a brute-force reference."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clicksieve.llm import divide_skip
from clicksieve.llm.arrays import sizes_to_offsets
from clicksieve.llm.divide_skip import InvertedIndex, merge_skip
from clicksieve.llm.near_duplicates import (
    drop_near_duplicates,
    similar_pairs,
    with_components,
)
from tests.build import make_df
from tests.compare import assert_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    replace_random_words,
    generate_text,
    check_and_drop_colliding_columns,
)

SETS = st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=14)


def shingle_set(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_edges(sets, threshold=Fraction(3, 4)):
    pairs = (
        (i, j, len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    return {
        (i, j): overlap / union
        for i, j, overlap, union in pairs
        if overlap >= threshold * union > 0
    }


def brute_force_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    for i, j in edges:
        low, high = sorted([labels[i], labels[j]])
        labels = [low if label == high else label for label in labels]
    return labels


def build_index(sets, threshold):
    values = np.array([value for members in sets for value in members])
    return InvertedIndex(
        values, sizes_to_offsets([len(members) for members in sets]), threshold
    )


def make_edge_case_corpus():
    base = generate_text("base", 150)
    footer = generate_text("footer", 80)
    long_text = generate_text("long", 20_000)
    words = generate_text("chain", 400).split()
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one\xa0two",
        "É",
        "é",
        base,
        base,
    ]
    texts += [long_text, replace_random_words(long_text, 0, 100)]
    # Shingle counts of 30, 40 and 54: 30/40 equals the threshold and 40/54 is just below it.
    texts += [
        " ".join(generate_text("border", 58).split()[:count]) for count in (34, 44, 58)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [replace_random_words(base, seed, 1 + seed % 6) for seed in range(60)]
    texts += [f"{generate_text(seed, 5 + seed)} {footer}" for seed in range(30)]
    id_edge_cases = [
        (None, base),
        (None, "no id"),
        (7000, "twice"),
        (7000, "twice"),
        (7000, long_text),
    ]
    return [*zip(range(len(texts), 0, -1), texts), *id_edge_cases]


@given(SETS, st.integers(1, 6))
def test_merge_skip_returns_ids_meeting_min_count(posting_lists, min_count):
    postings = [set_id for members in posting_lists for set_id in sorted(members)]
    offsets = sizes_to_offsets([len(members) for members in posting_lists]).tolist()
    actual = list(
        merge_skip(
            postings, list(zip(offsets, offsets[1:])), min_count, lambda set_id: set_id
        )
    )
    assert actual == sorted(
        pair for pair in Counter(postings).items() if pair[1] >= min_count
    )


@given(SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]))
def test_index_edges_and_components_match_brute_force(sets, threshold):
    index = build_index(sets, threshold)
    edges = brute_force_edges(sets, threshold)
    assert {
        (min(i, j), max(i, j)): similarity for i, j, similarity in index.links()
    } == edges
    labels = index.components().tolist()
    assert [labels.index(label) for label in labels] == brute_force_component_labels(
        len(sets), edges
    )


def test_near_duplicates_are_connected_without_comparing_all_pairs():
    sets = [{*range(40), 100 + i} for i in range(500)]
    with mock.patch.object(divide_skip, "is_among", wraps=divide_skip.is_among) as spy:
        assert len(set(build_index(sets, Fraction(3, 4)).components())) == 1
    assert spy.call_count == len(sets) - 1


def expected_components(rows):
    sets = [shingle_set(text) for _, text in rows]
    labels = brute_force_component_labels(len(rows), brute_force_edges(sets))
    for row, shingles, component in zip(rows, sets, labels):
        ids = [doc_id for (doc_id, _), label in zip(rows, labels) if label == component]
        yield *row, len(shingles), min(filter(None, ids), default=None)


def test_components_match_brute_force_with_small_tiles(spark, as_if_huge):
    rows = make_edge_case_corpus()
    actual = check_and_drop_colliding_columns(
        with_components(
            make_df_with_colliding_columns(spark, DOCS_SCHEMA, rows),
            tile_shingles=1_500,
        )
    )
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        expected_components(rows)
    )


def test_deduplication_keeps_one_document_per_component(spark):
    rows = make_edge_case_corpus()
    actual = check_and_drop_colliding_columns(
        drop_near_duplicates(make_df_with_colliding_columns(spark, DOCS_SCHEMA, rows))
    )
    expected = {row[:2] for row in expected_components(rows) if row[0] == row[3]}
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_similar_pairs_finds_all_edges_across_tiles(spark):
    texts = list(dict.fromkeys(text for _, text in make_edge_case_corpus()))
    edges = brute_force_edges([shingle_set(text) for text in texts])
    pairs = similar_pairs(
        make_df(spark, DOCS_SCHEMA, list(enumerate(texts))), tile_shingles=1_500
    )
    assert len(edges) > 100
    assert_rows(pairs, [(*pair, similarity) for pair, similarity in edges.items()])


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        with_components(make_df(spark, DOCS_SCHEMA, []), threshold=0)
