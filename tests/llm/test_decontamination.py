"""Test benchmark containment search against a brute-force reference implementation."""

import re

import pytest

from clicksieve.llm.corpus import read_table
from clicksieve.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    with_benchmark_matches,
)
from tests.build import make_df
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    replace_random_words,
    generate_text,
    check_and_drop_colliding_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingle_set(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_overlaps(texts, items):
    item_shingles = [
        (item_id, shingle_set(text))
        for item_id, text in set(items)
        if shingle_set(text)
    ]
    for doc_shingles in map(shingle_set, texts):
        overlaps = (
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
        )
        matches = (pair for pair in overlaps if pair[1] >= 0.75)
        yield sorted(matches, key=lambda pair: (pair[0] is not None, pair))


@pytest.mark.parametrize("block_bytes", [2**23, 39_000])
def test_finds_short_items_in_long_documents(spark, block_bytes):
    lengths = [2, 5, 6, 9, 14, 30, 60, 200, 6_000]
    items = [(length, generate_text(length, length)) for length in lengths]
    items_with_edge_cases = [
        *items,
        items[4],
        (None, generate_text("no id", 20)),
        (1, None),
        (3, " ?! "),
    ]
    filler = generate_text("filler", 30_000)
    item_words = items[6][1].split()
    texts = [None, "", filler, items[0][1], items_with_edge_cases[-3][1]]
    texts += [f'{filler} "{text.upper()}", {filler[:900]}' for _, text in items]
    texts += [
        replace_random_words(items[6][1], seed, 1 + seed % 4) for seed in range(20)
    ]
    texts += [" ".join([*item_words[:30], filler, *item_words[30:]])] * 2
    docs = make_df_with_colliding_columns(
        spark,
        DOCS_SCHEMA,
        [(index % 7 or None, text) for index, text in enumerate(texts)],
    )
    result_df = with_benchmark_matches(
        docs,
        make_df(spark, ITEMS_SCHEMA, items_with_edge_cases),
        block_bytes=block_bytes,
    )
    rows = check_and_drop_colliding_columns(result_df)
    assert len(rows) == len(texts)
    expected = list(
        brute_force_overlaps([row["text"] for row in rows], items_with_edge_cases)
    )
    assert [
        [tuple(match.values()) for match in row["matches"]] for row in rows
    ] == expected
    assert 15 < sum(map(bool, expected)) < len(texts) - 5


def test_perfect_precision_and_recall_on_stored_tables(spark, small_shop):
    ids, texts = zip(
        *collect_rows(
            read_table(spark, small_shop, "documents").select("doc_id", "text")
        )
    )
    matches = brute_force_overlaps(
        texts, collect_rows(read_table(spark, small_shop, "benchmark"))
    )
    expected = [
        (
            doc_id,
            bool(doc_matches),
            [item_id for item_id, _ in doc_matches],
            max([0.0, *(overlap for _, overlap in doc_matches)]),
        )
        for doc_id, doc_matches in zip(ids, matches)
    ]
    result_df = benchmark_contamination(spark, small_shop)
    assert any(row[1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_rows(result_df, expected)


def test_drops_only_contaminated_documents(spark):
    item_text = generate_text("item", 20)
    docs = make_df(
        spark,
        f"{DOCS_SCHEMA}, matches int",
        [(1, f"so {item_text}", 7), (2, "so", 8), (3, None, 9)],
    )
    assert_rows(
        drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(1, item_text)])),
        collect_rows(docs)[1:],
    )
    for empty_benchmark in ([], [(1, "")]):
        assert_rows(
            drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, empty_benchmark)),
            collect_rows(docs),
        )
