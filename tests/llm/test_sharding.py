"""Tests for balanced shards, contiguous positions and minimal data movement on rebalance."""

import zlib
from collections import Counter, defaultdict

import pytest

from clicksieve.errors import MissingInputError
from clicksieve.llm.corpus import read_table
from clicksieve.llm.sharding import Sharding, shard_assignments
from tests.build import make_df
from tests.compare import get_physical_plan, collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    generate_text,
    check_and_drop_colliding_columns,
)

ROWS = [(doc_id, generate_text(doc_id, 1 + doc_id % 40)) for doc_id in range(3_000)]


def assert_shards_balanced_and_contiguous(assignments, num_shards):
    positions, sizes = defaultdict(list), Counter()
    for shard, position, text in assignments:
        positions[shard].append(position)
        sizes[shard] += len((text or "").encode()) + 1
    assert set(sizes) == set(range(num_shards)) and max(sizes.values()) < 1.02 * min(
        sizes.values()
    )
    assert all(
        sorted(shard_positions) == list(range(len(shard_positions)))
        for shard_positions in positions.values()
    )


def test_shard_assignments_on_sample_dataset(spark, small_shop):
    texts = dict(
        collect_rows(
            read_table(spark, small_shop, "documents").select("doc_id", "text")
        )
    )
    result = shard_assignments(spark, small_shop)
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "Arrow", "RDD")
    )
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        data = texts[row.doc_id].encode()
        assert (
            row[1:4] == (len(data) + 1, zlib.crc32(data), "bytes")
            and row.grown_shard is None
        )
    assert_shards_balanced_and_contiguous(
        [(row.shard, row.slot, texts[row.doc_id]) for row in rows], 16
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_shards_stay_balanced_with_skew_and_edge_cases(spark, folder):
    rows = ROWS + [
        (10_000 + n, text)
        for n in range(2_000)
        for text in (generate_text("hot", 30), None)
    ]
    rows += [
        (None, ""),
        (None, None),
        (5, generate_text("long", 8_000)),
        ROWS[0],
        ROWS[0],
    ]
    docs = make_df_with_colliding_columns(spark, DOCS_SCHEMA, rows)
    actual = check_and_drop_colliding_columns(
        Sharding(spark, folder).rebalance(docs, 8).assign(docs)
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert_shards_balanced_and_contiguous(
        [(row["shard"], row["position"], row["text"]) for row in actual], 8
    )
    assert max(Counter(row["virtual_slot"] for row in actual).values()) < 20


def test_rebalance_reassigns_few_slots_and_retains_previous_versions(spark, folder):
    docs = make_df(spark, DOCS_SCHEMA, ROWS)
    slot_maps = [
        Sharding(spark, f"{folder}/map").rebalance(docs, num_shards)
        for num_shards in (8, 8, 9, 7)
    ]
    assert [slot_map.version for slot_map in slot_maps] == [0, 1, 2, 3] and slot_maps[
        0
    ].owners == slot_maps[1].owners
    new_owners = [
        new for old, new in zip(slot_maps[1].owners, slot_maps[2].owners) if old != new
    ]
    before, after = (
        dict(collect_rows(slot_map.assign(docs).select("doc_id", "shard")))
        for slot_map in slot_maps[1:3]
    )
    moved_ids = [doc_id for doc_id in before if before[doc_id] != after[doc_id]]
    assert (
        new_owners
        and {after[doc_id] for doc_id in moved_ids} == {8}
        and len(moved_ids) < len(ROWS) / 8
    )
    assert Sharding(spark, f"{folder}/map").load(1) == slot_maps[1]

    slot_maps[3].write(docs, f"{folder}/shards")
    output_df = spark.read.parquet(f"{folder}/shards").select(
        "shard", "position", "text"
    )
    assert_shards_balanced_and_contiguous(collect_rows(output_df), 7)


def test_empty_input(spark, folder):
    docs = make_df(spark, DOCS_SCHEMA, [])
    sharding = Sharding(spark, folder, slots=64)
    with pytest.raises(MissingInputError):
        sharding.load()
    slot_map = sharding.rebalance(docs, 4)
    assert Counter(slot_map.owners) == dict.fromkeys(range(4), 16)
    assert slot_map.assign(docs).isEmpty()
