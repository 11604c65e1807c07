"""Shard a corpus through fixed virtual slots, using only built-in Spark functions.

Each record has a stable hash assignment to one of thousands of slots. A small persisted map
assigns slots to shards so that the shards are balanced by size in bytes. Rebalancing writes a new
version of the map with a few entries changed, and only the records in those slots move.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    from_json,
    get,
    length,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from clicksieve.errors import MissingInputError
from clicksieve.llm.corpus import read_table, text_bytes, unpack_row, pack_row
from clicksieve.scratch import ensure_materialised, new_scratch_path
from clicksieve.sources.tables import FolderTable


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map.

    Attributes:
        owners: The shard assigned to each slot.
        spread: The overloaded slots. Records are hashed by text, so identical texts share a slot,
            but those that hash to one of these slots are rehashed by text and id.
    """

    version: int
    owners: tuple[int, ...]
    spread: frozenset[int] = frozenset()

    @property
    def slot(self) -> Column:
        """The virtual slot of a row with `doc_id` and `text`, either of which may be null."""
        by_text, by_record = (
            pmod(xxhash64(*key), lit(len(self.owners))).cast("int")
            for key in (["text"], ["text", col("doc_id").cast("bigint")])
        )
        return when(by_text.isin(*self.spread), by_record).otherwise(by_text)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add `virtual_slot`, `shard` and the zero-based `position` within the shard.

        Positions are unique per shard, and rows with the same id and text get consecutive ones.
        Rows are numbered per slot to avoid processing a whole shard in a single task.
        """
        slotted = ensure_materialised(docs, "documents").select(
            pack_row(), "doc_id", xxhash64("text").alias("tag"), self.slot.alias("slot")
        )
        counts = slotted.groupBy("slot").count()
        counts = counts.withColumn("shard", get(_array_literal(self.owners), "slot"))
        running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("slot"))
        offsets = counts.select(
            "slot", "shard", (running_total - col("count")).alias("offset")
        )
        row_number = F.row_number().over(
            Window.partitionBy("slot").orderBy("doc_id", "tag")
        )
        # The offsets are safe to broadcast because they have at most one row per slot.
        joined = slotted.withColumn("number", row_number).join(
            broadcast(offsets), "slot"
        )
        position = col("offset") + col("number") - 1
        return unpack_row(
            joined, virtual_slot=col("slot"), shard=col("shard"), position=position
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write the output of `assign` to a new directory as Parquet, partitioned by shard."""
        self.assign(docs).write.partitionBy("shard").parquet(path)


class Sharding:
    """A versioned slot map stored at `path`. The first version fixes the number of `slots`."""

    def __init__(self, spark: SparkSession, path: str, slots: int = 4096):
        self._table = FolderTable(spark, path, "slot int, shard int, is_spread boolean")
        self._slots = slots

    def load(self, version: int | None = None) -> SlotMap:
        """Load a version, by default the latest. Raise `MissingInputError` if it does not exist."""
        versions = list(map(int, self._table.deliveries()))
        version = max(versions, default=0) if version is None else version
        if version not in versions:
            raise MissingInputError(
                f"There is no version {version} at {self._table.path}"
            )
        entries = sorted(self._table.read_delivery(str(version)).collect())
        rehashed_slots = frozenset(entry.slot for entry in entries if entry.is_spread)
        return SlotMap(version, tuple(entry.shard for entry in entries), rehashed_slots)

    def rebalance(
        self, docs: DataFrame, shards: int, tolerance: float = 0.005
    ) -> SlotMap:
        """Write and return a new version that balances `docs` across the given number of shards.

        A row's size is its UTF-8 byte length plus 1, so null and empty texts count too. Slots are
        moved until shard sizes differ by at most `tolerance` times their mean, or no move improves
        the balance. Rows with the same id and text always share a shard. Empty slots are assigned
        round-robin.
        """
        if self._table.deliveries():
            current = self.load()
        else:
            current = SlotMap(version=-1, owners=(shards,) * self._slots)
        if not 0 < shards <= len(current.owners):
            raise ValueError(f"There can be 1 to {len(current.owners)} shards")
        loads = _slot_loads(docs, current)
        if overloaded := _find_overloaded_slots(loads, shards) - current.spread:
            current = replace(current, spread=current.spread | overloaded)
            loads = _slot_loads(docs, current)
        sizes = {slot: size for slot, size, _ in loads}
        owners = _rebalance_slots(current.owners, sizes, shards, tolerance)
        updated = SlotMap(current.version + 1, owners, current.spread)

        entries = posexplode(_array_literal(owners)).alias("slot", "shard")
        is_rehashed = col("slot").isin(*updated.spread)
        map_df = self._table.spark.range(1, numPartitions=1).select(entries)
        self._table.replace(
            map_df.withColumn("is_spread", is_rehashed), str(updated.version)
        )
        return updated


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the documents to 16 size-balanced shards; `slot` is the position within the shard."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "text",
        _row_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    slot_map = Sharding(spark, new_scratch_path(spark, "slot-map")).rebalance(
        docs, shards=16
    )
    return slot_map.assign(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def _row_size() -> Column:
    return length(text_bytes()).cast("bigint") + 1


def _array_literal(values: Sequence[int]) -> Column:
    """Build a single array constant; `lit` on a list would create one expression per element."""
    return from_json(lit(json.dumps(values)), "array<int>")


def _slot_loads(docs: DataFrame, slot_map: SlotMap) -> list[tuple[int, int, int]]:
    """Return (slot, size in bytes, row count) for each non-empty slot."""
    return docs.groupBy(slot_map.slot).agg(F.sum(_row_size()), count("*")).collect()


def _find_overloaded_slots(
    loads: Sequence[tuple[int, int, int]], shards: int
) -> frozenset[int]:
    """Return the multi-row slots that hold more than half of an average shard's bytes or rows."""
    total_bytes, total_rows = (sum(load[column] for load in loads) for column in (1, 2))
    return frozenset(
        slot
        for slot, size, row_count in loads
        if row_count > 1
        and max(size / total_bytes, row_count / total_rows) > 0.5 / shards
    )


def _rebalance_slots(
    owners: Sequence[int], sizes: dict[int, int], shards: int, tolerance: float
) -> tuple[int, ...]:
    """Allocate unassigned slots, largest first, then move slots to the least loaded shard."""
    shard_slots = [[] for _ in range(shards)]
    loads = [0] * shards
    for slot in sorted(
        sizes, key=lambda slot: (owners[slot] >= shards, -sizes[slot], slot)
    ):
        shard = owners[slot] if owners[slot] < shards else loads.index(min(loads))
        shard_slots[shard].append(slot)
        loads[shard] += sizes[slot]

    mean = sum(loads) / shards
    while max(loads) - min(loads) > tolerance * mean:
        target = loads.index(min(loads))
        for source in sorted(range(shards), key=loads.__getitem__, reverse=True):
            gap = loads[source] - loads[target]
            if movable := [slot for slot in shard_slots[source] if sizes[slot] < gap]:
                break
        else:
            break
        ideal_size = min(loads[source] - mean, mean - loads[target])
        slot = min(movable, key=lambda slot: abs(sizes[slot] - ideal_size))
        shard_slots[source].remove(slot)
        shard_slots[target].append(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]

    assignments = {
        slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
    }
    return tuple(assignments.get(slot, slot % shards) for slot in range(len(owners)))
