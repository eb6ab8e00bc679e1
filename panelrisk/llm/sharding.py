"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., 2016).

Each shard has a preference list, a permutation of the slots in a prime-sized table. Shards claim their next free slot
round-robin, so their slot counts differ by at most one. Preferences depend only on the shard id, so adding or removing
a shard remaps few keys other than those it gains or loses.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from panelrisk.functions.sql import quote

# Limit the size of the lookup table because it is broadcast.
MAX_SLOTS = 2_000_000


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. The slot count is prime, so any stride visits every slot."""
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in (0, 1)
    )
    stride = stride % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def build_lookup_table(shards: int | Iterable[int], slots: int = 65_537) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count, or shard ids in any order."""
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}.")
    if not 0 < len(shard_ids) <= slots:
        raise ValueError("There must be at least one shard, and a slot for each.")
    slot_to_shard: list[int | None] = [None] * slots
    for shard, preferences in islice(
        cycle((shard, _slot_permutation(shard, slots)) for shard in shard_ids), slots
    ):
        slot_to_shard[
            next(slot for slot in preferences if slot_to_shard[slot] is None)
        ] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame, shards: int | Iterable[int], key: str = "doc_id", slots: int = 65_537
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on the key, so rows with the same key, including null, go to the same shard.
    Other columns have no effect, and empty input gives empty output. Using 100 slots per shard keeps the
    shards' slot counts within 1% of each other.
    """
    slot_to_shard = pa.array(build_lookup_table(shards, slots), pa.int32())
    lookup = df.sparkSession.createDataFrame(
        pa.table({"slot": pa.array(range(slots), pa.int32()), "shard": slot_to_shard})
    )
    with_slots = df.withColumn(
        "slot", pmod(xxhash64(key), lit(slots)).cast("int")
    ).drop("shard")
    return with_slots.join(broadcast(lookup), "slot").select(
        *map(quote, with_slots.columns), "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new directory as Parquet partitioned by ``shard``, and return the data read back.

    Shards too large for one task are split across several.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
