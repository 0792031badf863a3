"""Sharding on a consistent-hash ring with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on the ring. A key maps to the next node clockwise, skipping nodes whose shards are
full. All keys in an arc share the same probe sequence, so overflow is computed from per-arc row counts alone. Each row
is then assigned by its rank within its arc.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform
from evenkeel.functions.quoting import column, array_literal
from evenkeel.llm.corpus import drop_null_doc_ids, literal_table
from evenkeel.operators.ordering import BAND, uniform_band, with_rank
from evenkeel.runtime import collect_bounded

PLACEMENT_COLUMNS = ("shard", "slot", "hops")
ALLOCATION_SCHEMA = (
    "arc int, first_rank bigint, n_rows bigint, shard int, first_slot bigint, hops int"
)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    key: str = "doc_id",
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add each document's ``shard``, its ``slot`` in the shard (contiguous from 0) and ``hops`` (full nodes skipped).

    Each shard is capped at ``1 + slack`` times the mean row count, rounded up. With no slack, shard sizes differ by at
    most one. More slack lets more rows stay on their primary node when shards or rows are added.

    Edge cases: a null ``key`` is treated as a regular key, and a hot key overflows like any full arc. Duplicate rows
    each get a slot. Input columns named ``shard``, ``slot`` or ``hops`` are replaced; all others pass through.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "A ring needs at least one shard and one virtual node, and no negative slack."
        )
    node_positions, node_shards = zip(
        *build_hash_ring(n_shards, virtual_nodes), strict=True
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in PLACEMENT_COLUMNS
    ]
    rows = drop_null_doc_ids(docs).select(
        F.struct(*map(column, passthrough_cols)).alias("row"),
        _ring_successor_index(F.xxhash64(column(key)), node_positions).alias("arc"),
        uniform("shard priority", F.col("doc_id")).alias("priority"),
    )
    arc_counts = dict(
        collect_bounded(rows.groupBy("arc").count(), len(node_positions), "arcs")
    )
    n_rows = sum(arc_counts.values())
    base_capacity, remainder = divmod(n_rows + math.floor(n_rows * slack), n_shards)
    capacities = [base_capacity + (shard < remainder) for shard in range(n_shards)]
    allocations = literal_table(
        docs.sparkSession,
        allocate_with_bounded_loads(node_shards, arc_counts, capacities),
        ALLOCATION_SCHEMA,
    )

    banded = rows.withColumn(
        BAND, uniform_band(F.col("priority"), max(arc_counts.values(), default=0))
    )
    offset = F.col("rank") - F.col("first_rank")
    return (
        with_rank(banded, ["arc"], [F.col("priority"), F.col("row.doc_id")])
        .join(F.broadcast(allocations), "arc")
        .filter((offset >= 0) & (offset < F.col("n_rows")))
        .select("row.*", "shard", (F.col("first_slot") + offset).alias("slot"), "hops")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Multiple tasks write each shard, and file name order matches slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the virtual nodes as sorted ``(position, shard)`` pairs. Adding a shard does not move existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def allocate_with_bounded_loads(
    node_shards: Sequence[int], arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> Iterator[tuple]:
    """Yield arc-to-shard allocations as ``ALLOCATION_SCHEMA`` rows. Output size scales with the ring, not the data.

    In each iteration, unassigned rows advance by one node. If demand exceeds a shard's remaining capacity, that
    capacity is split proportionally among the requesting arcs.
    """
    pending, shard_loads = dict(sorted(arc_counts.items())), [0] * len(capacities)
    for hops in count():
        arcs_by_shard = defaultdict(list)
        for arc in pending:
            arcs_by_shard[node_shards[(arc + hops) % len(node_shards)]].append(arc)
        if not arcs_by_shard:
            return
        for shard, arcs in arcs_by_shard.items():
            demand = sum(pending[arc] for arc in arcs)
            for arc in arcs:
                requested = pending[arc]
                allocated = (
                    requested
                    * min(demand, capacities[shard] - shard_loads[shard])
                    // demand
                )
                if allocated:
                    yield arc, arc_counts[
                        arc
                    ] - requested, allocated, shard, shard_loads[shard], hops
                demand -= requested
                shard_loads[shard] += allocated
                pending[arc] -= allocated
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}


def _ring_successor_index(position: Column, node_positions: Sequence[int]) -> Column:
    """Binary search for the index of the first node at or after ``position``, wrapping around at the end."""
    sorted_positions = F.expr(array_literal(node_positions, "bigint"))
    strides = F.lit(
        [2**power for power in reversed(range(len(node_positions).bit_length()))]
    )

    # Store the position in the accumulator so the hash is computed once. Spark's planner can also fail on a lambda
    # that references an outer column below a union.
    def advance(acc: Column, stride: Column) -> Column:
        next_index = acc["passed"] + stride
        can_advance = F.get(sorted_positions, next_index - 1) < acc["position"]
        return F.when(can_advance, acc.withField("passed", next_index)).otherwise(acc)

    initial_state = F.struct(position.alias("position"), F.lit(0).alias("passed"))
    return F.coalesce(
        F.aggregate(strides, initial_state, advance)["passed"] % len(node_positions),
        F.lit(0),
    )
