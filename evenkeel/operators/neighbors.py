"""Distributed k-nearest-neighbour search within each class, without an all-pairs comparison.

1. Identical vectors are deduplicated into one *site*, so many duplicates cost no more than a single row.
2. A k-d tree, built from a bounded sample, partitions each class into *cells*. A cell that is too large for one task
   is split recursively on the executors, using a tree of its own. A cell that is not split further is a *block*.
3. Every site searches its own block. That bounds its search radius (``reach``): how far away a better neighbour
   could still be.
4. It then probes only the blocks whose bounding box is within that radius, and the candidates are merged.

Sampling affects only load balancing. Bounding boxes are computed from all rows, so the result is exact.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.functions.draws import uniform, uniform_index
from evenkeel.functions.vectors import as_array
from evenkeel.kernels import nearest as kernel
from evenkeel.operators.skew import BROADCAST_BYTES, skew_aware_left_join
from evenkeel.runtime import collect_bounded, materialize, create_small_df

logger = logging.getLogger(__name__)

NEIGHBORS = 5
MAX_CLASSES = 100_000
# Target recall for approximate searches.
APPROXIMATE_RECALL = 0.95

BLOCK_BYTES = 64 * 2**20
SAMPLE_BYTES = 32 * 2**20
MIN_CELL_ROWS = 512
SAMPLE_ROWS_PER_CELL = 128
MIN_SAMPLE_ROWS_PER_CELL = 16
# Approximate maximum fan-out when splitting an oversized cell. The parts are split again if needed.
MAX_PARTS = 32
# Approximate number of sites sampled to measure recall.
CALIBRATION_VECTORS = 2000
# A cell's load is estimated from about this many sites per full salt bucket (lane), accurate to a few percent.
SAMPLE_ROWS_PER_LANE = 1024
UNLIMITED_PROBES = 2**31 - 1
# Upper bound on the row size of a table with one row per cell.
CELL_ROW_BYTES = 128

# Duplicate vectors are identified by a 128-bit hash, which is far cheaper to sort by than the vectors themselves.
_FINGERPRINT_COLUMNS = ["label", "hash_a", "hash_b"]
_CELL_KEY_COLUMNS = ["label", "cell"]


def count_by_label(examples_df: DataFrame) -> dict[int, int]:
    """Count the examples for each non-null ``label``."""
    labelled_df = examples_df.where(F.col("label").isNotNull())
    return dict(
        collect_bounded(
            labelled_df.groupBy(F.col("label").cast("bigint")).count(),
            MAX_CLASSES,
            "classes",
        )
    )


def nearest_neighbors(
    examples_df: DataFrame, k: int = NEIGHBORS, recall: float = 1.0
) -> DataFrame:
    """Find each example's ``k`` nearest neighbours with the same label, or all other examples in a smaller class.

    ``examples_df`` has a unique ``example_id``, an integer ``label`` and finite ``features`` of equal length. Returns
    ``label``, ``example_id`` and ``neighbors``: an array of ``neighbor_id`` and Euclidean ``distance``, nearest first.
    Squared distances are compared at nine decimal places, and ties are broken by lowest id.

    With a ``recall`` below 1, each vector probes only its nearest few blocks: enough to find that fraction of the true
    neighbours, as measured by an exact search on a sample of the vectors.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1.")
    points_df = examples_df.select(
        F.col("label").cast("bigint"),
        F.col("example_id").cast("bigint"),
        as_array(examples_df, "features").alias("features"),
    ).withColumns(
        {
            "hash_a": F.xxhash64("features"),
            "hash_b": F.xxhash64(F.lit("second half"), "features"),
        }
    )
    # Duplicates share one neighbour list, so fetch one extra entry to allow for removing the self-match.
    results_df = _search_distinct_vectors(
        _deduplicate_vectors(points_df, k + 1), k + 1, recall
    )
    without_self = f"slice(filter(nearest, each -> each.id != example_id), 1, {k})"
    neighbors = f"transform({without_self}, each -> named_struct('neighbor_id', each.id, 'distance', sqrt(each.squared)))"
    return _expand_duplicates(points_df, results_df).selectExpr(
        "label", "example_id", f"{neighbors} AS neighbors"
    )


def neighbors_in_subset(
    neighbors_df: DataFrame, in_subset: Callable[[Column], Column], k: int = NEIGHBORS
) -> DataFrame:
    """Derive ``nearest_neighbors`` among the ids matching ``in_subset`` from an exact search with a larger ``k``.

    Examples with fewer than ``k`` remaining neighbours are dropped, since only a new search can find the rest.
    """
    nearest = F.slice(
        F.filter("neighbors", lambda neighbor: in_subset(neighbor["neighbor_id"])), 1, k
    )
    subset_df = materialize(
        neighbors_df.where(in_subset(F.col("example_id"))).withColumn(
            "neighbors", nearest
        )
    )
    return subset_df.where(F.size("neighbors") == k)


def neighbor_pairs(neighbors_df: DataFrame) -> DataFrame:
    """Explode the output of ``nearest_neighbors`` to one row per ``example_id`` and 1-based ``neighbor_rank``."""
    exploded_df = neighbors_df.select(
        "example_id", F.posexplode("neighbors").alias("position", "neighbor")
    )
    return exploded_df.select(
        "example_id", (F.col("position") + 1).alias("neighbor_rank"), "neighbor.*"
    )


def _deduplicate_vectors(points_df: DataFrame, k: int) -> DataFrame:
    """Return one row per distinct vector with its ``k`` lowest ``ids``. Higher ids can never be selected as neighbours.

    Spark also applies the row number limit before the shuffle, so a vector's duplicates do not overload one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_FINGERPRINT_COLUMNS).orderBy("example_id")
    )
    return materialize(
        points_df.withColumn("copy_no", row_number)
        .where(F.col("copy_no") <= k + 1)
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.min("example_id").alias("site"),
            F.slice(F.sort_array(F.collect_list("example_id")), 1, k).alias("ids"),
            (F.count("*") > k).alias("has_more"),
            F.first("features").alias("features"),
        )
    )


def _expand_duplicates(points_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Propagate each site's ``nearest`` to all of its duplicates. Only those not listed in ``ids`` need a join."""
    listed_df = results_df.select(
        "label", F.explode("ids").alias("example_id"), "nearest"
    )
    truncated_df = results_df.where("has_more").select(
        *_FINGERPRINT_COLUMNS, F.array_max("ids").alias("last_listed"), "nearest"
    )
    joined_df = skew_aware_left_join(
        points_df.drop("features"),
        truncated_df,
        _FINGERPRINT_COLUMNS,
        row_key=F.col("example_id"),
    )
    return listed_df.unionByName(
        joined_df.where("example_id > last_listed").select(*listed_df.columns)
    )


def _search_distinct_vectors(sites_df: DataFrame, k: int, recall: float) -> DataFrame:
    """Replace each site's vector with its ``k`` ``nearest`` ids."""
    index = _Index.build(sites_df, k)
    max_probes = index.visits_needed(recall) if recall < 1 else UNLIMITED_PROBES
    # A missed neighbour would affect every duplicate, so the few heavily duplicated vectors always get an exact search.
    queries_df = index.sites.withColumn(
        "max_visits", F.when(F.col("has_more"), UNLIMITED_PROBES).otherwise(max_probes)
    )
    site_metadata = F.struct(*_FINGERPRINT_COLUMNS, "ids", "has_more").alias("about")
    return materialize(
        index.sites.select("site", "nearest", site_metadata)
        .unionByName(index.visit(queries_df), allowMissingColumns=True)
        .groupBy("site")
        .agg(
            F.first("about", ignorenulls=True).alias("about"),
            F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, k).alias(
                "nearest"
            ),
        )
        .select("about.*", "nearest")
    )


@dataclass(frozen=True)
class _TaskPartitioner:
    """Partitions work into tasks for at most ``n_cells`` cells that hold ``n_sites`` sites in total."""

    n_sites: int
    n_cells: int
    block_rows: int

    def count(self) -> int:
        """Return the number of partitions: one per block, except that very small blocks share one."""
        return 1 + min(
            self.n_cells + self.n_sites // self.block_rows,
            self.n_sites // MIN_CELL_ROWS,
        )

    def sample(self, sites_df: DataFrame) -> DataFrame:
        """Sample the sites used to estimate each cell's load."""
        return sites_df.where(
            uniform("demand", "site") * self.block_rows < SAMPLE_ROWS_PER_LANE
        )

    def meet(
        self,
        sites_df: DataFrame,
        cell_data_df: DataFrame,
        func: Callable,
        schema: str,
        sample_df: DataFrame | None = None,
    ) -> DataFrame:
        """Cogroup ``sites_df`` and ``cell_data_df`` by cell and apply ``func`` to each group.

        Hot cells are salted: their data is replicated across salt buckets (``lane``), so that no task gets more than
        about one block of sites. The bucket count is estimated from a sample of the sites, which callers can pass as
        ``sample_df`` if they can compute it more cheaply. A cell missing from the sample gets one bucket.
        """
        n_salts = (
            F.ceil(F.count("*") / min(self.block_rows, SAMPLE_ROWS_PER_LANE))
            .cast("int")
            .alias("lanes")
        )
        salt_counts_df = (
            (self.sample(sites_df) if sample_df is None else sample_df)
            .groupBy(*_CELL_KEY_COLUMNS)
            .agg(n_salts)
        )
        if self.n_cells * CELL_ROW_BYTES <= BROADCAST_BYTES:
            salt_counts_df = F.broadcast(salt_counts_df)
        left_df, right_df = (
            df.join(salt_counts_df, _CELL_KEY_COLUMNS, "left").fillna(1, ["lanes"])
            for df in (sites_df, cell_data_df)
        )
        salted_df = left_df.withColumn(
            "lane", uniform_index(F.col("lanes"), "lane", "site")
        )
        # Both sides derive from the same DataFrame. New aliases avoid ambiguous column references.
        replicated_df = right_df.select(
            *[F.col(name).alias(name) for name in cell_data_df.columns],
            F.expr("explode(sequence(0, lanes - 1)) AS lane"),
        )
        salted_keys = [*_CELL_KEY_COLUMNS, "lane"]
        left, right = (
            df.repartition(self.count(), *salted_keys).groupBy(*salted_keys)
            for df in (salted_df.drop("lanes"), replicated_df)
        )
        empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

        def apply_if_nonempty(sites: pa.Table, cell_data: pa.Table) -> pa.Table:
            return func(sites, cell_data) if len(sites) else empty_result

        return left.cogroup(right).applyInArrow(apply_if_nonempty, schema)


@dataclass(frozen=True)
class _Index:
    """Spatial index of ``sites`` with block-local neighbours, per-class ``trees`` and per-level boxes of ``parts``."""

    sites: DataFrame
    trees: Mapping[int, kernel.BoxTree]
    parts: Sequence[DataFrame]
    tasks: _TaskPartitioner
    k: int

    @classmethod
    def build(cls, sites_df: DataFrame, k: int) -> "_Index":
        shapes = collect_bounded(
            sites_df.groupBy("label", F.array_size("features")).count(),
            MAX_CLASSES,
            "classes",
        )
        widths = {width for _, width, _ in shapes} or {1}
        if (
            len(widths) > 1
            or not all(widths)
            or any(label is None for label, _, _ in shapes)
        ):
            raise ValueError(
                "Every example needs a label and a non-empty vector, all vectors of the same length."
            )
        row_bytes = 8 * widths.pop()
        block_rows = max(BLOCK_BYTES // row_bytes, MAX_PARTS)
        trees = _build_class_trees(
            sites_df,
            {label: size for label, _, size in shapes},
            block_rows,
            SAMPLE_BYTES // row_bytes,
        )

        assigned_df = sites_df.mapInArrow(
            partial(kernel.locate, trees), f"{sites_df.schema.toDDL()}, cell string"
        )
        blocks_df, boxes_by_level, partitioner = _split_large_cells(
            assigned_df, _measure_cells(assigned_df, trees), block_rows
        )
        local_results_df = (
            blocks_df.repartition(partitioner.count(), *_CELL_KEY_COLUMNS)
            .groupBy(*_CELL_KEY_COLUMNS)
            .applyInArrow(
                lambda block: kernel.search_local_block(k, block),
                f"{blocks_df.schema.toDDL()}, nearest {kernel.NEAREST_TYPE}, reach double",
            )
        )
        return cls(materialize(local_results_df), trees, boxes_by_level, partitioner, k)

    def probe(self, queries_df: DataFrame) -> DataFrame:
        """Pair each site with the nearest cells of its class's tree within its search radius, including its own."""
        input_df = queries_df.selectExpr(
            "label", "site", "features", "reach", "max_visits", "cell AS home"
        )
        output_schema = (
            f"{input_df.schema.toDDL()}, cell string, gap double, visit_no int"
        )
        return input_df.mapInArrow(partial(kernel.probe, self.trees), output_schema)

    def visitors(self, queries_df: DataFrame) -> DataFrame:
        """Pair each site with the other blocks within its search radius, limited to the ``max_visits`` nearest.

        ``visit_no`` is the smallest ``max_visits`` at which the site would still probe that block.
        """
        probes_df = self.probe(queries_df)
        parts_schema = f"{probes_df.drop('cell', 'gap').schema.toDDL()}, parts array<struct<cell: string, gap: double>>"
        rank = (
            F.row_number().over(Window.partitionBy("site").orderBy("gap", "cell")) - 1
        )
        for boxes_df in self.parts:
            joined_df = skew_aware_left_join(
                probes_df,
                boxes_df.groupBy(*_CELL_KEY_COLUMNS).count(),
                _CELL_KEY_COLUMNS,
                F.col("site"),
            )
            leaf_df, parent_df = (
                joined_df.where(f"count IS {condition}").drop("count")
                for condition in ("NULL", "NOT NULL")
            )
            child_df = self.tasks.meet(
                parent_df, boxes_df, kernel.probe_parts, parts_schema
            ).select("*", F.inline("parts"))
            ranked_df = leaf_df.unionByName(child_df.drop("parts")).withColumn(
                "visit_no", F.greatest("visit_no", rank)
            )
            probes_df = materialize(ranked_df.where("visit_no <= max_visits"))
        return probes_df.where("cell != home")

    def visit(self, queries_df: DataFrame) -> DataFrame:
        """Search the blocks selected by ``visitors``. Returns ``site``, ``visit_no`` and the ``nearest`` candidates."""
        blocks_df = self.sites.select(*_CELL_KEY_COLUMNS, "ids", "features")
        nearest_field = f"nearest {kernel.NEAREST_TYPE}"
        search = partial(kernel.search_away, self.k)
        # Probes are materialized only if cells were split. Otherwise, sampling them would probe for every site twice.
        sample_df = (
            None
            if self.parts
            else self.probe(self.tasks.sample(queries_df)).where("cell != home")
        )
        return self.tasks.meet(
            self.visitors(queries_df),
            blocks_df,
            search,
            f"site bigint, visit_no int, {nearest_field}",
            sample_df,
        )

    def visits_needed(self, recall: float) -> int:
        """Estimate how many other blocks a site must probe to achieve ``recall``, using an exact search on a sample."""
        is_sampled = (
            uniform("calibration", "site") * self.tasks.n_sites < CALIBRATION_VECTORS
        )
        sample_df = self.sites.where(is_sampled).withColumn(
            "max_visits", F.lit(UNLIMITED_PROBES)
        )
        candidates_df = sample_df.select(
            "site", F.lit(0).alias("visit_no"), "nearest"
        ).unionByName(self.visit(sample_df))
        probe_quantile = (
            candidates_df.select("site", "visit_no", F.inline("nearest"))
            .where("id != site")
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("site").orderBy("key", "visit_no")
                ),
            )
            .where(F.col("place") < self.k)
            .agg(F.percentile("visit_no", recall))
            .first()[0]
        )
        max_probes = math.ceil(probe_quantile or 0)
        logger.info(
            "A recall of %g takes up to %d visits per vector", recall, max_probes
        )
        return max_probes


def _split_large_cells(
    assigned_df: DataFrame, cell_sizes: Mapping[tuple[int, str], int], block_rows: int
) -> tuple[DataFrame, list[DataFrame], _TaskPartitioner]:
    """Split cells until each fits in one task.

    Returns the sites assigned to their blocks, each level's bounding boxes, and the task partitioner.
    """
    partitioner = _TaskPartitioner(
        sum(cell_sizes.values()), len(cell_sizes), block_rows
    )
    max_size = max(cell_sizes.values(), default=0)
    cells = [(*cell, size) for cell, size in cell_sizes.items()]
    cells = create_small_df(
        assigned_df.sparkSession, cells, "label bigint, cell string, size bigint"
    )
    leaf_dfs = []
    boxes_by_level = []
    while max_size > block_rows:
        joined_df = skew_aware_left_join(
            assigned_df,
            cells.where(F.col("size") > block_rows),
            _CELL_KEY_COLUMNS,
            F.col("site"),
        )
        leaf_dfs.append(joined_df.where("size IS NULL").drop("size"))
        oversized_df = joined_df.where("size IS NOT NULL")
        sample_df = oversized_df.where(
            uniform(f"parts {len(boxes_by_level)}", "site") * F.col("size") < block_rows
        )
        n_parts = F.least(2 * F.col("size") / block_rows, F.lit(MAX_PARTS)).alias(
            "n_parts"
        )
        split_plans = sample_df.select(
            *_CELL_KEY_COLUMNS, "site", "features", n_parts
        ).groupBy(*_CELL_KEY_COLUMNS)
        split_plans = materialize(
            split_plans.applyInArrow(
                kernel.plan_parts, "label bigint, cell string, cuts string"
            )
        )
        assigned_df = materialize(
            partitioner.meet(
                oversized_df.drop("size"),
                split_plans,
                kernel.move_to_parts,
                assigned_df.schema.toDDL(),
            )
        )

        boxes_df = materialize(_compute_bounding_boxes(assigned_df))
        parent_cell = F.regexp_replace("cell", r"/\d+$", "").alias("cell")
        boxes_by_level.append(
            boxes_df.select(
                "label", parent_cell, F.col("cell").alias("part"), "low", "high"
            )
        )
        cells, (n_new_cells, new_max_size) = (
            boxes_df.select(*_CELL_KEY_COLUMNS, "size"),
            boxes_df.selectExpr("count(*)", "max(size)").first(),
        )
        if new_max_size == max_size:
            raise ValueError("Vectors must be finite.")
        partitioner = _TaskPartitioner(
            partitioner.n_sites, partitioner.n_cells + n_new_cells, block_rows
        )
        max_size = new_max_size
    return (
        reduce(DataFrame.unionByName, leaf_dfs, assigned_df),
        boxes_by_level,
        partitioner,
    )


def _build_class_trees(
    sites_df: DataFrame,
    class_sizes: Mapping[int, int],
    block_rows: int,
    sample_rows: int,
) -> dict[int, kernel.BoxTree]:
    """Build a k-d tree for each class larger than one cell, from a sample of at most about ``sample_rows`` vectors.

    Small cells need more probes and large cells take longer to search, so both cell size and count grow with sqrt(n).
    """
    n_sites = sum(class_sizes.values())
    cell_rows = min(max(16 * math.sqrt(n_sites), MIN_CELL_ROWS), block_rows / 2)
    large_classes = [label for label, size in class_sizes.items() if size > cell_rows]
    if not large_classes:
        return {}
    fraction = min(SAMPLE_ROWS_PER_CELL / cell_rows, sample_rows / n_sites, 1.0)
    sample_df = sites_df.where(
        F.col("label").isin(large_classes) & (uniform("tree sample", "site") < fraction)
    )
    sample_table = (
        sample_df.select("label", "site", "features").toArrow().sort_by("site")
    )
    return kernel.build_trees(
        sample_table, max(cell_rows * fraction, MIN_SAMPLE_ROWS_PER_CELL)
    )


def _compute_bounding_boxes(assigned_df: DataFrame) -> DataFrame:
    """Compute each cell's ``size`` and the ``low`` and ``high`` corners of its bounding box."""
    summary = Summarizer.metrics("min", "max", "count").summary(
        array_to_vector(F.col("features"))
    )
    corners = vector_to_array(F.col("box.min")).alias("low"), vector_to_array(
        F.col("box.max")
    ).alias("high")
    return (
        assigned_df.groupBy(*_CELL_KEY_COLUMNS)
        .agg(summary.alias("box"))
        .select(*_CELL_KEY_COLUMNS, F.col("box.count").alias("size"), *corners)
    )


def _measure_cells(
    assigned_df: DataFrame, trees: Mapping[int, kernel.BoxTree]
) -> dict[tuple[int, str], int]:
    """Update the trees' bounding boxes in place to cover all sites, and return the site count per label and cell.

    The number of cells collected to the driver is at most the number of sampled rows plus the number of classes.
    """
    corners = F.when(F.col("label").isin(*trees), F.array("low", "high"))
    cells = (
        _compute_bounding_boxes(assigned_df)
        .select(*_CELL_KEY_COLUMNS, "size", corners)
        .collect()
    )
    boxes: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
    for label, cell, _, box in cells:
        boxes[label][int(cell)] = np.array(box)
    for label, tree in trees.items():
        tree.enclose(boxes[label])
    return {(label, cell): size for label, cell, size, _ in cells}
