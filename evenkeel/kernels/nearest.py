"""k-nearest-neighbour search within a block of vectors, and a k-d tree for selecting other blocks to probe."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sort neighbours by squared distance rounded to this many decimals, then by id, so float error does not break ties.
DECIMALS = 9
NEAREST_TYPE = "array<struct<key: double, id: bigint, squared: double>>"
_MAX_LEAF_ROWS = 512
# These limits keep working arrays at about 2 MB, so they fit in the per-core CPU cache.
_QUERY_BATCH_SIZE = 512
_MAX_BATCH_ELEMENTS = 2**18
# Queries probing a block are processed in chunks of this many elements, about 8 MB.
_MAX_PROBE_ELEMENTS = 2**20
# Maximum number of (vector, cell) pairs evaluated at once.
_MAX_BATCH_PAIRS = 2**21


class BoxTree:
    """A k-d tree that splits the highest-variance dimension at its mean, which separates one-hot 0s from 1s."""

    def __init__(self, cuts: dict[int, tuple[int, float, int, int]]) -> None:
        self.cuts = cuts
        self.boxes: dict[int, Sequence[np.ndarray]] = {}

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: float) -> "BoxTree":
        """Build a tree by splitting until each leaf has at most ``leaf_size`` points or only identical points."""
        cuts, stack = {}, [(0, points)]
        while stack:
            node, subset = stack.pop()
            if len(subset) <= leaf_size:
                continue
            low, high = subset.min(axis=0), subset.max(axis=0)
            if (low < high).any():
                dim = int(np.where(low < high, subset.var(axis=0), -1).argmax())
                threshold = float(
                    subset[:, dim]
                    .mean()
                    .clip(low[dim], np.nextafter(high[dim], -np.inf))
                )
                right_mask = subset[:, dim] > threshold
                left = 2 * len(cuts) + 1
                right = 2 * len(cuts) + 2
                cuts[node] = (dim, threshold, left, right)
                stack += [(left, subset[~right_mask]), (right, subset[right_mask])]
        return cls(cuts)

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty leaf with the row indices of the ``points`` assigned to it."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in self.cuts:
                dim, threshold, left, right = self.cuts[node]
                right_mask = points[rows, dim] > threshold
                stack += [(left, rows[~right_mask]), (right, rows[right_mask])]
            elif len(rows):
                yield node, rows

    def enclose(self, leaf_boxes: Mapping[int, Sequence[np.ndarray]]) -> None:
        """Set each leaf's (min, max) bounding box and compute the boxes of internal nodes bottom-up."""
        self.boxes = dict(leaf_boxes)
        for node, (_, _, left, right) in reversed(self.cuts.items()):
            lows, highs = zip(self.boxes[left], self.boxes[right])
            self.boxes[node] = (np.minimum(*lows), np.maximum(*highs))

    def within(
        self, points: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf with the indices of points in range of its bounding box and their squared distances to it.

        ``reach`` holds the squared search radii. It is re-read at every node, so callers may shrink it between leaves.
        """
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            sq_dists = _squared_box_distances(points, rows, *self.boxes[node])
            in_range = sq_dists <= reach[rows]
            if in_range.any() and node in self.cuts:
                stack += [(child, rows[in_range]) for child in self.cuts[node][2:]]
            elif in_range.any():
                yield node, rows[in_range], sq_dists[in_range]


class _TopKCandidates:
    """Track each query's current top ``k`` candidates and the squared search radius for finding better ones."""

    def __init__(self, queries: np.ndarray, reach: np.ndarray, k: int) -> None:
        self.queries = queries
        self.reach = reach.copy()
        self.k = k
        self.squared = np.full((len(queries), k), np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)

    def offer(self, rows: np.ndarray, points: np.ndarray, ids: np.ndarray) -> None:
        for start in range(0, len(rows), _QUERY_BATCH_SIZE):
            batch_rows = rows[start : start + _QUERY_BATCH_SIZE]
            query_idx, point_idx = self._screen(batch_rows, points)
            n_chunks = 1 + len(point_idx) * points.shape[1] // _MAX_BATCH_ELEMENTS
            pairs = zip(
                np.array_split(batch_rows[query_idx], n_chunks),
                np.array_split(point_idx, n_chunks),
            )
            sq_dists = np.concatenate(
                [
                    _squared_norms(self.queries[query] - points[point])
                    for query, point in pairs
                ]
            )
            self._merge(batch_rows[query_idx], sq_dists, ids[point_idx])

    def _screen(
        self, rows: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter (query, point) pairs for the top k. The matrix product is fast but inexact, hence the tolerance."""
        queries = self.queries[rows] - points[0]
        points = points - points[0]
        query_norms = _squared_norms(queries)
        point_norms = _squared_norms(points)
        estimates = queries @ (-2 * points.T)
        estimates += point_norms
        tolerance = 1e-12 * (query_norms + point_norms.max()) + 2 * 10.0**-DECIMALS
        limits = self.reach[rows] - query_norms + tolerance
        active_rows = np.flatnonzero(estimates.min(axis=1) <= limits)
        estimates = estimates[active_rows]
        limits = limits[active_rows]
        if len(points) > self.k:
            limits = np.minimum(
                limits,
                np.partition(estimates, self.k - 1)[:, self.k - 1]
                + tolerance[active_rows],
            )
        query_idx, point_idx = np.nonzero(estimates <= limits[:, None])
        return active_rows[query_idx], point_idx

    def _merge(self, rows: np.ndarray, sq_dists: np.ndarray, ids: np.ndarray) -> None:
        updated_rows = np.unique(rows)
        rows = np.append(rows, updated_rows.repeat(self.k))
        sq_dists = np.append(sq_dists, self.squared[updated_rows])
        ids = np.append(ids, self.ids[updated_rows])
        order = np.lexsort((ids, sq_dists.round(DECIMALS), rows))
        top_k_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(self.k)
        ]
        self.squared[updated_rows], self.ids[updated_rows] = (
            sq_dists[top_k_idx],
            ids[top_k_idx],
        )
        tie_bound = self.squared[updated_rows, -1] * (1 + 1e-12) + 2 * 10.0**-DECIMALS
        self.reach[updated_rows] = np.minimum(self.reach[updated_rows], tie_bound)

    def to_arrow(self) -> pa.Array:
        is_valid = np.isfinite(self.squared)
        fields = [
            self.squared[is_valid].round(DECIMALS),
            self.ids[is_valid],
            self.squared[is_valid],
        ]
        return _to_list_array(
            is_valid.sum(axis=1),
            pa.StructArray.from_arrays(fields, ["key", "id", "squared"]),
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_box_distances(
    points: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute squared distances from ``points[rows]`` to a bounding box, in chunks to avoid one large copy."""
    sq_dists = np.empty(len(rows))
    for start in range(0, len(rows), _QUERY_BATCH_SIZE):
        chunk = points[rows[start : start + _QUERY_BATCH_SIZE]]
        clipped = np.maximum(chunk, low)
        chunk -= np.minimum(clipped, high, out=clipped)
        sq_dists[start : start + len(chunk)] = _squared_norms(chunk)
    return sq_dists


def _to_list_array(lengths: Sequence[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _build_block_index(members: pa.Table) -> tuple[BoxTree, dict[int, tuple]]:
    """Build a k-d tree with one point per id in ``members``, and return it with each leaf's vectors and ids."""
    id_lists = members["ids"].combine_chunks()
    ids = id_lists.flatten().to_numpy()
    points = _to_matrix(members["features"])[id_lists.value_parent_indices().to_numpy()]
    tree = BoxTree.grow(points, _MAX_LEAF_ROWS)
    leaves = {leaf: (points[rows], ids[rows]) for leaf, rows in tree.leaves(points)}
    tree.enclose(
        {
            leaf: (vectors.min(axis=0), vectors.max(axis=0))
            for leaf, (vectors, _) in leaves.items()
        }
    )
    return tree, leaves


def _search_block(
    queries: np.ndarray,
    reach: np.ndarray,
    tree: BoxTree,
    leaves: Mapping[int, tuple],
    k: int,
) -> _TopKCandidates:
    """Find each query's ``k`` nearest neighbours in an indexed block, searching its own leaf, then others in range."""
    candidates = _TopKCandidates(queries, reach, k)
    query_leaves = np.empty(len(queries), int)
    for leaf, rows in tree.leaves(queries):
        query_leaves[rows] = leaf
        candidates.offer(rows, *leaves[leaf])
    for leaf, rows, _ in tree.within(queries, candidates.reach):
        candidates.offer(rows[query_leaves[rows] != leaf], *leaves[leaf])
    return candidates


def build_trees(sample: pa.Table, leaf_size: float) -> dict[int, BoxTree]:
    """Build a k-d tree for each label in the sample."""
    labels = sample["label"].to_numpy()
    vectors = sample["features"]
    return {
        label: BoxTree.grow(_to_matrix(vectors.filter(labels == label)), leaf_size)
        for label in set(labels.tolist())
    }


def _assign_leaves(tree: BoxTree, vectors: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(vectors), int)
    for leaf, rows in tree.leaves(vectors):
        leaves[rows] = leaf
    return leaves


def locate(
    trees: Mapping[int, BoxTree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``cell`` column with each vector's leaf id in its label's tree, or 0 if the label has no tree."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        vectors = _to_matrix(batch["features"])
        cells = np.zeros(len(labels), int)
        for label in trees.keys() & set(labels.tolist()):
            cells[labels == label] = _assign_leaves(
                trees[label], vectors[labels == label]
            )
        yield batch.append_column("cell", pa.array(cells).cast(pa.string()))


def plan_parts(sample: pa.Table) -> pa.Table:
    """Use a sample of a cell to compute the splits (``cuts``) that divide it into about ``n_parts`` subpartitions."""
    tree = BoxTree.grow(
        _to_matrix(sample.sort_by("site")["features"]),
        len(sample) / sample["n_parts"][0].as_py(),
    )
    return sample.select(["label", "cell"])[:1].append_column(
        "cuts", pa.array([json.dumps(list(tree.cuts.items()))])
    )


def move_to_parts(members: pa.Table, split_plan: pa.Table) -> pa.Table:
    """Assign each row to a subpartition using ``split_plan`` and append that id to its ``cell``, e.g. '7/12'."""
    leaves = _assign_leaves(
        BoxTree(dict(json.loads(split_plan["cuts"][0].as_py()))),
        _to_matrix(members["features"]),
    )
    cells = pc.binary_join_element_wise(
        members["cell"], pa.array(leaves).cast(pa.string()), "/"
    )
    return members.drop_columns(["cell", "lane"]).append_column("cell", cells)


def search_local_block(k: int, members: pa.Table) -> pa.Table:
    """Add each row's ``nearest`` neighbours within its block and the resulting squared search radius, ``reach``."""
    vectors = _to_matrix(members["features"])
    candidates = _search_block(
        vectors, np.full(len(vectors), np.inf), *_build_block_index(members), k
    )
    return members.append_column("nearest", candidates.to_arrow()).append_column(
        "reach", pa.array(candidates.reach)
    )


def _nearest_boxes(
    candidate_boxes: Iterable[tuple], max_visits: np.ndarray
) -> list[np.ndarray]:
    """Rank each row's boxes by distance and return row, box, squared distance and rank for ranks 0 to ``max_visits``."""
    matches = [
        (rows, np.full(len(rows), box), sq_dists)
        for box, rows, sq_dists in candidate_boxes
    ]
    rows, boxes, sq_dists = map(np.concatenate, zip(*matches))
    order = np.lexsort((boxes, sq_dists, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    in_limit = ranks <= max_visits[rows[order]]
    return [
        rows[order[in_limit]],
        boxes[order[in_limit]],
        sq_dists[order[in_limit]],
        ranks[in_limit].astype(np.int32),
    ]


def probe(
    trees: Mapping[int, BoxTree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each vector for its own cell and the nearest ``max_visits`` other cells within its search radius.

    Adds ``cell``, ``gap`` (squared distance to the cell) and ``visit_no``. Vectors are processed and yielded in chunks,
    so memory stays bounded even when every cell is in range.
    """
    for batch in batches:
        for label in trees.keys() & set(batch["label"].to_pylist()):
            tree, label_batch = trees[label], batch.filter(
                pc.equal(batch["label"], label)
            )
            chunk_size = max(_MAX_BATCH_PAIRS // len(tree.boxes), 1)
            for chunk in (
                label_batch.slice(start, chunk_size)
                for start in range(0, len(label_batch), chunk_size)
            ):
                candidate_boxes = tree.within(
                    _to_matrix(chunk["features"]), chunk["reach"].to_numpy()
                )
                probes = _nearest_boxes(candidate_boxes, chunk["max_visits"].to_numpy())
                for start in range(0, len(probes[0]), len(batch)):
                    rows, cells, sq_dists, ranks = (
                        pa.array(values[start : start + len(batch)])
                        for values in probes
                    )
                    columns = [
                        *chunk.take(rows).columns,
                        cells.cast(pa.string()),
                        sq_dists,
                        ranks,
                    ]
                    yield pa.record_batch(
                        columns, [*batch.schema.names, "cell", "gap", "visit_no"]
                    )


def probe_parts(visitors: pa.Table, parts: pa.Table) -> pa.Table:
    """Replace each query's ``gap`` with ``parts``, this cell's nearest subpartitions within the search radius."""
    vectors = _to_matrix(visitors["features"])
    reach = visitors["reach"].to_numpy()
    candidate_boxes = []
    parts = parts.sort_by("part")
    for part, box in enumerate(
        zip(_to_matrix(parts["low"]), _to_matrix(parts["high"]))
    ):
        sq_dists = _squared_box_distances(vectors, np.arange(len(vectors)), *box)
        candidate_boxes.append(
            (part, np.flatnonzero(sq_dists <= reach), sq_dists[sq_dists <= reach])
        )
    rows, part_idx, sq_dists, _ = _nearest_boxes(
        candidate_boxes, visitors["max_visits"].to_numpy()
    )
    entries = pa.StructArray.from_arrays(
        [parts["part"].combine_chunks().take(part_idx), sq_dists], ["cell", "gap"]
    )
    part_lists = _to_list_array(np.bincount(rows, minlength=len(visitors)), entries)
    return visitors.drop_columns(["cell", "gap", "lane"]).append_column(
        "parts", part_lists
    )


def search_away(k: int, visitors: pa.Table, members: pa.Table) -> pa.Table:
    """Return ``site``, ``visit_no`` and ``nearest`` for queries in ``visitors`` with in-range matches in this block."""
    block_index = _build_block_index(members)
    results = []
    chunk_size = max(_MAX_PROBE_ELEMENTS // len(visitors["features"][0]), 1)
    for chunk in (
        visitors.slice(start, chunk_size)
        for start in range(0, len(visitors), chunk_size)
    ):
        candidates = _search_block(
            _to_matrix(chunk["features"]), chunk["reach"].to_numpy(), *block_index, k
        )
        matches = chunk.select(["site", "visit_no"]).append_column(
            "nearest", candidates.to_arrow()
        )
        results.append(matches.filter(np.isfinite(candidates.squared[:, 0])))
    return pa.concat_tables(results)
