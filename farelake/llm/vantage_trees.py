"""Exact Hamming radius search over 64-bit fingerprints using vantage-point trees.

Each tree node splits fingerprints at their median distance from a vantage point. By the triangle
inequality, two fingerprints within the radius of each other are either on the same side or both
within the radius of the boundary. The top levels of a tree are fitted to a sample, and their leaves
define shards. Each fingerprint has one primary shard (``home``) and is replicated to shards whose
boundary it overlaps (``guests``). A task then splits its shard recursively and compares the
fingerprints in each leaf.

In 64 dimensions most fingerprints are within 4 bits of any median, so a single tree prunes poorly.
The bits are therefore split into enough bands that a matching pair differs by at most one bit in
at least one band. Each band has its own tree, which measures distance on its bits with radius 1.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.corpus import bottom_k_sample

MAX_SAMPLE_SIZE = 1 << 22

_SAMPLES_PER_SHARD = 64
_NUM_VANTAGE_CANDIDATES = 4
_LEAF_SIZE = 256
_QUERY_BATCH_SIZE = 2048
_EMPTY_POINTS = np.zeros(0, np.uint64)


class HammingMetric(NamedTuple):
    """A bit mask and the maximum Hamming distance of a matching pair on the masked bits."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        """Return each point's Hamming distance from ``vantage`` on the masked bits."""
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).astype(
            np.int8
        )


class Region(NamedTuple):
    """A branch's primary points (``home``) and replicas of possible outside matches (``guests``)."""

    home: np.ndarray
    guests: np.ndarray


class Split(NamedTuple):
    """A split defined by a Hamming ball of radius ``boundary`` around a vantage point."""

    metric: HammingMetric
    vantage: np.uint64
    boundary: int

    def divide(self, region: Region) -> tuple[Region, Region]:
        """Split into (inside, outside). Primary pairs that span the boundary are compared inside."""
        primary, replicas = region
        margins, replica_margins = (
            self.metric.distances(points, self.vantage) - self.boundary
            for points in region
        )
        radius = self.metric.radius
        inside_replicas = [
            replicas[replica_margins <= radius],
            primary[(margins > 0) & (margins <= radius)],
        ]
        return (
            Region(primary[margins <= 0], np.concatenate(inside_replicas)),
            Region(primary[margins > 0], replicas[replica_margins > -radius]),
        )


class Tree(NamedTuple):
    """A split and its two subtrees. None marks a leaf, which corresponds to a shard."""

    split: Split
    branches: tuple["Tree | None", "Tree | None"]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 1 << 15
) -> DataFrame:
    """Return edges (``first``, ``second``) spanning the components of all pairs within ``radius``.

    ``fingerprints`` must have one column of distinct values and is scanned three times. Each shard
    emits a spanning forest of its pairs, so the edge count stays linear even for dense clusters.
    The sample of at most ``MAX_SAMPLE_SIZE`` values affects shard balance, never connectivity.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    points = fingerprints.toDF("point")
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_points = points.count()
    depth = math.ceil(math.log2(max(num_points / shard_size, parallelism)))
    sample_size = min(_SAMPLES_PER_SHARD << depth, MAX_SAMPLE_SIZE)
    sample = _as_uint64(
        bottom_k_sample(points, F.xxhash64("point"), sample_size, num_points).toArrow()[
            "point"
        ]
    )

    metrics = [
        (band_metric, HammingMetric(2**64 - 1, radius))
        for band_metric in _build_band_metrics(radius)
    ]
    trees = [_build_tree(sample, tree_metrics, depth) for tree_metrics in metrics]

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, metrics[shard["tree"][0].as_py()])

    return (
        points.mapInArrow(
            partial(_assign_to_shards, trees),
            "tree int, shard long, point long, guest boolean",
        )
        .groupBy("tree", "shard")
        .applyInArrow(search, "first long, second long")
    )


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _build_band_metrics(radius: int) -> list[HammingMetric]:
    num_bands = radius // 2 + 1
    bounds = [1 << (64 * band // num_bands) for band in range(num_bands + 1)]
    return [
        HammingMetric(high - low, min(radius, 1))
        for low, high in zip(bounds, bounds[1:])
    ]


def _choose_split(points: np.ndarray, metrics: Sequence[HammingMetric]) -> Split:
    """Choose a split for two or more points, falling back to all bits if band splits are skewed."""
    candidates = []
    for metric in metrics:
        for vantage in points[:: math.ceil(len(points) / _NUM_VANTAGE_CANDIDATES)]:
            cdf = np.cumsum(np.bincount(metric.distances(points, vantage))) / len(
                points
            )
            boundary = int(np.argmin(abs(cdf - 0.5)))
            candidates.append(
                (abs(cdf[boundary] - 0.5), Split(metric, vantage, boundary))
            )
        imbalance, split = min(candidates)
        if imbalance <= 0.25:
            break
    return split


def _build_tree(
    sample: np.ndarray, metrics: Sequence[HammingMetric], depth: int
) -> Tree | None:
    if depth == 0 or len(sample) < 2:
        return None
    split = _choose_split(sample, metrics)
    children = split.divide(Region(sample, _EMPTY_POINTS))
    return Tree(
        split, tuple(_build_tree(child.home, metrics, depth - 1) for child in children)
    )


def _shards(
    tree: Tree | None, region: Region, node_id: int = 1
) -> Iterator[tuple[int, Region]]:
    """Route points to shards, yielding (shard id, region). The id encodes the path from the root."""
    if tree is None:
        yield node_id, region
    elif len(region.home) or len(region.guests):
        for branch_index, child in enumerate(tree.split.divide(region)):
            yield from _shards(
                tree.branches[branch_index], child, 2 * node_id + branch_index
            )


def _assign_to_shards(
    trees: Sequence[Tree | None], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree_id, tree in enumerate(trees):
            for shard_id, region in _shards(
                tree, Region(_as_uint64(batch["point"]), _EMPTY_POINTS)
            ):
                points = np.concatenate(region).view(np.int64)
                yield pa.record_batch(
                    {
                        "tree": np.full(len(points), tree_id, np.int32),
                        "shard": np.full(len(points), shard_id),
                        "point": points,
                        "guest": np.arange(len(points)) >= len(region.home),
                    }
                )


def _search_shard(shard: pa.Table, metrics: Sequence[HammingMetric]) -> pa.Table:
    shard = shard.sort_by("point")
    points = shard["point"].to_numpy()
    is_replica = shard["guest"].to_numpy()
    region = Region(
        points[~is_replica].view(np.uint64), points[is_replica].view(np.uint64)
    )
    parents = np.arange(len(points))
    for pairs in _find_close_pairs(region, metrics):
        _union_pairs(
            parents,
            *(np.searchsorted(points, endpoints.view(np.int64)) for endpoints in pairs),
        )
    non_roots = np.flatnonzero(parents != np.arange(len(points)))
    return pa.table(
        {"first": points[non_roots], "second": points[_find_roots(parents, non_roots)]}
    )


def _find_close_pairs(
    region: Region, metrics: Sequence[HammingMetric]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the region recursively and yield each leaf's pairs within the radius on all 64 bits."""
    if len(region.home) > _LEAF_SIZE:
        for child in _choose_split(region.home, metrics).divide(region):
            yield from _find_close_pairs(child, metrics)
        return
    all_points = np.concatenate(region)
    for start in range(0, len(all_points), _QUERY_BATCH_SIZE):
        queries = all_points[start : start + _QUERY_BATCH_SIZE]
        is_match = (
            np.bitwise_count(queries[:, None] ^ region.home) <= metrics[-1].radius
        )
        query_indices, match_indices = np.unravel_index(
            np.flatnonzero(is_match), is_match.shape
        )
        yield queries[query_indices], region.home[match_indices]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while (roots != (grandparents := parents[roots])).any():
        parents[nodes] = roots = grandparents
    return roots


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs with vectorized union-find, attaching each larger root to the smaller one."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
