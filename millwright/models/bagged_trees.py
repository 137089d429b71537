"""Bagged Gini decision trees, trained on Spark and stored as a node table.

Nodes that exceed the per-task row limit are split using class counts aggregated across all tasks.
Rows of smaller nodes are shuffled to tasks that each fit complete subtrees, so the number of
Spark jobs does not grow with the number of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.kernels import as_matrix
from millwright.functions.splits import (
    NUM_BINS,
    NODE_SCHEMA,
    BootstrapSample,
    TreeFitContext,
    BinnedDataset,
    BinnedForest,
    find_best_splits,
    bin_batch,
    predict_failure_probability,
)
from millwright.models.preprocessing import Preprocessor
from millwright.operators.skew import GROUP_ROWS_CONF_KEY
from millwright.sources.scratch import materialize

_MAX_SUBTREE_ROWS = 500_000

# Splits of the nodes too large for a single task: depth -> tree -> node id -> (slot, bin).
TopLevelSplits = list[dict[int, dict[int, tuple[int, int]]]]


def fit_tree_nodes(
    train_df: DataFrame, row_count: int, num_trees: int, context: TreeFitContext
) -> DataFrame:
    """Fit all trees on (row hash, target, compact values) rows and return the node table."""
    spark = train_df.sparkSession
    max_rows = int(spark.conf.get(GROUP_ROWS_CONF_KEY, str(_MAX_SUBTREE_ROWS)))
    top_splits = []
    top_nodes = []
    has_next_level = row_count > max_rows
    while has_next_level:
        # Safe to collect: each of these nodes covers more than `max_rows` rows, so there are few.
        level = (
            _fit_next_level(train_df, num_trees, context, top_splits)
            .where(F.col("size") > max_rows)
            .collect()
        )
        level_splits = {tree: {} for tree in range(num_trees)}
        for node in level:
            level_splits[node.tree_no][node.id] = node.slot, node.bin
        top_splits = [*top_splits, level_splits]
        top_nodes = top_nodes + level
        has_next_level = any(node.slot >= 0 for node in level)

    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = (
        max(num_cores, row_count * num_trees // _MAX_SUBTREE_ROWS)
        if top_splits
        else min(num_trees, 2 * num_cores)
    )
    nodes_df = _fit_subtrees(train_df, num_trees, context, top_splits, num_tasks)
    return materialize(
        nodes_df.union(spark.createDataFrame(top_nodes, NODE_SCHEMA))
        if top_nodes
        else nodes_df
    )


def _fit_next_level(
    train_df: DataFrame,
    num_trees: int,
    context: TreeFitContext,
    top_splits: TopLevelSplits,
) -> DataFrame:
    """Return the nodes one level below ``top_splits``, each with its best split."""
    cells_per_node = (context.width + 1) * NUM_BINS

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dataset = BinnedDataset(bin_batch(context, batch))
            for tree in range(num_trees):
                sample = BootstrapSample(context, dataset, tree)
                for level_splits in top_splits:
                    sample.follow(level_splits[tree])
                cells, counts = sample.tally()
                key_columns = (
                    np.full(len(cells), tree),
                    sample.ids[cells // cells_per_node],
                    cells % cells_per_node,
                )
                names = ["tree", "id", "cell", "sound", "failing"]
                yield pa.record_batch([*key_columns, *counts.astype(int).T], names)

    def select_splits(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by([("id", "ascending"), ("cell", "ascending")])
        tree_ids, node_ids, cells, *counts = (
            column.to_numpy() for column in histogram.columns
        )
        unique_ids, node_indices = np.unique(node_ids, return_inverse=True)
        counts = np.column_stack(counts).astype(float)
        return pa.table(
            find_best_splits(
                context,
                int(tree_ids[0]),
                unique_ids,
                node_indices * cells_per_node + cells,
                counts,
            )
        )

    return (
        train_df.mapInArrow(
            compute_histograms,
            "tree LONG, id LONG, cell LONG, sound LONG, failing LONG",
        )
        .groupBy("tree", "id", "cell")
        .agg(F.sum("sound").alias("sound"), F.sum("failing").alias("failing"))
        .groupBy("tree", "id")
        .applyInArrow(select_splits, NODE_SCHEMA)
    )


def _fit_subtrees(
    train_df: DataFrame,
    num_trees: int,
    context: TreeFitContext,
    top_splits: TopLevelSplits,
    num_tasks: int,
) -> DataFrame:
    """Fit all nodes not in ``top_splits``. If it is empty, a task's trees share one copy of the rows."""

    def serialize_subtree_rows(rows: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        if not top_splits:
            yield from ((tree, 1, rows.tobytes()) for tree in range(num_tasks))
            return
        dataset = BinnedDataset(rows)
        for tree in range(num_trees):
            sample = BootstrapSample(context, dataset, tree)
            for level_splits in top_splits:
                for node_index, node_id in enumerate(sample.ids.tolist()):
                    if node_id not in level_splits[tree]:
                        yield tree, node_id, sample.rows_at(node_index).tobytes()
                sample.follow(level_splits[tree])

    def route_to_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, node_id, payload in serialize_subtree_rows(
                bin_batch(context, batch)
            ):
                yield pa.record_batch(
                    {"tree": [tree], "id": [node_id], "rows": [payload]}
                )

    def fit_group(group: pa.Table) -> pa.Table:
        dataset = BinnedDataset(
            np.frombuffer(b"".join(group["rows"].to_pylist()), context.row_type)
        )
        first_tree = group["tree"][0].as_py()
        node_id = group["id"][0].as_py()
        assigned_trees = (
            [first_tree] if top_splits else range(first_tree, num_trees, num_tasks)
        )
        levels = (
            level
            for tree in assigned_trees
            for level in BootstrapSample(context, dataset, tree, node_id).subtree()
        )
        return pa.Table.from_batches(levels).combine_chunks()

    partition_id = (
        F.pmod(F.xxhash64("tree", "id"), F.lit(num_tasks))
        if top_splits
        else F.col("tree")
    )
    return (
        train_df.mapInArrow(route_to_subtrees, "tree LONG, id LONG, rows BINARY")
        .withColumn("task", partition_id.cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tree", "id")
        .applyInArrow(fit_group, NODE_SCHEMA)
    )


@dataclass(frozen=True)
class BaggedTrees:
    """A fitted tree ensemble whose accessor names match those of an MLlib random forest."""

    nodes: DataFrame
    preprocessor: Preprocessor
    trees: int
    max_depth: int

    @property
    def getNumTrees(self) -> int:
        """Number of trees in the node table."""
        return self.nodes.where("node_depth = 0").count()

    @property
    def numFeatures(self) -> int:
        """Number of feature vector slots available for splits."""
        return self.preprocessor.width

    def getMaxDepth(self) -> int:
        """Return the configured maximum tree depth."""
        return self.max_depth

    def require_whole(self) -> None:
        """Load all nodes and raise ``ValueError`` if any tree is missing or incomplete."""
        roots = BinnedForest(*self._walks.value).roots
        if len(roots) != self.trees:
            raise ValueError(f"the forest has {len(roots)} of its {self.trees} trees")

    def importances(self) -> dict[int, float]:
        """Return each used slot's normalised impurity decrease, averaged over trees with splits."""
        gains_df = (
            self.nodes.where("slot >= 0").groupBy("tree_no", "slot").agg(F.sum("gain"))
        )
        gain = F.col("sum(gain)")
        gain_fraction = gain / F.sum(gain).over(Window.partitionBy("tree_no"))
        importances_df = (
            gains_df.withColumn("share", gain_fraction).groupBy("slot").sum("share")
        )
        slot_importances = dict(sorted(importances_df.collect()))
        total = sum(slot_importances.values())
        return {
            slot: importance / total for slot, importance in slot_importances.items()
        }

    def probability(self, features_col: str) -> Column:
        """Return the leaf failure probability averaged over all trees, given a compact values column."""
        broadcast_forest = self._walks
        feature_count = len(self.preprocessor.inputs)

        def forest_probability(features: pa.Array) -> pa.Array:
            return pa.array(
                predict_failure_probability(
                    BinnedForest(*broadcast_forest.value),
                    as_matrix(features, feature_count),
                )
            )

        return F.arrow_udf(forest_probability, "double")(features_col)

    @cached_property
    def _walks(self) -> Broadcast:
        """Build a ``BinnedForest`` from the node table and broadcast its fields as a tuple."""
        key_expr = "shiftleft(bigint(tree_no), 32) + id AS key"
        nodes_df = self.nodes.selectExpr(
            key_expr, "int(slot)", "tinyint(bin)", "cut", "failure_share"
        )
        columns = nodes_df.toArrow().sort_by("key").columns
        keys, slots, bins, thresholds, probabilities = (
            column.to_numpy() for column in columns
        )
        num_numeric = len(self.preprocessor.scaling)
        width = self.preprocessor.width
        ids = keys % 2**32
        is_leaf = slots < 0
        is_numeric = (slots >= 0) & (slots < num_numeric)
        if not np.array_equal(
            ((keys + ids)[~is_leaf, None] + (0, 1)).ravel(), keys[ids > 1]
        ):
            raise ValueError("the forest lacks some of its nodes")
        roots = np.flatnonzero(ids == 1)
        depths = [
            int(max_id).bit_length() - 1 for max_id in np.maximum.reduceat(ids, roots)
        ]
        bin_edges = np.full((num_numeric, NUM_BINS), np.inf)
        bin_edges[slots[is_numeric], bins[is_numeric]] = thresholds[is_numeric]
        # Backfill edges that no split uses from the next bin, so the edges stay sorted.
        bin_edges = np.fmin.accumulate(bin_edges[:, ::-1], axis=1)[:, ::-1]
        lower_bounds = np.where(
            is_numeric,
            bins + 1,
            np.where(is_leaf, width + 1, slots).astype(int) * NUM_BINS,
        )
        lower_bounds = lower_bounds.astype(np.min_scalar_type((width + 2) * NUM_BINS))
        left_children = np.searchsorted(keys, np.where(is_leaf, keys, keys + ids))
        forest = BinnedForest(
            bin_edges,
            roots,
            depths,
            self.preprocessor.slot_inputs()[slots],
            lower_bounds,
            left_children,
            probabilities,
        )
        return self.nodes.sparkSession.sparkContext.broadcast(tuple(forest))
