"""Inference for an externally trained forest supplied as a node table."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.trees import (
    TreeArrays,
    compute_feature_contributions,
    mean_leaf_probability,
)
from millwright.models.forest import with_prediction
from millwright.sources.store import Draft, Store
from millwright.spec import FeatureSpec, require_features

# Session config key for the maximum number of nodes to load. Each takes 28 bytes per Python worker.
MAX_NODES_CONFIG_KEY = "spark.millwright.maxForestNodes"
_MAX_NODES = 10_000_000
# Maximum number of (row, feature) contributions computed per chunk.
_MAX_CONTRIBUTION_CELLS = 2**22

_NODE_COLUMNS = (
    "node_id",
    "tree_no",
    "node_depth",
    "is_leaf",
    "feature",
    "threshold",
    "left_id",
    "right_id",
    "failure_share",
)


class NodeForest:
    """An ensemble of binary decision trees over unscaled features.

    A node splits on a numeric feature or the indicator ``<key>=<machine>``; values less than or
    equal to its ``threshold`` go left. The nodes are counted, validated and broadcast once, then
    traversed per Arrow batch within each partition, so scoring and explaining need no shuffle.
    """

    kind = "node_forest"

    def __init__(self, nodes_df: DataFrame, spec: FeatureSpec) -> None:
        self.nodes = nodes_df.select(*_NODE_COLUMNS)
        self.spec = spec
        max_nodes = int(
            nodes_df.sparkSession.conf.get(MAX_NODES_CONFIG_KEY, str(_MAX_NODES))
        )
        if (node_count := nodes_df.count()) > max_nodes:
            raise ValueError(
                f"the forest has {node_count} nodes; raise {MAX_NODES_CONFIG_KEY} to load it"
            )
        trees = _build_tree_arrays(self.nodes.toArrow().to_pandas(), f"{spec.key}=")
        if missing_features := sorted(
            set(trees.numbers) - {*spec.numeric_features, *spec.flags}
        ):
            raise ValueError(f"missing features: {', '.join(missing_features)}")
        self._numbers = trees.numbers
        self._names = [
            *trees.numbers,
            *(f"{spec.key}={machine}" for machine in trees.machines),
        ]
        self._trees = nodes_df.sparkSession.sparkContext.broadcast(tuple(trees))

    def save(self, draft: Draft) -> None:
        """Write the node table and feature spec to a store draft."""
        draft.replace("nodes", self.nodes)
        draft.notes["model"] = {"kind": self.kind, "spec": self.spec.to_dict()}

    @classmethod
    def load(cls, store: Store) -> NodeForest:
        """Load a model written by ``save``."""
        return cls(
            store.read("nodes"), FeatureSpec.from_dict(store.notes["model"]["spec"])
        )

    def probability(self, df: DataFrame) -> Column:
        """Return a column with the failure probability of each feature row in ``df``."""
        broadcast_trees = self._trees

        @F.arrow_udf("double")
        def forest_probability(
            numeric_values: pa.Array, machine_ids: pa.Array
        ) -> pa.Array:
            return mean_leaf_probability(
                TreeArrays(*broadcast_trees.value), numeric_values, machine_ids
            )

        return forest_probability(*self._inputs(df))

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score feature rows and return ``keep_cols`` plus the predicted class and probability."""
        return with_prediction(df, self.probability(df), keep_cols)

    def explain(self, df: DataFrame, keep_cols: Sequence[str], top_k: int) -> DataFrame:
        """Return each row's ``top_k`` features by contribution, breaking ties by name.

        Each split on the decision path attributes the change in failure probability to its feature,
        so a row's contributions plus the mean root probability equal its predicted probability.
        """
        broadcast_trees = self._trees
        feature_names = pa.array(self._names, pa.string())
        name_order = np.array(
            sorted(range(len(feature_names)), key=self._names.__getitem__), int
        )
        chunk_size = max(_MAX_CONTRIBUTION_CELLS // max(len(feature_names), 1), 1)

        def explain_chunk(numeric_values: pa.Array, machine_ids: pa.Array) -> pa.Array:
            contributions = compute_feature_contributions(
                TreeArrays(*broadcast_trees.value), numeric_values, machine_ids
            )[name_order].T
            top_indices = np.argsort(-contributions, axis=1, kind="stable")[:, :top_k]
            top_values = np.take_along_axis(contributions, top_indices, axis=1)
            is_on_path = ~np.isnan(top_values)
            entries = pa.StructArray.from_arrays(
                [
                    feature_names.take(name_order[top_indices[is_on_path]]),
                    pa.array(top_values[is_on_path]),
                ],
                ["feature", "contribution"],
            )
            return pa.ListArray.from_arrays(
                np.append(0, is_on_path.sum(axis=1).cumsum()), entries
            )

        @F.arrow_udf("array<struct<feature: string, contribution: double>>")
        def top_contributions(
            numeric_values: pa.Array, machine_ids: pa.Array
        ) -> pa.Array:
            chunks = (
                slice(start, start + chunk_size)
                for start in range(0, len(machine_ids), chunk_size)
            )
            return pa.concat_arrays(
                [
                    explain_chunk(numeric_values[chunk], machine_ids[chunk])
                    for chunk in chunks
                ]
            )

        ranked = F.posexplode(top_contributions(*self._inputs(df)))
        return df.select(*keep_cols, ranked).selectExpr(
            *keep_cols, "pos + 1 AS place", "col.*"
        )

    def _inputs(self, df: DataFrame) -> tuple[Column, Column]:
        require_features(df, [*self._numbers, self.spec.key])
        numeric_values = F.expr(
            f"array({', '.join(f'double({name})' for name in self._numbers)})"
        )
        return numeric_values.cast("array<double>"), F.col(self.spec.key).cast("string")


def _build_tree_arrays(nodes: pd.DataFrame, indicator_prefix: str) -> TreeArrays:
    """Validate that the nodes form complete trees and map node ids and feature names to indices."""
    if nodes.empty:
        raise ValueError("the saved forest has no trees")
    nodes = nodes.sort_values(["tree_no", "node_id"], ignore_index=True)
    if nodes.isna().any(axis=None) or not nodes.node_id.is_unique:
        raise ValueError("the saved forest has empty fields or repeated node ids")
    is_internal = ~nodes.is_leaf.to_numpy()
    depth = nodes.node_depth.to_numpy()
    left, right = (
        pd.Index(nodes.node_id).get_indexer(nodes[c]) for c in ("left_id", "right_id")
    )
    if any(
        ((child < 0) | (depth[child] <= depth))[is_internal].any()
        for child in (left, right)
    ):
        raise ValueError(
            "the saved forest has a node whose child is absent or not below it"
        )
    roots = np.flatnonzero(depth == 0)
    if nodes.tree_no[roots].tolist() != nodes.tree_no.unique().tolist():
        raise ValueError("every tree of the saved forest needs exactly one root")

    split_features = sorted(set(nodes.feature[is_internal]))
    numeric_features = [
        name for name in split_features if not name.startswith(indicator_prefix)
    ]
    indicators = [name for name in split_features if name.startswith(indicator_prefix)]
    feature_indices = np.where(
        is_internal,
        pd.Index(numeric_features + indicators).get_indexer(nodes.feature),
        -1,
    )
    return TreeArrays(
        numbers=numeric_features,
        machines=[name.removeprefix(indicator_prefix) for name in indicators],
        roots=roots.tolist(),
        feature=array("i", feature_indices.astype(np.int32).tobytes()),
        threshold=array("d", nodes.threshold.to_numpy(np.float64).tobytes()),
        left=array("i", left.astype(np.int32).tobytes()),
        right=array("i", right.astype(np.int32).tobytes()),
        share=array("d", nodes.failure_share.to_numpy(np.float64).tobytes()),
    )
