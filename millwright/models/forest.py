"""A random forest, bundled with its preprocessing and settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from operator import call

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.kernels import as_matrix
from millwright.functions.splits import TreeFitContext, compute_bin_edges
from millwright.functions.values import is_alert
from millwright.jobs.concurrency import run_concurrently
from millwright.models.bagged_trees import BaggedTrees, fit_tree_nodes
from millwright.models.preprocessing import (
    COMPACT_COLUMN,
    Preprocessor,
    balanced_class_weight,
    require_both_classes,
)
from millwright.operators.sampling import bounded_sample, stratified_sample
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, Store
from millwright.spec import FeatureSpec

PROBABILITY_COLUMN = "probability_failure"
PREDICTION_COLUMNS = ("prediction", PROBABILITY_COLUMN)

_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 200_000
# Sample size for computing bin edges. The histograms still count all training rows.
_BINNING_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Attributes:
        trees: Number of bootstrapped trees in the ensemble.
        max_depth: Maximum tree depth. At most 30, so that a node's path fits into its id.
        min_leaf_rows: Minimum number of rows on each side of a split.
        seed: Random seed for bootstrapping and per-split feature sampling.
        max_fit_rows: Maximum number of labelled rows used to fit the trees, or None for all.
            Rows are sampled by a hash of their ids, stratified by class. Scaling,
            categorical encoding and evaluation always use all rows.
    """

    trees: int = 100
    max_depth: int = 30
    min_leaf_rows: int = 1
    seed: int = 42
    max_fit_rows: int | None = 200_000

    def __post_init__(self) -> None:
        if self.max_fit_rows is not None and self.max_fit_rows < 2:
            raise ValueError("max_fit_rows must leave room for both classes")
        if self.trees < 1 or self.min_leaf_rows < 1 or not 0 <= self.max_depth <= 30:
            raise ValueError(
                "trees and min_leaf_rows must be positive, and max_depth 0 to 30"
            )


DEFAULT_FOREST_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class EncodedTrainingSet:
    """Encoded training data that can be reused to fit multiple forests."""

    spec: FeatureSpec
    preprocessor: Preprocessor
    vectors: DataFrame
    row_count: int
    class_weights: tuple[float, float]
    cuts: np.ndarray

    @classmethod
    def of(
        cls,
        fitted_preprocessor: Preprocessor,
        weighted_df: DataFrame,
        row_count: int,
        spec: FeatureSpec,
    ) -> EncodedTrainingSet:
        """Encode ``weighted_df``, which must have ``_target`` and ``_weight`` columns."""
        # The last digits of a distributed floating-point sum depend on task completion order.
        # Round the scaling statistics to keep training reproducible.
        rounded_scaling = {
            c: tuple(float(f"{x:.9g}") for x in stats)
            for c, stats in fitted_preprocessor.scaling.items()
        }
        preprocessor = replace(fitted_preprocessor, scaling=rounded_scaling)
        num_cores = weighted_df.sparkSession.sparkContext.defaultParallelism
        min_partitions = row_count // _MAX_ROWS_PER_TASK + 1
        num_partitions = max(
            min(num_cores, row_count // _MIN_ROWS_PER_TASK), min_partitions
        )
        encoded_df = preprocessor.with_compact_values(
            weighted_df.repartition(num_partitions, *spec.ids)
        )
        row_hash = F.xxhash64(*spec.ids).alias("_draw")
        vectors_df = materialize(
            encoded_df.select(row_hash, "_target", "_weight", COMPACT_COLUMN)
        )
        weights = dict(vectors_df.select("_target", "_weight").distinct().collect())
        sample = bounded_sample(
            vectors_df, ["_draw"], _BINNING_SAMPLE_ROWS, row_count
        ).toArrow()
        values = as_matrix(
            sample[COMPACT_COLUMN].combine_chunks(), len(preprocessor.inputs)
        )
        bin_edges = compute_bin_edges(values[:, : len(rounded_scaling)])
        return cls(
            spec,
            preprocessor,
            vectors_df,
            row_count,
            (weights[0], weights[1]),
            bin_edges,
        )

    def narrowed(self, features: Sequence[str]) -> EncodedTrainingSet:
        """Return the training set as if only ``features`` had been encoded, without scanning it."""
        full = self.preprocessor
        subset = self.preprocessor.narrowed(features)
        input_indices = {column: index for index, column in enumerate(full.inputs)}
        old_offsets = full.first_slots()
        new_offsets = subset.first_slots()

        def build_value_expr(column: str) -> str:
            old_value = f"{COMPACT_COLUMN}[{input_indices[column]}]"
            shift = old_offsets[column] - new_offsets[column]
            if column in subset.scaling:
                return old_value
            return (
                f"IF({old_value} < {full.width}, {old_value} - {shift}, {subset.width})"
            )

        values = F.expr(f"array({', '.join(map(build_value_expr, subset.inputs))})")
        vectors_df = self.vectors.withColumn(COMPACT_COLUMN, values)
        bin_edges = self.cuts[[input_indices[column] for column in subset.scaling]]
        return replace(self, preprocessor=subset, vectors=vectors_df, cuts=bin_edges)


def _prepare_weighted_rows(
    train: DataFrame, spec: FeatureSpec, max_rows: int | None, target: str
) -> tuple[DataFrame, int]:
    """Return up to ``max_rows`` training rows with ``_target`` and ``_weight``, and the row count."""
    sampled_df = train
    counts = require_both_classes(train, target, "training")
    if max_rows is not None and sum(counts.values()) > max_rows:
        positive_quota = min(
            max(max_rows * counts[1] // sum(counts.values()), 1), max_rows - 1
        )
        quotas = {0: min(max_rows - positive_quota, counts[0]), 1: positive_quota}
        sampled_df = stratified_sample(train, spec.ids, target, quotas, counts)
        counts = quotas
    weighted_df = sampled_df.select(
        "*",
        F.col(target).cast("int").alias("_target"),
        balanced_class_weight(target, counts).alias("_weight"),
    )
    return weighted_df, sum(counts.values())


def with_prediction(
    rows: DataFrame, probability: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols``, followed by the predicted class and the failure probability."""
    scored_df = rows.withColumn(PROBABILITY_COLUMN, probability)
    return scored_df.select(
        *keep_cols,
        is_alert(PROBABILITY_COLUMN).cast("int").alias("prediction"),
        PROBABILITY_COLUMN,
    )


@dataclass(frozen=True)
class ForestClassifier:
    """A Gini random forest that uses balanced class weights to handle class imbalance."""

    spec: FeatureSpec
    settings: ForestSettings
    preprocessor: Preprocessor
    forest: BaggedTrees

    kind = "forest_classifier"

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        spec: FeatureSpec,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
        target: str | None = None,
        features: Sequence[str] | None = None,
    ) -> ForestClassifier:
        """Fit a forest to ``target`` (default: the spec's label), which must contain both classes."""
        training_set = cls.examples(
            train, spec, settings.max_fit_rows, target, features
        )
        return cls.grow(training_set, settings)

    @staticmethod
    def examples(
        train: DataFrame,
        spec: FeatureSpec,
        max_rows: int | None,
        target: str | None = None,
        features: Sequence[str] | None = None,
    ) -> EncodedTrainingSet:
        """Build the training set for ``fit``: at most ``max_rows`` weighted rows covering both classes."""
        train = spec.adopt(train)
        target = target or spec.label
        steps = [
            partial(_prepare_weighted_rows, train, spec, max_rows, target),
            partial(Preprocessor.fit, train, spec, features),
        ]
        (weighted_df, row_count), preprocessor = run_concurrently(
            train.sparkSession, call, steps
        )
        return EncodedTrainingSet.of(preprocessor, weighted_df, row_count, spec)

    @classmethod
    def grow(
        cls, training_set: EncodedTrainingSet, settings: ForestSettings
    ) -> ForestClassifier:
        """Fit a forest on an already encoded training set."""
        preprocessor = training_set.preprocessor
        context = TreeFitContext(
            training_set.cuts,
            preprocessor.slot_inputs(),
            len(preprocessor.inputs),
            training_set.class_weights,
            settings.max_depth,
            settings.min_leaf_rows,
            settings.seed % 2**64,
        )
        train_df = training_set.vectors.select("_draw", "_target", COMPACT_COLUMN)
        nodes_df = fit_tree_nodes(
            train_df, training_set.row_count, settings.trees, context
        )
        forest = BaggedTrees(nodes_df, preprocessor, settings.trees, settings.max_depth)
        return cls(training_set.spec, settings, preprocessor, forest)

    def score(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score feature rows and return ``keep_cols`` plus ``PREDICTION_COLUMNS``."""
        encoded_df = self.preprocessor.with_compact_values(self.spec.adopt(rows))
        return with_prediction(
            encoded_df, self.forest.probability(COMPACT_COLUMN), keep_cols
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's Gini importance, summing the one-hot slots of categorical features."""
        feature_importances = dict.fromkeys(self.preprocessor.inputs, 0.0)
        feature_by_slot = self.preprocessor.vector_features()
        for slot, importance in self.forest.importances().items():
            feature_importances[feature_by_slot[slot]] += importance
        return feature_importances

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return (feature, importance) pairs by descending importance, breaking ties by name."""
        return sorted(self.importances().items(), key=lambda item: (-item[1], item[0]))

    def save(self, draft: Draft) -> None:
        """Write the preprocessor, trees and settings to a store draft."""
        draft.replace("trees", self.forest.nodes)
        self.preprocessor.save(draft)
        draft.notes["model"] = {
            "kind": self.kind,
            "spec": self.spec.to_dict(),
            "settings": asdict(self.settings),
        }

    @classmethod
    def load(cls, store: Store) -> ForestClassifier:
        """Load a model written by ``save``."""
        metadata = store.notes["model"]
        settings = ForestSettings(**metadata["settings"])
        preprocessor = Preprocessor.load(store)
        forest = BaggedTrees(
            store.read("trees"), preprocessor, settings.trees, settings.max_depth
        )
        forest.require_whole()
        return cls(
            FeatureSpec.from_dict(metadata["spec"]), settings, preprocessor, forest
        )
