"""Standard scaling, one-hot encoding and class weights, all fitted on training data only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import call

import numpy as np
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.codegen import with_many_columns
from millwright.jobs.concurrency import run_concurrently
from millwright.operators.skew import join_lookup
from millwright.operators.split import GlobalRanking
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, Store
from millwright.spec import FeatureSpec, require_features

VECTOR_COLUMN = "features"
COMPACT_COLUMN = "_compact"


def scaler_statistics(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``feature``, ``slot``, ``mean`` and ``scale`` per column; empty for empty input.

    The scale is the population standard deviation, or 1 for a constant column. MLlib's scaler uses
    the sample standard deviation instead and maps a constant column to 0 even if it varies later.
    """
    exploded_df = train_df.selectExpr(
        f"posexplode(array({', '.join(f'double({c})' for c in columns)}))"
    )
    stats_df = exploded_df.groupBy(F.col("pos").alias("slot")).agg(
        F.expr("IF(min(col) < max(col), avg(col), coalesce(min(col), 0))").alias(
            "mean"
        ),
        F.expr("IF(min(col) < max(col), stddev_pop(col), 1)").alias("scale"),
    )
    return stats_df.select(F.get(F.lit(list(columns)), "slot").alias("feature"), "*")


def category_slots(
    rows: DataFrame, columns: Sequence[str], is_train: Column
) -> DataFrame:
    """Return each column's categories with their one-hot index (``slot``) and train/test counts.

    Slots are zero-based and ordered by column, then lexicographically by category. A category not
    seen in training has no slot and, like null, is encoded as all zeros.
    """
    category_values = F.array(*(F.col(column).cast("string") for column in columns))
    counts_df = materialize(
        rows.select(
            is_train.alias("is_train"),
            F.posexplode(category_values).alias("place", "category"),
        )
        .where("category IS NOT NULL")
        .groupBy("place", "category")
        .agg(
            F.count_if("is_train").alias("train_rows"),
            F.count_if(~F.col("is_train")).alias("test_rows"),
        )
        .withColumn("unseen", F.col("train_rows") == 0)
    )
    ranked_df = GlobalRanking(counts_df, ["unseen", "place", "category"]).numbered()
    return ranked_df.select(
        F.get(F.lit(list(columns)), "place").alias("column_name"),
        "category",
        F.expr("IF(unseen, NULL, position - 1)").alias("slot"),
        "train_rows",
        "test_rows",
    )


def count_by_class(rows: DataFrame, label_column: str) -> dict[int, int]:
    """Count the rows for labels 0 and 1, omitting any class with no rows."""
    counts = rows.agg(
        *(F.count_if(F.col(label_column) == label) for label in (0, 1))
    ).first()
    return {label: count for label, count in enumerate(counts) if count}


def require_both_classes(
    rows: DataFrame, label_column: str, dataset_name: str
) -> dict[int, int]:
    """Return the class counts, or raise an error naming ``dataset_name`` if a class is missing."""
    counts = count_by_class(rows, label_column)
    if len(counts) < 2:
        raise ValueError(
            f"the {dataset_name} rows must hold both classes, but their counts are {counts}"
        )
    return counts


def balanced_class_weight(label_column: str, counts: dict[int, int]) -> Column:
    """Return sample weights that balance the classes and sum to the row count."""
    weights = {
        label: sum(counts.values()) / (len(counts) * count)
        for label, count in counts.items()
    }
    return F.when(F.col(label_column) == 1, weights.get(1, 0.0)).otherwise(
        weights.get(0, 0.0)
    )


@dataclass(frozen=True)
class Preprocessor:
    """Transforms feature columns into numeric model input.

    Attributes:
        scaling: Mean and scale of each numeric feature, in slot order.
        category_counts: Cardinality of each categorical feature, in slot order.
        categories: Lookup table of ``column_name``, ``category`` and ``slot``. Kept as a
            DataFrame because it grows with the fleet.
        flags: Boolean features; null is treated as false.
    """

    scaling: dict[str, tuple[float, float]]
    category_counts: dict[str, int]
    categories: DataFrame | None
    flags: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        spec: FeatureSpec,
        features: Sequence[str] | None = None,
    ) -> Preprocessor:
        """Fit on ``train_df``, using all features in the spec or only the given subset."""

        def filter_columns(columns: Sequence[str]) -> tuple[str, ...]:
            return tuple(
                column for column in columns if features is None or column in features
            )

        numeric = filter_columns(spec.numeric_features)
        categorical = filter_columns(spec.categorical_features)

        def fit_scaling() -> dict[str, tuple[float, float]]:
            stats = scaler_statistics(train_df, numeric).collect() if numeric else []
            params = {row.feature: (row.mean, row.scale) for row in stats}
            return dict.fromkeys(numeric, (0.0, 1.0)) | params

        def fit_categories() -> tuple[DataFrame | None, dict[str, int]]:
            if not categorical:
                return None, {}
            slots_df = category_slots(train_df, categorical, F.lit(True))
            categories = materialize(slots_df.select("column_name", "category", "slot"))
            return categories, dict(categories.groupBy("column_name").count().collect())

        steps = [fit_categories, fit_scaling]
        (categories, cardinalities), scaling = run_concurrently(
            train_df.sparkSession, call, steps
        )
        counts = {column: cardinalities.get(column, 0) for column in categorical}
        return cls(scaling, counts, categories, filter_columns(spec.flags))

    def narrowed(self, features: Sequence[str]) -> Preprocessor:
        """Return a preprocessor equivalent to refitting on the same data with only ``features``."""
        counts, categories, dropped_slots = {}, None, 0
        for column, cardinality in self.category_counts.items():
            if column not in features:
                dropped_slots += cardinality
                continue
            slots_df = self.categories.where(F.col("column_name") == column)
            slots_df = slots_df.withColumn("slot", F.col("slot") - dropped_slots)
            counts[column], categories = cardinality, (
                slots_df if categories is None else categories.union(slots_df)
            )
        scaling = {
            column: params
            for column, params in self.scaling.items()
            if column in features
        }
        flags = tuple(column for column in self.flags if column in features)
        return Preprocessor(scaling, counts, categories, flags)

    @property
    def inputs(self) -> list[str]:
        """Names of the input feature columns."""
        return [*self.scaling, *self.category_counts, *self.flags]

    @property
    def width(self) -> int:
        """Size of the feature vector: scaled numeric values, then one-hot slots, then flags."""
        return len(self.scaling) + sum(self.category_counts.values()) + len(self.flags)

    def scaled(self) -> dict[str, Column]:
        """Return an expression that standardizes each numeric feature, mapping null to 0."""
        return {
            column: F.expr(f"coalesce(({column} - {mean!r}D) / {scale!r}D, 0D)")
            for column, (mean, scale) in self.scaling.items()
        }

    def with_category_numbers(self, rows: DataFrame) -> DataFrame:
        """Add a zero-based ``_number_<column>`` index per categorical feature, null if unseen."""
        slot_offset = 0
        for column, cardinality in self.category_counts.items():
            lookup_df = self.categories.where(
                F.col("column_name") == column
            ).selectExpr(
                "category AS _category", f"slot - {slot_offset} AS _number_{column}"
            )
            keyed_df = rows.withColumn("_category", F.col(column).cast("string"))
            rows = join_lookup(keyed_df, lookup_df, ["_category"], "left").drop(
                "_category"
            )
            slot_offset += cardinality
        return rows

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the sparse ``VECTOR_COLUMN`` and the index columns from ``with_category_numbers``."""
        require_features(rows, self.inputs)
        scaled = {f"_scaled_{column}": expr for column, expr in self.scaled().items()}
        flags = {
            f"_flag_{column}": F.expr(f"double({column} <=> true)")
            for column in self.flags
        }
        codes = {}
        for column, cardinality in self.category_counts.items():
            if cardinality:
                # Unseen categories map to the last index, which the encoder drops.
                code = F.expr(f"double(coalesce(_number_{column}, {cardinality}))")
                metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
                codes[f"_code_{column}"] = code.alias(
                    f"_code_{column}", metadata=metadata
                )

        one_hot_columns = [f"_indicators{name}" for name in codes]
        encoded_df = with_many_columns(self.with_category_numbers(rows), scaled | flags)
        if codes:
            encoded_df = encoded_df.select("*", *codes.values())
            encoder = OneHotEncoder(inputCols=list(codes), outputCols=one_hot_columns)
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*scaled, *one_hot_columns, *flags], outputCol=VECTOR_COLUMN
        )
        return assembler.transform(encoded_df).drop(
            *scaled, *codes, *one_hot_columns, *flags
        )

    def with_compact_values(self, rows: DataFrame) -> DataFrame:
        """Add ``COMPACT_COLUMN``: the ``with_vector`` features encoded as one value per input.

        Categorical features and flags store the index of their active slot, or ``width`` if none.
        """
        require_features(rows, self.inputs)
        exprs = list(self.scaled().values())
        slot = len(self.scaling)
        for column, cardinality in self.category_counts.items():
            exprs.append(
                F.expr(f"double(coalesce(_number_{column} + {slot}, {self.width}))")
            )
            slot += cardinality
        for slot, column in enumerate(self.flags, slot):
            exprs.append(F.expr(f"double(IF({column} <=> true, {slot}, {self.width}))"))
        return self.with_category_numbers(rows).withColumn(
            COMPACT_COLUMN, F.array(*exprs)
        )

    def slot_inputs(self) -> np.ndarray:
        """Map each vector slot to the index of its feature in ``inputs``."""
        sizes = [self.category_counts.get(column, 1) for column in self.inputs]
        return np.repeat(np.arange(len(sizes)), sizes)

    def first_slots(self) -> dict[str, int]:
        """Return the starting slot of each feature in ``inputs``."""
        sizes = (self.category_counts.get(column, 1) for column in self.inputs)
        return dict(zip(self.inputs, accumulate(sizes, initial=0)))

    def vector_features(self) -> list[str]:
        """Return the source feature name for each slot of the ``with_vector`` output."""
        one_hot_features = [
            column
            for column, count in self.category_counts.items()
            for _ in range(count)
        ]
        return [*self.scaling, *one_hot_features, *self.flags]

    def save(self, draft: Draft) -> None:
        """Write the fitted state needed for scoring to a store draft."""
        draft.notes["preprocessor"] = {
            "scaling": self.scaling,
            "category_counts": self.category_counts,
            "flags": self.flags,
        }
        if self.category_counts:
            draft.replace("categories", self.categories)

    @classmethod
    def load(cls, store: Store) -> Preprocessor:
        """Load a preprocessor written by ``save``."""
        metadata = store.notes["preprocessor"]
        scaling = {
            column: tuple(params) for column, params in metadata["scaling"].items()
        }
        categories = store.read("categories") if metadata["category_counts"] else None
        return cls(
            scaling, metadata["category_counts"], categories, tuple(metadata["flags"])
        )


def build_design_matrix(
    rows: DataFrame, preprocessor: Preprocessor, spec: FeatureSpec
) -> DataFrame:
    """Scale numeric features and add the machine's one-hot slot, the vector and its width."""
    encoded_df = with_many_columns(
        preprocessor.with_vector(rows), preprocessor.scaled()
    )
    return encoded_df.selectExpr(
        *rows.columns,
        f"_number_{spec.key} + {len(preprocessor.scaling)} AS machine_slot",
        f"{preprocessor.width}L AS width",
        VECTOR_COLUMN,
    )
