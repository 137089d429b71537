"""Query plans for sorting, splitting, scaling and encoding the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.jobs.training import build_split_features
from millwright.models import preprocessing
from millwright.models.preprocessing import Preprocessor
from millwright.operators import split
from millwright.operators.features import select_training_rows
from millwright.plans import inputs
from millwright.sources.scratch import materialize, create_scratch_folder, scratch_scope
from millwright.sources.store import save_table
from millwright.spec import DEFAULT_SPEC


def _sorted_readings(spark: SparkSession, data_folder: str, by: str) -> DataFrame:
    readings_df = inputs.readings(spark, data_folder).select(*DEFAULT_SPEC.row_keys)
    return split.GlobalRanking(
        readings_df, split.get_split_order(DEFAULT_SPEC, by)
    ).numbered()


def sort_by_machine(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign global row numbers by machine, then time. Readings missing either sort last."""
    return _sorted_readings(spark, data_folder, "machine")


def sort_by_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign global row numbers by time, then machine. Readings missing either sort last."""
    return _sorted_readings(spark, data_folder, "time")


def _load_training_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    return materialize(
        select_training_rows(inputs.readings(spark, data_folder), DEFAULT_SPEC)
    )


def split_by_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank the training rows by time and hold out exactly the latest 20%."""
    df = _load_training_rows(spark, data_folder).drop(DEFAULT_SPEC.label)
    return split.assign_holdout_with_position(df, DEFAULT_SPEC, "time")


def split_by_machine(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank the training rows by machine and hold out exactly the last 20%."""
    df = _load_training_rows(spark, data_folder).drop(DEFAULT_SPEC.label)
    return split.assign_holdout_with_position(df, DEFAULT_SPEC, "machine")


def split_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare the time and machine holdouts by size, time range, prevalence and unseen machines."""
    df = _load_training_rows(spark, data_folder)

    def summarize_holdout(method: str) -> DataFrame:
        summary_df = split.summarize_split(
            split.assign_holdout(df, DEFAULT_SPEC, method), DEFAULT_SPEC
        )
        return summary_df.select(F.lit(method).alias("method"), "*")

    return summarize_holdout("time").unionByName(summarize_holdout("machine"))


def approx_time_cutoff(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate a cutoff that holds out about the latest 20%, keeping equal timestamps together."""
    return split.estimate_time_cutoff(
        _load_training_rows(spark, data_folder), DEFAULT_SPEC
    )


def class_weights(spark: SparkSession, data_folder: str) -> DataFrame:
    """Weight the train split so that failures and non-failures have equal total weight."""
    train_df, _ = split.split_train_test(
        split.assign_holdout(_load_training_rows(spark, data_folder), DEFAULT_SPEC)
    )
    class_counts = preprocessing.count_by_class(train_df, DEFAULT_SPEC.label)
    weight = preprocessing.balanced_class_weight(DEFAULT_SPEC.label, class_counts)
    return train_df.select(
        *DEFAULT_SPEC.ids, DEFAULT_SPEC.label, weight.alias("weight")
    )


def scaler_statistics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute and save the centre and scale of each numeric feature in the train split."""
    readings_df = inputs.readings(spark, data_folder)
    scaler_folder = create_scratch_folder(spark, "scaler")
    with scratch_scope():
        train_df, _ = split.split_train_test(
            build_split_features(readings_df, DEFAULT_SPEC)
        )
        stats_df = preprocessing.scaler_statistics(
            train_df, DEFAULT_SPEC.numeric_features
        )
        return save_table(stats_df, scaler_folder, "statistics")


def open_schema_encoding(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute and save each category's one-hot index. Test-only categories get no index."""
    readings_df, spec = inputs.extended_readings(spark, data_folder)
    split_df = split.assign_holdout(
        materialize(select_training_rows(readings_df, spec)), spec
    )
    is_train = F.col("split") == "train"
    category_index_df = preprocessing.category_slots(
        split_df, spec.categorical_features, is_train
    )
    return save_table(
        category_index_df, create_scratch_folder(spark, "encoding"), "categories"
    )


def design_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Scale features and index machines for all rows, fitting on the train split only.

    The result is empty if the train split is empty.
    """
    split_df = build_split_features(inputs.readings(spark, data_folder), DEFAULT_SPEC)
    train_df, _ = split.split_train_test(split_df)
    preprocessor = Preprocessor.fit(train_df, DEFAULT_SPEC)
    input_df = split_df if preprocessor.category_counts[DEFAULT_SPEC.key] else train_df
    return preprocessing.build_design_matrix(
        input_df, preprocessor, DEFAULT_SPEC
    ).select(
        *DEFAULT_SPEC.ids,
        "split",
        DEFAULT_SPEC.label,
        *DEFAULT_SPEC.numeric_features,
        "machine_slot",
        "width"
    )
