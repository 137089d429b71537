"""Shared loaders for the input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from millwright.models.node_forest import NodeForest
from millwright.models.registry import save_model
from millwright.sources.requests import parse_requests, select_valid_requests
from millwright.sources.scratch import create_scratch_folder
from millwright.sources.store import Store
from millwright.sources.tables import read_table, spread
from millwright.spec import DEFAULT_SPEC, FeatureSpec


def readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the historical sensor readings."""
    return read_table(spark, data_folder, "sensor_readings")


def extended_readings(
    spark: SparkSession, data_folder: str
) -> tuple[DataFrame, FeatureSpec]:
    """Load the extended readings and infer a feature spec from their schema."""
    readings_df = read_table(spark, data_folder, "extended_readings")
    return readings_df, FeatureSpec(ids=("record_id",)).adapted_to(readings_df.schema)


def load_csv_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the raw lines of the CSV exports."""
    return spread(read_table(spark, data_folder, "sensor_csv_lines"))


def load_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load the raw scoring requests."""
    return spread(read_table(spark, data_folder, "scoring_requests"))


def load_typed_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the scoring requests and return the valid ones as typed readings."""
    return select_valid_requests(
        parse_requests(load_requests(spark, data_folder), DEFAULT_SPEC)
    )


def load_saved_forest(spark: SparkSession, data_folder: str) -> NodeForest:
    """Load the pretrained forest from the ``forest_nodes`` table."""
    return NodeForest(read_table(spark, data_folder, "forest_nodes"), DEFAULT_SPEC)


def create_saved_forest_folder(spark: SparkSession, data_folder: str) -> str:
    """Create a scratch model folder with the pretrained forest as its serving model."""
    model_folder = create_scratch_folder(spark, "model")
    save_model(Store(spark, model_folder), load_saved_forest(spark, data_folder))
    return model_folder
