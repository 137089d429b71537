"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.
"""

import argparse
import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.columns import unique_column_name
from millwright.llm.decontamination import Benchmark, decontaminate
from millwright.llm.near_duplicates import drop_near_duplicates
from millwright.llm.pieces import Vocabulary
from millwright.llm.repeats import remove_repeats
from millwright.llm.segmentation import sample_segmentations
from millwright.llm.toxicity import ToxicityModel
from millwright.sources.files import HadoopFileSystem
from millwright.sources.scratch import (
    releasing_shuffles,
    create_scratch_folder,
    scratch_scope,
)
from millwright.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. No-op if there are no labels."""
    return ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")).reject(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, 0.8 similarity).

    Texts with no words are never treated as near-duplicates. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 100-byte spans, keeping the first occurrence, and drop documents left blank.

    ``n_chars`` is recomputed. Texts that were already null or blank pass through unchanged.
    """
    was_blank_col = unique_column_name(docs, "_blank")
    is_blank = ~F.col("text").rlike(r"\S").eqNullSafe(True)
    deduped_df = remove_repeats(docs.withColumn(was_blank_col, is_blank))
    filtered_df = deduped_df.where(F.col(was_blank_col) | ~is_blank).drop(was_blank_col)
    if "n_chars" not in docs.columns:
        return filtered_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return filtered_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontaminate(docs, Benchmark(read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``segmentations``: three distinct encodings per text, verified by round-trip decoding."""
    return sample_segmentations(docs, Vocabulary.load())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Outputs stay under ``spark.checkpoint.dir`` until Spark stops; write the result out to keep it.
    """
    return run_in_folder(spark, sf_dir, create_scratch_folder(spark, "corpus"))


def run_in_folder(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like ``run``, but persist stage outputs in ``work_folder`` and skip completed stages.

    A stage is complete once its manifest, ``<name>.json``, records the output subfolder and the
    document count. Partial output from interrupted attempts is ignored and not cleaned up.
    Raises ``ValueError`` if ``work_folder`` contains results for a different data folder.
    """
    docs = read_table(spark, sf_dir, "documents")
    fs = HadoopFileSystem(spark, work_folder)
    for name, stage in STAGES:
        manifest_path = f"{work_folder}/{name}.json"
        if not fs.exists(manifest_path):
            attempt_id = f"{name}-{uuid4().hex[:12]}"
            with scratch_scope(), releasing_shuffles(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{work_folder}/{attempt_id}")
            doc_count = spark.read.parquet(f"{work_folder}/{attempt_id}").count()
            manifest = {
                "data_folder": sf_dir,
                "subfolder": attempt_id,
                "documents": doc_count,
            }
            fs.publish_text(manifest_path, json.dumps(manifest))
        manifest = json.loads(fs.read_text(manifest_path))
        if manifest["data_folder"] != sf_dir:
            raise ValueError(
                f"{work_folder} holds the results for {manifest['data_folder']}"
            )
        docs = spark.read.parquet(f"{work_folder}/{manifest['subfolder']}")
    return docs


def main() -> None:
    """Run the pipeline in a Spark session configured by the environment."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work-folder", help="keeps each stage's result, to resume after a stop"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    work_folder = args.work_folder or create_scratch_folder(spark, "corpus")
    run_in_folder(spark, args.data_folder, work_folder).write.parquet(
        args.output_folder
    )


if __name__ == "__main__":
    main()
