"""Predefined queries over a data folder's ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each takes ``(spark, data_folder)``, applies one operator to a whole table and returns a DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.additive import score_texts
from millwright.llm.columns import remove_byte_spans
from millwright.llm.decontamination import Benchmark, find_contamination
from millwright.llm.extraction import extract_main_text
from millwright.llm.language import LanguageModel
from millwright.llm.minhash import SimilarityConfig
from millwright.llm.near_duplicates import cluster_near_duplicates
from millwright.llm.pieces import Vocabulary
from millwright.llm.ppm import PpmModel
from millwright.llm.quality import assess_quality
from millwright.llm.repeats import find_repeats
from millwright.llm.segmentation import sample_segmentations
from millwright.llm.toxicity import ToxicityModel
from millwright.llm.unigram import UnigramModel
from millwright.sources.tables import read_table


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sampled_segmentations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings of each document, with inclusion scores."""
    docs = read_table(spark, data_folder, "documents")
    return sample_segmentations(docs, Vocabulary.load()).selectExpr(
        "doc_id",
        "size(segmentations) AS n_samples",
        "forall(segmentations, drawn -> drawn.round_trip) AS round_trip",
        "segmentations",
    )


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure each document's spans that repeat 100+ earlier bytes, and hash the remaining text."""
    with_repeats = find_repeats(
        read_table(spark, data_folder, "documents"), min_length=100
    )
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_repeats.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(remove_byte_spans("text", "repeats"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_folder, "documents")
    held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_verdicts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's word statistics, compression band and keep flag."""
    return assess_quality(read_table(spark, data_folder, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "compression_ratio", "bad_chunk_share", "band"),
    )


def benchmark_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matched items."""
    benchmark = Benchmark(read_table(spark, data_folder, "benchmark"), window=10)
    return find_contamination(
        read_table(spark, data_folder, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def predicted_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, data_folder, "documents")
    held_out = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "n_phrases",
        "bits_per_byte",
    )


def text_probabilities(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each document's log10 probability under a word unigram model and a PPM model.

    Both models are trained with the same one seventh of the documents held out.
    """
    docs = read_table(spark, data_folder, "documents")
    docs = docs.select("doc_id", _in_fold(2, 7).alias("held_out"), "text")
    train_docs = docs.where(~F.col("held_out"))
    unigram_model = UnigramModel.fit(train_docs)
    return score_texts(
        docs, {"words": unigram_model, "bytes": PpmModel.fit(train_docs)}
    ).select(
        "doc_id",
        "held_out",
        F.col("words.n_keys").alias("n_tokens"),
        F.col("words.n_known").alias("n_known"),
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        F.col("words.log10_prob").alias("base_score"),
        F.col("bytes.log10_prob").alias("score"),
        F.expr("-bytes.log10_prob / log10(2) / bytes.n_keys").alias("bits_per_byte"),
    )


def near_duplicate_classes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 and flag those to keep.

    Each cluster keeps the row with the smallest id. If several rows share that id, all are kept.
    """
    docs = read_table(spark, data_folder, "documents")
    clusters = cluster_near_duplicates(
        docs, SimilarityConfig(threshold=0.85, shingle_words=5)
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def main_texts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract each web page's main text and count the lines shared with its neighbouring page."""
    extracted = extract_main_text(read_table(spark, data_folder, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_shared")
