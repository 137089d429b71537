"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Scaling each n-gram by its log-count ratio between the classes gives the linear model a prior on
feature importance (Wang and Manning, "Baselines and bigrams", 2012). Using characters rather than
words lets it recognise inflected and compound forms in any language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    segment_sums,
)
from millwright.llm.columns import (
    list_array,
    evaluate_once,
    map_arrow_partitions,
    apply_text_udf,
    iter_batch_slices,
    struct_array,
)
from millwright.llm.texts import TextBatch
from millwright.operators.sampling import bounded_sample
from millwright.sources.scratch import materialized

_BUCKET_BITS = 22
# Sentinel bucket for n-grams that extend past the end of their text; its weight is always zero.
_NO_NGRAM_BUCKET = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NORMALIZATION_TABLE = np.array(
    [ord(c.lower()[0] if c.isalnum() else " ") for c in map(chr, range(2**16))], "u2"
)
# Counts are normalised by the text length plus this many characters.
_PRIOR_CHARACTERS = 500
# Approximate minimum number of examples for the regression, regardless of their feature counts.
_MIN_ROWS = 50


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for a ``ToxicityModel``.

    Attributes:
        gram_sizes: The character n-gram lengths.
        max_examples: The maximum number of labelled documents, half per class, sampled by a hash
            of their ids.
        max_entries: The approximate limit on non-zero feature values the regression holds in
            memory. Above this limit, examples are downsampled by hash.
        max_features: The maximum number of n-grams to keep, ranked by absolute log-count ratio.
        min_evidence: The log-likelihood ratio against chance that an n-gram's counts must exceed.
        smoothing: The class-neutral pseudocount added to each n-gram's document counts.
        penalty: The L2 regularisation strength.
    """

    gram_sizes: tuple[int, ...] = (4, 5, 6)
    max_examples: int = 50_000
    max_entries: int = 4_000_000
    max_features: int = 32_768
    min_evidence: float = 5.0
    smoothing: float = 5.0
    penalty: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with hashed n-gram weights (a fixed 16 MiB) and a log-odds bias."""

    gram_sizes: tuple[int, ...]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
        training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    ) -> ToxicityModel:
        """Train on the documents labelled 0 or 1 in ``labels``, using balanced class weights.

        Other labels and null ids are ignored. Identical texts are deduplicated and treated as toxic
        if any copy is labelled toxic. With no toxic examples every text scores 0; with only toxic
        examples every text scores 1.
        """
        weights = np.zeros(_NO_NGRAM_BUCKET + 1, np.float32)
        with materialized(
            _sample_examples(docs, labels, id_column, text, label, training)
        ) as examples:
            class_counts = dict(examples.groupBy("toxic").count().collect())
            if len(class_counts) < 2:
                return cls(
                    training.gram_sizes,
                    weights,
                    np.inf if True in class_counts else -np.inf,
                )
            buckets, ratios, num_entries = _compute_log_count_ratios(examples, training)
            sample_fraction = max(
                training.max_entries / max(num_entries, 1),
                _MIN_ROWS / sum(class_counts.values()),
            )
            training_data = _build_sparse_features(
                examples, buckets, training.gram_sizes, sample_fraction
            )
        coefficients, bias = _fit_logistic_regression(
            *training_data, ratios, training.penalty
        )
        weights[buckets] = coefficients * ratios
        return cls(training.gram_sizes, weights, bias)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written to ``folder`` by ``save``."""
        row = spark.read.parquet(folder).first()
        weights = np.zeros(_NO_NGRAM_BUCKET + 1, np.float32)
        weights[row.buckets] = row.weights
        return cls(tuple(row.gram_sizes), weights, row.bias)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder as a single Parquet row, storing only non-zero weights."""
        buckets = np.flatnonzero(self.weights)
        row = (
            list(self.gram_sizes),
            buckets.tolist(),
            self.weights[buckets].tolist(),
            self.bias,
        )
        schema = "gram_sizes array<int>, buckets array<int>, weights array<float>, bias double"
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(folder)

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add an ``output`` column with the probability (0 to 1) that each full text is toxic.

        Rows are scored independently, without a shuffle. Null or empty texts, and texts with no
        weighted n-grams, are scored from the bias alone.
        """
        return docs.withColumn(output, evaluate_once(self._scores(docs, text)))

    def reject(
        self, docs: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Filter out rows that score at or above ``threshold``."""
        return docs.where(self._scores(docs, text) < threshold)

    def _scores(self, docs: DataFrame, text: str) -> Column:
        weights_broadcast = docs.sparkSession.sparkContext.broadcast(self.weights)
        return apply_text_udf(
            partial(_score_batch, weights_broadcast, self.bias, self.gram_sizes),
            "double",
            text,
        )


def _hash_ngrams(
    texts: TextBatch, sizes: tuple[int, ...]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every character for each n-gram size, and the per-text offsets.

    Texts are padded with spaces and lowercased, and non-alphanumeric characters become spaces.
    """
    padded = [f" {texts[row].decode(errors='replace')} " for row in range(len(texts))]
    bounds = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    code_points = np.where(
        code_points < len(_NORMALIZATION_TABLE),
        _NORMALIZATION_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    hashes = np.zeros(len(code_points), np.uint32)
    buckets_by_size = []
    for size in range(1, max(sizes) + 1):
        last_chars = code_points[size - 1 :]
        hashes ^= hashes >> 15
        hashes[: len(last_chars)] += last_chars
        hashes *= _HASH_MULTIPLIER
        if size in sizes:
            buckets = hashes >> 32 - _BUCKET_BITS
            buckets[np.maximum(bounds[1:, None] - np.arange(1, size), 0)] = (
                _NO_NGRAM_BUCKET
            )
            buckets_by_size.append(buckets)
    return buckets_by_size, bounds


def _length_norm_factors(bounds: np.ndarray) -> np.ndarray:
    return _PRIOR_CHARACTERS / (np.diff(bounds) + _PRIOR_CHARACTERS)


def _score_batch(
    shipped: Broadcast, bias: float, sizes: tuple[int, ...], texts: TextBatch
) -> pa.Array:
    buckets_by_size, bounds = _hash_ngrams(texts, sizes)
    char_weights = sum(
        shipped.value.take(buckets) for buckets in buckets_by_size
    ).astype(np.float64)
    return pa.array(
        _sigmoid(
            bias + segment_sums(char_weights, bounds) * _length_norm_factors(bounds)
        )
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _count_ngrams(texts: TextBatch, sizes: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """Return distinct (text index, bucket) pairs, their counts, and per-text normalisation factors."""
    buckets_by_size, bounds = _hash_ngrams(texts, sizes)
    pairs = np.sort(
        (offsets_to_segment_ids(bounds) << 32 | np.stack(buckets_by_size)).ravel()
    )
    run_offsets = find_run_offsets(pairs)
    return (
        pairs[run_offsets[:-1]] >> 32,
        pairs[run_offsets[:-1]] & 0xFFFFFFFF,
        np.diff(run_offsets),
        _length_norm_factors(bounds),
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text: str,
    label: str,
    training: ToxicityTrainingConfig,
) -> DataFrame:
    """Return deduplicated ``text``, ``toxic`` rows for a label sample small enough to broadcast."""
    label_value = F.col(label).cast("double")
    valid_labels = labels.where(label_value.isin(0, 1) & F.col(id_column).isNotNull())
    valid_labels = valid_labels.select(
        F.col(id_column).alias("id"), (label_value == 1).alias("toxic")
    ).distinct()
    class_dfs = (valid_labels.where(F.col("toxic") == value) for value in (False, True))
    sampled_dfs = (
        bounded_sample(df, ["id"], training.max_examples // 2) for df in class_dfs
    )
    return (
        docs.select(
            F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text")
        )
        .join(F.broadcast(reduce(DataFrame.union, sampled_dfs)), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _compute_log_count_ratios(
    examples: DataFrame, training: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the informative buckets, their log-count ratios, and their total document frequency."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * (_NO_NGRAM_BUCKET + 1), np.int32)
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for row_slice in iter_batch_slices(batch["text"]):
                text_indices, buckets, _, _ = _count_ngrams(
                    TextBatch.of(batch["text"][row_slice]), training.gram_sizes
                )
                np.add.at(
                    counts, 2 * buckets + is_toxic[row_slice][text_indices], np.int32(1)
                )
        counts = counts.reshape(-1, 2)[:_NO_NGRAM_BUCKET]
        seen = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )

    partition_counts = map_arrow_partitions(
        examples, count_doc_frequencies, "bucket bigint, clean int, toxic int"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    with materialized(partition_counts.groupBy("bucket").agg(*sum_exprs)) as counts:
        class_totals = {
            name: total or 1
            for name, total in counts.agg(*sum_exprs).first().asDict().items()
        }
        class_priors = {
            name: total / sum(class_totals.values())
            for name, total in class_totals.items()
        }
        doc_frequency = F.col("clean") + F.col("toxic")
        log_counts = {
            c: F.log1p(F.col(c) / (training.smoothing * prior))
            for c, prior in class_priors.items()
        }
        log_likelihood_ratio = sum(
            F.col(c) * F.log(F.greatest(c, F.lit(1)) / doc_frequency / p)
            for c, p in class_priors.items()
        )
        top_features = (
            counts.where(log_likelihood_ratio > training.min_evidence)
            .select(
                "bucket",
                (log_counts["toxic"] - log_counts["clean"]).alias("ratio"),
                doc_frequency,
            )
            .orderBy(F.abs("ratio").desc(), "bucket")
            .limit(training.max_features)
            .toArrow()
        )
    buckets, ratios, occurrences = (
        column.to_numpy() for column in top_features.columns
    )
    return buckets, ratios, int(occurrences.sum())


def _build_sparse_features(
    examples: DataFrame,
    buckets: np.ndarray,
    sizes: tuple[int, ...],
    sample_fraction: float,
) -> tuple[np.ndarray, ...]:
    """Return sampled labels and CSR features in a fixed order for ``_fit_logistic_regression``."""
    bucket_to_feature = np.full(_NO_NGRAM_BUCKET + 1, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    lookup_broadcast = examples.sparkSession.sparkContext.broadcast(bucket_to_feature)

    def extract_features(texts: TextBatch) -> pa.Array:
        text_indices, ngram_buckets, counts, norm_factors = _count_ngrams(texts, sizes)
        selected = np.flatnonzero(lookup_broadcast.value[ngram_buckets] >= 0)
        values = (counts[selected] * norm_factors[text_indices[selected]]).astype(
            np.float32
        )
        entries = struct_array(
            slot=lookup_broadcast.value[ngram_buckets[selected]], value=values
        )
        return list_array(
            entries, np.searchsorted(text_indices[selected], np.arange(len(texts) + 1))
        )

    features = apply_text_udf(
        extract_features, "array<struct<slot: int, value: float>>", "text"
    )
    sample_key = (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53).alias("turn")
    sampled = (
        examples.where(sample_key < sample_fraction)
        .select(sample_key, "toxic", features.alias("features"))
        .toArrow()
    )
    lookup_broadcast.destroy()
    order = np.argsort(sampled["turn"].to_numpy())
    entries = [sampled["features"][row].values for row in order.tolist()]
    fields = (
        np.concatenate([entry.field(i).to_numpy() for entry in entries]) for i in (0, 1)
    )
    return (
        sampled["toxic"].to_numpy()[order],
        lengths_to_offsets([*map(len, entries)]),
        *fields,
    )


def _fit_logistic_regression(
    is_toxic: np.ndarray,
    bounds: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a class-balanced logistic regression by Newton's method; return coefficients and bias.

    Features are in CSR format: example ``i`` has the normalised counts
    ``values[bounds[i]:bounds[i + 1]]`` at the corresponding ``feature_indices``.
    """
    sample_weights = (
        len(is_toxic) / 2 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )

    def forward(params: np.ndarray) -> np.ndarray:
        return (
            segment_sums((params[:-1] * ratios)[feature_indices] * values, bounds)
            + params[-1]
        )

    def backward(errors: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(ratios))
        np.add.at(totals, feature_indices, np.repeat(errors, np.diff(bounds)) * values)
        return np.append(totals * ratios, errors.sum())

    def compute_loss(params: np.ndarray) -> float:
        margins = np.where(is_toxic, 1, -1) * forward(params)
        return (
            sample_weights @ np.logaddexp(0, -margins) + penalty / 2 * params @ params
        )

    def hessian_vector_product(
        curvature: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return backward(curvature * forward(direction)) + penalty * direction

    params, improvement = np.zeros(len(ratios) + 1), np.inf
    while improvement > 1e-4 * (current_loss := compute_loss(params)):
        predicted = _sigmoid(forward(params))
        gradient = backward(sample_weights * (predicted - is_toxic)) + penalty * params
        step = _solve_conjugate_gradient(
            partial(
                hessian_vector_product, sample_weights * predicted * (1 - predicted)
            ),
            -gradient,
        )
        while (improvement := current_loss - compute_loss(params + step)) < 0:
            step /= 2
        params += step
    return params[:-1], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = rhs`` by conjugate gradients."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (squared_error := residual @ residual) > 0.01 * rhs @ rhs:
        product = matvec(direction)
        step_size = squared_error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_error * direction
    return solution
