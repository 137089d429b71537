"""Tests for segmentation sampling against lattice enumeration and the SentencePiece decoder."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millwright.llm import queries
from millwright.llm.pieces import Vocabulary
from millwright.llm.segmentation import decode, sample_segmentations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def all_segmentations(vocabulary, text, alpha):
    """Return each segmentation's probability. Every character must be a vocabulary piece."""
    fallback_ids = set(vocabulary.byte_ids.tolist())
    piece_ids = {
        s: i
        for i, s in enumerate(vocabulary.surfaces.to_pylist())
        if i not in fallback_ids
    }

    def enumerate_paths(data):
        prefix_ends = [
            end for end in range(1, len(data) + 1) if data[:end] in piece_ids
        ]
        paths = [
            (piece_ids[data[:end]], *rest)
            for end in prefix_ends
            for rest in enumerate_paths(data[end:])
        ]
        return paths if data else [()]

    paths = enumerate_paths(f" {text}".encode())
    weights = np.exp([alpha * vocabulary.log_weights[list(ids)].sum() for ids in paths])
    return dict(zip(paths, weights / weights.sum()))


def test_exhaustive_sampling_returns_full_lattice_with_probabilities(spark, vocabulary):
    expected = all_segmentations(vocabulary, "the  cat.", 0.5)
    sampled_df = sample_segmentations(
        make_df(spark, [(1, "the  cat.")]), vocabulary, len(expected) + 5
    )
    samples = sampled_df.first().segmentations
    assert len(samples) == len(expected) > 50
    assert {tuple(s.ids): math.exp(s.log_prob) for s in samples} == pytest.approx(
        expected
    )
    assert {s.log_inclusion for s in samples} == {0}
    assert [s.perturbed for s in samples] == sorted(
        (s.perturbed for s in samples), reverse=True
    )


def test_distribution_matches_sampling_without_replacement(spark, vocabulary):
    exact_probs = all_segmentations(vocabulary, "to be", 0.15)
    num_rows = 20_000
    docs = spark.range(num_rows, numPartitions=2).select(
        "id", F.lit("to be").alias("text")
    )
    sampled_df = sample_segmentations(docs, vocabulary, 3, alpha=0.15, key=["id"])
    first_freqs = Counter()
    second_freqs = Counter()
    estimated_probs = Counter()
    for samples in sampled_df.toArrow()["segmentations"].to_pylist():
        first_freqs[tuple(samples[0]["ids"])] += 1 / num_rows
        second_freqs[tuple(samples[1]["ids"])] += 1 / num_rows
        for s in samples:
            estimated_probs[tuple(s["ids"])] += (
                math.exp(s["log_prob"] - s["log_inclusion"]) / num_rows
            )
    for ids, p in exact_probs.items():
        p_second = sum(
            q * p / (1 - q) for other_ids, q in exact_probs.items() if other_ids != ids
        )
        assert (
            first_freqs[ids],
            second_freqs[ids],
            estimated_probs[ids],
        ) == pytest.approx((p, p_second, p), abs=0.012)


def test_samples_are_distinct_and_decode_to_original_text(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=path)
    texts = [
        *EDGE_CASE_TEXTS,
        " lead and trail ",
        " " * 90,
        "<s> <0x41>",
        random_text("long", 200_000),
    ]
    sampled_df = sample_segmentations(make_df(spark, enumerate(texts)), vocabulary)
    for _, text, samples in collect_tuples(sampled_df, "*"):
        assert len({tuple(s["ids"]) for s in samples}) == len(samples) >= 1
        assert all(
            s["round_trip"] and tokenizer.decode(s["ids"]) == (text or "")
            for s in samples
        )
        assert all(s["log_prob"] <= 0 and s["log_inclusion"] <= 0 for s in samples)
    decoded_df = decode(
        sampled_df.withColumn("ids", F.explode("segmentations.ids")),
        vocabulary,
        output="back",
    )
    assert decoded_df.where("NOT back <=> coalesce(text, '')").isEmpty()


def test_decode_handles_edge_case_token_ids(spark, vocabulary):
    rows = [
        (0, None),
        (1, []),
        (2, [1, 272, None, 2]),
        (3, [int(vocabulary.byte_ids[0xC3])]),
    ]
    df = spark.createDataFrame(rows, "n int, ids array<int>").coalesce(1)
    assert collect_tuples(decode(df, vocabulary), "n", "text") == [
        (0, None),
        (1, ""),
        (2, "the"),
        (3, "�"),
    ]


def test_sampling_is_deterministic_given_key_and_seed(spark, vocabulary, small_folder):
    report = collect_tuples(queries.sampled_segmentations(spark, small_folder), "*")
    samples_by_id = {
        doc_id: samples for doc_id, _, round_trip, samples in report if round_trip
    }
    rows = read_rows(small_folder, "documents", "doc_id", "text")
    assert len(samples_by_id) == len(rows)
    docs = make_df(spark, [*rows[5:9], rows[5], (None, rows[5][1])]).withColumn(
        "segmentations", F.lit(0)
    )
    *keyed_rows, (_, null_id_samples) = collect_tuples(
        sample_segmentations(docs, vocabulary), "doc_id", "segmentations"
    )
    assert len(keyed_rows) == 5 and all(
        samples == samples_by_id[doc_id] for doc_id, samples in keyed_rows
    )
    reseeded = collect_tuples(
        sample_segmentations(docs, vocabulary, seed=1), "doc_id", "segmentations"
    )
    assert samples_by_id[rows[5][0]] not in (null_id_samples, reseeded[0][1])
    assert sample_segmentations(make_df(spark, []), vocabulary).collect() == []
