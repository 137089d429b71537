"""Tests for the toxicity classifier, using held-out accuracy. The insults are invented words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm import queries
from millwright.llm.toxicity import ToxicityModel, ToxicityTrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_rows,
    table,
    collect_tuples,
    write_data_folder,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
INSULTS = ["Zorgblat", "zorgblats!", "KRÜXFEND", "krüxfendish"]


def make_labelled_documents(ids):
    """Return document rows and label rows, with every fourth document toxic."""
    insults = {
        i: f"{INSULTS[i // 4 % 4]} {INSULTS[i // 16 % 4]}" for i in ids if i % 4 == 0
    }
    rows = [
        (i, f"{random_text(i, 30)} {insults.get(i, '')} {random_text(-i, i % 70)}")
        for i in ids
    ]
    return rows, [(i, int(i in insults)) for i in ids]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_documents(range(400))
    rows += [(None, "zorgblat"), (400, None), (401, "unlabelled"), *rows[:3] * 50]
    labels += [(None, 0), (400, 0), (401, None), (401, 7), (0, 0), *labels[:9]]
    config = ToxicityTrainingConfig(max_examples=300, max_entries=2_500)
    return ToxicityModel.fit(
        make_df(spark, rows), make_df(spark, labels, LABEL_SCHEMA), training=config
    )


def test_bounded_training_on_dirty_labels_classifies_unseen_texts(spark, model):
    rows, labels = make_labelled_documents(range(1_000, 1_200))
    assert collect_tuples(model.reject(make_df(spark, rows)), "doc_id") == [
        (i,) for i, is_toxic in labels if not is_toxic
    ]


def test_score_handles_edge_cases_and_long_texts(spark, model):
    long_text = random_text("long", 60_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " zorgblat krüxfend" * 1_500]
    docs = make_df(spark, [*enumerate(texts), (None, None), (0, None)]).withColumn(
        "score", F.lit("old")
    )
    scores = [
        score for _, score in collect_tuples(model.score(docs), "doc_id", "score")
    ]
    assert [score >= 0.5 for score in scores] == [False] * (len(texts)) + [True, False]
    assert (
        scores[0]
        == scores[1]
        == scores[2]
        == scores[-1]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert [
        s for _, s in collect_tuples(model.score(docs.coalesce(1)), "doc_id", "score")
    ] == scores
    assert model.score(make_df(spark, [])).collect() == []


def test_model_save_load_round_trip(spark, model, tmp_path):
    untrained = ToxicityModel((3,), np.zeros_like(model.weights), -np.inf)
    for name, saved in (("trained", model), ("untrained", untrained)):
        saved.save(spark, f"{tmp_path}/{name}")
        loaded = ToxicityModel.load(spark, f"{tmp_path}/{name}")
        assert (loaded.gram_sizes, loaded.bias) == (saved.gram_sizes, saved.bias)
        assert np.array_equal(loaded.weights, saved.weights)


@pytest.mark.parametrize("labels, score", [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_fewer_than_two_classes(spark, labels, score):
    docs = make_df(spark, [(1, "some text")])
    assert (
        ToxicityModel.fit(docs, make_df(spark, labels, LABEL_SCHEMA))
        .score(docs)
        .first()
        .score
        == score
    )


def test_held_out_labels_are_predicted_without_leakage(spark, medium_folder, tmp_path):
    labels = dict(read_rows(medium_folder, "labels", "doc_id", "toxic"))
    rows = collect_tuples(queries.toxicity_scores(spark, medium_folder), "*")
    assert all(
        is_held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, is_held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    held_out = {
        i: predicted
        for i, is_held_out, _, predicted in rows
        if is_held_out and i in labels
    }
    assert np.mean([predicted == labels[i] for i, predicted in held_out.items()]) > 0.9
    assert np.mean([predicted for i, predicted in held_out.items() if labels[i]]) > 0.6

    flipped_labels = table(
        [(i, is_toxic ^ (i in held_out)) for i, is_toxic in labels.items()],
        LABEL_SCHEMA,
    )
    documents = table(read_rows(medium_folder, "documents", "doc_id", "text"))
    folder = write_data_folder(tmp_path, documents=documents, labels=flipped_labels)
    assert collect_tuples(queries.toxicity_scores(spark, folder), "*") == rows
