"""End-to-end tests for the corpus pipeline, using synthetic documents with one case per stage."""

import json

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import random_text, table, collect_tuples, write_data_folder

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "_key": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def run(spark, folder, rows, labels, benchmark_items):
    documents = table(
        [(i, text, text and len(text) or 0, 7) for i, text in rows], DOCUMENT_SCHEMA
    )
    tables = {
        "documents": documents,
        "labels": table(labels, LABEL_SCHEMA),
        "benchmark": table(benchmark_items, ITEM_SCHEMA),
    }
    return corpus_pipeline.run(spark, write_data_folder(folder, **tables))


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {i: random_text(i, 80) for i in range(60)} | {
        60: None,
        61: "",
        62: random_text("long", 60_000),
    }
    toxic = {
        i: f"{random_text(i, 20)} zorgblat {random_text(-i, 20)} zorgblat"
        for i in range(100, 130)
    }
    question = random_text("question", 14)
    unique_text = random_text("own", 90)
    stage_cases = {
        200: f"{clean[1]} more",
        201: f"{unique_text}|{clean[2]}",
        202: f"{random_text(202, 50)} {question}",
    }
    stage_cases |= {203: clean[3][:200], None: random_text("nameless", 30)}
    labels = [(i, int(i in toxic)) for i in [*range(50), *range(100, 120)]]
    rows = [*(clean | toxic | stage_cases).items(), (5, clean[5])]

    result = run(spark, tmp_path, rows, labels, [(1, question)])
    assert result.columns == [*DOCUMENT_SCHEMA.names, "segmentations"]
    expected = clean | {201: f"{unique_text}|", None: stage_cases[None]}
    actual = collect_tuples(result, *DOCUMENT_SCHEMA.names)
    assert actual == [(i, text, len(text or ""), 7) for i, text in expected.items()]
    assert result.where("NOT forall(segmentations, s -> s.round_trip)").isEmpty()


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    data_dir = write_data_folder(
        tmp_path, documents=table((i, random_text(i, 3)) for i in range(6))
    )
    work_dir, calls = tmp_path / "work", []

    def keep_odd_ids(spark, docs, sf_dir):
        calls.append("odd")
        return docs.where("doc_id % 2 = 1")

    def keep_small_ids(spark, docs, sf_dir):
        calls.append("small")
        return docs.where(
            "doc_id < 4" if len(calls) > 2 else "raise_error('stopped') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("odd", keep_odd_ids), ("small", keep_small_ids)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_in_folder(spark, data_dir, str(work_dir))
    assert collect_tuples(
        corpus_pipeline.run_in_folder(spark, data_dir, str(work_dir)), "doc_id"
    ) == [(1,), (3,)]
    assert calls == ["odd", "small", "small"]
    assert json.loads((work_dir / "odd.json").read_text())["documents"] == 3

    (tmp_path / "other").mkdir()
    other_data_dir = write_data_folder(tmp_path / "other", documents=table([]))
    with pytest.raises(ValueError, match="holds the results"):
        corpus_pipeline.run_in_folder(spark, other_data_dir, str(work_dir))


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], [], []).collect() == []
