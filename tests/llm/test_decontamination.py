"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import hashlib
import re
from collections import defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm import decontamination, queries
from millwright.llm.decontamination import Benchmark, decontaminate, find_contamination
from millwright.llm.texts import TextBatch
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    random_text,
    read_rows,
    collect_tuples,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
QUESTION = random_text("question", 25)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for n in ngram_sizes:
            for start in range(len(words) - n + 1):
                if ids := ngram_index.get(tuple(words[start : start + n])):
                    hit_positions.update(range(start, start + n))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def test_overlap_report_matches_brute_force_on_sample_data(spark, medium_folder):
    rows = read_rows(medium_folder, "documents", "doc_id", "text")
    overlaps = brute_force(
        rows, read_rows(medium_folder, "benchmark", "item_id", "text")
    )
    expected = sort_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in overlaps
    )
    report = queries.benchmark_overlap(spark, medium_folder)
    assert collect_tuples(report, "*") == expected and any(row[-1] for row in expected)
    assert "hashpartitioning" not in physical_plan(report)


@pytest.mark.parametrize("part_bytes", [2**20, 200])
def test_edge_cases_match_brute_force_with_single_or_multipart_benchmark(
    spark, part_bytes
):
    words = QUESTION.split()
    items = [
        (9, QUESTION),
        (10, QUESTION),
        (10, QUESTION),
        (2, "Émile 42"),
        (3, "?"),
        (4, None),
    ]
    items += [(None, "zebra"), (5, " ".join(words[20:] + ["quiz"] * 5))]
    texts = [
        *EDGE_CASE_TEXTS,
        ", ".join(words[3:13]).upper(),
        " ".join(words[3:12]),
        " ".join(words[12:15]),
    ]
    texts += ["ÉMILE_42!", "émile 42", "a Zebra", QUESTION + " quiz" * 6]
    texts += [f"{random_text('long', 70_000)} {QUESTION}"]
    rows = [*enumerate(texts), (None, QUESTION), (1, QUESTION), (1, QUESTION)]
    benchmark = Benchmark(make_df(spark, items, ITEM_SCHEMA), part_bytes=part_bytes)
    result = find_contamination(make_df(spark, rows), benchmark)
    assert collect_tuples(
        result, "doc_id", "n_words", "n_hit", "hit_items"
    ) == sort_rows(brute_force(rows, items))


def test_hash_collision_is_not_a_match():
    ngram_index = decontamination._NgramIndex.of(
        pa.table({"id": ["1"], "text": ["red fox"]}), 10
    )
    texts = TextBatch.of(pa.array(["a red fox"]))
    assert list(ngram_index.hits(texts, texts.split())) == [(2, 9, {"1"})]
    colliding_index = replace(ngram_index, data=b"big dog")
    assert list(colliding_index.hits(texts, texts.split())) == []


def test_removes_spans_or_documents_and_preserves_other_columns(spark):
    rows = [(1, f"Déjà: {QUESTION}. Fin"), (2, "clean"), (3, None)]
    docs = make_df(spark, rows).withColumns({"_findings": F.lit(0), "n_hit": F.lit(8)})
    benchmark = Benchmark(make_df(spark, [(1, QUESTION)], ITEM_SCHEMA))
    clean_rows = [(2, "clean", 0, 8), (3, None, 0, 8)]
    assert collect_tuples(decontaminate(docs, benchmark), "*") == clean_rows
    spans_removed = decontaminate(docs, benchmark, remove="spans")
    assert collect_tuples(spans_removed, "*") == [(1, "Déjà: . Fin", 0, 8), *clean_rows]
    assert physical_plan(spans_removed).count("ArrowEvalPython") == 2
    assert collect_tuples(find_contamination(docs, benchmark), "n_hit") == [
        (0,),
        (0,),
        (25,),
    ]


def test_empty_tables(spark):
    empty_benchmark = Benchmark(make_df(spark, [], ITEM_SCHEMA))
    result = find_contamination(make_df(spark, [(1, "a b")]), empty_benchmark)
    assert collect_tuples(result, "n_words", "n_hit", "hit_spans", "hit_items") == [
        (2, 0, [], [])
    ]
    assert find_contamination(make_df(spark, []), empty_benchmark).collect() == []
