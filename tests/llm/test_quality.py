"""Tests for the quality rules, using a pure-Python reference and texts of known quality."""

import base64
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from millwright.llm import queries
from millwright.llm.quality import CompressionBands, assess_quality
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    random_text,
    read_rows,
    collect_tuples,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force(spark, small_folder):
    phrase = random_text("twelve", 12)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \nA\n\na",
        "a\0 a\0\0 a\xa0b <&>",
        "w " * 8,
        "w " * 9,
    ]
    texts += [f"{phrase} {random_text(1, n)} {phrase}" for n in (55, 56)] + [
        random_text("long", 90_000)
    ]
    rows = [*enumerate(texts), (0, phrase), (0, phrase), (None, phrase)]
    rows += read_rows(small_folder, "documents", "doc_id", "text")
    expected = sort_rows((doc_id, *brute_force(text or "")) for doc_id, text in rows)
    assert (
        collect_tuples(assess_quality(make_df(spark, rows)), "doc_id", *BASE_COLUMNS)
        == expected
    )


def test_compression_bands_reject_junk_that_passes_word_rules(spark):
    # Synthetic junk: encoded random bytes, and templated text with no repeated word 8-gram.
    rng = random.Random(0)
    noise = " ".join(base64.b85encode(rng.randbytes(40)).decode() for _ in range(160))
    template = " ".join(f"the_value_of_this_counter_is_now {i}" for i in range(220))
    rows = enumerate(
        [
            random_text(1, 900),
            noise,
            template,
            noise + template,
            random_text(2, 22),
            None,
        ]
    )
    assert collect_tuples(
        assess_quality(make_df(spark, rows)), "doc_id", "band", "base_failed", "kept"
    ) == [
        (0, "ok", False, True),
        (1, "incompressible", False, False),
        (2, "repetitive", False, False),
        (3, "bad_chunks", False, False),
        (4, "ok", False, True),
        (5, "ok", True, False),
    ]


def test_band_limits_are_length_dependent_and_inclusive():
    bands = CompressionBands(((100, 0.5, 1.0), (10_000, 0.25, 0.5)))
    lengths = np.array([99, 100, 100, 100, 100, 1_000, 1_000, 10**6, 10**6])
    compressed_sizes = np.array([1, 49, 50, 100, 101, 374, 376, 300_000, 600_000])
    assert bands.side(lengths, compressed_sizes).tolist() == [
        0,
        -1,
        0,
        0,
        1,
        -1,
        0,
        0,
        1,
    ]


def test_compression_bands_keep_documents_labelled_good(spark, medium_folder):
    labels = dict(read_rows(medium_folder, "labels", "doc_id", "quality"))
    quality_df = queries.quality_verdicts(spark, medium_folder)
    assert {
        band
        for i, band in collect_tuples(quality_df, "doc_id", "band")
        if labels.get(i)
    } == {"ok"}
    plan = physical_plan(quality_df.where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "hashpartitioning" not in plan


def test_column_name_collisions_and_empty_table(spark):
    docs = make_df(spark, [(1, "a b")]).withColumns(
        {"n_words": F.lit("old"), "_fields": F.lit(7)}
    )
    assert collect_tuples(assess_quality(docs), "n_words", "_fields") == [(2, 7)]
    assert assess_quality(make_df(spark, [])).select("kept").collect() == []
