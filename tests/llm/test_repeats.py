"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.llm import queries, repeat_shards
from millwright.llm.bwt import build_lcp_array, build_suffix_array
from millwright.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    random_text,
    read_rows,
    collect_tuples,
)


def brute_force(rows, min_length):
    """Yield each row's document ID, UTF-8 bytes and repeated byte ranges."""
    seen = set()
    for doc_id, text in sort_rows(rows):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                repeat_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        yield doc_id, data, [run.span() for run in re.finditer(b"\1+", repeat_mask)]


def assert_matches_brute_force(spark, rows, min_length, tasks=3, **options):
    docs = make_df(spark, rows).repartition(tasks)
    actual = collect_tuples(
        find_repeats(docs, min_length, **options), "doc_id", "repeats"
    )
    actual = [
        (doc_id, [(s["start"], s["end"]) for s in spans]) for doc_id, spans in actual
    ]
    assert actual == [
        (doc_id, spans) for doc_id, _, spans in brute_force(rows, min_length)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 2, 2, 257]), max_size=120), st.integers(1, 40))
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(symbols, limit):
    symbols = [*symbols, 0]
    sequence = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(sequence, limit)
    prefixes = [symbols[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(sequence[suffix_array - 1], limit).tolist() == expected


def test_query_matches_brute_force_on_sample_data(spark, small_folder):
    expected = []
    for doc_id, data, spans in brute_force(
        read_rows(small_folder, "documents", "doc_id", "text"), 100
    ):
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert (
        collect_tuples(queries.repeated_passages(spark, small_folder), "*") == expected
    )


def test_edge_cases_long_texts_and_min_length_boundary(spark):
    passage = random_text("passage", 60)
    long_text = random_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"1{passage[:99]}1",
        f"2{passage[100:200]}2",
        "z" * 100,
        "y" * 101,
    ]
    texts += [
        passage[200:250],
        passage[250:300],
        long_text + long_text[5_000:90_000],
        long_text[-70_000:],
    ]
    assert_matches_brute_force(
        spark, [(7 * i - 50, text) for i, text in enumerate(texts)], 100
    )


def test_frequent_duplicates_are_resolved_over_multiple_passes(spark):
    rng = random.Random(1)
    original = random_text("original", 70)
    line = random_text("line", 13)
    texts = [original] * 40 + [
        f"{random_text(i % 50, 9)}{line}{random_text(-i, 9)}" for i in range(70)
    ]
    texts += [
        f"{original[:pos]}#{original[pos:]}" for pos in rng.choices(range(400), k=60)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), 100, fan_in=4)


def test_line_repeated_across_partitions_does_not_skew_one_bucket(spark, monkeypatch):
    reduce_skew = repeat_shards._uncrowded
    max_bucket_sizes = []

    def record_bucket_sizes(anchors, partitioner):
        pruned = reduce_skew(anchors, partitioner)
        for packed in (anchors, pruned):
            sizes = packed.groupBy("bucket").agg(F.sum(F.length("records")))
            max_bucket_sizes.append(max(size for _, size in sizes.collect()))
        return pruned

    monkeypatch.setattr(repeat_shards, "_CROWDED_RECORDS", 100)
    monkeypatch.setattr(repeat_shards, "_uncrowded", record_bucket_sizes)
    hot_line = random_text("line", 30)[:100]
    rare_line = random_text("rare", 40)
    texts = [*[hot_line] * 400, rare_line, f"{hot_line} {rare_line}"]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100, tasks=12)
    before, after = max_bucket_sizes[:2]
    assert after < 0.6 * before


def test_short_windows_over_two_letter_alphabet(spark):
    rows = [(i, random_text(i, i % 9, "ab")) for i in range(60)]
    assert_matches_brute_force(spark, rows, 9)


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = random_text(1, 40)
    other_text = random_text(2, 40)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, text),
        (6, text),
        (7, other_text),
        (7, other_text + "!"),
    ]
    extra_columns = dict.fromkeys(
        ["_key", "_SPANS", "_repeats", "key", "data", "a.b"], F.lit("mine")
    )
    cleaned_df = remove_repeats(make_df(spark, rows).withColumns(extra_columns))
    assert cleaned_df.columns == ["doc_id", "text", *extra_columns]
    result = collect_tuples(cleaned_df, "*")
    assert {row[2:] for row in result} == {("mine",) * len(extra_columns)}
    actual = [row[:2] for row in result]
    assert actual[:4] == [(5, text), (5, text), (6, ""), (6, "")] and actual[6] == (
        None,
        "",
    )
    assert {row[1] for row in actual[4:6]} in (
        {other_text, "!"},
        {other_text + "!", ""},
    )


def test_partially_matched_multibyte_character_is_fully_removed(spark):
    shared_prefix = random_text(3, 30)
    rows = [(1, f"{shared_prefix}é"), (2, f"{shared_prefix}è end"), (3, None)]
    assert collect_tuples(remove_repeats(make_df(spark, rows)), "*") == [
        rows[0],
        (2, " end"),
        (3, None),
    ]


def test_empty_table_and_invalid_arguments(spark):
    result = find_repeats(make_df(spark, []))
    assert result.columns == ["doc_id", "text", "repeats"] and result.isEmpty()
    with pytest.raises(ValueError, match="min_length"):
        find_repeats(make_df(spark, []), 0)
