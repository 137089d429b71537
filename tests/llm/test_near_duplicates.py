"""Tests for near-duplicate detection against all-pairs Jaccard similarity of shingle sets."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from millwright.llm import queries
from millwright.llm.columns import replicate_rows
from millwright.llm.components import connected_components
from millwright.llm.minhash import SimilarityConfig
from millwright.llm.near_duplicates import cluster_near_duplicates, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    random_text,
    read_rows,
    table,
    collect_tuples,
    write_data_folder,
)


def brute_force(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {i: low if root == high else root for i, root in roots.items()}
    return [(i, len(shingles[i]), roots[i], roots[i] == i) for i in sorted(shingles)]


def apply_random_edits(text, seed, num_edits, num_variants=10**9):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(num_variants)}"
    return " ".join(words)


def test_query_matches_brute_force_on_sample_data(spark, small_folder):
    expected = brute_force(read_rows(small_folder, "documents", "doc_id", "text"), 85)
    assert (
        collect_tuples(queries.near_duplicate_classes(spark, small_folder), "*")
        == expected
    )


def test_edge_cases_ties_chains_and_large_clusters_with_small_tiles(spark):
    tie_words = random_text("tie", 104).split()
    chain_words = random_text("chain", 400).split()
    long_text = random_text("long", 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "two one",
        "É",
        "é",
    ]
    texts += [
        " ".join(tie_words),
        " ".join(tie_words[:84]),
        " ".join(tie_words[21:]),
        long_text,
        apply_random_edits(long_text, 0, 900),
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    original = random_text("crowd", 130)
    texts += [original] * 30 + [
        apply_random_edits(original, i, 1 + i % 5, 2) for i in range(150)
    ]
    texts += [
        apply_random_edits(apply_random_edits(original, -(i // 2), 6), i, 1)
        for i in range(2, 30)
    ]
    random.Random(0).shuffle(texts)
    rows = [(3 * i - 99, text) for i, text in enumerate(texts)]
    clusters = cluster_near_duplicates(make_df(spark, rows), tile_nodes=16)
    assert collect_tuples(clusters, "*") == brute_force(rows, 80)


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    a, b, c = (random_text(seed, 60) for seed in "abc")
    rows = [
        (None, a),
        (4, a),
        (4, a),
        (5, f"{a} more"),
        (None, b),
        (4, c),
        (6, None),
        (7, None),
    ]
    extra_columns = dict.fromkeys(["_key", "key", "kept", "node", "a.b"], F.lit(0))
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows).withColumns(extra_columns)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *extra_columns]
    assert set(actual := collect_tuples(deduplicated_df, "doc_id", "text")) == {
        (4, a),
        (4, c),
        (6, None),
        (7, None),
        (None, b),
    }
    assert len(actual) == 5


def test_query_keeps_all_rows_with_min_id_in_cluster(spark, tmp_path):
    text = random_text("shared id", 90)
    folder = write_data_folder(
        tmp_path, documents=table([(1, text), (1, f"{text} more"), (2, text)])
    )
    actual = collect_tuples(
        queries.near_duplicate_classes(spark, folder), "doc_id", "component_id", "kept"
    )
    assert actual == [(1, 1, True), (1, 1, True), (2, 1, False)]


def test_replicate_rows_spreads_copies_across_partitions(spark):
    counts = [1, 2, 3, 9, 10, 2_000]
    df = spark.createDataFrame(enumerate(counts), "node long, n long").coalesce(1)
    replicated_df = replicate_rows(df, "node", "n", "copy").withColumn(
        "task", F.spark_partition_id()
    )
    actual = replicated_df.toPandas()
    expected = [(node, copy) for node, n in enumerate(counts) for copy in range(n)]
    assert sorted(zip(actual["node"], actual["copy"])) == expected
    assert actual["task"].value_counts().max() < len(actual) / 3


def test_empty_table(spark):
    clusters = cluster_near_duplicates(make_df(spark, []))
    assert (
        clusters.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and clusters.isEmpty()
    )


def test_min_collisions_is_derived_from_miss_rate():
    assert SimilarityConfig(1.0).min_collisions == 64
    assert (
        SimilarityConfig(0.5, coordinates=10, miss_rate=11.5 / 1024).min_collisions == 2
    )
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityConfig(0.1)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 199)),
        (7, 7),
        (199, 100),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2)
    )
    assert collect_tuples(components, "*") == [
        (n, n // 100 * 100) for n in [*range(1, 40), *range(101, 200)]
    ]
