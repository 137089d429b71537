"""Near-duplicate detection by an inverted-index join on the coordinates of MinHash signatures.

1. Deduplicate documents with identical shingle sets into one *node*.
2. Index every node under each (coordinate, value) of its signature, then apply prefix filtering.
   With coordinates ordered by ascending value frequency, two nodes with ``t`` of ``n`` collisions
   must collide among the first ``n - t + 1``, so only the postings of that prefix are kept.
3. Assign each posting list to its *hub*, its most representative member. Near duplicates share one
   hub for nearly all their lists, so a shingle set is shuffled about once, not once per posting.
4. Partition each hub's members into tiles of bounded size that all include the hub. Each tile
   merges its posting lists and verifies candidate pairs (``minhash.link_tile``). Members connected
   to the hub need no further comparison with each other; the rest are joined with the other tiles.
5. Compute connected components over the verified edges. Each task emits only spanning trees.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.columns import (
    join_skewed,
    map_arrow_groups,
    apply_text_udf,
    replicate_rows,
    row_key,
    unique_column_name,
    expand_struct,
)
from millwright.llm.components import connected_components
from millwright.llm.minhash import SimilarityConfig, link_tile
from millwright.sources.scratch import materialize, materialized, releasing_shuffles

_SKETCH_SCHEMA = "size bigint, fingerprint struct<high: bigint, low: bigint>, signature array<bigint>"
# When sizing tiles, this many shingles count as one additional node.
_SHINGLES_PER_NODE = 4_096


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    tile_nodes: int = 128,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the cluster, and ``kept`` flags the document with that
    id. ``tile_nodes`` is the approximate number of nodes per task; it never changes the result.

    Null texts and texts with no words have no shingles and match nothing. Null ids sort last. Rows
    with the same id and text get the same result; rows that share only the id are separate
    documents, of which one is kept if they share a cluster. Shingles are compared by 64-bit hashes.
    """
    clusters = _assign_clusters(docs, similarity, id_column, text, tile_nodes)
    return clusters.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    tile_nodes: int = 128,
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` flags as ``kept``, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    key = unique_column_name(docs, "_key")
    representatives = _assign_clusters(
        docs, similarity, id_column, text, tile_nodes
    ).where("kept")
    keyed = docs.withColumn(key, row_key(id_column, text))
    return (
        keyed.join(representatives.select("key").toDF(key), key, "semi")
        .dropDuplicates([key])
        .drop(key)
    )


def _assign_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text: str,
    tile_nodes: int,
) -> DataFrame:
    """Return each row's ``key``, ``id``, ``n_shingles``, ``component_id`` and ``kept``."""
    texts = docs.select(row_key(id_column, text), id_column, text).toDF(
        "key", "id", "text"
    )
    with releasing_shuffles(docs.sparkSession):
        fingerprints, nodes, members = _compute_sketches(texts, similarity)
        with materialized(
            _compute_node_features(texts, nodes, members, similarity)
        ) as features:
            components = connected_components(
                _build_verified_edges(members, features, similarity, tile_nodes)
            )

    with_root = nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    representatives = with_root.groupBy("root").agg(
        F.min(F.struct("key", "id")).alias("leader")
    )
    assignments = join_skewed(with_root, representatives, "root").select(
        "fingerprint", "leader"
    )
    representative = F.coalesce("leader", F.struct("key", "id"))
    return fingerprints.join(assignments, "fingerprint", "left").select(
        "key",
        "id",
        F.col("size").alias("n_shingles"),
        representative["id"].alias("component_id"),
        (representative["key"] == F.col("key")).alias("kept"),
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return row fingerprints, one ``node`` per distinct shingle set, and bucket assignments."""
    sketched = expand_struct(
        texts, apply_text_udf(similarity.sketch, _SKETCH_SCHEMA, "text")
    ).drop("text")
    # Generated ids depend on the partitioning, so materialize them to keep them stable.
    with materialized(
        sketched.withColumn("node", F.monotonically_increasing_id())
    ) as sketches:
        fingerprints = materialize(sketches.drop("signature"))
        nodes = materialize(
            fingerprints.where("size > 0")
            .groupBy("fingerprint", "size")
            .agg(
                F.min(F.struct("key", "id", "node")).alias("first"),
                F.count("*").alias("copies"),
            )
            .select("fingerprint", "size", "copies", "first.*")
        )
        node_signatures = nodes.join(sketches.select("node", "signature"), "node")
        return fingerprints, nodes, _assign_buckets(node_signatures, similarity)


def _compute_node_features(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the ``signature`` and ``shingles`` of each member ``node`` from one of its texts."""
    candidates = nodes.join(members, "node", "semi").select("key", "node")
    candidate_texts = texts.join(candidates, "key").dropDuplicates(["key"])
    features = apply_text_udf(
        similarity.describe, "signature array<long>, shingles array<long>", "text"
    )
    return expand_struct(candidate_texts, features).select(
        "node", "signature", "shingles"
    )


def _assign_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket nodes by hub, returning ``hub``, ``node``, ``size`` and the ``posted`` coordinates."""
    postings = nodes.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    # A token packs a coordinate and the hash of its value into one integer.
    mask = 2 ** similarity.coordinates.bit_length() - 1
    token = F.xxhash64("value").bitwiseAND(~mask) + F.col("coordinate")
    postings = postings.select("node", token.alias("token"))
    token_counts = (
        postings.groupBy("token").agg(F.count("*").alias("length")).where("length > 1")
    )

    # Values unique to a node sort first, so each takes up one position of the prefix.
    prefix_length = F.size("shared") - similarity.min_collisions + 1
    prefixes = materialize(
        join_skewed(postings, token_counts, "token")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "token"))).alias("shared"),
            F.sum("length").alias("company"),
        )
        .where(prefix_length > 0)
        .join(nodes.select("node", "size", "copies"), "node")
        .withColumn("tokens", F.slice("shared.token", 1, prefix_length))
        .drop("shared")
    )
    postings = prefixes.withColumn("token", F.explode("tokens")).drop("tokens")
    hub = F.max(F.struct("company", "copies", "node"))["node"]
    token_hubs = postings.groupBy("token").agg(
        hub.alias("hub"), F.count("*").alias("length")
    )
    return materialize(
        join_skewed(postings, token_hubs.where("length > 1"), "token")
        .groupBy("hub", "node", "size")
        .agg(F.collect_list(F.col("token").bitwiseAND(mask)).alias("posted"))
    )


def _build_verified_edges(
    members: DataFrame,
    features: DataFrame,
    similarity: SimilarityConfig,
    tile_nodes: int,
) -> DataFrame:
    """Return (``node``, ``root``) edges that span every component of the verified matches."""
    load = F.sum(1 + F.col("size") / _SHINGLES_PER_NODE)
    n_blocks = F.least(F.ceil(load / tile_nodes), F.count("*"))

    def hash_partition(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_column)

    def link_tiles(tiles: DataFrame) -> DataFrame:
        link_fn = partial(link_tile, similarity.min_collisions, similarity.ratio)
        schema = "hub bigint, node bigint, root bigint"
        return materialize(
            map_arrow_groups(tiles, ["hub", "block", "turn"], link_fn, schema)
        )

    members = join_skewed(
        members, members.groupBy("hub").agg(n_blocks.alias("blocks")), "hub"
    )
    with_features = members.join(features, "node")
    needs_replication = F.expr("node = hub AND blocks > 1")
    local_edges = link_tiles(
        with_features.where(~needs_replication)
        .withColumn("block", hash_partition("blocks"))
        .unionByName(
            replicate_rows(
                with_features.where(needs_replication), "node", "blocks", "block"
            )
        )
        .withColumns({"turn": F.lit(0), "root": F.col("node"), "probe": F.lit(True)})
    )

    candidates = members.where("blocks > 1").join(local_edges, ["hub", "node"], "left")
    candidates = materialize(candidates.withColumn("root", F.coalesce("root", "node")))
    if not candidates.where("root != hub").isEmpty():
        candidates = materialize(_prune_candidates(candidates, features, similarity))
    unmatched = candidates.where("root != hub")
    if unmatched.isEmpty():
        return local_edges.drop("hub")

    probe_block_counts = unmatched.groupBy("hub").agg(n_blocks.alias("turns"))
    candidates = join_skewed(candidates, probe_block_counts, "hub").join(
        features, "node"
    )
    probe_side = replicate_rows(
        candidates.where("root != hub"), "node", "blocks", "block"
    )
    probe_side = probe_side.withColumns(
        {"turn": hash_partition("turns"), "probe": F.lit(True)}
    )
    build_side = candidates.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    )
    build_side = build_side.withColumns(
        {"block": hash_partition("blocks"), "probe": F.lit(False)}
    )
    return local_edges.union(link_tiles(probe_side.unionByName(build_side))).drop("hub")


def _prune_candidates(
    candidates: DataFrame, features: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop candidates that have too many unique shingles to match any other candidate.

    The bound never drops a true match. It keeps the work linear when many pages share a template.
    """
    shingles = features.join(candidates, "node", "semi").withColumn(
        "hash", F.explode("shingles")
    )
    shingle_counts = shingles.groupBy("hash").agg(
        F.min("node").alias("node"), F.count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.where("n = 1").groupBy("node").agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
    numerator, denominator = similarity.ratio
    eligible = candidates.join(unique_counts, "node", "left").where(
        denominator * max_overlap >= numerator * F.col("size")
    )
    with_min_size = join_skewed(
        eligible, eligible.groupBy("hub").agg(F.min("size").alias("least")), "hub"
    )
    min_union = F.col("size") + F.col("least") - max_overlap
    return with_min_size.where(
        denominator * max_overlap >= numerator * min_union
    ).select(*candidates.columns)
