"""Fixity audits of WARC replicas with Merkle trees.

Each archive gets a tree whose leaves are its records and whose inner nodes are fixed ranges of
offsets. Matching root hashes mean that two copies are identical. Otherwise, only the children of
mismatched nodes are compared, level by level, to locate the corrupted records.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millwright.sources.scratch import materialize

# A node of each level spans 2**bits bytes: 64 KiB, 4 MiB, 256 MiB, 16 GiB and the whole archive.
# The shape is the same for every archive, so a root can be stored and compared years later.
_RANGE_BITS = (16, 22, 28, 34, 63)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for all archives in one replica.

    ``records`` are the leaves, as listed by ``warc.index_archives``. ``nodes`` has the ``digest``
    of each non-empty range, keyed by ``archive``, its size in ``bits`` and its start ``offset``.
    """

    records: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, index: DataFrame) -> MerkleTrees:
        """Build trees from a record index. Range sizes bound the fan-out, so no group is large.

        Duplicate rows and rows with a null archive or offset are dropped. Any other null is hashed
        as a distinct value.
        """
        columns = ["archive", "offset", "length", "digest", "record_id", "target_uri"]
        records = materialize(
            index.select(columns).dropna(subset=columns[:2]).distinct()
        )
        leaf = F.format_string("record %s %s", "length", "digest")
        levels = [records.select("archive", "offset", leaf.alias("digest"))]
        for bits in _RANGE_BITS:
            children = F.sort_array(
                F.collect_list(F.format_string("%016x %s", "offset", "digest"))
            )
            ranges = levels[-1].groupBy("archive", _range_start(bits).alias("offset"))
            digest = F.sha2(F.concat_ws("\n", F.lit(f"range {bits}"), children), 256)
            levels.append(ranges.agg(digest.alias("digest"), F.lit(bits).alias("bits")))
        return cls(records, materialize(reduce(DataFrame.union, levels[1:])))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MerkleTrees:
        """Load the trees that ``save`` wrote to ``path``."""
        return cls(
            spark.read.parquet(f"{path}/records"), spark.read.parquet(f"{path}/nodes")
        )

    def save(self, path: str) -> None:
        """Write the trees to a new directory, so that later audits need not read the archives."""
        self.records.write.parquet(f"{path}/records")
        self.nodes.write.parquet(f"{path}/nodes")

    def level(self, bits: int) -> DataFrame:
        """Return the ``archive``, ``offset`` and ``digest`` of each range of ``2**bits`` bytes."""
        return self.nodes.where(F.col("bits") == bits).drop("bits")

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``archive``."""
        return self.level(_RANGE_BITS[-1]).drop("offset")


def find_mismatched_ranges(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Search top-down for the ``archive`` and ``offset`` of the smallest mismatched ranges."""
    join_keys, mismatched, parent_bits = ["archive", "offset"], None, None
    for bits in reversed(_RANGE_BITS):
        expected, found = original.level(bits), replica.level(bits)
        if mismatched is not None:
            expected, found = (
                _filter_to_ranges(df, mismatched, parent_bits)
                for df in (expected, found)
            )
        joined = expected.join(
            found.withColumnRenamed("digest", "found"), join_keys, "full"
        )
        mismatched = materialize(joined.where("NOT digest <=> found").select(join_keys))
        parent_bits = bits
    return mismatched


def audit_replica(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Return one row per intact archive in ``replica``, and one per discrepancy in the others.

    ``status`` is ``intact`` (the digests are the archive's root), or for one record ``altered``,
    ``missing`` or ``unexpected``. Deleted or inserted bytes shift all later records, so unchanged
    records ``moved`` by the same amount are aggregated into one row with their byte span and a
    ``records`` count. ``offset``, ``length`` and ``digest`` describe the original, and the matching
    ``found_`` columns describe the replica.

    Records are matched by id, in offset order for duplicate ids, or by offset if the id is null. A
    corrupted id therefore appears as one missing and one unexpected record. If an archive exists on
    only one side, all its records are reported. Two empty replicas produce no rows.
    """
    diffs = materialize(_diff_records(original, replica))
    corrupted = diffs.where("status != 'moved'").withColumn(
        "records", F.lit(1).cast("long")
    )
    span_aggs = [
        F.expr(template.format(prefix))
        for prefix in ("", "found_")
        for template in (
            "min({0}offset) AS {0}offset",
            "max({0}offset + {0}length) - min({0}offset) AS {0}length",
        )
    ]
    moved = (
        diffs.where("status = 'moved'")
        .groupBy("archive", "status", F.expr("found_offset - offset AS shift"))
        .agg(F.count("*").alias("records"), *span_aggs)
        .drop("shift")
    )
    intact = original.roots.join(replica.roots, ["archive", "digest"])
    intact = intact.withColumns(
        {"status": F.lit("intact"), "found_digest": F.col("digest")}
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [corrupted, moved, intact],
    )


def _diff_records(original: MerkleTrees, replica: MerkleTrees) -> DataFrame:
    """Join the records in mismatched ranges and return those that differ, with a ``status``."""
    mismatched = find_mismatched_ranges(original, replica)
    compare_cols = ["offset", "length", "digest"]
    header_cols = ["record_id", "target_uri"]

    def get_keyed_records(trees: MerkleTrees) -> DataFrame:
        records = _filter_to_ranges(trees.records, mismatched, _RANGE_BITS[0])
        keyed = records.withColumn(
            "name", F.coalesce("record_id", F.col("offset").cast("string"))
        )
        window = Window.partitionBy("archive", "name").orderBy(*compare_cols)
        return keyed.withColumn("turn", F.row_number().over(window))

    found = get_keyed_records(replica).withColumnsRenamed(
        {c: f"found_{c}" for c in compare_cols + header_cols}
    )
    joined = get_keyed_records(original).join(
        found, ["archive", "name", "turn"], "full"
    )
    classified = joined.selectExpr(
        "archive",
        """CASE WHEN found_offset IS NULL THEN 'missing'
                WHEN offset IS NULL THEN 'unexpected'
                WHEN NOT (digest <=> found_digest AND length <=> found_length) THEN 'altered'
                WHEN offset != found_offset THEN 'moved' END AS status""",
        *(f"coalesce({c}, found_{c}) AS {c}" for c in header_cols),
        *compare_cols,
        *(f"found_{c}" for c in compare_cols),
    )
    return classified.where("status IS NOT NULL")


def _range_start(bits: int) -> Column:
    return F.shiftleft(F.shiftright(F.col("offset").cast("long"), bits), bits)


def _filter_to_ranges(children: DataFrame, parents: DataFrame, bits: int) -> DataFrame:
    """Keep the nodes or records that start in one of the parent ranges of ``2**bits`` bytes."""
    with_parent = children.withColumn("parent", _range_start(bits))
    join_keys = ["archive", "parent"]
    return with_parent.join(parents.toDF(*join_keys), join_keys, "semi").drop("parent")
