"""Skew handling: detect groups too large for one task, split them, and salt joins on hot keys.

A small sample identifies the hot groups and their block boundaries. It affects only partitioning:
every row is processed, and no result depends on the sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from millwright.operators.scans import unbounded_frame
from millwright.sources.scratch import materialize

# Session config keys. The first overrides the maximum rows of a single group per task.
GROUP_ROWS_CONF_KEY = "spark.millwright.maxGroupRows"
BROADCAST_BYTES_CONF_KEY = "spark.millwright.maxBroadcastBytes"
TASK_ROWS_CONF_KEY = "spark.millwright.rowsPerTask"

# A job fails if its hot groups need more block boundaries than this. The limit bounds the size of
# all per-block tables, so they can be broadcast or collected.
MAX_CUTS = 2**20

# Target boundary count. Blocks grow to stay near it, up to half of the per-task group row limit.
_PREFERRED_CUTS = 32_768
_MIN_GROUP_ROWS = 10_000
_MAX_GROUP_ROWS = 8_000_000
_MAX_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_ROWS_PER_TASK = 500_000
_BLOCKS_PER_TASK = 8
_SAMPLES_PER_BLOCK = 32
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class _Sample:
    """Sampled rows, the expected sample size per block and per full task, and the block count."""

    rows: DataFrame
    per_block: int
    per_task: float
    blocks: int

    def is_hot(self, sample_count: Column) -> Column:
        return sample_count > self.per_task


@dataclass(frozen=True)
class GroupSizes:
    """Row counts of a table and its largest group, for callers that know them without a scan."""

    total: int
    largest: int


@dataclass(frozen=True)
class Blocks:
    """Rows with a block number, the highest block number, and a cheap predicate for hot groups."""

    rows: DataFrame
    last: int
    is_hot: Column


def _sample_for_skew(
    rows: DataFrame, sizes: GroupSizes | None = None
) -> _Sample | None:
    """Return a bounded sample, or ``None`` if no group can exceed the per-task row limit."""
    spark = rows.sparkSession
    total = sizes.total if sizes else rows.count()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = total // max(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    default_limit = min(max(rows_per_partition, _MIN_GROUP_ROWS), _MAX_GROUP_ROWS)
    row_limit = int(spark.conf.get(GROUP_ROWS_CONF_KEY, str(default_limit)))
    if (sizes.largest if sizes else total) <= row_limit:
        return None
    target_block_size = max(row_limit // _BLOCKS_PER_TASK, total // _PREFERRED_CUTS)
    block_size = max(min(target_block_size, row_limit // 2), 1)
    per_block = min(block_size, _SAMPLES_PER_BLOCK)
    rate = per_block / block_size
    return _Sample(
        rows.sample(rate, seed=0), per_block, row_limit * rate, total // block_size
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or group."""
    return int(spark.conf.get(TASK_ROWS_CONF_KEY, str(_DEFAULT_ROWS_PER_TASK)))


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], total: int
) -> DataFrame:
    """Repartition about ``total`` rows by ``keys``, scaling the partition count to bound task size.

    Later windows and aggregates whose keys include these need no additional shuffle.
    """
    spark = rows.sparkSession
    partitions = max(
        spark.sparkContext.defaultParallelism, total // get_rows_per_task(spark) + 1
    )
    return rows.repartition(partitions, *keys)


def sort_key(order: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order`` columns, ascending with nulls last."""
    return F.expr(f"struct({_sort_fields(order)})")


def _sort_fields(order: Sequence[str]) -> str:
    return ", ".join(
        f"{name} IS NULL AS n{i}, {name} AS v{i}" for i, name in enumerate(order)
    )


def as_json(column: str) -> Column:
    """Serialize a struct or array to JSON that round-trips through ``json_literal``."""
    return F.to_json(column, _LOSSLESS_JSON_OPTIONS)


def json_literal(text: str, data_type: DataType) -> Column:
    """Parse JSON into a typed literal; unlike ``lit``, this keeps timestamps time-zone naive."""
    return F.from_json(F.lit(text), data_type, _LOSSLESS_JSON_OPTIONS)


def with_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    sizes: GroupSizes | None = None,
) -> Blocks:
    """Split each hot group into blocks of consecutive rows, numbered in column ``name``.

    Rows of other groups are in block 0; within a hot group the numbers are positive and increase
    with ``order``. The boundaries are literals in the query plan, so block assignment is
    deterministic across task retries.
    """
    group_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
    range_key = F.expr(f"struct({group_hash} AS group, {_sort_fields(order)})")
    keys_df = rows.select(range_key.alias("point"))
    bounds = _choose_block_boundaries(_sample_for_skew(keys_df, sizes))
    if not bounds:
        return Blocks(rows.withColumn(name, F.lit(0)), 0, F.lit(False))

    hot_groups = ", ".join(
        f"{key_hash}L" for key_hash in sorted({bound.group for bound in bounds})
    )
    is_hot = F.expr(f"{group_hash} IN ({hot_groups})")
    search_df = rows.withColumns(
        {"_point": F.when(is_hot, range_key), "_passed": F.lit(0)}
    )
    # Binary search, with one projection per step so that it compiles. Each step appends one bit to
    # the count of boundaries at or below the row, and embeds only its own candidate pivots.
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = ",".join(bound.json for bound in bounds[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = F.get(
            json_literal(f"[{pivots}]", ArrayType(keys_df.schema[0].dataType)),
            "_passed",
        )
        bit_value = F.when(pivot <= F.col("_point"), 1).otherwise(0)
        search_df = search_df.withColumn("_passed", F.expr("2 * _passed") + bit_value)
    # The generator blocks predicate pushdown, which would inline the search in a filter many times.
    block_id = F.expr("explode(array(IF(_point IS NULL, 0, _passed + 1)))")
    return Blocks(
        search_df.select(*rows.columns, block_id.alias(name)), len(bounds) + 1, is_hot
    )


def _choose_block_boundaries(sample: _Sample | None) -> list[Row]:
    """Return sorted, evenly spaced boundaries for hot groups, with ``group`` and ``json``."""
    if sample is None:
        return []
    window = Window.partitionBy("point.group").orderBy("point")
    ranked_df = sample.rows.withColumns(
        {
            "place": F.row_number().over(window),
            "size": F.count("*").over(unbounded_frame(window)),
        }
    )
    bounds = ranked_df.where(
        sample.is_hot(F.col("size")) & (F.col("place") % sample.per_block == 0)
    )
    bounds = bounds.select("point.group", "place", as_json("point").alias("json"))
    if sample.blocks > MAX_CUTS // 2 and bounds.count() > MAX_CUTS:
        raise ValueError(
            f"the hot groups need over {MAX_CUTS} cuts; raise {GROUP_ROWS_CONF_KEY}"
        )
    return sorted(bounds.collect())


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, handling skewed join keys.

    The lookup's size is estimated first, so it should be cheap to read twice. A small one is
    broadcast. Otherwise hot keys are salted and only their lookup rows are replicated.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = list(keys)
    max_bytes = int(
        rows.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(_MAX_BROADCAST_BYTES))
    )
    if _estimate_size_bytes(lookup) <= max_bytes:
        return rows.join(F.broadcast(lookup), keys, how)
    sample = _sample_for_skew(rows.select(F.xxhash64(*keys).alias("_group")))
    if sample is None:
        return rows.join(lookup, keys, how)

    hot_keys_df = materialize(
        sample.rows.groupBy("_group")
        .count()
        .where(sample.is_hot(F.col("count")))
        .select("_group", F.ceil(F.col("count") / sample.per_block).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.xxhash64(*keys) == F.col("_group"), "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_df = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
    replicated_lookup_df = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")


def filter_new_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` (unique by key) whose key is not in the much larger ``existing_df``.

    A plain anti-join would shuffle the large table. Filtering it by the new keys only scans it.
    """
    matched_keys_df = join_lookup(
        existing_df.select(*keys), rows.select(*keys), keys, "left_semi"
    )
    return rows.join(matched_keys_df, list(keys), "left_anti")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size from each row's string length and Spark's per-field overhead."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 16 * (
        len(df.columns) + 1
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
