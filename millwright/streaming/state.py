"""Per-machine streaming state, persisted as a table in the stream's store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.operators.skew import join_lookup
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft

_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class MachineState:
    """A state table with a few rows per ``key``. A micro-batch sorts and writes only its own keys.

    New rows are appended with the store's version and supersede earlier rows for the same machine.
    Superseded rows are compacted away only once the table has doubled in size, so the amortized
    write cost scales with input volume rather than fleet size.
    """

    draft: Draft
    table: str
    key: str

    def of_machines_in(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest state for the machines in ``batch_df``. Other rows are only scanned."""
        batch_keys = materialize(batch_df.select(self.key).distinct())
        matched_df = join_lookup(self._stored, batch_keys, [self.key], "left_semi")
        return self._current(matched_df).drop(_VERSION_COLUMN)

    def put(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing state for the machines it contains."""
        version = F.lit(self.draft.version).cast("long")
        self.draft.append(self.table, df.withColumn(_VERSION_COLUMN, version))
        row_count = self._stored.count()
        baseline_counts = self.draft.notes.setdefault("state_rows", {})
        if row_count > 2 * baseline_counts.setdefault(self.table, row_count):
            self.draft.replace(self.table, self._current(self._stored))
            baseline_counts[self.table] = self._stored.count()

    @property
    def _stored(self) -> DataFrame:
        return self.draft.read(self.table)

    def _current(self, state_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc(_VERSION_COLUMN))
        )
        return state_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
