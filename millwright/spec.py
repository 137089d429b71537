"""Column roles and feature settings shared by training and scoring."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

# The standard signals, calendar fields and rolling statistics, in feature order.
SENSOR_COLUMNS = ("sensor_1", "sensor_2", "sensor_3")
SETTING_COLUMNS = ("pressure_setting", "temperature_setting")
CALENDAR_COLUMNS = ("hour_of_day", "day_of_week", "month")
ROLLING_STATISTICS = ("mean", "std", "min", "max")

ARRIVAL_COLUMN = "received_at"

# Columns that the jobs add to feature rows, and SQL keywords that would not parse as column names.
_RESERVED_COLUMNS = frozenset(
    """backward_filled cause context date errors fails_soon features fields file file_id
    forward_filled in_history late line_no line_text mean_filled names old_part part payload period
    position prediction probability probability_failure rawprediction readings_to_failure
    received_at reject_reason request_id shelf size split stale tail well_formed width write
    all and any as case distinct else end false from in interval is not null or select some table
    then true values when where with""".split()
)
_FEATURE_ROLES = ("signals", "numbers", "texts", "flags")
_IDENTIFIER_PATTERN = re.compile("[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class FeatureSpec:
    """The role of each column in a readings table and the features derived from it.

    A model is saved with its spec to prevent training-serving skew.

    Attributes:
        key: The machine id column. Always a categorical feature.
        time: The event time column, as a wall-clock ``TIMESTAMP_NTZ``.
        time_field: The name of the event time column in CSV files and JSON requests.
        ids: Columns that identify a reading and break timestamp ties. Never used as features.
        label: The label column: 1 for a failure, 0 for no failure; anything else is unlabelled.
        signals: Measurement columns that get rolling statistics and lags.
        window: The rolling window size in readings, including the current one.
        lags: The offset of each lag feature, in readings.
        numbers: Additional numeric features, imputed and scaled but without history features.
        texts: Additional categorical features.
        flags: Boolean features, passed to the model as 1 or 0.
        aliases: Pairs of (internal name, source name). A feature may have any name. An invalid or
            reserved one, such as ``oil level`` or ``split``, is mapped to an internal name
            (``oil_level``, ``split_``) and recorded here; inputs keep the source name.
    """

    key: str = "machine_id"
    time: str = "ts"
    time_field: str = "timestamp"
    ids: tuple[str, ...] = ("reading_id",)
    label: str = "failure_event_occurred"
    signals: tuple[str, ...] = SENSOR_COLUMNS + SETTING_COLUMNS
    window: int = 10
    lags: tuple[int, ...] = (1, 3, 5)
    numbers: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    aliases: tuple[tuple[str, str], ...] = ()

    def __post_init__(self) -> None:
        if not self.signals:
            raise ValueError("at least one signal is needed")
        if self.window < 2:
            raise ValueError(
                "a rolling deviation needs a window of at least 2 readings"
            )
        if any(lag < 1 for lag in self.lags):
            raise ValueError("lags must look at least 1 reading back")
        core_columns = [*self.row_keys, self.label]
        if invalid := [
            name for name in core_columns if not _IDENTIFIER_PATTERN.fullmatch(name)
        ]:
            raise ValueError(
                f"ids, time, key and label need plain names: {', '.join(invalid)}"
            )
        declared_names = [
            *core_columns,
            *(name for role in _FEATURE_ROLES for name in getattr(self, role)),
        ]
        if duplicates := sorted(
            {name for name in declared_names if declared_names.count(name) > 1}
        ):
            raise ValueError(
                f"columns with more than one role: {', '.join(duplicates)}"
            )
        self._choose_working_names(declared_names)

    def _choose_working_names(self, declared_names: list[str]) -> None:
        source_names, aliases = dict(self.aliases), []
        used_names = {
            *_RESERVED_COLUMNS,
            *CALENDAR_COLUMNS,
            *(name.lower() for name in (*self.row_keys, self.label)),
        }
        for role in _FEATURE_ROLES:
            names = []
            for name in getattr(self, role):
                internal = re.sub(
                    "^(?![A-Za-z])", "column_", re.sub("[^A-Za-z0-9_]", "_", name)
                )
                while (
                    internal.lower() in used_names
                    or internal != name
                    and internal in declared_names
                ):
                    internal += "_"
                used_names.add(internal.lower())
                names.append(internal)
                if internal != source_names.get(name, name):
                    aliases.append((internal, source_names.get(name, name)))
            object.__setattr__(self, role, tuple(names))
            used_names.update(name.lower() for name in self.history_features)
        object.__setattr__(self, "aliases", tuple(aliases))

    def field_name(self, column: str) -> str:
        """Return a column's source name, as used in input files and requests."""
        return (
            self.time_field
            if column == self.time
            else dict(self.aliases).get(column, column)
        )

    def adopt(self, df: DataFrame) -> DataFrame:
        """Rename features to their internal names, skipping names that are already in use."""
        return _rename_columns(
            df, {source: internal for internal, source in self.aliases}
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Rename features back to their source names, skipping names that are already in use."""
        return _rename_columns(df, dict(self.aliases))

    @property
    def row_keys(self) -> tuple[str, ...]:
        """The columns that identify a reading."""
        return (*self.ids, self.time, self.key)

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for one machine's readings."""
        return (self.time, *self.ids)

    @property
    def measured(self) -> tuple[str, ...]:
        """The columns whose missing values are imputed."""
        return self.signals + self.numbers

    @property
    def history_features(self) -> tuple[str, ...]:
        """The rolling feature names followed by the lag feature names, each grouped by signal."""
        rolling = [
            rolling_name(s, stat) for s in self.signals for stat in ROLLING_STATISTICS
        ]
        return (
            *rolling,
            *(lag_name(s, lag) for s in self.signals for lag in self.lags),
        )

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """The features that are centred and scaled."""
        return self.measured + CALENDAR_COLUMNS + self.history_features

    @property
    def categorical_features(self) -> tuple[str, ...]:
        """The features that are one-hot encoded."""
        return (self.key, *self.texts)

    @property
    def features(self) -> tuple[str, ...]:
        """All model inputs, in feature table order."""
        base_features = (self.key, *self.measured, *self.texts, *self.flags)
        return base_features + CALENDAR_COLUMNS + self.history_features

    @property
    def look_back(self) -> int:
        """The number of preceding readings that can affect a reading's features."""
        return max((self.window - 1, *self.lags))

    @property
    def warm_up(self) -> int:
        """The number of initial readings per machine without a lag or rolling standard deviation."""
        return max((1, *self.lags))

    def adapted_to(
        self, schema: StructType, ignore: Iterable[str] = (ARRIVAL_COLUMN,)
    ) -> FeatureSpec:
        """Return a spec for ``schema``, dropping absent signals and inferring other roles by type."""
        excluded = {
            *self.row_keys,
            self.label,
            *map(self.field_name, self.signals),
            *ignore,
        }
        extra_columns = {
            field.name: field.dataType for field in schema if field.name not in excluded
        }

        def get_columns_of_type(type_class: type) -> tuple[str, ...]:
            return tuple(
                name
                for name, dtype in extra_columns.items()
                if isinstance(dtype, type_class)
            )

        numbers = get_columns_of_type(NumericType)
        texts = get_columns_of_type(StringType)
        flags = get_columns_of_type(BooleanType)
        if unsupported := [
            name for name in extra_columns if name not in numbers + texts + flags
        ]:
            raise ValueError(
                f"neither number, text nor boolean: {', '.join(unsupported)}"
            )
        signals = tuple(
            name for name in map(self.field_name, self.signals) if name in schema.names
        )
        return replace(
            self, signals=signals, numbers=numbers, texts=texts, flags=flags, aliases=()
        )

    def to_dict(self) -> dict:
        """Serialize the spec to a JSON-compatible dict."""
        return json.loads(json.dumps(asdict(self)))

    @classmethod
    def from_dict(cls, data: Mapping) -> FeatureSpec:
        """Deserialize a spec from a JSON-compatible dict; missing settings keep their defaults."""
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in data.items()}
        )


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by exact match, skipping new names that already exist (ignoring case)."""
    columns = list(df.columns) if mapping else []
    for index, column in enumerate(columns):
        if column in mapping and mapping[column].lower() not in map(str.lower, columns):
            columns[index] = mapping[column]
    return df.toDF(*columns) if mapping else df


def rolling_name(signal: str, statistic: str) -> str:
    """Return the column name of a rolling feature."""
    return f"{signal}_roll_{statistic}"


def lag_name(signal: str, lag: int) -> str:
    """Return the column name of a lag feature."""
    return f"{signal}_lag_{lag}"


def require_features(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required features that are missing from ``df``."""
    present = set(df.columns)
    if missing := [name for name in names if name not in present]:
        raise ValueError(f"missing features: {', '.join(missing)}")


DEFAULT_SPEC = FeatureSpec()
