"""Out-of-order handling for streams whose state requires rows to be delivered in arrival order."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.clock import epoch_micros
from millwright.sources.store import Draft

_log = logging.getLogger(__name__)


def enforce_arrival_order(
    batch_df: DataFrame, draft: Draft, *time_columns: str
) -> DataFrame:
    """Filter out rows whose arrival time precedes the latest one seen in earlier batches.

    Those rows are appended to ``out_of_order`` and a warning is logged. Each of ``time_columns``
    applies to the rows where it is not null. ``draft.notes["clocks"]`` tracks each column's high
    watermark, in epoch microseconds.
    """
    watermarks = draft.notes.setdefault("clocks", {})
    out_of_order_conditions = []
    times = {column: epoch_micros(column) for column in time_columns}
    time_ranges = batch_df.agg(
        *(F.array(F.min(time), F.max(time)) for time in times.values())
    ).first()
    for column, (min_time, max_time) in zip(time_columns, time_ranges):
        if min_time is not None:
            if min_time < watermarks.get(column, min_time):
                out_of_order_conditions.append(times[column] < watermarks[column])
            watermarks[column] = max(max_time, watermarks.get(column, max_time))
    if not out_of_order_conditions:
        return batch_df
    _log.warning(
        "rows came out of arrival order; see the table out_of_order in %s", draft.folder
    )
    is_out_of_order = F.greatest(*out_of_order_conditions, F.lit(False))
    draft.append("out_of_order", batch_df.where(is_out_of_order))
    return batch_df.where(~is_out_of_order)
