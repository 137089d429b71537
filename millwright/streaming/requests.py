"""Streaming jobs for scoring requests and monitoring request data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millwright.functions.clock import (
    HOUR,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    period_number,
)
from millwright.models.registry import ServingModel
from millwright.models.risk import score_points
from millwright.sources.lines import number_lines, with_origin
from millwright.sources.requests import (
    JSON_FILE_PATTERN,
    INVALID_PAYLOAD_ERROR,
    lines_to_requests,
    parse_requests,
    select_rejected_requests,
    select_valid_requests,
)
from millwright.sources.scratch import materialize
from millwright.sources.store import Draft, collect_partition_values
from millwright.sources.tables import read_stream, spread, create_stream_reader
from millwright.spec import ARRIVAL_COLUMN, DEFAULT_SPEC, FeatureSpec
from millwright.streaming.sink import Sink


def serve(
    spark: SparkSession,
    model_folder: str,
    source_folder: str,
    output_folder: str,
    checkpoint_folder: str | None = None,
    every: str | None = None,
    max_bytes_per_batch: int | None = None,
    json_lines: bool = False,
) -> StreamingQuery:
    """Score each JSON request that arrives in ``source_folder`` exactly once.

    Scores are appended to ``responses`` with their ``model_version``, and rejected requests to
    ``quarantine``. A model must exist before the stream starts. It is loaded once and reloaded,
    between micro-batches, only when another version is promoted.

    Input files are Parquet, or one JSON payload per line if ``json_lines`` is set; see
    ``lines_to_requests``.
    """
    serving = ServingModel(spark, model_folder)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        serving.refresh()
        if json_lines:
            batch_df = lines_to_requests(number_lines(batch_df))
        parsed = materialize(parse_requests(spread(batch_df), serving.model.spec))
        responses = score_points(serving.model, select_valid_requests(parsed))
        draft.append(
            "responses", responses.withColumn("model_version", F.lit(serving.version))
        )
        draft.append("quarantine", select_rejected_requests(parsed))

    if json_lines:
        reader = create_stream_reader(spark, max_bytes_per_batch)
        lines = reader.text(
            source_folder, pathGlobFilter=JSON_FILE_PATTERN, recursiveFileLookup=True
        )
        requests = with_origin(lines, source_folder)
    else:
        requests = read_stream(
            spark, source_folder, "scoring_requests", max_bytes_per_batch
        )
    return Sink(output_folder, checkpoint_folder, every).start(requests, process_batch)


def start_request_health(
    requests: DataFrame, sink: Sink, spec: FeatureSpec = DEFAULT_SPEC
) -> StreamingQuery:
    """Maintain request and error counts in ``windows``, over 1-hour windows sliding by 15 minutes.

    Each micro-batch adds its counts to the stored totals of the affected date partitions, so
    requests may arrive out of order and no Spark streaming state is needed.
    """
    invalid_fields = F.split("errors", ",")
    metrics = {
        "requests": F.lit(True),
        "rejected": F.isnotnull("errors"),
        "bad_payload": F.col("errors") == INVALID_PAYLOAD_ERROR,
        f"bad_{spec.time_field}": F.array_contains(invalid_fields, spec.time_field),
        f"bad_{spec.key}": F.array_contains(invalid_fields, spec.key),
        "bad_signal": F.arrays_overlap(
            invalid_fields, F.lit([*map(spec.field_name, spec.signals)])
        ),
    }
    quarter_hour = F.col("quarter")
    slide = 15 * MINUTE

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_counts = materialize(
            parse_requests(spread(batch_df), spec)
            .groupBy(
                period_number(epoch_micros(ARRIVAL_COLUMN), slide).alias("quarter")
            )
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in metrics.items()
                )
            )
            .withColumn(
                "quarter",
                F.explode(F.sequence(quarter_hour - (HOUR // slide - 1), quarter_hour)),
            )
            .select(
                from_epoch_micros(quarter_hour * slide).alias("window_start"), *metrics
            )
            .withColumn("date", F.to_date("window_start"))
        )
        dates = (
            collect_partition_values(batch_counts, "date") if "windows" in draft else []
        )
        combined = (
            batch_counts.unionByName(draft.read("windows", dates))
            if dates
            else batch_counts
        )
        totals = combined.groupBy("window_start", "date").agg(
            *(F.sum(c).alias(c) for c in metrics)
        )
        draft.replace_partitions("windows", totals, "date", dates)

    return sink.start(requests, process_batch)
