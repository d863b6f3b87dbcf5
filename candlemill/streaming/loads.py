"""Streaming ingestion into a ``BarStore``.

Each trigger runs the batch load on the available input, which may span several deliveries, batches or files; each
must arrive atomically and in id order. The bar table is the only state. After the first trigger, only changed bars
and the affected metric rows are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.jobs.loads import (
    load_batches,
    load_csv_files,
    load_csv_folder,
    load_responses,
)
from candlemill.jobs.store import BarStore
from candlemill.operators.lookup import skew_safe_join
from candlemill.sources.inputs import Inputs
from candlemill.sources.scratch import new_scratch_path, staged
from candlemill.streaming.runner import Schedule, start_foreach_batch


def stream_responses(
    store: BarStore,
    inputs: Inputs,
    schedule: Schedule | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load API responses as they arrive. The delivery log and the ticker universe are reloaded on every trigger.

    ``response_log`` tracks response ids across triggers, so a late duplicate cannot overwrite a newer correction.
    """
    response_log = store.table("response_log")

    def process_batch(responses: DataFrame, label: str) -> None:
        if response_log.exists():
            response_ids = responses.select("response_id").distinct()
            processed_ids = staged(
                response_log.read(before=label).join(
                    response_ids, "response_id", "left_semi"
                )
            )
            responses = skew_safe_join(
                responses, processed_ids, "response_id", "left_anti", "ticker"
            )
        load_responses(
            store,
            responses,
            inputs.read("deliveries"),
            inputs.read("ticker_universe"),
            label,
        )
        response_log.append(responses.select("response_id"), label)
        store.refresh_metrics()

    response_stream = inputs.stream("api_responses", files_per_trigger)
    return start_foreach_batch(
        response_stream,
        process_batch,
        f"{store.folder}/checkpoints/responses",
        schedule,
    )


def stream_batches(
    store: BarStore, batches: DataFrame, schedule: Schedule | None = None
) -> StreamingQuery:
    """Load a stream of typed batches, handling redelivered, late and restated bars of any age."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        load_batches(store, batch_df, label)
        store.refresh_metrics()

    return start_foreach_batch(
        batches, process_batch, f"{store.folder}/checkpoints/batches", schedule
    )


def stream_csv_files(
    store: BarStore, files: DataFrame, schedule: Schedule | None = None
) -> StreamingQuery:
    """Load a stream of CSV files (``file_id``, ``file_name``, ``content``) into the bar table."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        load_csv_files(store, batch_df, label)

    return start_foreach_batch(
        files, process_batch, f"{store.folder}/checkpoints/csv_files", schedule
    )


def watch_csv_folder(
    store: BarStore,
    folder: str,
    schedule: Schedule | None = None,
    time_format: str | None = None,
    exponents: bool = False,
) -> StreamingQuery:
    """Load new CSV files from ``folder`` in arrival order and refresh the metrics.

    Spark's file source never rereads a file name and skips empty or hidden files. The stream therefore acts only as
    a timer: each trigger compares the directory listing with ``file_log``, which is the only state.
    """

    def process_batch(_batch_df: DataFrame, _label: str) -> None:
        load_csv_folder(
            store, folder, only_new=True, time_format=time_format, exponents=exponents
        )
        store.refresh_metrics()

    rate_stream = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start_foreach_batch(
        rate_stream, process_batch, new_scratch_path(store.spark, "clock"), schedule
    )
