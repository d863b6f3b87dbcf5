"""Check that streaming results match batch results regardless of micro-batch boundaries or failure points."""

import os
import time
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.jobs.store import BarStore
from candlemill.sources import csv_files
from candlemill.sources.inputs import Inputs
from candlemill.streaming import loads, monitors
from candlemill.streaming.runner import STATE_DEFAULTS, Schedule
from tests.awkward import HEADER, make_response_body, csv_line, make_entry
from tests.support import (
    SQL_DEFINITIONS,
    assert_same,
    bar,
    day,
    append_input_file,
    collect_sorted_rows,
    run_sql,
    make_bar_series,
)

A_MONTH_AGO = time.time() - 30 * 24 * 3600


def delete_last_commit(root_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a micro-batch's writes, forcing a replay."""
    last_commit = max(
        root_dir.glob("**/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.iterdir():
        if path.name.strip(".").split(".")[0] == last_commit.name:
            path.unlink()


def ingest_in_parts(
    source_dir: Path,
    target_dir: Path,
    table: str,
    run_stream: Callable[[], object],
    by: str | None = None,
) -> None:
    """Ingest a table in three parts, ordered by ``by`` or split randomly, with a restart and replay between parts.

    The last part's modification time is backdated by a month to simulate a file moved in from another location.
    """
    rows = pq.read_table(source_dir / f"{table}.parquet")
    sort_keys = (
        rows[by].to_numpy() if by else np.random.default_rng(0).random(len(rows))
    )
    part_ids = np.searchsorted(np.quantile(sort_keys, [0.4, 0.8]), sort_keys)
    for part_id in range(3):
        append_input_file(target_dir, table, rows.filter(part_ids == part_id))
        if part_id == 2:
            os.utime(
                target_dir / f"{table}.parquet" / "part-2.parquet",
                (A_MONTH_AGO, A_MONTH_AGO),
            )
        run_stream()
        if part_id < 2:
            delete_last_commit(target_dir)


def fail(*_) -> None:
    raise OSError("disk full")


def test_redelivered_response_does_not_overwrite_correction(
    spark, tmp_path, monkeypatch
):
    def ingest_response(delivery_id: int, close: str) -> None:
        append_input_file(
            tmp_path,
            "api_responses",
            [
                (
                    delivery_id,
                    delivery_id,
                    "AAA",
                    day(9),
                    200,
                    make_response_body({"2024-01-01": make_entry(close)}),
                )
            ],
        )
        loads.stream_responses(store, Inputs(spark, str(tmp_path))).awaitTermination()

    append_input_file(
        tmp_path,
        "deliveries",
        [(delivery_id, 1, day(delivery_id)) for delivery_id in (1, 2, 3)],
    )
    append_input_file(tmp_path, "ticker_universe", [("AAA",)])
    store = BarStore(spark, f"{tmp_path}/out")
    ingest_response(1, "1.0")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(store, "upsert", fail)
        ingest_response(2, "2.0")
    append_input_file(tmp_path, "api_responses", [(3, 3, "AAA", day(9), 503, None)])
    ingest_response(1, "1.0")
    assert collect_sorted_rows(store.bars.read().select("close")) == [(2.0,)]
    log_df = (
        store.table("delivery_log")
        .read()
        .select("batch_id", "accepted", "skip_reasons")
    )
    assert collect_sorted_rows(log_df) == [
        (1, True, []),
        (2, True, []),
        (3, None, ["http_error"]),
    ]
    assert collect_sorted_rows(store.errors.read().select("delivery_id", "reason")) == [
        (3, "http_error"),
        (3, "no_data"),
    ]


def test_logs_each_csv_file_once_and_reloads_replaced_files(
    spark, tmp_path, monkeypatch
):
    def write_csv(name: str, *lines: str, encoding: str = "utf-8") -> None:
        (landing_dir / name).write_text("\n".join(lines), encoding)

    monkeypatch.setattr(csv_files, "MAX_FILE_BYTES", 1000)
    landing_dir = tmp_path / "drop [1]"
    store = BarStore(spark, f"{tmp_path}/out")
    landing_dir.mkdir()
    write_csv("März 5%+.csv", HEADER, csv_line(0, close="1.0"))
    write_csv("empty.csv")
    write_csv(
        "latin.csv", HEADER, csv_line(0, "ÅB"), csv_line(1, "ÖB"), encoding="latin-1"
    )
    write_csv("_x.csv", HEADER, csv_line(5))
    write_csv("huge.csv", HEADER, *map(csv_line, range(30)))
    loads.watch_csv_folder(store, str(landing_dir)).awaitTermination()
    write_csv("März 5%+.csv", HEADER, csv_line(0, close="2.0"))
    os.utime(landing_dir / "März 5%+.csv", (A_MONTH_AGO, A_MONTH_AGO))
    for _ in range(2):
        loads.watch_csv_folder(store, str(landing_dir)).awaitTermination()
    assert collect_sorted_rows(store.bars.read().select("ticker", "close")) == [
        ("AAA", 2.0)
    ]
    log_rows = store.table("file_log").read().collect()
    assert sorted(row.file_id for row in log_rows) == list(range(6))
    assert sorted(
        (Path(row.file_name).name, row.status, row.accepted) for row in log_rows
    ) == [
        *[("März 5%+.csv", "ok", True)] * 2,
        ("_x.csv", "hidden_name", False),
        ("empty.csv", "no_content", False),
        ("huge.csv", "too_large", False),
        ("latin.csv", "not_utf8", False),
    ]


def test_streamed_batches_match_sql(spark, awkward_folder, tmp_path):
    store = BarStore(
        spark, f"{tmp_path}/out", Inputs(spark, str(awkward_folder)).read("stored_bars")
    )

    def run_stream() -> None:
        loads.stream_batches(
            store, Inputs(spark, str(tmp_path)).stream("batch_bars")
        ).awaitTermination()

    ingest_in_parts(awkward_folder, tmp_path, "batch_bars", run_stream, by="batch_id")
    assert_same(
        store.bars_with_measures(),
        run_sql(SQL_DEFINITIONS["late_corrections_stream"], awkward_folder),
    )


@pytest.mark.parametrize(
    ("name", "table", "start"),
    [
        ("response_health_stream", "api_responses", monitors.monitor_health),
        ("outage_sessions_stream", "api_responses", monitors.monitor_outages),
        ("latest_bar_stream", "batch_bars", monitors.monitor_latest_bars),
        ("distinct_bars_stream", "batch_bars", monitors.monitor_distinct_bars),
        ("volatility_alerts_stream", "stored_bars", monitors.monitor_volatility),
    ],
)
def test_monitors_match_sql(spark, awkward_folder, tmp_path, name, table, start):
    def run_stream():
        return start(
            Inputs(spark, str(tmp_path)).stream(table), f"{tmp_path}/out"
        ).result()

    ingest_in_parts(awkward_folder, tmp_path, table, run_stream)
    assert_same(run_stream(), run_sql(SQL_DEFINITIONS[name], awkward_folder))


def test_late_failure_merges_two_outage_sessions(spark, tmp_path):
    def ingest_and_get_outages(*hours: int) -> list[tuple]:
        append_input_file(
            tmp_path,
            "api_responses",
            [(hour, 1, "AAA", day(hour / 24), 500, None) for hour in hours],
        )
        responses_df = Inputs(spark, str(tmp_path)).stream("api_responses")
        return collect_sorted_rows(
            monitors.monitor_outages(responses_df, f"{tmp_path}/out").result()
        )

    assert len(ingest_and_get_outages(0, 50)) == 2
    assert ingest_and_get_outages(25, 0) == [("AAA", day(0), day(50 / 24), 3)]


def test_late_bar_retracts_volatility_alert(spark, tmp_path):
    def ingest_and_get_alerts(rows: list[tuple]) -> list[tuple]:
        append_input_file(tmp_path, "stored_bars", rows)
        bars_df = Inputs(spark, str(tmp_path)).stream("stored_bars")
        return collect_sorted_rows(
            monitors.monitor_volatility(bars_df, f"{tmp_path}/out")
            .result()
            .select("bar_time")
        )

    assert ingest_and_get_alerts(make_bar_series([100.0, 100.0, 100.0, 110.0])) == [
        (day(3),)
    ]
    assert ingest_and_get_alerts([bar(2.5, close=105.0)]) == []


def test_metrics_recover_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "a.csv").write_text(
        f"{HEADER}\n{csv_line(0)}\n{csv_line(1, close='11.0')}"
    )
    store = BarStore(spark, f"{tmp_path}/out")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(store.metrics, "replace", fail)
        loads.watch_csv_folder(store, f"{tmp_path}/drop").awaitTermination()
    assert store.bars.exists() and not store.metrics.exists()
    loads.watch_csv_folder(store, f"{tmp_path}/drop").awaitTermination()
    assert collect_sorted_rows(store.metrics.read().select("daily_return")) == [
        (None,),
        (0.1,),
    ]
    assert [
        len(table.versions()) for table in (store.bars, store.table("file_log"))
    ] == [1, 1]


def test_daily_schedule_triggers_on_startup(spark, tmp_path):
    append_input_file(tmp_path, "batch_bars", [(1, *bar(0))])
    monitor = monitors.monitor_latest_bars(
        Inputs(spark, str(tmp_path)).stream("batch_bars"), str(tmp_path), Schedule()
    )
    try:
        for _ in range(120):
            if monitor.query.awaitTermination(1) or monitor.query.lastProgress:
                break
        assert monitor.query.isActive
    finally:
        monitor.query.stop()
    assert (
        "rocksdbGetCount" in monitor.query.lastProgress.stateOperators[0].customMetrics
    )
    assert not any(spark.conf.get(key, None) for key in STATE_DEFAULTS)
    assert collect_sorted_rows(monitor.read()) == [(*bar(0), 1, 1)]
