import os

import pytest

from candlemill.cli import main, parse_arguments
from candlemill.jobs.store import BarStore
from candlemill.operators.metrics import bar_metrics
from candlemill.sources.database import DatabaseTable
from tests.awkward import HEADER, csv_line
from tests.support import (
    SQL_DEFINITIONS,
    assert_same,
    bar,
    make_df,
    append_input_file,
    collect_sorted_rows,
    run_sql,
    make_bar_series,
)

HISTORY = make_bar_series([10.0 + i % 7 for i in range(60)])


@pytest.fixture
def store(spark, tmp_path):
    return BarStore(
        spark, str(tmp_path / "store"), make_df(spark, "stored_bars", HISTORY)
    )


def make_batches_df(spark, *rows):
    return make_df(spark, "batch_bars", rows)


def test_ingest_csv_applies_files_in_arrival_order(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    close_by_file = {
        "z.csv": "1.0",
        "März copy.CSV": "2.0",
        "a.csv": "-3.0",
        "b.txt": "4.0",
    }
    for mtime_offset, (file_name, close) in enumerate(close_by_file.items()):
        (tmp_path / "in" / file_name).write_text(
            f"{HEADER}\n{csv_line(0, close=close)}"
        )
        os.utime(tmp_path / "in" / file_name, (1e9 + mtime_offset, 1e9 + mtime_offset))
    assert (
        main(["ingest-csv", f"--folder={tmp_path}/in", f"--store={tmp_path}/out"]) == 0
    )
    store = BarStore(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(store.bars.read().select("close")) == [(2.0,)]
    assert store.metrics.read().count() == 1
    (rejected,) = store.table("file_log").read().filter("NOT accepted").collect()
    assert "Accepted 2 batches and rejected 1" in caplog.text
    assert rejected.file_name.endswith("/a.csv")
    assert rejected.errors == ["Column 'Close' contains negative values."]


def test_export_from_missing_store_exits_without_writing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no bar table"):
        main(["export-csv", f"--store={tmp_path}/typo", f"--folder={tmp_path}/export"])
    assert not any(tmp_path.iterdir())


def test_metrics_can_be_exported_to_a_database(spark, store):
    metrics = store.rebuild_metrics()
    target = DatabaseTable.from_session(spark)
    store.bars.create(store.history())
    options = [
        f"--url={target.url}",
        f"--table={target.name}",
        f"--store={store.folder}",
        "--metrics",
    ]
    assert main(["export-database", *options]) == 0
    assert_same(target.read(spark), metrics, tolerance=0)


def test_database_persists_history_and_can_seed_a_store(spark, tmp_path):
    append_input_file(tmp_path, "stored_bars", HISTORY)
    append_input_file(
        tmp_path,
        "batch_bars",
        [(1, *bar(0, close=5.0)), (1, *bar(0, "AAA ")), (2, *bar(1, volume=-1))],
    )
    expected = [bar(0, close=5.0), bar(0, "AAA "), *HISTORY[1:]]
    bars_table = DatabaseTable.from_session(spark)
    command = [
        "ingest-database",
        f"--inputs={tmp_path}",
        f"--url={bars_table.url}",
        f"--table={bars_table.name}",
    ]
    for _ in range(2):
        assert (
            main(
                [
                    *command,
                    f"--store={tmp_path}/logs",
                    f"--seed={tmp_path}/stored_bars.parquet",
                ]
            )
            == 0
        )
        assert collect_sorted_rows(bars_table.read(spark)) == expected
    assert (
        main(["rebuild-metrics", f"--store={tmp_path}/out", f"--seed={bars_table.url}"])
        == 0
    )
    assert_same(
        bars_table.beside("bar_metrics").read(spark),
        BarStore(spark, f"{tmp_path}/out").metrics.read(),
    )


def test_monitor_command_writes_output_table(spark, tmp_path):
    append_input_file(tmp_path, "batch_bars", [(1, *bar(0)), (2, *bar(0))])
    assert (
        main(
            [
                "monitor",
                "distinct-bars",
                f"--inputs={tmp_path}",
                f"--store={tmp_path}/out",
                "--once",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/distinct_bars")) == [
        bar(0)[:-1]
    ]


def test_dry_run_prints_row_count(spark, data_root, capsys):
    assert main(["count-fetches", f"--inputs={data_root}/sf0.001"]) == 0
    assert (
        f" {run_sql(SQL_DEFINITIONS['payload_bars'], data_root / 'sf0.001').num_rows}|"
        in capsys.readouterr().out
    )


def test_named_query_writes_parquet_output(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "batch_preview",
                f"--inputs={data_root}/sf0.001",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert_same(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(SQL_DEFINITIONS["batch_preview"], data_root / "sf0.001"),
    )


def test_schedule_options_are_parsed_and_validated():
    command = ["watch-api", "--inputs=in", "--store=out"]
    assert parse_arguments(command).schedule.interval == "24 hours"
    assert (
        parse_arguments([*command, "--every=5", "--unit=MINUTES"]).schedule.interval
        == "5 minutes"
    )
    assert parse_arguments([*command, "--once"]).schedule is None
    for invalid_option in ("--unit=weeks", "--every=0"):
        with pytest.raises(SystemExit):
            parse_arguments([*command, invalid_option])
