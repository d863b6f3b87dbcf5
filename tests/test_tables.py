from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from candlemill.schemas import BAR_KEY
from candlemill.sources import tables
from candlemill.sources.database import DatabaseTable
from candlemill.sources.scratch import staged, staging_scope
from candlemill.sources.tables import VersionedTable
from tests.support import assert_same, bar, make_df, collect_sorted_rows, setting


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table [1]"), ["key"])


@pytest.fixture
def pairs(spark):
    return lambda **values: make_df(
        spark, "value int, key string", [(value, key) for key, value in values.items()]
    )


def content(table: VersionedTable) -> dict:
    return {
        key: value
        for value, key in collect_sorted_rows(
            VersionedTable(table.spark, table.path, table.key).read()
        )
    }


def test_create_never_overwrites(table, pairs):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(pairs(a=1))
    with pytest.raises(FileExistsError):
        table.create(pairs(a=2))
    assert content(table) == {"a": 1}


def test_replace_overwrites_rows_and_schema(spark, table, pairs):
    table.replace(pairs(a=1))
    table.upsert(pairs(b=2))
    table.replace(spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged(table, pairs):
    table.replace(pairs(a=1, b=2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().selectExpr(
                "IF(key = 'b', raise_error('disk full'), 0) AS value", "key"
            )
        )
    assert content(table) == {"a": 1, "b": 2}
    table.replace(pairs(c=3))
    assert content(table) == {"c": 3}


def test_patches_are_applied_in_order_and_compacted(table, pairs, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    table.upsert(pairs(a=1, b=1, c=1))
    table.upsert(pairs(a=2, d=2))
    table.revise(pairs(a=2, b=3), outdated=table.read().filter("key != 'c'"))
    assert content(table) == {"a": 2, "b": 3, "c": 1}
    assert collect_sorted_rows(table.read_patches(table.versions()[-1:])) == [
        (2, "d", True),
        (3, "b", False),
    ]
    table.upsert(pairs(d=4))
    table.upsert(pairs(a=5))
    assert [version.kind for version in table.versions()] == ["full", "patch"]
    assert content(table) == {"a": 5, "b": 3, "c": 1, "d": 4}


@pytest.mark.parametrize("by_month", [False, True])
def test_compaction_rewrites_only_affected_month_partitions(
    spark, tmp_path, monkeypatch, by_month
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 1)
    expected = {}
    for close, days in enumerate([(0, 40, 70), (40,), (100,), (41, 0), (0,)]):
        expected |= (bars := {day: bar(day, close=float(close)) for day in days})
        table = VersionedTable(
            spark, str(tmp_path), BAR_KEY, time="date", by_month=by_month
        )
        table.upsert(make_df(spark, "stored_bars", bars.values()))
    compacted_months = [
        path.name[-5:-3] for path in sorted(tmp_path.glob("*-fold/month=*"))
    ]
    assert compacted_months == ["02", "04", "01", "02"]
    assert collect_sorted_rows(table.read()) == sorted(expected.values())
    assert collect_sorted_rows(
        table.read([date(2024, 1, 1), date(2024, 3, 1), date(2024, 4, 1)])
    ) == [expected[0], expected[70], expected[100]]


def test_empty_month_partitioned_table_preserves_schema(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), BAR_KEY, time="date", by_month=True)

    open_table().create(make_df(spark, "stored_bars", []))
    open_table().upsert(make_df(spark, "stored_bars", [bar(0)]))
    assert collect_sorted_rows(open_table().read()) == [bar(0)]


def test_replayed_write_is_skipped(table, pairs):
    for label in ("first", "second", "second"):
        assert table.append(pairs(a=1), label).count() == 1
    assert table.read().count() == 2


def test_staging_scope_removes_only_its_own_files(spark):
    unscoped_df = staged(spark.range(3))
    with staging_scope(spark):
        scoped_file = Path(urlparse(staged(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert unscoped_df.count() == 3


def test_database_replace_overwrites_table_and_round_trips_values(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        bar(0, "A", 0.1 + 0.2),
        bar(0, "A ", None, volume=None),
        bar(0, "東" * 300, date=dst_gap_time, volume=2**62),
    ]
    bars_df = make_df(spark, "stored_bars", rows)
    target = DatabaseTable.from_session(spark)
    for _ in range(2):
        target.replace(bars_df)
    assert_same(target.read(spark), bars_df, tolerance=0)


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_database_preserves_rows_and_timestamps_in_non_utc_time_zone(spark, zone):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(zone))
    dst_transition_times = [
        datetime(2024, *month_day, hour, 30, 0, 5)
        for month_day in ((3, 10), (11, 3))
        for hour in range(9)
    ]
    try:
        bars_df = make_df(
            spark,
            "stored_bars",
            [
                *map(bar, range(20)),
                *(bar(0, date=time) for time in dst_transition_times),
            ],
        )
        target = DatabaseTable.from_session(spark)
        target.replace(bars_df)
        assert_same(target.read(spark), bars_df, tolerance=0)
    finally:
        time_zone_class.setDefault(original_zone)


def test_failed_export_or_merge_leaves_database_table_unchanged(spark):
    bars_df = make_df(spark, "stored_bars", [bar(0, "A"), bar(0, "a"), bar(0, "A ")])
    target = DatabaseTable.from_session(spark)
    with pytest.raises(Exception, match="duplicate key"):
        target.create_keyed(bars_df.union(bars_df))
    assert not target.exists(spark)
    target.create_keyed(bars_df)
    out_of_range_timestamp_expr = "IF(ticker = 'a', timestamp_ntz '+12024-01-01', curr_timestamp) AS curr_timestamp"
    for write in (target.replace, target.merge):
        with pytest.raises(Exception, match="SQLDataException"):
            write(
                bars_df.selectExpr(
                    "* EXCEPT (volume, curr_timestamp)",
                    "7L AS volume",
                    out_of_range_timestamp_expr,
                )
            )
        assert_same(target.read(spark), bars_df, tolerance=0)


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table, pairs):
    def get_codecs() -> set[str]:
        version_dir = Path(table.path, table.newest().folder)
        footers = [
            pq.read_metadata(path)
            for path in version_dir.iterdir()
            if path.suffix == ".parquet"
        ]
        return {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }

    table.replace(pairs(a=1))
    assert get_codecs() == {"ZSTD"}
    with setting(spark, "spark.sql.parquet.compression.codec", "snappy"):
        table.upsert(pairs(b=2))
    assert get_codecs() == {"SNAPPY"} and content(table) == {"a": 1, "b": 2}
