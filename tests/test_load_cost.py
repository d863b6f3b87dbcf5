"""Incremental loads should scale with the changed data rather than the store size, and match a full rebuild."""

import json
import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from candlemill.operators.metrics import bar_metrics
from candlemill.sources import tables
from tests.support import bar, make_df

# The first trading day after the sample history, as a day offset for ``bar``.
NEXT_DAY = 427


@contextmanager
def rows_moved(spark, folder: Path) -> Iterator[Counter]:
    """Collect input and shuffle metrics for tasks run inside the block, using an event log written to ``folder``."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    io_totals = Counter()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield io_totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            io_totals["read"] += task_metrics["Input Metrics"]["Records Read"]
            io_totals["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            io_totals["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def test_metrics_do_not_shuffle_all_ohlc_columns(spark, tmp_path):
    random_price = random.Random(0).random
    rows = [
        bar(
            i,
            close=random_price(),
            open=random_price(),
            high=random_price(),
            low=random_price(),
        )
        for i in range(5000)
    ]
    with rows_moved(spark, tmp_path) as io_totals:
        bar_metrics(make_df(spark, "stored_bars", rows), ordered=True).write.format(
            "noop"
        ).mode("append").save()
    assert 0 < io_totals["shuffled_bytes"] < 4 * 8 * len(rows)
