import pytest

from candlemill.operators import lookup
from candlemill.operators.numbering import with_cumulative_offsets
from candlemill.sources.scratch import staged
from tests.support import bar, make_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_skew_safe_join_matches_standard_join(spark, monkeypatch, how, broadcast_rows):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    bars = make_df(
        spark,
        "stored_bars",
        [*map(bar, range(99)), bar(0, "BBB"), bar(0, None), bar(0, date=None)],
    )
    lookup_df = make_df(spark, "ticker string, note int", [("AAA", 1), ("CCC", 2)])
    assert collect_sorted_rows(
        lookup.skew_safe_join(bars, lookup_df, "ticker", how)
    ) == collect_sorted_rows(bars.join(lookup_df, "ticker", how))


def test_table_over_row_limit_is_not_broadcast_despite_small_file_size(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 100)
    joined_df = lookup.skew_safe_join(
        spark.range(5000), staged(spark.range(1000)), "id", "left_semi", "id"
    )
    assert (
        "BroadcastExchange" not in get_physical_plan(joined_df)
        and joined_df.count() == 1000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, how):
    bars = make_df(
        spark,
        "stored_bars",
        [*map(bar, range(99)), bar(0, "BBB"), bar(0, None), bar(0, date=None)],
    )
    lookup_df = make_df(spark, "ticker string, note int", [("AAA", 1), ("CCC", 2)])
    assert collect_sorted_rows(
        lookup.salted_join(bars, lookup_df, "ticker", "date", how)
    ) == collect_sorted_rows(bars.join(lookup_df, "ticker", how))


def test_cumulative_offsets_continue_across_blocks(spark):
    sizes = make_df(
        spark, "position long, size long", [(0, 5), (1, 0), (2, 7), (9, 1), (10, 2)]
    )
    offsets = with_cumulative_offsets(
        sizes, "position", "size", "before", block=2
    ).select("position", "before")
    assert collect_sorted_rows(offsets) == [(0, 0), (1, 5), (2, 5), (9, 12), (10, 13)]
