"""Anomaly scores for incoming bars that pass validation but deviate from their ticker's history.

Each bar is described by a few scale-free features. Their median and interquartile range, which are robust to errors
in the history itself, are estimated per ticker and shrunk towards the market-wide values when a ticker has little
history. A bar's score is its largest absolute robust z-score.
"""

from pyspark.sql import DataFrame

from candlemill.functions.bars import is_valid_bar
from candlemill.functions.relational import aggregate
from candlemill.operators.daily import (
    AT_MIDNIGHT,
    BAR_DAY,
    DAILY_WINDOW,
    get_last_bar_per_day,
    filter_valid_closes,
)
from candlemill.schemas import BAR_COLUMNS, PRICE_COLUMNS, VALUE_COLUMNS
from candlemill.sources.scratch import staged

ANOMALY_THRESHOLD = 10.0

# Weight of the market prior, in days of a ticker's own history.
MARKET_PRIOR_DAYS = 20
# Floor on a ticker's spread as a fraction of the market's. Without it, a stale price would make any move extreme.
MIN_SPREAD_SHARE = 0.25
# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349
# Salt the history join so that the incoming bars of one ticker and day are spread over up to this many tasks.
NUM_SALTS = 64

# ``known`` holds the ticker's last two stored days before the bar's day. Changes are measured from the closer of the
# two values, so that one bad stored bar does not flag the next. Daily and intraday volumes are not compared.
_LOG_CHANGE_TEMPLATE = """IF(abs(log_{0} - known.earlier_{0}) < abs(log_{0} - known.{0}),
                log_{0} - known.earlier_{0}, log_{0} - known.{0})"""
_FEATURES = {
    "price_jump": f"{_LOG_CHANGE_TEMPLATE.format('close')} / sqrt(date_diff(bar_day, known.day))",
    "open_to_close": "log_close - log_open",
    "high_to_low": "log_high - log_low",
    "volume_change": f"IF(is_daily = known.is_daily, {_LOG_CHANGE_TEMPLATE.format('volume')}, NULL)",
}
_OUTSIDE_RANGE = "greatest(log_open - log_high, log_close - log_high, log_low - log_open, log_low - log_close)"
_FEATURE_INPUTS = (
    *(
        f"ln(least(greatest({name}, 1e-9), 1e18)) AS log_{name}"
        for name in PRICE_COLUMNS
    ),
    "ln(1D + volume) AS log_volume",
    f"{AT_MIDNIGHT} AS is_daily",
)
_PRIOR_DAYS_WINDOW = f"{DAILY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def score_bars(
    history: DataFrame, batches: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each valid incoming row with its ``anomaly_score``, top-scoring ``main_feature`` and ``is_anomaly``.

    An open or close outside the bar's high-low range is inconsistent, and always scores above ``threshold``.
    """
    daily_features = staged(_build_daily_features(history))
    salt = f"pmod(xxhash64(batch_id, date), {NUM_SALTS}) AS salt"
    incoming = batches.filter(is_valid_bar()).selectExpr(
        "batch_id", *BAR_COLUMNS, BAR_DAY, salt, *_FEATURE_INPUTS
    )
    market_profile, ticker_profiles = _compute_feature_profiles(daily_features)
    context = _get_prior_day_state(daily_features, incoming).join(
        ticker_profiles, "ticker", "left"
    )
    enriched = incoming.join(context, ["ticker", "bar_day", "salt"], "left")
    baselines = {
        name: _shrink_to_market(name, *market_profile[name]) for name in _FEATURES
    }
    scores = {
        name: f"abs({_FEATURES[name]} - {centre}) / {spread}"
        for name, (centre, spread) in baselines.items()
    }
    outside_range_score = (
        f"{threshold}D + {_OUTSIDE_RANGE} / {baselines['high_to_low'][1]}"
    )
    scores["outside_range"] = f"IF({_OUTSIDE_RANGE} > 0, {outside_range_score}, NULL)"
    score_structs = ", ".join(
        f"struct({score} AS score, '{name}' AS feature)"
        for name, score in scores.items()
    )
    return enriched.selectExpr("*", f"greatest({score_structs}) AS worst").selectExpr(
        "batch_id",
        *BAR_COLUMNS,
        "worst.score AS anomaly_score",
        "worst.feature AS main_feature",
        f"worst.score > {threshold}D AS is_anomaly",
    )


def _build_daily_features(history: DataFrame) -> DataFrame:
    """Compute features for each ticker's last valid bar per day, and the ``state`` that later bars are compared to."""
    days = get_last_bar_per_day(
        filter_valid_closes(history).filter(is_valid_bar()), VALUE_COLUMNS
    ).selectExpr("*", *_FEATURE_INPUTS)
    state_fields = (
        f"log_{name} AS {name}, lag(log_{name}) OVER ({DAILY_WINDOW}) AS earlier_{name}"
        for name in ("close", "volume")
    )
    return (
        days.selectExpr(
            "*", f"struct(bar_day AS day, is_daily, {', '.join(state_fields)}) AS state"
        )
        .selectExpr("*", f"lag(state) OVER ({DAILY_WINDOW}) AS known")
        .selectExpr(
            "ticker",
            "bar_day",
            "state",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def _get_prior_day_state(daily_features: DataFrame, incoming: DataFrame) -> DataFrame:
    """Look up the state of the latest earlier stored day for each incoming ticker and day (an as-of join)."""
    keys = incoming.select("ticker", "bar_day", "salt").distinct()
    timeline = daily_features.select("ticker", "bar_day", "state").unionByName(
        keys, allowMissingColumns=True
    )
    return timeline.selectExpr(
        "*", f"last(state, true) OVER ({_PRIOR_DAYS_WINDOW}) AS known"
    ).filter("state IS NULL")


def _compute_feature_profiles(
    daily_features: DataFrame,
) -> tuple[dict[str, tuple[float, float]], DataFrame]:
    """Compute each feature's centre and spread for the market and per ticker. Ticker profiles include a day count."""
    values = aggregate(
        daily_features,
        ["ticker"],
        *(f"sort_array(collect_list({name})) AS {name}" for name in _FEATURES),
    )
    ticker_sql = """struct(size({0}) AS days, get({0}, int(size({0}) * 0.5)) AS centre,
                        (get({0}, int(size({0}) * 0.75)) - get({0}, int(size({0}) * 0.25))) / {1}D AS spread) AS {0}"""
    profiles = staged(
        values.selectExpr(
            "ticker", *(ticker_sql.format(name, NORMAL_IQR) for name in _FEATURES)
        )
    )
    market_sql = """struct(coalesce(percentile_approx({0}.centre, 0.5), 0),
                        coalesce(percentile_approx({0}.spread, 0.5) FILTER (WHERE {0}.spread > 1e-9), 1)) AS {0}"""
    return (
        profiles.selectExpr(*(market_sql.format(name) for name in _FEATURES))
        .first()
        .asDict(),
        profiles,
    )


def _shrink_to_market(
    feature: str, market_centre: float, market_spread: float
) -> tuple[str, str]:
    ticker_weight = f"{feature}.days / ({feature}.days + {MARKET_PRIOR_DAYS})"
    centre, spread = (
        f"({prior}D + coalesce({ticker_weight} * ({feature}.{field} - ({prior}D)), 0))"
        for field, prior in (("centre", market_centre), ("spread", market_spread))
    )
    return centre, f"greatest({spread}, {MIN_SPREAD_SHARE * market_spread}D)"
