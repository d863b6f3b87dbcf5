"""Column names and declared schemas of the tables that the library reads and writes."""

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
TIMESTAMP_COLUMNS = ("date", "curr_timestamp")
BAR_KEY = ("date", "ticker")

# The eight bar columns and their types, in storage and reporting order.
BAR_TYPES = {
    "date": "timestamp_ntz",
    "ticker": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
    "curr_timestamp": "timestamp_ntz",
}
BAR_COLUMNS = tuple(BAR_TYPES)

# Bar column names as they appear in CSV headers and validation messages.
HEADER_NAMES = {
    "date": "Date",
    "ticker": "Ticker",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "curr_timestamp": "curr_timestamp",
}

# Measure columns of the metrics table. "7d" and "10d" are window sizes in bars, not calendar days.
MEASURE_COLUMNS = (
    "avg_daily_price",
    "daily_return",
    "avg_return_7d",
    "avg_return_10d",
    "price_volatility_7d",
    "return_volatility_7d",
    "return_volatility_10d",
)
METRIC_KEY = ("ticker", "bar_time")
METRIC_COLUMNS = ("curr_timestamp", "date", "ticker", *MEASURE_COLUMNS, "bar_time")

BAR_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in BAR_TYPES.items())

INPUT_SCHEMAS = {
    "stored_bars": BAR_SCHEMA,
    "batch_bars": f"batch_id bigint, {BAR_SCHEMA}",
    "api_responses": (
        "response_id bigint, delivery_id bigint, ticker string, requested_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "deliveries": "delivery_id bigint, account_id bigint, fetched_at timestamp_ntz",
    "csv_files": "file_id bigint, file_name string, content string",
    "ticker_universe": "ticker string",
    "trading_days": "trading_day date",
}
