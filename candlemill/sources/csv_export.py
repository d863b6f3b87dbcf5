"""Write and read bars as a directory of CSV files in the manual load format."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import BAR_COLUMNS, BAR_TYPES, HEADER_NAMES, PRICE_COLUMNS

# The manual load reads each file as a single value, so exported files are capped at about 100 MB.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_bars_csv(bars: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, with headers, ISO timestamps, plain decimals and empty fields for nulls."""
    exprs = (
        f"{_plain_decimal_expr(name) if name in PRICE_COLUMNS else f'string({name})'}"
        for name in BAR_COLUMNS
    )
    formatted_bars = bars.selectExpr(*exprs).toDF(*HEADER_NAMES.values())
    formatted_bars.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with the declared bar schema, failing on a header mismatch or malformed line."""
    schema = ", ".join(
        f"{HEADER_NAMES[name]} {dtype}" for name, dtype in BAR_TYPES.items()
    )
    # Empty fields read as null for any nullValue. An unused sentinel stops a quoted empty ticker becoming null too.
    options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "nullValue": "\0",
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **options)
        .csv(path)
        .toDF(*BAR_COLUMNS)
    )


def _plain_decimal_expr(column: str) -> str:
    """Build a SQL expression that formats a price at full precision without scientific notation.

    Spark would otherwise use scientific notation for magnitudes outside 0.001 to 10,000,000.
    """
    can_cast_directly = f"abs({column}) >= 1e-3 AND abs({column}) < 1e7 OR abs({column}) >= double('inf')"
    return f"IF({can_cast_directly}, string({column}), format_number({column}, concat('0.0', repeat('#', 339))))"
