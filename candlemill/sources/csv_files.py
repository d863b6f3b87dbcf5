"""Read manually created CSV files into typed bars.

Spark's CSV source maps columns by position and infers one schema for all files. Here each file has its own header
and is validated independently, so the text is split into fields with built-in functions and mapped by column name.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.relational import any_of, select_with_pushdown_barrier
from candlemill.functions.text import parse_decimal, parse_integer, parse_time, quoted
from candlemill.operators.numbering import with_row_index
from candlemill.schemas import (
    BAR_COLUMNS,
    HEADER_NAMES,
    PRICE_COLUMNS,
    TIMESTAMP_COLUMNS,
    VALUE_COLUMNS,
)
from candlemill.sources.filesystem import list_files, escape_glob

# Cell values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Candidate types for inference, narrowest first, and the columns whose type is inferred.
CELL_TYPES = ("bigint", "double", "string")
INFERRED_COLUMNS = ("ticker", *VALUE_COLUMNS)

LINES_PER_BLOCK = 1000
# Each file is loaded as a single value and split into lines by a single task.
MAX_FILE_BYTES = 512 << 20

_FILE_PATTERN = "*.[cC][sS][vV]"
_FILE_LISTING_TYPE = pa.struct(
    {"file_name": pa.string(), "modified": pa.int64(), "length": pa.int64()}
)
_NULL_MARKERS_SQL = ", ".join(map(quoted, NULL_MARKERS))


def read_csv_folder(
    spark: SparkSession, folder: str, known: DataFrame | None = None, first_id: int = 0
) -> DataFrame:
    """Read the CSV files in a folder, assigning ``file_id`` in arrival order: by modification time, then by path.

    Returns one row per file. For an unreadable file, ``content`` is null and ``fault`` holds the reason: ``not_utf8``,
    ``too_large``, or ``hidden_name`` (Spark skips names that start with a dot or an underscore).

    Files are identified by ``file_name``, ``modified_at`` and ``length``, so a replaced file counts as new. Files
    in ``known``, a previous result or its log, are skipped.
    """
    listing = pa.array(list_files(spark, folder, _FILE_PATTERN), _FILE_LISTING_TYPE)
    listing_df = spark.createDataFrame(pa.Table.from_struct_array(listing)).selectExpr(
        "file_name",
        "timestamp_millis(modified) AS modified_at",
        "length",
        f"""CASE WHEN file_name RLIKE '/[._][^/]*$' THEN 'hidden_name'
                 WHEN length > {MAX_FILE_BYTES} THEN 'too_large' END AS fault""",
    )
    if known is not None:
        listing_df = listing_df.join(
            known, ["file_name", "modified_at", "length"], "left_anti"
        )
    files_df = with_row_index(listing_df, ["modified_at", "file_name"], "place")
    paths = [
        escape_glob(row.file_name)
        for row in files_df.where("fault IS NULL AND length > 0").collect()
    ]
    binary_df = spark.read.format("binaryFile").load(paths)
    contents_df = binary_df.selectExpr("path AS file_name", "string(content) AS text")
    return files_df.join(contents_df, "file_name", "left").selectExpr(
        f"place + {first_id} AS file_id",
        "file_name",
        "modified_at",
        "length",
        "IF(NOT is_valid_utf8(text), 'not_utf8', fault) AS fault",
        "try_validate_utf8(text) AS content",
    )


def parse_csv_rows(
    files_df: DataFrame, time_format: str | None = None, exponents: bool = False
) -> DataFrame:
    """Parse each data line into a row with its ``row_no``, bar columns and validation metadata.

    The metadata is ``column_count``, the flags ``too_long``, ``lacks_time``, ``bad_time`` and ``has_missing``,
    ``volume_number`` (the volume, allowing fractions), and a ``<name>_type`` per inferred column: an index into
    ``CELL_TYPES``, or null if the header lacks the column. A file without data lines yields one row with a null
    ``row_no``.

    Timestamps are ISO or match the Spark datetime pattern ``time_format``. With ``exponents``, prices may use
    scientific notation such as ``1e-05``.
    """
    has_missing = f"size(fields) < column_count OR arrays_overlap(fields, array({_NULL_MARKERS_SQL}))"
    cells_df = select_with_pushdown_barrier(
        _split_lines(files_df).selectExpr(
            "*", f"{_split_fields_expr('line')} AS fields"
        ),
        "* EXCEPT (line, fields)",
        "line IS NOT NULL AND size(fields) > column_count AS too_long",
        f"line IS NOT NULL AND ({has_missing}) AS has_missing",
        *(f"{_cell_value_expr(name)} AS {name}_text" for name in BAR_COLUMNS),
    )
    parsed_df = cells_df.selectExpr(
        "*",
        *(
            f"{parse_time(f'{name}_text', time_format)} AS {name}"
            for name in TIMESTAMP_COLUMNS
        ),
        *(
            f"{parse_decimal(f'{name}_text', exponent=exponents and name in PRICE_COLUMNS)} AS {name}_number"
            for name in INFERRED_COLUMNS
        ),
    )
    return select_with_pushdown_barrier(
        parsed_df,
        "file_id",
        "row_no",
        *TIMESTAMP_COLUMNS,
        "ticker_text AS ticker",
        *(f"{name}_number AS {name}" for name in PRICE_COLUMNS),
        f"IF({_is_integer_expr('volume')}, {parse_integer('volume_text')}, NULL) AS volume",
        "volume_number",
        "column_count",
        "too_long",
        "has_missing",
        f"{any_of(f'{name}_at = 0' for name in TIMESTAMP_COLUMNS)} AS lacks_time",
        f"{any_of(f'{name}_text IS NOT NULL AND {name} IS NULL' for name in TIMESTAMP_COLUMNS)} AS bad_time",
        *(f"{_cell_type_expr(name)} AS {name}_type" for name in INFERRED_COLUMNS),
    )


def _split_lines(files_df: DataFrame) -> DataFrame:
    """Split files into data lines, with the header's column count and each bar column's position as ``<name>_at``.

    The position is 0 for a missing column. Lines are repartitioned in blocks so that a large file is not parsed by
    a single task.
    """
    text_expr = (
        "IF(startswith(content, '\N{BYTE ORDER MARK}'), substring(content, 2), content)"
    )
    text_expr = f"replace({text_expr}, '\r\n', '\n')"
    # A newline inside a quoted field does not end the record. The costly regex only runs on files with quotes.
    records_expr = rf"""regexp_extract_all({text_expr}, r'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|")++', 0)"""
    lines_expr = f"""coalesce(IF(contains(content, '"'), {records_expr}, array_remove(split({text_expr}, '\n'), '')), array())"""
    blocks_df = (
        select_with_pushdown_barrier(files_df, "file_id", f"{lines_expr} AS lines")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(lines) - 1, 1), {LINES_PER_BLOCK})) AS first_row",
        )
        .selectExpr(
            "file_id",
            "first_row",
            "get(lines, 0) AS head",
            f"slice(lines, first_row + 1, {LINES_PER_BLOCK}) AS lines",
        )
        .repartition("file_id", "first_row")
    )
    with_header_df = blocks_df.selectExpr(
        "*", f"coalesce({_split_fields_expr('head')}, array()) AS header"
    ).selectExpr(
        "* EXCEPT (head, header)",
        "size(header) AS column_count",
        *(
            f"int(array_position(header, '{HEADER_NAMES[name]}')) AS {name}_at"
            for name in BAR_COLUMNS
        ),
    )
    return with_header_df.selectExpr(
        "* EXCEPT (lines)", "posexplode_outer(lines) AS (skipped, line)"
    ).selectExpr(
        "* EXCEPT (first_row, skipped)", "bigint(first_row + skipped) AS row_no"
    )


def _split_fields_expr(line_col: str) -> str:
    """Build SQL that splits a line into unquoted fields. The costly regex only runs on lines with quotes."""
    quoted_fields_expr = rf"""regexp_extract_all(concat({line_col}, ','), r'("(?:[^"]++|"")*+"|[^,]*+),', 1)"""
    unquote_expr = """IF(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""IF(contains({line_col}, '"'), transform({quoted_fields_expr}, field -> {unquote_expr}), split({line_col}, ','))"""


def _cell_value_expr(name: str) -> str:
    field_expr = f"get(fields, {name}_at - 1)"
    return f"IF({field_expr} IN ({_NULL_MARKERS_SQL}), NULL, {field_expr})"


def _is_integer_expr(name: str) -> str:
    is_float = any_of(f"contains({name}_text, '{char}')" for char in ".eE")
    return f"{name}_number IS NOT NULL AND NOT {is_float}"


def _cell_type_expr(name: str) -> str:
    """Build SQL that infers a cell's narrowest type. As in pandas, a missing value requires a floating-point column."""
    bigint, double, string = range(len(CELL_TYPES))
    return f"""CASE WHEN {name}_at = 0 THEN NULL WHEN row_no IS NULL THEN {string}
                    WHEN {_is_integer_expr(name)} THEN {bigint}
                    WHEN {name}_text IS NULL OR {name}_number IS NOT NULL THEN {double} ELSE {string} END"""
