"""Column expressions shared by the operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.llm.arrays import byte_lengths, iter_chunk_slices


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing nulls with empty bytes."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def map_texts(
    func: Callable[[list[bytes]], pa.Array], return_type: str, text_col: str
) -> Column:
    """Apply ``func`` to the bytes of ``text_col`` in chunks of about 1 MB, without splitting any text."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(byte_lengths(texts)):
                yield func(texts[chunk].to_pylist())

    return F.arrow_udf(map_chunks, return_type)(utf8_bytes(text_col))


def pack_columns(names: Iterable[str], *leading_cols: Column) -> Column:
    """Pack the named columns into a struct to avoid name collisions with an operator's internal columns."""
    return F.struct(
        *leading_cols, *(column(name).alias(f"c{i}") for i, name in enumerate(names))
    )
