"""Pack tokenized documents into training sequences, splitting only those that exceed one sequence (Ding et al., 2024).

Token ids are written once and read once. In between, only piece metadata is shuffled: a length histogram of at most
``capacity`` rows yields one plan for the whole corpus, and each piece's position is looked up by its rank.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate
from candlemill.llm.columns import column, utf8_bytes
from candlemill.llm.id_files import read_token_ids, write_token_ids
from candlemill.llm.packing_plan import plan_packing
from candlemill.llm.tokenization import Encoder
from candlemill.operators.numbering import with_row_index
from candlemill.sources.scratch import new_scratch_path, staged

# Keep token id files small so that reads are balanced across tasks.
_FILE_BYTES = 16 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    key_col: str = "doc_id",
    text_col: str = "text",
    groups: int = 512,
    small_share: float = 1 / 3,
) -> DataFrame:
    """Split documents into pieces and bin-pack them into sequences of at most ``capacity`` tokens.

    Each text is fully encoded with the tokenizer at ``tokenizer_path`` and followed by ``end_id``; a null or empty text
    yields only ``end_id``. Only documents longer than ``capacity`` are split, into full-length pieces and a remainder.
    Rows with null or duplicate keys are all packed. Other columns are ignored, and empty input returns no pieces.

    Returns one row per piece: the key, ``piece``, ``start`` in the document, ``length``, ``sequence_id``, ``offset``
    in the sequence, and ``ids`` (little-endian uint32). Pieces of equal length are assigned in key order. Sequence
    ids depend on the mix of piece lengths, so shuffle the sequences before training.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one id.")
    spark = documents.sparkSession
    folder = new_scratch_path(spark, "ids")
    texts = documents.select(
        column(key_col).alias("key"), utf8_bytes(text_col).alias("text")
    )
    spans = staged(
        write_token_ids(
            texts, Encoder.load(spark, tokenizer_path, end_id), folder, _FILE_BYTES
        )
    )
    pieces = spans.selectExpr(
        "*", f"posexplode(sequence(0L, n_tokens - 1, {capacity}L)) AS (piece, start)"
    ).selectExpr(
        "key",
        "piece",
        "start",
        "file",
        "offset + start AS offset",
        f"least(n_tokens - start, {capacity}) AS n_tokens",
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in aggregate(pieces, ["n_tokens"], "count(*)").collect():
        histogram[length] = count
    plan = plan_packing(histogram, groups, small_share)

    @F.arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            plan.place(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    ranked = with_row_index(
        pieces, [F.desc("n_tokens"), "key", "piece", "file", "offset"], "rank"
    )
    assigned = read_token_ids(
        ranked.withColumn("place", assign_positions("rank")).drop("rank"), folder
    )
    return assigned.select("key", "piece", "start", "n_tokens", "place.*", "ids").toDF(
        key_col, "piece", "start", "length", "sequence_id", "offset", "ids"
    )


def assemble_sequences(pieces: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Group ``pack_documents`` output into one row per sequence, with ``ids`` and piece ``spans`` for attention masks."""
    span = F.struct("offset", "length", column(key_col), "piece")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(span.alias("span"), "ids")))
    )
    return grouped.toDF("sequence_id", "parts").selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.span AS spans",
    )
