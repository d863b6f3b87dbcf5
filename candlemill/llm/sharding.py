"""A seeded two-pass external shuffle into equal-sized shards, using only DataFrame and SQL functions.

The first pass uses a seeded hash to partition the records into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniformly random permutation,
which is split into shards whose row counts differ by at most one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate, select_with_pushdown_barrier
from candlemill.llm.columns import column, pack_columns, utf8_bytes
from candlemill.operators.numbering import with_cumulative_offsets
from candlemill.session import get_shuffle_partitions
from candlemill.sources.filesystem import escape_glob
from candlemill.sources.scratch import staged, staging_scope

# Estimated size of a record excluding its text. This also bounds the number of records in a bucket.
RECORD_BYTES = 256
MIN_BUCKETS_PER_SHARD = 16


def write_shuffled_shards(
    documents: DataFrame,
    path: str,
    num_shards: int,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write all rows in random order to a new Parquet dataset at ``path``, partitioned by ``shard``, and read it back.

    ``slot`` is the contiguous, zero-based row number within a shard, and every file is sorted by it. Existing
    ``shard`` and ``slot`` columns are replaced. The order is determined by the seed, keys and texts, regardless of
    input partitioning. It also depends on row positions only if duplicates of a key and text would overflow a bucket.
    Null keys, null texts and duplicate rows are shuffled normally, and texts larger than ``bucket_bytes`` are not
    split. If the input is empty or has fewer rows than shards, the empty shards have no file.
    """
    if num_shards < 1:
        raise ValueError("At least one shard is needed.")
    spark = documents.sparkSession
    documents = documents.drop("shard", "slot")
    records = documents.select(
        F.xxhash64(F.lit(seed), column(key), utf8_bytes(text)).alias("draw"),
        (F.length(utf8_bytes(text)).cast("long") + RECORD_BYTES).alias("weight"),
        column(key).alias("key"),
        pack_columns(documents.columns).alias("record"),
    )
    with staging_scope(spark):
        record_hashes = staged(records.select("draw", "weight"))
        num_rows, total_bytes = aggregate(
            record_hashes, [], "count(*)", "coalesce(sum(weight), 0)"
        ).first()
        num_buckets = max(
            -(-total_bytes // bucket_bytes), MIN_BUCKETS_PER_SHARD * num_shards
        )
        bucket_expr = f"int(pmod(draw, {num_buckets}L)) AS bucket"
        bucket_sizes = staged(
            aggregate(record_hashes, [bucket_expr], "count(*) AS size")
        )
        if not bucket_sizes.filter(
            f"size > {4 * num_rows // num_buckets + 64}"
        ).isEmpty():
            # Duplicate rows share a hash, so salt it with the row position. Staging keeps that salt stable.
            records = staged(
                records.withColumn(
                    "draw", F.xxhash64("draw", F.monotonically_increasing_id())
                )
            )
            bucket_sizes = aggregate(records, [bucket_expr], "count(*) AS size")

        # Assign buckets to partitions round-robin, since hashing would overload some partitions and leave others empty.
        num_partitions = min(num_buckets, get_shuffle_partitions(spark))
        permutations = add_shuffle_positions(
            with_cumulative_offsets(
                bucket_sizes, "bucket", "size", "first"
            ).repartitionById(num_partitions, "bucket"),
            seed,
        )
        bucketed = records.selectExpr("*", bucket_expr).repartitionById(
            num_partitions, "bucket"
        )
        step_expr = (
            "row_number() OVER (PARTITION BY bucket ORDER BY key, draw) - 1 AS step"
        )
        joined = bucketed.selectExpr("*", step_expr).join(
            permutations.hint("merge"), "bucket"
        )
        sharded = joined.selectExpr(
            "record", "first + places[step] AS position"
        ).selectExpr(
            "record",
            f"int(position * {num_shards} div {max(num_rows, 1)}) AS shard",
            f"position - (shard * {num_rows}L + {num_shards - 1}) div {num_shards} AS slot",
        )
        result = sharded.select("record.*", "shard", "slot").toDF(
            *documents.columns, "shard", "slot"
        )
        result.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            path
        )
    return (
        spark.read.schema(result.schema)
        .parquet(escape_glob(path))
        .select(*map(column, result.columns))
    )


def add_shuffle_positions(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``, the positions of the ``size`` records of each ``bucket`` after a Fisher-Yates shuffle.

    Step i swaps record i with the record at a target position from 0 to i, chosen by a seeded hash. SQL arrays are
    immutable and copying on every swap would be quadratic, so the swap dependencies are traced instead (Shun et al.,
    2015). A record stays at its target until the next step j with the same target moves it to position j. The first
    later step that targets j moves it again, and so on. The result is identical to the sequential algorithm.
    """
    input_columns = buckets.columns
    # All swaps, sorted by target position. A sentinel with step = size means that no later step targets the position.
    swaps_expr = f"""sort_array(flatten(transform(sequence(0L, size - 1), i -> array(
        struct(pmod(xxhash64({seed}L, bucket, i), i + 1) AS place, i AS step), struct(i AS place, size AS step)
    )))) AS swaps"""
    # For each position i, the next position of the record that is there after step i, or i if it does not move again.
    next_positions_expr = """transform(
        filter(swaps, (swap, k) -> swap.step > swap.place AND
            (get(swaps, k - 1).place < swap.place OR get(swaps, k - 1).step = swap.place)),
        swap -> if(swap.step = size, swap.place, swap.step))"""
    # Pointer jumping: each pass doubles the number of moves resolved.
    final_positions_expr = f"""aggregate(sequence(0L, ceil(log2(size))), {next_positions_expr},
        (moves, pass) -> transform(moves, place -> moves[place])) AS resting"""
    permutation_expr = """sort_array(array_compact(transform(swaps, (swap, k) -> CASE WHEN swap.step < size THEN struct(
        swap.step AS step, if(swaps[k + 1].step = size, swap.place, resting[swaps[k + 1].step]) AS place
    ) END))).place AS places"""
    for columns in (
        [*input_columns, swaps_expr],
        ["*", final_positions_expr],
        [*input_columns, permutation_expr],
    ):
        buckets = select_with_pushdown_barrier(buckets, *columns, passing=["bucket"])
    return buckets
