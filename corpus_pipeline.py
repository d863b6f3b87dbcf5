"""Build training sequences from raw documents: language and toxicity filtering, exact and near deduplication, packing.

Each stage consumes the previous stage's output. Results are materialized as Parquet under ``spark.checkpoint.dir``,
so losing an executor only reruns tasks of the current stage. All stages but the last only filter rows, preserving
any extra columns, and all return an empty result for empty input. Held-out rows are excluded from model training.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.corpus import WORD_TOKENIZER, read_table, filter_training_rows
from candlemill.llm.exact_dedup import drop_duplicates
from candlemill.llm.language import fit_language_model
from candlemill.llm.packing import pack_documents
from candlemill.llm.popcount_grid import PopcountGrid
from candlemill.llm.simhash import drop_near_duplicates
from candlemill.llm.tokenization import resolve_tokenizer_path
from candlemill.llm.toxicity import calibrate_thresholds, fit_toxicity
from candlemill.session import limit_arrow_batch_size
from candlemill.sources.scratch import staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, such as null texts and texts with no letters."""
    limit_arrow_batch_size(spark)
    return docs.filter(fit_language_model(filter_training_rows(docs)).accepts())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above their language's toxicity threshold. Keep all if no label is toxic."""
    limit_arrow_batch_size(spark)
    labels = filter_training_rows(read_table(spark, sf_dir, "labels"))
    score = fit_toxicity(docs, labels).score()
    # Score before joining: labels grow with the corpus, and joining first would broadcast them or shuffle every text.
    scored_docs = filter_training_rows(docs).select(
        "doc_id", "lang", score.alias("score")
    )
    return docs.filter(score < calibrate_thresholds(scored_docs, labels).of("lang"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the row with the smallest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, grid=PopcountGrid(distance=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per piece, with its token ids and their checksum."""
    limit_arrow_batch_size(spark)
    pieces = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0, capacity=2048
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
