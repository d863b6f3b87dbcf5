"""Corpus tables, the train/holdout split, and production job settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.sources.inputs import Inputs

FOLDS = 5
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return Inputs(spark, data_dir).read_as_found(name)


def held_out(key_col: str = "doc_id") -> Column:
    """Return whether a row is in the holdout fold (one fifth of the keys). False for null keys."""
    return _fold(key_col).eqNullSafe(0)


def filter_training_rows(df: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Return the training split: rows with a non-null key outside the holdout fold."""
    return df.filter(_fold(key_col) != 0)


def _fold(key_col: str) -> Column:
    return F.crc32(F.col(key_col).cast("string")) % FOLDS
