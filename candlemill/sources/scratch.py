"""Store intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.filesystem import resolve_hadoop_path

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``. The setting is optional only for local sessions."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/candlemill/{prefix}-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a scratch directory and read it back.

    This truncates the lineage of a reused result. Unlike a checkpoint, the Parquet copy supports column pruning
    and gives the planner an accurate size for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    if (staged_paths := _staged_in_scope.get()) is not None:
        staged_paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``staged`` created in the block, so recurring jobs do not leak them."""
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
