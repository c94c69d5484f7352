"""An idempotent changelog sink for streaming aggregates.

Each micro-batch's updated rows are appended to ``<sink>/batch_id=<id>``. A micro-batch
replayed after a failure produces the same rows again, so a batch folder may hold
identical copies but never different versions of a row; readers take the latest row
of each key over all batches, which is the same whichever copy they see. Nothing in
the sink is ever deleted or overwritten.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")
    return write


def split_writer(path: str, column: str) -> Callable[[DataFrame, int], None]:
    """Append each micro-batch into ``<path>/<column>=<value>/batch_id=<id>`` for every
    value of ``column`` in one pass. A replayed batch appends identical rows, which
    readers collapse with ``distinct``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
              .write.mode("append").partitionBy(column, "batch_id").parquet(path))
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The current table of a changelog sink: for each key, its row from the last batch
    that updated it. With ``before``, the table as it was before that batch."""
    log = spark.read.parquet(path)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = (log.groupBy(*keys)
                 .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
