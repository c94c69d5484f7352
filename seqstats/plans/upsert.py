"""Incrementally maintained aggregate tables (upsert in hash buckets, with a batch ledger).

A store is a folder with two parts:

- ``versions/v=<n>-<run>``: one folder per merge with the buckets that it rewrote, a manifest
  of where the newest form of every bucket lies, and the names of all batches included;
- ``ledger``: one row per merge, naming its version folder.

Every key belongs to one bucket by its hash. A merge aggregates the batches that are not
included yet, rewrites only the buckets that their keys fall into, and leaves the others where
earlier merges wrote them. Appending the ledger row commits it: a run stopped before that leaves
a folder that no ledger row names, which readers ignore, so a restart neither loses nor
double-counts a batch, and merging a batch again changes nothing. Nothing is ever deleted or
overwritten.

Choose ``buckets`` so that one holds some 100 MB when the table is full grown. It is fixed by the
first merge; later ones use the number stored then.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.plans.store import materialize, read_if_exists

LEDGER_SCHEMA = "version bigint, folder string, buckets int"
MANIFEST_SCHEMA = "bucket int, folder string"


@dataclass
class UpsertStore:
    spark: SparkSession
    path: str
    keys: list[str]
    measures: list[str]
    buckets: int = 32

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def _latest(self) -> tuple[int, str | None, int]:
        ledger = read_if_exists(self.spark, self.ledger_path, LEDGER_SCHEMA)
        row = ledger.orderBy(F.desc("version")).head() if ledger else None
        return tuple(row) if row else (0, None, self.buckets)

    def committed_version(self) -> int:
        return self._latest()[0]

    def bucket_folders(self) -> dict[int, str]:
        """Where the latest committed form of each bucket lies."""
        _, folder, _ = self._latest()
        return self._manifest(folder) if folder else {}

    def _manifest(self, folder: str) -> dict[int, str]:
        return dict(map(tuple, self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest").collect()))

    def table(self) -> DataFrame | None:
        """The latest committed table, or None before the first merge."""
        _, folder, _ = self._latest()
        return self._read(folder, list(self._manifest(folder).values())) if folder else None

    def _read(self, folder: str, buckets: list[str]) -> DataFrame:
        columns = [*self.keys, *self.measures]
        empty = self.spark.read.parquet(f"{folder}/staged").select(columns)
        return self.spark.read.schema(empty.schema).parquet(*buckets) if buckets else empty.limit(0)

    def unmerged(self, rows: DataFrame, batch_col: str) -> DataFrame:
        """Those of ``rows`` whose batch is not merged yet. Applied to raw input, it spares the
        work of preparing what :meth:`merge` would leave out."""
        _, folder, _ = self._latest()
        if not folder:
            return rows
        merged = self.spark.read.parquet(f"{folder}/batches").select(F.col("batch").alias("_merged"))
        return rows.join(merged, F.col(batch_col).cast("string") == F.col("_merged"), "left_anti")

    def merge(self, rows: DataFrame, batch_col: str, batches: DataFrame | None = None) -> bool:
        """Merge every batch of ``rows`` that is not merged yet.

        ``rows`` holds ``batch_col``, the key columns and the measure columns, one row
        per input record (or per partial sum). A null key is a key like any other; a null
        batch fails the job, as it could not be told from one merged before. Returns False
        when there was nothing new. A first merge without rows stores an empty table.

        Where a key occurs in many batches, ``rows`` may instead hold each key once, summed over
        new batches only (see :meth:`unmerged`), and no ``batch_col``. ``batches`` then names these.
        """
        version, folder, buckets = self._latest()
        batch = F.coalesce(F.col(batch_col).cast("string"),
                           F.raise_error(F.lit(f"null in the batch column {batch_col}")))
        target = f"{self.path}/versions/v={version + 1:08d}-{uuid.uuid4().hex[:12]}"
        # The new sums are computed once and staged; the buckets are derived from the staged sums.
        if batches is None:
            pending = self.unmerged(rows.withColumn("batch", batch), "batch")
            sums = [F.sum(m).alias(m) for m in self.measures]
            staged = materialize(pending.groupBy("batch", *self.keys).agg(*sums), f"{target}/staged")
            names = staged.select("batch").distinct()
        else:
            names = materialize(batches.select(batch.alias("batch")).distinct(), f"{target}/names")
            staged = materialize(rows.select(*self.keys, *self.measures), f"{target}/staged")
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets)).cast("int")
        touched = [b for b, in staged.select(bucket).distinct().collect()]
        if folder and not touched:
            return False
        manifest = self._manifest(folder) if folder else {}
        if touched:
            self._rewrite(staged, bucket, [manifest[b] for b in touched if b in manifest], f"{target}/table")
            manifest |= {b: f"{target}/table/bucket={b}" for b in touched}
        if folder:
            names = names.unionByName(self.spark.read.parquet(f"{folder}/batches"))
        names.write.parquet(f"{target}/batches")
        self._write_rows(list(manifest.items()), MANIFEST_SCHEMA, f"{target}/manifest")
        self._write_rows([(version + 1, target, buckets)], LEDGER_SCHEMA, self.ledger_path)
        return bool(touched)

    def _rewrite(self, staged: DataFrame, bucket: Column, old: list[str], path: str) -> None:
        """Add the staged sums to the old form of their buckets. All rows of a bucket meet in one
        task, which sums them and writes the bucket as one file."""
        rows = staged.select(*self.keys, *self.measures)
        if old:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(*old))
        sums = [F.sum(m).cast(rows.schema[m].dataType).alias(m) for m in self.measures]
        (rows.withColumn("bucket", bucket).repartition("bucket").groupBy("bucket", *self.keys).agg(*sums)
             .write.partitionBy("bucket").parquet(path))

    def _write_rows(self, rows: list[tuple], schema: str, path: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
