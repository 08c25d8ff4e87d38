"""Output kept as one folder per micro-batch, and its compaction.

A batch that is run again overwrites its own folder, so nothing counts twice.  Over
time the folders add up.  Compaction writes what still counts of the older batches as
one folder beside them.  Spark marks a folder complete in one step when all its files are
there, and readers use only complete ones: they see the batches or their compacted form,
never a part of it.  Batches that a compacted folder covers are not read again and stay
until the owner of the folder removes them (``superseded`` names them).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

COMPLETE = "_SUCCESS"
BATCH = "batch_id"


def read_folder(spark: SparkSession, folder: str, fmt: str, schema, options: dict | None = None) -> DataFrame:
    """Read a sink's folder with a declared schema; an empty table if nothing was written yet."""
    try:
        return spark.read.format(fmt).schema(schema).options(**(options or {})).load(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def complete_folders(spark: SparkSession, folder: str) -> list[str]:
    """The names of the complete Spark outputs directly under ``folder``, sorted."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
    return sorted(n for n in names if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/{COMPLETE}")))


@dataclass(frozen=True)
class BatchFolders:
    """Rows of ``schema`` in numbered batches under ``folder``, which may be split further by ``partition_by``.

    Rows of one value of ``partition_by`` are written by up to ``writers`` tasks, so a
    value with most of the rows does not wait for one task, and the rest stay in few files.
    """

    folder: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    writers: int = 4

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.partition_by:
            rows = rows.repartition(*self.partition_by, F.pmod(F.xxhash64(*rows.columns), F.lit(self.writers)))
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)

    def write(self, rows: DataFrame, number: int) -> None:
        """Write batch ``number``, replacing what an earlier attempt left."""
        self._write(rows, f"{self.folder}/{BATCH}={number}")

    def numbers(self, spark: SparkSession) -> list[int]:
        """The complete batches."""
        return sorted(int(n.split("=")[1]) for n in complete_folders(spark, self.folder) if n.startswith(f"{BATCH}="))

    def compacted(self, spark: SparkSession) -> tuple[int, str | None]:
        """The last batch that the current compacted folder covers, and that folder; ``(-1, None)`` without one."""
        names = complete_folders(spark, f"{self.folder}-compacted")
        return (int(names[-1].split("-")[0]), f"{self.folder}-compacted/{names[-1]}") if names else (-1, None)

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that no reader needs any more."""
        through, current = self.compacted(spark)
        older = [f"{self.folder}-compacted/{n}" for n in complete_folders(spark, f"{self.folder}-compacted")]
        return [f"{self.folder}/{BATCH}={n}" for n in self.numbers(spark) if n <= through] + [f for f in older if f != current]

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """All rows that still count: the compacted folder and the batches after it (``upto`` a batch, if given)."""
        through, base = self.compacted(spark)
        batches = read_folder(spark, self.folder, "parquet", StructType([*self.schema.fields, StructField(BATCH, LongType())]))
        later = batches.where(F.col(BATCH) > through)
        later = (later if upto is None else later.where(F.col(BATCH) <= upto)).select(*self.schema.names)
        return later if base is None else spark.read.schema(self.schema).parquet(base).select(*self.schema.names).unionByName(later)

    def compact(self, spark: SparkSession, reduce: Callable[[DataFrame], DataFrame]) -> bool:
        """Put ``reduce(rows)`` in place of all batches but the latest, which a restarted stream may write again.

        ``reduce`` must give rows that mean the same to a reader.  Returns False if there
        was nothing new to compact.
        """
        covered = [n for n in self.numbers(spark)[:-1] if n > self.compacted(spark)[0]]
        if not covered:
            return False
        self._write(reduce(self.read(spark, covered[-1])), f"{self.folder}-compacted/{covered[-1]:019d}-{uuid.uuid4().hex[:12]}")
        return True
