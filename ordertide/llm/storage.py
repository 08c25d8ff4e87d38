"""Intermediate tables in the shared folder, so that lost executors and second readers find them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordertide.config import new_run_dir


class Workspace:
    """A private folder for the intermediate tables of one operator call."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as a table read from there; its lineage ends at the files."""
        path = f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "zstd").parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.saved_at = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this workspace saved and that nothing will read again."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for table in tables:
            path = table.saved_at
            if path.startswith(f"{self.path}/"):
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
