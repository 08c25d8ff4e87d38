"""Table definitions in the session catalog: declare, insert, drop, and versioned replace.

Source and sink tables are external: they name a location, and dropping the
definition leaves the files in place.  A versioned table replaces its content
in one atomic step: the new content is written to a fresh folder, and only
then does the catalog entry switch to it, so a reader sees the old version or
the new one, never a half-written mix.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordertide.streaming.batches import read_folder

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def create_table_if_not_exists(spark: SparkSession, name: str, schema: StructType, location: str,
                               fmt: str = "parquet") -> bool:
    """Declare an external table over ``location``; do nothing if ``name`` exists.

    Returns True when the table was created by this call.
    """
    if spark.catalog.tableExists(_checked(name)):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} LOCATION '{location}'")
    return True


def declare_view_if_not_exists(df: DataFrame, name: str) -> bool:
    """Name a DataFrame (batch or stream) for SQL; do nothing if ``name`` exists.

    Temporary views accept no ``IF NOT EXISTS``, so the catalog is asked first.
    Returns True when the view was created by this call.
    """
    if df.sparkSession.catalog.tableExists(_checked(name)):
        return False
    df.createTempView(name)
    return True


def insert_into(df: DataFrame, name: str) -> None:
    """Append the rows of ``df`` to the table ``name`` (columns by position, as declared)."""
    df.write.insertInto(_checked(name))


def insert_stream(rows: DataFrame, name: str, checkpoint: str, available_now: bool = True):
    """Continuously append a stream's rows to the table ``name``; returns the started query.

    The checkpoint makes the insert exactly once across restarts.
    """
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(_checked(name))


def drop_table_if_exists(spark: SparkSession, name: str) -> bool:
    """Drop the definition of ``name`` if present; an external table's files stay.

    Returns True when a table was dropped.  A managed table owns its files, which
    would go with it, so dropping one raises a ``ValueError``.
    """
    existed = spark.catalog.tableExists(_checked(name))
    if existed and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table; dropping it would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


class VersionedTable:
    """A catalog table whose every write is a complete new version under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = _checked(name)
        self.root = root.rstrip("/")

    @property
    def location(self) -> str | None:
        """The folder the table points at now; None when it does not exist yet."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").first()["data_type"]

    @property
    def version(self) -> int:
        """The version the table points at now; -1 when it does not exist yet.

        Raises a ``ValueError`` for a table of that name that has no versions, so
        that its definition is never pointed elsewhere.
        """
        location = self.location
        if location is None:
            return -1
        found = re.search(r"/version=(\d+)/?$", location)
        if not found:
            raise ValueError(f"{self.name} exists and is not a versioned table")
        return int(found.group(1))

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_beside(self, name: str, schema: StructType | str) -> DataFrame:
        """The table ``name`` that was committed together with the current version; empty if there is none."""
        location = self.location
        if location is None:
            return self.spark.createDataFrame([], schema)
        return read_folder(self.spark, f"{location.rstrip('/').rsplit('/', 1)[0]}/{name}", "parquet", schema)

    def commit(self, content: DataFrame, beside: dict[str, Callable[[], DataFrame]] | None = None) -> DataFrame:
        """Write ``content`` as the next version and switch the table to it in one catalog update.

        Tables in ``beside`` are made after the content is written, and become
        current in the same step.
        """
        version = self.version + 1
        # A folder per attempt: what a failed write left behind does not stand in the way of the next.
        path = f"{self.root}/attempt={uuid.uuid4().hex[:12]}/version={version}"
        content.write.mode("errorifexists").parquet(path)
        for name, table in (beside or {}).items():
            table().write.mode("errorifexists").parquet(f"{path.rsplit('/', 1)[0]}/{name}")
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            self.spark.sql(f"CREATE TABLE {self.name} USING parquet LOCATION '{path}'")
        return self.read()
