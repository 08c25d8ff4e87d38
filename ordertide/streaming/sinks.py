"""Stream sinks of the order jobs.

Each sink turns a streaming DataFrame into a ``DataStreamWriter``; the caller
adds the checkpoint location and trigger and starts it.

* Upsert sinks carry a JSON key built from the primary key and a JSON value
  built from the row, so the last record per key is the current row.
  ``ChangelogFolderSink`` keeps those records in a folder, one sub-folder per
  micro-batch, written with overwrite so that a retried batch replaces its
  own output (exactly once per batch id), and compacts older batches.  ``KafkaUpsertSink`` sends them to
  a compacted topic.
* ``AppendTopicSink`` writes one keyless JSON message per row.
* ``JsonFilesSink`` appends JSON lines to one unpartitioned folder.
* ``ParquetTableSink`` appends rows unchanged to a Parquet table.
* ``PrintSink`` prints every row of each micro-batch, untruncated.

File sinks commit through Spark's sink log, so a restart from the same
checkpoint neither loses nor repeats a file; give every new checkpoint a new
output folder, since a new checkpoint over an old sink folder skips the batch
ids that folder has already seen.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordertide.functions.encode import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS, json_text, upsert_records
from ordertide.schema import TOPIC_RECORD_SCHEMA
from ordertide.streaming.batches import BatchFolders, read_folder


def changelog_records(rows: DataFrame, key_columns: tuple[str, ...], sequence: int) -> DataFrame:
    """Upsert records of ``rows`` in topic-record shape, ordered by ``sequence``."""
    return rows.select(
        F.lit(0).alias("log_partition"),
        F.lit(sequence).cast("bigint").alias("log_offset"),
        F.current_timestamp().alias("log_time"),
        json_text(*key_columns).alias("msg_key"),
        json_text(*rows.columns).alias("msg_value"),
    )


# Numbers kept free after each micro-batch of an upsert folder, for rows upserted from outside its stream.
AMENDMENTS = 1 << 20


@dataclass(frozen=True)
class ChangelogFolderSink:
    """An upsert topic kept as a folder of topic-shaped records; later batches have greater ``log_offset``."""

    folder: str
    key_columns: tuple[str, ...]

    @property
    def batches(self) -> BatchFolders:
        return BatchFolders(self.folder, TOPIC_RECORD_SCHEMA)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        number = AMENDMENTS * batch_id
        self.batches.write(changelog_records(rows, self.key_columns, number), number)

    def amend(self, rows: DataFrame) -> None:
        """Upsert ``rows`` from outside the stream: they replace what was written so far, and later batches replace them."""
        number = max(self.batches.numbers(rows.sparkSession), default=0) + 1
        self.batches.write(changelog_records(rows, self.key_columns, number), number)

    def writer(self, rows: DataFrame, output_mode: str) -> DataStreamWriter:
        return rows.writeStream.outputMode(output_mode).foreachBatch(self.write_batch)

    def records(self, spark: SparkSession) -> DataFrame:
        """Every record that still counts, as topic records (none if no batch has run yet)."""
        return self.batches.read(spark)

    def compact(self, spark: SparkSession, survivors: Callable[[DataFrame], DataFrame]) -> bool:
        """Keep one record per key of all but the latest batch; ``survivors`` picks them (see ``operators.changelog``)."""
        return self.batches.compact(spark, survivors)


@dataclass(frozen=True)
class KafkaUpsertSink:
    """A compacted Kafka topic: JSON key from the primary key, JSON value from the row."""

    bootstrap_servers: str
    topic: str
    key_columns: tuple[str, ...]

    def writer(self, rows: DataFrame, output_mode: str) -> DataStreamWriter:
        records = upsert_records(rows, self.key_columns)
        return (
            records.writeStream.outputMode(output_mode).format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.topic)
        )


@dataclass(frozen=True)
class AppendTopicSink:
    """An append-only topic of keyless JSON messages, kept as text files in ``folder``."""

    folder: str

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        messages = rows.select(json_text(*rows.columns).alias("value"))
        return messages.writeStream.outputMode("append").format("text").option("path", self.folder)

    def messages(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(self.folder)


@dataclass(frozen=True)
class KafkaAppendSink:
    """An append-only Kafka topic of keyless JSON messages."""

    bootstrap_servers: str
    topic: str

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        messages = rows.select(json_text(*rows.columns).alias("value"))
        return (
            messages.writeStream.outputMode("append").format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.topic)
        )


@dataclass(frozen=True)
class JsonFilesSink:
    """JSON lines appended to one unpartitioned folder (any Hadoop file system or object store)."""

    folder: str

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return (
            rows.writeStream.outputMode("append").format("json")
            .options(**JSON_WRITE_OPTIONS).option("path", self.folder)
        )

    def read(self, spark: SparkSession, schema) -> DataFrame:
        return read_folder(spark, self.folder, "json", schema, JSON_READ_OPTIONS)


@dataclass(frozen=True)
class ParquetTableSink:
    """Rows appended unchanged to a Parquet table folder."""

    folder: str

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.outputMode("append").format("parquet").option("path", self.folder)

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """Every row written so far (none if no batch has run yet)."""
        return read_folder(spark, self.folder, "parquet", schema)


def print_lines(rows: DataFrame) -> DataFrame:
    """One text line per row, ``+I[v1, v2, ...]`` with ``null`` for NULL, built in the JVM."""
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in rows.columns]
    return rows.select(F.concat(F.lit("+I["), F.concat_ws(", ", *cells), F.lit("]")).alias("line"))


@dataclass(frozen=True)
class PrintSink:
    """Prints every row of each micro-batch in full, one line per row.

    Lines are built in the JVM and written where they are computed, a whole
    Arrow batch at a time, so nothing is gathered on the driver: they appear
    in each executor's output log (in local mode, the terminal).  With ``audit_folder`` set, each printed batch is
    also kept there, overwritten on retry.
    """

    audit_folder: str | None = None

    @staticmethod
    def _printer():
        # Defined here so that it ships to executors by value, with no import of this package.
        def print_batches(batches):
            import pyarrow as pa

            out = sys.stdout
            for batch in batches:
                lines = batch.column(0).to_pylist()
                if lines:
                    out.write("\n".join(lines) + "\n")
                    out.flush()
                yield pa.RecordBatch.from_pydict({"printed": [len(lines)]})

        return print_batches

    def print_rows(self, rows: DataFrame) -> int:
        """Print ``rows`` on the executors; returns the number of lines printed."""
        counts = print_lines(rows).mapInArrow(self._printer(), "printed long")
        return counts.agg(F.sum("printed")).first()[0] or 0

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        if not self.audit_folder:
            self.print_rows(rows)
            return
        kept = f"{self.audit_folder}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(kept)
        self.print_rows(rows.sparkSession.read.schema(rows.schema).parquet(kept))

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return rows.writeStream.outputMode("append").foreachBatch(self.write_batch)

    def printed(self, spark: SparkSession, schema) -> DataFrame:
        """Every row printed so far (none if no batch has run yet)."""
        return read_folder(spark, self.audit_folder, "parquet", schema).drop("batch_id")
