"""Topic readers: every order job starts from a stream of topic records.

A record has the columns of ``TOPIC_RECORD_SCHEMA``: partition, offset,
broker time, key and value as text.  Two transports give that shape:

* ``KafkaTopic`` reads a live topic from the earliest offset of every
  partition (Spark's Kafka source gives each query its own consumer group).
  It needs the Spark Kafka connector on the classpath.
* ``LandedTopic`` reads records already landed as Parquet in a folder, as a
  file stream (new files are picked up as they appear) or as a batch table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schema import TOPIC_COLUMNS, TOPIC_RECORD_SCHEMA
from ordertide.sources.tables import stream_path


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, read from the earliest offset of every partition.

    Each query gets its own consumer group (named from ``group_id_prefix``), so
    every job sees every record.  ``max_offsets_per_trigger`` bounds a
    micro-batch when a job starts on a long backlog.  ``min_partitions`` lets
    Spark split a large topic partition over several tasks, so one hot
    partition does not become one slow task.
    """

    bootstrap_servers: str
    topic: str
    group_id_prefix: str = "ordertide"
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)

    def stream_options(self) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            "groupIdPrefix": self.group_id_prefix,
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        return {**opts, **self.options}

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return _from_kafka_columns(spark.readStream.format("kafka").options(**self.stream_options()).load())

    def read(self, spark: SparkSession) -> DataFrame:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("subscribe", self.topic)
            .option("startingOffsets", "earliest")
            .options(**self.options)
        )
        return _from_kafka_columns(reader.load())


def _from_kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


@dataclass(frozen=True)
class LandedTopic:
    """Topic records landed as Parquet files under ``folder``.

    ``file_glob`` narrows the files read (for a folder shared with other
    tables).  ``max_files_per_trigger`` or ``max_bytes_per_trigger`` paces a
    stream over a long backlog: a replay of a large history then runs as many
    bounded micro-batches instead of one batch holding everything.
    """

    folder: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        if self.max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_trigger)
        return reader.parquet(self.folder).select(*TOPIC_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(TOPIC_RECORD_SCHEMA)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        return reader.parquet(self.folder).select(*TOPIC_COLUMNS)


def landed_topic(base_dir: str, name: str) -> LandedTopic:
    """The landed topic ``<base_dir>/<name>.parquet`` (a file or a folder of files)."""
    return LandedTopic(stream_path(base_dir, name))
