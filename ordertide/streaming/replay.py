"""Replay recorded history through a streaming job, one arrival batch at a time.

Event-time jobs depend on how input is cut into micro-batches: the watermark
moves between batches, and what it has passed is dropped.  To rerun history
with known arrival batches (for a backfill, or to reproduce what a live job
did), the history is staged once, partitioned by arrival slot.

``PacedReplay`` runs one streaming query over all slots.  Every slot has the same
number of files, their times follow the slots, and the query takes that many files per
micro-batch, the oldest first.  So a micro-batch is a slot, of any size.  A slot none of
whose rows the watermark would drop behaves the same whether it arrives alone or with
the slot before it: its rows then meet an older, lower watermark and are kept either
way, and the watermark after it is the same.  Such slots are joined to save micro-batches.

``ArrivalReplay`` releases slots to a job in separate runs, which can stop at a
chosen slot: each slot's files are moved into the feed folder that the job's stream
watches, and the job runs until it has consumed them, from the same checkpoint every
time.  It also serves file systems that do not keep file times.

Both go on where they stopped when called again with the same folders.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordertide.operators.lateness import late_rows
from ordertide.schema import ARRIVAL_BATCH
from ordertide.streaming.batches import read_folder
from ordertide.streaming.jobs import start

SLOT_COLUMN = "arrival_slot"
SLOT_FORMAT = "yyyyMMdd'T'HHmmss"
# What is kept about a staged history: where it lies, files per slot, and whether their times follow the slots.
PLAN_SCHEMA = "folder string, files int, in_order boolean"


def arrival_slot(arrival_col: str, size: str = ARRIVAL_BATCH) -> Column:
    """The label of a row's arrival slot: the start of its ``size`` slot, as sortable text."""
    return F.date_format(F.window(arrival_col, size).start, SLOT_FORMAT)


@dataclass(frozen=True)
class ArrivalReplay:
    """A staged history: ``folder/arrival_slot=<slot>/`` per slot, slots in arrival order."""

    folder: str
    slots: tuple[str, ...]
    schema: StructType

    @classmethod
    def stage(cls, history: DataFrame, arrival_col: str, size: str, folder: str,
              cluster: bool = False) -> ArrivalReplay:
        """Copy ``history`` to ``folder``, partitioned by the ``size`` slot of ``arrival_col``."""
        order = F.col(arrival_col) if cluster else None
        return cls.stage_by(history, arrival_slot(arrival_col, size), folder, cluster_by=order)

    @classmethod
    def stage_by(cls, history: DataFrame, slot: Column, folder: str,
                 cluster_by: Column | None = None) -> ArrivalReplay:
        """Copy ``history`` to ``folder``, partitioned by ``slot`` (text that sorts in arrival order).

        One distributed write; each task writes the slots its rows fall in,
        which is few when the history is stored in arrival order (as landed
        topics are).  For a history in another order, pass ``cluster_by``
        (the arrival column): rows are first range-partitioned by slot and
        that column, one shuffle that bounds the files to about one per task
        and spreads a crowded slot over many tasks.
        """
        spark = history.sparkSession
        staged = history.withColumn(SLOT_COLUMN, slot)
        if cluster_by is not None:
            staged = staged.repartitionByRange(F.col(SLOT_COLUMN), cluster_by)
        staged.write.partitionBy(SLOT_COLUMN).parquet(folder)
        # One value per slot (168 for a week of hours): small enough to list.
        staged = spark.read.schema(staged.schema).parquet(folder)
        slots = tuple(sorted(str(r[0]) for r in staged.select(SLOT_COLUMN).distinct().collect()))
        return cls(folder, slots, StructType([f for f in staged.schema.fields if f.name != SLOT_COLUMN]))

    def feed_stream(self, spark: SparkSession, feed: str) -> DataFrame:
        """The stream of everything appended to ``feed``."""
        return spark.readStream.schema(self.schema).parquet(feed)

    def release(self, spark: SparkSession, slots: list[str], feed: str) -> None:
        """Move the staged files of ``slots`` to ``feed``; files that are there already stay as they are."""
        path = spark._jvm.org.apache.hadoop.fs.Path
        target = path(feed)
        files = target.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(target)
        for slot in slots:
            for status in files.listStatus(path(f"{self.folder}/{SLOT_COLUMN}={slot}")):
                name = status.getPath().getName()
                moved = path(target, f"{slot}-{name}")
                if name.startswith("part-") and not files.exists(moved) and not files.rename(status.getPath(), moved):
                    raise OSError(f"could not move {status.getPath()} to {feed}")

    def released(self, spark: SparkSession, feed: str) -> set[str]:
        """The slots of which ``feed`` holds files."""
        path = spark._jvm.org.apache.hadoop.fs.Path(feed)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        return {name.split("-part-")[0] for name in names if "-part-" in name}

    def runs(self, slots: tuple[str, ...] | None = None, breaks: set[str] | None = None) -> list[list[str]]:
        """Group ``slots`` into runs: a new run starts at each slot in ``breaks`` (every slot if None)."""
        groups: list[list[str]] = []
        for slot in self.slots if slots is None else slots:
            if not groups or breaks is None or slot in breaks:
                groups.append([slot])
            else:
                groups[-1].append(slot)
        return groups

    def run(self, spark: SparkSession, build: Callable[[DataFrame], DataStreamWriter], checkpoint: str,
            feed: str, slots: tuple[str, ...] | None = None, breaks: set[str] | None = None,
            state_partitions: int | None = None) -> StreamingQuery | None:
        """Release the slots (all by default) to ``feed`` run by run; each run processes all it was given.

        ``breaks`` names the slots that must start a new run; by default every slot does.  ``state_partitions``
        applies to a new checkpoint (see ``start``).  Runs that were complete before
        a later one began are skipped.  Returns the last run's (stopped) query, whose
        progress tells the last batch id.
        """
        query, groups, begun = None, self.runs(slots, breaks), self.released(spark, feed)
        latest = max((i for i, group in enumerate(groups) if begun.intersection(group)), default=0)
        for group in groups[latest:]:
            self.release(spark, group, feed)
            query = start(build(self.feed_stream(spark, feed)), checkpoint, available_now=True,
                          state_partitions=state_partitions)
            query.awaitTermination()
        return query


def _files_by_slot(spark: SparkSession, folder: str) -> tuple:
    """The file system of a staged history, and the status of each slot's files, slots in order."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    slots = sorted((s.getPath() for s in files.listStatus(path) if s.isDirectory()), key=lambda p: p.getName())
    return files, [[s for s in files.listStatus(slot) if s.getPath().getName().endswith(".parquet")] for slot in slots]


def _put_in_order(spark: SparkSession, folder: str, count: int, schema: StructType) -> bool:
    """Give every slot ``count`` files, whose times follow the slots; False if the file system does not keep times."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    files, slots = _files_by_slot(spark, folder)
    if any(len(slot) < count for slot in slots):  # a slot with few rows: made up to the number with empty files
        nothing = f"{folder}-nothing"
        spark.createDataFrame([], schema).coalesce(1).write.parquet(nothing)
        empty = next(s.getPath() for s in files.listStatus(jvm.org.apache.hadoop.fs.Path(nothing)) if s.getPath().getName().endswith(".parquet"))
        for slot in slots:
            for number in range(len(slot), count):
                target = jvm.org.apache.hadoop.fs.Path(slot[0].getPath().getParent(), f"nothing-{number}.parquet")
                jvm.org.apache.hadoop.fs.FileUtil.copy(files, empty, files, target, False, conf)
        files, slots = _files_by_slot(spark, folder)
    start = int(time.time()) - len(slots)
    for number, slot in enumerate(slots):
        for status in slot:
            files.setTimes(status.getPath(), 1000 * (start + number), -1)
    times = [{s.getModificationTime() for s in slot} for slot in _files_by_slot(spark, folder)[1]]
    return all(max(a) < min(b) for a, b in zip(times, times[1:]))


def _joined_slots(history: DataFrame, arrival_col: str, size: str) -> list[list[str]]:
    """The arrival slots in order, each without late rows joined to the one before it.

    At most one value per slot reaches the driver.
    """
    def labels(rows: DataFrame) -> list[str]:
        return sorted(r[0] for r in rows.select(arrival_slot(arrival_col, size)).distinct().collect())

    groups: list[list[str]] = []
    late = set(labels(late_rows(history, arrival_col, size)))
    for slot in labels(history):
        if slot in late or not groups:
            groups.append([])
        groups[-1].append(slot)
    return groups


@dataclass(frozen=True)
class PacedReplay:
    """A staged history whose slots a single streaming query takes one per micro-batch."""

    folder: str
    files: int
    in_order: bool
    schema: StructType

    @classmethod
    def open_or_stage(cls, history: DataFrame, arrival_col: str, run_dir: str, size: str = ARRIVAL_BATCH,
                      costly: bool = False) -> PacedReplay:
        """The replay kept in ``run_dir``, or ``history`` staged there in slots of ``size``.

        A ``costly`` history is written before it is read more than once.  A resumed replay
        covers the history as it was when it was staged.  A staging that was
        interrupted is done again in a folder of its own.
        """
        spark = history.sparkSession
        kept = read_folder(spark, f"{run_dir}/plan", "parquet", PLAN_SCHEMA).first()
        if kept:
            return cls(kept.folder, kept.files, kept.in_order, history.schema)
        folder = f"{run_dir}/arrivals-{uuid4().hex[:12]}"
        if costly:
            history.write.parquet(f"{folder}-history")
            history = spark.read.schema(history.schema).parquet(f"{folder}-history")
        groups = _joined_slots(history, arrival_col, size)
        slots = [(slot, group[0]) for group in groups for slot in group]
        # The longest group is written in files as large as the history is read in; all have the same number.
        files = max(1, -(-history.rdd.getNumPartitions() * max(map(len, groups), default=1) // max(1, len(slots))))
        names = F.broadcast(spark.createDataFrame(slots, f"slot string, {SLOT_COLUMN} string"))  # one row per slot
        part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(files))
        slotted = history.withColumn("slot", arrival_slot(arrival_col, size)).join(names, "slot").drop("slot")
        slotted.repartition(SLOT_COLUMN, part).write.partitionBy(SLOT_COLUMN).parquet(folder)
        in_order = _put_in_order(spark, folder, files, history.schema)
        spark.createDataFrame([(folder, files, in_order)], PLAN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run_dir}/plan")
        return cls(folder, files, in_order, history.schema)

    def history(self, spark: SparkSession, run_dir: str) -> DataFrame:
        """All rows of a replay that has run to its end."""
        return read_folder(spark, self.folder if self.in_order else f"{run_dir}/feed", "parquet", self.schema).select(*self.schema.names)

    def run(self, spark: SparkSession, build: Callable[[DataFrame], DataStreamWriter], run_dir: str,
            state_partitions: int | None = None) -> None:
        """Run the job that ``build`` makes of the stream over all slots, or over those left since it stopped.

        With one stateful operator per query, rows meet the watermark that the slot
        before left, as they do in a live job that is never short of input.
        """
        checkpoint = f"{run_dir}/checkpoint"
        if not self.in_order:
            names = sorted(s[0].getPath().getParent().getName().split("=")[1] for s in _files_by_slot(spark, self.folder)[1] if s)
            ArrivalReplay(self.folder, tuple(names), self.schema).run(spark, build, checkpoint, f"{run_dir}/feed", state_partitions=state_partitions)
            return
        stream = spark.readStream.schema(self.schema).option("maxFilesPerTrigger", self.files).parquet(self.folder)
        settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
        start(build(stream.select(*self.schema.names)), checkpoint, state_partitions=state_partitions, settings=settings).awaitTermination()
