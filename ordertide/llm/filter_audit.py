"""How quality filters act on each other, in every order they could be applied in.

Filters that fail the same documents look stronger the earlier they run.  The
audit decides each filter once per document, adds up documents that fail the same
filters, and derives every order's removals from those few sums.

Two filters need a document's words and different words.  They come from a sparse
document-term matrix: words get numbers that hold for the whole corpus, each task
builds compressed rows (CSR) for the documents it reads, and a row's sum and its
nonzero entries are the two counts.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.storage import Workspace
from ordertide.llm.words import bounded_slices, owners, split_words

# Filters in the order of their bits; a document fails A with too few words, B with too few different ones,
# C with too many capitals, D with a reserved mark, and E if its text is that of a document with a smaller id.
FILTERS = "ABCDE"
HASH_SEED = 42  # that of Spark's own function
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
CAPITALS, MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def word_numbers(words: pa.Array, exceptions: dict[str, int]) -> np.ndarray:
    """Each word's number in the corpus: its 64-bit hash, or the one given to it in ``exceptions``."""
    listed = words.to_pylist()
    numbers = np.fromiter(map(xxhash.xxh64_intdigest, listed, repeat(HASH_SEED)), dtype=np.uint64, count=len(listed)).view(np.int64)
    for at in (i for i, w in enumerate(listed) if w in exceptions) if exceptions else ():
        numbers[at] = exceptions[listed[at]]
    return numbers


def meeting_words(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """Free numbers for the words of the corpus whose hash another word has too.

    A second hash tells words with one number apart.  A corpus of ten billion different
    words has about three such pairs, so they fit on the driver.
    """

    def different(batches):
        for batch in batches:
            for part in bounded_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pc.unique(split_words(batch.column(0)[part])[0])], names=["word"])

    words = docs.select(text).mapInArrow(different, "word string").select("word", F.xxhash64("word").alias("number"))
    other = words.select("number", F.xxhash64(F.lit(1), "word").alias("other"))
    ends = other.groupBy("number").agg(F.min("other").alias("low"), F.max("other").alias("high")).where("low != high")
    if not (shared := [r.number for r in ends.select("number").collect()]):
        return {}
    met = [r.word for r in words.where(F.col("number").isin(shared)).select("word").distinct().orderBy("word").collect()]
    small = {r.number for r in words.where(F.col("number").between(0, 100 * len(met))).select("number").distinct().collect()}
    return dict(zip(met, (n for n in range(100 * len(met)) if n not in small)))


@dataclass
class TermRows:
    """Documents as compressed sparse rows: row i has ``counts[starts[i]:starts[i + 1]]`` under the same places of ``words``."""

    starts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, exceptions: dict[str, int]) -> TermRows:
        flat, words_of = split_words(texts)
        coded = flat.dictionary_encode()
        width = max(1, len(coded.dictionary))
        cells, counts = np.unique(owners(words_of) * width + coded.indices.to_numpy(), return_counts=True)
        starts = np.searchsorted(cells, np.arange(len(texts) + 1) * width)
        return cls(starts, word_numbers(coded.dictionary, exceptions)[cells % width], counts)

    def sums(self) -> np.ndarray:
        """The number of words of each document."""
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.starts])

    def nonzeros(self) -> np.ndarray:
        """The number of different words of each document."""
        return np.diff(self.starts)


def count_bytes(texts: pa.Array, *sets: bytes | None) -> list[np.ndarray]:
    """Per set, how many bytes of each text are in it; None stands for the first bytes of code points."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    found = []
    for members in sets:
        wanted = np.zeros(256, dtype=bool)
        wanted[[b for b in range(256) if b & 0xC0 != 0x80] if members is None else list(members)] = True
        found.append(np.diff(np.concatenate([[0], np.cumsum(wanted[data], dtype=np.int64)])[ends - ends[0]]))
    return found


def failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """``(doc_id, part, digest, failed)`` per document: a digest of the text, and the filters A to D it fails as bits."""
    exceptions = meeting_words(docs, text)
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       digest.alias("digest"), F.col(text).alias("text"))

    def judge(batches):
        for batch in batches:
            for some in bounded_slices(batch.column(3)):
                texts = batch.column(3)[some]
                terms = TermRows.of(texts, exceptions)
                capitals, marks, points = count_bytes(texts, CAPITALS, MARKS, None)
                fails = (terms.sums() < LEAST_WORDS, 100 * terms.nonzeros() < LEAST_DISTINCT_PERCENT * terms.sums(),
                         100 * capitals > MOST_CAPITALS_PERCENT * points, marks > 0)
                bits = sum(f.astype(np.int32) << i for i, f in enumerate(fails))
                yield pa.RecordBatch.from_arrays([*(c[some] for c in batch.columns[:3]), pa.array(bits, pa.int32())],
                                                 names=["doc_id", "part", "digest", "failed"])

    return rows.mapInArrow(judge, rows.drop("text").schema.add("failed", "integer"))


def _with_repeats(judged: DataFrame) -> DataFrame:
    """``(part, failed, documents, good, toxic)``: documents added up by the filters they fail, E included.

    ``judged`` has ``good`` and ``toxic``.  Equal texts are added up per part before they
    meet, so a text that a third of all documents have is a few rows.
    """
    sums = [F.sum(c).alias(c) for c in ("documents", "good", "toxic")]
    by_id = judged.groupBy("doc_id", "digest", "part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id")
    by_text = by_id.groupBy("digest", "part", "failed").agg(
        *sums, F.min(F.struct(place.alias("place"), "documents", "good", "toxic")).alias("first"))
    first_of_all = F.min("first.place").over(Window.partitionBy("digest"))
    leads = by_text.withColumn("leads", F.col("first.place").eqNullSafe(first_of_all))

    def share(repeated: bool) -> Column:
        first = [F.when(F.col("leads"), F.col(f"first.{c}")).otherwise(0) for c in ("documents", "good", "toxic")]
        values = [F.col(c) - f if repeated else f for c, f in zip(("documents", "good", "toxic"), first)]
        bit = 1 << FILTERS.index("E") if repeated else 0
        return F.struct((F.col("failed") + bit).alias("failed"), *(v.alias(c) for c, v in zip(("documents", "good", "toxic"), values)))

    split = leads.select("part", F.explode(F.array(share(False), share(True))).alias("s")).select("part", "s.*")
    return split.groupBy("part", "failed").agg(*sums)


def audit_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What each filter removes at each step of every order, per part of the corpus.

    One row per ``part`` (null counts as the empty text), ``filter_order`` and ``step``
    (from 1), with the documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail the filter but went earlier), ``unique_fails`` (they fail no
    other filter), the good and toxic ones among the removed (``labels`` has ``doc_id``,
    ``quality`` and ``toxic``), and ``shapley``: what the filter removes, summed over all
    orders.  A null text is empty.  Repeated rows count one by one, and are no
    repeats of each other's text; null ids come after all others.
    """
    known = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("long")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))
    judged = failed_filters(docs, doc_id, text, part).join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
    sums = Workspace(docs.sparkSession, "filter_audit").save(_with_repeats(judged), "sums")

    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": at + 1, "own": bits[name], "earlier": sum(bits[x] for x in order[:at])}
             for order in permutations(FILTERS) for at, name in enumerate(order)]
    step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,earlier:int>>")
    applied = sums.select("*", F.explode(step).alias("s")).select(*sums.columns, "s.*")
    fails, gone = F.expr("failed & own != 0"), F.expr("failed & earlier != 0")

    def total(when: Column, what: Column | str = "documents") -> Column:
        return F.sum(F.when(when, F.col(what) if isinstance(what, str) else what).otherwise(0))

    # A document that fails k filters is removed by each of them in an equal share of the orders.
    turns = F.col("documents") * F.expr(f"{len(list(permutations(FILTERS)))} div greatest(bit_count(failed), 1)")
    columns = {"kept": total(~fails & ~gone), "removed": total(fails & ~gone), "redundant": total(fails & gone),
               "unique_fails": total(F.col("failed") == F.col("own")), "good_lost": total(fails & ~gone, "good"),
               "toxic_lost": total(fails & ~gone, "toxic"), "shapley": total(fails, turns)}
    return applied.groupBy("part", "filter_order", "step").agg(*(c.cast("long").alias(n) for n, c in columns.items()))
