"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mix over its
share of the corpus, in bytes of text.  A document's number of copies is drawn
from the Poisson distribution with that mean, by inverting its cumulative
distribution at a uniform number hashed from the document and a seed.  Copies
are then put into one global random order.  The same rows and seed give the
same mix, however the work is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import Workspace, free_name

# Rates above this are drawn as a sum of draws with smaller means, which has the same distribution.
LARGEST_MEAN = 16.0
# Entries of the cumulative distribution kept per source; what lies beyond has a chance below 1e-15.
STEPS = 80
MIX_PARTITION_BYTES = 64 << 20


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def sized_sources(docs: DataFrame, source: str = "source", text: str = "text") -> DataFrame:
    """Text bytes per source, one row each; null is a source of its own."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes"))


def tempered_weights(docs: DataFrame, exponent: float = 0.5, source: str = "source", text: str = "text") -> DataFrame:
    """``(source, weight)`` with weights in proportion to a power of each source's bytes: small sources gain."""
    return sized_sources(docs, source, text).select("source", F.pow(F.col("bytes").cast("double"), F.lit(exponent)).alias("weight"))


def _distribution(mean: Column) -> Column:
    """The cumulative Poisson distribution at 0, 1, 2, ... as an array."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("c"), F.array(F.exp(-mean)).alias("all"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["c"] + p).alias("c"), F.concat(state["all"], F.array(state["c"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda state: state["all"])


def mix_sources(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0, doc_id: str = "doc_id",
                source: str = "source", text: str = "text") -> DataFrame:
    """Documents repeated so that sources reach their ``weights(source, weight)``, in random order, with ``copy`` (from 0).

    The mix has ``size`` times the corpus's bytes on average.  Weights need not sum
    to one; sources without a weight, or with a weight of null or zero, are left out,
    and weights of sources without text do not count.  A null source is matched by a
    null in ``weights``.  Null texts have no bytes but are repeated at their source's
    rate.  Rows with equal id and text get the same number of copies.  A column
    named ``copy`` is replaced.
    """
    docs = docs.drop("copy")
    shares = (sized_sources(docs, source, text).alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"))
              .where("bytes > 0 AND weight > 0").select("s.source", "bytes", F.col("weight").cast("double").alias("weight")))
    whole = shares.agg(F.sum("weight")).first()[0] or 1.0
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    key, unknown, draws, cdf, order = (free_name(docs, n) for n in ("key", "unknown", "draws", "cdf", "mix_order"))
    rate = F.col("weight") / F.lit(whole) * F.lit(float(size * total)) / F.col("bytes")
    rates = (shares.withColumn("rate", rate).withColumn("n", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)))
             .select(F.coalesce("source", F.lit("")).alias(key), F.isnull("source").alias(unknown), F.col("n").alias(draws),
                     _distribution(F.col("rate") / F.col("n")).alias(cdf)))
    rates = Workspace(docs.sparkSession, "mixing").save(rates, "rates")

    def copies(row: Column) -> Column:
        """The Poisson count of the document hashed to ``row``."""
        return F.aggregate(F.sequence(F.lit(1).cast("long"), F.col(draws)), F.lit(0), lambda n, draw: n + F.size(
            F.filter(F.col(cdf), lambda c: c <= _uniform(row, draw))))

    count = F.transform(F.array(F.xxhash64(F.lit(seed), doc_id, text)), copies)[0]
    repeated = (docs.withColumns({key: F.coalesce(F.col(source), F.lit("")), unknown: F.isnull(source)})
                .join(rates, [key, unknown]).withColumn(draws, count).where(F.col(draws) > 0)
                .select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col(draws) - 1)).alias("copy")))
    shuffled = repeated.withColumn(order, F.xxhash64(F.lit(~seed), doc_id, "copy", text))
    parts = max(1, math.ceil(size * total / MIX_PARTITION_BYTES))
    return shuffled.repartitionByRange(parts, order).sortWithinPartitions(order).drop(order)
