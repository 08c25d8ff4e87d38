"""From raw documents to packed training sequences, in stages that each leave a table.

Every stage takes ``(spark, docs, base_dir)`` and works on all documents that the
one before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm import mixing, packing, personal_data, simhash_dedup
from ordertide.llm.queries import SEQUENCE_TOKENS, fitted_toxicity_chain, vocabulary
from ordertide.llm.storage import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    return fitted_toxicity_chain(spark, docs, base_dir).score(docs).where("NOT rejected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates by SimHash."""
    return simhash_dedup.group_near_duplicates(docs, shingle_words=3, radius=3).where("kept").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(personal_data.find_personal_data(docs)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated so that sources count by the square root of their bytes, in random order."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, exponent=0.5)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents, with their token ids, placed in training sequences."""
    return packing.pack_sequences(docs, vocabulary(), SEQUENCE_TOKENS, end_id=1, words_apart=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    work = Workspace(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
