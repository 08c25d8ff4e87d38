"""Named jobs over the corpus tables: each applies one operator to a whole table.

Every function takes ``(spark, base_dir)``, reads ``<base_dir>/<table>.parquet``
and returns the operator's full result, with digests in place of long texts.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import (
    alignment,
    filter_audit,
    language_model,
    mixing,
    nearest,
    packing,
    personal_data,
    sharding,
    simhash_dedup,
    token_files,
    toxicity,
    url_rules,
    vector_dedup,
)
from ordertide.llm.storage import Workspace

# Crawl policy: (host, beginning of the path, verdict).
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SEQUENCE_TOKENS = 4096


def _table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet").select(*columns)


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file; by default the word-level one, which drops white space, so words can be encoded one by one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page URL under the crawl policy."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    pages = _table(spark, base_dir, "pages", "page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 contiguous shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, base_dir, "documents", "doc_id", "text"), shards=24)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95 or more."""
    return vector_dedup.group_near_vectors(_table(spark, base_dir, "embeddings", "vec_id", "embedding"), threshold=0.95).drop("embedding")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    packed = packing.pack_sequences(docs, vocabulary(), SEQUENCE_TOKENS, end_id=1, words_apart=True)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of the strict formats, and all spans."""
    found = personal_data.find_personal_data(_table(spark, base_dir, "documents", "doc_id", "text"), keep_text=False)
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of low quality and toxicity for every document, and whether it is rejected."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return fitted_toxicity_chain(spark, docs, base_dir).score(docs).drop("text")


def fitted_toxicity_chain(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.ToxicityChain:
    """The chain trained on the labelled ones among ``docs``: quality first, then toxicity."""
    return toxicity.fit_toxicity_chain(docs, _table(spark, base_dir, "labels", "doc_id", "quality", "toxic"), ["quality", "toxic"])


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest inner products for every twentieth vector, against all others."""
    vectors = _table(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document; groups link fingerprints at most 3 bits apart."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    grouped = simhash_dedup.group_near_duplicates(docs, shingle_words=3, radius=3, keep_text=False)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token ids written to seekable files, read back and summed up."""
    folder = Workspace(spark, "token_files").path
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    files = token_files.write_token_files(docs, folder, vocabulary(), end_id=1, words_apart=True)
    return token_files.read_token_files(spark, folder, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mixed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with sources weighted by the square root of their bytes, repeated and shuffled."""
    docs = _table(spark, base_dir, "documents", "*")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, exponent=0.5))


def scored_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under the language model, with a tenth of them held out by id."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = language_model.score_texts(docs.withColumn("held_out", held_out), "held_out")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five quality filters removes at each step of every order, per source."""
    docs, labels = _table(spark, base_dir, "documents", "doc_id", "text", "source"), _table(spark, base_dir, "labels", "*")
    return filter_audit.audit_filters(docs, labels)


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary correspond in every document."""
    docs = _table(spark, base_dir, "documents", "doc_id", "text")
    return alignment.align_tokenizers(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
