"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut the same bytes.  Where tokens of both end at one place, the text
is cut into groups, the smallest pieces that both can spell; tokens of one group are
linked.  The work is done on Arrow tables, a slice of texts at a time: lists are
flattened with the number of the text each token comes from, running sums of token
lengths give the ends, a hash join on text and end finds the common ones, and
``group_by`` counts linked pairs.  Groups are written out and linked a bounded number
of tokens at a time, also within a long text.  Spark adds up how many texts hold a pair.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ordertide.llm.storage import Workspace
from ordertide.llm.tokens import WordIds
from ordertide.llm.words import bounded_slices, owners, spread

SLICE_BYTES = 2 << 20
# New words that a tokenizer gets in one call; what it returns takes far more room than their ids.
WORDS_PER_CALL = 1024
# Tokens, of both sides together, whose groups are linked at once; a larger group is linked by itself.
WINDOW_TOKENS = 1 << 15
# Pairs with this share of all occurrences in texts are sent to every task; there can be only so many.
FREQUENT_SHARE = 1 / 200_000
# Pairs of one group are listed directly up to this number; larger groups are counted by id first.
DIRECT_PAIRS = 4096


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    return letters | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class ByteLevelSide:
    """Ids and bytes under a byte-level vocabulary; the text gets a space in front."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        letters, vocabulary = _byte_letters(), self.tokenizer.get_vocab()
        pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, number in vocabulary.items():
            pieces[number] = bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
        self.pieces = pa.array(pieces, pa.binary())


    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a space in front, and their number per word."""
        return _flat(words, lambda some: [r.ids for r in self.tokenizer.encode_batch_fast([f" {w}" for w in some], add_special_tokens=False)])


class PieceSide:
    """Ids and bytes under a sentence-piece vocabulary, which puts the space in front itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(self.model.get_piece_size())
        self.pieces = pa.array([bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                                else self.model.id_to_piece(i).replace("▁", " ").encode() for i in numbers], pa.binary())


    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each with a space in front, and their number per word."""
        return _flat(words, lambda some: self.model.encode(some, num_threads=1))


class TokenizerPair:
    """Both vocabularies, and the words whose ids are known under them."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteLevelSide(byte_path), PieceSide(piece_path)
        self.known = WordIds()

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of its ids on the first side, these, and those of the second side."""
        (a, a_of), (b, b_of) = self.a.encode(words), self.b.encode(words)
        counts = 1 + a_of + b_of
        starts = np.cumsum(counts) - counts
        held = np.empty(int(counts.sum()), dtype="<u4")
        held[starts], held[spread(starts + 1, a_of)], held[spread(starts + 1 + a_of, b_of)] = a_of, a, b
        return held, counts

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """On each side, the ids of all texts laid end to end and their number per text."""
        parts, parts_of = _spaced_words(texts)
        coded, row = parts.dictionary_encode(), owners(parts_of)
        starts, counts, pool = self.known.look_up(coded.dictionary, self._encode)
        code, first = coded.indices.to_numpy(), pool[starts].astype(np.int64)
        return [(pool[spread(begins[code], numbers[code])],
                 np.bincount(row, weights=numbers[code], minlength=len(texts)).astype(np.int64))
                for begins, numbers in ((starts + 1, first), (starts + 1 + first, counts - 1 - first))]


@cache
def tokenizer_pair(byte_path: str, piece_path: str) -> TokenizerPair:
    """This Python worker's tokenizers; loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenizerPair(byte_path, piece_path)


def _flat(words: list[str], encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words laid end to end, and their number per word."""
    ids, counts = [np.empty(0, dtype="<u4")], [np.empty(0, dtype=np.int64)]
    for i in range(0, len(words), WORDS_PER_CALL):
        lists = encode(words[i:i + WORDS_PER_CALL])
        counts.append(np.array([len(x) for x in lists], dtype=np.int64))
        ids.append(np.fromiter(chain.from_iterable(lists), dtype="<u4", count=int(counts[-1].sum())))
    return np.concatenate(ids), np.concatenate(counts)


def _spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut at spaces that follow a printable ASCII character, and the number of parts per text.

    Neither vocabulary joins anything across such a space, so each part can be encoded
    by itself, with its space in front.
    """
    texts = pa.concat_arrays([texts])
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int32)[:len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[:bounds[-1]]
    cut = np.concatenate([[False], (data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)])[:len(data)]
    filled = np.diff(bounds) > 0
    cut[bounds[:-1][filled]] = cut[bounds[1:][filled] - 1] = False  # a text's first and last character stay
    cuts = np.flatnonzero(cut)
    before = np.searchsorted(cuts, bounds)
    # Without the cut spaces, parts begin where a text begins or a space was.
    begins = np.sort(np.concatenate([bounds[:-1] - before[:-1], cuts - np.arange(len(cuts))]))
    ends = pa.array(np.append(begins, len(data) - len(cuts)), pa.int32())
    return pa.StringArray.from_buffers(len(begins), ends.buffers()[1], pa.py_buffer(data[~cut])), np.diff(before) + 1


def _spelt(side, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Byte length of each token, all their bytes, and where each text ends in them."""
    pieces = side.pieces.take(pa.array(ids))
    lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return lengths, (pieces.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), ends[np.cumsum(counts)]


def _pairs(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, row: np.ndarray) -> pa.Table:
    """``(row, pair, links)``: linked ids ``a << 32 | b`` per text, and how often; ``in_a`` and ``in_b`` are tokens per group."""
    first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    direct = in_a * in_b <= DIRECT_PAIRS
    left = spread(first_a[direct], in_a[direct])
    group = np.repeat(np.flatnonzero(direct), in_a[direct])
    right = spread(first_b[group], in_b[group])
    parts = [(np.repeat(row[group], in_b[group]), np.repeat(a[left], in_b[group]) << 32 | b[right], np.ones(len(right), np.int64))]
    for g in np.flatnonzero(~direct):
        ids_a, times_a = np.unique(a[first_a[g]:first_a[g] + in_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[first_b[g]:first_b[g] + in_b[g]], return_counts=True)
        pair = (ids_a[:, None] << 32 | ids_b[None, :]).ravel()
        parts.append((np.full(len(pair), row[g]), pair, (times_a[:, None] * times_b[None, :]).ravel()))
    return _summed(pa.table(dict(zip(("row", "pair", "links"), (np.concatenate(x) for x in zip(*parts))))))


def _summed(pairs: pa.Table) -> pa.Table:
    """``(row, pair, links)`` with one row for each pair of a text."""
    return pairs.group_by(["row", "pair"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["row", "pair", "links"])


@cache
def _written(size: int, marks: tuple[str, str, str]) -> pa.Array:
    """Every id as text, followed by each of the three marks in turn."""
    return pa.array([f"{i}{mark}" for i in range(size) for mark in marks])


def _listed(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, last: np.ndarray, tokenizers: TokenizerPair) -> tuple[pa.Buffer, np.ndarray]:
    """The groups written as "a,a|b;a|b,b", and where each ends; ``last`` tells the groups that end a text."""
    a_group, b_group = owners(in_a), owners(in_b)
    a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
    a_text = _written(len(tokenizers.a.pieces), (",", "|", "")).take(pa.array(3 * a + a_last))
    b_text = _written(len(tokenizers.b.pieces), (",", ";", "")).take(pa.array(3 * b + b_last * (1 + last[b_group])))
    # Tokens of both sides in the order of the groups, each with the mark after it.
    order = np.empty(len(a) + len(b), dtype=np.int64)
    order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = np.arange(len(a))
    order[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = len(a) + np.arange(len(b))
    listed = pa.concat_arrays([a_text, b_text]).take(pa.array(order))
    return listed.buffers()[2], np.cumsum(pc.binary_length(listed).to_numpy(), dtype=np.int64)[np.cumsum(in_a + in_b) - 1]


def _windows(tokens: np.ndarray) -> Iterator[slice]:
    """Consecutive ranges of groups with at most ``WINDOW_TOKENS`` tokens each (or one larger group)."""
    to = np.cumsum(tokens)
    start = 0
    while start < len(to):
        before = to[start] - tokens[start]
        end = max(start + 1, int(np.searchsorted(to, before + WINDOW_TOKENS, side="right")))
        yield slice(start, end)
        start = end


def align_texts(texts: pa.Array, tokenizers: TokenizerPair) -> dict[str, pa.Array]:
    """Per text: tokens on both sides, groups, links, digest of the groups, and the linked pairs with their number.

    A text that is null or empty, or whose tokens do not spell it byte for byte on
    both sides, has no tokens.
    """
    texts = pc.fill_null(texts, "")
    rows = len(texts)
    (a, a_of), (b, b_of) = tokenizers.encode(texts)
    (a_len, a_bytes, a_to), (b_len, b_bytes, b_to) = _spelt(tokenizers.a, a, a_of), _spelt(tokenizers.b, b, b_of)
    sound = np.zeros(rows, dtype=bool)
    a_from, b_from = np.concatenate([[0], a_to[:-1]]), np.concatenate([[0], b_to[:-1]])
    for i, text in enumerate(texts.to_pylist()):
        wanted = b" " + text.encode() if text else b""
        sound[i] = bool(text) and a_bytes[a_from[i]:a_to[i]] == wanted == b_bytes[b_from[i]:b_to[i]]
    a_sound, b_sound = np.repeat(sound, a_of), np.repeat(sound, b_of)
    a, a_len, b, b_len = a[a_sound], a_len[a_sound], b[b_sound], b_len[b_sound]
    a_of, b_of = a_of * sound, b_of * sound

    # Sound texts have the same bytes on both sides, so running ends over all of them name text and place at once.
    a_end, b_end = np.cumsum(a_len), np.cumsum(b_len)
    common = pa.table({"end": a_end}).join(pa.table({"end": b_end}), "end", join_type="inner", use_threads=False)
    common = np.sort(common["end"].to_numpy())
    a_to, b_to = (np.searchsorted(end, common, side="right") for end in (a_end, b_end))
    in_a, in_b = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
    group_row = owners(a_of)[a_to - 1]
    last = np.diff(group_row, append=-1) != 0

    digests = {row: hashlib.sha256() for row in np.flatnonzero(sound)}
    pairs = [pa.table({name: np.empty(0, dtype=np.int64) for name in ("row", "pair", "links")})]
    for some in _windows(in_a + in_b):
        first, final = some.start, some.stop - 1
        ids_a = a[a_to[first] - in_a[first]:a_to[final]].astype(np.int64)
        ids_b = b[b_to[first] - in_b[first]:b_to[final]].astype(np.int64)
        listed, ends = _listed(ids_a, ids_b, in_a[some], in_b[some], last[some], tokenizers)
        held, row = memoryview(listed), group_row[some]
        stops = np.flatnonzero(np.diff(row, append=-1))
        for start, end, of in zip(np.concatenate([[0], ends[stops[:-1]]]), ends[stops], row[stops]):
            digests[of].update(held[start:end])
        pairs.append(_pairs(ids_a, ids_b, in_a[some], in_b[some], row))

    pairs = _summed(pa.concat_tables(pairs)).sort_by("row")
    bounds = np.searchsorted(pairs["row"].to_numpy(), np.arange(rows + 1))
    structs = pa.StructArray.from_arrays([pairs[c].combine_chunks() for c in ("pair", "links")], names=["pair", "links"])
    count = lambda weights=None: pa.array(np.bincount(group_row, weights=weights, minlength=rows).astype(np.int64))
    return {"n_a": pa.array(a_of), "n_b": pa.array(b_of), "n_groups": count(), "n_links": count(in_a * in_b),
            "groups_sha256": pa.array([digests[row].hexdigest() if row in digests else "" for row in range(rows)], pa.string()),
            "pairs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)}


def _pair_counts(aligned: DataFrame, work: Workspace) -> DataFrame:
    """``(pair, texts, best)``: how many texts hold a pair, and whether no other pair of its first id is in more."""

    def count(batches):
        for batch in batches:
            pairs = pa.table({"pair": batch.column(0).flatten()})
            counted = pairs.group_by("pair", use_threads=False).aggregate([("pair", "count")])
            yield from counted.rename_columns(["pair", "texts"]).combine_chunks().to_batches()

    counted = aligned.select(F.col("pairs.pair").alias("pair")).mapInArrow(count, "pair long, texts long")
    counts = work.save(counted.groupBy("pair").agg(F.sum("texts").alias("texts")), "pairs")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("a")).agg(F.max("texts").alias("most"))  # one row per id of the first vocabulary
    return work.save(counts.withColumn("a", first).join(F.broadcast(most), "a").select("pair", "texts", (F.col("texts") == F.col("most")).alias("best")),
                     "counts")


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, text: str = "text") -> DataFrame:
    """``docs`` without the text, with its alignment between a byte-level and a sentence-piece vocabulary.

    New columns: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in
    one group), ``n_best`` (links whose pair is in at least as many texts of the corpus as any other
    pair of its first id), ``count_sum`` (over the links, the texts that hold their
    pair) and ``groups_sha256``.  Texts that are null, empty or not spelt byte for byte
    by both have no tokens: zeros and an empty digest.  Columns of ``docs`` with the
    names of new columns are replaced.
    """
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    work = Workspace(docs.sparkSession, "alignment")
    docs = docs.drop(*names)
    rows = docs.select(F.struct(*docs.drop(text).columns).alias("kept"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))

    def align(batches):
        tokenizers = tokenizer_pair(byte_path, piece_path)
        for batch in batches:
            texts = batch.column(2)
            for part in bounded_slices(texts, SLICE_BYTES):
                found = align_texts(texts[part], tokenizers)
                yield pa.RecordBatch.from_arrays([batch.column(0)[part], batch.column(1)[part], *found.values()], names=["kept", "row", *found])

    added = StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair:long,links:long>>")
    aligned = work.save(rows.mapInArrow(align, StructType([*rows.drop("text").schema.fields, *added.fields])), "aligned")
    counts = _pair_counts(aligned, work)

    # Frequent pairs are looked up in every task, the others joined; each text's links are added up on the way.
    total = counts.agg(F.sum("texts")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("texts") >= F.lit(total * FREQUENT_SHARE)))
    listed = aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.*")
    met = listed.join(frequent, "pair").unionByName(
        listed.join(frequent, "pair", "left_anti").join(counts.where(F.col("texts") < F.lit(total * FREQUENT_SHARE)), "pair"))
    sums = met.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                  F.sum(F.col("links") * F.col("texts")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "kept.*", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names[:-1]), "groups_sha256")
