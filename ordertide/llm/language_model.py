"""How likely texts are under a log-bilinear language model of the corpus.

The model predicts each word from the two before it.  Frequent words are classes of
their own; all others share a class with the words of the same ending, and are told
apart there by how often the corpus has them.  A class's score is the product of its
vector with a prediction made from the context's vectors, plus a bias.

Vectors are trained in numpy with noise-contrastive estimation: the model learns to
tell the words that follow from words drawn at random, so no step sums over all
classes.  Every training text is used once.  Each task trains on the texts it reads,
and the tasks' models are averaged between rounds.  When scoring, the sum over all
classes is computed exactly, by matrix products over the contexts that occur.

Word counts are kept for the whole corpus.  Words above a fixed share of all tokens,
of which there can be only so many, are sent to every task; the others are joined.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.llm.storage import Workspace
from ordertide.llm.words import bounded_slices, owners, split_words

# A word with this share of all tokens is a class of its own; one with the second share is counted in every task.
OWN_CLASS_SHARE = 1 / 1000
FREQUENT_SHARE = 1 / 200_000
LONGEST_FREQUENT = 100
ENDINGS = 256
ENDING_BYTES = 3
SMOOTHING = 0.1
# The end of a text, which no word equals, is a token too.
END = ""

DIMENSIONS = 24
ROUNDS = 4
NOISE = 48
MINIBATCH = 2048
PACE = 0.05


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words with A-Z lower-cased, and their number per text."""
    return split_words(pc.ascii_lower(pc.fill_null(texts, "")))


def count_words(texts: DataFrame, work: Workspace) -> DataFrame:
    """``(word, c)`` over all ``text``, ends included."""

    def count(batches):
        for batch in batches:
            for part in bounded_slices(batch.column(0)):
                counted = pc.value_counts(lower_words(batch.column(0)[part])[0])
                yield pa.RecordBatch.from_arrays([*counted.flatten()], names=["word", "c"])
            yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([batch.num_rows])], names=["word", "c"])

    counted = texts.select("text").mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))
    return work.save(counted.where("c > 0"), "counts")


@dataclass
class Vocabulary:
    """What every task knows about words: frequent ones with their counts, and the classes.

    Class 0 is the end of a text; words of their own class follow, then the endings.
    """

    frequent: pa.Array
    counts: np.ndarray
    own: pa.Array
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """From the counts of the whole training corpus, of which a bounded number of words comes to the driver."""
        tokens, words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
        known = counts.where((F.col("c") >= F.lit(tokens * FREQUENT_SHARE)) & (F.length("word") <= LONGEST_FREQUENT)).toArrow()
        order = np.lexsort((known["word"].to_numpy(), -known["c"].to_numpy()))
        frequent, c = known["word"].combine_chunks().take(pa.array(order)), known["c"].to_numpy()[order]
        real = pc.not_equal(frequent, END).to_numpy(zero_copy_only=False)
        own = (c >= tokens * OWN_CLASS_SHARE) & real
        ending = F.crc32(F.substring(F.col("word").cast("binary"), -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
        rest = counts.where((F.col("word") != END) & ~F.col("word").isin(frequent.filter(pa.array(own)).to_pylist()))
        class_tokens, class_words = np.zeros(1 + own.sum() + ENDINGS), np.ones(1 + own.sum() + ENDINGS)
        class_tokens[0], class_tokens[1:1 + own.sum()] = c[~real].sum(), c[own]
        class_words[1 + own.sum():] = 0
        for row in rest.groupBy(ending.alias("e")).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("n")).collect():
            class_tokens[1 + own.sum() + row.e], class_words[1 + own.sum() + row.e] = row.c, row.n
        return cls(frequent, c, frequent.filter(pa.array(own)), class_tokens, class_words, tokens, words)

    def first_ending(self) -> int:
        return 1 + len(self.own)

    def classes_of(self, words: pa.Array) -> np.ndarray:
        """The class of each word."""
        endings = pc.binary_slice(words.cast(pa.binary()), -ENDING_BYTES).dictionary_encode()
        hashed = np.array([zlib.crc32(e) % ENDINGS for e in endings.dictionary.to_pylist()], dtype=np.int64)
        own = pc.fill_null(pc.index_in(words, self.own), -1).to_numpy()
        return np.where(own >= 0, 1 + own, self.first_ending() + hashed[endings.indices.to_numpy()] if len(words) else 0)

    def log_within_class(self) -> np.ndarray:
        """Per class, the logarithm by which a smoothed count becomes the chance of the word in its class; 0 where it has one word."""
        shared = np.log10(self.class_tokens + SMOOTHING * (self.class_words + 1))
        return np.where(np.arange(len(shared)) < self.first_ending(), 0.0, shared)

    def class_shares(self) -> np.ndarray:
        return (self.class_tokens + 1) / (self.tokens + len(self.class_tokens))


def encode_texts(rows: DataFrame, vocabulary: Vocabulary, work: Workspace) -> DataFrame:
    """Every row with its ``classes`` in order (16-bit), sums over its frequent words, and the ``others`` with their number.

    ``text`` is the last column of ``rows``.
    """
    known_end = int(vocabulary.class_tokens[0] > 0)
    log_end = math.log10(vocabulary.class_tokens[0] + SMOOTHING)
    logs = np.append(np.log10(vocabulary.counts + SMOOTHING), 0)

    def encode(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for part in bounded_slices(texts):
                words, words_of = lower_words(texts[part])
                coded = words.dictionary_encode()
                distinct, code, row, count = coded.dictionary, coded.indices.to_numpy(), owners(words_of), len(words_of)
                classes = vocabulary.classes_of(distinct)
                place = pc.fill_null(pc.index_in(distinct, vocabulary.frequent), -1).to_numpy()
                width, rare = max(1, len(distinct)), place[code] < 0
                cells, times = np.unique(row[rare] * width + code[rare], return_counts=True)
                ends = np.searchsorted(cells, np.arange(count + 1) * width)
                others = pa.StructArray.from_arrays([distinct.take(pa.array(cells % width)), pa.array(times)], names=["word", "n"])
                per_row = lambda values: np.bincount(row, weights=values, minlength=count)
                shared = (classes >= vocabulary.first_ending())[code]
                sequence = np.insert(classes[code], np.cumsum(words_of), 0).astype("<u2")
                bounds = pa.array(2 * np.concatenate([[0], np.cumsum(words_of + 1)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    *(c[part] for c in batch.columns[:-1]), pa.array(words_of + 1),
                    pa.array(per_row(~rare).astype(np.int64) + known_end), pa.array(per_row(logs[place][code]) + log_end),
                    pa.array(per_row(logs[place][code] * shared)),
                    pa.BinaryArray.from_buffers(pa.binary(), count, [None, bounds.buffers()[1], pa.py_buffer(sequence)]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others),
                ], names=[*batch.schema.names[:-1], *(f.name for f in added.fields)])

    added = StructType.fromDDL("n_tokens long, n_known long, log_counts double, log_shared double, classes binary, "
                                "others array<struct<word:string,n:long>>")
    return work.save(rows.mapInArrow(encode, StructType([*rows.drop("text").schema.fields, *added.fields])), "encoded")


def _contexts(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class, the class before it, the one before that (0 at the start) and row, for every token of the sequences."""
    lengths = pc.binary_length(sequences).to_numpy().astype(np.int64) // 2
    target = np.frombuffer(b"".join(sequences.to_pylist()), dtype="<u2").astype(np.int64)
    at = np.arange(len(target)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.where(at > 0, np.roll(target, 1), 0)
    return target, before, np.where(at > 1, np.roll(target, 2), 0), owners(lengths)


@dataclass
class LogBilinearModel:
    """Vectors of the classes as contexts (one and two places back) and as targets, and a bias each.

    The vectors are the rows of one matrix; its last column holds the biases, in the targets' rows.
    """

    weights: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, seed: int = 0) -> LogBilinearModel:
        """Random vectors near zero, and biases that give each class its share of the corpus."""
        vectors = np.random.default_rng(seed).normal(0, 0.1, (3, len(shares), DIMENSIONS + 1))
        vectors[:, :, -1] = [[0.5], [0.5], [0.0]]  # a context's last numbers add up to one, which carries the bias
        vectors[2, :, -1] = np.log(shares)
        return cls(vectors.reshape(3 * len(shares), -1).astype(np.float32))

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one, two, target = np.split(self.weights, 3)
        return one, two, target

    def train(self, target: np.ndarray, before: np.ndarray, earlier: np.ndarray, shares: np.ndarray, rng: np.random.Generator,
              past: np.ndarray) -> None:
        """One pass over the tokens in random order; ``past`` keeps the squared slopes that set each weight's pace."""
        size = len(shares)
        order = rng.permutation(len(target))
        log_noise = np.log(NOISE * shares).astype(np.float32)
        noises = rng.choice(size, (-(-len(order) // MINIBATCH), NOISE), p=shares)
        one, two, vectors = self.parts()
        for noise, at in zip(noises, range(0, len(order), MINIBATCH)):
            some = order[at:at + MINIBATCH]
            t, b, e = target[some], before[some], earlier[some]
            guess, wanted, random = one[b] + two[e], vectors[t], vectors[noise]
            # Slopes of the log-likelihood of telling the token that follows from the random ones.
            up = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, wanted) - log_noise[t]))
            down = -1 / (1 + np.exp(log_noise[noise] - guess @ random.T))
            to_guess = up[:, None] * wanted + down @ random
            to_guess[:, -1] = 0
            rows = np.concatenate([b, size + e, 2 * size + t, 2 * size + noise]).astype(np.uint16)
            slopes = np.concatenate([to_guess, to_guess, up[:, None] * guess, down.T @ guess])
            by_row = np.argsort(rows, kind="stable")
            ordered = rows[by_row]
            first = np.flatnonzero(np.diff(ordered, prepend=np.uint16(65535)))
            slope, changed = np.add.reduceat(slopes[by_row], first, axis=0), ordered[first]
            past[changed] += slope**2
            self.weights[changed] += PACE * slope / np.sqrt(past[changed])

    def log_norms(self, before: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """The logarithm of the sum over all classes, for each context."""
        one, two, target = self.parts()
        found = np.empty(len(before))
        for at in range(0, len(before), MINIBATCH):
            scores = (one[before[at:at + MINIBATCH]] + two[earlier[at:at + MINIBATCH]]) @ target.T
            top = scores.max(axis=1, keepdims=True)
            found[at:at + MINIBATCH] = np.log(np.exp(scores - top).sum(axis=1)) + top[:, 0]
        return found


def fit_model(encoded: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> LogBilinearModel:
    """Train on all texts of ``encoded`` that are not held out, a hashed quarter of them per round."""
    shares = vocabulary.class_shares()
    shares /= shares.sum()
    model = LogBilinearModel.start(shares, seed)
    for number in range(ROUNDS):
        weights = model.weights

        def train(batches):
            mine, rng, tokens = LogBilinearModel(weights.copy()), np.random.default_rng([seed, number]), 0
            past = np.ones_like(weights)
            for batch in batches:
                for part in bounded_slices(batch.column(0)):
                    target, before, earlier, _ = _contexts(batch.column(0)[part])
                    mine.train(target, before, earlier, shares, rng, past)
                    tokens += len(target)
            if tokens:
                flat = pa.array((mine.weights * np.float64(tokens)).ravel())
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat)],
                                                 names=["tokens", "weights"])

        chosen = encoded.where(~F.col("held_out") & (F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(ROUNDS)) == number)).select("classes")
        trained = chosen.mapInArrow(train, "tokens long, weights array<double>")
        mean = trained.select("tokens", F.posexplode("weights")).groupBy("pos").agg((F.sum("col") / F.sum("tokens")).alias("mean"))
        found = mean.toArrow()
        if len(found):
            flat = np.empty(weights.size, dtype=np.float32)
            flat[found["pos"].to_numpy()] = found["mean"].to_numpy()
            model = LogBilinearModel(flat.reshape(weights.shape))
    return model


def _with_class_scores(encoded: DataFrame, vocabulary: Vocabulary, model: LogBilinearModel) -> DataFrame:
    """``encoded`` without its words, with ``in_class``: the sum of the log10 chances of its classes, less what tells words apart."""
    size, within = len(vocabulary.class_tokens), vocabulary.log_within_class()
    one, two, vectors = model.parts()
    rows = encoded.drop("others").select(*(c for c in encoded.columns if c not in ("others", "classes")), "classes")

    def score(batches):
        norms = np.full(size * size, np.nan)  # of the contexts met so far
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for part in bounded_slices(column, 1 << 20):
                target, before, earlier, row = _contexts(column[part])
                context = before * size + earlier
                new = np.unique(context[np.isnan(norms[context])])
                norms[new] = model.log_norms(new // size, new % size)
                logs = np.einsum("ij,ij->i", one[before] + two[earlier], vectors[target]) - norms[context]
                total = np.bincount(row, weights=logs / math.log(10) - within[target], minlength=part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*(c[part] for c in batch.columns[:-1]), pa.array(total)],
                                                 names=[*batch.schema.names[:-1], "in_class"])

    return rows.mapInArrow(score, rows.drop("classes").schema.add("in_class", "double"))


def score_texts(docs: DataFrame, held_out: str, text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` without the text, with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Texts where the boolean column ``held_out`` is true are scored but not learnt
    from.  ``base_score`` is the log10 probability under single words' smoothed
    shares, ``score`` that under the model; ``n_known`` counts tokens that occur in
    training.  A null text is empty and has one token, its end.  Without training texts
    all classes are alike.  Columns of ``docs`` with the names of new columns are replaced.
    """
    work = Workspace(docs.sparkSession, "language_model")
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = docs.select(F.struct(*docs.drop(text).columns).alias("kept"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    counts = count_words(rows.where("NOT held_out"), work)
    vocabulary = Vocabulary.of(counts)
    encoded = encode_texts(rows, vocabulary, work)
    scored = _with_class_scores(encoded, vocabulary, fit_model(encoded, vocabulary, seed))

    found = encoded.select("row", F.explode("others").alias("o")).select("row", "o.*").join(counts, "word", "left")
    log = F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + F.lit(SMOOTHING))
    rare = found.groupBy("row").agg(F.sum(log).alias("log_rare"), F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("n_rare"))
    total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "kept.*", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * total).alias("base_score"),
        (F.col("in_class") + F.col("log_shared") + log_rare).alias("score"))
