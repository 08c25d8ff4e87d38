"""Token ids of whole texts, with tokenizers that read a public vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordertide.llm.words import owners, split_words, spread

# Words whose ids a Python worker keeps between batches; others are encoded anew.
REMEMBERED_WORDS = 600_000
WORDS_PER_CALL = 256
# Plain letters, which every word-level split keeps in one piece, and the punctuation after them.
PLAIN_WORD = r"^(?P<stem>[A-Za-z]+)(?P<tail>[.,;:!?]*)$"


class WordIds:
    """Ids of known words, as Arrow and numpy arrays: ``ids[starts[i]:starts[i] + counts[i]]`` for word i."""

    def __init__(self):
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, dtype="<u4")
        self.counts = np.empty(0, dtype=np.int64)
        self.used = np.empty(0, dtype=bool)

    def look_up(self, words: pa.Array, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and number of each distinct word's ids in the last array returned; ``encode`` gives those of new words."""
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        old = place >= 0
        new_words = words.filter(pa.array(~old))
        new_ids, new_counts = encode(new_words.to_pylist())
        pool = np.concatenate([self.ids, new_ids])
        starts, counts = np.empty(len(words), dtype=np.int64), np.empty(len(words), dtype=np.int64)
        starts[old], counts[old] = (np.cumsum(self.counts) - self.counts)[place[old]], self.counts[place[old]]
        starts[~old], counts[~old] = len(self.ids) + np.cumsum(new_counts) - new_counts, new_counts
        self.used[place[old]] = True
        self._add(new_words, new_ids, new_counts)
        return starts, counts, pool

    def _add(self, words: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember more words; when there are too many, those not asked for since the last time go first."""
        if len(self.words) + len(words) > REMEMBERED_WORDS:
            starts = np.cumsum(self.counts) - self.counts
            self.ids = self.ids[spread(starts[self.used], self.counts[self.used])]
            self.words, self.counts = self.words.filter(pa.array(self.used)), self.counts[self.used]
            self.used = np.zeros(len(self.words), dtype=bool)
            if len(self.words) + len(words) > REMEMBERED_WORDS:
                return
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        self.used = np.concatenate([self.used, np.zeros(len(words), dtype=bool)])


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, ending each with ``end_id``.

    With ``words_apart`` the vocabulary must drop white space, ignore case, and join
    neither what white space separates nor letters with punctuation after them.  Then a text's ids are those of its words in turn, and a
    word that comes again is looked up instead of encoded again.
    """

    def __init__(self, path: str, end_id: int = 1, words_apart: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.words_apart = words_apart
        self.known = WordIds()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and their number per word.

        Words of small letters go straight to the vocabulary's merges.  Others are
        encoded many to a call and told apart by where their tokens lie.
        """
        plain = [word.isascii() and word.isalpha() and word.islower() for word in words]
        merged = self.tokenizer.model.tokenize
        simple = [[token.id for token in merged(word)] for word, is_plain in zip(words, plain) if is_plain]
        rest_ids, rest_counts = self._encode_lines([word for word, is_plain in zip(words, plain) if not is_plain])
        # Both kinds back in the order of the words.
        order = np.argsort(np.argsort(~np.array(plain, dtype=bool), kind="stable"))
        counts = np.concatenate([np.array([len(x) for x in simple], dtype=np.int64), rest_counts])
        pool = np.concatenate([np.fromiter(chain.from_iterable(simple), dtype="<u4"), rest_ids])
        return pool[spread((np.cumsum(counts) - counts)[order], counts[order])], counts[order]

    def _encode_lines(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lines = [words[i:i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        ids, counts = [np.empty(0, dtype="<u4")], [np.empty(0, dtype=np.int64)]
        for line, result in zip(lines, self.tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            begins = np.array([begin for begin, _ in result.offsets], dtype=np.int64)
            ends = np.cumsum([len(word) + 1 for word in line])
            ids.append(np.array(result.ids, dtype="<u4"))
            counts.append(np.diff(np.searchsorted(begins, ends), prepend=0))
        return np.concatenate(ids), np.concatenate(counts)

    def encode_array(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and their number per text; a null text has just the end id."""
        if not self.words_apart:
            results = self.tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)
            ids = [np.array([*r.ids, self.end_id], dtype="<u4") for r in results]
            return np.concatenate([np.empty(0, dtype="<u4"), *ids]), np.array([len(x) for x in ids], dtype=np.int64)
        words, words_of = split_words(texts)
        coded = words.dictionary_encode()
        # A different word is a stem and a tail: "Stone," has the ids of "stone" and of ",".
        parts = pc.extract_regex(coded.dictionary, PLAIN_WORD)
        stems = pc.coalesce(pc.ascii_lower(pc.struct_field(parts, "stem")), coded.dictionary)
        pieces = pa.concat_arrays([stems, pc.fill_null(pc.struct_field(parts, "tail"), "")]).dictionary_encode()
        starts, counts, pool = self.known.look_up(pieces.dictionary, self._encode_words)
        piece = pieces.indices.to_numpy().astype(np.int64).reshape(2, -1).T
        # Every text's words, then the end: one more piece, with nothing after it.
        piece = np.vstack([piece, [len(starts), len(starts) + 1]])
        starts, counts, pool = np.append(starts, [len(pool)] * 2), np.append(counts, [1, 0]), np.append(pool, np.uint32(self.end_id))
        code = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum(words_of), len(piece) - 1)
        lengths = np.bincount(owners(words_of + 1), weights=counts[piece].sum(axis=1)[code], minlength=len(texts)).astype(np.int64)
        code = piece[code].ravel()
        return pool[spread(starts[code], counts[code])], lengths

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian bytes."""
        ids, lengths = self.encode_array(pa.array(texts, pa.string()))
        ends = np.cumsum(lengths)
        return [ids[end - length:end].tobytes() for end, length in zip(ends, lengths)]


_ENCODERS: dict[tuple, TextEncoder] = {}


def encoder(path: str, end_id: int, words_apart: bool) -> TextEncoder:
    """This Python worker's encoder for a vocabulary; loaded once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = (path, end_id, words_apart)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(*key)
    return _ENCODERS[key]
