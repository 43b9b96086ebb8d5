"""Token ids of whole texts, encoded once per distinct word.

The word-level tokenizer files drop white space and never join characters
across it, nor a letter and a punctuation mark after it. So a text's ids are the
ids of its words in order, and a word is the same with a comma behind it. Each
task keeps the words it has seen with their ids, which is several times faster
than encoding every text afresh and gives the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat
from operator import itemgetter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from deskflow.llm.batches import small_parts

# Words kept while a task runs, and from one task to the next.
_KNOWN_WORDS, _LASTING_WORDS = 600_000, 200_000
_PIECE_BYTES = 2_000_000
_LINE_WORDS = 200
_WHITE = b" \t\n\v\f\r"
# A Latin letter and a punctuation mark. An apostrophe may belong to the letters
# after it, and a small İ ends in a mark that joins with punctuation.
_MARK_AFTER_LETTER = r"([a-zA-ZÀ-ÖØ-öø-įı-ɏ])([!-&(-/:-@\[-`{-~])"


def pieces(raw: bytes, size: int = _PIECE_BYTES) -> Iterator[bytes]:
    """Cut a long text at white space into pieces of about ``size`` bytes."""
    start = 0
    while len(raw) - start > size:
        end = start + size
        while end < len(raw) and raw[end] not in _WHITE:
            end += 1
        yield raw[start:end]
        start = end
    yield raw[start:]


class WordEncoder:
    """Encodes texts with a word-level tokenizer file."""

    def __init__(self, path: str):
        # Spark's tasks keep all cores busy; threads of the tokenizer only cost memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII letters need neither normalizing nor splitting, which
        # take longer than finding their ids.
        bare = Tokenizer(self._tokenizer.model)
        bare.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        alike = bare.encode(ascii_lowercase).ids == self._tokenizer.encode(ascii_lowercase, add_special_tokens=False).ids
        self._bare = bare if alike else self._tokenizer
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self._rows: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._starts = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)
        self._uses = np.empty(0, np.int64)

    def forget_rare(self, most: int = _LASTING_WORDS) -> None:
        """Keep at most so many words: those used most often, and more than once."""
        least = 1 if len(self._uses) <= most else max(1, int(np.partition(self._uses, -most - 1)[-most - 1]))
        keep = self._uses > least
        kept = np.flatnonzero(keep)
        words = [word for word, row in self._rows.items() if keep[row]]
        sizes = self._sizes[kept]
        ends = np.cumsum(sizes)
        self._ids = self._ids[np.repeat(self._starts[kept] - ends + sizes, sizes) + np.arange(sizes.sum())]
        self._rows = dict(zip(words, range(len(words))))
        self._starts, self._sizes, self._uses = ends - sizes, sizes, self._uses[kept]

    def _encode_lines(self, words: list[str], tokenizer: Tokenizer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of words made of letters, and how many each word has."""
        lines = [words[i:i + _LINE_WORDS] for i in range(0, len(words), _LINE_WORDS)]
        for line, found in zip(lines, tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            ends = np.flatnonzero(self._ends_word[ids])
            # Every word has an end, so with as many ends as words each has one.
            if len(ends) == len(line):
                yield ids, np.diff(ends, prepend=-1)
            else:
                yield from self._encode_lines_by_offsets(line)

    def _encode_lines_by_offsets(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of any words, and how many each word has."""
        lines = [words[i:i + _LINE_WORDS] for i in range(0, len(words), _LINE_WORDS)]
        for line, found in zip(lines, self._tokenizer.encode_batch([" ".join(x) for x in lines], add_special_tokens=False)):
            begins = np.cumsum([0, *(len(w) + 1 for w in line[:-1])])
            ids = np.array(found.ids, np.uint32)
            at = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(ids))
            yield ids, np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(line))

    def _learn(self, new: list[str]) -> np.ndarray:
        """Encode new words and keep them; returns their rows."""
        # New words are encoded in lines of a few hundred.
        letters = np.fromiter(map(str.isalpha, new), bool, len(new)) & self._ends_word.any()
        plain = letters & np.fromiter((w.isascii() and w.islower() for w in new), bool, len(new))
        order = np.concatenate([np.flatnonzero(x) for x in (plain, letters & ~plain, ~letters)])
        new, n_plain, n_letters = [new[i] for i in order.tolist()], plain.sum(), letters.sum()
        ids, sizes = map(np.concatenate, zip(*self._encode_lines(new[:n_plain], self._bare),
                                             *self._encode_lines(new[n_plain:n_letters], self._tokenizer),
                                             *self._encode_lines_by_offsets(new[n_letters:])))
        first = len(self._rows)
        self._rows.update(zip(new, range(first, first + len(new))))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])
        self._ids = np.concatenate([self._ids, ids])
        rows = np.empty(len(new), np.int64)
        rows[order] = np.arange(first, first + len(new))
        return rows

    def _rows_of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._rows.get, words, repeat(-1)), np.int64, len(words))

    def _look_up(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text. Each distinct word is looked up once."""
        # Special tokens are matched in the text as written, so a text that
        # may hold one stays as it is.
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), _MARK_AFTER_LETTER, r"\1 \2",
                                            memory_pool=pa.system_memory_pool())
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, parted)
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._rows_of(words)
        if (known < 0).any() and len(self._rows) > _KNOWN_WORDS:
            self.forget_rare(_KNOWN_WORDS // 2)
            known = self._rows_of(words)
        if len(new := np.flatnonzero(known < 0)):
            known[new] = self._learn([words[i] for i in new.tolist()])
        places = coded.indices.to_numpy()
        self._uses[known] += np.bincount(places, minlength=len(words))
        rows = known[places]
        sizes = self._sizes[rows]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._starts[rows] - ends + sizes, sizes) + np.arange(sizes.sum())]
        last_words = np.cumsum(pc.list_value_length(split).to_numpy())
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], last_words])]
        for first, last in zip(bounds[:-1], bounds[1:]):
            yield ids[first:last]

    def encode_all(self, texts: Iterable[str | None] | pa.Array) -> Iterator[np.ndarray]:
        """Ids of each whole text, in order; none for a missing text. Short
        texts are looked up together, long ones piece by piece."""
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        first = size = 0
        for i, length in enumerate(pc.binary_length(texts).to_pylist()):
            if size + length > _PIECE_BYTES:
                yield from self._look_up(texts[first:i])
                first, size = i, 0
            if length > _PIECE_BYTES:
                raw = texts[i].as_py().encode()
                yield np.concatenate([next(self._look_up(pa.array([p.decode()]))) for p in pieces(raw)])
                first = i + 1
            else:
                size += length
        yield from self._look_up(texts[first:])


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """The encoder of this process, which later tasks find with its frequent words."""
    return WordEncoder(path)


def encoded_parts(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Small parts of the batches with the ids of their ``text``."""
    encoder = encoder_of(path)
    for part in small_parts(batches):
        yield part, list(encoder.encode_all(part["text"]))
    encoder.forget_rare()
