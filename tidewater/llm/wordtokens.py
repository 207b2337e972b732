"""Token ids of whole texts, with every distinct word tokenized once.

For vocabularies that lower-case texts, drop white space and never join
letters to other characters, a text's ids are those of its words and
punctuation one after the other.  Lower-case ASCII letters must reach the
vocabulary's model as they are.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from tidewater.llm.textbytes import LOWER, slices

CACHED_WORDS = 400_000  # some 100 MB
LEARNT_WORDS = 4000
SLICE_BYTES = 400_000

_BLANK, _PLAIN, _MARK, _OTHER = 0, 1, 2, 3  # white space; a-z and 0-9; ASCII punctuation; the rest
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[33:127] = _MARK
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = _PLAIN
_CLASS[[9, 10, 13, 32]] = _BLANK


class WordTokenizer:
    """Tokenizes Arrow text columns with the vocabulary file at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.closes = np.zeros(self.model.get_vocab_size(), bool)  # ids that end a word
        self.closes[[i for t, i in self.model.get_vocab().items() if t.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)  # where each known word's ids begin, and the end

    def _learn(self, words: list[str]) -> None:
        # Most new words are letters only: the model takes a-z directly, and accented Latin words are sent many at a time.
        bare, plain, other = [], [], []
        for w in words:
            letters = w.lower().isalpha()  # not so where lower case adds a mark
            (bare if letters and w.isascii() and w.islower() else plain if letters and max(w) < "\u0250" else other).append(w)
        tokenize = self.model.model.tokenize
        direct = [[t.id for t in tokenize(w)] for w in bare]
        joined = self.model.encode_batch_fast([" ".join(plain[i:i + 200]) for i in range(0, len(plain), 200)], add_special_tokens=False)
        apart = direct + [x.ids for x in self.model.encode_batch_fast(other, add_special_tokens=False)]
        flat = np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in joined)])
        ends = np.concatenate([np.flatnonzero(self.closes[flat]) + 1, len(flat) + np.cumsum([len(x) for x in apart], dtype=np.int64)])
        flat = np.concatenate([flat, np.array([i for x in apart for i in x], np.uint32)])
        last = self.starts[-1]
        if last + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(flat)), np.uint32)])
        self.ids[last:last + len(flat)] = flat
        at = len(self.starts) - 1
        self.known.update(zip(plain + bare + other, range(at, at + len(words))))
        self.starts = np.concatenate([self.starts, last + ends])

    def encode(self, texts: pa.Array):
        """Yield ``(first row, ids, row offsets)`` for runs of whole rows; a null text has no ids."""
        for first, data, offsets in slices(texts, SLICE_BYTES):
            if len(self.known) > CACHED_WORDS:
                self._clear()
            kind = _CLASS[data]
            cut = np.zeros(len(data) + 1, bool)
            cut[1:-1] = kind[:-1] == _BLANK
            if not np.any((data[:-1] == 60) & (data[1:] == 124)):  # "<|" may open a special token: cut at white space only
                data = LOWER[data]
                cut[1:-1] |= (kind[:-1] == _PLAIN) & (kind[1:] == _MARK)
                cut[1:-1] |= (kind[:-1] == _MARK) & (kind[1:] == _PLAIN) & (data[:-1] != 39)
            cut[offsets] = True
            shown = kind != _BLANK
            place = np.zeros(len(data) + 1, np.int32)
            np.cumsum(shown, out=place[1:])
            edges = place[np.flatnonzero(cut)]  # word bounds once white space is gone
            edges = edges[np.append(True, edges[1:] != edges[:-1])]
            if len(edges) < 2:
                yield first, np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
                continue
            spelled = pa.StringArray.from_buffers(
                len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data[shown])).dictionary_encode()
            distinct = spelled.dictionary.to_numpy(zero_copy_only=False).tolist()
            new = [w for w in distinct if w not in self.known]
            for i in range(0, len(new), LEARNT_WORDS):  # the tokenizer's own results take far more room than the ids
                self._learn(new[i:i + LEARNT_WORDS])
            word = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[spelled.indices.to_numpy()]
            start = self.starts[word]
            size = self.starts[word + 1] - start
            ends = np.concatenate([[0], np.cumsum(size)])
            ids = self.ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
            yield first, ids, ends[np.searchsorted(edges, place[offsets])]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer, loaded once."""
    return WordTokenizer(path)
