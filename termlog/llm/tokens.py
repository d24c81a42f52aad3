"""Token ids of many texts, remembering the words met before."""

from __future__ import annotations

import ctypes
import os
import re
import sys
import unicodedata
from array import array
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

#: Control characters that Python takes for white space and the tokenizer does not.
ODD_SPACE = re.compile("[\x1c-\x1f]")
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Characters of all remembered words, which then take about 70 MB.
MOST_CHARS = 1 << 22


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space, so that every word has the same ids everywhere.

    The ids of words with up to four million characters are kept; then the memory starts anew.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a process on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(names.values()) + 1, dtype=bool)
        self.closing[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.ends, self.chars = array("I"), array("q", [0]), 0

    def _learn(self, words: set[str]) -> None:
        """Store the ids of new words. A word of letters and a tail of punctuation is made of its two parts.

        Letters such as the dotted capital I become a letter and a mark in lower case, where the
        tokenizer parts the word; so words that don't stay letters are encoded alone.
        """
        pairs, whole = {}, []
        self.chars += sum(map(len, words))
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if not stem or (stem.isascii() or unicodedata.normalize("NFC", stem.lower()).isalpha()) and stem.isalpha():
                pairs[word] = (stem.lower() if stem.isascii() else stem, word[len(stem):])
            else:
                whole.append(word)
        parts = list({part for pair in pairs.values() for part in pair}.difference(self.index, [""]))
        for i in range(0, len(parts), 4096):
            some = parts[i:i + 4096]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1  # each part's last token is marked as the end of a word
            self._add(some, ids, ends)
        found = self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        self._add(whole, [i for e in found for i in e.ids], np.cumsum([len(e.ids) for e in found], dtype=np.int64))
        for word, (stem, tail) in pairs.items():
            if word not in self.index:
                if stem and tail:
                    s, t = self.index[stem], self.index[tail]
                    self.ids.extend(self.ids[self.ends[s]:self.ends[s + 1]] + self.ids[self.ends[t]:self.ends[t + 1]])
                    self.index[word] = len(self.ends) - 1
                    self.ends.append(len(self.ids))
                else:  # a capitalised word has the ids of its lower-case form
                    self.index[word] = self.index[stem or tail]

    def _add(self, words: list[str], ids: np.ndarray | list[int], ends: np.ndarray) -> None:
        if len(ends) != len(words):
            raise ValueError("the tokenizer doesn't mark the ends of words")
        at = len(self.ends) - 1
        self.ends.extend((ends + len(self.ids)).tolist())
        self.ids.extend(ids.tolist() if isinstance(ids, np.ndarray) else ids)
        self.index.update(zip(words, range(at, at + len(words))))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (and the last ones end). Null is empty."""
        texts = [text or "" for text in texts]
        words = [text.split() if not ODD_SPACE.search(text) else [text] for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = list(chain.from_iterable(words))
        at = np.fromiter(map(self.index.get, flat, repeat(-1)), np.int64, len(flat))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            if self.chars > MOST_CHARS:
                self._forget()
                missing = np.arange(len(flat))
            self._learn({flat[i] for i in missing})
            at[missing] = [self.index[flat[i]] for i in missing]
        ends = np.frombuffer(self.ends, np.int64)
        begins, sizes = ends[at], ends[at + 1] - ends[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(self.ids, np.uint32) if len(self.ids) else np.empty(0, np.uint32)
        out = ids[np.repeat(begins - sums[:-1], sizes) + np.arange(sums[-1])]
        return out, sums[np.concatenate([[0], np.cumsum(counts)])]


def release_memory() -> None:
    """Give back what earlier tasks of this process have freed, since Spark runs stage after stage in one process."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a vocabulary file, shared by all tasks that run in it."""
    release_memory()
    return WordTokenizer(path)
