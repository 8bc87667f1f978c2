"""Token ids of whole texts from a byte-level BPE tokenizer file.

Byte-level BPE never merges across the borders that its split pattern draws
around white space, so the ids of a text are the ids of its words put one
after the other. Each worker process encodes a distinct word once with the
``tokenizers`` library and keeps its ids; running text repeats most of its
words, which saves most of the library's merging work.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the one space before it, or white space up to that space.
WORDS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# Words kept per worker process; beyond that the worker starts a fresh store.
STORED_WORDS = 1_000_000
TEXTS_PER_STEP = 64
WORDS_PER_CALL = 64
# Letters alone are never split further, so such words skip the tokenizer's split pattern.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LETTER_WORD = re.compile(f" ?[{LETTERS}]+")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordIds:
    """Encodes texts word by word and remembers each word's ids as packed bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens are ordinary text inside a document.
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_feed = next(self._library(["\n"]))[0]
        # The same model for words already written in its byte alphabet, between white space.
        self.merger = Tokenizer.from_file(path)
        self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.in_bytes = {ord(c): alphabet.pre_tokenize_str(c)[0][0]
                         for c in [" ", *re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x250))))]}
        self.in_bytes[ord("\n")] = "\n" + alphabet.pre_tokenize_str("\n")[0][0] + "\n"
        self.stored: dict[str, bytes] = {}

    def _library(self, texts: list[str], letters: bool = False) -> Iterator[np.ndarray]:
        tokenizer = self.merger if letters else self.tokenizer
        texts = [text.translate(self.in_bytes) for text in texts] if letters else texts
        for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(found.ids, self.dtype)

    def _store(self, words: list[str], letters: bool) -> None:
        """One call for many words: a line feed between two of them is a token of its own."""
        size = self.dtype.itemsize
        for at in range(0, len(words), WORDS_PER_CALL):
            some = words[at:at + WORDS_PER_CALL]
            ids = next(self._library(["\n".join(some) + "\n"], letters))
            packed, ends = ids.tobytes(), (np.flatnonzero(ids == self.line_feed) * size).tolist()
            for word, start, end in zip(some, [0, *(e + size for e in ends)], ends):
                self.stored[word] = packed[start:end]

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Full stops and commas after a letter or digit are
        tokens of their own, so ``word`` and ``word,`` share one encoding."""
        stored, ends = self.stored, {}
        for word in words:
            stem = word.rstrip(".,")
            ends[word] = stem if stem != word and stem[-1:].isalnum() else None
        parts = {p for word, stem in ends.items()
                 for p in ((word,) if stem is None else (stem, word[len(stem):]))}
        parts = [p for p in parts if p not in stored]
        blank = [p for p in parts if p.isspace()]
        for part, found in zip(blank, self._library(blank)):
            stored[part] = found.tobytes()
        printed = [p for p in parts if not p.isspace()]
        self._store([p for p in printed if LETTER_WORD.fullmatch(p)], letters=True)
        self._store([p for p in printed if p not in stored], letters=False)
        for word, stem in ends.items():
            if stem is not None:
                stored[word] = stored[stem] + stored[word[len(stem):]]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        texts = ["" if text is None else text for text in texts]
        for at in range(0, len(texts), TEXTS_PER_STEP):
            split = [WORDS.findall(text) for text in texts[at:at + TEXTS_PER_STEP]]
            if len(self.stored) > STORED_WORDS:
                self.stored = {}
            new = set().union(*split).difference(self.stored)
            if new:
                self._learn(list(new))
            for words in split:
                yield np.frombuffer(b"".join(map(self.stored.__getitem__, words)), self.dtype)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return WordIds(path)
