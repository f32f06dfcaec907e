"""Token ids of whole texts, encoding each distinct word once.

The tokenizer drops white space and lets no token cross it, so the ids of a text
are the ids of its words, one after the other. Words are kept with their ids
while a task runs, which spares the tokenizer most of its work.
"""

from __future__ import annotations

import os
import re
from functools import cache
from operator import add
from struct import pack

import numpy as np
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
PUNCTUATION = ".,;:!?#$%&*"
WESTERN = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
END = 1
"""Id that ends every document."""


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the word tokenizer in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


@cache
def encoder(path: str) -> WordEncoder:
    """The Python worker's encoder; the words it has learned serve its later tasks too."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never cross white space."""

    def __init__(self, path: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # How the vocabulary spells letters of western languages.
        prepare, spell = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spell(prepare(c))[0][0] for c in map(chr, range(ord("À"), ord("ÿ") + 1)) if c.isalpha()}
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text and the end id after them; null counts as empty."""
        # Only these two surely are white space to the tokenizer. Words that hold
        # any other are encoded as they stand.
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > self.limit:
            self.known = {}
        self._learn([*set().union(*words).difference(self.known)])
        get = self.known.__getitem__
        end = np.array([END], "<u4").tobytes()
        return [np.frombuffer(b"".join([*map(get, found), end]), "<u4") for found in words]

    def _learn(self, words: list[str]) -> None:
        """Encode new words by way of their cores, which many of them share."""
        self.known[""] = b""
        cores = [*map(_core, words)]
        ends = [word[len(core):] for word, core in zip(words, cores)]
        new = {*cores, *ends} - self.known.keys()
        # Western letters are normalised one by one, so the tokenizer's model can take them.
        tokenize, western, spelling = self.tokenizer.model.tokenize, WESTERN.fullmatch, self.spelling
        self.known.update((w, pack(f"<{len(found)}I", *[t.id for t in found])) for w in new if western(w)
                          and (found := tokenize(w if w.isascii() else w.translate(spelling))))
        new -= self.known.keys()
        letters = [w for w in new if w.isalpha()]
        for k in range(0, len(letters), 1000):
            self._learn_letters(letters[k:k + 1000])
        self._learn_each([w for w in new if w not in self.known])
        get = self.known.__getitem__
        self.known.update(zip(words, map(add, map(get, cores), map(get, ends))))

    def _learn_letters(self, words: list[str]) -> None:
        """Encode words of letters in one go and cut the ids where a word ends."""
        ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) == len(words):
            stored = ids.tobytes()
            self.known.update(zip(words, (stored[a:b] for a, b in zip([0, *ends], ends))))

    def _learn_each(self, words: list[str]) -> None:
        for word, encoding in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(encoding.ids, "<u4").tobytes()


def _core(word: str) -> str:
    """`word` without the punctuation behind its last letter, which the tokenizer always
    encodes apart from it, and in lower case if it is plain Latin letters.

    Only signs that no special token ends with are taken off, and only behind letters that
    stay one letter when the tokenizer normalises them. Others may become a letter and a
    mark, and it joins the mark to the punctuation."""
    core = word.rstrip(PUNCTUATION)
    if core != word and core[-1:].isalpha() and core[-1] <= "ÿ":
        word = core
    return word.lower() if word.isascii() and word.isalpha() else word
