"""Token ids of whole texts as packed little-endian 32-bit integers, fast for repetitive corpora.

Only for tokenizers whose tokens never span white space. Each distinct word is
then encoded once per worker process, and a text is the concatenation of its words.
Where tokens mark the end of a word, and letters and punctuation never share one,
words of letters are encoded many at a time and told apart by the marks.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

MAX_WORDS = 500_000  # words a worker process remembers
TOGETHER = 20  # words encoded as one text
MARKS = b".,;:!?"  # punctuation split off the end of a word


class WordEncoder:
    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = special_as_text
        self.known: dict[bytes, bytes] = {}
        self.ends = None
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; a null text has none."""
        split = [(text or "").encode("utf-8", "replace").split() for text in texts]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        self._learn(self._new(set().union(*split)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _new(self, words: set[bytes]) -> set[bytes]:
        """Those not known yet. A difference with the dictionary's keys would go through all of them each time."""
        return {word for word in words if word not in self.known}

    def _learn(self, new: set[bytes]) -> None:
        if self.ends is None:
            return self._learn_singly(new)
        stems = {word: word.rstrip(MARKS) for word in new}
        letters = {stem for stem in stems.values() if stem.decode().isalpha()}
        self._learn_together(list(self._new(letters)))
        marks = {word[len(stem) :] for word, stem in stems.items() if stem in letters} - {b""}
        self._learn_singly({word for word, stem in stems.items() if stem not in letters} | self._new(marks))
        for word, stem in stems.items():
            if len(stem) < len(word) and stem in letters:
                self.known[word] = self.known[stem] + self.known[word[len(stem) :]]

    def _learn_together(self, words: list[bytes]) -> None:
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        found = self.tokenizer.encode_batch_fast([b" ".join(g).decode() for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, found):
            ids = np.array(encoded.ids, "<u4")
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) == len(group):
                packed, at = ids.tobytes(), [0, *(stops * 4).tolist()]
                self.known.update((w, packed[i:j]) for w, i, j in zip(group, at, at[1:]))
            else:  # some letter turns into more than letters in the tokenizer's normal form
                self._learn_singly(group)

    def _learn_singly(self, words: Iterable[bytes]) -> None:
        words = list(words)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, found))


@lru_cache(maxsize=4)
def word_encoder(tokenizer_file: str, special_as_text: bool = False) -> WordEncoder:
    """The encoder of this worker process; it outlives a task, and its words with it."""
    return WordEncoder(tokenizer_file, special_as_text)
