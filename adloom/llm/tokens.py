"""Token ids of texts, word by word, for tokenizers that drop white space."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np

#: Words whose ids a process keeps, about; the ones not used for longest go first.
REMEMBERED = 1_400_000
#: Stands between words that are encoded together.
MARK = "|"


def tokenizer_data(file: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; its folder is TOKENIZER_DIR unless given."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text()


class WordTokens:
    """Encode texts with a tokenizer whose ids of a word don't depend on its neighbours.

    This holds where the tokenizer splits at white space and drops it.  Each
    distinct word is then encoded once and looked up afterwards.
    """

    def __init__(self, data: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(data)
        self._known: dict[bytes, bytes] = {}
        self._before: dict[bytes, bytes] = {}  # what was known before the last clearance
        vocabulary = self._tokenizer.get_vocab()
        end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[n for token, n in vocabulary.items() if end and token.endswith(end)]] = True
        self._mark = vocabulary.get(MARK + (end or ""), -1)
        # texts that differ in the case of A-Z alone share their words, unless they may hold a special token
        self._ignores_case = self._ids(string.ascii_uppercase) == self._ids(string.ascii_lowercase)
        special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")

    def _ids(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one go.

        Words of letters alone are told apart by the tokens that end a word, if there are
        such; between others stand marks.
        """
        for plain in (True, False):
            chosen = [w for w in words if w.isalpha() == plain]
            unmarked = plain and self._ends.any()
            ids = self._ids((" " if unmarked else f" {MARK} ").join(chosen))
            found = np.frombuffer(ids, np.uint32)
            stops = (np.flatnonzero(self._ends[found]) + 1 if unmarked else np.append(np.flatnonzero(found == self._mark), len(found))) * 4
            if len(stops) == len(chosen):
                starts = [0, *(stops[:-1] + (0 if unmarked else 4)).tolist()]
                self._known.update((w.encode(), ids[i:j]) for w, i, j in zip(chosen, starts, stops.tolist()))
            else:  # some word ends, or has a mark, within itself
                self._known.update((w.encode(), self._ids(w)) for w in chosen)

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        if self._ignores_case and not self._special.search(lower := data.lower()):
            data = lower
        return data.split()  # bytes are split at ASCII white space alone, which every tokenizer takes for such

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers of this machine."""
        words = [self._words(t) for t in texts]
        known, needed = self._known, set().union(*words)
        if new := needed.difference(known):
            if len(known) > REMEMBERED // 2:
                self._before, self._known = known, {}
                known, new = self._known, needed
            known.update((w, self._before[w]) for w in new if w in self._before)
            unknown = [w.decode() for w in new if w not in known]
            for at in range(0, len(unknown), 1000):
                self._learn(unknown[at : at + 1000])
        return [b"".join(map(known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def word_tokens(data: str) -> WordTokens:
    """The encoder of this process; tasks that follow each other share what it has learned."""
    return WordTokens(data)
