"""Exact and fast byte-level BPE encoding of whole texts inside tasks."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache
from itertools import islice

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"

#: A place that the tokenizer's own word splitting never joins: before a space that starts a word.
#: Encoding the parts one by one therefore gives the ids of the whole text.
CUT = re.compile(r"(?= \S)")

#: Longer words aren't remembered. A remembered one takes about ``WORD_BYTES``.
LONG, WORD_BYTES = 40, 250


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Shown(dict):
    """How the tokenizer writes each character's bytes for its model."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code)))
        return self[code]


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of words it has met.

    Long words aren't remembered, and the memory is emptied when it takes about ``most_bytes``.
    """

    def __init__(self, path: str, end_id: int, most_bytes: int = 128_000_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.uint32(end_id).astype("<u4").tobytes()
        self.most_bytes = most_bytes
        self.shown = Shown(self.tokenizer)
        self.known: dict[str, bytes | None] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, null counting as empty, with the end id after them."""
        out = []
        for i in range(0, len(texts), 256):
            some = [t or "" for t in texts[i : i + 256]]
            words = [t.split(" ") for t in some]
            heads = self._encoded([w.pop(0) for w in words])
            before = len(self.known)
            self._learn(set().union(*words).difference(self.known))
            look = self.known.__getitem__
            for text, head, rest in zip(some, heads, words):
                try:
                    out.append(b"".join([head, *map(look, rest), self.end]))
                except TypeError:  # white space follows a space somewhere
                    out.append(b"".join([*self._encoded(CUT.split(text)), self.end]))
            self._forget(list(islice(reversed(self.known), len(self.known) - before)))
        return out

    def _forget(self, learned: list[str]) -> None:
        """Drop the long ones of the words just learned, and all words once they take too much memory."""
        for word in learned:
            if len(word) > LONG:
                del self.known[word]
        if len(self.known) * WORD_BYTES > self.most_bytes:
            self.known = {}

    def _encoded(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of a space and each word. What white space begins, or nothing, isn't a word
        and is known as None. A full stop or comma after a letter or digit is encoded apart."""
        stems = {w[:-1] for w in words if w[-1:] in (".", ",") and w[-2:-1].isalnum()}
        plain = [w for w in (words | stems).difference(self.known) if w and not w[0].isspace() and not (w[-1] in ".," and w[-2:-1].isalnum())]
        letters = [w for w in plain if w.isalpha()]  # one piece of text to the tokenizer, so its model alone will do
        cut, shown = self.tokenizer.model.tokenize, self.shown
        for word in letters:
            ids = [t.id for t in cut(shown[32] + word.translate(shown))]
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        plain = [w for w in plain if w not in self.known]
        self.known.update(zip(plain, self._encoded([" " + w for w in plain])))
        marks = dict(zip(".,", self._encoded([".", ","])))
        for word in words.difference(self.known):
            if not word or word[0].isspace():
                self.known[word] = None
            elif word[:-1] in self.known:
                self.known[word] = self.known[word[:-1]] + marks[word[-1]]
            else:
                self.known[word] = self._encoded([" " + word])[0]


@lru_cache(maxsize=1)
def encoder(path: str, end_id: int = 2) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    return Encoder(path, end_id)
