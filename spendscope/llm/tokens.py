"""Token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from itertools import chain

import numpy as np
import tiktoken

# How byte-level BPE cuts a text before merging: contractions, then letters, numbers and
# other marks with the space before them, then white space.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space between other white space, or before the end: such runs are one piece, so a
# text that holds one is encoded whole.
_SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
# Words that stay apart when they are encoded in one text with tabs between them.
_JOINS = re.compile(r" ?\S(?:[^\t]*\S)?").fullmatch
_CACHE_WORDS = 400_000
# White space in a run too long for the pattern's engine, as the pattern understands it.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def merge_ranks(definition: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE definition by its tokens' bytes.

    In the file, printable bytes stand for themselves and the others, in
    order, for the characters from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    content = json.loads(definition)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


def special_ids(definition: str) -> dict[str, int]:
    """The ids of the tokens that stand for themselves wherever a text holds their name."""
    return {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}


class TokenIds:
    """Encodes texts as little-endian unsigned 32-bit ids; the name of a special token gives its id.

    Byte-level BPE never merges over the space in front of a word, so a
    text's ids are those of its space-led words in a row.  The first words met
    are kept with their ids, up to a bounded number.
    """

    def __init__(self, definition: str):
        ranks = merge_ranks(definition)
        self.encoding = tiktoken.Encoding("corpus", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special_ids(definition))
        self.special = re.compile("|".join(map(re.escape, self.encoding.special_tokens_set)) or r"(?!)")
        self.tab = ranks[b"\t"]
        self.known: dict[str, bytes] = {}

    def encode_whole(self, text: str) -> bytes:
        """The ids of one text, without the kept words.

        A very long run of white space is one piece, up to its last character,
        which belongs to what follows.
        """
        ids, done = array("I"), 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids.extend(self.encoding.encode(text[done : run.start()], allowed_special="all"))
            ids.extend(self.encoding._encode_single_piece(text[run.start() : end]))
            done = end
        ids.extend(self.encoding.encode(text[done:], allowed_special="all"))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        whole = ["\0" in text or _SPACE_RUN.search(text) or self.special.search(text) for text in texts]
        words = [[] if w else text.replace(" ", "\0 ").split("\0") for text, w in zip(texts, whole, strict=True)]
        new = self._encode_words(set(chain.from_iterable(words)).difference(self.known))
        if len(self.known) < _CACHE_WORDS:
            self.known.update(new)
        known, new = self.known.get, new.get
        return [
            self.encode_whole(text) if w else b"".join([known(x) or new(x, b"") for x in own])
            for text, w, own in zip(texts, whole, words, strict=True)
        ]

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        joined, out = [], {}
        for word in words:
            if _JOINS(word):
                joined.append(word)
            else:
                out[word] = self.encode_whole(word)
        ids = self.encode_whole("\t".join(joined))
        tabs = np.flatnonzero(np.frombuffer(ids, dtype="<u4") == self.tab) * 4
        for word, a, b in zip(joined, [0, *(tabs + 4).tolist()], [*tabs.tolist(), len(ids)]):
            out[word] = ids[a:b]
        return out
