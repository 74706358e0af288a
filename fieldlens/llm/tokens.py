"""Token ids of whole texts from a byte-level BPE vocabulary file.

Words repeat, so each task keeps the ids of the words it has met and joins them.
Texts with characters beyond Latin script go to the encoder whole; the ids are
the same either way.  Texts that contain a token added to the vocabulary, such as
an end-of-text mark, go to the ``tokenizers`` library, which gives it its own id.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary's encoder splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts of these characters only, with the letters and numbers among them spelled out.
_LETTERS, _NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
_LATIN = re.compile("[\t\n\r\x20-\x7e\xa1-ɏ]*")
_LATIN_SPLIT = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\s{_LETTERS}{_NUMBERS}]+|\s+(?!\S)|\s+")
#: Words a task remembers before it starts afresh.
REMEMBERED = 400_000


class _Remembered(dict):
    def __init__(self, encoding: tiktoken.Encoding, added: set[str]):
        super().__init__()
        self.encoding = encoding
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = _as_bytes(self.encoding.encode_ordinary(word))
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes() if len(ids) > 8 else b"".join([i.to_bytes(4, "little") for i in ids])


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def _remembered(path: str) -> _Remembered:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    alphabet, special = _byte_alphabet(), {t["content"] for t in content.get("added_tokens", ())}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return _Remembered(tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), special)


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_bytes(text: str, path: str) -> bytes:
    """The ids of the whole text, each as four little-endian bytes.

    ``path`` is a vocabulary file of the ``tokenizers`` library, which must exist on
    every node.  A token added to the vocabulary has its own id wherever it stands in a text.
    """
    known = _remembered(path)
    if known.added.search(text):
        return _as_bytes(_tokenizer(path).encode(text, add_special_tokens=False).ids)
    if _LATIN.fullmatch(text):
        return b"".join(map(known.__getitem__, _LATIN_SPLIT.findall(text)))
    return _as_bytes(known.encoding.encode_ordinary(text))
