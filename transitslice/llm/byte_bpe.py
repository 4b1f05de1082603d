"""Fast byte-level BPE encoding of many texts with a tokenizers vocabulary file.

Texts are encoded whole, so the cost does not depend on how often words repeat.
Only texts that hold a special string of the vocabulary fall into units - white
space and the word after it - of which the tokenizers library encodes those with
such a string. The split pattern never joins a character with white space that
follows it, so units encode independently.
"""

from __future__ import annotations

import json
import re
import struct
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# The usual pattern of such vocabularies, written so that it never steps back within a word.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
UNIT = re.compile(r"\s*\S+|\s+")


def byte_of_character() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for
    consecutive characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder giving the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"] for t in content["added_tokens"]]
        as_byte = byte_of_character()
        ranks = {
            bytes(as_byte[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in self.special
        }
        self.ranks = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if not self.has_special(text):
            return self.ranks.encode_ordinary(text)
        ids = []
        for unit in UNIT.findall(text):
            ids += self.library.encode(unit, add_special_tokens=False).ids if self.has_special(unit) else self.ranks.encode_ordinary(unit)
        return ids

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        ids = self.ids(text)
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a vocabulary file, loaded once per worker."""
    return ByteBpe(path)
