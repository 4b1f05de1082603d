"""Token counts of whole texts, for vocabularies whose pre-tokenizer drops white space.

Words of ordinary texts are encoded once and remembered. A huge text is encoded
in overlapping chunks with offsets; two chunks are spliced at a token start that
both show right after white space, where the encoding of the right part cannot
depend on the left. If the overlap has no such place, it is widened.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .shared import table, tokenizer_path

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
HUGE_CHARS = 50_000
CHUNK_CHARS = 20_000
OVERLAP_CHARS = 256
# Remembered words; at the bound the memory starts afresh.
WORDS_KEPT = 800_000
# str.split() also splits at these, which tokenizers take for characters of a word
SEPARATORS = re.compile("[\x1c-\x1f]")


class TokenCounter:
    """Counts equal to ``len(tokenizer.encode(text, add_special_tokens=False))``."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.words: dict[str, int] = {}

    def starts(self, text: str) -> list[int]:
        """Offset of every token."""
        return [a for a, _ in self.library.encode(text, add_special_tokens=False).offsets]

    def count_huge(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        """Count by overlapping chunks, spliced at common boundaries."""
        done, begin, splice = 0, 0, 0
        left = self.starts(text[:chunk])
        end = min(chunk, len(text))
        while end < len(text):
            wide = overlap
            while True:
                new_begin = max(splice, end - wide)
                new_end = min(len(text), new_begin + chunk + wide)
                right = [a + new_begin for a in self.starts(text[new_begin:new_end])]
                mine = {a + begin for a in left}
                at = next((a for a in right if a in mine and a > new_begin and text[a - 1].isspace()
                           and not SEPARATORS.match(text[a - 1])), None)
                if at is not None or new_begin == splice:
                    break
                wide *= 2
            if at is None:  # no boundary in all that is open: encode it again, further on
                chunk *= 2
                begin, end = splice, min(len(text), splice + chunk)
                left = self.starts(text[begin:end])
                continue
            done += sum(splice <= a + begin < at for a in left)
            begin, end, splice = new_begin, new_end, at
            left = [a - begin for a in right]
        return done + sum(a + begin >= splice for a in left)

    def count(self, texts: pd.Series) -> list[int]:
        """Counts of many texts; a null text has none."""
        out, waiting = [0] * len(texts), []
        for i, text in enumerate(texts):
            if not text:
                continue
            if len(text) > HUGE_CHARS or SEPARATORS.search(text):
                out[i] = self.count_huge(text)
            else:
                waiting.append((i, text.split()))
            if len(waiting) >= 500:
                self.settle(waiting, out)
                waiting = []
        self.settle(waiting, out)
        return out

    def settle(self, waiting: list[tuple[int, list[str]]], out: list[int]) -> None:
        new = list({w for _, words in waiting for w in words}.difference(self.words))
        if len(self.words) + len(new) > WORDS_KEPT:
            self.words.clear()
            new = list({w for _, words in waiting for w in words})
        self.words.update(zip(new, map(len, self.library.encode_batch_fast(new, add_special_tokens=False))))
        for i, words in waiting:
            out[i] = sum(map(self.words.__getitem__, words))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, loaded once per worker."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text; 0 for a null or blank one."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter(tokenizer).count(texts), dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context window."""
    text = F.coalesce("text", F.lit(""))
    return table(spark, sf_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path(VOCABULARY)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
