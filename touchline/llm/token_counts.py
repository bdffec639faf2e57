"""Token counts of texts under a byte-level BPE tokenizer, mostly without running its merges.

A tokenizer of this kind first cuts a text into pre-tokens (words with the space before them, runs
of digits, signs or white space) and then merges the bytes of each into tokens. Most pre-tokens of
ordinary text are whole tokens. Which vocabulary strings are is proven once, before any text is
read: a string counts if the tokenizer, given it alone, returns that one token. Texts are then cut
by a pattern and such pre-tokens count one each; only the others go through the tokenizer, and
their counts are remembered for a while.
"""

from __future__ import annotations

import os
import re
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.packing import read_tokenizer
from touchline.sources.raw import read_raw

#: How byte-level BPE tokenizers cut text before merging: letters, digits, contractions, signs, white space.
PRE_TOKEN = re.compile(r" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters outside plain English text.
SPECIAL = re.compile(r"[^\t-\r -~]")
#: Where a long text can be cut: no pre-token goes on from a visible character to a space.
CUT = re.compile(r"\S(?= )")
#: The letters in which byte-level BPE writes bytes: visible Latin-1 characters stand for themselves, other bytes for the letters from U+0100 on.
_HIDDEN = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(_HIDDEN)}
#: Pre-tokens of several tokens whose counts a Python worker remembers, about 150 bytes each.
REMEMBERED = 400_000
#: Longer texts are counted in parts of about this many characters.
PART_CHARS = 1 << 20

TOKEN_LIMIT = 512


@cache
def _tokenizer(content: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(content: str) -> list[str]:
    """Vocabulary strings that the tokenizer encodes as that one token when they stand alone."""
    tokenizer = _tokenizer(content)
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, encoded in zip(ids, texts, found, strict=True) if encoded.ids == [i]]


class TokenCounter:
    """Counts the tokens of texts; ``whole`` are the strings known to be one token."""

    def __init__(self, content: str, whole: list[str]) -> None:
        self.tokenizer = _tokenizer(content)
        self.model = self.tokenizer.model
        self.whole = frozenset(whole)
        self.merged: dict[str, int] = {}
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.usual: set[str] = set()
        self.unusual: set[str] = set()

    def _pattern_holds(self, text: str) -> bool:
        """Whether the pattern and the tokenizer see the same letters, digits and spaces in ``text``.

        They can class rare characters differently, so each character is compared once.
        """
        if not SPECIAL.search(text):
            return True
        chars = set(text)
        for c in chars - self.usual - self.unusual:
            probe = f"a1{c}b {c}2"
            spans = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            (self.usual if spans == [m.span() for m in PRE_TOKEN.finditer(probe)] else self.unusual).add(c)
        return self.unusual.isdisjoint(chars)

    def _merge(self, pre_token: str) -> int:
        if len(self.merged) >= REMEMBERED:
            self.merged.clear()
        if pre_token.isascii() and pre_token.isprintable():
            letters = pre_token.replace(" ", chr(BYTE_LETTERS[0x20]))
        else:
            letters = pre_token.encode().decode("latin-1").translate(BYTE_LETTERS)
        count = self.merged[pre_token] = len(self.model.tokenize(letters))
        return count

    def _count_part(self, text: str) -> int:
        if not self._pattern_holds(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        pre_tokens = PRE_TOKEN.findall(text)
        rest = [t for t in pre_tokens if t not in self.whole]
        return len(pre_tokens) - len(rest) + sum(self.merged.get(t) or self._merge(t) for t in rest)

    def count(self, text: str) -> int:
        pieces = self.added.split(text) if self.added else [text]
        total = len(pieces) - 1
        for piece in pieces:
            at = 0
            while at < len(piece):
                to = len(piece)
                if to - at > PART_CHARS:
                    cut = CUT.search(piece, at + PART_CHARS)
                    to = cut.end() if cut else to
                total += self._count_part(piece[at:to])
                at = to
        return total


@cache
def _counter(content: str, whole: tuple[str, ...]) -> TokenCounter:
    """The worker's own counter, which lives on from batch to batch."""
    return TokenCounter(content, list(whole))


def count_tokens(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", limit: int = TOKEN_LIMIT
) -> DataFrame:
    """One row per row of `docs`: id, n_bytes (UTF-8), n_tokens, over_limit.

    Counts equal those of the tokenizer without begin or end tokens; strings of its added tokens in a
    text count as these tokens. Null and empty texts have none. Each row is counted by itself, so
    repeated and null ids are harmless; other columns are ignored. `tokenizer_json` is the content of
    a byte-level BPE tokenizer's file.
    """
    known = docs.sparkSession.sparkContext.broadcast((tokenizer_json, tuple(whole_tokens(tokenizer_json))))

    def tokens(texts: pa.Array) -> pa.Array:
        counter = _counter(*known.value)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), F.arrow_udf(tokens, "long")(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the tokenizer's folder defaults to TOKENIZER_DIR."""
    tokenizer = read_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_raw(spark, source_dir, "documents"), tokenizer)
