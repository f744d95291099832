"""Exact token counts of a byte-level BPE tokenizer without building tokens.

A pre-token (the unit that merges never cross) always yields the same number
of tokens. The tokenizer is therefore compiled, as texts bring new pre-tokens,
into a deterministic transducer that reads pre-tokens and annotates each
transition with the number of tokens it emits.

A long text is read in chunks. A chunk's map says what the chunk does whatever
state it is entered in: it completes the pending pre-token with its head, emits
a fixed count, and leaves its tail pending. Maps compose associatively, so the
counts of chunks are found independently and combined by a prefix scan.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices

# The split pattern of byte-level BPE tokenizers: contractions, letters, digits and signs with one leading space, white space.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A word's end before white space ends a pre-token whatever stands around it.
SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")
# Characters whose classes differ between regex libraries or Unicode versions never reach the transducer.
UNSURE = regex.compile(r"[^\t\n\r\x20-\x7E¡-ɏΑ-Ρα-ωА-я‐-‧ぁ-ゖァ-ヺ一-龥가-힣]")


class ChunkMap(NamedTuple):
    """Text before the chunk's first safe cut, tokens between the first and the
    last, text after the last. A chunk without a cut is all head (``cut`` false)."""

    head: str
    count: int
    tail: str
    cut: bool


class Transducer(dict):
    """Pre-token -> emitted tokens, compiled on first use from the tokenizer
    file, for at most ``limit`` pre-tokens at a time."""

    limit = 1 << 20

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        count = self[piece] = self.by_library(piece)
        return count

    def by_library(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def emitted(self, text: str) -> int:
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = SAFE_CUT.search(chunk)
        if first is None:
            return ChunkMap(chunk, 0, "", False)
        end = len(chunk.rstrip())  # the last cut stands before the last white space that follows a word
        last = end if end < len(chunk) else max(m.start() for m in SAFE_CUT.finditer(chunk, max(first.start(), _last_space(chunk))))
        return ChunkMap(chunk[:first.start()], self.emitted(chunk[first.start():last]), chunk[last:], True)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        if not left.cut and not right.cut:
            return self.chunk_map(left.head + right.head)
        if not left.cut:
            joined = self.chunk_map(left.head + right.head)
            return ChunkMap(joined.head, joined.count + self.emitted(joined.tail) + right.count, right.tail, True) if joined.cut \
                else ChunkMap(joined.head, right.count, right.tail, True)
        if not right.cut:
            joined = self.chunk_map(left.tail + right.head)
            return ChunkMap(left.head, left.count + self.emitted(joined.head) + joined.count, joined.tail, True) if joined.cut \
                else ChunkMap(left.head, left.count, joined.head, True)
        return ChunkMap(left.head, left.count + self.emitted(left.tail + right.head) + right.count, right.tail, True)

    def count(self, text: str, chunk: int = 1 << 15) -> int:
        """Tokens of the whole text, as the tokenizer library counts them.
        Texts that hold an added token's string or a character of unsure class go
        to the library itself."""
        if self.added.search(text) or UNSURE.search(text):
            return self.by_library(text)
        if len(text) <= chunk:
            return self.emitted(text)
        maps = [self.chunk_map(text[i:i + chunk]) for i in range(0, len(text), chunk)]
        whole = functools.reduce(self.compose, maps)
        return self.emitted(whole.head) + whole.count + self.emitted(whole.tail)


def _last_space(chunk: str) -> int:
    """A position from which the last word end before white space is found."""
    return max(chunk.rfind(space, 0, len(chunk)) for space in " \n\t\r") - 1


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) for every row; a null text has none. The tokenizer file
    (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``) is read by each task."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(path)
        for batch in slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            tokens = [transducer.count(text) for text in texts]
            yield pa.record_batch({"doc_id": batch.column(0), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array([n > limit for n in tokens], pa.bool_())})

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
