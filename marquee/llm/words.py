"""Words and word hashes of whole texts, mostly for code that runs inside tasks.

Texts are handled as UTF-8 bytes: ``bytes.lower`` changes A-Z alone and
``bytes.split`` cuts at the six ASCII white-space characters alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters and digits of ASCII (upper case lowered) and every byte of other characters; the rest separates words.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def plain(text: bytes) -> bytes:
    """The text lower-cased, with every sign that is no letter or digit turned into a space."""
    return text.translate(_PLAIN)


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as bytes; null counts as an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so that what a task derives from the
    texts in hand stays small too."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def portions(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of a part take about ``size`` bytes,
    or more only where a single text does."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(lengths) // size
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else []
        for start, end in zip(starts, np.append(starts[1:], len(part))):
            yield batch.slice(start, end - start)


# A word's hash is the sum of its bytes' numbers, each times a power that tells its place. White space counts nothing.
_SPACES = b"\t\n\v\f\r "
_BYTE = np.array([0 if b in _SPACES else xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_POWER = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1 << 18


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """64-bit hashes of the words of each text, its parts between ASCII white space."""
    whole = b" ".join(texts) + b" "
    starts, sums, done = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while done < len(whole):  # so many bytes at a time, up to a space
        end = whole.find(b" ", min(done + _AT_ONCE, len(whole) - 1)) + 1
        values = _BYTE[np.frombuffer(whole, np.uint8, end - done, done)]
        in_word = values != 0
        start = np.flatnonzero(in_word & ~np.concatenate([[False], in_word[:-1]]))
        if len(start):
            length = np.diff(np.append(start, len(values)))
            powers = np.cumprod(np.full(length.max(), _POWER))
            place = np.arange(start[0], len(values)) - np.repeat(start, length)
            sums.append(np.add.reduceat(values[start[0]:] * powers[place], start - start[0]))
            starts.append(start + done)
        done = end
    total = mixed(np.concatenate(sums))
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(total, np.searchsorted(np.concatenate(starts), ends[:-1])) if texts else []


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for every run of ``length`` consecutive word hashes."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * _POWER + words[offset:offset + count]
    return mixed(total)


BITMAP_BITS = 27


def hash_bitmap(hashed: DataFrame, column: str) -> bytes:
    """A bitmap over the 64-bit hashes in a column: 16 MB, however many there are.
    It never misses one; others pass if they share a bit."""
    bit = f"shiftrightunsigned({column}, {64 - BITMAP_BITS})"
    cells = (hashed.groupBy(F.expr(f"shiftright({bit}, 6)").alias("cell"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({bit} & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.tobytes()


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes pass the bitmap, read as 64-bit cells."""
    bit = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
