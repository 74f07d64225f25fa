"""Words of texts as hashes, and a filter of bounded size that tells which hashes may occur in a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Lower-cases A-Z and makes every other ASCII character but digits and a-z a space.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_blocks(text: bytes, block: int = 1 << 22) -> Iterator[list[bytes]]:
    """The text's words, in order, in blocks of bounded size that cut no word."""
    cut = b""
    for at in range(0, len(text), block):
        part = cut + text[at : at + block].translate(LETTERS)
        words = part.split()
        cut = words.pop() if at + block < len(text) and words and part[-1:] != b" " else b""
        yield words


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def hash_filter(hashes: DataFrame, column: str, most_bits: int = 27) -> np.ndarray:
    """A bitmap with a bit for every hash in the column, for :func:`may_occur`.

    It has about 256 bits for each row, but never more than 2**``most_bits`` (16 MB): a
    longer table only lets more other hashes through."""
    bits = min(most_bits, max(10, (256 * hashes.count()).bit_length()))
    place = F.shiftrightunsigned(F.col(column), 64 - bits)
    rows = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
    masks = rows.agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("mask"))
    found, out = masks.toArrow(), np.zeros(1 << (bits - 6), np.uint64)
    out[found["at"].to_numpy()] = found["mask"].to_numpy().astype(np.int64).view(np.uint64)
    return out


def may_occur(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter's table; none that is there is missed."""
    place = hashes >> np.uint64(64 - 6 - (filter_.size.bit_length() - 1))
    return (filter_[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
