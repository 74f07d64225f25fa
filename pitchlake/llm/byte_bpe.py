"""Byte-level BPE: text to token ids and back, without loss.

The vocabulary is a rank file (one base64 token and its rank per line).  Bytes are
mapped to printable characters, as the ``tokenizers`` library's BPE model works on
characters; its merges are recovered from the ranks.  Each match of the split
pattern is encoded separately.  Texts repeat their words, so tasks look up
whole words first and only encode the ones they have not met.

Decoding reverses the byte table.  A token may hold part of a character: bytes are
joined before anything is read as text, so split characters come back whole.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import models

from pitchlake.llm.word_cache import PieceCache

INTS = ArrayType(IntegerType())
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cuts a text at white space, where the split pattern always cuts as well.
WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Characters that Python's white space has and the pattern's has not.
ODD_SPACE = re.compile("[\x1c-\x1f]")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def _merged_from(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts whose merge makes ``token``: what merging by rank leaves before the last step."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], 1 << 60))
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


class ByteBpe:
    def __init__(self, data: bytes):
        ranks = read_ranks(data)
        self.table = byte_characters()
        named = {t: t.decode("latin-1").translate(self.table) for t in ranks}
        merges = [tuple(named[p] for p in _merged_from(t, ranks)) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        self.model = models.BPE({named[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
        self.pattern = regex.compile(SPLIT)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lookup = pa.array(self.tokens, pa.large_binary())
        self.words = PieceCache(self._encode_piece)

    def _encode_piece(self, text: str) -> bytes:
        word = text[1:] if text[0] == " " else text
        if word[-1:] in {",", "."} and word[:-1].isalpha():  # two matches, each of which is common
            return self.words[text[:-1]] + self.words[text[-1]]
        found = [text] if word.isalpha() else self.pattern.findall(text)
        ids = [t.id for p in found for t in self.model.tokenize(p.encode().decode("latin-1").translate(self.table))]
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if ODD_SPACE.search(text):
            return self._encode_piece(text)
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of every list of ids (NULL: none).

        Looking all ids up at once lays their bytes end to end; lists only set where to cut."""
        found = self.lookup.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        _, ends, data = found.buffers()
        cuts = np.frombuffer(ends, np.int64)[found.offset :][np.cumsum([0, *sizes])]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts), data]).cast(pa.binary())

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends in the text's UTF-8 bytes."""
        return np.cumsum([len(self.tokens[i]) for i in ids], dtype=np.int64)


@lru_cache(maxsize=2)
def _loaded(name: str) -> ByteBpe:
    with open(SparkFiles.get(name), "rb") as f:
        return ByteBpe(f.read())


def _shipped(docs: DataFrame, ranks_path: str) -> str:
    """Sends the rank file to every executor and returns its name there."""
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rpartition("/")[2]


def _lists(parts: list[bytes], kind: str = "<i4") -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype=kind)))


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids", offsets_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of its text (NULL: no ids) in place of the text.

    ``offsets_col`` adds, for each token, the byte of the text at which it ends.
    A column that already has the new column's name is replaced."""
    name = _shipped(docs, ranks_path)
    rest = [c for c in docs.columns if c not in (text_col, ids_col, offsets_col)]
    packed = docs.select(F.struct(*rest or [F.lit(0).alias("none")]).alias("rest"), F.col(text_col).alias("text"))
    schema = StructType([packed.schema["rest"], StructField("ids", INTS), StructField("ends", INTS)])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                ids = [bpe.encode(t) if t else b"" for t in rows["text"].to_pylist()]
                ends = ids if not offsets_col else [bpe.offsets(np.frombuffer(i, "<i4")).astype("<i4").tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays([rows["rest"], _lists(ids), _lists(ends if offsets_col else [b""] * len(ids))], ["rest", "ids", "ends"])

    out = packed.mapInArrow(run, schema)
    made = {ids_col: F.col("ids")} | ({offsets_col: F.col("ends")} if offsets_col else {})
    return out.select(*(F.col("rest")[c].alias(c) for c in rest), *(v.alias(k) for k, v in made.items()))


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in a further column (NULL: none)."""
    name = _shipped(encoded, ranks_path)
    rest = [c for c in encoded.columns if c != bytes_col]
    packed = encoded.select(F.struct(*rest).alias("rest"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for part in parts:
            for at in range(0, part.num_rows, 1000):
                rows = part.slice(at, 1000)
                ids = rows["rest"].field(rest.index(ids_col))
                yield pa.RecordBatch.from_arrays([rows["rest"], bpe.decode(ids)], ["rest", "decoded"])

    out = packed.mapInArrow(run, StructType([*packed.schema, StructField("decoded", BinaryType())]))
    return out.select(*(F.col("rest")[c].alias(c) for c in rest), F.col("decoded").alias(bytes_col))
