"""Token ids as binary shards with keyed access.

A store holds these below one folder:

``shards/00017.ids``
    raw little-endian unsigned ids of consecutive documents, nothing else: two bytes each
    if all ids of the tokenizer fit, else four.
    Documents lie in ascending key order within a shard and across shards.

``documents``
    a Parquet table of the keys with their places, which also tells the shards' sizes and
    the ids' width.

``index/00003.idx``
    a minimal perfect hash of the keys that fall into this part (by key hash),
    with each key's fingerprint, shard, offset and length.

A lookup hashes the key to its index part, finds its slot in a few bit probes,
compares the stored fingerprint and reads one range of one shard: constant time,
however many documents the store has.  Keys may be of any type that Spark hashes;
NULL is a key like others, and rows that repeat a key are all found under it.

Tasks write below a name of their own and rename at the end, so a repeated or
speculative task leaves the same file.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm.byte_bpe import byte_characters
from pitchlake.llm.word_cache import PieceCache

#: White space in every definition; what lies between never joins into one token.
BLANKS = re.compile(r"[^ \t\n\r]+")
#: The first character after the Latin letters of Unicode's first blocks.
AFTER_LATIN = "\u0250"
SLOTS_PER_KEY = 2


class WordTokenizer:
    """A byte-level tokenizer that drops white space and never merges across it."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = id_width(self.tokenizer.get_vocab_size())
        self.characters = byte_characters()
        self.words = PieceCache(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        if max(word) < AFTER_LATIN:  # Latin letters need no normalising but lower case
            if word[-1] in ",." and word[:-1].isalpha():
                return self.words[word[:-1]] + self.words[word[-1]]
            if word.isalpha():
                small = word.lower()
                if small != word:
                    return self.words[small]
                return self.pack([t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.characters))])
        return self.pack(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def pack(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, BLANKS.findall(text)))


def id_width(vocabulary: int) -> int:
    return 2 if vocabulary <= 1 << 16 else 4


@lru_cache(maxsize=2)
def _loaded(name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(name))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _put(folder: str, name: str, chunks: Iterator[bytes]) -> None:
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    own = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(own, f"{root}/{name}")


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes the texts (NULL: empty), ends each with ``end_id`` and writes the shards.

    Returns the table (id, shard, start, n, width): where each document's ids lie within its shard."""
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, places, start = TaskContext.get().partitionId(), [], 0
        tokenizer = _loaded(name)
        encode, width, end = tokenizer.encode, tokenizer.width, tokenizer.pack([end_id])

        def chunks() -> Iterator[bytes]:
            nonlocal start
            for part in parts:
                ids, sizes = part["id"], []
                for text in part["text"]:
                    encoded = encode(text.as_py() or "") + end
                    sizes.append(len(encoded) // width)
                    yield encoded
                n = np.array(sizes, dtype=np.int64)
                places.append((ids, start + np.cumsum(n) - n, n))
                start += int(n.sum())

        _put(f"{folder}/shards", f"{shard:05d}.ids", chunks())
        for ids, starts, n in places:
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.full(len(ids), shard, np.int32)), pa.array(starts), pa.array(n), pa.array(np.full(len(ids), width, np.int32))], ["id", "shard", "start", "n", "width"])

    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(run, f"id {kind}, shard int, start long, n long, width int").write.parquet(f"{folder}/documents")
    return docs.sparkSession.read.parquet(f"{folder}/documents")


def _mix(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """A further hash of the keys' two hashes for each level."""
    x = a + np.uint64(level * 0x9E3779B97F4A7C15 & (2**64 - 1)) * (b | np.uint64(1))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class PerfectHash:
    """Maps each of n distinct keys to its own slot below n.

    Keys that are alone at their position of a level's bit array stay there; the others
    go on to the next level.  A key's slot is the number of set bits before its own."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.r_[0, np.cumsum(bits, dtype=np.int64)]
        self.starts = np.r_[0, np.cumsum(sizes)]

    @classmethod
    def of(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        sizes, bits, level = [], [], 0
        while a.size:
            size = SLOTS_PER_KEY * a.size + 1
            at = (_mix(a, b, level) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            bits.append(alone)
            a, b, level = a[~alone[at]], b[~alone[at]], level + 1
        return cls(np.array(sizes, np.int64), np.concatenate(bits) if bits else np.empty(0, bool))

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Slots of the keys; -1 where no level knows the key."""
        found, left = np.full(a.size, -1, np.int64), np.arange(a.size)
        for level, (size, start) in enumerate(zip(self.sizes, self.starts)):
            at = start + (_mix(a[left], b[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            found[left[hit]] = self.before[at[hit]]
            left = left[~hit]
        return found


def _hashes(key: Column, parts: int) -> list[Column]:
    a, b = F.xxhash64(key), F.xxhash64(F.lit(7), key)
    return [F.pmod(a, F.lit(parts)).cast("int").alias("part"), a.alias("a"), b.alias("b")]


PLACE = np.dtype([("shard", "<i4"), ("start", "<i8"), ("n", "<i8")])


def _index_bytes(a: np.ndarray, b: np.ndarray, places: np.ndarray) -> Iterator[bytes]:
    order = np.lexsort((places["start"], places["shard"], b, a))
    a, b, places = a[order], b[order], places[order]
    first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[: a.size]
    mph = PerfectHash.of(a[first], b[first])
    slots = mph.slots(a[first], b[first])
    rank = np.argsort(slots)
    copies = np.diff(np.r_[first, a.size])[rank]
    rows = np.concatenate([np.arange(s, s + n) for s, n in zip(first[rank], copies)]) if a.size else first
    yield np.array([mph.sizes.size, mph.bits.size, first.size, a.size], "<i8").tobytes()
    yield mph.sizes.astype("<i8").tobytes()
    yield np.packbits(mph.bits).tobytes()
    yield b[first][rank].astype("<u8").tobytes()
    yield np.cumsum(np.r_[0, copies]).astype("<i8").tobytes()
    yield places[rows].astype(PLACE).tobytes()


class IndexPart:
    """One index file: ``find`` gives the places of many keys at once."""

    def __init__(self, data: bytes):
        levels, bits, keys, rows = np.frombuffer(data, "<i8", 4)
        at = 32

        def take(kind, n):
            nonlocal at
            got = np.frombuffer(data, kind, int(n), at)
            at += got.nbytes
            return got

        sizes = take("<i8", levels)
        self.mph = PerfectHash(sizes, np.unpackbits(take(np.uint8, -(-bits // 8)))[:bits].astype(bool))
        self.fingerprints, self.starts, self.places = take("<u8", keys), take("<i8", keys + 1), take(PLACE, rows)

    def find(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which key, its place), several places where a key is repeated, none for unknown keys."""
        slots = self.mph.slots(a, b)
        known = np.flatnonzero(slots >= 0)
        known = known[self.fingerprints[slots[known]] == b[known]]
        n = self.starts[slots[known] + 1] - self.starts[slots[known]]
        which = np.repeat(known, n)
        inner = np.arange(which.size) - np.repeat(np.cumsum(n) - n, n)
        return which, self.places[np.repeat(self.starts[slots[known]], n) + inner]


def write_index(places: DataFrame, folder: str, parts: int) -> None:
    """Writes the index of the documents that ``write_shards`` returned."""
    rows = places.select(*_hashes(F.col("id"), parts), "shard", "start", "n").repartition(parts, "part").sortWithinPartitions("part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        of = {c: table[c].to_numpy() for c in table.column_names}
        for part in np.unique(of["part"]):
            mine = slice(*np.searchsorted(of["part"], [part, part + 1]))
            where = np.empty(of["n"][mine].size, PLACE)
            for c in PLACE.names:
                where[c] = of[c][mine]
            _put(f"{folder}/index", f"{part:05d}.idx", _index_bytes(of["a"][mine].view(np.uint64), of["b"][mine].view(np.uint64), where))
        yield pa.RecordBatch.from_arrays([pa.array([len(table)])], ["n"])

    rows.mapInArrow(run, "n long").agg(F.sum("n")).collect()


def index_parts(places: DataFrame, keys_per_part: int = 1_000_000) -> int:
    return max(8, -(-places.count() // keys_per_part))


def write_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes shards, document table and index of ``docs`` below the new folder ``folder``."""
    places = write_shards(docs, folder, tokenizer_path, end_id, id_col, text_col)
    write_index(places, folder, index_parts(places))


def locate(keys: DataFrame, folder: str, parts: int, id_col: str = "doc_id") -> DataFrame:
    """(id, shard, start, n) of each distinct key that the store has, through the index."""
    wanted = keys.select(F.col(id_col).alias("id")).distinct().select("id", *_hashes(F.col("id"), parts)).repartition(parts, "part").sortWithinPartitions("part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(f"{folder}/index")
        last, index = None, None
        for batch in batches:
            numbers = batch["part"].to_numpy()
            for part in np.unique(numbers):
                if part != last:
                    path = f"{root}/{part:05d}.idx"
                    there = store.get_file_info(path).type == fs.FileType.File
                    last, index = part, IndexPart(store.open_input_file(path).read()) if there else None
                if index is None:
                    continue
                low, high = np.searchsorted(numbers, [part, part + 1])
                a, b = (batch[c].to_numpy()[low:high].view(np.uint64) for c in "ab")
                which, place = index.find(a, b)
                ids = batch["id"].take(pa.array(which + low))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.ascontiguousarray(place[c])) for c in PLACE.names)], ["id", *PLACE.names])

    kind = wanted.schema["id"].dataType.simpleString()
    return wanted.mapInArrow(run, f"id {kind}, shard int, start long, n long")


def read_ids(places: DataFrame, folder: str, width: int, digest: bool = False) -> DataFrame:
    """``places`` with the ids read from the shards: ``ids`` as an array, or only
    their unsigned CRC-32 (as little-endian 32-bit integers) if ``digest``."""
    rows = places.select("id", "shard", "start", "n").repartition("shard").sortWithinPartitions("shard", "start")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(f"{folder}/shards")
        last, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, found = batch.slice(at, 1000), []
                for shard, start, n in zip(*(part[c].to_pylist() for c in PLACE.names)):
                    if shard != last:
                        last, file = shard, store.open_input_file(f"{root}/{shard:05d}.ids")
                    file.seek(width * start)
                    found.append(np.frombuffer(file.read(width * n), f"<u{width}"))
                if digest:
                    out = pa.array([zlib.crc32(f.astype("<u4")) for f in found], pa.int64())
                else:
                    out = pa.array([f.astype(np.int64) for f in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, out], [*part.schema.names, "out"])

    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"id {kind}, shard int, start long, n long, out {'long' if digest else 'array<long>'}")
    return out.withColumnRenamed("out", "ids_crc32" if digest else "ids")


def shard_starts(places: DataFrame) -> DataFrame:
    """(shard, ids before it): one row per shard, whatever the number of documents."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = places.groupBy("shard").agg(F.sum("n").alias("size"))
    return sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))


def stored_documents(keys: DataFrame, folder: str, id_col: str = "doc_id", digest: bool = False) -> DataFrame:
    """Reads documents back by key: (id, start, n_tokens, ids), or ids_crc32 for ``digest``.

    ``start`` counts the ids of all documents before it in the store.  A key that the
    store does not have gives no row, a repeated one a row for each of its documents."""
    documents = keys.sparkSession.read.parquet(f"{folder}/documents")
    places = locate(keys, folder, index_parts(documents), id_col)
    width = documents.agg(F.max("width")).first()[0] or 4
    read = read_ids(places, folder, width, digest).join(shard_starts(documents), "shard")
    return read.select("id", (F.col("start") + F.col("base")).alias("start"), F.col("n").alias("n_tokens"), "ids_crc32" if digest else "ids")
