"""Near duplicates by SimHash: fingerprints a few bits apart belong together.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Two documents link when their fingerprints
differ in at most ``max_bits`` bits, and linked documents form components.

Pairs are found without comparing everything with everything.  Equal
fingerprints are collapsed first.  The 64 bits are cut into ``max_bits + 2``
blocks; fingerprints within ``max_bits`` bits agree on at least two whole
blocks, so each fingerprint is filed under every pair of its blocks.  Within a
file, a pivot table decides: the distances of every fingerprint to a set of
reference fingerprints are computed once, and by the triangle inequality a pair
whose distances to any reference differ by more than ``max_bits`` cannot be
close.  The survivors are verified bit by bit.  No close pair is lost.

In a file with many fingerprints (a large group of near copies) links are found
by a sweep: what one member reaches leaves the search, so such a file gives fewer
links than members and its members still end up connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchlake.llm.arrow import texts
from pitchlake.operators.components import connected_components
from pitchlake.session import written_table

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
SMALL_FILE = 24


def text_fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """The SimHash of one UTF-8 text; 0 if it has no words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        part = words[at : at + (1 << 16) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [part]
        hashes = np.array([xxh64_intdigest(s, seed) for s in map(b" ".join, shingles)], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fingerprint): one row per row of ``docs``; a NULL text counts as empty."""
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [text_fingerprint(t, shingle_words) for t in texts(part["text"])]
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["id", "fingerprint"])

    return out.mapInArrow(run, f"id {out.schema['id'].dataType.simpleString()}, fingerprint long")


def _file_keys(fingerprint: Column, max_bits: int) -> Column:
    """A key for every pair of blocks, of which close fingerprints share at least one."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    block = [F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i * n + j), block[i], block[j]) for i, j in combinations(range(n), 2)))


def _pivot_table(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)


def _close(prints: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of the pairs (i, j) are close: pivot distances first, then the bits."""
    left = np.arange(i.size)
    for distance in table:
        left = left[np.abs(distance[i[left]] - distance[j[left]]) <= max_bits]
    return left[np.bitwise_count(prints[i[left]] ^ prints[j[left]]) <= max_bits]


def _sweep(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the members of one large file as all its close pairs would."""
    table, rest, queue = _pivot_table(prints), np.arange(prints.size), []
    while rest.size:
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = _close(prints, table, np.full(rest.size, at), rest, max_bits)
        if near.size:
            found = rest[near]
            queue.extend(found)
            rest = np.delete(rest, near)
            yield np.full(found.size, at), found


def _links_in_files(files: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, j) between rows sorted by file."""
    starts = np.flatnonzero(np.r_[True, files[1:] != files[:-1]])
    sizes = np.diff(np.r_[starts, files.size])
    table, found = _pivot_table(prints), []
    end = np.repeat(starts + sizes, sizes)
    small = np.flatnonzero(np.repeat(sizes <= SMALL_FILE, sizes))
    for step in range(1, SMALL_FILE):
        small = small[small + step < end[small]]
        if not small.size:
            break
        near = small[_close(prints, table, small, small + step, max_bits)]
        found.append((near, near + step))
    for start, size in zip(starts[sizes > SMALL_FILE], sizes[sizes > SMALL_FILE]):
        found += [(start + i, start + j) for i, j in _sweep(prints[start : start + size], max_bits)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def close_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links between distinct fingerprints (column ``fingerprint``) that
    connect exactly those that chains of close pairs connect."""
    files = (
        prints.select("fingerprint", F.explode(_file_keys(F.col("fingerprint"), max_bits)).alias("file"))
        .repartition("file")
        .sortWithinPartitions("file")
    )

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_file, held_print = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for part in _with_end(parts):
            file = part["file"].to_numpy() if part else None
            if part:
                held_print.append(part["fingerprint"].to_numpy().view(np.uint64))
                held_file.append(file)
                if file[0] == file[-1]:  # one file so far: more of it may follow
                    continue
            files_, prints_ = np.concatenate(held_file), np.concatenate(held_print)
            whole = files_.size if part is None else int(np.searchsorted(files_, files_[-1]))
            i, j = _links_in_files(files_[:whole], prints_[:whole], max_bits) if whole else (np.empty(0, np.int64),) * 2
            held_file, held_print = [files_[whole:]], [prints_[whole:]]
            yield pa.RecordBatch.from_arrays([pa.array(prints_[i].view(np.int64)), pa.array(prints_[j].view(np.int64))], ["a", "b"])

    return files.mapInArrow(run, "a long, b long").distinct()


def _with_end(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (p for p in parts if p.num_rows)
    yield None


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fingerprint, component): one row per row of ``docs``.

    ``component`` is the least id reachable through links, the row's own included.
    Texts without words have fingerprint 0 and link like any other.  Rows with a
    NULL id take part in links but never name a component, unless all its ids are NULL."""
    prints = written_table(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    components = connected_components(close_links(nodes, max_bits), "a", "b")
    member = nodes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    named = member.join(member.groupBy("group").agg(F.min("least").alias("component")), "group")
    return prints.join(named.select("fingerprint", "component"), "fingerprint").select("id", "fingerprint", "component")
