"""Exact duplicates: every distinct text has one owner, found in compressed radix tries.

Texts meet by length and content hash.  Each task inserts whole byte strings into
a Patricia trie, whose edges hold the stretches that no other text splits; a
string's terminal node keeps the owner's row and the number of copies.  Copies
first collapse within the tasks that read them, so a text that makes up a third
of all rows reaches the second trie once per task and not once per row.

A trie that outgrows its memory spills by subtree: large branches below the beginning that
most texts share move to a temporary file in the task's own folder, later strings of
these branches follow them, and each file gets a trie of its own in the end.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrow import batches, texts

TRIE_BYTES = 192 << 20


class _Node:
    __slots__ = ("label", "branches", "value", "file")

    def __init__(self, label: bytes, value=None, file=None):
        self.label, self.branches, self.value, self.file = label, {}, value, file


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


class PatriciaTrie:
    """Byte strings with a value each; ``merge`` joins the values of equal strings."""

    def __init__(self, merge, most_bytes: int = TRIE_BYTES):
        self.merge, self.most_bytes = merge, most_bytes
        self._start(most_bytes)

    def _start(self, limit: int) -> None:
        self.root, self.limit, self.held, self.strings = _Node(b""), limit, 0, 0
        self.spilled: list[tuple[bytes, object]] = []  # beginning of the strings, and the file with the rest of each

    def insert(self, key: bytes, value) -> None:
        node, at = self.root, 0
        while at < len(key):
            branch = node.branches.get(key[at])
            if branch is None:
                branch = node.branches[key[at]] = _Node(key[at:])
                self.held += self._size(branch)
            elif branch.file:
                pickle.dump((key[at:], value), branch.file)
                return
            elif not key.startswith(branch.label, at):
                cut = _shared(branch.label, key[at : at + len(branch.label)])
                upper = node.branches[key[at]] = _Node(branch.label[:cut])
                branch.label = branch.label[cut:]
                upper.branches[branch.label[0]] = branch
                branch = upper
            node, at = branch, at + len(branch.label)
        self.strings += node.value is None
        node.value = value if node.value is None else self.merge(node.value, value)
        if self.held > self.limit and self.strings > 1:
            self._spill()

    @staticmethod
    def _size(node: _Node) -> int:
        return len(node.label) + 300

    def _spill(self) -> None:
        """Moves the largest branches of one node to a file, until half of the memory is free.

        The node is the deepest below which more than half of everything lies, so that neither
        a long shared beginning nor most of the strings are written again and again."""
        below = [self.root]
        for node in below:
            below.extend(node.branches.values())
        sizes: dict[int, int] = {}
        for node in reversed(below):
            sizes[id(node)] = self._size(node) + sum(sizes[id(b)] for b in node.branches.values())
        node, before = self.root, [b""]
        while True:
            branches = sorted((b for b in node.branches.values() if not b.file), key=lambda b: -sizes[id(b)])
            if not branches or not branches[0].branches or 2 * sizes[id(branches[0])] <= self.held:
                break
            node = branches[0]
            before.append(node.label)
        file = tempfile.TemporaryFile()
        self.spilled.append((b"".join(before), file))
        for branch in branches:
            if 2 * self.held <= self.limit:
                break
            for item in self._below(branch):
                pickle.dump(item, file)
                self.strings -= 1
            node.branches[branch.label[0]] = _Node(branch.label[:1], file=file)
            self.held -= sizes[id(branch)]
        # what cannot go, like one very long beginning, must not start this with every string
        self.limit = max(self.limit, 2 * self.held)

    @staticmethod
    def _below(top: _Node) -> Iterator[tuple[bytes, object]]:
        stack = [(b"", top)]
        while stack:
            before, node = stack.pop()
            key = before + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend((key, n) for n in node.branches.values())

    def items(self) -> Iterator[tuple[bytes, object]]:
        """Every string once with its value; empties the trie."""
        yield from self._below(self.root)
        waiting = self.spilled
        while waiting:
            before, file = waiting.pop()
            self._start(self.most_bytes)
            file.seek(0)
            with file:
                while True:
                    try:
                        self.insert(*pickle.load(file))
                    except EOFError:
                        break
            for key, value in self._below(self.root):
                yield before + key, value
            waiting += [(before + more, deeper) for more, deeper in self.spilled]
        self._start(self.most_bytes)


def _better(largest: bool):
    """Joins two owners (id, other columns, copies): the preferred id stays, and counts add up.

    NULL ids come last; equal ids are told apart by the other columns."""

    def rank(owner):
        key = (owner[0] is None, owner[0])
        return key if not largest else (owner[0] is not None, owner[0])

    def merge(a, b):
        ra, rb = rank(a), rank(b)
        if ra == rb:
            first = a if repr(a[1]) <= repr(b[1]) else b
        else:
            first = (a if ra > rb else b) if largest else (a if ra < rb else b)
        return first[0], first[1], a[2] + b[2]

    return merge


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", copies_col: str | None = None) -> DataFrame:
    """One row of ``docs`` for each distinct text, whole, with its number of copies in ``copies_col``, if named.

    ``keep`` says whether the smallest or the largest id owns a text; NULL ids come last.  NULL
    counts as the empty text, but stays NULL.  Rows that are equal in every column are copies
    too: one stays.  Other columns may have any names; one named as ``copies_col`` is replaced."""
    rest = [c for c in docs.columns if c not in (id_col, text_col)]
    packed = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.struct(F.col(text_col).isNull().alias("no_text"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(rest))).alias("rest"),
        F.lit(1).cast("long").alias("copies"),
    )
    schema, merge = packed.schema, _better(keep == "largest")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind = PatriciaTrie(merge), None
        for part in parts:
            kind = part.schema
            for key, *owner in zip(texts(part["text"]), *(part[c].to_pylist() for c in ("id", "rest", "copies"))):
                trie.insert(key, tuple(owner))
        if kind:
            yield from batches(((i, key, rest_, n) for key, (i, rest_, n) in trie.items()), kind)

    owners = (
        packed.mapInArrow(run, schema)
        .repartition(F.length("text"), F.xxhash64("text"))
        .mapInArrow(run, schema)
    )
    back = {id_col: F.col("id"), text_col: F.when(~F.col("rest.no_text"), F.col("text"))}
    back |= {c: F.col(f"rest.c{i}") for i, c in enumerate(rest)}
    counted = [F.col("copies").alias(copies_col)] if copies_col else []
    return owners.select(*(back[c].alias(c) for c in docs.columns if c != copies_col), *counted)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    The owner's row has ``kept`` true; if the owner's id is repeated with the same
    text, one of these rows has it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    owners = text_owners(docs.select(id_col, text_col), id_col, text_col, keep, "group_size")
    owners = owners.select(F.sha2(text, 256).alias("text_sha256"), F.col(id_col).alias("keep_id"), "group_size")
    rows = docs.groupBy(F.sha2(text, 256).alias("text_sha256"), F.col(id_col).alias("id")).agg(F.count("*").alias("n"))
    return rows.join(owners, "text_sha256").select(
        "id",
        "keep_id",
        "group_size",
        (F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).alias("copy"),
        "text_sha256",
    ).select("id", "keep_id", "group_size", (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256")
