"""Removes passages that an earlier document already has, byte for byte.

A byte goes if a string of ``length`` bytes that covers it also starts in a document
with a smaller id.  Every such string is looked up, without sorting all suffixes:

1.  Each window of ``length`` bytes names one of its 16-byte strings, the one with the
    least hash, as its anchor.  Equal windows name equal anchors, and neighbouring windows
    mostly share theirs, so a text falls into spans of windows with one anchor each.
2.  Spans meet by anchor.  Where the same span occurs in several documents, all its
    windows are repeated in all of them but the first.
3.  Where different spans share an anchor (at the ends of repeated passages), the first
    document of each sends the span's bytes, and its windows are compared one by one.

Spans travel as packed arrays, one row per bucket of anchors and part of the input.
Within a part, copies of a span are settled at once, so a text that makes up a third of
all rows does not pile up in one bucket.

A passage that very many documents have with other text around it gives its last anchors a
different span in each of them.  A sample of the documents finds such anchors beforehand.
Their spans are cut into single windows, which meet by their own hash instead of the
anchor's, and so spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.arrow import texts
from pitchlake.llm.words import hash_filter, may_occur
from pitchlake.session import written_table

ANCHOR = 16
#: What is kept of a hash on its way: 48 bits of the anchor's and 48 of the span's.
SPAN = np.dtype([("anchor", "V6"), ("span", "V6"), ("id", "<i8"), ("text_key", "<u4"), ("at", "<i4"), ("n", "<i4"), ("known", "?")])
LOW_HALF = np.uint64(0xFFFFFFFF)


def _mix(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    h = (h ^ x) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    out = np.empty(len(data) - 7, "<u8")
    for first in range(8):
        out[first::8] = np.frombuffer(data, "<u8", (len(data) - first) // 8, first)
    return out


def _window_hashes(eights: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    h = np.full(at.size, length, np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        h = _mix(h, eights[at + step])
    return h


def text_spans(parts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Spans of all texts: hash of the anchor, hash of the span, text number, first
    window's position in its text, and number of windows.  None crosses texts."""
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    starts, total = ends - sizes, int(ends[-1])
    eights = _eights(b"".join(parts) + bytes(length + 8))
    anchors = _mix(_mix(np.full(total, 7, np.uint64), eights[:total]), eights[ANCHOR - 8 : total + ANCHOR - 8])
    # hash above, position below: the least of a window is its anchor, the first if several are equal
    least, have, width = (anchors & ~LOW_HALF) | np.arange(total, dtype=np.uint64), 1, length - ANCHOR + 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[: least.size - step], least[step:]) if least.size > step else least[:0]
        have += step
    named = (least & LOW_HALF).astype(np.int64)
    del least
    long = sizes >= length
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts[long], 1)
    np.add.at(change, ends[long] - length + 1, -1)
    inside = np.cumsum(change)[: named.size] > 0
    del change
    # a text's last window and the next one's first differ in their text, whatever they name
    new = np.ones(named.size, bool)
    new[1:] = (named[1:] != named[:-1]) | ~inside[:-1]
    new[starts[(starts < named.size) & long]] = True
    first = np.flatnonzero(new & inside)
    closes = np.ones(named.size, bool)
    closes[:-1] = new[1:] | ~inside[1:]
    last = np.flatnonzero(closes & inside)
    span = _mix((last - first).astype(np.uint64), _window_hashes(eights, first, length))
    span = _mix(span, _window_hashes(eights, last, length))
    text = np.searchsorted(ends, first, side="right")
    return anchors[named[first]], span, text, first - starts[text], last - first + 1


def _six(h: np.ndarray) -> np.ndarray:
    return h.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].copy().view("V6").ravel()


def _number(six: np.ndarray) -> np.ndarray:
    out = np.zeros((six.size, 8), np.uint8)
    out[:, :6] = np.ascontiguousarray(six).view(np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _packed(rows: np.ndarray) -> bytes:
    """Spans byte by byte instead of row by row: ids and positions then compress well."""
    return np.frombuffer(rows.tobytes(), np.uint8).reshape(-1, SPAN.itemsize).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(np.frombuffer(data, np.uint8).reshape(SPAN.itemsize, -1).T.tobytes(), SPAN)


def _firsts(anchor: np.ndarray, span: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by anchor, span and id; where spans begin in it; and each row's least id of its span."""
    order = np.lexsort((ids, span, anchor))
    a, s = anchor[order], span[order]
    begins = np.ones(order.size, bool)
    begins[1:] = (a[1:] != a[:-1]) | (s[1:] != s[:-1])
    return order, begins, ids[order][np.flatnonzero(begins)][np.cumsum(begins) - 1]


def _parts(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """Ids and texts, in parts of about ``part_bytes``."""
    ids, parts, size = [], [], 0
    for batch in batches:
        for i, text in zip(batch["id"].to_pylist(), texts(batch["text"])):
            ids.append(i)
            parts.append(text)
            size += len(text)
            if size >= part_bytes:
                yield ids, parts
                ids, parts, size = [], [], 0
    if size:
        yield ids, parts


def _spread(anchor: np.ndarray) -> np.ndarray:
    """Anchors have the least hashes of their windows; this makes them differ in their first bits too."""
    return _mix(anchor, np.uint64(3))


def frequent_anchors(rows: DataFrame, length: int, bucket_bytes: int, part_bytes: int = 1 << 20) -> np.ndarray:
    """A filter (of 16 MB at most) of the anchors whose spans would fill more than a 64th of a bucket.

    They are counted in a sample of the documents.  The filter may name others too: that only
    cuts more spans than it needs to, and everywhere the same ones."""
    # neighbouring windows share an anchor over half the possible distance on average
    most = max(1, 2 * bucket_bytes // (length - ANCHOR + 2) // 64)
    one_in = max(1, most // 200)  # so an anchor at the limit comes about 200 times in the sample

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in _parts(batches, part_bytes):
            anchor, span, *_ = text_spans(parts, length)
            # copies of a span are settled within their part, so they count once
            different = np.unique(np.stack([anchor, span]), axis=1)[0] if anchor.size else anchor
            anchors, n = np.unique(different, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(_spread(anchors).view(np.int64)), pa.array(n)], ["anchor", "n"])

    sample = rows if one_in == 1 else rows.sample(1 / one_in, seed=1)
    counts = sample.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return hash_filter(written_table(counts.where(F.col("n") > most // one_in).select("anchor"), "frequent-anchors"), "anchor")


def _single_windows(parts: list[bytes], spans: tuple[np.ndarray, ...], frequent: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The spans, those of frequent anchors cut into windows that are their own anchors."""
    anchor, span, text, at, n = spans
    hot = may_occur(frequent, _spread(anchor))
    if not hot.any():
        return spans
    many = n[hot]
    own_text = np.repeat(text[hot], many)
    own_at = np.repeat(at[hot], many) + np.arange(own_text.size) - np.repeat(np.cumsum(many) - many, many)
    sizes = np.array([len(p) for p in parts])
    hashes = _window_hashes(_eights(b"".join(parts) + bytes(8)), (np.cumsum(sizes) - sizes)[own_text] + own_at, length)
    # the anchor's hash has to differ from other anchors' only by chance, as theirs do
    own = (_mix(hashes, np.uint64(length)), hashes, own_text, own_at, np.ones(own_at.size, n.dtype))
    return tuple(np.concatenate([a[~hot], b]) for a, b in zip(spans, own))


def _joined(known: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Settled spans with those that follow each other in a text made one; their hashes are not needed any more."""
    order = np.lexsort((known["at"], text))
    known, text = known[order], text[order]
    ends = known["at"] + known["n"]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (known["at"][1:] != ends[:-1])][: known.size])
    out = known[new]
    if out.size:
        out["n"] = np.add.reduceat(known["n"], new)
        out["anchor"] = out["span"] = np.zeros(1, "V6")
    return out


def _send_spans(rows: DataFrame, buckets: int, length: int, frequent: np.ndarray, part_bytes: int = 1 << 20) -> DataFrame:
    """(bucket, spans): packed spans of every part of the input, by anchor."""
    sent = rows.sparkSession.sparkContext.broadcast(frequent)  # 16 MB at most

    def pack(ids: list[int], parts: list[bytes]) -> pa.RecordBatch:
        anchor, span, text, at, n = _single_windows(parts, text_spans(parts, length), sent.value, length)
        out = np.empty(anchor.size, SPAN)
        out["anchor"], out["span"], out["at"], out["n"] = _six(anchor), _six(span), at, n
        out["id"], out["text_key"] = np.array(ids)[text], np.array([crc32(p) for p in parts], "<u4")[text]
        order, _, least = _firsts(anchor, span, out["id"])
        out["known"][order] = out["id"][order] > least
        known = out["known"]
        bucket = ((anchor[~known] >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
        settled = _joined(out[known], text[known])
        # settled spans only pass through, so they may go anywhere
        bucket = np.concatenate([bucket, (settled["text_key"] % np.uint64(buckets)).astype(np.int32)])
        out = np.concatenate([out[~known], settled])
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
        packed = [_packed(out[o]) for o in np.split(order, cuts[1:])] if order.size else []
        return pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts]), pa.array(packed, pa.binary())], ["bucket", "spans"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, parts in _parts(batches, part_bytes):
            yield pack(ids, parts)

    return rows.mapInArrow(run, "bucket int, spans binary")


PLACE = "id long, text_key long, at int, n int, bucket int"


def _places(ids, keys, at, n, bucket) -> pa.RecordBatch:
    columns = [ids.astype(np.int64), keys.astype(np.int64), at.astype(np.int32), n.astype(np.int32), bucket.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "text_key", "at", "n", "bucket"])


def _compare_spans(spans: DataFrame) -> DataFrame:
    """Windows found repeated (bucket -1), and spans to compare window by window (their bucket)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            for bucket, packed in zip(batch["bucket"].to_pylist(), batch["spans"].to_pylist()):
                if bucket != last and held:
                    yield compare(held, last)
                    held = []
                held.append(packed)
                last = bucket
        if held:
            yield compare(held, last)

    def compare(held: list[bytes], bucket: int) -> pa.RecordBatch:
        rows = np.concatenate([_unpacked(h) for h in held])
        held.clear()
        known, rows = rows[rows["known"]], rows[~rows["known"]]
        anchor = _number(rows["anchor"])
        order, begins, least = _firsts(anchor, _number(rows["span"]), rows["id"])
        rows, anchor = rows[order], anchor[order]
        repeated = rows["id"] > least
        # different spans of one anchor: the first document of each has to show its bytes
        new = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] + np.uint64(1)))
        kinds = np.add.reduceat(begins.astype(np.int64), new) if new.size else new
        unclear = ~repeated & (np.repeat(kinds, np.diff(np.r_[new, anchor.size])) > 1)
        out = np.concatenate([known, rows[repeated], rows[unclear]])
        where = np.full(out.size, -1)
        where[out.size - int(unclear.sum()) :] = bucket
        return _places(out["id"], out["text_key"], out["at"], out["n"], where)

    return spans.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, PLACE)


def _by_document(places: DataFrame) -> DataFrame:
    return places.groupBy("id", "text_key").agg(F.collect_list(F.struct("at", "n", "bucket")).alias("places"))


def _compare_windows(shown: DataFrame, length: int) -> DataFrame:
    """Windows that also occur in a smaller document's span of the same bucket."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, key, text, places in zip(batch["id"].to_pylist(), batch["text_key"].to_pylist(), texts(batch["text"]), batch["places"].to_pylist()):
                rows += [(p["bucket"], i, key, p["at"], text[p["at"] : p["at"] + p["n"] + length - 1]) for p in places or ()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "id", "text_key", "at", "bytes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), buckets.size]
            for low, high in zip(cuts, cuts[1:]):
                if high > low:
                    if held and buckets[low] != last:
                        yield compare(pa.Table.from_batches(held))
                        held = []
                    held.append(batch.slice(low, high - low))
                    last = buckets[low]
        if held:
            yield compare(pa.Table.from_batches(held))

    def compare(rows: pa.Table) -> pa.RecordBatch:
        parts = rows["bytes"].to_pylist()
        sizes = np.array([len(p) for p in parts])
        windows = sizes - length + 1
        row = np.repeat(np.arange(sizes.size), windows)
        inner = np.arange(row.size) - np.repeat(np.cumsum(windows) - windows, windows)
        hashes = _window_hashes(_eights(b"".join(parts) + bytes(8)), (np.cumsum(sizes) - sizes)[row] + inner, length)
        ids = rows["id"].to_numpy()[row]
        order, _, least = _firsts(hashes, np.zeros(hashes.size, np.uint8), ids)
        hit = np.sort(order[ids[order] > least])
        at = rows["at"].to_numpy()[row[hit]] + inner[hit]
        begins = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)][: hit.size])
        n = np.diff(np.r_[begins, hit.size])
        pick = row[hit[begins]]
        return _places(rows["id"].to_numpy()[pick], rows["text_key"].to_numpy()[pick], at[begins], n, np.full(n.size, -1))

    sent = shown.mapInArrow(show, "bucket int, id long, text_key long, at int, bytes binary")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, PLACE)


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """Applies each document's places: its size, the removed runs and the bytes that stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                rows, runs, kept, hashes = batch.slice(low, 1000), [], [], []
                for text, places in zip(texts(rows["text"]), rows["places"].to_pylist()):
                    found: list[list[int]] = []
                    for at, n in sorted((p["at"], p["n"]) for p in places or ()):
                        if found and at <= found[-1][1]:
                            found[-1][1] = max(found[-1][1], at + n + length - 1)
                        else:
                            found.append([at, at + n + length - 1])
                    edges = [0, *(x for r in found for x in r), len(text)]
                    rest = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    runs.append([{"start": a, "end": b} for a, b in found])
                    kept.append(rest)
                    hashes.append(sha256(rest).hexdigest())
                sizes = pa.array([len(t) for t in texts(rows["text"])], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], sizes, pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()), pa.array(hashes)],
                    ["id", "n_bytes", "removed", "kept", "kept_sha256"],
                )

    return docs.mapInArrow(run, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, kept_sha256 string")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, bucket_bytes: int = 8 << 20) -> DataFrame:
    """(id, n_bytes, removed, kept, kept_sha256): one row per row of ``docs``.

    ``removed`` lists the maximal runs of bytes that went, judged on the whole input;
    ``kept`` is what stays and may end within a character.  NULL texts are empty.  Rows
    that repeat an id never remove each other's bytes, and rows without an id neither
    lose nor claim any.  Ids are whole numbers, and ``length`` is at least 24."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = rows.where(F.col("id").isNotNull())
    spans = _send_spans(known, max(8, -(-total // bucket_bytes)), length, frequent_anchors(known, length, bucket_bytes))
    places = written_table(_compare_spans(spans), "repeated-spans")
    keyed = rows.select("id", F.crc32(F.col("text").cast("binary")).alias("text_key"), "text")
    # a left join like the last one, so that both read the texts from one shuffle
    shown = keyed.join(_by_document(places.where("bucket >= 0")), ["id", "text_key"], "left")
    repeated = places.where("bucket < 0").unionByName(_compare_windows(shown, length))
    return _cut(keyed.join(_by_document(repeated), ["id", "text_key"], "left"), length)
