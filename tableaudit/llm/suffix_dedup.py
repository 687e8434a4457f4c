"""Removing passages that an earlier document has too, by suffix arrays.

Each 50-byte string that also starts in a document with a smaller id is removed. All
suffixes of a corpus can't be sorted in one place, so strings that may be equal are
brought together first:

1. Every 50-byte string names an anchor: of the 16-byte runs it holds, the one with the
   least hash. Equal strings have equal anchors, and neighbors mostly share one.
2. Anchors found in one document only are dropped, with the strings that name them.
3. The rest goes to the anchor's bucket as a segment, the stretch of text that all
   neighboring strings of one anchor cover. Equal segments are sorted once.
4. In a bucket, a suffix array puts equal strings next to each other. It is built in two
   stages: only suffixes smaller than their successor are sorted, and scans over the
   buckets of first bytes place the others. Neighbors whose common prefix has 50 bytes
   are equal strings, and their smallest document keeps them.

The number of buckets follows the session's number of shuffle partitions, so a bucket's
share of the text stays the same as both grow. Segments are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.frames import text_bytes
from tableaudit.llm.words import blocks, prefix_sums, span_hashes

LENGTH = 50
ANCHOR = 16
#: Bytes of text in one suffix array.
ARRAY_BYTES = 1 << 20
#: With fewer, a bucket's arrays would be large on small clusters.
LEAST_BUCKETS = 64


def anchors(buffer: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes, the place of its anchor; and the hashes of all 16-byte runs."""
    n = len(buffer) - ANCHOR + 1
    starts = np.arange(n)
    hashes = span_hashes(prefix_sums(buffer), starts, starts + ANCHOR)
    window = length - ANCHOR + 1
    # The least of a power of two of neighbors, then of two such stretches that overlap.
    least, place, width = hashes, starts, 1
    while True:
        step = width if 2 * width <= window else window - width
        if step == 0:
            return place, hashes
        left = least[:-step] <= least[step:]
        place = np.where(left, place[:-step], place[step:])
        least = np.where(left, least[:-step], least[step:])
        width += step


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes at least.

    The last byte must be 0 and count as smaller than all others.
    """
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.flatnonzero(text[1:] != text[:-1])
    ahead = np.searchsorted(change, np.arange(n - 1))
    smaller = np.ones(n, bool)
    inner = ahead < len(change)
    at = change[ahead[inner]]
    smaller[np.flatnonzero(inner)] = text[at] < text[at + 1]

    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    direct = np.flatnonzero(smaller)
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]

    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    first = ends - counts
    fill = first.copy()
    order = np.empty(n, np.int64)
    sorted_counts = np.bincount(text[direct], minlength=256)
    sorted_ends = np.cumsum(sorted_counts)
    for byte in range(256):
        own = sorted_counts[byte]
        order[ends[byte] - own : ends[byte]] = direct[sorted_ends[byte] - own : sorted_ends[byte]]

    def place(found: np.ndarray) -> None:
        """Append the larger suffixes that start right before ``found`` to their buckets, in this order."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        heads = text[before]
        by_head = np.argsort(heads, kind="stable")
        before, heads = before[by_head], heads[by_head]
        which, at, number = np.unique(heads, return_index=True, return_counts=True)
        for head, a, m in zip(which, at, number):
            order[fill[head] : fill[head] + m] = before[a : a + m]
            fill[head] += m

    for byte in np.flatnonzero(counts):
        done = first[byte]
        while done < fill[byte]:  # runs of one byte place suffixes into the bucket being scanned
            upto = fill[byte]
            place(order[done:upto])
            done = upto
        place(order[ends[byte] - sorted_counts[byte] : ends[byte]])
    return order


def smallest_owners(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each byte of the joined segments, the smallest owner of the string that starts there.

    ``text`` holds the segments' bytes raised by one, so that a 0 can follow each of them;
    ``sizes`` counts it. Where fewer than ``length`` bytes of the segment are left, the
    result is the largest integer.
    """
    ends = np.repeat(np.cumsum(sizes) - 1, sizes)
    order = suffix_array(text, length)
    order = order[order + length <= ends[order]]
    out = np.full(len(text), np.iinfo(np.int64).max)
    if len(order):
        strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, length)[order]).view(f"V{length}").ravel()
        new = np.concatenate(([True], strings[1:] != strings[:-1]))
        least = np.minimum.reduceat(np.repeat(owners, sizes)[order], np.flatnonzero(new))
        out[order] = least[np.cumsum(new) - 1]
    return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last string of each stretch of strings that share an anchor."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 3
    place, hashes = anchors(np.frombuffer(text, np.uint8), length)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    last = np.concatenate((first[1:], [len(place)])) - 1
    return hashes[place[first]].view(np.int64), first, last


def _packed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The distinct keys, and for each the values of every column as bytes."""
    order = np.argsort(keys, kind="stable")
    distinct, at = np.unique(keys[order], return_index=True)
    bounds = [*at.tolist(), len(keys)]
    return distinct, [[c[a:b].tobytes() for a, b in zip(bounds, bounds[1:])] for c in (c[order] for c in columns)]


def _names(hashes: np.ndarray) -> np.ndarray:
    """The upper five bytes of each anchor's hash, which tell the anchors of a bucket apart.

    Two anchors that agree in them cost a needless comparison, no wrong result.
    """
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, 3:]


def _numbers(names: list[bytes]) -> np.ndarray:
    """Packed names as integers."""
    packed = np.frombuffer(b"".join(names), np.uint8).reshape(-1, 5)
    whole = np.zeros((len(packed), 8), np.uint8)
    whole[:, :5] = packed
    return whole.view(np.int64).ravel()


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _anchor_owners(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """For each bucket, the anchors that fall into it and the documents that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_segments(t, length)[0]) for t in text_bytes(batch)]
            names = _joined(found)
            owner = np.repeat(batch.column("id").to_numpy(), [len(f) for f in found])
            bucket, (packed, owners) = _packed((names.view(np.uint64) % np.uint64(buckets)).view(np.int64), _names(names), owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.array(packed, pa.binary()), pa.array(owners, pa.binary())], names=["bucket", "anchors", "owners"]
            )

    return docs.mapInArrow(run, "bucket long, anchors binary, owners binary")


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket's anchors, those that several documents hold, by document."""
    names = _numbers(table.column("anchors").to_pylist())
    owner = np.frombuffer(b"".join(table.column("owners").to_pylist()), np.int64)
    order = np.argsort(names, kind="stable")
    names, owner = names[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    several = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first)
    chosen = np.repeat(several, np.diff(np.append(first, len(names))))
    ids, (packed,) = _packed(owner[chosen], _names(names[chosen] << 24))
    return pa.table({"id": pa.array(ids), "anchors": pa.array(packed, pa.binary())})


#: What a bucket gets of each batch: distinct segments (anchor, hash, size, text) and their places.
_SEGMENT_PARTS = ("anchor", "mark", "size", "text", "which", "id", "start")


def _shared_segments(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """The segments of shared anchors by bucket; equal ones of a block of text are sent once with all their places."""

    def packed(ids: np.ndarray, texts: list[bytes], shared: list[list[bytes]]) -> pa.RecordBatch:
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        base = 0
        for i, text, names in zip(ids, texts, shared):
            buffer = np.frombuffer(text, np.uint8)
            anchor, first, last = _segments(text, length)
            chosen = np.isin(_numbers([_names(anchor).tobytes()]), _numbers(names))
            anchor, first, size = anchor[chosen], first[chosen], (last - first)[chosen] + length
            mark = span_hashes(prefix_sums(buffer), first, first + size).view(np.int64)
            for column, values in zip(columns, (anchor, mark, size, first, np.full(len(first), i))):
                column.append(values)
            columns[3][-1] = first + base  # places in the joined texts, until documents are told apart below
            base += len(text)
        anchor, mark, size, place, owner = (_joined(c) for c in columns)
        begins = np.repeat(np.cumsum([0, *map(len, texts)])[:-1], [len(c) for c in columns[0]])
        bucket = (anchor.view(np.uint64) % np.uint64(buckets)).view(np.int64)
        order = np.lexsort((mark, bucket))
        new = np.concatenate(([True], (mark[order][1:] != mark[order][:-1]) | (bucket[order][1:] != bucket[order][:-1])))[: len(order)]
        one, which = order[new], np.cumsum(new) - 1
        text = np.frombuffer(b"".join(texts), np.uint8)[_ranges(place[one], size[one])]
        found, at = np.unique(bucket[order], return_index=True)
        rows = [*at.tolist(), len(order)]
        firsts = [int(which[a]) for a in at] + [len(one)]
        ends = np.concatenate(([0], np.cumsum(size[one])))
        parts = []
        for a, b, c, d in zip(rows, rows[1:], firsts, firsts[1:]):
            here = order[a:b]
            parts.append([
                anchor[one[c:d]], mark[one[c:d]], size[one[c:d]].astype(np.int32), text[ends[c] : ends[d]],
                (which[a:b] - c).astype(np.int32), owner[here], (place - begins)[here].astype(np.int32),
            ])
        compress = zstandard.ZstdCompressor(level=1).compress
        arrays = [pa.array([compress(part[k].tobytes()) for part in parts], pa.binary()) for k in range(len(_SEGMENT_PARTS))]
        return pa.RecordBatch.from_arrays([pa.array(found), *arrays], names=["bucket", *_SEGMENT_PARTS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("shared").is_valid())
            ids, texts, shared = batch.column("id").to_numpy(), text_bytes(batch), batch.column("shared").to_pylist()
            for a, b in blocks(texts, 8 * ARRAY_BYTES):
                yield packed(ids[a:b], texts[a:b], shared[a:b])

    return docs.mapInArrow(run, "bucket long, " + ", ".join(f"{name} binary" for name in _SEGMENT_PARTS))


def _repeated_spans(length: int):
    def run(table: pa.Table) -> pa.Table:
        """The spans of documents in one bucket whose strings a smaller document has."""
        kinds = (np.int64, np.int64, np.int32, np.uint8, np.int32, np.int64, np.int32)
        plain = zstandard.ZstdDecompressor().decompress
        parts = {name: [np.frombuffer(plain(b), kind) for b in table.column(name).to_pylist()] for name, kind in zip(_SEGMENT_PARTS, kinds)}
        bases = np.cumsum([0] + [len(a) for a in parts["anchor"]])
        anchor, mark, size, text, _, ids, starts = (np.concatenate(parts[name]) for name in _SEGMENT_PARTS)
        which = np.concatenate([w + base for w, base in zip(parts["which"], bases)])
        size = size.astype(np.int64)
        at = np.cumsum(size) - size

        # Segments that several blocks sent are one from here on.
        order = np.lexsort((mark, anchor))
        new = np.concatenate(([True], (mark[order][1:] != mark[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])))
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        one = order[new]
        which = number[which]
        order = np.argsort(which, kind="stable")
        which, ids, starts = which[order], ids[order], starts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], which[1:] != which[:-1])))
        owner = np.minimum.reduceat(ids, first)
        first = np.append(first, len(which))

        found_ids, found_starts = [], []
        for a, b in _arrays(anchor[one], size[one]):
            sizes = size[one[a:b]] + 1
            ends = np.cumsum(sizes)
            joined = np.zeros(ends[-1], np.uint8)
            joined[_ranges(ends - sizes, sizes - 1)] = text[_ranges(at[one[a:b]], sizes - 1)] + np.uint8(1)
            least = smallest_owners(joined, sizes, owner[a:b], length)
            here = slice(first[a], first[b])
            strings = (sizes - length)[which[here] - a]
            doc = np.repeat(ids[here], strings)
            repeated = least[_ranges((ends - sizes)[which[here] - a], strings)] < doc
            found_ids.append(doc[repeated])
            found_starts.append(_ranges(starts[here], strings)[repeated])
        doc, start = _joined(found_ids), _joined(found_starts)
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))[: len(doc)]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(doc))[: len(first)] - 1
        found, (begin, end) = _packed(doc[first], start[first], start[last] + length)
        return pa.table({"id": pa.array(found), "begins": pa.array(begin, pa.binary()), "ends": pa.array(end, pa.binary())})

    return run


def _arrays(anchor: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of segments of about ``ARRAY_BYTES``, never parting one anchor's segments."""
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    held = (np.cumsum(size) - size)[first] // ARRAY_BYTES
    cuts = first[np.concatenate(([True], held[1:] != held[:-1]))].tolist() + [len(anchor)]
    yield from zip(cuts, cuts[1:])


def _cut(docs: DataFrame, carried: list[str], length: int, id_column: str, text_column: str, as_text: bool = False) -> DataFrame:
    """``(row, id, n_bytes, n_removed, n_spans, kept)``; ``row`` holds the columns ``carried``.

    ``as_text`` removes characters whole if any part of them is removed, and leaves null texts null.
    """
    buckets = max(LEAST_BUCKETS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = docs.select(
        F.struct(docs[id_column], *(docs[c] for c in carried if c != id_column)).alias("row"),
        docs[id_column].cast("long").alias("id"),
        docs[text_column].alias("text"),
    )
    long_enough = rows.where(F.col("id").isNotNull() & (F.octet_length("text") >= length)).select("id", "text")
    owners = _anchor_owners(long_enough, buckets, length).groupBy("bucket")
    shared = owners.applyInArrow(_shared_anchors, "id long, anchors binary").groupBy("id").agg(F.collect_list("anchors").alias("shared"))
    # Both joins take the same side with the same columns, so its texts are shuffled once.
    segments = _shared_segments(rows.join(shared, "id", "left"), buckets, length).groupBy("bucket")
    spans = segments.applyInArrow(_repeated_spans(length), "id long, begins binary, ends binary").groupBy("id").agg(
        F.collect_list("begins").alias("begins"), F.collect_list("ends").alias("ends")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = zip(batch.column("begins").to_pylist(), batch.column("ends").to_pylist())
            cut = [_without(text, b"".join(b or ()), b"".join(e or ()), as_text) for text, (b, e) in zip(text_bytes(batch), spans)]
            sizes, removed, runs, kept = zip(*cut) if cut else ((), (), (), ())
            if as_text:
                kept = [k if known else None for k, known in zip(kept, batch.column("text").is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())],
                names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = rows.join(spans, "id", "left")
    kind = rows.schema["row"].dataType.simpleString()
    return joined.mapInArrow(run, f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(
    docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row: sizes and the bytes that are left.

    A byte is removed if a string of ``length`` bytes that covers it also starts in a
    document with a smaller id. Strings are judged on the input and end with their
    document. ``n_spans`` counts maximal removed runs. Texts are taken as UTF-8, null as
    empty; ``kept`` is binary, since a run can end inside a character. Ids are integers.
    Different texts need different ids; repeated rows are treated alike, and a row
    without id is left whole.
    """
    cut = _cut(docs, [], length, id_column, text_column)
    return cut.select(F.col("row")[id_column].alias(id_column), "n_bytes", "n_removed", "n_spans", "kept")


def drop_repeats(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the bytes removed that :func:`without_repeats` removes.

    Characters of which a part is removed go whole, and all others stay as they are. Documents that
    lose all their text go. Empty and null texts stay so, a row without id is left whole, and
    repeated rows are treated alike, so remove those first.
    """
    others = [c for c in docs.columns if c != text_column]
    cut = _cut(docs, others, length, id_column, text_column, as_text=True)
    left = cut.where((F.col("n_removed") == 0) | (F.octet_length("kept") > 0))
    return left.select(*(F.col("kept").cast("string").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns))


def _without(text: bytes, begins: bytes, ends: bytes, whole: bool) -> tuple[int, int, int, bytes]:
    """Size of the text, bytes removed, runs removed and the bytes left; ``whole`` removes no part of a character."""
    if not begins:
        return len(text), 0, 0, text
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, np.frombuffer(begins, np.int64), 1)
    np.add.at(depth, np.frombuffer(ends, np.int64), -1)
    removed = np.cumsum(depth)[:-1] > 0
    if whole:
        starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
        removed = np.repeat(np.logical_or.reduceat(removed, starts), np.diff(np.append(starts, len(text))))
    runs = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return len(text), int(removed.sum()), runs, np.frombuffer(text, np.uint8)[~removed].tobytes()
