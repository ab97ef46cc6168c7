"""Removing passages that an earlier document holds, with a Burrows-Wheeler transform.

A byte is removed if a string of ``length`` bytes around it also stands in a document
with a smaller id. Indexing all suffixes of a corpus in one place is impossible, so
equal strings are brought together first:

1. Of the short byte runs inside every ``length``-byte window, the one with the
   smallest hash is its anchor. Equal windows have equal anchors. Consecutive windows
   with one anchor form a slice.
2. A window reaches at least ``CONTEXT`` bytes beyond its anchor on one side. Only slices
   whose anchor also stands in another document with equal bytes on one side go on. They
   are dealt out by anchor.
3. Each of these buckets is indexed: from the Burrows-Wheeler transform of its slices,
   breadth-first backward extension finds the borders between suffixes whose common
   prefix has 0, 1, 2, … bytes. It stops at ``length``: suffixes without a border
   between them share at least that much. The smallest id among them is the owner.

What several documents of one step share is settled within the step, so a passage that
very many documents hold reaches a bucket once per step.

Defined cases: a NULL text is empty; texts shorter than ``length`` lose nothing. Rows
without an id keep all and take nothing from others. Of rows that repeat an id, one is
used. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import by_size
from fathom.llm.frames import stored
from fathom.llm.hashing import stretch_hashes
from fathom.sources.tables import read_table

LENGTH = 50
ANCHOR = 20
CONTEXT = (LENGTH - ANCHOR) // 2
STEP_BYTES = 4_000_000
#: Text bytes for which there is one bucket, and the fewest buckets.
BUCKET_BYTES, MIN_BUCKETS = 8_000_000, 64
#: Bits of a hash that are replaced by the place in the step, so that the leftmost of equal anchors wins.
PLACE_BITS = 30


class Slices(NamedTuple):
    """Runs of windows with one anchor: its hash, the row of the text, the first window and their number;
    and hashes of the anchor with the bytes to its left and to its right."""

    data: np.ndarray
    offsets: np.ndarray
    key: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    left: np.ndarray
    right: np.ndarray


def find_slices(texts: list[bytes], length: int = LENGTH) -> Slices:
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0] + [len(t) for t in texts])
    n = len(data) - length + 1
    if n <= 0:
        empty = np.empty(0, np.int64)
        return Slices(data, offsets, empty.astype(np.uint64), empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
    hashes = stretch_hashes(data, np.arange(len(data) - ANCHOR + 1), ANCHOR)
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, length - ANCHOR + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span:width - span + n])
    anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    whole = np.ones(n, bool)  # windows that don't cross into the next text
    for end in offsets[1:-1]:
        whole[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(whole & np.r_[True, (anchor[1:] != anchor[:-1]) | ~whole[:-1]])
    ends = np.flatnonzero(whole & np.r_[(anchor[1:] != anchor[:-1]) | ~whole[1:], True]) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    at = anchor[starts]
    # Where a text ends too early for a whole context, the hash also takes in a neighbour; no window relies on that side.
    left = stretch_hashes(data, np.maximum(at - CONTEXT, 0), CONTEXT + ANCHOR)
    right = stretch_hashes(data, np.minimum(at, len(data) - CONTEXT - ANCHOR), CONTEXT + ANCHOR)
    return Slices(data, offsets, hashes[at], row, starts - offsets[row], ends - starts, left, right)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys and the dense rank of each."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return order, ranks


def sort_suffixes(text: np.ndarray, length: int) -> np.ndarray:
    """Suffix order by the first ``length`` bytes or more, by doubling sorted prefixes."""
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | padded[i:i + len(text)]
    order, ranks = _ranks(keys)
    known = 8
    while known < length:
        step = min(known, length - known)
        order, ranks = _ranks(ranks << np.uint64(32) | np.r_[ranks[step:], np.zeros(min(step, len(text)), np.uint64)][:len(text)])
        known += step
    return order


def shared_prefix_borders(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Mask of the places in suffix order where the common prefix with the suffix before is shorter than ``length``.

    Interval expansion: all suffixes that begin with ω form an interval. The bytes before
    them, the transform's part for this interval, lead to the intervals of cω for every
    byte c. The end of such an interval is a border of value |ω|, unless it had a smaller
    one; then it needn't be followed further.
    """
    n = len(text)
    rank = np.empty(n, np.int32)
    rank[order] = np.arange(n, dtype=np.int32)
    transform = text[order - 1]
    back = rank[order - 1]
    first = text[order]
    border = np.zeros(n + 1, bool)
    border[0] = border[n] = True
    owner = np.empty(n, np.int32)
    low, high = np.zeros(1, np.int64), np.full(1, n, np.int64)
    for _ in range(length):
        sizes = high - low
        ends = np.cumsum(sizes)
        inside = np.repeat(low - (ends - sizes), sizes) + np.arange(ends[-1])
        label = np.repeat(np.arange(len(low), dtype=np.int32), sizes)
        real = transform[inside] > 0  # no string crosses the end of a slice
        to = back[inside[real]]
        owner[to] = label[real]
        to = np.sort(to)
        if not len(to):
            break
        cut = np.flatnonzero((to[1:] != to[:-1] + 1) | (owner[to[1:]] != owner[to[:-1]]) | (first[to[1:]] != first[to[:-1]]))
        low, high = to[np.r_[0, cut + 1]].astype(np.int64), to[np.r_[cut, len(to) - 1]].astype(np.int64) + 1
        new = ~border[high] | ~border[low]
        border[high], border[low] = True, True
        low, high = low[new], high[new]
        if not len(low):
            break
    return border[:n]


def _stretches(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places start … start + size - 1 of all stretches, one after the other."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def owners(text: np.ndarray, ends: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``text``, slices that end in NUL at ``ends``, the smallest id whose slices hold the same next bytes."""
    order = sort_suffixes(text, length)
    at = np.flatnonzero(shared_prefix_borders(text, order, length))
    sizes = np.diff(np.r_[-1, ends])
    whole = np.repeat(ends, sizes) - np.arange(len(text)) >= length
    holder = np.where(whole, np.repeat(ids, sizes), np.iinfo(np.int64).max)[order]
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(np.minimum.reduceat(holder, at), np.diff(np.r_[at, len(text)]))
    return found


def _bytes(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode() for t in texts.to_pylist()]


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return (key % np.uint64(buckets)).astype(np.int64)


def _packed(name_values: dict[str, np.ndarray], bucket: np.ndarray, buckets: int):
    """Rows of one bucket each, with every column's values as bytes."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        chosen = order[cuts[b]:cuts[b + 1]]
        yield int(b), {k: v[chosen].tobytes() for k, v in name_values.items()}


def _in_several(key: np.ndarray, ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which entries have a key that several ids have, or one id of which it is known."""
    if not len(key):
        return np.empty(0, bool)
    order = np.argsort(key)
    at = np.flatnonzero(np.r_[True, np.diff(key[order]) != 0])
    sorted_ids = ids[order]
    several = (np.minimum.reduceat(sorted_ids, at) != np.maximum.reduceat(sorted_ids, at)) | np.logical_or.reduceat(known[order], at)
    out = np.empty(len(key), bool)
    out[order] = np.repeat(several, np.diff(np.r_[at, len(key)]))
    return out


def _repeated_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """``id`` and ``starts``: the slices of each document whose anchor another document has in equal surroundings."""
    schema = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("left", pa.binary()), ("right", pa.binary()),
                        ("starts", pa.binary())])

    def emit(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                found = find_slices(_bytes(part.column("text")))
                ids, starts = part.column("id").to_numpy()[found.row], found.start.astype(np.int32)
                nobody = np.zeros(len(ids), bool)
                known = _in_several(found.left, ids, nobody) | _in_several(found.right, ids, nobody)
                # What two documents of a step share is settled; one of them still speaks for it to other steps.
                # All other slices ask there, also those that their own document repeats: each place needs the answer.
                rows = [(b, v["ids"], b"", b"", v["starts"]) for b, v in _packed(
                    {"ids": ids[known], "starts": starts[known]}, ids[known] % buckets, buckets)]
                speaks = ~known
                speaks[np.unique(found.left, return_index=True)[1]] = True
                speaks[np.unique(found.right, return_index=True)[1]] = True
                short = lambda hashes: (hashes[speaks] >> np.uint64(32)).astype(np.uint32)
                rows += [(b, v["ids"], v["left"], v["right"], v["starts"]) for b, v in _packed(
                    {"ids": ids[speaks], "left": short(found.left), "right": short(found.right),
                     "starts": np.where(known, -1, starts)[speaks].astype(np.int32)}, _bucket(found.key[speaks], buckets), buckets)]
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    def settle(key, group):
        columns = {name: group.column(name).to_pylist() for name in ("ids", "left", "right", "starts")}
        asks = [bool(x) for x in columns["left"]]
        gather = lambda name, kind, asked: np.concatenate([np.empty(0, kind)] + [
            np.frombuffer(x, kind) for x, a in zip(columns[name], asks) if a == asked])
        ids, starts = gather("ids", np.int64, True), gather("starts", np.int32, True)
        known = starts < 0
        chosen = ~known & (_in_several(gather("left", np.uint32, True), ids, known) |
                           _in_several(gather("right", np.uint32, True), ids, known))
        ids = np.r_[ids[chosen], gather("ids", np.int64, False)]
        starts = np.r_[starts[chosen], gather("starts", np.int32, False)]
        order = np.argsort(ids, kind="stable")
        ids, starts = ids[order], starts[order]
        cuts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.empty(0, np.int64)
        return pa.table({"id": pa.array(ids[cuts], pa.int64()),
                         "starts": pa.ListArray.from_arrays(np.r_[cuts, len(ids)].astype(np.int32), starts)})

    return docs.mapInArrow(emit, "bucket int, ids binary, left binary, right binary, starts binary") \
        .groupBy("bucket").applyInArrow(settle, "id long, starts array<int>")


def _shares_anchor(pieces: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Which of different slices have the anchor of another one. It is the same in all windows of a slice."""
    raw = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    hashes = stretch_hashes(raw, np.arange(len(raw) - ANCHOR + 1), ANCHOR) >> np.uint64(PLACE_BITS)
    begins = np.cumsum(sizes) - sizes
    anchor = hashes[begins]
    for place in range(1, LENGTH - ANCHOR + 1):
        anchor = np.minimum(anchor, hashes[begins + place])
    _, group, members = np.unique(anchor, return_inverse=True, return_counts=True)
    return members[group] > 1


def _covered(docs: DataFrame, anchors: DataFrame, buckets: int) -> DataFrame:
    """``id``, ``at`` and ``size``: stretches of bytes that a document with a smaller id holds too."""
    schema = pa.schema([("bucket", pa.int32()), ("id", pa.int64()), ("at", pa.int32()), ("slice", pa.binary()), ("size", pa.int32())])

    def cut(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                found = find_slices(_bytes(part.column("text")))
                ids = part.column("id").to_numpy()
                first = np.searchsorted(found.row, np.arange(len(ids) + 1))
                chosen = []
                for row, lists in enumerate(part.column("starts").to_pylist()):
                    mine = found.start[first[row]:first[row + 1]]
                    starts = np.unique(np.concatenate([np.asarray(x, np.int64) for x in lists]))
                    chosen.append(first[row] + np.searchsorted(mine, starts))
                chosen = np.concatenate(chosen)
                size, doc = found.windows[chosen] + LENGTH - 1, ids[found.row[chosen]]
                begin = found.offsets[found.row[chosen]] + found.start[chosen]
                # The first document of a step with a slice keeps it; the others lose it here and now.
                same = stretch_hashes(found.data, begin, size)
                order = np.lexsort((doc, same))
                at = np.flatnonzero(np.r_[True, np.diff(same[order]) != 0][:len(order)])
                lost = np.empty(len(order), bool)
                lost[order] = doc[order] != np.repeat(doc[order][at], np.diff(np.r_[at, len(order)]))
                sent = np.where(lost, 0, size)
                pieces = pa.Array.from_buffers(pa.binary(), len(sent), [
                    None, pa.py_buffer(np.r_[0, np.cumsum(sent)].astype(np.int32)), pa.py_buffer(found.data[_stretches(begin, sent)])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(lost, -1, _bucket(found.key[chosen], buckets)).astype(np.int32)), pa.array(doc),
                     pa.array(found.start[chosen].astype(np.int32)), pieces, pa.array(size.astype(np.int32))], schema=schema)

    def index(key, group):
        ids, at = group.column("id").to_numpy(), group.column("at").to_numpy()
        coded = group.column("slice").combine_chunks().dictionary_encode()
        code, pieces = coded.indices.to_numpy(), coded.dictionary
        first = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(first, code, ids)
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        # Equal windows have equal anchors: a slice that shares its anchor with no different one is lost as a whole or not at all.
        several = _shares_anchor(pieces, sizes)
        whole = ~several[code] & (first[code] < ids)
        settled = pa.table({"id": pa.array(ids[whole]), "at": pa.array(at[whole]), "size": pa.array(sizes[code[whole]].astype(np.int32))})
        if not several.any():
            return settled
        mine = several[code]
        ids, at, code = ids[mine], at[mine], (np.cumsum(several) - 1)[code[mine]]
        pieces, sizes, first = pieces.filter(pa.array(several)), sizes[several], first[several]
        # NUL ends a slice. Inside one, it is written as a byte that UTF-8 never uses.
        ends = np.cumsum(sizes + 1) - 1
        text = np.zeros(ends[-1] + 1, np.uint8)
        raw = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
        text[_stretches(ends - sizes, sizes)] = np.where(raw == 0, np.uint8(255), raw)
        least = owners(text, ends, first, LENGTH)
        # All windows of all rows in one array: runs of lost windows are the result.
        windows = sizes[code] - LENGTH + 1
        lost = least[_stretches((ends - sizes)[code], windows)] < np.repeat(ids, windows)
        begins = np.cumsum(windows) - windows
        edge = np.zeros(len(lost) + 1, bool)
        edge[begins] = edge[-1] = True
        before = np.r_[False, lost[:-1]]
        start = np.flatnonzero(lost & (~before | edge[:-1]))
        stop = np.flatnonzero(lost & (~np.r_[lost[1:], False] | edge[1:])) + 1
        row = np.searchsorted(begins, start, side="right") - 1
        return pa.concat_tables([settled, pa.table({
            "id": pa.array(ids[row]), "at": pa.array((at[row] + start - begins[row]).astype(np.int32)),
            "size": pa.array((stop - start + LENGTH - 1).astype(np.int32))})])

    rows = stored(docs.join(anchors.groupBy("id").agg(F.collect_list("starts").alias("starts")), "id")
                  .mapInArrow(cut, "bucket int, id long, at int, slice binary, size int"), "shared-slices")
    return rows.where("bucket < 0").select("id", "at", "size").unionByName(
        rows.where("bucket >= 0").groupBy("bucket").applyInArrow(index, "id long, at int, size int"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the bytes left)."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    known = texts.where("id is not null and octet_length(text) >= %d" % LENGTH)
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, total // BUCKET_BYTES)
    spans = _covered(known, _repeated_anchors(known, buckets), buckets)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("at", "size")).alias("spans"))

    def remove(batches):
        for batch in batches:
            for part in by_size(batch):
                rows = []
                for doc, text, spans in zip(part.column("id").to_pylist(), _bytes(part.column("text")), part.column("spans").to_pylist()):
                    change = np.zeros(len(text) + 1, np.int32)
                    if spans:
                        at = np.array([s["at"] for s in spans])
                        np.add.at(change, at, 1)
                        np.add.at(change, at + np.array([s["size"] for s in spans]), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    runs = int((gone & ~np.r_[False, gone[:-1]][:len(gone)]).sum())
                    left = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                    rows.append((doc, len(text), int(gone.sum()), runs, left))
                yield pa.RecordBatch.from_pydict(dict(zip(
                    ("doc_id", "n_bytes", "n_removed", "n_spans", "kept"),
                    (pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))))))

    return texts.join(spans, "id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one holds already, and the digest of what is left."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
