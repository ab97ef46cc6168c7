"""Removing word passages that stand earlier in the corpus, by recompression.

A word is removed if one of the windows of ``length`` words around it also starts earlier: in a
document with a smaller id, or before it in the same one. White space doesn't count.

1. Recompression (``recompression``) gives runs and pairs of words, and pairs of these, names that are the same in all
   tasks. Every window takes its longest inner symbol as key, so equal windows have equal keys. Consecutive windows
   with the same symbol as key form a slice.
2. Spark brings equal names together. Slices whose symbol stands nowhere else are done.
3. The windows of the other slices are verified: they meet by symbol, and windows whose words have
   equal 128-bit fingerprints are one. The first one stays.

Copies within a step are combined before both shuffles: each step sends a name, and each content of a slice, once. So a passage
that very many documents hold never meets in one task.

Defined cases: a NULL text has no words; documents of fewer than ``length`` words lose nothing. Rows
without an id keep all and take nothing from others. Ids should be unique: rows that share one lose the
same places, and don't count as earlier than each other. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import by_bucket, by_size, joined_bytes
from fathom.llm.hashing import mix
from fathom.llm.recompression import Symbols, window_keys
from fathom.llm.sparse import spread
from fathom.sources.tables import read_table

LENGTH = 20
STEP_BYTES = 6_000_000
#: Text bytes for which there is one bucket, and the fewest buckets.
BUCKET_BYTES, MIN_BUCKETS = 8_000_000, 64
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a step: two hashes of each, and where each text's words begin and end."""

    names: np.ndarray
    seconds: np.ndarray
    bounds: np.ndarray


def white_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts, and where each text's words begin and end."""
    data, bounds = joined_bytes(texts)
    inside = ~white_space(data)
    opens = inside & ~np.r_[False, inside[:-1]]
    edges = bounds[:-1][np.diff(bounds) > 0]
    opens[edges] = inside[edges]
    at = np.flatnonzero(opens)
    letters = np.r_[0, np.cumsum(inside)]
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [
        None, pa.py_buffer(np.r_[letters[at], letters[-1]].astype(np.int64)), pa.py_buffer(data[inside])])
    return words.dictionary_encode(), np.searchsorted(at, bounds)


def hash_words(texts: pa.Array) -> Words:
    words, bounds = find_words(texts)
    digests = b"".join([hashlib.blake2b(w, digest_size=16).digest() for w in words.dictionary.to_pylist()])
    hashes = np.frombuffer(digests, np.uint64).reshape(-1, 2)[words.indices.to_numpy()]
    return Words(np.ascontiguousarray(hashes[:, 0]), np.ascontiguousarray(hashes[:, 1]), bounds)


def fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; windows past the end are left out."""
    found = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for k in range(length if len(found) else 0):
        found = found * _FACTOR + hashes[k:k + len(found)]
    return found


def find_slices(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a symbol: its name, the text, the first window in it, and their number."""
    n = len(words.names)
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    name, place = window_keys(Symbols(words.names, texts, np.arange(n)), length)
    whole = np.arange(n) + length <= words.bounds[1:][texts]
    changes = (name[1:] != name[:-1]) | (place[1:] != place[:-1]) | (texts[1:] != texts[:-1])
    starts = np.flatnonzero(whole & np.r_[True, changes | ~whole[:-1]][:n])
    ends = np.flatnonzero(whole & np.r_[changes | ~whole[1:], True][:n]) + 1
    return name[starts], texts[starts], starts - words.bounds[texts[starts]], ends - starts


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which rows with equal keys stand together, in their old order, and the sizes of these groups."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    return order, np.diff(np.r_[np.flatnonzero(new), len(order)])


def _firsts(sizes: np.ndarray) -> np.ndarray:
    """Where each group begins."""
    return np.cumsum(sizes) - sizes


def _later(ids: np.ndarray, starts: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which rows stand behind the first row with equal keys, by id and place."""
    ranked = np.lexsort((starts, ids))
    order, sizes = _groups(*(k[ranked] for k in keys))
    order = ranked[order]
    first = np.repeat(order[_firsts(sizes)], sizes)
    later = np.empty(len(ids), bool)
    later[order] = (ids[order] != ids[first]) | (starts[order] != starts[first])
    return later


def _places(group: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x, kind) for x in group.column(name).to_pylist() if x)])


def _by_document(ids: np.ndarray, figures: np.ndarray, name: str) -> pa.Table:
    """A row per document with its rows of ``figures``, one after the other."""
    order, sizes = _groups(ids)
    offsets = np.r_[0, np.cumsum(sizes)] * figures.shape[1]
    return pa.table({"id": pa.array(ids[order[_firsts(sizes)]], pa.int64()),
                     name: pa.ListArray.from_arrays(offsets.astype(np.int32), figures[order].astype(np.int32).ravel())})


def _shared_symbols(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """``id`` and ``slices`` (bucket of the symbol, first window, windows) of each document whose symbol stands elsewhere, too."""
    schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("names", pa.binary()), ("ids", pa.binary()), ("slices", pa.binary())])

    def name(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                names, texts, starts, windows = find_slices(hash_words(part.column("text")), length)
                ids = part.column("id").to_numpy()[texts]
                home = (names % np.uint64(buckets)).astype(np.int64)
                slices = np.stack([home, starts, windows], axis=1).astype(np.int32)
                order, sizes = _groups(names)
                known = np.empty(len(names), bool)
                known[order] = np.repeat(sizes > 1, sizes)
                # A name that stands twice in a step is shared already. One of its slices, without windows, tells the other steps.
                speaks = order[_firsts(sizes)]
                told = np.where(known[speaks, None], 0, slices[speaks])
                rows = [{"known": True, **r} for r in by_bucket(ids[known] % buckets, {"ids": ids[known], "slices": slices[known]})]
                rows += [{"known": False, **r} for r in by_bucket(home[speaks], {
                    "names": (names[speaks] >> np.uint64(32)).astype(np.uint32), "ids": ids[speaks], "slices": told})]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def settle(key, group):
        known = group.filter(group.column("known"))
        asks = group.filter(pc.invert(group.column("known")))
        names, ids, slices = _places(asks, "names", np.uint32), _places(asks, "ids", np.int64), _places(asks, "slices", np.int32).reshape(-1, 3)
        order, sizes = _groups(names)
        chosen = order[np.repeat(sizes > 1, sizes)]
        chosen = chosen[slices[chosen, 2] > 0]
        return _by_document(np.r_[ids[chosen], _places(known, "ids", np.int64)],
                            np.r_[slices[chosen], _places(known, "slices", np.int32).reshape(-1, 3)], "slices")

    return docs.mapInArrow(name, "bucket int, known boolean, names binary, ids binary, slices binary") \
        .groupBy("bucket").applyInArrow(settle, "id long, slices array<int>")


def _repeated_windows(docs: DataFrame, buckets: int, length: int) -> DataFrame:
    """``id`` and ``spans`` (first window, windows) of windows that stand earlier, too. ``docs`` have ``slices`` to verify."""
    schema = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), ("ids", pa.binary()), ("slices", pa.binary()),
                        ("prints", pa.binary()), ("seconds", pa.binary())])

    def gather(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                words = hash_words(part.column("text"))
                prints, seconds = fingerprints(words.names, length), fingerprints(words.seconds, length)
                slices = [np.concatenate([np.asarray(x, np.int64) for x in lists]).reshape(-1, 3) for lists in part.column("slices").to_pylist()]
                row = np.repeat(np.arange(len(slices)), [len(s) for s in slices])
                home, starts, windows = np.concatenate(slices).T
                ids, first = part.column("id").to_numpy()[row], words.bounds[row] + starts
                last = first + windows - 1
                # A symbol is shorter than a window, so the first and the last window hold all words of a slice.
                later = _later(ids, starts, mix(prints[first] * _FACTOR + prints[last]), mix(seconds[first] * _FACTOR + seconds[last]), windows)
                rows = [{"known": True, **r} for r in by_bucket(ids[later] % buckets, {
                    "ids": ids[later], "slices": np.stack([starts, windows], axis=1)[later].astype(np.int32)})]
                asks = np.flatnonzero(~later)
                asks = asks[np.argsort(home[asks], kind="stable")]
                cuts = np.flatnonzero(np.r_[True, np.diff(home[asks]) != 0][:len(asks)])
                for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(asks)]):
                    mine = asks[lo:hi]
                    at = spread(first[mine], windows[mine])
                    rows.append({"bucket": int(home[mine[0]]), "known": False, "ids": ids[mine].tobytes(),
                                 "slices": np.stack([starts[mine], windows[mine]], axis=1).astype(np.int32).tobytes(),
                                 "prints": prints[at].tobytes(), "seconds": seconds[at].tobytes()})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def verify(key, group):
        known = group.filter(group.column("known"))
        asks = group.filter(pc.invert(group.column("known")))
        starts, windows = _places(asks, "slices", np.int32).reshape(-1, 2).astype(np.int64).T
        ids, places = np.repeat(_places(asks, "ids", np.int64), windows), spread(starts, windows)
        later = _later(ids, places, _places(asks, "prints", np.uint64), _places(asks, "seconds", np.uint64))
        ids, places = ids[later], places[later]
        new = np.r_[True, (np.diff(ids) != 0) | (np.diff(places) != 1)][:len(ids)]
        at = np.flatnonzero(new)
        spans = np.stack([places[at], np.diff(np.r_[at, len(ids)])], axis=1)
        return _by_document(np.r_[ids[at], _places(known, "ids", np.int64)],
                            np.r_[spans, _places(known, "slices", np.int32).reshape(-1, 2)], "spans")

    return docs.mapInArrow(gather, "bucket int, known boolean, ids binary, slices binary, prints binary, seconds binary") \
        .groupBy("bucket").applyInArrow(verify, "id long, spans array<int>")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by one space."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    known = texts.where("id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // BUCKET_BYTES)
    per_document = lambda found, name: found.groupBy("id").agg(F.collect_list(name).alias(name))
    slices = per_document(_shared_symbols(known, buckets, length), "slices")
    spans = per_document(_repeated_windows(known.join(slices, "id"), buckets, length), "spans")

    def remove(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                words, bounds = find_words(part.column("text"))
                change = np.zeros(len(words) + 1, np.int64)
                for begin, end, lists in zip(bounds[:-1].tolist(), bounds[1:].tolist(), part.column("spans").to_pylist()):
                    for at, windows in (np.asarray(x).reshape(-1, 2).T for x in lists or ()):
                        np.add.at(change, np.minimum(begin + at, end), 1)
                        np.add.at(change, np.minimum(begin + at + windows + length - 1, end), -1)
                kept = np.cumsum(change[:-1]) == 0
                left = np.r_[0, np.cumsum(kept)][bounds]
                chosen = words.dictionary.cast(pa.binary()).take(words.indices.filter(pa.array(kept)))
                n, stay = np.diff(bounds), np.diff(left)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(n), pa.array(n - stay), pc.binary_join(
                        pa.LargeListArray.from_arrays(pa.array(left, pa.int64()), chosen), b" ").cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return known.join(spans, "id", "left").unionByName(texts.where("id is null"), allowMissingColumns=True).mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in a passage that comes earlier in the corpus, and the digest of the others."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
