"""Jaccard join of documents on word n-grams with signature trees.

Two documents are linked when their sets of n-grams have a Jaccard similarity of at
least ``percent``. The result is exact; only links that tell nothing new are skipped.

1. Documents with equal sets are one from here on.
2. Prefix filter: sets that are similar enough share one of their first n-grams, in
   any fixed order. N-grams that stand in many documents come last in the order, so
   that a common passage brings nobody together.
3. Documents that share such an n-gram form a group. A document's bitmap has the bits
   on which an odd number of its n-grams fall: two sets differ by at least as many n-grams
   as their bitmaps by bits, which tells long documents apart, too. A signature tree over
   the group holds, in each node, the OR of these bitmaps and the range of their sizes.
   Pairs of nodes are descended together and pruned as soon as the largest overlap
   that they allow is too small, or if all their documents are already linked.
4. At first, each document takes part in one group only, in chunks of bounded size, and
   one member speaks for what is already linked; this joins large families of near
   copies without comparing all of them. Sets are sent only for members whose bitmaps
   allow a link in their chunk. Only then are the remaining groups searched,
   first by one member of each component and at last by all.

Defined cases: NULL texts and texts without words have an empty set and are linked with
nothing; a text with fewer words than an n-gram has one n-gram, all its words. Rows that
repeat an id count as one document, which any of their texts may link; rows without an
id are left out. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import by_size, releasing
from fathom.llm.components import merge_components
from fathom.llm.frames import gathered, lookup_join, stored
from fathom.llm.hashing import mix, stretch_hashes
from fathom.sources.tables import read_table

#: Documents of one step from which on an n-gram is counted as common, and how many such n-grams are remembered.
COMMON_IN_STEP, MAX_COMMON = 4, 100_000
#: Text bytes whose n-grams are hashed at a time.
STEP_BYTES = 3_000_000
BITMAP_WORDS = 32
#: Bits for each n-gram of a document's own bitmap, at least.
SKETCH_BITS = 1
FAN_OUT = 16
#: Documents whose sets are compared in one task, and whose bitmaps are.
SET_CHUNK, BITMAP_CHUNK = 256, 20_000
#: Rows of groups that are searched with one tree.
TREE_ROWS = 1_000
#: Pairs of documents from which on sketches are compared before sets.
SIFTED_PAIRS = 5_000
#: Node pairs that are opened at a time.
STRIP = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's different n-grams."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    data = _LOWER[np.frombuffer(b" ".join(raw) + b" ", np.uint8)]
    inside = ~_SPACE[data]
    start = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
    end = np.flatnonzero(~inside & np.r_[False, inside[:-1]])
    words = stretch_hashes(data, start, end - start)
    first = np.searchsorted(start, np.cumsum([0] + [len(r) + 1 for r in raw]))
    rolled = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        if hi - lo >= n:
            ordered = np.sort(rolled[lo:hi - n + 1])
            out.append(ordered[np.r_[True, ordered[1:] != ordered[:-1]]])
        elif hi > lo:
            whole = np.full(1, hi - lo, np.uint64)
            for at in range(lo, hi):
                whole = mix(whole * np.uint64(31) ^ words[at:at + 1])
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out


def _first_ngrams(ngrams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Of which any set that is similar enough has at least one among its own first ones."""
    n = len(ngrams)
    if not n:
        return ngrams
    length = n - -(-percent * n // 100) + 1
    if len(common):
        at = np.minimum(np.searchsorted(common, ngrams), len(common) - 1)
        is_common = common[at] == ngrams
        ngrams = np.r_[ngrams[~is_common], ngrams[is_common]]
    return ngrams[:length]


def parities(ngrams: np.ndarray, n_bits: int) -> np.ndarray:
    """A bitmap, in bytes, of the bits on which an odd number of n-grams fall; ``n_bits`` is a power of two."""
    fallen = np.bincount((ngrams & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits((fallen & 1).astype(bool))


def bitmap(ngrams: np.ndarray) -> np.ndarray:
    return parities(ngrams, BITMAP_WORDS * 64).view(np.uint64)


def sketch(ngrams: np.ndarray) -> np.ndarray:
    """A bitmap as long as the set asks for, in bytes; always a power of two, so that it folds to any shorter one."""
    return parities(ngrams, 1 << max(6, (SKETCH_BITS * len(ngrams) - 1).bit_length()))


def may_be_similar(a: np.ndarray, n_a: int, b: np.ndarray, n_b: int, percent: int) -> bool:
    """Whether the sketches of two sets with ``n_a`` and ``n_b`` n-grams allow enough overlap."""
    short = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, short)) for x in (a, b))
    apart = int(np.bitwise_count(a ^ b).sum(dtype=np.int64))
    # |A∩B| ≥ s·|A∪B| means that A and B differ by at most (1-s)/(1+s)·(|A|+|B|).
    return apart * (100 + percent) <= (100 - percent) * (n_a + n_b) and 100 * min(n_a, n_b) >= percent * max(n_a, n_b)


def tree_pairs(bitmaps: np.ndarray, sizes: np.ndarray, component: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Pairs of rows of different components whose bitmaps and sizes allow enough overlap."""
    order = np.argsort(sizes, kind="stable")
    # N-grams that leave no bit of their own, since they fall on one bit in pairs.
    hidden = sizes[order] - np.bitwise_count(bitmaps[order]).sum(axis=1, dtype=np.int64)
    levels = [(bitmaps[order], sizes[order], sizes[order], hidden, component[order], component[order])]
    while len(levels[-1][0]) > 1:
        bits, least, most, hidden, low, high = levels[-1]
        cuts = np.arange(0, len(bits), FAN_OUT)
        levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts),
                       np.maximum.reduceat(hidden, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        bits, least, most, hidden, low, high = levels[level]
        joint = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        shared = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        twice = np.minimum(hidden[a] + hidden[b] + 2 * shared, 2 * np.minimum(most[a], most[b]))
        # |A∩B| ≥ s·|A∪B| means |A∩B| ≥ s/(1+s)·(|A|+|B|).
        needed = least[a] + least[b]
        return ~joint & (twice * (100 + percent) >= 2 * percent * needed) & (100 * most[b] >= percent * least[a]) \
            & (100 * most[a] >= percent * least[b])

    top = len(levels) - 1
    todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            yield order[np.stack([a, b], axis=1)]
            continue
        for at in range(0, len(a), STRIP):
            below = len(levels[level - 1][0])
            steps = np.arange(FAN_OUT)
            x = (a[at:at + STRIP, None, None] * FAN_OUT + steps[:, None] + 0 * steps).ravel()
            y = (b[at:at + STRIP, None, None] * FAN_OUT + 0 * steps[:, None] + steps).ravel()
            keep = (x < below) & (y < below) & (x < y if level == 1 else x <= y)
            x, y = x[keep], y[keep]
            keep = possible(level - 1, x, y)
            if keep.any():
                todo.append((level - 1, x[keep], y[keep]))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _link_group(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each row of a chunk the first row of its component, by exact comparison."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    pairs = tree_pairs(np.stack([bitmap(s) for s in sets]), np.array([len(s) for s in sets]), np.arange(len(sets)), percent)
    for pair in pairs:
        for i, j in pair.tolist():
            i_root, j_root = find(i), find(j)
            if i_root != j_root and similar(sets[i], sets[j], percent):
                root[max(i_root, j_root)] = min(i_root, j_root)
    return [find(i) for i in range(len(sets))]


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """Per document its number of n-grams and two hashes of the set; and rows without an id for common n-grams."""
    def run(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                sets = ngram_sets(part.column("text"), n)
                sums = [(len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(np.bitwise_xor.reduce(mix(s)).view(np.int64)))
                        if len(s) else (0, 0, 0) for s in sets]
                size, one, two = (pa.array(x, pa.int64()) for x in zip(*sums))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, one, two], ["id", "n", "one", "two"])
                every = np.sort(np.concatenate(sets))
                at = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.empty(0, np.int64)
                counts = np.diff(np.r_[at, len(every)])
                at, counts = at[counts >= COMMON_IN_STEP], counts[counts >= COMMON_IN_STEP]
                yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.int64()), pa.array(counts), pa.array(every[at].view(np.int64)),
                                                  pa.nulls(len(at), pa.int64())], ["id", "n", "one", "two"])

    return stored(docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(releasing(run), "id long, n long, one long, two long"),
                  "ngram-sums")


#: What can be asked of a set of n-grams.
_OF_SET = {
    "ngrams": ("binary", lambda s: s.tobytes()),  # the sorted hashes
    "n": ("long", len),
    "bits": ("binary", lambda s: bitmap(s).tobytes()),
    "sketch": ("binary", lambda s: sketch(s).tobytes()),
}


def _set_rows(docs: DataFrame, n: int, columns: list[str]) -> DataFrame:
    """``id`` and ``columns`` of each document's set, made in one step: sets that only pass through would fill memory."""
    def run(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                sets = ngram_sets(part.column("text"), n)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *[pa.array([_OF_SET[c][1](s) for s in sets]) for c in columns]],
                                                 ["id", *columns])

    return docs.select("doc_id", "text").mapInArrow(releasing(run), ", ".join(["id long", *[f"{c} {_OF_SET[c][0]}" for c in columns]]))


def _shared_ngrams(docs: DataFrame, chosen: DataFrame, common: np.ndarray, n: int, percent: int) -> DataFrame:
    """(key, id): the first n-grams of the chosen documents that another of them has among its own.

    N-grams that stand in the same documents bring the same pairs together, so one of them speaks for all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                firsts = [_first_ngrams(s, shared.value, percent).view(np.int64) for s in ngram_sets(part.column("text"), n)]
                offsets = np.cumsum([0] + [len(f) for f in firsts]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(firsts))], ["id", "keys"])

    rows = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(releasing(run), "id long, keys array<long>")
    keys = stored(rows.dropDuplicates(["id"]).join(chosen.select("id"), "id", "left_semi")
                  .select("id", F.explode("keys").alias("key")), "first-ngrams")
    repeated = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    keys = gathered(stored(keys.join(repeated, "key"), "repeated-ngrams"))
    different = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("one"),
                                        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("two")) \
        .groupBy("members", "one", "two").agg(F.min("key").alias("key")).select("key")
    return stored(keys.join(different, "key"), "shared-ngrams")


def _chunked(rows: DataFrame, keys: DataFrame, chunk: int) -> tuple[DataFrame, int]:
    """``rows`` (key, …) with ``part``, so that no (key, part) has much more than ``chunk`` rows; and the largest key's parts.

    ``keys`` has the key of each row, and is counted in place of ``rows``.
    """
    sizes = stored(keys.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("parts"))
                   .where("parts > 1"), "hot-keys")
    most = sizes.agg(F.max("parts")).first()[0] or 1
    rows = lookup_join(rows, sizes, ["key"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    return rows.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")), most


def _link_families(keys: DataFrame, sets_of: Callable[[DataFrame, list[str]], DataFrame], signatures: DataFrame, members: DataFrame,
                   percent: int) -> DataFrame:
    """Link documents within one group each, again and again by one member of each component, until no group is split."""
    own = gathered(stored(gathered(keys).groupBy("id").agg(F.min("key").alias("key")), "own-keys"))

    def partnered(key, group):
        ids = group.column("id").to_numpy()
        found = [ids[pairs].ravel() for pairs in tree_pairs(_bitmaps(group), group.column("n").to_numpy(), ids, percent)]
        return pa.table({"id": pa.array(np.unique(np.concatenate(found)) if found else [], pa.int64())})

    def run(key, group):
        rows = sorted(zip(group.column("id").to_pylist(), group.column("ngrams").to_pylist()))
        roots = _link_group([np.frombuffer(b, np.uint64) for _, b in rows], percent)
        links = [(rows[i][0], rows[r][0]) for i, r in enumerate(roots) if i != r]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    parts = 2
    while parts > 1:
        speakers = own.join(gathered(members), "id").groupBy("key", "component").agg(F.min("id").alias("id"))
        speakers = gathered(stored(speakers, "speakers"))
        groups = stored(speakers.groupBy("key").count().where("count > 1").select("key"), "speaking-groups")
        speakers, parts = _chunked(lookup_join(speakers, groups, ["key"]), speakers, SET_CHUNK)
        speakers = stored(speakers.select("id", "key", "part"), "family-members")
        partners = speakers.join(signatures, "id").groupBy("key", "part").applyInArrow(partnered, "id long")
        speakers = stored(lookup_join(speakers, stored(partners, "family-partners"), ["id"]), "partnered-members")
        links = lookup_join(sets_of(speakers.select("id"), ["ngrams"]), speakers, ["id"]).groupBy("key", "part").applyInArrow(run, "a long, b long")
        before, members = members, merge_components(members, stored(links, "family-links"))
        if members is before:
            break
    return members


def _bitmaps(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint64).reshape(group.num_rows, -1)


def _ends(pairs: DataFrame) -> DataFrame:
    return stored(gathered(pairs).select(F.explode(F.array("a", "b")).alias("id")).distinct(), "paired")


def _with_both(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` (a, b) with ``columns`` of both documents, named a_… and b_…."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
    return pairs


def _search(rows: DataFrame, sets_of: Callable[[DataFrame, list[str]], DataFrame], signatures: DataFrame, percent: int) -> DataFrame:
    """Links between different components among ``rows`` (key, id, component), found by tree and checked exactly."""
    rows = lookup_join(rows, stored(rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                                    .where("low < high").select("key", "low"), "open-keys"), ["key"])
    rows = stored(rows, "open-groups")
    # Most groups are tiny, so one tree serves many of them; what it pairs must share an n-gram of its own. Near copies share
    # many n-grams. Their groups have the same smallest component, which brings them to one tree, where they meet only once.
    tree = F.pmod(F.xxhash64("low"), F.lit(max(1, rows.count() // TREE_ROWS))).alias("key")
    in_trees = gathered(rows).select(tree, "id").distinct()
    rows = rows.withColumnRenamed("key", "ngram").groupBy(tree, "id", "component").agg(F.collect_set("ngram").alias("ngrams"))
    rows, _ = _chunked(rows, in_trees, BITMAP_CHUNK)
    # Every part meets every other part of its group once: the pair of parts names the task.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    rows = rows.select("key", "id", "component", "ngrams", "part", other).select(
        "key", "id", "component", "ngrams", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))

    def run(key, group):
        ids = group.column("id").to_numpy()
        ngrams = [set(x) for x in group.column("ngrams").to_pylist()]
        found = tree_pairs(_bitmaps(group), group.column("n").to_numpy(), group.column("component").to_numpy(), percent)
        pairs = ids[np.array([(i, j) for p in found for i, j in p.tolist() if not ngrams[i].isdisjoint(ngrams[j])],
                             np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(pairs.max(axis=1) if len(pairs) else [], pa.int64()),
                         "b": pa.array(pairs.min(axis=1) if len(pairs) else [], pa.int64())})

    def sift(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("a_sketch", "a_n", "b_sketch", "b_n")]
            ok = [may_be_similar(np.frombuffer(x, np.uint8), n, np.frombuffer(y, np.uint8), m, percent) for x, n, y, m in zip(*columns)]
            yield pa.RecordBatch.from_arrays([pc.filter(batch.column(c), pa.array(ok, pa.bool_())) for c in "ab"], ["a", "b"])

    def check(batches):
        for batch in batches:
            ok = [similar(np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64), percent)
                  for a, b in zip(batch.column("a_ngrams"), batch.column("b_ngrams"))]
            yield pa.RecordBatch.from_arrays([pc.filter(batch.column(c), pa.array(ok, pa.bool_())) for c in "ab"], ["a", "b"])

    pairs = stored(rows.join(signatures, "id").groupBy("key", "one", "two").applyInArrow(run, "a long, b long").distinct(), "ngram-pairs")
    # Bitmaps of one length say little about the longest documents. Sketches fit each document and take a small part of its
    # set's room, so they travel with many pairs first; sets are made only for pairs that are left.
    if pairs.count() > SIFTED_PAIRS:
        sketches = stored(sets_of(_ends(pairs), ["n", "sketch"]), "paired-sketches")
        pairs = stored(_with_both(pairs, sketches, ["n", "sketch"]).mapInArrow(releasing(sift), "a long, b long").distinct(), "sifted-pairs")
    sets = stored(sets_of(_ends(pairs), ["ngrams"]), "paired-sets")
    return stored(_with_both(pairs, sets, ["ngrams"]).mapInArrow(releasing(check), "a long, b long"), "ngram-links")


def similar_components(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` (different n-grams) and ``component_id`` (smallest id reachable by links)."""
    sums = _describe(docs, n)
    common = sums.where("id is null").groupBy("one").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "one").limit(MAX_COMMON)
    common = np.sort(np.array([r["one"] for r in common.collect()], np.int64).view(np.uint64))
    sums = stored(gathered(sums).where("id is not null").dropDuplicates(["id"]), "document-sums")
    equal = stored(gathered(sums).where("n > 0").groupBy("n", "one", "two").agg(F.min("id").alias("first")), "equal-sets")
    keys = _shared_ngrams(docs, equal.select(F.col("first").alias("id")), common, n, percent)
    active = stored(gathered(keys).select("id").distinct(), "active")

    def sets_of(ids: DataFrame, columns: list[str]) -> DataFrame:
        """Sets take more room than texts, so they are made anew for the few documents that are compared."""
        return _set_rows(lookup_join(docs.select("doc_id", "text"), ids.withColumnRenamed("id", "doc_id"), ["doc_id"]), n, columns)

    # Most documents are active, so the bitmaps are chosen among rather than the texts, which take more room.
    signatures = stored(lookup_join(_set_rows(docs, n, ["n", "bits"]), active, ["id"]), "signatures")
    members = _link_families(keys, sets_of, signatures, active.select("id", F.col("id").alias("component")), percent)
    while True:
        inside = gathered(stored(keys.join(members, "id"), "keys-inside"))
        speakers = inside.groupBy("key", "component").agg(F.min_by("id", F.xxhash64("id", "key")).alias("id"))
        links = _search(speakers, sets_of, signatures, percent)
        if links.isEmpty():
            break
        members = merge_components(members, links)
    members = merge_components(members, _search(inside, sets_of, signatures, percent))
    found = lookup_join(sums, equal, ["n", "one", "two"], "left")
    return lookup_join(found.withColumnRenamed("id", "doc_id"), members.withColumnRenamed("id", "first"), ["first"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or by way of others."""
    return similar_components(read_table(spark, data_dir, "documents"), 4, 85)


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with all its columns, one document (the smallest id) of each group of near copies."""
    copies = similar_components(docs, n, percent).where("component_id <> doc_id").select("doc_id")
    return docs.alias("docs").join(copies.alias("copies"), F.col("docs.doc_id") == F.col("copies.doc_id"), "left_anti")
