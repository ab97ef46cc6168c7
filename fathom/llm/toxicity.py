"""Toxicity scores from class-conditional Kneser-Ney models.

A text is a sequence of words, and a word a sequence of bytes. Each class (toxic,
ordinary) has a model of the next byte after the beginning of a word so far. Counts
are discounted, and what the discount takes away is given to a backoff shared by both
classes: the counts of all documents, labelled or not, and below them Kneser-Ney
continuation counts, the number of different contexts in which a pair of bytes occurs.
A beginning that neither class knows well thus looks the same to both and doesn't sway
the score.

After ``DEPTH`` bytes of a word, the last ``RECENT`` bytes take the place of its
beginning. Long compounds and scripts without spaces are so read to their end, with
tables of the same size. The evidence of long words is taken part by part.

A word's evidence is the difference of its two log-likelihoods. What lies below
``CLEAR`` tells a text's language or topic rather than its tone and is left out; the
rest is normalised by the number of words. A logistic curve, fitted on labelled
documents that the models haven't seen, turns it into a probability.

The class counts come from at most ``MAX_LABELLED`` documents of each class, in the order
of a hash; the backoff's counts cover all documents. Model tables have a fixed number of
slots, so what is sent to the driver and the executors is bounded. Of the backoff, they
hold the contexts that a class knows: after any other, both classes expect the same.

Defined cases: a text without words has no evidence and gets the score of evidence 0,
as does a NULL text. Labels that are NULL are ignored. If either class has no labelled
document, all scores are the share of toxic labels (0 without any). Rows that repeat
an id are scored one by one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import by_size, release_memory, releasing
from fathom.llm.frames import stored
from fathom.llm.hashing import stretch_hashes
from fathom.sources.tables import read_table

MAX_LABELLED = 20_000
#: Log-likelihood difference from which on a word counts.
CLEAR = 3.0
#: Bytes of a part of a word. In the first part, the next byte depends on all bytes before it; later, on so many recent
#: ones: a character of most scripts without spaces.
DEPTH, RECENT = 10, 3
DISCOUNT = 0.75
#: Counts that the shared backoff adds to each context, so that a context needs some occurrences to speak for a class.
BACKOFF_COUNTS = 8.0
SLOT_BITS = 21
#: Text bytes that one step reads, and counts that a task adds up before it passes them on.
STEP_BYTES, HELD_COUNTS = 500_000, 400_000
FOLDS = 5
#: Place of the counts of all documents, after the ordinary and the toxic ones.
ALL = 2

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_WORD_BYTE = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])


class Words(NamedTuple):
    """Words of a batch of texts: their bytes in one array, first byte, length and document."""

    data: np.ndarray
    start: np.ndarray
    length: np.ndarray
    doc: np.ndarray


def find_words(texts: pa.Array) -> Words:
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.r_[False, _WORD_BYTE[data], False]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A text's end separates words too.
    edges = offsets[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]
    begins[edges], ends[edges] = True, True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(np.r_[data, np.uint8(0)], start, end - start, np.searchsorted(offsets, start, side="right") - 1)


def split_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``DEPTH`` bytes of all words: each one's word and offset in it. The end of a word counts as a byte."""
    n = words.length // DEPTH + 1
    return np.repeat(np.arange(len(n)), n), DEPTH * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))


def _spread(value: np.ndarray) -> np.ndarray:
    value = value * _PRIME
    return value ^ (value >> np.uint64(29))


def shortened(longer: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of the contexts that ``following`` bytes extended to ``longer`` ones."""
    value = longer ^ (longer >> np.uint64(29)) ^ (longer >> np.uint64(58))
    return value * _INVERSE ^ (following.astype(np.uint64) + np.uint64(1))


def contexts(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each place in a part: the parts that reach it, their context's and extended context's hash, last and next byte.

    The byte after a word's last is 0.
    """
    word, offset = split_words(words)
    start, left, later = words.start[word] + offset, words.length[word] - offset, offset > 0
    recent = np.zeros(len(word), np.uint64)
    for back in range(RECENT, 0, -1):
        recent = recent << np.uint64(8) | np.where(later, words.data[start - np.where(later, back, 0)], 0).astype(np.uint64)
    active, last = np.arange(len(word)), (recent & np.uint64(255)).astype(np.uint8)
    # A bit above the recent bytes keeps their hashes apart from those of beginnings.
    tag, mask = np.uint64(1 << 8 * RECENT), np.uint64((1 << 8 * RECENT) - 1)
    context = np.where(later, _spread(recent | tag), np.uint64(1))
    for depth in range(DEPTH):
        following = np.where(depth < left[active], words.data[start[active] + depth], 0).astype(np.uint8)
        longer = _spread(context ^ (following + np.uint64(1)))
        yield active, context, longer, last, following
        go_on = following > 0
        active, last = active[go_on], following[go_on]
        recent = (recent[go_on] << np.uint64(8) | last) & mask
        context = np.where(later[active], _spread(recent | tag), longer[go_on])


def slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Model(NamedTuple):
    """For both classes and all documents: how often each extended context and each context occurs and how many different
    bytes follow it; and the chances of a byte after another."""

    counts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray
    pairs: np.ndarray

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood under the toxic minus that under the ordinary model, and its document.

        There is one value for each word of one or two parts, and one for every two
        neighbouring parts of a longer word, so that no expression is torn apart.
        """
        word, _ = split_words(words)
        out = np.zeros(len(word))
        for active, context, longer, last, following in contexts(words):
            shared = self.pairs[last, following]
            at, to = slot(context), slot(longer)
            total = self.totals[ALL][at]
            common = np.where(total > 0, np.minimum(1, (
                np.maximum(self.counts[ALL][to] - DISCOUNT, 0) + DISCOUNT * self.followers[ALL][at] * shared) / np.maximum(total, 1)), shared)
            chance = []
            for counts, totals, followers in zip(self.counts[:ALL], self.totals, self.followers):
                given_up = DISCOUNT * followers[at] + BACKOFF_COUNTS
                chance.append((np.maximum(counts[to] - DISCOUNT, 0) + given_up * common) / (totals[at] + BACKOFF_COUNTS))
            out[active] += np.log(chance[1]) - np.log(chance[0])
        goes_on = word[1:] == word[:-1]
        alone = ~np.r_[False, goes_on][:len(word)] & ~np.r_[goes_on, False][:len(word)]
        return np.r_[out[alone], out[:-1][goes_on] + out[1:][goes_on]], words.doc[np.r_[word[alone], word[1:][goes_on]]]


def document_evidence(evidence: np.ndarray, doc: np.ndarray, n_docs: int) -> np.ndarray:
    """Clear evidence per hundred values of each document, on a log scale."""
    n = np.bincount(doc, minlength=n_docs)
    return np.log1p(100 * np.bincount(doc, np.maximum(evidence - CLEAR, 0), n_docs) / np.maximum(n, 1))


def _step_counts(batches):
    """Rows (toxic, longer, pair, n) of texts, by step; ``pair`` is the last and the next byte."""
    for batch in batches:
        for part in by_size(batch, step_bytes=STEP_BYTES):
            words = find_words(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False)[words.doc]
            hashes = stretch_hashes(words.data, words.start, words.length)
            for value in np.unique(toxic):
                ours = np.flatnonzero(toxic == value)
                _, first, times = np.unique(hashes[ours], return_index=True, return_counts=True)
                chosen = ours[first]  # each different word is read once
                different = Words(words.data, words.start[chosen], words.length[chosen], words.doc[chosen])
                times = times[split_words(different)[0]]
                found = [(longer, last.astype(np.int32) << 8 | following, times[active])
                         for active, _, longer, last, following in contexts(different)]
                longer, pair, n = map(np.concatenate, zip(*found))
                keys, first, key = np.unique(longer, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), value, np.int32)), pa.array(keys.view(np.int64)), pa.array(pair[first]),
                     pa.array(np.bincount(key, n).astype(np.int64))], ["toxic", "longer", "pair", "n"])


def _count_contexts(batches):
    """The counts of all steps of a task, added up as long as they are few enough to hold."""
    def added(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        return iter(rows.group_by(["toxic", "longer", "pair"], use_threads=False).aggregate([("n", "sum")])
                    .rename_columns(rows.column_names).combine_chunks().to_batches())

    held, n = [], 0
    for counts in _step_counts(batches):
        held.append(counts)
        n += counts.num_rows
        if n > HELD_COUNTS:
            held = list(added(held))
            release_memory()
            n = sum(h.num_rows for h in held)
            if n > HELD_COUNTS // 2:
                yield from held
                held, n = [], 0
    if held:
        yield from added(held)


def _add_context(batches):
    for batch in batches:
        longer, pair = batch.column("longer").to_numpy().view(np.uint64), batch.column("pair").to_numpy()
        yield batch.append_column("context", pa.array(shortened(longer, pair & 255).view(np.int64)))


def count_contexts(texts: DataFrame) -> DataFrame:
    """How often each byte follows each context in ``texts`` (text, toxic).

    The context follows from the extended one and is added after the shuffle, which is a third smaller without it.
    """
    return (texts.select("text", "toxic")
            .mapInArrow(releasing(_count_contexts), "toxic int, longer long, pair int, n long")
            .groupBy("toxic", "longer", "pair").agg(F.sum("n").alias("n"))
            .mapInArrow(releasing(_add_context), "toxic int, longer long, pair int, n long, context long"))


def pair_chances(seen: DataFrame) -> np.ndarray:
    """Kneser-Ney probabilities of the next byte after a byte; at most 256² counts reach the driver."""
    pairs = seen.groupBy("pair").count().toPandas()
    counts = np.full(65536, 0.01)
    counts[pairs["pair"].to_numpy(np.int64)] += pairs["count"].to_numpy(float)
    counts = counts.reshape(256, 256)
    return counts / counts.sum(axis=1, keepdims=True)


def _fill(tables: np.ndarray, seen: DataFrame) -> None:
    """Fold the counts of ``seen`` into ``tables`` of 2^SLOT_BITS slots."""
    row = lambda at, n, total, followers: F.struct(
        F.shiftrightunsigned(at, 64 - SLOT_BITS).cast("int").alias("slot"), n.alias("n"), total.alias("total"),
        F.lit(followers).alias("followers"))
    table = (seen.select("toxic", F.explode(F.array(
        row("longer", F.col("n"), F.lit(0), 0), row("context", F.lit(0), F.col("n"), 1))).alias("s"))
        .groupBy("toxic", "s.slot").agg(*[F.sum(f"s.{c}").cast("float").alias(c) for c in ("n", "total", "followers")])).toArrow()
    for values, name in zip(tables, ("n", "total", "followers")):
        values[table.column("toxic").to_numpy(), table.column("slot").to_numpy()] = table.column(name).to_numpy()


def fit_model(labelled: DataFrame, docs: DataFrame) -> Model:
    """Class counts of ``labelled`` (text, toxic) and the shared backoff from all ``docs`` (text)."""
    tables = np.zeros((3, 3, 1 << SLOT_BITS), np.float32)
    classes = stored(count_contexts(labelled), "toxicity-classes")
    _fill(tables, classes)
    seen = stored(count_contexts(docs.select("text", F.lit(ALL).alias("toxic"))), "toxicity-contexts")
    _fill(tables, seen.join(classes.select("context").distinct(), "context", "left_semi"))
    return Model(*tables, pair_chances(seen))


def shared_model(spark: SparkSession, model: Model) -> Broadcast:
    """``model`` for all executors, as plain arrays: which slots are filled, with what, and the chances of pairs.

    Every executor keeps a copy on disk, and most slots are empty.
    """
    tables = np.stack(model[:3])
    return spark.sparkContext.broadcast((np.packbits(tables != 0), tables[tables != 0], model.pairs))


def measure(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """``docs`` (doc_id, text) as ``doc_id`` and its ``evidence`` under a shared model."""
    def run(batches):
        filled, values, pairs = shared.value
        tables = np.zeros((3, 3, 1 << SLOT_BITS), np.float32)
        tables.reshape(-1)[np.unpackbits(filled).view(bool)] = values
        model = Model(*tables, pairs)
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                words = find_words(part.column("text"))
                found = document_evidence(*model.evidence(words), part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found)], ["doc_id", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(releasing(run), "doc_id long, evidence double")


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted ridge-logistic regression by Newton steps: intercept and slope."""
    x = np.c_[np.ones(len(evidence)), evidence]
    beta, ridge = np.zeros(2), np.diag([1e-6, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.lstsq((x * (weight * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (weight * (toxic - p)) - ridge @ beta, rcond=None)[0]
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def fold(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS))


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is toxic.

    Only ``labels`` (doc_id, toxic) teach the models; pass the rows they may learn from.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int")) \
        .dropDuplicates(["doc_id"])
    sample = None
    for value in (0, 1):
        ours = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
        sample = ours if sample is None else sample.unionByName(ours)
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return docs.select("doc_id", F.lit(1.0 if totals.get(1) else 0.0).alias("score"))
    # At most 2 * MAX_LABELLED short rows are broadcast, whatever the size of the labels.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = stored(texts.withColumn("seen", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) > 0), "toxicity-labelled")
    model = shared_model(docs.sparkSession, fit_model(texts.where("seen"), docs))
    unseen = texts.where("not seen")
    judged = measure(unseen, model).join(F.broadcast(sample), "doc_id").toPandas()
    toxic = judged["toxic"].to_numpy(float)
    share = {v: totals[v] / min(totals[v], MAX_LABELLED) for v in (0, 1)}
    start, slope = fit_curve(judged["evidence"].to_numpy(float), toxic, np.where(toxic == 1, share[1], share[0]))
    return measure(docs, model).select("doc_id", (1 / (1 + F.exp(-(start + slope * F.col("evidence"))))).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    labels = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id")) != 0)
    scores = score(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` with all its columns, without the documents whose score reaches ``threshold``."""
    toxic = score(docs, labels).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.alias("docs").join(toxic.alias("toxic"), F.col("docs.doc_id") == F.col("toxic.doc_id"), "left_anti")
