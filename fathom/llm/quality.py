"""Text quality without hand-made labels: a weak-label model teaches a hashed linear scorer.

Simple heuristics each vote good, bad or nothing on a document. Expectation
maximisation estimates from their agreements how often each of them is right on good
and on bad documents (Dawid and Skene), and gives each pattern of votes a probability
of being good. These posteriors are the soft labels of a logistic regression over
hashed byte pairs, which also judges documents on which the heuristics say little.

Votes are counted over all documents; only the counts of vote patterns, at most
3^heuristics, reach the driver. The regression learns from at most ``MAX_TRAINING``
documents, in the order of a hash.

Defined cases: NULL and blank texts score 0. Rows that repeat an id are scored one by
one. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import by_size
from fathom.llm.frames import stored
from fathom.llm.hashing import stretch_hashes
from fathom.llm.toxicity import Words, find_words
from fathom.sources.tables import read_table

MAX_TRAINING = 8_000
FEATURES = 1024
#: Assumed share of good documents that a heuristic condemns. The assumption weighs ten times as much as all documents
#: together: most junk alarms one heuristic only, and without it the others would outvote that one.
FALSE_ALARMS, ASSUMED_WEIGHT = 0.002, 10
GOOD, BAD, NOTHING = "g", "b", "-"

#: Heuristic: (measure, bad from, good up to). Between the two it doesn't vote.
LIMITS = {
    "symbols": (0.08, 0.02),       # share of bytes that are neither text nor ordinary punctuation
    "capitals": (0.5, 0.2),        # share of capitals among ASCII letters
    "repetition": (0.75, 0.5),     # share of words that stood in the text before
    "exclamations": (0.3, 0.05),   # exclamation marks per word
    "bars": (0.2, 0.01),           # vertical bars, as left by tables, per word
    "shortness": (0.1, 0.02),      # one by the number of words
    "word_length": (14.0, 10.0),   # mean bytes per word
}


def _shares(text: np.ndarray, doc: np.ndarray, n_docs: int, byte_set: bytes) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[list(byte_set)] = True
    return np.bincount(doc[chosen[text]], minlength=n_docs).astype(float)


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """One number per text and heuristic."""
    n_docs = len(texts)
    raw = [(t or "").encode() for t in texts.to_pylist()]
    sizes = np.array([len(r) for r in raw], np.int64)
    text, doc = np.frombuffer(b"".join(raw), np.uint8), np.repeat(np.arange(n_docs), sizes)
    words: Words = find_words(texts)
    n = np.maximum(np.bincount(words.doc, minlength=n_docs), 1)
    hashes = stretch_hashes(words.data, words.start, words.length)
    different = np.unique((hashes >> np.uint64(32)) | (words.doc.astype(np.uint64) << np.uint64(32)))
    capitals, small = (_shares(text, doc, n_docs, bytes(range(lo, lo + 26))) for lo in (65, 97))
    return {
        "symbols": _shares(text, doc, n_docs, b"#$%&*+/<=>@[\\]^_`{|}~") / np.maximum(sizes, 1),
        "capitals": capitals / np.maximum(capitals + small, 1),
        "repetition": 1 - np.bincount((different >> np.uint64(32)).astype(np.int64), minlength=n_docs) / n,
        "exclamations": _shares(text, doc, n_docs, b"!") / n,
        "bars": _shares(text, doc, n_docs, b"|") / n,
        "shortness": 1 / n,
        "word_length": np.bincount(words.doc, words.length, n_docs) / n,
    }


def cast_votes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``votes``, one letter per heuristic."""
    def run(batches):
        for batch in batches:
            for part in by_size(batch):
                found = measures(part.column("text"))
                letters = [np.where(found[k] >= bad, BAD, np.where(found[k] <= good, GOOD, NOTHING))
                           for k, (bad, good) in LIMITS.items()]
                votes = ["".join(v) for v in zip(*letters)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(votes, pa.string())], ["doc_id", "votes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, votes string")


def estimate_accuracies(counts: dict[str, int], steps: int = 100) -> tuple[np.ndarray, dict[str, float]]:
    """Expectation maximisation over vote patterns and how often each occurs.

    Returns, for each heuristic, the chances of a vote for good and for bad on a good
    and on a bad document, and each pattern's probability of being good.
    """
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    votes = np.array([[[c == GOOD, c == BAD] for c in p] for p in patterns], float)
    good = np.where(votes[:, :, 1].any(axis=1), 0.1, 0.95)
    for _ in range(steps):
        weight = np.stack([n * good, n * (1 - good)])
        cast = np.einsum("cp,pjv->cjv", weight, votes)
        assumed = ASSUMED_WEIGHT * n.sum() * np.array([[[1 - FALSE_ALARMS, FALSE_ALARMS]], [[0, 0]]]) + 0.1
        chances = (cast + assumed) / (cast + assumed).sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (n.sum() + 2)
        logs = np.log(prior) + np.einsum("pjv,cjv->pc", votes, np.log(chances))
        good = 1 / (1 + np.exp(np.clip(logs[:, 1] - logs[:, 0], -50, 50)))
    return chances, dict(zip(patterns, good.tolist()))


def byte_pairs(texts: pa.Array) -> np.ndarray:
    """Root of the share of each hashed pair of adjacent bytes, one row per text."""
    raw = [(t or "").encode() for t in texts.to_pylist()]
    out = np.zeros((len(raw), FEATURES), np.float32)
    for i, r in enumerate(raw):
        b = np.frombuffer(r, np.uint8).astype(np.uint32)
        if len(b) > 1:
            pairs = ((b[:-1] * 256 + b[1:]) * np.uint32(2654435761)) >> np.uint32(22)
            out[i] = np.sqrt(np.bincount(pairs, minlength=FEATURES) / len(pairs))
    return out


def fit_scorer(features: np.ndarray, good: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic regression on soft labels by accelerated gradient steps; the last weight is the intercept."""
    x = np.c_[features, np.ones(len(features), np.float32)]
    weights, ahead, ridge = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 1e-5
    good = good.astype(np.float32)
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - good) / len(x) + ridge * ahead
        new = ahead - 2.0 * slope  # rows have length √2, so the curvature is at most 1/2
        ahead, weights = (new + step / (step + 3) * (new - weights)).astype(np.float32), new.astype(np.float32)
    return weights


def score(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is of good quality."""
    votes = stored(cast_votes(docs), "quality-votes")
    _, good = estimate_accuracies({r["votes"]: r["count"] for r in votes.groupBy("votes").count().collect()} or
                                  {NOTHING * len(LIMITS): 1})
    chosen = votes.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id") \
        .limit(MAX_TRAINING)

    def features(batches):
        for batch in batches:
            for part in by_size(batch):
                rows = byte_pairs(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("votes"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                                 ["votes", "features"])

    # At most MAX_TRAINING short rows are broadcast.
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "votes") \
        .mapInArrow(features, "votes string, features binary").toPandas()
    weights = fit_scorer(np.frombuffer(b"".join(training["features"]), np.float32).reshape(-1, FEATURES),
                         training["votes"].map(good).to_numpy(float)) if len(training) else np.zeros(FEATURES + 1)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            for part in by_size(batch):
                rows = byte_pairs(part.column("text"))
                line = (rows @ shared.value[:-1] + shared.value[-1]).astype(np.float64)
                judged = np.where(rows.any(axis=1), 1 / (1 + np.exp(-line)), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(judged)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document and whether it is good enough to keep."""
    return score(read_table(spark, data_dir, "documents")).select(
        "doc_id", "score", (F.col("score") >= 0.5).alias("keep"))
