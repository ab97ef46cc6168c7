"""Byte-pair encoding and decoding with an index of pair occurrences.

All distinct words of a step are encoded together. An index maps each mergeable
pair to all its positions; pairs are applied in ascending rank, each to all its
positions at once, and only the lists of the neighbouring pairs are updated. Words
don't interact, so every word gets the merges that it would get on its own.

The vocabulary is a tokenizer file (JSON) with byte-level BPE and word-end marks:
texts are normalised to NFC and lower-cased, split into words by the file's pattern,
and white space is dropped. It is read once on Spark's driver and broadcast; its
size doesn't depend on the data.

Defined cases: NULL and blank texts have no tokens. The file's special tokens are
recognised inside texts. Rows that repeat an id are encoded one by one. Other
columns are ignored.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import by_size
from fathom.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Tokens after which a finished part of a step is passed on.
PART_TOKENS = 500_000
#: Text bytes whose words share an index. Common words are encoded once per step, so steps are long.
STEP_BYTES = 4_000_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    itself where it is printable and no space, else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Merge table and patterns of a tokenizer file as arrays."""

    def __init__(self, spec: dict):
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: w for w, i in {**ids, **self.special}.items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.inner = np.array([ids[c] for c in byte_letters()], np.int32)
        self.last = np.array([ids[c + suffix] for c in byte_letters()], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        keys, first = np.unique(keys, return_index=True)
        self.pair_keys, self.pair_ranks = keys, first.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = pattern.replace(r"\s", r"\p{White_Space}")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it never merges."""
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)


def _alternate(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping occurrences (as in "aaa"), every second one of each run."""
    chained = np.r_[False, after[:-1] == at[1:]]
    run_start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
    return (np.arange(len(at)) - run_start) % 2 == 0


def merge_words(symbols: np.ndarray, last: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to concatenated words. ``last`` marks the last symbol of each word.

    Returns the symbols and a mask of those that remain.
    """
    n = len(symbols)
    symbols, alive = symbols.copy(), np.ones(n, bool)
    after = np.where(last, -1, np.arange(1, n + 1)).astype(np.int32)
    before = np.where(np.r_[True, last[:-1]], -1, np.arange(-1, n - 1)).astype(np.int32)
    newest, step = np.zeros(n, np.int32), 0  # the step that made a symbol, which also covers the pair to its right
    places: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(at: np.ndarray) -> None:
        ranks = vocabulary.ranks(symbols[at], symbols[after[at]])
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        bounds = [0, *cuts.tolist(), len(at)]
        for rank, lo, hi in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in places:
                places[rank] = []
                heapq.heappush(active, rank)
            places[rank].append(at[lo:hi])

    add(np.flatnonzero(after >= 0).astype(np.int32))
    while active:
        rank = heapq.heappop(active)
        lists = places.pop(rank)
        at = lists[0]
        if len(lists) > 1:
            at = np.sort(np.concatenate(lists))
            at = at[np.r_[True, at[1:] != at[:-1]]]
        at = at[alive[at] & (after[at] >= 0)]
        at = at[vocabulary.ranks(symbols[at], symbols[after[at]]) == rank]
        if len(at) > 1 and (after[at[:-1]] == at[1:]).any():
            at = at[_alternate(at, after[at])]
        if not len(at):
            continue
        gone = after[at]
        symbols[at], alive[gone], after[at] = vocabulary.merged[rank], False, after[gone]
        inner = at[after[at] >= 0]
        before[after[inner]] = inner
        step += 1
        newest[at] = step
        left = before[at]
        left = left[left >= 0]
        add(np.concatenate([left[newest[left] != step], inner]))
    return symbols, alive


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find_words = regex.compile(vocabulary.word_pattern).findall
        self.split_space = regex.compile(r"\P{White_Space}+").findall
        self.separators = regex.compile("[\x1c-\x1f]").search  # white space to str.split() alone
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") \
            if vocabulary.special else None

    def chunks(self, text: str) -> list[str]:
        """The normalised text between white space, which words never cross; special tokens stand alone."""
        pieces = self.special.split(text) if self.special and self.special.search(text) else [text]
        out: list[str] = []
        for i, piece in enumerate(pieces):
            if i % 2:
                out.append(piece)
            else:
                # Character by character, the capital sigma has one lower-case form.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                out += self.split_space(piece) if self.separators(piece) else piece.split()
        return out

    def encode(self, texts: list[str | None]) -> Iterator[pa.ListArray]:
        """Token ids of the texts, in order, as one or more arrays."""
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        each = [np.fromiter(map(known.__getitem__, self.chunks(t)), np.int32) if t else np.empty(0, np.int32) for t in texts]
        ids, starts, lengths = self._encode_chunks(list(known))
        known.clear()
        sizes = np.array([lengths[w].sum() for w in each], np.int64)
        lo = 0
        while lo < len(each):
            hi = max(lo + 1, lo + int(np.searchsorted(np.cumsum(sizes[lo:]), PART_TOKENS)))
            words = np.concatenate(each[lo:hi])
            n = lengths[words]
            ends = np.cumsum(n)
            flat = ids[np.repeat(starts[words] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
            yield pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes[lo:hi])].astype(np.int32), flat)
            lo = hi

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all distinct chunks, and where each chunk's ids start and how many they are."""
        special = self.vocabulary.special
        words = [[] if c in special else [w.encode() for w in self.find_words(c)] for c in chunks]
        raw = [w for ws in words for w in ws]
        data = np.frombuffer(b"".join(raw), np.uint8)
        last = np.zeros(len(data), bool)
        last[np.cumsum([len(w) for w in raw], dtype=np.int64) - 1] = True
        symbols, alive = merge_words(np.where(last, self.vocabulary.last[data], self.vocabulary.inner[data]), last,
                                     self.vocabulary) if len(data) else (np.empty(0, np.int32), np.empty(0, bool))
        tokens = np.r_[0, np.cumsum(alive)]
        sizes = np.array([sum(map(len, ws)) for ws in words], np.int64)
        ends = np.cumsum(sizes)
        starts, lengths = tokens[ends - sizes], tokens[ends] - tokens[ends - sizes]
        ids = symbols[alive]
        named = [i for i, c in enumerate(chunks) if c in special]
        starts[named], lengths[named] = len(ids) + np.arange(len(named)), 1
        return np.r_[ids, np.array([special[chunks[i]] for i in named], np.int32)].astype(np.int32), starts, lengths


def decode(ids: pa.ListArray, names: pa.Array) -> pa.Array:
    """The tokens' names joined by spaces, which is how a tokenizer without a decoder prints ids."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pc.take(names, ids.values)), " ")


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (the text's tokens) and ``decoded`` (what they decode to)."""
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(json.load(file))

    def run(batches):
        vocabulary = Vocabulary(shared.value)
        encoder, names = Encoder(vocabulary), pa.array(vocabulary.names)
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                at = 0
                for ids in encoder.encode(part.column("text").to_pylist()):
                    yield pa.RecordBatch.from_arrays([part.column("doc_id").slice(at, len(ids)), ids, decode(ids, names)],
                                                     ["doc_id", "ids", "decoded"])
                    at += len(ids)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encode_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document as the input of a training run: ``doc_id``, ``n_tokens``, ``ids``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return round_trip(docs, path).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return round_trip(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
