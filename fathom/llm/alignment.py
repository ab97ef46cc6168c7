"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes into tokens. Wherever tokens of both end at the same
byte, a group ends, so a group holds the same bytes in both. Two tokens of a group are
linked. Tokens that are linked in many documents are good translations of each other,
for example to move a model's embeddings to another vocabulary.

Neither tokenizer joins a space to the visible character before it, so texts are cut there,
and each distinct piece of a step is aligned once. The token-byte matrices A and B of the
pieces have a row per token and a column per byte. A·Bᵀ has the overlapping tokens; where
a token overlaps none of the tokens before, a group begins. The product of the
token-group matrices has the links, with one row for all equal tokens of a piece, so that
long groups of repeated tokens stay small.

How many documents hold a pair linked is summed over the corpus by pair; each step asks once for
each of its pairs. The highest count of every token is one number per entry of the vocabulary, so it is
sent to all tasks.

Defined cases: texts that are NULL or empty, or that a tokenizer doesn't give back byte by byte, have
no tokens: their figures are 0. Rows that repeat an id are aligned and counted one by one. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.batches import by_size, releasing
from fathom.llm.bpe import byte_letters
from fathom.llm.frames import stored
from fathom.llm.sparse import Csr, from_entries, multiply
from fathom.sources.tables import read_table

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text bytes that are aligned together. Common words are aligned once per step, so steps are long.
STEP_BYTES = 3_000_000
#: Pieces that a tokenizer gets at once, and that are aligned at once.
PART, ALIGNED = 5_000, 20_000
#: How byte-level vocabularies of this kind split texts into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text bytes for which there is one bucket of pairs, and the fewest buckets.
BUCKET_BYTES, MIN_BUCKETS = 16_000_000, 64
SPACE = "▁"  # stands for a space in the second vocabulary

FIGURES = ("n_a", "n_b", "n_groups", "n_links")


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens. Control strings inside texts are plain text to both.

    The first is given as a tokenizer file (JSON) whose tokens are numbered in the order of their merges.
    """

    def __init__(self, first: str, second: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        spec = json.loads(first)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        control = {t["content"] for t in spec["added_tokens"]}
        names = {i: bytes(letters[c] for c in name) for name, i in spec["model"]["vocab"].items() if name not in control}
        self.first = Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks={name: i for i, name in names.items()}, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the second vocabulary has tokens with a space after other characters")
        self.bytes = (pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary()),
                      pa.array([bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                                for i, p in enumerate(pieces)], pa.binary()))
        self.lone_space = self.second.piece_to_id(SPACE)

    def encode_first(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, each with a space before it, and how many each piece has.

        Many pieces are one text to the tokenizer; their lengths part the tokens again. White space at the end of a piece
        would join the next space, so such a piece ends a text.
        """
        cuts = [i + 1 for i, p in enumerate(pieces) if not p or p[-1].isspace()]
        cuts = sorted({0, len(pieces), *cuts, *range(0, len(pieces), PART)})
        ids = np.concatenate([np.empty(0, np.int64), *(np.array(self.first.encode_ordinary(" " + " ".join(pieces[a:b])), np.int64)
                                                       for a, b in zip(cuts, cuts[1:]))])
        ends = np.cumsum(pc.binary_length(self.bytes[0].take(pa.array(ids))).to_numpy())
        return ids, np.diff(np.searchsorted(ends, np.cumsum([0] + [len(p.encode()) + 1 for p in pieces]), side="right"))

    def encode_second(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for the second tokenizer, which adds the space itself, but not to an empty text."""
        ids, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for lo in range(0, len(pieces), PART):
            lists = [found or [self.lone_space] for found in self.second.encode(pieces[lo:lo + PART], num_threads=1)]
            ids.append(np.fromiter(chain.from_iterable(lists), np.int64))
            counts.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=1)
def _tokenizers(first: str, second: bytes) -> Tokenizers:
    return Tokenizers(first, second)


class Pieces(NamedTuple):
    """Aligned pieces: whether both tokenizers give a piece's bytes back, its figures (a column each), its groups as
    text, and its links, counted by pair. A pair is the first token's id · 2³² + the second's."""

    whole: np.ndarray
    figures: np.ndarray
    groups: list[bytes]
    links: Csr
    pairs: np.ndarray


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes)]


def _joined(starts: np.ndarray, texts: pa.Array, separator: bytes) -> pa.Array:
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), texts), separator)


def align_pieces(pieces: list[str], tokenizers: Tokenizers) -> Pieces:
    n = len(pieces)
    want = pa.array([b" " + p.encode() for p in pieces], pa.binary())
    encoded = tokenizers.encode_first(pieces), tokenizers.encode_second(pieces)
    whole = np.ones(n, bool)
    for (ids, counts), names in zip(encoded, tokenizers.bytes):
        whole &= pc.equal(_joined(_starts(counts), names.take(pa.array(ids)), b""), want).to_numpy(zero_copy_only=False)
    tokens = [(ids[np.repeat(whole, counts)], np.where(whole, counts, 0)) for ids, counts in encoded]
    (a, count_a), (b, count_b) = tokens
    size_a, size_b = (pc.binary_length(names.take(pa.array(ids))).to_numpy() for (ids, _), names in zip(tokens, tokenizers.bytes))

    total = int(size_a.sum())
    bytes_of_a = Csr(_starts(size_a), np.arange(total), np.ones(total, np.int64))
    b_of_bytes = Csr(np.arange(total + 1), np.repeat(np.arange(len(b)), size_b), np.ones(total, np.int64))
    overlaps = multiply(bytes_of_a, b_of_bytes)
    least, most = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    opens = np.r_[True, least[1:] > most[:-1]][:len(a)]
    group_a, group_b = np.cumsum(opens) - 1, np.empty(len(b), np.int64)
    group_b[overlaps.columns] = group_a[overlaps.rows()]
    n_groups = int(opens.sum())
    piece_a = np.repeat(np.arange(n), count_a)
    per_piece = np.bincount(piece_a[opens], minlength=n)

    decimals = pa.array([b"%d" % i for i in range(max(map(len, tokenizers.bytes)))], pa.binary())
    sides = [_joined(_starts(np.bincount(group, minlength=n_groups)), decimals.take(pa.array(ids)), b",")
             for ids, group in ((a, group_a), (b, group_b))]
    groups = _joined(_starts(per_piece), pc.binary_join_element_wise(*sides, b"|"), b";").to_pylist()

    kinds, row = np.unique(piece_a << 32 | a, return_inverse=True)  # equal tokens of a piece share a row
    links = multiply(from_entries(row, group_a, None, len(kinds)), from_entries(group_b, b, None, n_groups))
    kind = kinds[links.rows()]
    pairs, pair = np.unique((kind & 0xFFFFFFFF) << 32 | links.columns, return_inverse=True)
    links = from_entries(kind >> 32, pair, links.values, n)
    figures = np.stack([count_a, count_b, per_piece, links.times(np.ones(len(pairs), np.int64))], axis=1)
    return Pieces(whole, figures, groups, links, pairs)


def joined_pieces(parts: list[Pieces]) -> Pieces:
    """The pieces of all ``parts``, one part after the other, with their pairs in one list."""
    pairs, place = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    before = _starts([len(p.pairs) for p in parts])
    columns = [place[n + p.links.columns].astype(np.int32) for n, p in zip(before, parts)]
    links = Csr(_starts(np.concatenate([np.diff(p.links.starts) for p in parts])), np.concatenate(columns),
                np.concatenate([p.links.values for p in parts]))
    return Pieces(np.concatenate([p.whole for p in parts]), np.concatenate([p.figures for p in parts]),
                  list(chain.from_iterable(p.groups for p in parts)), links, pairs)


#: The space after a visible character ends a piece; other spaces stand inside or before one.
_cut = re.compile(r"(?<=\S) ").split


class Step(NamedTuple):
    """Aligned documents: their pieces in order (none, if a text has no tokens) and how often each piece occurs."""

    pieces: Pieces
    order: list[np.ndarray]
    words: Csr


def align_texts(texts: list[str | None], tokenizers: Tokenizers) -> Step:
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    order = [np.fromiter(map(known.__getitem__, _cut(t)), np.int32) if t else np.empty(0, np.int32) for t in texts]
    names = list(known)
    pieces = joined_pieces([align_pieces(names[lo:lo + ALIGNED], tokenizers) for lo in range(0, max(len(names), 1), ALIGNED)])
    order = [o if pieces.whole[o].all() else o[:0] for o in order]
    docs = np.repeat(np.arange(len(order)), [len(o) for o in order])
    return Step(pieces, order, from_entries(docs, np.concatenate([*order, np.empty(0, np.int32)]), None, len(order)))


def group_text(step: Step, doc: int) -> bytes:
    """A document's groups as decimal ids: ``a1,a2|b1;a3|b2,b3``."""
    return b";".join([step.pieces.groups[i] for i in step.order[doc].tolist()])


def _buckets(pairs: np.ndarray, buckets: int) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def pack(numbers: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones and so on: the upper bytes of small numbers are alike and compress well."""
    return np.ascontiguousarray(numbers).reshape(-1).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _vocabularies(docs: DataFrame, first_path: str, second_path: str):
    with open(first_path, encoding="utf-8") as first, open(second_path, "rb") as second:
        return docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))


def token_groups(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """``doc_id`` and ``groups``: the aligned token ids of every document as text, ``a1,a2|b1;a3|b2,b3``."""
    shared = _vocabularies(docs, first_path, second_path)

    def run(batches):
        tokenizers = _tokenizers(*shared.value)
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                step = align_texts(part.column("text").to_pylist(), tokenizers)
                for i, doc in enumerate(part.column("doc_id")):
                    yield pa.RecordBatch.from_arrays([pa.array([doc.as_py()], pa.int64()), pa.array([group_text(step, i).decode()])],
                                                     ["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(releasing(run), "doc_id long, groups string")


def _aligned_steps(docs: DataFrame, shared, buckets: int) -> DataFrame:
    """A row per step with its documents, and a row per step and bucket with the pairs it asks for.

    ``pairs`` are sorted; ``n`` says in how many documents of the step each stands. The other numbers are packed.
    """
    packed = ("figures", "word_sizes", "words", "word_counts", "link_sizes", "links", "link_counts")
    parts = (*packed, "pairs", "n")
    schema = pa.schema([("step", pa.int64()), ("bucket", pa.int32()), ("ids", pa.list_(pa.int64())),
                        ("digests", pa.list_(pa.string())), *((p, pa.binary()) for p in parts)])

    def rows_of(part: pa.RecordBatch, number: int, tokenizers: Tokenizers) -> pa.RecordBatch:
        step = align_texts(part.column("text").to_pylist(), tokenizers)
        links, pairs, words = step.pieces.links, step.pieces.pairs, step.words
        n = np.bincount(multiply(words, links).columns, minlength=len(pairs)).astype(np.int32)
        figures = np.stack([words.times(f) for f in step.pieces.figures.T])
        digests = [hashlib.sha256(group_text(step, i)).hexdigest() if len(o) else "" for i, o in enumerate(step.order)]
        arrays = (figures, np.diff(words.starts), words.columns, words.values, np.diff(links.starts), links.columns, links.values)
        rows = [{"step": number, "bucket": -1, "ids": part.column("doc_id").to_pylist(), "digests": digests, "pairs": pairs.tobytes(),
                 **{p: pack(x if p == "figures" else x.astype(np.int32)) for p, x in zip(packed, arrays)}}]
        bucket = _buckets(pairs, buckets)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows += [{"step": number, "bucket": b, "pairs": pairs[mine].tobytes(), "n": n[mine].tobytes()}
                 for b in np.flatnonzero(np.diff(cuts)).tolist() for mine in [order[cuts[b]:cuts[b + 1]]]]
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def run(batches):
        tokenizers = _tokenizers(*shared.value)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in by_size(batch, step_bytes=STEP_BYTES):
                yield rows_of(part, number, tokenizers)
                number += 1

    return stored(docs.select("doc_id", "text").mapInArrow(
        releasing(run), "step long, bucket int, ids array<long>, digests array<string>, " + ", ".join(f"{p} binary" for p in parts)), "aligned")


def _total(key, group):
    """Each pair's documents in all steps, given back to every step that asked; and each first token's highest count, without a step."""
    asked = [np.frombuffer(x, np.int64) for x in group.column("pairs").to_pylist()]
    pairs, at = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.zeros(len(pairs), np.int64)
    np.add.at(totals, at, np.concatenate([np.frombuffer(x, np.int32) for x in group.column("n").to_pylist()]))
    tokens = pairs >> 32
    first = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
    ends = np.cumsum([len(x) for x in asked])
    return pa.table({
        "step": pa.array([*group.column("step").to_pylist(), None], pa.int64()),
        "bucket": pa.array([key[0].as_py()] * (len(asked) + 1), pa.int32()),
        "totals": pa.array([*(totals[at[end - len(x):end]].tobytes() for end, x in zip(ends, asked)),
                            np.r_[tokens[first], np.maximum.reduceat(totals, first)].tobytes()], pa.binary())})


def _highest(answers: DataFrame) -> np.ndarray:
    """For each first token the count of its best pair: one number per entry of the vocabulary, whatever the corpus."""
    def unpack(batches):
        for batch in batches:
            for blob in batch.column("totals").to_pylist():
                tokens, counts = np.frombuffer(blob, np.int64).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "n"])

    rows = answers.where("step is null").select("totals").mapInArrow(unpack, "token long, n long") \
        .groupBy("token").agg(F.max("n").alias("n")).toArrow()
    tokens, counts = rows.column("token").to_numpy(), rows.column("n").to_numpy()
    highest = np.zeros(int(tokens.max()) + 1 if len(tokens) else 1, np.int64)
    highest[tokens] = counts
    return highest


def link_scores(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Per document: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``; ``n_best``, the links that no other partner
    of their first token beats in the corpus; ``count_sum``, the documents that hold each link's pair, summed over links; and
    ``digest`` of the groups (see ``token_groups``; '' without tokens)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, size // BUCKET_BYTES)
    steps = _aligned_steps(docs, _vocabularies(docs, first_path, second_path), buckets)
    answers = stored(steps.where("bucket >= 0").select("step", "bucket", "pairs", "n").groupBy("bucket")
                     .applyInArrow(_total, "step long, bucket int, totals binary"), "pair-totals")
    shared = docs.sparkSession.sparkContext.broadcast(_highest(answers))

    def score(batches):
        highest = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                matrix = lambda name: Csr(_starts(unpack(row[f"{name}_sizes"], np.int32)), unpack(row[f"{name}s"], np.int32),
                                          unpack(row[f"{name}_counts"], np.int32))
                pairs = np.frombuffer(row["pairs"], np.int64)
                totals = np.empty(len(pairs), np.int64)
                replies = sorted(row["replies"] or [], key=lambda r: r["bucket"])
                totals[np.argsort(_buckets(pairs, buckets), kind="stable")] = np.concatenate(
                    [np.empty(0, np.int64), *(np.frombuffer(r["totals"], np.int64) for r in replies)])
                links, words = matrix("link"), matrix("word")
                best = totals == highest[pairs >> 32]
                figures = [*unpack(row["figures"], np.int64).reshape(len(FIGURES), -1), *(words.times(links.times(x)) for x in (best, totals))]
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), *map(pa.array, figures), pa.array(row["digests"])],
                                                 ["doc_id", *FIGURES, "n_best", "count_sum", "digest"])

    replies = answers.where("step is not null").groupBy("step").agg(F.collect_list(F.struct("bucket", "totals")).alias("replies"))
    return steps.where("bucket < 0").drop("bucket", "n").join(replies, "step", "left").mapInArrow(
        releasing(score), "doc_id long, " + ", ".join(f"{f} long" for f in (*FIGURES, "n_best", "count_sum")) + ", digest string")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_scores(read_table(spark, data_dir, "documents"), os.path.join(folder, FIRST_FILE), os.path.join(folder, SECOND_FILE)) \
        .withColumnRenamed("digest", "groups_sha256")
