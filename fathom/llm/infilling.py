"""Fill-in-the-middle transformation of documents.

A language model learns to fill gaps from texts whose parts change places: prefix, suffix,
middle, each behind its mark, or suffix, prefix, middle. Where a text is cut, which
order it takes and whether it stays plain follow from a hash of its id, so reruns agree.

The texts of a step are one byte array. Cuts are found by scanning for token starts. All bytes of
a part move by the same distance; the differences between these shifts stand at the cuts, their
running sum is every byte's shift, and one scatter builds all outputs. To restore texts, the
marks are found in the outputs, and the same shifts gather the bytes back. Both work in blocks, so
besides the places of its tokens, a very long text needs no large arrays.

Defined cases: a NULL text is empty, and stays plain, as do texts that contain a mark. A NULL id
counts as an empty string. Rows that repeat an id are cut alike. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fathom.llm.batches import by_size, joined_bytes
from fathom.sources.tables import read_table

#: The marks are "<", one of these letters and ">"; they stand before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"PSM"
#: Of 100 texts, how many are transformed, and of 100 of these, how many have the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20
MARK = 3
#: Bytes that are moved at once.
BLOCK = 1 << 20


def find_marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin, and the text that each stands in."""
    at = np.flatnonzero(data[:-2] == ord("<")) if len(data) > 2 else np.empty(0, np.int64)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], (PREFIX, SUFFIX, MIDDLE))]
    holder = np.searchsorted(bounds, at, side="right") - 1
    inside = at + MARK <= bounds[holder + 1]
    return at[inside], holder[inside]


def _letters(data: np.ndarray) -> np.ndarray:
    return ((data | 32) - np.uint8(97)) < 26


def token_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where tokens begin: runs of the letters A to Z, and every other character alone."""
    found = []
    for lo in range(0, len(data), BLOCK):
        part = data[lo:lo + BLOCK]
        letter = _letters(part)
        follows = np.r_[lo > 0 and bool(_letters(data[lo - 1:lo])[0]), letter[:-1]]
        first = np.zeros(len(part), bool)
        inside = bounds[(bounds >= lo) & (bounds < lo + len(part))] - lo
        first[inside] = True
        found.append(lo + np.flatnonzero(((part & 0xC0) != 0x80) & (~(letter & follows) | first)))
    return np.concatenate(found or [np.empty(0, np.int64)])


def _shifts(at: np.ndarray, shift: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The shift of each of ``size`` bytes, block by block. Segments begin at ``at``, in ascending order; empty ones are passed over."""
    steps = np.diff(np.r_[0, shift])
    carried = 0
    for lo in range(0, size, BLOCK):
        hi = min(lo + BLOCK, size)
        mine = slice(*np.searchsorted(at, (lo, hi)))
        change = np.zeros(hi - lo, np.int64)
        np.add.at(change, at[mine] - lo, steps[mine])
        change[0] += carried
        moved = np.cumsum(change)
        carried = int(moved[-1])
        yield slice(lo, hi), np.arange(lo, hi) + moved


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def rearrange(texts: pa.Array, draws: np.ndarray) -> dict[str, pa.Array]:
    """Outputs of the texts. ``draws`` has four random numbers for each: two cuts, whether it changes, and the order."""
    data, bounds = joined_bytes(texts)
    starts = token_starts(data, bounds[:-1])
    first = np.searchsorted(starts, bounds)
    n = np.diff(first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    ends = np.r_[starts, len(data)]
    # The place of the n-th token is the end of the text.
    cut = np.where(cuts < n[:, None], ends[np.minimum(first[:-1, None] + cuts, len(starts))], bounds[1:, None])
    marked = np.zeros(len(n), bool)
    marked[find_marks(data, bounds)[1]] = True
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= TRANSFORMED)
    late = ~plain & (draws[:, 3] % 100 < SUFFIX_FIRST)

    lengths = np.diff(np.c_[bounds[:-1], cut, bounds[1:]], axis=1)  # of prefix, middle and suffix
    prefix, middle, suffix = lengths.T
    begins = np.r_[0, np.cumsum(bounds[1:] - bounds[:-1] + np.where(plain, 0, 3 * MARK))]
    to = begins[:-1]
    to_prefix = to + np.where(late, 2 * MARK + suffix, MARK)
    to_suffix = to + np.where(late, MARK, 2 * MARK + prefix)
    to_middle = to + 3 * MARK + prefix + suffix
    segments = np.c_[bounds[:-1], cut]
    targets = np.where(plain[:, None], segments - bounds[:-1, None] + to[:, None], np.c_[to_prefix, to_middle, to_suffix])
    out = np.empty(begins[-1], np.uint8)
    for mine, place in _shifts(segments.ravel(), (targets - segments).ravel(), len(data)):
        out[place] = data[mine]
    for letter, place in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        at = place[~plain] - MARK
        out[at], out[at + 1], out[at + 2] = ord("<"), letter, ord(">")

    def characters(a: np.ndarray, b: np.ndarray) -> pa.Array:
        counts = [int(((data[i:j] & 0xC0) != 0x80).sum()) for i, j in zip(a.tolist(), b.tolist())]
        return pa.array(np.array(counts, np.int64), mask=plain)

    return {"n": pa.array(n), "form": pa.array(np.where(plain, "plain", np.where(late, "spm", "psm")).tolist(), pa.string()),
            "prefix_chars": characters(bounds[:-1], cut[:, 0]), "middle_chars": characters(cut[:, 0], cut[:, 1]),
            "output": _strings(out, begins)}


def rebuild(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that were rearranged, from the outputs and their forms alone."""
    data, bounds = joined_bytes(outputs)
    plain = pc.equal(forms, "plain").to_numpy(zero_copy_only=False)
    late = pc.equal(forms, "spm").to_numpy(zero_copy_only=False)
    marks, holder = find_marks(data, bounds)
    marks = marks[~plain[holder]].reshape(-1, 3)  # every other output has three
    second = np.repeat(bounds[1:, None], 3, axis=1)
    second[~plain] = marks
    stop = np.c_[second[:, 1:], bounds[1:]]
    begin = np.where(plain[:, None], np.c_[bounds[:-1], second[:, 1:]], second + MARK)
    stop[plain] = bounds[1:][plain, None]
    # Columns in the order of the text: prefix, middle, suffix.
    column = np.where(late[:, None], [1, 2, 0], [0, 2, 1])
    column[plain] = [0, 1, 2]
    source, end = np.take_along_axis(begin, column, 1), np.take_along_axis(stop, column, 1)
    sizes = end - source
    starts = np.r_[0, np.cumsum(sizes.ravel())]
    text = np.empty(starts[-1], np.uint8)
    for mine, place in _shifts(starts[:-1], source.ravel() - starts[:-1], len(text)):
        text[mine] = data[place]
    return _strings(text, starts[::3])


def fill_in_middle(docs: DataFrame, seed: str = "1") -> DataFrame:
    """``doc_id``, ``n`` tokens, ``form`` (plain, psm or spm), ``prefix_chars``, ``middle_chars`` and ``output``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]

    def run(batches):
        for batch in batches:
            for part in by_size(batch):
                drawn = np.stack([part.column(f"draw_{i}").to_numpy() for i in range(4)], axis=1)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **rearrange(part.column("text"), drawn)})

    return docs.select("doc_id", "text", *draws).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` (with ``form`` and ``output``) and the original text as ``restored``."""
    def run(batches):
        for batch in batches:
            for part in by_size(batch, "output"):
                yield pa.RecordBatch.from_arrays([*part.columns, rebuild(part.column("output"), part.column("form"))],
                                                 [*part.schema.names, "restored"])

    kept = rearranged.drop("restored")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("restored", StringType())]))


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill gaps, with digests of the output and of the text read back from it."""
    return restore(fill_in_middle(read_table(spark, data_dir, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
