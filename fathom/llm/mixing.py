"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. What a whole number of copies of the
source gives is certain; the remainder is a sample without replacement. For it,
every document draws a random number, and documents are ranked by its odds divided
by the odds of their inclusion probability (Rosén's Pareto sampling). The sample is
of fixed size: documents are taken in this order until the words are used up.
Inclusion probabilities are unequal: they rise with the root of a document's
length, since an extra copy of a short text is memorised more easily.

Draws depend on the seed and the id alone, so reruns agree.

Defined cases: NULL is a source like any other, the last in order. A document
without words gets no copies. Rows that repeat an id are sampled one by one but
draw alike. With no words at all, every target is 0. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.frames import lookup_join, stored
from fathom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
#: Slices of the order in which the words of a source are summed before rows are ranked.
SLICES = 2048
#: Further passes, in which documents that still fit use up the words left.
FILL_PASSES = 2


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    All words are shared out by weight. A target stops at ``max_repeats`` times the
    source's size; what is above it is shared again among the others. Sources are
    filled in the order of cap by weight: as soon as one stays below its cap, so do
    all that follow, and they share the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("level", F.first(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level")), True)
                    .over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target")))


def pareto_rank(doc_id: Column, inclusion: Column, seed: int) -> Column:
    """Random odds divided by inclusion odds, mapped from (0, ∞) to (0, 1)."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), inclusion))
    ratio = (draw / (1 - draw)) / (chance / (1 - chance))
    return ratio / (1 + ratio)


def _take_in_order(rows: DataFrame) -> DataFrame:
    """Mark rows as ``extra`` in rank order while the words of a source last.

    ``rows`` has ``room``, the words that its source may still take. Slices of the
    order are summed first, so no task sees a whole source.
    """
    fits = ~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("room"))
    rows = rows.withColumn("slice", F.when(fits, F.floor(F.col("rank") * SLICES)).otherwise(
        -1 - F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))))
    used = F.when(fits, F.col("size")).otherwise(0)
    sums = rows.groupBy("source", "slice").agg(F.sum(used).alias("words"))
    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("_s"), F.col("slice").alias("_slice"),
                       F.coalesce(F.sum("words").over(order), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "slice").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(sums, F.col("source").eqNullSafe(F.col("_s")) & (F.col("slice") == F.col("_slice")))
            .withColumn("extra", F.col("extra") | (fits & (F.col("before") + F.sum(used).over(inside) <= F.col("room"))))
            .drop("_s", "_slice", "before", "slice"))


def mix(docs: DataFrame, size: Column, weights=WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``copies`` and ``taken`` (words, repeats counted)."""
    rows = stored(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    lean = F.sqrt("size")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       F.sum(lean * F.col("size")).alias("lean_words"))
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    plan = stored(targets.join(sizes.select(F.col("source").alias("_s"), "lean_words"),
                               F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), "mix-targets")
    repeats = F.least(F.lit(float(max_repeats)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    whole = F.floor(repeats + 1e-12)
    inclusion = (repeats - whole) * lean * F.try_divide("source_size", "lean_words")
    rows = (lookup_join(rows, plan, ["source"])
            .withColumn("whole", whole)
            .withColumn("room", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
            .withColumn("rank", pareto_rank(F.col("doc_id"), F.coalesce(inclusion, F.lit(0.0)), seed))
            .withColumn("extra", F.lit(False)).drop("lean_words"))
    for step in range(1 + FILL_PASSES):
        rows = stored(_take_in_order(rows), "mix-taken")
        if step < FILL_PASSES:
            used = stored(rows.groupBy("source").agg(
                F.first("target").alias("_t"), F.first("whole").alias("_w"), F.first("source_size").alias("_n"),
                F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("_used"))
                .select("source", F.greatest(F.lit(0.0), F.col("_t") - F.col("_w") * F.col("_n") - F.col("_used"))
                        .alias("room")), "mix-room")
            rows = lookup_join(rows.drop("room"), used, ["source"])
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra").cast("long")).otherwise(0)
    return (rows.withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def apply_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` with all its columns, each row as often as the mix takes it."""
    copies = mix(docs, word_count(F.col("text")), seed=seed).where("copies > 0") \
        .groupBy("doc_id").agg(F.max("copies").cast("int").alias("n")).select("doc_id", F.explode(F.sequence(F.lit(1), "n")))
    return docs.alias("docs").join(copies.alias("copies"), F.col("docs.doc_id").eqNullSafe(F.col("copies.doc_id"))).select("docs.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    docs = read_table(spark, data_dir, "documents")
    return mix(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
