"""Exact deduplication of texts that differ in white space only.

Copies are combined in three steps, so that a text with very many copies never
meets in one task: each partition first combines its own copies, then the copies
of a digest are merged in several salted groups, and last the winners of the
salts are combined. Every step groups by the digest and by the whole normalised
text, so two texts are one only if they are equal character by character.

Defined cases: a NULL text counts as empty, and all texts without any visible
character are copies of each other. Rows that repeat a ``doc_id`` share their
verdict; where copies are dropped, one row of them stays. A NULL id loses against every other id. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.tables import read_table

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
SALTS = 8


def without_white_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct normalised text: ``text_sha256``, ``keep_id`` (the row
    with the longest original text, then the smallest id) and ``group_size``."""
    content = without_white_space(F.col("text"))
    best = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("shortness"),
                    F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"))
    salted = (docs.select(content.alias("content"), best.alias("best"),
                          F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
              .withColumn("text_sha256", F.sha2("content", 256))
              .groupBy("text_sha256", "salt", "content")
              .agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("n")))
    return (salted.groupBy("text_sha256", "content")
            .agg(F.min("best").alias("best"), F.sum("n").alias("group_size"))
            .select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` with its group: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    rows = docs.select("doc_id", F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256"))
    return rows.join(copy_groups(docs), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, one row of each group of copies."""
    digest = F.sha2(without_white_space(F.col("docs.text")), 256)
    kept = docs.alias("docs").join(copy_groups(docs).alias("best"), F.col("docs.doc_id").eqNullSafe(F.col("best.keep_id"))
                                   & (digest == F.col("best.text_sha256")), "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    # A row that was read twice has its copies under one id, so only these ids need a second look.
    is_repeated = F.col("docs.doc_id").eqNullSafe(F.col("repeated.doc_id"))
    once, again = (kept.alias("docs").join(repeated.alias("repeated"), is_repeated, how) for how in ("left_anti", "left_semi"))
    again = again.select(F.struct("docs.*").alias("row"), digest.alias("digest"), F.length("docs.text").alias("length")) \
        .groupBy("row.doc_id", "digest").agg(F.max_by("row", "length").alias("row"))
    return once.unionByName(again.select("row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of every document on whether it is kept or a copy of another."""
    return mark_copies(read_table(spark, data_dir, "documents"))
