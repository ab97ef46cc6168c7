"""Connected components by repeated hooking of larger labels to smaller ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.frames import gathered, lookup_join, stored


def merge_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (id, component) after joining the components that ``links`` (a, b: ids) connect; both are stored tables.

    Every component is named by its smallest id. In each step every component that is
    linked with a smaller one takes the smallest such name; links are renamed alike, until none is left.
    """
    def ends(links: DataFrame, names: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            links = lookup_join(links, names.withColumnRenamed("old", side), [side], "left") \
                .withColumn(side, F.coalesce("new", side)).drop("new")
        return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    links = gathered(links)
    touched = stored(links.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "linked")
    names = stored(lookup_join(members, touched, ["id"]).select(F.col("id").alias("old"), F.col("component").alias("new")), "link-ends")
    links = gathered(stored(ends(links, names), "links"))
    while not links.isEmpty():
        names = stored(links.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")), "hooks")
        members = stored(lookup_join(members, names.withColumnRenamed("old", "component"), ["component"], "left")
                         .select("id", F.coalesce("new", "component").alias("component")), "members")
        links = gathered(stored(ends(links, names), "links"))
    return members
