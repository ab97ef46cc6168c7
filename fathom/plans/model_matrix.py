"""Turning a raw table into model inputs with statistics fitted on training rows.

Fitting looks at training rows only: it drops sparse columns, gives each remaining column a role (numeric,
categorical or text) and stores what that role needs. Any table with these columns can then be transformed
from the stored statistics, row by row alike, whoever is in it.

Two tables are stored. ``columns`` has a row per kept column: its role and place, and the value that replaces NULL.
``terms`` has the known categories and the text terms with their weights; it is joined, so it may be large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.plans.clinical import read_patients, training_flag
from fathom.session import new_run_dir

COLUMNS_SCHEMA = ("column string, role string, position int, median double, mean double, std double, mode string, smallest string")


@dataclass(frozen=True)
class Roles:
    """When a column is kept, and when a string column is text rather than categorical."""

    max_missing: float = 0.2
    text_distinct: int = 100
    text_length: float = 20.0
    max_terms: int = 5000


def _tokens(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Lower-case words of two or more characters in each text column, without English stop words."""
    texts = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.lower(c).alias("text")) for c in columns]))
    words = df.select(id_col, texts).select(id_col, "column", F.explode(F.regexp_extract_all("text", F.lit(r"\b\w\w+\b"), 0)).alias("term"))
    return words.where(~F.col("term").isin(StopWordsRemover.loadDefaultStopWords("english")))


def _fit_numeric(train: DataFrame, columns: list[str]) -> dict[str, dict]:
    if not columns:
        return {}
    medians = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in columns]).first()
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in columns]
    moments = train.agg(*[f(x).alias(f"{name}_{c}") for c, x in zip(columns, filled) for name, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    return {c: {"median": medians[c], "mean": moments[f"mean_{c}"], "std": moments[f"std_{c}"] or 1.0} for c in columns}


def _fit_categories(train: DataFrame, column: str) -> tuple[dict, DataFrame]:
    """The most frequent value (the smallest of these), the smallest once NULL is filled, and all known values."""
    values = train.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("term")).agg(F.count(F.lit(1)).alias("_n"))
    top = values.orderBy(F.desc("_n"), "term").first()
    return ({"mode": top["term"], "smallest": values.agg(F.min("term")).first()[0]},
            values.select(F.lit(column).alias("column"), "term", F.lit(None).cast("double").alias("idf")))


def fit_matrix(train: DataFrame, path: str, id_col: str = "patient_id", roles: Roles = Roles()) -> None:
    """Store the statistics of ``train`` in ``path``, a new folder. Only a row per column passes through the driver."""
    fields = [f for f in train.schema.fields if f.name != id_col]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    checks = [F.count(F.lit(1)).alias("rows"), *[F.count(f.name).alias(f"n_{f.name}") for f in fields]]
    checks += [x for c in text for x in (F.count_distinct(c).alias(f"distinct_{c}"), F.avg(F.length(c)).alias(f"length_{c}"))]
    seen = train.agg(*checks).first()
    kept = [f for f in fields if seen[f"n_{f.name}"] > 0 and seen["rows"] - seen[f"n_{f.name}"] <= roles.max_missing * seen["rows"]]

    def role(f: T.StructField) -> str | None:
        if f.name in text:
            long = seen[f"distinct_{f.name}"] > roles.text_distinct and seen[f"length_{f.name}"] > roles.text_length
            return "text" if long else "categorical"
        return "numeric" if isinstance(f.dataType, T.NumericType) else None

    by_role = {r: [f.name for f in kept if role(f) == r] for r in ("numeric", "categorical", "text")}
    fitted = _fit_numeric(train, by_role["numeric"])
    terms = train.sparkSession.createDataFrame([], "column string, term string, idf double")
    for c in by_role["categorical"]:
        fitted[c], values = _fit_categories(train, c)
        terms = terms.unionByName(values)
    for c in by_role["text"]:
        fitted[c] = {}
        counts = _tokens(train, id_col, [c]).groupBy("column", "term").agg(F.count(F.lit(1)).alias("_n"), F.count_distinct(id_col).alias("_docs"))
        idf = F.log((1.0 + seen["rows"]) / (1.0 + F.col("_docs"))) + 1.0
        terms = terms.unionByName(counts.orderBy(F.desc("_n"), "term").limit(roles.max_terms).select("column", "term", idf.alias("idf")))
    rows = [(c, r, i, *[fitted[c].get(k) for k in ("median", "mean", "std", "mode", "smallest")])
            for r, columns in by_role.items() for i, c in enumerate(columns)]
    train.sparkSession.createDataFrame(rows, COLUMNS_SCHEMA).write.parquet(f"{path}/columns")
    terms.write.parquet(f"{path}/terms")


def transform_matrix(df: DataFrame, path: str, id_col: str = "patient_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the columns ``keep``, ``numeric``, ``categories`` and ``text_weights`` of every row, from the statistics in ``path``."""
    spark = df.sparkSession
    columns = sorted(spark.read.schema(COLUMNS_SCHEMA).parquet(f"{path}/columns").collect(), key=lambda r: r["position"])
    terms = spark.read.parquet(f"{path}/terms")
    of = lambda role: [r for r in columns if r["role"] == role]

    def scaled(r) -> Column:
        return (F.coalesce(F.col(r["column"]).cast("double"), F.lit(r["median"])) - r["mean"]) / r["std"]

    out = df.select(id_col, *keep, F.array(*map(scaled, of("numeric"))).cast("array<double>").alias("numeric"))
    none = {"categories": F.array().cast("array<string>"), "text_weights": F.create_map().cast("map<string,double>")}
    if of("categorical"):
        filled = [F.struct(F.lit(r["position"]).alias("position"), F.lit(r["column"]).alias("column"), F.lit(r["smallest"]).alias("smallest"),
                           F.coalesce(r["column"], F.lit(r["mode"])).alias("term")) for r in of("categorical")]
        known = df.select(id_col, F.inline(F.array(*filled))).where(F.col("term") != F.col("smallest")).join(terms.drop("idf"), ["column", "term"])
        named = F.struct("position", F.concat("column", F.lit("="), "term").alias("name"))
        out = out.join(known.groupBy(id_col).agg(F.array_sort(F.collect_list(named))["name"].alias("categories")), id_col, "left")
    if of("text"):
        counts = _tokens(df, id_col, [r["column"] for r in of("text")]).groupBy(id_col, "column", "term").agg(F.count(F.lit(1)).alias("_n"))
        weighted = counts.join(terms, ["column", "term"]).groupBy(id_col, "term").agg(F.sum(F.col("_n") * F.col("idf")).alias("w"))
        vectors = weighted.groupBy(id_col).agg(F.collect_list(F.struct("term", "w")).alias("_v"), F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
        out = out.join(vectors.select(id_col, F.map_from_entries(F.transform(
            "_v", lambda e: F.struct(e["term"], e["w"] / F.col("_norm")))).alias("text_weights")), id_col, "left")
    return out.select(id_col, *keep, "numeric", *[F.coalesce(c, empty).alias(c) if c in out.columns else empty.alias(c) for c, empty in none.items()])


def clinical_model_matrix(spark: SparkSession, data_dir: str, stats_path: str | None = None) -> DataFrame:
    """Model inputs of all patients; those with an outcome row are the training patients.

    The statistics are stored in ``stats_path`` (a new folder below the shared one by default), ready for ``transform_matrix`` on new patients.
    """
    stats_path = stats_path or new_run_dir(spark, "model-matrix")
    patients = training_flag(spark, data_dir)
    fit_matrix(patients.where("train").select(*read_patients(spark, data_dir).columns), stats_path)
    return transform_matrix(patients, stats_path, keep=("train",)).select("patient_id", "train", "numeric", "categories", "text_weights")

