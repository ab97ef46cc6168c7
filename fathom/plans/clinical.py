"""Clinical tables: profiling, preparation and patient-level features.

``patients`` has one row per patient with six lab values and a karyotype
text; ``mutations`` many rows per patient (some ids match no patient); and
``survival_targets`` the outcome of about three quarters of the patients.
Profiling is one aggregate pass per question. Preparation fits its
statistics on training patients only (those with an outcome row), stores
them, and applies them to every patient through a small broadcast join.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fathom.functions.safe import attach_row, pearson
from fathom.session import new_run_dir
from fathom.sources.tables import read_table

LABS = ("bm_blast", "wbc", "anc", "monocytes", "hb", "plt")
# "column" is a reserved word in DuckDB SQL, so the SQL below quotes it.
COLUMN_ID = '"column"'
HIGH_IMPACT = ("stop_gained", "frameshift", "splice")


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patients")


# ---------------------------------------------------------------- profiling


def column_profile(df: DataFrame) -> DataFrame:
    """Type, counts, missing share, distinct values, and for numeric columns
    mean, sample std, min, interpolated quartiles and max, per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    for f in df.schema.fields:
        c = f.name
        aggs += [F.count(c).alias(f"{c}__count"), F.count_distinct(c).alias(f"{c}__distinct")]
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
                     F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                     F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q")]
    stats = df.agg(*aggs)
    none = F.lit(None).cast("double")
    rows = []
    for f in df.schema.fields:
        c = f.name
        num = c in numeric
        missing = F.col("_rows") - F.col(f"{c}__count")
        rows.append(F.struct(
            F.lit(c).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
            F.col(f"{c}__count").alias("count"), missing.alias("missing"),
            (100.0 * missing / F.col("_rows")).alias("missing_pct"), F.col(f"{c}__distinct").alias("distinct"),
            (F.col(f"{c}__mean") if num else none).alias("mean"), (F.col(f"{c}__std") if num else none).alias("std"),
            (F.col(f"{c}__min") if num else none).alias("min"),
            (F.col(f"{c}__q")[0] if num else none).alias("q1"), (F.col(f"{c}__q")[1] if num else none).alias("median"),
            (F.col(f"{c}__q")[2] if num else none).alias("q3"), (F.col(f"{c}__max") if num else none).alias("max")))
    return stats.select(F.inline(F.array(*rows)))


def patient_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the patient table."""
    return column_profile(read_patients(spark, data_dir))


def _profile_sql(c, dtype, numeric):
    names = ("mean", "std", "min", "q1", "median", "q3", "max")
    exprs = (f"avg({c})", f"stddev_samp({c})", f"min({c})", f"quantile_cont({c}, 0.25)", f"quantile_cont({c}, 0.5)",
             f"quantile_cont({c}, 0.75)", f"max({c})")
    stats = ", ".join(f"{e if numeric else 'NULL::DOUBLE'} AS {n}" for e, n in zip(exprs, names))
    return (f"SELECT '{c}' AS \"column\", '{dtype}' AS dtype, count({c}) AS count, count(*) - count({c}) AS missing, "
            f"100.0 * (count(*) - count({c})) / count(*) AS missing_pct, count(DISTINCT {c}) AS distinct, "
            f"{stats} FROM patients")


PATIENT_COLUMNS = (("patient_id", "string", False), ("center", "string", False),
                   *[(c, "double", True) for c in LABS], ("cytogenetics", "string", False))

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c, t, n) for c, t, n in PATIENT_COLUMNS)


def missingness_report(df: DataFrame, cols=LABS, group="center") -> DataFrame:
    """Missing rate per (column, group); how many groups miss each column
    fully, partly or never; and correlations between missingness indicators."""
    ind = df.select(group, *[F.col(c).isNull().cast("double").alias(c) for c in cols])
    rates = ind.groupBy(group).agg(*[F.avg(c).alias(c) for c in cols])
    by_group = rates.select(F.inline(F.array(*[
        F.struct(F.lit("by_center").alias("kind"), F.lit(c).alias("a"), F.col(group).alias("b"),
                 F.col(c).alias("value")) for c in cols])))
    counts = rates.agg(*[agg for c in cols for agg in (
        F.count(F.when(F.col(c) == 1.0, 1)).alias(f"{c}__fully"),
        F.count(F.when((F.col(c) > 0.0) & (F.col(c) < 1.0), 1)).alias(f"{c}__partly"),
        F.count(F.when(F.col(c) == 0.0, 1)).alias(f"{c}__never"))])
    summary = counts.select(F.inline(F.array(*[
        F.struct(F.lit("summary").alias("kind"), F.lit(c).alias("a"), F.lit(b).alias("b"),
                 F.col(f"{c}__{b}").cast("double").alias("value"))
        for c in cols for b in ("fully", "partly", "never")])))
    pairs = [(a, b) for a, b in product(cols, cols) if a != b]
    corr = ind.agg(*[pearson(a, b).alias(f"{a}__{b}") for a, b in pairs]).select(F.inline(F.array(*[
        F.struct(F.lit("corr").alias("kind"), F.lit(a).alias("a"), F.lit(b).alias("b"),
                 F.col(f"{a}__{b}").alias("value")) for a, b in pairs])))
    return by_group.unionByName(summary).unionByName(corr)


def patient_missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missingness of lab values by center, with indicator correlations."""
    return missingness_report(read_patients(spark, data_dir))


MISSINGNESS_REPORT_SQL = f"""
WITH ind AS (SELECT center, {', '.join(f'CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END AS {c}' for c in LABS)} FROM patients),
r AS (SELECT center, {', '.join(f'avg({c}) AS {c}' for c in LABS)} FROM ind GROUP BY center)
{' UNION ALL '.join(f"SELECT 'by_center' AS kind, '{c}' AS a, center AS b, {c} AS value FROM r" for c in LABS)}
UNION ALL
{' UNION ALL '.join(f"SELECT 'summary', '{c}', '{b}', CAST(count(CASE WHEN {cond} THEN 1 END) AS DOUBLE) FROM r"
                    for c in LABS for b, cond in (('fully', f'{c} = 1'), ('partly', f'{c} > 0 AND {c} < 1'),
                                                  ('never', f'{c} = 0')))}
UNION ALL
{' UNION ALL '.join(f"SELECT 'corr', '{a}', '{b}', covar_pop({a}, {b}) / nullif(stddev_pop({a}) * stddev_pop({b}), 0) FROM ind"
                    for a in LABS for b in LABS if a != b)}
"""


def correlation_matrix(df: DataFrame, cols=LABS, group="center") -> DataFrame:
    """Pairwise-complete Pearson correlations, overall ('all') and per group."""
    pairs = list(product(cols, cols))

    def aggs():
        out = []
        for a, b in pairs:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            out += [F.count(F.when(both, 1)).alias(f"{a}__{b}__n"), pearson(a, b).alias(f"{a}__{b}__c")]
        return out

    def longform(frame, scope):
        return frame.select(F.inline(F.array(*[
            F.struct(scope.alias("scope"), F.lit(a).alias("a"), F.lit(b).alias("b"),
                     F.col(f"{a}__{b}__n").alias("n"),
                     F.when(F.col(f"{a}__{b}__n") >= 2, F.col(f"{a}__{b}__c")).alias("corr"))
            for a, b in pairs])))

    overall = longform(df.agg(*aggs()), F.lit("all"))
    per = longform(df.groupBy(group).agg(*aggs()), F.col(group))
    return overall.unionByName(per)


def patient_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab-value correlations overall and per center."""
    return correlation_matrix(read_patients(spark, data_dir))


def _corr_sql(a, b, scope, group_by):
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT {scope} AS scope, '{a}' AS a, '{b}' AS b, count(CASE WHEN {both} THEN 1 END) AS n, "
            f"CASE WHEN count(CASE WHEN {both} THEN 1 END) >= 2 THEN "
            f"covar_pop(CASE WHEN {both} THEN {a} END, CASE WHEN {both} THEN {b} END) / "
            f"nullif(stddev_pop(CASE WHEN {both} THEN {a} END) * stddev_pop(CASE WHEN {both} THEN {b} END), 0) END "
            f"AS corr FROM patients {group_by}")


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    [_corr_sql(a, b, "'all'", "") for a in LABS for b in LABS]
    + [_corr_sql(a, b, "center", "GROUP BY center") for a in LABS for b in LABS])


CATEGORICAL = ("chr", "effect", "gene")


def cramers_v(df: DataFrame, cols=CATEGORICAL) -> DataFrame:
    """Contingency-table chi-square and Cramér's V for every ordered pair of
    categorical columns (NULL is a category of its own).

    Counts per (a, b) cell come from one aggregate and expected counts from
    the margins. Cells absent from the data contribute through the identity
    Σ(O-E)²/E = ΣO²/E - n, so the r×c grid is never built. Yates' correction
    (2×2 tables only) needs every cell; there the four expected counts come
    from the two-by-two margins.
    """
    tag = {c: F.coalesce(F.col(c).cast("string"), F.lit("\u0000NULL")) for c in cols}
    outs = []
    for a, b in product(cols, cols):
        cells = df.select(tag[a].alias("x"), tag[b].alias("y")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("o"))
        rows = cells.groupBy("x").agg(F.sum("o").alias("rx"))
        colm = cells.groupBy("y").agg(F.sum("o").alias("cy"))
        margins = attach_row(
            rows.agg(F.sum("rx").alias("n"), F.count(F.lit(1)).alias("r"), F.collect_list("rx").alias("rxs")),
            colm.agg(F.count(F.lit(1)).alias("c"), F.collect_list("cy").alias("cys")))
        e = F.col("rx") * F.col("cy") / F.col("n")
        yates = F.greatest(F.abs(F.col("o") - e) - 0.5, F.lit(0.0))
        floor = F.greatest(e - 0.5, F.lit(0.0))
        sums = attach_row(cells.join(rows, "x").join(colm, "y"), margins.select("n")).agg(
            F.sum(F.col("o") * F.col("o") / e).alias("_plain"),
            F.sum((yates * yates - floor * floor) / e).alias("_ynz"))
        both = attach_row(sums, margins)

        def cell_floor(rx, cy):
            ee = rx * cy / F.col("n")
            return F.greatest(ee - 0.5, F.lit(0.0)) ** 2 / ee

        all_cells = F.aggregate("rxs", F.lit(0.0), lambda acc, rx: acc + F.aggregate(
            "cys", F.lit(0.0), lambda acc2, cy: acc2 + cell_floor(rx, cy)))
        two_by_two = (F.col("r") == 2) & (F.col("c") == 2)
        chi2 = F.when(two_by_two, all_cells + F.col("_ynz")).otherwise(F.col("_plain") - F.col("n"))
        outs.append(both.select(F.lit(a).alias("a"), F.lit(b).alias("b"), "n", "r", "c", chi2.alias("chi2")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    k = F.least("r", "c")
    v = F.when(F.col("a") == F.col("b"), F.lit(1.0)).when(k == 1, None).otherwise(
        F.sqrt(F.col("chi2") / (F.col("n") * (k - 1))))
    return out.select("a", "b", F.col("n").cast("long").alias("n"), F.col("r").cast("long").alias("r"),
                      F.col("c").cast("long").alias("c"), "chi2", v.alias("v"))


def mutation_categorical_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramér's V between mutation chromosome, effect and gene."""
    return cramers_v(read_table(spark, data_dir, "mutations"))


def _cramer_sql(a, b):
    return f"""SELECT '{a}' AS a, '{b}' AS b, n, r, c,
  sum(CASE WHEN r = 2 AND c = 2 THEN power(greatest(abs(coalesce(o, 0) - e) - 0.5, 0), 2) / e
           ELSE power(coalesce(o, 0) - e, 2) / e END) AS chi2
FROM (SELECT rx.x, cy.y, cells.o, rx.rx * cy.cy / t.n AS e, t.n, t.r, t.c
      FROM (SELECT x, sum(o) AS rx FROM cells_{a}_{b} GROUP BY x) rx
      CROSS JOIN (SELECT y, sum(o) AS cy FROM cells_{a}_{b} GROUP BY y) cy
      CROSS JOIN (SELECT sum(o) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS c FROM cells_{a}_{b}) t
      LEFT JOIN cells_{a}_{b} cells ON cells.x = rx.x AND cells.y = cy.y)
GROUP BY n, r, c"""


CATEGORICAL_ASSOCIATION_SQL = "WITH " + ",\n".join(
    f"cells_{a}_{b} AS (SELECT coalesce({a}, chr(0) || 'NULL') AS x, coalesce({b}, chr(0) || 'NULL') AS y, "
    f"count(*) AS o FROM mutations GROUP BY ALL)" for a in CATEGORICAL for b in CATEGORICAL) + """,
res AS (""" + "\nUNION ALL\n".join(_cramer_sql(a, b) for a in CATEGORICAL for b in CATEGORICAL) + """)
SELECT a, b, CAST(n AS BIGINT) AS n, CAST(r AS BIGINT) AS r, CAST(c AS BIGINT) AS c, chi2,
       CASE WHEN a = b THEN 1.0 WHEN least(r, c) = 1 THEN NULL ELSE sqrt(chi2 / (n * (least(r, c) - 1))) END AS v
FROM res
"""


def histogram_box(df: DataFrame, cols=LABS, bins: int = 10) -> DataFrame:
    """Equal-width histograms (value = max in the last bin; one bin when
    min = max) and box statistics (bin 0: quartiles and outlier count)."""
    long_df = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in cols]))) \
        .where(F.col("x").isNotNull())
    stats = long_df.groupBy("column").agg(F.min("x").alias("lo_"), F.max("x").alias("hi_"),
                                          F.count(F.lit(1)).alias("total"),
                                          F.percentile("x", [0.25, 0.75]).alias("q"))
    width = (F.col("hi_") - F.col("lo_")) / bins
    tagged = long_df.join(F.broadcast(stats), "column")
    b = F.when(F.col("hi_") == F.col("lo_"), 1).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo_")) / width) + 1, F.lit(bins))).cast("int")
    counts = tagged.groupBy("column", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column", "lo_", "hi_", "total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    hist = grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin", (F.col("lo_") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("lo_") + F.col("bin") * width).alias("hi"), F.coalesce("count", F.lit(0)).alias("count"),
        F.when(width > 0, F.coalesce("count", F.lit(0)) / (F.col("total") * width)).alias("density"))
    iqr = F.col("q")[1] - F.col("q")[0]
    out = tagged.where((F.col("x") < F.col("q")[0] - 1.5 * iqr) | (F.col("x") > F.col("q")[1] + 1.5 * iqr)) \
        .groupBy("column").agg(F.count(F.lit(1)).alias("_out"))
    box = stats.join(out, "column", "left").select(
        "column", F.lit(0).alias("bin"), F.col("q")[0].alias("lo"), F.col("q")[1].alias("hi"),
        F.coalesce("_out", F.lit(0)).alias("count"), F.lit(None).cast("double").alias("density"))
    return hist.unionByName(box).select("column", F.col("bin").cast("int"), "lo", "hi",
                                        F.col("count").cast("long"), "density")


def patient_histogram_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms and box statistics of patient lab values."""
    return histogram_box(read_patients(spark, data_dir))


HISTOGRAM_BOX_SUMMARY_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT '{c}' AS {COLUMN_ID}, {c} AS x FROM patients WHERE {c} IS NOT NULL" for c in LABS)}),
s AS (SELECT "column", min(x) AS lo_, max(x) AS hi_, count(*) AS total, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.75) AS q3 FROM l GROUP BY "column"),
t AS (SELECT l."column", CASE WHEN hi_ = lo_ THEN 1 ELSE least(floor((x - lo_) / ((hi_ - lo_) / 10)) + 1, 10) END AS bin
      FROM l JOIN s USING ("column")),
c AS (SELECT "column", bin, count(*) AS cnt FROM t GROUP BY ALL),
g AS (SELECT s.*, b.bin FROM s, range(1, 11) b(bin))
SELECT g."column", CAST(g.bin AS INTEGER) AS bin, lo_ + (g.bin - 1) * (hi_ - lo_) / 10 AS lo, lo_ + g.bin * (hi_ - lo_) / 10 AS hi,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count,
       CASE WHEN hi_ > lo_ THEN coalesce(cnt, 0) / (total * (hi_ - lo_) / 10) END AS density
FROM g LEFT JOIN c ON c."column" = g."column" AND c.bin = g.bin
UNION ALL
SELECT s."column", 0, q1, q3, CAST(count(CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) THEN 1 END) AS BIGINT), NULL
FROM s JOIN l USING ("column") GROUP BY s."column", q1, q3
"""


def class_balance(targets: DataFrame, patients: DataFrame) -> DataFrame:
    """Counts and shares of outcome status (NULL included), overall and by
    center; outcomes of unknown patients fall under a NULL center."""
    joined = targets.join(patients.select("patient_id", "center"), "patient_id", "left")
    scoped = joined.select("os_status", F.inline(F.array(
        F.struct(F.lit("all").alias("scope")), F.struct(F.col("center").alias("scope")))))
    counts = scoped.groupBy("scope", "os_status").agg(F.count(F.lit(1)).alias("count"))
    totals = Window.partitionBy("scope")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(totals)).select(
        "scope", F.col("os_status").cast("int").alias("os_status"), "count", "share")


def outcome_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome status counts and shares, overall and per center."""
    return class_balance(read_table(spark, data_dir, "survival_targets"), read_patients(spark, data_dir))


CLASS_BALANCE_SQL = """
WITH j AS (SELECT t.os_status, p.center FROM survival_targets t LEFT JOIN patients p USING (patient_id)),
s AS (SELECT 'all' AS scope, os_status FROM j UNION ALL SELECT center, os_status FROM j),
c AS (SELECT scope, os_status, count(*) AS count FROM s GROUP BY ALL)
SELECT scope, CAST(os_status AS INTEGER) AS os_status, count, count / sum(count) OVER (PARTITION BY scope) AS share FROM c
"""


# ---------------------------------------------------------------- fitted preparation


def training_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with a flag telling whether they have an outcome row."""
    targets = read_table(spark, data_dir, "survival_targets").select("patient_id").distinct() \
        .withColumn("train", F.lit(True))
    return read_patients(spark, data_dir).join(targets, "patient_id", "left").withColumn(
        "train", F.coalesce("train", F.lit(False)))


def fit_scaling(train: DataFrame, cols=LABS, lo=0.01, hi=0.99) -> DataFrame:
    """Per column from training rows: median and winsor bounds (interpolated
    ``lo``/``hi`` quantiles) of the non-NULL values, then the mean and population
    std of all values as the models see them: NULLs filled with the median, clipped to the bounds."""
    long_df = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x"))
                                              for c in cols])))
    q = long_df.groupBy("column").agg(F.percentile("x", [0.5, lo, hi]).alias("_q")).select(
        "column", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("lo"), F.col("_q")[2].alias("hi"))
    clipped = long_df.join(F.broadcast(q), "column").select(
        "column", F.least(F.greatest(F.coalesce("x", "median"), "lo"), "hi").alias("_c"))
    moments = clipped.groupBy("column").agg(F.avg("_c").alias("mean"), F.stddev_pop("_c").alias("std"))
    return q.join(moments, "column", "left")


def apply_scaling(df: DataFrame, stats: DataFrame, id_col="patient_id", cols=LABS, keep=("train",)) -> DataFrame:
    """Impute with the median, clip to the bounds and standardise (zero std
    divides by 1), in long form; ``raw`` keeps the input value."""
    long_df = df.select(id_col, *keep, F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))
                                                          for c in cols])))
    j = long_df.join(F.broadcast(stats), "column")
    x = F.least(F.greatest(F.coalesce("raw", "median"), "lo"), "hi")
    scale = F.when((F.col("std").isNull()) | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    return j.select(id_col, "column", "raw", ((x - F.col("mean")) / scale).alias("standard"), *keep)


def unscale(scaled: DataFrame, stats: DataFrame) -> DataFrame:
    """Invert the standardisation: the clipped, imputed value of each cell."""
    j = scaled.join(F.broadcast(stats), "column")
    scale = F.when((F.col("std").isNull()) | (F.col("std") == 0), F.lit(1.0)).otherwise(F.col("std"))
    return j.withColumn("restored", F.col("standard") * scale + F.col("mean"))


def fitted_scaling(spark: SparkSession, data_dir: str, stats_path: str | None = None) -> DataFrame:
    """Impute, winsorize and scale lab values with statistics fitted on
    training patients, stored as a table, then applied to all patients.
    ``stats_path`` must not exist yet; it defaults to a fresh folder below
    the shared folder."""
    patients = training_flag(spark, data_dir)
    stats_path = stats_path or new_run_dir(spark, "scaling-stats")
    fit_scaling(patients.where("train")).write.parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    return apply_scaling(patients, stats)


FITTED_SCALING_SQL = f"""
WITH p AS (SELECT p.*, t.patient_id IS NOT NULL AS train FROM patients p
           LEFT JOIN (SELECT DISTINCT patient_id FROM survival_targets) t USING (patient_id)),
l AS ({' UNION ALL '.join(f"SELECT patient_id, train, '{c}' AS {COLUMN_ID}, {c} AS raw FROM p" for c in LABS)}),
q AS (SELECT "column", quantile_cont(raw, 0.5) AS med, quantile_cont(raw, 0.01) AS lo, quantile_cont(raw, 0.99) AS hi
      FROM l WHERE train AND raw IS NOT NULL GROUP BY "column"),
m AS (SELECT "column", avg(x) AS mean, stddev_pop(x) AS std
      FROM (SELECT "column", least(greatest(coalesce(raw, med), lo), hi) AS x FROM l JOIN q USING ("column") WHERE train)
      GROUP BY "column")
SELECT patient_id, "column", raw,
       (least(greatest(coalesce(raw, med), lo), hi) - mean) / CASE WHEN std = 0 OR std IS NULL THEN 1 ELSE std END AS standard,
       train
FROM l JOIN q USING ("column") JOIN m USING ("column")
"""


def fit_vocabulary(train: DataFrame, col: str) -> DataFrame:
    """One-row frame: the sorted distinct non-NULL values of ``col``."""
    return train.agg(F.array_sort(F.collect_set(col)).alias("vocab"))


def encode_categories(df: DataFrame, vocab: DataFrame, col: str, id_col="patient_id") -> DataFrame:
    """Zero-based alphabetical code (NULL when NULL or unseen) and a one-hot
    array of vocabulary length (all zeros when NULL or unseen)."""
    j = df.select(id_col, col).transform(attach_row, vocab)
    pos = F.array_position("vocab", F.col(col))
    return j.select(id_col, col, F.when(pos > 0, (pos - 1).cast("int")).alias("code"),
                    F.transform("vocab", lambda v: F.when(v == F.col(col), 1).otherwise(0)).alias("one_hot"))


def categorical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Center codes and one-hot arrays fitted on training patients."""
    patients = training_flag(spark, data_dir)
    return encode_categories(patients, fit_vocabulary(patients.where("train"), "center"), "center")


CATEGORICAL_ENCODING_SQL = """
WITH tr AS (SELECT DISTINCT p.center FROM patients p JOIN survival_targets t USING (patient_id) WHERE p.center IS NOT NULL),
v AS (SELECT list_sort(list(center)) AS vocab FROM tr)
SELECT patient_id, center,
       CASE WHEN list_position(vocab, center) > 0 THEN CAST(list_position(vocab, center) - 1 AS INTEGER) END AS code,
       list_transform(vocab, lambda x: CASE WHEN x = center THEN 1 ELSE 0 END) AS one_hot
FROM patients, v
"""


# ---------------------------------------------------------------- patient-level features


def labelled_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survival_targets").where(
        F.col("os_years").isNotNull() & F.col("os_status").isNotNull()).select(
        "patient_id", F.col("os_years").alias("duration"), (F.col("os_status") == 1).alias("event"))


def mutation_summary(mutations: DataFrame) -> DataFrame:
    """Per patient over distinct mutation rows: count, distinct genes, mean
    and max allele fraction and high-impact count."""
    rows = mutations.dropDuplicates()
    return rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("mutations"), F.count_distinct("gene").alias("genes"),
        F.avg("vaf").alias("mean_vaf"), F.max("vaf").alias("max_vaf"),
        F.count(F.when(F.col("effect").isin(list(HIGH_IMPACT)), 1)).alias("high_impact"))


def survival_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled patients with clinical values, mutation summaries and outcome.

    Mutations are restricted to labelled patients (a semi join) and
    summarised per patient before the join, so the join is one row per side.
    """
    targets = labelled_targets(spark, data_dir)
    patients = read_patients(spark, data_dir).join(targets, "patient_id")
    muts = read_table(spark, data_dir, "mutations").join(targets.select("patient_id"), "patient_id", "left_semi")
    summary = mutation_summary(muts)
    out = patients.join(summary, "patient_id", "left")
    return out.select("patient_id", "center", *LABS,
                      F.coalesce("mutations", F.lit(0)).cast("long").alias("mutations"),
                      F.coalesce("genes", F.lit(0)).cast("long").alias("genes"), "mean_vaf", "max_vaf",
                      F.coalesce("high_impact", F.lit(0)).cast("long").alias("high_impact"), "duration", "event")


SURVIVAL_TRAINING_SET_SQL = f"""
WITH t AS (SELECT patient_id, os_years AS duration, os_status = 1 AS event FROM survival_targets
           WHERE os_years IS NOT NULL AND os_status IS NOT NULL),
m AS (SELECT patient_id, count(*) AS mutations, count(DISTINCT gene) AS genes, avg(vaf) AS mean_vaf, max(vaf) AS max_vaf,
        count(CASE WHEN effect IN ('stop_gained', 'frameshift', 'splice') THEN 1 END) AS high_impact
      FROM (SELECT DISTINCT * FROM mutations) GROUP BY patient_id)
SELECT p.patient_id, center, {', '.join(LABS)}, CAST(coalesce(mutations, 0) AS BIGINT) AS mutations,
       CAST(coalesce(genes, 0) AS BIGINT) AS genes, mean_vaf, max_vaf, CAST(coalesce(high_impact, 0) AS BIGINT) AS high_impact,
       duration, event
FROM patients p JOIN t USING (patient_id) LEFT JOIN m USING (patient_id)
"""


def karyotype_text(col="cytogenetics") -> Column:
    """Lower-cased karyotype with bracketed cell counts, 'onfish' notes and spaces removed."""
    k = F.lower(F.col(col))
    k = F.regexp_replace(k, r"\[[^\]]*\]", "")
    k = F.regexp_replace(k, "onfish", "")
    return F.regexp_replace(k, " ", "")


# Rules read from a karyotype: output name and the text it must contain.
KARYOTYPE_CONTAINS = (("complex", "complex"), ("minus7", "-7"), ("plus8", "+8"), ("del5", "del(5"),
                      ("t3_3", "t(3;3)"), ("mosaic", "/"))
# Normal karyotypes, and the abnormality alternatives counted left to right.
NORMAL_KARYOTYPES = ("46,xx", "46,xy")
ABNORMALITY_PATTERN = r"del|add|dic|der|inv|t\(|\+|-"


def karyotype_flags(df: DataFrame) -> DataFrame:
    k = karyotype_text()
    flags = {name: F.when(k.isNotNull(), F.instr(k, text) > 0) for name, text in KARYOTYPE_CONTAINS}
    return df.select("patient_id", F.when(k.isNotNull(), k.isin(list(NORMAL_KARYOTYPES))).alias("normal"),
                     *[v.alias(n) for n, v in flags.items()],
                     F.regexp_count(k, F.lit(ABNORMALITY_PATTERN)).cast("int").alias("n_abnormal"))


def cytogenetic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule flags and an abnormality count read from each karyotype."""
    return karyotype_flags(read_patients(spark, data_dir))


_K_SQL = ("replace(replace(regexp_replace(lower(cytogenetics), '\\[[^\\]]*\\]', '', 'g'), 'onfish', ''), ' ', '')")

CYTOGENETIC_FLAGS_SQL = f"""
WITH k AS (SELECT patient_id, {_K_SQL} AS k FROM patients)
SELECT patient_id, k IN ('46,xx', '46,xy') AS normal, contains(k, 'complex') AS complex, contains(k, '-7') AS minus7,
       contains(k, '+8') AS plus8, contains(k, 'del(5') AS del5, contains(k, 't(3;3)') AS t3_3, contains(k, '/') AS mosaic,
       CAST(len(regexp_extract_all(k, 'del|add|dic|der|inv|t\\(|\\+|-')) AS INTEGER) AS n_abnormal
FROM k
"""


def gene_matrix(mutations: DataFrame, patients: DataFrame) -> DataFrame:
    """Long sparse matrix of mutation counts and summed allele fractions per
    (patient, gene) and per (patient, chromosome)."""
    rows = mutations.dropDuplicates().join(patients.select("patient_id"), "patient_id", "left_semi")
    long_df = rows.select("patient_id", "vaf", F.inline(F.array(
        F.struct(F.lit("gene").alias("kind"), F.col("gene").alias("name")),
        F.struct(F.lit("chr").alias("kind"), F.col("chr").alias("name")))))
    return long_df.groupBy("patient_id", "kind", "name").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("vaf"), F.lit(0.0)).alias("vaf_sum"))


def gene_mutation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and gene (or chromosome): mutation count and summed VAF."""
    return gene_matrix(read_table(spark, data_dir, "mutations"), read_patients(spark, data_dir))


GENE_MUTATION_MATRIX_SQL = """
WITH m AS (SELECT * FROM (SELECT DISTINCT * FROM mutations) WHERE patient_id IN (SELECT patient_id FROM patients)),
l AS (SELECT patient_id, 'gene' AS kind, gene AS name, vaf FROM m UNION ALL SELECT patient_id, 'chr', chr, vaf FROM m)
SELECT patient_id, kind, name, count(*) AS n, coalesce(sum(vaf), 0) AS vaf_sum FROM l GROUP BY ALL
"""


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patient ids by presence pattern across the three tables."""
    def ids(table, flag):
        return read_table(spark, data_dir, table).select("patient_id").distinct().withColumn(flag, F.lit(True))

    tagged = (ids("patients", "in_patients").select("patient_id", "in_patients",
                                                    F.lit(False).alias("in_mutations"), F.lit(False).alias("in_targets"))
              .unionByName(ids("mutations", "in_mutations"), allowMissingColumns=True)
              .unionByName(ids("survival_targets", "in_targets"), allowMissingColumns=True))
    per_id = tagged.groupBy("patient_id").agg(*[F.max(F.coalesce(c, F.lit(False))).alias(c)
                                                for c in ("in_patients", "in_mutations", "in_targets")])
    return per_id.groupBy("in_patients", "in_mutations", "in_targets").agg(F.count(F.lit(1)).alias("ids"))


PATIENT_KEY_OVERLAP_SQL = """
WITH a AS (SELECT patient_id FROM patients UNION SELECT patient_id FROM mutations UNION SELECT patient_id FROM survival_targets)
SELECT patient_id IN (SELECT patient_id FROM patients) AS in_patients,
       patient_id IN (SELECT patient_id FROM mutations) AS in_mutations,
       patient_id IN (SELECT patient_id FROM survival_targets) AS in_targets, count(*) AS ids
FROM a GROUP BY ALL
"""
