"""Row-wise statistics over a fixed-length history held in sibling columns.

Panel rows carry their recent past as ``ret_1 .. ret_20`` (``ret_1`` newest).
Every statistic here is plain column arithmetic over those columns, so it is
compiled into the surrounding whole-stage code instead of running as an
interpreted lambda over an array, and no row ever leaves its partition.

Conventions: ``cols`` is a list of column names in history order; NULL
entries are skipped by the ``*_present`` helpers and poison the ``*_strict``
ones, as each feature's definition requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-8


def hist(prefix: str, lo: int, hi: int) -> list[str]:
    """Column names ``prefix_lo .. prefix_hi``."""
    return [f"{prefix}_{k}" for k in range(lo, hi + 1)]


def _sum(exprs: Sequence[Column]) -> Column:
    total = exprs[0]
    for e in exprs[1:]:
        total = total + e
    return total


def count_present(cols: Sequence[str]) -> Column:
    return _sum([F.col(c).isNotNull().cast("int") for c in cols])


def sum_present(cols: Sequence[str]) -> Column:
    """Sum of the non-NULL values (0 when all are NULL)."""
    return _sum([F.coalesce(F.col(c), F.lit(0.0)) for c in cols])


def mean_present(cols: Sequence[str]) -> Column:
    """Mean of the non-NULL values, NULL when none is present."""
    n = count_present(cols)
    return F.when(n > 0, sum_present(cols) / n)


def share_positive_present(cols: Sequence[str]) -> Column:
    """Share of the non-NULL values that are > 0, NULL when none is present."""
    n = count_present(cols)
    pos = _sum([F.coalesce((F.col(c) > 0).cast("int"), F.lit(0)) for c in cols])
    return F.when(n > 0, pos / n)


def mean_strict(cols: Sequence[str]) -> Column:
    """Mean that is NULL when any value is NULL."""
    return _sum([F.col(c) for c in cols]) / float(len(cols))


def central_moment_strict(cols: Sequence[str], mean: Column, power: int) -> Column:
    """Population central moment of the values (NULL when any is NULL)."""
    return _sum([(F.col(c) - mean) ** power for c in cols]) / float(len(cols))


def pop_std_strict(cols: Sequence[str], mean: Column) -> Column:
    return F.sqrt(central_moment_strict(cols, mean, 2))


def pearson_pairs(a: Sequence, b: Sequence, min_pairs: int = 2, eps: float = EPS) -> Column:
    """Population Pearson correlation over the positions where both a and b
    are non-NULL; 0 when fewer than ``min_pairs`` remain or the product of
    the two standard deviations is below ``eps``.

    ``a`` and ``b`` are equal-length lists of columns or names.
    """
    a = [F.col(x) if isinstance(x, str) else x for x in a]
    b = [F.col(x) if isinstance(x, str) else x for x in b]
    both = [(x.isNotNull() & y.isNotNull()) for x, y in zip(a, b)]
    n = _sum([m.cast("int") for m in both])
    sa = _sum([F.when(m, x).otherwise(0.0) for m, x in zip(both, a)])
    sb = _sum([F.when(m, y).otherwise(0.0) for m, y in zip(both, b)])
    n = F.nullif(n, F.lit(0))  # without a pair every moment is NULL and the result 0
    ma, mb = sa / n, sb / n
    cov = _sum([F.when(m, (x - ma) * (y - mb)).otherwise(0.0) for m, x, y in zip(both, a, b)]) / n
    va = _sum([F.when(m, (x - ma) ** 2).otherwise(0.0) for m, x in zip(both, a)]) / n
    vb = _sum([F.when(m, (y - mb) ** 2).otherwise(0.0) for m, y in zip(both, b)]) / n
    denom = F.sqrt(va) * F.sqrt(vb)
    return F.when((n >= min_pairs) & (denom >= eps), cov / denom).otherwise(F.lit(0.0))


def with_pearson_pairs(df, a: Sequence[str], b: Sequence[str], out: str, min_pairs: int = 2,
                       eps: float = EPS, keep: Sequence[str] = ()):
    """``df`` with column ``out``: the same correlation as ``pearson_pairs``,
    computed in stages (masked values, then means, then moments) so each
    projection stays small enough for whole-stage code generation."""
    masked = []
    for i, (x, y) in enumerate(zip(a, b)):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        masked += [F.when(both, F.col(x)).alias(f"_pa{i}"), F.when(both, F.col(y)).alias(f"_pb{i}")]
    k = len(a)
    pa, pb = [f"_pa{i}" for i in range(k)], [f"_pb{i}" for i in range(k)]
    stage1 = df.select(*keep, *masked)
    stage2 = stage1.select(*keep, *pa, *pb, count_present(pa).alias("_pn"),
                           mean_present(pa).alias("_pma"), mean_present(pb).alias("_pmb"))

    def dev(c, m):
        return F.coalesce(F.col(c) - F.col(m), F.lit(0.0))

    cov = _sum([dev(x, "_pma") * dev(y, "_pmb") for x, y in zip(pa, pb)]) / F.nullif("_pn", F.lit(0))
    va = _sum([dev(x, "_pma") ** 2 for x in pa]) / F.nullif("_pn", F.lit(0))
    vb = _sum([dev(y, "_pmb") ** 2 for y in pb]) / F.nullif("_pn", F.lit(0))
    stage3 = stage2.select(*keep, "_pn", cov.alias("_pc"), va.alias("_pva"), vb.alias("_pvb"))
    denom = F.sqrt("_pva") * F.sqrt("_pvb")
    corr = F.when((F.col("_pn") >= min_pairs) & (denom >= eps), F.col("_pc") / denom).otherwise(F.lit(0.0))
    return stage3.select(*keep, corr.alias(out))


def ordinal_ranks(values: Sequence[Column]) -> Column:
    """Array of 1-based ordinal ranks of ``values`` (ties by position), in
    the order the values are given. Sorting (value, position) pairs is one
    ``array_sort``; each position's rank is its index in the sorted order."""
    pairs = F.array_sort(F.array(*[F.struct(v.alias("v"), F.lit(i).alias("p")) for i, v in enumerate(values)]))
    order = F.transform(pairs, lambda s: s["p"])
    return F.transform(F.sequence(F.lit(0), F.lit(len(values) - 1)), lambda i: F.array_position(order, i))


def spearman_ordinal(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Pearson correlation of the ordinal ranks of ``a`` and ``b`` (no NULLs).

    Ordinal ranks are permutations of 1..n, so the correlation is
    1 - 6·Σd² / (n·(n² - 1)).
    """
    n = len(a)
    ra, rb = ordinal_ranks(a), ordinal_ranks(b)
    d2 = F.aggregate(F.zip_with(ra, rb, lambda x, y: (x - y) * (x - y)), F.lit(0).cast("long"),
                     lambda acc, x: acc + x)
    return F.lit(1.0) - F.lit(6.0) * d2 / F.lit(float(n * (n * n - 1)))


def ts_number(ts="ts") -> Column:
    """The trailing number of an anonymised date label such as ``DATE_0042``."""
    return F.regexp_extract(F.col(ts), r"(\d+)\s*$", 1).cast("int")
