"""Statistical column expressions: rank rules, bias-corrected moments, and
guarded division and correlation.  All are built-in expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def average_rank(value: Column, partition: list, ascending: bool = True) -> Column:
    """Rank where tied values share the mean of the positions they occupy."""
    order = value.asc() if ascending else value.desc()
    w = Window.partitionBy(*partition).orderBy(order)
    ties = Window.partitionBy(*partition, value)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def skew_from_moments(n: Column, m2: Column, m3: Column) -> Column:
    """Bias-corrected sample skewness from population central moments; 0 without variance."""
    g1 = m3 / F.pow(m2, 1.5)
    return (F.when(n < 3, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def kurt_from_moments(n: Column, m2: Column, m4: Column) -> Column:
    """Bias-corrected sample excess kurtosis from population central moments; 0 without variance."""
    g2 = m4 / (m2 * m2) - 3.0
    return (F.when(n < 4, F.lit(None).cast("double"))
            .when(m2 == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6.0) * (n - 1) / ((n - 2) * (n - 3))))


def with_array_moments(df: DataFrame, arr: str) -> DataFrame:
    """Replace the numeric array ``arr`` by its central moments ``_m2``, ``_m3`` and ``_m4``, computed in two passes.

    The values are first taken relative to the array's first one, so an all-equal
    array has moments of exactly 0.
    """
    def mean(term):
        return F.try_divide(F.aggregate("_d", F.lit(0.0), lambda a, d: a + term(d)), F.size("_d"))

    # The mean is a column of its own: inside the moments' functions it would be computed for every element.
    shifted = (df.withColumn("_d", F.transform(arr, lambda x: x - F.get(F.col(arr), F.lit(0)))).drop(arr)
               .withColumn("_mean", mean(lambda d: d)))
    return (shifted.withColumns({f"_m{k}": mean(lambda d, k=k: F.pow(d - F.col("_mean"), k)) for k in (2, 3, 4)})
            .drop("_d", "_mean"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0 (no ANSI division error)."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def pearson(x: Column, y: Column, window=None) -> Column:
    """Pearson correlation over pairwise-complete rows; NULL when a side has zero variance.

    Spark's ``corr`` divides by zero under ANSI mode when a side is constant, so the
    coefficient is assembled from guarded population moments instead.
    """
    xp = F.when(y.isNotNull(), x)
    yp = F.when(x.isNotNull(), y)

    def agg(c):
        return c.over(window) if window is not None else c

    vx, vy, cov = agg(F.var_pop(xp)), agg(F.var_pop(yp)), agg(F.covar_pop(x, y))
    return F.when((vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
