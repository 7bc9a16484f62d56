"""Column statistics as single-pass aggregations: moments, quantiles and correlations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantile_table(df: DataFrame, columns: list[str], probs: dict[str, float]) -> DataFrame:
    """One row per column with one exact lower quantile per named probability."""
    q = exact_lower_quantiles(df, columns, sorted(set(probs.values())))
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for name, p in probs.items()])


def distribution_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, population skewness, extremes and exact quartiles per column.

    Moments come from one aggregation (a struct per column, then exploded);
    quartiles from the two-pass exact selection, so no column is gathered.
    """
    structs = []
    for c in columns:
        x = F.col(f"`{c}`").cast("double")
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("n"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"),
            F.when(F.var_pop(x) > 0, F.skewness(x)).alias("skewness"),
            F.min(x).alias("min"), F.max(x).alias("max")))
    row = df.agg(*[s.alias(f"_c{i}") for i, s in enumerate(structs)])
    moments = row.select(F.explode(F.array(*row.columns)).alias("s")).select("s.*")
    quartiles = quantile_table(df, columns, {"p25": 0.25, "median": 0.5, "p75": 0.75})
    return moments.join(quartiles, "column_name", "left").select(
        "column_name", "n", "mean", "stddev", "skewness", "min", "p25", "median", "p75", "max")


def _pair_moment_rows(columns: list[str]):
    """mapInPandas function: per-batch pairwise-complete sums for every column pair."""
    k = len(columns)
    iu, ju = np.triu_indices(k, 1)

    def run(batches):
        import pandas as pd
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float, na_value=np.nan)
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            n = m.T @ m
            sx = x0.T @ m          # sx[i, j]: sum of x_i over rows where x_j is present too
            sxx = (x0 * x0).T @ m
            sxy = x0.T @ x0
            yield pd.DataFrame({"i": iu, "j": ju, "n": n[iu, ju], "sx": sx[iu, ju], "sy": sx[ju, iu],
                                "sxx": sxx[iu, ju], "syy": sxx[ju, iu], "sxy": sxy[iu, ju]})
    return run


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every unordered pair of columns.

    Each Arrow batch is reduced with NumPy to one row of sums per pair, so the
    shuffle carries k*(k-1)/2 small rows per batch whatever the row count.
    A column that is constant over a pair's rows gives a null correlation.
    """
    cols = sorted(columns)
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "idx int, name string")
    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    numeric = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    # Correlations don't depend on where zero lies; sums around a rough mean keep their precision.
    rough = numeric.limit(1000).agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in cols]).first()
    numeric = numeric.select(*[(F.col(c) - centre).alias(c) for c, centre in zip(cols, rough)])
    sums = numeric.mapInPandas(_pair_moment_rows(cols), schema).groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")

    def mean(c: str) -> Column:
        return F.try_divide(c, "n")

    vx, vy = mean("sxx") - mean("sx") ** 2, mean("syy") - mean("sy") ** 2
    cov = mean("sxy") - mean("sx") * mean("sy")
    tol = F.lit(1e-12)
    usable = (n >= 2) & (vx > tol * mean("sxx")) & (vy > tol * mean("syy"))
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, F.sqrt(vx * vy))))
    a = F.broadcast(names.withColumnRenamed("idx", "i").withColumnRenamed("name", "column_a"))
    b = F.broadcast(names.withColumnRenamed("idx", "j").withColumnRenamed("name", "column_b"))
    return (sums.join(a, "i").join(b, "j")
            .select("column_a", "column_b", n.cast("bigint").alias("n"), F.when(usable, r).alias("correlation")))


def correlation_matrix_local(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Pearson correlation matrix of complete rows, from one aggregation of sums.

    Only k*(k+1)/2 + k sums come back to the driver, whatever the row count.
    """
    k = len(columns)
    x = [F.col(f"`{c}`").cast("double") for c in columns]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(x[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    row = df.agg(*aggs).collect()[0]
    n = row["n"]
    if n < 2:
        return np.full((k, k), np.nan)
    s = np.array([row[f"s{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = (row[f"p{i}_{j}"] - s[i] * s[j] / n) / (n - 1)
            cov[i, j] = cov[j, i] = v
    d = np.sqrt(np.clip(np.diag(cov), 0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        corr = cov / np.outer(d, d)
    return corr


def vif_elimination(corr: np.ndarray, names: list[str], threshold: float = 10.0, tol: float = 1e-9):
    """Drop the column with the largest VIF until none exceeds ``threshold``.

    VIF_j = 1 / (1 - R2_j), R2_j from regressing j on the others (with an
    intercept), which the correlation matrix gives directly. A perfect fit is
    an infinite VIF. Ties go to the name sorting last. Returns
    {name: (kept, drop_order, vif)}.
    """
    remaining = list(range(len(names)))
    result: dict[str, tuple[bool, int | None, float | None]] = {}
    order = 0

    def vifs(idx: list[int]) -> dict[int, float]:
        out = {}
        for j in idx:
            others = [i for i in idx if i != j]
            if not others:
                out[j] = 1.0
                continue
            r_oo = corr[np.ix_(others, others)]
            r_oj = corr[others, j]
            beta, *_ = np.linalg.lstsq(r_oo, r_oj, rcond=None)
            r2 = float(r_oj @ beta)
            out[j] = float("inf") if 1 - r2 <= tol else 1.0 / (1.0 - r2)
        return out

    while remaining:
        v = vifs(remaining)
        worst = max(remaining, key=lambda j: (v[j], names[j]))
        if v[worst] <= threshold:
            for j in remaining:
                result[names[j]] = (True, None, v[j])
            break
        order += 1
        result[names[worst]] = (False, order, v[worst])
        remaining.remove(worst)
    return {k: (kept, o, None if vif is None or np.isinf(vif) else vif) for k, (kept, o, vif) in result.items()}


def explained_variance(corr: np.ndarray) -> list[tuple[int, float, float]]:
    """Eigenvalue shares of a correlation matrix, largest first, with running sums."""
    vals = np.sort(np.linalg.eigvalsh(corr))[::-1]
    shares = vals / vals.sum()
    cum = np.cumsum(shares)
    return [(i + 1, float(shares[i]), float(cum[i])) for i in range(len(vals))]


def exact_lower_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                          accuracy: int = 20_000) -> DataFrame:
    """Exact lower quantiles at scale: per (column, p), the smallest v with at least p * n values <= v.

    No task ever holds a whole column. A mergeable sketch first brackets each answer between two values whose ranks
    are guaranteed to enclose rank ceil(p * n) (rank error at most n / accuracy). A second pass counts the values
    below each bracket, and a third ranks those inside, the only ones that become rows of their own. A bracket of a
    single value needs no ranking. Returns (column_name, p, n, value).
    """
    spark, eps, k = df.sparkSession, 2.0 / accuracy, len(probs)
    df = df.select(*(F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)))
    edges = [max(p - eps, 0.0) for p in probs] + [min(p + eps, 1.0) for p in probs]
    # Brackets and counts are as many as columns and probabilities, so they are kept on the driver.
    sketch = df.agg(*(F.struct(F.count(f"c{i}"), F.percentile_approx(f"c{i}", edges, accuracy)) for i in range(len(columns)))).first()
    found, open_ = [], []
    for i, (name, (n, q)) in enumerate(zip(columns, sketch)):
        for j, p in enumerate(probs):
            if not n or q[j] == q[k + j]:
                found.append((name, float(p), n, q[j] if n else None))
            else:
                open_.append((i, float(p), n, q[j], q[k + j]))
    done = spark.createDataFrame(found, "column_name string, p double, n bigint, value double")
    if not open_:
        return done
    below = df.agg(*(F.count_if(F.col(f"c{i}") < lo) for i, _, _, lo, _ in open_)).first()
    inside = F.filter(F.array(*(F.when(F.col(f"c{i}").between(lo, hi), F.struct(F.lit(b).alias("b"), F.col(f"c{i}").alias("x")))
                                for b, (i, _, _, lo, hi) in enumerate(open_))), lambda s: s.isNotNull())
    counted = df.select(F.inline(inside)).groupBy("b", "x").agg(F.count("*").alias("rows"))
    wanted = spark.createDataFrame([(b, columns[i], p, n, max(math.ceil(p * n), 1) - under) for b, ((i, p, n, _, _), under) in enumerate(zip(open_, below))],
                                   "b int, column_name string, p double, n bigint, want bigint")
    ranked = counted.withColumn("rank", F.sum("rows").over(Window.partitionBy("b").orderBy("x")))
    picked = (ranked.join(F.broadcast(wanted), "b").filter("rank >= want").groupBy("column_name", "p", "n").agg(F.min("x").alias("value")))
    return done.unionByName(picked)
