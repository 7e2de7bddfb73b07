"""Statistics as Spark aggregates: quantiles, skewness, Box-Cox and standardising.

Exact quantiles (linear interpolation at position q·(n−1), as pandas and NumPy
do) are found by :func:`quantile_values`, which narrows each target rank with
sketch passes and never gathers a whole column in one task. The
``exact_quantiles`` aggregate (Spark's ``percentile``) keeps one entry per
distinct value in a single final buffer; it is kept for per-group use on
bounded groups. ``approx_quantiles`` gives sketches with a stated rank error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantiles(col: str | Column, qs: list[float]) -> Column:
    """Array of exact interpolated quantiles of a column (NULLs ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.array(*[F.lit(float(q)) for q in qs]))


def approx_quantiles(col: str | Column, qs: list[float], rank_error: float = 0.01) -> Column:
    """Array of approximate quantiles whose rank lies within ``rank_error``·n of the exact one."""
    c = F.col(col) if isinstance(col, str) else col
    accuracy = max(1, int(math.ceil(1.0 / rank_error)))
    return F.percentile_approx(c.cast("double"), [float(q) for q in qs], accuracy)


def sample_skewness(col: str | Column) -> Column:
    """Adjusted sample skewness G1 = g1·√(n(n−1))/(n−2) (pandas' ``skew``).

    Spark's ``skewness`` is the population g1 = m3/m2^1.5; the correction needs n ≥ 3.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(c).cast("double")
    return F.when(n >= 3, F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2))


def boxcox(col: str | Column, lam: float | Column) -> Column:
    """Box-Cox transform y(λ) = (x^λ − 1)/λ, or ln x at λ = 0 (NULL when λ is unknown)."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    if lam is None:
        return F.lit(None).cast("double")
    lam_c = lam if isinstance(lam, Column) else F.lit(float(lam))
    return F.when(lam_c == 0, F.log(c)).otherwise((F.pow(c, lam_c) - 1) / lam_c)


def fit_boxcox_lambda(values: DataFrame, col: str, tol: float = 1e-6,
                      points: int = 41) -> tuple[float | None, float | None]:
    """Maximum-likelihood Box-Cox λ of a positive column, within ``tol``, and its log-likelihood.

    The column is reduced to (value, count) pairs. Each pass over them evaluates
    ``points`` λ values as aggregates; the next pass looks between the
    neighbours of the best one, or further out while the best lies at an edge.
    Returns (None, None) for constant or non-positive input.

    Values are divided by their geometric mean g first, which leaves the best λ
    unchanged and turns the log-likelihood into −n·ln g − (n/2)·ln var(y(λ)).
    """
    pairs = (values.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
             .groupBy("x").agg(F.count(F.lit(1)).alias("w"))).persist()
    try:
        st = pairs.agg(F.sum("w").alias("n"), F.min("x").alias("mn"), F.max("x").alias("mx"),
                       F.sum(F.col("w") * F.log("x")).alias("logs")).first()
        if st.n is None or st.mn <= 0 or st.mn == st.mx or not math.isfinite(st.logs):
            return None, None
        log_g = st.logs / st.n
        u = F.log("x") - log_g

        def log_likelihoods(lams: list[float]) -> list[float]:
            sums, scales = [], []
            for i, lam in enumerate(lams):
                # exp(λu) is scaled down by its largest value where that is large, so no λ overflows.
                top = max(lam * (math.log(st.mn) - log_g), lam * (math.log(st.mx) - log_g))
                y = u if lam == 0 else F.expm1(u * lam) if top < 1 else F.exp(u * lam - top)
                scales.append(0.0 if lam == 0 else (0.0 if top < 1 else top) - math.log(abs(lam)))
                sums += [F.sum(F.col("w") * y).alias(f"s{i}"), F.sum(F.col("w") * y * y).alias(f"q{i}")]
            row = pairs.agg(*sums).first()
            out = []
            for i, scale in enumerate(scales):
                var = row[f"q{i}"] / st.n - (row[f"s{i}"] / st.n) ** 2
                out.append(-st.n * (log_g + scale + math.log(var) / 2) if var > 0 else -math.inf)
            return out

        lo, hi = -5.0, 5.0
        while hi - lo > tol:
            step = (hi - lo) / (points - 1)
            lams = [lo + i * step for i in range(points)]
            found = log_likelihoods(lams)
            best = max(range(points), key=found.__getitem__)
            if found[best] == -math.inf:  # the values differ by less than double precision shows
                return None, None
            if best == 0:
                lo, hi = lo - 2 * (hi - lo), lo + step
            elif best == points - 1:
                lo, hi = hi - step, hi + 2 * (hi - lo)
            else:
                lo, hi = lams[best - 1], lams[best + 1]
        lam = (lo + hi) / 2
        return lam, log_likelihoods([lam])[0]
    finally:
        pairs.unpersist()


def quantile_values(df: DataFrame, col: str, qs: list[float], accuracy: int = 10_000) -> list[float | None]:
    """The exact quantiles ``qs`` of one column (see :func:`quantiles_of_columns`)."""
    return quantiles_of_columns(df, [col], qs, accuracy)[0]


def quantiles_of_columns(df: DataFrame, cols: list[str], qs: list[float], accuracy: int = 10_000) -> list[list[float | None]]:
    """Exact interpolated quantiles (position q·(n−1), as pandas) of each column, at any size.

    Every target rank lies in an open bracket of values. A pass sketches the
    brackets with ``percentile_approx`` (rank error at most 1/``accuracy``) for
    two values just around each rank, then counts the rows below and at each.
    A rank either falls on one of the two, which is the answer, or the next
    bracket lies beside them, thousands of times smaller. All columns and
    ranks share the passes, and only counts and sketched values reach the
    driver. NULLs are ignored; an empty column gives None for every q.
    """
    values = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    sizes = values.agg(*[F.count(c) for c in values.columns]).first()
    found: dict[tuple[int, int], float] = {}
    # Per column and open rank: the values around its bracket (None = unbounded), rows up to the lower one, rows inside.
    brackets = {(i, r): (None, None, 0, n) for i, n in enumerate(sizes) if n
                for q in qs for r in (math.floor(q * (n - 1)), min(math.floor(q * (n - 1)) + 1, n - 1))}
    slack = 2.0 / accuracy
    while brackets:
        sketches = []
        for (i, r), (lo, hi, below, inside) in brackets.items():
            x, within = F.col(f"x{i}"), F.lit(True)
            if lo is not None:
                within &= x > lo
            if hi is not None:
                within &= x < hi
            at = (r - below + 0.5) / inside
            sketches.append(F.percentile_approx(F.when(within, x), [max(at - slack, 0.0), min(at + slack, 1.0)],
                                                accuracy).alias(f"{i}_{r}"))
        near = dict(zip(brackets, values.agg(*sketches).first()))
        marks = sorted({(i, v) for (i, _), pair in near.items() for v in pair})
        counted = values.agg(*[c for i, v in marks for c in (F.count_if(F.col(f"x{i}") < v), F.count_if(F.col(f"x{i}") <= v))]).first()
        counts = {mark: (counted[2 * k], counted[2 * k + 1]) for k, mark in enumerate(marks)}
        narrowed = {}
        for (i, r), (lo, hi, below, inside) in brackets.items():
            for value in near[i, r]:
                less, upto = counts[i, value]
                if r < less:
                    narrowed[i, r] = (lo, value, below, less - below)
                    break
                if r < upto:
                    found[i, r] = value
                    break
                inside -= upto - below
                lo, below = value, upto
            else:
                narrowed[i, r] = (lo, hi, below, inside)
        brackets = narrowed
    out = []
    for i, n in enumerate(sizes):
        out.append([])
        for q in qs:
            pos = q * (n - 1)
            r = math.floor(pos)
            low, high = (found[i, r], found[i, min(r + 1, n - 1)]) if n else (None, None)
            out[-1].append(low + (pos - r) * (high - low) if n and pos > r else low)
    return out
