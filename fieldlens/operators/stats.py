"""Distribution summaries and fits behind the exploratory plots.

Each plot is re-aimed as the table it draws.  The work is grouped Spark
aggregation; the driver only sees bounded results (a min and max per axis, a
few fit parameters per feature).

* ``histogram``      - equal-width bin counts, empty bins included
* ``kernel_density`` - Gaussian kernel density on a 100-point grid
* ``pair_bins``      - 2-D bin counts and a mean value per bin
* ``linear_fits``    - ordinary least squares lines
* ``logistic_fits``  - one-variable logistic regression by Newton's method
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions import columns as C

PLAY = list(C.PLAY)


# ------------------------------------------------------------------ binning

def equal_width_bin(x, lo, width, bins: int):
    """Bin index of ``x`` in ``[lo + i w, lo + (i + 1) w)``, the top edge going to the last bin."""
    guess = F.floor((x - lo) / width).cast("int")
    adjusted = (F.when(x < lo + guess * width, guess - 1)
                .when(x >= lo + (guess + 1) * width, guess + 1).otherwise(guess))
    return F.least(F.greatest(adjusted, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins over its range, empty bins included.

    A constant column is widened to ``[v - 0.5, v + 0.5]``.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"),
                               F.lit(0).cast("bigint").alias("rows"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = (values.select(equal_width_bin(F.col("v"), F.lit(lo), F.lit(width), bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("rows")))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("bin"))


# ------------------------------------------------------------------ densities

def long_values(df: DataFrame, features, group_col: str = "group_name") -> DataFrame:
    """Unpivot ``features`` into (group, feature, value) rows, nulls dropped."""
    items = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
             for f in features]
    return (df.select(F.col(group_col), F.explode(F.array(*items)).alias("r"))
            .select(group_col, "r.feature", "r.value").where(F.col("value").isNotNull()))


def kernel_density(values: DataFrame, points: int = 100, group_col: str = "group_name") -> DataFrame:
    """Gaussian kernel density per (feature, group) on an evenly spaced grid.

    Bandwidth ``h = s n^(-1/5)`` with ``s`` the sample standard deviation; the
    grid runs from ``min - 3h`` to ``max + 3h``.  Groups with fewer than two
    values or no spread give no rows.  Equal values are counted first and then meet each
    grid point once, so the work follows the number of distinct values.
    """
    keys = ["feature", group_col]
    counted = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("times"))
    stats = (values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"))
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("lo", F.col("vmin") - F.lit(3.0) * F.col("h"))
        .withColumn("step", (F.col("vmax") + F.lit(3.0) * F.col("h") - F.col("lo"))
                    / F.lit(float(points - 1))))
    # One stats row per (feature, group): a handful of rows, broadcast by size at run time.
    grid = counted.join(stats.select(*keys, "n", "h", "lo", "step"), keys, "inner")
    grid = grid.select(*keys, "value", "times", "n", "h", "lo", "step",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * F.col("step")
    z = (x - F.col("value")) / F.col("h")
    kernel = F.exp(F.lit(-0.5) * z * z) / (F.col("h") * F.lit(math.sqrt(2.0 * math.pi)))
    return (grid.groupBy(*keys, "point").agg(
        F.first(x).alias("x"), (F.sum(F.col("times") * kernel) / F.first("n")).alias("density"))
        .select("feature", group_col, F.col("point").cast("int").alias("point"), "x", "density"))


# ------------------------------------------------------------------ pair bins

def pair_bins(df: DataFrame, pairs, bins: int = 20, mean_of: str = "pass_time") -> DataFrame:
    """2-D bin counts per feature pair, each axis split into ``bins`` equal bins over its range.

    ``pairs`` is a list of ``(x, y)`` column names.  A constant axis uses bin 0.
    One row per pair and occupied bin, with the row count and the mean of ``mean_of``.
    """
    items = [F.struct(F.lit(f"{a}|{b}").alias("pair_name"), F.col(a).cast("double").alias("x"),
                      F.col(b).cast("double").alias("y")) for a, b in pairs]
    long = (df.select(F.col(mean_of).alias("m"), F.explode(F.array(*items)).alias("r"))
            .select("r.pair_name", "r.x", "r.y", "m")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    ranges = long.groupBy("pair_name").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                           F.min("y").alias("y0"), F.max("y").alias("y1"))
    joined = long.join(ranges, "pair_name", "inner")

    def axis(v, lo, hi):
        width = (F.col(hi) - F.col(lo)) / F.lit(float(bins))
        return F.when(F.col(hi) == F.col(lo), F.lit(0)).otherwise(
            equal_width_bin(F.col(v), F.col(lo), width, bins))

    return (joined.select("pair_name", axis("x", "x0", "x1").alias("x_bin"),
                          axis("y", "y0", "y1").alias("y_bin"), "m")
            .groupBy("pair_name", "x_bin", "y_bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("m").alias("mean_pass_time")))


# ------------------------------------------------------------------ linear fits

def linear_fits(df: DataFrame, fits) -> DataFrame:
    """Least-squares lines ``y = intercept + slope x``; ``fits`` is ``[(name, x, y, filter), ...]``.

    Rows with x or y NULL are skipped; slope and intercept are NULL with fewer
    than two rows or a constant x.
    """
    parts = []
    for name, x, y, cond in fits:
        rows = df if cond is None else df.where(cond)
        parts.append(rows.select(F.lit(name).alias("fit_name"), F.col(x).cast("double").alias("x"),
                                 F.col(y).cast("double").alias("y")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    out = long.groupBy("fit_name").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"))
    names = df.sparkSession.createDataFrame([(f[0],) for f in fits], "fit_name string")
    return (names.join(out, "fit_name", "left")
            .select("fit_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "slope", "intercept"))


# ------------------------------------------------------------------ logistic fits

def _sigmoid(z):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _solve2(h00, h01, h11, g0, g1):
    det = h00 * h11 - h01 * h01
    if det == 0 or not math.isfinite(det):
        return None
    return ((h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det)


def _has_maximum(low0, high0, low1, high1) -> bool:
    """Whether a logistic curve has a finite best fit: both outcomes occur, and no point parts them."""
    if None in (low0, high0, low1, high1):
        return False
    return low0 < high1 and low1 < high0


def logistic_fits(long: DataFrame, tol: float = 1e-10, weight=None, group_cols=("feature",)) -> dict:
    """Unpenalized one-variable logistic regression with intercept per group, by Newton's method.

    ``long`` has the group columns, ``x`` and binary ``y``.  Each iteration is
    one aggregate of gradient and Hessian sums per group; x is centred and
    scaled per group first.  A step that lowers the likelihood is halved until
    it does not, so the fit ends at the maximum from any start.  Returns
    ``{group: (n, intercept, slope, loglik)}`` with NULL parameters when there
    is no finite maximum: one outcome is missing, or the outcomes are separated.
    """
    keys = list(group_cols)
    w = F.lit(1.0) if weight is None else weight
    base = long.select(*keys, F.col("x").cast("double").alias("x"),
                       F.col("y").cast("double").alias("y"), w.alias("w"))
    ranges = [f(F.when(F.col("y") == side, F.col("x"))).alias(f"{name}{side}")
              for side in (0, 1) for name, f in (("low", F.min), ("high", F.max))]
    info = {tuple(r[k] for k in keys): r for r in base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mu"), F.stddev_pop("x").alias("sd"), *ranges).collect()}
    active = {g for g, r in info.items() if _has_maximum(r["low0"], r["high0"], r["low1"], r["high1"])}
    fitted = {g: (r["n"], None, None, None) for g, r in info.items()}
    # The best parameters so far with their likelihood, and the step being tried from there.
    best = {g: (0.0, 0.0, -math.inf) for g in active}
    step = {g: (0.0, 0.0) for g in active}
    spark = long.sparkSession
    key_types = {f.name: f.dataType.simpleString() for f in base.schema.fields}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys]
                       + ["b0 double", "b1 double", "mu double", "sd double"])
    while active:
        # One parameter row per group being fitted: bounded by the number of groups.
        tried = {g: (best[g][0] + step[g][0], best[g][1] + step[g][1]) for g in active}
        ptab = spark.createDataFrame([(*g, *tried[g], info[g]["mu"], info[g]["sd"]) for g in active], schema)
        xs = (F.col("x") - F.col("mu")) / F.col("sd")
        z = F.col("b0") + F.col("b1") * xs
        r = (base.join(F.broadcast(ptab), keys, "inner")
             .select(*keys, "y", "w", xs.alias("xs"), _sigmoid(z).alias("p"), z.alias("z")))
        q = F.col("p") * (F.lit(1.0) - F.col("p")) * F.col("w")
        resid = (F.col("y") - F.col("p")) * F.col("w")
        # log-likelihood in a stable form: y z - log(1 + e^z)
        ll = F.col("w") * (F.col("y") * F.col("z")
                           - F.greatest(F.col("z"), F.lit(0.0))
                           - F.log1p(F.exp(-F.abs(F.col("z")))))
        sums = r.groupBy(*keys).agg(
            F.sum(resid).alias("g0"), F.sum(resid * F.col("xs")).alias("g1"),
            F.sum(q).alias("h00"), F.sum(q * F.col("xs")).alias("h01"),
            F.sum(q * F.col("xs") * F.col("xs")).alias("h11"), F.sum(ll).alias("ll")).collect()
        for row in sums:
            g = tuple(row[k] for k in keys)
            small = sum(map(abs, step[g])) <= tol * (1 + abs(tried[g][0]) + abs(tried[g][1]))
            if row["ll"] < best[g][2] and not small:
                step[g] = (step[g][0] / 2, step[g][1] / 2)
                continue
            first = best[g][2] == -math.inf
            best[g] = (*tried[g], row["ll"])
            onward = _solve2(row["h00"], row["h01"], row["h11"], row["g0"], row["g1"])
            if onward is None or small and not first:
                b0, b1, loglik = best[g]
                slope = b1 / info[g]["sd"]
                fitted[g] = (info[g]["n"], b0 - slope * info[g]["mu"], slope, loglik)
                active.discard(g)
            else:
                step[g] = onward
    return fitted


def grid_points(lo: float, hi: float, points: int):
    if points == 1 or hi == lo:
        return [lo] * points
    return [lo + (hi - lo) * k / (points - 1) for k in range(points)]
