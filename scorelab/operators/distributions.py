"""Histograms, fitted normal curves and kernel densities.

Every result is a long table (group, point, x, y) -- the numbers behind a
chart.  Bin and grid work is bounded by the number of bins or grid points;
the rows themselves are only scanned, binned and counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.functions.stats import normal_pdf
from scorelab.operators.blocks import null_safe_join
from scorelab.operators.cleaning import q


def bin_index(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """Equal-width bin of x: bin i covers [lo + i w, lo + (i + 1) w); the last
    bin also holds the maximum.  The first estimate is corrected against the
    edges as computed, so membership agrees with the reported edges."""
    guess = F.least(F.greatest(F.floor((x - lo) / w), F.lit(0)), F.lit(bins - 1))
    down = F.when((guess > 0) & (x < lo + guess * w), guess - 1).otherwise(guess)
    up = F.when((down < bins - 1) & (x >= lo + (down + 1) * w), down + 1).otherwise(down)
    return up.cast("int")


def _ranges(values: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    lo0, hi0 = F.col("_min"), F.col("_max")
    const = lo0 == hi0
    lo = F.when(const, lo0 - 0.5).otherwise(lo0)
    hi = F.when(const, hi0 + 0.5).otherwise(hi0)
    return (values.groupBy(*keys).agg(F.min("_x").alias("_min"), F.max("_x").alias("_max"))
                  .select(*keys, lo.alias("_lo"), ((hi - lo) / F.lit(bins)).alias("_w")))


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (),
              shared_range: bool = False) -> DataFrame:
    """Counts in ``bins`` equal-width bins, empty bins included.

    Each group of ``by`` is binned over its own range unless ``shared_range``,
    when all groups use the range of all rows.  If the minimum equals the
    maximum the range is that value plus or minus 0.5.  Columns: ``by``,
    bin, lo, hi, n, and the group size ``group_n`` and bin width ``width``.
    """
    by = list(by)
    values = df.select(*[q(b).alias(b) for b in by], q(value).cast("double").alias("_x")) \
               .where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    range_keys = [] if shared_range else by
    ranges = _ranges(values, range_keys, bins)
    if range_keys:
        binned = null_safe_join(values, F.broadcast(ranges), range_keys)  # few groups
    else:
        binned = values.crossJoin(F.broadcast(ranges))  # one row
    binned = binned.withColumn("bin", bin_index(F.col("_x"), F.col("_lo"), F.col("_w"), bins))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    # A global count of an empty table is one row with 0: no bins for it.
    sizes = values.groupBy(*by).agg(F.count(F.lit(1)).alias("group_n")) \
                  .where(F.col("group_n") > 0)
    if range_keys:
        groups = null_safe_join(sizes, ranges, range_keys)
    else:
        groups = sizes.crossJoin(F.broadcast(ranges))
    grid = groups.select(*by, "group_n", "_lo", "_w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = null_safe_join(grid, counts, by + ["bin"], how="left")
    lo = F.col("_lo") + F.col("bin") * F.col("_w")
    return out.select(*by, F.col("bin").cast("int").alias("bin"), lo.alias("lo"),
                      (lo + F.col("_w")).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                      F.col("group_n").cast("long").alias("group_n"), F.col("_w").alias("width"))


def normal_curve(df: DataFrame, value: str, points: int, pad: float,
                 ddof: int = 1) -> DataFrame:
    """Normal density fitted to ``value`` on an even grid of ``points`` from
    min - pad to max + pad, with mean and one-deviation markers.

    ``ddof`` 1 uses the sample deviation, 0 the population deviation.  The
    density is NULL when the deviation is 0 or undefined.
    """
    x = q(value).cast("double")
    sd = F.stddev_samp(x) if ddof == 1 else F.stddev_pop(x)
    stats = df.agg(F.avg(x).alias("mu"), sd.alias("_s"), F.min(x).alias("_min"),
                   F.max(x).alias("_max"))
    lo = F.col("_min") - F.lit(pad)
    hi = F.col("_max") + F.lit(pad)
    step = (hi - lo) / F.lit(points - 1)
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xg = F.when(F.col("point") == points - 1, hi).otherwise(lo + F.col("point") * step)
    return grid.select(F.col("point").cast("int").alias("point"), xg.alias("x"),
                       normal_pdf(xg, F.col("mu"), F.col("_s")).alias("pdf"), "mu",
                       (F.col("mu") - F.col("_s")).alias("lower"),
                       (F.col("mu") + F.col("_s")).alias("upper"))


# --- kernel densities ---------------------------------------------------

def kde_grid_1d(df: DataFrame, value: str, by: Sequence[str], points: int, cut: float,
                bandwidth: str = "scott", out_x: str = "x") -> DataFrame:
    """Gaussian kernel density per group on an even grid of ``points``.

    Bandwidth h = s n^(-1/5) (Scott's rule, s the sample deviation); the
    grid runs from min - cut h to max + cut h.  The density is exact: rows
    first collapse to (group, distinct value, count), then every distinct
    value adds its kernel at each grid point (a fan-out bounded by
    ``points``) and a grouped sum adds them up.  Groups with fewer than two
    rows or constant values get no rows.  Columns: ``by``, point, x,
    density, plus the group's ``group_n`` and ``bw``.
    """
    by = list(by)
    vals = df.select(*[q(b).alias(b) for b in by], q(value).cast("double").alias("_x")) \
             .where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("group_n"),
                                  F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_min"),
                                  F.max("_x").alias("_max"))
    stats = stats.where((F.col("group_n") >= 2) & (F.col("_s") > 0)) \
                 .withColumn("bw", F.col("_s") * F.pow(F.col("group_n").cast("double"), -0.2)) \
                 .withColumn("_lo", F.col("_min") - F.lit(cut) * F.col("bw")) \
                 .withColumn("_hi", F.col("_max") + F.lit(cut) * F.col("bw"))
    distinct = vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"))
    if by:
        joined = null_safe_join(distinct, F.broadcast(stats), by)  # few groups
    else:
        joined = distinct.crossJoin(F.broadcast(stats))  # one row
    step = (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    grid = joined.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    xg = F.when(F.col("point") == points - 1, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("point") * step)
    z = (xg - F.col("_x")) / F.col("bw")
    contrib = F.col("_c") * F.exp(-0.5 * z * z)
    dens = grid.groupBy(*by, "point").agg(
        F.sum(contrib).alias("_k"), F.first(xg).alias(out_x), F.first("group_n").alias("group_n"),
        F.first("bw").alias("bw"))
    norm = F.col("group_n") * F.col("bw") * F.lit((2 * 3.141592653589793) ** 0.5)
    return dens.select(*by, F.col("point").cast("int").alias("point"), out_x,
                       (F.col("_k") / norm).alias("density"), "group_n", "bw")


def _sample_cov(df: DataFrame, x: str, y: str):
    row = df.agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                 F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"),
                 F.covar_samp(x, y).alias("cxy"), F.min(x).alias("minx"),
                 F.max(x).alias("maxx"), F.min(y).alias("miny"),
                 F.max(y).alias("maxy")).first()
    return row


def _kernel_matrix(row, singular_tol: float = 1e-12):
    """Scott kernel covariance (sample covariance times n^(-1/3)), or None
    when it is singular."""
    import numpy as np
    n = row["n"]
    if n is None or n < 2 or row["vx"] is None or row["vy"] is None:
        return None
    cov = np.array([[row["vx"], row["cxy"]], [row["cxy"], row["vy"]]], dtype=float)
    h = cov * float(n) ** (-1.0 / 3.0)
    det = float(np.linalg.det(h))
    if not (h[0, 0] > 0 and h[1, 1] > 0) or det <= singular_tol * h[0, 0] * h[1, 1]:
        return None
    return h


def density_grid(df: DataFrame, x: str, y: str, points: int = 200, cut: float = 3.0,
                 radius: float = 5.0) -> DataFrame:
    """Two-dimensional Gaussian kernel density on a ``points`` x ``points`` grid.

    The kernel covariance is the full sample covariance times n^(-1/3)
    (Scott's rule in two dimensions).  Each axis runs from its minimum minus
    ``cut`` kernel deviations to its maximum plus ``cut``.  Points are first
    spread onto the grid nodes by linear binning (Wand, 1994), so the rows
    are only scanned once; the kernel is then summed from every occupied node
    to the nodes within ``radius`` kernel deviations.  The work depends on the
    grid, not on the number of rows.  No rows when the covariance is singular.
    Columns: gx, gy, x, y (named after the inputs), density.
    """
    import numpy as np
    pts = df.select(q(x).cast("double").alias("_px"), q(y).cast("double").alias("_py")) \
            .where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    row = _sample_cov(pts, "_px", "_py")
    h = _kernel_matrix(row)
    spark = df.sparkSession
    schema = f"gx int, gy int, `{x}` double, `{y}` double, density double"
    if h is None:
        return spark.createDataFrame([], schema)
    n = int(row["n"])
    sx, sy = float(np.sqrt(h[0, 0])), float(np.sqrt(h[1, 1]))
    x0, x1 = row["minx"] - cut * sx, row["maxx"] + cut * sx
    y0, y1 = row["miny"] - cut * sy, row["maxy"] + cut * sy
    dx, dy = (x1 - x0) / (points - 1), (y1 - y0) / (points - 1)
    # Binning lattice: the grid spacing divided by m, at most a sixth of a
    # kernel deviation, so every grid node is also a lattice node.
    mx = max(1, int(np.ceil(dx / (sx / 6.0))))
    my = max(1, int(np.ceil(dy / (sy / 6.0))))
    lx, ly = dx / mx, dy / my
    hinv = np.linalg.inv(h)
    norm = 1.0 / (n * 2.0 * np.pi * np.sqrt(np.linalg.det(h)))
    rx = radius * sx / lx
    ry = radius * sy / ly
    top_x, top_y = (points - 1) * mx, (points - 1) * my

    # Linear binning onto the lattice nodes.
    fx = (F.col("_px") - F.lit(x0)) / F.lit(lx)
    fy = (F.col("_py") - F.lit(y0)) / F.lit(ly)
    ix, iy = F.floor(fx), F.floor(fy)
    ax, ay = fx - ix, fy - iy
    corners = F.array(
        F.struct((ix).alias("lx"), (iy).alias("ly"), ((1 - ax) * (1 - ay)).alias("w")),
        F.struct((ix + 1).alias("lx"), (iy).alias("ly"), (ax * (1 - ay)).alias("w")),
        F.struct((ix).alias("lx"), (iy + 1).alias("ly"), ((1 - ax) * ay).alias("w")),
        F.struct((ix + 1).alias("lx"), (iy + 1).alias("ly"), (ax * ay).alias("w")))
    nodes = (pts.select(F.explode(corners).alias("_c")).select("_c.lx", "_c.ly", "_c.w")
                .where((F.col("w") > 0) & (F.col("lx") <= top_x) & (F.col("ly") <= top_y))
                .groupBy("lx", "ly").agg(F.sum("w").alias("w")))
    # Each occupied lattice node adds its kernel to the grid nodes within the radius.
    gx_lo = F.greatest(F.lit(0), F.ceil((F.col("lx") - F.lit(rx)) / F.lit(mx)))
    gx_hi = F.least(F.lit(points - 1), F.floor((F.col("lx") + F.lit(rx)) / F.lit(mx)))
    gy_lo = F.greatest(F.lit(0), F.ceil((F.col("ly") - F.lit(ry)) / F.lit(my)))
    gy_hi = F.least(F.lit(points - 1), F.floor((F.col("ly") + F.lit(ry)) / F.lit(my)))
    spread = (nodes.withColumn("gx", F.explode(F.sequence(gx_lo.cast("int"), gx_hi.cast("int"))))
                   .withColumn("gy", F.explode(F.sequence(gy_lo.cast("int"), gy_hi.cast("int")))))
    ddx = (F.col("gx") * F.lit(mx) - F.col("lx")) * F.lit(lx)
    ddy = (F.col("gy") * F.lit(my) - F.col("ly")) * F.lit(ly)
    quad = (F.lit(hinv[0, 0]) * ddx * ddx + F.lit(2 * hinv[0, 1]) * ddx * ddy
            + F.lit(hinv[1, 1]) * ddy * ddy)
    spread = spread.where(quad <= F.lit(radius * radius))
    dens = spread.groupBy("gx", "gy").agg(F.sum(F.col("w") * F.exp(-0.5 * quad)).alias("_k"))
    full = (spark.range(points).select(F.col("id").cast("int").alias("gx"))
            .withColumn("gy", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))))
    out = full.join(dens, on=["gx", "gy"], how="left")
    xv = F.when(F.col("gx") == points - 1, F.lit(x1)).otherwise(F.lit(x0) + F.col("gx") * F.lit(dx))
    yv = F.when(F.col("gy") == points - 1, F.lit(y1)).otherwise(F.lit(y0) + F.col("gy") * F.lit(dy))
    return out.select("gx", "gy", xv.alias(x), yv.alias(y),
                      (F.coalesce(F.col("_k"), F.lit(0.0)) * F.lit(norm)).alias("density"))


def point_density(df: DataFrame, x: str, y: str, keep: Sequence[str] = (),
                  step: float = 0.2, radius: float = 5.0) -> DataFrame:
    """Two-dimensional Gaussian kernel density at every input row.

    Kernel covariance H = sample covariance times n^(-1/3) (full matrix).
    Points are whitened by H (u = L^-1 p with H = L L'), where the kernel is
    the standard normal; there they are linearly binned onto a lattice of
    ``step`` kernel deviations, the kernel is summed to lattice nodes within
    ``radius`` deviations, and each row reads its density by bilinear
    interpolation.  Work grows with the occupied lattice, not with n^2.
    The density is NULL on every row if the covariance is singular.
    """
    import numpy as np
    base = df.select(*[q(c) for c in keep], q(x).cast("double").alias("_px"),
                     q(y).cast("double").alias("_py"), *([] if x in keep else [q(x)]),
                     *([] if y in keep else [q(y)]))
    pts = base.where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
    row = _sample_cov(pts, "_px", "_py")
    h = _kernel_matrix(row)
    if h is None:
        return pts.withColumn("density", F.lit(None).cast("double")).drop("_px", "_py")
    n = int(row["n"])
    chol = np.linalg.cholesky(h)
    linv = np.linalg.inv(chol)
    mx, my = float(row["mx"]), float(row["my"])
    cx, cy = F.col("_px") - F.lit(mx), F.col("_py") - F.lit(my)
    u = F.lit(float(linv[0, 0])) * cx
    v = F.lit(float(linv[1, 0])) * cx + F.lit(float(linv[1, 1])) * cy
    fu, fv = u / F.lit(step), v / F.lit(step)
    withc = pts.withColumn("_fu", fu).withColumn("_fv", fv) \
               .withColumn("_iu", F.floor("_fu").cast("long")) \
               .withColumn("_iv", F.floor("_fv").cast("long"))
    au, av = F.col("_fu") - F.col("_iu"), F.col("_fv") - F.col("_iv")
    corners = F.array(
        F.struct(F.col("_iu").alias("gu"), F.col("_iv").alias("gv"), ((1 - au) * (1 - av)).alias("w")),
        F.struct((F.col("_iu") + 1).alias("gu"), F.col("_iv").alias("gv"), (au * (1 - av)).alias("w")),
        F.struct(F.col("_iu").alias("gu"), (F.col("_iv") + 1).alias("gv"), ((1 - au) * av).alias("w")),
        F.struct((F.col("_iu") + 1).alias("gu"), (F.col("_iv") + 1).alias("gv"), (au * av).alias("w")))
    nodes = withc.select(F.explode(corners).alias("_c")) \
                 .groupBy(F.col("_c.gu").alias("gu"), F.col("_c.gv").alias("gv")) \
                 .agg(F.sum("_c.w").alias("w"))
    r = int(np.ceil(radius / step))
    # In whitened coordinates the kernel is exp(-(du^2 + dv^2) / 2), a product
    # of two one-dimensional kernels: spread along u, add up, then along v.
    offsets = F.sequence(F.lit(-r), F.lit(r))
    along_u = (nodes.withColumn("di", F.explode(offsets))
                    .groupBy((F.col("gu") + F.col("di")).alias("gu"), "gv")
                    .agg(F.sum(F.col("w") * F.exp(-0.5 * (F.col("di") * F.lit(step)) ** 2))
                         .alias("w")))
    wanted = nodes.select("gu", "gv")
    along_u = along_u.join(wanted.select("gu").distinct(), on="gu", how="left_semi")
    lattice = (along_u.withColumn("dj", F.explode(offsets))
                      .groupBy("gu", (F.col("gv") + F.col("dj")).alias("gv"))
                      .agg(F.sum(F.col("w") * F.exp(-0.5 * (F.col("dj") * F.lit(step)) ** 2))
                           .alias("_k")))
    lattice = lattice.join(wanted, on=["gu", "gv"], how="left_semi")
    # Per occupied cell, the densities at its four corners: each lattice node
    # is the (0,0), (1,0), (0,1) or (1,1) corner of four cells.
    corner_of = F.array(
        F.struct(F.col("gu").alias("cu"), F.col("gv").alias("cv"), F.lit(0).alias("k")),
        F.struct((F.col("gu") - 1).alias("cu"), F.col("gv").alias("cv"), F.lit(1).alias("k")),
        F.struct(F.col("gu").alias("cu"), (F.col("gv") - 1).alias("cv"), F.lit(2).alias("k")),
        F.struct((F.col("gu") - 1).alias("cu"), (F.col("gv") - 1).alias("cv"), F.lit(3).alias("k")))
    cells = (lattice.select("_k", F.explode(corner_of).alias("_c"))
                    .groupBy(F.col("_c.cu").alias("_iu"), F.col("_c.cv").alias("_iv"))
                    .agg(*[F.max(F.when(F.col("_c.k") == i, F.col("_k"))).alias(f"_k{i}")
                           for i in range(4)]))
    norm = 1.0 / (n * 2.0 * np.pi * float(np.sqrt(np.linalg.det(h))))
    # Each row meets its own cell once and interpolates bilinearly.
    joined = withc.join(cells, on=["_iu", "_iv"], how="left")
    k = [F.coalesce(F.col(f"_k{i}"), F.lit(0.0)) for i in range(4)]
    dens = ((1 - au) * (1 - av) * k[0] + au * (1 - av) * k[1] + (1 - au) * av * k[2]
            + au * av * k[3]) * F.lit(norm)
    out_cols = [c for c in base.columns if c not in ("_px", "_py")]
    return joined.select(*[q(c) for c in out_cols], dens.alias("density"))


def binned_cdf(df: DataFrame, value: str, by: Sequence[str], bins: int = 50) -> DataFrame:
    """Cumulative share of each group at the right edge of ``bins`` equal bins
    on the group's own range."""
    from pyspark.sql import Window

    h = histogram(df, value, bins, by=by)
    # Over the bins of one group: a bounded window.
    w = Window.partitionBy(*by).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    return h.select(*by, "bin", F.col("hi").alias("right_edge"),
                    (F.sum("n").over(w) / F.col("group_n")).alias("cum_share"))


def violin_profile(df: DataFrame, value: str, by: Sequence[str], points: int = 100,
                   trim: float | None = 3.0) -> DataFrame:
    """Per group: optional one-time k-sigma trim, Gaussian kernel density
    (Scott bandwidth) on ``points`` points from minimum to maximum, scaled so
    the peak width is 0.4, with the group median."""
    from pyspark.sql import Window

    from scorelab.operators.cleaning import sigma_trim
    from scorelab.operators.quantiles import quantiles

    rows = df.where(q(value).isNotNull()).select(*[q(b) for b in by], q(value))
    kept = sigma_trim(rows, value, by, trim) if trim is not None else rows
    dens = kde_grid_1d(kept, value, by, points=points, cut=0.0, out_x=value)
    med = quantiles(kept, value, {"median": 0.5}, by=by)
    peak = Window.partitionBy(*by)
    out = null_safe_join(dens, med, list(by))
    return out.select(*by, "point", value,
                      (F.col("density") / F.max("density").over(peak) * 0.4).alias("width"),
                      "median")


def density_levels(grid: DataFrame, shares: Sequence[float] = (0.1, 0.325, 0.55, 0.775, 1.0),
                   density: str = "density", keys: Sequence[str] = ("gx", "gy")) -> DataFrame:
    """Density levels below which each share of the grid mass lies: cells
    sorted by density, running sum of density (equal cell areas cancel), the
    smallest density whose running share reaches each share."""
    from scorelab.operators.ordered import positions

    ranked = positions(grid.select(*keys, density), [density, *keys],
                       running={"_cum": F.col(density)})
    total = grid.agg(F.sum(density).alias("_tot"))
    share = ranked.crossJoin(F.broadcast(total)).withColumn("_share", F.col("_cum") / F.col("_tot"))
    # One pass: for each share, the smallest density whose running share reaches it.
    eps = F.lit(1e-12)
    mins = share.agg(*[F.min(F.when(F.col("_share") >= F.lit(float(p)) - eps, F.col(density)))
                       .alias(f"_l{i}") for i, p in enumerate(shares)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("level"), F.lit(float(p)).alias("mass_share"),
                              F.col(f"_l{i}").alias("density")) for i, p in enumerate(shares)])
    return mins.select(F.explode(rows).alias("_r")).select("_r.*")
