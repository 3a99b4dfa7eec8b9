"""Small hand-checked cases that pin down the semantics of the operators."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorelab.functions.encoding import compass_sector
from scorelab.functions.stats import chi_square_upper, student_t_two_sided
from scorelab.functions.text import extract_code, number_or_null
from scorelab.operators.distributions import histogram
from scorelab.operators.features import category_codes
from scorelab.operators.linear import cross_products
from scorelab.operators.metrics import calibration_aggregates
from scorelab.operators.profile import corrected_kurtosis, corrected_skewness, moments
from scorelab.operators.quantiles import quantiles
from scorelab.operators.significance import chi_square, fisher_exact

X = [1.0, 2.0, 4.0, 8.0, 20.0]


def xdf(spark, values=X):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")


def test_quantiles_interpolate(spark):
    row = quantiles(xdf(spark), "x", {"a": 0.025, "b": 0.25, "c": 0.5, "d": 0.95}).first()
    assert [round(row[k], 6) for k in "abcd"] == [1.1, 2.0, 4.0, 17.6]
    med = quantiles(xdf(spark, [1.0, 2.0, 3.0, 10.0]), "x", {"m": 0.5}).first()["m"]
    assert med == 2.5


def test_quantiles_match_numpy_with_ties_and_null_groups(spark):
    # Made-up values: normal draws, a heavily repeated value and small integers.
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=400), np.full(300, 2.0), rng.integers(0, 3, 100)])
    groups = rng.choice(["a", "b", None], size=len(vals))
    pdf = pd.DataFrame({"g": groups, "v": vals})
    df = spark.createDataFrame(pdf, "g string, v double").repartition(3)
    res = quantiles(df, "v", {"lo": 0.1, "mid": 0.5, "hi": 0.9}, by=["g"], count="n", blocks=7)
    got = {r["g"]: r for r in res.collect()}
    for g in ("a", "b", None):
        x = pdf[pdf.g.isna()].v if g is None else pdf[pdf.g == g].v
        expect = np.quantile(x.values, [0.1, 0.5, 0.9])
        assert got[g]["n"] == len(x)
        assert np.allclose([got[g]["lo"], got[g]["mid"], got[g]["hi"]], expect, rtol=1e-12)


def test_sample_and_population_deviation_and_moments(spark):
    m = xdf(spark).agg(*moments(F.col("x"))).first()
    assert math.isclose(m["std_samp"], 7.745967, rel_tol=1e-6)
    assert math.isclose(m["std_pop"], 6.928203, rel_tol=1e-6)
    assert math.isclose(m["g1"], 1.100574, rel_tol=1e-6)
    assert math.isclose(m["g2"], -0.346875, rel_tol=1e-6)
    n = F.lit(5.0)
    row = xdf(spark).agg(*moments(F.col("x"))).select(
        corrected_skewness(F.col("g1"), n).alias("s"), corrected_kurtosis(F.col("g2"), n).alias("k")
    ).first()
    assert math.isclose(row["s"], 1.640639, rel_tol=1e-6)
    assert math.isclose(row["k"], 2.6125, rel_tol=1e-6)


def test_bearing_sectors(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 45.0, 45.1, 315.0, 360.0, 361.0]], "d double")
    got = [r[0] for r in df.select(compass_sector(F.col("d"))).collect()]
    assert got == [None, "N", "E", "W", "N", None]


def test_three_letter_code_and_number_text(spark):
    df = spark.createDataFrame([("VV001",), ("BKN020 OVC050",), ("  FEW015",), (None,)], "s string")
    assert [r[0] for r in df.select(extract_code(F.col("s"))).collect()] == [None, "BKN", "FEW", None]
    # Raw wind speed text as delivered: numbers, suspect marks, codes, blanks.
    t = spark.createDataFrame([(s,) for s in [" 12 ", "13s", "VRB", "", "7.5", "M", None, ".5",
                                              "1.2.3", "\t9\n"]], "s string")
    got = [r[0] for r in t.select(number_or_null(F.col("s"))).collect()]
    assert got == [12.0, None, None, None, 7.5, None, None, 0.5, None, 9.0]


def test_category_codes_sorted_with_missing(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "c string")
    got = category_codes(df, "c", "code").orderBy(F.col("c").asc_nulls_first()).collect()
    assert [(r["c"], r["code"]) for r in got] == [(None, -1), ("a", 0), ("b", 1)]


def test_four_bin_histogram(spark):
    h = histogram(xdf(spark), "x", 4).orderBy("bin").collect()
    assert [r["n"] for r in h] == [3, 1, 0, 1]
    assert [round(r["lo"], 6) for r in h] + [round(h[-1]["hi"], 6)] == [1, 5.75, 10.5, 15.25, 20]


def test_constant_column_histogram_uses_half_unit_range(spark):
    h = histogram(xdf(spark, [3.0, 3.0]), "x", 2).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in h] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_calibration_line(spark):
    df = spark.createDataFrame([(a, p) for a, p in zip(X, [2.0, 1.0, 5.0, 7.0, 25.0])],
                               "a double, p double")
    row = df.agg(*calibration_aggregates(F.col("a"), F.col("p"))).first()
    assert math.isclose(row["slope"], 1.25) and math.isclose(row["intercept"], -0.75)
    assert math.isclose(row["r2"], 0.9765625)


def test_fisher_odds_and_yates(spark):
    assert math.isclose(fisher_exact(spark, 21, 8, 10, 10), 0.138765, rel_tol=1e-5)
    rows = [(0.0, False)] * 21 + [(0.0, True)] * 8 + [(1.0, False)] * 10 + [(1.0, True)] * 10
    df = spark.createDataFrame(rows, "social double, smoker boolean")
    r = chi_square(df, ["social"], "smoker").first()
    assert r["df"] == 1 and math.isclose(r["statistic"], 1.685151, rel_tol=1e-6)
    assert math.isclose(r["p"], 0.194241, rel_tol=1e-5)


@pytest.mark.parametrize("t", [0.3, 1.0, 2.5, 7.0])
def test_t_and_chi_square_tails_match_closed_forms(t):
    assert math.isclose(student_t_two_sided(t, 1), 1 - 2 * math.atan(abs(t)) / math.pi,
                        rel_tol=1e-9)
    assert math.isclose(student_t_two_sided(t, 2), 1 - abs(t) / math.sqrt(2 + t * t), rel_tol=1e-9)
    assert math.isclose(chi_square_upper(t, 1), math.erfc(math.sqrt(t / 2)), rel_tol=1e-9)
    assert math.isclose(chi_square_upper(t, 2), math.exp(-t / 2), rel_tol=1e-9)


def test_chi_square_of_a_feature_with_many_levels(spark):
    # Made-up values: a fraction of its own for each of 5,000 pairs of rows, one row of each class.
    rows = spark.range(10000).selectExpr("id % 2 = 0 as smoker", "(id div 2) / 7919 as share")
    tested = chi_square(rows, ["share"], "smoker")
    r = tested.first()
    assert (r["n_levels"], r["df"], r["statistic"]) == (5000, 4999, 0.0)
    # A window would hand every level the set of all levels.
    assert "Window" not in tested._jdf.queryExecution().optimizedPlan().toString()


def test_cross_products_of_many_columns(spark):
    # Made-up values: 40 columns of normal draws in two groups.
    x, names = np.random.default_rng(3).normal(5, 2, (300, 40)), [f"c{i}" for i in range(40)]
    pdf = pd.DataFrame(x, columns=names).assign(g=np.where(np.arange(300) < 120, "a", "b"))
    sums = cross_products(spark.createDataFrame(pdf).repartition(3), names, "g")
    # One sum a pair of columns (820 here) would fill the driver's memory with the plan.
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("sum(") < 40
    found = {r["g"]: r for r in sums.collect()}
    for g, part in (("a", x[:120]), ("b", x[120:])):
        d = part - part.mean(axis=0)
        assert found[g]["n"] == len(part) and np.allclose(found[g]["means"], part.mean(axis=0))
        assert np.allclose(found[g]["products"], (d.T @ d)[np.triu_indices(40)])
