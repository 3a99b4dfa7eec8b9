"""Smoker classifier: score separation, cohort profiles and significance.

Each customer has a true label ``smoker``, a predicted probability
``scored_probability`` and a delivered label ``scored_label``.  Repeated
rows are exact copies, so every job works on one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.operators.cleaning import family_columns, fill_median, filter_cohort
from scorelab.operators.distributions import binned_cdf, histogram, kde_grid_1d
from scorelab.operators.features import minmax_scale
from scorelab.operators.metrics import calibration_bins, class_score_summary, confusion_counts
from scorelab.operators.ordered import ks_statistic, roc_curve, running_share
from scorelab.operators.profile import (box_tukey, class_feature_means, crosstab, describe,
                                        feature_kinds, group_rate, top_k)
from scorelab.operators.quantiles import quantiles
from scorelab.operators.sampling import bootstrap_rate_ci, oversample_minority, train_test_split
from scorelab.operators.significance import chi_square, fisher_exact, odds_ratio, t_test, two_by_two
from scorelab.plans.inputs import customers
from scorelab.session import job_dir, materialize

PROB = "scored_probability"
FAMILIES = ("drink_level_", "interest_", "religion_")
CLASSES = (False, True)


def smoker_score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median probability per class, the share on the wrong side of
    0.5, and (on the row with smoker NULL) the smoker minus non-smoker mean."""
    return class_score_summary(customers(spark, data_dir), PROB, "smoker", 0.5)


def smoker_ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic between the classes' score
    distributions and the smallest score attaining it."""
    return ks_statistic(customers(spark, data_dir), PROB, "smoker")


def smoker_running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of probability within each class in customer order,
    divided by the class size."""
    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    ranked = running_share(c.select("customer_id", "smoker", PROB), PROB, ["customer_id"],
                           ["smoker"])
    return ranked.select("customer_id", "smoker", F.col("position").cast("long").alias("position"),
                         "running_score")


def smoker_class_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of probability per class, each over its own range."""
    h = histogram(customers(spark, data_dir).where(F.col("smoker").isNotNull()), PROB, bins,
                  by=["smoker"])
    return h.select("smoker", "bin", "lo", "hi", "n")


def smoker_shared_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Histograms per class on shared edges, normalised within each class."""
    h = histogram(customers(spark, data_dir).where(F.col("smoker").isNotNull()), PROB, bins,
                  by=["smoker"], shared_range=True)
    return h.select("smoker", "bin", "lo", "hi", "n",
                    (F.col("n") / F.col("group_n")).alias("probability"),
                    (F.col("n") / (F.col("group_n") * F.col("width"))).alias("density"))


def smoker_binned_cdf(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Cumulative share of each class at the right edge of equal bins on the
    class's own range."""
    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    return binned_cdf(c, PROB, ["smoker"], bins)


def smoker_class_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of probability per class on 200 points reaching three
    bandwidths past the data."""
    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    d = kde_grid_1d(c, PROB, ["smoker"], points=points, cut=3.0, out_x="prob")
    return d.select("smoker", "point", "prob", "density")


def smoker_confusion_counts(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Confusion table at threshold ``t`` and how often the delivered label
    disagrees with the threshold."""
    return confusion_counts(customers(spark, data_dir), "smoker", PROB, t, delivered="scored_label")


def smoker_top_profiles(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` (marital status, social drinking) profiles with the highest
    share of smokers; no minimum size."""
    c = customers(spark, data_dir).withColumnRenamed("drink_level_social_drinker", "social_drinker")
    prof = group_rate(c, "smoker", ["marital_status", "social_drinker"])
    return top_k(prof, [F.col("rate").desc(), F.col("marital_status"), F.col("social_drinker")], k) \
        .select("rank", "marital_status", "social_drinker", "n", "rate")


def smoker_family_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each indicator within each class, ranked within its family by
    the smokers' mean -- P(feature | class), in one aggregation."""
    c = customers(spark, data_dir)
    cols = [col for fam in FAMILIES for col in family_columns(c, fam)]
    means = class_feature_means(c, cols, "smoker", FAMILIES)
    return means.select("family", "feature", F.col("mean_negative").alias("mean_non_smoker"),
                        F.col("mean_positive").alias("mean_smoker"), "rank_in_family")


def smoker_marital_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by marital status (as stored) and class, zero cells shown."""
    c = customers(spark, data_dir)
    ct = crosstab(c, "marital_status", "smoker", CLASSES)
    w = Window.partitionBy("marital_status")
    return ct.select("marital_status", "smoker", "n",
                     (F.col("n") / F.sum("n").over(w)).alias("share_of_status"))


def _feature_columns(c: DataFrame) -> list[str]:
    return [x for x in c.columns
            if x not in ("customer_id", "smoker", "scored_label", "scored_probability")]


def smoker_feature_kinds(spark: SparkSession, data_dir: str, cutoff: int = 5) -> DataFrame:
    """Continuous (more than ``cutoff`` distinct values) or discrete per feature."""
    c = customers(spark, data_dir)
    return feature_kinds(c, _feature_columns(c), cutoff)


T_TEST_FEATURES = ["bmi", "budget_encoded", "age"]


def smoker_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-tests of smokers against non-smokers."""
    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    return t_test(c, T_TEST_FEATURES, "smoker")


def smoker_chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence of smoking and marital status and each
    interest and religion indicator."""
    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    cols = ["marital_status"] + family_columns(c, "interest_") + family_columns(c, "religion_")
    return chi_square(c, cols, "smoker")


def smoker_social_drinker_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of smoking for social drinkers with Fisher's exact p;
    fractional indicator rows are dropped."""
    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    cells = two_by_two(c, "drink_level_social_drinker", "smoker")
    row = cells.first()
    p = fisher_exact(spark, row["a"], row["b"], row["c"], row["d"])
    return odds_ratio(cells).withColumn("p", F.lit(p).cast("double"))


def smoker_cohort_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of social drinkers who smoke: count, mean, deviation, minimum,
    quartiles and maximum."""
    c = customers(spark, data_dir)
    return describe(filter_cohort(c, {"drink_level_social_drinker": 1, "smoker": True}), "age")


BOX_FEATURES = ["bmi", "budget_encoded", "age"]


def smoker_box_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of BMI, budget and age per class with whiskers on
    the last observations inside the fences and outlier counts."""
    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    return box_tukey(c, BOX_FEATURES, ["smoker"])


def smoker_bootstrap_rate_ci(spark: SparkSession, data_dir: str,
                             feature: str = "drink_level_social_drinker", n_boot: int = 1000,
                             seed: int = 42) -> DataFrame:
    """Smoking rate per level (0 or 1) of a binary feature with a 95%
    percentile-bootstrap interval; fractional levels are left out."""
    c = customers(spark, data_dir).where(F.col(feature).isin(0, 1))
    return bootstrap_rate_ci(c, "smoker", feature, n_boot=n_boot, seed=seed)


def smoker_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, BMI and budget scaled to [0, 1] by their observed range."""
    c = customers(spark, data_dir)
    scaled = minmax_scale(c, {"age": "age_scaled", "bmi": "bmi_scaled",
                              "budget_encoded": "budget_scaled"})
    return scaled.select("customer_id", "age_scaled", "bmi_scaled", "budget_scaled")


def smoker_calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of the delivered probabilities: per tenth of [0, 1], the
    customers, their mean probability and their observed smoking rate; the
    weighted gaps add up to the expected calibration error."""
    return calibration_bins(customers(spark, data_dir), PROB, "smoker", bins)


def classifier_features(c: DataFrame) -> list[str]:
    return ["age", "bmi", "budget_encoded"] + [x for fam in FAMILIES for x in family_columns(c, fam)]


def smoker_classifier_score(spark: SparkSession, data_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """Fit a logistic classifier of smoking on the customer features, save
    it, and append the positive-class probability and label to every
    customer.  Rows with a missing feature are not fitted; a missing BMI is
    replaced by the median BMI for scoring."""
    from scorelab.operators.models import classifier_fit, positive_probability

    c = customers(spark, data_dir).where(F.col("smoker").isNotNull())
    feats = classifier_features(c)
    c = materialize(c.select("customer_id", "smoker", *feats), "smoker_classifier_rows")
    model = classifier_fit(c.na.drop(subset=feats), feats, "smoker")
    model.write().overwrite().save(model_dir or job_dir(spark, "smoker_classifier_model"))
    scoring = fill_median(c, ["bmi"]).na.fill(0.0, subset=feats)
    scored = positive_probability(model, scoring)
    return scored.select("customer_id", "smoker", "probability",
                         (F.col("probability") > 0.5).alias("predicted"))


def smoker_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every threshold of the delivered probabilities with its true and false
    positives, and the area under the curve."""
    return roc_curve(customers(spark, data_dir), PROB, "smoker")


def smoker_oversample_minority(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """All customers and as many synthetic smokers as balance the classes.

    A synthetic row (copy from 1) lies between the smoker customer_id and neighbour, one
    of its five nearest; real customers have copy 0.  A missing BMI is the median."""
    feats = classifier_features(customers(spark, data_dir))
    rows = fill_median(customers(spark, data_dir).select("customer_id", "smoker", *feats), ["bmi"]).na.drop(subset=feats)
    rows = materialize(rows, "smoker_oversampling")
    added = oversample_minority(rows, "smoker", "customer_id", feats, seed=seed)
    real = rows.withColumns({"neighbour": F.lit(None).cast("long"), "copy": F.lit(0)})
    return real.select(added.columns).unionByName(added)


def smoker_model_training(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """The smoker study end to end: split, balance, fit, evaluate.

    A missing BMI becomes the median of the training rows; synthetic smokers lie between
    smokers of the training rows only.  The model, the probabilities of the test rows and the
    row of metrics are written to ``out_dir``."""
    from scorelab.operators.models import classifier_fit, positive_probability

    base = out_dir or job_dir(spark, "smoker_model_training")
    rows = customers(spark, data_dir)
    feats = classifier_features(rows)
    rows = materialize(train_test_split(rows.select("customer_id", "smoker", *feats), "customer_id", seed=seed),
                       "smoker_training_rows")
    train = rows.where("split = 'train'")
    bmi = quantiles(train, "bmi", {"median": 0.5}).select(F.coalesce("median", F.lit(0.0)).alias("_bmi"))
    rows = rows.crossJoin(F.broadcast(bmi)).withColumn("bmi", F.coalesce("bmi", "_bmi")).drop("_bmi")
    train, test = (materialize(rows.where(F.col("split") == s), "smoker_training_rows") for s in ("train", "test"))
    n_train, smokers = train.agg(F.count(F.lit(1)), F.count_if("smoker")).first()
    columns = ["smoker", *feats]
    added = None
    if 2 <= smokers < n_train - smokers:
        added = materialize(oversample_minority(train, "smoker", "customer_id", feats, seed=seed), "smoker_training_rows")
    fitted = train.select(columns) if added is None else train.select(columns).unionByName(added.select(columns))
    if n_train:
        model = classifier_fit(fitted, feats, "smoker")
        model.write().overwrite().save(f"{base}/model")
        test = positive_probability(model, test)
    else:
        test = test.withColumn("probability", F.lit(None).cast("double"))
    test.select("customer_id", "smoker", "probability").write.mode("overwrite").parquet(f"{base}/test_predictions")
    test = spark.read.parquet(f"{base}/test_predictions")
    auc = roc_curve(test, "probability", "smoker").agg(F.first("auc").alias("auc"))
    called, right = F.col("probability") > 0.5, F.count_if(F.col("smoker") & (F.col("probability") > 0.5))
    metrics = test.agg(
        F.lit(n_train).alias("n_train"), F.lit(smokers).cast("long").alias("n_train_smokers"),
        F.lit(added.count() if added is not None else 0).cast("long").alias("n_added"), F.count(F.lit(1)).alias("n_test"),
        F.avg((called == F.col("smoker")).cast("int")).alias("accuracy"),
        (right / F.nullif(F.count_if(called), F.lit(0))).alias("precision"),
        (right / F.nullif(F.count_if("smoker"), F.lit(0))).alias("recall"))
    metrics = metrics.crossJoin(F.broadcast(auc)).select("n_train", "n_train_smokers", "n_added", "n_test", "auc", "accuracy",
                                                         "precision", "recall")
    metrics.write.mode("overwrite").parquet(f"{base}/metrics")
    return spark.read.parquet(f"{base}/metrics")


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs ---

_CUSTOMERS_SQL = """
with c as (select distinct * from customer_scores)
"""

SCORE_SEPARATION_SQL = _CUSTOMERS_SQL + """
, per as (select smoker, count(*) as n, avg(scored_probability) as mean_prob,
                 median(scored_probability) as median_prob,
                 avg(case when smoker then (scored_probability < 0.5)::int
                          else (scored_probability > 0.5)::int end) as wrong_side
          from c where smoker is not null group by smoker)
select smoker, n, mean_prob, median_prob, wrong_side, null::double as mean_gap from per
union all
select null, null, null, null, null,
       (select mean_prob from per where smoker) - (select mean_prob from per where not smoker)
"""

CONFUSION_COUNTS_SQL = _CUSTOMERS_SQL + """
, g as (select * from (values (false), (true)) a(smoker), (values (false), (true)) b(predicted))
, k as (select smoker, scored_probability > 0.5 as predicted, count(*) as n,
               count(*) filter (where scored_label is distinct from (scored_probability > 0.5))
                 as label_mismatch
        from c group by 1, 2)
select g.smoker, g.predicted, coalesce(k.n, 0) as n,
       coalesce(k.n, 0) / (select count(*) from c) as share,
       coalesce(k.label_mismatch, 0) as label_mismatch
from g left join k using (smoker, predicted)
"""

TOP_PROFILES_SQL = _CUSTOMERS_SQL + """
, p as (select marital_status, drink_level_social_drinker as social_drinker, count(*) as n,
               avg(smoker::int) as rate
        from c where marital_status is not null group by 1, 2)
select row_number() over (order by rate desc, marital_status, social_drinker)::int as rank,
       marital_status, social_drinker, n, rate
from p order by rate desc, marital_status, social_drinker limit 5
"""

MARITAL_COUNTS_SQL = _CUSTOMERS_SQL + """
, m as (select distinct marital_status from c where marital_status is not null)
, g as (select marital_status, s.smoker from m, (values (false), (true)) s(smoker))
, k as (select marital_status, smoker, count(*) as n from c
        where marital_status is not null and smoker is not null group by 1, 2)
select g.marital_status, g.smoker, coalesce(k.n, 0) as n,
       coalesce(k.n, 0) / sum(coalesce(k.n, 0)) over (partition by g.marital_status)
         as share_of_status
from g left join k using (marital_status, smoker)
"""

COHORT_DESCRIBE_SQL = _CUSTOMERS_SQL + """
select count(age) as n, avg(age) as mean, stddev_samp(age) as std, min(age) as min,
       quantile_cont(age, 0.25) as p25, quantile_cont(age, 0.5) as p50,
       quantile_cont(age, 0.75) as p75, max(age) as max
from c where drink_level_social_drinker = 1 and smoker
"""

MINMAX_SCALE_SQL = _CUSTOMERS_SQL + """
, s as (select min(age) a0, max(age) a1, min(bmi) b0, max(bmi) b1, min(budget_encoded) g0,
               max(budget_encoded) g1 from c)
select customer_id, case when a1 > a0 then (age - a0) / (a1 - a0) end as age_scaled,
       case when b1 > b0 then (bmi - b0) / (b1 - b0) end as bmi_scaled,
       case when g1 > g0 then (budget_encoded - g0) / (g1 - g0) end as budget_scaled
from c, s
"""

CLASS_HISTOGRAMS_SQL = _CUSTOMERS_SQL + """
, r as (select smoker, min(scored_probability) mn, max(scored_probability) mx from c
        where smoker is not null group by smoker)
, rng as (select smoker, case when mn = mx then mn - 0.5 else mn end as lo,
                 (case when mn = mx then mx + 0.5 else mx end
                  - case when mn = mx then mn - 0.5 else mn end) / 20 as w from r)
, g as (select c.smoker, scored_probability as x, lo, w,
               least(greatest(floor((scored_probability - lo) / w), 0), 19) as g0
        from c join rng using (smoker))
, b as (select smoker, x, lo, w, case when g0 > 0 and x < lo + g0 * w then g0 - 1 else g0 end as g1
        from g)
, k as (select smoker, case when g1 < 19 and x >= lo + (g1 + 1) * w then g1 + 1 else g1 end
                 as bin, count(*) as n from b group by 1, 2)
select rng.smoker, s.bin::int as bin, lo + s.bin * w as lo, lo + s.bin * w + w as hi,
       coalesce(k.n, 0) as n
from rng cross join generate_series(0, 19) s(bin) left join k on k.smoker = rng.smoker
     and k.bin = s.bin
"""

FAMILY_CLASS_MEANS_SQL = _CUSTOMERS_SQL + """
, l as (unpivot c on columns('^(drink_level|interest|religion)_') into name feature value v)
, m as (select regexp_extract(feature, '^(drink_level|interest|religion)_', 1) as family, feature,
               avg(v) filter (where not smoker) as mean_non_smoker,
               avg(v) filter (where smoker) as mean_smoker
        from l group by feature)
select family, feature, mean_non_smoker, mean_smoker,
       row_number() over (partition by family order by mean_smoker desc nulls last, feature)::int
         as rank_in_family
from m
"""

FEATURE_KINDS_SQL = _CUSTOMERS_SQL + """
, l as (select 'marital_status' as feature, count(distinct marital_status) as n_distinct from c
        union all
        select feature, count(distinct v) from
          (unpivot (select * exclude (customer_id, smoker, scored_label, scored_probability,
                                      marital_status) from c)
           on columns(*) into name feature value v) group by feature)
select feature, n_distinct, case when n_distinct > 5 then 'continuous' else 'discrete' end as kind
from l
"""

RUNNING_SCORE_SQL = _CUSTOMERS_SQL + """
select customer_id, smoker,
       row_number() over (partition by smoker order by customer_id) as position,
       sum(scored_probability) over (partition by smoker order by customer_id
                                     rows between unbounded preceding and current row)
         / count(*) over (partition by smoker) as running_score
from c where smoker is not null
"""

CALIBRATION_BINS_SQL = _CUSTOMERS_SQL + """
, r as (select least(floor(scored_probability * 10), 9)::int as bin, scored_probability as s,
               smoker::int as y from c
        where smoker is not null and scored_probability between 0 and 1)
, per as (select bin, count(*) as n, avg(s) as mean_score, avg(y) as observed_rate
          from r group by bin)
select g.bin::int as bin, g.bin / 10 as lo, (g.bin + 1) / 10 as hi, coalesce(per.n, 0) as n,
       mean_score, observed_rate,
       coalesce(abs(mean_score - observed_rate) * per.n / (select count(*) from r), 0.0)
         as weighted_gap
from generate_series(0, 9) g(bin) left join per on per.bin = g.bin
"""

SHARED_HISTOGRAMS_SQL = _CUSTOMERS_SQL + """
, x as (select smoker, scored_probability as v from c where smoker is not null)
, r as (select min(v) as mn, max(v) as mx from x)
, rng as (select case when mn = mx then mn - 0.5 else mn end as lo,
                 (case when mn = mx then mx + 0.5 else mx end
                  - case when mn = mx then mn - 0.5 else mn end) / 20 as w from r)
, g as (select smoker, v, lo, w, least(greatest(floor((v - lo) / w), 0), 19) as g0 from x, rng)
, b as (select smoker, v, lo, w, case when g0 > 0 and v < lo + g0 * w then g0 - 1 else g0 end as g1
        from g)
, k as (select smoker, case when g1 < 19 and v >= lo + (g1 + 1) * w then g1 + 1 else g1 end
                 as bin, count(*) as n from b group by 1, 2)
, sizes as (select smoker, count(*) as cn from x group by smoker)
select sizes.smoker, s.bin::int as bin, lo + s.bin * w as lo, lo + s.bin * w + w as hi,
       coalesce(k.n, 0) as n, coalesce(k.n, 0) / cn as probability,
       coalesce(k.n, 0) / (cn * w) as density
from sizes cross join rng cross join generate_series(0, 19) s(bin)
     left join k on k.smoker = sizes.smoker and k.bin = s.bin
"""

BINNED_CDF_SQL = _CUSTOMERS_SQL + """
, x as (select smoker, scored_probability as v from c where smoker is not null)
, r as (select smoker, min(v) mn, max(v) mx, count(*) as cn from x group by smoker)
, rng as (select smoker, cn, case when mn = mx then mn - 0.5 else mn end as lo,
                 (case when mn = mx then mx + 0.5 else mx end
                  - case when mn = mx then mn - 0.5 else mn end) / 50 as w from r)
, g as (select x.smoker, v, lo, w, least(greatest(floor((v - lo) / w), 0), 49) as g0
        from x join rng using (smoker))
, b as (select smoker, v, lo, w, case when g0 > 0 and v < lo + g0 * w then g0 - 1 else g0 end as g1
        from g)
, k as (select smoker, case when g1 < 49 and v >= lo + (g1 + 1) * w then g1 + 1 else g1 end
                 as bin, count(*) as n from b group by 1, 2)
select rng.smoker, s.bin::int as bin, lo + s.bin * w + w as right_edge,
       sum(coalesce(k.n, 0)) over (partition by rng.smoker order by s.bin) / cn as cum_share
from rng cross join generate_series(0, 49) s(bin)
     left join k on k.smoker = rng.smoker and k.bin = s.bin
"""

CLASS_DENSITY_SQL = _CUSTOMERS_SQL + """
, x as (select smoker, scored_probability as v from c
        where smoker is not null and scored_probability is not null)
, st as (select smoker, count(*) as n, stddev_samp(v) as s, min(v) as mn, max(v) as mx
         from x group by smoker having count(*) >= 2 and stddev_samp(v) > 0)
, bw as (select smoker, n, s * pow(n, -0.2) as h, mn - 3 * s * pow(n, -0.2) as lo,
                mx + 3 * s * pow(n, -0.2) as hi from st)
, grid as (select smoker, n, h, p.point,
                  case when p.point = 199 then hi else lo + p.point * (hi - lo) / 199 end as t
           from bw, generate_series(0, 199) p(point))
select g.smoker, g.point::int as point, g.t as prob,
       sum(exp(-0.5 * ((g.t - x.v) / g.h) ^ 2)) / (g.n * g.h * sqrt(2 * pi())) as density
from grid g join x on x.smoker = g.smoker
group by g.smoker, g.point, g.t, g.n, g.h
"""

ROC_CURVE_SQL = _CUSTOMERS_SQL + """
, g as (select scored_probability as threshold, count(*) filter (where smoker) as p,
               count(*) filter (where not smoker) as n from c group by 1)
, r as (select *, sum(p) over w as tp, sum(n) over w as fp, sum(p) over () as np, sum(n) over () as nn
        from g window w as (order by threshold desc))
select threshold, tp::bigint as tp, fp::bigint as fp, tp / nullif(np, 0) as tpr, fp / nullif(nn, 0) as fpr,
       sum(n * (tp - p / 2)) over () / nullif(np, 0) / nullif(nn, 0) as auc
from r
"""
