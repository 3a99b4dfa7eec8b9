"""Jobs whose result a few lines of pandas and NumPy can state."""

from __future__ import annotations

import numpy as np
import pandas as pd

from scorelab.plans import flight, smoker


def test_coefficients_and_predictions_of_the_delay_model(spark, sf0001):
    design = flight.flight_design_matrix(spark, sf0001).toPandas().set_index("flight_id").sort_index()
    features = [c for c in design.columns if c != "arr_delay"]
    x = np.column_stack([np.ones(len(design)), design[features].to_numpy(float)])
    beta = pd.Series(np.linalg.pinv(x, rcond=1e-10) @ design.arr_delay.to_numpy(float), ["const", *features])

    top = [r.coef for r in flight.flight_top_coefficients(spark, sf0001).collect()]
    want = beta.drop("const").abs().sort_values(ascending=False)[:15]
    assert np.allclose(sorted(map(abs, top), reverse=True), want, atol=1e-6)

    signed = {r.term: r.coef for r in flight.flight_signed_coefficients(spark, sf0001).collect()}
    order = beta.sort_values()
    assert np.allclose(sorted(signed.values()), [*order[:5], *order[-6:]], atol=1e-6)

    found = flight.flight_ols_predictions(spark, sf0001).toPandas().set_index("flight_id").sort_index()
    assert (found.index == design.index).all() and np.allclose(found.fitted, x @ beta, atol=1e-6)
    assert np.allclose(found.residual, design.arr_delay - x @ beta, atol=1e-6)

    bars = flight.flight_ols_residual_histogram(spark, sf0001).toPandas().sort_values("bin")
    assert bars.n.tolist() == np.histogram(found.residual, 30)[0].tolist()


def test_smokers_against_others(spark, sf0001):
    people = pd.read_parquet(f"{sf0001}/customer_scores.parquet").drop_duplicates()
    for r in smoker.smoker_t_tests(spark, sf0001).collect():
        one, none = (people.loc[people.smoker == s, r.feature].dropna() for s in (True, False))
        pooled = ((len(one) - 1) * one.var() + (len(none) - 1) * none.var()) / (len(one) + len(none) - 2)
        assert (r.n1, r.n0, r.df) == (len(one), len(none), len(one) + len(none) - 2)
        assert np.isclose(r.t, (one.mean() - none.mean()) / np.sqrt(pooled * (1 / len(one) + 1 / len(none))))
        assert 0 <= r.p <= 1

    drinker = people.drink_level_social_drinker
    table = [[(s & (drinker == d)).sum() for s in (people.smoker, ~people.smoker)] for d in (1.0, 0.0)]
    r = smoker.smoker_social_drinker_odds(spark, sf0001).first()
    assert np.isclose(r.odds_ratio, table[0][0] * table[1][1] / (table[0][1] * table[1][0])) and 0 < r.p <= 1
