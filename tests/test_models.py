"""Tests for fitted models against reference implementations, and their held-out performance."""

import itertools
import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from bounceback.definitions import CATEGORICAL_FEATURES, KEY, LABEL, NUMERIC_FEATURES
from bounceback.models.attribution import shap_values
from bounceback.models.encoder import Encoder, FeatureSlot
from bounceback.models.training_set import SingleClassError, TrainingSet
from bounceback.models.trees import TreeModel
from bounceback.operators.splits import prepare_training_rows
from bounceback.plans.training import save_and_reload, tune_trees
from bounceback.queries import inputs, modelling
from bounceback.sources.tables import create_small_df
from tests import awkward
from tests.support import (
    as_pandas,
    average_precision,
    index_by_key,
    roc_auc,
    settings,
    read_pandas_table,
)

# Ranking by the only feature the synthetic label depends on gives a ROC AUC of about 0.7.
MIN_ROC_AUC = 0.62


def usable(data_dir):
    cohort = read_pandas_table(data_dir, "study_cohort").dropna(
        subset=[LABEL, *NUMERIC_FEATURES]
    )
    return cohort.fillna({"marital_status": "unknown"}).set_index(KEY)


def reference_logistic_probabilities(train_pdf, test_pdf):
    """Return the logistic baseline's probabilities, fitted iteratively with a fixed Hessian bound."""
    numeric = train_pdf[list(NUMERIC_FEATURES)]

    def build_design_matrix(pdf):
        scaled = (pdf[numeric.columns] - numeric.mean()) / numeric.std(ddof=0).replace(
            0, 1
        )
        indicators = [
            pdf[name] == value
            for name in CATEGORICAL_FEATURES
            for value in train_pdf[name].dropna().unique()
        ]
        return np.column_stack([scaled, *indicators, np.ones(len(pdf))])

    x = build_design_matrix(train_pdf)
    y = train_pdf[LABEL].to_numpy()
    weight = len(y) / 2 / np.where(y == 1, y.sum(), (1 - y).sum())
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    inv_hessian_bound = np.linalg.inv(x.T * weight @ x / 4 + penalty)
    beta = np.zeros(x.shape[1])
    for _ in range(3000):
        proba = 1 / (1 + np.exp(-x @ beta))
        beta -= inv_hessian_bound @ (x.T @ (weight * (proba - y)) + penalty @ beta)
    return pd.Series(
        1 / (1 + np.exp(-build_design_matrix(test_pdf) @ beta)), test_pdf.index
    )


def assert_close(actual, expected, tolerance):
    assert sorted(actual.index) == sorted(expected.index)
    assert (actual - expected).abs().max(skipna=False) < tolerance


def test_reloaded_encoder_standardises_and_ignores_unseen_categories(spark, tmp_path):
    def make_cohort(stay_lengths, races):
        rows = [
            dict.fromkeys(NUMERIC_FEATURES, 4)
            | {"length_of_stay_days": days, "race": race}
            for days, race in zip(stay_lengths, races, strict=True)
        ]
        return spark.createDataFrame(awkward.to_arrow_table("study_cohort", rows))

    fitted = Encoder.fit(make_cohort([1, 2, 3], ["b", "a", None]))
    fitted.save(spark, str(tmp_path))
    encoder = Encoder.load(spark, str(tmp_path))
    assert encoder == fitted
    names = [slot.name for slot in encoder.slots[len(NUMERIC_FEATURES) :]]
    assert names == ["cat__race_a", "cat__race_b", "cat__marital_status_unknown"]
    first, second = (
        row[0]
        for row in make_cohort([3, None], "az").select(encoder.vector()).collect()
    )
    assert first == pytest.approx([math.sqrt(1.5), *[0] * 7, 1, 0, 1])
    assert second == [None, *[0] * 7, 0, 0, 1]


@pytest.mark.parametrize("tables", ["awkward", "sf0.01"])
def test_logistic_fit_converges_to_reference_solution(spark, data_dirs, tables):
    cohort = usable(data_dirs[tables])
    actual = as_pandas(modelling.fit_logistic(spark, data_dirs[tables])).set_index(KEY)
    assert_close(
        actual["proba"], reference_logistic_probabilities(cohort, cohort), 1e-7
    )


def test_numeric_odds_ratio_matches_reference_model(spark, data_dirs):
    cohort = usable(data_dirs["awkward"])
    ratios_df = modelling.logistic_odds_ratios(spark, data_dirs["awkward"])
    spread, odds_ratio = index_by_key(ratios_df, "feature", "spread", "odds_ratio")[
        "num__n_conditions"
    ]
    perturbed = cohort.assign(n_conditions=cohort["n_conditions"] + spread)
    before, after = (
        1 / (1 / reference_logistic_probabilities(cohort, pdf) - 1)
        for pdf in (cohort, perturbed)
    )
    assert np.allclose(after / before, odds_ratio) and odds_ratio > 1


def test_categorical_odds_ratios_use_mode_as_reference_category(spark, data_dirs):
    cohort = usable(data_dirs["awkward"])
    ratios_df = modelling.logistic_odds_ratios(spark, data_dirs["awkward"])
    ratios = index_by_key(ratios_df, "feature", "compared_with", "odds_ratio")
    for feature in ("encounter_class", "race"):
        odds = {
            value: 1
            / (
                1
                / reference_logistic_probabilities(
                    cohort, cohort.assign(**{feature: value})
                )
                - 1
            )
            for value in cohort[feature].dropna().unique()
        }
        reference_category = cohort[feature].mode()[0]
        for value in odds:
            compared_with, odds_ratio = ratios[f"cat__{feature}_{value}"]
            assert compared_with == reference_category
            assert np.allclose(odds[value] / odds[reference_category], odds_ratio)


def test_logistic_fit_warns_when_not_converged(spark, data_dirs, monkeypatch):
    monkeypatch.setattr("bounceback.models.logistic.MAX_ITERATIONS", 1)
    with pytest.warns(RuntimeWarning, match="No convergence"):
        modelling.fit_logistic(spark, data_dirs["awkward"])


def test_training_requires_both_classes(spark, data_dirs):
    train_df = prepare_training_rows(inputs.cohort(spark, data_dirs["awkward"]))
    with pytest.raises(SingleClassError):
        TrainingSet.of(train_df.where(f"{LABEL} = 1"))
    for query in (modelling.fit_logistic, modelling.temporal_backtest):
        assert query(spark, data_dirs["empty"]).count() == 0


def test_backtest_trains_only_on_prior_years(spark, data_dirs):
    cohort = usable(data_dirs["awkward"]).dropna(subset="admit_time")
    years = cohort["admit_time"].dt.year
    train_sets = {year: cohort[years < year] for year in set(years)}
    train_sets = {
        year: train for year, train in train_sets.items() if train[LABEL].nunique() == 2
    }
    actual = as_pandas(
        modelling.temporal_backtest(spark, data_dirs["awkward"])
    ).set_index(KEY)
    expected = pd.concat(
        reference_logistic_probabilities(train, cohort[years == year])
        for year, train in train_sets.items()
    )
    assert_close(actual["proba"], expected, 1e-7)
    train_sizes = set(zip(actual["admit_year"], actual["n_train"], strict=True))
    assert len(train_sizes) > 1 and train_sizes == {
        (year, len(train)) for year, train in train_sets.items()
    }


def test_tuning_saves_model_with_best_average_precision(spark, data_dirs, tmp_path):
    cohort = inputs.cohort(spark, data_dirs["learnable"])
    model_dir = str(tmp_path)
    results = as_pandas(
        tune_trees(cohort, model_dir, depths=(1, 2), tree_counts=(2, 5))
    )
    ranked = results.sort_values(
        ["pr_auc", "n_trees", "max_depth"], ascending=[False, True, True]
    )
    assert ranked["is_best"].tolist() == [True, False, False, False]
    best = ranked.iloc[0]
    scores = read_pandas_table(model_dir, "validation_scores").set_index(KEY)
    assert best["n_validation"] == len(scores) and best["roc_auc"] > MIN_ROC_AUC
    assert best["pr_auc"] == pytest.approx(
        average_precision(scores[LABEL], scores["proba"])
    )
    model = TreeModel.load(spark, model_dir)
    assert len(model.trees) == best["n_trees"]
    rescored = as_pandas(model.score(cohort)).set_index(KEY)["proba"]
    assert_close(rescored[scores.index], scores["proba"], 1e-12)


def test_shap_values_for_deep_trees_match_brute_force_shapley(spark):
    rng = random.Random(11)
    names = NUMERIC_FEATURES[:5]
    slot_ids = range(len(names))
    nodes = {
        node["node_id"]: node
        for node in awkward.generate_trees(rng, slot_ids, [0, 3, 6, 8])
    }
    encoder = Encoder(
        tuple(FeatureSlot(i, names[i], True, "", 0.0, 1.0) for i in slot_ids)
    )
    model = TreeModel(
        encoder, awkward.to_arrow_table("tree_nodes", list(nodes.values()))
    )
    rows = {
        str(row_id): rng.choices([None, -1.0, 0.5, 1.0, 30.0], k=5)
        for row_id in range(6)
    }

    def expected_value(node, row, coalition):
        if node["is_leaf"]:
            return node["leaf_value"]
        children = (nodes[node["left_id"]], nodes[node["right_id"]])
        value = row[node["slot_id"]]
        if node["slot_id"] not in coalition:
            return sum(
                expected_value(c, row, coalition) * c["cover"] / node["cover"]
                for c in children
            )
        goes_left = node["missing_left"] if value is None else value < node["threshold"]
        return expected_value(children[not goes_left], row, coalition)

    def log_odds(row, coalition):
        return sum(
            expected_value(node, row, coalition)
            for node in nodes.values()
            if node["node_depth"] == 0
        )

    def shapley_value(row, slot_id):
        others = [other for other in slot_ids if other != slot_id]
        return sum(
            (log_odds(row, {*coalition, slot_id}) - log_odds(row, coalition))
            / 5
            / math.comb(4, size)
            for size in slot_ids
            for coalition in itertools.combinations(others, size)
        )

    schema = {KEY: "string", **dict.fromkeys(names, "double")}
    admissions = create_small_df(
        spark, [(key, *row) for key, row in rows.items()], schema
    )
    actual = {
        (row[KEY], row.feature): row.shap
        for row in shap_values(model, admissions).collect()
    }
    assert actual == pytest.approx(
        {
            (key, f"num__{names[i]}"): shapley_value(rows[key], i)
            for key in rows
            for i in slot_ids
        }
    )
    scores = index_by_key(
        admissions.withColumn("log_odds", model.log_odds()), KEY, "log_odds"
    )
    assert scores == pytest.approx(
        {key: log_odds(row, slot_ids) for key, row in rows.items()}
    )
