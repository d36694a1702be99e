"""Tuners on small grids: honest scores, one winner, and a refitted winner with its settings."""

# The patients are made up for the test.

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import ml
from cohortflow.plans import models as M
from cohortflow.plans import patients as P

from tests.test_ml import planted


@pytest.fixture(scope="module")
def profile(spark):
    return P.model_profile(planted(spark, 900)).persist()


def winner(results, score):
    rows = results.collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0][score] == max(r[score] for r in rows)
    return rows, best[0]


def test_svm_scores_are_means_over_held_out_folds(profile):
    results, model = M.tune_svm(profile, max_iters=(3, 8), reg_params=(0.01,))
    rows, best = winner(results, "mean_auc")
    assert [(r["max_iter"], r["reg_param"]) for r in rows] == [(3, 0.01), (8, 0.01)]
    assert model.stages[-1].getMaxIter() == best["max_iter"]
    folds = ml.add_folds(M.parts(profile)[0], 3, M.FOLD_SEED).persist()
    aucs = []
    for k in range(3):
        fitted = ml.fit_pipeline(folds.where(F.col("fold") != k), M.svm_stages(8, 0.01))
        aucs.append(ml.area_under(ml.score(fitted, folds.where(F.col("fold") == k), ["label"], probability=False), "raw_score"))
    assert rows[1]["mean_auc"] == pytest.approx(sum(aucs) / 3, abs=1e-3)


def test_forest_winner_is_refitted(profile):
    results, model = M.tune_forest(profile, depths=(1, 4), tree_counts=(3, 6))
    rows, best = winner(results, "mean_auc")
    assert len(rows) == 4
    assert model.stages[-1].getNumTrees == best["num_trees"] and model.stages[-1].getMaxDepth() == best["max_depth"]


def test_boosted_winner_is_refitted_and_scored(profile):
    results, model, scored = M.tune_boosted(profile, depths=(1, 3), bins=(8,), iterations=(2, 4))
    rows, best = winner(results, "validation_auc")
    assert len(rows) == 8 and {r["formula"] for r in rows} == {"main", "interaction"}
    assert len(model.stages[-1].trees) == best["max_iter"] and model.stages[-1].getMaxDepth() == best["max_depth"]
    assert {r["id"] for r in scored.collect()} == {r["id"] for r in M.parts(profile)[1].collect()}


def test_boosted_candidates_share_one_dealing_of_the_rows(profile, monkeypatch):
    dealt, balanced = [], ml.balanced
    monkeypatch.setattr(ml, "balanced", lambda df, key="id": dealt.append(1) or balanced(df, key))
    M.tune_boosted(profile, depths=(1, 2), bins=(8,), iterations=(1, 2))
    assert len(dealt) == 3  # one for each formula, one for the winner
