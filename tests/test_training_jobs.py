"""Test the tree, ensemble, comparison and stacking jobs on the edge-case dataset, which has learnable labels."""

import random

import numpy as np
import pandas as pd
import pytest

from reeltone.models.forest import Forest
from reeltone.plans.scoring.sheets import unpivot_score_sheets
from reeltone.plans.training import (
    ensembles,
)
from reeltone.plans.training.inputs import tf_dataset
from tests.support import plain_models as plain
from tests.support.plain_jobs import PlainJobs


@pytest.fixture(scope="module")
def hidden_labels(odd_dense) -> pd.Series:
    """Infer labels for test rows that have an indicator feature: a row of class c is nonzero in column c."""
    indicators = odd_dense.tf.loc[odd_dense.rows.split_name == "test", [0, 1]]
    return indicators[indicators.any(axis=1)].idxmax(axis=1)


def accuracy_on_test(result, hidden_labels, column="prediction"):
    return (
        result.set_index("row_id")[column][hidden_labels.index] == hidden_labels
    ).mean()


def format_submission_lines(predictions):
    return [
        f"{index:05d}\t{prediction}.0" for index, prediction in enumerate(predictions)
    ]


def stop(*_, **__):
    raise InterruptedError


def test_feature_importances_match_reference_forest(spark, odd_source, odd_dense):
    expected = plain.forest_importances(*odd_dense.problem(), n_trees=500)
    actual = (
        Forest(2000)
        .fit(tf_dataset(spark, odd_source))
        .importances(spark)
        .toPandas()
        .sort_values("column")
    )
    np.testing.assert_allclose(
        actual.importance.iloc[[0, 1, 2, 3, -1]], expected[[0, 1, 2, 3, -1]], atol=0.025
    )


def test_ensemble_votes_are_consistent_with_base_model_predictions(
    spark, odd_source, odd_dense, output
):
    votes = ensembles.voting_ensemble(spark, odd_source, output).toPandas()
    positive_votes = (
        (votes.p_logistic > 0.5).astype(int) + (votes.p_huber > 0.5) + votes.svm
    )
    assert (votes.hard_vote == (positive_votes >= 2)).all()
    assert (votes.soft_vote == (votes.p_logistic + votes.p_huber > 1)).all()
    assert (
        min(
            odd_dense.accuracy(votes, column=vote_col)
            for vote_col in ("hard_vote", "soft_vote")
        )
        >= 0.75
    )
    assert len(pd.read_parquet(f"{output}/accuracy")) == 12


def test_blend_selects_smallest_weight_with_best_accuracy(spark, sample_source):
    blend = ensembles.blend_from_text(spark, sample_source).toPandas()
    holdout_ids = [
        review.review_id
        for review in PlainJobs(sample_source).labelled
        if review.split_name == "holdout"
    ]
    assert sorted(blend.review_id) == sorted(holdout_ids)
    predictions = [
        (step / 10 * blend.p_logistic + blend.p_huber) / (1 + step / 10) > 0.5
        for step in range(101)
    ]
    best_step = np.argmax(
        [(predicted == blend.label).sum() for predicted in predictions]
    )
    assert (
        set(blend.blend_weight) == {best_step / 10}
        and (blend.prediction == predictions[best_step]).all()
    )
    assert (blend.prediction == blend.label).mean() >= 0.7
