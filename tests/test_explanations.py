"""Tests that model explanations match the reference dense solver and exhaustive decision tree."""

import numpy as np
import pandas as pd
import pytest

from reeltone.plans.scoring.log import stack_input_table
from reeltone.plans.training.explanations import explain_predictions, stack_tree_rules
from tests.support import plain_models as plain
from tests.support.plain_trees import tree_nodes


def test_top_contributions_and_remainder_sum_to_score(spark, odd_source, odd_dense):
    result = (
        explain_predictions(spark, odd_source, phrases=3).toPandas().sort_values("rank")
    )
    weights = plain.fit_linear_model(*odd_dense.problem(), "logistic", "l2")
    is_held_out = odd_dense.rows.split_name != "fit"
    feature_names = (
        pd.read_parquet(f"{odd_source}/feature_names.parquet")
        .set_index("col_id")
        .feature
    )
    assert sorted(set(result.row_id)) == list(odd_dense.rows.index[is_held_out])
    for row_id, actual in result.groupby("row_id"):
        features = odd_dense.tf.loc[row_id]
        contribs = (features * weights[:-1])[features != 0]
        top_k = contribs.iloc[np.argsort(-contribs.abs(), kind="stable")[:3]]
        assert list(actual["rank"]) == list(range(1 + len(top_k))) and np.isnan(
            actual.col_id.iloc[0]
        )
        assert list(actual.feature) == [None, *map(feature_names.get, top_k.index)]
        np.testing.assert_allclose(actual.col_id[1:], top_k.index)
        np.testing.assert_allclose(
            actual.contribution,
            [weights[-1] + contribs.sum() - top_k.sum(), *top_k],
            atol=1e-3,
        )
        np.testing.assert_allclose(actual.p1, plain.sigmoid(actual.contribution.sum()))


@pytest.mark.parametrize("job", [explain_predictions, stack_tree_rules])
def test_returns_empty_result_without_training_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []
