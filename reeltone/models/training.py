"""Fit several classifiers concurrently and predict with all of them in one scan."""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, tanh

from reeltone.frames import union_all
from reeltone.models.base import GridSearch, Learner, Model
from reeltone.models.blocks import Block
from reeltone.models.boosting import AdaBoost, GradientBoosting, boost_together
from reeltone.models.dataset import Dataset
from reeltone.models.features import ROW_COLUMNS, Features
from reeltone.models.linear import LinearClassifier, fit_linear_together
from reeltone.session import map_concurrently

_OUTPUT_FIELDS = "model string, score double, p1 double, prediction int"

Learners = Mapping[str, Learner]
Models = Mapping[str, Model]


class TrainingResult(NamedTuple):
    models: dict[str, Model]
    predictions: DataFrame


def _get_batch_fitter(learner: Learner) -> Callable | None:
    if isinstance(
        learner.learner if isinstance(learner, GridSearch) else learner,
        LinearClassifier,
    ):
        return fit_linear_together
    return boost_together if isinstance(learner, AdaBoost | GradientBoosting) else None


def fit_groups(groups: Sequence[tuple[Dataset, Learners]]) -> list[dict[str, Model]]:
    """Fit each group's learners on its dataset, running all fits concurrently.

    The linear models of all groups share their passes over the data, as do the boosted models.
    """
    batches = defaultdict(dict)
    for index, (dataset, learners) in enumerate(groups):
        for name, learner in learners.items():
            batches[_get_batch_fitter(learner) or (index, name)][index, name] = (
                learner,
                dataset,
            )

    def fit_batch(key: Callable | tuple) -> dict[tuple, Model]:
        fits = list(batches[key].values())
        return dict(
            zip(
                batches[key],
                (
                    key(fits)
                    if callable(key)
                    else [learner.fit(dataset) for learner, dataset in fits]
                ),
            )
        )

    models = {
        key: model
        for fitted in map_concurrently(groups[0][0].spark, fit_batch, batches)
        for key, model in fitted.items()
    }
    return [
        {name: models[index, name] for name in learners}
        for index, (_, learners) in enumerate(groups)
    ]


def fit_all(learners: Learners, dataset: Dataset) -> dict[str, Model]:
    """Fit each named learner on the same dataset."""
    return fit_groups([(dataset, learners)])[0]


def _build_outputs(name: str, model: Model, scores: np.ndarray) -> dict:
    p1 = model.probability(scores)
    return {
        "model": pa.repeat(name, len(scores)),
        "score": scores,
        "p1": pa.nulls(len(scores), pa.float64()) if p1 is None else p1,
        "prediction": (scores > 0 if p1 is None else p1 > 0.5).astype(np.int32),
    }


def _predict_block(models: Models, block: Block) -> Iterator[dict]:
    return (
        _build_outputs(name, model, model.score(block))
        for name, model in models.items()
    )


def _predict_by_join(name: str, model: Model, dataset: Dataset) -> DataFrame:
    p1 = 0.5 + 0.5 * tanh(0.5 * col("score"))
    output_cols = (
        lit(name).alias("model"),
        "score",
        p1.alias("p1"),
        (p1 > 0.5).cast("int").alias("prediction"),
    )
    return model.scores_by_join(dataset).select(*ROW_COLUMNS, *output_cols)


def predict(models: Models, dataset: Dataset) -> DataFrame:
    """Return ``row_id, split_name, label, model, score, p1, prediction``; ``p1`` is null for score-only models."""
    map_side_models = {
        name: model.fitted
        for name, model in models.items()
        if not model.fitted.needs_join
    }
    dfs = [
        _predict_by_join(name, model.fitted, dataset)
        for name, model in models.items()
        if name not in map_side_models
    ]
    if map_side_models or not dfs:
        reads_table = any(model.reads_table for model in map_side_models.values())
        dfs.append(
            dataset.score(
                functools.partial(_predict_block, map_side_models),
                _OUTPUT_FIELDS,
                large_blocks=reads_table,
            )
        )
    return union_all(dfs)


def train(
    *groups: tuple[Features, Learners], scoring: Column | None = None
) -> TrainingResult:
    """Fit each group's learners on its features. Return all models and their predictions for the rows
    matching the ``scoring`` filter (all rows by default).
    """
    features, learners = zip(*groups)
    spark = features[0].columns.sparkSession
    datasets = map_concurrently(spark, Dataset.of, features)
    fitted = fit_groups(list(zip(datasets, learners)))
    scoring_datasets = (
        dataset if scoring is None else dataset.where(scoring) for dataset in datasets
    )
    predictions = map_concurrently(
        spark, lambda group: predict(*group), zip(fitted, scoring_datasets)
    )
    return TrainingResult(
        {name: model for models in fitted for name, model in models.items()},
        union_all(predictions),
    )
