"""Test that each task processes a bounded number of matrix cells at a time, regardless of row count."""

import weakref
from unittest.mock import patch

import numpy as np
import pytest

from reeltone.models import dataset, forest
from reeltone.models.forest import Forest
from tests.support import matrices


@pytest.fixture(scope="module")
def inputs():
    return np.random.default_rng(0).random((200, 9)) + 1


@pytest.fixture(scope="module")
def data(spark, inputs):
    return matrices.make_dataset(
        spark, inputs, (inputs.sum(axis=1) > 13.5).astype(int), folds=False
    )


def row_sums(block):
    return [{"total": block.dense().sum(axis=1)}]


@pytest.mark.parametrize(("large_blocks", "n_rows"), [(False, 10), (True, 50)])
def test_scoring_blocks_respect_cell_limit(
    inputs, data, monkeypatch, large_blocks, n_rows
):
    monkeypatch.setattr(dataset, "_CONVERTED_CELLS", 90)
    monkeypatch.setattr(dataset, "_SCORED_CELLS", 450)
    with patch.object(
        type(data.columns), "mapInArrow", autospec=True
    ) as mock_map_in_arrow:
        data.score(row_sums, "total double", large_blocks=large_blocks)
    df, score_batches, _ = mock_map_in_arrow.call_args.args
    batches = list(
        score_batches(df.toArrow().sort_by("row_id").combine_chunks().to_batches())
    )
    assert set(map(len, batches)) == {n_rows}
    np.testing.assert_allclose(
        np.concatenate([batch["total"] for batch in batches]), inputs.sum(axis=1)
    )


def test_training_blocks_respect_cell_limit_for_wide_rows(spark):
    wide_data = matrices.make_dataset(
        spark, np.ones((40, 1024)), np.arange(40) % 2, folds=False
    )
    with dataset.combine_training_rows(
        [wide_data, wide_data], block_rows=64
    ).passes() as passes:
        sizes = passes.blocks.map(
            lambda blocks: sum(len(block.values) for block in blocks)
        ).collect()
    assert sum(sizes) == 2 * 40 * 1024 and max(sizes) <= 2 * 64 * 128


def test_forest_shards_cover_bounded_number_of_distinct_rows(inputs, data, monkeypatch):
    monkeypatch.setattr(forest, "SUBTREE_CELLS", 700)
    block = forest.Block(
        np.arange(200), np.ones(200), {}, *inputs.nonzero(), inputs.ravel(), 9
    )
    shards = Forest(24, bootstrap=False, max_depth=3).fit(data).pieces()
    row_counts = sorted(
        len({row for rows, _ in shard.leaves_of(block) for row in rows})
        for shard in shards
    )
    # Only the shard holding the top tree levels may cover all rows; a subtree has at most 71.
    assert len(row_counts) > 4 and row_counts[-2] <= 2 * 71


def test_subtrees_near_size_limit_get_separate_shards(inputs, data, monkeypatch):
    monkeypatch.setattr(forest, "SUBTREE_CELLS", 700)
    block = forest.Block(
        np.arange(200), np.ones(200), {}, *inputs.nonzero(), inputs.ravel(), 9
    )
    shards = Forest(24, bootstrap=False, max_depth=3).fit(data).pieces()
    row_counts = sorted(
        sum(len(rows) for rows, _ in shard.leaves_of(block)) for shard in shards
    )
    assert sum(row_counts) == 24 * 200 and row_counts[-2] <= 71


def test_scored_block_is_released_before_next_is_built(data, monkeypatch):
    monkeypatch.setattr(dataset, "_CONVERTED_CELLS", 90)
    monkeypatch.setattr(dataset, "_SCORED_CELLS", 450)
    with patch.object(
        type(data.columns), "mapInArrow", autospec=True
    ) as mock_map_in_arrow:
        data.score(row_sums, "total double", large_blocks=True)
    (df, score_batches, _), original_stacked, block_refs, live_counts = (
        mock_map_in_arrow.call_args.args,
        dataset.Block.stacked,
        [],
        [],
    )

    def stack_and_track(blocks):
        live_counts.append(sum(ref() is not None for ref in block_refs))
        block_refs.append(weakref.ref(block := original_stacked(blocks)))
        return block

    monkeypatch.setattr(dataset.Block, "stacked", stack_and_track)
    assert (
        sum(map(len, score_batches(df.toArrow().combine_chunks().to_batches()))) == 200
    )
    assert live_counts == [0] * 4
