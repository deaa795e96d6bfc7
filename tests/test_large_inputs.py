"""Force the code paths for large or skewed inputs on small data and check that the results are unchanged."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, desc, pmod, spark_partition_id, when, xxhash64

from reeltone.frames import TooLargeError, collect_or_raise, small_frame
from reeltone.operators import joins, matrix, ordering
from reeltone.operators.matrix import filter_matrix, sum_entries, with_sparse_row
from reeltone.operators.ordering import number_rows, top_rows, with_exclusive_cumsum
from reeltone.operators.selection import anova_f, best_by_chi_square, with_labels
from reeltone.operators.tfidf import VocabularyLimits, fit_vocabulary, transform_tfidf
from reeltone.plans.matrices.scaling import max_abs_scale
from reeltone.plans.reviews.baseline import baseline_bayes_classify
from reeltone.plans.reviews.cues import emoticon_counts, movie_flags
from reeltone.plans.scoring.log import hard_vote, soft_vote
from reeltone.registry import get_equivalent_sql
from reeltone.sources.tables import read_table
from reeltone.storage import materialize
from reeltone.streaming.reviews import stream_twidf_features
from tests.support.plain_jobs import PlainJobs
from tests.support.tables import assert_same_rows, run_sql


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def only_hot_keys_fit(monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEYS", 5)
    monkeypatch.setattr(joins, "is_smaller_than", lambda df, _: df.count() <= 5)


@pytest.mark.parametrize("job", [baseline_bayes_classify, max_abs_scale])
def test_batch_job_handles_statistics_too_large_to_broadcast(
    spark, odd_source, only_hot_keys_fit, job
):
    assert_same_rows(
        job(spark, odd_source), run_sql(odd_source, get_equivalent_sql(job))
    )


def test_streaming_job_handles_statistics_too_large_to_broadcast(
    spark, odd_source, only_hot_keys_fit
):
    assert_same_rows(
        stream_twidf_features(spark, odd_source),
        PlainJobs(odd_source).stream_twidf_features(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    fact_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 400, 1)) AS key", "id"
    )
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS value")
    salted_df = joins.join_salted(fact_df, lookup_df, ["key"], how=how)
    assert_same_rows(salted_df, fact_df.join(lookup_df, "key", how))
    assert (
        salted_df.where("key = 7").select(spark_partition_id()).distinct().count() > 5
    )


def test_salted_join_supports_nested_map_and_variant_columns(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    fact_df = spark.range(3000).selectExpr(
        "7L AS key", "struct(map(id, 1) AS tags, parse_json('1') AS more, id) AS row"
    )
    salted_df = joins.join_salted(fact_df, spark.range(9).toDF("key"), ["key"])
    assert_same_rows(salted_df.select("row.id"), spark.range(3000))
    assert salted_df.select(spark_partition_id()).distinct().count() > 5


def test_keys_too_large_to_broadcast_are_salted(spark, odd_source, monkeypatch):
    monkeypatch.setattr(joins, "is_smaller_than", lambda *_: False)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    assert_same_rows(
        max_abs_scale(spark, odd_source),
        run_sql(odd_source, get_equivalent_sql(max_abs_scale)),
    )


def test_matrix_entries_and_scores_are_shuffled_once(
    spark, odd_source, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows_df = read_table(spark, odd_source, "matrix_rows")
    entries_df = read_table(spark, odd_source, "tw_cells")
    # The additional exchanges shuffle the matrix rows and, for ANOVA, the partial aggregates.
    assert (
        get_query_plan(
            anova_f(with_labels(sum_entries(entries_df), rows_df), (1, 1)), capsys
        ).count(") Exchange")
        == 3
    )
    assert (
        get_query_plan(
            with_sparse_row(rows_df, filter_matrix(entries_df, "joint", 4), "tw"),
            capsys,
        ).count(") Exchange")
        == 2
    )
    assert get_query_plan(hard_vote(spark, odd_source), capsys).count(") Exchange") == 1


def test_sum_entries_scales_partitions_without_extra_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(matrix, "ENTRIES_PER_TASK", 500)
    cells_df = sum_entries(
        spark.range(10_000).selectExpr(
            "id % 1000 AS row_id", "id DIV 2000 AS col_id", "1D AS weight"
        )
    )
    partition_totals = [
        row[1] for row in cells_df.groupBy(spark_partition_id()).sum("weight").collect()
    ]
    assert sum(partition_totals) == 10_000 and max(partition_totals) < 2 * 500
    sparse_df = with_sparse_row(
        spark.range(1000).toDF("row_id"), cells_df, "cells", summed=True
    )
    assert get_query_plan(sparse_df, capsys).count(") Exchange") == 2
    assert_same_rows(sparse_df.select("cells.weight").distinct(), [([2.0] * 5,)])


def test_compress_rows_scales_partitions_with_entry_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(matrix, "ENTRIES_PER_TASK", 400)
    entries_df = spark.range(10_000).selectExpr(
        "'joint' AS fit_mode",
        "4 AS sliding_window",
        "id % 1000 AS row_id",
        "id DIV 1000 AS col_id",
        "1D AS weight",
    )
    compressed_df = matrix.compress_rows(
        entries_df, spark.range(1000).toDF("row_id"), [("joint", 4)]
    )
    assert get_query_plan(compressed_df, capsys).count(") Exchange") == 1
    result = compressed_df.select(
        "row_id", "row_start", spark_partition_id().alias("task")
    ).toPandas()
    assert list(result.sort_values("row_id").row_start) == list(range(0, 10_000, 10))
    assert 10 * result.task.value_counts().max() < 2 * 400


def test_chi_square_selection_breaks_ties_by_highest_column_id(spark):
    cells = [
        (col_id, 1, weight)
        for col_id, weight in enumerate([9.0, 0.1 + 0.2, 0.3, 0.3, 0.1])
    ]
    selected_df = best_by_chi_square(
        small_frame(spark, cells, "col_id bigint, label int, weight double"), (5, 5), 3
    )
    assert_same_rows(selected_df.select("col_id"), [(0,), (2,), (3,)])


def test_row_numbers_and_cumulative_sums_span_partitions_of_skewed_group(spark):
    group_col = when(col("id") % 50 > 0, "hot").otherwise("cold")
    df = spark.range(5_000, numPartitions=5).select(
        "id", group_col.alias("kind"), xxhash64("id").alias("key")
    )
    numbered_df = number_rows(df, ["key"], "place", ["kind"], size="n")
    result = (
        with_exclusive_cumsum(numbered_df, ["key"], col("id"), "before", ["kind"])
        .toPandas()
        .sort_values("key")
    )
    assert len(numbered_df.inputFiles()) > 2
    for _, group in result.groupby("kind"):
        assert list(group.place) == list(range(len(group))) and set(group.n) == {
            len(group)
        }
        assert (
            list(group.before) == list(itertools.accumulate(group.id, initial=0))[:-1]
        )


def test_top_rows_is_exact_on_large_table_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_BYTES", 0)
    df = materialize(spark.range(300_000).withColumn("score", pmod(xxhash64("id"), 40)))
    assert_same_rows(
        top_rows(df, 9_000, "score", ["id"]),
        df.orderBy(desc("score"), "id").limit(9_000),
    )


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(collect_or_raise(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooLargeError, match="more than 2 things"):
        collect_or_raise(spark.range(3), 2, "things")


def test_tfidf_transform_does_not_shuffle(spark, capsys):
    documents_df = materialize(
        small_frame(spark, [(["good", "film"],)], "tokens array<string>")
    )
    assert "Exchange" not in get_query_plan(
        transform_tfidf(
            documents_df, fit_vocabulary(documents_df, VocabularyLimits(10))
        ),
        capsys,
    )


def test_soft_vote_pushes_down_model_filter_and_prunes_columns(
    spark, odd_source, capsys
):
    plan = get_query_plan(soft_vote(spark, odd_source), capsys)
    assert "In(model, [lr_tf,sgd_tf])" in plan and "prediction:int" not in plan


def test_lookup_is_not_fully_broadcast_when_uncompressed_size_exceeds_limit(
    spark, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    lookup_df = materialize(
        spark.range(5000).selectExpr("id", "1D AS idf", "1L AS uses")
    )
    assert joins.is_smaller_than(lookup_df, joins.BROADCAST_BYTES)
    joined_df = joins.join_lookup(
        spark.range(6000), lookup_df, ["id"], ["idf"], uses="uses"
    )
    assert "Arguments: hashpartitioning(id" in get_query_plan(joined_df, capsys)
    assert_same_rows(joined_df, lookup_df.drop("uses"))
