"""Tests for reading input folders, writing job output and handling existing output."""

from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit

from reeltone import cli, storage
from reeltone.operators.matrix import expand_rows
from reeltone.plans.matrices import layout, selection, splits
from reeltone.plans.reviews import baseline, corpus, twidf
from reeltone.plans.scoring import log, sheets
from reeltone.registry import get_all_jobs
from reeltone.schema import GRAPH_CUES
from reeltone.sources import line_files, manifests, reviews, twidf_store
from reeltone.sources.outputs import MANIFEST, OutputFolder, open_output
from tests.support import odd_rows, plain_text
from tests.support.plain_jobs import PlainJobs
from tests.support.tables import (
    assert_same_rows,
    read_lines,
    read_records,
    run_sql,
    write_files,
    write_source,
)

# Synthetic review files; "broken.txt" is deliberately invalid UTF-8.
FILES = {
    "train/pos/1.txt": "\ufeffgreat film\r\nreally\n".encode(),
    "train/pos/.hidden": b"great",
    "train/pos/broken.txt": b"\xff\xfe",
    "train/neg/_2 100%.txt": b"awful film",
    "train/neg/empty.txt": b"",
    "train/neg/old/3.txt": b"stray",
    "test/00042.a.txt": b"awful",
    "test/7": b"great",
}


@pytest.fixture
def folders(tmp_path):
    return write_files(tmp_path / "my reviews", FILES)


def test_loads_one_review_per_file(spark, folders, output):
    corpus_df = corpus.load_labelled_corpus(spark, folders, output).orderBy(
        desc("label"), "review_id"
    )
    assert_same_rows(
        corpus_df.select("file_name", "label", "text"),
        [
            (".hidden", 1, "great"),
            ("1.txt", 1, "\ufeffgreat film\r\nreally\n"),
            ("broken.txt", 1, ""),
            ("_2 100%.txt", 0, "awful film"),
            ("empty.txt", 0, ""),
        ],
    )
    assert [row.position for row in corpus_df.collect()] == list(range(5))
    assert [row["file_name"] for row in read_records(f"{output}/unreadable_files")] == [
        "broken.txt"
    ]
    assert [row["folder"] for row in read_records(f"{output}/unknown_folders")] == [
        "train/neg/old"
    ]


def test_holdout_split_is_stable_when_files_are_added(spark, tmp_path):
    paths = [
        f"reviews/{folder}/{number}.txt"
        for folder in ("pos", "neg")
        for number in range(50)
    ]
    source = write_files(tmp_path, dict.fromkeys(paths, b""))
    before = set(splits.holdout_split(spark, source).collect())
    write_files(tmp_path, {"reviews/neg/0.a.txt": b"", "reviews/test/0.txt": b""})
    assert len(before) == 100 and before < set(
        splits.holdout_split(spark, source).collect()
    )


def test_input_changes_are_reported_for_large_manifest(spark, tmp_path, output):
    source = write_source(
        Path(
            write_files(
                tmp_path / "source", {f"{number}.log": b"" for number in range(2500)}
            )
        )
    )
    manifest_df = open_output(spark, source, output, "job").read(MANIFEST)
    assert_same_rows(
        manifest_df.select("path"), [(file.name,) for file in Path(source).iterdir()]
    )
    Path(source, "review_files.parquet").write_bytes(b"another table")
    Path(source, "7.log").rename(Path(source, "new.log"))
    with pytest.raises(
        FileExistsError,
        match="7.log was removed; new.log was added; review_files.parquet was changed",
    ):
        open_output(spark, source, output, "job")


def test_hadoop_only_filesystem_listing_is_paginated(spark, folders, monkeypatch):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.remote.link./data", Path(folders).as_uri()
    )
    monkeypatch.setattr(manifests, "PAGE_ENTRIES", 5)
    monkeypatch.setattr(
        manifests, "small_frame", small_frame_spy := Mock(wraps=manifests.small_frame)
    )
    files_df = manifests.list_files(spark, "viewfs://remote/data").select(
        "path", "n_bytes"
    )
    assert_same_rows(
        files_df, [(name, len(content)) for name, content in FILES.items()]
    )
    assert [len(call.args[1]) for call in small_frame_spy.call_args_list] == [5, 5, 4]


@pytest.mark.parametrize("changed", ["train/pos/.hidden", "train/neg/_9.txt"])
def test_rerun_detects_changes_to_hidden_files(spark, folders, output, changed):
    open_output(spark, folders, output, "job")
    open_output(spark, folders, output, "job")
    write_files(Path(folders), {changed: b"edited since"})
    with pytest.raises(FileExistsError):
        open_output(spark, folders, output, "job")


def test_job_lists_input_once_with_pagination(spark, folders, output, monkeypatch):
    monkeypatch.setattr(manifests, "PAGE_ENTRIES", 2)
    monkeypatch.setattr(
        manifests, "list_files", list_files_spy := Mock(wraps=manifests.list_files)
    )
    assert corpus.load_labelled_corpus(spark, folders, output).count() == 5
    list_files_spy.assert_called_once()


def test_cli_classifies_review_folders(spark, folders, output, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    cli.main(["baseline_bayes_classify", "--input", folders, "--output", output])
    assert read_lines(f"{output}/classifications") == ["00042\t0", "7\t1"]
    assert "00042" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        cli.main(["strip_markup", "--input", folders, "--output", output])
    assert "holds something other than" in capsys.readouterr().err


def test_cli_saves_result_when_job_writes_no_output(
    spark, odd_source, output, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda *_: spark)
    cli.main(
        ["word_centrality", "--input", odd_source, "--output", output, "--window", "1"]
    )
    assert set(pd.read_parquet(f"{output}/result").degree) == {0}


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


def test_rerun_resumes_and_completes_interrupted_output(spark, odd_source, output):
    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "lines", interrupt)
        baseline.baseline_bayes_classify(spark, odd_source, output)
    committed_files = set(Path(output, "scores").iterdir())
    scores = (
        baseline.baseline_bayes_classify(spark, odd_source, output)
        .orderBy("review_id")
        .collect()
    )
    assert set(Path(output, "scores").iterdir()) == committed_files
    assert read_lines(f"{output}/classifications") == [
        f"{row.name}\t{row.prediction}" for row in scores
    ]


def test_failed_atomic_write_leaves_no_partial_output(spark, output):
    def write_then_fail(staging_path):
        spark.range(3).write.parquet(staging_path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        storage.write_atomically(spark, f"{output}/piece", write_then_fail)
    assert list(Path(output).iterdir()) == []


def test_open_output_rejects_conflicting_locations(spark, tmp_path, output):
    source = write_source(tmp_path / "source")
    with pytest.raises(FileExistsError):
        open_output(
            spark,
            source,
            write_files(tmp_path / "theirs", {"notes.txt": b"keep"}),
            "job",
        )
    with pytest.raises(ValueError, match="outside the input"):
        open_output(spark, source, f"{source}/inside", "job")
    open_output(spark, source, output, "job")
    open_output(spark, source, output, "job")
    write_source(tmp_path / "source", stop_words=[("the",)])
    with pytest.raises(FileExistsError):
        open_output(spark, source, output, "job")
    assert (tmp_path / "theirs" / "notes.txt").read_bytes() == b"keep"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(mock_spark, "table")


def test_labels_round_trip_and_invalid_lines_are_quarantined(spark, odd_source, output):
    parsed_df = log.load_label_lines(spark, odd_source, output)
    assert_same_rows(
        line_files.read_label_file(spark, f"{output}/labels"),
        parsed_df.dropna().drop("status"),
    )
    rejected_df = spark.read.parquet(f"{output}/rejected_lines").drop("raw_line")
    assert_same_rows(rejected_df, parsed_df.where("status != 'ok'").drop("label"))


def test_feature_names_round_trip_with_positions(spark, odd_source, output):
    index_df = layout.feature_name_index(spark, odd_source, output).select(
        "position", "feature"
    )
    assert_same_rows(
        line_files.read_feature_names(spark, f"{output}/feature_names"), index_df
    )


def test_submissions_are_written_in_line_order(spark, sample_source, output):
    lines = (
        log.write_submissions(spark, sample_source, output).orderBy("line_no").collect()
    )
    for model in log.STACKED_MODELS:
        assert read_lines(f"{output}/{model}") == [
            row.line for row in lines if row.model == model
        ]


def test_line_numbers_can_exceed_five_digits(spark):
    lines_df = line_files.submission_lines(
        spark.range(100_001).withColumn("prediction", lit(1)), "id"
    )
    assert lines_df.where("id = 100000").first().line == "100000\t1.0"


def test_compressed_matrices_round_trip(spark, odd_source, output):
    layout.compress_matrix_rows(spark, odd_source, output)
    cells_sql = """SELECT row_id, fit_mode, sliding_window, col_id, sum(weight)
        FROM tw_cells SEMI JOIN matrix_rows USING (row_id) GROUP BY ALL HAVING sum(weight) <> 0"""
    assert_same_rows(
        expand_rows(spark.read.parquet(f"{output}/matrices")),
        run_sql(odd_source, cells_sql),
    )
    shapes = pd.read_parquet(f"{output}/shapes")
    assert len(shapes) == 9 and set(shapes.n_cols) == {odd_rows.LARGE_ID + 1}
    assert shapes.n_rows.sum() == 3 * len(odd_rows.matrices()["matrix_rows"])


def test_output_matrices_contain_only_selected_features(spark, odd_source, output):
    key_cols = ["fit_mode", "sliding_window", "col_id"]
    selected_df = selection.anova_f_selection(spark, odd_source, output).select(
        key_cols
    )
    assert selected_df.count() > 0
    assert_same_rows(
        spark.read.parquet(f"{output}/matrices").select(key_cols).distinct(),
        selected_df,
    )


def test_reads_score_sheets_from_folder_and_reports_invalid_cells(
    spark, tmp_path, output
):
    source = write_files(tmp_path / "sheets", {"first.csv": b";raw\rlr;0.5\rnb;n/a"})
    cells_df = sheets.unpivot_score_sheets(spark, source, output)
    assert_same_rows(
        cells_df, [(0, 1, 1, "lr", "raw", 0.5), (0, 2, 1, "nb", "raw", None)]
    )
    assert [row["cell"] for row in read_records(f"{output}/rejected_cells")] == ["n/a"]


def test_twidf_matrix_round_trips_with_cues_and_z_scores(spark, odd_source, output):
    weights = twidf.twidf_features_joint(
        spark, odd_source, output, export=["standardised"]
    ).toPandas()
    reference = PlainJobs(odd_source)
    test_ids = [review.review_id for review in reference.unlabelled]
    cues = pd.DataFrame(
        reference.cue_block_for_graphs(), columns=["review_id", *GRAPH_CUES]
    ).set_index("review_id")
    terms = sorted(
        {
            word
            for review in reference.corpus
            for word in plain_text.graph_words(review.text, reference.stop_words)
        }
    )
    term_weights = weights.pivot(
        index="review_id", columns="term", values="weight_3"
    ).reindex(columns=terms)
    features = pd.concat([term_weights, cues], axis=1).fillna(0)
    expected = features.loc[test_ids]
    assert list(
        pd.read_parquet(f"{output}/columns").sort_values("col_id").feature
    ) == list(expected.columns)

    def to_dense(cells, value_col, fill_value):
        matrix = cells.pivot(index="row_id", columns="col_id", values=value_col)
        return (
            matrix.reindex(index=test_ids, columns=range(expected.shape[1]))
            .fillna(fill_value)
            .fillna(0)
        )

    stored = twidf_store.read_matrix(spark, output, 3, "test").toPandas()
    np.testing.assert_allclose(to_dense(stored, "weight", 0), expected)
    scores = pd.read_parquet(f"{output}/standardised/window_3/test")
    z = ((expected - features.mean()) / features.std(ddof=0)).fillna(0)
    moments = pd.read_parquet(f"{output}/moments")
    np.testing.assert_allclose(
        to_dense(scores, "z", moments.set_index("col_id").z_absent_3), z, atol=1e-9
    )


def test_separate_fit_standardises_with_training_statistics(spark, odd_source, output):
    twidf.twidf_features_separate(spark, odd_source, output, export=["standardised"])
    rows = pd.read_parquet(f"{output}/trial/rows").set_index("review_id")
    fit_lengths = rows.n_chars[rows.split_name == "fit"]
    scores = pd.read_parquet(f"{output}/trial/standardised_cells")
    scores = scores[scores.feature == "n_chars"].set_index("review_id").z_2[rows.index]
    np.testing.assert_allclose(
        scores, (rows.n_chars - fit_lengths.mean()) / fit_lengths.std(ddof=0)
    )
