"""End-to-end tests for job outputs, restarts and options, mostly through the command line."""

import csv
import io
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from shelfrank.jobs import preprocess
from shelfrank.jobs.stages import run_stages
from shelfrank.operators import catalog
from tests.comparing import assert_same_rows


def read_report(report_dir: Path) -> pd.DataFrame:
    (path,) = report_dir.glob("*.csv")
    return pd.read_csv(path)


def assert_report(report_dir: Path, expected) -> None:
    def sort_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(pdf.columns[0], ignore_index=True)

    pd.testing.assert_frame_equal(
        sort_rows(read_report(report_dir)),
        sort_rows(expected.to_pandas()),
        check_dtype=False,
    )


def test_preprocessing_writes_all_outputs_and_overwrites_previous_run(
    spark, sample, awkward, tmp_path
):
    for tables in (sample, awkward):
        preprocess.preprocess_reviews(
            spark, f"{tables.folder}/reviews.parquet", str(tmp_path)
        )

    val_row_numbers = (
        awkward["stratified_split"].to_pandas().query("split == 'val'").row_no
    )
    assert sorted(pd.read_parquet(tmp_path / "splits/split=val").row_no) == sorted(
        val_row_numbers
    )
    clean_reviews = awkward["clean_reviews"]
    assert_same_rows(
        preprocess.read_splits(spark, str(tmp_path)).select(clean_reviews.column_names),
        clean_reviews,
    )
    for name in ("user_features", "item_features"):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{name}"), awkward[name])
    for subdir, name in {
        "cleaning": "clean_report",
        "splits": "split_report",
        "dataset": "dataset_stats",
    }.items():
        assert_report(tmp_path / "reports" / subdir, awkward[name])


def test_preprocessing_generates_synthetic_ids_for_csv_without_keys(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'overall,reviewText,helpful\n4.5,fine,"[103, 200]"\n9,bad stars,\n2,weak,\n'
    )
    output_df = preprocess.preprocess_reviews(
        spark, f"{tmp_path}/export.csv", f"{tmp_path}/out", synthetic_ids=True
    )
    assert sorted(output_df.select("reviewer_id", "asin").collect()) == [
        ("0", "4003"),
        ("1", "2000"),
    ]


def test_run_stages_fails_fast_on_unknown_stage_or_missing_input(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown stages"):
        run_stages(spark, "unused", str(tmp_path), ["deploy"])
    with pytest.raises(FileNotFoundError, match="Found no reviews"):
        run_stages(spark, f"{tmp_path}/absent.parquet", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_paginated_history_reassembles_into_full_history(awkward, awkward_data):
    user_ids_df = catalog.distinct_ids(awkward_data.table("rec_requests"), "user_id")
    inputs = (user_ids_df, awkward_data.users, awkward_data.train)
    pages_df = catalog.paginate_user_history(*inputs, page_size=4)
    assert pages_df.agg(F.max(F.size("reviewed_asins"))).first()[0] == 4
    assert_same_rows(
        catalog.with_full_history(catalog.user_profiles(*inputs), pages_df),
        awkward["user_profiles"],
    )
