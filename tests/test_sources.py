import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfrank.sources import schemas
from shelfrank.sources.csv_exports import (
    select_parsed_reviews,
    filter_overlong_records,
    read_export_folder,
    read_reviews,
    split_records,
)
from shelfrank.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows
from tests.tables import CSV_FILES, create_df


def test_export_folder_matches_export_table(spark, awkward, tmp_path):
    for i, text in enumerate(CSV_FILES):
        (tmp_path / f"{i}.csv").write_bytes(
            text.encode("utf-8-sig" if i % 2 else "utf-8")
        )
    reviews = select_parsed_reviews(
        split_records(read_export_folder(spark, str(tmp_path)))
    )
    assert_same_rows(
        reviews.drop("file_id"), awkward["load_review_files"].drop_columns("file_id")
    )


def test_fields_are_cast_strictly_and_overlong_records_are_quarantined(spark):
    header = 'asin,"overall",reviewText,day_diff\r\n'
    text = (
        header
        + '007,4.5,"a, ""b""\nc\\",-3\r\n\r\n x ,five,"",2147483648\nz\n1,2,3,4,5'
    )
    records = split_records(create_df(spark, "review_files", [(9, text)]))
    assert select_parsed_reviews(records).select(
        "asin", "overall", "review_text", "day_diff"
    ).collect() == [
        ("007", 4.5, 'a, "b"\nc\\', -3),
        (" x ", None, None, None),
        ("z", None, None, None),
    ]
    assert filter_overlong_records(records).collect() == [(9, 4, "1,2,3,4,5")]


def test_large_export_is_conformed_to_reviews_schema(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        'extra,asin,overall,reviewText\nx,007,5.0,"two\nlines, ""quoted"""\ny,,bad,\n'
    )
    expected = [
        {
            "row_no": 0,
            "asin": "007",
            "overall": 5.0,
            "review_text": 'two\nlines, "quoted"',
        },
        {"row_no": 1},
    ]
    assert_same_rows(
        read_reviews(spark, f"{tmp_path}/export.csv"),
        create_df(spark, "reviews", expected),
    )


def test_overlong_records_in_large_exports_are_quarantined_not_truncated(
    spark, tmp_path
):
    records = [
        "a,5,good, but broke in a day",
        "b,4",
        "c,3,,",
        f'd,2,"{"long, " * 500_000}",x',
        'e,1,"fine, really"',
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join(["asin,overall,reviewText", *records])
    )
    reviews = read_reviews(
        spark, f"{tmp_path}/export.csv", set_aside=f"{tmp_path}/aside"
    )
    assert reviews.select("row_no", "asin", "review_text").collect() == [
        (1, "b", None),
        (4, "e", "fine, really"),
    ]
    quarantined = dict(
        spark.read.parquet(f"{tmp_path}/aside").select("row_no", "record").collect()
    )
    assert sorted(quarantined) == [0, 2, 3] and quarantined[0] == records[0]
    with pytest.raises(ValueError, match="more fields than the header"):
        read_reviews(spark, f"{tmp_path}/export.csv")


@pytest.mark.parametrize("partitions", [1, 8])
def test_rows_from_multiple_exports_are_numbered_by_file_and_position(
    spark, tmp_path, configure, partitions
):
    configure("spark.sql.files.maxPartitionBytes", (1 << 30) if partitions == 1 else 1)
    configure("spark.sql.files.openCostInBytes", 0)
    sizes = {"a": 1, "b": 300, "c": 0, "d": 2}
    for name, size in sizes.items():
        (tmp_path / f"{name}.csv").write_text(
            "asin\n" + "".join(f"{name}{i}\n" for i in range(size))
        )
    numbered = sorted(
        read_reviews(spark, f"{tmp_path}/*.csv").select("row_no", "asin").collect()
    )
    assert numbered == list(
        enumerate(f"{name}{i}" for name, size in sizes.items() for i in range(size))
    )


def test_missing_parquet_columns_are_null(spark, tmp_path):
    pq.write_table(
        pa.table({"row_no": [3], "overall": [4.0], "extra": ["x"]}),
        tmp_path / "reviews.parquet",
    )
    expected = spark.createDataFrame([{"row_no": 3, "overall": 4.0}], schemas.REVIEWS)
    assert_same_rows(read_reviews(spark, f"{tmp_path}/reviews.parquet"), expected)


def test_missing_reviews_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Found no reviews at"):
        read_reviews(spark, f"{tmp_path}/absent.parquet")


def test_versioned_table_upserts_compacts_and_ignores_uncommitted_writes(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "key int, value string", ["key"], max_changes=2
    )

    def upsert(version, *rows):
        table.upsert(
            version, spark.createDataFrame(list(rows), table.schema).coalesce(1)
        )

    assert table.latest_version() is None and table.read().isEmpty()
    upsert(0, (1, "a"), (1, "b"), (2, "c"))
    upsert(1, (1, "d"), (3, "e"))
    upsert(2)
    upsert(3, (2, "f"))
    upsert(3, (2, "f"))
    assert all("version=3" in path for path in table.read().inputFiles())
    upsert(4, (4, "g"))
    upsert(5, (4, "lost"))
    next(tmp_path.glob("*/content=changes/version=5/_SUCCESS")).unlink()

    assert table.latest_version() == 4
    assert sorted(table.read().collect()) == [(1, "d"), (2, "f"), (3, "e"), (4, "g")]
    assert sorted(table.read(before=1).collect()) == [(1, "a"), (1, "b"), (2, "c")]
    assert table.read_unmerged(before=2).count() == 5

    matched_df = table.read(
        before=3, matching=spark.createDataFrame([(1,), (1,), (9,)], "key int")
    )
    plan = matched_df._jdf.queryExecution().optimizedPlan().toString()
    assert matched_df.collect() == [(1, "d")]
    assert plan.rindex("Window") < plan.index(
        "LeftSemi"
    ), "the keys must be applied below the merge"


def test_single_key_operations_read_one_bucket_and_avoid_full_rewrite(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "key bigint, value string", ["key"], max_changes=2
    )
    table.start_with(
        lambda: spark.range(20_000).select(
            F.col("id").alias("key"), F.uuid().alias("value")
        )
    )
    for version in range(6):
        table.upsert(
            version, spark.createDataFrame([(version % 4, f"v{version}")], table.schema)
        )
    assert len(list(tmp_path.glob("*/content=whole/*"))) == 1
    assert sorted(table.read().filter("length(value) = 2").collect()) == [
        (0, "v4"),
        (1, "v5"),
        (2, "v2"),
        (3, "v3"),
    ]

    # Corrupt the files in all other buckets, so the read fails unless they are pruned.
    (bucket,) = (
        path.name for path in tmp_path.glob("*/content=changes/version=5/bucket=*")
    )
    for path in tmp_path.glob("*/*/*/*/*.parquet"):
        if path.parent.name != bucket:
            path.write_text("unreadable")
    assert table.read(matching=spark.createDataFrame([(1,)], "key int")).collect() == [
        (1, "v5")
    ]
