"""Readers and parsers for raw CSV review exports, whose headers vary between files."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfrank.runtime import create_local_table, materialize, spread
from shelfrank.sources import schemas
from shelfrank.sources.files import read_table, require_path, write_table

# Export column mapping: (source header name, target column name, data type).
EXPORT_COLUMNS = (
    ("reviewerID", "reviewer_id", "string"),
    ("asin", "asin", "string"),
    ("overall", "overall", "double"),
    ("reviewText", "review_text", "string"),
    ("summary", "summary", "string"),
    ("helpful", "helpful", "string"),
    ("helpful_yes", "helpful_yes", "int"),
    ("total_vote", "total_vote", "int"),
    ("day_diff", "day_diff", "int"),
    ("unixReviewTime", "unix_review_time", "bigint"),
)
REVIEW_COLUMNS = tuple(name for _, name, _ in EXPORT_COLUMNS)
# Column where the CSV reader stores records whose field count differs from the header's.
CORRUPT_RECORD_COLUMN = "_misfit"

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_records(files_df: DataFrame) -> DataFrame:
    """Parse each (`file_id`, `csv_text`) into one row per record, using that file's header.

    Besides the review columns, each row has `record_no`, the raw `record`, an `overlong` flag (more
    fields than the header) and a `has_<column>` flag per column indicating whether it is in the header.
    """
    lines_df = spread(files_df, "file_id").select(
        "file_id",
        F.regexp_extract_all("csv_text", F.lit(RECORD_PATTERN), 0).alias("lines"),
    )
    with_header_df = lines_df.withColumn(
        "header", F.transform(_split_fields(F.get("lines", 0)), _unquote)
    )
    with_positions_df = with_header_df.select(
        "file_id",
        "lines",
        F.size("header").alias("header_fields"),
        F.struct(
            *[
                F.array_position("header", source_col).cast("int").alias(name)
                for source_col, name, _ in EXPORT_COLUMNS
            ]
        ).alias("places"),
    )
    records_df = (
        with_positions_df.select(
            "file_id", "header_fields", "places", F.posexplode_outer("lines")
        )
        .withColumnsRenamed({"pos": "record_no", "col": "record"})
        .filter(F.col("record_no") > 0)
        .withColumn("fields", F.explode(F.array(_split_fields(F.col("record")))))
    )
    positions = F.col("places")
    return records_df.select(
        "file_id",
        "record_no",
        "record",
        (F.size("fields") > F.col("header_fields")).alias("overlong"),
        *[
            _cast_field(
                _unquote(F.get("fields", positions[name] - 1)), data_type
            ).alias(name)
            for _, name, data_type in EXPORT_COLUMNS
        ],
        *[(positions[name] > 0).alias(f"has_{name}") for name in REVIEW_COLUMNS],
    )


def select_parsed_reviews(records_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the typed reviews and any `extra_cols` from `split_records` output, dropping overlong records."""
    return records_df.filter(~F.col("overlong")).select(
        "file_id", *REVIEW_COLUMNS, *extra_cols
    )


def filter_overlong_records(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine because they have more fields than their header."""
    return records_df.filter("overlong").select("file_id", "record_no", "record")


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of small CSV files as (`file_id`, `csv_text`) rows; the ID is a hash of the file path."""
    require_path(spark, path, "review exports")
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.ltrim(F.make_valid_utf8("value"), F.lit("\N{BYTE ORDER MARK}")).alias(
            "csv_text"
        ),
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size that share a header and conform them to the reviews schema.

    `row_no` is a zero-based index across all files in path order. Records flagged as `overlong` include their source
    `file` and raw `record`. The rows are materialized so that the CSV is parsed only once.
    """
    require_path(spark, path, "reviews")
    options = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
    header = spark.read.csv(path, **options).columns
    schema = StructType(
        [StructField(name, StringType()) for name in [*header, CORRUPT_RECORD_COLUMN]]
    )
    parsed_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN, **options
    )
    file_path = F.col("_metadata.file_path").alias("file")
    row_id = F.monotonically_increasing_id().alias("place")
    raw_df = materialize(
        parsed_df.select(F.struct("*").alias("fields"), file_path, row_id)
    )

    # Each file is read sequentially by a single task, so its row IDs (`place`) are consecutive.
    file_stats = sorted(
        raw_df.groupBy("file").agg(F.min("place"), F.count("*")).collect()
    )
    start_rows = accumulate((count for *_, count in file_stats), initial=0)
    offsets = [
        (name, start_row - first_id)
        for (name, first_id, _), start_row in zip(file_stats, start_rows)
    ]
    with_offsets_df = raw_df.join(
        create_local_table(spark, offsets, "file string, shift bigint"), "file"
    )

    fields = F.col("fields")
    null_string = F.lit(None).cast("string")
    typed_cols = [
        _cast_field(
            (
                F.make_valid_utf8(fields[source_col])
                if source_col in header
                else null_string
            ),
            data_type,
        ).alias(name)
        for source_col, name, data_type in EXPORT_COLUMNS
    ]
    record = fields[CORRUPT_RECORD_COLUMN]
    is_overlong = record.isNotNull() & (
        fields[header[-1]].isNotNull() | (F.size(_split_fields(record)) > len(header))
    )
    row_no = (F.col("place") + F.col("shift")).alias("row_no")
    return with_offsets_df.select(
        row_no,
        *typed_cols,
        is_overlong.alias("overlong"),
        "file",
        record.alias("record"),
    )


def read_reviews(
    spark: SparkSession, path: str, set_aside: str | None = None
) -> DataFrame:
    """Read raw reviews from CSV exports if `path` ends in .csv, otherwise from Parquet.

    Records with more fields than the header are quarantined at `set_aside`, or raise ValueError if it is not set.
    """
    if not path.lower().endswith(".csv"):
        return read_table(spark, path, schemas.REVIEWS, "reviews")
    records_df = read_export(spark, path)
    overlong_df = records_df.filter("overlong").select("file", "row_no", "record")
    if set_aside:
        write_table(overlong_df, set_aside)
    elif bad_record := overlong_df.first():
        raise ValueError(
            f"Record {bad_record.row_no} in {bad_record.file} has more fields than the header"
        )
    return records_df.filter(~F.col("overlong")).select("row_no", *REVIEW_COLUMNS)


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _cast_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return F.when(text != "", text)
    if data_type == "double":
        number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
        return F.when(F.abs(number) < float("inf"), number)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
