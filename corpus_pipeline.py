"""Pipeline that turns raw documents into a cleaned, mixed and sharded training corpus.

Each stage takes the Spark session, the output of the previous stage and the input table directory. All stages require
`doc_id` and `text`, mixing also requires `source`, and other columns pass through. Every stage accepts empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.jaccard import drop_near_duplicates
from shelfrank.llm.mixing import select_mixed_documents, plan_mix
from shelfrank.llm.quality import drop_low_quality
from shelfrank.llm.queries import NUM_SHARDS, SOURCE_WEIGHTS, quality_model
from shelfrank.llm.sharding import assign_shards, write_shards
from shelfrank.llm.tables import read_corpus_table
from shelfrank.runtime import unique_temp_path
from shelfrank.session import build_session
from shelfrank.sources.files import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Null text is treated as empty; without labels, keep all rows."""
    return drop_low_quality(docs, quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest ID. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with no words or no ID are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Null counts as a source; documents with no words are dropped."""
    return select_mixed_documents(docs, plan_mix(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle deterministically and assign a unique (`shard`, `slot`) to every row, including upsampled copies."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written to shared storage and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = unique_temp_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run all stages and save one folder per shard."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run_pipeline(SparkSession.getActiveSession() or build_session(), args.input),
        args.output,
    )


if __name__ == "__main__":
    main()
