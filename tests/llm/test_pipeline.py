import random
from collections import Counter

import corpus_pipeline
from shelfrank.llm.decontamination import contamination_report
from shelfrank.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from shelfrank.runtime import create_local_table
from shelfrank.sources.files import write_table
from tests.llm.corpus import random_prose, with_conflicting_columns, words_of


def run_pipeline_stages(spark, documents, input_dir, output_dir):
    results, columns = {}, documents.columns
    for name, stage in corpus_pipeline.STAGES:
        assert documents.columns == columns
        documents = results[name] = write_table(
            stage(spark, documents, input_dir), f"{output_dir}/{name}"
        )
    return results


def test_each_stage_processes_previous_stage_output(
    spark, corpus_folder, corpus_database, tmp_path
):
    rng = random.Random(0)
    long_text = random_prose(rng, 3000)
    duplicate_text = random_prose(rng, 20)
    edge_cases = [
        (None, random_prose(rng), None, None, None),
        (-1, None, "en", "src0", 0),
        (-2, "", "en", "src0", 0),
    ]
    edge_cases += [
        (-3, long_text, "en", None, 1),
        (-4, long_text + " More.", "en", None, 1),
        *[(-5, duplicate_text, "en", "src0", 1)] * 2,
    ]
    edge_cases_df = create_local_table(spark, edge_cases, CORPUS_SCHEMAS["documents"])
    documents = read_corpus_table(spark, corpus_folder, "documents").union(
        edge_cases_df
    )
    results = run_pipeline_stages(
        spark, with_conflicting_columns(documents), corpus_folder, tmp_path
    )
    high_quality, deduplicated, decontaminated, mixed, sharded = (
        result.collect() for result in results.values()
    )

    high_quality_ids = {row.doc_id for row in high_quality}
    labels = corpus_database.sql("SELECT doc_id, quality FROM labels").fetchall()
    assert sum(
        (doc_id in high_quality_ids) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)

    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in high_quality})
    )
    assert sorted(row.doc_id for row in deduplicated if row.doc_id in (-3, -4, -5)) == [
        -5,
        -4,
    ]

    report = contamination_report(
        results["near_duplicates"], read_corpus_table(spark, corpus_folder, "benchmark")
    )
    assert {row.doc_id for row in decontaminated} == {
        row.doc_id for row in report.filter("NOT contaminated").collect()
    }
    assert len(decontaminated) < len(deduplicated)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts) < {row.doc_id for row in decontaminated} and max(
        copy_counts.values()
    ) in (2, 3)
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (decontaminated, mixed)
    )
    assert abs(words_after / words_before - 1) < 0.1

    assert Counter(row.doc_id for row in sharded) == copy_counts
    assert sorted(row.slot * 40 + row.shard for row in sharded) == list(
        range(len(mixed))
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        create_local_table(spark, [], CORPUS_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
