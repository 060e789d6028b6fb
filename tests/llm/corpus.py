"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.runtime import create_local_table

SYLLABLES = "an ber co da el fi go ha in jo ka lu me no or pa qui re sa tu ü é".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key size count score predicted shard slot spans kind start end words seed item digest copies component_id"
    " n_shingles cell chunk salt slice rank fingerprint layout formatted payload first_id space token_ids a.b"
).split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(rng: random.Random, num_lines: int = 5) -> str:
    return "\n".join(
        " ".join(random_words(rng, rng.randint(8, 30))).capitalize() + "."
        for _ in range(num_lines)
    )


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.randrange(10**9)}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_texts_df(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    return create_local_table(spark, rows, f"{id_column} bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_connected_components(
    ids: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
