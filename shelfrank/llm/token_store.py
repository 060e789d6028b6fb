"""Store the token ids of a corpus as ORC files.

Within a stripe, ORC stores the token ids as one run-length encoded integer stream and the document lengths as another.
Each stripe can be read by a separate task. Its row index holds min/max statistics and a Bloom filter on `doc_id` for
every thousand documents, so selective reads can skip row groups using metadata alone.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.encoding import select_encoder_class
from shelfrank.llm.words import rebatch_by_text_size
from shelfrank.operators.ordering import with_running_totals
from shelfrank.runtime import MIN_TASK_BYTES, cores, materialize

TOKEN_STORE_SCHEMA = "doc_id bigint, n_tokens bigint, token_ids array<int>"
# Per-row overhead added to the text size, so that a table of empty texts is still split into files.
ROW_BYTES = 16
ENCODING_BATCH_BYTES = 8 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Tokenize each text in full and append `eos_id`, returning `doc_id`, `n_tokens` and `token_ids` in input order.

    A null text is treated as empty and yields only `eos_id`. Only the driver needs access to `tokenizer_path`.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoder_class = select_encoder_class(tokenizer_json)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_class(tokenizer_broadcast.value)
        for batch in rebatch_by_text_size(batches, ENCODING_BATCH_BYTES):
            ids = encoder.encode(batch["text"].cast(pa.string()).fill_null(""))
            offsets = ids.offsets.to_numpy()
            ids_with_eos = np.insert(ids.flatten().to_numpy(), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets), dtype=np.int32)
            lengths = np.diff(offsets).astype(np.int64)
            token_ids = pa.ListArray.from_arrays(offsets, ids_with_eos)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": lengths, "token_ids": token_ids}
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_batches, TOKEN_STORE_SCHEMA
    )


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    file_text_bytes: int = 64 << 20,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Write the output of `tokenize` to the new folder `path`. Reading the files in name order yields ascending `doc_id`s.

    Each task sorts and encodes at most about `file_text_bytes`, regardless of corpus size or the session's partition
    count. Null ids sort first, and rows with duplicate ids are all kept, ordered by text.
    Other columns are ignored. An empty input produces an empty store.
    """
    if file_text_bytes < 1:
        raise ValueError("A file must hold some text")
    texts_df = documents.select("doc_id", "text")
    total_bytes = (
        texts_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 0
    )
    num_files = max(
        math.ceil(total_bytes / file_text_bytes),
        min(cores(texts_df.sparkSession), total_bytes // MIN_TASK_BYTES),
        1,
    )
    sorted_df = texts_df.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 128,
        "orc.row.batch.size": 128,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokenize(sorted_df, tokenizer_path, eos_id).write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store. Filters on `doc_id` are pushed down, and `n_tokens` can be read without scanning the ids."""
    return spark.read.schema(TOKEN_STORE_SCHEMA).orc(path)


def with_start_offsets(df: DataFrame) -> DataFrame:
    """Add `start`, the total token count of all preceding documents, to narrow rows with `doc_id` and `n_tokens`.

    Rows with duplicate ids are ordered by `n_tokens`.
    """
    keyed_df = materialize(df.withColumn("corpus", F.lit(0)))
    totals_df = with_running_totals(
        keyed_df, ["corpus"], ["doc_id", "n_tokens"], {"start": F.col("n_tokens")}
    )
    return totals_df.select(
        *df.columns, (F.col("start") - F.col("n_tokens")).alias("start")
    )
