"""Distributed matching of queries with products, either by broadcast or in tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shelfrank.functions.numbers import long_array
from shelfrank.operators.search.matching import TopKMatcher
from shelfrank.runtime import shuffle_partitions

# Group ID of the queries that are matched against every product. Other groups are numbered from 0.
FULL_CATALOG_GROUP = -1
# Tile costs are skewed, so tiles are spread over more tasks than a regular shuffle uses.
TASKS_PER_PARTITION = 4
# Shard size as a multiple of band size. Shards are larger because each adds a partial result to merge per query.
SHARD_LENGTH = 2


class GroupedRows(NamedTuple):
    """A DataFrame with a `group` column, and the row count of each group."""

    rows: DataFrame
    sizes: dict[int, int]

    @classmethod
    def counted(cls, df: DataFrame) -> GroupedRows:
        return cls(df, dict(df.groupBy("group").count().collect()))

    @classmethod
    def as_one(cls, df: DataFrame) -> GroupedRows:
        return cls.counted(df.withColumn("group", F.lit(FULL_CATALOG_GROUP)))

    def size(self, group: int) -> int:
        return self.sizes.get(group, 0)


def match_broadcast(
    queries: DataFrame, block: pa.Table, matcher: TopKMatcher, schema: StructType
) -> DataFrame:
    """Broadcast a block of products, which must be small, and match the queries against it without a shuffle."""
    broadcast_block = queries.sparkSession.sparkContext.broadcast(block)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return matcher.match(batches, broadcast_block.value)

    return queries.mapInArrow(match_partition, schema)


def match_in_tiles(
    queries: GroupedRows,
    products: GroupedRows,
    links: DataFrame | None,
    matcher: TopKMatcher,
    tile_side: int,
) -> DataFrame:
    """Match each query against the products of its group, returning one row of `matches` per query and tile.

    A group's queries are hash-partitioned into bands of about `tile_side` rows and its products into shards. Each
    (band, shard) pair is one tile. `links` pairs query key columns and their `group` with asins of that group.
    """
    groups = range(
        FULL_CATALOG_GROUP,
        max(queries.sizes | products.sizes, default=FULL_CATALOG_GROUP) + 1,
    )
    band_counts = [math.ceil(queries.size(group) / tile_side) for group in groups]
    shard_counts = [
        math.ceil(products.size(group) / (SHARD_LENGTH * tile_side)) for group in groups
    ]
    *tile_offsets, num_tiles = accumulate(
        map(math.prod, zip(band_counts, shard_counts)), initial=0
    )
    num_bands, num_shards, tile_offset = map(
        _lookup_by_group, (band_counts, shard_counts, tile_offsets)
    )

    def get_tile_id(band: Column, shard: Column) -> Column:
        return (tile_offset + band * num_shards + shard).cast("int")

    key_cols = matcher.carried if links is None else links.drop("asin", "group").columns
    query_band = _hash_bucket(num_bands, *key_cols)
    product_shard = _hash_bucket(num_shards, "asin")
    query_tiles = F.transform(
        F.sequence(F.lit(0), num_shards - 1),
        lambda shard: get_tile_id(query_band, shard),
    )
    product_tiles = F.transform(
        F.sequence(F.lit(0), num_bands - 1),
        lambda band: get_tile_id(band, product_shard),
    )
    tiled_queries = queries.rows.where(num_shards > 0).select(
        *matcher.carried, "vector", "floor", _explode_tiles(query_tiles)
    )
    tiled_products = (
        products.rows.where(num_bands > 0)
        .select("*", _explode_tiles(product_tiles))
        .drop("group")
    )
    if links is not None:
        tiled_links = links.withColumn("tile", get_tile_id(query_band, product_shard))
        links_per_tile = tiled_links.groupBy(*key_cols, "tile").agg(
            F.collect_set("asin").alias("links")
        )
        tiled_queries = tiled_queries.join(links_per_tile, [*key_cols, "tile"], "left")

    schema = build_matches_schema(queries.rows, products.rows.drop("group"), matcher)
    arrow_schema = to_arrow_schema(schema)

    def match_tile(band_rows: pa.Table, shard_rows: pa.Table) -> pa.Table:
        batches = matcher.match(band_rows.to_batches(), shard_rows.drop_columns("tile"))
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in batches], arrow_schema
        )

    num_partitions = max(
        min(
            num_tiles,
            TASKS_PER_PARTITION * shuffle_partitions(tiled_queries.sparkSession),
        ),
        1,
    )
    tiled_queries, tiled_products = (
        df.toDF(*df.columns).repartitionById(num_partitions, "tile")
        for df in (tiled_queries, tiled_products)
    )
    return (
        tiled_queries.groupBy("tile")
        .cogroup(tiled_products.groupBy("tile"))
        .applyInArrow(match_tile, schema)
    )


def build_matches_schema(
    queries: DataFrame, products: DataFrame, matcher: TopKMatcher
) -> StructType:
    """Build the output schema: the carried query columns and a `matches` array of product columns with a `score`."""
    match_type = StructType(
        [*products.drop("vector").schema, StructField("score", DoubleType())]
    )
    fields = [
        *(queries.schema[name] for name in matcher.carried),
        StructField("matches", ArrayType(match_type)),
    ]
    return StructType(fields).toNullable()


def _lookup_by_group(values: Iterable[int]) -> Column:
    return long_array(values)[F.col("group") - FULL_CATALOG_GROUP]


def _hash_bucket(num_buckets: Column, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.greatest(num_buckets, F.lit(1)))


def _explode_tiles(tile_ids: Column) -> Column:
    return F.explode(tile_ids).alias("tile")
