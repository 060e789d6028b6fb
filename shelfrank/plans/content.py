"""Queries that build product text features from reviews and find similar products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfrank.dataset import Dataset
from shelfrank.operators import similarity
from shelfrank.operators.product_text import build_product_documents
from shelfrank.operators.search import APPROXIMATE
from shelfrank.operators.tfidf import BIGRAM_SETTINGS


def product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each product's reviews and summaries into one document, split into ordered segments."""
    return build_product_documents(Dataset(spark, data_dir).reviews)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms with their document frequencies and IDF values."""
    return Dataset(spark, data_dir).text_model().vocabulary.drop("term_no")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's L2-normalized TF-IDF weights over the 100 most frequent terms."""
    return Dataset(spark, data_dir).text_model().weights()


def tfidf_bigram_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's TF-IDF weights over the 1,000 most frequent unigrams and bigrams."""
    return Dataset(spark, data_dir).text_model(BIGRAM_SETTINGS).weights()


def cosine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product pairs whose texts have a cosine similarity of at least 0.9."""
    return similarity.similar_pairs(Dataset(spark, data_dir).text_model())


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 20 nearest neighbors by review text."""
    return similarity.similar_products(Dataset(spark, data_dir).text_model())


def similar_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's 20 nearest neighbors with a high-recall approximate search that prunes large catalogs."""
    neighbors_df = similarity.similar_products(
        Dataset(spark, data_dir).text_model(), settings=APPROXIMATE
    )
    return neighbors_df.select("asin", "neighbor_asin", "rank", "similarity")
