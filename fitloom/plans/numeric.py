"""Matrix operations and approximate profiling of numeric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import arrays, matrices
from fitloom.functions.base import index_range
from fitloom.operators.linalg.products import column_products
from fitloom.operators.stats.summary import approximate_profile
from fitloom.plans.catalog import job
from fitloom.plans.digits import SIDE, valid_images
from fitloom.sources.tables import read_table

EMBEDDING_SIZE = 64
DIM_PIXEL = 2


@job
def image_matrix_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each digit image to a matrix, then slice, transpose, sum along both axes, add a vector and multiply."""
    vector = index_range(SIDE)
    return (
        valid_images(spark, data_dir)
        .withColumn("matrix", matrices.reshape("pixels", SIDE, SIDE))
        .select(
            "image_id",
            matrices.block("matrix", slice(0, 2), slice(1, 3)).alias("block"),
            matrices.diagonal("matrix").alias("diagonal"),
            matrices.transpose("matrix").alias("transposed"),
            matrices.row_sums("matrix", "int").alias("row_sums"),
            matrices.column_sums("matrix", "int").alias("column_sums"),
            arrays.total("pixels", "int").alias("total"),
            matrices.add_to_rows("matrix", vector).alias("plus_vector"),
            matrices.times_vector("matrix", vector, "int").alias("times_vector"),
            matrices.multiply_transposed("matrix", "matrix", "int").alias("gram"),
        )
    )


@job
def image_pixel_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select pixels from each digit image by index and by mask, and combine it element-wise with constant matrices."""
    peak_indices = F.transform("matrix", lambda row: arrays.argmax(row))
    fill_matrix = matrices.full(SIDE, SIDE, 7)
    filled = matrices.combine(
        "matrix",
        fill_matrix,
        lambda pixel, value: F.when(pixel > DIM_PIXEL, value).otherwise(0),
    )
    return (
        valid_images(spark, data_dir)
        .withColumn("matrix", matrices.reshape("pixels", SIDE, SIDE))
        .select(
            "image_id",
            peak_indices.alias("peak_columns"),
            matrices.gather_entries(
                "matrix", range(SIDE - 1, -1, -1), peak_indices
            ).alias("picked"),
            matrices.filter_entries("matrix", lambda pixel: pixel > DIM_PIXEL).alias(
                "bright"
            ),
            filled.alias("filled"),
            matrices.combine(
                "matrix", matrices.identity(SIDE), lambda pixel, value: pixel + value
            ).alias("plus_identity"),
        )
    )


@job
def embedding_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of `embeddings` and the outer product of the embedding matrix's column sums."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        arrays.is_finite_vector("embedding", EMBEDDING_SIZE)
    )
    return column_products(embeddings, "embedding")


@job
def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the `lineitem` measures in a single scan, using approximate quartiles as exact ones are slow at scale."""
    return approximate_profile(
        read_table(spark, data_dir, "lineitem"),
        ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
    )
