"""Batch jobs on social media `posts`. A post can be fetched many times; only its latest fetch is used."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import arrays, maps
from fitloom.functions.scalars import safe_divide
from fitloom.functions.text import find_keywords, terms
from fitloom.operators.frames.rows import latest_per_key, top_per_group, top_rows
from fitloom.operators.linalg.matmul import matmul
from fitloom.plans.catalog import job
from fitloom.runtime import materialize, repartition_small_scan
from fitloom.sources.outputs import Outputs
from fitloom.sources.stores import ChangeLogTable
from fitloom.sources.tables import read_table

SEARCH_TERMS = ("quolvex 7", "quolvex7", "camera")
PRODUCT_TAG, FEATURE_TAG = "quolvex7", "camera"
SECOND_WEEK = "2024-03-08"

_deduplicate_posts = partial(latest_per_key, key=["post_id"], recency=["fetched_at"])


def read_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `posts`, deduplicated to the latest fetch of each post."""
    return _deduplicate_posts(read_table(spark, data_dir, "posts"))


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Flatten the `author` struct into top-level columns and add the follower-to-friend ratio."""
    return posts.select(
        "post_id",
        "fetched_at",
        "text",
        "retweeted",
        "author.place",
        "author.screen_name",
        F.col("author.verified").alias("verified_user"),
        "author.followers_count",
        "author.friends_count",
        safe_divide("author.followers_count", "author.friends_count").alias(
            "friendship_coeff"
        ),
    )


@job
def posts_flatten_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten a batch of posts and upsert it into the `posts` table. An older fetch never overwrites a newer one."""
    batch = flatten_posts(read_table(spark, data_dir, "posts"))
    table = ChangeLogTable(
        spark,
        Outputs(spark, output_dir).path("posts"),
        batch.schema,
        _deduplicate_posts,
    )
    table.upsert(batch)
    return table.read()


@job
def posts_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent English posts that match any of the search terms."""
    is_match = (F.col("lang") == "en") & (
        F.size(find_keywords("text", SEARCH_TERMS)) > 0
    )
    matching_posts = read_latest_posts(spark, data_dir).filter(is_match)
    recent_posts = top_rows(
        matching_posts, [F.desc("created_at"), F.desc("post_id")], 10, "recency_rank"
    )
    return recent_posts.select("recency_rank", "post_id", "created_at", "text")


@job
def author_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent posts for each author."""
    recent_posts = top_per_group(
        read_latest_posts(spark, data_dir),
        ["author_id"],
        [F.desc("created_at"), F.desc("post_id")],
        5,
        "recency_rank",
    )
    return recent_posts.select(
        "author_id", "recency_rank", "post_id", "created_at", "text"
    )


def _read_post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest posts with a `tags` column of non-null hashtags, defaulting to an empty array."""
    return read_latest_posts(spark, data_dir).withColumn(
        "tags", F.coalesce(F.array_compact("hashtags"), F.array())
    )


@job
def hashtag_list_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, slice, search, edit, sort and compare each post's hashtag array."""
    tags = F.col("tags")
    tracked_tags = F.lit([FEATURE_TAG, PRODUCT_TAG])
    return _read_post_hashtags(spark, data_dir).select(
        "post_id",
        F.size(tags).alias("tag_count"),
        arrays.at(tags, -2).alias("second_last"),
        arrays.slice_array(tags, 1, 5, 2).alias("stepped"),
        arrays.count_of(tags, FEATURE_TAG).alias("camera_count"),
        arrays.index_of(tags, FEATURE_TAG).alias("camera_index"),
        F.array_append(arrays.remove_first(tags, FEATURE_TAG), "new").alias("edited"),
        F.sort_array(tags, asc=False).alias("sorted_desc"),
        arrays.compare(tags, F.reverse(tags)).alias("versus_reversed"),
        arrays.symmetric_difference(tags, tracked_tags).alias("either_only"),
        arrays.is_subset(tags, tracked_tags).alias("is_subset"),
    )


@job
def hashtag_collection_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply list, set and map operations to each post's hashtags: replace, delete, pop, repeat and set a default."""
    extra_tags = [FEATURE_TAG, "screen"]
    return _read_post_hashtags(spark, data_dir).select(
        "post_id",
        arrays.set_at("tags", 2, "new").alias("replaced"),
        arrays.delete_at("tags", 5).alias("deleted"),
        arrays.at("tags", -1).alias("popped"),
        arrays.delete_at("tags").alias("remaining"),
        F.concat(arrays.repeated("tags", 4), F.lit(extra_tags)).alias("repeated"),
        F.sort_array(
            arrays.set_discard(arrays.set_add("tags", "new", *extra_tags), PRODUCT_TAG)
        ).alias("tag_set"),
        maps.put_if_absent(maps.from_keys("tags", 10), FEATURE_TAG, 0).alias(
            "defaults"
        ),
        F.repeat(F.lit("#"), F.size("tags")).alias("bar"),
    )


@job
def author_hashtag_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map of each author's first-week hashtag counts and update it with the counts from later posts."""
    is_new = F.col("created_at") >= F.lit(SECOND_WEEK).cast("timestamp_ntz")
    author_tags = read_latest_posts(spark, data_dir).select(
        "author_id", is_new.alias("is_new"), F.explode_outer("hashtags").alias("tag")
    )
    entry = F.when(F.col("tag").isNotNull(), F.struct("tag", "count"))
    old, new = (
        F.map_from_entries(F.collect_list(F.when(F.col("is_new") == flag, entry)))
        for flag in (False, True)
    )
    author_maps = (
        author_tags.groupBy("author_id", "is_new", "tag")
        .count()
        .groupBy("author_id")
        .agg(old.alias("old"), new.alias("new"))
    )

    updated = F.map_from_entries("entries")
    entries = maps.sorted_entries(maps.delete(maps.update("old", "new"), PRODUCT_TAG))
    return author_maps.withColumn("entries", entries).select(
        "author_id",
        updated.alias("updated"),
        F.col("entries.key").alias("tag_keys"),
        F.col("entries.value").alias("tag_values"),
        maps.get(updated, FEATURE_TAG, default=0).alias("camera_uses"),
        maps.equal("old", "new").alias("unchanged"),
    )


@job
def hashtag_term_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashtag-term weights by multiplying the hashtag-author matrix by the author-term matrix."""
    posts = repartition_small_scan(
        materialize(
            read_latest_posts(spark, data_dir).select("author_id", "hashtags", "text")
        )
    )
    hashtag_authors = posts.select(F.explode("hashtags"), "author_id", F.lit(1))
    author_terms = posts.select("author_id", F.explode(terms("text")), F.lit(1))
    return matmul(hashtag_authors, author_terms).toDF("hashtag", "term", "weight")
