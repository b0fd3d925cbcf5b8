"""Tests that stages holding ratings in memory scale task count, not task size, with the input."""

import pytest
from pyspark.sql import functions as F

from reelmill import session
from reelmill.operators.cleaning import get_latest_ratings, valid_ratings
from reelmill.operators.genres import genre_counts
from reelmill.operators.joins import lookup_join
from reelmill.schemas import StarSchema
from reelmill.views import run_sql
from reelmill.workspace import materialize


@pytest.fixture
def ratings(spark, no_broadcasts):
    """Yield two copies of each rating, stored in files large enough for two tasks per core."""
    num_cores = spark.sparkContext.defaultParallelism
    padding = F.transform(
        F.sequence(F.lit(1), F.lit(128)), lambda n: F.xxhash64("id", n)
    )
    df = spark.range(
        num_cores * session.BYTES_PER_TASK // 2048 * 3 // 2 * 2
    ).selectExpr(
        "id",
        "1 + id DIV 8 user_id",
        "1 + id DIV 2 % 50 movie_id",
        "3D rating",
        "id DIV 2 ts",
    )
    materialized_df = materialize(df.withColumn("noise", padding), "ratings")
    with session.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield materialized_df


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def assert_balanced_partitions(df, expected_count):
    sizes = count_rows_per_partition(df)
    assert sum(sizes) == expected_count
    assert max(sizes) < expected_count / df.sparkSession.sparkContext.defaultParallelism


def test_deduplication_and_lookup_join_scale_partitions_with_input(spark, ratings):
    rating_count = ratings.count()
    users_df = spark.range(rating_count).toDF("user_id")
    assert_balanced_partitions(valid_ratings(ratings), rating_count // 2)
    assert_balanced_partitions(
        lookup_join(ratings.drop("noise"), users_df, "user_id", "left_semi"),
        rating_count,
    )


def test_genre_counts_scales_partitions_with_input(spark, ratings):
    genres_df = spark.range(1, 51).selectExpr("id movie_id", "'Drama' genre")
    user_count = ratings.select("user_id").distinct().count()
    assert_balanced_partitions(
        genre_counts(ratings.drop("noise"), genres_df), user_count
    )


def test_get_latest_ratings_scales_partitions_with_input(spark, ratings):
    assert_balanced_partitions(get_latest_ratings(ratings), ratings.count() // 2)


def test_sql_group_by_genre_and_user_scales_partitions_with_input(spark, ratings):
    genres_df = spark.range(1, 51).selectExpr(
        "id movie_id", "explode(array('Drama', 'War')) genre"
    )
    users_df = ratings.select("user_id").distinct()
    star_schema = StarSchema(
        ratings.drop("noise"),
        genres_df.select("movie_id").distinct(),
        users_df,
        genres_df,
    )
    genre_users_df = run_sql(
        star_schema, "SELECT genre, user_id FROM genre_ratings GROUP BY genre, user_id"
    )
    assert_balanced_partitions(genre_users_df, 2 * users_df.count())
