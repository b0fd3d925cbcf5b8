"""Movie affinity jobs: nearest neighbours, association rules, clusters and graph-based scores."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import propagation, similarity
from reelmill.operators.cleaning import (
    clean_genres,
    get_latest_ratings,
    likes,
    get_rated_pairs,
    filter_valid_profiles,
    valid_ratings,
)
from reelmill.operators.communities import TOLERANCE, detect_movie_communities
from reelmill.operators.rules import mine_association_rules
from reelmill.operators.suggestions import favourite_genre_suggestions
from reelmill.operators.users import UNDER_20
from reelmill.sources.landing import Landing


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of user ratings."""
    return similarity.nearest_movies(
        get_latest_ratings(Landing(spark, data_dir).ratings)
    )


def co_rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies, such as series, linked by high rater overlap."""
    return similarity.movie_families(get_rated_pairs(Landing(spark, data_dir).ratings))


def movie_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    resolution: float = 4.0,
    tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect communities of frequently co-rated movies at a finer granularity than genres."""
    return detect_movie_communities(
        get_rated_pairs(Landing(spark, data_dir).ratings), resolution, tolerance
    )


def liked_movie_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules: "users who like these one or two movies also like that one"."""
    return mine_association_rules(likes(Landing(spark, data_dir).ratings))


def recommend_in_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five movies each active user has not rated in their favourite genre."""
    landing = Landing(spark, data_dir)
    return favourite_genre_suggestions(
        valid_ratings(landing.ratings), clean_genres(landing.movie_genres)
    )


def bias_adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each movie's mean rating for user bias."""
    return propagation.bias_adjusted_means(
        get_latest_ratings(Landing(spark, data_dir).ratings)
    )


def reputation_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute manipulation-resistant movie means by down-weighting users far from the consensus."""
    return propagation.reputation_weighted_means(
        get_latest_ratings(Landing(spark, data_dir).ratings)
    )


def movie_walk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score liked movies by personalised PageRank on the likes graph, seeded by users under 20."""
    landing = Landing(spark, data_dir)
    seed_users = UNDER_20.members(filter_valid_profiles(landing.user_profiles))
    return propagation.walk_scores(likes(landing.ratings), seed_users)
