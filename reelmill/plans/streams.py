"""Run the streaming jobs by replaying the landing tables in arrival order.

To stream from a live directory instead, call `start` on the job or use `reelmill stream`.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.cleaning import clean_genres, clean_movies, clean_users
from reelmill.operators.parsing import parse
from reelmill.schemas import MOVIE_LINE, USER_LINE
from reelmill.session import run_concurrently
from reelmill.sources.landing import Landing
from reelmill.streaming.activity import DailyRatings, RatingSessions
from reelmill.streaming.ingest import RatingIngest
from reelmill.streaming.job import StreamJob
from reelmill.streaming.movies import Leaderboard, MovieAverages
from reelmill.streaming.replay import replay
from reelmill.streaming.users import CohortMembers, FavouriteGenres
from reelmill.workspace import materialize


def _materialise_dimensions(*dimensions: DataFrame) -> list[DataFrame]:
    """Materialise the dimension tables once to avoid cleaning them in every micro-batch."""
    spark = dimensions[0].sparkSession
    return run_concurrently(spark, lambda df: materialize(df, "dimension"), dimensions)


def _load_user_and_movie_dimensions(landing: Landing) -> list[DataFrame]:
    return _materialise_dimensions(
        clean_users(landing.user_profiles), clean_movies(landing.movies)
    )


def _create_rating_ingest_job(landing: Landing, location: str | None) -> StreamJob:
    users = clean_users(parse(landing.user_lines, USER_LINE))
    movies = clean_movies(parse(landing.movie_lines, MOVIE_LINE))
    return RatingIngest(
        landing.spark, location, *_materialise_dimensions(users, movies)
    )


def _create_movie_averages_job(landing: Landing, location: str | None) -> StreamJob:
    return MovieAverages(
        landing.spark, location, *_load_user_and_movie_dimensions(landing)
    )


def _create_leaderboard_job(landing: Landing, location: str | None) -> StreamJob:
    return Leaderboard(
        landing.spark, location, *_load_user_and_movie_dimensions(landing)
    )


def _create_favourite_genres_job(landing: Landing, location: str | None) -> StreamJob:
    dimensions = _materialise_dimensions(
        clean_users(landing.user_profiles),
        clean_movies(landing.movies),
        clean_genres(landing.movie_genres),
    )
    return FavouriteGenres(landing.spark, location, *dimensions)


def _create_cohort_members_job(landing: Landing, location: str | None) -> StreamJob:
    return CohortMembers(landing.spark, location, clean_users(landing.user_profiles))


STREAM_JOBS = {
    RatingIngest.name: _create_rating_ingest_job,
    MovieAverages.name: _create_movie_averages_job,
    Leaderboard.name: _create_leaderboard_job,
    FavouriteGenres.name: _create_favourite_genres_job,
    CohortMembers.name: _create_cohort_members_job,
    DailyRatings.name: lambda landing, location: DailyRatings(landing.spark, location),
    RatingSessions.name: lambda landing, location: RatingSessions(
        landing.spark, location
    ),
}
"""Job factories by name. Each takes a landing zone for static inputs and an output location."""


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest rating files into a clean, deduplicated table and quarantine invalid lines."""
    landing = Landing(spark, data_dir)
    return replay(
        _create_rating_ingest_job(landing, output_dir), landing.rating_lines, "delivery"
    )


def stream_movie_averages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update each movie's stored average and rating count as ratings arrive."""
    landing = Landing(spark, data_dir)
    return replay(
        _create_movie_averages_job(landing, output_dir), landing.ratings, "load_date"
    )


def stream_top_ten_movies(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a top-ten leaderboard in which movies move up or down as ratings arrive."""
    landing = Landing(spark, data_dir)
    return replay(
        _create_leaderboard_job(landing, output_dir), landing.ratings, "load_date"
    )


def stream_favourite_genres(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update each active user's favourite genre, adding users as they reach 50 ratings."""
    landing = Landing(spark, data_dir)
    return replay(
        _create_favourite_genres_job(landing, output_dir), landing.ratings, "load_date"
    )


def stream_user_cohorts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply streamed profile updates to both cohorts, removing users who no longer qualify."""
    landing = Landing(spark, data_dir)
    return replay(
        _create_cohort_members_job(landing, output_dir),
        landing.user_updates,
        "update_id",
    )


def stream_daily_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute daily rating counts and averages, counting ratings over a week late separately."""
    return replay(
        DailyRatings(spark, output_dir), Landing(spark, data_dir).ratings, "load_date"
    )


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Group each user's ratings into sessions, merging sessions bridged by a late rating."""
    return replay(
        RatingSessions(spark, output_dir), Landing(spark, data_dir).ratings, "load_date"
    )
