"""Parquet landing tables containing typed but uncleaned data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmill import schemas


@dataclass(frozen=True)
class Landing:
    """A directory with one `<table>.parquet` file or subdirectory per table, read on demand."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, columns: schemas.ColumnTypes) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(columns))
        return reader.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def ratings(self) -> DataFrame:
        """Raw ratings, with the ingestion date in `load_date`."""
        return self._read("ratings", schemas.LOADED_RATING)

    @property
    def movies(self) -> DataFrame:
        """Movie IDs and titles."""
        return self._read("movies", schemas.MOVIE)

    @property
    def movie_genres(self) -> DataFrame:
        """One row per movie and genre."""
        return self._read("movie_genres", schemas.MOVIE_GENRE)

    @property
    def user_profiles(self) -> DataFrame:
        """Initial user profiles, before any updates."""
        return self._read("user_profiles", schemas.USER)

    @property
    def star(self) -> schemas.StarSchema:
        """Ratings, movies, user profiles and movie genres as a star schema."""
        return schemas.StarSchema(
            self.ratings, self.movies, self.user_profiles, self.movie_genres
        )

    @property
    def user_updates(self) -> DataFrame:
        """Full-row profile updates, each effective from its `ts`."""
        return self._read("user_updates", schemas.USER_UPDATE)

    @property
    def cell_puts(self) -> DataFrame:
        """The log of writes to a wide-column store."""
        return self._read("cell_puts", schemas.CELL_PUT)

    @property
    def rating_lines(self) -> DataFrame:
        """The archived lines of the ratings export, each with its delivery number."""
        return self._read(
            "rating_lines", {"line_no": "bigint", "delivery": "int", "line": "string"}
        )

    @property
    def movie_lines(self) -> DataFrame:
        """The archived lines of the movie export, as undecoded bytes."""
        return self._read("movie_lines", {"line_no": "bigint", "line": "binary"})

    @property
    def user_lines(self) -> DataFrame:
        """The archived lines of the user export."""
        return self._read("user_lines", {"line_no": "bigint", "line": "string"})
