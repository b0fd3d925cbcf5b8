"""Explicit input schemas. The library never infers a schema from data."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

ColumnTypes = dict[str, str]
"""Ordered mapping of column names to Spark SQL types."""

RATING: ColumnTypes = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
}
LOADED_RATING: ColumnTypes = {**RATING, "load_date": "date"}
MOVIE: ColumnTypes = {"movie_id": "bigint", "title": "string"}
MOVIE_GENRE: ColumnTypes = {**MOVIE, "genre": "string"}
USER: ColumnTypes = {
    "user_id": "bigint",
    "age": "bigint",
    "gender": "string",
    "occupation": "string",
    "zip": "string",
}
USER_UPDATE: ColumnTypes = {"update_id": "bigint", **USER, "ts": "bigint"}
CELL: ColumnTypes = {
    "row_key": "string",
    "col_family": "string",
    "qualifier": "string",
    "cell_value": "string",
}
CELL_PUT: ColumnTypes = {
    "put_id": "bigint",
    "cell_table": "string",
    **CELL,
    "ts": "bigint",
}

# The genre labels, in the order of their flags on a movie line.
GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
UNKNOWN_GENRE = GENRES[0]
FIRST_GENRE_FIELD = 5

MIN_RATING_VALUE = 1.0
MAX_RATING_VALUE = 5.0
LIKE_THRESHOLD = 4.0
"""Minimum rating that counts as a like."""
ACTIVE_USER_MIN_RATINGS = 50
"""Minimum number of ratings for a user to count as active."""


class StarSchema(NamedTuple):
    """The ratings fact table and its movie, user and genre dimensions."""

    ratings: DataFrame
    movies: DataFrame
    users: DataFrame
    movie_genres: DataFrame


STAR_SCHEMA_KEYS = {
    "ratings": tuple(RATING),
    "movies": ("movie_id",),
    "users": ("user_id",),
    "movie_genres": ("movie_id", "genre"),
}
"""Unique key columns of each star schema table after cleaning."""


@dataclass(frozen=True)
class LineFormat:
    """A headerless, unquoted text record: its required leading fields and their separator."""

    fields: ColumnTypes
    separator: str
    encoding: str = "UTF-8"


RATING_LINE = LineFormat(RATING, "\t")
MOVIE_LINE = LineFormat(MOVIE, "|", encoding="ISO-8859-1")
USER_LINE = LineFormat(USER, "|")


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string for Spark readers and `CREATE TABLE`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
