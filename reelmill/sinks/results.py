"""Result table definitions."""

from reelmill.operators.cells import CELL_KEY, DEFAULT_FAMILY
from reelmill.operators.users import SCIENTISTS, UNDER_20, Cohort
from reelmill.schemas import CELL, MOVIE, USER
from reelmill.sinks.spec import TableSpec

_STATISTICS_COLUMNS = {"avg_rating": "double", "rating_count": "int"}
_FAVOURITE_GENRE_COLUMNS = {
    "total_ratings": "int",
    "favourite_genre": "string",
    "genre_count": "int",
}


def cohort_table(cohort: Cohort) -> TableSpec:
    """Return the spec for a cohort's user profile table, named after the cohort."""
    return TableSpec(cohort.name, USER, key=("user_id",))


def cell_table(name: str, column_family: str = DEFAULT_FAMILY) -> TableSpec:
    """Return the spec for a wide-column table with one column family."""
    return TableSpec(
        name, CELL, key=CELL_KEY, properties={"column_families": column_family}
    )


AVERAGE_MOVIE_RATINGS = TableSpec(
    "average_movie_ratings", MOVIE | _STATISTICS_COLUMNS, key=("movie_id",)
)
TOP_TEN_MOVIES = TableSpec(
    "top_ten_movies", {"rank": "int"} | MOVIE | _STATISTICS_COLUMNS, key=("rank",)
)
USER_FAVOURITE_GENRES = TableSpec(
    "user_favourite_genres", USER | _FAVOURITE_GENRE_COLUMNS, key=("user_id",)
)
USERS_UNDER_20 = cohort_table(UNDER_20)
SCIENTISTS_30_40 = cohort_table(SCIENTISTS)

TOP_MOVIE_CELLS = cell_table("top_movie_cells")
FAVOURITE_GENRE_CELLS = cell_table("favourite_genre_cells")

USER_PROFILES = TableSpec("user_profiles", USER, key=("user_id",))
NARROW_USER_PROFILES = TableSpec(
    "user_profiles_32", USER | {"user_id": "int", "age": "int"}, key=("user_id",)
)
MOVIE_STATISTICS = TableSpec(
    "movie_statistics", {"movie_id": "bigint"} | _STATISTICS_COLUMNS, key=("movie_id",)
)
FAVOURITE_GENRES = TableSpec(
    "favourite_genres",
    {"user_id": "bigint"} | _FAVOURITE_GENRE_COLUMNS,
    key=("user_id",),
)
