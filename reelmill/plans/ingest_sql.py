"""DuckDB reference queries for the jobs in `ingest`."""

from reelmill.plans.common_sql import WITH_EXPORT

INGEST_RATINGS = f"{WITH_EXPORT} SELECT * FROM parsed_ratings"

INGEST_MOVIES = f"{WITH_EXPORT} SELECT movie_id, title FROM parsed_movies"

INGEST_USERS = f"{WITH_EXPORT} SELECT * FROM parsed_users"

EXPLODE_GENRE_FLAGS = f"{WITH_EXPORT} SELECT * FROM parsed_genres"

QUARANTINE_MALFORMED_LINES = f"""{WITH_EXPORT},
checked AS (
    SELECT 'rating_lines' AS source, line_no, line, f, 4 AS required,
           CASE WHEN user_id IS NULL THEN 'bad_user_id' WHEN movie_id IS NULL THEN 'bad_movie_id'
                WHEN rating IS NULL THEN 'bad_rating' WHEN ts IS NULL THEN 'bad_ts' END AS bad
    FROM typed_ratings
    UNION ALL
    SELECT 'movie_lines', line_no, line, f, 2, CASE WHEN movie_id IS NULL THEN 'bad_movie_id' END
    FROM typed_movies
    UNION ALL
    SELECT 'user_lines', line_no, line, f, 5,
           CASE WHEN user_id IS NULL THEN 'bad_user_id' WHEN age IS NULL THEN 'bad_age' END
    FROM typed_users
)
SELECT source, line_no,
       CASE WHEN line = '' THEN 'empty' WHEN len(f) < required THEN 'too_few_fields' ELSE bad END
           AS reason,
       CAST(len(f) AS INT) AS field_count
FROM checked WHERE reason IS NOT NULL
"""

TITLE_ENCODING_AUDIT = rf"""{WITH_EXPORT},
readings AS (
    SELECT line_no, title AS latin1_title, try(decode(unhex(array_to_string(
        [printf('%02x', ord(letter)) FOR letter IN regexp_extract_all(title, '(?s).')], ''
    )))) AS utf8_title
    FROM typed_movies WHERE regexp_matches(title, '[^\x00-\x7F]')
)
SELECT line_no, if(utf8_title IS NULL, 'ISO-8859-1', 'UTF-8') AS encoding,
       coalesce(utf8_title, latin1_title) AS title, latin1_title
FROM readings
"""

STAGE_ROW_COUNTS = WITH_EXPORT + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {raw_table}) AS raw_lines,
           (SELECT count(*) FROM {parsed_table}) AS parsed_rows,
           (SELECT count(*) FROM {clean_table}) AS clean_rows"""
    for dataset, raw_table, parsed_table, clean_table in (
        ("ratings", "rating_lines", "parsed_ratings", "counted"),
        ("movies", "movie_lines", "parsed_movies", "titles"),
        ("users", "user_lines", "parsed_users", "users"),
        ("movie_genres", "movie_lines", "parsed_genres", "genres"),
    )
)
