"""DuckDB reference SQL for the ingestion queries."""

from halfstar.queries.inputs_sql import INPUT_CTES, RATING_SCALE, catalog_sql

_VALIDATED_LINE_CTES = rf"""
cut AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(line, '::')] AS fields FROM rating_lines
),
judged AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN len(fields) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'user_id'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,18}}') THEN 'item_id'
        WHEN NOT regexp_full_match(fields[3], '[0-9]+(\.[0-9]0*)?')
             OR try_cast(fields[3] AS DOUBLE) NOT IN {RATING_SCALE} THEN 'rating'
        WHEN NOT regexp_full_match(fields[4], '[0-9]{{1,10}}') THEN 'ts'
    END AS reason
    FROM cut
)"""

INGEST_RATING_LINES = f"""
WITH {_VALIDATED_LINE_CTES}
SELECT line_id, fields[1]::BIGINT AS user_id, fields[2]::BIGINT AS item_id,
       fields[3]::DOUBLE AS rating, fields[4]::BIGINT AS ts
FROM judged WHERE reason IS NULL
"""

RATING_LINE_REJECTS = f"""
WITH {_VALIDATED_LINE_CTES}
SELECT line_id, file_name, line, reason FROM judged WHERE reason IS NOT NULL
"""

INGEST_MOVIE_LINES = """
SELECT try_cast(trim(pieces[1], ' ') AS BIGINT) AS item_id, coalesce(pieces[2], '') AS title,
       coalesce(array_to_string(pieces[3:], '::'), '') AS genres, line_id
FROM (SELECT line_id, string_split(line, '::') AS pieces FROM movie_lines)
WHERE regexp_full_match(trim(pieces[1], ' '), '[0-9]{1,18}')
QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
"""

PARSE_RELEASE_YEAR = catalog_sql("movies")

ENRICH_RATINGS = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, rating, ts, to_timestamp(ts) AS rated_at,
       title, genres, release_year
FROM detailed
"""
