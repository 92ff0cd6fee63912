"""DuckDB reference SQL for the final results of the streaming and incremental queries."""

from halfstar.queries.ingestion_sql import INGEST_RATING_LINES
from halfstar.queries.inputs_sql import (
    INPUT_CTES,
    MODEL_CTES,
    PROFILE_AGGREGATES,
    predictions_sql,
)

_SCORED_FEED_CTES = f"{MODEL_CTES}, scored AS ({predictions_sql('feed', 'rates')})"
_IS_LATEST = "row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1"

STREAM_INGEST_RATING_LINES = f"""
SELECT file_name, count(rating) AS n_accepted, count(*) - count(rating) AS n_rejected,
       coalesce(sum(rating), 0) AS rating_sum, max(ts) AS max_ts
FROM rating_lines LEFT JOIN ({INGEST_RATING_LINES}) USING (line_id) GROUP BY 1
"""

STREAM_WEEKLY_RATING = f"""
WITH {INPUT_CTES} SELECT week, count(*) AS n, avg(rating) AS avg_rating FROM feed GROUP BY 1
"""

STREAM_ITEM_PROFILE = f"""
WITH {INPUT_CTES}
SELECT item_id, title, genres, release_year, {PROFILE_AGGREGATES}
FROM feed LEFT JOIN catalog USING (item_id) GROUP BY ALL
"""

STREAM_SCORE_FEED = f"""
WITH {_SCORED_FEED_CTES} SELECT event_id, user_id, item_id, rating, ts, prediction FROM scored
"""

STREAM_ERROR_MONITOR = f"""
WITH {_SCORED_FEED_CTES}
SELECT floor(epoch_us(received_at) / 86400e6)::BIGINT * 86400 AS received_day,
       count(prediction) AS n_scored, count(*) - count(prediction) AS n_unscored,
       avg(prediction - rating) AS error, sqrt(avg(pow(prediction - rating, 2))) AS rmse
FROM scored GROUP BY 1
"""

MERGE_RATING_FEED = f"""
WITH {INPUT_CTES},
before AS (SELECT * FROM history QUALIFY {_IS_LATEST}),
merged AS (SELECT * FROM (FROM history UNION ALL BY NAME FROM feed) QUALIFY {_IS_LATEST})
SELECT user_id, item_id, merged.rating, merged.ts,
       CASE WHEN before.ts IS NULL THEN 'inserted'
            WHEN before.ts <> merged.ts OR before.rating <> merged.rating THEN 'updated'
            ELSE 'kept' END AS outcome
FROM merged LEFT JOIN before USING (user_id, item_id)
"""

REFRESH_BIASES = f"""
WITH {INPUT_CTES},
together AS (
    SELECT *, avg(rating) OVER () AS mu FROM (
        FROM history UNION ALL BY NAME
        FROM feed ANTI JOIN history USING (user_id, item_id, rating, ts)
    )
),
movie_side AS (
    SELECT 'item' AS side, item_id AS id, count(*) AS n, count(event_id) AS n_new, mu,
           sum(rating - mu) / (count(*) + 3.75) AS bias
    FROM together GROUP BY item_id, mu
)
FROM movie_side
UNION ALL
SELECT 'user', user_id, count(*), count(event_id), together.mu,
       sum(rating - together.mu - bias) / (count(*) + 3.75)
FROM together JOIN movie_side ON item_id = id GROUP BY user_id, together.mu
"""
