"""DuckDB SQL reference implementations of the exploration queries.

SQL has no Student's t quantile function, so for queries with a confidence band only the underlying
data points are provided (the ``_POINTS`` queries).
"""

from halfstar.queries.inputs_sql import INPUT_CTES, PROFILE_AGGREGATES

_MOVIE_CTES = f"""{INPUT_CTES},
movie_means AS (
    SELECT * FROM (SELECT item_id, title, avg(rating) AS rating FROM detailed GROUP BY 1, 2)
    JOIN (SELECT * RENAME (n AS n_ratings) FROM rates) USING (item_id)
)"""

_BOXPLOT_CTES = f"""{_MOVIE_CTES},
boxes AS (
    SELECT *, sqrt(n_ratings) AS root,
           quantile_cont(sqrt(n_ratings), [0.25, 0.5, 0.75]) OVER (PARTITION BY release_year) AS q
    FROM movie_means WHERE release_year IS NOT NULL
),
placed AS (
    SELECT *, CASE WHEN root > q[3] + 1.5 * (q[3] - q[1]) + 1e-9 THEN 'above'
                   WHEN root < q[1] - 1.5 * (q[3] - q[1]) - 1e-9 THEN 'below'
                   ELSE 'inside' END AS place
    FROM boxes
)"""


def _intervals_sql(key: str) -> str:
    return f"""
SELECT {key}, n, avg_rating, avg_rating - 2 * se AS lo, avg_rating + 2 * se AS hi,
       mu BETWEEN lo AND hi AS included, row_number() OVER (ORDER BY avg_rating, {key}) AS position
FROM (SELECT {key}, {PROFILE_AGGREGATES} FROM history GROUP BY 1), overall"""


def _directions_sql(side: str) -> str:
    return f"""
SELECT '{side}' AS side, count(*) AS n_ids,
       count(*) FILTER (avg_rating < mu) AS n_below, count(*) FILTER (avg_rating > mu) AS n_above,
       count(*) FILTER (hi < mu) AS n_clearly_below, count(*) FILTER (lo > mu) AS n_clearly_above,
       count(*) FILTER (n = 1) AS n_no_interval
FROM ({_intervals_sql(f"{side}_id")}), overall"""


EXPLORE_RATINGS = f"""
WITH {_MOVIE_CTES}
SELECT effect, level, {PROFILE_AGGREGATES} FROM (
    SELECT 'overall' AS effect, 'all' AS level, rating FROM history
    UNION ALL SELECT 'item', item_id::VARCHAR, rating FROM history
    UNION ALL SELECT 'user', user_id::VARCHAR, rating FROM history
    UNION ALL SELECT 'week', week::VARCHAR, rating FROM history
    UNION ALL SELECT 'genres', genres, rating FROM detailed
    UNION ALL SELECT 'popularity_rate', popularity_rate::VARCHAR, rating FROM movie_means
    UNION ALL SELECT 'count_bucket', (round_even(n_ratings / 1000, 0)::BIGINT * 1000)::VARCHAR,
                     rating FROM movie_means
) GROUP BY 1, 2
"""

DATASET_SUMMARY = f"""
WITH {INPUT_CTES}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, avg(rating) AS mu,
       count(DISTINCT [genres]) AS n_genre_combinations,
       min(first_year) AS first_year, min(max_year) AS max_year,
       min(release_year) AS min_release_year, max(release_year) AS max_release_year
FROM detailed, overall
"""

DATASET_PREVIEW = f"""
WITH {INPUT_CTES}
SELECT row_number() OVER (ORDER BY user_id, item_id, ts, rating)::INTEGER AS position,
       user_id, item_id, rating, ts, title, genres, release_year
FROM detailed QUALIFY position <= 3
"""

ITEM_PROFILE = f"""
WITH {INPUT_CTES} SELECT item_id, title, genres, release_year, {PROFILE_AGGREGATES} FROM detailed GROUP BY ALL
"""

USER_PROFILE = (
    f"WITH {INPUT_CTES} SELECT user_id, {PROFILE_AGGREGATES} FROM history GROUP BY 1"
)

RATINGS_WITH_GROUP_STATS = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, rating, ts,
       count(*) OVER movie AS item_n, avg(rating) OVER movie AS item_avg,
       stddev_samp(rating) OVER movie / sqrt(item_n) AS item_se,
       count(*) OVER rater AS user_n, avg(rating) OVER rater AS user_avg,
       stddev_samp(rating) OVER rater / sqrt(user_n) AS user_se
FROM history WINDOW movie AS (PARTITION BY item_id), rater AS (PARTITION BY user_id)
"""

ITEM_EFFECT_INTERVALS = f"WITH {INPUT_CTES} {_intervals_sql('item_id')}"

USER_EFFECT_INTERVALS = f"WITH {INPUT_CTES} {_intervals_sql('user_id')}"

EFFECT_DIRECTION_SUMMARY = (
    f"WITH {INPUT_CTES} {_directions_sql('item')} UNION ALL {_directions_sql('user')}"
)

WEEKLY_RATING = f"""
WITH {INPUT_CTES} SELECT week, count(*) AS n, avg(rating) AS avg_rating FROM history GROUP BY 1
"""

RATING_BY_COUNT_BUCKET_POINTS = f"""
WITH {_MOVIE_CTES}
SELECT width, round_even(n_ratings / width, 0)::BIGINT * width AS bucket, {PROFILE_AGGREGATES}
FROM movie_means, (VALUES (1000), (10)) widths(width) GROUP BY 1, 2
"""

COUNT_SPREAD_BY_YEAR = f"""
WITH {_BOXPLOT_CTES}
SELECT release_year, count(*) AS n_items,
       pow(min(q[1]), 2) AS q1, pow(min(q[2]), 2) AS median, pow(min(q[3]), 2) AS q3,
       (min(n_ratings) FILTER (place = 'inside'))::DOUBLE AS whisker_lo,
       (max(n_ratings) FILTER (place = 'inside'))::DOUBLE AS whisker_hi,
       count(*) FILTER (place <> 'inside') AS n_outliers,
       release_year = min(first_year) AS is_first_rating_year
FROM placed, overall GROUP BY 1
"""

COUNT_OUTLIER_MOVIES = f"""
WITH {_BOXPLOT_CTES} SELECT item_id, title, release_year, n_ratings AS n, place FROM placed
"""

POPULARITY_RATE = f"WITH {INPUT_CTES} SELECT * FROM rates"

RATING_BY_POPULARITY_POINTS = f"""
WITH {_MOVIE_CTES}
SELECT popularity_rate, count(*) AS n_items, avg(rating) AS avg_rating
FROM movie_means WHERE popularity_rate IS NOT NULL GROUP BY 1
"""

GENRE_COVERAGE = f"""
WITH {INPUT_CTES}
SELECT min_n::BIGINT AS min_n, count(n) AS n_genres,
       coalesce(sum(n) / (SELECT count(*) FROM history), 0) AS share
FROM (VALUES (100000), (10000), (1000), (100)) thresholds(min_n)
LEFT JOIN (SELECT count(*) AS n FROM detailed GROUP BY genres) ON n >= min_n
GROUP BY 1
"""

GENRE_PROFILE = f"""
WITH {INPUT_CTES}
SELECT *, avg_rating - 2 * se AS lo, avg_rating + 2 * se AS hi, n >= 100000 AS frequent,
       row_number() OVER (ORDER BY avg_rating, genres NULLS LAST) AS position
FROM (SELECT genres, {PROFILE_AGGREGATES} FROM detailed GROUP BY 1)
"""

EXACT_AUDIENCE_BY_GENRE = f"""
WITH {INPUT_CTES}
SELECT genres, count(*) AS n, count(DISTINCT user_id) AS users FROM detailed GROUP BY 1
"""
