"""DuckDB reference SQL for the scoring queries."""

from halfstar.queries.inputs_sql import (
    INPUT_CTES,
    MODEL_CTES,
    clamp_sql,
    predictions_sql,
)

_SCORED_CTES = f"""{MODEL_CTES},
scored AS ({predictions_sql("held_back", "held_back_rates")}),
errors AS (
    SELECT *, prediction - rating AS error FROM scored LEFT JOIN catalog USING (item_id)
    WHERE prediction IS NOT NULL
)"""
_ERROR_AGGREGATES = "count(*) AS n, avg(error) AS error"
_RMSE = "sqrt(avg(error * error)) AS rmse"
_UNCORRECTED_PREDICTION = "mu + item_bias + user_bias + time_effect"
_VARIANTS = {
    "mean": "mu",
    "item": "mu + item_bias",
    "item_user": "mu + item_bias + user_bias",
    "no_correction": _UNCORRECTED_PREDICTION,
    "full": f"{_UNCORRECTED_PREDICTION} - correction",
    "training_rate": f"{_UNCORRECTED_PREDICTION} - coalesce(intercept + slope * rates.popularity_rate, 0)",
}

SCORE_HOLDOUT = f"WITH {_SCORED_CTES} SELECT * EXCLUDE (mu) FROM scored"

EVALUATE_PREDICTIONS = f"""
WITH {_SCORED_CTES}
SELECT dimension, level, {_ERROR_AGGREGATES}, {_RMSE} FROM (
    SELECT 'overall' AS dimension, 'all' AS level, error FROM errors
    UNION ALL SELECT 'week', week::VARCHAR, error FROM errors
    UNION ALL SELECT 'popularity_rate', popularity_rate::VARCHAR, error FROM errors
    UNION ALL SELECT 'release_year', release_year::VARCHAR, error FROM errors
    UNION ALL SELECT 'genres', genres, error FROM errors
) GROUP BY 1, 2
"""

SCORING_FEATURES = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, rating, ts, mu, week, popularity_rate
FROM held_back JOIN held_back_rates USING (item_id), overall
"""

HOLDOUT_RMSE = f"""
WITH {_SCORED_CTES}
SELECT count(prediction) AS n_scored, count(*) - count(prediction) AS n_unscored,
       sqrt(avg(pow(prediction - rating, 2))) AS rmse
FROM scored
"""

ABLATION_RMSE = f"WITH {_SCORED_CTES}" + " UNION ALL ".join(f"""
SELECT '{name}' AS variant, count(*) AS n, sqrt(avg(pow({clamp_sql(expr)} - rating, 2))) AS rmse
FROM errors JOIN rates USING (item_id), line""" for name, expr in _VARIANTS.items())

CORRECTION_SIGNIFICANCE = f"""
WITH {_SCORED_CTES},
savings AS (
    SELECT user_id, pow({clamp_sql(_UNCORRECTED_PREDICTION)} - rating, 2) - error * error AS saved FROM errors
),
users AS (
    SELECT count(*) AS n_rows, min(mean) AS mean, sum(saved - mean) AS excess
    FROM savings, (SELECT avg(saved) AS mean FROM savings) GROUP BY user_id
)
SELECT coalesce(sum(n_rows), 0)::BIGINT AS n, count(*) AS n_users, min(mean) AS gain,
       sqrt(sum(excess * excess) * n_users / nullif(n_users - 1, 0)) / n AS se,
       abs(gain) > 2 * se AS is_clear
FROM users
"""

PREDICTION_ERRORS = f"""
WITH {_SCORED_CTES} SELECT item_id, user_id, title, genres, release_year, error, ts FROM errors
"""

ERROR_BY_WEEK_POINTS = (
    f"WITH {_SCORED_CTES} SELECT week, {_ERROR_AGGREGATES} FROM errors GROUP BY 1"
)

ERROR_BY_POPULARITY_POINTS = f"""
WITH {_SCORED_CTES}
SELECT popularity_rate, {_ERROR_AGGREGATES} FROM errors WHERE popularity_rate IS NOT NULL GROUP BY 1
"""

ERROR_BY_RELEASE_YEAR = f"WITH {_SCORED_CTES} SELECT release_year, {_ERROR_AGGREGATES} FROM errors GROUP BY 1"

ERROR_BY_GENRE = f"""
WITH {_SCORED_CTES}
SELECT *, row_number() OVER (ORDER BY round(error, 9) DESC, genres NULLS LAST) AS position
FROM (SELECT genres, {_ERROR_AGGREGATES} FROM errors GROUP BY 1)
"""

RARE_GENRE_ERROR = f"WITH {_SCORED_CTES} SELECT genres, {_ERROR_AGGREGATES} FROM errors GROUP BY 1 HAVING n <= 100"

ERROR_BY_TRAINING_SUPPORT = f"""
WITH {_SCORED_CTES}
SELECT side, pow(2, floor(log2(trained_on)))::BIGINT AS support, {_ERROR_AGGREGATES}, {_RMSE} FROM (
    SELECT 'item' AS side, n AS trained_on, error FROM errors JOIN item_bias USING (item_id)
    UNION ALL SELECT 'user', n, error FROM errors JOIN user_bias USING (user_id)
) GROUP BY 1, 2
"""
