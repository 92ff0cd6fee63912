"""Shared DuckDB SQL fragments used to build the reference queries.

The SQL implements the definitions directly, with cross joins and whole-table windows. It is meant
for verifying results on small datasets and shares no code with the Spark implementation.
"""

RATING_SCALE = "(0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
IS_VALID = f"user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL AND rating IN {RATING_SCALE}"
WEEK_EXPR = "(ts + 43200) // 604800 * 604800 + 259200"
PROFILE_AGGREGATES = "count(*) AS n, avg(rating) AS avg_rating, stddev_samp(rating) / sqrt(count(*)) AS se"


def year_sql(ts: str) -> str:
    return f"year(make_timestamp({ts} * 1000000))::INTEGER"


def clamp_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NOT NULL THEN least(5, greatest(0.5, {expr})) END"


def catalog_sql(movies_table: str) -> str:
    return rf"""
SELECT item_id, regexp_replace(title, ' \([0-9]*\)$', '') AS title, genres,
       try_cast(regexp_extract(title, ' \(([0-9]*)\)$', 1) AS INTEGER) AS release_year
FROM {movies_table}"""


def popularity_rates_sql(table: str) -> str:
    return f"""
SELECT item_id, n, release_year, max_year - release_year AS age,
       CASE WHEN age > 0 THEN round_even(n / age, 0)::BIGINT END AS popularity_rate
FROM (SELECT item_id, count(*) AS n FROM {table} GROUP BY 1)
LEFT JOIN catalog USING (item_id) CROSS JOIN overall"""


def time_curve_sql(table: str) -> str:
    return f"""
WITH pairs AS (
    SELECT target.week, residual, greatest(1, m * 15 // 100) AS k,
           (weekly.week - least(greatest(target.week, lo), hi)) / 604800 AS d
    FROM (SELECT DISTINCT week FROM {table}) target, weekly,
         (SELECT min(week) AS lo, max(week) AS hi, count(*) AS m FROM weekly)
), reach AS (
    SELECT week, list(abs(d) ORDER BY abs(d))[min(k)] AS h, min(abs(d)) AS nearest
    FROM pairs GROUP BY 1
), weighted AS (
    SELECT *, CASE WHEN abs(d) < h THEN pow(1 - pow(abs(d) / h, 3), 3) END AS w
    FROM pairs JOIN reach USING (week)
)
SELECT week,
       CASE WHEN count(w) < 2 THEN avg(residual) FILTER (abs(d) = nearest)
            ELSE (sum(w * d * d) * sum(w * residual) - sum(w * d) * sum(w * d * residual))
                 / (sum(w) * sum(w * d * d) - sum(w * d) * sum(w * d)) END AS time_effect
FROM weighted GROUP BY 1"""


def predictions_sql(table: str, rates_table: str) -> str:
    return f"""
SELECT {table}.*, mu, popularity_rate, item_bias, user_bias, time_effect,
       coalesce(intercept + slope * popularity_rate, 0) AS correction,
       {clamp_sql("mu + item_bias + user_bias + time_effect - correction")} AS prediction
FROM {table} LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id)
LEFT JOIN {rates_table} USING (item_id) LEFT JOIN ({time_curve_sql(table)}) USING (week)
CROSS JOIN overall CROSS JOIN line"""


INPUT_CTES = f"""
history AS (SELECT *, {WEEK_EXPR} AS week FROM ratings WHERE {IS_VALID}),
held_back AS (SELECT *, {WEEK_EXPR} AS week FROM probe_ratings WHERE {IS_VALID}),
feed AS (SELECT DISTINCT *, {WEEK_EXPR} AS week FROM rating_feed WHERE {IS_VALID}),
catalog AS ({catalog_sql("movies")}),
detailed AS (SELECT * FROM history LEFT JOIN catalog USING (item_id)),
overall AS (
    SELECT avg(rating) AS mu, {year_sql("min(ts)")} AS first_year, {year_sql("max(ts)")} AS max_year
    FROM history
),
rates AS ({popularity_rates_sql("history")}),
held_back_rates AS ({popularity_rates_sql("held_back")})"""

BIAS_CTES = f"""{INPUT_CTES},
item_bias AS (
    SELECT item_id, count(*) AS n, sum(rating - mu) / (count(*) + 3.75) AS item_bias
    FROM history, overall GROUP BY 1
),
user_bias AS (
    SELECT user_id, count(*) AS n, sum(rating - mu - item_bias) / (count(*) + 3.75) AS user_bias
    FROM history JOIN item_bias USING (item_id), overall GROUP BY 1
),
biased AS (
    SELECT history.*, mu + item_bias + user_bias AS baseline
    FROM history JOIN item_bias USING (item_id) JOIN user_bias USING (user_id), overall
),
weekly AS (SELECT week, count(*) AS n, avg(rating - baseline) AS residual FROM biased GROUP BY 1)"""

MODEL_CTES = f"""{BIAS_CTES},
rate_errors AS (
    SELECT popularity_rate, count(*) AS n_items, avg(error) AS error
    FROM (
        SELECT item_id, avg({clamp_sql("baseline + time_effect")}) - avg(rating) AS error
        FROM biased JOIN ({time_curve_sql("history")}) USING (week) GROUP BY 1
    ) JOIN rates USING (item_id)
    WHERE popularity_rate IS NOT NULL GROUP BY 1
),
line AS (
    SELECT count(*) AS n_points,
           CASE WHEN count(*) > 1 THEN regr_intercept(error, popularity_rate)
                ELSE coalesce(avg(error), 0) END AS intercept,
           CASE WHEN count(*) > 1 THEN regr_slope(error, popularity_rate) ELSE 0 END AS slope
    FROM rate_errors
)"""
