"""DuckDB reference SQL for the fitting queries."""

from halfstar.queries.inputs_sql import (
    BIAS_CTES,
    INPUT_CTES,
    MODEL_CTES,
    time_curve_sql,
)

ITEM_BIASES = f"""
WITH {BIAS_CTES}
SELECT item_id, n, mu, avg(rating) - mu AS plain_bias, item_bias
FROM history JOIN item_bias USING (item_id), overall GROUP BY item_id, n, mu, item_bias
"""

USER_BIASES = f"WITH {BIAS_CTES} SELECT * FROM user_bias"

BIAS_PREDICTIONS = f"""
WITH {BIAS_CTES}
SELECT user_id, item_id, rating, ts, mu + item_bias + user_bias AS prediction
FROM held_back LEFT JOIN item_bias USING (item_id) LEFT JOIN user_bias USING (user_id), overall
"""

KFOLD_PENALTY_SWEEP = f"""
WITH {INPUT_CTES},
grid AS (SELECT step / 4 AS lam FROM range(41) steps(step)),
spread AS (
    SELECT *, count(DISTINCT ts % 5) OVER (PARTITION BY user_id) > 1
              AND count(DISTINCT ts % 5) OVER (PARTITION BY item_id) > 1 AS known_elsewhere
    FROM history
),
trials AS (
    SELECT fold, user_id, item_id, rating - mu AS d, ts % 5 = fold AND known_elsewhere AS tested
    FROM spread, overall, range(5) folds(fold)
),
a AS (
    SELECT fold, lam, item_id, sum(d) / (count(*) + lam) AS item_bias
    FROM trials, grid WHERE NOT tested GROUP BY 1, 2, 3
),
b AS (
    SELECT fold, lam, user_id, sum(d - item_bias) / (count(*) + lam) AS user_bias
    FROM trials JOIN a USING (fold, item_id) WHERE NOT tested GROUP BY 1, 2, 3
),
losses AS (
    SELECT fold, lam, sqrt(avg(pow(d - item_bias - user_bias, 2))) AS rmse
    FROM trials JOIN a USING (fold, item_id) JOIN b USING (fold, lam, user_id)
    WHERE tested GROUP BY 1, 2
)
SELECT lam, count(rmse)::INTEGER AS n_folds, avg(rmse) AS mean_rmse,
       min(rmse) AS min_rmse, max(rmse) AS max_rmse,
       count(rmse) > 0 AND row_number() OVER (ORDER BY avg(rmse), lam) = 1 AS is_best
FROM grid LEFT JOIN losses USING (lam) GROUP BY lam
"""

WEEKLY_RESIDUAL = f"WITH {BIAS_CTES} SELECT * FROM weekly"

TIME_EFFECT = f"""
WITH {BIAS_CTES}, all_rows AS (SELECT week FROM history UNION SELECT week FROM held_back)
SELECT week, week IN (SELECT week FROM weekly) AS in_training, time_effect
FROM all_rows LEFT JOIN ({time_curve_sql("all_rows")}) USING (week)
"""

POPULARITY_ERROR_POINTS = f"WITH {MODEL_CTES} SELECT * FROM rate_errors"

POPULARITY_CORRECTION = f"WITH {MODEL_CTES} SELECT max_year, line.* FROM overall, line"
