"""DuckDB reference SQL for the residual, genre preference and recommendation queries."""

from halfstar.queries.inputs_sql import (
    BIAS_CTES,
    MODEL_CTES,
    clamp_sql,
    predictions_sql,
)

_RESIDUAL_CTES = f"""{MODEL_CTES},
residuals AS (
    SELECT user_id, item_id, rating, ts, rating - prediction AS residual
    FROM ({predictions_sql("history", "rates")})
)"""
_TOP_TEN_COLUMNS = ", ".join(
    f"coalesce(avg(residual) FILTER (place = {rank}), 0) AS m{rank}"
    for rank in range(1, 11)
)

TRAINING_RESIDUALS = f"WITH {_RESIDUAL_CTES} SELECT * FROM residuals"

RESIDUAL_MATRIX = f"""
WITH {_RESIDUAL_CTES}
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS row_index,
       dense_rank() OVER (ORDER BY item_id) - 1 AS col_index, avg(residual) AS residual
FROM residuals GROUP BY 1, 2
"""

RESIDUAL_WIDE_TOP_MOVIES = f"""
WITH {_RESIDUAL_CTES},
places AS (SELECT item_id, row_number() OVER (ORDER BY n DESC, item_id) AS place FROM rates)
SELECT user_id, {_TOP_TEN_COLUMNS} FROM residuals JOIN places USING (item_id) GROUP BY 1
"""

GENRE_BIASES = f"""
WITH {BIAS_CTES}
SELECT genres, count(*) AS n, sum(rating - baseline) / (count(*) + 3.75) AS genre_bias
FROM biased LEFT JOIN catalog USING (item_id) GROUP BY 1
"""

USER_GENRE_AFFINITY = f"""
WITH {BIAS_CTES},
memberships AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT user_id, genre, count(*) AS n, sum(rating - baseline) / (count(*) + 3.75) AS affinity
FROM biased JOIN memberships USING (item_id) WHERE genre <> '' GROUP BY 1, 2
"""

TOP_UNSEEN_MOVIES = f"""
WITH {BIAS_CTES},
exact_bias AS (
    SELECT item_id, (sum(rating) - count(*) * min(mu)) / (count(*) + 3.75) AS item_bias
    FROM history, overall GROUP BY 1
)
SELECT user_id, row_number() OVER best_first::INTEGER AS position,
       item_id, {clamp_sql("mu + item_bias + user_bias")} AS score
FROM (SELECT * FROM user_bias, exact_bias, overall) ANTI JOIN history USING (user_id, item_id)
WINDOW best_first AS (PARTITION BY user_id ORDER BY item_bias DESC, item_id)
QUALIFY position <= 10
"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {BIAS_CTES},
unseen AS (
    SELECT * FROM (SELECT user_id, item_id, item_bias.n FROM user_bias, item_bias)
    ANTI JOIN history USING (user_id, item_id)
), lists AS (
    SELECT 'model' AS ranker, user_id, item_id, position FROM ({TOP_UNSEEN_MOVIES})
    UNION ALL
    SELECT 'most_rated', user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS position
    FROM unseen QUALIFY position <= 10
), liked AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id) AS nth
    FROM unseen SEMI JOIN (FROM held_back WHERE rating >= 4) USING (user_id, item_id)
), rankers (ranker) AS (VALUES ('model'), ('most_rated')),
users AS (
    SELECT ranker, count(position) AS hits, count(*) AS n_liked,
           coalesce(sum(1 / log2(position + 1)), 0)
           / sum(1 / log2(nth + 1)) FILTER (nth <= 10) AS ndcg
    FROM (FROM rankers, liked) LEFT JOIN lists USING (ranker, user_id, item_id)
    GROUP BY ranker, user_id
)
SELECT ranker, count(hits) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg(hits / 10) AS "precision", avg(hits / n_liked) AS recall, avg(ndcg) AS ndcg,
       (SELECT count(DISTINCT item_id) FROM lists WHERE lists.ranker = rankers.ranker)
       / (SELECT nullif(count(*), 0) FROM item_bias) AS coverage
FROM rankers LEFT JOIN users USING (ranker) GROUP BY ranker
"""

SIMILAR_MOVIES = f"""
WITH cells AS ({RESIDUAL_MATRIX}),
columns AS (
    SELECT *, sqrt(sum(residual * residual) OVER (PARTITION BY item_id)) AS length
    FROM cells QUALIFY length >= 1e-9
), pairs AS (
    SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS n_shared,
           sum(a.residual * b.residual / a.length / b.length) AS similarity
    FROM columns a JOIN columns b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY 1, 2 HAVING n_shared >= 5 AND similarity > 1e-9
)
SELECT item_id, row_number() OVER best_first::INTEGER AS position,
       similar_item_id, n_shared, similarity
FROM pairs
WINDOW best_first AS (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)
QUALIFY position <= 10
"""
