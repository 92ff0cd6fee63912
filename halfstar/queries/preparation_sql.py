"""DuckDB reference SQL for the preparation queries."""

from halfstar.queries.inputs_sql import INPUT_CTES, IS_VALID, RATING_SCALE


def _findings_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, finding, n FROM (
    UNPIVOT (
        SELECT count(*) AS "rows",
               count(*) - count(user_id) AS null_user_id, count(*) - count(item_id) AS null_item_id,
               count(*) - count(rating) AS null_rating, count(*) - count(ts) AS null_ts,
               count(*) FILTER (rating NOT IN {RATING_SCALE}) AS off_scale,
               count(*) FILTER (ok) AS valid,
               count(*) FILTER (ok AND NOT listed) AS unlisted_movie,
               valid - count(DISTINCT (user_id, item_id, rating, ts)) FILTER (ok) AS repeated_row,
               valid - count(DISTINCT (user_id, item_id)) FILTER (ok) AS repeated_pair
        FROM (SELECT *, {IS_VALID} AS ok, item_id IN (SELECT item_id FROM movies) AS listed
              FROM {table})
    ) ON COLUMNS(*) INTO NAME finding VALUE n
)"""


VALIDATE_RATINGS = (
    f"{_findings_sql('ratings')} UNION ALL {_findings_sql('probe_ratings')}"
)

LATEST_RATING_PER_PAIR = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, rating, ts, count(*) OVER (PARTITION BY user_id, item_id) AS n
FROM history
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
"""

FEED_ROWS_NOT_IN_HISTORY = """
SELECT event_id, user_id, item_id, rating, ts FROM rating_feed f
WHERE NOT EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id IS NOT DISTINCT FROM f.user_id AND r.item_id IS NOT DISTINCT FROM f.item_id
      AND r.rating IS NOT DISTINCT FROM f.rating AND r.ts IS NOT DISTINCT FROM f.ts
)
"""

RATING_STRATA = f"""
WITH {INPUT_CTES},
breaks AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS lo FROM history
),
strata AS (
    SELECT row_number() OVER (ORDER BY lo)::INTEGER AS stratum, lo,
           lead(lo, 1, lo) OVER (ORDER BY lo) AS hi
    FROM breaks
)
SELECT stratum, lo, hi, count(*) AS n, (n + 9) // 10 AS n_holdout, (3 * n + 9) // 10 AS n_tuning
FROM history JOIN strata ON rating <= hi AND (rating > lo OR stratum = 1)
GROUP BY 1, 2, 3
"""

REPAIR_COLD_START = f"""
WITH {INPUT_CTES}
SELECT user_id, item_id, rating, ts, 'train' AS split, false AS moved FROM history
UNION ALL
SELECT user_id, item_id, rating, ts, if(known, 'holdout', 'train'), NOT known
FROM (
    SELECT *, user_id IN (SELECT user_id FROM history)
              AND item_id IN (SELECT item_id FROM history) AS known
    FROM held_back
)
"""
