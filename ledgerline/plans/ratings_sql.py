"""Reference SQL for the rating jobs, written for DuckDB over the raw log table.

Each constant states independently what one job returns; the test suite runs
it on DuckDB and compares the rows with the Spark job.  All build on the same
decoding of ``rating_actions``.
"""

# Valid actions: JSON objects with string/number ids and an absent, null,
# numeric or numeric-text rating; rating text as written, rating_int truncated.
VALID_RATING_ACTIONS_SQL = r"""
WITH parsed AS (
  SELECT seq, ts, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j
  FROM rating_actions
), typed AS (
  SELECT seq, ts, value, j,
         json_type(j) AS jt,
         json_type(j, '$.user_id') AS ut, json_type(j, '$.book_id') AS bt,
         json_type(j, '$.rating') AS rt,
         j->>'$.user_id' AS user_id, j->>'$.book_id' AS book_id, j->>'$.rating' AS rating
  FROM parsed
)
SELECT seq, ts, value, user_id, book_id,
       CASE WHEN rt = 'NULL' THEN NULL ELSE rating END AS rating,
       CASE WHEN rt = 'NULL' THEN NULL ELSE trunc(rating::DOUBLE)::BIGINT END AS rating_int
FROM typed
WHERE jt = 'OBJECT'
  AND ut IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  AND bt IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
  AND (rt IS NULL OR rt = 'NULL' OR rt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       OR (rt = 'VARCHAR' AND regexp_full_match(rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""

_V = "WITH v AS (" + VALID_RATING_ACTIONS_SQL + ")\n"

RATING_ACTIONS_DECODED_SQL = _V + "SELECT seq, ts, user_id, book_id, rating, rating_int FROM v"

RATING_ACTIONS_REJECTED_SQL = _V + r"""
, r AS (
  SELECT a.seq, a.ts, a.value,
         CASE WHEN a.value IS NOT NULL AND json_valid(a.value) THEN a.value::JSON END AS j
  FROM rating_actions a ANTI JOIN v USING (seq)
)
SELECT seq, ts, value,
       CASE WHEN value IS NULL THEN 'null value'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not a JSON object'
            WHEN coalesce(json_type(j, '$.user_id') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), true)
              THEN 'user_id missing or not a string or number'
            WHEN coalesce(json_type(j, '$.book_id') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), true)
              THEN 'book_id missing or not a string or number'
            ELSE 'rating not a number' END AS reason
FROM r"""

USER_RATINGS_SQL = _V + """
SELECT seq, user_id || '-' || book_id AS key, user_id, book_id, rating,
       CASE WHEN rating IS NOT NULL THEN value END AS value
FROM v"""

# Latest action per pair by seq; pairs whose latest action deletes are dropped.
_CURRENT = """, latest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, book_id ORDER BY seq DESC) AS rn FROM v
), cur AS (SELECT * FROM latest WHERE rn = 1 AND rating IS NOT NULL)
"""

CURRENT_RATINGS_SQL = _V + _CURRENT + """
SELECT user_id, book_id, rating, rating_int, seq, value FROM cur"""

RATINGS_DISTRIBUTION_SQL = _V + _CURRENT + """
SELECT e.rating, count(c.rating) AS count
FROM (SELECT DISTINCT rating FROM v WHERE rating IS NOT NULL) e
LEFT JOIN cur c ON c.rating = e.rating
GROUP BY e.rating"""


def _group_stats(group: str) -> str:
    return _V + _CURRENT + f"""
, stats AS (
  SELECT e.{group}, count(c.rating) AS count, coalesce(sum(c.rating_int), 0) AS sum
  FROM (SELECT DISTINCT {group} FROM v WHERE rating IS NOT NULL) e
  LEFT JOIN cur c ON c.{group} = e.{group}
  GROUP BY e.{group}
)
SELECT {group}, count, sum,
       CASE WHEN count = 0 THEN 0.0 ELSE (sum::FLOAT / count::FLOAT)::DOUBLE END AS average
FROM stats"""


USER_RATING_SUMMARY_SQL = _group_stats("user_id")
BOOK_RATING_SUMMARY_SQL = _group_stats("book_id")
USER_RATING_COUNTS_SQL = "SELECT user_id, count FROM (" + USER_RATING_SUMMARY_SQL + ")"
USER_RATING_SUMS_SQL = "SELECT user_id, sum FROM (" + USER_RATING_SUMMARY_SQL + ")"
USER_RATING_AVERAGES_SQL = "SELECT user_id, average FROM (" + USER_RATING_SUMMARY_SQL + ")"
BOOK_RATING_COUNTS_SQL = "SELECT book_id, count FROM (" + BOOK_RATING_SUMMARY_SQL + ")"
BOOK_RATING_SUMS_SQL = "SELECT book_id, sum FROM (" + BOOK_RATING_SUMMARY_SQL + ")"
BOOK_RATING_AVERAGES_SQL = "SELECT book_id, average FROM (" + BOOK_RATING_SUMMARY_SQL + ")"

# Previous action of the same pair, for deltas and change kinds.
_PREV = """, ordered AS (
  SELECT *, lag(rating) OVER (PARTITION BY user_id, book_id ORDER BY seq) AS prev_rating,
            lag(rating_int) OVER (PARTITION BY user_id, book_id ORDER BY seq) AS prev_int
  FROM v
)
"""

RATING_DELTAS_SQL = _V + _PREV + """
SELECT seq, -1 AS sign, user_id, book_id, prev_rating AS rating, prev_int AS rating_int
FROM ordered WHERE prev_rating IS NOT NULL
UNION ALL
SELECT seq, 1 AS sign, user_id, book_id, rating, rating_int FROM ordered WHERE rating IS NOT NULL"""

RATING_CHANGE_KINDS_SQL = _V + _PREV + """
SELECT seq, user_id, book_id,
       CASE WHEN prev_rating IS NULL AND rating IS NOT NULL THEN 'insert'
            WHEN prev_rating IS NOT NULL AND rating IS NOT NULL THEN 'update'
            WHEN prev_rating IS NOT NULL THEN 'delete' ELSE 'noop_delete' END AS kind,
       prev_rating AS previous_rating, rating
FROM ordered"""

RATING_COUNTS_WINDOWED_SQL = _V + """
, w AS (
  SELECT coalesce(rating, '0') AS rating,
         to_timestamp(((epoch_us(ts) // 1000000) // 30) * 30) AS window_start
  FROM v
)
SELECT rating, window_start, window_start + INTERVAL 30 SECOND AS window_end,
       '[' || rating || ':' || strftime(window_start AT TIME ZONE 'UTC', '%H:%M:%S') || '/'
           || strftime((window_start + INTERVAL 30 SECOND) AT TIME ZONE 'UTC', '%H:%M:%S') || ']' AS label,
       count(*) AS count
FROM w GROUP BY rating, window_start"""

RATING_KEY_COLLISIONS_SQL = _V + """
SELECT user_id || '-' || book_id AS key, count(DISTINCT (user_id, book_id)) AS pairs, count(*) AS actions
FROM v GROUP BY 1 HAVING count(DISTINCT (user_id, book_id)) >= 2"""

LATE_RATING_ACTIONS_SQL = _V + """
, s AS (
  SELECT seq, ts, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM v
)
SELECT seq, ts, to_timestamp(((epoch_us(ts) // 1000000) // 30) * 30) AS window_start,
       make_timestamp(st) AS stream_time, (st - epoch_us(ts)) // 1000 AS late_ms
FROM s
WHERE st IS NOT NULL AND (((epoch_us(ts) // 1000000) // 30) * 30 + 30) * 1000000 <= st"""

# Rows the all-actions book count sees: any JSON object with a string/number book_id.
_COUNTED = """WITH c AS (
  SELECT seq, value::JSON ->> '$.book_id' AS book_id
  FROM rating_actions
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
    AND json_type(value::JSON, '$.book_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
)
"""

BOOK_ACTION_COUNTS_SQL = _COUNTED + "SELECT book_id, count(*) AS count FROM c GROUP BY book_id"

TOP_READ_BOOKS_SQL = _COUNTED + """
SELECT (row_number() OVER (ORDER BY count DESC, book_id COLLATE "C" ASC))::INTEGER AS rank, book_id, count
FROM (SELECT book_id, count(*) AS count FROM c GROUP BY book_id)
ORDER BY rank LIMIT 10"""

BOOK_ACTION_COUNT_HISTORY_SQL = _COUNTED + """
SELECT seq, book_id, count(*) OVER (PARTITION BY book_id ORDER BY seq) AS count FROM c"""

BOOK_RATING_COUNT_HISTORY_SQL = "WITH d AS (" + RATING_DELTAS_SQL + """)
SELECT seq, sign, book_id,
       sum(sign) OVER (PARTITION BY book_id ORDER BY seq, sign ROWS UNBOUNDED PRECEDING) AS count
FROM d"""

CANONICAL_RATING_JSON_SQL = _V + """
SELECT seq, '{"user_id":' || to_json(user_id) || ',"book_id":' || to_json(book_id)
            || ',"rating":' || coalesce(rating, 'null') || '}' AS json
FROM v"""

# Ten best-rated books among those with at least five current ratings.
TOP_RATED_BOOKS_SQL = "WITH s AS (" + BOOK_RATING_SUMMARY_SQL + """)
SELECT (row_number() OVER (ORDER BY average DESC, count DESC, book_id COLLATE "C" ASC))::INTEGER AS rank,
       book_id, count, average
FROM s WHERE count >= 5
ORDER BY rank LIMIT 10"""

WINDOW_COUNTS_PER_DAY_SQL = f"""
SELECT rating, window_start, window_end,
       '[' || rating || ':' || strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '/'
           || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ']' AS label, count
FROM ({RATING_COUNTS_WINDOWED_SQL})"""

# Every record the rating-statistics job publishes: running results per change, and per action in its window.
RATING_STATS_APP_HISTORY_SQL = "WITH d AS (" + RATING_DELTAS_SQL + "), a AS (" + VALID_RATING_ACTIONS_SQL + """)
, grouped AS (
  SELECT seq, sign, rating_int, unnest(['rating', 'user', 'book']) AS g, unnest([rating, user_id, book_id]) AS key
  FROM d
), running AS (
  SELECT seq, sign, g, key, (sum(sign) OVER w)::BIGINT AS n, (sum(sign * rating_int) OVER w)::BIGINT AS total
  FROM grouped WINDOW w AS (PARTITION BY g, key ORDER BY seq, sign ROWS UNBOUNDED PRECEDING)
), averaged AS (
  SELECT *, (CASE WHEN n = 0 THEN 0 ELSE total::FLOAT / n::FLOAT END)::FLOAT AS average FROM running
), windowed AS (
  SELECT seq, coalesce(rating, '0') AS rating, to_timestamp(((epoch_us(ts) // 1000000) // 30) * 30) AS window_start
  FROM a
)
SELECT seq, sign, CASE g WHEN 'rating' THEN 'all-ratings-distribution' ELSE g || '-rating-counts' END AS topic, key,
       NULL::TIMESTAMPTZ AS window_start, n::VARCHAR AS value FROM averaged
UNION ALL
SELECT seq, sign, 'user-rating-sums', key, NULL, total::VARCHAR FROM averaged WHERE g = 'user'
UNION ALL
SELECT seq, sign, g || '-rating-averages', key, NULL, average::VARCHAR FROM averaged WHERE g <> 'rating'
UNION ALL
SELECT seq, 1, 'rating-counts-windowed',
       '[' || rating || ':' || strftime(window_start AT TIME ZONE 'UTC', '%H:%M:%S') || '/'
           || strftime((window_start + INTERVAL 30 SECOND) AT TIME ZONE 'UTC', '%H:%M:%S') || ']',
       window_start, (count(*) OVER (PARTITION BY rating, window_start ORDER BY seq))::VARCHAR
FROM windowed"""

RATING_STATS_APP_SQL = "WITH h AS (" + RATING_STATS_APP_HISTORY_SQL + """)
SELECT topic, key, window_start, value FROM h
QUALIFY row_number() OVER (PARTITION BY topic, key, window_start ORDER BY seq DESC, sign DESC) = 1"""

BOOK_SCOREBOARD_SQL = "SELECT a.book_id, a.count AS actions, r.count AS ratings, r.average FROM (" + (
    BOOK_ACTION_COUNTS_SQL) + ") a JOIN (" + BOOK_RATING_SUMMARY_SQL + ") r USING (book_id)"
