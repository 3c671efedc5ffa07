"""Reference SQL for the account-balance jobs, for DuckDB over the raw log."""

# Lenient 64-bit reading of a JSON field: integers as is, fractions and
# numeric strings truncated, true as 1, anything else 0.
def _lenient(field: str) -> str:
    return f"""CASE json_type(j, '$.{field}')
      WHEN 'BIGINT' THEN (j->>'$.{field}')::BIGINT
      WHEN 'UBIGINT' THEN (j->>'$.{field}')::BIGINT
      WHEN 'DOUBLE' THEN trunc((j->>'$.{field}')::DOUBLE)::BIGINT
      WHEN 'VARCHAR' THEN coalesce(try_cast(trim(j->>'$.{field}') AS BIGINT),
                                   trunc(try_cast(trim(j->>'$.{field}') AS DOUBLE))::BIGINT, 0)
      WHEN 'BOOLEAN' THEN CASE WHEN (j->>'$.{field}') = 'true' THEN 1 ELSE 0 END
      ELSE 0 END"""


_PARSED = """WITH p AS (
  SELECT DISTINCT seq, ts, key, value,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM account_transactions WHERE key IS NOT NULL AND value IS NOT NULL
)
"""

TRANSACTIONS_DECODED_SQL = _PARSED + f"""
SELECT seq, ts, key, {_lenient('amount')} AS amount, {_lenient('time')} AS time
FROM p
WHERE j IS NOT NULL AND json_type(j, '$.amount') IS NOT NULL AND json_type(j, '$.time') IS NOT NULL"""

TRANSACTIONS_REJECTED_SQL = _PARSED + """
SELECT seq, ts, key, value,
       CASE WHEN j IS NULL THEN 'not a JSON object'
            WHEN json_type(j, '$.amount') IS NULL THEN 'no amount field' ELSE 'no time field' END AS reason
FROM p
WHERE j IS NULL OR json_type(j, '$.amount') IS NULL OR json_type(j, '$.time') IS NULL"""

ACCOUNT_BALANCES_SQL = "WITH t AS (" + TRANSACTIONS_DECODED_SQL + """)
SELECT key, count(*) + 1 AS count, sum(amount)::BIGINT AS balance, greatest(max(time), 0) AS time
FROM t GROUP BY key"""

ACCOUNT_BALANCE_HISTORY_SQL = "WITH t AS (" + TRANSACTIONS_DECODED_SQL + """)
SELECT seq, key,
       count(*) OVER w + 1 AS count, (sum(amount) OVER w)::BIGINT AS balance,
       greatest(max(time) OVER w, 0) AS time
FROM t WINDOW w AS (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)"""

TRANSACTION_REPLAYS_SQL = """
SELECT seq, count(*) AS copies FROM account_transactions GROUP BY seq HAVING count(*) >= 2"""

JSON_FIELD_OR_DEFAULT_SQL = """
SELECT DISTINCT seq, coalesce(value::JSON ->> '$.name', '') AS name
FROM account_transactions
WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'"""

# Published records read back: every log position once, copied unchanged.
TRANSACTION_PUBLISH_SQL = "SELECT DISTINCT seq, ts, key, value FROM account_transactions"

DAILY_ACCOUNT_STATEMENTS_SQL = "WITH t AS (" + TRANSACTIONS_DECODED_SQL + """),
d AS (
  SELECT key, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS transactions,
         sum(greatest(amount, 0))::BIGINT AS paid_in, (-sum(least(amount, 0)))::BIGINT AS paid_out
  FROM t GROUP BY ALL
), c AS (SELECT *, (sum(paid_in - paid_out) OVER (PARTITION BY key ORDER BY day))::BIGINT AS closing FROM d)
SELECT key, day, transactions, closing - paid_in + paid_out AS opening, paid_in, paid_out, closing FROM c"""

LATE_TRANSACTION_TIMES_SQL = "WITH t AS (" + TRANSACTIONS_DECODED_SQL + """),
h AS (SELECT *, epoch_ms(ts) - time AS behind_ms,
             greatest(max(time) OVER (PARTITION BY key ORDER BY seq), 0) AS latest_time FROM t)
SELECT seq, ts, key, time, behind_ms, latest_time FROM h WHERE behind_ms > 3600000"""
