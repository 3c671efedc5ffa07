"""Reference SQL for the favourite-colour jobs, for DuckDB over the raw log."""

# Valid choices: guarded lines with a colour field naming an allowed colour.
COLOUR_UPDATES_SQL = r"""
SELECT seq, split_part(value, ',', 1) AS "user", split_part(value, ',', 2) AS colour
FROM colour_lines
WHERE value IS NOT NULL AND contains(value, ',') AND length(value) > 3
  AND NOT regexp_full_match(value, '[^,]*,,*')
  AND split_part(value, ',', 2) IN ('red', 'green', 'blue')
"""

_U = "WITH u AS (" + COLOUR_UPDATES_SQL + ")\n"

COLOUR_LINES_REJECTED_SQL = r"""
SELECT seq, ts, value, CASE WHEN value IS NULL THEN 'null line' ELSE 'no colour field' END AS reason
FROM colour_lines
WHERE value IS NULL
   OR (contains(value, ',') AND length(value) > 3 AND regexp_full_match(value, '[^,]*,,*'))
"""

CURRENT_COLOURS_SQL = _U + """
SELECT "user", colour, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) AS rn FROM u) WHERE rn = 1"""

COLOUR_COUNTS_SQL = "WITH cur AS (" + CURRENT_COLOURS_SQL + "), u AS (" + COLOUR_UPDATES_SQL + """)
SELECT e.colour, count(c.colour) AS count
FROM (SELECT DISTINCT colour FROM u) e LEFT JOIN cur c ON c.colour = e.colour
GROUP BY e.colour"""

COLOUR_DELTAS_SQL = _U + """
, o AS (SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM u)
SELECT seq, -1 AS sign, "user", prev AS colour FROM o WHERE prev IS NOT NULL
UNION ALL
SELECT seq, 1 AS sign, "user", colour FROM o"""

COLOUR_COUNT_HISTORY_SQL = "WITH d AS (" + COLOUR_DELTAS_SQL + """)
SELECT seq, sign, colour,
       sum(sign) OVER (PARTITION BY colour ORDER BY seq, sign ROWS UNBOUNDED PRECEDING) AS count
FROM d"""
