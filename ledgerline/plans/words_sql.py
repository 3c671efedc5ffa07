"""Reference SQL for the word jobs, for DuckDB over the raw log.

DuckDB's ``lower`` maps each character on its own, so the two context rules
of full Unicode lower-casing are applied first: ``İ`` becomes ``i`` plus
U+0307, and a capital sigma after a letter and not before one becomes ``ς``.
"""

# Tokens: lower-case, strip trailing spaces, split on single spaces; a line of
# only spaces has no token.
WORD_TOKENS_SQL = r"""
WITH l AS (
  SELECT seq, lower(regexp_replace(replace(value, 'İ', 'i' || chr(775)),
                                   '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')) AS v
  FROM text_lines WHERE value IS NOT NULL
), s AS (
  SELECT seq, CASE WHEN regexp_full_match(v, ' +') THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END AS parts
  FROM l
)
SELECT seq, (i - 1)::INTEGER AS position, parts[i] AS token
FROM s, range(1, len(parts) + 1) r(i)
"""

WORD_COUNT_SQL = "SELECT token AS word, count(*) AS count FROM (" + WORD_TOKENS_SQL + ") GROUP BY token"

TEXT_LINES_REJECTED_SQL = "SELECT seq, ts FROM text_lines WHERE value IS NULL"
