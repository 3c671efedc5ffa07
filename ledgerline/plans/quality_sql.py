"""Reference SQL for the data-quality report, for DuckDB over the raw logs."""

from ledgerline.plans.accounts_sql import TRANSACTIONS_REJECTED_SQL
from ledgerline.plans.colours_sql import COLOUR_LINES_REJECTED_SQL
from ledgerline.plans.ratings_sql import RATING_ACTIONS_REJECTED_SQL
from ledgerline.plans.words_sql import TEXT_LINES_REJECTED_SQL

# Quarantined records per source table and reason.
QUARANTINE_SUMMARY_SQL = f"""
SELECT "table", reason, count(*) AS records FROM (
  SELECT 'rating_actions' AS "table", reason FROM ({RATING_ACTIONS_REJECTED_SQL})
  UNION ALL SELECT 'colour_lines', reason FROM ({COLOUR_LINES_REJECTED_SQL})
  UNION ALL SELECT 'text_lines', 'null line' FROM ({TEXT_LINES_REJECTED_SQL})
  UNION ALL SELECT 'account_transactions', reason FROM ({TRANSACTIONS_REJECTED_SQL})
) GROUP BY "table", reason"""

# Where a run that fails on unreadable records stops in each log.
STRICT_RUN_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source, (SELECT min(seq) FROM ({rejected})) AS first_bad_seq,
       (SELECT count(DISTINCT seq) FROM {table}
        WHERE seq < coalesce((SELECT min(seq) FROM ({rejected})), 9223372036854775807)) AS records_before"""
    for table, rejected in [("rating_actions", RATING_ACTIONS_REJECTED_SQL), ("colour_lines", COLOUR_LINES_REJECTED_SQL),
                            ("text_lines", TEXT_LINES_REJECTED_SQL), ("account_transactions", TRANSACTIONS_REJECTED_SQL)])
