"""DuckDB reference SQL for the ``monitoring`` queries."""

from offerflow.plans.sql_parts import (
    OFFER_KEY_SQL,
    POSTINGS,
    date_spine,
    parse_iso_date,
    to_business_date,
    missing,
    strip,
)

_DAYS = date_spine("DATE '2024-02-05'", "DATE '2024-03-31'")
_FIELDS = OFFER_KEY_SQL.removeprefix("plataforma, ")
_FIELD_VALUES = (
    f"(FROM scraped_offers UNPIVOT INCLUDE NULLS (value FOR field_name IN ({_FIELDS})))"
)
_GAPS = f"""(
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY fecha) AS gap,
           fecha = max(fecha) OVER (PARTITION BY {OFFER_KEY_SQL}) AS is_newest
    FROM (SELECT DISTINCT * FROM {POSTINGS})
)"""

REFRESH_COUNTS = f"""
WITH arrivals AS (
    SELECT DATE '2024-02-05' AS batch_date, fecha, {OFFER_KEY_SQL} FROM base_snapshot
    UNION ALL SELECT batch_date, fecha, {OFFER_KEY_SQL} FROM scraped_offers WHERE batch_date >= DATE '2024-02-05'
), days AS (
    SELECT as_of, (SELECT count(*) FROM scraped_offers WHERE batch_date = as_of) AS rows_in FROM {_DAYS}
), merges AS (
    SELECT *, max(as_of) FILTER (rows_in > 0) OVER (ORDER BY as_of) AS merged_on FROM days
), sizes AS (
    SELECT *, CASE WHEN merged_on IS NULL THEN (SELECT count(*) FROM base_snapshot) ELSE (
        SELECT count(DISTINCT ({OFFER_KEY_SQL})) FROM arrivals WHERE batch_date <= merged_on AND fecha >= merged_on - 21
    ) END AS rows_after
    FROM merges
)
SELECT as_of, coalesce(lag(rows_after) OVER (ORDER BY as_of), (SELECT count(*) FROM base_snapshot)) AS rows_before,
       rows_in, rows_after, rows_in > 0 AS had_data
FROM sizes
"""

OFFER_SPELLS = f"""
SELECT {OFFER_KEY_SQL}, min(fecha) AS first_posted, max(fecha) AS last_posted, max(fecha) + 21 AS live_until,
       count(*) AS posting_days
FROM (SELECT *, count(*) FILTER (gap > 22) OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY fecha) AS spell FROM {_GAPS})
GROUP BY {OFFER_KEY_SQL}, spell
"""

LIVE_OFFERS_DAILY = f"""
SELECT as_of, provincia, count(DISTINCT ({OFFER_KEY_SQL})) AS live_offers,
       count(DISTINCT ({OFFER_KEY_SQL})) FILTER (fecha = as_of) AS posted_offers
FROM {_DAYS} JOIN {POSTINGS} ON fecha BETWEEN as_of - 21 AND as_of
GROUP BY as_of, provincia
"""

# The exact counts that approx_live_offers estimates.
LIVE_OFFERS_BY_BOARD = f"""
SELECT as_of, board AS plataforma, count(DISTINCT ({OFFER_KEY_SQL})) AS live_offers,
       count(DISTINCT empresa) FILTER (NOT {missing("empresa")}) AS employers
FROM {_DAYS} JOIN (SELECT *, plataforma AS board FROM {POSTINGS}) ON fecha BETWEEN as_of - 21 AND as_of
GROUP BY as_of, ROLLUP (board)
"""

RETENTION_WHAT_IF = f"""
WITH gaps AS {_GAPS}
SELECT retention_days,
       (SELECT count(*) FROM gaps WHERE is_newest AND fecha >= DATE '2024-03-31' - retention_days) AS snapshot_rows,
       (SELECT count(*) FROM gaps WHERE gap <= retention_days + 1) AS renewals,
       (SELECT count(*) FROM gaps WHERE gap > retention_days + 1) AS comebacks
FROM (VALUES (7), (14), (21), (28), (35)) AS choices(retention_days)
"""

LATE_BATCH_LOSS = f"""
SELECT plataforma, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_rows,
       coalesce(max(delay) FILTER (delay > 0), 0)::INT AS max_delay_days, count(DISTINCT ({OFFER_KEY_SQL})) AS offers,
       offers - count(DISTINCT ({OFFER_KEY_SQL})) FILTER (delay <= 0) AS lost_offers
FROM (SELECT *, {to_business_date("landed_at")} - batch_date AS delay FROM scraped_offers)
GROUP BY plataforma
"""

MISSING_BATCH_DAYS = f"""
WITH silent AS (
    SELECT plataforma, as_of
    FROM boards,
         {date_spine("(SELECT min(batch_date) FROM scraped_offers)", "(SELECT max(batch_date) FROM scraped_offers)")}
    EXCEPT SELECT plataforma, batch_date FROM scraped_offers
)
SELECT plataforma, min(as_of) AS gap_start, max(as_of) AS gap_end, count(*)::INT AS gap_days
FROM (SELECT *, as_of - (row_number() OVER (PARTITION BY plataforma ORDER BY as_of))::INT AS run FROM silent)
GROUP BY plataforma, run
"""

CRAWL_HEALTH = """
SELECT plataforma, crawl_date, count(DISTINCT crawl_id) AS crawls, count(*) AS responses,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(DISTINCT (crawl_id, url)) AS pages_asked,
       pages_asked - count(DISTINCT (crawl_id, url)) FILTER (http_status = 200) AS pages_lost,
       max(epoch_us(fetched_at) - epoch_us(began)) // 1000000 AS longest_crawl_seconds
FROM (SELECT *, min(fetched_at) OVER (PARTITION BY plataforma, crawl_date, crawl_id) AS began FROM listing_pages)
GROUP BY plataforma, crawl_date
"""

FIELD_COMPLETENESS = f"""
SELECT plataforma, field_name, count(*) FILTER (bare IS NULL) AS null_rows, count(*) FILTER (bare = '') AS blank_rows,
       count(*) FILTER (bare IN ('Sin Data', 'Sin data')) AS placeholder_rows,
       count(*) FILTER (NOT {missing("bare")}) AS filled_rows,
       count(DISTINCT bare) FILTER (NOT {missing("bare")}) AS distinct_values
FROM (SELECT *, {strip("value")} AS bare FROM {_FIELD_VALUES})
GROUP BY plataforma, field_name
"""

LAYOUT_DRIFT_ALERTS = f"""
WITH days AS (
    SELECT plataforma, batch_date, field_name, count(*) AS n, count(*) FILTER (NOT {missing("value")}) AS filled
    FROM {_FIELD_VALUES} GROUP BY ALL
)
SELECT d.plataforma, d.batch_date, d.field_name, d.n AS day_rows, d.filled / d.n AS day_share,
       sum(p.filled) / sum(p.n) AS prior_share
FROM days d JOIN days p
  ON p.plataforma = d.plataforma AND p.field_name = d.field_name AND d.batch_date - p.batch_date BETWEEN 1 AND 7
GROUP BY d.plataforma, d.batch_date, d.field_name, d.n, d.filled
HAVING d.n >= 5 AND sum(p.n) >= 5 AND 2 * d.filled * sum(p.n) < sum(p.filled) * d.n
"""

RUN_LOG_SUMMARY = r"""
WITH lines AS (
    SELECT file_path, regexp_extract(line_text,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) - ([A-Z]+) - \[[^\]]*\] - (.*)', ['stamp', 'level', 'message']) AS entry,
        try_strptime(entry['stamp'], '%Y-%m-%d %H:%M:%S') AS logged_at
    FROM (SELECT DISTINCT * FROM run_logs)
)
SELECT file_path, count(logged_at) AS entries, count(*) - count(logged_at) AS other_lines,
       count(logged_at) FILTER (entry.level = 'WARNING') AS warnings,
       count(logged_at) FILTER (entry.level = 'ERROR') AS errors,
       count(logged_at) FILTER (regexp_matches(entry.message, '^página \d+ recibida')) AS pages_loaded,
       date_diff('second', min(logged_at), max(logged_at)) AS run_seconds
FROM lines GROUP BY file_path
"""


def _last_logged_count(message: str) -> str:
    row_count = rf"try_cast(regexp_extract(line_text, '\] - {message}: (\d{{1,18}}) filas$', 1) AS BIGINT)"
    return f"arg_max({row_count}, line_no) FILTER ({row_count} IS NOT NULL)"


MERGE_LOG_CONTINUITY = rf"""
WITH merges AS (
    SELECT name.folder AS folder, {parse_iso_date("name.day")} AS run_date, {_last_logged_count("base leída")} AS rows_before,
           {_last_logged_count("lote leído")} AS rows_in, {_last_logged_count("base guardada")} AS rows_after
    FROM (SELECT *, regexp_extract(file_path, '(?s)^(.*)/log_Fusion_([^/]*)\.log$', ['folder', 'day']) AS name
          FROM run_logs)
    GROUP BY name
)
SELECT m.*, p.rows_after AS last_saved, m.rows_before = p.rows_after AS continuous
FROM merges m ASOF LEFT JOIN (FROM merges WHERE rows_after IS NOT NULL) p
  ON m.folder = p.folder AND m.run_date > p.run_date
WHERE m.run_date IS NOT NULL
"""
