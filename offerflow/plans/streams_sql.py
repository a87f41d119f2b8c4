"""DuckDB reference SQL for the final output of the ``streams`` queries that do not require HTML parsing."""

from offerflow.plans.batches_sql import BATCH_CSV_SCAN
from offerflow.plans.snapshot_sql import merged
from offerflow.plans.sql_parts import OFFER_KEY_SQL, to_business_date

REFRESH_STREAM = merged(BATCH_CSV_SCAN)

STREAM_ARRIVAL_COUNTS = f"""
SELECT plataforma, date_trunc('hour', timezone('UTC', landed_at)) AS hour_start, count(*) AS row_count,
       count(*) FILTER ({to_business_date("landed_at")} > batch_date) AS late_rows, min(batch_date) AS oldest_batch
FROM scraped_offers GROUP BY ALL
"""

# The offer keys that stream_new_offers emits. Which of an offer's rows triggers the event is unspecified.
UNSEEN_OFFERS = f"SELECT {OFFER_KEY_SQL} FROM scraped_offers EXCEPT SELECT {OFFER_KEY_SQL} FROM base_snapshot"

STREAM_OFFER_EXPIRY = f"""
SELECT {OFFER_KEY_SQL}, fecha AS last_posted, fecha + 22 AS expired_on
FROM (SELECT DISTINCT fecha, {OFFER_KEY_SQL} FROM scraped_offers WHERE fecha IS NOT NULL)
QUALIFY (lead(fecha) OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY fecha) <= expired_on) IS NOT TRUE
    AND expired_on <= (SELECT max(batch_date) FROM scraped_offers)
"""

STREAM_CRAWL_SESSIONS = """
WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY crawl_id ORDER BY fetched_at) AS pause
    FROM listing_pages
), numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY crawl_id ORDER BY fetched_at) AS stalls
    FROM paused
)
SELECT crawl_id, timezone('UTC', min(fetched_at)) AS started_at, timezone('UTC', max(fetched_at)) AS ended_at,
       count(*) AS responses, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures
FROM numbered GROUP BY crawl_id, stalls
"""

STREAM_FETCH_RECOVERY = """
SELECT f.response_id, f.http_status, r.response_id AS recovery_id,
       (epoch_us(r.fetched_at) - epoch_us(f.fetched_at)) // 1000000 AS wait_seconds
FROM listing_pages f LEFT JOIN listing_pages r
  ON r.http_status = 200 AND r.crawl_id = f.crawl_id AND r.url = f.url
 AND epoch_us(r.fetched_at) - epoch_us(f.fetched_at) BETWEEN 1 AND 600000000
WHERE f.http_status IS DISTINCT FROM 200
QUALIFY row_number() OVER (PARTITION BY f.response_id ORDER BY r.fetched_at, r.response_id) = 1
"""
