"""DuckDB reference SQL for the ``snapshot`` queries that do not require HTML parsing."""

from offerflow.plans.batches_sql import BATCH_CSV_SCAN, BATCH_FILE_AUDIT
from offerflow.plans.sql_parts import OFFER_KEY_SQL, POSTINGS, to_business_date


def merged(delta: str, as_of: str = "max(batch_date)") -> str:
    """Build a query that merges ``delta`` into the base snapshot. An empty delta leaves it unchanged."""
    return f"""
WITH delta AS MATERIALIZED ({delta})
SELECT max(fecha) AS fecha, {OFFER_KEY_SQL}
FROM (SELECT fecha, {OFFER_KEY_SQL} FROM base_snapshot UNION ALL SELECT fecha, {OFFER_KEY_SQL} FROM delta)
GROUP BY {OFFER_KEY_SQL}
HAVING (SELECT count(*) FROM delta) = 0 OR max(fecha) >= (SELECT {as_of} - 21 FROM delta LIMIT 1)
"""


def _select_accepted_records(file_predicate: str) -> str:
    return f"""
WITH chosen AS (SELECT * FROM ({BATCH_FILE_AUDIT}) JOIN batch_files USING (file_path) WHERE {file_predicate})
SELECT * FROM ({BATCH_CSV_SCAN})
WHERE file_path IN (SELECT file_path FROM chosen)
  AND batch_date NOT IN (SELECT batch_date FROM chosen WHERE verdict = 'bad_date')
"""


SNAPSHOT_SCAN = f"SELECT fecha, {OFFER_KEY_SQL} FROM base_snapshot"

SNAPSHOT_SINK = SNAPSHOT_SCAN

UNION_BATCHES = f"SELECT fecha, {OFFER_KEY_SQL} FROM ({BATCH_CSV_SCAN}) UNION ALL SELECT fecha, {OFFER_KEY_SQL} FROM scraped_offers"

APPEND_TO_SNAPSHOT = (
    f"{SNAPSHOT_SCAN} UNION ALL SELECT fecha, {OFFER_KEY_SQL} FROM scraped_offers"
)

RETAIN_RECENT = f"SELECT * FROM {POSTINGS} WHERE fecha >= DATE '2024-03-10'"

KEEP_LATEST = f"SELECT * FROM {POSTINGS} QUALIFY row_number() OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY fecha DESC) = 1"

SORT_BY_RECENCY = """
SELECT row_id, fecha, row_number() OVER (ORDER BY fecha DESC NULLS LAST, row_id) AS recency_no FROM scraped_offers
"""

REFRESH_SNAPSHOT = merged(
    "SELECT * FROM scraped_offers WHERE batch_date <= DATE '2024-02-18'",
    "DATE '2024-02-18'",
)

SNAPSHOT_CHANGES = f"""
WITH old_offers AS (SELECT struct_pack({OFFER_KEY_SQL}) AS offer, fecha AS old_fecha FROM base_snapshot),
new_offers AS (SELECT struct_pack({OFFER_KEY_SQL}) AS offer, fecha AS new_fecha FROM ({REFRESH_SNAPSHOT}))
SELECT unnest(coalesce(o.offer, n.offer)),
       CASE WHEN old_fecha IS NULL THEN 'added' WHEN new_fecha IS NULL THEN 'expired' ELSE 'renewed' END AS change_kind,
       old_fecha, new_fecha
FROM old_offers o FULL JOIN new_offers n ON o.offer IS NOT DISTINCT FROM n.offer
WHERE old_fecha IS DISTINCT FROM new_fecha
"""

DAILY_MERGE = merged(_select_accepted_records("batch_date = DATE '2024-02-05'"))

REFRESH_INCREMENTAL = merged(
    _select_accepted_records(
        f"batch_date BETWEEN DATE '2024-02-05' AND DATE '2024-02-18' AND {to_business_date('landed_at')} <= batch_date"
    )
)
