"""DuckDB SQL reference implementations of the ``extraction`` queries that do not require HTML parsing."""

from offerflow.plans.sql_parts import to_business_date

PAGE_SCAN = r"""
WITH loaded AS (
    SELECT *, split_part(url, '#', 1) AS address,
           string_split(regexp_extract(address, '(?s)\?(.*)', 1), '&') AS parameters
    FROM listing_pages JOIN boards USING (plataforma)
    WHERE http_status = 200
), numbered AS (
    SELECT *, CAST(coalesce(CASE layout
        WHEN 'list' THEN try_cast(regexp_extract(address, 'pg-(\d{1,9})/$', 1) AS INT)
        WHEN 'grid' THEN [p[8:] FOR p IN parameters IF regexp_full_match(p, 'pagina=\d{1,9}')][1]::INT
        WHEN 'tile' THEN ([p[7:] FOR p IN parameters IF regexp_full_match(p, 'DESDE=\d{1,9}')][1]::INT + 39) // 40
    END, 1) AS INT) AS page_no
    FROM loaded
)
SELECT crawl_id, page_no, response_id, plataforma, layout, crawl_date, length(html)::INT AS html_chars
FROM numbered
QUALIFY row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY fetched_at, response_id) = 1
"""

BUSINESS_DATE = f"""
SELECT response_id, {to_business_date("fetched_at")} AS business_day, business_day - 1 AS previous_day,
       business_day - 21 AS cutoff, business_day <> crawl_date AS off_day
FROM listing_pages
"""
