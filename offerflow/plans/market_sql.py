"""DuckDB reference SQL for the ``market`` queries, including exact baselines for the approximate ones."""

from offerflow.plans.sql_parts import OFFER_KEY_SQL, OFFERS, form, missing, strip, words

OFFER_SKILLS = f"""(
    SELECT DISTINCT offer_id, lower({strip("piece")}) AS skill
    FROM (SELECT offer_id, unnest(string_split(requisitos, ' -')) AS piece FROM {OFFERS} WHERE requisitos <> 'Sin Data')
    WHERE skill <> ''
)"""

# Rows with a parseable salary, with the amounts cast to exact decimals.
_PARSED_SALARIES = rf"""(
    WITH found AS (
        SELECT row_id, lower(salario) AS wording,
               [replace(n, '.', '') FOR n IN regexp_extract_all(salario, '\d+(?:[.,]\d+)*')] AS numbers
        FROM scraped_offers
        WHERE contains(salario, '€') AND len(numbers) IN (1, 2)
          AND list_bool_and([len(string_split(n, ',')) <= 2 AND length(replace(n, ',', '')) <= 12 FOR n IN numbers])
    )
    SELECT row_id, [try_cast(replace(n, ',', '.') AS DECIMAL(24, 11)) FOR n IN numbers] AS amounts,
           list_min(amounts) AS low, list_max(amounts) AS high,
           CASE WHEN contains(wording, 'hora') OR contains(wording, 'b/h') THEN 'hour'
                WHEN contains(wording, 'mes') OR contains(wording, 'b/m') THEN 'month' ELSE 'year' END AS pay_period,
           (low + high) * CASE pay_period WHEN 'hour' THEN 900.0 WHEN 'month' THEN 6.0 ELSE 0.5 END AS annual
    FROM found
)"""


def _clean_column(name: str) -> str:
    return f"CASE WHEN {missing(strip(name))} THEN 'Sin Data' ELSE {strip(name)} END AS {name}"


DASHBOARD_COUNTS = f"""
SELECT plataforma, provincia, modalidad, tipo_contrato, count(*) AS offers,
       count(DISTINCT empresa) FILTER (empresa <> 'Sin Data') AS employers, max(fecha) AS newest_fecha
FROM (SELECT fecha, {", ".join(map(_clean_column, ["plataforma", "provincia", "modalidad", "tipo_contrato", "empresa"]))}
      FROM base_snapshot)
GROUP BY CUBE (plataforma, provincia, modalidad, tipo_contrato)
HAVING offers > 0
"""

OFFER_SEARCH = f"""
SELECT search_text, offer_id, oferta_empleo, newest_fecha
FROM {OFFERS}, (VALUES ('ingeniero datos'), ('TÉCNICO inglés'), ('cocina')) AS searches(search_text)
WHERE list_has_all({words("oferta_empleo")} || {words("requisitos")}, {words("search_text")})
"""

TOP_EMPLOYERS_BY_PROVINCE = f"""
WITH counts AS (
    SELECT provincia, empresa, count(*) AS offers
    FROM (SELECT {strip("provincia")} AS provincia, {strip("empresa")} AS empresa FROM {OFFERS})
    WHERE provincia IN (SELECT provincia FROM provinces) AND NOT {missing("empresa")}
    GROUP BY ALL
)
SELECT provincia, (row_number() OVER (PARTITION BY provincia ORDER BY offers DESC, empresa))::INT AS place,
       empresa, offers, offers / sum(offers) OVER (PARTITION BY provincia) AS offer_share
FROM counts QUALIFY place <= 10
"""

EMPLOYER_REPOSTS = f"""
SELECT empresa, count(DISTINCT ({OFFER_KEY_SQL})) AS offers, count(DISTINCT ({OFFER_KEY_SQL})) FILTER (gap > 0) AS reposted_offers,
       count(gap) AS reposts, quantile_cont(gap, 0.5) AS median_gap_days
FROM (
    SELECT *, fecha - lag(fecha) OVER (PARTITION BY {OFFER_KEY_SQL} ORDER BY fecha) AS gap
    FROM (SELECT DISTINCT fecha, {OFFER_KEY_SQL} FROM scraped_offers WHERE fecha IS NOT NULL AND NOT {missing("empresa")})
)
GROUP BY empresa
"""

CROSS_BOARD_OFFERS = f"""
SELECT {form("oferta_empleo")} AS title_form, {form("empresa")} AS employer_form, {form("provincia")} AS province_form,
       count(DISTINCT plataforma) AS board_count, first(plataforma ORDER BY fecha, plataforma) AS first_board,
       min(fecha) AS first_posted, max(fecha) AS last_posted
FROM scraped_offers
WHERE fecha IS NOT NULL AND NOT ({missing("oferta_empleo")} OR {missing("empresa")} OR {missing("provincia")})
GROUP BY title_form, employer_form, province_form
HAVING board_count > 1 AND '' NOT IN (title_form, employer_form, province_form)
"""

# The exact counts that approx_top_titles estimates.
TITLE_COUNTS = f"""
SELECT {form("oferta_empleo")} AS title_form, count(*) AS postings FROM scraped_offers
WHERE title_form <> '' GROUP BY title_form
"""

SALARY_AMOUNTS = f"""
SELECT row_id, low::DOUBLE AS low_eur, high::DOUBLE AS high_eur, pay_period, annual::DOUBLE AS annual_eur
FROM scraped_offers LEFT JOIN {_PARSED_SALARIES} USING (row_id)
"""

SALARY_BY_PROVINCE = f"""
SELECT p.provincia, count(*) AS offers, count(annual_eur) AS priced_offers, avg(annual_eur) AS mean_eur,
       quantile_cont(annual_eur, 0.25) AS p25_eur, quantile_cont(annual_eur, 0.5) AS median_eur,
       quantile_cont(annual_eur, 0.75) AS p75_eur
FROM {OFFERS} o JOIN ({SALARY_AMOUNTS}) ON row_id = offer_id
     LEFT JOIN provinces p ON p.provincia = {strip("o.provincia")}
GROUP BY p.provincia
"""

_KEY_WITHOUT_SALARY = OFFER_KEY_SQL.replace("salario, ", "")

SALARY_REVISIONS = f"""
WITH kept AS (
    SELECT * FROM scraped_offers JOIN {_PARSED_SALARIES} USING (row_id) WHERE fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY_WITHOUT_SALARY}, fecha ORDER BY annual DESC, row_id) = 1
)
SELECT row_id, fecha, annual::DOUBLE AS annual_eur, lag(fecha) OVER by_date AS previous_fecha,
       (lag(annual) OVER by_date)::DOUBLE AS previous_eur
FROM kept
WINDOW by_date AS (PARTITION BY {_KEY_WITHOUT_SALARY} ORDER BY fecha)
QUALIFY annual <> lag(annual) OVER by_date
"""

# The sorted salaries whose quantiles approx_salary_by_skill estimates.
AMOUNTS_BY_SKILL = f"""
SELECT skill, list(annual::VARCHAR::DOUBLE ORDER BY annual) AS amounts
FROM {OFFER_SKILLS} JOIN {_PARSED_SALARIES} ON row_id = offer_id
GROUP BY skill HAVING count(*) >= 5
"""

SKILL_DEMAND_WEEKLY = f"""
WITH weekly AS (
    SELECT DISTINCT date_trunc('week', fecha)::DATE AS week_start, offer_id, skill
    FROM (SELECT fecha, min(row_id) OVER (PARTITION BY {OFFER_KEY_SQL}) AS offer_id FROM scraped_offers)
         JOIN {OFFER_SKILLS} USING (offer_id)
    WHERE fecha IS NOT NULL
), counts AS (SELECT week_start, skill, count(*) AS offers FROM weekly GROUP BY ALL),
totals AS (SELECT week_start, count(DISTINCT offer_id) AS total FROM weekly GROUP BY ALL)
SELECT c.week_start, c.skill, c.offers, c.offers / total AS offer_share, coalesce(p.offers, 0) AS previous_offers
FROM counts c JOIN totals USING (week_start)
     LEFT JOIN counts p ON p.skill = c.skill AND p.week_start = c.week_start - 7
"""

SKILL_PAIRS = f"""
WITH tags AS (SELECT *, count(*) OVER (PARTITION BY skill) AS offers FROM {OFFER_SKILLS})
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS both_offers, a.offers AS a_offers, b.offers AS b_offers,
       count(*) * (SELECT count(DISTINCT offer_id) FROM tags) / (a.offers * b.offers) AS lift
FROM tags a JOIN tags b ON a.offer_id = b.offer_id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.offers, b.offers
HAVING count(*) >= 5
"""


def _extend_itemsets(itemsets: str) -> str:
    return f"""(
    SELECT offer_id, bundle || ' -' || t.skill AS bundle, t.skill, skill_count + 1 AS skill_count
    FROM {itemsets} s JOIN tags t USING (offer_id) WHERE t.skill > s.skill
    QUALIFY count(*) OVER (PARTITION BY s.bundle, t.skill) >= (SELECT greatest(5, n / 200) FROM total)
)"""


SKILL_BUNDLES = f"""
WITH tags AS {OFFER_SKILLS}, total AS (SELECT count(DISTINCT offer_id) AS n FROM tags),
ones AS (SELECT offer_id, skill AS bundle, skill, 1 AS skill_count FROM tags),
twos AS {_extend_itemsets("ones")}, threes AS {_extend_itemsets("twos")}, fours AS {_extend_itemsets("threes")}
SELECT bundle, skill_count, count(*) AS offers, count(*) / (SELECT n FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY bundle, skill_count
"""
