"""DuckDB SQL reference implementations of the ``cleaning`` queries."""

from offerflow.plans.sql_parts import OFFER_KEY_SQL, form, missing, strip


def _parse_day_month_year(expr: str) -> str:
    is_valid_format = rf"regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}}') AND {expr} NOT LIKE '%/0000'"
    return (
        f"CASE WHEN {is_valid_format} THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"
    )


LOCATION_HYPHEN = f"""
SELECT card_id,
       CASE WHEN len(pieces) > 1 THEN {strip("pieces[1]")} ELSE 'Sin Data' END AS localidad,
       CASE WHEN len(pieces) > 1 THEN {strip("pieces[2]")} ELSE 'Sin Data' END AS provincia
FROM (SELECT card_id, string_split(location_text, '-') AS pieces FROM offer_cards WHERE layout = 'list')
"""

LOCATION_COMMA = f"""
SELECT card_id, place[1] AS localidad, place[2] AS provincia
FROM (
    SELECT card_id, {strip("string_split(location_text, ' ')[-1]")} AS last_word,
           CASE WHEN location_text IS NULL THEN ['Sin Data', 'Sin Data']
                WHEN contains(location_text, 'Todo') THEN ['Todo ' || last_word, last_word]
                WHEN contains(location_text, ',') THEN [{strip("p")} FOR p IN string_split(location_text, ',')]
                ELSE [location_text, location_text] END AS place
    FROM offer_cards WHERE layout = 'tile'
)
"""

META_LINE = f"""
WITH cut AS (
    SELECT card_id, crawl_date, has_body, meta_text, instr(meta_text, '-') AS hyphen,
           left(meta_text, CASE WHEN hyphen > 0 THEN hyphen ELSE length(meta_text) END - 1) AS head,
           substr(meta_text, hyphen + 1) AS tail,
           left({strip("tail")}, 10) AS day_text,
           {strip("replace(replace(substr(tail, 12), 'Nueva', ''), 'Actualizada', '')")} AS pay,
           instr(head, '(') AS opening, instr(head, ')') AS closing
    FROM offer_cards WHERE layout = 'grid'
), dated AS (
    SELECT *, {_parse_day_month_year("day_text")} AS stated, has_body IS NOT TRUE OR stated IS NULL AS silent FROM cut
)
SELECT card_id,
       CASE WHEN silent OR contains(meta_text, '100% remoto') THEN 'Sin Data'
            WHEN opening > 0 AND closing > 0 THEN left(head, opening - 1)
            ELSE {strip("head")} END AS provincia,
       CASE WHEN silent THEN 'Sin Data'
            WHEN contains(meta_text, '100% remoto') THEN '100% remoto'
            WHEN opening > 0 AND closing > 0 THEN substr(head, opening + 1, greatest(closing - opening - 1, 0))
            ELSE 'Sin Data' END AS modalidad,
       CASE WHEN has_body THEN coalesce(stated, crawl_date) END AS posted,
       CASE WHEN silent OR length(pay) < 2 THEN 'Sin Data' ELSE pay END AS salario
FROM dated
"""

POSTING_DATE = f"""
SELECT card_id, {_parse_day_month_year("day_text")} AS posted
FROM (
    SELECT card_id, CASE WHEN layout = 'list' THEN replace(date_text, 'desde ', '') ELSE date_text END AS day_text
    FROM offer_cards WHERE layout IN ('list', 'tile')
)
"""

COMPANY_FROM_LOGO = """
SELECT card_id, coalesce(upper(name[1]) || lower(name[2:]), 'Sin Data') AS empresa
FROM (
    SELECT card_id,
           replace(replace(replace(string_split(logo_src, '/')[-1], 'logo_', ''), '.svg', ''), '_', ' ') AS name
    FROM offer_cards WHERE layout = 'list'
)
"""

REQUIREMENTS_JOIN = f"""
SELECT card_id, CASE WHEN skills IS NULL THEN 'Sin Data'
                     ELSE {strip("coalesce(list_aggregate(skills, 'string_agg', ' -'), '')")} END AS requisitos
FROM offer_cards WHERE layout = 'grid'
"""

CONFORM_OFFERS = f"""
WITH cleaned AS (
    SELECT card_id, posted AS fecha, provincia, localidad, title AS oferta_empleo, salary_text AS salario,
           'Sin data' AS modalidad, empresa
    FROM offer_cards JOIN ({LOCATION_HYPHEN}) USING (card_id) JOIN ({POSTING_DATE}) USING (card_id)
         JOIN ({COMPANY_FROM_LOGO}) USING (card_id)
    UNION ALL BY NAME
    SELECT card_id, posted AS fecha, provincia, coalesce(title, 'Sin Data') AS oferta_empleo, salario, modalidad,
           employer AS empresa, requisitos
    FROM offer_cards JOIN ({META_LINE}) USING (card_id) JOIN ({REQUIREMENTS_JOIN}) USING (card_id)
    UNION ALL BY NAME
    SELECT card_id, posted AS fecha, provincia, localidad, title AS oferta_empleo, salary_text AS salario,
           contract_text AS tipo_contrato, hours_text AS tipo_jornada, employer AS empresa
    FROM offer_cards JOIN ({LOCATION_COMMA}) USING (card_id) JOIN ({POSTING_DATE}) USING (card_id)
)
SELECT card_id, (length(oferta_empleo) > 0 AND fecha = crawl_date) IS TRUE AS fresh, fecha, plataforma,
       coalesce(provincia, 'Sin Data') AS provincia, coalesce(localidad, 'Sin Data') AS localidad, oferta_empleo,
       coalesce(salario, 'Sin Data') AS salario, coalesce(modalidad, 'Sin Data') AS modalidad,
       coalesce(tipo_contrato, 'Sin Data') AS tipo_contrato, coalesce(tipo_jornada, 'Sin Data') AS tipo_jornada,
       'Sin Data' AS experiencia, coalesce(empresa, 'Sin Data') AS empresa,
       coalesce(requisitos, 'Sin Data') AS requisitos
FROM cleaned JOIN offer_cards USING (card_id)
"""

FILTER_POSTED_ON = (
    f"SELECT card_id, fecha, {OFFER_KEY_SQL} FROM ({CONFORM_OFFERS}) WHERE fresh"
)

_CARDS_WITH_CUTOFF = f"""
WITH cards AS (
    SELECT card_id, crawl_id, page_no, card_no, fresh,
           row_number() OVER (PARTITION BY crawl_id, page_no ORDER BY card_no DESC, card_id DESC) = 1 AS is_last
    FROM ({CONFORM_OFFERS}) JOIN offer_cards USING (card_id)
)
SELECT *, min(page_no) FILTER (is_last AND NOT fresh AND page_no BETWEEN 1 AND 29)
              OVER (PARTITION BY crawl_id) AS stop_page,
       page_no BETWEEN 1 AND coalesce(stop_page, 29) AS kept
FROM cards
"""

PAGE_CUTOFF = f"SELECT card_id, crawl_id, page_no, card_no, fresh, stop_page FROM ({_CARDS_WITH_CUTOFF}) WHERE kept"

CRAWL_TRUNCATION = f"""
SELECT crawl_id, stop_page,
       CASE WHEN stop_page IS NOT NULL THEN 'stale_card' WHEN max(page_no) >= 29 THEN 'page_limit'
            ELSE 'unfinished' END AS reason,
       count(DISTINCT page_no) AS pages_seen,
       count(*) FILTER (fresh AND kept) AS fresh_kept, count(*) FILTER (fresh AND NOT kept) AS fresh_missed
FROM ({_CARDS_WITH_CUTOFF})
GROUP BY crawl_id, stop_page
"""

FOLD_ACCENTS = """
SELECT row_id, strip_accents(oferta_empleo) AS oferta_empleo, strip_accents(provincia) AS provincia,
       strip_accents(localidad) AS localidad, strip_accents(empresa) AS empresa
FROM scraped_offers
"""

PROVINCE_LOOKUP = """
SELECT row_id, provincia, slug,
       'https://empleo.example/trabajo/en_' || slug || '/?diasPublicacion=1&ordenacion=fechaAlta' AS search_url
FROM scraped_offers LEFT JOIN provinces USING (provincia)
"""

PROVINCE_REPAIR = f"""
WITH known AS (SELECT provincia AS name, slug, {form("provincia")} AS known_form FROM provinces),
texts AS (
    SELECT provincia, {form("provincia")} AS form, count(*) AS row_count
    FROM scraped_offers WHERE NOT {missing("provincia")} GROUP BY provincia
), tried AS (
    SELECT *,
        (SELECT name FROM known WHERE known_form = form ORDER BY slug LIMIT 1) AS same,
        (SELECT CASE WHEN count(*) = 1 THEN min(name) END
         FROM known WHERE string_split(known_form, ' ')[-1] = form) AS last_word,
        (SELECT name FROM known WHERE length(form) >= 5 AND levenshtein(form, known_form) <= 2
         ORDER BY levenshtein(form, known_form), slug LIMIT 1) AS near
    FROM texts
)
SELECT provincia, coalesce(same, last_word, near) AS known_provincia,
       CASE WHEN same IS NOT NULL THEN 'same' WHEN last_word IS NOT NULL THEN 'last_word'
            WHEN near IS NOT NULL THEN 'near' ELSE 'none' END AS match_rule,
       row_count
FROM tried
"""
