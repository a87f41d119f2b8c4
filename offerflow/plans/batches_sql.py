"""DuckDB SQL reference implementations of the ``batches`` queries."""

from offerflow.plans.sql_parts import (
    OFFER_KEY_SQL,
    parse_iso_date,
    parse_filename_date,
    strip,
)

_HEADER = (
    "Fecha,Plataforma,Provincia,Localidad,Oferta_Empleo,Salario,Modalidad,"
    "Tipo_Contrato,Tipo_Jornada,Experiencia,Empresa,Requisitos"
)
_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'
_RECORD = rf"{_FIELD}(?:,{_FIELD}){{11}}"

# One row per file, with its validation status (``verdict``) and parsed ``records``, each a list of twelve values.
_PARSED_BATCH_FILES = rf"""
WITH named AS (
    SELECT file_path, {parse_filename_date(2, ".csv")} AS batch_date,
           regexp_full_match(csv_text, '(?:\r?\n)*{_HEADER}(?:(?:\r?\n)+{_RECORD})*(?:\r?\n)*') AS is_sound,
           regexp_extract_all(csv_text || chr(10), '({_RECORD})\r?\n', 1)[2:] AS lines
    FROM batch_files
), parsed AS (
    SELECT file_path, batch_date, CASE WHEN is_sound AND batch_date IS NOT NULL THEN [
        [CASE WHEN f[1] = '"' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE nullif(f, '') END
         FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)]
        FOR line IN lines
    ] END AS records
    FROM named
)
SELECT *, CASE WHEN batch_date IS NULL THEN 'stray' WHEN records IS NULL THEN 'unreadable'
               WHEN len([r FOR r IN records IF r[1] <> '' AND {parse_iso_date("r[1]")} IS NULL]) > 0 THEN 'bad_date'
               ELSE 'ok' END AS verdict
FROM parsed
"""

_RECORDS = f"SELECT file_path, batch_date, unnest(records) AS record FROM ({_PARSED_BATCH_FILES}) WHERE verdict = 'ok'"
_TEXT_FIELDS = ", ".join(
    f"record[{index}] AS {name}"
    for index, name in enumerate(OFFER_KEY_SQL.split(", "), 2)
)

BATCH_FILE_AUDIT = f"SELECT file_path, batch_date, verdict, len(records) AS record_count FROM ({_PARSED_BATCH_FILES})"

BATCH_CSV_SCAN = f"SELECT file_path, batch_date, try_cast(record[1] AS DATE) AS fecha, {_TEXT_FIELDS} FROM ({_RECORDS})"

BATCH_SELECT_BY_DATE = f"SELECT fecha, {OFFER_KEY_SQL} FROM ({BATCH_CSV_SCAN}) WHERE batch_date = DATE '2024-02-05'"

CAST_FECHA = f"""
SELECT record[1] AS fecha_text, try_cast(record[1] AS DATE) AS fecha, count(*) AS record_count
FROM ({_RECORDS}) WHERE batch_date = DATE '2024-02-05' GROUP BY ALL
"""

BATCH_CSV_SINK = f"SELECT batch_date, fecha, {OFFER_KEY_SQL} FROM scraped_offers"

VALIDATE_OFFERS = f"""
SELECT row_id, reasons = '' AS is_valid, reasons
FROM (
    SELECT row_id, concat_ws(',',
        CASE WHEN fecha IS NULL THEN 'no_date' END,
        CASE WHEN fecha > batch_date THEN 'future_date' END,
        CASE WHEN fecha < batch_date THEN 'old_date' END,
        CASE WHEN {strip("oferta_empleo")} = '' THEN 'no_title' END,
        CASE WHEN plataforma NOT IN (SELECT plataforma FROM boards) THEN 'unknown_board' END) AS reasons
    FROM scraped_offers
)
"""

EXPIRED_FILES = f"""
SELECT kind, file_path, file_date, (DATE '2024-02-26' - file_date)::INT AS age_days
FROM (
    SELECT 'batch' AS kind, file_path, {parse_filename_date(2, ".csv")} AS file_date, 21 AS days FROM batch_files
    UNION SELECT 'log', file_path, {parse_filename_date(3, ".log")}, 15 FROM run_logs
)
WHERE age_days >= days
"""
