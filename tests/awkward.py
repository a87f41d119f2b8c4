"""Input tables sampled at random from edge-case values. All data, including the malformed records, is synthetic."""

from datetime import date
from random import Random

from tests.support import HEADER, Record, csv_text, day, timestamp_at, offer

NBSP = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

BOARDS = [
    {"plataforma": name, "layout": layout, "base_url": "https://board.example/"}
    for name, layout in [
        ("Uno", "list"),
        ("Dos", "grid"),
        ("Tres ñ/%", "tile"),
        ("Mudo", "list"),
        ("Raro", "carousel"),
    ]
]
PROVINCES = [
    {"provincia": name, "slug": slug}
    for name, slug in [
        ("Alto Río", "alto-rio"),
        ("Bajo Río", "bajo-rio"),
        ("Campo Real", "real"),
        ("Sorva", "z-sorva"),
        ("Sorba", "a-sorba"),
        ("Ávila", "avila"),
    ]
]

_PLATFORMS = ["Uno", "Dos", "Tres ñ/%", "uno", "Raro", ""]
_MISSING = [None, "", "Sin Data", "Sin data", " Sin Data ", NBSP]
_TEXTS = {
    "provincia": [
        *_MISSING,
        *[
            "Alto Río",
            "Alto Río ",
            f"ALTO RI{COMBINING_ACUTE}O",
            "Río",
            "Real",
            "Sorxa",
            "Sorv",
            "Ávila",
            "Avilas!",
            "¿?",
        ],
    ],
    "localidad": [
        None,
        "",
        'Los "Tres", Ríos',
        "a\r\nb",
        "a\rb",
        "fin\\",
        "N/A",
        "\\N",
    ],
    "oferta_empleo": [
        *[
            "",
            IDEOGRAPHIC_SPACE,
            "Sin Data",
            "🚀",
            "Cocina",
            "cocinas",
            "Ingeniero/a de datos",
            "DATOS: ingeniero",
        ],
        *[
            "Ingeniero/a de datos (H/M)",
            "Ingeniero/a de datos sénior",
            f"Te{COMBINING_ACUTE}cnico\nde red",
            "Técnico de red",
        ],
    ],
    "salario": [
        *[
            None,
            "",
            "Sin Data",
            "21.500 €",
            "21.500,5€",
            "1.000 - 2.000 €/MES",
            "18.000€",
            "10 € b/h",
            "0 €",
        ],
        *[
            "9,75-8 €/hora al mes",
            "1,2,3 €",
            "1..2 €",
            "1, 2 €",
            "1 2 3 €",
            "30.000",
            "€",
            "1,5.000 €",
        ],
        *[
            "999.999.999.999 € b/h",
            "1234567890123 €",
            "0,00000000001 €",
            "5 - 1234567890123 €",
        ],
    ],
    "modalidad": [
        None,
        "Sin Data",
        "Sin data",
        "Presencial",
        "Híbrido",
        "100% remoto",
        " Híbrido",
    ],
    "tipo_contrato": [None, "", "Temporal", " Temporal"],
    "empresa": [
        *_MISSING,
        *[
            "Horno del Sur",
            "HORNO DEL SUR, S.L.",
            "Horno del sur.png",
            "Horno del Sor",
            "Hornos del Sor",
            "¡!",
            "¿?",
        ],
        *[
            "Talleres",
            "Tallere",
            "Acme",
            "Acne",
            "Acme SA",
            "Ñu 🚀",
            "Ñu \N{FULLWIDTH LATIN SMALL LETTER A}",
        ],
    ],
}
_SKILLS = [
    "SQL",
    "sql ",
    "Inglés",
    "Ingles",
    "C++",
    "x-y",
    "-z",
    f"{NBSP}Redes",
    "",
    "Go",
    "Sin Data",
]

_DATE_TEXTS = [
    None,
    "",
    "ayer",
    "31/02/2024",
    "05/02/24",
    " 05/02/2024",
    "05/02/2024\n",
    "1/1/0000",
    "04/02/2024",
]
_FRESH_DATE_TEXTS = ["05/02/2024", "5/2/2024", "desde 05/02/2024"]
_LOCATION_TEXTS = [
    *[
        None,
        "",
        "-",
        "Alba",
        " Alba ",
        "Alba -",
        f"Alba{NBSP}-{NBSP}Real",
        "Alba-Sur - Real",
        "A, B, C",
        "Alba,",
    ],
    *["Todo Campo Real", "Todo Real ", "Todos", "todo Real", "Todolella, Real"],
]
_META_LINES = [
    *[
        None,
        "",
        "-",
        "05/02/2024",
        "Real (Híbrido) - 05/02/2024Nueva30.000€ - 36.000€ b/a",
        "100% remoto - ayer",
    ],
    *[
        "100% remoto - 05/02/2024Actualizada",
        "Real-05/02/2024Nueva",
        "Alba-Sur - 05/02/2024",
        "Real - 04/02/2024 1",
    ],
    *[
        "a) b (c - 05/02/2024ActuaNuevalizada12",
        "(x - 5/2/2024",
        "Real - 5/2/2024Nueva",
        "🚀() - 05/02/2024🚀",
    ],
]
_LOGOS = [
    None,
    "",
    "/img/",
    "/img/logo_HORNO_Sur.svg",
    "logo_ñu.png",
    "a/.slogo_vg",
    "/x/LOGO_A.SVG",
    "_a",
]


def _offers(rng: Random, count: int) -> list[Record]:
    """Generate offers, many of them near-duplicates that differ from an earlier offer in a single field."""
    offers = []
    for _ in range(count):
        row = offer("", None, plataforma=rng.choice(_PLATFORMS))
        row.update({column: rng.choice(values) for column, values in _TEXTS.items()})
        row["requisitos"] = (
            " -".join(rng.choices(_SKILLS, k=rng.randrange(8)))
            if rng.random() < 0.9
            else None
        )
        if offers and rng.random() < 0.5:
            changed_column = rng.choice(
                ["salario", "plataforma", "localidad", "oferta_empleo"]
            )
            row = {**rng.choice(offers), changed_column: row[changed_column]}
        offers.append(row)
    return offers


def _generate_scraped_offers(rng: Random, offers: list[Record]) -> list[Record]:
    rows = []
    for index in range(1500):
        batch_day = rng.choice([-2, 1, 2, 3, 4, 5, 13, 14, 24, 25, 26, 47, 48, 57])
        row = {
            **rng.choice(offers[:1] if index % 3 == 0 else offers),
            "row_id": (index - 700) * 1_000_000_007,
            "batch_date": day(batch_day),
            "fecha": rng.choice(
                [day(batch_day)] * 6
                + [None, day(batch_day - 21), day(batch_day - 22), day(batch_day + 9)]
            ),
            # The business day ends eight hours after timestamp_at(0).
            "landed_at": timestamp_at(
                batch_day * 86_400
                + rng.choice([-86_400, 0, 28_799.999, 28_800, 900_000])
            ),
        }
        rows.append({**row, "empresa": None} if batch_day == 5 else row)
    return rows


def _generate_batch_files(rng: Random, offers: list[Record]) -> list[Record]:
    name_templates = ["Uno_{}.csv"] * 5 + [
        "_{}.csv",
        "ñ:+%41_{}",
        f"U_ {{}}{NBSP}.csv_x",
    ]
    name_templates += ["Uno_{}.csv.tmp", "{}.csv", "U_2024-2-5"]
    dir_templates = [
        "n{}/",
        "n{}/sub/",
        "/n{}//",
        "../n{}/",
        "_n{}/",
        "n={}/",
        "n[{}]*/",
    ]
    files = []
    for index in range(150):
        batch_day = rng.choice([-30, 0, 0, 0, 1, 3, 4, 13, 15])
        dates = [day(batch_day), day(batch_day), None, "", day(-21)]
        rows = [{**rng.choice(offers), "fecha": rng.choice(dates)} for _ in range(4)]
        text = csv_text(rows[: rng.randrange(5)], rng.choice(["\n", "\r\n", "\n\n"]))
        variants = [text] * 6 + [
            None,
            "",
            "\n",
            text.rstrip("\r\n"),
            text[len(HEADER) :],
            text.lower(),
            text + "a,b\n",
        ]
        variants += [text + "," * 11 + '"cut', text + "," * 12, text + "," * 11]
        if batch_day == 3:
            variants += [
                text + bad_date + "," * 11
                for bad_date in ("2024-02-30", "2024-2-5", " 2024-02-05", "0000-01-01")
            ]
        path = rng.choice(dir_templates).format(index) + rng.choice(
            name_templates
        ).format(day(batch_day))
        landed_at = timestamp_at(
            batch_day * 86_400 + rng.choice([0, 0, 28_799, 28_800])
        )
        files.append(
            {
                "file_path": path,
                "landed_at": landed_at,
                "csv_text": rng.choice(variants),
            }
        )
    return files


def _generate_card(rng: Random) -> Record:
    return {
        "has_body": rng.choice([True] * 8 + [False, None]),
        "title": rng.choice([None, *_TEXTS["oferta_empleo"]]),
        "employer": rng.choice(_TEXTS["empresa"]),
        "logo_src": rng.choice(_LOGOS),
        "location_text": rng.choice(_LOCATION_TEXTS),
        "date_text": rng.choice(_DATE_TEXTS + _FRESH_DATE_TEXTS * 8),
        "salary_text": rng.choice(_TEXTS["salario"]),
        "hours_text": rng.choice(_TEXTS["localidad"]),
        "contract_text": rng.choice(_TEXTS["tipo_contrato"]),
        "meta_text": rng.choice(_META_LINES),
        "skills": rng.choice(
            [None, [], [None], [""], ["", ""], [" a", None, "a", "b "]]
        ),
    }


def _generate_offer_cards(rng: Random) -> list[Record]:
    return [
        {
            **rng.choice(BOARDS),
            **_generate_card(rng),
            "card_id": card_id,
            "crawl_id": rng.randrange(150),
            "crawl_date": rng.choice([day(0)] * 9 + [day(-1)]),
            "page_no": rng.choice([-1, 0, 1, 1, 2, 4, 28, 29, 30]),
            "card_no": rng.randint(1, 2),
        }
        for card_id in range(900)
    ]


def card_html(layout: str, card: Record) -> str:
    """Render a card as HTML, omitting elements for null or missing fields."""

    def render_field(name: str, prefix: str, suffix: str = "") -> str:
        return "" if card.get(name) is None else f"{prefix}{card[name]}{suffix}"

    if layout == "list":
        return (
            f"<li>{render_field('title', '<H3> ', '</h3>')}{render_field('location_text', '<p class=cards__subtitle>', '</p>')}"
            f"<div class='x cards__logo'><img alt='a > b' {render_field('logo_src', 'SRC="', '"')}></div>"
            f"<div class=cards__footer><div class=cards__salary-info>{render_field('salary_text', '<span>')}</div>"
            f"<div class=cards__time-info>{render_field('date_text', '<span>', '</span>')}</div></div></li>"
        )
    if layout == "grid":
        tags = "".join(f"<span>{tag or ''}</span>" for tag in card.get("skills") or [])
        body = (
            f"<div class='col-10  col-md-9 col-lg-7'><h3>{render_field('title', '<a>', '<!-- <a>x</a> --></a>')}</h3>"
            f"{render_field('employer', '<a class="text-primary link-muted">', '&amp;</a>')}"
            f"{render_field('meta_text', '<span class="d-block d-lg-none text-gray-800">', '<br></span>')}"
            f"{'' if card.get('skills') is None else f'<span class="hidden-md-down text-gray-800">{tags}'}</div>"
        )
        return f"<div>{body if card.get('has_body', True) else 'advert'}</font></div>"
    return (
        f"<div class='listado2014 card oferta'><div class=title-block>{render_field('title', '<a>')}</div>"
        f"<a class=empresa>{render_field('employer', '<span>')}</a><div class=info-oferta>"
        f"<span class=loc><span class=location>beside{render_field('location_text', '<span>', '</span>')}</span></span>"
        f"{render_field('date_text', '<span class=fecha>')}</div><p class=oi><span class=''>x</span>"
        f"{render_field('salary_text', '<span class=salario>', '</span>')}{render_field('contract_text', '<span>', '</span>')}"
        f"{render_field('hours_text', '<span class=oilast>')}</div>"
    )


def page_html(layout: str, cards: list[Record]) -> str:
    """Render a page of cards, including a decoy card inside a script element."""
    opening_tags = {
        "list": "<div class=rand-job-search-results><ul>",
        "grid": "<div class='col-12 col-sm-12 col-md-12 col-lg-9'>",
    }.get(layout, "")
    decoy = f"<script>{opening_tags}{card_html(layout, {'title': 'decoy'})}</script>"
    return f"<!DOCTYPE html>{decoy}<body>{opening_tags}{''.join(card_html(layout, card) for card in cards)}"


def _generate_listing_pages(rng: Random) -> list[Record]:
    url_suffixes = {
        "list": [
            "",
            "pg-2/",
            "pg-3/#top",
            "pg-2",
            "PG-2/",
            "pg-0/",
            "pg-29/",
            "pg-30/",
            "pg-1234567890/",
            "#pg-4/",
        ],
        "grid": [
            *["", "?pagina=2", "?a=1&pagina=x&pagina=3&pagina=4"],
            *["?xpagina=2", "?pagina=30", "&pagina=5", "#?pagina=6"],
        ],
        "tile": [
            *["", "?DESDE=41", "?DESDE=40#x", "?a&DESDE=81&b"],
            *["?desde=41", "?DESDE=0", "?DESDE=1160", "?DESDE=1161"],
        ],
    }
    responses = []
    for index in range(500):
        crawl_id = rng.randrange(45)
        board = (
            BOARDS[crawl_id % 3]
            if crawl_id < 42
            else {**BOARDS[4], "plataforma": _PLATFORMS[crawl_id - 39]}
        )
        html = page_html(
            board["layout"], [_generate_card(rng) for _ in range(rng.randrange(5))]
        )
        response = {
            "response_id": -index,
            "crawl_id": crawl_id,
            "plataforma": board["plataforma"],
            "crawl_date": rng.choice([day(0)] * 9 + [day(-1)]),
            "fetched_at": timestamp_at(
                rng.randrange(8) * 300 + rng.choice([0, 0, 0, 0.000001, 0.5, 299.5])
            ),
            "url": "https://board.example/"
            + rng.choice(url_suffixes.get(board["layout"], [""])),
            "http_status": rng.choice([200, 200, 200, 200, 404, None]),
            "html": rng.choice([html] * 10 + [None, ""]),
        }
        responses.append(response)
    return responses


def _generate_run_logs(rng: Random) -> list[Record]:
    timestamps = [
        "2024-02-05 23:59:59",
        "2024-02-06 00:10:00",
        "2099-01-01 00:00:00",
        "2024-02-30 10:00:00",
    ]
    timestamps += ["2024-02-05 25:00:00", " 2024-02-05 10:00:00", "2024-03-31 02:30:00"]
    prefixes = [
        "INFO - [Uno]",
        "WARNING - [a - b]",
        "ERROR - []",
        "info - [Uno]",
        "ERROR - [a]b]",
        "ERRORS - [Uno]",
    ]
    messages = [
        "",
        "página 2 recibida - x",
        "Página 2 recibida",
        "x] - página 2 recibida",
        "base leída: 7 filas\n",
    ]
    messages += [
        f"{event}: {n} filas"
        for event in ("base leída", "lote leído", "base guardada")
        for n in (5, 6, 10**18)
    ]
    name_templates = ["log_Fusion_{}.log"] * 4 + [
        "log_Uno_{}.log",
        "log_Envio_Nube_{}.log",
        "log_Fusion_{}.log.1",
    ]
    days = [day(-10), day(5), day(6), day(7), day(20), "2024-02-30"]
    lines = []
    for line_no in range(600):
        path = rng.choice(["a/", "a/b/", "/", ""]) + rng.choice(name_templates).format(
            rng.choice(days)
        )
        text = (
            f"{rng.choice(timestamps)} - {rng.choice(prefixes)} - {rng.choice(messages)}"
            if line_no % 9
            else ""
        )
        lines += [
            {"file_path": path, "line_no": line_no, "line_text": text}
        ] * rng.choice([1, 1, 2])
    return lines


def generate_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate all input tables, keyed by table name."""
    rng = Random(seed)
    offers = _offers(rng, 400)
    distinct_offers = {
        tuple(row.values()): row for row in offers[300:] + _offers(rng, 40)
    }.values()
    dates = [day(-22), day(-21), day(-9), day(-8), day(-1), day(70), date(1500, 1, 1)]
    return {
        "boards": BOARDS,
        "provinces": PROVINCES,
        "base_snapshot": [
            {**row, "fecha": rng.choice(dates)} for row in distinct_offers
        ],
        "scraped_offers": _generate_scraped_offers(rng, offers),
        "batch_files": _generate_batch_files(rng, offers),
        "offer_cards": _generate_offer_cards(rng),
        "listing_pages": _generate_listing_pages(rng),
        "run_logs": _generate_run_logs(rng),
    }
