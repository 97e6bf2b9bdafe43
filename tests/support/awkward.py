"""Generate small input tables sampled from edge-case values.

All data here, including the malformed HTML and files, is synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from html import escape

from advertmart.schema import ID_COLUMNS, POSTING_FIELDS, TEXT_DIMENSIONS

DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 1, 30, 0, 1)
_MISSING = [None, "", "N/A", "null", "N/a", " ", "\u00a0"]

VALUES = {
    "job_title": [
        *["Data Engineer", "Cloud Data Engineer", "BI Analyst"] * 4,
        *[
            "data  engineer",
            "Data\u00a0Engineer",
            "C++ dev, 100% CAFÉ",
            "data_ops",
            "dataXops",
        ],
        *["Analyst" + "🚀" * 248, "Cloud" + "x" * 251, *_MISSING],
    ],
    "company_name": [
        *["Acme", "Bolt, Ltd."] * 6,
        *[
            "ACME ",
            'The "Best" Co\\',
            "Émile",
            "E\u0301mile",
            "\uffee",
            "🚀",
            *_MISSING,
        ],
    ],
    "location": [
        *["York", " york ", "New York", "Leeds"] * 3,
        *[
            "Hybrid, near new york",
            "York\t",
            "Suva",
            "Pole",
            "Nowhere",
            "--",
            *_MISSING,
        ],
    ],
    "salary_range": [
        *["£30,000 - £40,000.01 a year", "£75,000 a year\n", "Up to £60,000 a year"]
        * 2,
        *["£31 an hour", "£600.50 - £635 a day", "£9 - £1 a day", "£1.2.3 - £5 a year"],
        *["£999,999.995 a year", "From £0 a year", "Permanent", "Monday", *_MISSING],
    ],
    "job_url": [
        *["https://www.one.example/hot"] * 25,
        *(f"https://www.one.example/{n}" for n in range(40)),
        *["https://two.example/a.html", "https://two.example/", "a..b.c", *_MISSING],
    ],
    "job_description": [
        *(f"Note {n}: " + "long " * 20 for n in range(30)),
        *[
            "SQL, C++\r\nand .NET",
            "NoSQL JavaScript",
            'say "hi",\n\n"',
            "\rjava\r",
            "sql1 _sql_",
        ],
        *[
            "y" * 29_999 + "a",
            "y" * 29_999 + "b",
            "🚀" * 30_000,
            "z" * 30_001,
            *_MISSING,
        ],
    ],
    "date_extracted": [
        *(
            datetime(2024, 1, 1, 9) + timedelta(days=n * n % 97, microseconds=n)
            for n in range(25)
        ),
        *[
            DST_GAP_TIMESTAMP,
            datetime(2024, 3, 31, 2, 30, 0, 1),
            datetime(2023, 10, 29, 1, 30),
        ],
        *[
            datetime(2024, 2, 29, 23, 59, 59, 999_999),
            datetime(2023, 12, 31),
            None,
            None,
        ],
        *[
            datetime(2024, 4, 23),
            datetime(2024, 4, 30),
            datetime(2024, 4, 30, 0, 0, 0, 1),
        ],
    ],
    "website_name": [*["one", "two"] * 8, "three", "One", "w" * 51, None, "N/A"],
}

_SELECTORS = {
    "card_xpath": "//div[contains(@class, 'card')]",
    "link_xpath": ".//a[@rel='ad']",
    "next_xpath": "//a[@rel='next']",
    "title_xpath": "//main/h1",
    "company_xpath": "//li[@id='firm']",
    "location_xpath": "//li[@id='place']",
    "salary_xpath": "//dl/dd",
    "description_xpath": "//*[@id='text']",
}
BOARDS = [
    {
        "website_name": name,
        "website_url": url,
        "source_rank": rank,
        "number_of_pages": pages,
        "distinct_links": name == "two",
        "visible_text": name == "two",
        **_SELECTORS,
    }
    for name, url, rank, pages in [
        ("one", "https://www.one.example/", 2, None),
        ("two", "https://two.example/a b+c%.html", 1, 3),
        ("idle", "https://idle/", 3, 0),
    ]
]

GAZETTEER = [
    (1, "York", 53.95763125, -1.08271005, 2),
    (2, "york ", 53.9, -1.1, None),
    (3, "YORK", 99.0, -1.0, 1),
    (4, "New York", 40.7, -74.0, 5),
    (5, "Leeds", 53.8, -1.3, 1),
    (6, "Leeds", 51.2, 0.6, 1),
    (7, "Suva", -18.0, 179.99, 1),
    (8, "Across the line", -18.0, -179.95, 1),
    (9, "Pole", 89.95, 10.0, 1),
    (10, "Over the pole", 89.95, -170.0, 1),
    (11, None, 53.9, -1.1, 1),
    (12, "Nowhere", None, 0.0, 1),
    (13, "--", 1.0, 1.0, 1),
    (14, "New", 2.0, 2.0, 1),
    (15, "Nowhere", float("nan"), 0.0, 1),
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    terms = [
        "SQL",
        "SQL",
        "sql",
        "C++",
        ".NET",
        "Java",
        "100%",
        "data_ops",
        "café",
        "",
        "Engineer",
    ]
    tables = {
        "job_postings": _make_postings(rng),
        "landing_files": _make_landing_files(rng),
        "job_boards": BOARDS,
        "search_terms": [(term,) for term in terms],
        "gazetteer": GAZETTEER,
        **_make_stored_warehouse(rng),
        **_make_stored_pages(rng),
    }
    # Negative ids are valid and avoid key collisions when combined with generated tables.
    for name in (
        "gazetteer",
        "listing_pages",
        "advert_pages",
        "board_searches",
        "pages",
    ):
        tables[name] = [(row_id - 1000, *rest) for row_id, *rest in tables[name]]
    return tables


def _make_sightings(rng: random.Random, count: int) -> list[dict]:
    """Generate postings. About a third duplicate a few rows; some differ only by timestamp."""
    rows = [
        {name: rng.choice(VALUES[name]) for name in POSTING_FIELDS}
        for _ in range(count)
    ]
    for index in range(3, count):
        if rng.random() < 0.3:
            rows[index] = rng.choice(rows[:3])
        elif rng.random() < 0.3:
            rows[index] = {
                **rows[index - 1],
                "date_extracted": rows[index]["date_extracted"],
            }
    return rows


def _make_postings(rng: random.Random) -> list[dict]:
    load_dates = [
        date(2023, 11, 5),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 4, 30),
    ]
    ingest_seqs = rng.sample(range(-(2**40), 2**61), 400)
    return [
        {"ingest_seq": ingest_seq, "load_date": rng.choice(load_dates), **row}
        for ingest_seq, row in zip(ingest_seqs, _make_sightings(rng, len(ingest_seqs)))
    ]


def _make_landing_files(rng: random.Random) -> list[tuple]:
    pool = _make_sightings(rng, 60)
    bad_times = [
        "yesterday",
        "2024-02-30 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
    ]
    pool += [{**row, "date_extracted": time} for row, time in zip(pool, bad_times)]

    def make_csv(num_records: int) -> str:
        columns = rng.sample([*POSTING_FIELDS, "rank"], rng.choice([8, 9, 9]))
        newline = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        lines = []
        for row in [dict(zip(columns, columns)), *rng.choices(pool, k=num_records)]:
            fields = [row.get(column) for column in columns]
            line = io.StringIO()
            variants = [fields] * 8 + [fields[:3], [*fields, "surplus"]]
            csv.writer(line, quoting=quoting).writerow(
                rng.choice(variants) if lines else fields
            )
            lines.append(
                line.getvalue().removesuffix("\r\n")
                + newline * rng.choice([1, 1, 1, 2])
            )
        return rng.choice(["", "\ufeff"]) + "".join(lines).removesuffix(
            rng.choice(["", newline])
        )

    duplicate_csv = make_csv(25)
    files = {
        "one/2024/1/5/jobs_9.csv": duplicate_csv,
        "one/2024/1/5/jobs_10.csv": make_csv(30),
        "one/2024/1/6/again.csv": duplicate_csv,
        "one/2024/1/6/zero.csv": "",
        "one/2024/01/07/header.csv": make_csv(0),
        "two/2024/2/30/a b+c%20[1]{é}.csv": make_csv(15),
        "two/2024/3/1/deeper/jobs.csv": make_csv(10),
        "two/2024/3/2/jobs.CSV": make_csv(3),
        "two/2024/3/2/jobs.csv.bak": make_csv(3),
        "a-stranger/2024/3/2/jobs.csv": make_csv(10),
    }
    return [
        (path, datetime(2024, 4, rng.randint(1, 28)), text)
        for path, text in files.items()
    ]


def _make_stored_warehouse(rng: random.Random) -> dict[str, list]:
    ids = [None, -3, *range(1, 9), 2**40]
    uuids = [None, *(f"00000000-0000-4000-8000-{n:012d}" for n in range(12))]
    members = [
        (dimension.table, rng.choice(ids), rng.choice(VALUES[dimension.field]))
        for dimension in TEXT_DIMENSIONS
        for _ in range(16)
    ]
    times = VALUES["date_extracted"]
    facts = [
        (*rng.choices(uuids, k=2), *rng.choices(ids, k=len(ID_COLUMNS)), "£5 a day")
        for _ in range(150)
    ]
    return {
        "stored_members": [*members, *members[::9]],
        "stored_dates": [
            (rng.choice(ids), rng.choice(uuids), t) for t in rng.choices(times, k=25)
        ],
        "stored_facts": [*facts, *facts[:5]],
    }


def _make_stored_pages(rng: random.Random) -> dict[str, list]:
    def sample_value(field: str) -> str:
        return escape(rng.choice(VALUES[field]) or "")

    def make_advert() -> str | None:
        full_html = (
            "<!DOCTYPE html><TITLE>a &amp; b</TITLE><script>'<main><h1>decoy</h1>'</script>"
            f"<body><!-- <main><h1>decoy --><MAIN><H1>&nbsp;{sample_value('job_title')}</H1><h1>2</h1>"
            f"<ul><li id=firm>{sample_value('company_name')}<li id='place'><img>{sample_value('location')}</ul>"
            f"<dl><dt>Pay<dd>{sample_value('salary_range')}<dt>More</dl><div id=text>"
            f"<p>{sample_value('job_description')}<p>one<br>two <b>three</b><style>b{{}}</style></div>"
        )
        return rng.choice(
            [
                *[full_html] * 9,
                full_html[: full_html.index("<dl>")],
                None,
                "",
                "Slow down & wait",
            ]
        )

    def make_listing(page_number: int) -> str:
        def make_card() -> str:
            template = rng.choice(
                ["/ad/{}", " ../ad/{} ", "//site.example/ad/{}", "/ad/{}?a=1&amp;b"]
            )
            link = f'<a rel=ad href="{template.format(rng.randrange(14))}">Job</a>'
            inner_html = rng.choice(
                [*[link] * 5, "", f"<a rel=ad>No href</a>{link}", f"<a></a>{link}"]
            )
            return f"<div class='big card'>{inner_html}</div>"

        next_page = {21: 5, 24: 24, 26: 99}.get(page_number, page_number + 1)
        cards = "".join(make_card() for _ in range(rng.randrange(5)))
        next_link = (
            ""
            if page_number == 23
            else f"<a rel=next href='?page={next_page}'>Next</a>"
        )
        return f"<a rel=ad href=/promoted>Ad</a>{cards}<div class=card>{make_card()}</div>{next_link}"

    def make_page_rows(pages: list[tuple]) -> list[tuple]:
        rng.shuffle(pages)
        times = [
            DST_GAP_TIMESTAMP + timedelta(minutes=minutes)
            for minutes in (-60, -20, 0, 0, 40, 61)
        ]
        return [
            (n, b, url, rng.choice(times), html)
            for n, (b, url, html) in enumerate(pages)
        ]

    boards = ["one", "two", "idle", "unknown"]
    listing_url = "https://site.example/find/all?page={}"
    listings = [
        (b, listing_url.format(n), make_listing(n))
        for b in boards
        for n in [*range(27), 2, 2, 7]
    ]
    adverts = [
        (b, f"https://site.example/ad/{n % 12}", make_advert())
        for b in boards
        for n in range(18)
    ]
    start_pages = [
        (board, page) for board in boards for page in (0, 0, 9, 20, 22, 24, 25, 50, 77)
    ]
    return {
        "listing_pages": make_page_rows(
            [*listings, ("one", listing_url.format(50), None)]
        ),
        "advert_pages": make_page_rows(adverts),
        "board_searches": [
            (
                n,
                board,
                "term",
                listing_url.format(page),
                datetime(2024, 3, 30 + n % 2, 23),
            )
            for n, (board, page) in enumerate(start_pages)
        ],
        "pages": [
            (1, None, None),
            (2, "u", ""),
            (
                3,
                "u",
                "<title> T </title><nav><a>x</a><a href=y></a></nav><article><p>a<p>b",
            ),
            (
                4,
                "u",
                "<nav><A HREF=' /a?b&amp;c '>x</A></nav><article><h1></h1></article><footer>",
            ),
        ],
    }
