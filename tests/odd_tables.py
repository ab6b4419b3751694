"""Small input tables in which almost every value is awkward. All of it is made up for the tests."""

import csv
import gzip
import io
from random import Random

from gradatlas.columns import COUNT_COLUMNS, EARNINGS_COLUMNS, PUBLISHED_COLUMNS
from tests.by_hand import FILE_NAME
from tests.support import day, make_listing_html, packed, write_tables

VINTAGES = [
    "R2018Q1",
    "R2019Q3",
    "R2020Q1",
    "R2020Q2",
    "R2021Q4",
    "R2022Q1",
    "R2023Q3",
    "R2025Q2",
]
CHAIN_OPEID = "00077700"
OPEIDS = [f"{n:08d}" for n in range(1, 19)] + [
    "",
    "1",
    " 00000001",
    "\uffee",
    "\U0001d11e",
    None,
]
UNITIDS = [str(n) for n in range(101, 121)] + ["", "00000001", "0101", "No match", None]
STATES = ["01", "01", "01", "02", "", None]
NAMES = [
    *(
        "Alder College",
        "ALDER COLLEGE",
        "Alder Colege",
        "Alder-College",
        "Elder College",
    ),
    *(
        "Birch Academy",
        " Birch  Academy ",
        'Cedar "Tech", North',
        "two\nlines",
        "Écôle",
        "",
        None,
    ),
]
POINTS = [
    *[
        ("40.000", "-100.000"),
        ("40.0", "-100.0"),
        ("40.005", "-100.0"),
        ("40.012", "-100.004"),
    ],
    *[
        ("51.2", "179.999"),
        ("51.2", "-179.999"),
        ("90", "10"),
        ("90", "-170"),
        ("-33.9", "151.2"),
    ],
    *[("0", "0"), ("-0.0", "180")],
    *[("", ""), (None, "1"), ("NaN", "NaN"), ("4,5", "6"), ("91", "0")],
]
EDGE_CASE_COUNTS = [
    "",
    "0",
    "-1",
    "3.9",
    " 7",
    "\t8",
    "+5",
    "007",
    "1,234",
    "n/a",
    "１２",
    "\xa04",
    None,
]
NOTES = [
    "",
    "",
    None,
    "NULL",
    'say "so"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    " pad ",
    "c:\\d\\",
]
NOTES += ["暂定"]


def write_edge_case_tables(data_dir, seed: int = 1) -> str:
    random = Random(seed)
    return write_tables(
        data_dir,
        release_rows=_add_duplicates(
            random, [_generate_release_row(random) for _ in range(900)]
        ),
        crosswalk=_add_duplicates(random, _generate_crosswalk(random, 50)),
        school_locations=_add_duplicates(random, _generate_locations(random, 50)),
        crosswalk_editions=_assign_random_editions(
            random, _generate_crosswalk(random, 40)
        ),
        location_editions=_assign_random_editions(
            random, _add_duplicates(random, _generate_locations(random, 60) * 2)
        ),
        listing_pages=_generate_pages(random),
        release_files=_generate_downloads(random),
        lookup_files=_generate_lookup_files(random),
        address_editions=_assign_random_editions(
            random, _add_duplicates(random, _generate_locations(random, 60))
        ),
    )


def _add_duplicates(random: Random, rows: list) -> list:
    return rows + random.choices(rows, k=len(rows) // 8)


def _generate_release_row(random: Random) -> dict:
    choice = random.choice
    vintage = choice(VINTAGES)
    level = choice([*"IIIIIIIIIIS", "i", None])
    opeid = CHAIN_OPEID if random.random() < 1 / 3 else choice(OPEIDS)
    counts = [
        choice([str(random.randrange(60))] * 3 + [choice(EDGE_CASE_COUNTS)])
        for _ in COUNT_COLUMNS
    ]
    if random.random() < 0.3:
        counts = [choice(["", "", "0"])] * 3
    elif random.random() < 0.01:
        counts[0] = choice(["99999999999999999999", "-99999999999999999999"])
    return {
        "vintage": vintage,
        "inst_level": level,
        "institution": choice(STATES) if level == "S" else opeid,
        "degree_level": choice(["05"] * 8 + ["03", "03", "17", "00", "5", "", None]),
        "cipcode": choice(["00"] * 10 + ["52", "52", "52.03", "", None]),
        "grad_cohort": choice(["0000"] * 10 + ["2004", "0", None]),
        **{name: choice(["", "", "", "50000", None]) for name in EARNINGS_COLUMNS},
        **dict(zip(COUNT_COLUMNS, counts)),
        "note": choice(NOTES) if vintage > "R2020Q1" else None,
        "loaded_at": day(random.randrange(-40, 40) * 30.25),
    }


def _generate_address(random: Random) -> dict:
    return {
        "city": random.choice(["Elm Falls", "ELM-FALLS", "Oakby", "", None]),
        "stfip": random.choice(STATES),
        "zip": random.choice(["01000", "01001", "", None]),
    }


def _generate_crosswalk(random: Random, size: int) -> list[dict]:
    return [
        {
            "opeid": opeid,
            "ipedsmatch": "101" if opeid == CHAIN_OPEID else random.choice(UNITIDS),
            "source": (
                "1"
                if opeid == CHAIN_OPEID
                else random.choice([*"1112355", "05", "5 ", "", None])
            ),
            "instname": random.choice(NAMES),
            **_generate_address(random),
            "successor": random.choice(
                ["", None, "99999999", random.choice(OPEIDS), opeid] + [""] * 3
            ),
        }
        for opeid in [CHAIN_OPEID, *random.choices(OPEIDS, k=size)]
    ]


def _generate_locations(random: Random, size: int) -> list[dict]:
    return [
        {
            "unitid": unitid,
            "name": "Chain Institute" if unitid == "101" else random.choice(NAMES),
            "street": random.choice(["1 Main Street", "2 Side Road", "", None]),
            **_generate_address(random),
            **dict(zip(("lat", "lon"), random.choice(POINTS))),
        }
        for unitid in [
            "101",
            *random.choices([*UNITIDS, "201", "202", "203", "204"], k=size),
        ]
    ]


def _assign_random_editions(random: Random, rows: list[dict]) -> list[dict]:
    return [{**row, "edition": random.choice([2020, 2021, 2023, 2025])} for row in rows]


def _generate_csv_text(random: Random, rows: list[dict], columns: list[str]) -> str:
    header = random.sample(columns, len(columns))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    )
    writer.writerow(random.choice([str.upper, str.lower])(name) for name in header)
    writer.writerows([row.get(name, "x") for name in header] for row in rows)
    prefix = random.choice(["", "", "\N{BYTE ORDER MARK}", "\n"])
    return prefix + buffer.getvalue().replace("\r\n", random.choice(["\r\n", "\n"]))


def _generate_pages(random: Random) -> list[tuple]:
    edge_case_hrefs = [
        "R2021Q5/",
        "R2022Q2",
        "r2022q2/",
        "./R2017Q1/",
        "R2020Q1/\n",
        "R２０20Q1/",
        "",
    ]
    without_href = "<table><tr><td><a>x</a></td></tr></table>"
    pages = [
        None,
        "",
        make_listing_html(),
        make_listing_html("R2030Q1/") * 2,
        without_href,
    ]
    for _ in range(12):
        hrefs = [f"{vintage}/" for vintage in random.choices(VINTAGES, k=3)]
        pages.append(make_listing_html(*hrefs, random.choice(edge_case_hrefs)))
    return [
        (
            page_id,
            f"https://site-{page_id % 3}.example/",
            day(random.randrange(20)),
            html,
        )
        for page_id, html in enumerate(pages)
    ]


def _generate_downloads(random: Random) -> list[tuple]:
    # Deliberately malformed downloads, followed by readable files with schema drift.
    contents = [
        None,
        b"",
        b"<html>",
        packed("a,b\n1,2\n")[:-6],
        gzip.compress(b"a\n\xe9\n"),
    ]
    contents += [
        packed(text) for text in ("\n\n", "a,A\n", "a,b\n1\n", "institution,note\n")
    ]
    for _ in range(30):
        columns = random.sample(PUBLISHED_COLUMNS, random.choice([12, 12, 12, 11]))
        columns += random.sample(
            ["cip_level", "site", "a.b", "", "two words", "grad_count"], 2
        )
        rows = [_generate_release_row(random) for _ in range(20)]
        contents.append(packed(_generate_csv_text(random, rows, columns)))
    return [
        (
            file_id,
            f"https://site-{file_id % 4}.example/{random.choice([*VINTAGES, 'latest'])}{FILE_NAME}",
            day(random.randrange(5, 25, 2)),
            content,
        )
        for file_id, content in enumerate(contents)
    ]


def _generate_lookup_files(random: Random) -> list[tuple]:
    files = [
        (kind, text)
        for kind in ("crosswalk", "locations")
        for text in (None, "", "a,b\n1,2")
    ]
    files += [("crosswalk", "opeid,ipedsmatch,source\n1,2\n"), ("other", "opeid\n1\n")]
    for kind, generate_rows in [
        ("crosswalk", _generate_crosswalk),
        ("locations", _generate_locations),
    ] * 3:
        rows = generate_rows(random, 12)
        files.append((kind, _generate_csv_text(random, rows, list(rows[0]))))
    return [(file_id, kind, text) for file_id, (kind, text) in enumerate(files)]
