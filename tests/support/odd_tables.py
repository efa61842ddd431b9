"""Synthetic landing tables for tests, covering edge-case rows and corrupt files."""

import json
from datetime import date, datetime, timedelta
from functools import cache
from random import Random

from tests.support.xlsx import (
    HEADER,
    RawCellXml,
    workbook,
    build_workbook_parts,
    zip_parts,
)

START = datetime(2023, 1, 1)

BRANDS = [
    "Alfa",
    "alfa",
    " Alfa",
    "Loção",
    "Loc\u0327a\u0303o",
    "",
    'Say "hi", ok',
    "\uff21",
    "\U0001f600",
    "back\\",
]
LINES = ["Creme", "Creme ", "Mãos, Pés", "x" * 3000]
DESCRIPTIONS = [
    "o Diário de dados",
    "DIÁRIO",
    "first line\r\nos diarios\n",
    "díario and dia\u0301rio",
    "",
    ' padded, "quoted" \\',
    "\tC++ (a.b) \U0001f3a7 \r",
    "# not a comment",
    "[not, a, list]",
    "word " * 8000 + "Diário",
]


def random_texts(rng: Random, count: int) -> list[str]:
    """Generate short, possibly empty strings from characters that parsers often treat specially."""
    characters = "a1\",\n\r\\ \t#'\0\x1a\x85\u2028\ufeff\uffff\U0001f3a7"
    return ["".join(rng.choices(characters, k=rng.randint(0, 5))) for _ in range(count)]


def _inject_nulls(rng: Random, values: tuple) -> tuple:
    return tuple(None if rng.random() < 0.04 else value for value in values)


def _random_sale(rng: Random) -> tuple:
    brand = 0 if rng.random() < 0.35 else rng.randrange(len(BRANDS))
    line = rng.randrange(len(LINES))
    day = date(
        rng.choice([2018, 2020, 2021, 2022]), rng.randint(1, 12), rng.choice([1, 28])
    )
    quantity = rng.choice([-3, 0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 900, 10**12])
    return (
        brand // 2 + rng.choice([0] * 19 + [10]),
        BRANDS[brand],
        line // 2,
        LINES[line],
        day,
        quantity,
    )


def _make_sheet_rows(rng: Random) -> list[tuple]:
    common_sale = _random_sale(rng)
    deliveries = [
        [common_sale, *(_random_sale(rng) for _ in range(rng.randint(0, 14)))]
        for _ in range(30)
    ]
    deliveries += [rng.sample(sales, len(sales)) for sales in deliveries[:6] * 2]
    corrected_sales = [_random_sale(rng) for _ in range(18)]
    for _ in range(6):
        corrected_sales = [*corrected_sales[2:], _random_sale(rng), _random_sale(rng)]
        deliveries.append(corrected_sales)
    deliveries += [
        [_inject_nulls(rng, _random_sale(rng)) for _ in range(40)] for _ in range(3)
    ]
    deliveries += [
        [(None,) * 6] * 2,
        [*deliveries[0], (None,) * 6],
        [common_sale] * 300,
    ]
    rows = []
    for delivery_id, sales in zip(
        rng.sample(range(-5, 95), len(deliveries)), deliveries, strict=True
    ):
        received_at = datetime(rng.choice([2019, 2021, 2022, 2023]), 1, 1) - timedelta(
            seconds=rng.randint(0, 1)
        )
        for row_no, sale in enumerate(sales, start=2):
            rows.append(
                (
                    delivery_id,
                    row_no,
                    received_at + timedelta(days=400 * (row_no % 9 == 0)),
                    *sale,
                )
            )
    return rows + rng.sample(rows, 30)


def _make_folder_events(rng: Random) -> list[tuple]:
    events = []
    for event_id in range(150):
        path = f"store_{0 if event_id % 3 == 0 else rng.randrange(40)}.xlsx"
        kind, delivery_id = (
            ("put", rng.randrange(-5, 95)) if rng.random() < 0.8 else ("delete", None)
        )
        events.append(
            (
                event_id,
                path,
                kind,
                delivery_id,
                START + timedelta(days=rng.randint(-3, 2)),
            )
        )
    return events + events[:10] + [(150, "blank.xlsx", "put", None, START)]


def _make_workbook_files(rng: Random) -> list[tuple]:
    valid_sales = [sale for sale in (_random_sale(rng) for _ in range(40)) if sale[1]]
    day = date(2020, 2, 29)
    base_workbook = workbook([HEADER, *valid_sales[:10], valid_sales[0]])
    truncated_parts = build_workbook_parts([HEADER, *valid_sales])
    truncated_parts["xl/worksheets/sheet2.xml"] = truncated_parts[
        "xl/worksheets/sheet2.xml"
    ][:-200]
    edge_case_rows = [
        [1.5, "Alfa", 1, "Creme", day, 1],
        [1, None, 1, "Creme", "2019-02-30", " 3"],
        ["007", "Alfa", "-0", "Creme", "2020-05", 10**18],
        [1, "Alfa", 1, RawCellXml('t="e"><v>#N/A</v>'), 43890.5, "many"],
        [1, "", 1, "Creme", "43890", 2],
        [None, RawCellXml('t="e"><v>#REF!</v>'), None, "", None, None],
        [5, "Only here", 5, "Creme", day, 5],
    ]
    formula_row = [
        RawCellXml("><f>1+1</f><v>2</v>"),
        RawCellXml('t="str"><f>B2</f><v>Beta</v>'),
        "3.00",
        1500,
        "2020-02-29",
        3.0,
    ]
    files = {
        "a.xlsx": base_workbook,
        "copy of a.xlsx": base_workbook,
        "_reversed.xlsx": workbook(
            [HEADER[::-1], *(sale[::-1] for sale in valid_sales[5:20])],
            strings="inline",
        ),
        "mac.xlsx": workbook(
            [HEADER, [], *valid_sales[20:30]], strings="rich", from_1904=True
        ),
        "bare cells.xlsx": workbook(
            [[None, *HEADER], [None] * 7, [None, *formula_row]], addresses=False
        ),
        "far right.xlsx": workbook(
            [[None] * 25 + list(row) for row in (HEADER, valid_sales[30])]
        ),
        "header only.xlsx": workbook([HEADER]),
        "UPPER.XLSX": workbook([HEADER, valid_sales[31]]),
        "a.xlsx.bak": base_workbook,
        "notes.csv": b"",
        "archive/2019/old.xlsx": workbook([HEADER, valid_sales[0], valid_sales[32]]),
        "50% a=b/odd folder.xlsx": workbook([HEADER, valid_sales[33]]),
        "incoming/values.xlsx": workbook([HEADER, *edge_case_rows, *edge_case_rows]),
        "incoming/lost column.xlsx": workbook([HEADER[:5], valid_sales[34][:5]]),
        "incoming/extra.xlsx": workbook(
            [[*HEADER, "é", "Z", "é"], [*valid_sales[35], "x"], [None] * 6 + ["alone"]]
        ),
        "incoming/renamed.xlsx": workbook(
            [[name.lower() for name in HEADER[:2]] + HEADER[2:], valid_sales[36]]
        ),
        "incoming/repeated header.xlsx": workbook(
            [[*HEADER, "MARCA"], [*valid_sales[0], "Other"]]
        ),
        "incoming/late header.xlsx": workbook([[], HEADER, valid_sales[1]]),
        "incoming/blank.xlsx": workbook([]),
        "incoming/no bytes.xlsx": b"",
        "incoming/cut off.xlsx": base_workbook[:400],
        "incoming/other archive.xlsx": zip_parts({"readme.txt": "hello"}),
        "incoming/torn sheet.xlsx": zip_parts(truncated_parts),
        "incoming/deeper/fine.xlsx": base_workbook,
    }
    return [
        (path, START + timedelta(days=len(path) % 2), content)
        for path, content in files.items()
    ]


def _quote_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def _make_staged_files() -> list[tuple]:
    sale = "1,Alfa,1,Creme,2020-01-31,3"
    episode_template = "e1,Name,{},2020-01-01,60000,pt-BR,{},episode"
    episode_records = [
        episode_template.format(_quote_field(text), "TRUE")
        for text in DESCRIPTIONS
        if text
    ]
    files = [
        ("sales", f"header\n{sale}\n{sale}\n"),
        (
            "sales",
            f'\r\n\nheader\r\n\r\n{sale}\r\n2.0, Beta\\,"2","Mãos, Pés",2020-02-29,-0',
        ),
        (
            "sales",
            f'header\n{sale}\n1.5,,1,"",2019-02-30, 3\n{sale},extra\n{sale},\n1,Alfa\n   \n,,,,,\n',
        ),
        ("sales", f'"a header\nof two lines"\n{sale}\n1,#Alfa,1,null,2020-01-31,3\n'),
        (
            "sales",
            f"header\n#1,Alfa,+1,Creme,2020-1-31,{10**18}\n١,Alfa,1e3,Creme,2020-01-31 ,3\n",
        ),
        ("sales", "header only"),
        ("sales", ""),
        ("shows", 'header\ns1,Name,"two\nlines",3\n'),
        ("shows", 'header\ns1,,"",three\ns2,Name,Text\n""\n'),
        ("episodes", "\r\n".join(["header", *episode_records])),
        (
            "episodes",
            "\n".join(
                [
                    "header",
                    episode_template.format("Text", "yes"),
                    "e2,Name,Text,2020,1,en,False,episode",
                ]
            ),
        ),
        ("other", "header\nanything\n"),
    ]
    return [
        (f"{feed}/{number}.csv", feed, START, content)
        for number, (feed, content) in enumerate(files)
    ]


def show(number: int, **changes) -> dict:
    """Build a valid search response item, applying ``changes`` as field overrides."""
    return {
        "id": f"s{number}",
        "name": f"Show {number}",
        "description": "About data",
        "total_episodes": 3,
    } | changes


def episode(number: int, **changes) -> dict:
    """Build a valid listing page item, applying ``changes`` as field overrides."""
    return {
        "id": f"e{number}",
        "name": f"Episode {number}",
        "description": DESCRIPTIONS[number % len(DESCRIPTIONS)],
        "release_date": "2021-03-04",
        "duration_ms": 60_000 * number,
        "language": "pt-BR",
        "explicit": False,
        "type": "episode",
    } | changes


def search_body(*items, **others) -> str:
    """Build the JSON body of a search response."""
    return json.dumps({"shows": {"items": items}} | others)


def listing_body(*items, **others) -> str:
    """Build the JSON body of a listing page."""
    return json.dumps({"items": items} | others)


def _make_response_bodies(
    rng: Random, make_body, make_item, count_field: str
) -> list[str | None]:
    """Generate a shuffled mix of valid, invalid and edge-case response bodies for one feed."""
    body_template = make_body(make_item(1, **{count_field: "NUMBER"}))
    edge_case_items = [
        None,
        7,
        [make_item(1)],
        {},
        make_item(2, id=None),
        make_item(3, name=12, description=True, ID="other", extra={"nested": [1]}),
        make_item(4, name=["list"], description={"Diário": 1}),
        make_item(5, release_date="2020", explicit="TRUE", extra=None),
        make_item(6, explicit=1, extra=1.5),
        *(
            make_item(7, **{count_field: count})
            for count in ("3.0", " 3", "", 10**18, True, [3])
        ),
    ]
    edge_case_bodies = [
        None,
        "",
        "<html>Bad gateway</html>",
        "null",
        f"[{make_body(make_item(1))}]",
        make_body(make_item(1))[:-9],
        make_body(make_item(1)) + " trailing text",
        make_body(make_item(1)) + ', "end of document"',
        make_body(make_item(1)) + "]",
        make_body(make_item(1)).replace('"', "'"),
        "{}",
        make_body(),
        '{"items": {"id": "x"}, "shows": {"items": "none"}}',
        '{"items": null, "shows": null, "Error": 1}',
        '{"error": {"status": 401, "message": "expired"}}',
        '{"error": {"status": 429, "message": "Too many \\u0072equests"}}',
        '{"error": {"message": 5}}',
        '{"error": "denied"}',
        make_body(make_item(10), error=None),
        make_body(make_item(20), error=False),
        make_body(
            make_item(1), make_item(1, name="Renamed"), make_item(0), total="12.0"
        ),
        make_body(*(make_item(number) for number in range(50)), None, total=1.5),
        "\n "
        + json.dumps(
            json.loads(make_body(make_item(0), make_item(6), total=40)),
            indent=2,
            ensure_ascii=False,
        )
        + "\n",
        make_body(make_item(1, name="NUMBER")).replace('"NUMBER"', "1.50"),
        make_body(make_item(1)).replace('"name"', '"name": "first", "name"'),
        *(
            body_template.replace('"NUMBER"', number)
            for number in ("3.0", "1.5", "1e3", "-0", "-4", "NaN")
        ),
        *(make_body(make_item(0), item) for item in edge_case_items),
    ]
    valid_bodies = [
        make_body(
            *(
                make_item(number, name=rng.choice("aab"))
                for number in rng.sample(range(12), 8)
            ),
            total=10,
        )
        for _ in range(70)
    ]
    return rng.sample(
        edge_case_bodies + valid_bodies, len(edge_case_bodies) + len(valid_bodies)
    )


def _responses(rng: Random, bodies: list[str | None]) -> list[tuple]:
    """Build ``(response_id, target, run_at, page_offset, body)`` rows, skewed so a third share one target."""
    rows = []
    for response_id, body in enumerate(bodies):
        target = (
            "s0"
            if response_id % 3 == 0
            else rng.choice(["", "S0", *(f"s{n}" for n in range(1, 25))])
        )
        run_at = START + timedelta(minutes=15 * rng.randrange(100))
        rows.append((response_id, target, run_at, rng.choice([0, 20]), body))
    outage_bodies = [
        '{"error": {"message": "b"}}',
        '{"error": {"message": "a"}}',
        None,
        None,
        "{}",
        None,
    ]
    outage_times = [START + timedelta(hours=hour) for hour in (47, 48, 49, 51, 52, 52)]
    rows += [
        (-1 - n, "s1", hour, 0, body)
        for n, (hour, body) in enumerate(zip(outage_times, outage_bodies, strict=True))
    ]
    return rows + [(1000 + row[0], *row[1:]) for row in rows[:15]]


def _make_loads(rng: Random, prefix: str, n_ids: int, make_values) -> list[tuple]:
    """Generate load history rows with some duplicates, skewed so about a third share one ID."""
    keys = {
        (0 if n % 3 == 0 else rng.randrange(n_ids), rng.randrange(400))
        for n in range(240)
    }
    rows = [
        (f"{prefix}{number}", *make_values(number), START - timedelta(days=age - 2))
        for number, age in sorted(keys)
    ]
    return rows + rng.sample(rows, 20)


@cache
def odd_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return edge-case rows for every landing table, keyed by table name."""
    rng = Random(seed)

    def make_show_values(_: int) -> tuple:
        return _inject_nulls(
            rng, ("Name", rng.choice(["", "Text", "Text", "Text", "Text"]), 3)
        )

    def make_episode_values(number: int) -> tuple:
        release_date = date(2021, rng.randint(1, 4), 4)
        language = rng.choice(["pt-BR", "pt-br", ""])
        description = rng.choice(DESCRIPTIONS)
        duration_ms = 1000 * rng.randint(-1, 9)
        values = (
            "Name",
            description,
            release_date,
            duration_ms,
            language,
            True,
            "episode",
        )
        return *_inject_nulls(rng, values), f"s{number % 7 * 3}"

    search_responses = _responses(
        rng, _make_response_bodies(rng, search_body, show, "total_episodes")
    )
    return {
        "workbook_files": _make_workbook_files(rng),
        "staged_files": _make_staged_files(),
        "sheet_rows": _make_sheet_rows(rng),
        "folder_events": _make_folder_events(rng),
        "show_responses": [(*row[:3], row[4]) for row in search_responses],
        "episode_responses": _responses(
            rng, _make_response_bodies(rng, listing_body, episode, "duration_ms")
        ),
        "show_rows": _make_loads(rng, "s", 10, make_show_values),
        "episode_rows": _make_loads(rng, "e", 90, make_episode_values),
        "brand_keywords": [
            *[("Alfa", "DIÁRIO")] * 2,
            ("Alfa", "diario"),
            ("alfa", "diário de"),
            ("Loção", "c++ (a.b"),
            ("Loção", "d.rio"),
            ("", '"quoted" \\'),
            ("Never sold", "diário"),
            (" Alfa", ""),
            (" Alfa", None),
            (None, "dados"),
        ],
    }
