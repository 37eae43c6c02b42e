"""Small input tables of edge cases. All data, including the malformed records, is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

from shelfscope.sources.csv_export import HEADER
from shelfscope.sources.tables import SCHEMAS
from tests.support import at, write_table

BRANDS = [
    *(
        None,
        "",
        " ",
        "Acme",
        "ACME",
        " Acme\t",
        "Birch",
        "007",
        "a|b",
        "a:1",
        "back\\slash",
        "x]",
    ),
    *('Oak & "Co", Ltd.', "line\nbreak", "Café", "Café", "Ａ", "👢", "B" * 400),
    *("Northwind's", "North Winds", "Northwinde", "Northwind", "Northwin👢", "B" * 399),
]
COLOR_LISTS = [
    *(
        None,
        "",
        ",",
        "Blue",
        "Blue,Blue",
        "blue",
        "BLUE,blue",
        "Navy Blue",
        "Red, Blue",
        "Gold,",
    ),
    *(
        "Blueberry",
        "Blue Suede",
        "Blue Suede,Blue",
        "Black,White",
        "White,Black",
        "Écru",
        "青,Blue",
    ),
    *(
        "Black,White,Red,Blue,Tan",
        '2" Stripe',
        "100% Blue",
        "Blue (Matte)",
        ".*",
        "aaaa,aa a",
    ),
    ",".join(f"Shade {number}" for number in range(12)),
    "x" * 3000 + "Blue",
]
# Covers midnight boundaries, fractional seconds, gaps of about ten minutes and New York's DST gap.
TIMES = [
    None,
    *map(
        at, ["2023-12-31 23:55:00", "2024-01-01 00:05:00", "2024-01-01 00:15:00.000001"]
    ),
    *map(
        at, ["2024-01-15 00:00:00", "2024-01-15 23:59:59", "2024-01-15 23:59:59.999999"]
    ),
    *map(
        at, ["2024-03-10 01:55:00", "2024-03-10 02:04:00", "2024-03-10 02:30:00.123456"]
    ),
    *map(at, ["2024-02-29 12:00:00", "2024-04-01 00:00:00", "2024-06-30 08:00:00"]),
]
ARGUMENTS = [
    *(None, "", "2024-01-15", "2024-1-15", " 2024-01-15", "2024-03-10", "2031-01-01"),
    *("Blue", "blue"),
    *(
        "BLUE",
        " Blue",
        "Black,White",
        "e,B",
        ",",
        "aa",
        "ÉCRU",
        "écru",
        "%",
        ".*",
        "Blue (",
    ),
    *('Blue" OR brand <> "', "青", "Teal", "x" * 2000, "x" * 3001 + "Blue"),
    *("Blu", "Bleu", "Blux", "Bluee", "Whte", " WHITE ", "Shade 12", "Écr👢", " "),
]
CSV_LINES = [
    HEADER,
    'a1,Acme,Boot,"Black,Blue",2024-01-15T09:30:00Z,19.99',
    'a1,Acme,Boot,"Black,Blue",2024-01-15T09:30:00Z,19.99',
    'a2,"Oak & ""Co"", Ltd.",3" Heel, Red ,2024-03-10T02:30:00Z,-5',
    'a3,back\\,"slash\\",Blue,2024-01-15T09:30:00Z,"1,299.00",surplus',
    'a4,"",,Blue,2024-01-15T09:30:00Z,$24.99',
    "a5,👢,Boot,Blue,2023-02-30T10:15:00Z,NaN",
    "a6,Acme,Boot,Blue,2024-01-15T24:00:00Z,1d",
    "a7,Acme,Boot,Blue,2024-1-15T09:30:00Z, 5",
    "a8,Acme,Boot,Blue,0000-01-01T00:00:00Z,.5",
    "a9,Acme,Boot,Blue,2024-01-15T09:30:00.000Z,12.5.0",
    "#b1,Acme,Bo\rot,Blue,2024-01-16T00:00:00Z,",
    'b2,Acme,"cut, short',
    'b3,Acme,Boot,"',
    'b4,Acme,"ends on ""',
    'b5,Acme,Boot,Blue,"2024-01-17T09:30:00Z',
    'b6,"Acme,",Boot,Blue,2024-01-17T09:30:00Z,7' + "," * 30_000,
    'b7,Acme,"' + "," * 30_000 + '",Blue,2024-01-17T09:30:00Z,7',
    "",
    "  ",
    ",,,,,",
    HEADER,
    f"{HEADER},surplus",
]
DOCUMENTS = [
    '{"id":"a","brand":" Acme ","colors":["Red,Blue",null,""],'
    '"dateAdded":"2024-03-10T02:30:00.120Z"}',
    ' {\n"colors": [], "\\u0069d": "\\ud83d\\udc62\\t", "offer": {"id": "inner", "brand": "x"} } ',
    '{"ID":"a","brand":null,"dateAdded":"2023-02-30T10:15:00.000Z"}',
    '{"dateAdded":"2024-01-15T09:30:00Z"}',
    *(
        None,
        "",
        " ",
        "{}",
        "[]",
        '[{"id":"a"}]',
        "null",
        "7",
        '"{}"',
        '{"id":"a"',
        "{'id':'a'}",
    ),
    *(
        '{"id":"a"} x',
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"},{}',
        '{"id":"a"}]',
        '{"id":"a\tb"}',
    ),
]
COUNT_PAYLOADS = [
    *('[["Acme", 2], [ "a\\"]" , -1 ]]', '[["big",9223372036854775807]]'),
    *("[]", "[ ] ", "", "[", "[[]]"),
    '[["a",1],["big",9223372036854775808]]',
    *('[["a","1"]]', "[[1,1]]", '[["a",1.5]]', '[["a",01]]'),
    *(
        '[["a",1,2]]',
        '[["a",1],null]',
        '[["a",1],["b"',
        '[["a",1]] x',
        '[["\\x",1]]',
        "[[null,1]]",
    ),
    *("Acme:2|a:b:3||:4|none|x:|y:-1", "a:1\n", " [x"),
    "n:123456789012345678|n:1234567890123456789",
]
COLOR_PAYLOADS = [
    f"[{DOCUMENTS[0]},{DOCUMENTS[0]}, {DOCUMENTS[1]}]",
    *(" [{}] ", "[]", "[ ]", "", "{}", "[null]"),
    *(
        '[{"id":"a"},3]',
        '[{"id":"a"},{"id"',
        '[{"id":"a"}] x',
        '["{}"]',
        "[[]]",
        "null",
    ),
]


def generate_raw_rows(rng: random.Random, count: int, ids: int) -> list[tuple]:
    """Generate (id, brand, colors, date_added) with ties, nulls, duplicate ids and a hot key."""
    id_pool = [
        None,
        "",
        "P1",
        *(f"p{number}" for number in range(ids)),
        *["hot"] * (ids // 4),
    ]
    return [
        tuple(map(rng.choice, (id_pool, BRANDS, COLOR_LISTS, TIMES)))
        for _ in range(count)
    ]


def generate_feed_rows(rng: random.Random, count: int, ids: int) -> list[tuple]:
    """Generate out-of-order feed messages, including duplicate deliveries."""
    arrivals = [
        at("2024-03-10 02:30:00"),
        *(_random_july_timestamp(rng) for _ in range(count // 4)),
    ]
    rows = [
        (n, rng.choice(arrivals), *row)
        for n, row in enumerate(generate_raw_rows(rng, count, ids))
    ]
    return _with_duplicates(rng, rows)


def generate_request_rows(rng: random.Random, count: int) -> list[tuple]:
    """Generate out-of-order lookup requests, including duplicate log entries."""
    routes = ["recent", "count", "color", "color", "Color", "health"]
    rows = [
        (n, _random_july_timestamp(rng), rng.choice(routes), rng.choice(ARGUMENTS))
        for n in range(count)
    ]
    return _with_duplicates(rng, rows)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    offer_values = (
        [None, "", "Acme Blue Boot", " padded ", '3" Heel, Red', "cr\r\nlf\r", "\\"],
        [None, "", "0000", *(f"{number:04d}" for number in range(1, 600))],
        [None, "Depot", "Outlet"],
        [None, 0.1, 5.0, 1e21, float("nan"), float("inf")],
        TIMES[:3],
        [None, "", '"', 'says "hi",\nthen more'],
    )
    offers = [
        (*row, *map(rng.choice, offer_values))
        for row in generate_raw_rows(rng, 400, 250)
    ]
    csv_files = {"a.csv": CSV_LINES, "é 100%.csv": CSV_LINES[12:], "": CSV_LINES[:2]}
    csv_lines = [
        (name, line_number, line)
        for name, file_lines in csv_files.items()
        for line_number, line in enumerate(file_lines, start=1)
    ]
    store_entries = [
        *(
            (1, f"count:d{n}", "brandCount", payload)
            for n, payload in enumerate(COUNT_PAYLOADS)
        ),
        *((1, f"color:c:{n}", "", payload) for n, payload in enumerate(COLOR_PAYLOADS)),
        (
            1,
            "count:long",
            "brandCount",
            json.dumps([[f"brand {n}", n] for n in range(5000)]),
        ),
        *(
            (1, "recent:2021-01-01", field, "Red, ,Red")
            for field in ("id", "brand", "colors")
        ),
        (2, "recent:2021-01-01", "colors", ""),
        (2, "recent:", "ID", "x"),
        (2, "Recent:d", "id", "x"),
        (2, "count:d", "other", "a:1"),
        (2, "color:red", "id", "[]"),
        (2, "probe", "data", "ok:1"),
    ]
    tables = {
        "catalog_rows": _with_duplicates(rng, offers),
        "catalog_feed": generate_feed_rows(rng, 300, 300),
        "csv_lines": csv_lines,
        "json_lines": list(enumerate(DOCUMENTS)),
        "lookup_requests": generate_request_rows(rng, 400),
        "store_entries": store_entries,
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)


def write_empty_tables(data_dir: Path) -> None:
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, [])


def _random_july_timestamp(rng: random.Random):
    return at("2024-07-14 00:00:00") + timedelta(minutes=30 * rng.randrange(96))


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows
