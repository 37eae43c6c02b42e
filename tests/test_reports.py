"""Compare report output on a small dataset with manually calculated results."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfscope.jobs import get_all_jobs, brands
from tests.support import at, collect_sorted_tuples, write_table

DEC_30, JAN_1, JAN_1_LATER = map(
    at, ["2023-12-30 08:00", "2024-01-01 08:00", "2024-01-01 09:00"]
)
JAN_6, JULY_1, JULY_2 = map(
    at, ["2024-01-06 08:00", "2024-07-01 10:00", "2024-07-02 10:00"]
)

# Only a, b, c and d remain after cleaning.
RAW_ROWS = [
    ("a", "Acme", "Blue", DEC_30),
    ("a", "Acme", "Blue", DEC_30),
    ("b", "Acme", "Navy Blue", JAN_1),
    ("b", "Birch", "Navy Blue", JAN_6),
    ("c", " ACME", "blue", JAN_1_LATER),
    ("d", "Birch", "Blue Suede", JAN_6),
    ("e", None, "", JAN_1),
    ("e", "Birch", "", JAN_6),
    ("f", "Birch", None, None),
    (None, "Birch", "Blue", JAN_1),
]
# This earlier row wins deduplication but has a null brand, so d is deleted.
CHANGE_FEED_ROWS = [(1, JULY_1, "d", None, "Tan", JAN_1)]
REQUEST_ROWS = [
    (2, JULY_1, "color", "Blue"),
    (1, JULY_1, "color", "BLUE"),
    (3, JULY_2, "color", "Blue"),
    (3, JULY_2, "color", "Blue"),
    (4, JULY_2, "color", "Navy Blu"),
    (5, JULY_2, "color", "B.ue?"),
    (6, JULY_1, "recent", "2024-01-01"),
    (7, JULY_1, "recent", "2024-01-02"),
    (8, JULY_2, "count", None),
    (9, JULY_2, "health", "Blue"),
]
# The corruption in these dumps is synthetic.
CACHE_ENTRY_ROWS = [
    (
        1,
        "color:red",
        "",
        '[{"id":"x","colors":["Red"],"dateAdded":"2024-01-01T08:00:00.000Z"},{}]',
    ),
    (1, "color:tan", "", "[]"),
    (2, "color:red", "", '[{"id":"x"'),
    (1, "count:2021-05-01", "brandCount", "Acme:2|Birch:1"),
    (2, "count:2021-05-01", "brandCount", "Acme:2|Bir"),
    (1, "recent:2021-05-01", "id", "x"),
    (1, "session:7", "user", "x"),
]

EXPECTED_REPORTS = {
    "catalog_profile": [
        ("brand", 10, 1, 3, 0, 1, 5),
        ("colors", 10, 1, 5, 2, 0, 10),
        ("date_added", 10, 1, 4, None, None, None),
        ("id", 10, 1, 6, 0, 0, 1),
    ],
    "cleaning_audit": [
        ("duplicate", 3, 0),
        ("kept", 4, 0),
        ("null_brand", 1, 1),
        ("null_colors", 1, 0),
        ("null_id", 1, 0),
    ],
    "conflicting_duplicates": [
        ("b", 2, 2, 2, 1, JAN_1, JAN_6),
        ("e", 2, 2, 1, 1, JAN_1, JAN_6),
    ],
    "brand_counts_rollup": [
        ("2023", "Acme", 1, 1.0, 1),
        ("2023-12", "Acme", 1, 1.0, 1),
        *(
            (period, brand, 1, 1 / 3, pos)
            for period in ("2024", "2024-01")
            for pos, brand in enumerate([" ACME", "Acme", "Birch"], start=1)
        ),
        ("all", " ACME", 1, 0.25, 2),
        ("all", "Acme", 2, 0.5, 1),
        ("all", "Birch", 1, 0.25, 3),
    ],
    "top_brands_trailing_week": [
        ("2023-12-30", 1, "Acme", 1),
        ("2023-12-31", 1, "Acme", 1),
        *(
            (f"2024-01-0{day}", *ranked_brand)
            for day in range(1, 6)
            for ranked_brand in [(1, "Acme", 2), (2, " ACME", 1)]
        ),
        ("2024-01-06", 1, " ACME", 1),
        ("2024-01-06", 2, "Acme", 1),
        ("2024-01-06", 3, "Birch", 1),
    ],
    "brand_counts_merged_spellings": [
        ("2023-12-30", "acme", "Acme", 1, 1),
        ("2024-01-01", "acme", "Acme", 2, 2),
        ("2024-01-06", "birch", "Birch", 1, 1),
    ],
    "recent_item_as_of": [
        ("2023-12-30", "a", "Acme", "Blue", 0),
        ("2023-12-31", "a", "Acme", "Blue", 1),
        *((f"2024-01-0{age + 1}", "c", " ACME", "blue", age) for age in range(5)),
        ("2024-01-06", "d", "Birch", "Blue Suede", 0),
    ],
    "color_match_modes": [
        ("B.ue?", 0, 0, 0, 0),
        ("BLUE", 0, 2, 0, 0),
        ("Blue", 1, 2, 3, 2),
        ("Navy Blu", 0, 0, 1, 1),
    ],
    "color_key_collisions": [("color:blue", 2, 3, "BLUE", 2)],
    "request_outcomes_per_day": [
        ("2024-07-01", "color", 2, 1, 2),
        ("2024-07-01", "recent", 2, 1, 2),
        ("2024-07-02", "color", 3, 1, 2),
        ("2024-07-02", "count", 1, 0, 0),
    ],
    "color_request_corrections": [
        ("B.ue?", 1, None, None, None),
        ("BLUE", 1, "Blue", 1, "spelling"),
        ("Navy Blu", 1, "Navy Blue", 1, "typo"),
    ],
    "read_color_entries": [
        (1, "red", 1, "item", "x", None, ("Red",), JAN_1),
        (1, "red", 2, "item", None, None, None, None),
        (1, "tan", 0, "empty", None, None, None, None),
        (2, "red", 0, "invalid", None, None, None, None),
    ],
    "damaged_store_keys": [
        (1, "recent:2021-05-01", "missing_field"),
        (1, "session:7", "unknown_key"),
        (2, "color:red", "bad_payload"),
        (2, "count:2021-05-01", "bad_payload"),
    ],
    "export_changed_entries": [
        ("color:blue suede", "", None, "delete"),
        ("count:2024-01-06", "brandCount", None, "delete"),
        *(
            ("recent:2024-01-06", field, None, "delete")
            for field in ("brand", "colors", "id")
        ),
    ],
}


def write_catalog(data_dir, rows):
    padded_rows = [(*row, *[None] * 6) for row in rows]
    write_table(data_dir / "catalog_rows.parquet", "catalog_rows", padded_rows)


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("reports")
    write_catalog(data_dir, RAW_ROWS)
    tables = {
        "catalog_feed": CHANGE_FEED_ROWS,
        "lookup_requests": REQUEST_ROWS,
        "store_entries": CACHE_ENTRY_ROWS,
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)

    def run_report(name):
        return collect_sorted_tuples(get_all_jobs()[name](spark, str(data_dir)))

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED_REPORTS}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(reports, name):
    assert reports[name].result() == EXPECTED_REPORTS[name]


def test_count_serializers_escape_control_characters_identically(spark, tmp_path):
    write_catalog(tmp_path, [("a", "\x1b\t\\u001b\\\x1f", "Red", JAN_1)])
    expected = [("2024-01-01", r'[["\u001B\t\\u001b\\\u001F",1]]')]
    for job in (brands.pairs_to_json, brands.grouped_map):
        assert collect_sorted_tuples(job(spark, str(tmp_path))) == expected
