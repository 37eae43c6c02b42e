"""Shared DuckDB SQL fragments for the jobs' reference queries."""

DAY = "strftime(date_added, '%Y-%m-%d')"
TOKENS = "string_split(colors, ',')"
JSON_TIME = "strftime(date_added, '%Y-%m-%dT%H:%M:%S.%gZ')"
DOCUMENT = f"json_object('id', id, 'brand', brand, 'colors', {TOKENS}, 'dateAdded', {JSON_TIME})::TEXT"
DOCUMENT_ARRAY = f"'[' || string_agg({DOCUMENT}, ',' ORDER BY pos) || ']'"
PAIRS_JSON = "'[' || string_agg(json_array(brand, n)::TEXT, ',' ORDER BY pos) || ']'"
REQUESTED_COLORS = """(
    SELECT DISTINCT argument AS color FROM lookup_requests
    WHERE route = 'color' AND argument <> '')"""


def clean_items(raw_table: str) -> str:
    """Build a subquery that deduplicates to the earliest row per id, then drops rows with nulls."""
    return f"""(
        SELECT * FROM (
            SELECT id, brand, colors, date_added FROM {raw_table}
            QUALIFY row_number() OVER (
                PARTITION BY id
                ORDER BY date_added NULLS LAST, brand NULLS LAST, colors NULLS LAST) = 1)
        WHERE COLUMNS(*) IS NOT NULL)"""


def recent(items: str) -> str:
    """Build a subquery that selects the latest item per day."""
    return f"""(
        SELECT {DAY} AS day, id, brand, colors FROM {items}
        QUALIFY row_number() OVER (
            PARTITION BY date_added::DATE ORDER BY date_added DESC, id) = 1)"""


def brand_counts(items: str) -> str:
    """Build a subquery that counts items per day and brand, and ranks brands within each day."""
    return f"""(
        SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, brand) AS pos, brand, n
        FROM (SELECT {DAY} AS day, brand, count(*) AS n FROM {items} GROUP BY ALL))"""


def entries(items: str, tokens: str = TOKENS) -> str:
    """Build a subquery that explodes each item's ``tokens`` into non-empty ``color`` rows."""
    return f"(SELECT * FROM (SELECT unnest({tokens}) AS color, * FROM {items}) WHERE color <> '')"


def latest_ten_per_color(color_entries: str) -> str:
    """Build a subquery that selects the ten latest entries per color, with their positions."""
    return f"""(
        SELECT color, row_number() OVER (PARTITION BY color ORDER BY date_added DESC, id) AS pos,
            id, brand, colors, date_added
        FROM {color_entries} QUALIFY pos <= 10)"""


def parse_timestamp(text: str, pattern: str) -> str:
    """Build SQL that parses ``text`` as a timestamp; null unless it matches ``pattern`` exactly."""
    timestamp = f"try_strptime({text}, '{pattern}')"
    return f"if(strftime({timestamp}, '{pattern}') = {text} AND year({timestamp}) > 0, {timestamp}, NULL)"


def valid_json(text: str) -> str:
    """Build SQL that returns ``text`` if it is valid JSON, otherwise null."""
    return f"if(json_valid({text}), {text}, NULL)"


ITEM_MEMBERS = f"""
    item ->> 'id' AS id, item ->> 'brand' AS brand, (item -> 'colors')::TEXT[] AS colors,
    {parse_timestamp("(item ->> 'dateAdded')", "%Y-%m-%dT%H:%M:%S.%gZ")} AS date_added"""
ITEMS = clean_items("catalog_rows")
FEED_ITEMS = clean_items("catalog_feed")
MERGED_ITEMS = clean_items("(FROM catalog_rows UNION ALL BY NAME FROM catalog_feed)")
ITEM_COLORS = entries(ITEMS, f"list_distinct({TOKENS})")
