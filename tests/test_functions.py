"""Compare column expressions with Python's built-in parsers and formatters."""

import json
import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import to_timestamp

from shelfscope.functions import json_text, pairs, times, tokens
from shelfscope.functions.columns import compact_key, lookup_key
from shelfscope.sources.documents import items_from_documents, items_to_documents
from tests.support import at, collect_sorted_tuples

PAIRS_SCHEMA = "array<struct<brand string, n bigint>>"


@pytest.fixture(scope="module")
def evaluate(table):
    """Provide a helper that evaluates ``column_fn(column_name)`` for each value, in input order."""

    def evaluate_column(column_fn, values, dtype="string"):
        df = table(enumerate(values), f"number int, value {dtype}")
        result = df.select("number", column_fn("value").alias("result")).toArrow()
        return result.sort_by("number")["result"].to_pylist()

    return evaluate_column


def lists_of(element_strategy):
    return st.lists(element_strategy, min_size=30, max_size=60)


def as_tuples(pair_lists):
    return [
        [(pair["brand"], pair["n"]) for pair in pair_list] for pair_list in pair_lists
    ]


@pytest.mark.parametrize("sep", [",", "|", ".", " + ", "\\"])
def test_split_treats_separator_as_literal(evaluate, sep):
    texts = ["", sep, f"a{sep} b{sep}{sep}a{sep}", "plain"]
    assert evaluate(lambda c: tokens.split_tokens(c, sep), texts) == [
        t.split(sep) for t in texts
    ]


def test_tokenizer_variants(evaluate):
    assert evaluate(tokens.token_set, ["b,,a,b, a", ""]) == [["b", "a", " a"], []]
    assert evaluate(tokens.plain_tokens, [" ÉCRU ,\tRed"]) == [["écru", "\tred"]]
    assert evaluate(tokens.words, ['Boot, 3" BOOT 靴', None]) == [
        ["boot", "3", "靴"],
        [],
    ]


def test_lookup_and_compact_keys(evaluate):
    assert evaluate(
        lambda c: lookup_key("color", c, lower=True), ["Navy Blue", None]
    ) == [
        "color:navy blue",
        None,
    ]
    short, long, longer = evaluate(
        compact_key, ["x" * 63, "x" * 5000, "x" * 5000 + "y"]
    )
    assert short == "x" * 63 and len(long) == len(longer) == 64 and long != longer


@given(lists_of(st.datetimes()))
def test_day_keys_and_parsed_timestamps_match_python(evaluate, timestamps):
    timestamps = [
        ts.replace(microsecond=0) for ts in [*timestamps, at("2024-03-10 02:30:00")]
    ]
    assert evaluate(times.day_key, timestamps, "timestamp_ntz") == [
        str(ts.date()) for ts in timestamps
    ]
    assert (
        evaluate(times.parse_time, [f"{ts.isoformat()}Z" for ts in timestamps])
        == timestamps
    )


def test_invalid_or_misformatted_timestamps_parse_to_null(evaluate):
    texts = [
        *(
            "2023-02-29T00:00:00Z",
            "2024-01-15T24:00:00Z",
            "2024-01-15T23:59:60Z",
            "2024-01-15",
        ),
        *(
            "2024-01-15T09:30:00",
            "2024-01-15T09:30:00Z\n",
            " 2024-01-15T09:30:00Z",
            "now",
            "",
        ),
    ]
    assert evaluate(times.parse_time, texts) == [None] * len(texts)


def test_json_validation_matches_python(evaluate):
    # Fuzz the validator by randomly corrupting a synthetic document.
    rng = random.Random(0)
    valid_json = '{"a": [1, {"b": "c\\"]"}], "d": null}'
    texts = [valid_json]
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices("{}[]\",:' 0x\\\t", k=rng.randrange(3)))
        texts.append(
            valid_json[:start] + noise + valid_json[start + rng.choice([0, 1, 2, 99]) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    results = evaluate(lambda c: json_text.is_complete_json(c, "{"), texts)
    assert dict(zip(texts, results)) == {text: is_json_object(text) for text in texts}


@given(
    lists_of(
        st.lists(st.tuples(st.text(), st.integers(-(2**63), 2**63 - 1)), max_size=4)
    )
)
def test_pairs_round_trip_through_json(evaluate, pair_lists):
    texts = evaluate(pairs.pairs_to_json, pair_lists, PAIRS_SCHEMA)
    assert [list(map(tuple, json.loads(text))) for text in texts] == pair_lists
    assert as_tuples(evaluate(pairs.pairs_from_json, texts)) == pair_lists


@given(
    lists_of(
        st.lists(
            st.tuples(st.text("ab:|1 \né"), st.integers(0, 10**18 - 1)), max_size=4
        )
    )
)
def test_pairs_without_pipes_round_trip_through_delimited_format(evaluate, pair_lists):
    texts = evaluate(pairs.pairs_to_delimited, pair_lists, PAIRS_SCHEMA)
    expected = [
        [pair for pair in pair_list if "|" not in pair[0]] for pair_list in pair_lists
    ]
    assert as_tuples(evaluate(pairs.pairs_from_delimited, texts)) == expected


@given(
    lists_of(
        st.tuples(st.text(), st.text(), st.datetimes(min_value=datetime(1900, 1, 1)))
    )
)
def test_items_round_trip_through_documents_with_millisecond_precision(table, values):
    items = [(f"p{n:02d}", *value) for n, value in enumerate(values)]
    parsed_df = items_from_documents(items_to_documents(table(items)).select("doc"))
    assert collect_sorted_tuples(parsed_df) == [
        (
            True,
            id_,
            brand,
            tuple(colors.split(",")),
            at(ts.isoformat(timespec="milliseconds")),
        )
        for id_, brand, colors, ts in items
    ]


def test_timestamp_with_offset_is_converted_to_utc(evaluate):
    in_utc = evaluate(
        lambda c: times.to_utc_ntz(to_timestamp(c)), ["2024-03-10T04:30:00.5+02:00"]
    )
    assert in_utc == [at("2024-03-10 02:30:00.500")]
