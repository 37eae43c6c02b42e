"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest
from pyspark.sql.functions import array_join, lit

from shelfscope.llm import templates
from shelfscope.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    match_benchmark,
)
from tests.llm.corpus import edge_case_rows, prose
from tests.support import plan_of, collect_sorted_tuples

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market every morning, and {1} walks {4} {5} more than {2} does."
    " If {0} stops after {3} {5}, how far does {1} still have to go?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Maria", "Tom", "Maria", 12, 3.5, "km")
NUMERIC_QUESTION = "Continue 2 3 5 7 11 13 17 19 23 29"
ITEMS_SCHEMA = "item_id long, text string"


@pytest.fixture(scope="module")
def benchmark(table):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, NUMERIC_QUESTION),
        (3, "Too short?"),
        (4, None),
    ]
    return table(
        [*items, (None, "This one has no id and so is never looked for at all.")],
        ITEMS_SCHEMA,
    )


def test_replaces_numbers_names_and_units_with_placeholders(spark):
    tokens = templates.tokens(lit("If Zoë runs 1,200.5km in two HOURS, she earns $5."))
    template = templates.build_template(tokens, templates.lowercase_tokens(tokens))
    assert spark.range(1).select(array_join(template, " ")).first()[0] == (
        "if <name> runs <number> <unit> in <number> <unit> she earns <unit> <number>"
    )


@pytest.mark.parametrize("large", [False, True])
def test_matches_copies_and_consistent_variants(request, documents, benchmark, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(16)
    variant = QUESTION_TEMPLATE.format("Ines", "Raj", "Ines", "seven", 20, "miles")
    expected = {
        ORIGINAL_QUESTION: (1, False),
        ORIGINAL_QUESTION.upper(): (1, False),
        ORIGINAL_QUESTION.title().replace(" ", " \n"): (1, False),
        ORIGINAL_QUESTION[:75]: (1, False),
        variant: (1, True),
        f"{variant} {QUESTION_TEMPLATE.format('Raj', 'Li', 'Raj', 1, 2, 'yards')}": (
            1,
            True,
        ),
        f"{prose(rng, 20_000)} {NUMERIC_QUESTION}": (2, False),
        QUESTION_TEMPLATE.format("Ines", "Raj", "Olga", 7, 20, "miles").replace(
            "If Ines", "If Ben"
        ): None,
        QUESTION_TEMPLATE.format("Ines", "Ines", "Ines", 7, 20, "miles"): None,
        ORIGINAL_QUESTION[:46]: None,
        "Continue 1 4 9 16 25 36 49 64 81 100": None,
        "Too short? This one has no id and so is never looked for at all.": None,
    }
    texts = [f"{prose(rng, 30)} {text} {prose(rng, 30)}" for text in expected]
    matches = match_benchmark(documents(enumerate(texts)), benchmark)
    assert collect_sorted_tuples(
        matches.select("doc_id", "item_id", "reparameterised")
    ) == [(doc_id, *match) for doc_id, match in enumerate(expected.values()) if match]
    assert "Python" not in plan_of(matches) and "Arrow" not in plan_of(matches)


def test_handles_edge_case_rows(odd_documents, table):
    benchmark = table(
        enumerate(text for _, text in edge_case_rows() if len(text or "") < 999),
        ITEMS_SCHEMA,
    )
    flagged = flag_contaminated(odd_documents, benchmark)
    assert collect_sorted_tuples(
        flagged.select("doc_id", "contaminated", "n_items", "coverage")
    ) == [
        *((doc_id, False, 0, 0.0) for doc_id in (1, 2, 3)),
        (4, True, 3, 1.0),
        (5, True, 4, 1.0),
        (6, False, 0, 0.0),
    ]
    expected = odd_documents.filter("doc_id IS NULL OR doc_id NOT IN (4, 5)")
    assert collect_sorted_tuples(
        drop_contaminated(odd_documents, benchmark)
    ) == collect_sorted_tuples(expected)


def test_handles_empty_tables(documents, benchmark):
    assert flag_contaminated(documents([]), benchmark).collect() == []
    assert (
        match_benchmark(
            documents([(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).collect()
        == []
    )
