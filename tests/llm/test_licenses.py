import random

import pytest

from shelfscope.llm import license_texts
from shelfscope.llm.licenses import find_licenses, fit_license_model
from tests.llm.corpus import prose
from tests.support import plan_of

# License notices excluded from the training data. The copyright holders are fictional.
HELD_OUT = {
    "The code in this repository is released under the MIT license, see the file.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License');\nimport os": "Apache",
    "Foo is distributed under the GNU General Public License version 2 or later.": "GPL",
    "Our library is licensed under the GNU Lesser General Public License v3.": "LGPL",
    "Text is available under CC BY-SA 3.0; additional terms may apply.": "CC-BY-SA",
    "Photo by Ann Example, licensed under CC BY-NC 2.0.": "CC-BY-NC",
    "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": "BSD",
    "© 2021 Example Shoes Ltd, ALL RIGHTS RESERVED": "proprietary",
    "Released under the Example Community License.": None,
    "This work is licensed under the Sleepy Owl Public License, version 3.": None,
    "Their license was revoked and the rights were reserved for the general public.": None,
    "Apache helicopters landed near MIT.": None,
}


@pytest.fixture(scope="module")
def model(odd_documents):
    return fit_license_model(odd_documents)


def confirmed(rows):
    return [
        [notice.family for notice in row.notices if notice.confirmed] for row in rows
    ]


def test_classifies_held_out_notices_without_confirming_unknown_licenses(
    documents, model
):
    rng = random.Random(17)
    texts = [f"{prose(rng, 40)}\n{text}\n\n{prose(rng, 40)}" for text in HELD_OUT]
    result_df = find_licenses(documents(enumerate(texts)), model)
    assert confirmed(result_df.collect()) == [
        [family] if family else [] for family in HELD_OUT.values()
    ]
    assert "Exchange" not in plan_of(result_df)


def test_every_template_is_confirmed_as_its_own_family(documents, model):
    templates = [
        (family, text)
        for family, texts in license_texts.templates().items()
        for text in texts
    ]
    rows = find_licenses(
        documents(enumerate(text for _, text in templates)), model
    ).collect()
    assert confirmed(rows) == [[family] for family, _ in templates]


def test_locates_notices_anywhere_in_long_text(documents, model):
    notices = ["Released under the MIT License.", "All rights reserved."]
    text = f"İ👢.\n{notices[0]}\n{prose(random.Random(18), 60_000)}\r\n{notices[1]}"
    (row,) = find_licenses(documents([(1, text)]), model).collect()
    assert [text[notice.start : notice.end] for notice in row.notices] == notices
    assert all(
        notice.probability > 0.9 and notice.similarity > 0.99 for notice in row.notices
    )


def test_edge_case_rows_have_no_notices(odd_documents, model):
    result_df = find_licenses(odd_documents, model)
    assert [row.notices for row in result_df.collect()] == [[]] * odd_documents.count()
    assert result_df.columns == odd_documents.columns
    assert find_licenses(odd_documents.limit(0), model).collect() == []


def test_learns_custom_families_with_empty_corpus(documents):
    templates = {"house": ["Shared under the house rules of the owl club."] * 5}
    custom_model = fit_license_model(documents([]), templates)
    texts = [
        "This is shared under the house rules of the Owl Club!",
        "All rights reserved.",
    ]
    assert confirmed(
        find_licenses(documents(enumerate(texts)), custom_model).collect()
    ) == [["house"], []]
