"""Licences that are named by a title, a tag or a short notice instead of their whole text."""

import pytest

from heliocast.llm.licences import find_licences

# Made-up texts around customary notices.
NOTICES = {
    "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "MIT License\n\nCopyright (c) 2020 Somebody": ["MIT"],
    "The MIT License (MIT)\nCopyright": ["MIT"],
    "   Apache License\n   Version 2.0, January 2004": ["Apache-2.0"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Eclipse Public License - v 2.0": ["EPL-2.0"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "Licensed under the GNU GPL v3": ["GPL-3"],
    "This work is licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL-3"],
    "This tool is released under the terms of the GNU Lesser General Public License v2.1 or later":
        ["LGPL-2.1-or-later"],
    "MIT license or not, the mit license is short. We like permission slips.": [],
    "He was licensed under protest; the public domain is large.": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def found(spark):
    rows = spark.createDataFrame(list(enumerate(NOTICES)) * 2, "doc_id int, text string")
    got = {}
    for r in find_licences(rows).collect():  # every row comes twice, with the same result
        assert got.setdefault(r["doc_id"], r["licences"]) == r["licences"]
    return got


def test_notices_name_their_licence(found):
    assert found == dict(enumerate(NOTICES.values()))


def test_no_documents(spark):
    assert find_licences(spark.createDataFrame([], "doc_id int, text string")).count() == 0
