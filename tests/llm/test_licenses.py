"""Test license scanning on synthetic documents, including against brute-force template matching."""

import random
import textwrap
from collections import Counter
from importlib.resources import files
from itertools import pairwise

import pytest

from firstcart.llm.license_texts import NOTICE_TEXTS, FULL_TEXTS
from firstcart.llm.licenses import scan_licenses
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    add_conflicting_columns,
    make_edge_case_documents,
    generate_text,
    collect_dicts,
    table,
    collect_sorted,
)

TEMPLATES_SCHEMA = "license string, text string"

# License files formatted as in real projects, with a placeholder copyright holder.
BSD_FILE = """\
Copyright (c) Some Name.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

    1. Redistributions of source code must retain the above copyright notice,
       this list of conditions and the following disclaimer.

    2. Redistributions in binary form must reproduce the above copyright
       notice, this list of conditions and the following disclaimer in the
       documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
THIRD_CLAUSE = """
    3. Neither the name of Some Name nor the names of its contributors may be
       used to endorse or promote products derived from this software without
       specific prior written permission.
"""
ISC_FILE = """\
Copyright 2020 Some Name

Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice
and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""


def dice_coefficient(left, right):
    left, right = (Counter(pairwise(text.split())) for text in (left, right))
    return 2 * (left & right).total() / max(left.total() + right.total(), 1)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(0)
    templates = [
        (f"L{n}", generate_text(n % 5, size)) for n, size in enumerate(range(2, 42, 3))
    ]
    templates.append(("repetitive", "la la di la la di la la"))
    docs = []
    for doc_id in range(300):
        words = rng.choice(templates)[1].split()[rng.randrange(4) :]
        docs.append(
            (doc_id, " ".join(words + generate_text(doc_id, rng.randrange(9)).split()))
        )
    best_scores = {
        doc_id: max(dice_coefficient(text, template) for _, template in templates)
        for doc_id, text in docs
    }

    invalid_templates = [
        ("null", None),
        ("word", "ban"),
        (None, docs[0][1]),
        templates[3],
    ]
    templates_df = add_conflicting_columns(
        table(spark, templates + invalid_templates, TEMPLATES_SCHEMA)
    )
    results = collect_dicts(
        scan_licenses(table(spark, docs * 2), templates_df, threshold)
    )
    assert {row["doc_id"]: row["dice"] for row in results} == pytest.approx(
        {
            doc_id: score if score >= threshold else None
            for doc_id, score in best_scores.items()
        }
    )
    for row in filter(lambda row: row["license"], results):
        assert (
            dice_coefficient(docs[row["doc_id"]][1], dict(templates)[row["license"]])
            == best_scores[row["doc_id"]]
        )
    assert threshold in best_scores.values()


def test_detects_notices_in_lines_paragraphs_and_whole_documents(spark):
    notices = dict(NOTICE_TEXTS)
    header = textwrap.indent(textwrap.fill(notices["GPL-2.0"], 40), " * ")
    bsd_text = textwrap.fill(notices["BSD-3-Clause"], 60).replace("\n", "\n\n")
    cases = {
        f"{generate_text(1, 99)}\nReleased under the MIT Licence.\n{generate_text(2, 99)}": [
            "MIT"
        ],
        "Licensed under CC BY-NC 4.0.\nLICENSED UNDER CC BY 4.0": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "Copyright (c) 2020 Some Name. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"/*\n * {generate_text(3, 80)}\n *\n{header}\n */\n{generate_text(4, 500)}": [
            "GPL-2.0"
        ],
        f"Copyright 1999-2004 Some Name\n\n{bsd_text}": ["BSD-3-Clause"],
        f"{generate_text(5, 60_000)}\nLicensed under the Apache License, Version 2.0.": [
            "Apache-2.0"
        ],
        "My driving license was released under the terms of my parole.": [],
    }
    docs = [(n, text, cases[text]) for n, text in enumerate(cases)]
    docs += [
        docs[0],
        (None, *docs[1][1:]),
        *[(*row, []) for row in make_edge_case_documents()],
    ]
    result_df = scan_licenses(
        add_conflicting_columns(table(spark, [doc[:2] for doc in docs]))
    )
    assert collect_sorted(result_df["doc_id", "licenses"]) == collect_sorted(
        [doc[::2] for doc in docs]
    )
    assert not any(
        name in get_physical_plan(result_df)
        for name in ("Python", "Pandas", "Arrow", "NestedLoop")
    )


def test_detects_embedded_notices_exactly_once(spark):
    header = textwrap.fill(dict(NOTICE_TEXTS)["GPL-3.0"].strip(), 40)
    code = "x = f(y)\n" * 90
    notice = "Licensed under the Apache License, Version 2.0."
    long_prefix = "# a.b\n" * 50_000 + "." * 50_000
    cases = {
        f"{generate_text(1, 99)}. {notice} {generate_text(2, 99)}.": (
            "Apache-2.0",
            "sentence",
            2,
        ),
        f"{generate_text(1, 99)}.\n{header}\n{generate_text(2, 99)}": (
            "GPL-3.0",
            "sentence",
            2,
        ),
        f"{code}{textwrap.indent(header, '# ')}\n{code}": ("GPL-3.0", "comment", 1),
        f"{generate_text(1, 99)}.\r\n  {notice}\r\n{generate_text(2, 99)}.": (
            "Apache-2.0",
            "line",
            2,
        ),
        f"// SPDX-License-Identifier: GPL-2.0-or-later\n{code}": ("GPL-2.0", "line", 1),
        f"{long_prefix} {generate_text(3, 9)}. {notice}": ("Apache-2.0", "sentence", 3),
    }
    results = collect_dicts(
        scan_licenses(table(spark, list(enumerate(cases)))).orderBy("doc_id")
    )
    matches = [
        [(m["license"], m["unit"], m["number"]) for m in row["matches"]]
        for row in results
    ]
    assert matches == [[expected_match] for expected_match in cases.values()]


def test_detects_standalone_and_embedded_full_licenses(spark):
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    standalone_cases = {
        BSD_FILE.format(""): ["BSD-2-Clause", all_rights_reserved],
        BSD_FILE.format(THIRD_CLAUSE): ["BSD-3-Clause", all_rights_reserved],
        ISC_FILE: ["ISC"],
    }
    standalone_cases["\n".join(standalone_cases)] = [
        "BSD-2-Clause",
        "BSD-3-Clause",
        "ISC",
        all_rights_reserved,
    ]
    for file in (files("firstcart.llm") / "whole_licenses").iterdir():
        standalone_cases[file.read_text(encoding="utf-8")] = [
            file.name.removesuffix(".txt")
        ]
    cases = dict(standalone_cases)
    for text, license_ids in standalone_cases.items():
        cases[f"{generate_text(1, 4000)}.\n\n{text}\n{generate_text(2, 4000)}"] = (
            license_ids
        )
        cases[textwrap.indent(text, "# ", lambda _: True) + "x = f(y)\n" * 900] = (
            license_ids
        )
    results = collect_dicts(
        scan_licenses(table(spark, list(enumerate(cases)))).orderBy("doc_id")
    )
    assert [row["licenses"] for row in results] == list(cases.values())


def test_distinguishes_similar_full_licenses(spark):
    full_texts = dict(FULL_TEXTS)
    # Synthetic variants: a related license's text with the name replaced and extra words appended.
    variants = {
        "AGPL-3.0": full_texts["GPL-3.0"]
        .upper()
        .replace("GNU GENERAL", "GNU AFFERO GENERAL"),
        "CC-BY-NC-4.0": full_texts["CC-BY-SA-4.0"].replace(
            "ShareAlike", "NonCommercial"
        ),
        "CC-BY-NC-SA-4.0": full_texts["CC-BY-SA-4.0"].replace(
            "-Share", "-NonCommercial-Share"
        ),
    }
    docs = [
        (n, f"{text}\n{generate_text(n, 150)}")
        for n, text in enumerate(variants.values())
    ]
    results = collect_dicts(scan_licenses(table(spark, docs)).orderBy("doc_id"))
    assert [row["licenses"] for row in results] == [
        [license_id] for license_id in variants
    ]


def test_detects_notices_regardless_of_sentence_subject(spark):
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "This software is released under the MIT License.": ["MIT"],
        "// Widget.js is made available under the terms of the ISC licence": ["ISC"],
        "All the texts and pictures on these pages are published under CC BY 4.0.": [
            "CC-BY-4.0"
        ],
        f"{generate_text(1, 50)}. The code is distributed under\nthe MIT License. {generate_text(2, 50)}": [
            "MIT"
        ],
        "This work is licensed under CC BY 4.0 by Some Name.": ["CC-BY-4.0"],
        "This project is not licensed under the MIT License.": [],
        "None of these files is licensed under the MIT License.": [],
        "This project is licensed under the Acme License.": [],
    }
    results = collect_dicts(
        scan_licenses(table(spark, list(enumerate(cases)))).orderBy("doc_id")
    )
    assert [[m["license"] for m in row["matches"]] for row in results] == list(
        cases.values()
    )


def test_handles_empty_documents_or_templates(spark):
    assert collect_sorted(scan_licenses(table(spark, []))) == []
    unmatched_df = scan_licenses(
        table(spark, [(1, "a b")]), table(spark, [], TEMPLATES_SCHEMA)
    )
    assert collect_sorted(unmatched_df) == [(1, None, None, [], [])]
