"""Test licence matching and inheritance. All files and author names are synthetic."""

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coachtally.llm.licence_texts import RIGHTS_RESERVED, STANDARD_TEMPLATES
from coachtally.llm.licences import scan_licences
from tests.llm.support import collect_by_id, generate_text, uses_python_udf

SCHEMA = "doc_id long, path string, text string"


def get_licence_text(licence):
    return next(text for name, text in STANDARD_TEMPLATES if name == licence)


def header(licence):
    body = (
        f"Copyright 2020 Ann Example. All rights reserved. {get_licence_text(licence)}"
    )
    return textwrap.indent(textwrap.fill(body), "# ") + "\nimport os\n"


def test_resolves_licences_across_directory_tree(spark):
    lgpl_title_text = f"GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n\n{generate_text(3, 900)}"
    tree = {
        "r/LICENSE": (
            f"MIT License\n\nCopyright Ann Example\n\n{textwrap.fill(get_licence_text('MIT'))}",
            "MIT",
            "r/LICENSE",
        ),
        "r/a/b/c/deep.py": ("x = 1", "MIT", "r/LICENSE"),
        "/r//empty.py": (None, "MIT", "r/LICENSE"),
        "r/license.py": ("def check_license(key): ...", "MIT", "r/LICENSE"),
        "r/vendor/COPYING.txt": (
            get_licence_text("GPL-2.0"),
            "GPL-2.0",
            "r/vendor/COPYING.txt",
        ),
        "lib/COPYING": (lgpl_title_text, "LGPL-2.1", "lib/COPYING"),
        "r/vendor/x/y.c": ("", "GPL-2.0", "r/vendor/COPYING.txt"),
        "r/vendored/z.c": ("Bring your driving licence.", "MIT", "r/LICENSE"),
        "r/own/LICENCE": ("Ask us first.", "NOASSERTION", "r/own/LICENCE"),
        "r/own/w.c": ("", "NOASSERTION", "r/own/LICENCE"),
        "r/long.txt": (
            f"{generate_text(1, 60_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "r/long.txt",
        ),
        "r/both": (
            "All rights reserved.\nReleased under the ISC licence, mostly",
            "ISC",
            "r/both",
        ),
        "r/closed": (
            "Copyright Ann. All rights reserved.",
            RIGHTS_RESERVED,
            "r/closed",
        ),
        "elsewhere/file": (generate_text(2, 30), None, None),
        None: ("text", None, None),
    }
    for licence in (
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ):
        tree[f"r/{licence}.py"] = (header(licence), licence, f"r/{licence}.py")
    result = scan_licences(
        spark.createDataFrame([(1, path, row[0]) for path, row in tree.items()], SCHEMA)
    )
    assert not uses_python_udf(result)
    actual = collect_by_id(result, "path")
    assert {path: (row.licence, row.declared_in) for path, row in actual.items()} == {
        path: row[1:] for path, row in tree.items()
    }
    origins = [
        actual[path].origin for path in ("r/LICENSE", "r/both", "r/own/w.c", None)
    ]
    assert origins == ["licence file", "notice", "inherited", "none"]


def test_detects_notices_regardless_of_formatting(spark):
    filler = textwrap.fill(generate_text(4, 600))
    wrappers = ["{}", '"""{}"""', "<!--\n{}\n-->", "/*\n{}\n*/"]
    licences = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0"]
    cases = []
    for licence in [
        *licences,
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "AGPL-3.0",
    ]:
        terms = get_licence_text(licence)
        paragraphs = ".\n\n".join(textwrap.fill(part, 78) for part in terms.split(". "))
        bodies = [
            paragraphs,
            *(wrapper.format(textwrap.fill(terms, 78)) for wrapper in wrappers),
        ]
        for separator in ("\n", "\n\n"):
            cases += [
                (separator.join([filler, body, filler]), licence) for body in bodies
            ]
        cases.append(
            (f"{generate_text(5, 600)} {terms} {generate_text(6, 600)}", licence)
        )
    cases += [
        (
            f"{generate_text(7, 600)} Released under the MIT License {generate_text(8, 600)}",
            "MIT",
        ),
        (
            f"{generate_text(7, 600)}. Under the ISC licence. {generate_text(8, 600)}",
            "ISC",
        ),
        (
            f"{filler} This work is licensed under the terms we agreed. {filler}",
            "CC0-1.0",
        ),
        (
            f"{filler} Permission is needed, see the copyright notice. {filler}",
            "CC0-1.0",
        ),
    ]
    rows = [(i, f"r/{i}", text) for i, (text, _) in enumerate(cases)]
    files = spark.createDataFrame(
        [*rows, (-1, "r/LICENSE", "CC0 1.0 Universal")], SCHEMA
    )
    actual = collect_by_id(scan_licences(files))
    assert (
        sum(actual[i].licence != licence for i, (_, licence) in enumerate(cases)) == 0
    )


def test_cosine_similarity_matches_reference_with_duplicate_rows(spark):
    templates = [("A", "license to use use freely"), ("B", "license to read")]
    notice = "a license to use"

    def count_terms(text):
        words = text.split()
        return Counter(words + [" ".join(pair) for pair in zip(words, words[1:])])

    def compute_tfidf(text):
        doc_freq = {
            term: sum(term in count_terms(t) for _, t in templates) or 2
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(2 / doc_freq[t]))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        w * compute_tfidf(templates[0][1]).get(term, 0)
        for term, w in compute_tfidf(notice).items()
    )
    rows = [
        (None, "LICENSE", notice),
        (None, "LICENSE", notice),
        (2, "a/b", ""),
        (3, "top", ""),
    ]
    files = spark.createDataFrame(rows, SCHEMA).withColumn("licence", F.lit("mine"))
    actual = scan_licences(files, templates, min_cosine=0.1).collect()
    assert [(row.licence, row.cosine) for row in actual] == [
        ("A", pytest.approx(cosine))
    ] * 4


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
