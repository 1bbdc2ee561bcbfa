"""Tests for license detection on a synthetic source tree."""

import random
import textwrap

import pytest

from gaitkeeper.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from gaitkeeper.llm.licenses import UNRECOGNISED, scan_licenses
from gaitkeeper.operators import joins
from tests.llm.corpora import generate_prose, with_clashing_columns
from tests.support import row_multiset, frame

LICENSE_TEXTS = dict(TEMPLATES)
FILLER = generate_prose(random.Random(0), 30_000)


def scan(spark, files, **options):
    files_df = frame(spark, "path string, text string, doc_id bigint", files)
    return scan_licenses(with_clashing_columns(files_df), **options)


def as_header(text):
    lines = [
        "Copyright (c) 2024 Example Works. All rights reserved.",
        "",
        *textwrap.wrap(text),
    ]
    return "".join(f"# {line}\r\n" for line in lines) + "\nimport os\n"


def test_identifies_licenses_in_headers_and_notices(spark):
    cases = {
        f"{name}.py": (as_header(text), name) for name, text in LICENSE_TEXTS.items()
    }
    cases |= {
        "tag": ("/* SPDX-License-Identifier: BSD-3-Clause */", "BSD-3-Clause"),
        "last line": (f"{FILLER}\nReleased under the MIT Licence.", "MIT"),
        "in a line": (
            f"{FILLER[:400]}. Licensed under CC BY-NC 4.0. Then more",
            "CC-BY-NC-4.0",
        ),
        "v2": (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        "reserved": ("ALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED),
        "story": (
            "She turned right, and lost her driving licence under the bridge.",
            None,
        ),
        "empty": ("", None),
        "null": (None, None),
    }
    result_df = scan(spark, [(path, text) for path, (text, _) in cases.items()])
    assert dict(result_df.select("path", "license").collect()) == {
        path: name for path, (_, name) in cases.items()
    }


def test_detects_notices_without_keywords_or_with_line_wraps(spark):
    wrapped = (
        "# Licensed under the GNU General Public License,\n# version {}.\nimport os\n"
    )
    cases = {
        "Released under the GPLv3.": "GPL-3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        wrapped.format(2): "GPL-2.0",
        wrapped.format(3): "GPL-3.0",
        "The general public saw version 3 of the play.": None,
        "GPLv3": "GPL-3.0",
        "cc-by": "CC-BY-4.0",
        "Apache License": "Apache-2.0",
        "Mit.": None,
        "__version__ = '2.0'": None,
    }
    cases |= {
        f"{FILLER[:900]}.\n{text}\n{FILLER[:900]}": name for text, name in cases.items()
    }
    result_df = scan(
        spark, [(f"{n:02}", text) for n, text in enumerate(cases)]
    ).orderBy("path")
    assert [row.license for row in result_df.collect()] == list(cases.values())


def test_detects_notices_using_custom_template_vocabulary(spark):
    # The license is synthetic.
    clauses = [f"Klausel{n} gilt{n} für{n} alle{n} Kopien{n}." for n in range(6)]
    text = "\n\n".join([FILLER[:900], *clauses, FILLER[:900]])
    (row,) = scan(
        spark, [("f", text)], templates=[("Frei", " ".join(clauses))]
    ).collect()
    assert (row.license, row.similarity) == ("Frei", 1)


def test_file_inherits_license_from_nearest_ancestor(either_spark):
    cases = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT", "license file", "LICENSE"),
        ("a/b/c/deep.py", "pass", "MIT", "inherited", "LICENSE"),
        (
            "lib/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license file",
            "lib/COPYING.txt",
        ),
        *[("/lib//x/./twice.c", None, "GPL-3.0", "inherited", "lib/COPYING.txt")] * 2,
        ("lib/own.c", LICENSE_TEXTS["ISC"], "ISC", "header", "lib/own.c"),
        ("library/license.py", "pass", "MIT", "inherited", "LICENSE"),
        ("odd/LICENSE", "Ask us first.", UNRECOGNISED, "license file", "odd/LICENSE"),
        ("odd/file", "", UNRECOGNISED, "inherited", "odd/LICENSE"),
        ("tie/LICENSE-a", LICENSE_TEXTS["ISC"], "ISC", "license file", "tie/LICENSE-a"),
        ("tie/LICENSE-b", LICENSE_TEXTS["ISC"], "ISC", "license file", "tie/LICENSE-b"),
        ("tie/file", "", "ISC", "inherited", "tie/LICENSE-b"),
        (None, "pass", None, None, None),
        (None, LICENSE_TEXTS["MIT"], "MIT", "header", None),
    ]
    result_df = scan(either_spark, [row[:2] for row in cases]).drop(
        "doc_id", "similarity"
    )
    assert row_multiset(result_df) == row_multiset(
        (path, *expected) for path, _, *expected in cases
    )


def test_similarity_is_tf_idf_cosine(spark):
    templates = [("A", "license one"), ("B", "other")]
    (row,) = scan(
        spark, [("f", "license two")], templates=templates, min_similarity=0.1
    ).collect()
    # Two of the three texts contain "license". Each also has one unique unigram and bigram.
    shared_idf, unique_idf = 1.2876821, 1.6931472
    assert (row.license, row.similarity) == (
        "A",
        pytest.approx(1 / (1 + 2 * (unique_idf / shared_idf) ** 2)),
    )


def test_detection_is_unaffected_by_other_holders_and_near_duplicates(spark):
    # The copyright holders are synthetic.
    notice = "Copyright {} Holder{}, licensed under the MIT License"
    holder_files = [
        (f"held/{n}", notice.format(1990 + n % 35, n)) for n in range(10_000)
    ]
    line = "Released under the MIT License."
    baseline = [holder_files[0], ("line", line)]
    near_duplicates = [
        (f"{n}/LICENSE", f"{FILLER[:600]} copy{n}\n{line}") for n in range(1_000)
    ]
    plain_files = [(f"plain/{n}", "pass") for n in range(2_000)]

    results = []
    for licensed, unlicensed in (
        (baseline, []),
        (baseline + holder_files[1:], []),
        (baseline + near_duplicates, plain_files),
    ):
        result_df = scan(spark, licensed + unlicensed).filter(
            "license = 'MIT' AND stated_in = path"
        )
        assert result_df.count() == len(licensed)
        results.append(row_multiset(result_df.filter("path IN ('held/0', 'line')")))
    assert results[0] == results[1] == results[2]


def test_long_holder_list_causes_no_false_negatives_or_positives(spark):
    # The copyright holders and the Example License are synthetic.
    holders = "Copyright 2024 " + ", ".join(f"Holder{n}" for n in range(50))
    files = [
        (name, f"{holders}, licensed under the {name} License")
        for name in ("MIT", "Example")
    ]
    result_df = scan(spark, files).select("path", "license")
    assert dict(result_df.collect()) == {"MIT": "MIT", "Example": None}


def test_handles_skewed_directory_and_header(shuffling_spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 200)
    files = [("LICENSE", LICENSE_TEXTS["MIT"])]
    for n in range(1_000):
        files += [
            (f"hot/{n}", ""),
            (f"{n}/plain", ""),
            (f"{n}/own", LICENSE_TEXTS["ISC"]),
        ]
    assert row_multiset(scan(shuffling_spark, files).select("license")) == {
        ("MIT",): 2_001,
        ("ISC",): 1_000,
    }


def test_empty_input_returns_no_rows(spark):
    assert scan(spark, []).collect() == []
