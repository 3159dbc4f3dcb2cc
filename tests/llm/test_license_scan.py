"""Test license detection and inheritance from parent directories. All files and authors are synthetic."""

import textwrap

import pytest

from rollcall.llm.license_scan import (
    KEYWORD_PATTERN,
    UNKNOWN_LICENSE,
    TemplateIndex,
    scan_licenses,
)
from rollcall.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tests.llm.corpora import frame, generate_text
from tests.support import to_multiset

FILE_SCHEMA = "doc_id long, path string, text string"
TEMPLATE_INDEX = TemplateIndex(TEMPLATES, KEYWORD_PATTERN)
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_detects_every_template_in_embedded_block_comment():
    for name, template in TEMPLATES:
        comment = textwrap.indent(textwrap.fill(template, 70), " * ")
        text = f"{generate_text(1, 300)}\n/* Copyright 2020 Nobody. All rights reserved.\n{comment}\n */\n{generate_text(2, 300)}"
        assert TEMPLATE_INDEX.best_match(text, 0.75)[0] == name, template


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("This code is released under the MIT license", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0", "GPL-2.0"),
        (
            f"{generate_text(1, 40)}. Licensed under CC BY-NC 4.0. {generate_text(2, 40)}",
            "CC-BY-NC-4.0",
        ),
        ("All Rights Reserved", ALL_RIGHTS_RESERVED),
        ("You need a license to fish under the bridge.", None),
        ("The table was reserved with permission.", None),
        ("Licensed under the Frobnicator Agreement", None),
        ("", None),
    ],
)
def test_matches_reworded_notices_but_not_unrelated_text(text, name):
    assert TEMPLATE_INDEX.best_match(text, 0.75)[0] == name


def test_match_score_is_tf_idf_cosine_similarity():
    index = TemplateIndex([("one", "key a"), ("two", "key b")], "key")
    shared_idf = 1
    unique_idf = 1.405465108
    unseen_idf = 2.098612289
    dot = shared_idf**2 + 3 * unique_idf**2
    text_norm = (shared_idf**2 + 5 * unique_idf**2 + unseen_idf**2) ** 0.5
    template_norm = (shared_idf**2 + 2 * unique_idf**2) ** 0.5
    assert index.best_match("key a a", 0.1) == (
        "one",
        pytest.approx(dot / text_norm / template_norm),
    )


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    files = {
        "app/LICENSE": (MIT, "MIT", "own", "app/LICENSE"),
        "app/COPYING": ("see the other file", UNKNOWN_LICENSE, "own", "app/COPYING"),
        "app/main.c": (None, "MIT", "inherited", "app/LICENSE"),
        "/app//a/./b/license_check.py": ("", "MIT", "inherited", "app/LICENSE"),
        "app/own.c": (
            f"{generate_text(1, 100_000)}\n{APACHE}",
            "Apache-2.0",
            "own",
            "app/own.c",
        ),
        "app/vendor/Licence.md": (APACHE, "Apache-2.0", "own", "app/vendor/Licence.md"),
        "app/vendor/x/y.c": (
            "code",
            "Apache-2.0",
            "inherited",
            "app/vendor/Licence.md",
        ),
        "app/vendored/y.c": ("code", "MIT", "inherited", "app/LICENSE"),
        "app/closed/LICENSE": (None, UNKNOWN_LICENSE, "own", "app/closed/LICENSE"),
        "app/closed/z.c": ("code", UNKNOWN_LICENSE, "inherited", "app/closed/LICENSE"),
        "tie/LICENSE-APACHE": (APACHE, "Apache-2.0", "own", "tie/LICENSE-APACHE"),
        "tie/LICENSE-MIT": (MIT, "MIT", "own", "tie/LICENSE-MIT"),
        "tie/a.c": ("code", "MIT", "inherited", "tie/LICENSE-MIT"),
        "apple/a.c": ("code", None, None, None),
        "": ("code", None, None, None),
        None: (MIT, "MIT", "own", None),
    }
    result = scan_licenses(
        frame(
            spark,
            [(None, path, text) for path, (text, *_) in files.items()] * 2,
            FILE_SCHEMA,
        )
    )
    assert to_multiset(
        result.select("path", "license", "origin", "license_path")
    ) == to_multiset([(path, *expected) for path, (_, *expected) in files.items()] * 2)


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(frame(spark, [], FILE_SCHEMA)).collect() == []
