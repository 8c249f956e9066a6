"""Test license detection from text and license inheritance in a synthetic directory tree."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from ledgerlake.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from ledgerlake.llm.licenses import scan_licenses
from tests.comparing import sorted_rows
from tests.llm.corpora import prose, table, with_conflicting_columns, words

LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
# Unmodified upstream license files, named by SPDX identifier.
STOCK_LICENSES_DIR = Path(__file__).parent / "stock_licenses"


def run_license_scan(spark, rows, **scan_options):
    files_df = with_conflicting_columns(
        table(spark, "path string, text string", rows), "license", "folder"
    )
    return scan_licenses(files_df, **scan_options).filter("folder = 'extra'")


def as_comment(text):
    tokens = text.split()
    return "".join(
        f"# {' '.join(tokens[k : k + 9])}\n" for k in range(0, len(tokens), 9)
    )


def test_detects_every_template_in_wrapped_header(spark):
    rng = random.Random(1)
    rows = [
        (str(k), f"# Copyright 2020 Nobody\n#\n{as_comment(text)}\n{prose(rng, 80)}")
        for k, (_, text) in enumerate(TEMPLATES)
    ]
    licenses_by_path = dict(
        sorted_rows(run_license_scan(spark, rows).select("path", "license"))
    )
    assert licenses_by_path == {str(k): name for k, (name, _) in enumerate(TEMPLATES)}


def test_files_inherit_from_nearest_license_file(spark):
    mit_text = (
        f"Copyright (c) 2020 Nobody. All rights reserved.\n\n{LONGEST_TEMPLATES['MIT']}"
    )
    cases = {
        "app/LICENSE.md": (mit_text, "MIT", "app/LICENSE.md"),
        "app/src/deep/main.py": ("print(1)", "MIT", "app/LICENSE.md"),
        "app/src/own.py": (
            "# SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "app/src/own.py",
        ),
        "app/src/license.py": (
            "Licenced under CC BY-NC 4.0",
            "CC-BY-NC-4.0",
            "app/src/license.py",
        ),
        "app/vendor/COPYING": (
            LONGEST_TEMPLATES["GPL-3.0"],
            "GPL-3.0",
            "app/vendor/COPYING",
        ),
        "app/vendor/lib/a.c": (None, "GPL-3.0", "app/vendor/COPYING"),
        "app/vendored.c": ("", "MIT", "app/LICENSE.md"),
        "apple/b.c": ("The fishing license office opens at nine.", None, None),
        "closed.txt": ("All rights reserved.", RIGHTS_RESERVED, "closed.txt"),
        None: ("nothing", None, None),
    }
    rows = [(path, text) for path, (text, _, _) in cases.items()]
    result_df = run_license_scan(spark, rows * 2).select(
        "path", "license", "license_path"
    )
    assert Counter(sorted_rows(result_df)) == {
        (path, *expected): 2 for path, (_, *expected) in cases.items()
    }


def test_similarity_is_cosine_of_tf_idf_vectors(spark):
    template = "free license to use"
    texts = ["use this license, license 2.0", "use this", "this", None]

    def compute_tf_idf(text):
        def tokenize(document):
            return re.findall(r"[a-z]+|2\.0", document or "")

        return {
            term: (1 + math.log(n))
            * (1 + math.log(5 / (1 + sum(term in tokenize(t) for t in texts))))
            for term, n in Counter(tokenize(text)).items()
        }

    def build_expected_row(text, path):
        a = compute_tf_idf(template)
        b = compute_tf_idf(text)
        dot_product = sum(a[term] * b.get(term, 0) for term in a)
        return (
            "X",
            pytest.approx(
                dot_product / math.hypot(*a.values()) / math.hypot(*b.values())
            ),
            path,
        )

    rows = zip(["LICENSE", "a", "b/c", "/d"], texts)
    result_df = run_license_scan(
        spark, rows, templates=[("Y", template), ("X", template)], min_similarity=0.1
    )
    expected = [build_expected_row(texts[0], "LICENSE")] * 3 + [
        build_expected_row(texts[1], "a")
    ]
    assert (
        sorted_rows(result_df.select("license", "similarity", "license_path"))
        == expected
    )


def test_detects_name_only_notices_and_stock_cc0_file(spark):
    cases = {
        "a.py": ("# CC BY-NC 4.0\nprint(x)", "CC-BY-NC-4.0"),
        "b.md": ("Distributed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        "c.md": (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
        "bare/COPYING": ("CC0 1.0 Universal", "CC0-1.0"),
        "bare/data.csv": ("x,y", "CC0-1.0"),
        "stock/LICENSE": ((STOCK_LICENSES_DIR / "CC0-1.0.txt").read_text(), "CC0-1.0"),
        "stock/data.csv": ("x,y", "CC0-1.0"),
        **{f"{k}.txt": ("The cat sleeps under the table.", None) for k in range(50)},
    }
    result_df = run_license_scan(
        spark, [(path, text) for path, (text, _) in cases.items()]
    )
    expected = {path: name for path, (_, name) in cases.items()}
    assert dict(sorted_rows(result_df.select("path", "license"))) == expected


def test_stock_license_files_apply_to_their_directory(spark):
    texts = {file.stem: file.read_text() for file in STOCK_LICENSES_DIR.glob("*.txt")}
    texts["AGPL-3.0"] = "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007"
    rows = [(f"{name}/COPYING", text) for name, text in texts.items()]
    rows += [(f"{name}/src/main.c", "int x;") for name in texts]
    unlicensed_rows = [
        (f"{k}.txt", "The cat is in a box, and this is the end of it.")
        for k in range(200)
    ]
    result_df = (
        run_license_scan(spark, rows + unlicensed_rows)
        .filter("license IS NOT NULL")
        .select("path", "license")
    )
    assert dict(sorted_rows(result_df)) == {
        path: path.split("/")[0] for path, _ in rows
    }


def test_detects_all_passages_meeting_similarity_threshold(spark):
    rng = random.Random(3)
    vocabulary = sorted(set(words(rng, 14)))
    sampling_weights = range(1, len(vocabulary) + 1)
    samples = [
        rng.choices(vocabulary, sampling_weights, k=rng.randint(2, 10))
        for _ in range(403)
    ]
    templates, texts = samples[:3], samples[3:]
    doc_frequencies = Counter(term for text in texts for term in set(text))

    def compute_normalized_tf_idf(text):
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(texts)) / (1 + doc_frequencies[term])))
            for term, n in Counter(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    def matches_any_template(a):
        return any(
            sum(a[term] * b[term] for term in a) >= 0.7
            for b in map(compute_normalized_tf_idf, templates)
        )

    expected = {
        str(k)
        for k, text in enumerate(texts)
        if matches_any_template(compute_normalized_tf_idf(text))
    }
    rows = [(str(k), " ".join(text)) for k, text in enumerate(texts)]
    result_df = run_license_scan(
        spark, rows, templates=[("X", " ".join(text)) for text in templates]
    )
    assert (
        expected
        and {row.path for row in result_df.collect() if row.license} == expected
    )


def test_detects_notice_at_end_of_long_text(spark):
    text = f"{prose(random.Random(2), 200_000)}. Released under the MIT License."
    assert (
        run_license_scan(spark, [("x/" * 500 + "long.txt", text)]).first().license
        == "MIT"
    )


def test_handles_empty_input_and_rejects_empty_templates(spark):
    assert run_license_scan(spark, []).isEmpty()
    with pytest.raises(ValueError, match="need templates"):
        run_license_scan(spark, [], templates=[])
