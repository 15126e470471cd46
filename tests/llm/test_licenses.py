"""Tests for license scanning on a small directory tree. All files and copyright holders are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from reeltally.llm import licenses
from reeltally.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from reeltally.sources.workspace import materialize
from tests.builders import collect_rows
from tests.compare import physical_plan
from tests.llm.corpus import make_prose, table

COLUMNS = "doc_id long, path string, text string, license string"


def scan(spark, files, **options):
    return licenses.scan_licenses(
        table(spark, [(1, *file, "own") for file in files], COLUMNS), **options
    )


def test_files_inherit_from_nearest_license_file(spark, monkeypatch):
    header = "".join(
        f"# {line.strip()}\n" for line in TEMPLATES["GPL-2.0"][1].splitlines()
    )
    files = {
        "app/LICENSE": (
            f"Copyright (c) 2020 Example Ltd\n\n{TEMPLATES['MIT'][1]}",
            "MIT",
            "own",
            "app/LICENSE",
        ),
        "app/a/b/c/deep.py": (None, "MIT", "inherited", "app/LICENSE"),
        "app/license.py": ("", "MIT", "inherited", "app/LICENSE"),
        "app/gpl.py": (
            f"# Example Ltd. All rights reserved.\n#\n{header}\nx = 1",
            "GPL-2.0",
            "own",
            "app/gpl.py",
        ),
        "app/lib/COPYING.txt": (
            TEMPLATES["Apache-2.0"][1],
            "Apache-2.0",
            "own",
            "app/lib/COPYING.txt",
        ),
        "app/lib/LICENSE-ISC": (
            TEMPLATES["ISC"][1],
            "ISC",
            "own",
            "app/lib/LICENSE-ISC",
        ),
        "app/lib/x/y.py": (
            "He lost his driving licence in May.",
            "Apache-2.0",
            "inherited",
            "app/lib/COPYING.txt",
        ),
        "app/library/z.py": ("z", "MIT", "inherited", "app/LICENSE"),
        "app/odd/LICENSE": ("Ask me first.", None, "unrecognised", "app/odd/LICENSE"),
        "app/odd/w.py": ("w", None, "unrecognised", "app/odd/LICENSE"),
        "apple/v.py": ("v", None, "none", None),
        "book": (
            make_prose(0, 100_000) + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "own",
            "book",
        ),
        None: ("no path", None, "none", None),
    }
    plans = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    result = scan(spark, [(path, text) for path, (text, *_) in files.items()] * 2)
    actual = Counter(collect_rows(result, "path", "license", "origin", "license_path"))
    assert actual == {(path, *expected): 2 for path, (_, *expected) in files.items()}
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, physical_plan(result)]),
    )


def test_detects_license_for_every_template_and_spdx_identifier(spark):
    cases = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    cases += [(name, f"// SPDX-License-Identifier: {name}") for name in TEMPLATES]
    files = [(f"{index:03}/LICENSE", text) for index, (_, text) in enumerate(cases)]
    assert [
        name for _, name in collect_rows(scan(spark, files), "path", "license")
    ] == [name for name, _ in cases]


def test_cosine_similarity_matches_reference_calculation(spark):
    templates = {"one": ["license red red green"], "two": ["license green blue"]}
    doc_freq = {"license": 2, "green": 2, "red": 1, "blue": 1}

    def compute_normalised_tfidf(text):
        counts = Counter(text.split())
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq.get(t, 2))))
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "license red green green green blue purple"
    cosines = {
        n: sum(
            w * compute_normalised_tfidf(template).get(t, 0)
            for t, w in compute_normalised_tfidf(text).items()
        )
        for n, [template] in templates.items()
    }
    cosine, name = max(zip(cosines.values(), cosines))
    actual = collect_rows(
        scan(spark, [("f", text)], templates=templates), "license", "cosine"
    )
    assert actual == [(name, pytest.approx(cosine, abs=1e-6))]


@pytest.mark.parametrize("min_cosine", [0.2, 0.5])
def test_passage_pruning_does_not_change_results(spark, monkeypatch, min_cosine):
    notices = {
        "Released under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "CC BY-SA 4.0": "CC-BY-SA-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.": FALLBACK_LICENSE,
    }
    rng = random.Random(0)
    template_words = [text.split() for texts in TEMPLATES.values() for text in texts]
    samples = [
        " ".join(rng.sample(words, rng.randint(1, len(words))))
        for words in template_words * 5
    ]
    files = [
        (f"app/{index:03}.py", f"x = y\n# {line}\ny = z")
        for index, line in enumerate([*notices, *samples])
    ]
    files.append(("app/LICENSE", TEMPLATES["MIT"][1]))
    columns = "path", "license", "origin", "cosine"
    actual = collect_rows(scan(spark, files, min_cosine=min_cosine), *columns)
    if min_cosine == 0.5:
        assert [row[1:3] for row in actual[:4]] == [
            (name, "own") for name in notices.values()
        ]
    monkeypatch.setattr(licenses, "_within_reach", lambda passages, *_: passages)
    assert actual == collect_rows(scan(spark, files, min_cosine=min_cosine), *columns)


def test_custom_templates_do_not_require_legal_keywords(spark):
    result = scan(
        spark,
        [("f", "x\nFrei für alle")],
        templates={"free": ["frei für alle"]},
        min_cosine=1.0,
    )
    assert collect_rows(result, "license", "cosine") == [("free", 1.0)]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan(spark, [])) == []


def test_german_word_mit_is_not_detected_as_license(spark):
    texts = [
        "Mit Milch.",
        "mit und.",
        "MIT",
        "license: mit",
        "released under the mit license",
    ]
    actual = collect_rows(
        scan(spark, [(f"app/{index}.txt", text) for index, text in enumerate(texts)]),
        "path",
        "license",
    )
    assert [name for _, name in actual] == [None, None, "MIT", "MIT", "MIT"]
