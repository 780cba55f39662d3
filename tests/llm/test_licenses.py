"""Tests for patience alignment and license detection."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from funnelmart.llm import licenses
from funnelmart.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from funnelmart.llm.licenses import LicenseScanner, with_licenses
from funnelmart.llm.patience import align, longest_increasing
from funnelmart.llm.spdx import parse_expression
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, prose

LICENSE_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if template.min_coverage < 1
}
SCANNER = LicenseScanner()


def scan(text):
    return SCANNER.scan(pa.array([text], pa.string()))[0].as_py()


def rises(pairs):
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    pairs = list(enumerate(values))
    max_length = max(
        size for size in range(9) if any(map(rises, combinations(pairs, size)))
    )
    subsequence = longest_increasing(pairs)
    assert (
        rises(subsequence)
        and len(subsequence) == max_length
        and set(subsequence) <= set(pairs)
    )


@given(st.text("abcd"), st.text("abcd"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert rises(pairs) and all(text[i] == template[j] for i, j in pairs)
    assert bool(pairs) == bool(set(text) & set(template))
    assert len(align(f"x{template}y", template)) == len(template)


def test_aligns_repeated_words_between_anchors():
    text = "x the y cat z the w dog".split()
    template = "the cat the dog".split()
    assert align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3)]


def test_each_template_matches_only_its_own_license():
    for i, template in enumerate(TEMPLATES):
        matches = scan(f"{prose(i)} {template.text} {prose(-i)}")
        assert [(match["license"], match["coverage"]) for match in matches] == [
            (template.license, 1)
        ]


def test_detects_reworded_notice_with_offsets_and_coverage():
    words = (
        LICENSE_TEXTS["ISC"]
        .replace("hereby ", "")
        .replace("software", "fine library")
        .split()
    )
    notice = "\n * ".join(words).upper()
    text = f"{prose(1, 30_000)} permission to the {prose(2, 5)}\n/* {notice} */"
    (match,) = scan(text)
    assert match["license"] == "ISC" and match["coverage"] == pytest.approx(32 / 34)
    assert text[match["start"] : match["end"]] == notice.rstrip(".")


def test_ignores_scattered_shuffled_and_partial_license_text():
    words = LICENSE_TEXTS["MIT"].split()
    scattered = " ".join(f"{word} {prose(i, 3)}" for i, word in enumerate(words))
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    near_misses = [
        "Apache License, Version 1.1",
        "mit einer License",
        " ".join(words[:40]),
    ]
    for text in [*EDGE_CASE_TEXTS, scattered, shuffled, *near_misses]:
        assert scan(text) == []


@pytest.mark.parametrize("notice", ["MIT License", LICENSE_TEXTS["MIT"]])
def test_matches_every_occurrence_of_repeated_notice(notice):
    assert [match["coverage"] for match in scan(f"{notice} " * 50)] == [1] * 50


def test_selects_most_restrictive_license_and_breaks_ties_by_position(spark):
    texts = [
        "MIT License, or CC BY-NC 4.0, or GPLv3",
        "ISC License; MIT License",
        "none",
        None,
    ]
    result_df = with_licenses(documents(spark, texts))
    assert column(result_df, "license") == ["CC-BY-NC-4.0", "ISC", None, None]
    assert column(result_df, "license_category") == [
        "non-commercial",
        "permissive",
        None,
        None,
    ]


def test_supports_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("LicenseRef-Own", "reserved", "for the eyes of members only")
    ]
    docs = documents(spark, ["For the eyes of paying members!", "MIT License"])
    assert column(with_licenses(docs, custom_templates), "license") == [
        "LicenseRef-Own",
        None,
    ]
    assert column(with_licenses(docs, []), "license") == [None, None]
    with pytest.raises(ValueError, match="lacks words"):
        LicenseScanner([LicenseTemplate("Blank", "reserved", "...")])


def make_gnu_header(name, version):
    return f"""# This program is free software; you can redistribute it and/or modify it under the
    # terms of the GNU {name} Public License as published by the Free Software Foundation; either
    # version {version}, or (at your option) any later version.
    # See the GNU {name} Public License for more details."""


def test_classifies_common_license_headers_and_names(spark):
    # The copyright holder is fictional.
    copyright_line = "Copyright (c) 2020 Example Ltd. All rights reserved.\n"
    spdx_tag = "// SPDX-License-Identifier:"
    cases = {
        copyright_line: (ALL_RIGHTS_RESERVED, "reserved"),
        copyright_line + LICENSE_TEXTS["BSD-3-Clause"]: ("BSD-3-Clause", "permissive"),
        copyright_line + LICENSE_TEXTS["BSD-2-Clause"]: ("BSD-2-Clause", "permissive"),
        copyright_line + LICENSE_TEXTS["Apache-2.0"]: ("Apache-2.0", "permissive"),
        LICENSE_TEXTS["Apache-2.0"].replace("2.0", "1.1"): (None, None),
        f"{spdx_tag} MIT AND GPL-3.0-only": ("GPL-3.0", "copyleft"),
        f"{spdx_tag} GPL-3.0-or-later OR mit */": ("MIT", "permissive"),
        f"{spdx_tag} LicenseRef-Ours\nMIT License": ("LicenseRef-Ours", "unknown"),
        f"{spdx_tag}\nnothing": (None, None),
        "GNU General Public License v3.0": ("GPL-3.0", "copyleft"),
        "the GNU GPL, to be exact GPLv2": ("GPL-2.0", "copyleft"),
        "GNU Lesser General Public Licence, v. 2.1": ("LGPL-2.1", "copyleft"),
        "GNU General Public License 3.5": ("GPL", "copyleft"),
        "CC BY-NC 2.0": ("CC-BY-NC-2.0", "non-commercial"),
        "Creative Commons Attribution-Non-Commercial": ("CC-BY-NC", "non-commercial"),
        "Creative Commons Attribution-NoDerivs 2.5": ("CC-BY-ND-2.5", "no-derivatives"),
        "https://creativecommons.org/licenses/by-sa/4.0/": ("CC-BY-SA-4.0", "copyleft"),
        "send a cc by mail": (None, None),
        make_gnu_header("General", 1): ("GPL-1.0", "copyleft"),
        make_gnu_header("General", "2 of the License"): ("GPL-2.0", "copyleft"),
        make_gnu_header("Library General", "2 of the License"): (
            "LGPL-2.0",
            "copyleft",
        ),
        make_gnu_header("Lesser General", "2.1 of the License"): (
            "LGPL-2.1",
            "copyleft",
        ),
        make_gnu_header("Affero General", 3): ("AGPL-3.0", "copyleft"),
    }
    result_df = with_licenses(documents(spark, list(cases)))
    actual = zip(column(result_df, "license"), column(result_df, "license_category"))
    assert dict(zip(cases, actual)) == cases


@pytest.mark.parametrize(
    "expression, unread, governing",
    [
        ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", "", "MIT"),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", "", "CC-BY-NC-4.0"),
        (
            "GPL-2.0+ WITH Classpath-exception-2.0 or (EPL-2.0 and Zlib)",
            " -->",
            "GPL-2.0",
        ),
        ("Made-Up-1.0 OR BSD-2-Clause-Patent", ". And so on", "BSD-2-Clause-Patent"),
        ("ISC", " AND (\nGPL-2.0)", "ISC"),
        ("(" * 5000 + "0BSD AND MPL-1.1)", "", "MPL-1.1"),
    ],
    ids=range(6),
)
def test_spdx_expression_resolves_to_least_restrictive_option(
    expression, unread, governing
):
    resolved_license, end = parse_expression((expression + unread).encode(), 0, {})
    assert (resolved_license.name, end) == (governing, len(expression))


def test_pruned_scan_matches_exhaustive_alignment(monkeypatch):
    rng = random.Random(0)
    templates = [
        *rng.sample(TEMPLATES, 8),
        *rng.sample([t for t in TEMPLATES if t.required], 3),
    ]
    templates.append(LicenseTemplate("Own", "reserved", "a b a c a b d", 0.5))

    def make_noisy_notice():
        words = rng.choice(templates).text.split()
        for _ in range(rng.randrange(len(words) // 4 + 1)):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = rng.choices(
                [*words, "x"], k=rng.randrange(3)
            )
        return " ".join(words)

    texts = pa.array(
        [" ".join(make_noisy_notice() for _ in range(6)) for _ in range(60)]
    )
    pruned_result = LicenseScanner(templates).scan(texts)
    for method in ("candidates", "starts"):
        monkeypatch.setattr(
            licenses._Pattern, method, lambda _, values: np.arange(len(values))
        )
    assert (
        pruned_result == LicenseScanner(templates).scan(texts)
        and len(pruned_result.flatten()) > 200
    )
