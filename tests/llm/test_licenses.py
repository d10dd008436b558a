from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from toolcast.llm.jobs import document_licenses
from toolcast.llm.license_templates import TEMPLATES, LicenseTemplate
from toolcast.llm.licenses import scan_licenses
from toolcast.llm.patience import align

SAMPLE_NOTICES = {
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "under the GNU General Public License, version 3": "GPL-3.0-only",
    "under the Apache License, Version 2.0": "Apache-2.0",
    "under the MIT License": "MIT",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}
SEQUENCES = st.lists(st.integers(0, 6), max_size=12)


def wording(template):
    return re.sub(r"[\[\]]", "", template.wording)


def run_license_scan(spark, texts, **scan_options):
    return (
        scan_licenses(documents(spark, enumerate(texts)), **scan_options)
        .orderBy("doc_id")
        .collect()
    )


@settings(database=None, deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_maximal_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    for before, after in pairwise([(-1, -1), *pairs, (len(text), len(template))]):
        assert before[0] < after[0] and before[1] < after[1]
        assert not set(text[before[0] + 1 : after[0]]) & set(
            template[before[1] + 1 : after[1]]
        )
    assert len(align(text, text)) == len(text)


@settings(database=None, deadline=None)
@given(st.permutations(range(7)))
def test_unique_words_align_as_longest_increasing_subsequence(text):
    increasing_lengths = (
        size
        for size in range(8)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(text, range(7))) == max(increasing_lengths)


def test_alignment_prefers_unique_anchors_then_aligns_gaps():
    assert align("aaaX", "Xaaa") == [(3, 0)]
    assert align("abXba", "aXcba") == [(0, 0), (2, 1), (3, 3), (4, 4)]


def test_detects_sample_notices_without_false_positives(spark, sample_dir):
    licenses_df = document_licenses(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(licenses_df)
    licenses_by_id = {
        row.doc_id: {match.license for match in row.matches}
        for row in licenses_df.collect()
    }
    for doc_id, text, _ in read_sample_rows(sample_dir):
        assert licenses_by_id[doc_id] >= {
            name for notice, name in SAMPLE_NOTICES.items() if notice in text
        }
        assert not licenses_by_id[doc_id] or re.search("(?i)licens|rights", text)
    assert set().union(*licenses_by_id.values()) == set(SAMPLE_NOTICES.values())


def test_each_template_matches_only_itself(spark):
    texts = [
        f"é “{generate_text(1, 30)}” {wording(template)} {generate_text(2, 30)}"
        for template in TEMPLATES
    ]
    for row, text, template in zip(
        run_license_scan(spark, texts), texts, TEMPLATES, strict=True
    ):
        (match,) = row.matches
        assert (row.license, match.form, row.coverage) == (
            template.license,
            template.form,
            1,
        )
        assert text[match.start : match.end] == wording(template).rstrip("./")


def test_edits_reduce_coverage(spark):
    words = re.findall(r"\w+", TEMPLATES[0].wording)
    # Synthetic license variants: every tenth word replaced, formatted as a comment, truncated to half, and reversed.
    edited = ["changed" if pos % 10 == 5 else word for pos, word in enumerate(words)]
    texts = [
        " ".join(edited),
        "\n * ".join(words).upper(),
        " ".join(words[:80]),
        " ".join(words[::-1]),
    ]
    assert [(row.license, row.coverage) for row in run_license_scan(spark, texts)] == [
        ("MIT", pytest.approx(1 - edited.count("changed") / len(words))),
        ("MIT", 1),
        (None, 0),
        (None, 0),
    ]


def test_scattered_words_and_unknown_licenses_do_not_match(spark):
    texts = [
        "All of the rights to these seats are reserved.",
        f"Released under the {generate_text(1, 20)} MIT {generate_text(2, 20)} license",
        "Released under the Example License.",
        "Licensed under the Apache License, Version 1.0.",
        "Licensed under CC BY-XY 4.0.",
    ]
    assert [row.matches for row in run_license_scan(spark, texts)] == [[]] * 5


def test_all_matches_are_listed_in_order(spark):
    text = f"{'All rights reserved. ' * 3}{generate_text(1, 200_000)} Licensed under the MIT license, {TEMPLATES[2].wording}"
    (row,) = run_license_scan(spark, [text])
    assert [match.license for match in row.matches] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 3 + ["MIT", "ISC"]
    assert row.license == "ISC"


def test_breaks_ties_by_template_order(spark):
    templates = [
        LicenseTemplate(name, "notice", "free for all") for name in ("first", "second")
    ]
    results = run_license_scan(
        spark, ["Free for all!", "free for"], templates=templates
    )
    assert [row.license for row in results] == ["first", None]


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "All rights"),
        (21, "reserved"),
        *[(None, "all rights reserved", None)] * 2,
    ]
    expected = [(row[0], None) for row in rows[:-2]] + [
        (None, "LicenseRef-All-Rights-Reserved")
    ] * 2
    assert collect_multiset(
        scan_licenses(documents(spark, rows, clashing=True)), "doc_id", "license"
    ) == Counter(expected)


def test_empty_table(spark):
    assert run_license_scan(spark, []) == []
