"""Tests for exact matching of license names and fuzzy matching of license notices."""

from __future__ import annotations

import pytest

from sunsieve.llm.license_templates import NOTICES, LicenseTemplate
from sunsieve.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_document, create_documents_df


def scan(spark, texts: list[str]) -> list[list[dict]]:
    rows = list(enumerate(texts))
    actual = collect_by_document(
        scan_licenses(create_documents_df(spark, rows + EDGE_CASE_ROWS)), "licenses"
    )
    assert all(actual[row] == ([],) for row in EDGE_CASE_ROWS)
    return [actual[row][0] for row in rows]


def test_finds_all_license_names_without_crossing_document_boundaries(spark):
    cases = {
        "MIT_License, mit\nlicense": [("mit", 0), ("mit", 2)],
        "under CC BY-NC 4.0": [("cc-by", 1), ("cc-by-nc", 1)],
        "cc cc by by": [("cc-by", 1)],
        "GNU Lesser General Public License": [("lgpl", 0)],
        "submit license, mit licensé, license mit": [],
        "apache": [],
        "license": [],
        "word " * 200_000 + "Apache License": [("apache", 200_000)],
    }
    actual = [
        [(hit["label"], hit["start"]) for hit in hits]
        for hits in scan(spark, list(cases))
    ]
    assert actual == list(cases.values())


def test_each_notice_is_found_once(spark):
    for notice, hits in zip(
        NOTICES, scan(spark, [f"a b {notice.wording}" for notice in NOTICES])
    ):
        notice_hits = [
            (hit["start"], hit["score"]) for hit in hits if hit["label"] == notice.label
        ]
        assert notice_hits == [(2, 1.0)]


def test_reworded_notice_matches_only_if_key_phrases_are_intact(spark):
    wording = NOTICES[0].wording
    reworded = wording.replace("any person", "any natural or legal person").replace(
        "merge, ", ""
    )
    negated = wording.replace("is hereby granted", "is not hereby granted")
    [fuzzy_hit], negated_hits, fragment_hits = scan(
        spark, [reworded, negated, wording[:40]]
    )
    assert fuzzy_hit["label"] == "mit" and 0.9 < fuzzy_hit["score"] < 1
    assert negated_hits == fragment_hits == []


def test_rejects_template_missing_its_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("own", "some wording", ("other words",))],
        )
