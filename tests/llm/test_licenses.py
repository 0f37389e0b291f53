"""Tests for license signatures, keyword prefiltering and suppression of overlapping detections."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimflow.llm.licenses.scanner import (
    Detection,
    LicenseScanner,
    resolve_overlaps,
    scan_licenses,
)
from claimflow.llm.licenses.signatures import parse_signatures, load_default_signatures
from claimflow.llm.queries import license_report
from claimflow.llm.words import WORD_PATTERN
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    collect_sorted_tuples,
    with_clashing_columns,
)

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "# SPDX-License-Identifier: MIT OR Apache-2.0": ["mit", "apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    " * the GNU General Public License as published by\n * the Free Software Foundation, either"
    " version 3 of the License, or\n * (at your option) any later version.": [
        "gpl-3.0-or-later"
    ],
    "Namensnennung - Nicht-kommerziell - Keine Bearbeitungen": ["cc-by-nc-nd"],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Submit licenses to the Apache helicopter, with cc by mail. Er kam mit Rechten.": [],
}


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(load_default_signatures())


def detections(scanner: LicenseScanner, text: str) -> list[tuple]:
    return scanner(pa.array([text]))[1][0]


@pytest.mark.parametrize("text", NOTICES)
def test_reports_most_specific_label_for_notice(scanner, text):
    unsuppressed_labels = [
        label for label, *_, suppressed in detections(scanner, text) if not suppressed
    ]
    assert unsuppressed_labels == NOTICES[text]


def test_keyword_prefilter_has_no_false_negatives():
    signatures = load_default_signatures()
    assert len({signature.pattern for signature in signatures}) > 250
    for signature in signatures:
        pattern = signature.pattern.replace(r"\S", "x").replace(r"\d", "1")

        @settings(
            max_examples=12, deadline=None, suppress_health_check=list(HealthCheck)
        )
        @given(
            st.from_regex(pattern, fullmatch=True), st.just(LicenseScanner([signature]))
        )
        def assert_detected(text, single_signature_scanner):
            assert detections(single_signature_scanner, f"({text.replace(' ', ', ')})")

        assert_detected()


def test_resolves_overlaps_by_containment_and_priority():
    outer = Detection(0, 10, 5)
    inner = Detection(2, 4, 0)
    same_span = Detection(0, 10, 6)
    mostly_covered = Detection(7, 11, 9)
    barely_covered = Detection(9, 14, 7)
    assert resolve_overlaps(
        [inner, same_span, outer, mostly_covered, barely_covered]
    ) == {outer, barely_covered}


def test_accepts_custom_signatures(spark):
    signatures = list(
        parse_signatures("[notice 0.5]\nhouse : house : house <lic> <v>2")
    )
    scanned_df = scan_licenses(
        documents(spark, ["House Licence v2", "MIT License"]), "text", signatures
    )
    assert collect_sorted_tuples(scanned_df.select("doc_id", "labels", "score")) == [
        (0, ["house"], 0.5),
        (1, [], 0.0),
    ]


def test_handles_null_and_empty_texts_and_notice_at_end_of_long_text(spark):
    long_text = "word " * 400_000 + "GNU Affero General Public License"
    docs_df = create_literal_df(
        spark, [(1, None), (2, ""), (2, ""), (None, long_text)], DOCUMENT_SCHEMA
    )
    scanned_df = scan_licenses(
        with_clashing_columns(docs_df, "Score", "labels", "detections")
    )
    result_df = scanned_df.select(
        "doc_id", "n_words", "detections.first_word", "labels", "score"
    )
    assert collect_sorted_tuples(result_df) == [
        (None, 400_005, [400_000, 400_002], ["agpl", "gpl"], 0.8),
        (1, 0, [], [], 0.0),
        *[(2, 0, [], [], 0.0)] * 2,
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_report_finds_every_base_phrase_occurrence(spark, sample_dir):
    expected = []
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        words = re.findall(WORD_PATTERN, doc["text"].encode().lower().decode())
        label_by_position = {
            start: label
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(label_by_position),
                *position_bounds,
                labels,
            )
        )
    report = collect_sorted_tuples(license_report(spark, sample_dir))
    assert [row[:6] for row in report] == sorted(expected) and any(
        row[2] for row in report
    )
    for *_, base_labels, labels, score in report:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and bool(labels) == (score > 0)
