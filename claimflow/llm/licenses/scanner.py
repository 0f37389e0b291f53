"""Scan texts for license signatures and resolve overlapping detections."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.kernels import append_columns, sanitise_text
from claimflow.llm.licenses.signatures import BASE, Signature, load_default_signatures
from claimflow.llm.words import split_words

_SCAN_SCHEMA = """n_words long, detections array<struct<
    label: string, kind: string, confidence: double, first_word: long, end_word: long,
    suppressed: boolean>>"""


class Detection(NamedTuple):
    """A match of the signature at index ``rank`` over the word range ``[start, end)``."""

    start: int
    end: int
    rank: int


def scan_licenses(
    df: DataFrame, text_col: str = "text", signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``detections``, ``labels`` and ``score``.

    Detections are ordered by position, use zero-based word offsets, and include ``suppressed``
    matches. ``labels`` holds the sorted, distinct labels of unsuppressed detections and all base
    phrases; ``score`` is their maximum confidence, or 0. Null or empty texts have no words or
    detections. All rows are preserved, including duplicates, and existing columns with the output
    names are replaced.
    """
    scanner = LicenseScanner(
        load_default_signatures() if signatures is None else signatures
    )
    reportable = F.filter(
        "detections", lambda d: ~d["suppressed"] | (d["kind"] == BASE)
    )
    summary_cols = {
        "labels": distinct_labels(reportable),
        "score": F.coalesce(F.array_max(reportable["confidence"]), F.lit(0.0)),
    }
    scanned_df = append_columns(df, sanitise_text(text_col), scanner, _SCAN_SCHEMA)
    return scanned_df.drop(*summary_cols).withColumns(summary_cols)


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels of an array of detections."""
    return F.sort_array(F.array_distinct(detections["label"]))


class LicenseScanner:
    """Arrow kernel that prefilters signatures by keyword before matching them against each text."""

    def __init__(self, signatures: Sequence[Signature]):
        self.signatures = list(signatures)
        self._patterns = [
            re.compile(f" (?:{sig.pattern})(?= )".encode()) for sig in signatures
        ]
        self._ranks: dict[str, list[int]] = {}
        for rank, signature in enumerate(signatures):
            self._ranks.setdefault(signature.keyword, []).append(rank)

    def __call__(self, texts: pa.Array) -> list:
        words = split_words(texts)
        is_keyword = pc.is_in(
            words.values, pa.array(self._ranks.keys(), pa.large_string())
        )
        hits = pa.table({"text": words.owners(), "keyword": words.values}).filter(
            is_keyword
        )
        by_text = hits.group_by("text", use_threads=False).aggregate(
            [("keyword", "distinct")]
        )

        detections = [[] for _ in range(len(texts))]
        for i, keywords in zip(
            by_text["text"].to_pylist(), by_text["keyword_distinct"].to_pylist()
        ):
            ranks = [rank for keyword in keywords for rank in self._ranks[keyword]]
            text_words = words.values[words.bounds[i] : words.bounds[i + 1]]
            matches = sorted(self._detect(text_words, ranks))
            unsuppressed = resolve_overlaps(matches)
            detections[i] = [
                self._describe(match, match not in unsuppressed) for match in matches
            ]
        return [words.counts(), detections]

    def _detect(self, words: pa.Array, ranks: Iterable[int]) -> Iterator[Detection]:
        padded_text = b" ".join(
            [b"", *words.cast(pa.large_binary()).to_numpy(False), b""]
        )
        space_offsets = np.flatnonzero(np.frombuffer(padded_text, np.uint8) == ord(" "))
        for rank in ranks:
            for match in self._patterns[rank].finditer(padded_text):
                yield Detection(
                    *np.searchsorted(space_offsets, match.span()).tolist(), rank
                )

    def _describe(self, detection: Detection, is_suppressed: bool) -> tuple:
        label, _, _, kind, confidence = self.signatures[detection.rank]
        return label, kind, confidence, detection.start, detection.end, is_suppressed


def resolve_overlaps(detections: Iterable[Detection]) -> set[Detection]:
    """Return the detections that remain after overlap suppression.

    A detection is suppressed if it is contained in another; for identical spans, the lower-priority
    one is suppressed. A detection is also suppressed if more than half of its words overlap a
    remaining higher-priority detection.
    """
    outermost: list[Detection] = []
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, d.rank)):
        if not outermost or detection.end > outermost[-1].end:
            outermost.append(detection)

    suppressed, active = set(), []
    for current in outermost:
        active = [previous for previous in active if previous.end > current.start]
        for previous in active:
            lower_priority = current if current.rank >= previous.rank else previous
            if (
                2 * (previous.end - current.start)
                > lower_priority.end - lower_priority.start
            ):
                suppressed.add(lower_priority)
        active.append(current)
    return set(outermost) - suppressed
