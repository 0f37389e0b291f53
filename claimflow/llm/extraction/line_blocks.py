"""Extract articles by text density, using the line-block method of Chen (2010).

Line lengths are summed over a sliding window. The sum rises sharply where body text begins and
drops to zero at the next gap or link list. The article spans the first rise to the last drop.
Surrounding comments and notices are identified by position, never by length.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, groupby
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.extraction.lines import Container, Line, strip_markup
from claimflow.llm.kernels import append_columns, sanitise_text

_BLANK_LINE = Line()
_COPYRIGHT_PATTERN = re.compile(r"©|copyright (?:©|\(c\)|\d{4})", re.I)


class TextRegion(NamedTuple):
    """The lines between two zeros of the window sum, with its ``peak`` and their total length."""

    lines: list[Line]
    peak: int
    chars: int

    def box(self) -> Container:
        """Return the container of the longest line."""
        return max(self.lines, key=lambda line: len(line.text)).box

    def has_title(self) -> bool:
        """Return whether any line is a top-level heading."""
        return any(line.is_title for line in self.lines)

    def is_lone_line(self) -> bool:
        """Return whether this is a single line outside a paragraph, typical of notices and ads."""
        return len(self.lines) == 1 and self.lines[0].is_bare


@dataclass(frozen=True)
class LineBlockExtractor:
    """Configurable main-text extractor using the line-block method."""

    # Sliding window size in lines. A gap counts as this many blank lines.
    window: int = 3
    # Window sum threshold for body text. Falls back to the peak sum on pages that never reach it.
    surge_chars: int = 100
    # Length multiplier for regions with a title when selecting the largest as the main region.
    title_weight: float = 3
    # Lines with a link density above this threshold count as blank.
    link_share: float = 0.6

    def main_text(self, html: str) -> str:
        """Return the article's text blocks in document order, joined by single spaces."""
        lines = strip_markup(html)
        regions = self._stretches(self._lay_out(lines))
        article = self._article(regions, lines) if regions else []
        return " ".join(
            line.text for region in article for line in region.lines if line.text
        )

    def _article(
        self, regions: list[TextRegion], lines: list[Line]
    ) -> list[TextRegion]:
        """Select from the first content region to the last, skipping short unrelated regions."""
        main = max(regions, key=lambda r: r.chars * self.title_weight ** r.has_title())
        main_container = main.box()
        threshold = min(self.surge_chars, main.peak)
        if not main.lines[0].is_declared:
            regions = self._without_furniture(regions, main, lines)

        def is_content(region: TextRegion) -> bool:
            return region.box() == main_container or region.peak >= threshold

        content_indices = [i for i, region in enumerate(regions) if is_content(region)]
        first, styles = content_indices[0], {
            regions[i].box().style for i in content_indices
        }
        styles |= {regions[i].lines[0].shared_box.style for i in content_indices[1:]}
        candidates = regions[first : content_indices[-1] + 1]
        body = [
            r for r in candidates if r.box().style in styles or r.lines[-1].is_heading
        ]
        if (
            first
            and regions[first - 1].has_title()
            and not any(map(TextRegion.has_title, body))
        ):
            return [regions[first - 1], *body]
        return body

    def _without_furniture(
        self, regions: list[TextRegion], main: TextRegion, lines: list[Line]
    ) -> list[TextRegion]:
        """Drop comments, copyright lines, and isolated lines above the title or below comments."""
        main_container = main.box()
        main_idx = regions.index(main)
        start = next((i for i in range(main_idx + 1) if regions[i].has_title()), 0)
        # A region is not a comment if text in the main style resumes after it.
        last_body_idx = max(
            i
            for i, r in enumerate(regions)
            if i == main_idx
            or (r.box().style == main_container.style and not r.is_lone_line())
        )
        comment_containers = self._thread_boxes(lines, main_container)
        trailing_indices = range(last_body_idx + 1, len(regions))
        comments = {
            i for i in trailing_indices if regions[i].box() in comment_containers
        }
        end = min(comments, default=len(regions))

        def is_boilerplate(i: int, region: TextRegion) -> bool:
            is_outside = not start <= i < end or bool(
                _COPYRIGHT_PATTERN.match(region.lines[0].text)
            )
            return i != main_idx and (
                i in comments or (region.is_lone_line() and is_outside)
            )

        return [r for i, r in enumerate(regions) if not is_boilerplate(i, r)]

    def _thread_boxes(
        self, lines: list[Line], main_container: Container
    ) -> set[Container]:
        """Return the containers that hold the text of comment thread entries."""
        entries = self._entries(lines, main_container)
        containers = set()
        entry = None
        for line in lines:
            if entry is None or line.shared_box < entry:
                entry = line.shared_box if line.shared_box in entries else None
            if entry is not None:
                containers.add(line.box)
        return containers

    def _entries(self, lines: list[Line], main_container: Container) -> set[Container]:
        """Find the entries of comment threads.

        These are containers that repeat within a section separate from ``main_container``, each
        starting with a byline.
        """
        by_style = defaultdict(dict)
        section_id = 0
        outermost = inf
        for line in lines:
            ancestor = line.shared_box
            is_byline = self._may_be_byline(line)
            section_id += ancestor <= main_container
            by_style[section_id, ancestor.style].setdefault(
                ancestor, outermost < ancestor.number
            )
            by_style[section_id, line.box.style].setdefault(line.box, is_byline)
            # Any open container nested in this one started within the current run of bylines.
            outermost = min(outermost, ancestor.number) if is_byline else inf
        threads = [
            group
            for group in by_style.values()
            if len(group) > 1 and all(group.values())
        ]
        return set().union(*threads)

    def _may_be_byline(self, line: Line) -> bool:
        is_prose = len(line.text) >= self.surge_chars or line.text[-1] in ".,;!?。！？"
        return not (is_prose or line.is_heading)

    def _lay_out(self, lines: list[Line]) -> list[Line]:
        """Pad gaps with blank lines, and blank out lines outside any declared main content."""
        has_declared_main = any(
            line.is_declared and self._length(line) for line in lines
        )
        padded = []
        for line in lines:
            padded += [_BLANK_LINE] * (self.window * line.follows_gap)
            padded.append(
                _BLANK_LINE if has_declared_main and not line.is_declared else line
            )
        return padded

    def _length(self, line: Line) -> int:
        is_link_heavy = line.link_chars > self.link_share * len(line.text)
        return 0 if is_link_heavy else len(line.text) - line.link_chars

    def _stretches(self, lines: list[Line]) -> list[TextRegion]:
        """Return one region per run of non-zero window sums. Window ``i`` ends at line ``i``."""
        lengths = list(map(self._length, lines))
        prefix_sums = [0] * self.window + list(accumulate(lengths + [0] * self.window))
        window_sums = [
            right - left for left, right in zip(prefix_sums, prefix_sums[self.window :])
        ]
        regions, position = [], 0
        for has_text, run in groupby(window_sums, bool):
            run = list(run)
            if has_text:
                span = slice(position, position + len(run) - (self.window - 1))
                regions.append(TextRegion(lines[span], max(run), sum(lengths[span])))
            position += len(run)
        return regions


def extract_main_text(
    df: DataFrame,
    html_col: str = "html",
    extractor: LineBlockExtractor = LineBlockExtractor(),
) -> DataFrame:
    """Add each full page's main ``text`` and its code point count ``n_chars``, without a shuffle.

    Null, empty and boilerplate-only pages produce empty text. All rows are preserved, including
    duplicates, and existing columns with the output names are replaced.
    """

    def extract(values: pa.Array) -> list:
        return [[extractor.main_text(value) for value in values.to_pylist()]]

    extracted_df = append_columns(df, sanitise_text(html_col), extract, "text string")
    return extracted_df.drop("n_chars").withColumn(
        "n_chars", F.length("text").cast("long")
    )
