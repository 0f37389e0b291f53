"""Deobfuscate text using a noisy channel model.

The channel may replace a letter with a homoglyph ("1d10t") or a multi-character one ("idi()t"),
insert separators between letters ("i d i o t", "i. d. i. o. t") or repeat a letter ("idiooot").
Each input character forms a lattice column, with one arc per candidate decoding that starts there.
An arc's total cost is its channel cost plus the character model's cost for the letter, and the
Viterbi algorithm finds the lowest-cost path. The literal character is always a candidate, so
ordinary words and numbers are left unchanged.

A word may also be split into longer fragments ("stu pid"). These look like ordinary words, so they
share a lattice only when the character model finds the space between them very unlikely.

An obfuscated word may contain no letters ("1|)107"), so such spans are decoded too. The only
exceptions are numbers, dates, prices, and words containing a letter that resembles no Latin letter.
"""

import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

from claimflow.llm.kernels import WordCache
from claimflow.llm.toxicity.char_model import (
    BOUNDARY,
    CONTEXT_MASK,
    SYMBOL_BITS,
    CharModel,
    compute_gap_costs,
)

# Maps digits, symbols, and Cyrillic or Greek letters to the Latin letters they may represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
    },
    **{
        "9": "g",
        "@": "a",
        "$": "s",
        "!": "il",
        "|": "il",
        "+": "t",
        "(": "c",
        "#": "h",
    },
    **{"€": "e", "£": "l", "¢": "c", "*": "aeiou"},
    **dict(zip("авекмнорстухіѕј", "abekmhopctyxisj", strict=True)),
    **dict(zip("αβεικνορτυχ", "abeikvoptux", strict=True)),
}

# Maps character sequences to the letter they resemble.
MULTI_CHAR_HOMOGLYPHS = {
    **{
        "/\\": "a",
        "/-\\": "a",
        "|3": "b",
        "|)": "d",
        "|=": "f",
        "|-|": "h",
        "|<": "k",
        "|_": "l",
    },
    **{
        "|\\/|": "m",
        "/\\/\\": "m",
        "|\\|": "n",
        "()": "o",
        "[]": "o",
        "|2": "r",
        "|_|": "u",
    },
    **{"(_)": "u", "\\/": "v", "\\/\\/": "w", "><": "x"},
}

# Channel costs, in nats.
HOMOGLYPH_COST = 2.5
DOUBLING_COST = 7.0
ELONGATION_COST = 0.5
SEPARATOR_COST = 5.0
SPACING_COST = 0.3
BREAK_IN_WORD_COST = 4.0
# Non-letters have zero cost in the character model, so a word made only of them would never be
# decoded. In such words, penalise each homoglyph even when it is left undecoded.
UNDECODED_SYMBOL_COST = HOMOGLYPH_COST + BREAK_IN_WORD_COST

# A space may be splitting a word if removing it saves more than the gain threshold and the
# following letters then cost less than the fluency threshold.
_SPLIT_GAIN_THRESHOLD = 8.0
_FLUENCY_COST_THRESHOLD = 4.0

# Longer runs without whitespace are not words and are decoded in chunks of this size.
_LATTICE_CHARS = 256

_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS))
_SINGLE_CHAR = rf"[\w{_HOMOGLYPH_CHARS}]"
# Zero-width characters: formatting controls and combining marks left over after composition.
_ZERO_WIDTH = re.compile(r"[\xad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
# Three or more single characters, separated by a space and an optional punctuation mark. Leading
# and trailing punctuation is allowed.
_SPACED_OUT = rf"(?=\S\S? \S\S? )[^\w\s]?{_SINGLE_CHAR}(?:(?: ?[-.~/])? {_SINGLE_CHAR}){{2,}}[^\w\s]*(?!\S)"
_WIDE_GAP = re.compile(r" ?[-.~/_*] ")
_MULTI_CHAR_HOMOGLYPH_START = re.compile(
    "|".join(re.escape(glyph[0]) for glyph in MULTI_CHAR_HOMOGLYPHS)
)
# A token with a repeated character, or anything other than Latin letters and a trailing period or
# comma. All other tokens have a single lattice path and need no search.
_AMBIGUOUS_WORD = r"[^ ]*?(?:([^ ])\1|[^a-zß-öø-ÿ., ]|[.,][^ ])[^ ]*"
_OBFUSCATION_CANDIDATE = re.compile(f" (?:{_SPACED_OUT}|{_AMBIGUOUS_WORD})")
# Word fragments separated by tabs, which mark low-probability spaces.
_SPLIT_WORD = re.compile(r" [^ \t]*+\t[^ ]*")
_AMBIGUOUS_CHAR = re.compile(rf"[\W_{_HOMOGLYPH_CHARS}]|(?<=(\w))\1|(?<=(\w)[\W_])\2")
_LATIN_LETTER = re.compile("[a-z]")
_WORD_SPAN = re.compile(r"[^\W_].*[^\W_]")
_OPENING = "([{\"'“‘«¿¡"
_CLOSING = ")]}\"'”’».,;:!?"
# A number, date, time, arithmetic expression or price, with optional surrounding punctuation.
_NUMBER = re.compile(
    rf"[{re.escape(_OPENING)}]*+[-+~<>#]?(?:[$€£¥] ?)?\.?\d++"
    rf"(?:(?: ?[-+*/=.,:)] ?| )[$€£¥]?\d++)*(?: ?[$€£¥¢%+])?[{re.escape(_CLOSING)}]*"
)
# A word containing a letter that is neither Latin nor a homoglyph.
_FOREIGN_WORD = re.compile(
    rf"((?<![^\W\d_])[^\W\d_]*?[^\W\d_ß-ɏ{_HOMOGLYPH_CHARS}][^\W\d_]*)"
)


class Arc(NamedTuple):
    """A candidate decoding (possibly empty) of ``width`` input characters and its channel cost."""

    reading: str
    cost: float
    width: int = 1


class Deobfuscator:
    """Deobfuscates text using a character model, caching decoded words."""

    def __init__(self, model: CharModel):
        self._model = model
        self._symbols = model.symbols
        self._costs = array("f", model.costs.tobytes())
        self._literal = WordCache(lambda character: [Arc(character, 0.0)])
        self._restored = WordCache(self._restore_span)
        self._restored_signs = WordCache(self._restore_signs, capacity=10_000)

    def restore(self, text: str) -> str:
        """Return the most likely original text, lowercased and with whitespace collapsed."""
        text = _ZERO_WIDTH.sub("", unicodedata.normalize("NFKC", text)).lower()
        padded = " ".join(["", *text.split()])
        return self._rejoin(
            _OBFUSCATION_CANDIDATE.sub(lambda match: self._restored[match[0]], padded)
        )[1:]

    def lattice(self, span: str) -> list[list[Arc]]:
        """Build the lattice of candidate arcs starting at each character."""
        columns = [self._literal[character] for character in span]
        word_match = _WORD_SPAN.search(span)
        for pos in (match.start() for match in _AMBIGUOUS_CHAR.finditer(span)):
            in_word = (
                word_match is not None and word_match.start() < pos < word_match.end()
            )
            columns[pos] = list(_single_char_arcs(span, pos, in_word))
        for pos, arc in _multi_char_arcs(span):
            columns[pos] = [*columns[pos], arc]
        return columns

    def best_path(self, lattice: list[list[Arc]]) -> tuple[float, str]:
        """Return the cost and text of the Viterbi path. Each state holds the last three symbols."""
        best_paths = [{BOUNDARY: (0.0, "")}, *[{} for _ in lattice]]
        for pos, arcs in enumerate(lattice):
            for output, channel_cost, width in arcs:
                next_paths = best_paths[pos + width]
                for state, (cost, text) in best_paths[pos].items():
                    next_state = state
                    total_cost = cost + channel_cost
                    if output:
                        symbol = self._symbols[ord(output)]
                        ngram = state << SYMBOL_BITS | symbol
                        next_state = (
                            BOUNDARY if symbol == BOUNDARY else ngram & CONTEXT_MASK
                        )
                        total_cost += self._costs[ngram]
                    if (
                        next_state not in next_paths
                        or total_cost < next_paths[next_state][0]
                    ):
                        next_paths[next_state] = (total_cost, text + output)
        return min(
            (cost + self._costs[state << SYMBOL_BITS | BOUNDARY], text)
            for state, (cost, text) in best_paths[-1].items()
        )

    def _rejoin(self, text: str) -> str:
        """Decode fragments separated by low-probability spaces as a single span."""
        positions, keep_costs, merge_costs = compute_gap_costs(text, self._model)
        splits = positions[
            (keep_costs - merge_costs > _SPLIT_GAIN_THRESHOLD)
            & (merge_costs < _FLUENCY_COST_THRESHOLD)
        ].tolist()
        if not splits:
            return text
        marked = "\t".join(
            text[pos + 1 : end] for pos, end in pairwise([-1, *splits, len(text)])
        )
        return _SPLIT_WORD.sub(
            lambda match: self._restored[match[0].replace("\t", " ")], marked
        )

    def _restore_span(self, span: str) -> str:
        """Decode a span, preserving its leading space."""
        if _LATIN_LETTER.search(span):
            return " " + self._decode(span[1:], self.lattice)
        segments = _FOREIGN_WORD.split(span[1:])
        segments[::2] = [self._restored_signs[segment] for segment in segments[::2]]
        return " " + "".join(segments)

    def _restore_signs(self, span: str) -> str:
        if _NUMBER.fullmatch(span):
            return span
        decoded = self._decode(span, self._sign_lattice)
        return decoded if _LATIN_LETTER.search(decoded) else span

    def _decode(
        self, span: str, build_lattice: Callable[[str], list[list[Arc]]]
    ) -> str:
        chunks = [
            span[i : i + _LATTICE_CHARS] for i in range(0, len(span), _LATTICE_CHARS)
        ]
        return "".join([self.best_path(build_lattice(chunk))[1] for chunk in chunks])

    def _sign_lattice(self, span: str) -> list[list[Arc]]:
        """Build the lattice for a span without a-z, penalising undecoded symbols.

        Up to two symbols, or repeats of a single symbol, count as punctuation and have no penalty.
        """
        columns = self.lattice(span)
        word_range = range(
            len(span) - len(span.lstrip(_OPENING)), len(span.rstrip(_CLOSING))
        )
        symbol_positions = {
            pos
            for start in word_range
            for arc in columns[start][1:]
            for pos in range(start, start + arc.width)
            if arc.reading and pos in word_range and not span[pos].isalpha()
        }
        if (
            len(symbol_positions) > 2
            and len({span[pos] for pos in symbol_positions}) > 1
        ):
            for pos in symbol_positions:
                character = span[pos]
                undecoded = {character} if character.isdigit() else {character, ""}
                columns[pos] = [
                    (
                        arc._replace(cost=UNDECODED_SYMBOL_COST)
                        if arc.reading in undecoded
                        else arc
                    )
                    for arc in columns[pos]
                ]
        return columns


def _single_char_arcs(span: str, pos: int, in_word: bool) -> Iterator[Arc]:
    """Yield the literal, homoglyph substitution and deletion arcs for the character at ``pos``."""
    character = span[pos]
    previous = span[pos - 1 : pos]
    breaks_word = not character.isalpha() and (in_word or character.isalnum())
    yield Arc(character, BREAK_IN_WORD_COST if breaks_word else 0.0)
    # No word has the same letter three times in a row, so only substitute the first two of a run.
    if not span.endswith(character * 2, 0, pos):
        for letter in HOMOGLYPHS.get(character, ""):
            yield Arc(letter, HOMOGLYPH_COST)

    # In a spaced-out word, adjacent letters are two positions apart.
    step = 2 if character.isalnum() and not previous.isalnum() else 1
    window = span[max(pos - 2 * step, pos % step) : pos + 2 * step + 1 : step]
    is_repeat = pos >= step and span[pos - step] == character
    if character.isalnum():
        if is_repeat:
            yield Arc("", ELONGATION_COST if character * 3 in window else DOUBLING_COST)
    elif window.count(character) > 1 and character * 2 not in window:
        yield Arc("", SPACING_COST)
    elif in_word:
        yield Arc("", ELONGATION_COST if is_repeat else SEPARATOR_COST)


def _multi_char_arcs(span: str) -> Iterator[tuple[int, Arc]]:
    """Yield ``(start position, arc)`` for each multi-character homoglyph or separator."""
    for pos in (match.start() for match in _MULTI_CHAR_HOMOGLYPH_START.finditer(span)):
        for glyph, letter in MULTI_CHAR_HOMOGLYPHS.items():
            if span.startswith(glyph, pos):
                yield pos, Arc(letter, HOMOGLYPH_COST, len(glyph))
    for gap in _WIDE_GAP.finditer(span):
        yield gap.start(), Arc("", SPACING_COST, len(gap[0]))
