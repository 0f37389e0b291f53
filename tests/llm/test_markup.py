"""Tests for the HTML tokenizer. The malformed markup is synthetic."""

import time

import pytest

from claimflow.llm.markup import EndTag, StartTag, tokenize_html


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P Id=a id=b hidden>", [StartTag("p", {"id": "a", "hidden": ""})]),
        ("<a title = '1 > 0 &amp; \"2\"'>", [StartTag("a", {"title": '1 > 0 & "2"'})]),
        (
            "<a href=/x/><i/>",
            [StartTag("a", {"href": "/x/"}), StartTag("i", {}), EndTag("i")],
        ),
        ('<p class="open>kept', [StartTag("p", {"class": '"open'}), "kept"]),
        (
            "<style>'</p></styles>'</STYLE >x",
            [StartTag("style", {}), EndTag("style"), "x"],
        ),
        ("<!DOCTYPE html><?php ?><!-->a<!-- > <p> -->b</>", ["a", "b"]),
        ("1 < 2 <3 &lt;", ["1 < 2 <3 <"]),
        ("a<script>never ends <p>", ["a", StartTag("script", {})]),
        ("a<p class=", ["a"]),
        ("", []),
    ],
)
def test_tokenizes_tags_and_text(page, expected):
    assert list(tokenize_html(page)) == expected


def test_decodes_character_references_with_any_number_of_digits():
    page = f"&#{'0' * 5_000}65; &#{'1' * 5_000}; &#{'0' * 5_000}; &#x{'0' * 5_000}42;"
    assert list(tokenize_html(page)) == ["A \ufffd \ufffd B"]


@pytest.mark.parametrize(
    "fragment", ["<a ", "</", "<!--", "<![", '<a b="', "<a b='c' ", "&#"]
)
@pytest.mark.parametrize("ending", ["", ">"])
def test_unclosed_markup_takes_linear_time(fragment, ending):
    start = time.process_time()
    list(tokenize_html(fragment * 200_000 + ending))
    assert time.process_time() - start < 10
