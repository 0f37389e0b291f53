"""Tests for main-text extraction. All pages are synthetic, and many have malformed markup."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimflow.llm.extraction.line_blocks import LineBlockExtractor, extract_main_text
from claimflow.llm.queries import page_texts
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import collect_sorted_tuples, with_clashing_columns

PAGE_SCHEMA = {"page_id": "bigint", "html": "string"}

FIRST = " ".join(["The river rose through the night and closed the lower road."] * 4)
SECOND_PARAGRAPH = " ".join(
    ["By noon the water had gone down and the market opened again."] * 3
)
LINKS = "".join(
    f"<li><a href='/{n}'>Another story that you might like, number {n}</a>"
    for n in range(9)
)

FRAGMENTS = [
    *"<p> </p> <div> </div> <li> <td> <tr> <a> </a> <form> <h1> </b> <b> <svg/> <script>".split(),
    *"<!-- <![ < & x".split(),
]

main_text = LineBlockExtractor().main_text


def extract_marked_article(page: str) -> str:
    article = re.search(r"<article>(.*)</article>", page, re.S)[1]
    return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())


def strip_semantic_markup(page: str) -> str:
    """Remove class, id and role attributes, and replace semantic elements with divs."""
    page = re.sub(r' (class|id|role)="[^"]*"', "", page)
    return re.sub(
        r"<(/?)(article|aside|footer|header|main|nav|section)\b", r"<\1div", page
    )


def test_text_density_alone_finds_article_among_plain_divs():
    page = f"""
        <div><div>The Valley Post</div><ul>{LINKS}</ul></div>
        <div>Buy two, pay for one, today only.</div>
        <div><h1>Flood</h1><p>{FIRST}<p>Oh.<p>No.<p>Yes.<p>{SECOND_PARAGRAPH}<p>The end.</div>
        <div><div><p>Nice one.</p></div><div><p>First!</p></div></div>
        <div><ul>{LINKS}</ul></div><div>All stories are invented. Write to the editor.</div>"""
    assert main_text(page) == f"Flood {FIRST} Oh. No. Yes. {SECOND_PARAGRAPH} The end."


def test_keeps_text_between_density_peaks_and_removes_link_lists():
    page = f"""
        <div><p>{FIRST}</p></div><div><p>A caption.</p></div><div><ul>{LINKS}</ul></div>
        <div><p>{SECOND_PARAGRAPH}</p></div><div><p>Print this page.</p></div>"""
    assert main_text(page) == f"{FIRST} A caption. {SECOND_PARAGRAPH}"


def test_removes_long_comments_notices_and_ads_with_obfuscated_classes():
    comment = f"<div class=k4><b>A reader</b><p>{SECOND_PARAGRAPH}</p></div>"
    page = f"""
        <div class=q1>{SECOND_PARAGRAPH}</div><div class=t9><h1>Flood</h1></div>
        <div class=z7><p>{FIRST}<div class=w2>Buy two, pay for one.</div><p>{FIRST}
        <ul>{LINKS}</ul><p>{FIRST}<p>{FIRST}<ul>{LINKS}</ul><p>The end.</div>
        <div class=r5>{comment * 9}</div><div class=y3>{SECOND_PARAGRAPH}</div>"""
    assert main_text(page) == f"Flood {FIRST} {FIRST} {FIRST} {FIRST} The end."


@pytest.mark.parametrize("frame", ["<main>{}</main>", "<div>{}</div>", "{}"])
@pytest.mark.parametrize(
    "section",
    [
        "<section><p>{}</p></section>",
        "<div class=more><p>{}</p></div>",
        "<div class=more><div class=inner><p>{}</p></div></div>",
        "<div class=more>{}</div>",
    ],
)
def test_keeps_all_unevenly_sized_sections_of_long_article(frame, section):
    intro, *rest = [f"Part {number}. {SECOND_PARAGRAPH}" for number in range(21)]
    long_section = f"<section>{f'<p>{FIRST}</p>' * 200}</section>"
    page = frame.format(
        section.format(intro) + long_section + "".join(map(section.format, rest))
    )
    assert main_text(page) == " ".join([intro, *[FIRST] * 200, *rest])


@pytest.mark.parametrize(
    "opening, text", [("<h2>Two</h2>", "Two "), ("Why?", "Why? "), ("", "")]
)
def test_sections_in_separate_container_are_not_treated_as_comments(opening, text):
    section = f"<div class=k4>{opening}<div><p>{SECOND_PARAGRAPH}</p></div></div>"
    page = f"<div class=z7>{f'<p>{FIRST}' * 20}</div><div class=r5>{section * 3}</div>"
    assert main_text(page) == " ".join([FIRST] * 20 + [text + SECOND_PARAGRAPH] * 3)


@pytest.mark.parametrize(
    "comment",
    [
        "<div class=k4><b>A reader</b><p>{}</p></div>",
        "<div class=k4><div><p><a href=/u>A reader</a><p>Today</div><div class=v><p>{}</div></div>",
    ],
)
def test_detects_comments_by_container_regardless_of_length(comment):
    thread = "".join(map(comment.format, [FIRST * 2, "Nice one.", SECOND_PARAGRAPH]))
    page = f"""
        <div class=z7><h1>Flood</h1><p>{FIRST}</div><div class=e2><p>{SECOND_PARAGRAPH}</div>
        <div class=r5><h2>Your views</h2>{thread}</div>"""
    assert main_text(page) == f"Flood {FIRST} {SECOND_PARAGRAPH}"


def test_extracts_paragraphs_delimited_by_div_br_or_p():
    for body in (
        f"<div>{FIRST}</div><div>Oh.</div>",
        f"{FIRST}<br><br>Oh.",
        f"{FIRST}<p>Oh.",
    ):
        page = f"<div><h1>Flood</h1>{body}</div><div>Imprint</div>"
        assert main_text(page) == f"Flood {FIRST} Oh."


def test_extracts_main_text_from_table_layout():
    page = f"<table><tr><td><ul>{LINKS}</ul><td><p>{FIRST}<p>Short.<td><p>Weather: fine</table>"
    assert main_text(page) == f"{FIRST} Short."


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article><p>{}</p></article></aside>",
        "<footer><p>{}</footer>",
        "<form><p>{}<input></form>",
        "<div class='cookieNotice'><div>{}</div></div>",
        "<section id=comments><article>{}</article></section>",
        "<div class='top ad-slot'>{}</div>",
        "<div role=dialog>{}</div>",
        "<p style='display: none'>{}</p>",
        "<script>let end = '</p>'; {}</script>",
        "<style>{}</style>",
        "<!-- <p>{}</p> -->",
    ],
)
@pytest.mark.parametrize("box", ["article", "div"])
def test_removes_marked_boilerplate_regardless_of_length(furniture, box):
    boilerplate = furniture.format(FIRST * 3)
    page = f"{boilerplate}<{box}><h1>Title</h1>{boilerplate}<p>{SECOND_PARAGRAPH}</p>{boilerplate}<p>End.</p></{box}>{boilerplate}"
    assert main_text(page) == f"Title {SECOND_PARAGRAPH} End."


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;amp; b &lt;p&gt; &#233;&#xE9;&eacute;\n\t c&nbsp;d</p>",
            "a &amp; b <p> ééé c d",
        ),
        (
            "<p>un<b>brok</b>en <a href=x>link</a><br>next<p><b>open<p>last",
            "unbroken link next open last",
        ),
        ("<p title='a > b'>1 < 2</p>", "1 < 2"),
        (
            "<header>Site</header><article><header><h1>Own</h1></header>Text</article>",
            "Own Text",
        ),
        (
            "<body class=sidebar><form><div class=has-sidebar><h1>Wrapped</h1>Text",
            "Wrapped Text",
        ),
        (
            "<nav><a href=x>Never closed<main><p>Text after all of that",
            "Text after all of that",
        ),
        ("<ul><li class=ad>Buy<li>Kept</ul>", "Kept"),
        ("<title>Tab</title><![if x]>No markup", "No markup"),
        ("<p>Cut off in a link <a href='/next", "Cut off in a link"),
        ("<p>Cut off in a comment <!-- <p>unseen", "Cut off in a comment"),
        (f"<nav>Menu</nav><ul>{LINKS}</ul>", ""),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_yields_text_with_collapsed_whitespace(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_null_empty_and_long_deeply_nested_pages(spark):
    long_page = "<div>" * 20_000 + "<p>word 😀" * 50_000
    pages_df = create_literal_df(
        spark, [(1, None), (2, ""), (2, ""), (None, long_page)], PAGE_SCHEMA
    )
    result_df = extract_main_text(with_clashing_columns(pages_df, "TEXT", "n_chars"))
    assert collect_sorted_tuples(result_df.select("page_id", "text", "n_chars")) == [
        (None, " ".join(["word 😀"] * 50_000), 349_999),
        (1, "", 0),
        *[(2, "", 0)] * 2,
    ]
    assert extract_main_text(create_literal_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_text_density_finds_sample_articles_without_semantic_markup(sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet")["html"].to_pylist()
    results = [
        (main_text(strip_semantic_markup(page)), extract_marked_article(page))
        for page in pages
    ]
    assert all(article in extracted for extracted, article in results)
    # Allow some mismatches: a very short article has no higher text density than an adjacent ad.
    assert sum(extracted == article for extracted, article in results) >= 0.95 * len(
        pages
    )


def test_page_texts_returns_article_for_each_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        text = extract_marked_article(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(page_texts(spark, sample_dir)) == sorted(expected)
