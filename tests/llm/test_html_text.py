"""Tests for HTML main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tickladder.llm.html_text import extract_main_text, extract_page_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}\n\nEnd."
MENU = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(40))


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{MENU}</nav><article>{BODY}</article><aside>{FIRST}</aside>",
        f"<div><ul>{MENU}</ul></div><div>Buy now!</div><div>{BODY}</div><div>Imprint</div>",
        f"<table><tr><td>{MENU}<td>{BODY}<td>Our weather: fine</table>",
        f'<div class="has-sidebar"><div id=post>{BODY}</div><div id=sidebar>{FIRST}</div></div>',
        f'<main>{BODY}<section class="userComments"><p>{FIRST * 9}</p></section></main>',
        f'<div class="cookie-notice">{FIRST}</div><div>{BODY}</div><form><p>{FIRST}</p></form>',
        f'<script>s = "</p>{FIRST}"</script><style>p {{}}</style><!-- <p>{FIRST} -->{BODY}',
        f'<div hidden>{FIRST}</div><p style="display: none">{FIRST}</p>{BODY}',
        f"<div><h1>Title</h1></div><div>{BODY.removeprefix('<h1>Title</h1>')}</div>",
        f"<div>{BODY.replace('<p>End', '<div class=ad><p>Buy now!</p></div><p>End')}</div>",
        f"<form id=page><div>{MENU}</div><div>{BODY}</div></form>",
        f"<article>{BODY}</article><div><article><p>A teaser.</p></article></div>",
        f"<div>{BODY}</div><div><article><p>A teaser.</p></article></div>",
        f"<main><div><p>{FIRST}</p></div><div>{BODY}</div><div><p>See our shop.</p></div></main>",
        f"<div>{BODY}</div><h3>2 Comments</h3><div><p>{FIRST * 2}</p></div>",
        f"<div>Hello</div><div>{ARTICLE.replace('\n', '<br>')}</div><div>Imprint</div>",
        f"<div>{BODY.replace('<p>', '<section><p>').replace('</p>', '</p></section>')}</div>",
        f'<script src="a.js"/>{BODY}',
        f'<div class="content-sidebar-wrap"><main>{BODY}</main><div id=sidebar>{FIRST}</div></div>',
        f'<article class="post comments-open">{BODY}<div id=comments>{FIRST}</div></article>',
        f"<p>Welcome</p><form><article>{BODY}</article><nav>{FIRST}</nav></form>",
        f"<div class=related><article><h1>Other</h1><p>{FIRST * 9}</p></article></div>{BODY}",
        f"<div><h3>Comments</h3><p>{FIRST}</p></div><div>{BODY}</div>",
        BODY.replace("</p>", "").replace("<p>", '<P title="a > b">'),
    ],
)
def test_extracts_only_the_article(page):
    assert extract_page_text(page) == ARTICLE


def test_keeps_short_text_between_content_blocks():
    parts = (FIRST, "Aside.", SECOND)
    page = "".join(
        f"<div><p>{part}</p></div>" for part in ("Welcome", *parts, "Imprint")
    )
    assert extract_page_text(page) == "\n\n".join(parts)


@pytest.mark.parametrize(
    ("mark", "other"), [("class=related", "Short."), ("hidden", SECOND * 9)]
)
def test_titled_teaser_does_not_replace_untitled_article(mark, other):
    teaser = f"<div {mark}><article><h1>Other</h1><p>{other}</p></article></div>"
    assert extract_page_text(f"<div><p>{FIRST}</p></div>{teaser}") == FIRST


@pytest.mark.parametrize(
    "heading",
    [
        "<h2 id=side-effects>Side effects</h2>",
        "<h2><i id=Side_effects>Side effects</h2>",
    ],
)
def test_anchor_id_does_not_mark_heading_as_boilerplate(heading):
    page = f"<article>{BODY}{heading}<p>None.</p><h2 id=comments>Comments</h2><p>Nice!</article>"
    assert extract_page_text(page) == f"{ARTICLE}\n\nSide effects\n\nNone."


@pytest.mark.parametrize("ending", [generate_text(4, 250), "End."])
def test_article_continues_after_link_list(ending):
    links = "".join(f'<li><a href="/{name}">{name}</a>' for name in "ABC")
    article = (
        f"<h1>Title</h1><p>{generate_text(3, 850)}</p><ul>{links}</ul><p>{ending}</p>"
    )
    page = f"<article>{article}</article><article><p>{SECOND}</p></article>"
    assert extract_page_text(page) == "\n\n".join(
        ["Title", generate_text(3, 850), *"ABC", ending]
    )


def test_article_starts_before_table_of_contents():
    links = "".join(f'<li><a href="#{name}">{name}</a>' for name in "ABC")
    page = f"<article><h1>Title</h1><ul>{links}</ul><p>{FIRST}</p></article>"
    assert extract_page_text(page) == "\n\n".join(["Title", *"ABC", FIRST])


@pytest.mark.parametrize(
    ("rest", "kept"),
    [
        (f"<h2>Comment</h2><p>{SECOND}</p>", ["Comment", SECOND]),
        (
            "<h2>Comments</h2><p>Use #.<h2>Loops</h2><p>So.",
            ["Comments", "Use #.", "Loops", "So."],
        ),
        (
            f"<h2>Comment</h2><p>{SECOND}<h3>2 Comments</h3><p>{FIRST}",
            ["Comment", SECOND],
        ),
        (f"<h3>2 Comments</h3><p>{FIRST}<h2>Loops</h2><p>So.", ["Loops", "So."]),
    ],
)
def test_comments_subheading_does_not_truncate_article(rest, kept):
    assert extract_page_text(f"<article>{BODY}{rest}</article>") == "\n\n".join(
        [ARTICLE, *kept]
    )


def test_decodes_character_references_and_collapses_whitespace():
    page = "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600;&nbsp;x<b>y</b><br>z, 1 < 2 &amp;amp; </p>"
    assert extract_page_text(page) == "a&b <i> é😀 xy z, 1 < 2 &amp;"


def test_handles_very_long_character_references():
    assert extract_page_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


def test_keeps_inline_link_text():
    assert extract_page_text(f'<p>{FIRST} <a href="/">see</a>.</p>') == f"{FIRST} see."


@pytest.mark.parametrize(
    "page", ["", "<html></html>", f"<ul>{MENU}</ul>", "<script>var a"]
)
def test_page_without_article_returns_empty_string(page):
    assert extract_page_text(page) == ""


@pytest.mark.parametrize(
    "part", ["<p>word", "<div>word", "<b>word ", "word </i>", "word <!-- -->"]
)
def test_very_long_pages_are_not_truncated(part):
    assert extract_page_text(part * 30_000).count("word") == 30_000


@given(
    st.lists(
        st.sampled_from(
            "<div> </div> <p> </p> <a </a> > <td> <article> = ' x &".split()
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    text = extract_page_text("".join(parts))
    assert text == text.strip()


def test_preserves_extra_columns_and_overwrites_conflicting_ones(spark):
    pages = spark.createDataFrame(
        [("<p>Hi</p>", "old", 7)], "html string, TEXT string, `a.b` int"
    )
    assert extract_main_text(pages).first().asDict() == {
        "html": "<p>Hi</p>",
        "a.b": 7,
        "text": "Hi",
        "n_chars": 2,
    }
