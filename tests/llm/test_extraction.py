"""Tests for main-text extraction on synthetic HTML pages, many of them deliberately malformed."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerwatch.llm.extraction import (
    extract_main_text,
    learn_content_paths,
    with_main_text,
)
from layerwatch.llm.tables import SCHEMAS
from tests.llm import made_up

A = made_up.prose("a", 30)
B = made_up.prose("b", 30)
NOISE = made_up.prose("noise", 20)
MENU_HTML = "".join(f'<li><a href="/{word}">{word}</a>' for word in NOISE.split())

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><nav>{MENU_HTML}</nav><article><p>{A}<p>{B}</article><footer>{NOISE}</footer>",
    "classes": f"""<body class="has-sidebar"><div id=cookieNotice>{NOISE}</div><div class="page with-sidebar">
        <div class='post post-17'><p>{A}</p><div class="ad-slot">{NOISE}</div><p>{B}</p></div>
        <div class=sidebar>{NOISE * 9}</div><div id="comments"><div class="content">{NOISE * 9}</div></div></div>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{A}<br>{B}<td>short note</table>",
    "sections": f"<main><section><p>{A}</p></section><ul>{MENU_HTML}</ul><section><p>{B}</p></section></main>",
    "headline": f"<article><header><h1>{A}</h1><p>by someone</header><div class=entry-content>{B}</div></article>",
    "unnamed": f"<div>{NOISE}</div><div><h2>{A}</h2><div><p>{B}</div></div><div><div>me too</div><div>nice</div></div>",
    "wrapped": f"""<div class="wrap sidebar-left"><div class=story><p>{A}<p>{B}</div>
        <div class=sidebar><div class=content>{NOISE}</div></div></div>""",
    "teaser": f"<main><p>{A}<div class=sidebar><article>{NOISE}</article></div><p>{B}</main>",
    "in a form": f"<form><label>Search</label><article><p>{A}<form><p>{NOISE}</form><p>{B}</article></form>",
    "scripts": f"""<title>t</title><script>x = "</p><p>{NOISE}"</script><article><!-- <p>{NOISE} -->
        <P title="a > b">{A}<style>p {{}}</style><p hidden>{NOISE}<p>{B}<svg><text>x</text></svg><img src=x />""",
    "topic class": f'<p>Hello<article class="post on-social-media sponsored"><p>{A}<p>{B}</article>',
    "ad-free": f'<div class="page ad-free"><article><p>{A}<p>{B}</article><div class=ad>{NOISE}</div></div>',
    "page-wide form": f'<form><div id="wrap"><div class="col"><p>{A}<p>{B}</div><nav>{NOISE}</nav></div></form>© us',
    "misnamed": f'<nav>{MENU_HTML}</nav><div class="public-notice"><p>{A}<p>{B}</div><footer>{NOISE}</footer>',
    "topic section": f'<article><p>{A}<section id="social-impact"><p>{B}</section><div class=share-this>Share</div>',
    "code sample": f'<article><h2 id="comments">{A}</h2><pre><code><span class="comment">{B}</span></code></pre>',
    "sibling teaser": f"<main><article><h2>Next</h2><p>{NOISE}</article><article><p>{A}<p>{B}</article></main>",
    "long thread": f"<article><p>{A}</p><span class=ad>Ad</span>{B}</article><div id=comments>{NOISE * 99}</div>",
    "bare": f"{A}<hr>{B}</div></p><a href='",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]) == f"{A}\n{B}"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_main_text(
            f"<nav>{MENU_HTML}</nav><div class=cookie-notice>We use cookies.</div><footer>© us</footer>"
        )
        == ""
    )
    assert extract_main_text(f"<article></article><footer>{NOISE * 3}</footer>") == ""


def test_entities_are_decoded_once_and_inline_tags_do_not_split_text():
    page = "<article><p> a\n\t&amp;amp; &lt;b&gt;&nbsp; caf&eacute; &#x1F600;<p>un<b>bro</b>ken <a href>link</a> 1 < 2"
    assert extract_main_text(page) == "a &amp; <b> café 😀\nunbroken link 1 < 2"


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!=\"'& a",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<nav>",
                "<main>",
                "<!--",
                "&#0;",
            ]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = extract_main_text("".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in text.splitlines())


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b></i>", "<a ", "<!--", "<script ", '<p a="', "<"]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_host_content_path_overrides_misleading_page_score(spark):
    def make_page(number, story, comments):
        return f'<div class="col c-{number}"><p>{story}</div><div class="talk"><p>{comments}</div>'

    misleading_page = make_page(9, A, NOISE * 20)
    pages = [
        *(
            (
                f"https://news.example.com/{number}",
                make_page(number, A * 3, "nice"),
                A * 3,
            )
            for number in range(8)
        ),
        ("HTTP://user@NEWS.example.com.:80/9", misleading_page, A),
        ("https://news.example.com/empty", make_page(10, "", NOISE), ""),
        *[("https://news.example.com/other", f"<article>{B}</article>", B)] * 2,
        ("https://news.example.com/null", None, ""),
        ("https://alone.example.com/", misleading_page, NOISE * 20),
        (None, f"<p>{B}</p>" * 9000, "\n".join([B] * 9000)),
        ("not a url", "", ""),
    ]
    df = made_up.with_conflicting_columns(
        spark.createDataFrame([(None, *row[:2]) for row in pages], SCHEMAS["pages"])
    )
    rows = with_main_text(df, learn_content_paths(df)).collect()
    assert len(rows) == len(pages) and {row.url: row.text for row in rows} == {
        url: text for url, _, text in pages
    }
    made_up.assert_conflicting_columns_preserved(rows)


def test_host_vote_overrides_boilerplate_class_name_and_breaks_ties_deterministically(
    spark,
):
    notices = [
        f"<div class=notice>{text}</div><p>Town hall"
        for text in (A, B, "Closed today.")
    ]
    tied_pages = [
        f"<div class=a>{a}</div><div class=b>{b}</div>"
        for a, b in [(A, "x"), ("y", B)] * 2
    ]
    rows = [
        (0, f"http://{host}/", page)
        for host, pages in {"town": notices, "tied": tied_pages}.items()
        for page in pages
    ]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(ordered_rows, SCHEMAS["pages"]).coalesce(2)
        results.append(
            {
                row.html: row.text
                for row in with_main_text(df, learn_content_paths(df)).collect()
            }
        )
    assert [results[0][page] for page in notices] == [A, B, "Closed today."]
    assert results[0] == results[1] and [
        results[0][page] for page in tied_pages[:2]
    ] in ([A, "y"], ["x", B])
