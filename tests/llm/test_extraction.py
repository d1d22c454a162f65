"""Tests for HTML main text extraction. The pages defined here, including malformed ones, are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm import queries
from tallyfold.llm.extraction import extract_main_text, html_to_main_text
from tests.comparing import assert_same_rows, to_tuples

LONG_PARAGRAPH = " ".join(
    ["The river runs to the sea, and the boats of the town sail on it in the morning."]
    * 3
)
MEDIUM_PARAGRAPH = (
    "It is one of the oldest harbours in the north, and it was built by the monks."
)
KEYWORDS = "boats rivers harbours cheap tickets best prices ferries cruises holidays hotels flights"
MENU_HTML = '<div><a href="/">Home</a> <a href="/about">About</a></div>'


def wrap_paragraphs(*blocks: str) -> str:
    return "".join(
        block if block.startswith("<") else f"<p>{block}</p>" for block in blocks
    )


@pytest.mark.parametrize(
    ("blocks", "kept"),
    [
        ([MENU_HTML, LONG_PARAGRAPH, KEYWORDS], [LONG_PARAGRAPH]),
        (
            [LONG_PARAGRAPH, "Short.", "Shorter.", LONG_PARAGRAPH],
            [LONG_PARAGRAPH, "Short.", "Shorter.", LONG_PARAGRAPH],
        ),
        ([MENU_HTML, "Log in", LONG_PARAGRAPH, "Print", MENU_HTML], [LONG_PARAGRAPH]),
        (
            [MENU_HTML, "<h2>Boats</h2>", LONG_PARAGRAPH, "<h2>More</h2>", MENU_HTML],
            ["Boats", LONG_PARAGRAPH],
        ),
        (
            [
                LONG_PARAGRAPH,
                "Short.",
                MEDIUM_PARAGRAPH,
                MENU_HTML,
                MEDIUM_PARAGRAPH,
                MENU_HTML,
            ],
            [LONG_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH],
        ),
        ([LONG_PARAGRAPH, f"© {MEDIUM_PARAGRAPH}"], [LONG_PARAGRAPH]),
        (
            [MENU_HTML, MEDIUM_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH, "Print"],
            [MEDIUM_PARAGRAPH, "Short.", MEDIUM_PARAGRAPH],
        ),
        (
            [
                "Log in",
                "<div>",
                "Lead.",
                LONG_PARAGRAPH,
                KEYWORDS,
                "End.",
                "</div>",
                "Print",
            ],
            ["Lead.", LONG_PARAGRAPH, KEYWORDS, "End."],
        ),
        ([f'<p><a href="/x">{LONG_PARAGRAPH}</a></p>'], []),
    ],
)
def test_uses_two_pass_classification_without_semantic_markup(blocks, kept):
    assert html_to_main_text(wrap_paragraphs(*blocks)).splitlines() == kept


@pytest.mark.parametrize(
    "wrapper", ["article", "main", 'div class="entry-content"', 'div role="main"']
)
def test_keeps_marked_up_article_and_removes_boilerplate(wrapper):
    boilerplate_tags = [
        "nav",
        "aside",
        "footer",
        "form",
        'div id="cookie-notice"',
        'div class="ad"',
        "p hidden",
    ]
    boilerplate = "".join(
        f"<{tag}>{LONG_PARAGRAPH}</{tag.split()[0]}>" for tag in boilerplate_tags
    )
    boilerplate += (
        f'<section class="comments"><article><p>{LONG_PARAGRAPH}</article></section>'
    )
    content = wrap_paragraphs(
        "<h1 id=social-notice>Boats</h1>",
        KEYWORDS,
        boilerplate,
        LONG_PARAGRAPH,
        MENU_HTML,
        "Share",
        MENU_HTML,
        "The end.",
    )
    page = f'<body class="has-sidebar"><header>{LONG_PARAGRAPH}</header><{wrapper}>{content}</{wrapper.split()[0]}>{boilerplate}'
    assert html_to_main_text(page).splitlines() == [
        "Boats",
        KEYWORDS,
        LONG_PARAGRAPH,
        "The end.",
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><nav>Home</nav><article>{story}</article><footer>{other}</footer></form>",
        '<div class="content-sidebar-wrap"><div>{story}</div><div class=sidebar>{other}</div></div>',
        '<article class="post comments-open">{story}</article>',
        "<div class=cookieBanner>{other}</div><div>{story}</div><div id=sideBar>{other}</div>",
        "<div>{story}</div><div><h3>12 Comments</h3><div>{other}</div></div>",
        "<article>{story}<section><h2><b>Kommentare</b> (1)</h2><article>{other}</article></section></article>",
        "<div><div><h4>Related posts:</h4>{other}</div><div>{story}</div></div>",
    ],
)
def test_extracts_article_despite_misleading_or_generic_markup(layout):
    page = layout.format(
        story=wrap_paragraphs("<h1>Boats</h1>", LONG_PARAGRAPH),
        other=wrap_paragraphs(" ".join([MEDIUM_PARAGRAPH] * 3)),
    )
    assert html_to_main_text(page).splitlines() == ["Boats", LONG_PARAGRAPH]


@pytest.mark.parametrize("wrapper", ["form", "div class=sidebar", "div class=modal"])
def test_boilerplate_only_page_returns_empty_text(wrapper):
    assert (
        html_to_main_text(
            f"<{wrapper}><h1>Log in</h1><p>{LONG_PARAGRAPH}<label>Name</label><button>Send</button>"
        )
        == ""
    )


def test_keeps_article_titled_comments():
    page = wrap_paragraphs(
        "<div><h1>Comments</h1>",
        LONG_PARAGRAPH,
        "<h2>Comments</h2>",
        LONG_PARAGRAPH,
        "</div>",
    )
    assert html_to_main_text(page).splitlines() == ["Comments", LONG_PARAGRAPH] * 2


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        (
            "a &amp; b &lt;p&gt; &#233;&#xE9; &amp;amp; &nope; &am",
            "a & b <p> éé &amp; &nope; &am",
        ),
        ("  a \n\t b&nbsp;c<b>d</b> <i>e</i> ", "a b cd e"),
        ("a<br>b<br> <br>c", "a b\nc"),
        ("<P>a<p><b>b<LI>c<li>d</table></span>", "a\nb\nc\nd"),
        ('a<script>x = "</p>"</script><!-- <p>no --><style>p {}</style> b', "a b"),
        ("<span title='1 > 0' data-x=\"it's\">a</span> < b <3", "a < b <3"),
        ("a <button>Like</button> b<svg/> c", "a b c"),
        ("<header><h1>Title</h1><p>By someone</p></header>a", "Title\na"),
        ("a<![bogus]>b<?x?>c<!-- never closed <p>d", "abc"),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
    ],
    ids=range(11),
)
def test_strips_markup_and_decodes_character_references(inside, text):
    assert html_to_main_text(f"<title>Site</title><article>{inside}") == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;=\"' \n!-a",
                "<p",
                "<article>",
                "</",
                "script",
                "<br>",
                "<a>",
                "class",
            ]
        )
    )
)
def test_arbitrary_input_produces_trimmed_blocks(parts):
    text = html_to_main_text("".join(parts))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    page = wrap_paragraphs(LONG_PARAGRAPH + " 🙂")
    long_page = wrap_paragraphs(*[LONG_PARAGRAPH] * 30_000)
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", page),
        (3, "v", page),
        (3, "v", page),
        (4, "w", long_page),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 text", "2 n_chars")
    texts = [
        "",
        "",
        *[LONG_PARAGRAPH + " 🙂"] * 3,
        "\n".join([LONG_PARAGRAPH] * 30_000),
    ]
    assert_same_rows(
        to_tuples(extract_main_text(pages)),
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts)],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_corpus_pages(spark, data_dir):
    def extract_article_text(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = to_tuples(pq.read_table(f"{data_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    ]
    assert_same_rows(
        to_tuples(queries.page_texts(spark, data_dir).drop("n_chars")), expected
    )
