"""Tests for main-text extraction. All pages are synthetic."""

import html
import re

import pytest

from reeltally.llm.extraction import (
    Label,
    classify_block,
    extract_main_text,
    select_main_blocks,
)
from reeltally.llm.html_blocks import parse_text_blocks
from reeltally.llm.queries import main_texts
from tests.builders import collect_rows
from tests.llm.corpus import make_prose, read_stored_rows, table

FIRST, SECOND, OTHER = (make_prose(seed, 70) for seed in range(3))
LINKS = "<div><a href=/a>Home</a> | <a href=/b>News</a></div>"


def extracted(page):
    return [block.text for block in select_main_blocks(parse_text_blocks(page))]


def test_first_pass_classifies_by_links_length_and_stop_words():
    page = f"<p>{FIRST}<p>{make_prose(9, 25)}<p>Brief.<p>{'keyword ' * 40}<p><a href=x>{FIRST}</a>"
    labels = [Label.GOOD, Label.NEAR_GOOD, Label.SHORT, Label.BAD, Label.BAD]
    assert [classify_block(block) for block in parse_text_blocks(page)] == labels


def test_short_blocks_are_classified_by_neighbours_without_markup_hints():
    page = f"""<div>Site name</div>{LINKS}<div>Stray.</div>{LINKS}<h1>Title</h1><div>{FIRST}</div><div>Two words</div>
        <div>{SECOND}</div><div>The end.</div><h3>More stories</h3>{LINKS}<div>&copy; Site</div>"""
    assert extracted(page) == ["Title", FIRST, "Two words", SECOND, "The end."]


def test_removes_boilerplate_that_resembles_prose():
    page = f"""<title>{OTHER}</title><body class="has-sidebar menu"><header>{OTHER}</header>
        <div id=cookieNotice>{OTHER}</div>
        <p>{OTHER}</p><main><article class="post tag-cookies"><header><h1><a href=/>Title</a></h1></header><p>Yes
        <div class="ad-slot"><p>{OTHER}</div><p>{FIRST}<aside>{OTHER}</aside><p hidden>{OTHER}</p>{LINKS}
        <ul><li>one<li>two <a href=x>link</a> three</ul><p>{SECOND}<form><p>{OTHER}</form>
        <section id=comments><article>{OTHER}</article></section></article></main><div>{OTHER}</div><footer>{OTHER}"""
    assert extracted(page) == ["Title", "Yes", FIRST, "one", "two link three", SECOND]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_keeps_untagged_story_next_to_card_with_semantic_tag(tag):
    story = f"<div><h1>Title</h1><p>{FIRST}<p>Two words<p>{SECOND}</div>"
    card = f"<{tag}><p>{OTHER}</{tag}>"
    lines = ["Title", FIRST, "Two words", SECOND]
    assert extracted(f"{LINKS}{story}{LINKS}{card}") == [*lines, OTHER]
    assert extracted(f"{card}{story}{LINKS}<div>Stray.</div>") == [OTHER, *lines]


def test_keeps_single_good_block_next_to_longer_article():
    page = f"<article><p>{FIRST}<p>{SECOND}</article>{LINKS}<div>{OTHER}</div>"
    assert (
        extracted(page) == extracted(f"<main>{page}</main>") == [FIRST, SECOND, OTHER]
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<article> a&amp;b &lt;p&gt;\n&#233;&#x1F600;\t<b>c</b>d<br>e<br> <br>f</article>",
            ["a&b <p> é😀 cd e", "f"],
        ),
        (
            "<article><script>x = '</p><p>no'</script>a<!-- <p>no --><style>p {}</style>b",
            ["ab"],
        ),
        ("<form><article>In a form</article></form>", ["In a form"]),
        ("<article></div></p>a<![if odd]>b<p>cut <a href='", ["ab", "cut"]),
        (f"<article>&#{'9' * 5000};", ["\ufffd"]),
        (f"<article>Teaser</article><p>{FIRST}", [FIRST]),
        ("<div>" * 20_000 + FIRST, [FIRST]),
        (FIRST, [FIRST]),
        (LINKS, []),
        (
            "<div class='page sidebar-left'><p>Aside</p><main>Wrapped</main></div>",
            ["Wrapped"],
        ),
    ],
    ids=range(10),
)
def test_markup_edge_cases(page, expected):
    assert extracted(page) == expected


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    records = [
        (1, None, "own"),
        (2, "", "own"),
        (2, "", "own"),
        (None, f"<p>{FIRST}</p>" * 3000, "own"),
    ]
    result = extract_main_text(
        table(spark, records, "page_id long, html string, text string")
    )
    assert collect_rows(result, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (2, ""),
        (None, "\n".join([FIRST] * 3000)),
    ]


def test_query_returns_full_article_for_each_page(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = sorted(read_stored_rows(medium_dir, "pages", "page_id", "url", "html"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_rows(main_texts(spark, medium_dir)) == expected


def test_handles_misleading_boilerplate_and_article_markup(spark):
    story = make_prose("story", 60)
    stale = make_prose("stale", 60)
    expected = {
        f'<div class="content-sidebar-wrap"><div role="main"><p>{story}</p></div></div>': story,
        f"<main hidden><p>{stale}</p></main><main><p>{story}</p></main>": story,
        f'<body style="display: none"><main aria-hidden="true"><p>{story}</p></main></body>': story,
        f'<article><p>{story}</p><pre>x=1 <span class="comment"># one</span></pre></article>': f"{story}\nx=1 # one",
        f'<article><p>{story} <code>x</code> <span class="comments">3 comments</span></p></article>': f"{story} x",
    }
    result = extract_main_text(
        table(spark, enumerate(expected), "page_id long, html string")
    )
    assert collect_rows(result, "page_id", "text") == list(enumerate(expected.values()))
