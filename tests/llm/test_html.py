"""Tests for wrapper inference and article extraction on synthetic sites."""

import time
from itertools import product

import pytest

from matchprint.llm import wrappers
from matchprint.llm.articles import extract_main_text
from matchprint.llm.html_blocks import parse_blocks
from matchprint.llm.html_extraction import extract_articles, infer_wrappers
from tests.comparing import collect_sorted_rows
from tests.llm.samples import PAGE_SCHEMA, prose

NOTICE = prose("notice", 400)

# In each layout, {title} and {body} make up the article; everything else is boilerplate.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>"
    "<span>{ad}</span></header>{body}<aside>{ad}</aside><footer>{ad}</footer></article>"
    "<section id=comments><article><p>{long}</p></article></section></main><form>{notice}</form>",
    "named boxes": '<div class="page has-sidebar"><div id="topMenu">{links}</div><div class="cookie-notice">'
    '<p>{notice}</p></div><div class="entry"><h1>{title}</h1><div class="ad-slot">{ad}</div>{body}</div>'
    '<div class="sidebar"><p>{long}</p></div><div class="comments">{comments}</div></div>',
    "opaque names": '<div class="a1">{links}</div><div class="a2"><p>{notice}</p></div><div class="a3"><h1>{title}'
    '</h1><div class="a4">Read to the end</div><div class="a5">{body}</div><div class="a6">{links}</div></div>'
    '<div class="a7"><h3>Readers say</h3>{comments}</div><div class="a8">{ad}</div>',
    "bare boxes": "<div>{links}</div><div><h1>{title}</h1>{body}</div><div><p>{notice}</p></div><div>{ad}</div>",
    "table": "<table><tr><td colspan=2>{notice}<tr><td>{links}<td><h2>{title}</h2>{body}<tr><td>{ad}</table>",
    "inside a form": "<form><div class=top>{links}</div><div class=story><h1>{title}</h1>{body}</div></form>",
    "form around the page": "<form><div>{links}</div><div class=story><h2>{title}</h2>{body}</div></form>",
    "captioned comments": "<article><h1>{title}</h1>{body}<section><h3>12 Comments</h3>{comments}</section>",
    "listed comments": "<main><div><h1>{title}</h1>{body}</div><div><h2>Kommentare</h2><ol><li>{long}</ol></div>",
    "nested comments": "<article><h1>{title}</h1>{body}<div><article><p>{long}</p></article></div></article>",
    "captioned adverts": "<article><h1>{title}</h1><div><i>Advertisement</i><p>{ad}</p></div>{body}"
    "<div aria-label=Sponsored>{ad}</div><video>{ad}</video></article>",
    "frame named like a sidebar": "<div class=content-sidebar-wrap><article><h2>{title}</h2>{body}</article>"
    "<aside><p>{long}</p></aside></div><div>{ad}</div>",
    "title in a header": "<header><h1>Site</h1></header><div class=post><header><h1>{title}</h1></header>"
    "<div class=entry>{body}</div></div>",
}


def _make_page(layout: str, seed: int) -> tuple[str, str]:
    title = prose((seed, "title"), 5)
    paragraphs = [prose((seed, i), 40) for i in range(1 + seed % 4)]
    tags = ["p", "h2", "p", "blockquote"]
    page = layout.format(
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in zip(tags, paragraphs)),
        links="<ul>"
        + "".join(
            f'<li><a href="/{i}">{prose((i, seed), 6)}</a>' for i in range(9 + seed)
        )
        + "</ul>",
        comments="".join(
            f'<div class="c"><p>{prose((seed, i, 0), 45)}</p></div>'
            for i in range(seed % 7)
        ),
        ad=prose((seed, "ad"), 8),
        long=prose((seed, "long"), 500),
        notice=NOTICE,
    )
    return f"<html><head><title>{title}</title></head><body>{page}", " ".join(
        [title, *paragraphs]
    )


def _learn_wrapper(*pages: str) -> wrappers.Term:
    wrapper, *expressions = (
        wrappers.build_expression(parse_blocks(page)) for page in pages
    )
    for expression in expressions:
        wrappers.generalize(wrapper, expression)
    return wrappers.loads(wrappers.dumps(wrapper))


def _extract_single_page(page: str) -> str:
    return extract_main_text(parse_blocks(page), _learn_wrapper(page))


def test_mismatches_generalize_to_slots_optionals_and_iterators():
    wrapper = _learn_wrapper(
        "<h1>Books</h1><div class=by>Ann</div><dl><dt>a<dd>b<dt>c<dd>d</dl>",
        "<h1>Books</h1><div class=new>New</div><div class=by>Bob</div><dl><dt>e<dd>f</dl>",
    )
    assert str(wrapper) == (
        "<html><h1>#fixed</>(<div.new>#fixed</>)?<div.by>#slot</><dl>((<dt>#slot</>)?(<dd>#slot</>)?)+</></>"
    )


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_articles_from_unseen_pages(layout):
    wrapper = _learn_wrapper(*(_make_page(layout, n)[0] for n in range(0, 6)))
    wrappers.generalize(
        wrapper, _learn_wrapper(*(_make_page(layout, n)[0] for n in range(6, 12)))
    )
    for page, article in (_make_page(layout, n) for n in range(12, 30)):
        assert extract_main_text(parse_blocks(page), wrapper) == article


@pytest.mark.parametrize(
    ("layout", "paragraph"),
    [
        ("<div class=a><h1>{}</h1>{}</div>", "<div>{}</div>"),
        ("<div class=a><h2>{}</h2>{}</div>", "<div class=b>{}</div>"),
        (
            "<div class=a><h1>{}</h1><div class=b>{}</div></div>",
            "<div class=c><div class=d><p>{}</div></div>",
        ),
    ],
    ids=["nameless", "named", "wrapped twice"],
)
def test_keeps_all_paragraphs_in_separate_containers(layout, paragraph):
    articles = [
        [prose(n, 5), *(prose((n, i), 30) for i in range(2 + n % 5))] for n in range(20)
    ]
    pages = [
        layout.format(title, "".join(map(paragraph.format, body)))
        for title, *body in articles
    ]
    pages = [
        f"<div class=top><a href=/>Home</a></div>{page}<div>All rights reserved</div>"
        for page in pages
    ]
    wrapper = _learn_wrapper(*pages)
    assert [extract_main_text(parse_blocks(page), wrapper) for page in pages] == list(
        map(" ".join, articles)
    )


def test_keeps_article_with_boilerplate_keywords_in_headings():
    page = "<article><h1>Advertisement</h1><p>How to.<h2>Comments</h2><p>They start with #.</article>"
    assert (
        _extract_single_page(page)
        == "Advertisement How to. Comments They start with #."
    )


def test_single_page_wrapper_misclassifies_long_notice_as_article():
    assert _extract_single_page(_make_page(LAYOUTS["opaque names"], 0)[0]) == NOTICE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just\n text", "just text"),
        (
            "<P>a<b>b</b>c<br>d &amp;lt; &#233;&nbsp;<p>1 < 2",
            "abc d &lt; é\u00a0 1 < 2",
        ),
        ('<p title="a > b">x<!-- <p>y --><script>"</p>"</script>z<style>', "xz"),
        ('<p>a <span class="ad">buy</span> b</p><p hidden>c</p><nav>d', "a b"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["plain", "inline", "unread", "marked", "reference", "deep"],
)
def test_handles_malformed_html(page, text):
    assert _extract_single_page(page) == text


@pytest.mark.parametrize("depth", [0, 98, 100, 160, 5000])
def test_excludes_boilerplate_and_hidden_text_at_any_depth(depth):
    nested_divs = "<div>" * depth
    page = (
        f"{nested_divs}<nav>{nested_divs}menu</nav><div class=sidebar-wrap><main><h1>Title</h1><p>One"
        f"<div hidden>unseen</div><section hidden>{nested_divs}unseen</section><aside>tip{nested_divs}tip</aside>"
        "<div class=comments><p>reply</div><p>two <span class=ad>buy</span></main></div><footer>imprint"
    )
    assert _extract_single_page(page) == "Title One two"


@pytest.mark.parametrize("depth", [120, 5000])
def test_deeply_nested_end_tags_close_matching_elements(depth):
    replies = f"<div class=comments>{'<div>' * depth}first{'</div>' * depth}last</div>"
    assert (
        _extract_single_page(f"<article><h1>Title</h1>{replies}<p>Body</article>")
        == "Title Body"
    )


def test_excludes_boilerplate_inside_deeply_nested_flagged_containers():
    page = (
        "<div class=sidebar-wrap>" * 400
        + f"<main><h1>Title</h1><nav>menu{'<div>link' * 400}</nav><p>Body"
    )
    assert (
        extract_main_text(parse_blocks(page), _learn_wrapper(page, page))
        == "Title Body"
    )


def test_large_and_adversarial_pages_take_linear_time():
    start_time = time.process_time()
    assert len(_extract_single_page("<p>word " * 20_000).split()) == 20_000
    assert (
        len(
            _extract_single_page(
                "<article>" + "".join(f"<div class=k{n}>w</div>" for n in range(1500))
            ).split()
        )
        == 1500
    )
    for fragment in ("<a href='", "<!--", "<script ", "<", "</i>"):
        _extract_single_page(fragment * 50_000)
    assert time.process_time() - start_time < 30


def test_extraction_handles_host_skew_and_edge_case_rows(tight):
    page_specs = product(range(9), [*LAYOUTS, *["opaque names"] * len(LAYOUTS)])
    rows = [
        (n, f"http://{host}/{n}", *_make_page(LAYOUTS[host], seed))
        for n, (seed, host) in enumerate(page_specs)
    ]
    rows += [
        rows[0],
        (None, None, "<p>alone", "alone"),
        (100, "http://table/", None, ""),
        (101, "", "", ""),
    ]
    pages_df = tight.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS text"
    )
    expected_df = tight.createDataFrame(
        [(page_id, url, text) for page_id, url, _, text in rows], PAGE_SCHEMA
    )
    assert collect_sorted_rows(extract_articles(pages_df)) == collect_sorted_rows(
        expected_df
    )
    assert extract_articles(pages_df.limit(0)).count() == 0


def _make_menu(name: str, num_entries: int) -> str:
    links = "".join(
        f"<div class=m{i}><a href=/{i}>Topic {i}</a></div>" for i in range(num_entries)
    )
    return f"<div class={name}>{links}</div>"


def _make_nested_article_page(
    page_id: int, prefix: str = "", name: str = "story"
) -> tuple:
    """Return (page_id, url, html, text), with the article nested deeper than a short block that also varies."""
    title = prose((page_id, "title"), 5)
    body = prose(page_id, 60)
    article_html = f"<div class={name}><div class=a><div class=b><h1>{title}</h1><p>{body}</div></div></div>"
    return (
        page_id,
        f"http://site/{page_id}",
        f"{prefix}<div class=tip>{prose((page_id, 0), 8)}</div>{article_html}",
        f"{title} {body}",
    )


def _create_pages_df(spark, rows: list[tuple]):
    return spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA)


def _find_mismatched_ids(spark, rows: list[tuple], known_wrappers=None) -> list[int]:
    actual_rows = sorted(
        extract_articles(_create_pages_df(spark, rows), known_wrappers).collect()
    )
    return [
        row[0]
        for row, actual in zip(sorted(rows), actual_rows, strict=True)
        if actual.text != row[3]
    ]


@pytest.mark.parametrize("count", [10, 10_000])
def test_extracts_articles_from_large_template_at_any_page_count(spark, count):
    menu = _make_menu("topics", 520)
    assert (
        _find_mismatched_ids(
            spark,
            [
                _make_nested_article_page(n, menu if n < 100 else "")
                for n in range(count)
            ],
        )
        == []
    )


def test_extracts_articles_from_host_with_hundreds_of_layouts(spark):
    assert (
        _find_mismatched_ids(
            spark,
            [_make_nested_article_page(n, name=f"s{n % 300}") for n in range(900)],
        )
        == []
    )


def test_prefers_article_in_unseen_layout_over_shared_block():
    wrapper = _learn_wrapper(*(_make_nested_article_page(n)[2] for n in range(100)))
    *_, page, article = _make_nested_article_page(100, name="feature")
    assert extract_main_text(parse_blocks(page), wrapper) == article


def test_wrapper_omits_contents_of_boilerplate_menus():
    assert (
        str(_learn_wrapper(_make_menu("menu", 1200) + "<p>text"))
        == "<html><div.menu></><p>#fixed</></>"
    )


def test_large_wrappers_generalize_to_unseen_pages_across_layouts(tight):
    layouts = {
        host: layout + _make_menu("topics", 1100)
        for host, layout in LAYOUTS.items()
        if "form" not in host
    }
    layouts["rows"] = (
        "<div class=r><div>{notice}</div></div><div class=r><h1>{title}</h1>{body}</div>"
    )
    layouts["rows"] += _make_menu("topics", 600)
    layouts["small"] = LAYOUTS["opaque names"]
    page_specs = [
        *product(range(6), layouts),
        *product(range(6, 36), ["opaque names"]),
        *product([40], layouts),
    ]
    rows = [
        (n, f"http://{host}/{n}", *_make_page(layouts[host], seed))
        for n, (seed, host) in enumerate(page_specs)
    ]
    train_rows = rows[: -len(layouts)]
    test_rows = rows[-len(layouts) :]
    test_rows += [
        test_rows[0],
        (-1, "http://table/", None, ""),
        (-2, "", *_make_page(layouts["semantic"], 1)),
    ]
    assert (
        _find_mismatched_ids(
            tight, test_rows, infer_wrappers(_create_pages_df(tight, train_rows))
        )
        == []
    )
