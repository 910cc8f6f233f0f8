import re
from html import unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readspark.llm.html_text import LayoutLimits, extract_text, render_html
from readspark.llm.queries import page_texts
from tests.comparing import assert_same_rows

VISIBLE_TAGS = "p div ul ol li table tr td th caption pre b br dd h2".split()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<h1>Title</h1><p>One\n  <b>two</b>s<p>Three<div>a</div><div>b<br>c</div>",
            "Title\n\nOne twos\n\nThree\n\na\nb\nc",
        ),
        (
            "<ul><li>a<li>b<ol start=9><li>c<li><p>d<br>e</ol><li>f</ul>g",
            "* a\n* b\n  9. c\n  10. d\n      e\n\n* f\n\ng",
        ),
        ("<ol><li>a<li hidden>b<li value=7>c<li></li><li>d</ol>", "1. a\n7. c\n9. d"),
        (
            "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>",
            "term\n  meaning\nnext\n\n  said",
        ),
        (
            "<pre>\n  a\n\n   b &lt; c</pre>d&nbsp;&nbsp;e &amp;amp; &#x1F600;",
            "  a\n\n   b < c\n\nd  e &amp; 😀",
        ),
        ("<b><p>one</b> two</p>three</i></p>four", "one two\n\nthree\n\nfour"),
        ("1 < 2 <a title='a > b' href=x>link</a> <unclosed", "1 < 2 link"),
        (
            "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
            "a\nbc",
        ),
    ],
)
def test_renders_blocks_lists_and_implied_tags(html, text):
    assert render_html(html) == text


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<table><th>Name<th>N<tr><td>Al<td align=right>7<tr><td>日本語<td>100</table>",
            ["Name    N", "Al        7", "日本語  100"],
        ),
        (
            "<table><tr><td colspan=2>wide cell<td>x<tr><td>a<td>b<td>y</table>",
            ["wide cell  x", "a  b       y"],
        ),
        (
            "<table><tr><td rowspan=2>tall<td>1<tr><td>2<tr><td>c<td>3<br>4</table>",
            ["tall  1", "      2", "c     3", "      4"],
        ),
        (
            "<table><caption>Cap<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>",
            ["Cap", "a  b   c", "   dd  e"],
        ),
        ("<table><tr><td>cell</td></tr>stray</table>", ["stray", "cell"]),
    ],
)
def test_table_cells_are_aligned(html, lines):
    assert render_html(html).split("\n") == lines


@pytest.mark.parametrize(
    "hidden",
    [
        "<head><title>no</title><style>p{}</style></head><!-- no -->",
        "<script>document.write('</p>no')</script><noscript>no</noscript><template><p>no</template>",
        "<span hidden>no</span><span style='color:red; DISPLAY: None'><b>no</b></span>",
        "<style>/* x */ .ad, #top {display:none} @media print { i {display:none} }</style>"
        + "<u class='x ad'>no</u><s id=top>no</s>",
        "<input type=hidden value=no><dialog>no</dialog><svg><title>no</title><path/></svg>",
    ],
)
def test_hidden_content_is_excluded(hidden):
    assert render_html(f"{hidden}<i>yes</i>") == "yes"


@pytest.mark.parametrize(
    ("sheet", "attributes", "is_shown"),
    [
        (".tab.active{display:block} .tab{display:none}", "class='tab active'", True),
        (".tab.active{display:block} .tab{display:none}", "class=tab", False),
        (".off{display:none} .on{display:block}", "class='on off'", True),
        (".on{display:block} .off{display:none}", "class='off on'", False),
        ("#main{opacity:1} p.fade{opacity:0}", "id=main class=fade", True),
        ("P.ad{display:none}", "class=ad", False),
        ("div.ad, nav .ad, .ad:hover{display:none}", "class=ad", True),
        ("#main{display:none}", "id=main style=display:block", True),
        (
            ".off{display:none !important} .off{display:block}",
            "class=off style=display:block",
            False,
        ),
    ],
)
def test_styles_cascade_by_importance_specificity_and_order(
    sheet, attributes, is_shown
):
    assert (
        render_html(f"<style>{sheet}</style><p {attributes}>text") == "text" * is_shown
    )


@pytest.mark.parametrize(
    ("sheet", "body", "text"),
    [
        (
            ".pane{display:none} .tabs > .on{display:block}",
            "<div class=tabs><p class=pane>no<p class='pane on'>a",
            "a",
        ),
        (".d{display:none} @media screen{.d{display:block}}", "<p class=d>a", "a"),
        (
            "@media (max-width:600px){p{display:none}} @media (min-width:48em){b{display:none}}",
            "<p>a<b>no",
            "a",
        ),
        (
            "nav .ad{display:none}",
            "<nav><div><b class=ad>no</b></div></nav><b class=ad>a",
            "a",
        ),
        (
            "p[data-x^='n'], p:not([data-x]){display:none}",
            "<p data-x=no>no<p>no<p data-x=y>a",
            "a",
        ),
        (
            "p{display:none} p:first-child, h1 + p{display:block}",
            "<p>a<p>no<h1></h1><p>b<p>no",
            "a\n\nb",
        ),
        ("html.js body > b{display:none}", "<html class=js><b>no</b><i><b>a", "a"),
        ("", "<template><style>p{display:none}</style></template><p>a", "a"),
        ("", "<b hidden><p>no</b>text</p><p>more", "text\n\nmore"),
        (
            "",
            "<ol reversed type=a><li>x<li>y</ol><ol type=I start=1994><li>z",
            "b. x\na. y\n\nMCMXCIV. z",
        ),
    ],
)
def test_handles_combinators_media_queries_templates_and_misnested_tags(
    sheet, body, text
):
    assert render_html(f"{body}<style>{sheet}</style>") == text


CLASSES = st.sampled_from("abc")
TREES = st.recursive(
    st.just([]),
    lambda children: st.lists(st.tuples(CLASSES, children), max_size=3),
    max_leaves=12,
)
SELECTORS = st.lists(
    st.tuples(st.sampled_from(" >+~"), CLASSES), min_size=1, max_size=3
)
RULES = st.lists(st.tuples(SELECTORS, st.booleans()))


@settings(deadline=None, database=None)
@given(TREES, RULES)
def test_visibility_agrees_with_right_to_left_selector_matching(tree, rules):
    class_by_path = {}

    def matches(path: tuple, selector: list) -> bool:
        *prefix, (combinator, name) = selector
        ancestors = [path[:n] for n in range(1, len(path))]
        siblings = [(*path[:-1], n) for n in range(path[-1])]
        candidates = {
            " ": ancestors,
            ">": ancestors[-1:],
            "~": siblings,
            "+": siblings[-1:],
        }[combinator]
        return class_by_path[path] == name and (
            not prefix or any(matches(other, prefix) for other in candidates)
        )

    def build_html_and_text(children: list, parent_path: tuple) -> tuple[str, str]:
        html, visible_text = "", ""
        for i, (name, subtree) in enumerate(children):
            class_by_path[path := (*parent_path, i)] = name
            matched_rules = [
                (len(steps), n, shown)
                for n, (steps, shown) in enumerate(rules)
                if matches(path, steps)
            ]
            inner_html, inner_text = build_html_and_text(subtree, path)
            html += f"<span class={name}>{path}{inner_html}</span>"
            visible_text += (
                f"{path}{inner_text}" * max(matched_rules, default=[True])[-1]
            )
        return html, visible_text

    html, visible_text = build_html_and_text(tree, ())
    css = [
        f"{''.join(map('.'.join, steps))[1:]}{{display:{'inline' if shown else 'none'}}}"
        for steps, shown in rules
    ]
    assert render_html(f"{html}<style>{''.join(css)}</style>") == visible_text


def test_wide_cells_stay_aligned_up_to_max_table_width():
    html = f"<table><tr><td>{'w' * 1500}<td>a<tr><td>n<td>b</table>"
    assert [
        len(line)
        for line in render_html(html, LayoutLimits(max_table=2000)).split("\n")
    ] == [1503, 1503]
    assert [len(line) for line in render_html(html).split("\n")] == [1503, 1001]


def test_visibility_can_be_overridden_and_closed_details_show_only_summary():
    assert (
        render_html("<p style=visibility:hidden>no<b style=visibility:visible>yes</b>")
        == "yes"
    )
    assert render_html("<details><summary>yes</summary>no</details>") == "yes"


def test_deeply_nested_and_adversarial_pages_preserve_text_with_bounded_output():
    assert render_html("<div><b>" * 50_000 + "deep") == "deep"
    assert render_html("<a href='" * 20_000 + "&#" + "9" * 5000) == ""
    assert render_html("&#" + "9" * 5000) == "\ufffd"
    for html in (
        "<ul><li>x" * 5000,
        "<table><td>" + "y" * 50_000 + "<tr><td colspan=999999>x<td>" * 5000,
    ):
        text = render_html(html)
        assert text.count("x") == 5000 and len(text) < 20 * len(html)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(VISIBLE_TAGS).map("<{}>".format) | st.just("w")), st.data()
)
def test_arbitrary_visible_tag_sequences_preserve_text(parts, data):
    html = "".join(
        part.replace("<", data.draw(st.sampled_from(["<", "</"]))) for part in parts
    )
    assert render_html(html).count("w") == parts.count("w")


def test_sample_pages_preserve_all_visible_characters_in_order(sample_tables):
    for html in pq.read_table(f"{sample_tables}/pages.parquet")["html"].to_pylist():
        visible_text = unescape(re.sub("<[^>]*>", "", html.partition("<body>")[2]))
        assert re.sub(r"[\s*]", "", render_html(html)) == re.sub(
            r"[\s*]", "", visible_text
        )


def test_edge_case_rows_and_empty_input(spark, odd_corpus, empty_corpus):
    expected = [
        (1, "http://a.example/", "One\n\nTwo", 8),
        (2, None, "", 0),
        (None, "x", "", 0),
    ]
    expected += [(3, "y", "* é", 3)] * 2
    assert_same_rows(page_texts(spark, odd_corpus), expected)
    assert page_texts(spark, empty_corpus).isEmpty()
    assert_same_rows(
        extract_text(spark.sql("SELECT '<p>new' AS html, 5 AS text")),
        [("<p>new", "new")],
    )
    assert (
        extract_text(spark.sql("SELECT repeat('<p>word', 200000) AS html"))
        .first()
        .text.count("word")
        == 200_000
    )
