"""Unit tests for the per-page HTML parser."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listingloom.functions.markup import PAGE, Page
from listingloom.site_profile import Selector
from tests.support.tree import parse

FRAGMENTS = [
    *"<p> </p> <b> </b> <B> </B> <i> </i> <div> </div> <br> </br> <br/> <span/> </span> <!DOCTYPE>".split(),
    "</p >",
    "<span class='a  b' ID=x>",
    '<a title="1 > 0" href=/x/ hidden>',
    "<a href=/x/>",
    '<a href = "a&amp;b" href="it\'s &quot;last&quot;" />',
    "</a>",
    "<!-- <p> -->",
    '<script>a = "</p><b>" && 1</script>',
    "<STYLE media=all>p > b {}</style >",
    *[
        "text",
        " ",
        "\n",
        " \t\n ",
        "a < b",
        "1 > 0",
        "&amp;",
        "&nbsp;",
        "&#32;",
        "&lt;b&gt;",
        "ə",
    ],
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_elements_match_reference_parser(html):
    page = Page(html)
    nodes = list(parse(html).descendants())
    elements = page.every(Selector("*"), PAGE)
    assert [page.name(element) for element in elements] == [node.tag for node in nodes]
    for element, node in zip(elements, nodes):
        assert page.attributes(element) == node.attributes
        assert page.text(element) == node.text()
        assert page.text_after(element) == node.text_after()
        assert page.markup(element) == node.markup()
        assert len(page.every(Selector("b"), element)) == len(node.all("b"))
        if node.tag == "p":
            assert "".join(page.children(element)) == "".join(node.written_children())


@pytest.mark.parametrize(
    ("tag", "selector", "matches"),
    [
        ('<div class="nobj prod">', Selector("div", "class", "nobj prod"), True),
        ("<DIV CLASS=' nobj\nprod '>", Selector("div", "class", "nobj prod"), True),
        ('<div class="prod nobj">', Selector("div", "class", "nobj prod"), False),
        ('<div class="nobj prod vip">', Selector("div", "class", "nobj prod"), False),
        ('<span class="big sprice">', Selector("span", "class", "sprice"), True),
        ('<span class="Sprice">', Selector("span", "class", "sprice"), False),
        ('<div id="x telshow">', Selector("div", "id", "telshow"), False),
        ("<a href>", Selector("a", "href"), True),
        ('<a data-href="x" title=" href=y">', Selector("a", "href"), False),
    ],
)
def test_selectors(tag, selector, matches):
    assert (Page(tag).first(selector, PAGE) is not None) == matches


@pytest.mark.parametrize(
    "ending", ['<a href="/cut', "</p", "<!-- never closed <b>", "<script>'<b>'"]
)
def test_truncated_markup_is_excluded_from_text(ending):
    assert Page(f"<p>kept{ending}").text(PAGE) == "kept"


@pytest.mark.parametrize(
    "piece",
    [
        "<p><b>x",
        "<b></i>",
        "<a ",
        '<a x="',
        "<!--",
        "<script>",
        "<script ",
        "&#" + "9" * 50,
    ],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    page = Page("<div>" + piece * 30_000)
    page.markup(page.first(Selector("div"), PAGE))
    assert time.perf_counter() - start_time < 5


def test_oversized_numeric_entity_is_not_decoded():
    entity = "&#" + "9" * 5000 + ";"
    assert Page(entity).text(PAGE) == entity


@pytest.mark.parametrize(
    ("following", "text"),
    [
        ("</i> Ali", " Ali"),
        ("</i></br>A</u>li<b>x", "Ali"),
        ("</i><b>Ali", None),
        ("</div>Ali", None),
        ("</i>", None),
    ],
)
def test_text_after_ignores_unmatched_end_tags(following, text):
    page = Page(f"<div><span></span>{following}")
    assert page.text_after(page.first(Selector("span"), PAGE)) == text
