"""Test element lookup against a tree built with the standard library's HTML parser."""

from hypothesis import given, settings
from hypothesis import strategies as st

from reeltide.operators.markup import Element, ParsedPage
from tests.brute_force import parse_html

# Synthetic HTML fragments, combined at random to generate malformed pages.
HTML_FRAGMENTS = [
    *(
        "<ul class='a b'>",
        "<UL CLASS=b>",
        '<ul class="ab">',
        "</ul>",
        "</UL >",
        "</div>",
    ),
    *(
        "<li>",
        "<li id>",
        '<li title="x > y" id="&lt;1">',
        "<li id=/a/>",
        "<li id='1'/>",
        "</li>",
    ),
    *("<br>", "<br/>", "</br>", "<!-- <li> -->", "<!DOCTYPE html>", "<?x y?>"),
    *("<script>'<li></ul>'</script>", "<STYLE media=a>li{}</style>"),
    *("가 ", "a < b", "&amp;", "&#x1F600;", "\n"),
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=500, deadline=None, database=None)
def test_malformed_html_matches_reference_parser(html):
    page = ParsedPage(html)
    matches = page.find(Element("li", inside=Element(css_class="b")))
    expected = [item for item in parse_html(html).all("li") if item.inside(None, "b")]
    assert [(page.text(n), page.value(n, "id")) for n in matches] == [
        (item.raw_text(), item.attributes.get("id")) for item in expected
    ]


def test_truncated_markup_preserves_preceding_text():
    for suffix in ["<span cla", '<a href="x', "<!-- note", "<script>var x"]:
        page = ParsedPage(f"<p>kept{suffix}")
        assert [page.text(n) for n in page.find(Element("p"))] == ["kept"]


def test_truncated_page_matches_only_complete_start_tags():
    tags = ['<li id="c1" title="a > b">', "<LI id=c2>", "<li id='c3'/>"]
    html = "가</li>".join(tags)
    for length in range(len(html) + 1):
        page = ParsedPage(html[:length])
        ids = [page.value(n, "id") for n in page.find(Element("li"))]
        assert ids == [f"c{n}" for n, tag in enumerate(tags, 1) if tag in html[:length]]


def test_parses_deeply_nested_html():
    page = ParsedPage("<div>" * 50_000 + "<p>deep" + "</b>" * 50_000)
    assert [page.text(n) for n in page.find(Element("p", inside=Element("div")))] == [
        "deep"
    ]
