"""Test HTML-to-text rendering of synthetic pages against handwritten expected output."""

import re
from html.parser import HTMLParser
from random import Random

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.samples import make_df
from viewtide.llm.html_text import extract_text, page_texts, render
from viewtide.llm.html_tree import Page

BLOCK_CASES = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>a</div><div>b</div>": "Title\n\nOne two\n\nThree\n\na\nb",
    "in<b>li</b>ne <i> spaced </i> text": "inline spaced text",
    "a<br>b<br><br>c</br>d<br><p>e": "a\nb\n\nc\nd\n\ne",
    "<div><div><p>deep</p></div></div><p></p><p>next": "deep\n\nnext",
    "<p>x<pre>\n  keep\n\n   this</pre>y": "x\n\n  keep\n\n   this\n\ny",
    "<blockquote><p>one<p>two</blockquote>after": "  one\n\n  two\n\nafter",
    "<div style='display:inline'>a</div><span style='display: block'>b</span>": "a\nb",
    "a</p>b": "a\n\nb",
    "<h1>one<h2>two</h1>three": "one\n\ntwo\n\nthree",
}

MARKUP_CASES = {
    "&lt;b&gt; &amp;amp; &#x1F600; &copy 1 < 2 &nope;": "<b> &amp; 😀 © 1 < 2 &nope;",
    "&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";": "A\N{REPLACEMENT CHARACTER}",
    '<A title="a > b" href=x/y>link</a><!-- <p>gone</p> --><!DOCTYPE x><?pi?><!-->!': "link!",
    '<script>var t="</p><b>";</script >shown<style>p{}</style>': "shown",
    'cut <a href="of': "cut",
    "cut <!-- off": "cut",
    "<title>t</title><meta charset=x>implied body</body></html> and more": "implied body and more",
    "<svg><title/><path/><text>drawn</text></svg> after": "drawn after",
}

VISIBILITY_CASES = {
    "<p hidden>no<p>yes": "yes",
    "<ul><li style='color:red; DISPLAY:none'>no<li>yes</ul>": "- yes",
    "<div style='visibility:hidden'>no <span style='visibility:visible'>yes</span></div>": "yes",
    "<template><p>no</template><noscript>no</noscript><dialog>no</dialog><dialog open>yes</dialog>": "yes",
    "<details><summary>yes</summary>no</details><details open>too</details>": "yes\ntoo",
    "<input type=hidden value=no><input type=submit value=Send>": "Send",
    "<p><b hidden>no<p>no</b>yes": "yes",
    "<b hidden><p>no</b>yes</p>": "yes",
    "<p class='a ad'>no<p id=x class=ad>yes<div class=b>too</div>"
    "<style>#x{display:block} .ad, p.b{display:none} @media print{div{display:none}}</style>": "yes\n\ntoo",
    "<style>p{display:none!important}</style><p style='display:block'>no</p>yes": "yes",
}

LIST_CASES = {
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li><p>f</ul>g": "- a\n- b\n  9. c\n  10. d\n      e\n- f\n\ng",
    "<ol reversed><li>a<li>b</ol><ol><li>c<li value=7>d<li>e</ol>": "2. a\n1. b\n\n1. c\n7. d\n8. e",
    "<ul><li></li><li><ul><li>a</ul></ul>": "- - a",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
}

TABLE_CASES = {
    "<table><th>Name<th>N<tr><td>a<td align=right>7<tr><td>wider<td>100</table>": "Name   N\na        7\nwider  100",
    "<table><tr><td colspan=2>wide cell<td>x<tr><td>a<td>b<td>c</table>": "wide cell  x\na  b       c",
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b</table>": "tall  a\n      b",
    "<table><tr><td>one<br>two<td>x<tr><td>漢字<td>y</table>": "one   x\ntwo\n漢字  y",
    "<table><tfoot><td>foot<tbody><td>body<thead><td>head<caption>top</table>": "top\nhead\nbody\nfoot",
    "<table><tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": "a  b   c  f\n   dd  e",
    "<table>stray<tr hidden><td>no<tr><td hidden>no<td>cell</table>": "stray\n\ncell",
    "<td>no table</td>": "no table",
}


@pytest.mark.parametrize(
    "cases", [BLOCK_CASES, MARKUP_CASES, VISIBILITY_CASES, LIST_CASES, TABLE_CASES]
)
def test_layout(cases):
    assert {html: render(Page(html)) for html in cases} == cases


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b><span>", "<p><button><span>"]
)
def test_renders_deeply_nested_html(opening):
    assert render(Page(opening * 5_000 + "bottom")).endswith("bottom")


def test_preserves_all_words_in_malformed_html():
    tags = "p div li ul ol table tr td th tbody caption b a span h1 dd select option pre br body head button".split()
    rng = Random(1)
    for _ in range(2_000):
        sampled_tags = rng.choices(2 * tags + [f"/{tag}" for tag in tags], k=24)
        html = "".join(
            f"<{tag}>" + f" w{n} " * (n % 3) for n, tag in enumerate(sampled_tags)
        )
        assert sorted(re.findall(r"w\d+", render(Page(html)))) == sorted(
            re.findall(r"w\d+", html)
        ), html


class BodyTextParser(HTMLParser):
    """Collect all text outside script, style and title elements."""

    text, hidden = "", False

    def handle_starttag(self, tag, _):
        self.hidden = tag in ("script", "style", "title")

    def handle_endtag(self, _):
        self.hidden = False

    def handle_data(self, data):
        self.text += "" if self.hidden else data


def test_sample_pages_keep_every_visible_character_in_order(spark, sample_dir):
    texts = dict(collect_sorted_rows(page_texts(spark, sample_dir), "page_id", "text"))
    for page_id, html in read_sample_rows(sample_dir, "pages", "page_id", "html"):
        parser = BodyTextParser()
        parser.feed(html)
        assert re.sub(r"[\s-]", "", texts.pop(page_id)) == re.sub(
            r"[\s-]", "", parser.text
        )
    assert not texts


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A\n&amp; B</title>x"),
        (3, "y"),
        (3, "y"),
        (4, "<p>word" * 200_000),
    ]
    pages_df = with_conflicting_columns(make_df("page_id long, html string", rows))
    expected = [
        (1, None, ""),
        (2, None, ""),
        (None, "A & B", "x"),
        *[(3, None, "y")] * 2,
    ]
    assert_rows_equal(
        extract_text(pages_df), [*expected, (4, None, "\n\n".join(["word"] * 200_000))]
    )
    assert extract_text(pages_df.limit(0)).collect() == []
