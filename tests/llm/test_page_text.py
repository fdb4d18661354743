"""Main texts of pages with known articles, in layouts the labeller hasn't seen."""

import random

from ledgerlark.llm.page_blocks import Block, features, read_blocks
from ledgerlark.llm.page_text import main_texts


def made_up_page(rnd, i):
    """A page made up for this test, and its article's text."""
    def prose(n):
        return " ".join(rnd.choices(["river", "stone", "walked", "under", "a", "the", "light,"], k=n)).capitalize() + "."

    paragraphs = [prose(rnd.randint(5, 60)) for _ in range(rnd.randint(1, 6))]
    around = [f"<nav><ul><li><a href='/{i}'>Home</a></li><li><a>News</a></li></ul></nav>", f"<div class='ad'>{prose(9)}</div>"]
    html = f"<html><head><title>{prose(3)}</title><script>var a='<p>no</p>';</script></head><body>{''.join(around)}<article>" + "".join(f"<p>{p.replace('river', '<b>ri</b>ver')}" for p in paragraphs) + f"</article><footer>&copy; {prose(6)}</footer></body></html>"
    return html, " ".join(paragraphs)


def test_articles_are_found(spark):
    rnd = random.Random(3)
    pages = [made_up_page(rnd, i) for i in range(120)]
    rows = [(i, html, 0) for i, (html, _) in enumerate(pages)] + [(900, None, 0), (901, "", 0), (902, "<p", 0)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, html string, text int")).collect()}
    assert (got[900], got[901]) == ("", "")
    assert sum(got[i] == text for i, (_, text) in enumerate(pages)) >= 118
    assert main_texts(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_blocks():
    page = "<div class='Main-Body x'>a&nbsp;&amp;\n b<br>c<p><i>d</i>e<p>f<table><tr><td>g</table></div>h<!-- no --><style>no</style>"
    assert [(b.text, b.path) for b in read_blocks(page)] == [
        ("a & b", ("div", "main", "body", "x")), ("c", ("div", "main", "body", "x")), ("de", ("div", "main", "body", "x", "p")),
        ("f", ("div", "main", "body", "x", "p")), ("g", ("div", "main", "body", "x", "table", "tr", "td")), ("h", ())]


def test_heads_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>no</title>\n<style>no</style><noscript><img src=x></noscript>"
    for page in ("<body><p>a</p>b", "<p>a</p>b", "a<p></p>b", "</head><body><p>a</p>b"):
        assert [b.text for b in read_blocks(head + page)] == ["a", "b"], page


def test_tags_without_end_do_not_pile_up():
    items = "<ul>" + "<li class=x>one" * 50_000 + "</ul>"
    blocks = read_blocks(items)
    assert len(blocks) == 50_000 and {b.path for b in blocks} == {("ul", "li", "x")}
    assert len(read_blocks("<div class='a b'>x" * 20_000)) == 20_000
    page = "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><th>g</table><dl><dt>h<dd>i<dt>j</dl>"
    assert [(b.text, b.path) for b in read_blocks(page)] == [
        ("a", ("ul", "li")), ("b", ("ul", "li", "ul", "li")), ("c", ("ul", "li", "ul", "li")), ("d", ("ul", "li")),
        ("e", ("table", "tr", "td")), ("f", ("table", "tr", "td")), ("g", ("table", "tr", "th")), ("h", ("dl", "dt")), ("i", ("dl", "dd")), ("j", ("dl", "dt"))]


def test_all_words_of_a_block_count():
    same = Block(("p",), "word " * 100 + "end.", 0.0)
    other = Block(("p",), "word " * 70 + "other " * 30 + "end.", 0.0)
    a, b = features([same, other])
    assert abs(a - b).max() > 0.2
