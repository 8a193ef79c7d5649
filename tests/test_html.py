"""The per-page HTML tree and selectors (pure Python, no Spark)."""

import gc

import pytest

from quarry.functions.html import (AllValues, Element, Exists, FirstLink, FirstValue, Links, Records, TableRows,
                                   compile_selector, element_text, parse_html, parse_html_reference, release, select)

PAGE = """<!DOCTYPE html><html><head>
<script>var t = "<p class='x'>"; if (a < b) { document.write("</p>"); }</script>
</head><body>
<ul><li><a href="/a">A</a><li><a href="b?x=1&amp;y=2">B &amp; C</a></ul>
<p class="intro">Open <b>market
<table class="table table-hover live-trading"><tbody><tr><td>decoy</td></tr></tbody></table>
<table class="table table-hover live-trading sortable"><tbody>
<tr><td><a href="/s/AAA">AAA</a></td><td> 1,250.50 </td><td>&nbsp;-1.25</td></tr>
<tr><td>BBB</td><td>7</td></tr>
</tbody></table>
<img src="x.png"><br>
<div id="pager"><li class="prev"><a href="?page=1">prev</a></li><li class="next active"><a href="?page=3">next</a></li></div>
</body></html>"""


def test_exact_class_skips_decoy_table():
    root = parse_html(PAGE)
    rows = TableRows('table[class="table table-hover live-trading sortable"]')(root, "https://h.test/live")
    assert rows == [["AAA", " 1,250.50 ", "\xa0-1.25"], ["BBB", "7"]]


def test_class_token_and_substring_modes():
    root = parse_html(PAGE)
    assert len(select(root, compile_selector("table.live-trading"))) == 2
    assert len(select(root, compile_selector("table.sortable"))) == 1
    assert len(select(root, compile_selector('table[class*="hover live"]'))) == 2
    assert Exists('table[class="table table-hover"]')(root, None) is False


def test_script_text_is_not_markup_or_text():
    root = parse_html(PAGE)
    assert AllValues("p.x")(root, None) == []
    assert "document.write" not in element_text(select(root, compile_selector("body"))[0])


def test_unclosed_tags_and_void_elements():
    root = parse_html(PAGE)
    # The unclosed <p> and <b> still contain the tables; <img>/<br> never open a scope.
    assert len(select(root, compile_selector("p.intro table"))) == 2
    assert FirstValue("div#pager li.next a")(root, None) == "next"


def test_links_resolve_and_decode_entities():
    root = parse_html(PAGE)
    links = Links("ul a")(root, "https://h.test/dir/page")
    assert links[0] == {"href": "/a", "url": "https://h.test/a", "host": "h.test"}
    assert links[1]["href"] == "b?x=1&y=2"
    assert links[1]["url"] == "https://h.test/dir/b?x=1&y=2"
    assert FirstLink("div#pager li.next a")(root, "https://h.test/c/h?page=2") == "https://h.test/c/h?page=3"


def test_relative_reference_forms():
    root = parse_html('<a href="?start=51">1</a><a href="/x">2</a><a href="../z">3</a>'
                      '<a href="//other.test/p">4</a><a>no href</a>')
    got = [link["url"] for link in Links("a")(root, "https://t.test/a/b/c?start=1")]
    assert got == ["https://t.test/a/b/c?start=51", "https://t.test/x", "https://t.test/a/z",
                   "https://other.test/p"]


def test_records_first_match_and_missing_fields():
    html = ('<div class="card"><span class="n">One</span><span class="n">Dup</span></div>'
            '<div class="card x"><em>no name</em></div>')
    recs = Records("div.card", {"name": ("span.n", None), "cls": (None, "class")})(parse_html(html), None)
    assert recs == [{"name": "One", "cls": "card"}, {"name": None, "cls": "card x"}]


def test_empty_and_broken_documents():
    assert TableRows("table")(parse_html(""), None) is None
    assert TableRows("table")(parse_html("<table><tbody></tbody></table>"), None) == []
    assert AllValues("a")(parse_html("<a>x</a><a"), None) == ["x"]


def _flatten(node, out):
    if isinstance(node, str):
        if out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + node)
        elif node:
            out.append(("text", node))
        return out
    out.append(("open", node.tag, tuple(sorted(node.attrs.items()))))
    for child in node.children:
        _flatten(child, out)
    out.append(("close", node.tag))
    return out


@pytest.mark.parametrize("html", [
    "<a href=/x/>name</a> after",
    "<p title=it's><a href='/1'>one</a></p>",
    "<p don't><a href=/2>two</a></p>",
    "<a href=/x/ class=y/>name</a>",
    "<br/><i/>text<b a='1'b=\"2>3\"/>more",
    "<td nowrap class = 'c' >x</td>",
    "<a title='a > b' href='?a=1&amp;b=2'>x</a>",
])
def test_tokenizer_reads_unquoted_values_and_bare_quotes_as_the_standard_library_does(html):
    assert _flatten(parse_html(html), []) == _flatten(parse_html_reference(html), [])


def test_tokenizer_builds_the_reference_tree_on_stored_pages(data_dir):
    import duckdb

    for folder in ("sf0.01", "odd"):
        for table in ("market_pages", "history_pages", "title_pages", "directory_pages"):
            pages = duckdb.sql(f"select html from '{data_dir}/{folder}/{table}.parquet' "
                               "where html is not null").fetchall()
            for (html,) in pages:
                assert _flatten(parse_html(html), []) == _flatten(parse_html_reference(html), [])


def test_a_released_tree_is_freed_without_garbage_collection():
    gc.collect()
    gc.disable()
    try:
        root = parse_html("<table id=t><tbody><tr><td>a<td>b</tr></tbody></table>" * 50)
        release(root)
        del root
        assert not any(isinstance(o, Element) for o in gc.get_objects())
    finally:
        gc.enable()
