"""Per-page HTML helpers that run inside Spark tasks.

A page is parsed once into a small element tree; selectors then pick
elements from it.  The tree builder is forgiving in the way real crawled
pages need: void elements never open a scope, an end tag closes the nearest
open element of that name (and any left open inside it), a stray end tag is
ignored, and text inside ``script`` or ``style`` is kept out of element text
and never parsed as markup.

:func:`parse_html` tokenizes with one regular expression and is the one the
jobs use; :func:`parse_html_reference` builds the same tree with the
standard library's ``html.parser`` (about twice as slow) and serves as its
check.

Selectors are a small CSS subset, enough for the extraction rules of the
pages this library reads:

* ``tag``, ``*``, ``#id``, ``.class`` (one class token),
* ``[attr]``, ``[attr="v"]`` (whole value), ``[attr~="v"]`` (one token),
  ``[attr*="v"]`` (substring),
* a space between steps means "descendant of".

So ``table[class="table table-hover live-trading sortable"]`` matches only
that exact class attribute, while ``table.sortable`` matches any table with a
``sortable`` class token.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is raw text, not page text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def get(self, name):
        return self.attrs.get(name)


class _ReferenceTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _element(self, tag, attrs):
        values = {}
        for name, value in attrs:
            # The first occurrence of an attribute wins, as in browsers.
            if name not in values:
                values[name] = "" if value is None else value
        parent = self.stack[-1]
        el = Element(tag, values, parent)
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag == tag:
                del stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html_reference(text: str) -> Element:
    """The same tree as :func:`parse_html`, built with ``html.parser``."""
    builder = _ReferenceTreeBuilder()
    try:
        builder.feed(text)
        builder.close()
    except Exception:
        pass
    return builder.root


# One markup token: a comment, a declaration, a processing instruction, an end
# tag (group 1) or a start tag (group 2 name, group 3 attributes, group 4 what
# follows them).  Quotes only delimit a value right after its equals sign.
_TOKEN_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<![^>]*>?"
    r"|<\?[^>]*>?"
    r"|</([A-Za-z][^\s/>]*)[^>]*>"
    r"|<([A-Za-z][^\s/>]*+)"
    r"((?:[\s/=]*+[^\s/>=]++(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+))?+)*+)([\s/=]*+)>",
    re.S,
)
_ATTR_RE = re.compile(r"""([^\s>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)))?""")
_RAW_END = {t: re.compile(rf"</{t}[^>]*>", re.I) for t in RAW_TEXT_ELEMENTS}


def _attributes(text: str) -> dict:
    values = {}
    for m in _ATTR_RE.finditer(text):
        name = m.group(1).lower()
        if name in values:
            continue  # the first occurrence of an attribute wins, as in browsers
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4)
        if value is None:
            value = ""
        elif "&" in value:
            value = unescape(value)
        values[name] = value
    return values


def parse_html(text: str) -> Element:
    """Parse a page into an element tree; never raises on malformed markup.

    Entities are decoded in text and attribute values; script and style
    content is kept as raw text.
    """
    root = Element("#document", {}, None)
    stack = [root]
    pos = 0
    n = len(text)
    token = _TOKEN_RE
    while pos < n:
        m = token.search(text, pos)
        if m is None:
            break
        if m.start() > pos:
            chunk = text[pos:m.start()]
            stack[-1].children.append(unescape(chunk) if "&" in chunk else chunk)
        pos = m.end()
        end_name = m.group(1)
        if end_name is not None:
            tag = end_name.lower()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        name = m.group(2)
        if name is None:
            continue  # comment, declaration or processing instruction
        tag = name.lower()
        attr_text = m.group(3)
        closed = m.group(4).endswith("/")  # a slash that ends an unquoted value belongs to it
        parent = stack[-1]
        el = Element(tag, _attributes(attr_text) if attr_text.strip() else {}, parent)
        parent.children.append(el)
        if tag in RAW_TEXT_ELEMENTS and not closed:
            close = _RAW_END[tag].search(text, pos)
            stop = close.start() if close else n
            if stop > pos:
                el.children.append(text[pos:stop])
            pos = close.end() if close else n
        elif tag not in VOID_ELEMENTS and not closed:
            stack.append(el)
    if pos < n:
        chunk = text[pos:]
        stack[-1].children.append(unescape(chunk) if "&" in chunk else chunk)
    return root


def iter_elements(node: Element):
    """Elements below ``node`` in document order (``node`` excluded)."""
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, Element):
                yield child
                stack.append(iter(child.children))
                break
        else:
            stack.pop()


def release(root: Element) -> None:
    """Cut the links to parents, so that a tree no longer used is freed at once and not by some later garbage collection."""
    for el in iter_elements(root):
        el.parent = None


def element_text(node: Element) -> str:
    """Concatenated descendant text, entities decoded, nothing trimmed."""
    parts = []
    stack = [iter(node.children)]
    while stack:
        for child in stack[-1]:
            if isinstance(child, str):
                parts.append(child)
            elif child.tag not in RAW_TEXT_ELEMENTS:
                stack.append(iter(child.children))
                break
        else:
            stack.pop()
    return "".join(parts)


# --- selectors -------------------------------------------------------------

_STEP_RE = re.compile(r"\s*([A-Za-z][\w-]*|\*)?((?:#[\w-]+|\.[\w-]+|\[[^\]]*\])*)")
_PART_RE = re.compile(r"#([\w-]+)|\.([\w-]+)|\[\s*([\w-]+)\s*(?:([~*]?=)\s*(?:\"([^\"]*)\"|'([^']*)'|([^\]\s]*)))?\s*\]")


class Step:
    """One compound selector: a tag plus attribute conditions."""

    __slots__ = ("tag", "conds")

    def __init__(self, tag, conds):
        self.tag = tag
        self.conds = conds

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        attrs = el.attrs
        for name, op, value in self.conds:
            have = attrs.get(name)
            if have is None:
                return False
            if op is None:
                continue
            if op == "=":
                if have != value:
                    return False
            elif op == "~=":
                if value not in have.split():
                    return False
            elif op == "*=":
                if value not in have:
                    return False
        return True


def compile_selector(selector: str) -> tuple:
    """Compile a selector string into a tuple of :class:`Step` (descendant chain)."""
    steps = []
    for token in _split_steps(selector):
        m = _STEP_RE.fullmatch(token)
        if not m or not token:
            raise ValueError(f"unsupported selector step {token!r} in {selector!r}")
        tag = m.group(1)
        tag = None if tag in (None, "*") else tag.lower()
        conds = []
        for p in _PART_RE.finditer(m.group(2) or ""):
            if p.group(1) is not None:
                conds.append(("id", "=", p.group(1)))
            elif p.group(2) is not None:
                conds.append(("class", "~=", p.group(2)))
            else:
                value = next((v for v in p.group(5, 6, 7) if v is not None), None)
                conds.append((p.group(3).lower(), p.group(4), value))
        steps.append(Step(tag, tuple(conds)))
    if not steps:
        raise ValueError("empty selector")
    return tuple(steps)


def _split_steps(selector: str):
    """Split on spaces that are outside brackets and quotes."""
    out, buf, depth, quote = [], [], 0, None
    for ch in selector.strip():
        if quote:
            buf.append(ch)
            if ch == quote:
                quote = None
        elif ch in "\"'" and depth:
            quote = ch
            buf.append(ch)
        elif ch == "[":
            depth += 1
            buf.append(ch)
        elif ch == "]":
            depth -= 1
            buf.append(ch)
        elif ch.isspace() and not depth:
            if buf:
                out.append("".join(buf))
                buf = []
        else:
            buf.append(ch)
    if buf:
        out.append("".join(buf))
    return out


def select(scope: Element, steps: tuple, first: bool = False):
    """Elements below ``scope`` matching the descendant chain, in document order."""
    last = steps[-1]
    found = []
    for el in iter_elements(scope):
        if last.matches(el) and _ancestors_match(el, steps, scope):
            if first:
                return [el]
            found.append(el)
    return found


def _ancestors_match(el: Element, steps: tuple, scope: Element) -> bool:
    i = len(steps) - 2
    node = el.parent
    while i >= 0:
        if node is None or node is scope:
            return False
        if steps[i].matches(node):
            i -= 1
        node = node.parent
    return True


def resolve_url(base, href):
    """Resolve ``href`` against ``base`` by RFC 3986 rules; None if impossible."""
    if href is None:
        return None
    try:
        return urljoin(base or "", href)
    except ValueError:
        return None


def url_host(url):
    """Lower-cased host of an absolute URL, or None."""
    if url is None:
        return None
    try:
        host = urlsplit(url).hostname
    except ValueError:
        return None
    return host or None


# --- extractors --------------------------------------------------------------
#
# Each extractor turns one parsed page into one value of a fixed Spark type.
# Several extractors share a single parse of each page.


class Extractor:
    spark_type: str = "string"

    def __call__(self, root: Element, url):
        raise NotImplementedError


def _value(el: Element, attr):
    return element_text(el) if attr is None else el.attrs.get(attr)


class FirstValue(Extractor):
    """Text (or ``attr``) of the first element matching ``selector``; null if none."""

    spark_type = "string"

    def __init__(self, selector, attr=None):
        self.steps = compile_selector(selector)
        self.attr = attr

    def __call__(self, root, url):
        hit = select(root, self.steps, first=True)
        return _value(hit[0], self.attr) if hit else None


class AllValues(Extractor):
    """Texts (or ``attr`` values) of all matching elements, in document order.

    With ``attr`` given, elements lacking the attribute are skipped.
    """

    spark_type = "array<string>"

    def __init__(self, selector, attr=None):
        self.steps = compile_selector(selector)
        self.attr = attr

    def __call__(self, root, url):
        out = []
        for el in select(root, self.steps):
            v = _value(el, self.attr)
            if v is not None:
                out.append(v)
        return out


class Exists(Extractor):
    """Whether any element matches ``selector``."""

    spark_type = "boolean"

    def __init__(self, selector):
        self.steps = compile_selector(selector)

    def __call__(self, root, url):
        return bool(select(root, self.steps, first=True))


class TableRows(Extractor):
    """Rows of the first table matching ``selector`` as arrays of cell texts.

    Null when no table matches; an empty array when it has no rows.
    """

    spark_type = "array<array<string>>"

    def __init__(self, selector, row="tbody tr", cell="td"):
        self.steps = compile_selector(selector)
        self.row = compile_selector(row)
        self.cell = compile_selector(cell)

    def __call__(self, root, url):
        hit = select(root, self.steps, first=True)
        if not hit:
            return None
        return [
            [element_text(td) for td in select(tr, self.cell)]
            for tr in select(hit[0], self.row)
        ]


class Records(Extractor):
    """One struct of string fields per element matching ``container``.

    ``fields`` maps a field name to ``(selector, attr)``: the first matching
    element inside the container gives the field's text (or attribute); a
    field with no match is null.  A ``None`` selector means the container
    itself.  Fields named in ``resolve`` are urls resolved against the page url.
    """

    def __init__(self, container, fields, resolve=()):
        self.steps = compile_selector(container)
        self.fields = [(name, None if sel is None else compile_selector(sel), attr)
                       for name, (sel, attr) in fields.items()]
        self.resolve = frozenset(resolve)
        inner = ",".join(f"`{name}`:string" for name, _, _ in self.fields)
        self.spark_type = f"array<struct<{inner}>>"

    def __call__(self, root, url):
        out = []
        for box in select(root, self.steps):
            rec = {}
            for name, steps, attr in self.fields:
                if steps is None:
                    value = _value(box, attr)
                else:
                    hit = select(box, steps, first=True)
                    value = _value(hit[0], attr) if hit else None
                if name in self.resolve:
                    value = resolve_url(url, value)
                rec[name] = value
            out.append(rec)
        return out


class Links(Extractor):
    """``href`` of matching elements that have one, resolved against the page url.

    Gives ``array<struct<href, url, host>>``; with ``first`` only the first
    matching element counts (an element without ``href`` then gives nothing).
    """

    spark_type = "array<struct<href:string,url:string,host:string>>"

    def __init__(self, selector="a", first=False):
        self.steps = compile_selector(selector)
        self.first = first

    def __call__(self, root, url):
        out = []
        for el in select(root, self.steps, first=self.first):
            href = el.attrs.get("href")
            if href is None:
                continue
            target = resolve_url(url, href)
            out.append({"href": href, "url": target, "host": url_host(target)})
        return out


class FirstLink(Extractor):
    """``href`` of the first element matching ``selector``, resolved against the page url.

    Null when nothing matches or the first match has no ``href``.
    """

    spark_type = "string"

    def __init__(self, selector):
        self.steps = compile_selector(selector)

    def __call__(self, root, url):
        hit = select(root, self.steps, first=True)
        if not hit:
            return None
        return resolve_url(url, hit[0].attrs.get("href"))
