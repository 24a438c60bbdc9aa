"""A lenient HTML tree builder that infers omitted tags, much as browsers do."""

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
LIST_TAGS = _tag_set("dir menu ol ul")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp"
)
_HEAD_CONTENT_TAGS = _tag_set(
    "base link meta noframes noscript script style template title"
)
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | _tag_set("caption tr")

# Scope boundaries: the search for an open element to close stops at these tags.
_TABLE_SCOPE = _tag_set("html table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | _tag_set("applet caption marquee object")
_PARAGRAPH_SCOPE = _SCOPE | {"button"}
_LIST_SCOPE = _SCOPE | LIST_TAGS
_INLINE_SCOPE = _SCOPE | BLOCK_TAGS
_ITEM_SCOPE = _INLINE_SCOPE - _tag_set("address div p")

# Maps a start tag to the tags it implicitly closes and the scope in which it closes them.
_IMPLIED_END_TAGS = {
    "li": (("li",), _ITEM_SCOPE),
    "dd": (("dd", "dt"), _ITEM_SCOPE),
    "dt": (("dd", "dt"), _ITEM_SCOPE),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup",), ("select",)),
    "rp": (("rp", "rt"), ("ruby",)),
    "rt": (("rp", "rt"), ("ruby",)),
    "button": (("button",), _SCOPE),
}
_MAX_FORMATTING_ELEMENTS = 12

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !-- (?: -?> | .*?(?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_ENTITY_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Element:
    """An HTML element with its tag, attributes and children (elements and text nodes)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(
        self, tag: str, attributes: dict[str, str], *children: "Element | str"
    ):
        self.tag = tag
        self.attributes = attributes
        self.children = list(children)


class Page:
    """A parsed HTML document with its ``root`` element, ``title`` and ``style_sheets``. Accepts any input string."""

    def __init__(self, html: str):
        self._head = Element("head", {})
        self._body = Element("body", {})
        self.root = Element("html", {}, self._head, self._body)
        self.title: str | None = None
        self.style_sheets: list[str] = []
        self._open = [self.root, self._head]
        # Index the depths of open elements by tag so that lookups do not have to scan a deep stack.
        self._depths: dict[str, list[int]] = defaultdict(list, html=[0])
        # Formatting elements stay active across blocks, so they wrap each later text node and stay off the stack.
        self._formatting: list[Element] = []
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        self._read(html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))

    def _read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_PATTERN.search(html, pos):
            self._text(html[pos : match.start()])
            (closing_slash, tag, attributes), pos = match.groups(), match.end()
            if not tag:
                continue
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif attributes.endswith("/") and (
                tag in ("svg", "math") or self._depth(("svg", "math")) > 0
            ):
                continue
            elif tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                self._raw_text(
                    tag,
                    _parse_attributes(attributes),
                    html[pos : end_match and end_match.start()],
                )
                pos = end_match.end() if end_match else len(html)
            else:
                self._start(Element(tag, _parse_attributes(attributes)))
                pos += tag in ("pre", "listing") and html.startswith("\n", pos)
        self._text(html[pos:])

    def _text(self, text: str) -> None:
        if text.strip(" \t\n\f"):
            self._leave_head()
        elif (
            not text
            or self._open[-1] is self._head
            or self._open[-1].tag in _TABLE_STRUCTURE_TAGS
        ):
            return
        self._insert(self._formatted(_decode_entities(text)))

    def _raw_text(self, tag: str, attributes: dict[str, str], text: str) -> None:
        if tag in ("title", "textarea"):
            text = _decode_entities(text).removeprefix("\n")
        if (
            tag == "title"
            and self.title is None
            and self._depth(("svg", "template")) < 0
        ):
            self.title = " ".join(text.split())
        if (
            tag == "style"
            and attributes.get("media") != "print"
            and self._depth(("template",)) < 0
        ):
            self.style_sheets.append(text)
        self._start(Element(tag, attributes, text))
        self._close_from(len(self._open) - 1)

    def _start(self, element: Element) -> None:
        tag = element.tag
        if tag in ("html", "body"):
            existing = self.root if tag == "html" else self._body
            existing.attributes = element.attributes | existing.attributes
        if tag not in _HEAD_CONTENT_TAGS and tag not in ("html", "head"):
            self._leave_head()
        if tag in ("html", "head", "body", "colgroup", "col"):
            return
        if tag in FORMATTING_TAGS:
            if tag == "a":
                self._end(tag)
            self._formatting = [
                *self._formatting[1 - _MAX_FORMATTING_ELEMENTS :],
                element,
            ]
        elif tag in _TABLE_PART_TAGS:
            self._start_table_part(element)
        else:
            self._close_implied(tag)
            self._insert(self._formatted(element) if tag in VOID_TAGS else element)
            if tag not in VOID_TAGS:
                self._push(element)

    def _close_implied(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _PARAGRAPH_SCOPE)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, _SCOPE)
        if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._close(("table",), _TABLE_SCOPE)

    def _start_table_part(self, element: Element) -> None:
        """Open a table part, first creating any missing row or row group and closing its parent's open descendants."""
        table_depth = self._depth(_TABLE_SCOPE)
        if self._open[table_depth].tag != "table":
            return
        parent_tags = (
            ("tr",)
            if element.tag in CELL_TAGS
            else ROW_GROUP_TAGS if element.tag == "tr" else ("table",)
        )
        if self._depth(parent_tags) < table_depth:
            self._start_table_part(
                Element("tr" if element.tag in CELL_TAGS else "tbody", {})
            )
        self._close_from(self._depth(parent_tags) + 1)
        self._open[-1].children.append(element)
        self._push(element)

    def _end(self, tag: str) -> None:
        if tag in FORMATTING_TAGS:
            innermost = next(
                (
                    element
                    for element in reversed(self._formatting)
                    if element.tag == tag
                ),
                None,
            )
            self._formatting = [
                element for element in self._formatting if element is not innermost
            ]
        elif tag == "br":
            self._start(Element(tag, {}))
        elif tag == "p":
            if not self._close(("p",), _PARAGRAPH_SCOPE):
                self._insert(Element(tag, {}))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._close((tag,), _TABLE_SCOPE)
        elif tag in BLOCK_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _LIST_SCOPE if tag == "li" else _SCOPE,
            )
        elif tag not in ("html", "head", "body"):
            self._close(
                (tag,),
                (
                    ()
                    if tag == "template"
                    else _SCOPE if tag in _PARAGRAPH_SCOPE else _INLINE_SCOPE
                ),
            )

    def _leave_head(self) -> None:
        if self._open[-1] is self._head:
            self._open[-1] = self._body

    def _formatted(self, node: Element | str) -> Element | str:
        for wrapper in reversed(self._formatting):
            node = Element(wrapper.tag, wrapper.attributes, node)
        return node

    def _insert(self, node: Element | str) -> None:
        """Append to the current element. Table content outside a cell goes before the table (foster parenting)."""
        if self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
            self._open[self._depth(("table",)) - 1].children.insert(-1, node)
        else:
            self._open[-1].children.append(node)

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _depth(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or -1 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))],
            default=-1,
        )

    def _close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        """Close the innermost match for ``tags`` and its descendants, unless a ``scope`` element is open inside it."""
        current_depth = len(self._open) - 1
        depth = current_depth if self._open[-1].tag in tags else self._depth(tags)
        if depth < 0 or depth < current_depth and depth < self._depth(scope):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in _SCOPE:
                self._formatting = []


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse an attribute string into a dict, keeping the first value of any duplicate attribute."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): _decode_entities(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric entities are truncated first to stay within the ``int`` digit limit."""
    return (
        unescape(_OVERLONG_ENTITY_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
