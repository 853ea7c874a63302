"""Parse HTML into an element tree, inferring omitted tags the way browsers do."""

import re
from collections.abc import Container
from html import unescape

# As in browsers, elements nested beyond this depth become siblings, which preserves their text.
MAX_DEPTH = 160


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
BLOCK_TAGS = HEADING_TAGS | LIST_TAGS | tag_set("""
    address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main nav p pre search section summary table xmp
""")

_VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
# These tags need no node, since elements that belong in <head> are already hidden by tag name.
_DOCUMENT_TAGS = tag_set("body head html")
_FOREIGN_TAGS = tag_set("math svg")
_INLINE_TAGS = tag_set("a b big code em font i nobr s small span strike strong tt u")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption colgroup tr")

# Scope boundaries: the search for an open element to close stops at these tags.
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELL_TAGS | tag_set("button caption object")
_ITEM_SCOPE = _SCOPE | BLOCK_TAGS - tag_set("address div p")

# Maps a start tag to (tags it implicitly closes, scope boundaries for the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
    "option": ({"option"}, _SCOPE),
    "tr": (tag_set("caption colgroup tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SCOPE | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | tag_set("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS, _TABLE_SCOPE)),
}

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) (?:>|\Z)
        | !--(?:-?> | .*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Character references this long are outside the Unicode range and may exceed `int`'s digit limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{40,}+;?")


class Element:
    """An HTML element with a tag, attributes and children (elements or text nodes)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []


class Page:
    """A parsed HTML page with its `root` element, `title` and stylesheet contents (`sheets`)."""

    def __init__(self, html: str):
        self.root = Element("body", {})
        self.title: str | None = None
        self.sheets: list[str] = []
        self._open = [self.root]

        html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not self._closes_itself(tag, attributes):
                end = _RAW_TEXT_END[tag].search(html, pos).start()
                self._raw_text(self._add(tag, attributes), html[pos:end])
                pos = end
            else:
                self._start(tag, attributes)
        self._text(html[pos:])

    def _text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(_decode_entities(text))

    def _raw_text(self, element: Element, text: str) -> None:
        element.children.append(
            _decode_entities(text) if element.tag == "textarea" else text
        )
        if element.tag == "style" and element.attributes.get("media", "all") in (
            "all",
            "screen",
        ):
            self.sheets.append(text)
        elif (
            element.tag == "title"
            and self.title is None
            and not self._innermost(_FOREIGN_TAGS)
        ):
            self.title = " ".join(_decode_entities(text).split())

    def _start(self, tag: str, attributes: str = "") -> None:
        if tag in _TABLE_PART_TAGS and not self._innermost(_TABLE_SCOPE):
            return
        while tag in _IMPLIED_END_TAGS and (
            depth := self._innermost(*_IMPLIED_END_TAGS[tag])
        ):
            del self._open[depth:]
        if tag in BLOCK_TAGS and (depth := self._innermost(("p",), _SCOPE)):
            del self._open[depth:]
        if tag in CELL_TAGS and not self._innermost(("tr",), _TABLE_SCOPE):
            self._start("tr")
        if len(self._open) > MAX_DEPTH or (
            tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS
        ):
            self._open.pop()
        element = self._add(tag, attributes)
        if tag not in _VOID_TAGS and not self._closes_itself(tag, attributes):
            self._open.append(element)

    def _end(self, tag: str) -> None:
        scope = _TABLE_SCOPE if tag in _TABLE_PART_TAGS or tag == "table" else _SCOPE
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope)
        if not depth:
            if tag in ("br", "p"):
                self._add(tag, "")
        elif tag in _INLINE_TAGS and any(
            element.tag in BLOCK_TAGS for element in self._open[depth:]
        ):
            # Keep the block open when tags are misnested, as in <b><p>one</b> two</p>.
            del self._open[depth]
        else:
            del self._open[depth:]

    def _add(self, tag: str, attributes: str) -> Element:
        """Append a child to the current element, keeping the first of any duplicate attributes."""
        matches = reversed(_ATTRIBUTE.findall(attributes)) if attributes else ()
        element = Element(
            tag, {name.lower(): "".join(value) for name, *value in matches}
        )
        self._open[-1].children.append(element)
        return element

    def _closes_itself(self, tag: str, attributes: str) -> bool:
        return attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or bool(self._innermost(_FOREIGN_TAGS))
        )

    def _innermost(self, tags: Container[str], scope: Container[str] = ()) -> int:
        """Return the depth of the innermost open element matching `tags` within `scope`, or 0."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth].tag
            if tag in tags:
                return depth
            if tag in scope:
                break
        return 0


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
