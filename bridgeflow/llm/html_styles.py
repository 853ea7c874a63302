"""Resolve the visibility of HTML elements from their tags, attributes and simple CSS rules."""

import re
from collections import defaultdict
from collections.abc import Iterable

from bridgeflow.llm.html_tree import Element, tag_set

# Elements whose content is not rendered by a browser with scripting enabled.
_NON_RENDERED_TAGS = tag_set("""
    audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video
""")

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*+:\s*+([\w-]++)\s*+(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+)?+([.#][\w-]++)?+")
_SPECIFICITY = {"": 0, ".": 10, "#": 100}
_INLINE_SPECIFICITY = 1000


class Styles:
    """CSS rules parsed from stylesheets and indexed by selector.

    Supports `tag`, `.class`, `#id`, `tag.class` and `tag#id` selectors. Other selectors, and rules
    nested in at-rules such as media queries, are ignored.
    """

    def __init__(self, stylesheets: Iterable[str]):
        self._rules: dict[str, list[tuple]] = defaultdict(list)
        tokens = re.split("([{}])", _COMMENT.sub("", "\n".join(stylesheets)))
        depth = 0
        for i in range(1, len(tokens), 2):
            depth = depth + 1 if tokens[i] == "{" else max(depth - 1, 0)
            if depth == 0 and i > 2 and tokens[i - 2] == "{":
                self._add(tokens[i - 3].rpartition(";")[2], tokens[i - 1], i)

    def of(self, element: Element) -> dict[str, str]:
        """Resolve the CSS cascade for `element` and return the properties that affect its text."""
        tag, attributes = element.tag, element.attributes
        if tag in _NON_RENDERED_TAGS or (tag == "dialog" and "open" not in attributes):
            return {"display": "none"}
        if not attributes and not self._rules:
            return {}
        style = {"display": "none"} if "hidden" in attributes else {}
        if "align" in attributes:
            style["text-align"] = attributes["align"].lower()
        declarations = _parse_declarations(
            attributes.get("style", ""), _INLINE_SPECIFICITY, 0
        )
        if self._rules:
            qualifiers = [f".{name}" for name in attributes.get("class", "").split()]
            qualifiers.append(f"#{attributes.get('id', '')}")
            for selector in (
                tag,
                *qualifiers,
                *(tag + qualifier for qualifier in qualifiers),
            ):
                declarations += self._rules.get(selector, ())
        return style | {name: value for *_, name, value in sorted(declarations)}

    def _add(self, selectors: str, block: str, source_order: int) -> None:
        for selector in selectors.split(","):
            if match := _SIMPLE_SELECTOR.fullmatch(selector.strip()):
                tag, qualifier = match.groups("")
                if declarations := _parse_declarations(
                    block, bool(tag) + _SPECIFICITY[qualifier[:1]], source_order
                ):
                    self._rules[tag.lower() + qualifier] += declarations


def _parse_declarations(block: str, specificity: int, source_order: int) -> list[tuple]:
    """Parse declarations into (*sort key, name, value) tuples; highest precedence sorts last."""
    return [
        (bool(important), specificity, source_order, position, name, value)
        for position, (name, value, important) in enumerate(
            _DECLARATION.findall(block.lower())
        )
    ]
