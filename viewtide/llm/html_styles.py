"""Resolve HTML element visibility and display from browser defaults, simple CSS rules and inline styles."""

import re
from collections import defaultdict
from collections.abc import Iterator

from viewtide.llm.html_tree import BLOCK_TAGS, Element

_UNRENDERED_TAGS = "audio canvas datalist desc head iframe noembed noframes noscript rp script style template title video"

# Browser default styles, used unless the page overrides them.
_DEFAULT_STYLES = (
    {tag: {"display": "block"} for tag in BLOCK_TAGS | {"caption", "option"}}
    | {
        tag: {"display": "block", "white-space": "pre"}
        for tag in ("listing", "pre", "textarea", "xmp")
    }
    | {tag: {"display": "none"} for tag in _UNRENDERED_TAGS.split()}
)

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)\s*+(!\s*+important)?"
)
_SELECTOR_PATTERN = re.compile(r"(?=.)([A-Za-z][\w-]*+)?((?:[.#][\w-]++)*+)")
_QUALIFIER_PATTERN = re.compile(r"[.#][\w-]+")
_INLINE_SPECIFICITY = (1 << 30,)


class Styles:
    """An index of a page's CSS rules that use only tag, class and id selectors.

    Rules with combinators or inside media queries are ignored, so text is treated as visible when in doubt.
    """

    def __init__(self, stylesheets: list[str]):
        self._rules: dict[str, list[tuple[set[str], list[tuple]]]] = defaultdict(list)
        for order, (selectors, body) in enumerate(
            _iter_top_level_rules(_COMMENT_PATTERN.sub("", "\n".join(stylesheets)))
        ):
            for selector in filter(
                None,
                (
                    _SELECTOR_PATTERN.fullmatch(raw_selector.strip())
                    for raw_selector in selectors.split(",")
                ),
            ):
                tag, qualifiers = selector.groups()
                required_keys = (
                    [tag.lower()] if tag else []
                ) + _QUALIFIER_PATTERN.findall(qualifiers)
                if declarations := _parse_declarations(
                    body,
                    (qualifiers.count("#"), qualifiers.count("."), bool(tag), order),
                ):
                    self._rules[required_keys[-1]].append(
                        (set(required_keys), declarations)
                    )

    def of(self, element: Element) -> dict[str, str]:
        """Resolve the ``display``, ``visibility`` and ``white-space`` of ``element``, excluding inherited values."""
        style = _DEFAULT_STYLES.get(element.tag, {})
        attributes = element.attributes
        if (
            "hidden" in attributes
            or element.tag == "dialog"
            and "open" not in attributes
        ):
            style = {"display": "none"}
        declarations = (
            _parse_declarations(attributes["style"], _INLINE_SPECIFICITY)
            if "style" in attributes
            else []
        )
        if self._rules:
            element_keys = {element.tag, f"#{attributes.get('id', '')}"}
            element_keys.update(
                f".{name}" for name in attributes.get("class", "").split()
            )
            for key in element_keys:
                declarations += [
                    decl
                    for required_keys, rule_decls in self._rules.get(key, ())
                    if required_keys <= element_keys
                    for decl in rule_decls
                ]
        return (
            style | {name: value for *_, name, value in sorted(declarations)}
            if declarations
            else style
        )


def _iter_top_level_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each top-level CSS rule."""
    depth, selectors = 0, ""
    tokens = re.split(r"([{}])", stylesheet)
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = max(depth + (1 if brace == "{" else -1), 0)


def _parse_declarations(body: str, precedence: tuple) -> list[tuple]:
    """Parse ``body`` into ``(important, precedence, position, name, value)`` tuples that sort highest priority last."""
    matches = enumerate(_DECLARATION_PATTERN.findall(body.lower()))
    return [
        (bool(important), precedence, position, name, value)
        for position, (name, value, important) in matches
    ]
