"""Parse HTML into a tree of visible content, inferring omitted optional tags."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard's parsing and rendering rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"tbody", "tfoot", "thead"})
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav search section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist desc iframe noembed noframes noscript rp script style template title "
    "video".split()
)
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS | _SCOPE_TAGS),
    "li": ({"li"}, LIST_TAGS | _SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
    "tr": (CELL_TAGS | {"caption", "colgroup", "tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (_TABLE_PART_TAGS | {"colgroup"}, {"table"})
    ),
}

# As in browsers, elements nested beyond this depth are flattened, keeping their text and visibility.
_MAX_DEPTH = 120

# Truncate to eight digits, which already exceeds any code point: `int()` rejects thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_TAG_START = re.compile("<[A-Za-z/!?]")
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)"
)


@dataclass
class Element:
    """A displayed HTML element whose children are elements and text nodes."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    keeps_spaces: bool = False
    children: list = field(default_factory=list)


@dataclass
class _OpenElement:
    tag: str
    element: Element
    displayed: bool = True
    visible: bool = True
    folded: bool = False


def parse(html: str) -> Element:
    """Return the tree of visible content, as determined by tags, attributes and inline styles."""
    builder = _TreeBuilder()
    html = _NUMERIC_CHAR_REFERENCE.sub(r"&#\1", html).replace("\r\n", "\n")
    # Drop an incomplete tag at the end of the page.
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    builder.feed(html[: truncated_tag.start() if truncated_tag else None])
    builder.close()
    return builder.root


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
    )

    def __init__(self):
        super().__init__()
        self.root = Element("body")
        self._stack = [_OpenElement("body", self.root)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PART_TAGS
            and "table" not in self._depths
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_all(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end_all({"p", "title"}, _SCOPE_TAGS)
        if tag in CELL_TAGS and self._innermost({"tr"}) < self._innermost({"table"}):
            self._open("tr", {})
        self._open(tag, dict(reversed(attributes)))
        if tag in _VOID_TAGS:
            self._close_from(len(self._stack) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in _TABLE_PART_TAGS or tag in ("table", "template"):
            scope_tags = {"table", "template"} if tag in _TABLE_PART_TAGS else ()
        else:
            scope_tags = _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        if not depth or depth < self._innermost(scope_tags):
            if tag in ("br", "p"):
                self.handle_starttag(tag, [])
                self._end_all({tag}, _SCOPE_TAGS)
        elif (
            tag in BLOCK_TAGS | _TABLE_PART_TAGS | _SCOPE_TAGS
            or not self._encloses_block(depth)
        ):
            self._close_from(depth)

    def handle_startendtag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        self.handle_starttag(tag, attributes)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if current.displayed and current.visible and not current.folded:
            current.element.children.append(data)

    def parse_comment(self, start: int, report: bool = True) -> int:
        """Skip a comment, or the rest of the page if the comment is unterminated."""
        end = self.rawdata.find("-->", start + 2)
        return end + 3 if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Treat `<![...>` as a comment, as browsers do."""
        return self.parse_bogus_comment(start)

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        style = dict(_CSS_DECLARATION.findall((attributes.get("style") or "").lower()))
        is_closed = "open" not in attributes
        hidden = "hidden" in attributes or tag == "dialog" and is_closed
        displayed = (
            parent.displayed
            and tag not in _HIDDEN_TAGS
            and style.get("display", "none" if hidden else "") != "none"
            and (tag == "summary" or not parent.folded)
        )
        visibility_map = {"visible": True, "hidden": False, "collapse": False}
        visible = visibility_map.get(style.get("visibility"), parent.visible)
        is_pre = tag in ("pre", "textarea") or style.get("white-space") in (
            "pre",
            "pre-wrap",
        )
        element = Element(tag, attributes, is_pre or parent.element.keeps_spaces)
        if displayed:
            parent.element.children.append(element)
        container = element if len(self._stack) < _MAX_DEPTH else parent.element
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, container, displayed, visible, tag == "details" and is_closed
            )
        )

    def _encloses_block(self, depth: int) -> bool:
        """Whether ending a shown inline element would end a block, as in `<b><p>one</b> line`."""
        open_element = self._stack[depth]
        return (
            open_element.displayed
            and open_element.visible
            and self._innermost(BLOCK_TAGS) > depth
        )

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def _end_all(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        while (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            closed = self._stack.pop()
            self._depths[closed.tag].pop()
            if not self._depths[closed.tag]:
                del self._depths[closed.tag]
            if (
                len(self._stack) >= _MAX_DEPTH
                and closed.displayed
                and closed.tag in BLOCK_TAGS
            ):
                closed.element.children.append(Element("div"))
