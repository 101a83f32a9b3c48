"""Parse possibly malformed HTML into a browser-like element tree in linear time."""

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
PARAGRAPHS = (
    HEADINGS | LISTS | frozenset("blockquote dl figure hr p pre table xmp".split())
)
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li "
    "main nav search section summary".split()
)
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_SCOPE_TAGS = CELLS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_ENDS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCKS),
    "li": ({"li"}, _SCOPE_TAGS | LISTS),
    "option": ({"option"}, {"datalist", "select"}),
    "tr": (TABLE_PARTS - ROW_GROUPS, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE_TAGS | BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(ROW_GROUPS, (TABLE_PARTS, {"table"})),
}

# As in browsers, elements nested deeper than this become siblings instead. No text is lost.
_MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | !(?=--) .*? (?: --!?> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++) (?: \s*+=\s*+ (?: "([^"]*+)" | '([^']*+)' | (\S*+) ) )?""",
    re.VERBOSE,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def _decode_character_references(text: str) -> str:
    """Decode HTML character references.

    Python rejects very long integer strings, so decimal references are first truncated to eight digits, which is still
    outside the Unicode range.
    """
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements.

    ``html``, ``head`` and ``body`` tags are skipped: the elements inside a head are already hidden by their own tags.
    """

    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]

    def _depth_of(self, tags: Container[str], scope_tags: Container[str]) -> int:
        """Return the stack index of the innermost open element in scope that matches ``tags``, or 0 if none does."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0

    def _close_all(self, tags: Container[str], scope_tags: Container[str]) -> None:
        while depth := self._depth_of(tags, scope_tags):
            del self._open[depth:]

    def add(self, child: Element | str) -> None:
        self._open[-1].children.append(child)

    def start(self, element: Element, self_closing: bool = False) -> None:
        tag = element.tag
        if (
            tag in ("html", "head", "body")
            or tag in TABLE_PARTS
            and not self._depth_of({"table"}, ())
        ):
            return
        if tag in BLOCKS:
            self._close_all({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_ENDS:
            self._close_all(*_IMPLIED_ENDS[tag])
        if tag in CELLS and not self._depth_of({"tr"}, {"table"}):
            self.start(Element("tr"))
        del self._open[_MAX_DEPTH:]
        self.add(element)
        self._open.append(element)
        if tag in _VOID_TAGS or self_closing and self._depth_of({"math", "svg"}, ()):
            self._open.pop()

    def end(self, tag: str) -> None:
        is_table_tag = tag in TABLE_PARTS or tag == "table"
        depth = self._depth_of({tag}, {"table"} if is_table_tag else _SCOPE_TAGS)
        if not depth:
            if tag in ("br", "p"):
                self.add(Element(tag))
        elif (
            is_table_tag
            or tag in BLOCKS
            or tag in _SCOPE_TAGS
            or self._depth_of(BLOCKS, ()) < depth
        ):
            del self._open[depth:]
        else:
            # Closing an inline element doesn't close the block elements opened inside it.
            del self._open[depth]


def parse(html: str) -> tuple[Element, str]:
    """Parse HTML, however malformed, and return the root element and the concatenated stylesheets."""
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add(_decode_character_references(html[pos : markup.start()]))
        tag = (markup["tag"] or "").lower()
        pos = markup.end()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            attribute_matches = reversed(_ATTRIBUTE.findall(markup["attributes"]))
            element = Element(
                tag,
                {name.lower(): "".join(value) for name, *value in attribute_matches},
            )
            builder.start(element, self_closing=markup["attributes"].endswith("/"))
            if tag in _RAW_TEXT_ENDS:
                end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
                content = html[pos : end_match.start()]
                pos = end_match.end()
                element.children.append(
                    _decode_character_references(content)
                    if tag == "textarea"
                    else content
                )
                builder.end(tag)
                if tag == "style" and element.attributes.get("media", "all") in (
                    "all",
                    "screen",
                ):
                    stylesheets.append(content)
    builder.add(_decode_character_references(html[pos:]))
    return builder.root, "\n".join(stylesheets)
