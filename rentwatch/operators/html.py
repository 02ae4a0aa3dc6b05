"""Minimal element tree over the standard library's ``html.parser``, for the page jobs.

Runs inside executor tasks, one page at a time. It knows only what the extractors need: build a
tree in which cells, rows, list items and paragraphs end where the next one begins, find elements by tag, id or class in document order, and read
text the three ways the sites' values were read (collapsed text, rendered lines, joined pieces).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start a new line in rendered text.
BLOCK_TAGS = frozenset(
    (
        "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer "
        "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tbody thead tfoot tr ul br"
    ).split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))
# A start tag ends an open element of the first kind, unless one of the second kind was opened within it.
_SECTIONS = ("thead", "tbody", "tfoot")
ENDS_OPEN = {
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), (*_SECTIONS, "table")),
    "li": (("li",), ("ul", "ol", "menu", "table", "td", "th")),
} | dict.fromkeys(_SECTIONS, (_SECTIONS, ("table",)))
# Elements that a paragraph cannot hold: all that start a line, but for the parts of tables and line breaks.
ENDS_PARAGRAPH = BLOCK_TAGS - frozenset(("br", "thead", "tbody", "tfoot", "tr"))
PARAGRAPH_SCOPE = ("table", "td", "th", "button")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    # -- navigation -------------------------------------------------------------------------
    def elements(self) -> list[Element]:
        """Child elements (text nodes skipped)."""
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed(self.elements()))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def find_all(self, pred: Callable[[Element], bool]) -> list[Element]:
        return [e for e in self.iter() if pred(e)]

    def find(self, pred: Callable[[Element], bool]) -> Element | None:
        for e in self.iter():
            if pred(e):
                return e
        return None

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    # -- text -------------------------------------------------------------------------------
    def pieces(self) -> list[str]:
        """Text nodes under this element in document order (script and style excluded)."""
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return out

    def text(self) -> str:
        """Text content with white-space runs collapsed to one space and the ends stripped."""
        return " ".join("".join(self.pieces()).split())

    def joined_text(self) -> str:
        """Every text piece stripped, then joined with no separator."""
        return "".join(p.strip() for p in self.pieces())

    def lines(self, collapse: bool = True) -> list[str]:
        """Rendered lines: text broken at block elements, empty lines dropped.

        With ``collapse`` white space inside a line is collapsed to one space; otherwise a line is
        only stripped at its ends.
        """
        parts: list[str] = []
        buffer: list[str] = []

        def flush() -> None:
            if buffer:
                parts.append("".join(buffer))
                buffer.clear()

        def walk(node: Element) -> None:
            for child in node.children:
                if isinstance(child, str):
                    buffer.append(child)
                elif child.tag in RAW_TEXT_TAGS:
                    continue
                elif child.tag in BLOCK_TAGS:
                    flush()
                    walk(child)
                    flush()
                else:
                    walk(child)

        walk(self)
        flush()
        cleaned = (" ".join(p.split()) if collapse else p.strip() for p in parts)
        return [line for line in cleaned if line]


def by_tag(tag: str) -> Callable[[Element], bool]:
    return lambda e: e.tag == tag


def by_id(value: str) -> Callable[[Element], bool]:
    return lambda e: e.attrs.get("id") == value


def by_class(*names: str) -> Callable[[Element], bool]:
    wanted = set(names)
    return lambda e: wanted <= e.classes()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _end_open(self, ended: tuple[str, ...], scope: tuple[str, ...]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in ended:
                del self.stack[depth:]
                return
            if self.stack[depth].tag in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH:
            self._end_open(("p",), PARAGRAPH_SCOPE)
        if tag in ENDS_OPEN:
            self._end_open(*ENDS_OPEN[tag])
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    """Parse a page into a tree; unknown or unbalanced end tags are ignored."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def table_rows(table: Element) -> tuple[list[str], list[Element]]:
    """(header texts, body rows) of a table.

    Headers come from the first row that has ``th`` cells; body rows are the ``tr`` elements of
    ``tbody`` (or every other row when the table has no ``tbody``). Nested tables are not entered.
    """
    rows = [e for e in _own_rows(table)]
    header_row = next((r for r in rows if any(c.tag == "th" for c in r.elements())), None)
    headers = [c.text() for c in header_row.elements() if c.tag in ("th", "td")] if header_row is not None else []
    bodies = [e for e in table.elements() if e.tag == "tbody"]
    if bodies:
        body_rows = [r for b in bodies for r in b.elements() if r.tag == "tr" and r is not header_row]
    else:
        body_rows = [r for r in rows if r is not header_row]
    return headers, body_rows


def _own_rows(table: Element) -> list[Element]:
    out = []
    for child in table.elements():
        if child.tag == "tr":
            out.append(child)
        elif child.tag in ("thead", "tbody", "tfoot"):
            out.extend(r for r in child.elements() if r.tag == "tr")
    return out


def cells(row: Element) -> list[Element]:
    return [c for c in row.elements() if c.tag in ("td", "th")]


def cells_by_header(headers: list[str], row: Element) -> dict[str, Element]:
    """Map header text to the row's cell at the same position (missing cells are absent)."""
    row_cells = cells(row)
    return {h: row_cells[i] for i, h in enumerate(headers) if i < len(row_cells) and h not in ("",)}


def anchors(node: Element) -> list[Element]:
    return node.find_all(by_tag("a"))


def link(anchor: Element | None, base_url: str) -> str | None:
    """Anchor href resolved against the page URL (query string kept); None without an href."""
    if anchor is None:
        return None
    href = anchor.get("href")
    if href is None:
        return None
    return urljoin(base_url, href.strip())
