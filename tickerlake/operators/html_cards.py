"""News-card extraction from one listing page (runs inside Spark tasks).

Standard library only, so Spark can ship this module to Python workers by
value.  The page is parsed leniently into an element tree: entities are
decoded, void elements close at once, an end tag closes every element
opened after its matching start tag, a stray end tag is ignored, script and
style content is never markup, and whatever is still open at the end of the
text is closed there.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})

# Elements whose text is not page text.
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template"})

# Default selectors of a listing page's news card: the card's class tokens
# in order, the category block's class token, the part of a class token
# that marks the category tag, and the title block's class token.
DEFAULT_SELECTORS = {
    "card_classes": ("basis-1/4", "px-6", "md:px-0"),
    "category_block": "line-clamp-1",
    "category_tag_part": "!text-wl-brand-text",
    "title_block": "md:line-clamp-3",
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []

    def descendants(self):
        """Descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, predicate) -> "Element | None":
        for node in self.descendants():
            if predicate(node):
                return node
        return None

    def text(self) -> str:
        """All descendant text pieces, each stripped, joined with no separator."""
        pieces: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                stripped = node.strip()
                if stripped:
                    pieces.append(stripped)
            elif node.tag not in HIDDEN_TEXT_TAGS or node is self:
                stack.extend(reversed(node.children))
        return "".join(pieces)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        parent = self.open[-1]
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        parent = self.open[-1]
        parent.children.append(Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent))

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        siblings = self.open[-1].children
        # The tokenizer reports one text in pieces, for example at a bare "<".
        if self.in_text and siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)
        self.in_text = True

    def _end_text(self, _markup):
        self.in_text = False

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_text

    def parse_marked_section(self, i, report=1):
        """A section the tokenizer rejects is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            self.in_text = False
            return end + 1 if end >= 0 else -1


def parse_page(html: str) -> Element:
    """The page's element tree."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _has_class(node: Element, name: str) -> bool:
    return node.tag == "div" and name in node.classes()


def extract_cards(html: str | None, selectors: dict | None = None) -> list[tuple]:
    """Cards of one page as (position, titulo, link, categoria) tuples.

    A card is a div whose class tokens are exactly the card classes in
    order.  Category: the card's first div with the category-block token,
    then its first div with a token containing the category-tag part.
    Title and link: the first div with the title-block token, its first h2,
    then that h2's first anchor having an href.  Missing steps give None.
    """
    if html is None:
        return []
    sel = {**DEFAULT_SELECTORS, **(selectors or {})}
    wanted = list(sel["card_classes"])
    category_block, tag_part, title_block = sel["category_block"], sel["category_tag_part"], sel["title_block"]
    root = parse_page(html)
    cards = []
    for node in root.descendants():
        if node.tag != "div" or node.classes() != wanted:
            continue
        categoria = None
        block = node.find(lambda n: _has_class(n, category_block))
        if block is not None:
            tag = block.find(lambda n: n.tag == "div" and any(tag_part in c for c in n.classes()))
            if tag is not None:
                categoria = tag.text()
        titulo = link = None
        block = node.find(lambda n: _has_class(n, title_block))
        if block is not None:
            h2 = block.find(lambda n: n.tag == "h2")
            if h2 is not None:
                anchor = h2.find(lambda n: n.tag == "a" and "href" in n.attrs)
                if anchor is not None:
                    link = anchor.attrs["href"]
                    titulo = anchor.text()
        cards.append((len(cards), titulo, link, categoria))
    return cards


def recover_cards(html: str, selectors: dict | None = None) -> list[dict]:
    """Cards of a page whose card classes are unknown, found by structure.

    A card is a largest element with exactly one heading (h2).  Each has its
    ``position``, the ``titulo`` and ``link`` of the heading's first anchor with an
    href, and the ``pieces`` of text outside the heading.  Cards without a
    title are left out, but count for the position.  Pages with known cards, or with
    fewer than two headings, give none.
    """
    root = parse_page(html)
    nodes = list(root.descendants())
    wanted = list({**DEFAULT_SELECTORS, **(selectors or {})}["card_classes"])
    if any(n.tag == "div" and n.classes() == wanted for n in nodes):
        return []
    headings = {id(root): 0}
    for node in nodes:
        headings[id(node)] = int(node.tag == "h2")
    for node in reversed(nodes):
        headings[id(node.parent)] += headings[id(node)]
    if headings[id(root)] < 2:
        return []
    found = []
    for position, card in enumerate(n for n in nodes if headings[id(n)] == 1 and headings[id(n.parent)] > 1):
        heading = card if card.tag == "h2" else card.find(lambda n: n.tag == "h2")
        anchor = heading.find(lambda n: n.tag == "a" and "href" in n.attrs)
        if anchor is not None and anchor.text():
            pieces = [] if heading is card else list(_pieces_outside(card, heading))
            found.append({"position": position, "titulo": anchor.text(), "link": anchor.attrs["href"], "pieces": pieces})
    return found


def _pieces_outside(card: Element, heading: Element):
    stack = [card]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            if node.strip():
                yield node.strip()
        elif node is not heading and node.tag not in HIDDEN_TEXT_TAGS:
            stack.extend(reversed(node.children))


def recovered_batches(batches, selectors: dict | None = None):
    """mapInArrow body: ``page_id`` and ``html`` to ``page_id`` and ``cards``, the recovered ones."""
    import pyarrow as pa

    card_type = pa.struct([("position", pa.int32()), ("titulo", pa.string()), ("link", pa.string()), ("pieces", pa.list_(pa.string()))])
    for batch in batches:
        cards = [recover_cards(html, selectors) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(cards, pa.list_(card_type))], names=["page_id", "cards"])


def cards_batches(batches, selectors: dict | None = None):
    """mapInArrow body: page batches -> the same columns without ``html``,
    plus ``cards``, the list of the page's cards."""
    import pyarrow as pa

    card_type = pa.struct([
        ("position", pa.int32()), ("titulo", pa.string()), ("link", pa.string()), ("categoria", pa.string()),
    ])
    for batch in batches:
        names = [n for n in batch.schema.names if n != "html"]
        cards = [
            [{"position": p, "titulo": t, "link": l, "categoria": c} for p, t, l, c in extract_cards(html, selectors)]
            for html in batch.column("html").to_pylist()
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in names] + [pa.array(cards, pa.list_(card_type))],
            names=names + ["cards"],
        )
