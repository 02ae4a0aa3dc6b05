"""Main text of web pages: boosted trees over page nodes, decoded along the page tree.

Every block of a page gets features: how dense its text is and how much of it lies in links, what
its tag and its class and id words say, how deep it sits, and how it compares with its siblings. A
gradient-boosted classifier gives the odds that a block is article text. Odds alone could choose a
menu inside an article or an article inside a sidebar, so a choice is made for whole subtrees from
the bottom up: a subtree is taken, left out, or settled by its children, whichever explains the odds
of all its blocks best.

The classifier is trained on page layouts that this module composes with known article parts.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Composed pages that the classifier is trained on.
TRAIN_PAGES = 800

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style template noscript head iframe svg object".split())
BLOCKS = set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Tags that end an open paragraph.
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "dt", "dd", "li"}
# Tags that end an open tag of their own kind within the nearest of the given parents.
CLOSED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
GOOD_WORDS = "article content main post entry story body text blog page news".split()
BAD_WORDS = (
    "ad ads advert advertisement banner promo sponsor sponsored nav menu breadcrumb footer header masthead sidebar side"
    " aside widget comment comments reply replies disqus cookie consent notice alert popup modal overlay newsletter"
    " subscribe signup login search form share social related recommended tags meta copyright legal"
).split()
BAD_TAGS = set("nav footer aside form menu dialog header button select".split())


class Node:
    """An element of a page with the text pieces and elements inside it."""

    __slots__ = ("tag", "words", "parent", "inside")

    def __init__(self, tag: str, words: list[str], parent: Node | None):
        self.tag, self.words, self.parent = tag, words, parent
        self.inside: list[Node | str] = []


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Node("html", [], None)
        # How many elements of each tag are open, so that a stray end tag costs no search.
        self.open: Counter[str] = Counter()

    def _leave(self, node: Node) -> None:
        """Close ``node`` and everything open inside it."""
        while self.here is not node.parent:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent

    def _close(self, tags: set[str], within: set[str]) -> None:
        node = self.here
        while node is not None and node.tag not in within:
            if node.tag in tags and node.parent is not None:
                self._leave(node)
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            # Both stand for the page itself; a body also ends a head left open.
            if tag == "body":
                self.here = self.root
                self.open.clear()
            return
        if tag in BLOCKS:
            self._close({"head"}, BLOCKS)
        if tag in ENDS_PARAGRAPH:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in CLOSED_BY_NEXT:
            self._close(*CLOSED_BY_NEXT[tag])
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "aria-label"))
        spaced = re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named)
        node = Node(tag, re.findall(r"[a-z]+", spaced.lower()), self.here)
        self.here.inside.append(node)
        if tag not in VOID:
            self.here = node
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS and self.here.parent is not None:
            self._leave(self.here)

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            return
        node = self.here
        while node is not None and node.tag != tag:
            # An inline end tag does not reach out of its block.
            if node.tag in BLOCKS and tag not in BLOCKS and tag not in HIDDEN:
                return
            node = node.parent
        if node is not None and node.parent is not None:
            self._leave(node)

    def handle_data(self, data: str) -> None:
        self.here.inside.append(data)


def parse_page(html: str) -> Node:
    """The element tree of a page, however broken its markup is."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree.root


class Block:
    """A block element with the text that lies directly in it, its place and its measures."""

    __slots__ = ("node", "up", "down", "depth", "pieces", "own", "linked", "chars", "links", "tags", "odds", "place")

    def __init__(self, node: Node, up: Block | None):
        self.node, self.up, self.down = node, up, []
        self.place = len(up.down) if up else 0
        self.depth = up.depth + 1 if up else 0
        self.pieces: list[tuple[int, str]] = []
        self.own = self.linked = self.chars = self.links = self.tags = 0
        self.odds = 0.0


def page_blocks(root: Node) -> list[Block]:
    """Blocks of a page in page order, parents first. Text between two blocks is a piece of its own."""
    top = Block(root, None)
    blocks, order = [top], 0
    # Elements still to visit, kept here so that deep pages need no deep calls.
    todo: list[tuple[Node | str | None, Block, bool]] = [(x, top, False) for x in reversed(root.inside)]
    running: dict[Block, list[str]] = {}

    def flush(block: Block) -> None:
        nonlocal order
        text = " ".join("".join(running.pop(block, [])).split())
        if text:
            block.pieces.append((order, text))
            block.own += len(text)
            order += 1

    while todo:
        item, block, linked = todo.pop()
        if item is None:
            flush(block)
        elif isinstance(item, str):
            running.setdefault(block, []).append(item)
            if linked:
                block.linked += len(" ".join(item.split()))
        elif item.tag in HIDDEN:
            continue
        elif item.tag in BLOCKS:
            flush(block)
            inner = Block(item, block)
            block.down.append(inner)
            blocks.append(inner)
            todo.append((None, inner, linked))
            todo += [(x, inner, linked) for x in reversed(item.inside)]
        else:
            block.tags += 1
            if item.tag == "br":
                running.setdefault(block, []).append(" ")
            todo += [(x, block, linked or item.tag == "a") for x in reversed(item.inside)]
    flush(top)
    for block in reversed(blocks):
        block.chars += block.own
        block.links += block.linked
        if block.up:
            block.up.chars += block.chars
            block.up.links += block.links
            block.up.tags += block.tags + 1
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Features of every block (blocks x features)."""
    good, bad = set(GOOD_WORDS), set(BAD_WORDS)
    inherited: dict[Block, tuple[int, int, int, int]] = {}
    total = max(blocks[0].chars, 1)
    rows = []
    for block in blocks:
        node, up = block.node, block.up
        g, b = len(good.intersection(node.words)), len(bad.intersection(node.words))
        ug, ub, ut, ua = inherited[up] if up else (0, 0, 0, 0)
        inherited[block] = (ug + g, ub + b, ut + (node.tag in BAD_TAGS), ua + (node.tag in ("article", "main")))
        siblings = len(up.down) if up else 1
        rows.append(
            [
                math.log1p(block.chars),
                math.log1p(block.own),
                block.links / max(block.chars, 1),
                block.chars / (block.tags + 1),
                block.chars / total,
                block.chars / max(up.chars, 1) if up else 1.0,
                min(block.depth, 30),
                min(siblings, 200),
                block.place / siblings,
                len(block.down),
                node.tag == "p",
                node.tag in HEADINGS,
                node.tag in ("li", "dd", "dt"),
                *inherited[block],
            ]
        )
    return np.array(rows, float)


def decode(blocks: list[Block], split_cost: float = 8.0) -> list[str]:
    """Texts of the chosen blocks in page order.

    A subtree is taken whole, left out whole, or split among its children and its own text. Every
    split costs a little, so a choice changes inside a subtree only where the odds there say so. A wrapper
    around one block is passed through for nothing.
    """
    taken: dict[Block, float] = {}
    best: dict[Block, float] = {}
    choice: dict[Block, str] = {}
    for block in reversed(blocks):
        own = block.odds * math.log1p(block.own)
        taken[block] = own + sum(taken[x] for x in block.down)
        parts = len(block.down) + (block.own > 0)
        mixed = max(own, 0.0) + sum(best[x] for x in block.down) - (split_cost if parts > 1 else 0.0)
        options = {"take": taken[block], "leave": 0.0, "split": mixed}
        choice[block] = max(options, key=options.get)
        best[block] = options[choice[block]]
    pieces: list[tuple[int, str]] = []
    fate: dict[Block, str] = {}
    for block in blocks:
        above = fate[block.up] if block.up else "split"
        fate[block] = above if above != "split" else choice[block]
        if fate[block] == "take" or (fate[block] == "split" and block.odds > 0):
            pieces += block.pieces
    return [text for _, text in sorted(pieces)]


# -- composed training pages ---------------------------------------------------------------------


def _prose(rng: random.Random, low: int, high: int) -> str:
    letters = "etaoinshrdlucmfwypvbgk"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + "."


def compose_page(rng: random.Random) -> str:
    """An invented page whose article parts carry the attribute ``data-keep``."""
    text = lambda low, high: _prose(rng, low, high)
    links = lambda n: "".join(f'<li><a href="/x">{text(1, 3)}</a></li>' for _ in range(n))

    def noise() -> str:
        kind = rng.choice(["ad", "menu", "side", "notice", "form", "comments", "related", "share"])
        name = {
            "ad": ["ad", "advert", "banner", "promo", "sponsored"],
            "menu": ["menu", "nav", "breadcrumb"],
            "side": ["sidebar", "widget", "side"],
            "notice": ["cookie-notice", "consent", "alert", "newsletter"],
            "form": ["search", "signup", "subscribe"],
            "comments": ["comments", "comment-list", "replies"],
            "related": ["related", "recommended"],
            "share": ["share", "social", "tags"],
        }[kind]
        named = f' {rng.choice(["class", "id"])}="{rng.choice(name)}"'
        if kind in ("menu", "related", "share"):
            return f"<{(t := rng.choice(['nav', 'div', 'ul']))}{named}>{links(rng.randint(2, 9))}</{t}>"
        if kind == "form":
            return f"<form{named}><label>{text(1, 4)}</label><p>{text(2, 12)}</p><button>{text(1, 2)}</button></form>"
        if kind == "comments":
            said = "".join(f'<div class="comment"><p>{text(4, 60)}</p></div>' for _ in range(rng.randint(1, 6)))
            return f"<{(t := rng.choice(['section', 'div']))}{named}><h3>{text(1, 3)}</h3>{said}</{t}>"
        tag = "aside" if kind == "side" and rng.random() < 0.6 else "div"
        inner = text(3, 40) if rng.random() < 0.5 else f"<h4>{text(1, 3)}</h4><p>{text(3, 40)}</p>"
        return f"<{tag}{named}>{inner}</{tag}>"

    def article() -> str:
        # Running text stands in paragraphs on most pages, else directly in the container, cut by line breaks.
        bare = rng.random() < 0.3
        parts = [f"<{(t := rng.choice(['h1', 'h1', 'h2']))} data-keep>{text(1, 12)}</{t}>"] if rng.random() < 0.75 else []
        if bare:
            parts += [text(5, 150) + rng.choice(["<br>", "<br><br>", " <b>and</b> "]) for _ in range(rng.randint(1, 8))]
        for _ in range(rng.randint(0, 2) if bare else rng.choice([1, rng.randint(1, 12)])):
            kind = rng.random()
            if kind < 0.75:
                parts.append(f"<p data-keep>{text(1, 120)}</p>")
            elif kind < 0.82:
                parts.append(f"<h2 data-keep>{text(1, 8)}</h2>")
            elif kind < 0.88:
                items = "".join(f"<li data-keep>{text(2, 20)}</li>" for _ in range(rng.randint(2, 6)))
                parts.append(f"<ul>{items}</ul>")
            elif kind < 0.92:
                parts.append(f"<blockquote data-keep>{text(5, 40)}</blockquote>")
            else:
                parts.append(noise())
        tag, named = rng.choice(
            [("article", ""), ("main", ""), ("div", ' class="content"'), ("div", ' id="main"'), ("div", ""), ("section", "")]
            + [("div", ' class="post-body"'), ("div", ' class="entry"'), ("article", ' class="story"')]
        )
        return f"<{tag}{named}{' data-keep' if bare else ''}>{''.join(parts)}</{tag}>"

    head = f"<{(t := rng.choice(['header', 'div']))} class='{rng.choice(['header', 'masthead', 'top'])}'>{text(1, 8)}</{t}>"
    foot = f"<{(t := rng.choice(['footer', 'div']))} class='footer'>&copy; {text(2, 25)}</{t}>"
    before = "".join(noise() for _ in range(rng.randint(0, 3)))
    after = "".join(noise() for _ in range(rng.randint(0, 4)))
    page = (head if rng.random() < 0.6 else "") + before + article() + after + (foot if rng.random() < 0.8 else "")
    depth = rng.choice([0, 0, 1, 2, 4])
    return f"<html><body>{'<div>' * depth}{page}{'</div>' * depth}</body></html>"


def _kept(node: Node) -> bool:
    return "datakeep" in node.words


def train_trees(spark: SparkSession, pages: int = TRAIN_PAGES, seed: int = 0) -> list[tuple[float, dict]]:
    """Boosted trees, each a weight and its nodes, from composed pages."""

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                html = compose_page(random.Random(f"{seed}-{number}"))
                blocks = page_blocks(parse_page(html.replace(" data-keep", ' role="datakeep"')))
                kept = [float(_kept(b.node)) for b in blocks]
                with_text = [i for i, b in enumerate(blocks) if b.own]
                rows = block_features(blocks)[with_text]
                yield pa.record_batch(
                    [pa.array(rows.tolist(), pa.list_(pa.float64())), pa.array([kept[i] for i in with_text])],
                    names=["features", "label"],
                )

    rows = spark.range(0, pages, numPartitions=4).mapInArrow(featured, "features array<double>, label double")
    data = rows.select(array_to_vector("features").alias("features"), "label").persist()
    model = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=seed).fit(data)
    data.unpersist()
    return [(w, _nodes(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees, strict=True)]


def _nodes(node) -> dict:
    """A decision tree as nested dictionaries."""
    if node.subtreeDepth() == 0:
        return {"value": node.prediction()}
    split = node.split()
    return {
        "feature": split.featureIndex(),
        "threshold": split.threshold(),
        "left": _nodes(node.leftChild()),
        "right": _nodes(node.rightChild()),
    }


def tree_odds(trees: list[tuple[float, dict]], rows: np.ndarray) -> np.ndarray:
    """Log odds of every row under boosted trees."""

    def walk(node: dict, at: np.ndarray, out: np.ndarray) -> None:
        if "value" in node:
            out[at] = node["value"]
            return
        left = rows[at, node["feature"]] <= node["threshold"]
        walk(node["left"], at[left], out)
        walk(node["right"], at[~left], out)

    odds = np.zeros(len(rows))
    for weight, tree in trees:
        part = np.zeros(len(rows))
        walk(tree, np.arange(len(rows)), part)
        odds += weight * part
    return 2 * odds


def extract_text(html: str | None, trees: list[tuple[float, dict]]) -> str:
    """The article text of one page, a line per block; empty if there is none."""
    if not html:
        return ""
    blocks = page_blocks(parse_page(html))
    for block, odds in zip(blocks, tree_odds(trees, block_features(blocks)), strict=True):
        block.odds = float(odds)
    return "\n".join(decode(blocks))


def main_text(html: Column, trees: list[tuple[float, dict]]) -> Column:
    """The article text of a column of pages.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by line breaks. A null or empty page, or one without an article, gives an
    empty text. Markup of any depth and length is read whole.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([extract_text(p.as_py(), trees) for p in pages], pa.string())

    return extract(html.cast("string"))


def extract_pages(pages: DataFrame, html_col: str = "html", **training: int) -> DataFrame:
    """``pages`` with their article in the new column ``text``, by freshly trained trees."""
    return pages.withColumn("text", main_text(F.col(html_col), train_trees(pages.sparkSession, **training)))
