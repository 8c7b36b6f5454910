"""Main text of web pages: boosted trees judge DOM nodes, and a tree decoder makes them agree.

Each block element is described by its tag, the words of its class, id and
role, its depth, the text and link density of its subtree and its place among
its siblings.  Gradient-boosted trees, fitted to generated pages whose parts
are known, give the chance that it belongs to the article.  One node cannot
overrule its parents alone: a dropped element drops all that it holds, and of
all such labellings the most likely one is taken.

Text of kept elements is decoded, white space within a block becomes one blank,
and blocks are joined by an empty line.  Null, empty and text-free pages give
an empty text; unclosed or unknown tags do no harm.  Repeated rows are each
extracted.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtone.sources.tables import read_table

TAGS = ["article", "main", "section", "div", "nav", "header", "footer", "aside", "form", "ul", "ol", "li", "p",
        "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "tr", "td", "th", "dl", "dt", "dd",
        "figure", "figcaption", "address", "fieldset", "details", "summary", "body", "hr", "center"]
_BLOCKS = {tag: i for i, tag in enumerate(TAGS)}
_VOID = {"br", "img", "hr", "input", "meta", "link", "source", "wbr", "area", "base", "col", "embed", "track"}
#: Elements whose content is never text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "select", "button", "textarea", "object"}
_ENDS_ITSELF = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
#: Words in class, id and role that tell what an element is for.
ARTICLE_WORDS = ["article", "content", "entry", "main", "post", "story", "text", "body"]
OTHER_WORDS = ["ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments", "consent", "cookie", "discussion",
               "footer", "form", "header", "login", "menu", "modal", "nav", "navigation", "newsletter", "notice", "pager",
               "popup", "promo", "recommended", "related", "replies", "reply", "search", "share", "sidebar", "signup",
               "social", "sponsor", "sponsored", "subscribe", "tags", "toolbar", "widget"]

_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")


class Node:
    __slots__ = ("tag", "parent", "attributes", "depth", "children", "own", "text", "links", "tags", "place")

    def __init__(self, tag: str, parent: int, attributes: str, depth: int):
        self.tag, self.parent, self.attributes, self.depth = tag, parent, attributes, depth
        self.children, self.own, self.text, self.links, self.tags, self.place = [], 0, 0, 0, 1, 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """Block elements in page order, and texts (element, block, text); a new block starts at each block tag."""
    nodes, texts = [Node("body", -1, "", 0)], []
    stack = [("body", 0)]  # open elements, and the block element each is in
    at, block, links = 0, 0, 0

    def put(text: str) -> None:
        node = stack[-1][1]
        texts.append((node, block, text))
        size = len(text.strip())
        nodes[node].own += size
        nodes[node].links += size * (links > 0)

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            put(page[at:found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag in _HIDDEN and not closing:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            at = end.end() if end else at if tag == "head" else len(page)
        elif tag == "br":
            put(" ")
        elif closing:
            if any(tag == name for name, _ in stack[1:]):
                while stack[-1][0] != tag:
                    links -= stack.pop()[0] == "a"
                stack.pop()
                links -= tag == "a"
            block += tag in _BLOCKS
        elif tag not in _VOID and tag not in ("html", "body"):
            if tag in _BLOCKS:
                block += 1
                ends = _ENDS_ITSELF.get(tag, set()) | {"p"}
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in ends:
                        links -= sum(name == "a" for name, _ in stack[i:])
                        del stack[i:]
                        break
                    if stack[i][0] in _BLOCKS:
                        break
                parent = stack[-1][1]
                nodes.append(Node(tag, parent, attributes, nodes[parent].depth + 1))
                nodes[-1].place = len(nodes[parent].children)
                nodes[parent].children.append(len(nodes) - 1)
                stack.append((tag, len(nodes) - 1))
            else:
                nodes[stack[-1][1]].tags += 1
                stack.append((tag, stack[-1][1]))
                links += tag == "a"
        elif tag == "hr":
            block += 1
    if at < len(page):
        put(page[at:])
    for node in reversed(nodes):
        node.text += node.own
        if node.parent >= 0:
            up = nodes[node.parent]
            up.text, up.links, up.tags = up.text + node.text, up.links + node.links, up.tags + node.tags
    return nodes, texts


def features(nodes: list[Node]) -> list[list[float]]:
    rows, total = [], max(1, nodes[0].text)
    alike = Counter((node.parent, node.tag) for node in nodes)  # siblings with the same tag
    inside = [(0.0, 0.0)] * len(nodes)  # signs of an article and of anything else in the element and around it
    for i, node in enumerate(nodes):
        words = set(_WORD.findall(" ".join(_NAMES.findall(node.attributes)).lower())) if node.attributes else ()
        up = nodes[node.parent] if node.parent >= 0 else node
        good, bad = float(sum(w in words for w in ARTICLE_WORDS)), float(sum(w in words for w in OTHER_WORDS))
        around = inside[max(0, node.parent)]
        inside[i] = (around[0] + good + (node.tag in ("article", "main")),
                     around[1] + bad + (node.tag in ("nav", "header", "footer", "aside", "form")))
        rows.append([*(float(node.tag == tag) for tag in TAGS[:13]), float(node.tag[0] == "h" and node.tag[1:].isdigit()),
                     good, bad, *inside[i],
                     node.depth, node.text / node.tags, node.links / max(1, node.text), node.text / total,
                     np.log1p(node.text), np.log1p(node.own), len(up.children), node.place / max(1, len(up.children)),
                     alike[node.parent, node.tag]])
    return rows


def decode(nodes: list[Node], chance: np.ndarray) -> list[bool]:
    """The most likely set of kept nodes in which every kept node's parent is kept."""
    keep, drop = np.log(chance), np.log1p(-chance)
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        keep[up] += max(keep[i], drop[i])
        drop[up] += drop[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and bool(keep[i] >= drop[i])
    return kept


def page_text(nodes: list[Node], texts: list[tuple[int, int, str]], kept: list[bool]) -> str:
    """The kept text, block by block; text outside all elements is kept only if no element is."""
    loose = not any(kept[1:])
    blocks: dict[int, list[str]] = {}
    for node, block, text in texts:
        if kept[node] and (node or loose):
            blocks.setdefault(block, []).append(text)
    cleaned = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(text for text in cleaned if text)


def sample_page(rng: random.Random) -> str:
    """A generated page; ``data-main`` marks the elements of its article."""
    words = lambda low, high: " ".join("x" * rng.randint(1, 9) for _ in range(rng.randint(low, high)))
    main = lambda tag, inner, more="": f"<{tag} data-main{more}>{inner}</{tag}>"

    def article() -> str:
        parts = [main("h1", words(2, 12))] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 2, 4, 8, 20])):
            kind = rng.random()
            parts.append(main("p", words(1, 120) + f" <a href=x>{words(1, 3)}</a>" * (kind < 0.2)) if kind < 0.75
                         else main("h2", words(1, 8)) if kind < 0.83
                         else main("ul", "".join(main("li", words(1, 20)) for _ in range(rng.randint(2, 6)))) if kind < 0.9
                         else main("blockquote", main("p", words(5, 50))) if kind < 0.95 else main("pre", words(5, 40)))
        inner = "".join(parts)
        if rng.random() < 0.3:
            inner = main("div", inner, f' class="{rng.choice(ARTICLE_WORDS)}"')
        return main(*rng.choice([("article", inner), ("main", inner), ("section", inner, ' class="post"'), ("article", inner),
                                 ("div", inner, f' class="{rng.choice(ARTICLE_WORDS)}"'), ("div", inner, ' id="content"')]))

    def other() -> str:
        name = rng.choice(OTHER_WORDS)
        links = "<ul>" + "".join(f"<li><a href=x>{words(1, 3)}</a></li>" for _ in range(rng.randint(2, 12))) + "</ul>"
        prose = words(1, 60) if rng.random() < 0.5 else "".join(f"<p>{words(1, 50)}</p>" for _ in range(rng.randint(1, 6)))
        tag = rng.choice(["nav", "header", "footer", "aside", "form"])
        return rng.choice([f"<{tag}>{rng.choice([links, prose])}</{tag}>", f'<div class="{name}">{rng.choice([links, prose])}</div>',
                           f'<section id="{name}">{prose}</section>', f'<div class="{name}-box"><div>{prose}</div></div>'])

    body = [other() for _ in range(rng.randint(0, 4))] + [article()] + [other() for _ in range(rng.randint(0, 4))]
    inside = "".join(body)
    return f"<div class=page data-main>{inside}</div>" if rng.random() < 0.3 else inside


def train(spark: SparkSession, pages: int = 400, trees: int = 12) -> list[list[np.ndarray]]:
    """Fit boosted trees to ``pages`` generated pages; each tree is (feature, threshold, left, right, value) arrays."""
    rng, rows = random.Random(7), []
    for _ in range(pages):
        nodes, _texts = parse(sample_page(rng))
        rows += [(float("data-main" in n.attributes), Vectors.dense(f)) for n, f in zip(nodes[1:], features(nodes)[1:])]
    model = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.3, seed=7).fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1))
    exported = []
    for tree, weight in zip(model.trees, model.treeWeights):
        table, todo = [], [tree._call_java("rootNode")]
        while len(table) < len(todo):
            node = todo[len(table)]
            if node.subtreeDepth():
                todo += [node.leftChild(), node.rightChild()]
                table.append((node.split().featureIndex(), node.split().threshold(), len(todo) - 2, len(todo) - 1, 0.0))
            else:
                table.append((0, np.inf, len(table), len(table), weight * node.prediction()))
        exported.append([np.array(column) for column in zip(*table)])
    return exported


def chances(trees: list[list[np.ndarray]], rows: np.ndarray) -> np.ndarray:
    """The chance of each row of features to be part of the article."""
    total = np.zeros(len(rows))
    for feature, threshold, left, right, value in trees:
        at = np.zeros(len(rows), int)
        for _ in range(5):
            at = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], right[at])
        total += value[at]
    return np.clip(1 / (1 + np.exp(-2 * total)), 1e-6, 1 - 1e-6)


def extract_main_text(pages: DataFrame, trees: list[list[np.ndarray]]) -> DataFrame:
    """(page_id, url, text) of every page, from its ``html``."""
    held = pages.sparkSession.sparkContext.broadcast(trees)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                parsed = [parse(page.as_py() or "") for page in part["html"]]
                cuts = np.cumsum([0, *(len(nodes) for nodes, _ in parsed)])
                chance = chances(held.value, np.array([row for nodes, _ in parsed for row in features(nodes)]))
                texts = [page_text(nodes, found, decode(nodes, chance[a:b]))
                         for (nodes, found), a, b in zip(parsed, cuts, cuts[1:])]
                yield pa.RecordBatch.from_pydict({"page_id": part["page_id"], "url": part["url"], "text": texts})

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(scan, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table."""
    texts = extract_main_text(read_table(spark, base_dir, "pages"), train(spark))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
