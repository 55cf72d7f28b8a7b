"""Main text of web pages by wrapper induction over pages of one host.

A page becomes a small tree of its block elements, with runs of equal
siblings as one node. The most common tree of a host is its reference; every
page's tree is aligned with it by simple tree matching. A slot of the
reference that holds the same text on all pages is part of the site's
template, one whose text is mostly links is navigation; slots whose text
varies hold content. Elements that are never an article (menus, headers,
footers, asides, forms, adverts, notices, comments) are left out by what they
are, so a page that matches no other is read too.

Slots are judged by counts summed over all pages of a host, so a large host
is never gathered in one task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.scratch import Scratch

MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*+>",
    re.S | re.I,
)
NAMED = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
ENDS_BLOCKLESS = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})
CLOSED_BY_SAME = frozenset({"li", "dt", "dd", "tr", "td", "th", "p"})
NEVER_TEXT = frozenset("nav header footer aside form button menu dialog head".split())
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_NEVER = r"(?:ads?|advert(?:s|isements?|ising)?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|masthead|nav|navbar|navigation|newsletter|notice|popup|promo(?:s|tions?)?|related|replies|reply|share|sharing|sidebar|social|sponsor(?:s|ed)?|subscribe|toolbar|widget)"
_PLACE = r"(?:site|page|top|bottom|left|right|primary|secondary|global|area|bar|block|box|buttons?|container|form|inner|links?|list|posts?|section|slot|unit|wrap|wrapper|\d+)"
#: A whole name that says only what is no article, and where: "site-footer", but not "has-sidebar" or "share-of-votes".
NEVER_NAMED = re.compile(rf"(?:{_PLACE}[_-]+)*{_NEVER}(?:[_-]+(?:{_NEVER}|{_PLACE}))*", re.I)
SPACE = re.compile(r"\s+")
#: A slot is template when so many different pages, and most of the host's, have it with the same text, while other slots vary.
SAME_FROM = 5


class Block:
    """A block element: label, whether its names or anything rule it out as article text, whether it lies in an article element, children, and its own text runs as (order, text, characters in links)."""

    __slots__ = ("label", "named", "never", "article", "children", "texts")

    def __init__(self, label: str, named: bool = False):
        self.label, self.named, self.never, self.article, self.children, self.texts = label, named, False, False, [], []

    @property
    def tag(self) -> str:
        return self.label.split(" ")[0]


def _judge(root: Block) -> None:
    """Set ``never`` and ``article`` of all blocks. Names do not count around the main element, or the article where there is none."""
    found: dict[str, list[list[Block]]] = {"main": [], "article": []}
    todo: list[tuple[Block, tuple]] = [(root, ())]
    while todo:
        block, above = todo.pop()
        if block.tag in found:
            path = []
            while above:
                path.append(above[0])
                above = above[1]
            found[block.tag].append(path)
        else:
            todo.extend((child, (block, above)) for child in reversed(block.children))
    paths = found["main"] or found["article"]
    if paths and all(any(block.named for block in path) for path in paths):
        for block in paths[0]:
            block.named = False
    below = [root]
    while below:
        block = below.pop()
        block.never |= block.named or block.tag in NEVER_TEXT
        block.article |= block.tag in ARTICLE
        for child in block.children:
            child.never, child.article = block.never, block.article
        below.extend(block.children)


def parse(page: str) -> Block:
    """The page's tree of block elements; unclosed and misplaced tags are tolerated."""
    root = Block("")
    stack, at, order, linked, in_link = [root], 0, 0, 0, False
    run: list[str] = []

    def flush() -> None:
        nonlocal order, linked
        text = SPACE.sub(" ", unescape("".join(run))).strip()
        if text:
            stack[-1].texts.append((order, text, min(linked, len(text))))
            order += 1
        run.clear()
        linked = 0

    for match in MARKUP.finditer(page):
        run.append(page[at : match.start()])
        linked += in_link * (match.start() - at)
        at = match.end()
        name = match[3]
        if not name:
            continue
        name = name.lower()
        if name == "br":
            run.append(" ")
        elif name == "a":
            in_link = not match[2]
        elif name in BLOCKS:
            flush()
            if match[2]:
                if any(block.tag == name for block in stack[1:]):
                    while stack.pop().tag != name:
                        pass
            else:
                own = stack[-1].tag
                if own in ENDS_BLOCKLESS or own == name and own in CLOSED_BY_SAME:
                    stack.pop()
                names = [(kind.lower(), a or b or c) for kind, a, b, c in NAMED.findall(match[4])] if match[4] else []
                # Ids differ from page to page, and those of headings are made of their words.
                label = " ".join([name, *(value for kind, value in names if kind != "id")]).strip()
                said = [] if name in ARTICLE or name in ("html", "body") else [v for kind, v in names if kind != "id" or name not in HEADINGS]
                block = Block(label, any(NEVER_NAMED.fullmatch(word) for value in said for word in value.split()))
                stack[-1].children.append(block)
                if name != "hr":
                    stack.append(block)
    run.append(page[at:])
    flush()
    _judge(root)
    return root


def _digest(texts: list[str]) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _content(members: list[list[Block]]) -> int:
    """Digest of all text of a page: equal for copies, whatever their addresses and attributes."""
    return _digest([t[1] for t in sorted(t for node in members for block in node for t in block.texts)])


def shape(root: Block) -> tuple[list[tuple[str, int]], list[list[Block]]]:
    """The tree in preorder as ``(label, nodes of the subtree)`` with equal neighbours merged, and the blocks of each node."""
    labels, sizes, members = [root.label], [1], [[root]]
    open_nodes = [[0, iter(root.children), -1]]  # place, children to come, place of the last child
    while open_nodes:
        at, children, _ = open_nodes[-1]
        child = next(children, None)
        if child is not None:
            open_nodes.append([len(labels), iter(child.children), -1])
            labels.append(child.label)
            sizes.append(1)
            members.append([child])
            continue
        open_nodes.pop()
        sizes[at] = len(labels) - at
        if open_nodes:
            before = open_nodes[-1][2]
            if before >= 0 and at - before == sizes[at] and labels[before:at] == labels[at:] and sizes[before:at] == sizes[at:]:
                for kept, more in zip(members[before:at], members[at:]):
                    kept.extend(more)
                del labels[at:], sizes[at:], members[at:]
            else:
                open_nodes[-1][2] = at
    return list(zip(labels, sizes)), members


class _Tree:
    """Children of each node, and a number for each subtree's form that equal subtrees share."""

    def __init__(self, nodes: list[tuple[str, int]], forms: dict):
        self.nodes, self.children, self.form = nodes, [[] for _ in nodes], [0] * len(nodes)
        for at in range(len(nodes) - 1, -1, -1):
            child, end = at + 1, at + nodes[at][1]
            while child < end:
                self.children[at].append(child)
                child += nodes[child][1]
            self.form[at] = forms.setdefault((nodes[at][0], tuple(self.form[c] for c in self.children[at])), len(forms))


#: Cells of an alignment table that are kept at once; larger ones are halved first.
CELLS = 1 << 21


def _best(weights: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All rows of the alignment table of the form sequences ``a`` and ``b``."""
    rows = np.zeros((len(a) + 1, len(b) + 1), np.int64)
    for i, x in enumerate(a):
        np.maximum.accumulate(np.maximum(rows[i, 1:], rows[i, :-1] + weights[x, b]), out=rows[i + 1, 1:])
    return rows


def _last_row(weights: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + weights[x, b]))
    return row


def _align(weights: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """The pairs of the heaviest order-keeping alignment; long sequences are cut where an optimal one passes (Hirschberg)."""
    pairs, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        if (a1 - a0) * (b1 - b0) > CELLS and a1 - a0 > 1:
            middle = (a0 + a1) // 2
            cut = b0 + int(np.argmax(_last_row(weights, a[a0:middle], b[b0:b1]) + _last_row(weights, a[middle:a1][::-1], b[b0:b1][::-1])[::-1]))
            parts += [(a0, middle, b0, cut), (middle, a1, cut, b1)]
            continue
        rows, i, j = _best(weights, a[a0:a1], b[b0:b1]), a1 - a0, b1 - b0
        while i and j:
            if rows[i, j] == rows[i - 1, j]:
                i -= 1
            elif rows[i, j] == rows[i, j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((a0 + i, b0 + j))
    return pairs


def match_trees(tree: list, other: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the largest order-keeping alignment, as pairs of preorder numbers.

    Equal subtrees match as a whole, and equal children at either end of two
    nodes belong to a largest alignment, so only the rest is aligned, once
    for each pair of forms. Nothing recurses: pages can be nested at any depth.
    """
    forms: dict = {}
    x, y = _Tree(tree, forms), _Tree(other, forms)
    known: dict[tuple[int, int], int] = {}

    def weight(i: int, j: int) -> int | None:
        if x.form[i] == y.form[j]:
            return x.nodes[i][1]
        return 0 if x.nodes[i][0] != y.nodes[j][0] else known.get((x.form[i], y.form[j]))

    def differing(i: int, j: int) -> tuple[list[int], list[int], int, int]:
        """Children without the equal ones at both ends, and how many those are."""
        a, b = x.children[i], y.children[j]
        most, head, tail = min(len(a), len(b)), 0, 0
        while head < most and x.form[a[head]] == y.form[b[head]]:
            head += 1
        while tail < most - head and x.form[a[-1 - tail]] == y.form[b[-1 - tail]]:
            tail += 1
        return a[head : len(a) - tail], b[head : len(b) - tail], head, tail

    def table(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        one_a, at_a = np.unique([x.form[c] for c in a], return_inverse=True)
        one_b, at_b = np.unique([y.form[c] for c in b], return_inverse=True)
        first_a, first_b = dict(zip(at_a[::-1].tolist(), a[::-1])), dict(zip(at_b[::-1].tolist(), b[::-1]))
        return np.array([[weight(first_a[p], first_b[q]) for q in range(len(one_b))] for p in range(len(one_a))], np.int64), at_a, at_b

    todo = [(0, 0)]
    while todo:
        i, j = todo[-1]
        if weight(i, j) is not None:
            todo.pop()
            continue
        a, b, head, tail = differing(i, j)
        one_a, one_b = {x.form[c]: c for c in a}, {y.form[c]: c for c in b}
        inner = [(p, q) for p in one_a.values() for q in one_b.values() if weight(p, q) is None]
        if inner:
            todo += inner
            continue
        ends = x.children[i][:head] + x.children[i][len(x.children[i]) - tail :]
        known[x.form[i], y.form[j]] = 1 + sum(x.nodes[c][1] for c in ends) + (int(_last_row(*table(a, b))[-1]) if a and b else 0)
        todo.pop()

    found, pairs = [], [(0, 0)] if weight(0, 0) else []
    while pairs:
        i, j = pairs.pop()
        if x.form[i] == y.form[j]:
            found += [(i + k, j + k) for k in range(x.nodes[i][1])]
            continue
        found.append((i, j))
        a, b, head, tail = differing(i, j)
        own, others = x.children[i], y.children[j]
        pairs += list(zip(own[:head], others[:head])) + list(zip(own[len(own) - tail :], others[len(others) - tail :]))
        if a and b:
            pairs += [(a[p], b[q]) for p, q in _align(*table(a, b))]
    return weight(0, 0), found


@lru_cache(maxsize=20_000)
def _aligned(tree: str, reference: str) -> dict[int, int]:
    return dict(match_trees(json.loads(tree), json.loads(reference))[1])


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees, contents = [], []
        for page in batch.column("html"):
            tree, members = shape(parse(page.as_py()))
            trees.append(json.dumps(tree))
            contents.append(_content(members))
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(trees, pa.string()), pa.array(contents, pa.int64())], ["host", "tree", "content"])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each slot of the reference holds on each page: digest, characters, and characters in links outside articles. Slot -1 is the page."""
    for batch in batches:
        rows = []
        for host, page, reference in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("reference").to_pylist()):
            tree, members = shape(parse(page.as_py()))
            tree = json.dumps(tree)
            content = _content(members)
            rows.append((host, content, -1, 0, 0, 0))
            for own, slot in _aligned(tree, reference).items():
                texts = [t for block in members[own] if not block.never for t in block.texts]
                if texts:
                    linked = 0 if members[own][0].article else sum(t[2] for t in texts)
                    rows.append((host, content, slot, _digest([t[1] for t in texts]), sum(len(t[1]) for t in texts), linked))
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.string(), *[pa.int64()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "content", "slot", "digest", "chars", "linked"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, reference, template in zip(batch.column("html"), batch.column("reference").to_pylist(), batch.column("template").to_pylist()):
            tree, members = shape(parse(page.as_py()))
            tree = json.dumps(tree)
            aligned = _aligned(tree, reference) if template else {}
            left_out = set(template or ())
            articles = any(block.article and not block.never for node in members for block in node)
            runs = []
            for own, node in enumerate(members):
                if aligned.get(own) in left_out:
                    continue
                runs.extend(t for block in node if not block.never and (not articles or block.article) for t in block.texts)
            texts.append("\n".join(t[1] for t in sorted(runs)))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Blocks are joined by line feeds, white space inside a block is one space.
    A null page and one without article text give an empty text. Pages
    without an address are taken as one host. Repeated rows give equal texts;
    other columns are ignored.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "pages")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    trees = pages.select("host", "html").mapInArrow(_shapes, "host string, tree string, content long")
    trees = trees.groupBy("host", "tree").agg(F.approx_count_distinct("content").alias("count"))
    references = scratch.save(trees.groupBy("host").agg(F.max(F.struct("count", "tree"))["tree"].alias("reference")), "references")
    slots = pages.join(references, "host").select("host", "html", "reference").mapInArrow(_slots, "host string, content long, slot long, digest long, chars long, linked long").distinct()
    slots = slots.groupBy("host", "slot").agg(F.count("*").alias("pages"), F.min("digest").alias("low"), F.max("digest").alias("high"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    of_host = Window.partitionBy("host")  # a host has as many rows as its reference has slots
    slots = slots.withColumn("varies", F.max(F.col("low") != F.col("high")).over(of_host)).withColumn("all", F.max("pages").over(of_host))
    common = (F.col("pages") >= SAME_FROM) & (2 * F.col("pages") > F.col("all"))
    fixed = common & F.col("varies") & (F.col("low") == F.col("high")) & (F.col("slot") >= 0) | (F.col("linked") > 0.6 * F.col("chars"))
    template = slots.where(fixed).groupBy("host").agg(F.collect_set("slot").alias("template"))
    wrappers = scratch.save(references.join(template, "host", "left"), "wrappers")
    texts = pages.join(wrappers, "host").select("page_id", "url", "html", "reference", "template").mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(spark.read.parquet(f"{source_dir}/pages.parquet").select(F.col("page_id").cast("long").alias("page_id"), "url", "html"))
