"""Main text of web pages, by wrapper induction over the pages of a host.

Pages of one host share a template. Their block trees are aligned with that of
a reference page by simple tree matching: what is the same nearly everywhere
belongs to the template, and the slots that vary hold content. Of these, blocks
inside elements that are never part of an article, such as menus, adverts or
comments, are left out by the element's name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areapanel.llm.batches import sliced, stored

#: Elements whose start and end interrupt a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav noscript ol option p pre script section "
    "select style summary table tbody td template textarea tfoot th thead title tr ul".split()
)
#: Elements that a new one of the listed kinds closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option"}, "head": {"body"}}
#: Elements that hold no article text.
ASIDE_TAGS = frozenset(
    "aside button dialog footer form head iframe menu nav noscript option script select style template textarea title".split()
)
#: Whole names in the class, id or role of such elements.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disclaimer footer hidden login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot ad-wrapper comment-list comments-area cookie-banner cookie-consent cookie-notice main-nav "
    "main-navigation nav-menu newsletter-signup page-footer post-comments related-articles related-posts share-buttons "
    "site-footer site-navigation social-links social-share widget-area".split()
)
#: Elements around the article, whose names tell about the page and not about their own text.
FRAMES = frozenset("html body main article".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that come in runs, such as paragraphs and table rows; with the text around them, a run is one slot of the page.
REPEATED = frozenset("text blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre tr".split())
MIN_PAGES = 5
CONSTANT_SHARE = 0.9
COPY_SHARE = 0.9


@dataclass
class Node:
    """An element with its blocks, or a block of text, whose label is ``text``."""

    label: str
    aside: bool = False
    text: str = ""
    key: int = 0
    children: list[Node] = field(default_factory=list)


class _Blocks(HTMLParser):
    """Builds the tree of block elements; text inside other elements belongs to the block around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("")]
        self.line: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            path = "/".join(n.label for n in self.open)
            key = xxhash.xxh64_intdigest(f"{path}\n{text}".encode("utf-8", "surrogatepass")) - (1 << 63)
            self.open[-1].children.append(Node("text", self.open[-1].aside, text, key))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.line.append(" ")
        names = set(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split())
        named_aside = tag not in FRAMES and not names.isdisjoint(ASIDE_NAMES)
        if tag not in BLOCKS and (tag in VOID or not named_aside):
            return
        self.end_line()
        if self.open[-1].label == "p" and tag in BLOCKS:
            self.open.pop()
        if tag in CLOSED_BY.get(self.open[-1].label, ()):
            self.open.pop()
        if tag in VOID:
            return
        node = Node(tag, self.open[-1].aside or tag in ASIDE_TAGS or named_aside)
        self.open[-1].children.append(node)
        self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].label == tag), 0)
        if at:
            self.end_line()
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        self.line.append(data)


def parse(html: str) -> Node:
    """Tree of the page's blocks; any string gives one."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.open[0]


def texts(node: Node) -> Iterator[Node]:
    """Text blocks in page order."""
    waiting = [node]
    while waiting:
        node = waiting.pop()
        if node.label == "text":
            yield node
        waiting.extend(reversed(node.children))


def outline(node: Node) -> Iterator[tuple[int, str, int]]:
    """Depth, label and key of each node in page order, without what is left out anyway.

    Neighbouring repeated elements become one ``slot`` that holds their texts.
    """
    waiting = [(0, node)]
    while waiting:
        depth, node = waiting.pop()
        yield depth, node.label, node.key
        below: list[Node] = []
        for child in node.children:
            if child.aside:
                continue
            if child.label in REPEATED and node.label != "slot":
                if not below or below[-1].label != "slot":
                    below.append(Node("slot"))
                below[-1].children.extend(t for t in texts(child) if not t.aside)
            else:
                below.append(child)
        waiting.extend((depth + 1, c) for c in reversed(below))


def from_outline(depths: list[int], labels: list[str], keys: list[int]) -> Node:
    """The tree that an outline describes."""
    path: list[Node] = []
    for depth, label, key in zip(depths, labels, keys):
        node = Node(label, key=key)
        del path[depth:]
        if path:
            path[-1].children.append(node)
        path.append(node)
    return path[0]


def subtree_hashes(root: Node) -> dict[int, int]:
    """A hash of everything below and at each node, by the node's ``id``."""
    order, waiting = [], [root]
    while waiting:
        order.append(node := waiting.pop())
        waiting.extend(node.children)
    found: dict[int, int] = {}
    for node in reversed(order):
        found[id(node)] = hash((node.label, node.key, *(found[id(c)] for c in node.children)))
    return found


def match(left: Node, right: Node) -> tuple[int, list[int]]:
    """Simple tree matching: size of the largest common top-down tree that keeps the order, and the keys of equal texts in it."""
    hashes = subtree_hashes(left) | subtree_hashes(right)
    # Pages may nest deeper than Python calls can, so pairs that wait for their children are kept in a list.
    waiting, found = [_match(left, right, hashes)], None
    while waiting:
        try:
            waiting.append(_match(*waiting[-1].send(found), hashes))
            found = None
        except StopIteration as done:
            waiting.pop()
            found = done.value
    return found


def _match(left: Node, right: Node, hashes: dict[int, int]) -> Generator[tuple[Node, Node], tuple[int, list[int]], tuple[int, list[int]]]:
    """Asks for the match of pairs of children by yielding them."""
    if left.label != right.label:
        return 0, []
    if left.label == "slot":
        equal = {c.key for c in left.children} & {c.key for c in right.children}
        return 1 + len(equal), list(equal)
    # Equal children at the start and end belong together; only those between them are compared with each other.
    ours, theirs = ([hashes[id(c)] for c in node.children] for node in (left, right))
    shorter = min(len(ours), len(theirs))
    start = next((i for i in range(shorter) if ours[i] != theirs[i]), shorter)
    end = next((i for i in range(shorter - start) if ours[-1 - i] != theirs[-1 - i]), shorter - start)
    size, equal = 1, []
    for a, b in [*zip(left.children[:start], right.children), *zip(left.children[len(ours) - end:], right.children[len(theirs) - end:])]:
        found = yield a, b
        size, equal = size + found[0], equal + found[1]
    between = right.children[start:len(theirs) - end]
    above: list[tuple[int, list[int]]] = [(0, [])] * (len(between) + 1)
    for a in left.children[start:len(ours) - end]:
        row = [(0, [])]
        for j, b in enumerate(between):
            found = (yield a, b) if a.label == b.label else (0, [])
            best = above[j + 1] if above[j + 1][0] >= row[j][0] else row[j]
            if found[0] and above[j][0] + found[0] > best[0]:
                best = above[j][0] + found[0], above[j][1] + found[1] if found[1] else above[j][1]
            row.append(best)
        above = row
    return size + above[-1][0], equal + above[-1][1]


def templates(pages: DataFrame) -> DataFrame:
    """Keys of the constant text blocks of each host, from ``host`` and ``html`` of all its pages.

    A block is constant if at least ``CONSTANT_SHARE`` of the pages have it at
    the place that matches the reference page's, one of median size, so that a
    few very short or long pages don't decide. Pages with equal texts count
    once. Copies of the reference would make everything constant and don't
    count: pages that share ``COPY_SHARE`` of all characters with it.
    """

    def outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "html"):
            roots = [parse(h) for h in part.column("html").to_pylist()]
            found = [list(zip(*outline(root))) for root in roots]
            columns = [pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate((pa.int32(), pa.string(), pa.int64()))]
            sizes = [{n.key: len(n.text) for n in texts(root) if not n.aside} for root in roots]
            columns.append(pa.array([[known.get(k, 0) for k in f[2]] for f, known in zip(found, sizes)], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([part.column("host"), *columns], ["host", "depths", "labels", "keys", "sizes"])

    shape = "depths array<int>, labels array<string>, keys array<long>, sizes array<int>"
    outlined = pages.select("host", "html").mapInArrow(outlines, f"host string, {shape}")
    trees = stored(outlined.where(F.exists("keys", lambda k: k != 0)), "outlines")
    tree = F.struct("depths", "labels", "keys", "sizes")
    equal_texts = F.xxhash64(F.array_sort(F.array_distinct("keys")))
    trees = stored(trees.groupBy("host", equal_texts.alias("texts")).agg(F.min_by(tree, F.xxhash64("keys")).alias("tree")), "distinct-outlines")
    size = F.size("tree.keys")
    typical = trees.groupBy("host").agg(F.percentile_approx(size, 0.5).alias("typical"))
    references = trees.join(typical, "host").where(size >= F.col("typical")).groupBy("host").agg(
        F.min_by("tree", F.struct(size, F.col("texts"))).alias("reference")
    )

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            equal: Counter[tuple[str, int]] = Counter()
            for row in batch.to_pylist():
                left, right = row["reference"], row["tree"]
                _, same = match(*(from_outline(t["depths"], t["labels"], t["keys"]) for t in (left, right)))
                sizes = dict(zip(left["keys"], left["sizes"]))
                whole = max(sum(sizes.values()), sum(dict(zip(right["keys"], right["sizes"])).values()))
                if sum(sizes[k] for k in set(same)) < COPY_SHARE * whole:
                    equal.update((row["host"], key) for key in {0, *same})
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in equal], pa.string()), pa.array([k for _, k in equal], pa.int64()), pa.array(equal.values(), pa.int64())],
                ["host", "key", "n"],
            )

    votes = trees.join(references, "host").mapInArrow(align, "host string, key long, n long").groupBy("host", "key").agg(F.sum("n").alias("n"))
    by_host = votes.groupBy("host").agg(
        F.max(F.when(F.col("key") == 0, F.col("n"))).alias("pages"), F.collect_list(F.struct("key", "n")).alias("found")
    )
    constant = F.filter("found", lambda f: (f["key"] != 0) & (f["n"] >= CONSTANT_SHARE * F.col("pages")))
    return by_host.where(F.col("pages") >= MIN_PAGES).select("host", constant["key"].alias("constant")).where(F.size("constant") > 0)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the article of each page, to ``pages`` or its columns ``keep``.

    Blocks are joined by an empty line; white space inside a block becomes one
    space, and character references are decoded. A page that is null, empty or
    has no article gives an empty text. Pages without a host in ``url`` are
    judged by their elements alone, and so are hosts with fewer than
    ``MIN_PAGES`` different pages besides the one they are compared with: what
    so few pages share may as well be an article in several versions. Site
    names and notices in plain elements stay in their texts. A column named
    ``text`` is replaced.
    """
    kept = [c for c in (pages.columns if keep is None else keep) if c != "text"]
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(F.struct(*kept).alias("own"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    known = stored(templates(rows.where("host != '' and html != ''")), "templates")
    schema = T.StructType([*pages.select(*kept).schema, T.StructField("text", T.StringType())])

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "html"):
            found = []
            for body, constant in zip(part.column("html").to_pylist(), part.column("constant").to_pylist()):
                constant = set(constant or ())
                found.append("\n\n".join(n.text for n in texts(parse(body)) if not n.aside and n.key not in constant))
            yield pa.RecordBatch.from_arrays([*part.column("own").flatten(), pa.array(found, pa.string())], schema.names)

    # The templates are broadcast if their stored size allows it; else both sides are shuffled by host.
    return rows.join(known, "host", "left").select("own", "html", "constant").mapInArrow(extract, schema)
