"""Main text of web pages, by comparing the pages of one host.

Every page's tree of elements is aligned with that of one page of its host.  A line that
stays the same in a place of most pages is the host's template; what varies is content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.session import ensure_checkpoint_dir
from wayfarer.sources.tables import read_table

# Elements that never hold article text.
CHROME_TAGS = frozenset(
    "head script style noscript template nav footer aside button select textarea menu dialog "
    "svg iframe object canvas audio video".split()
)
# Words in a class or id that hint at menus, adverts, notices and reader comments.
CHROME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related respond share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Names of elements that hold an article; beside one, a hint within a longer name does not count.
ARTICLE_NAMES = frozenset("article post story entry content main entry-content post-content article-body".split())
# Elements inside a line of text; all others start a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element whose start ends an open one of the same kind before it.
_CELLS = {"td", "th", "p"}
_TERMS = {"dt", "dd", "p"}
_ENDS = {
    "li": {"li", "p"},
    "dt": _TERMS,
    "dd": _TERMS,
    "tr": {"tr", *_CELLS},
    "td": _CELLS,
    "th": _CELLS,
    "option": {"option"},
}
_CLOSED_BY_BLOCK = {"p"}
_WORD = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"[0-9]+")

# A line is template when at least this many different pages, and this share of the
# different pages that have its place, hold it there.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.5
# Kinds of children told apart within one element; further kinds count as one.
CHILD_KINDS = 64
# A host with more pages than one in LARGE_SHARE of all is read in parts of about
# HOST_PART_PAGES pages; there are fewer than LARGE_SHARE such hosts.
LARGE_SHARE = 1000
HOST_PART_PAGES = 5000
# Alignments of trees up to this many characters are remembered; others are worked out anew.
LONG_TREE = 20_000

# The elements of a page that hold text, each with its parent's position and its name.
Tree = tuple[tuple[int, str], ...]


@lru_cache(maxsize=10_000)
def hints_at_chrome(names: str) -> bool:
    """Whether the class and id of an element hint at a menu, an advert or the like."""
    tokens = set(names.split())
    if not CHROME_WORDS.isdisjoint(tokens):
        return True
    return ARTICLE_NAMES.isdisjoint(tokens) and not CHROME_WORDS.isdisjoint(_WORD.findall(names))


class _Page(HTMLParser):
    """Reads a page into its elements and its blocks of text, in page order.

    Elements know their parent only, so memory grows with the page and not with
    its depth.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # By element: tag, name, parent, within chrome, within an article, hinted at as chrome.
        self.tags, self.names, self.parents = [""], [""], [0]
        self.chrome, self.article, self.hinted = [False], [False], [False]
        self.open, self.opened = [0], Counter()
        self.parts: list[tuple[int, str]] = []
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []

    def end_block(self) -> None:
        if self.parts:
            self.blocks.append((self.open[-1], self.parts))
            self.parts = []

    def close_last(self) -> str:
        tag = self.tags[self.open.pop()]
        self.opened[tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        names = " ".join(value for key, value in attrs if key in ("class", "id") and value).lower() if attrs else ""
        names = " ".join(names.split())
        hinted = tag == "form" or bool(names) and tag not in ("html", "body", "article", "main") and hints_at_chrome(names)
        if tag in INLINE_TAGS:
            if tag == "br":
                self.parts.append((self.open[-1], " "))
            if not hinted or tag in VOID_TAGS:
                return
        else:
            self.end_block()
            if tag in VOID_TAGS:
                return
            ended = _ENDS.get(tag, _CLOSED_BY_BLOCK)
            while self.tags[self.open[-1]] in ended:
                self.close_last()
        parent = self.open[-1]
        self.open.append(len(self.tags))
        self.opened[tag] += 1
        self.tags.append(tag)
        self.names.append(f"{tag} {_DIGITS.sub('', names)}" if names else tag)
        self.parents.append(parent)
        self.article.append(self.article[parent] or tag in ("article", "main"))
        self.chrome.append(self.chrome[parent] or tag in CHROME_TAGS or (tag == "header" and not self.article[parent]))
        self.hinted.append(hinted)

    def handle_endtag(self, tag):
        if tag not in INLINE_TAGS or (self.opened[tag] and self.tags[self.open[-1]] != tag):
            self.end_block()
        if self.opened[tag]:
            while self.close_last() != tag:
                pass

    def handle_data(self, data):
        if not self.chrome[self.open[-1]]:
            self.parts.append((self.open[-1], data))

    def left_out(self) -> list[bool]:
        """By element, whether a hint leaves it out.

        Hints are weak: an element with more than half of the page's text stays when
        it is a form or holds the page's title or main part.
        """
        chars, titled = [0] * len(self.tags), [tag in ("h1", "main") for tag in self.tags]
        for _, parts in self.blocks:
            for element, data in parts:
                chars[element] += len(data)
        for element in range(len(self.tags) - 1, 0, -1):
            chars[self.parents[element]] += chars[element]
            titled[self.parents[element]] |= titled[element]
        out = [False] * len(self.tags)
        for element in range(1, len(self.tags)):
            most = 2 * chars[element] > chars[0] and (titled[element] or self.tags[element] == "form")
            out[element] = out[self.parents[element]] or (self.hinted[element] and not most)
        return out


def read_page(html: str | None) -> tuple[Tree, list[int], list[str]]:
    """The tree of a page, and the place in it and the text of every block outside chrome.

    Children of one element with the same name are one node of the tree.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    out = page.left_out() if any(page.hinted) else None
    found = []
    for element, parts in page.blocks:
        text = " ".join("".join(data for part, data in parts if not (out and out[part])).split())
        if text:
            found.append((element, text))
    used = [False] * len(page.tags)
    for element, _ in found:
        while element and not used[element]:
            used[element] = True
            element = page.parents[element]
    tree, nodes, kinds, place = [(0, "")], {}, Counter(), [0] * len(page.tags)
    for element in range(1, len(page.tags)):
        if used[element]:
            parent, name = place[page.parents[element]], page.names[element]
            if (parent, name) not in nodes:
                kinds[parent] += 1
                if kinds[parent] > CHILD_KINDS:
                    name = "*"
            if (parent, name) not in nodes:
                nodes[parent, name] = len(tree)
                tree.append((parent, name))
            place[element] = nodes[parent, name]
    return tuple(tree), [place[element] for element, _ in found], [text for _, text in found]


def _children(tree: Tree) -> list[list[int]]:
    children: list[list[int]] = [[] for _ in tree]
    for node, (parent, _) in enumerate(tree[1:], 1):
        children[parent].append(node)
    return children


def _in_order(left: list[int], right: list[int], weights: dict[tuple[int, int], int]) -> tuple[int, list[tuple[int, int]]]:
    """The heaviest choice of pairs whose order is the same on both sides."""
    if len(weights) < 2:
        return sum(weights.values()), list(weights)
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weights.get((a, b), 0))
    chosen, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            chosen.append((left[i], right[j]))
    return best[-1][-1], chosen


def match_trees(left: Tree, right: Tree) -> dict[int, int]:
    """Simple tree matching: the most nodes that correspond, parents and order kept.

    Nodes correspond when their tags agree; one with the same full name on the
    other side goes with no other.  An agreeing name counts double.
    """
    below_left, below_right = _children(left), _children(right)
    pairs, inner = [(0, 0)], []
    for a, b in pairs:  # grows while it is read: children follow their parents
        names_left, names_right = {left[i][1] for i in below_left[a]}, {right[j][1] for j in below_right[b]}
        found = {}
        for i in below_left[a]:
            for j in below_right[b]:
                name, other = left[i][1], right[j][1]
                alone = name not in names_right and other not in names_left
                if name == other or (alone and name.split(" ", 1)[0] == other.split(" ", 1)[0]):
                    found[i, j] = len(pairs)
                    pairs.append((i, j))
        inner.append(found)
    weights, chosen = [0] * len(pairs), [[]] * len(pairs)
    for k in range(len(pairs) - 1, -1, -1):
        a, b = pairs[k]
        total, chosen[k] = _in_order(below_left[a], below_right[b], {pair: weights[n] for pair, n in inner[k].items()})
        weights[k] = total + 1 + (left[a][1] == right[b][1])
    matched, ready = {}, [0]
    for k in ready:
        matched[pairs[k][0]] = pairs[k][1]
        ready += [inner[k][pair] for pair in chosen[k]]
    return matched


def places(tree: Tree, model: Tree) -> list[int]:
    """A number for the place of each node, the same for nodes that correspond to one of `model`."""

    def below(parent: int, name: str) -> int:
        return xxhash.xxh64_intdigest(name, seed=parent) >> 1

    known = [0]
    for parent, name in model[1:]:
        known.append(below(known[parent], name))
    if tree == model:
        return known
    matched, found = match_trees(tree, model), [0]
    for node, (parent, name) in enumerate(tree[1:], 1):
        found.append(known[matched[node]] if node in matched else below(found[parent], name))
    return found


def pack_tree(tree: Tree) -> str:
    return "\n".join(f"{parent} {name}" for parent, name in tree)


def _places(packed: str, model: str) -> list[int]:
    trees = ([line.split(" ", 1) for line in text.split("\n")] for text in (packed, model))
    return places(*(tuple((int(parent), name) for parent, name in lines) for lines in trees))


_remembered_places = lru_cache(maxsize=1000)(_places)


def places_in(packed: str, model: str) -> list[int]:
    """The places of a packed tree's nodes; pages of a host mostly share a few trees, which are remembered."""
    return (_remembered_places if len(packed) + len(model) < LONG_TREE else _places)(packed, model)


def text_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _outline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages as hashes: their tree, the node and hash of each block, and the hash of the longest."""
    types = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64()]
    for batch in batches:
        rows = []
        for host, part, html in zip(*(batch[name].to_pylist() for name in ("host", "part", "html"))):
            tree, nodes, texts = read_page(html)
            article = text_hash(max(texts, key=len, default=""))
            rows.append((host, part, pack_tree(tree), nodes, [text_hash(text) for text in texts], article))
        yield _batch(rows, ["host", "part", "tree", "nodes", "hashes", "article"], types)


def _locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align outlined pages with their host's model; a line is the hash of its place and text."""
    types = [pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    for batch in batches:
        rows = []
        columns = (batch[name].to_pylist() for name in ("host", "article", "tree", "model", "nodes", "hashes"))
        for host, article, tree, model, nodes, hashes in zip(*columns):
            known = places_in(tree, model)
            found = [known[node] for node in nodes]
            rows.append((host, article, found, [place ^ text for place, text in zip(found, hashes)]))
        yield _batch(rows, ["host", "article", "places", "lines"], types)


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read pages and leave out the lines of their host's template."""
    types = [pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        rows = []
        columns = (batch[name].to_pylist() for name in ("page_id", "url", "html", "model", "template"))
        for page_id, url, html, model, template in zip(*columns):
            tree, nodes, texts = read_page(html)
            if template:
                known, constant = places_in(pack_tree(tree), model), set(template)
                texts = [text for node, text in zip(nodes, texts) if known[node] ^ text_hash(text) not in constant]
            text = "\n\n".join(texts)
            rows.append((page_id, url, text, len(text)))
        yield _batch(rows, ["page_id", "url", "text", "n_chars"], types)


def host_templates(pages: DataFrame, all_parts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The template of every host that has one, for each part: host, part, model, template.

    The most common tree of a host's pages is its model.  Pages count once for the same
    longest block, so copies of one article never make the article look like template.
    As each line is on a good share of the pages that have its place, a template is no
    longer than a few pages.
    """
    outlines = pages.filter("host != ''").select("host", "part", "html").mapInArrow(
        _outline, "host string, part long, tree string, nodes array<int>, hashes array<long>, article long"
    )
    outlines = outlines.checkpoint()
    trees = outlines.groupBy("host", "tree").agg(F.count("*").alias("pages"))
    common = F.max(F.struct("pages", -F.length("tree"), "tree")).alias("common")
    models = all_parts(trees.groupBy("host").agg(common).select("host", F.col("common.tree").alias("model")))
    located = outlines.join(models, ["host", "part"]).select("host", "article", "tree", "model", "nodes", "hashes")
    located = located.mapInArrow(_locate, "host string, article long, places array<long>, lines array<long>")
    lines = located.select("host", "article", F.explode(F.arrays_zip("places", "lines")).alias("line"))
    lines = lines.select("host", "article", F.col("line.places").alias("place"), F.col("line.lines").alias("line"))
    held = lines.groupBy("host", "place", "line").agg(F.count_distinct("article").alias("pages"))
    slots = lines.groupBy("host", "place").agg(F.count_distinct("article").alias("of"))
    constant = held.filter(F.col("pages") >= TEMPLATE_PAGES).join(slots, ["host", "place"])
    constant = constant.filter(F.col("pages") >= TEMPLATE_SHARE * F.col("of"))
    templates = constant.groupBy("host").agg(F.collect_set("line").alias("template"))
    return models.join(all_parts(templates), ["host", "part"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Lines are counted by place over all pages of a host, and one template applies to
    all of them.  Hosts with few different pages, and pages without a host, rely on the
    names of elements alone.  Pages are read twice, as reading them again costs less than
    storing their texts between the two steps.  A host's pages are spread over several
    tasks where it has many.

    References are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line.  A null or empty page has an empty text.
    Repeated rows each give a row.  Unclosed and deeply nested elements are read like others.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    most = max(HOST_PART_PAGES, pages.count() // LARGE_SHARE)
    large = rows.groupBy("host").agg(F.count("*").alias("pages")).filter(F.col("pages") > most)
    large = F.broadcast(large.select("host", F.ceil(F.col("pages") / HOST_PART_PAGES).alias("parts")))
    parts = F.coalesce("parts", F.lit(1).cast("long"))

    def all_parts(hosts: DataFrame) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
        return hosts.join(large, "host", "left").select(*hosts.columns, each)

    dealt = rows.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), parts))
    found = dealt.join(host_templates(dealt, all_parts), ["host", "part"], "left")
    return found.select("page_id", "url", "html", "model", "template").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return main_texts(read_table(spark, root, "pages", ["page_id", "url", "html"]))
