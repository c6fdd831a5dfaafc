"""Main-text extraction from web pages by wrapper induction.

Pages of one host come from one template.  Their DOM trees are aligned by
simple tree matching: texts that stay the same at one place are template, slots
whose text varies are content.  A host's wrapper is the list of its template's
texts; every page of the host is read without them, and all else is kept.

Some parts of a page vary and are no article either: menus, footers, forms,
adverts, reader comments and the like.  They are told by their element or by
its class, id or role, and left out before the alignment.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

SAMPLE_PAGES = 16
MIN_PAGES = 3
TEMPLATE_SHARE = 0.8
WRAPPERS = "host string, template array<long>"

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style title textarea noscript iframe template xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
NEVER_CONTENT = frozenset(
    "head nav header footer aside form button select option dialog menu svg math object canvas audio video map".split()
) | RAW
# Words that mark an element as no part of an article, if its class, id or role says nothing else.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo related search "
    "share sidebar social sponsored subscribe".split()
)
COMMENT_WORDS = frozenset(("comment", "comments"))
# Words that say how such an element looks or where it stands, not what it is about.
NEUTRAL_WORDS = frozenset(
    "area articles bar block body bottom box button buttons column container content footer form global header icons inner item "
    "items left link links list main outer page panel post posts primary reader right secondary section site slot text thread top "
    "unit user widget wrap wrapper".split()
)
# An open element of the key's kind ends when one of its set starts.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "option": {"option"},
}
LISTS = frozenset("ul ol dl table body article main section div".split())


class Node:
    """One element: what it is, where it stands and whether it can hold an article's text."""

    __slots__ = ("tag", "parent", "noise", "place", "inside")

    def __init__(self, tag: str, parent: Node | None, noise: bool, label: str = ""):
        self.tag, self.parent, self.noise = tag, parent, noise
        self.inside = tag in ("article", "main") or bool(parent and parent.inside)
        # The place names the labels from the root down to here, whatever the depth, in eight bytes.
        self.place = parent.place if parent else 0
        if parent and not noise and tag not in INLINE:
            self.place = short_digest(self.place, label)


def short_digest(place: int, text: str) -> int:
    start = place.to_bytes(8, "little", signed=True)
    return int.from_bytes(blake2b(start + text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def is_noise(tag: str, names: str) -> bool:
    """Whether an element is no part of an article, by its tag or by one of its class, id and role names."""
    if tag in NEVER_CONTENT:
        return True
    if tag in ("html", "body", "main"):
        return False
    marks = COMMENT_WORDS if tag == "article" else NOISE_WORDS
    for name in names.split():
        words = {w.lower() for w in _WORDS.findall(name) if len(w) > 1}
        if not marks.isdisjoint(words) and words <= NOISE_WORDS | NEUTRAL_WORDS:
            return True
    return False


def parse(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """The elements and the text blocks outside noise elements, both in page order; the first element is the root."""
    root = here = Node("", None, False)
    nodes = [root]
    blocks: list[tuple[Node, str]] = []
    buffer: list[str] = []
    owner = root

    def flush() -> None:
        text = " ".join("".join(buffer).split())
        buffer.clear()
        if text:
            blocks.append((owner, text))

    at, end = 0, len(html)
    while at < end:
        found = _TAG.search(html, at)
        stop = found.start() if found else end
        if stop > at and not here.noise:
            if not buffer:
                owner = here
                while owner.tag in INLINE and owner.parent:
                    owner = owner.parent
            piece = html[at:stop]
            buffer.append(unescape(piece) if "&" in piece else piece)
        if not found:
            break
        at = found.end()
        name = found[2] or found[5]
        if not name:
            continue
        tag = name.lower()
        if tag not in INLINE:
            flush()
        elif tag in ("br", "img"):
            buffer.append(" " if buffer else "")
        if found[1] or found[4]:
            node = here
            while node.parent and node.tag != tag:
                node = node.parent
            if node.parent:
                here = node.parent
            continue
        if tag not in INLINE:  # a paragraph ends where the next block starts
            node = here
            while node.parent and node.tag in INLINE:
                node = node.parent
            if node.tag == "p":
                here = node.parent
            node = here
            while node.parent and node.tag not in LISTS:
                if tag in CLOSED_BY.get(node.tag, ()):
                    here = node.parent
                    break
                node = node.parent
        if tag in VOID:
            continue
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        attributes = found[3] or found[6] or ""
        names = " ".join(next(filter(None, m.groups()), "") for m in _NAMES.finditer(attributes)) if "=" in attributes else ""
        label = " ".join([tag, *sorted({w.lower() for w in _WORDS.findall(names)})]) if names else tag
        here = Node(tag, here, here.noise or is_noise(tag, names), label)
        if not here.noise and tag not in INLINE:
            nodes.append(here)
    flush()
    return nodes, blocks


class Tree:
    """A page for matching: like siblings are folded into one list, so every place occurs once."""

    def __init__(self, html: str):
        nodes, blocks = parse(html)
        self.children: dict[int, dict[int, None]] = {node.place: {} for node in nodes}
        for node in nodes[1:]:
            self.children[node.parent.place][node.place] = None
        self.texts: dict[int, dict[str, None]] = defaultdict(dict)
        for node, text in blocks:
            self.texts[node.place][text] = None


def heaviest_in_order(positions: list[int], weights: list[int]) -> tuple[int, list[int]]:
    """The heaviest choice of items whose positions rise: its weight and its items."""
    if all(a < b for a, b in pairwise(positions)):
        return sum(weights), list(range(len(positions)))
    best, before = weights.copy(), [-1] * len(weights)
    for i, place in enumerate(positions):
        for j in range(i):
            if positions[j] < place and best[j] + weights[i] > best[i]:
                best[i], before[i] = best[j] + weights[i], j
    at = best.index(max(best))
    total, chosen = best[at], []
    while at >= 0:
        chosen.append(at)
        at = before[at]
    return total, chosen


def matched_places(a: Tree, b: Tree) -> set[int]:
    """Simple tree matching: the places in the largest alignment that keeps parents and the order of siblings.

    A node's alignment needs those of its children, so nodes are taken from the
    last to the first, which needs no recursion however deep a page is.
    """
    size: dict[int, int] = {}
    kept: dict[int, list[int]] = {}
    for place in reversed(a.children):
        if place in b.children:
            order = {child: k for k, child in enumerate(b.children[place])}
            common = [child for child in a.children[place] if child in order]
            total, chosen = heaviest_in_order([order[c] for c in common], [size[c] for c in common])
            size[place], kept[place] = total + 1, [common[k] for k in chosen]
    found, waiting = set(), [0]
    while waiting:
        place = waiting.pop()
        found.add(place)
        waiting += kept[place]
    return found


def template_texts(pages: list[str]) -> list[int]:
    """Digests of the template's texts: those that nearly all pages of a host have at one place.

    Each page is aligned with the first.  Fewer than MIN_PAGES pages show no
    template, nor do pages that agree in most of their text: these are copies
    of one article, not articles in one template.
    """
    if len(pages) < MIN_PAGES:
        return []
    first, *others = map(Tree, pages)
    votes: Counter[tuple[int, str]] = Counter()
    for other in others:
        for place in matched_places(first, other):
            votes.update((place, text) for text in first.texts.get(place, {}) if text in other.texts.get(place, {}))
    constant = {slot for slot, n in votes.items() if n >= TEMPLATE_SHARE * len(others)}
    same = len(pages) * sum(len(text) for _, text in constant)
    total = sum(len(text) for tree in (first, *others) for texts in tree.texts.values() for text in texts)
    return sorted(short_digest(*slot) for slot in constant) if 2 * same < total else []


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """One row (host, template) per host of ``pages`` (host, html) that shows a template.

    A host is learned from SAMPLE_PAGES different pages at most, picked by
    digest before the shuffle, so a host with any number of pages costs one
    task no more than these.
    """
    digest = F.xxhash64("html")
    slot = F.pmod(digest, F.lit(SAMPLE_PAGES)).alias("slot")
    sample = pages.where(F.col("host").isNotNull() & (F.length("html") > 0)).groupBy("host", slot)
    sample = sample.agg(F.min_by("html", digest).alias("html")).select("host", "slot", "html")

    def learn(group: pa.Table) -> pa.Table:
        template = template_texts(group.sort_by("slot").column("html").to_pylist())
        rows = pa.table({"host": group.column("host").slice(0, 1), "template": pa.array([template], pa.list_(pa.int64()))})
        return rows if template else rows.slice(0, 0)

    return sample.groupBy("host").applyInArrow(learn, WRAPPERS)


def main_text(html: str | None, template: list[int] | None) -> str:
    """The page's blocks that vary between the host's pages, one per line.

    Where a page marks its article or main part, only that part counts, and the
    top headings beside it if the host's template is known.
    """
    _, blocks = parse(html or "")
    if any(node.inside for node, _ in blocks):
        blocks = [(node, text) for node, text in blocks if node.inside or (template and node.tag == "h1")]
    if template:
        fixed = set(template)
        blocks = [(node, text) for node, text in blocks if short_digest(node.place, text) not in fixed]
    return "\n".join(text for _, text in blocks)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (code points).

    Null or textless html gives an empty text; a null or odd url only means
    that the page has no host to learn from.  Every row of ``pages`` gives one
    row, repeated ones too; further columns are ignored.  The wrappers are
    stored first, so that Spark knows their size when it picks the join.
    """
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    stored = new_work_dir(spark, "wrappers")
    induce_wrappers(pages).write.mode("overwrite").parquet(stored)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, t) for h, t in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return (
        pages.join(spark.read.schema(WRAPPERS).parquet(stored), "host", "left")
        .select("page_id", "url", "html", "template")
        .mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
    )


def run_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))
