"""Main text of web pages, with boilerplate found by a style tree per site.

The pages of a host are merged into one tree of elements. An element matters if
what it holds differs from page to page: its presentation (the elements inside)
or its content (the text). Both are measured by their entropy over the site's
different pages. A branch in which nothing matters is a template and is removed
from every page that has it. Elements that look alike side by side, such as the
paragraphs of a story, are besides merged by what they say, so that a repeated one is a
branch of its own. What a page itself marks as furniture (menus,
headers, footers, forms, adverts and the like) matters on no site.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.batches import map_texts, slices
from faultline.llm.storage import stored

LEAST_PAGES = 8
"""Different pages a site needs before its elements can be judged."""
LEAST_SHARE = 0.2
"""Share of a site's pages an element must be on to be a template. This also bounds
the templates of a site by a few times the elements of one page."""
LEAST_IMPORTANCE = 0.3
"""Entropy, as a share of the greatest possible, below which an element does not matter."""

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
                    r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
# A tag that the end of the page cuts off. Any other < is text.
_OPEN_TAG = re.compile(r"<[a-zA-Z/!?][^<]*\Z")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start ends an open one of the same kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
_FURNITURE = set("head nav footer aside form button select dialog menu iframe object".split())
_FURNITURE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer "
                       "header menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social "
                       "sponsor sponsored subscribe widget".split())
# Words that only say where a named element stands or what holds it.
_PLACES = set("area bar block bottom box container desktop global inner left list main mobile outer page panel primary right secondary "
              "section site slot sticky top unit wrap wrapper".split())
# Elements that hold the story itself, whatever they are called.
_NEVER_FURNITURE = set("html body main article".split())


@dataclass
class Element:
    """An open element: its number on the page, its path from the root, and whether it is
    page furniture."""

    tag: str
    number: int
    path: int
    furniture: bool
    article: bool
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """Text between two block boundaries, and the numbers and paths of the elements around it."""

    text: str
    elements: tuple[int, ...]
    paths: tuple[int, ...]
    furniture: bool
    article: bool


def parse(page: str) -> tuple[list[Block], dict[int, str]]:
    """Text blocks of a page in order, and the presentation of each element path
    (the elements found directly inside). Markup may be broken in any way."""
    root = Element("", 0, 0, False, False)
    stack, blocks, text = [root], [], []
    shapes: dict[int, list[str]] = {}

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append(Block(words, tuple(e.number for e in stack[1:]), tuple(e.path for e in stack[1:]), stack[-1].furniture, stack[-1].article))

    at = 0
    for token in _TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag in ("br", "img", "wbr"):
                text.append(" ")
            continue
        flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth:
                del stack[depth:]
        else:
            _close_before(stack, tag)
            above = stack[-1]
            written = [w for m in _NAMES.finditer(token[4]) for w in (m[1] or m[2] or m[3] or "").lower().split()]
            names = {part for w in written for part in re.split(r"[^a-z]+", w) if part}
            label = ".".join([tag, *sorted(names)])
            path = xxhash.xxh64_intdigest(label, above.path) >> 1
            shapes.setdefault(above.path, []).append(label)
            shapes.setdefault(path, [])
            article = above.article or tag in ("article", "main")
            furniture = above.furniture or tag in _FURNITURE or (tag == "header" and not article) or (
                tag not in _NEVER_FURNITURE and any(map(_names_furniture, written)))
            if tag not in _VOID and not token[4].endswith("/"):
                stack.append(Element(tag, token.start() + 1, path, furniture, article))
    text.append(_OPEN_TAG.sub("", page[at:]))
    flush()
    return blocks, {path: " ".join(inside) for path, inside in shapes.items()}


def _names_furniture(name: str) -> bool:
    """Whether a class, id or role is a furniture word as a whole, such as "site-header";
    "social-housing" is not."""
    parts = {part for part in re.split(r"[^a-z]+", name) if part}
    return bool(parts & _FURNITURE_NAMES) and parts <= _FURNITURE_NAMES | _PLACES


def _close_before(stack: list[Element], tag: str) -> None:
    """Close what a new element ends without an end tag: a paragraph, or a sibling."""
    ended = _SIBLINGS.get(tag, set())
    while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in ended):
        stack.pop()


def worded_nodes(blocks: list[Block]) -> tuple[dict[int, int], set[int]]:
    """For the number of each element outside furniture, a hash of its path and text; and
    the hashes of those that have an alike element beside them."""
    texts: dict[int, list[str]] = {}
    paths: dict[int, int] = {}
    beside: dict[tuple[int, int], set[int]] = {}
    for b in blocks:
        if not b.furniture:
            paths.update(zip(b.elements, b.paths))
            for above, element in zip((0, *b.elements), b.elements):
                texts.setdefault(element, []).append(b.text)
                beside.setdefault((above, paths[element]), set()).add(element)
    nodes = {e: xxhash.xxh64_intdigest("\n".join(t).encode("utf-8", "surrogatepass"), paths[e]) >> 1 for e, t in texts.items()}
    return nodes, {nodes[e] for alike in beside.values() if len(alike) > 1 for e in alike}


def main_blocks(blocks: list[Block], templates: set[int]) -> list[str]:
    """Texts of the blocks outside furniture and `templates`. Where a page marks its
    article, only text inside it counts."""
    marked = any(b.article and not b.furniture for b in blocks)
    nodes = worded_nodes(blocks)[0] if templates else {}
    return [b.text for b in blocks if not b.furniture and b.article >= marked
            and templates.isdisjoint(b.paths) and templates.isdisjoint(map(nodes.get, b.elements))]


def site_elements(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The elements of every page outside furniture: `host`, `page` (hash of the whole
    page), `path` and `above` (the element around it), with hashes of its `style` and
    of its `content`. An element with alike ones beside it is there once more, with a path
    that stands for its text and thus with one style and content."""
    source = pages.select(host_of(url).alias("host"), F.col(page).alias("html")).where("html is not null")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                rows = []
                for host, value in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    blocks, shapes = parse(value)
                    own = xxhash.xxh64_intdigest(value.encode("utf-8", "surrogatepass")) >> 1
                    inside: dict[int, list[str]] = {}
                    above: dict[int, int] = {}
                    for b in blocks:
                        if not b.furniture:
                            above.update(zip(b.paths, (0, *b.paths)))
                            for path in set(b.paths):
                                inside.setdefault(path, []).append(b.text)
                    rows += [(host, own, path, above[path], xxhash.xxh64_intdigest(shapes[path]) >> 1,
                              xxhash.xxh64_intdigest("\n".join(texts).encode("utf-8", "surrogatepass")) >> 1)
                             for path, texts in inside.items()]
                    rows += [(host, own, node, 0, 0, 0) for node in worded_nodes(blocks)[1]]
                if rows:
                    host, *numbers = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
                                                     ["host", "page", "path", "above", "style", "content"])

    return source.mapInArrow(read, "host string, page long, path long, above long, style long, content long").distinct()


def host_of(url: str):
    """Host of a URL column, in lower case; text without one is a host of its own name."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def find_templates(elements: DataFrame) -> DataFrame:
    """Branches that do not matter: `host` and the `path` of each. `elements` is a result
    of `site_elements`.

    An element's content hash covers all the text beneath it, so an element with a low
    content entropy has no branch that matters for its text.
    """
    sites = elements.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))

    def entropy(kind: str) -> DataFrame:
        counts = elements.groupBy("host", "path", kind).agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n")
        return counts.groupBy("host", "path").agg(total.alias("on"), ((F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(F.greatest(total, F.lit(2)))).alias(kind))

    measured = entropy("content").join(entropy("style").drop("on"), ["host", "path"]).join(sites, "host")
    importance = F.greatest("content", "style")
    return measured.where((F.col("pages") >= LEAST_PAGES) & (F.col("on") >= F.greatest(F.lit(LEAST_PAGES), LEAST_SHARE * F.col("pages")))
                          & (importance < LEAST_IMPORTANCE)).select("host", "path")


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """`pages` with `text`, the main text: one line per block, white space folded.

    A null or empty page, and one without main text, get an empty text. A null URL
    belongs to the site of all pages without a host. The columns `text` and
    `_templates` are replaced.
    """
    templates = stored(find_templates(site_elements(pages, url, page)).groupBy("host").agg(
        F.collect_list("path").alias("_templates")))
    joined = pages.drop("_templates", "text").withColumn("_host", host_of(url)).join(
        templates.withColumnRenamed("host", "_host"), "_host", "left").drop("_host")

    def start():
        def apply(values, removed):
            return [["\n".join(main_blocks(parse(v)[0], set(r or ()))) if v else "" for v, r in zip(values, removed)]]

        return apply

    return map_texts(joined, page, "text string", start, beside=("_templates",)).drop("_templates")
