"""Main text of web pages through wrappers inferred from pages of the same host and layout.

A wrapper is a regular expression without unions over the mark-up of pages: elements in order, some of
them optional (``?``), some repeated (``+``), with text slots (``#``) between them. It starts as one
page and is aligned with further pages in turn: elements that only some pages have become optional,
equal neighbours are folded into a repetition, and a slot remembers whether its text varies.

Slots that hold the article are then told from those of menus, adverts and the like: by the names
of the elements around them, and, where a page names no article, by which text varies: the lowest
element around all of it is the article, with the headings and closing lines that all pages share.
A host may have several layouts, told apart by the outer elements that hold text; each has a wrapper.

A page that names its article is read there. Others are read from their wrapper's place if the
wrapper fits: all text around that place must be what the wrapper has there. Else nothing is known
to be beside the article, and all text stays but for elements named as such.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from itertools import chain, islice, takewhile

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.texts import map_batches, read_table
from clickcredit.session import new_run_dir

PAGES_PER_LAYOUT = 10
#: Elements below the body that tell layouts apart; those further inside may differ.
LAYOUT_DEPTH = 2
#: Of elements nested further, only those that hold an article or stand beside one are told apart.
DEEPEST = 100

MAIN = {"article", "main"}
OUTSIDE = set("nav header footer aside form menu dialog button select textarea iframe svg head".split())
#: Classes and ids of an element beside the article. Names of several words count if all of them are
#: such words or only say where it stands or what shape it has: site-footer does, has-sidebar doesn't.
OUTSIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header"
    " menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
PLACE_WORDS = set("site main top bottom left right global primary secondary reader user box bar list links buttons widget area".split())
#: Elements whose class never puts them beside the article.
ALWAYS_INSIDE = set("html body article main p h1 h2 h3 h4 h5 h6".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph, beside those that close it.
_ENDS_PARAGRAPH = set("p div article section nav aside header footer ul ol dl table form h1 h2 h3 h4 h5 h6 hr pre blockquote main figure".split())
#: Elements that stand in an article, not around it.
PROSE = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table figure".split())
_ENDS_ITSELF = set("li dt dd tr td th option".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template)\b.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<fields>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)>?|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)


def label(name: str, fields: str) -> str:
    """An element's name, with the words of its class or id that put it beside the article."""
    found = set()
    for value in _NAMES.findall(fields) if name not in ALWAYS_INSIDE else ():
        for each in value.strip("\"'").lower().split():
            words = set(re.findall(r"[^\W\d_]+", each))
            if words <= OUTSIDE_WORDS | PLACE_WORDS:
                found |= words & OUTSIDE_WORDS
    return ".".join([name, *sorted(found)])


class OpenElements:
    """The elements around a place in a page."""

    def __init__(self) -> None:
        self.labels: list[str] = []
        self.count: Counter[str] = Counter()
        #: Places of the elements below ``DEEPEST`` that matter, one of each label.
        self.deep: list[int] = []

    def path(self) -> tuple[str, ...]:
        return (*self.labels[:DEEPEST], *[self.labels[at] for at in self.deep])

    def open(self, element: str) -> None:
        matters = element in MAIN or is_outside((element,))
        if len(self.labels) >= DEEPEST and matters and all(self.labels[at] != element for at in self.deep):
            self.deep.append(len(self.labels))
        self.labels.append(element)
        self.count[element.partition(".")[0]] += 1

    def close(self, name: str) -> None:
        """Close the innermost element of this name with all inside it."""
        found = not self.count[name]
        while not found:
            closed = self.labels.pop().partition(".")[0]
            self.count[closed] -= 1
            found = closed == name
        while self.deep and self.deep[-1] >= len(self.labels):
            self.deep.pop()

    def innermost(self) -> str:
        return self.labels[-1].partition(".")[0] if self.labels else ""


def read_tokens(html: str) -> Iterator[tuple[tuple[str, ...], str | None]]:
    """(path of open elements, text) in page order; text is None between blocks."""
    around = OpenElements()
    for token in _TOKEN.finditer(html):
        if token["text"]:
            yield around.path(), token["text"]
        elif token["name"]:
            name = token["name"].lower()
            if token["end"]:
                around.close(name)
            elif name in _ENDS_PARAGRAPH:
                around.close("p")
            elif name in _ENDS_ITSELF and around.innermost() == name:
                around.close(name)
            yield around.path(), " " * (name == "br") if name in INLINE else None
            if not token["end"] and name not in VOID:
                around.open(label(name, token["fields"]))


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=7).digest())


@dataclass
class Slot:
    """An element of a wrapper, found on ``pages`` pages. ``texts`` holds digests of its own text on
    each page, up to two kinds."""

    name: str
    children: list[Slot] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    texts: set[int] = field(default_factory=set)
    pages: int = 1

    def expression(self) -> str:
        inside = ("#" if self.texts else "") + "".join(child.expression() for child in self.children)
        return f"<{self.name}>{inside}</{self.name}>" if not (self.optional or self.repeated) else f"(<{self.name}>{inside}</{self.name}>){'+' * self.repeated}{'?' * self.optional}"


def merge(one: Slot, other: Slot, same_page: bool = False) -> Slot:
    """Align two elements of the same name; what only one of them has becomes optional.

    Neighbours on the same page have one text together, so that a menu with many entries doesn't
    count as varying.
    """
    children: list[Slot] = []
    names = [child.name for child in one.children], [child.name for child in other.children]
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            children += [merge(*pair, same_page) for pair in zip(one.children[a:b], other.children[c:d])]
        else:
            for child in (*one.children[a:b], *other.children[c:d]):
                child.optional = True
                children.append(child)
    texts, pages = one.texts | other.texts, one.pages + other.pages
    if same_page:
        texts, pages = {digest(f"{one.texts}{other.texts}")} if texts else texts, 1
    return Slot(one.name, fold(children, same_page), one.optional or other.optional, one.repeated or other.repeated, set(sorted(texts)[:2]), pages)


def fold(children: list[Slot], same_page: bool = False) -> list[Slot]:
    """Merge equal neighbours into repeated elements."""
    folded: list[Slot] = []
    for child in children:
        if folded and folded[-1].name == child.name:
            child = merge(folded.pop(), child, same_page)
            child.repeated = True
        folded.append(child)
    return folded


def tree(html: str) -> Slot:
    """A page as a wrapper of its own."""
    root = Slot("page")
    last: tuple[str, ...] = ()
    nodes = [root]
    for path, text in read_tokens(html):
        same = next((at for at, (a, b) in enumerate(zip(path, last)) if a != b), min(len(path), len(last)))
        del nodes[same + 1 :]
        for name in path[same:]:
            nodes[-1].children.append(Slot(name))
            nodes.append(nodes[-1].children[-1])
        last = path
        if text and text.strip():
            nodes[-1].texts = {digest(f"{nodes[-1].texts}{text.strip()}")}

    def folded(slot: Slot) -> Slot:
        slot.children = fold([folded(child) for child in slot.children], same_page=True)
        return slot

    return folded(root)


def infer(pages: list[str]) -> Slot:
    """The wrapper of some pages."""
    wrapper = tree(pages[0])
    for page in pages[1:]:
        wrapper = merge(wrapper, tree(page))
    return wrapper


def is_outside(path: tuple[str, ...]) -> bool:
    return any("." in name or name in OUTSIDE for name in path)


def varies(slot: Slot) -> bool:
    """Whether an element holds text that differs between pages, or that only one page has."""
    if is_outside((slot.name,)):
        return False
    return len(slot.texts) > 1 or (bool(slot.texts) and slot.pages == 1) or any(map(varies, slot.children))


def main_path(wrapper: Slot) -> list[str]:
    """The element that holds the article: the lowest around all varying text."""
    path, slot = [], wrapper
    while slot.name not in MAIN and not varies(replace(slot, children=[])):
        varying = [child for child in slot.children if varies(child)]
        if len(varying) != 1 or varying[0].repeated or varying[0].name in INLINE | PROSE:
            break
        slot = varying[0]
        path.append(slot.name)
    return path


def text_around(slot: Slot, region: list[str], path: str = "") -> set[tuple[str, int]]:
    """(path, digest) of all text outside ``region``, without elements named as beside the article."""
    if is_outside((slot.name,)):
        return set()
    found = {(path, text) for text in slot.texts}
    for child in slot.children:
        if region[:1] != [child.name]:
            found |= text_around(child, [], f"{path}/{child.name}")
        elif region[1:]:
            found |= text_around(child, region[1:], f"{path}/{child.name}")
    return found


def layout_of(html: str) -> int:
    """A digest of the outer elements that hold text, the same for pages that are built alike."""
    outer = set()
    for path in {path for path, text in read_tokens(html) if text and text.strip()}:
        if not is_outside(path):
            around = takewhile(lambda name: name not in INLINE | PROSE, (name for name in path if name not in ("html", "body")))
            outer.add("/".join(islice(around, LAYOUT_DEPTH)))
    return digest(" ".join(sorted(outer)))


def read_blocks(html: str, holds: Callable[[tuple[str, ...]], bool]) -> str:
    """Text whose path ``holds`` accepts, without elements beside the article, a block per line."""
    blocks, block = [], []
    for path, text in chain(read_tokens(html), [((), None)]):
        if text is None:
            if words := unescape("".join(block)).split():
                blocks.append(" ".join(words))
            block = []
        elif holds(path) and not is_outside(path):
            block.append(text)
    return "\n".join(blocks)


def main_text(html: str, region: list[str], around: set[tuple[str, int]]) -> str:
    """The article's text: where the page names one, else in its layout's region if the page has
    only the text ``around`` it that its wrapper has, else anywhere."""
    text = read_blocks(html, lambda path: not MAIN.isdisjoint(path))
    if not text and region and text_around(tree(html), region) <= around:
        text = read_blocks(html, lambda path: list(path[: len(region)]) == region)
    if text or any(f"<{name}" in html.lower() for name in MAIN):
        return text
    return read_blocks(html, lambda path: True)


def host_of(url: Column) -> Column:
    """The host of a url in lower case, or an empty string."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def with_layout(pages: DataFrame) -> DataFrame:
    """page_id, url and html of ``pages`` with their host and layout."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = pa.array((layout_of(html.as_py() or "") for html in batch.column("html")), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, layouts], [*batch.schema.names, "layout"])

    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of(F.col("url")).alias("host"))
    return map_batches(own, describe, "page_id long, url string, html string, host string, layout long")


def infer_wrappers(pages: DataFrame, pages_per_layout: int = PAGES_PER_LAYOUT) -> DataFrame:
    """One row per host and layout: the wrapper as an expression, and as JSON the path to its
    article and the text around that.

    A wrapper is fitted on at most ``pages_per_layout`` pages, chosen by a hash of their id. Spark
    drops the others before the shuffle, so that a layout may hold any share of the pages.
    """
    order = Window.partitionBy("host", "layout").orderBy(F.xxhash64("page_id"), "page_id")
    few = (
        with_layout(pages.where(F.length("html") > 0))
        .select("host", "layout", "page_id", "html")
        .withColumn("number", F.row_number().over(order))
        .where(F.col("number") <= pages_per_layout)
    )

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer(group.sort_values("number")["html"].tolist())
        region = main_path(wrapper)
        found = json.dumps([region, sorted(text_around(wrapper, region)) if region else []])
        return group[["host", "layout"]].head(1).assign(wrapper=wrapper.expression(), region=found)

    return few.groupBy("host", "layout").applyInPandas(fit, "host string, layout long, wrapper string, region string")


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html); empty if there is none.

    A null html is an empty page. Pages without a url count as one host. Repeated rows are answered
    as often as they occur; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, found in zip(batch.column("html"), batch.column("region").to_pylist()):
                region, around = json.loads(found or "[[], []]")
                texts.append(main_text(html.as_py() or "", region, set(map(tuple, around))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    # Stored, the wrappers have a known size: Spark sends them to the pages where they are few enough.
    folder = new_run_dir(pages.sparkSession, "wrappers")
    wrappers.select("host", "layout", "region").write.parquet(f"{folder}/regions")
    regions = pages.sparkSession.read.parquet(f"{folder}/regions")
    joined = with_layout(pages).join(regions, ["host", "layout"], "left")
    return map_batches(joined.select("page_id", "url", "html", "region"), extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, infer_wrappers(pages))
