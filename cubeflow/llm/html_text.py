"""The main text of web pages.

A page becomes a flat list of text blocks. A decision tree, trained on labelled pages of
many layouts, judges each block by its own and its neighbours' word counts and link
densities, and by what kind of element it stands in. Names of classes are one hint among
others: many pages have none that tell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeflow.llm.html_examples import LABELLED_PAGES, made_up_pages
from cubeflow.llm.tables import with_doc

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "head", "title", "select", "option", "button", "textarea"}
#: Elements that frame a page's text.
FRAME = {"nav", "footer", "aside", "form", "menu", "dialog"}
#: Elements that may stand in a page's head; any other one starts its body.
HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
#: Names in class, id and role that mark such frames.
FRAME_WORDS = set(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo recommended related reply replies respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: What such names are combined with. "site-footer" is a footer, but "has-sidebar" is a page with one.
FRAME_PARTS = set(
    """area article bar block body bottom box button buttons container content form google inner left link links list main notice page post posts
    primary right secondary section site slot story text thread top unit user wrapper""".split()
)
#: Names that mean a heading inside an article, not the head of the page.
HEADING_WORDS = {"banner", "header", "masthead"}
#: What a block's own element says about it: 0 for elements that only divide the page.
KINDS = dict.fromkeys(("p", "blockquote", "pre"), 1) | dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), 2) | dict.fromkeys(("li", "td", "th", "dt", "dd", "figcaption", "caption"), 3)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where another one of their kind, or their parent, starts or ends.
CLOSED_BY_NEXT = {"p", "li", "td", "th", "tr", "dt", "dd"}
_WORDS = re.compile(r"[a-z]+")
_UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")


def names_frame(names: str, in_article: bool = False) -> bool:
    """Whether one of the names, divided by white space, is that of a frame as a whole."""
    telling = FRAME_WORDS - HEADING_WORDS if in_article else FRAME_WORDS
    return any((words := set(_WORDS.findall(name))) & telling and words <= FRAME_WORDS | FRAME_PARTS for name in names.lower().split())


class Block(NamedTuple):
    text: str
    words: int
    link_words: int
    #: Inside an element that frames a page's text, and inside one that is named like that.
    frame: bool
    named: bool
    article: bool
    kind: int
    label: bool


class Element(NamedTuple):
    tag: str = ""
    hidden: bool = False
    frame: bool = False
    named: bool = False
    article: bool = False
    label: bool = False


class BlockParser(HTMLParser):
    """Collects the ``blocks`` of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element()]
        #: How many elements of each kind are open, so that a stray end tag need not search them all.
        self.depth: Counter[str] = Counter()
        self.text: list[str] = []
        self.link_words = self.links = 0

    def end_block(self) -> None:
        words = "".join(self.text).split()
        if words:
            inside = self.open[-1]
            links = min(self.link_words, len(words))
            self.blocks.append(Block(" ".join(words), len(words), links, inside.frame, inside.named, inside.article, KINDS.get(inside.tag, 0), inside.label))
        self.text, self.link_words = [], 0

    def close_last(self) -> None:
        self.depth[self.open.pop().tag] -= 1

    def end_head(self) -> None:
        """Pages may leave out the end tag of their head."""
        if self.open[-1].tag == "head":
            self.close_last()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self.end_head()
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            self.text.append(" " * (tag == "br"))
            return
        self.end_block()
        if tag in VOID:
            return
        self.links = 0
        if tag in CLOSED_BY_NEXT and self.open[-1].tag == tag or self.open[-1].tag == "p":
            self.close_last()
        outer, names = self.open[-1], dict(attrs)
        named = names_frame(" ".join(names.get(k) or "" for k in ("class", "id", "role")), outer.article)
        if tag == "main" or tag == "article" and not any(self.depth[t] for t in ("article", "aside", "footer", "nav")):
            # What it stands in was a wrapper of the page; but comments can be articles too.
            frame, named = False, tag == "article" and named
        else:
            frame = outer.frame or tag in FRAME or tag == "header" and not outer.article
            named = outer.named or tag not in ("body", "html", "article") and named
        article = outer.article or tag in ("article", "main")
        self.open.append(Element(tag, outer.hidden or tag in HIDDEN, frame, named, article, outer.label or "data-main" in names))
        self.depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        while self.depth[tag] > 0:
            last = self.open[-1].tag
            self.close_last()
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.open[-1].hidden:
            self.text.append(data)
            if self.links:
                self.link_words += len(data.split())


def blocks_of(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(_UNFINISHED_TAG.sub("", html))
    parser.close()
    parser.end_block()
    return parser.blocks


def features(blocks: Sequence[Block]) -> list[list[float]]:
    """For each block: words and link density of the one before, itself and the one after; whether it
    stands in a frame, in something named like one, in an article, or outside of the page's article; its kind."""
    density = [(0.0, 0.0), *((float(b.words), b.link_words / b.words) for b in blocks), (0.0, 0.0)]
    has_article = any(b.article for b in blocks)
    return [
        [*density[i], *density[i + 1], *density[i + 2], float(b.frame), float(b.named), float(b.article), float(has_article and not b.article), float(b.kind)]
        for i, b in enumerate(blocks)
    ]


Tree = float | tuple[int, float, "Tree", "Tree"]


def train_tree(spark: SparkSession, pages: Sequence[str] | None = None, depth: int = 8) -> Tree:
    """A tree that tells blocks of the article (1) from others (0), as nested tuples of feature,
    threshold, and the trees for values up to the threshold and above it."""
    rows = []
    for page in [*LABELLED_PAGES, *made_up_pages()] if pages is None else pages:
        blocks = blocks_of(page)
        rows += [(float(b.label), Vectors.dense(f)) for b, f in zip(blocks, features(blocks))]
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=2, seed=1).fit(table)

    def nested(node) -> Tree:
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def is_main(tree: Tree, values: Sequence[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if values[feature] <= threshold else high
    return tree > 0.5


def extract_text(pages: DataFrame, html_column: str = "html", tree: Tree | None = None) -> DataFrame:
    """Every row of ``pages`` (as struct ``doc``) with ``text``, its article: the blocks in page
    order, one a line, white space in a block as one space.

    Null, empty or unreadable pages, and pages without an article, give an empty text.
    Repeated rows are read one by one and each give their text.
    """
    tree = train_tree(pages.sparkSession) if tree is None else tree

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column("html"):
                blocks = blocks_of(html.as_py() or "")
                texts.append("\n".join(b.text for b, f in zip(blocks, features(blocks)) if is_main(tree, f)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(texts, pa.string())], ["doc", "text"])

    return pages.select(F.struct("*").alias("doc"), F.col(html_column).alias("html")).mapInArrow(run, with_doc(pages, "text string"))
