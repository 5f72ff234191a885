"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: elements with the same path and class are
one node, whatever page they stand on. A node that looks and reads the same on all pages is
part of the site's template; one that differs from page to page carries information. Two
entropies over the pages, each between 0 and 1, measure this: that of the node's contents
and that of its presentation, the row of elements in it. The importance of a node blends the
greater of them with what its element says about itself: an article speaks for its content,
a menu, footer or advert against it. Nodes below KEEP are cut from every page of the host,
and what remains is the page's text.

Inside articles, each text of a node is judged by itself: one that nearly all articles of a
host share is cut as well. A heading is judged by what stands below it, as pages of one kind
have the same headings over different texts.

The tree is built from counts that tasks add up before they are shuffled, so a host with a
third of all pages is no larger a group than any other. Only nodes whose fate depends on
their contents are sent back to the pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.session import materialize

#: Share of an element's own evidence in its importance, and the importance to keep.
EVIDENCE = 0.6
KEEP = 0.5
#: Different articles that a host needs, and the share of them from which a text in them is template.
ARTICLES = 10
REPEATED = 0.9
#: Share of a host's pages that a node needs to be template; it bounds what is sent back to each page.
SUPPORT = 0.01

CUT = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas"}
BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea", "fieldset"}
#: Words in a class or id that mark an element as no part of the article.
MARKS = set("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice
    notices popup promo related share sharing sidebar signup social sponsor sponsored subscribe widget
""".split())
#: Words of a class that says what stands beside the content, as in "with-sidebar".
BESIDE = {"with", "without", "has", "no"}
INLINE = set("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr
""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same kind when they start.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table", "select"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "caption", "legend"}


def _marked(names: dict[str, str]) -> bool:
    """Whether a class or the id marks an element as no part of the article."""
    parts = (set(re.split(r"[^a-z0-9]+", x)) for x in f"{names.get('class', '')} {names.get('id', '')}".lower().split())
    return any(words & MARKS and not words & BESIDE for words in parts)


class Block(NamedTuple):
    """A text of a page with its element's node, evidence and whether it is a heading."""

    node: int
    evidence: float
    text: str
    heading: bool


class Page(HTMLParser):
    """Splits a page into blocks, in page order, and tells the presentation of undecided elements.

    Evidence is 1 inside an article, 0 inside boilerplate and 0.5 where nothing tells. An
    article inside boilerplate, such as a comment, is boilerplate.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Node and row of children of each element that nothing speaks for or against.
        self.looks: list[tuple[int, int]] = []
        self.open: list[tuple[str, int, float, bool]] = []
        self.children: list[Counter] = [Counter()]
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._pop(0)

    def _flush(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            tag, node, evidence, _ = self.open[-1] if self.open else ("", 0, 0.5, False)
            self.blocks.append(Block(node, evidence, text, tag in HEADINGS))

    def _pop(self, to: int) -> None:
        self._flush()
        self.looks += [(node, _key(" ".join(f"{k} {n}" for k, n in children.items())))
                       for (_, node, evidence, _), children in zip(self.open[to:], self.children[to + 1:], strict=True)
                       if evidence == 0.5]
        del self.open[to:]
        del self.children[to + 1:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE or tag == "br":
            return
        self._flush()
        ends = ITEMS.get(tag, set()) | {"p"}
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ends:
                self._pop(i)
            elif self.open[i][0] in LISTS or self.open[i][0] not in ("p", "td", "th"):
                break
        if tag in VOID:
            return
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        _, above, evidence, final = self.open[-1] if self.open else ("", 0, 0.5, False)
        if not final:
            if tag in CUT or tag in BOILERPLATE or "hidden" in names:
                evidence, final = 0.0, True
            elif tag == "main":
                evidence = 1.0
            elif tag not in ("html", "body") and _marked(names) or tag == "header" and evidence < 1:
                evidence = 0.0
            elif tag == "article" and evidence > 0:
                evidence = 1.0
        name = f"{tag}.{names['class']}" if names.get("class") else tag
        self.children[-1][name] += 1
        if evidence == 0.5:
            name = f"{name}:{self.children[-1][name]}"
        # A hash of the path; the same path with other evidence is another node.
        self.open.append((tag, _key(f"{above}/{evidence} {name}"), evidence, final))
        self.children.append(Counter())

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self._flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._pop(i)
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][0] in CUT):
            self.text.append(data)


def main_text(blocks: list[Block], cut: set[int]) -> str:
    """The blocks that stay, given the nodes and texts of the host that their evidence misjudges."""
    kept, below = [], None
    for block in reversed(blocks):
        stays = (block.evidence >= KEEP) != (block.node in cut)
        if block.evidence == 1:
            # A heading that articles share stays where the text that it heads does.
            stays = block.node ^ _key(block.text) not in cut or block.heading and bool(below)
        if not block.heading:
            below = stays if block.evidence == 1 else None
        if stays:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def host_of(url: str | None) -> str:
    """Lower-case host of a URL, empty where there is none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


NODES = "host string, kind string, node long, evidence double, content long, article long, n long"


def style_nodes(pages: DataFrame) -> DataFrame:
    """The hosts' trees: n pages of a host have that content at the node.

    Rows of kind ``text`` are texts inside articles, and ``article`` tells different articles
    apart. Elsewhere all texts of a node are one ``content``, and its row of children is one
    ``look``. A row of kind ``page`` counts the pages of a host.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for url, html in zip(batch.column(0), batch.column(1), strict=True):
                host = host_of(url.as_py())
                if not host:
                    continue
                page, nodes = Page(html.as_py() or ""), {}
                article = _key("\n".join(b.text for b in page.blocks if b.evidence == 1))
                for b in page.blocks:
                    if b.evidence < 1:
                        nodes.setdefault((b.node, b.evidence), []).append(b.text)
                seen[host, "page", 0, 0.0, 0, 0] += 1
                seen.update({(host, "text", b.node, 1.0, _key(b.text), article) for b in page.blocks if b.evidence == 1})
                seen.update((host, "content", *node, _key("\n".join(t)), 0) for node, t in nodes.items())
                seen.update({node: (host, "look", node, 0.5, look, 0) for node, look in page.looks
                             if (node, 0.5) in nodes}.values())
            columns = list(zip(*seen, strict=True)) or [[]] * 6
            types = (pa.string(), pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.record_batch([*map(pa.array, columns, types), pa.array(seen.values(), pa.int64())],
                                  names=[part.split()[0] for part in NODES.split(", ")])

    return pages.select("url", "html").mapInArrow(run, NODES)


def node_importance(nodes: DataFrame) -> DataFrame:
    """Importance of each node outside articles, and ``pages``, how many have it; one seen on one page has entropy 1."""
    n = F.col("n")
    counts = nodes.groupBy("host", "node", "evidence", "kind", "content").agg(F.sum("n").alias("n"))
    trees = counts.groupBy("host", "node", "evidence", "kind").agg(F.sum(n).alias("pages"), F.sum(n * F.log(n)).alias("s"))
    entropy = F.when(F.col("pages") > 1, 1 - F.col("s") / F.col("pages") / F.log("pages")).otherwise(1.0)
    return trees.groupBy("host", "node", "evidence").agg(F.max("pages").alias("pages"), F.max(entropy).alias("entropy")).select(
        "host", "node", "evidence", "pages", (EVIDENCE * F.col("evidence") + (1 - EVIDENCE) * F.col("entropy")).alias("importance"))


def repeated_texts(inside: DataFrame) -> DataFrame:
    """host and node of each text that nearly all different articles of its host have at a node."""
    inside = inside.select("host", "node", "content", "article").distinct()
    articles = inside.select("host", "node", "article").distinct().groupBy("host", "node").agg(F.count("*").alias("of"))
    texts = inside.groupBy("host", "node", "content").agg(F.count("*").alias("n")).where(F.col("n") > ARTICLES // 2)
    return (texts.join(articles.where(F.col("of") >= ARTICLES), ["host", "node"]).where(F.col("n") >= REPEATED * F.col("of"))
            .select("host", F.col("node").bitwiseXOR(F.col("content")).alias("node")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    A null or empty page has an empty text. Pages without a host, and hosts of one page,
    are judged by their elements alone. Repeated rows are extracted one by one; other
    columns are ignored; an empty table gives no rows.
    """
    nodes = materialize(style_nodes(pages), "style-nodes")
    hosts = nodes.where("kind = 'page'").groupBy("host").agg(F.sum("n").alias("of"))
    unlike = (node_importance(nodes.where("kind IN ('content', 'look')"))
              .where((F.col("importance") >= KEEP) != (F.col("evidence") >= KEEP))
              .join(hosts, "host").where(F.col("pages") >= SUPPORT * F.col("of")).select("host", "node"))
    unlike = unlike.unionByName(repeated_texts(nodes.where("kind = 'text'")))
    templates = materialize(unlike.groupBy("host").agg(F.collect_set("node").alias("cut")), "templates")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(Page(html.as_py() or "").blocks, set(cut.as_py() or ()))
                     for html, cut in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    host = F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host")).join(templates, "host", "left")
    return rows.select("page_id", "url", "html", "cut").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def corpus_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
