"""Extract the main text of web pages with templates deduced from the pages of each host.

A page is a sequence of tokens: its containers, named by their path, and its pieces of text.
Tokens that occur equally often on every page of a host, up to a few, share an occurrence vector. Such tokens
form an equivalence class, and the classes found on nearly all pages nest by their paths into the
host's template. What a page has besides is the content of the template's slots; of these,
the slots of menus, adverts, forms and the like are left out by their containers.

Occurrence vectors are never built: an order-free sum of hashes stands for each, so pages of one
host are counted by all tasks together, however many there are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersync.llm.batches import map_batches, type_of
from ordersync.workspace import materialize, new_work_dir

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
      |<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</(?P=raw)\s*>|\Z)
      |<(?P<end>/)?(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements without content, and those that only mark a part of a line.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that end one of the same kind that is still open.
CLOSES_ITSELF = set("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
ARTICLE = {"article", "main"}
#: Elements, and words in class, id and role, of what isn't main text.
OTHER_ELEMENTS = set("head nav footer aside form button select dialog menu svg object video audio".split())
UNCLOSED = {"head", "header", "nav"}
OTHER_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|cookies?|consent|notice|alert|menu|nav\w*|"
    r"breadcrumbs?|footer|masthead|comments?|disqus|replies|related|recommended|share|sharing|social|newsletter|"
    r"subscribe|signup|login|search|popup|modal|overlay|contentinfo|complementary)(?:$|[\s_-])",
    re.IGNORECASE,
)


#: What a layout has or lacks says nothing of the container's own text.
LAYOUT_NAMES = re.compile(r"(?<![a-z0-9])(?:no|has|with)[_-][\w-]+", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """An open element: whether it lies in an article or in something else than main text, by element or by name."""

    tag: str
    path: str
    article: bool = False
    other: bool = False
    named: bool = False


@dataclass(slots=True)
class Piece:
    """Text between two block boundaries, in its innermost container."""

    text: str
    path: str
    article: bool
    other: bool
    linked: int


def read_page(page: str) -> tuple[Counter, list[Piece]]:
    """How often each container path occurs, and the pieces of text in page order, character references decoded."""
    paths: Counter = Counter()
    pieces: list[Piece] = []
    stack = [Element("", "")]
    parts: list[str] = []
    linked = links = at = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            top = stack[-1]
            pieces.append(Piece(text, top.path, top.article, top.other or top.named, linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(text) * bool(links)

    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            links = max(0, links + (-1 if found["end"] else 1))
        if not tag or tag in INLINE:
            continue
        finish()
        if tag in VOID:
            continue
        if found["end"] or tag in CLOSES_ITSELF:
            open_tags = [e.tag for e in stack]
            if tag in open_tags:
                depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
                if found["end"] or not ({"table", "ul", "ol", "dl", "article", "div"} & set(open_tags[depth:])):
                    del stack[depth:]
        if not found["end"]:
            if tag in ARTICLE and (stack[-1].other or stack[-1].named):  # no article stands in a menu: the menu was never closed
                start = next(i for i, e in enumerate(stack) if e.other or e.named)
                if stack[start].tag in UNCLOSED:
                    del stack[start:]
            above = stack[-1]
            names = " ".join(n.strip("\"'") for n in NAMED.findall(found["attributes"]))
            path = above.path if tag in CLOSES_ITSELF else f"{above.path}/{tag}.{names}" if names else f"{above.path}/{tag}"
            other = tag in OTHER_ELEMENTS or (tag == "header" and not above.article)
            named = above.named or (tag not in ("html", "body", *ARTICLE) and bool(OTHER_NAMES.search(LAYOUT_NAMES.sub(" ", names))))
            article = above.article or tag in ARTICLE
            if named and tag in ARTICLE and not above.article:
                # A name alone excludes no article. But comments and teasers can be articles too, so
                # unlike a main element, these count as plain text beside an article elsewhere.
                named, article = False, tag == "main"
            stack.append(Element(tag, path, article, above.other or other, named))
            if path != above.path:
                paths[path] += 1
    add(page[at:])
    finish()
    return paths, pieces


def token(text: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh3_64_intdigest(text) - 2**63


def host_templates(pages: DataFrame, *, share: float, fewest_pages: int) -> DataFrame:
    """The text tokens of each host's template, as host and template.

    ``pages`` has page, host and html. A class counts if it has at least two tokens, one of them a container,
    and lies on ``share`` of the host's pages; hosts with fewer than ``fewest_pages`` have no template.
    """

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        made: dict[str, list] = {"row": [], "token": [], "count": [], "is_text": []}
        for row, page in enumerate(batch.column("html").to_pylist()):
            paths, pieces = read_page(page or "")
            texts = Counter(f"{p.path} {p.text}" for p in pieces)
            for tokens, is_text in ((paths, False), (texts, True)):
                for name, n in tokens.items():
                    for k, v in zip(made, (row, token(name), n, is_text), strict=True):
                        made[k].append(v)
        rows = pa.array(made.pop("row"), pa.int64())
        return {"host": batch.column("host").take(rows), "page": batch.column("page").take(rows), **made}

    outputs = {"host": "string", "page": "bigint", "token": "bigint", "count": "int", "is_text": "boolean"}
    names = ("page", "host", "html")
    tokens = map_batches(pages.where("host is not null"), {n: n for n in names}, count, outputs)
    vector = F.sum(F.xxhash64("page", "count").cast("decimal(38,0)"))
    tokens = tokens.groupBy("host", "token", "is_text").agg(vector.alias("vector"), F.count("count").alias("n"))
    sizes = pages.groupBy("host").agg(F.count("page").alias("pages")).where(F.col("pages") >= fewest_pages)
    classes = tokens.join(sizes, "host").where(F.col("n") >= share * F.col("pages")).groupBy("host", "vector")
    valid = classes.agg(
        F.count("token").alias("size"),
        F.bool_or(~F.col("is_text")).alias("nested"),
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
    ).where("size > 1 and nested")
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def slot_text(page: str | None, template: set[int]) -> str:
    """The main text among what the template leaves of a page.

    Text in an article is the page's own, however many pages share it. So is all text of a page
    that the template would leave empty, as where a host's pages are copies of one.
    """
    _, pieces = read_page(page or "")
    own = [p for p in pieces if not p.other]
    left = [p for p in own if p.article or not (template and token(f"{p.path} {p.text}") in template)] or own
    if any(p.article for p in left):
        left = [p for p in left if p.article]
    else:  # without an article element, containers that mostly hold links are menus
        size, linked = Counter(), Counter()
        for p in left:
            size[p.path] += len(p.text)
            linked[p.path] += p.linked
        left = [p for p in left if 2 * linked[p.path] <= size[p.path]]
    return " ".join(p.text for p in left)


def extract_main_text(
    pages: DataFrame,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    share: float = 0.9,
    fewest_pages: int = 10,
) -> DataFrame:
    """The main text of each page: page_id, url, text and n_chars.

    White space is one space, and blocks are joined by one. Null and empty pages give an empty text; pages
    with a null or odd url have no host and are read without a template; repeated rows come back repeated.
    """
    host = F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    source = pages.select(
        F.col(f"`{page_id}`").alias("page_id"),
        F.col(f"`{url}`").alias("url"),
        F.col(f"`{html}`").alias("html"),
        F.when(host != "", host).alias("host"),
    )
    keyed = source.select("host", "html", F.xxhash64("page_id", "url", "html").alias("page"))
    templates = host_templates(keyed, share=share, fewest_pages=fewest_pages)
    templates = materialize(templates, new_work_dir(pages.sparkSession, "templates"))

    def extract(batch: pa.RecordBatch) -> dict[str, object]:
        known = batch.column("template").to_pylist()
        texts = [slot_text(p, set(t or ())) for p, t in zip(batch.column("html").to_pylist(), known, strict=True)]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": [*map(len, texts)]}

    outputs = {"page_id": type_of(source, "page_id"), "url": type_of(source, "url"), "text": "string", "n_chars": "bigint"}
    names = ("page_id", "url", "html", "template")
    return map_batches(source.join(templates, "host", "left"), {n: n for n in names}, extract, outputs)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
