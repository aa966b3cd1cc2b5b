"""Extracts the main text of web pages with a site style tree.

Every page is read into its branches (divisions, sections, lists, tables and such) and the blocks of text in
them. The pages of a host are merged into one tree, in which branches with the same path of elements and names
are one node. A node's importance is how much it varies from page to page, in what it says and in how it is laid
out: both as collision entropy, which does not depend on the number of pages. A branch is removed from its page
if it hardly varies although the branch around it does, as menus, slogans and notices do; so an article that a
site shows on many pages stays whole, and headings are never judged apart from the text around them.

What elements are called is further evidence. It settles what varies on every page without being the article:
adverts, comments, lists of links; and it tells articles where a page marks them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colonyframe.llm.url_filter import host_of
from colonyframe.session import ship_package

#: A branch goes if it is less than this as important as the branch around it.
LEAST_SHARE = 0.3
#: Added to the importance of an article, of what is marked as something else, and of a list of links.
ARTICLE, MARKED, LINKS = 1.0, -1.0, -0.8
#: Parts into which the pages of each host are dealt, so that a large site does not end in one task.
HOST_PARTS = 64

#: Elements without article text.
UNREAD = frozenset("script style noscript template head title svg math canvas iframe object audio video "
                   "select option textarea button datalist dialog menu".split())
SITE = frozenset("nav header footer aside form".split())
#: Elements that are judged as a branch.
BRANCHES = frozenset("html body div section article main aside nav header footer form ul ol dl table figure center".split())
#: Elements whose text continues the line around them; all others begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark what is not the article.
MARKS = frozenset("ad ads advert advertisement adverts sponsor sponsored promo banner cookie cookies consent gdpr notice "
                  "popup modal overlay newsletter subscribe signup sidebar menu nav navbar navigation breadcrumb "
                  "breadcrumbs footer masthead comment comments disqus replies share sharing social related "
                  "recommended widget search login complementary contentinfo".split())
#: Words beside them that do not change that: ``comment-list`` holds comments, ``related-work`` is a chapter.
PLAIN = frozenset("area bar block body bottom box btn button buttons container content group inner item items left link "
                  "links list main module outer page panel post posts right row section site slot text top unit wrap "
                  "wrapper".split()) | MARKS
#: Elements that a head can hold; any other ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
_WORDS = re.compile(r"[a-z]+")
#: Numbers of entries, such as in ``post-1042``; short ones tell places of a layout apart.
_DIGITS = re.compile(r"[0-9]{3,}")
#: Names that tell what a page has or lacks, such as ``no-sidebar``, not what the element is.
_STATES = re.compile(r"\b(?:no|has|with|without)[-_][\w-]+")


def _marked(named: str) -> bool:
    """Whether a name among an element's classes, id and role marks what is not the article."""
    names = [_WORDS.findall(name) for name in _STATES.sub("", named).split()]
    return any(MARKS.intersection(name) and PLAIN.issuperset(name) for name in names)


class Branch:
    """A branch of a page: its place in the tree, what speaks for it, and what it holds.

    ``rank`` is 2 in an article and 1 in a doubtful one, whose own names or a wrapper's mark it as something else
    (replies and teasers are often articles too).
    """

    def __init__(self, name: str, around: Branch | None, evidence: float, rank: int):
        self.name, self.around, self.evidence, self.rank = name, around, evidence, rank
        self.path = f"{around.path}/{name}" if around else ""
        self.contents: list[bytes] = []
        self.layout: list[str] = []
        self.size = self.linked = 0


class _Page(HTMLParser):
    """Collects the blocks outside unread elements, each with the branch that it is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, Branch, str]] = []  # element, branch, and "unread", "marked" or nothing
        self.branches = [Branch("", None, ARTICLE, 0)]
        self.blocks: list[tuple[Branch, str]] = []
        self.parts: list[str] = []
        self.linked = 0

    def close_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            branch = self.open[-1][1] if self.open else self.branches[0]
            self.blocks.append((branch, text))
            branch.contents.append(text.encode("utf-8", "replace"))
            branch.layout.append(next((name for name, _, _ in reversed(self.open) if name not in INLINE), ""))
            branch.size += len(text)
            branch.linked += min(self.linked, len(text))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.close_block()
            if self.open and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                self._close_open(tag)
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in HEAD:
            self.handle_endtag("head")
        if tag in EMPTY:
            return
        _, around, state = self.open[-1] if self.open else ("", self.branches[0], "")
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        marked = tag not in ("html", "body", "main") and _marked(named)
        rank = around.rank
        if tag in ("article", "main") and not rank:
            # a menu that was never closed does not swallow the article, nor does a wrapper by its names
            rank = 1 if tag == "article" and (marked or state == "marked") else 2
            state, wrapper = "", around
            while wrapper:
                wrapper.evidence, wrapper = ARTICLE, wrapper.around
        elif tag in UNREAD or marked and tag in INLINE:
            state = "unread"
        elif marked:
            state = state or "marked"
        branch = around
        if tag in BRANCHES or marked:
            site = tag in SITE and not (tag == "header" and rank)
            settled = rank > around.rank or tag in ("html", "body")
            evidence = ARTICLE if settled else MARKED if marked or site else 0.0
            branch = Branch(f"{tag} {_DIGITS.sub('', named)}".rstrip(), around, evidence, rank)
            self.branches.append(branch)
        self.open.append((tag, branch, state))

    def _close_open(self, tag: str) -> None:
        """A new paragraph, item or cell ends the one before, with what is open inside it."""
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name == tag:
                del self.open[k:]
                return
            if name not in INLINE:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.close_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open or self.open[-1][2] != "unread":
            self.parts.append(data)
            if any(name == "a" for name, _, _ in self.open[-3:]):
                self.linked += len(data)

    def unknown_decl(self, data: str) -> None:
        """Marked sections other than CDATA carry no text."""


def _digest(*parts: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(b"\0".join(parts), digest_size=8).digest(), "big", signed=True)


def read_page(html: str) -> tuple[list[dict], list[dict]]:
    """The branches of a page that hold text, outer ones first, and its blocks with the number of their branch.
    Paths, contents and layouts are hashes.

    If the page has articles, the blocks are those of its articles; of doubtful ones only if it has no others.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page.close_block()
    for b in reversed(page.branches):  # inner ones first
        b.content = _digest(*b.contents)
        if b.around and b.size:
            b.around.contents.append(b"%d" % b.content)
            b.around.layout.append(b.name)
            b.around.size += b.size
            b.around.linked += b.linked
    held = [b for b in page.branches if b.size]
    number = {id(b): i for i, b in enumerate(held)}
    branches = []
    for b in held:
        links = LINKS if not b.evidence and not b.rank and b.linked > 0.8 * b.size else 0.0
        branches.append({"path": _digest(b.path.encode("utf-8", "replace")), "around": number[id(b.around)] if b.around else None,
                         "evidence": b.evidence + links, "content": b.content,
                         "layout": _digest(*(name.encode("utf-8", "replace") for name in b.layout), b"%d" % b.size.bit_length())})
    best = max((b.rank for b, _ in page.blocks), default=0)
    return branches, [{"branch": number[id(b)], "text": text} for b, text in page.blocks if b.rank == best]


_BRANCH = "array<struct<path: bigint, around: int, evidence: double, content: bigint, layout: bigint>>"
_BLOCK = "array<struct<branch: int, text: string>>"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    branch = pa.list_(pa.struct([("path", pa.int64()), ("around", pa.int32()), ("evidence", pa.float64()),
                                 ("content", pa.int64()), ("layout", pa.int64())]))
    block = pa.list_(pa.struct([("branch", pa.int32()), ("text", pa.string())]))
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            found = [read_page(html or "") for html in part.column(-1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array([b for b, _ in found], branch), pa.array([t for _, t in found], block)],
                [*part.schema.names[:-1], "branches", "blocks"])


def site_tree(read: DataFrame) -> DataFrame:
    """``host, path, importance`` of the nodes that are on several pages (``host, page, branches``) of a site.

    For content and for layout, the chance that what a page has there is on another page with this node is
    exp(-H), with the collision entropy H. The importance is the mean of what is left to 1.
    """
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in (
        ("content", F.col("b.content")), ("layout", F.col("b.layout")), ("page", F.lit(0).cast("bigint")))))
    seen = (read.select("host", "page", F.explode("branches").alias("b"))
            .select("host", "page", "b.path", F.explode(kinds).alias("k")).select("host", "page", "path", "k.*"))
    counts = seen.groupBy("host", "path", "kind", "value").agg(F.count_distinct("page").alias("n"))

    def alike(kind: str):
        own = F.when(F.col("kind") == kind, F.col("n"))
        return F.sum(own * (F.col("n") - 1)) / F.sum(own)

    pages = F.max(F.when(F.col("kind") == "page", F.col("n")))
    nodes = counts.groupBy("host", "path").agg(pages.alias("pages"), (alike("content") + alike("layout")).alias("alike"))
    return nodes.where("pages > 1").select("host", "path", (1 - F.col("alike") / (2 * (F.col("pages") - 1))).alias("importance"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    White space within a block becomes one space; blocks are joined by an empty line. A null or empty page,
    or one without an article, has an empty text. Pages without a host share one tree; repeated pages count
    once for it, and what is on a single page of a site is judged by its elements alone.
    """
    ship_package(pages.sparkSession)
    read = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"), F.xxhash64("html").alias("page"), "html")
            .mapInArrow(_read, f"page_id bigint, url string, host string, page bigint, branches {_BRANCH}, blocks {_BLOCK}"))
    site = (site_tree(read).where("importance < 1").groupBy("host")
            .agg(F.map_from_entries(F.collect_list(F.struct("path", "importance"))).alias("site"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))))

    def importance(path):
        return F.coalesce(F.try_element_at("site", path), F.lit(1.0))

    def goes(gone, b):
        around = importance(F.get("branches", b.around).path)
        own = importance(b.path) + b.evidence < LEAST_SHARE * around
        return F.concat(gone, F.array(F.coalesce(F.get(gone, b.around), F.lit(False)) | F.coalesce(own, F.lit(False))))

    gone = F.aggregate("branches", F.array().cast("array<boolean>"), goes)
    dealt = read.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    joined = dealt.join(site, ["host", "part"], "left").withColumn("gone", gone)
    kept = F.filter("blocks", lambda b: ~F.get("gone", b.branch))
    return joined.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b.text), "\n\n").alias("text"))
