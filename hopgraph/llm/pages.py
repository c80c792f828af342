"""Main text of web pages, by what the pages of a host repeat and by markup.

A page is read as a stream of text blocks, and all text of all pages is compared within its host.
A long passage that stands on most pages of a host is the site's own, even in the middle of an article. Markup
tells the rest of an article, which may quote other pages, from navigation, forms, adverts and the like.
Where a page marks no article, more goes: a run of words that stands on several such pages is boilerplate, and what
only one page has is kept. There, rows with one address or one content are the same page, fetched or published more than once.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from hopgraph.llm.linking import components_of
from hopgraph.llm.text_arrays import word_hashes
from hopgraph.sources.workspace import scratch_path

#: Words in a run that may count as repeated; a shorter block counts as a whole.
RUN_WORDS = 8
#: Words in a passage that may be the site's own in an article; a shorter block counts as a whole if it has RUN_WORDS.
#: Short headings such as "Ingredients" stay, whatever the number of pages that have them.
PASSAGE_WORDS = 24
#: The site's own passages stand on at least this share of a host's pages. With fewer pages than LEAST_PAGES a host tells too little.
SITE_SHARE = 0.75
LEAST_PAGES = 10

# A quote in a tag counts only after an equals sign. Nothing here goes back over what it has read.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(>|\Z)|[^<]++|<", re.S)
_SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")
_RAW = frozenset("script style noscript template textarea title iframe svg math object select canvas audio video".split())
_ASIDE = frozenset("nav header footer aside form button dialog menu figcaption head".split())
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+(?:>|\Z)", re.I) for tag in _RAW}
_MAIN = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Names in class, id or role that mark adverts, notices, menus and reader comments, alone or at the end of a name like site-footer.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus footer menu nav navbar navigation newsletter notice pagination popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_ABSENT = frozenset("no has with without".split())  # as in has-sidebar
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)


def marks_aside(attributes: str) -> bool:
    """Whether a tag's names say that it holds something beside the article."""
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = re.split("[-_]+", name)
            if parts[-1] in _ASIDE_NAMES and parts[0] not in _ABSENT:
                return True
    return False


class Place(NamedTuple):
    """Where text stands. Names on an article or around it count less than what is in it: they often tell of the whole page."""

    article: bool = False
    aside: int = 0  # 1: by a name, or in a form, which may hold the whole page; 2: by its tag
    around: bool = False  # such a name or form is on the article or around it


@lru_cache(4096)
def inside(place: Place, tag: str, named: bool) -> Place:
    """The place of text in an element that stands in ``place``."""
    if tag in _MAIN and not place.article:
        return Place(True, place.aside if place.aside == 2 else 0, named or place.aside == 1)
    by_tag = 1 if tag == "form" else 2 if tag in _ASIDE and not (tag == "header" and place.article) else 0
    return Place(place.article, max(place.aside, by_tag, int(named and tag not in _MAIN)), place.around)


class Outline:
    """The open elements. An end tag closes nothing outside the article or aside that it stands in."""

    def __init__(self) -> None:
        self.opened: list[tuple[str, Place]] = []
        self.scopes: list[tuple[str, Counter]] = [("", Counter())]

    @property
    def place(self) -> Place:
        return self.opened[-1][1] if self.opened else Place()

    def open(self, tag: str, place: Place) -> None:
        self.opened.append((tag, place))
        if tag in _MAIN or tag in _ASIDE:
            self.scopes.append((tag, Counter()))
        else:
            self.scopes[-1][1][tag] += 1

    def close(self, tag: str) -> None:
        own, inner = self.scopes[-1]
        if own == tag:
            self.scopes.pop()
            while self.opened.pop()[0] != tag:
                pass
        elif inner[tag]:
            while (closed := self.opened.pop()[0]) != tag:
                inner[closed] -= 1
            inner[tag] -= 1


def text_blocks(source: str) -> list[tuple[str, bool | None]]:
    """The blocks of ``all_blocks`` that may be main text."""
    return [block for block in all_blocks(source) if block[1] is not False]


def all_blocks(source: str) -> list[tuple[str, bool | None]]:
    """(text, place) in page order. Place is True inside an article, False beside it, None where markup leaves it open.

    Takes time in proportion to the page. What follows a tag that never ends is part of that tag.
    """
    out: list[tuple[str, Place]] = []
    text: list[str] = []
    outline, at = Outline(), 0

    def flush() -> None:
        words = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if words:
            out.append((words, outline.place))

    while at < len(source):
        m = _TOKEN.match(source, at)
        at, tag = m.end(), m[2]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        tag, before = tag.lower(), outline.place
        if tag in _BLOCK or not m[4]:
            flush()
            if tag == "p" and not m[1] and outline.opened and outline.opened[-1][0] == "p":
                outline.close("p")
                before = outline.place
        if m[1]:
            if tag not in _BLOCK and before.aside:
                flush()  # an inline advert may end here
            outline.close(tag)
        elif tag in _RAW:
            end = _RAW_ENDS[tag].search(source, at)
            at = end.end() if end else len(source)
        elif tag not in _VOID and not m[3].endswith("/") and tag not in ("html", "body"):
            place = inside(before, tag, "=" in m[3] and marks_aside(m[3]))
            if tag not in _BLOCK and place.aside and not before.aside:
                flush()
            outline.open(tag, place)
    flush()
    articles = [place.around for _, place in out if place.article and not place.aside]
    if articles:
        least = min(articles)
        return [(words, place.article and not place.aside and place.around == least) for words, place in out]
    return [(words, False if place.aside else None) for words, place in out]


def _runs(blocks: list[str], size: int = RUN_WORDS, least: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the run of ``size`` words that starts at each word, whether it is one, and each block's
    first word. A run ends within its block; only a whole block, of ``least`` words or more, may be a shorter one."""
    words, first = word_hashes([b.encode("utf-8", "replace") for b in blocks])
    out = np.zeros(len(words), np.uint64)
    end = np.repeat(first[1:], np.diff(first))
    for i in range(size):
        at = np.arange(len(words)) + i
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0))
    valid = np.arange(len(words)) + size <= end
    valid[first[:-1][np.diff(first) >= least]] = True
    return out, valid, first


def run_hashes(blocks: list[str]) -> np.ndarray:
    """Hashes of all runs in ``blocks``."""
    hashes, valid, _ = _runs(blocks)
    return hashes[valid].view(np.int64)


def anchor_hashes(blocks: list[str]) -> np.ndarray:
    """Distinct hashes of a few runs, chosen by their words alone: two pages that share a passage share one of these in it."""
    hashes, valid, first = _runs(blocks, least=RUN_WORDS)
    if not valid.any():
        return np.zeros(0, np.int64)
    hashes = np.where(valid, hashes, np.uint64(2**64 - 1))
    span = min(PASSAGE_WORDS - RUN_WORDS + 1, len(hashes))  # runs in a passage
    lowest = np.lib.stride_tricks.sliding_window_view(hashes, span).min(1)
    found = np.unique(np.concatenate([lowest, np.minimum.reduceat(hashes, first[:-1][np.diff(first) > 0])]))
    return found[found < np.uint64(2**64 - 1)].view(np.int64)


def passage_hashes(blocks: list[str], anchors: np.ndarray) -> np.ndarray:
    """Distinct hashes of the passages that hold one of the runs ``anchors``."""
    runs, valid, first = _runs(blocks, least=RUN_WORDS)
    held = np.concatenate([[0], np.cumsum(valid & np.isin(runs.view(np.int64), anchors))])
    if not held[-1]:
        return np.zeros(0, np.int64)
    hashes, valid, _ = _runs(blocks, PASSAGE_WORDS, RUN_WORDS)
    end = np.minimum(np.arange(len(hashes)) + PASSAGE_WORDS, np.repeat(first[1:], np.diff(first))) - RUN_WORDS + 1
    at = np.flatnonzero(valid)
    return np.unique(hashes[at[held[end[at]] > held[at]]]).view(np.int64)


def unrepeated(blocks: list[str], repeated: np.ndarray, size: int = RUN_WORDS, least: int = 1) -> str:
    """The words of ``blocks`` that no repeated run covers."""
    hashes, valid, first = _runs(blocks, size, least)
    found, kept = valid & np.isin(hashes.view(np.int64), repeated), []
    for block, start, end in zip(blocks, first[:-1], first[1:], strict=True):
        covered = np.zeros(end - start, bool)
        for at in np.flatnonzero(found[start:end]):
            covered[at : at + size] = True
        kept += [word for word, known in zip(re.split(r"[ \t\n\r\f\v]+", block), covered, strict=True) if not known]
    return " ".join(kept)


def article_text(blocks: list[str], site: np.ndarray) -> str:
    """An article without the passages ``site``. If they make up half of it or more, it is a text that the host has many copies of, and stays whole."""
    whole, rest = " ".join(blocks), unrepeated(blocks, site, PASSAGE_WORDS, RUN_WORDS)
    return rest if 2 * len(rest) > len(whole) else whole


def site_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """(host, site): the runs of ``runs`` (host, run; once a page) that stand on most of the host's pages. They are no more than a page or two can hold."""
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    often = runs.groupBy("host", "run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= SITE_SHARE * LEAST_PAGES)
    found = often.join(sizes, "host").where(F.col("n") >= SITE_SHARE * F.col("pages")).groupBy("host").agg(F.collect_list("run").alias("site"))
    path = scratch_path(pages.sparkSession, "site-runs")
    found.write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Text is empty if the page has none; null html counts as empty. White space in a
    block becomes one space, and so does the border of blocks. Further columns are ignored.
    Articles keep what other pages repeat, except passages that most pages of the host have.
    """
    kind = ArrayType(StructType([StructField("text", StringType()), StructField("place", BooleanType())]))

    @F.pandas_udf(kind)
    def parse(sources: pd.Series) -> pd.Series:
        return pd.Series([[{"text": t, "place": place} for t, place in all_blocks(s or "")] for s in sources], dtype=object)

    @F.pandas_udf("array<long>")
    def runs(blocks: pd.Series) -> pd.Series:
        return pd.Series([run_hashes(list(b)) if len(b) else [] for b in blocks], dtype=object)

    @F.pandas_udf("array<long>")
    def anchors(blocks: pd.Series) -> pd.Series:
        return pd.Series([anchor_hashes(list(b)) if len(b) else [] for b in blocks], dtype=object)

    @F.pandas_udf("array<long>")
    def passages(blocks: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([passage_hashes(list(b), np.asarray(k, np.int64)) if len(b) else [] for b, k in zip(blocks, known, strict=True)], dtype=object)

    @F.pandas_udf("string")
    def own_text(blocks: pd.Series, site: pd.Series) -> pd.Series:
        return pd.Series([" ".join(b) if s is None or not len(b) else article_text(list(b), np.asarray(s, np.int64)) for b, s in zip(blocks, site, strict=True)], dtype=object)

    @F.pandas_udf("string")
    def unique_text(blocks: pd.Series, repeated: pd.Series) -> pd.Series:
        found = [[] if r is None else r for r in repeated]
        return pd.Series([unrepeated(list(b), np.asarray(r, np.int64)) for b, r in zip(blocks, found, strict=True)], dtype=object)

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    blocks = pages.select("page_id", "url", host.alias("host"), parse("html").alias("blocks"))
    path = scratch_path(pages.sparkSession, "page-blocks")
    blocks.withColumn("row", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    blocks = pages.sparkSession.read.parquet(path)
    near = site_runs(blocks, blocks.select("host", F.explode(anchors("blocks.text")).alias("run")))
    site = site_runs(blocks, blocks.join(near, "host").select("host", F.explode(passages("blocks.text", "site")).alias("run")))

    settled = ~F.exists("blocks", lambda b: b["place"].isNull())
    article = F.filter("blocks", lambda b: b["place"])["text"]
    texts = blocks.where(settled).join(site, "host", "left").select("page_id", "url", own_text(article, "site").alias("text"))

    open_texts = F.filter("blocks", lambda b: b["place"].isNull())["text"]
    open_pages = blocks.where(~settled).select("page_id", "url", "host", "row", open_texts.alias("blocks"))
    open_pages = open_pages.withColumn("content", F.xxhash64("host", "blocks"))
    address = F.when(F.col("url").isNull(), F.col("content")).otherwise(F.xxhash64("url"))
    same = components_of(open_pages.select(F.col("content").alias("node"), address.alias("other")))
    contents = open_pages.join(same.select(F.col("node").alias("content"), F.col("component").alias("page")), "content")
    suffixes = contents.select("host", "page", "row", F.explode(F.array_distinct(runs("blocks"))).alias("run"))
    repeated = suffixes.groupBy("host", "run").agg(F.min("page").alias("_a"), F.max("page").alias("_b")).where("_a < _b")
    own = suffixes.join(repeated, ["host", "run"], "left_semi").groupBy("row").agg(F.collect_list("run").alias("repeated"))
    rest = open_pages.join(own, "row", "left").select("page_id", "url", unique_text("blocks", "repeated").alias("text"))
    return texts.union(rest).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
