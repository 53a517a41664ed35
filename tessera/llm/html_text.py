"""Main text of web pages.

Markup settles most of a page: what lies in an article is text, and menus, footers, forms, adverts or
comments are not.  What it leaves open, as on pages without an article, is decided by a
suffix array of the page's host: the words outside articles of its pages are joined, the
suffixes sorted, and a long run of words that begins suffixes on several pages belongs to the site,
not to the page, unless the pages are copies of one text or one quotes the other.  Articles have suffix
arrays too, which find notices inside them.  As passages that articles share are text, only those are cut
that stand in most articles of a site and outside articles on several of its pages.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import probable_members
from tessera.llm.texthash import text_slices, word_hashes
from tessera.llm.url_rules import url_host
from tessera.session import ensure_checkpoint_dir

#: Shortest run of words that counts as repeated.
RUN_WORDS = 8
SHARD_PAGES = 1024

#: A tag ends before the next "<" outside quotes, so text with such signs is not searched to its end for each one.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^<>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:"[^"]*+"|'[^']*+'|[^'"<>])*+)>|<[!?][^>]*+(?:>|\Z)""", re.DOTALL | re.VERBOSE | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

CONTENT = {"article", "main"}
CHROME = {"nav", "header", "footer", "aside", "form", "noscript", "template", "iframe", "button", "select", "svg", "dialog", "head", "object", "canvas", "menu"}
CHROME_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
    "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
#: A new one of these ends an open one.
SELF_ENDING = {"p", "li", "dt", "dd", "option"}


def _is_chrome(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in CHROME:
        return not (in_content and tag == "header")
    names = {w for value in NAMES.findall(attributes) for w in re.split("[^a-z]+", value.lower())}
    return bool(names & CHROME_NAMES) and not (in_content and names & CHROME_NAMES == {"header"}) and tag not in ("html", "body")


def page_blocks(page: str) -> list[tuple[str, str]]:
    """(place, text) of each block: place is content, chrome or open.

    A class or id such as "no-sidebar" may stand on the element around a whole page.  So an article
    may begin inside elements that only their names make chrome, or have such a name itself.  The
    page's articles are those with the fewest such names; others, such as comments or teasers, stay
    chrome, and so do all with such names if there is more text outside.
    """
    blocks: list[tuple[str, int, str]] = []
    # Tag, place (named is chrome by its names only) and number of named elements around.
    stack: list[tuple[str, str, int]] = [("", "open", 0)]
    gathered: list[str] = []

    def finish() -> None:
        text = " ".join(html.unescape("".join(gathered)).split())
        gathered.clear()
        if text:
            blocks.append((*stack[-1][1:], text))

    at = 0
    for token in TOKEN.finditer(page):
        gathered.append(page[at:token.start()])
        at = token.end()
        closing, tag, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not tag:
            continue
        if tag not in INLINE:
            finish()
        elif tag in ("br", "td", "th"):
            gathered.append(" ")
        _, place, around = stack[-1]
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if stack[depth][1:] != stack[-1][1:] or stack[depth - 1][1:] != stack[-1][1:]:
                    finish()
                del stack[depth:]
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in SELF_ENDING and stack[-1][0] == tag:
                stack.pop()
                _, place, around = stack[-1]
            if place != "chrome" and _is_chrome(tag, attributes, place == "content"):
                finish()
                named = "content" if tag in CONTENT and place != "content" else "named"
                place, around = ("chrome", around) if tag in CHROME else (named, around + 1)
            elif place in ("open", "named") and tag in CONTENT:
                place = "content"
            stack.append((tag, place, around))
    gathered.append(page[at:])
    finish()
    fewest = min((names for place, names, _ in blocks if place == "content"), default=0)
    length = lambda *of: sum(len(text) for *at, text in blocks if tuple(at) == of)
    if fewest and length("open", 0) > length("content", fewest):
        fewest = 0
    return [("chrome" if place == "named" or place == "content" and names > fewest else place, text) for place, names, text in blocks]


def repeated_runs(words: np.ndarray, pages: np.ndarray, size: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(run, number of pages with it) for each distinct run of ``size`` words, from the suffix array.

    Suffixes are ranked by their first word, then by twice as many words in each pass; suffixes that
    begin with the same run end up side by side.  Runs over the end of a page do not count.
    """
    ranks, reach = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while reach < size:
        step = min(reach, size - reach)
        following = np.append(ranks[step:], np.full(min(step, len(ranks)), -1))[:len(ranks)]
        ranks = np.unique(ranks * (len(ranks) + 1) + following + 1, return_inverse=True)[1]
        reach += step
    whole = np.flatnonzero(pages[:max(len(pages) - size + 1, 0)] == pages[size - 1:]) if len(pages) >= size else np.zeros(0, np.int64)
    suffixes = whole[np.lexsort((pages[whole], ranks[whole]))]
    first = np.flatnonzero(np.diff(ranks[suffixes], prepend=-1))
    another = (np.diff(ranks[suffixes], prepend=-1) != 0) | (np.diff(pages[suffixes], prepend=-1) != 0)
    return run_hashes(words, size)[suffixes[first]], np.diff(np.append(np.cumsum(another)[first], another.sum() + 1))


def run_hashes(words: np.ndarray, size: int = RUN_WORDS) -> np.ndarray:
    """A hash of each run of ``size`` words, the same on every page."""
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size if len(runs) else 0):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(runs)]
    return runs.view(np.int64)


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, text of each word) of a few texts."""
    parts = [(row, *word_hashes(data, offsets)) for row, data, offsets in text_slices(pa.array(texts, pa.string()))]
    words = np.concatenate([np.zeros(0, np.uint64), *[p[1] for p in parts]])
    owners = np.concatenate([np.zeros(0, np.int64), *[np.repeat(np.arange(len(p[2]) - 1), np.diff(p[2])) + p[0] for p in parts]])
    return words, owners


def parse_pages(pages: pa.Array) -> pa.Array:
    """Whether a page has an article, the text so far, and the words outside articles."""
    has, text, beside = [], [], []
    for page in pages.to_pylist():
        blocks = page_blocks(page or "")
        has.append(any(place == "content" for place, _ in blocks))
        text.append("\n".join(t for place, t in blocks if place == ("content" if has[-1] else "open")))
        beside.append("\n".join(t for place, t in blocks if place != "content"))
    return pa.StructArray.from_arrays([pa.array(has, pa.bool_()), pa.array(text, pa.string()), pa.array(beside, pa.string())], ["has_content", "text", "beside"])


def text_runs(texts: pa.Array) -> pa.Array:
    return pa.array([run_hashes(_hashed([t])[0]) for t in texts.to_pylist()], pa.list_(pa.int64()))


def remove_runs(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    """The texts without the words that repeated runs cover, or whole if nothing else is there."""
    cleaned = []
    for text, runs in zip(texts.to_pylist(), repeated.to_pylist()):
        hit = np.isin(run_hashes(_hashed([text])[0]), np.array(runs or [], np.int64))
        covered = np.zeros(len(hit) + RUN_WORDS - 1, bool)
        for k in range(RUN_WORDS):
            covered[k:k + len(hit)] |= hit
        at, lines = 0, []
        for line in text.split("\n"):
            words = re.findall(r"[^\x20\x09-\x0D]+", line)
            kept = [w for i, w in enumerate(words, at) if i >= len(covered) or not covered[i]]
            at += len(words)
            if kept:
                lines.append(" ".join(kept))
        cleaned.append("\n".join(lines) or text)
    return pa.array(cleaned, pa.string())


def _site_sizes(pages: DataFrame) -> DataFrame:
    """(host, pages, shards) with the number of different pages and of the shards for them."""
    return pages.select("host", "page").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"), F.ceil(F.count(F.lit(1)) / SHARD_PAGES).alias("shards"))


def _shard_runs(texts: pd.Series, pages: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    words, owners = _hashed(texts.tolist())
    order = pages.rank(method="dense").to_numpy(np.int64) - 1
    return repeated_runs(words, order[owners])


def site_runs(pages: DataFrame) -> DataFrame:
    """(host, run, held, marked) of the runs on several pages of a host, from (host, page, has_content, beside).

    ``held`` is the number of pages with the run, ``marked`` tells whether one of them has an article
    and the run outside it.  Runs on just two pages of a larger host are left out as quotations.
    A host's pages are dealt to shards with a suffix array each; a page lies in one shard, so the
    shards' numbers add up.
    """
    def shard_runs(shard: pd.DataFrame) -> pd.DataFrame:
        runs, held = _shard_runs(shard["beside"], shard["page"])
        return pd.DataFrame({"host": shard["host"].iloc[0], "run": runs, "held": held, "marked": bool(shard["has_content"].iloc[0])})

    sizes = _site_sizes(pages)
    return (pages.join(sizes, "host").withColumn("shard", F.pmod("page", "shards")).select("host", "pages", "shard", "page", "has_content", "beside")
            .groupBy("host", "has_content", "shard").applyInPandas(shard_runs, "host string, run long, held long, marked boolean")
            .groupBy("host", "run").agg(F.sum("held").alias("held"), F.max("marked").alias("marked")).where("held > 1")
            .join(sizes, "host").where("held > 2 or held = pages").select("host", "run", "held", "marked"))


def boilerplate(open_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """(page, runs) to remove, from the runs (page, host, total, run) of pages without an article.

    A run is boilerplate if it lies outside an article elsewhere, or if most text of some page with it
    is on fewer pages than the run.  Copies of one text have little else, so they keep it.
    """
    shared = open_runs.join(runs, ["host", "run"])
    as_wide = F.count(F.lit(1)).over(Window.partitionBy("page").orderBy(F.desc("held")))
    differs = shared.withColumn("differs", F.col("marked") | (2 * as_wide <= F.col("total")))
    site = differs.groupBy("host", "run").agg(F.max("differs").alias("differs")).where("differs").select("host", "run")
    return shared.join(site, ["host", "run"]).groupBy("page").agg(F.collect_list("run").alias("runs"))


def article_notices(articles: DataFrame, sizes: DataFrame, runs: DataFrame) -> DataFrame:
    """(host, runs) to remove from articles, from the articles (host, page, text), the sizes of the sites and the runs of ``site_runs``.

    A run is a notice of the site if three articles or more, and most of a shard, hold it, and markup puts it
    outside the article on several pages.  Where such runs are most of the text, the articles are copies and stay.
    """
    def shared_runs(shard: pd.DataFrame) -> pd.DataFrame:
        found, held = _shard_runs(shard["text"], shard["page"])
        most = (held > 2) & (2 * held > shard["page"].nunique())
        if 2 * held[most].sum() > held.sum():
            most[:] = False
        return pd.DataFrame({"host": shard["host"].iloc[0], "run": found[most]})

    large = F.broadcast(sizes.where("shards > 1").select("host", "shards"))  # few, and the articles are shuffled only once
    shared = (articles.join(large, "host", "left").select("host", F.pmod("page", F.coalesce("shards", F.lit(1))).alias("shard"), "page", "text")
              .groupBy("host", "shard").applyInPandas(shared_runs, "host string, run long"))
    return shared.join(runs.where("marked"), ["host", "run"], "left_semi").groupBy("host").agg(F.collect_set("run").alias("runs"))


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page.

    Character references are decoded, white space within a block is one space, and blocks are joined
    by line ends in page order.  A null or empty page, or one without text, gives an empty text.
    Repeated rows are treated alike and do not count as different pages.
    """
    # Called nondeterministic so that the optimizer does not parse again to filter.
    parsed = F.arrow_udf(parse_pages, "has_content boolean, text string, beside string").asNondeterministic()
    runs_of, without_runs = F.arrow_udf(text_runs, "array<bigint>"), F.arrow_udf(remove_runs, "string")
    sites = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    find = lambda rows: rows.select("page_id", "url", "host", F.xxhash64("page_id", "url", "html").alias("page"), parsed("html").alias("found"))
    named = find(sites)
    # The small part outside articles is kept, as the sites' runs are counted before they are removed.
    ensure_checkpoint_dir(pages.sparkSession)
    outside = named.select("page_id", "url", "host", "page", "found.has_content", "found.beside",
                           F.when(~F.col("found.has_content"), F.col("found.text")).alias("text")).checkpoint()
    open_pages = outside.where(~F.col("has_content"))
    runs = site_runs(outside.where("beside <> ''").select("host", "page", "has_content", "beside"))
    open_runs = (open_pages.dropDuplicates(["page"]).select("page", "host", F.array_distinct(runs_of("text")).alias("runs"))
                 .select("page", "host", F.size("runs").alias("total"), F.explode("runs").alias("run")))
    repeated = boilerplate(open_runs, runs)
    cleaned = open_pages.join(repeated, "page", "left").select("page_id", "url", F.when(F.col("runs").isNull(), F.col("text")).otherwise(without_runs("text", "runs")).alias("text"))
    articles = named.where("found.has_content").select("host", "page", "found.text")
    notices = article_notices(articles, _site_sizes(outside.where("has_content")), runs).checkpoint()
    noticed = probable_members(notices.select("host"))  # so that the join shuffles only the articles of these sites
    article_of = lambda rows: find(rows).where("found.has_content").select("page_id", "url", "host", "found.text")
    cut = (article_of(sites.where(noticed("host"))).join(notices, "host", "left")
           .select("page_id", "url", F.when(F.col("runs").isNull(), F.col("text")).otherwise(without_runs("text", "runs")).alias("text")))
    return article_of(sites.where(~noticed("host"))).drop("host").unionByName(cut).unionByName(cleaned)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all ``pages`` and its length."""
    texts = main_text(spark.read.parquet(f"{root}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
