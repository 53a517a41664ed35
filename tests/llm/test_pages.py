"""URL rules and page texts on made-up pages."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from tessera.llm import url_rules
from tessera.llm.html_text import main_text, page_blocks, repeated_runs, run_hashes


def test_verdicts_match_plain_rules(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url")
    # Made-up URLs at the edges of the rules.
    made_up = ["http://NET/", "http://net", "x://a.net/?q", "http://notexample.net/en/", "http://a.Example.NET/en/x#y", "http://net-a/", "org/fr/",
               "http://org/fr/", "://x.org/fr/a://b", "http://example.com/de", "http://\u00c9.example.com/de/", ""]
    pages = pages.unionByName(spark.createDataFrame([(-i, u) for i, u in enumerate(made_up, 1)], "page_id long, url string"))
    rules = spark.createDataFrame(list(url_rules.RULES), "verdict string, host string, path string")
    for row in url_rules.judge_urls(pages, rules, ["page_id", "url"]).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in parts[1]), parts[2]) if parts else ("", "")
        fitting = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_many_nested_rules(spark):
    rng = np.random.default_rng(2)
    names = lambda n: [".".join(rng.choice(list("abc"), rng.integers(1, 5))) for _ in range(n)]
    rules = sorted({(h, "/") for h in names(60)})
    hosts = sorted(set(names(400)))
    urls = spark.createDataFrame([(f"http://{h}/", 1) for h in hosts], "url string, verdict int")
    table = spark.createDataFrame([("block", h, p) for h, p in rules], "verdict string, host string, path string")
    got = {r["host"]: r["rule"] for r in url_rules.judge_urls(urls, table, urls.columns).collect()}
    assert got == {h: max((r + p for r, p in rules if h == r or h.endswith("." + r)), key=len, default=None) for h in hosts}


@pytest.mark.parametrize("page, text", [
    ("<title>t</title><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four<div class='ad'>buy</div></article><footer>f</footer>", "A & B\none two three\nfour"),
    ("<main><form>mail</form><p>x<script>'</p>'</script></p><aside>s</aside><section id=comments><p>c</p></section>&lt;y&gt;</main>", "x\n<y>"),
    ("<article>cut &am", "cut &am"), ("", ""), ("no markup", "no markup"), ("<div class='cookie-notice'>ok</div><div>text</div>", "text")])
def test_articles_are_taken_whole(page, text):
    blocks = page_blocks(page)
    place = "content" if any(p == "content" for p, _ in blocks) else "open"
    assert "\n".join(t for p, t in blocks if p == place) == text


@pytest.mark.parametrize("page, text", [
    ("<div class='site no-sidebar'><nav>menu</nav><article><p>one</p><div class='ad'>buy</div><p>two</p></article><div>rest</div></div>", "one\ntwo"),
    ("<div id=page class=header-fixed><main>one<div class=comments><article>reply</article></div></main><div class=related><article>next</article></div></div>", "one"),
    ("<a>skip</a><main class='site-main has-sidebar'><p>one two</p></main>", "one two"), ("<div>a long story</div><div class=comments><article>reply</article></div>", ""),
    ("<article>one</article><div class=comments><article>reply</article></div>", "one"), ("<div class=share><aside><article>one</article></aside></div>", "")])
def test_articles_inside_elements_with_layout_names(page, text):
    assert "\n".join(t for p, t in page_blocks(page) if p == "content") == text


def test_runs_repeated_across_pages():
    words = np.array([1, 2, 3, 4, 9, 1, 2, 3, 7, 7, 7, 7, 7], np.uint64)
    pages = np.array([0] * 5 + [1] * 3 + [2] * 5)
    assert dict(zip(*repeated_runs(words, pages, 3))) == {run_hashes(words[i:i + 3], 3)[0]: held for i, held in [(0, 2), (1, 1), (2, 1), (8, 1)]}


def test_text_that_a_site_repeats_is_removed_where_markup_is_silent(spark):
    menu = "<div>home news sport weather travel culture science shop</div>"
    own = lambda i: f"w{i} x{i} y{i} z{i}"
    rows = [(i, f"http://site.example/{i}", f"{menu}<div>{own(i)}</div>", "x") for i in range(5)]
    rows += [(8, None, None, "x"), (9, "http://site.example/9", "<article>home news sport weather travel culture science shop</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert got == {**{i: own(i) for i in range(5)}, 8: "", 9: "home news sport weather travel culture science shop"}


def test_copies_and_quotations_on_a_site_stay(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    menu, story, quote = text("menu", 12), text("story", 80), text("quote", 15)
    # Made-up pages: two near copies of a story, two pages with the same quotation, and others.
    own = {1: story, 2: story.replace("story40", "changed"), 3: f"{text('a', 60)} {quote}", 4: f"{quote} {text('b', 60)}", 5: text("c", 60)}
    rows = [(i, f"http://site.example/{i}", f"<div>{menu}</div><div>{t}</div>") for i, t in own.items()]
    rows += [(i + 10, f"http://copies.example/{i}", f"<div>{own[i]}</div>") for i in (1, 2)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == own | {11: own[1], 12: own[2]}


def test_notices_inside_articles_are_removed_and_shared_passages_stay(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    notice, passage, copied = text("notice", 12), text("passage", 12), text("copied", 40)
    page = lambda article, footer: f"<article>{article}</article><footer>{footer}</footer>"
    # Made-up pages: articles with a notice that other pages have in their footer, and copies of an article that footers quote.
    rows = [(i, f"http://site.example/{i}", page(f"<p>{text(f'own{i}x', 40)}</p><p>{notice}</p><p>{passage}</p>", "")) for i in range(5)]
    rows += [(i, f"http://site.example/{i}", page(text(f"own{i}x", 40), notice)) for i in (5, 6)]
    rows += [(i, f"http://copies.example/{i}", page(copied, text("copied", 12))) for i in (10, 11, 12, 13)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"{text(f'own{i}x', 40)}\n{passage}" for i in range(5)} | {i: text(f"own{i}x", 40) for i in (5, 6)}
                   | {i: copied for i in (10, 11, 12, 13)})


@pytest.mark.parametrize("piece", ["a<b ", "<!a ", "<script a ", "</x>", '<a b="', "<div>"])
def test_long_pages_without_whole_tags_take_little_time(piece):
    started = time.monotonic()
    page_blocks(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 20
