"""Byte pairs, texts with the middle last, and periodic runs against plain Python."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import byte_pairs, fill_in_middle, periodic_runs
from tests.llm.test_text_operators import odd_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs.from_file(VOCABULARY)


def made_up_texts(seed: int) -> list[str]:
    """Texts of few different pieces, and long runs of letters without a space."""
    rng = np.random.default_rng(seed)
    pieces = np.array(["a", "b", "the", "ing", " ", "\n", "\t", "\u3000", "\xe9", "e\u0301", "'", "ll", "'ve", "1", "==", "<|endoftext|>", "\U0001f600", "\u0558", "\U00018d80"])
    texts = ["".join(rng.choice(pieces[:rng.integers(1, len(pieces) + 1)], rng.integers(0, 60))) for _ in range(1500)]
    letters = np.array(list("etaoinshrdlucmfwyp"))
    return texts + ["".join(rng.choice(letters[:rng.integers(1, len(letters) + 1)], 6000)) for _ in range(40)]


def test_ids_match_the_tokenizers_library(spark, odd, pairs):
    library = Tokenizer.from_file(VOCABULARY)
    texts = made_up_texts(1) + [r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    for text in texts:
        ids = pairs.encode(text)
        assert ids == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert pairs.decode(ids) == text
    any_ids = np.random.default_rng(2).integers(0, 50_257, 20_000)  # mostly no valid text
    assert pairs.decode(any_ids.astype("<u4").tobytes()) == library.decode(any_ids.tolist(), skip_special_tokens=False)


def test_lookahead_settles_tokens(pairs):
    """What is final that many bytes before the end stays, whatever follows; a short merge list has a short lookahead."""
    assert byte_pairs.sufficient_lookahead([(b"a", b"b"), (b"c", b"ab")]) == 2
    assert byte_pairs.sufficient_lookahead([(b"c", b"ab"), (b"a", b"b")]) == 1 and byte_pairs.sufficient_lookahead([]) == 0
    rng = np.random.default_rng(3)
    for _ in range(60):
        text = "".join(rng.choice(list("etaoinsh"), 700)).encode()
        cuts = {tuple(pairs.merged_buffer(text[:500] + end)) for end in (b"", text[500:], b"s" * 40, b"ing")}
        sure = 500 - pairs.lookahead
        ends = [[int(e) for e in np.cumsum([len(pairs.bytes_of[i]) for i in ids]) if e <= sure] for ids in cuts]
        assert all(e == ends[0] for e in ends) and ends[0]
        assert pairs.merged(text) == pairs.merged_buffer(text) == list(pairs.stream(text[i:i + 7] for i in range(0, len(text), 7)))


def test_tokens_of_odd_rows(spark, pairs):
    docs = odd_documents(spark).withColumn("ids", F.lit("x"))
    tokens = docs.select("doc_id", "text", byte_pairs.encoded(docs, pairs).alias("packed"))
    rows = tokens.select("*", byte_pairs.decoded(tokens, pairs, "packed").alias("back")).collect()
    assert len(rows) == docs.count() and all(r["back"] == (r["text"] or "") for r in rows)
    assert tokens.limit(0).select(byte_pairs.decoded(tokens, pairs, "packed")).count() == 0


@pytest.mark.parametrize("values", [
    range(0), range(1), range(200_000), range(0, 200_000, 3), range(0, 5_000_000, 9_999), [5, 6, 7, 65_535, 65_536, 65_537, 400_000],
    np.flatnonzero(np.random.default_rng(4).random(300_000) < 0.4), [*range(70_000), *range(70_001, 140_000, 2), 500_000]])
def test_boundary_set_finds_every_rank(values):
    values = np.array(values, np.int64)
    found = fill_in_middle.BoundarySet(values)
    assert len(found) == len(values)
    ranks = range(len(values)) if len(values) < 5000 else [*range(300), *range(0, len(values), 997), len(values) - 1]
    assert [found.select(r) for r in ranks] == values[list(ranks)].tolist()


def test_middles_move_and_come_back(spark, odd):
    docs = odd_documents(spark).select("doc_id", "text").unionByName(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text"))
    # Made-up texts with marks and with characters of one to four bytes.
    docs = docs.unionByName(spark.createDataFrame([(10**6 + i, t * (i % 7)) for i in range(200) for t in ("a\xe9\u20ac\U0001f600<", "x<S>y", "< P>\n")], docs.schema))
    cut = fill_in_middle.fill_in_middle(docs.withColumn("output", F.lit(1)), "doc_id")
    rows = cut.select("row.*", "n", "form", "prefix_chars", "middle_chars", cut["output"].alias("new"), fill_in_middle.restored(cut["output"], "form").alias("back")).collect()
    assert len(rows) == docs.count() and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text, digest = r["text"] or "", hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(text) + 1) for x in h[:2])
        form = "plain" if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
        assert (r["form"], r["n"], r["back"]) == (form, len(text), text)
        assert r["new"] == {"plain": text, "psm": prefix + suffix + middle, "spm": suffix + prefix + middle}[form]
        assert (r["prefix_chars"], r["middle_chars"]) == ((None, None) if form == "plain" else (low, high - low))


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing all words at every distance."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            alike = i + q < len(words) and words[i] == words[i + q]
            if alike and start is None:
                start = i
            elif not alike and start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_match_brute_force():
    rng, texts = np.random.default_rng(5), []
    for case in range(3000):  # made-up words from few letters, half of them with repeated stretches
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 130)).tolist()
        for start in rng.integers(0, len(words), 3) if words and case % 2 else []:
            period = rng.integers(1, 20)
            for i in range(start, min(len(words), start + period * rng.integers(3, 7))):
                words[i] = words[start + (i - start) % period]
        texts.append([f"w{w}" for w in words])
    for words, runs in zip(texts, periodic_runs.runs_of_texts(texts), strict=True):
        assert [tuple(r) for r in runs.tolist()] == plain_runs(words)


def test_long_repeats_take_little_time():
    assert periodic_runs.periodic_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    assert periodic_runs.periodic_runs(np.arange(300_000) % 7001).tolist() == [[0, 300_000, 7001]]


def test_transforms_convolve_exactly():
    rows = np.random.default_rng(6).integers(0, periodic_runs.PRIME, (3, 32)).astype(np.uint64)
    assert (periodic_runs.inverse_transform(periodic_runs.transform(rows)) == rows).all()


def test_repeats_collapse_to_one_period(spark):
    rows = [(1, "a b a b a b a b c"), (2, "x " * 6), (3, None), (4, "a b c"), (None, "a A a A a A a A"), (6, "q " * 5), (7, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", periodic_runs.without_repeats("text").alias("found")).collect()}
    assert {i: f["collapsed"] for i, f in got.items()} == {1: "a b c", 2: "x", 3: "", 4: "a b c", None: "a A", 6: "q q q q q", 7: ""}
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert report[1][1:6] == (1, 0, 8, 2, 4000) and report[2][1:6] == (1, 0, 6, 1, 6000) and report[4][1:6] == (0, None, None, None, None)
    assert report[1]["runs_sha256"] == hashlib.sha256(b"0,8,2\n").hexdigest() and report[3]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
