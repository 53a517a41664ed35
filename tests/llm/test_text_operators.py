"""Operators on whole texts against plain Python, on small made-up rows and the test tables."""

from __future__ import annotations

import re
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import fingerprints, hamming, jaccard, language, mixing, packing, pseudonyms, secret_scan
from tessera.llm.fingerprints import fingerprint, likeness, with_paragraphs, without_paragraphs
from tessera.llm.words import word_count

DOCUMENT = "doc_id long, text string, lang string, source string, size long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_documents(spark):
    """Made-up rows: nulls, an empty text, a very long one, repeats, and columns with clashing names."""
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "one", "en", "a"), (4, "one", "en", None), (5, long_text, "fr", "b"),
            (6, long_text + " end", "fr", "b"), (7, " \n\t", None, "b"), (8, "A b C d E f", "en", "c"), (9, "a B c D e F", "en", "c"), (None, "one", "en", "a")]
    return spark.createDataFrame([(*r, 7, "x") for r in rows], DOCUMENT)


def brute_force_groups(rows) -> dict:
    """Smallest doc_id reachable by links, comparing every pair that shares a shingle."""
    sets, holders, parent = {}, defaultdict(list), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for doc_id, shingles in sets.items():
        common = defaultdict(int)
        for shingle in shingles:
            for other in holders[shingle]:
                common[other] += 1
            holders[shingle].append(doc_id)
        for other, both in common.items():
            if 100 * both >= 75 * (len(shingles) + len(sets[other]) - both):
                low, high = sorted((root(doc_id), root(other)))
                parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_near_copies_match_brute_force(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_copies(docs).collect()}
    assert got == brute_force_groups([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])


def test_near_copies_around_the_limit_and_in_large_groups(spark):
    rng, rows = np.random.default_rng(3), []
    for group in range(12):  # made-up texts whose copies differ in more and more words
        words = [f"g{group}w{i}" for i in rng.permutation(20 + 40 * group)]
        for copy in range(40):
            edited = list(words)
            for at in rng.integers(0, len(words), copy * len(words) // 400):
                edited[at] = f"e{rng.integers(1 << 40)}"
            rows.append((len(rows), " ".join(edited)))
    got = jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force_groups(rows)


def test_near_copies_of_many_short_texts(spark):
    rows = []
    for pair in range(20_000):  # made-up pairs of 7 to 12 words, the second with one word more
        words = [f"p{pair}w{i}" for i in range(8 + pair % 5)]
        rows += [(2 * pair, " ".join(words[:-1])), (2 * pair + 1, " ".join(words))]
    got = jaccard.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force_groups(rows)


def test_near_copies_of_odd_rows(spark):
    docs = odd_documents(spark)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_copies(docs).collect()}
    assert got == {1: (0, 1), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (29_996, 5), 6: (29_997, 5), 7: (0, 7), 8: (2, 8), 9: (2, 8), None: (1, None)}
    kept = jaccard.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (4, 6, 9) or doc_id is null").count() == 0 and kept.count() == 6
    assert jaccard.near_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    # Made-up texts: a table loaded twice, copies without ids, and one id for two texts.
    text = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, text("a")), (2, text("a", 41)), (3, text("b")), (None, text("b", 41)), (None, text("c")), (None, text("c", 41)), (4, text("d")), (4, text("e"))]
    kept = jaccard.without_near_copies(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert sorted((r["text"][0], r["doc_id"] or 0) for r in kept) == [("a", 1), ("b", 3), ("c", 0), ("d", 4), ("e", 4)]


def test_secrets_match_python_patterns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    # Made up for the test: short values, neighbouring matches and characters outside the basic plane.
    made_up = [(-1, "\U0001F600 PassWord: 'abc' secret=token: abcdefg AKIA" + "Q7" * 9), (-2, None), (-3, "api_key==zz99zz99" * 3), (-4, "deadbeef" * 4 + "g")]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made_up, "doc_id long, text string"))
    span_list = secret_scan.span_list
    got = secret_scan.with_secrets(docs).select("row.doc_id", "row.text", span_list("base").alias("base"), span_list("spans").alias("spans")).collect()
    assert len(got) == docs.count()
    assignment = re.compile(secret_scan.ASSIGNMENT.removeprefix("(?i)"), re.IGNORECASE | re.ASCII)
    for row in got:
        text = row["text"] or ""
        spans = [(m.start(), 0, m.end()) for m in assignment.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert row["base"] == ",".join(f"{secret_scan.KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))
        assert set(row["base"].split(",")) - {""} <= set(row["spans"].split(","))


def test_random_strings_are_found_and_text_is_left_alone(spark):
    rng = np.random.default_rng(5)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    # Made-up credentials without a name before them, and long ordinary words.
    rows = [(i, "see " + "".join(rng.choice(letters, 40)) + " here") for i in range(300)]
    rows += [(i, "the internationalization/misunderstanding-of_responsibilities there") for i in range(300, 900)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans long")
    found = {r["doc_id"] for r in secret_scan.with_secrets(docs).where(F.size("spans") > 0).select("row.doc_id").collect()}
    assert len([i for i in found if i < 300]) > 270 and not [i for i in found if i >= 300]
    hidden = secret_scan.redacted(docs)
    assert hidden.columns == docs.columns and hidden.where(f"text = 'see {secret_scan.REDACTED} here'").count() > 270


def test_few_short_random_strings_are_found(spark):
    rng = np.random.default_rng(8)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
    words = "user account payment request handler default config service image upload version report customer order invoice session network storage".split()
    # Made-up credentials of 20 to 40 characters, one in a hundred among made-up names and paths.
    rows = [(i, "AWS_SECRET_ACCESS_KEY=" + "".join(rng.choice(letters, 20 + i % 21))) for i in range(105)]
    for i in range(105, 10_500):
        chosen = rng.choice(words, rng.integers(4, 6))
        rows.append((i, [w := "_".join(chosen), w.upper(), "".join(c.title() for c in chosen), "/".join(chosen) + f"-{i}"][i % 4]))
    spans = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where(F.size("spans") > 0)
    found = {r["doc_id"] for r in spans.select("row.doc_id").collect()}
    assert len([i for i in found if i < 105]) >= 95 and len([i for i in found if i >= 105]) <= 1


def test_language_of_held_out_documents(spark, sf001):
    found = language.language_id(spark, sf001).toPandas()
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas()
    held_out = found[found["held_out"]].merge(truth)
    assert len(held_out) > 250 and (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97


def test_language_of_odd_rows(spark, sf001):
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    docs = odd_documents(spark).unionByName(spark.createDataFrame([(11, "123 %%% \U0001F600", None, None, 1, "")], DOCUMENT))
    got = {r["doc_id"]: r["found"] for r in docs.select("doc_id", language.identified(docs, model).alias("found")).collect()}
    assert {i for i, f in got.items() if f["lang_pred"] == "und"} == {1, 2, 7, 11}
    assert all(0 <= f["score"] <= 1 for f in got.values())
    assert language.accepted_documents(docs, model).columns == docs.columns
    unlearned = language.train(docs.limit(0))
    assert [tuple(r["f"]) for r in docs.select(language.identified(docs, unlearned).alias("f")).distinct().collect()] == [("und", 0.0, False)]


def test_fingerprints_add_up(spark):
    rows = [("a b c d\ne f g h\ni j k l", "i j k l\na b c d\ne f g h", "a b c d\ni j k l", "e f g h"), ("x", "y", "", "x"), (None, "", None, "")]
    df = spark.createDataFrame(rows, "text string, moved string, shorter string, cut string")
    prints = df.select(*[fingerprint(c).alias(c) for c in df.columns])
    first, second, third = prints.select("text", "moved", without_paragraphs("text", "cut").alias("without"), "shorter",
                                         with_paragraphs("shorter", "cut").alias("with"), likeness("text", "moved").alias("alike")).collect()
    assert first["text"] == first["moved"] == first["with"] and first["without"] == first["shorter"] and first["alike"] == 1
    assert second["text"] != second["moved"] and second["without"] == second["shorter"] and second["alike"] < 1
    assert third["text"] == third["moved"]


def test_targets_fill_sources_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 4000, None: 300}
    got = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, left, targets = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), sum(sizes.values()), {}
    while len(targets) < len(sizes):
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s, w in weights.items() if s not in targets and w * level > 3 * sizes[s]]
        for s in full or [s for s in sizes if s not in targets]:
            targets[s] = 3 * sizes[s] if full else weights[s] * level
            left -= targets[s] if full else 0
    assert got == pytest.approx(targets)


@pytest.mark.parametrize("rows_per_cell", [4096, 7])
def test_mix_meets_each_budget(spark, odd, monkeypatch, rows_per_cell):
    monkeypatch.setattr(mixing, "CELL_DOCUMENTS", rows_per_cell)
    got = mixing.source_mix(spark, odd).toPandas()
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "source").toPandas()
    assert got.set_index("doc_id")["size"].to_dict() == {i: len(WORD.findall(t or "")) for i, t in zip(docs["doc_id"], docs["text"])}
    assert (got["taken"] <= 3 * got["size"]).all()
    per_source = got.merge(docs).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (per_source["taken"] - per_source["target"]).abs().max() <= 0.5


def test_mix_is_the_same_when_few_sources_are_broadcast(spark, odd, monkeypatch):
    once = sorted(map(tuple, mixing.source_mix(spark, odd).collect()), key=repr)
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", 2)
    assert sorted(map(tuple, mixing.source_mix(spark, odd).collect()), key=repr) == once


def test_mixed_documents_hold_the_taken_words(spark):
    docs = odd_documents(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    total = docs.select(F.sum(word_count("text"))).first()[0]
    assert abs(mixed.select(F.sum(word_count("text"))).first()[0] - total) <= 3
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(1)
    longest, counts = np.sort(rng.choice(200, 9, replace=False)), rng.integers(1, 50, 9)

    def padded(boundaries):
        return sum(c * min(b for b in boundaries if b >= n) for n, c in zip(longest, counts))

    every = [[longest[i], longest[j], longest[-1]] for i in range(9) for j in range(9)]
    assert padded(packing.best_boundaries(longest, counts, 3)) == min(map(padded, every))


def test_batches_are_full_and_within_budget(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = packing.pack(docs.unionByName(docs.limit(5)), word_count("text"), token_budget=4096).toPandas()
    assert len(got) == docs.count() + 5 and not got.duplicated(["bucket", "batch", "slot"]).any()
    batches = got.groupby(["bucket", "batch"]).agg(docs=("slot", "size"), padded=("padded_length", "first"), longest=("length", "max"))
    assert (batches["longest"] <= batches["padded"]).all() and ((batches["docs"] * batches["padded"] <= 4096) | (batches["docs"] == 1)).all()
    short = batches["docs"] < np.maximum(4096 // batches["padded"].clip(lower=1), 1)
    assert (short.groupby("bucket").sum() <= 1).all()
    assert packing.pack(docs.limit(0), word_count("text")).count() == 0


def test_nearest_codes_match_brute_force(spark, odd, monkeypatch):
    monkeypatch.setattr(hamming, "SHARD_CODES", 100)
    got = hamming.nearest_embeddings(spark, odd).toPandas().sort_values(["query_id", "rank"])
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").toPandas()
    bits, ids = np.array([np.array(v) > 0 for v in vectors["embedding"]]), vectors["vec_id"].to_numpy()
    for query in ids[ids % 50 == 0]:
        apart = (bits != bits[ids == query][0]).sum(axis=1)
        best = sorted((d, i) for d, i in zip(apart, ids) if i != query)[:10]
        assert [(d, i) for d, i in got[got["query_id"] == query][["distance", "neighbour_id"]].itertuples(index=False)] == best


def test_pseudonyms_keep_format_and_identity(spark):
    key = b"made up for the test"
    # Made-up personal data.
    text = "Call +1 (555) 010-9999 or mail jane.roe7@example.com, card 4111 1111 1111 1111, born 1984-02-29, from 10.0.0.1, v2.0. 31.02.1999 GB82 WEST 1234 5698 7654 32"
    new, replaced = pseudonyms.pseudonymise(text, key)
    assert replaced == 6 and new == pseudonyms.pseudonymise(text, key)[0] and new != pseudonyms.pseudonymise(text, b"other")[0]
    assert re.sub("[0-9]", "9", re.sub("10.0.0.1|[0-9]+(\\.[0-9]+){3}", "", new))[:20] == re.sub("[0-9]", "9", text)[:20]
    card = re.search(r"card ([0-9 ]+),", new)[1].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert "31.02.1999" in new and "v2.0." in new and "@example.com" in new and "jane.roe7" not in new
    assert sorted(pseudonyms.permute(v, 1000, key) for v in range(1000)) == list(range(1000))
    rows = spark.createDataFrame([(None,), ("",), (text,)], "text string").select(pseudonyms.pseudonymised("text", key).alias("p")).collect()
    assert [r["p"]["replaced"] for r in rows] == [0, 0, 6] and rows[0]["p"]["text"] is None


def test_letters_of_other_scripts_are_replaced_and_unvalidated_numbers_stay():
    # Made-up personal data.
    new, replaced = pseudonyms.pseudonymise("иван.Петров@mail.ru müller@post.example", b"made up for the test")
    first, second = new.split()
    assert replaced == 2 and first[4] == "." and first.endswith("@mail.ru") and "иван" not in first and "етров" not in first and second.endswith("@post.example") and "müller" not in second
    assert first[:4].islower() and first[5].isupper() and first[6:11].islower() and first[:11].replace(".", "").isalpha()
    for text in ("order 4111 1111 1111 1112", "at 1700000000123 ms"):
        assert pseudonyms.luhn_digit(re.sub("[^0-9]", "", text)[:-1]) != re.sub("[^0-9]", "", text)[-1]
        assert pseudonyms.pseudonymise(text, b"made up for the test") == (text, 0)


@pytest.mark.parametrize("before, value, after", [
    ("", "BE68 5390 0754 7034", " BIC"), ("", "BE68539007547034", " 2024 EUR"), ("to ", "AT61 1904 3002 3457 3201", " ABCD 12"), ("born ", "10/25/1990", "."),
    ("at ", "1990-05-17", "T08:00:00Z"), ("AB12 ", "4111 1111 1111 1111", "")])
def test_personal_values_beside_other_words_are_replaced(before, value, after):
    # Made-up personal data.
    new, replaced = pseudonyms.pseudonymise(before + value + after, b"made up for the test")
    assert replaced == 1 and new.startswith(before) and new.endswith(after) and len(new) == len(before + value + after) and value not in new


def test_dates_with_the_month_first_stay_different():
    key = b"made up for the test"
    dates = [f"{a:02d}/{b:02d}/1990" for a in range(1, 32) for b in range(1, 32) if (a <= 12 or b <= 12) and max(a, b) <= 28]
    new = [pseudonyms.pseudonymise(d, key)[0] for d in dates]
    assert len(set(new)) == len(dates) and all((int(d[3:5]) > 12) == (int(n[3:5]) > 12) for d, n in zip(dates, new))


def test_a_secret_that_begins_another_hides_both(spark):
    # Made-up credentials.
    docs = spark.createDataFrame([(1, "token=abc123 and token=abc123456 end")], "doc_id long, text string")
    assert secret_scan.redacted(docs).first()["text"] == "token=<secret> and token=<secret> end"


def test_nearest_codes_of_repeated_rows(spark, odd):
    once = spark.read.parquet(f"{odd}/embeddings.parquet").select(F.col("vec_id").alias("id"), hamming.sign_code("embedding").alias("code")).dropDuplicates(["id"])
    found = lambda codes: {tuple(r) for r in hamming.nearest_codes(codes, codes.where("id % 50 = 0")).collect()}
    assert found(once) == found(once.unionByName(once)) and hamming.nearest_codes(once.limit(0), once.limit(0)).count() == 0


def test_likeness_follows_the_shared_words(spark):
    rng = np.random.default_rng(9)
    words = [f"w{i}" for i in rng.permutation(4000)]
    # Made-up texts: equal up to a share of their words, and long repetitive ones with two thirds of the words.
    pairs = [(" ".join(words[:3000]), " ".join(words[:3000 - n] + words[3000:3000 + n // 3] * 3)) for n in (0, 300, 900)]
    pairs += [("same " * n, "same " * (2 * n // 3)) for n in (300, 65_538, 200_000)]
    alike = [r[0] for r in spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i long, a string, b string").select(
        "i", fingerprint("a").alias("a"), fingerprint("b").alias("b")).orderBy("i").select(likeness("a", "b")).collect()]
    assert alike[0] == 1 and 0.8 < alike[1] < 1 and 0.5 < alike[2] < alike[1] and all(0.8 < a < 1 for a in alike[3:])


def test_a_text_full_of_hashes_takes_little_time(spark):
    hashes = [f"{i:040x}" for i in range(5000)]  # made-up hexadecimal runs
    docs = spark.createDataFrame([(1, " ".join(f"{h} Qw7Zr{h[-4:]}Kp2xYt9mGh4Lz" for h in hashes))], "doc_id long, text string")
    started = time.monotonic()
    assert secret_scan.with_secrets(docs).select(F.size("base")).first()[0] == 5000 and time.monotonic() - started < 60


@pytest.mark.parametrize("rows", [0, 2])
def test_batches_of_the_pipeline_hold_their_texts(spark, sf0001, tmp_path, rows):
    """All documents twice, or none at all."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    (docs.unionByName(docs) if rows else docs.limit(0)).write.parquet(f"{tmp_path}/documents.parquet")
    batches = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert {"bucket", "batch", "slot", "text"} <= set(batches.columns) and bool(len(batches)) == bool(rows)
    assert all(len(WORD.findall(text or "")) == length for text, length in zip(batches["text"], batches["length"]))
    if rows:
        batch = batches[(batches["bucket"] == batches["bucket"].max()) & (batches["batch"] == 0)]
        assert batch["length"].max() <= batch["padded_length"].iloc[0] and sorted(batch["slot"]) == list(range(len(batch)))


def test_comparing_many_fingerprints_takes_little_memory():
    rows = 4000
    prints = pa.array([np.random.default_rng(i).bytes(fingerprints.WIDTH).hex() for i in range(rows)])
    tracemalloc.start()
    assert fingerprints.shares_in_common(prints, prints).to_pylist() == [1.0] * rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * rows * fingerprints.WIDTH
