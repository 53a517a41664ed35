"""Find credentials in texts.

Known shapes (assignments to password-like names, access key ids, long hexadecimal runs) are found
by pattern.  Other strings are tested for randomness: for the encoding that their characters
suggest, the coincidences of equal characters (the chi-squared statistic of a uniform alphabet),
the number of runs and the correlation of neighbours must all agree with a random string.  Among
these, the ones reported are those whose characters follow each other as they hardly do in words,
names and paths, with the share of false reports held down for each encoding and length by itself.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.01
#: Standard deviations that each test of the battery allows.
TOLERANCE = 3.3
REDACTED = "<secret>"

#: Alphabet sizes.
ENCODINGS = {"hex": 16, "base32": 32, "base64": 64}
#: Letters of European languages with their frequencies in thousandths, and the letters that often follow each.
LETTERS = dict(zip(string.ascii_lowercase, [85, 16, 32, 42, 140, 16, 19, 30, 74, 4, 9, 44, 27, 76, 63, 24, 4, 67, 68, 74, 36, 14, 13, 4, 13, 6]))
FOLLOWERS = dict(zip(string.ascii_lowercase, [
    "bcdgilmnprstuvy", "aeiloruy", "aehiklortu", "aeiorsu", "acdeilmnprstuvx", "aefiloru", "aehilnoru", "aeiort", "acdefglmnorstvz", "aeou", "aeilnos", "adeilostuy",
    "abeimopsu", "acdegiknostu", "bcdfilmnoprstuvw", "aehiloprstu", "u", "acdeikmnorstuy", "acehikmopstu", "aehiorstuy", "abcdegilmnprst", "aeio", "aehinor", "aceipt",
    "aeiops", "aeiouz"]))
#: How ordinary strings go on after a small letter, capital, digit or sign: with which of these.
NEXT_KIND = {"lower": (0.80, 0.08, 0.04, 0.08), "upper": (0.50, 0.43, 0.03, 0.04), "digit": (0.08, 0.07, 0.70, 0.15), "sign": (0.50, 0.20, 0.20, 0.10)}
FIRST_CODE, LAST_CODE = ord("+"), ord("z")


def _next_character_costs() -> str:
    """-1000 log of the chance of each character after each other in ordinary strings, comma-joined by code."""
    kinds = dict(zip(NEXT_KIND, (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")))
    kind_of = {c: kind for kind, members in kinds.items() for c in members}

    def cost(before: str, after: str) -> int:
        if before not in kind_of or after not in kind_of:
            return 0
        chance = NEXT_KIND[kind_of[before]][list(kinds).index(kind_of[after])]
        if not after.isalpha():
            return round(-1000 * math.log(chance / len(kinds[kind_of[after]])))
        usual = FOLLOWERS.get(before.lower(), string.ascii_lowercase)
        weights = {c: w * (1 if c in usual else 0.05) for c, w in LETTERS.items()}
        return round(-1000 * math.log(chance * weights[after.lower()] / sum(weights.values())))

    codes = [chr(c) for c in range(FIRST_CODE, LAST_CODE + 1)]
    return ",".join(str(cost(a, b)) for a in codes for b in codes)


def find_all(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: array of (start, end, match), in code points."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        return F.struct(end.alias("at"), F.array_append(seen["found"], F.struct(start.alias("start"), end.alias("end"), part["match"].alias("match"))).alias("found"))

    parts = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _spans(kind: str, found: Column, secret_length: Column | None = None) -> Column:
    """The matches as spans; ``secret`` is how many characters at the end are the secret itself."""
    def span(m: Column) -> Column:
        secret = F.length(F.regexp_extract(m["match"], ASSIGNMENT, 2)) if kind == "assign" else F.length(m["match"])
        return F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
                        m["match"].alias("match"), secret.alias("secret"))
    return F.transform(found, span)


def known_spans(text: Column) -> Column:
    """Spans of the known shapes, sorted by start and kind."""
    assigned = F.filter(_spans("assign", find_all(text, ASSIGNMENT)), lambda s: s["secret"] >= 6)
    return F.array_sort(F.concat(assigned, _spans("access", find_all(text, ACCESS_KEY)), _spans("hex", find_all(text, HEX_RUN))))


def other_strings(text: Column, known: Column) -> Column:
    """Long strings of encoding characters outside the known spans, numbers left out."""
    strings = F.filter(_spans("random", find_all(text, CANDIDATE)), lambda s: ~s["match"].rlike(r"^[0-9_/+-]+$"))
    apart = F.filter(strings, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return F.when(F.size(known) > 0, apart).otherwise(strings)


def encoding(value: Column) -> Column:
    return (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit("hex")).when(value.rlike("^[A-Z2-7]+$"), F.lit("base32"))
            .otherwise(F.lit("base64")))


def _codes(value: Column) -> Column:
    return F.transform(F.filter(F.split(value, ""), lambda c: c != ""), F.ascii)


def _evidence(value: Column, alphabet: Column) -> Column:
    """log of how much likelier the string is as a random one than as an ordinary one.

    An ordinary string exceeds e with a chance of at most exp(-e).  Text in capitals is taken as small letters.
    """
    costs = F.split(F.lit(_next_character_costs()), ",").cast("array<int>")
    codes = _codes(F.when(value.rlike("[a-z]"), value).otherwise(F.lower(value)))
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: F.element_at(costs, (a - FIRST_CODE) * (LAST_CODE - FIRST_CODE + 1) + b - FIRST_CODE + 1))
    return F.greatest(F.aggregate(pairs, F.lit(0), lambda total, cost: total + cost) / 1000 - (F.size(codes) - 1) * F.log(alphabet), F.lit(0.0))


def randomness(value: Column) -> Column:
    """(stratum, looks_random, evidence) of a string; exp(-evidence) bounds the chance
    that an ordinary string looks as random."""
    n = F.length(value).cast("double")
    pairs = n * (n - 1) / 2
    repeats = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), lambda total, c: total + F.when(c == "", F.lit(0.0)).otherwise(
        (n - F.length(F.replace(value, c, F.lit("")))) * (n - F.length(F.replace(value, c, F.lit(""))) - 1) / 2))
    kind = encoding(value)

    alphabet = F.when(kind == "hex", F.lit(float(ENCODINGS["hex"]))).when(kind == "base32", F.lit(float(ENCODINGS["base32"]))).otherwise(F.lit(float(ENCODINGS["base64"])))
    uniform = (repeats - pairs / alphabet) / F.sqrt(pairs / alphabet * (1 - 1 / alphabet))

    characters = string.ascii_letters + string.digits + "+/_-"
    bits = F.translate(value, characters, "".join(str(ord(c) % 2) for c in characters))
    changes = (n - F.length(F.replace(bits, F.lit("01"), F.lit("")))) / 2 + (n - F.length(F.replace(bits, F.lit("10"), F.lit("")))) / 2
    ones = F.length(F.replace(bits, F.lit("0"), F.lit(""))).cast("double")
    mean = 2 * ones * (n - ones) / n
    runs = (changes - mean) / F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))

    codes = _codes(value).cast("array<double>")
    middle = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda a, x: a + (x - middle) * (x - middle))
    together = F.aggregate(F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                                      lambda x, y: (x - middle) * (y - middle)), F.lit(0.0), lambda a, x: a + x)
    serial = together / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)

    random = (uniform <= TOLERANCE) & (F.abs(runs) <= TOLERANCE) & (F.abs(serial) <= TOLERANCE)
    stratum = F.concat_ws("-", kind, F.floor(F.log2(n)).cast("string"))
    return F.struct(stratum.alias("stratum"), random.alias("random"), _evidence(value, alphabet).alias("evidence"))


def evidence_limits(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """One row with ``limits``, a map from stratum to the least evidence that is reported.

    This is the Benjamini-Hochberg step-up rule within each encoding and doubling of length,
    over counts of evidence in steps of 1/4: the lowest limit at which the strings that text would
    put above it by chance are at most ``false_share`` of those found above it.
    """
    text = F.coalesce("text", F.lit(""))
    tested = (docs.where(text.rlike(CANDIDATE)).select(text.alias("text"), known_spans(text).alias("known"))  # a column, so found once for each text
              .select(F.explode(other_strings(F.col("text"), F.col("known"))).alias("span"))
              .select(randomness(F.col("span.match")).alias("r"))
              .groupBy("r.stratum", F.least(F.floor(F.col("r.evidence") * 4), F.lit(4000)).alias("step")).agg(F.count(F.lit(1)).alias("count")))
    above = F.expr("sum(count) over (partition by stratum order by step desc)")
    total = F.expr("sum(count) over (partition by stratum)")
    limits = (tested.select("stratum", "step", above.alias("above"), total.alias("total"))
              .where(F.col("total") * F.exp(-F.col("step") / 4) <= false_share * F.col("above"))
              .groupBy("stratum").agg((F.min("step") / 4).alias("least")))
    return limits.agg(F.map_from_entries(F.collect_list(F.struct("stratum", "least"))).alias("limits"))


def with_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``row`` (a struct of all columns), ``base`` (spans of known shapes) and ``spans`` (all).

    A span has start, kind (index in KINDS), end, match and secret (length of the secret at the
    match's end).  Null texts count as empty and have none; repeated rows are scanned alike.
    """
    text = F.coalesce("text", F.lit(""))
    limits = evidence_limits(docs, false_share).scalar()
    found = docs.select(F.struct("*").alias("row"), known_spans(text).alias("base"), limits.alias("limits"))
    text = F.coalesce("row.text", F.lit(""))

    def reported(span: Column) -> Column:
        r = randomness(span["match"])
        return F.coalesce(r["random"] & (r["evidence"] >= F.element_at("limits", r["stratum"])), F.lit(False))

    others = F.when(text.rlike(CANDIDATE), F.filter(other_strings(text, F.col("base")), reported))
    return found.select("row", "base", F.array_sort(F.concat("base", F.coalesce(others, F.slice("base", F.lit(1), F.lit(0))))).alias("spans"))


def redacted(docs: DataFrame, **options) -> DataFrame:
    """The documents, columns unchanged, with every secret in the text replaced by a mark."""
    def hide(text: Column, span: Column) -> Column:
        kept = F.substring(span["match"], F.lit(1), F.length(span["match"]) - span["secret"])
        return F.replace(text, span["match"], F.concat(kept, F.lit(REDACTED)))

    # The longest first: a secret may begin another one, whose end would stay readable.
    longest = F.reverse(F.array_sort(F.transform("spans", lambda s: F.struct(F.length(s["match"]), s["match"].alias("match"), s["secret"].alias("secret")))))
    text = F.when(F.size("spans") > 0, F.aggregate(longest, F.col("row.text"), hide)).otherwise(F.col("row.text"))
    found = with_secrets(docs, **options)
    return found.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def span_list(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts of the known shapes, their digest, all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return with_secrets(docs).select("row.doc_id", count("assign"), count("access"), count("hex"),
                                     F.sha2(span_list("base"), 256).alias("base_sha256"), span_list("spans").alias("spans"))
