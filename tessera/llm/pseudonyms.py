"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is permuted within the set of values of its format by a keyed Feistel network, so equal
values get equal pseudonyms in all documents, different values stay different, and card numbers,
account numbers, network addresses and dates stay valid.  Nobody without the key can undo it.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import re
import string
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: For trials only; real runs pass a secret key of their own.
TRIAL_KEY = b"trial"
ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

#: Characters of an account number by country; for others the check digits alone tell where it ends.
IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 "
    "GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 "
    "PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SE24 SI19 SK24 SM27 TN24 TR26 UA29 VA22 VG24 XK20").split()}

PERSONAL = re.compile(r"""
    (?P<email>(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)
  | (?P<iban>\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b)
  | (?P<address>(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9]))
  | (?P<date>(?<![\w/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\5[0-9]{4})(?!(?![Tt][0-9]{2})[\w/-]|\.[0-9]))
  | (?P<card>(?<![\w.+-])(?:[0-9]{4}([\x20-])[0-9]{4}\7[0-9]{4}\7[0-9]{1,7}|[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}|[0-9]{13,19})(?!\w|-[0-9]))
  | (?P<phone>(?<![\w.])(?:\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[\x20./-]?[0-9]{2,4}){2,4}|(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w|-[0-9]))
""", re.VERBOSE)


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the numbers below ``size``.

    The Feistel network permutes the next power of four; results that are too large go through it
    again until one fits, which keeps the mapping one to one.
    """
    if size < 2:
        return value
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            digest = hashlib.blake2b(bytes([turn]) + right.to_bytes(width, "big"), key=key, digest_size=min(64, width + 8)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


@functools.cache
def _alphabet(c: str) -> str:
    """The characters that may stand for one: digits, small letters or capitals, or for a letter beyond
    ASCII those of its kind among the 64 code points around it; none for other characters."""
    if c.isascii():
        return next((k for k in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in k), "")
    first, kind = ord(c) // 64 * 64, unicodedata.category(c)
    return "".join(o for o in map(chr, range(first, first + 64)) if unicodedata.category(o) == kind) if c.isalpha() else ""


def permute_characters(text: str, key: bytes) -> str:
    """Permute among the texts with digits, capitals and small letters at the same places."""
    kinds = [_alphabet(c) for c in text]
    value = size = 0
    size = 1
    for c, kind in zip(text, kinds):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    value, out = permute(value, size, key), []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            value, digit = divmod(value, len(kind))
            c = kind[digit]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(payload: str) -> str:
    """The check digit that makes payload + digit a valid card number."""
    digits = [int(c) for c in reversed(payload)]
    return str(-sum(sum(divmod(2 * d, 10)) if i % 2 == 0 else d for i, d in enumerate(digits)) % 10)


def _fill(shape: str, digits: str) -> str:
    given = iter(digits)
    return "".join(next(given) if c.isdigit() else c for c in shape)


def _card(text: str, key: bytes) -> str:
    """Numbers without a valid check digit are no card numbers and stay."""
    digits = re.sub("[^0-9]", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return text
    payload = permute_characters(digits[:-1], key)
    return _fill(text, payload + luhn_digit(payload))


def _iban_check(country: str, rest: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02d}"


def _iban_end(text: str) -> int:
    """Where the account number that begins a text ends, as words in capitals or numbers may follow; 0 if none does."""
    for end in [len(text), *[i for i in range(len(text) - 1, 4, -1) if text[i] == " "]]:
        plain = text[:end].replace(" ", "")
        if len(plain) == IBAN_LENGTHS.get(plain[:2], len(plain)) and _iban_check(plain[:2], plain[4:]) == plain[2:4]:
            return end
    return 0


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    rest = permute_characters(plain[4:], key)
    given = iter(plain[:2] + _iban_check(plain[:2], rest) + rest)
    return "".join(c if c == " " else next(given) for c in text)


def _address(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key)
    return ".".join(str(b) for b in value.to_bytes(4, "big"))


def _date(text: str, key: bytes) -> str:
    """Dates with slashes are read day first, or month first where only that is a date.  The latter
    are permuted among themselves, so that they do not meet the pseudonyms of the former."""
    form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
    month_first = text[2] == "/" and int(text[3:5]) > 12
    if month_first:
        form = "%m/%d/%Y"
    try:
        day = dt.datetime.strptime(text, form).date()
    except ValueError:
        return text
    if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
        return text
    while True:
        day = dt.date.fromordinal(FIRST_DAY + permute(day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key))
        if not month_first or day.day > 12:
            return day.strftime(form)


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return f"{permute_characters(name, key)}@{domain}"


def _phone(text: str, key: bytes) -> str:
    """The country code stays, as it is part of the format."""
    code = re.match(r"\+[0-9]{1,3}(?=[ .(-])|", text)[0]
    return code + permute_characters(text[len(code):], key)


FORMATS: dict[str, Callable[[str, bytes], str]] = {
    "email": _email, "iban": _iban, "address": _address, "date": _date, "card": _card, "phone": _phone}


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """(text with pseudonyms, how many values were replaced)."""
    if not re.search("[0-9@]", text):
        return text, 0
    replaced, done, parts = 0, 0, []
    match = PERSONAL.search(text)
    while match:
        value, kind, start = match[0], match.lastgroup, match.start()
        if kind == "iban":
            value = value[:_iban_end(value)]
        if value:
            new = FORMATS[kind](value, hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest())
            replaced += new != value
            parts += [text[done:start], new]
            done = start + len(value)
        # What only looks like an account number may hold other values after its first four characters.
        match = PERSONAL.search(text, done if value else start + 4)
    return "".join([*parts, text[done:]]), replaced


def pseudonymised(text: Column | str, key: bytes) -> Column:
    """Struct of text and replaced (how many values); a null text stays null with 0."""
    @F.arrow_udf("text string, replaced long")
    def swap(texts: pa.Array) -> pa.Array:
        done = [(None, 0) if t is None else pseudonymise(t, key) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], ["text", "replaced"])
    return swap(text)


def pseudonymous_documents(spark: SparkSession, root: str, key: bytes = TRIAL_KEY) -> DataFrame:
    """Every text of ``documents`` with pseudonyms for personal values, and their number."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", pseudonymised("text", key).alias("done")).select("doc_id", "done.text", "done.replaced")
