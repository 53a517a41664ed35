"""Byte-pair encoding as a streaming transducer, and decoding back to text.

Merge rules apply in the order of the merge list.  What follows a text can only change how its end is
cut: a rule that joins ``u`` and ``v`` across the point from which two texts differ moves that point
back by ``len(u)``, and only a later rule whose second part begins with ``u`` can move it further.
The longest such chain of rules is the merge list's sufficient lookahead.  Tokens that end so many
bytes before the end of what was read are final, so a run of any length is encoded in a buffer of
fixed size.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Letters and digits that Unicode has added since version 16, by which vocabularies of this kind split texts.
NEWER = (r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d\U000107bb-\U000107bf"
         r"\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
         r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
         r"\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
         r"\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
         r"\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
         r"\U000323b0-\U00033479\U0003d000-\U0003fc3f")
#: How texts are cut before merging: contractions, words, numbers, signs and white space.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{sign}+|\s+(?!\S)|\s+"
#: White space, and the digits other than 0 to 9, up to U+024F.
SPACE, FRACTIONS = r"[\t-\r\x20\x85\xa0]", r"\xb2\xb3\xb9\xbc-\xbe"
#: Parts up to this many characters are remembered with their ids: the latest ones, twice this many at most.
REMEMBERED_CHARACTERS, REMEMBERED_PARTS = 64, 1 << 19
_BLOCK = 4096
_NEVER = 1 << 62


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """How many further bytes settle a token boundary, whatever follows them."""
    reach: dict[bytes, int] = {}
    for first, second in merges:
        before = max((reach.get(second[:end], 0) for end in range(1, len(second) + 1)))
        reach[first] = max(reach.get(first, 0), len(first) + before)
    return max(reach.values(), default=0)


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("\xa1"), ord("\xac") + 1), *range(ord("\xae"), ord("\xff") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary: the ids of all tokens, the merge list and the special tokens."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.special = special
        self.bytes_of = {i: t for t, i in tokens.items()} | {i: t.encode() for t, i in special.items()}
        self.lookahead = sufficient_lookahead(merges)
        self._byte_ids = [tokens[bytes([b])] for b in range(256)]
        self._order = {(tokens[a], tokens[b]): rank for rank, (a, b) in enumerate(merges)}
        self._joined = [tokens[a + b] for a, b in merges]
        self._buffer = 2 * self.lookahead + max(map(len, tokens))
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}
        self._compile()

    @classmethod
    def from_file(cls, path: str) -> BytePairs:
        """Read a tokenizer file in JSON; ValueError if it has parts that this encoder doesn't know."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, split = stored["model"], stored["pre_tokenizer"]
        extra = [t for t in stored["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]]
        if model["type"] != "BPE" or stored["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or extra:
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        return cls({raw(t): i for t, i in model["vocab"].items() if t not in special}, [(raw(a), raw(b)) for a, b in merges], special)

    def _compile(self) -> None:
        self._newer = regex.compile(f"[{NEWER}]")
        # Texts of Latin letters are cut by a pattern that runs faster and means the same there.
        self._beyond_latin = re.compile("[\u0250-\U0010ffff]")
        self._latin_parts = re.compile(PARTS.replace(r"\s", SPACE).replace(r"\S", f"[^{SPACE[1:]}").format(
            letter=rf"[^\W\d_{FRACTIONS}]", digit=rf"[\d{FRACTIONS}]", sign=rf"(?:[^\w{SPACE[1:]}|_)"))
        self._parts = regex.compile(PARTS.format(letter=r"\p{L}", digit=r"\p{N}", sign=r"[^\s\p{L}\p{N}]"))
        self._older_parts = regex.compile("(?V1)" + PARTS.format(letter=rf"[\p{{L}}--[{NEWER}]]", digit=rf"[\p{{N}}--[{NEWER}]]",
                                                                 sign=rf"[[^\s\p{{L}}\p{{N}}]||[{NEWER}]]"))
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not isinstance(v, (re.Pattern, regex.Pattern))} | {"_known": {}, "_known_before": {}}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._compile()

    def merged(self, data: bytes) -> list[int]:
        """Token ids of the whole of ``data``: the pair that is first in the merge list is joined first, from the left."""
        ids, order = [self._byte_ids[b] for b in data], self._order
        ranks = [order.get(pair, _NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (first := min(ranks)) != _NEVER:
            at = ranks.index(first)
            ids[at] = self._joined[first]
            del ids[at + 1], ranks[at]
            if at:
                ranks[at - 1] = order.get((ids[at - 1], ids[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = order.get((ids[at], ids[at + 1]), _NEVER)
        return ids

    def merged_buffer(self, data: bytes) -> list[int]:
        """The same for hundreds of bytes: pairs wait in a queue, so that each join costs little."""
        ids, order = [self._byte_ids[b] for b in data], self._order
        following, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(order[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in order]
        heapify(queue)
        while queue:
            rank, at, pair = heappop(queue)
            right = following[at]
            if right >= len(ids) or (ids[at], ids[right]) != pair:
                continue  # one of the two has been joined with another since
            ids[at], ids[right], following[at] = self._joined[rank], -1, following[right]
            if following[at] < len(ids):
                before[following[at]] = at
            for left in (before[at], at):
                if left >= 0 and following[left] < len(ids) and (pair := (ids[left], ids[following[left]])) in order:
                    heappush(queue, (order[pair], left, pair))
        return [i for i in ids if i >= 0]

    def stream(self, pieces: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one part that arrives in pieces, each as soon as nothing can change it."""
        held = b""
        for piece in pieces:
            for start in range(0, len(piece), self._buffer):
                held += piece[start:start + self._buffer]
                if len(held) >= self._buffer:
                    final = 0
                    for token in self.merged_buffer(held):
                        if final + len(self.bytes_of[token]) > len(held) - self.lookahead:
                            break
                        final += len(self.bytes_of[token])
                        yield token
                    held = held[final:]
        yield from self.merged_buffer(held)

    def _part(self, part: str) -> bytes:
        """Packed ids of one part of a text."""
        if len(part) > REMEMBERED_CHARACTERS:
            return array("I", self.stream(part[i:i + _BLOCK].encode() for i in range(0, len(part), _BLOCK))).tobytes()
        ids = self._known_before.get(part) or array("I", self.merged(part.encode())).tobytes()
        if len(self._known) >= REMEMBERED_PARTS:
            self._known, self._known_before = {}, self._known
        self._known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self._specials and self._specials.search(text):
            return b"".join(np.array([self.special[t]], "<u4").tobytes() if t in self.special else self._ordinary(t)
                            for t in self._specials.split(text) if t)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        parts = self._latin_parts
        if self._beyond_latin.search(text):
            parts = self._older_parts if self._newer.search(text) else self._parts
        known, part = self._known.get, self._part
        return b"".join([known(p) or part(p) for p in parts.findall(text)])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids.

        Characters may be spread over tokens, so a decoder keeps the bytes of an unfinished one between
        blocks.  Bytes that are no text become U+FFFD; an id outside the vocabulary is a KeyError.
        """
        decoder, numbers = codecs.getincrementaldecoder("utf-8")("replace"), np.frombuffer(ids, "<u4")
        of = self.bytes_of.__getitem__
        blocks = [decoder.decode(b"".join(map(of, numbers[i:i + _BLOCK].tolist()))) for i in range(0, len(numbers), _BLOCK)]
        return "".join(blocks) + decoder.decode(b"", True)


def encoded(docs: DataFrame, vocabulary: BytePairs, text: str = "text") -> Column:
    """Packed ids of a text column of ``docs``; no ids for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


def decoded(docs: DataFrame, vocabulary: BytePairs, ids: str = "ids") -> Column:
    """The text of a column of packed ids; null ids count as none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(i.as_py() or b"") for i in column], pa.string())

    return decode(ids)


def token_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every text of ``documents`` and decode it again, with digests of ids and text.

    ``vocabulary`` is the path of a tokenizer file; by default byte_bpe_50k.json in the folder that
    TOKENIZER_DIR names.  It is read once and sent to the executors, a few megabytes.
    """
    pairs = BytePairs.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    tokens = docs.select("doc_id", encoded(docs, pairs).alias("ids"))
    return tokens.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(decoded(docs, pairs), 256).alias("decoded_sha256"))
