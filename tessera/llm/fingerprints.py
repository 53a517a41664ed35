"""Fingerprints of documents that add up.

Each paragraph (line) is hashed to a wide vector and a document's fingerprint is the sum of its
paragraphs' vectors, so the order of paragraphs does not matter, and a paragraph is inserted or
deleted by adding or subtracting its own fingerprint.  A vector has two parts:

* four 64-bit numbers, summed modulo 2**64, which tell whether two multisets of paragraphs are equal;
* 256 counters, summed modulo 2**32, into which the paragraph's word triples are
  counted with random signs.  Counters of different triples cancel out on average, so the distance of
  two fingerprints tells how much text they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.texthash import mix, range_hashes, shingle_hashes, text_slices, word_hashes

EXACT_LANES = 4
COUNTERS = 256
WIDTH = 8 * EXACT_LANES + 4 * COUNTERS
#: So many fingerprints are compared at a time, since their numbers take several times the room of the text.
SLICE_ROWS = 512


def _fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of WIDTH bytes per text."""
    rows = len(offsets) - 1
    filled = offsets[:-1][np.diff(offsets) > 0]
    starts = np.union1d(filled, np.flatnonzero(data == 10) + 1)
    starts = starts[starts < len(data)]
    stops = np.append(starts, len(data))[1:]
    stops = stops - (data[stops - 1] == 10)  # without the line end
    owner = np.searchsorted(offsets, starts, "right") - 1
    paragraphs = range_hashes(data, starts, stops, any_case=False)
    exact = np.zeros((rows, EXACT_LANES), np.uint64)
    for lane in range(EXACT_LANES):
        np.add.at(exact[:, lane], owner, mix(paragraphs + np.uint64(lane + 1)))

    words, firsts = word_hashes(data, np.append(starts, len(data)))
    triples, at = shingle_hashes(words, firsts, 3)
    counter = owner[at] * COUNTERS + (triples % np.uint64(COUNTERS)).astype(np.int64)
    signs = np.where(triples >> np.uint64(63), 1.0, -1.0)
    counters = np.bincount(counter, signs, rows * COUNTERS).astype(np.int64).astype(np.uint32)
    return np.hstack([exact.view(np.uint8), counters.reshape(rows, COUNTERS).view(np.uint8)])


def _to_hex(raw: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in raw], pa.string())


def _lanes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(bytes.fromhex(x) if x else bytes(WIDTH) for x in column.to_pylist()), np.uint8).reshape(len(column), WIDTH)
    return (np.ascontiguousarray(raw[:, :8 * EXACT_LANES]).view(np.uint64), np.ascontiguousarray(raw[:, 8 * EXACT_LANES:]).view(np.uint32))


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text as hexadecimal text; null and empty texts have that of no paragraph."""
    @F.arrow_udf("string")
    def summed(texts: pa.Array) -> pa.Array:
        parts = [_to_hex(_fingerprints(data, offsets)) for _, data, offsets in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())
    return summed(text)


def _combined(first: Column | str, second: Column | str, sign: int) -> Column:
    @F.arrow_udf("string")
    def combine(a: pa.Array, b: pa.Array) -> pa.Array:
        lanes = [x + y if sign > 0 else x - y for x, y in zip(_lanes(a), _lanes(b))]
        return _to_hex(np.hstack([x.view(np.uint8) for x in lanes]))
    return combine(first, second)


def with_paragraphs(of_document: Column | str, of_inserted: Column | str) -> Column:
    """Fingerprint after paragraphs with the second fingerprint are inserted anywhere."""
    return _combined(of_document, of_inserted, 1)


def without_paragraphs(of_document: Column | str, of_deleted: Column | str) -> Column:
    """Fingerprint after paragraphs with the second fingerprint are deleted."""
    return _combined(of_document, of_deleted, -1)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimated share of word triples that two texts have in common, 0 to 1; 1 if equal."""
    return F.arrow_udf(shares_in_common, "double")(first, second)


def shares_in_common(a: pa.Array, b: pa.Array) -> pa.Array:
    parts = [np.zeros(0)]
    for at in range(0, len(a), SLICE_ROWS):
        (exact_a, counters_a), (exact_b, counters_b) = _lanes(a.slice(at, SLICE_ROWS)), _lanes(b.slice(at, SLICE_ROWS))
        apart = ((counters_a - counters_b).view(np.int32).astype(np.float64) ** 2).sum(axis=1)
        size = sum((c.view(np.int32).astype(np.float64) ** 2).sum(axis=1) for c in (counters_a, counters_b))
        alike = np.clip(1 - apart / np.maximum(size, 1), 0, 1)
        parts.append(np.where((exact_a == exact_b).all(axis=1), 1.0, np.where(size > 0, alike, 0.0)))
    return pa.array(np.concatenate(parts))
