"""Find stretches of text that repeat one period of words at least four times.

A run of period q, with B the power of two up to q, holds two neighbouring blocks of B words that both
occur again q words later.  So at each scale B every aligned block is slid over the words that follow
it: the sum of squared differences, a convolution, is zero exactly where the block occurs again.
Distances at which neighbouring blocks agree are seeds, which are extended word by word to maximal
runs.  Blocks with a word that does not come back in time can hold no run and are passed over.

By Fine and Wilf's theorem a seed inside a run with a shorter period only finds that run again, so it is
left out.  What remains is at most one seed for each maximal repetition, of which a text has fewer than
words.  The work is thus in proportion to n log(n)**2, whatever the text looks like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import WORD

LEAST_LENGTH, LEAST_PERIODS = 6, 4
#: A prime for which 3 generates all residues; 2**23 divides PRIME - 1.
PRIME, GENERATOR = 998_244_353, 3
#: Numbers transformed at once, and words whose texts are searched together.
_BATCH, _SLICE_WORDS = 1 << 18, 1 << 17


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The powers of a root of unity for transforms of ``size``, as far as needed."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.ones(1, np.uint64)
    step = pow(root, -1, PRIME) if inverse else root
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, whose length is a power of two, in bit-reversed order."""
    count, size = rows.shape
    prime, width = np.uint64(PRIME), size
    while width > 1:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, width // 2), 2, 0)
        rows = np.stack([(low + high) % prime, (low + prime - high) * _roots(width, False) % prime], axis=2).reshape(count, size)
        width //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows that :func:`transform` was given."""
    count, size = rows.shape
    prime, width = np.uint64(PRIME), 2
    while width <= size:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, width // 2), 2, 0)
        high = high * _roots(width, True) % prime
        rows = np.stack([(low + high) % prime, (low + prime - high) % prime], axis=2).reshape(count, size)
        width *= 2
    return rows * np.uint64(pow(size, -1, PRIME)) % prime


def occurrences(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each block of ``size`` words: at which distances from size to 2 * size - 1 it occurs again.

    Words are numbers from 0 to PRIME - 1.  Sums are exact modulo PRIME: each occurrence is found, and a sum
    that is a multiple of PRIME may show one too many.
    """
    prime = np.uint64(PRIME)
    blocks = words[starts[:, None] + np.arange(size)]
    after = words[starts[:, None] + np.arange(size, 3 * size)]
    backward = np.zeros_like(after)
    backward[:, (-np.arange(size)) % (2 * size)] = blocks
    products = inverse_transform(transform(after) * transform(backward) % prime)[:, :size]
    squares = np.cumsum(after * after % prime, axis=1)
    window = squares[:, size - 1:2 * size - 1].copy()
    window[:, 1:] -= squares[:, :size - 1]
    total = window + (blocks * blocks % prime).sum(axis=1)[:, None]
    return total % prime == 2 * products % prime


def _extended(words: np.ndarray, start: int, distance: int) -> tuple[int, int]:
    """First word and end of the longest stretch around ``start`` whose words agree at ``distance``."""
    step, low = 16, start
    while low:
        first = max(0, low - step)
        differ = np.flatnonzero(words[first:low] != words[first + distance:low + distance])
        if len(differ):
            low = first + int(differ[-1]) + 1
            break
        low, step = first, 2 * step
    step, high, limit = 16, start, len(words) - distance
    while high < limit:
        last = min(limit, high + step)
        differ = np.flatnonzero(words[high:last] != words[high + distance:last + distance])
        if len(differ):
            high += int(differ[0])
            break
        high, step = last, 2 * step
    return low, high + distance


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of equal numbers, by start and then period.

    A run has its smallest period, at least LEAST_PERIODS times that and LEAST_LENGTH words, and no
    neighbour that continues it.
    """
    n, found = len(words), {}
    if n < LEAST_LENGTH:
        return np.zeros((0, 3), np.int64)
    order = np.argsort(words, kind="stable")
    back = np.full(n, n)  # how far on each word comes again
    same = words[order[1:]] == words[order[:-1]]
    back[order[:-1][same]] = np.diff(order)[same]
    words = words.astype(np.uint64)
    size = 1
    while LEAST_PERIODS * size <= n:
        blocks = n // size
        soon = np.maximum.reduceat(back[:blocks * size], np.arange(0, blocks * size, size)) < 2 * size
        soon[np.arange(blocks) * size + 3 * size > n + size] = False
        beside = np.zeros(blocks, bool)
        beside[:-1] |= soon[1:]
        beside[1:] |= soon[:-1]
        chosen = np.flatnonzero(soon & beside)
        if len(chosen):
            _search(words, chosen, size, found)
        size *= 2
    runs = np.array([(start, length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(words: np.ndarray, chosen: np.ndarray, size: int, found: dict) -> None:
    """Add the runs with periods from ``size`` to 2 * size - 1 that the chosen blocks lie in."""
    covered = np.zeros(len(words) + 1, np.int64)
    for start, length in found:
        covered[start] = max(covered[start], start + length)
    covered = np.maximum.accumulate(covered)
    padded = np.concatenate([words, np.full(2 * size, PRIME - 1, np.uint64)])
    seeds = []
    last_block, last_row = -2, np.zeros(size, bool)
    for first in range(0, len(chosen), max(1, _BATCH // (2 * size))):
        part = chosen[first:first + max(1, _BATCH // (2 * size))]
        again = occurrences(padded, part * size, size)
        again &= part[:, None] * size + np.arange(size, 2 * size) + size > covered[part * size][:, None]
        # A seed is a distance at which a block and the one before agree, but not the two before them.
        before = np.vstack([last_row[None], again[:-1]]) & (np.diff(part, prepend=last_block) == 1)[:, None]
        both = again & before
        earlier = np.vstack([np.zeros((1, size), bool), both[:-1]]) & (np.diff(part, prepend=last_block) == 1)[:, None]
        rows, shifts = np.nonzero(both & ~earlier)
        seeds.append(np.column_stack([(part[rows] - 1) * size, shifts + size]))
        last_block, last_row = part[-1], again[-1]
    for start, period in np.concatenate(seeds).tolist():
        low, high = _extended(words, start, period)
        if high - low >= max(LEAST_LENGTH, LEAST_PERIODS * period):
            found.setdefault((low, high - low), period)


def runs_of_texts(texts: list[list[str]]) -> Iterator[np.ndarray]:
    """The periodic runs of each list of words.  Lists are searched together, with a mark between them."""
    group, held = [], 0
    for words in [*texts, None]:
        if group and (words is None or held + len(words) > _SLICE_WORDS):
            codes, _ = pd.factorize(np.array([w for part in group for w in part], object))
            ends = np.cumsum([len(part) for part in group])
            marks = len(codes) + np.arange(len(group))
            runs = periodic_runs(np.insert(codes, ends, marks))
            begins = np.concatenate([[0], ends[:-1]]) + np.arange(len(group))
            at = np.searchsorted(runs[:, 0], np.append(begins, len(codes) + len(group)))
            for i, begin in enumerate(begins):
                yield runs[at[i]:at[i + 1]] - [begin, 0, 0]
            group, held = [], 0
        if words is not None:
            group.append(words)
            held += len(words)


def _summary(words: list[str], runs: np.ndarray) -> dict:
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    kept = words if not len(runs) else [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return {"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()], "collapsed": " ".join(kept)}


def without_repeats(text: Column | str) -> Column:
    """Struct of the ``runs`` of a text (start, length and period in words) and its ``collapsed`` text.

    The collapsed text has the first period of each run only, with one space between words.  Words are
    split at white space and compare exactly.  Null texts count as empty.
    """
    word = re.compile(WORD)

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def collapse(texts: pa.Array) -> pa.Array:
        split = [word.findall(t.as_py() or "") for t in texts]
        return pa.array([_summary(w, r) for w, r in zip(split, runs_of_texts(split))], pa.struct([
            ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())]))

    return collapse(text)


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of (doc_id, text): its number of runs, its longest one, and digests of all runs and of the collapsed text.

    The longest run is the one with most words (ties: the first, then the shortest period); its columns are
    null for a text without runs.  exponent_milli is how often the period fits, in thousandths.
    """
    runs = F.col("found.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (docs.select("doc_id", without_repeats("text").alias("found")).withColumn("longest", longest)
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"), F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256")))
