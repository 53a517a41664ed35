"""Cut texts in three and put the middle last, so that a model learns to fill gaps.

Cuts are drawn in characters, but a text lies in memory as UTF-8.  The bytes at which characters begin
are kept as a compressed set: its range is divided into containers of 2**16 offsets, each stored as the
smallest of a sorted array, a bitmap or a list of runs.  Counts that add up over containers, and inside
them over words and runs, find the offset of any character without walking through the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, how many stay plain, and how many of the others have their suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
_SPAN = 1 << 16


class ArrayContainer:
    """Few values, in ascending order."""

    def __init__(self, values: np.ndarray):
        self.values = values.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.values[rank])


class BitmapContainer:
    """Many scattered values: one bit each, with the number of set bits before every word of 64."""

    def __init__(self, values: np.ndarray):
        bits = np.zeros(_SPAN, bool)
        bits[values] = True
        self.words = np.packbits(bits).reshape(-1, 8)
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(axis=1))])

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, "right")) - 1
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.words[word]))[rank - self.before[word]])


class RunContainer:
    """Stretches of consecutive values: where each begins, with the number of values before it."""

    def __init__(self, values: np.ndarray, begins: np.ndarray):
        self.starts, self.before = values[begins].astype(np.uint16), begins

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class BoundarySet:
    """A set of byte offsets, given in ascending order, that finds the one of any rank."""

    def __init__(self, offsets: np.ndarray):
        spans = offsets // _SPAN
        self.keys, firsts = np.unique(spans, return_index=True)
        self.before = np.append(firsts, len(offsets))
        self.containers = [self._container(offsets[a:b] % _SPAN) for a, b in zip(self.before, self.before[1:])]

    @staticmethod
    def _container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
        begins = np.flatnonzero(np.diff(values, prepend=-2) != 1)
        as_runs, as_array, as_bitmap = 4 * len(begins), 2 * len(values), _SPAN // 8
        if as_runs <= min(as_array, as_bitmap):
            return RunContainer(values, begins)
        return ArrayContainer(values) if as_array <= as_bitmap else BitmapContainer(values)

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones in the set."""
        at = int(np.searchsorted(self.before, rank, "right")) - 1
        return int(self.keys[at]) * _SPAN + self.containers[at].select(rank - int(self.before[at]))


def character_boundaries(text: bytes) -> BoundarySet:
    """Where the characters of a UTF-8 text begin, and its end."""
    data = np.frombuffer(text, np.uint8)
    return BoundarySet(np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)))


def rearranged(text: bytes, form: str, draws: tuple[int, int]) -> tuple[int, int, bytes]:
    """(characters of the prefix, of the middle, new text) with the cuts that the two draws make."""
    boundaries = character_boundaries(text)
    low, high = sorted(draw % len(boundaries) for draw in draws)
    first, second = boundaries.select(low), boundaries.select(high)
    prefix, middle, suffix = PREFIX.encode() + text[:first], MIDDLE.encode() + text[first:second], SUFFIX.encode() + text[second:]
    return low, high - low, (suffix + prefix if form == "spm" else prefix + suffix) + middle


def fill_in_middle(docs: DataFrame, key: Column | str, text: str = "text", seed: int = 1) -> DataFrame:
    """``docs`` as a column ``row``, with n, form, prefix_chars, middle_chars and output beside it.

    n counts code points.  Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) and
    ``plain`` for texts that stay as they are: a share drawn at random, empty texts and those that hold
    a mark already.  Null texts count as empty.  Draws depend on ``seed`` and ``key`` alone, so reruns and
    rows with equal keys agree; a null key counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))), 256)

    @F.arrow_udf("prefix_chars long, middle_chars long, output string")
    def cut(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        parts = [(None, None, raw) if form == "plain" else rearranged(raw, form, draws) for raw, form, draws in zip(
            texts.cast(pa.large_binary()).to_pylist(), forms.to_pylist(), zip(first.to_pylist(), second.to_pylist()))]
        prefix, middle, output = zip(*parts) if parts else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                                          ["prefix_chars", "middle_chars", "output"])

    marked = F.contains("whole", F.lit(PREFIX)) | F.contains("whole", F.lit(SUFFIX)) | F.contains("whole", F.lit(MIDDLE))
    drawn = (docs.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("whole"), digest.alias("digest"))
             .select("row", "whole", *[F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]))
    form = (F.when((F.col("whole") == "") | marked | (F.col("h3") % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(F.col("h4") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    return (drawn.withColumn("form", form).withColumn("cut", cut("whole", "form", "h1", "h2"))
            .select("row", F.length("whole").cast("long").alias("n"), "form", "cut.*"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text of a rearranged one."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    psm = F.concat(F.substring(F.substring_index(head, SUFFIX, 1), len(PREFIX) + 1, 2**31 - 1), middle, F.substring_index(head, SUFFIX, -1))
    spm = F.concat(F.substring_index(head, PREFIX, -1), middle, F.substring(F.substring_index(head, PREFIX, 1), len(SUFFIX) + 1, 2**31 - 1))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)


def middle_last(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange every text of ``documents`` and put it back, with digests of both."""
    cut = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), "doc_id")
    return cut.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
