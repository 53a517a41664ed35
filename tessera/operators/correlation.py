"""Correlation of every pair of many columns in one pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MOMENTS = "x int, y int, rows double, mean_x double, mean_y double, sxx double, syy double, sxy double"


def _pair_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """(rows, mean, squares, products) for each pair of columns, over the rows where neither is NaN.

    Entry [a, b] of mean and squares is about column a.  All sums are products of whole matrices:
    the values, with 0 for missing ones, and the mask of those present.
    """
    present = ~np.isnan(values)
    held = present.astype(np.float64)
    pivot = np.where(present.any(axis=0), values[present.argmax(axis=0), np.arange(values.shape[1])], 0.0)
    shifted = np.where(present, values - pivot, 0.0)
    rows, sums, raw = held.T @ held, shifted.T @ held, (shifted ** 2).T @ held
    mean = sums / np.maximum(rows, 1)
    squares, products = raw - sums * mean, shifted.T @ shifted - sums * mean.T
    mean += pivot[:, None]
    # Where a column hardly varies beside another, the differences above have lost their digits.
    for a, b in np.argwhere((rows > 0) & (squares <= 1e-7 * raw)):
        both = values[present[:, a] & present[:, b]][:, [a, b]]
        centre = both[0] + (both - both[0]).mean(axis=0)
        (squares[a, b], products[a, b]), (_, squares[b, a]) = (both - centre).T @ (both - centre)
        products[b, a], mean[a, b], mean[b, a] = products[a, b], *centre
    return rows, mean, squares, products


def _merged(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The moments of two sets of rows together."""
    rows = one[0] + other[0]
    share = other[0] / np.maximum(rows, 1)
    apart = np.where((one[0] > 0) & (other[0] > 0), other[1] - one[1], 0.0)
    mean = np.where(one[0] > 0, one[1] + apart * share, other[1])
    return rows, mean, one[2] + other[2] + apart ** 2 * one[0] * share, one[3] + other[3] + apart * apart.T * one[0] * share


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of columns for all rows of a task."""
    total = None
    for batch in batches:
        if batch.num_rows:
            part = _pair_moments(np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns]))
            total = part if total is None else _merged(total, part)
    if total is not None:
        rows, mean, squares, products = total
        x, y = np.nonzero(np.triu(rows, 1))
        columns = [x.astype(np.int32), y.astype(np.int32), rows[x, y], mean[x, y], mean[y, x], squares[x, y], squares[y, x], products[x, y]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in _MOMENTS.split(", ")])


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every pair ``x < y`` (by name), with missing values (null or NaN) dropped pair by pair.

    Each task reads its rows once and hands on one row per pair.  Every pair appears; r is null with
    fewer than two complete rows or where a side is constant.
    """
    names = sorted(cols)
    parts = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(names)]).mapInArrow(_task_moments, _MOMENTS)
    pair = Window.partitionBy("x", "y")
    for side in "xy":
        # Measured from the smallest mean, so that equal means leave exactly nothing.
        parts = parts.withColumn(f"mean_{side}", F.col(f"mean_{side}") - F.min(f"mean_{side}").over(pair))
        parts = parts.withColumn(f"off_{side}", F.col(f"mean_{side}") - F.sum(F.col("rows") * F.col(f"mean_{side}")).over(pair) / F.sum("rows").over(pair))
    whole = lambda within, one, other: F.sum(F.col(within) + F.col("rows") * F.col(one) * F.col(other)).alias(within)
    sums = parts.groupBy("x", "y").agg(F.sum("rows").alias("rows"), whole("sxx", "off_x", "off_x"), whole("syy", "off_y", "off_y"), whole("sxy", "off_x", "off_y"))
    varies = (F.col("rows") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    every = df.sparkSession.createDataFrame([(i, j, a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i < j], "i int, j int, a string, b string")
    return every.join(sums, (F.col("i") == F.col("x")) & (F.col("j") == F.col("y")), "left").select(
        F.col("a").alias("x"), F.col("b").alias("y"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("pairs"),
        F.when(varies, F.col("sxy") / (F.sqrt("sxx") * F.sqrt("syy"))).alias("r"))
