"""Ordered affine scans ``y[t] = a[t] * y[t-1] + b[t]`` per key, for any series length.

Exponential averages, Wilder averages and the GARCH variance recursion are all of this form,
which no window frame can express and whose closed form overflows. A window numbers the rows of
each key, which also leaves every task its keys one after another in time order. The scan then
streams over them in batches and carries the last value along, so no task ever holds a whole
series, and the data needs no exchange but the window's.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators.bars import nan_to_null
from barline.session import ship_package


@dataclass(frozen=True)
class AffineTerm:
    """One recurrence: ``out[t] = a[t] * out[t-1] + b[t]``, starting from ``init``.

    With ``spread``, ``b`` weighs the difference of two terms before this one:
    ``out[t] = a[t] * out[t-1] + b[t] * (x[t] - y[t])``.
    """

    out: str
    a: str
    b: str
    init: float = 0.0
    spread: tuple[str, str] | None = None


def _scan_block(a: np.ndarray, b: np.ndarray, y0: float) -> np.ndarray:
    """The recurrence over one block, by joining ever longer runs of steps into one."""
    a, y = a.copy(), b.copy()
    y[0] += a[0] * y0
    run = 1
    while run < len(y):
        y[run:] += a[run:] * y[:-run]
        a[run:] = a[run:] * a[:-run]
        run *= 2
    return y


def _scan_batches(terms: Sequence[AffineTerm], kept: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, float] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            first = batch["_pos"].to_numpy() == 1
            # Each series by itself, so that a missing value can't reach the next one.
            series = [*pairwise([0, *(np.flatnonzero(first[1:]) + 1), len(first)])]
            found: dict[str, np.ndarray] = {}
            for t in terms:
                a, b = (batch[c].to_numpy(zero_copy_only=False) for c in (t.a, t.b))
                if t.spread:
                    b = b * (found[t.spread[0]] - found[t.spread[1]])
                found[t.out] = np.concatenate([
                    _scan_block(a[start:end], b[start:end], t.init if first[start] else last[t.out])
                    for start, end in series])
                last[t.out] = found[t.out][-1]
            values = [pa.array(y, from_pandas=True) for y in found.values()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *values], names=[*kept, *found])
    return run


def affine_scan(df: DataFrame, keys: Sequence[str], time: str, terms: Sequence[AffineTerm]) -> DataFrame:
    """Put one column per term, with the scanned value on every row, in place of the coefficients.

    ``a`` and ``b`` must be non-null doubles; encode "hold the last value" as ``a=1, b=0``
    and "restart at x" as ``a=0, b=x``. Values are null where a key is null. NaN becomes null.
    """
    ship_package(df.sparkSession)
    coefficients = {c for t in terms for c in (t.a, t.b)}
    kept = [f for f in df.schema.fields if f.name not in coefficients]
    clean = df.withColumns({f.name: nan_to_null(f.name) for f in kept if isinstance(f.dataType, T.DoubleType)})
    numbered = clean.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(time)))
    fields = [T.StructField(f.name, f.dataType) for f in kept] + [T.StructField(t.out, T.DoubleType()) for t in terms]
    scanned = numbered.mapInArrow(_scan_batches(terms, [f.name for f in kept]), T.StructType(fields))
    has_key = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return scanned.withColumns({t.out: F.when(has_key, F.col(t.out)) for t in terms})


def ewma_terms(x: str, out: str, alpha: float, keys: Sequence[str], time: str,
               df: DataFrame) -> tuple[DataFrame, AffineTerm]:
    """Coefficients of an adjust-free exponential average with the gap rule.

    ``y`` starts at the first non-null ``x``; over null ``x`` it holds; at a non-null ``x``
    after ``g`` nulls the previous value is weighted ``w = (1-alpha)^(g+1)`` against
    ``alpha`` and the pair renormalised: ``y = (w*y_prev + alpha*x) / (w + alpha)``.
    """
    w_all = Window.partitionBy(*keys).orderBy(time)
    before = w_all.rowsBetween(Window.unboundedPreceding, -1)
    pos = F.row_number().over(w_all)
    staged = df.withColumn(f"_i_{out}", pos)
    last_valid = F.last(F.when(F.col(x).isNotNull(), F.col(f"_i_{out}")),
                        ignorenulls=True).over(before)
    staged = staged.withColumn(f"_g_{out}", F.col(f"_i_{out}") - last_valid - 1)
    weight = F.pow(F.lit(1.0 - alpha), F.col(f"_g_{out}") + 1)
    a_expr = (F.when(F.col(x).isNull(), F.lit(1.0))
              .when(F.col(f"_g_{out}").isNull(), F.lit(0.0))
              .otherwise(weight / (weight + alpha)))
    b_expr = (F.when(F.col(x).isNull(), F.lit(0.0))
              .when(F.col(f"_g_{out}").isNull(), F.col(x))
              .otherwise(F.lit(alpha) * F.col(x) / (weight + alpha)))
    staged = (staged.withColumn(f"_a_{out}", a_expr).withColumn(f"_b_{out}", b_expr)
              .withColumn(f"_n_{out}", F.count(x).over(
                  w_all.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .drop(f"_i_{out}", f"_g_{out}"))
    return staged, AffineTerm(out, f"_a_{out}", f"_b_{out}")


def ewma(df: DataFrame, specs: Sequence[tuple[str, str, float, int]],
         keys: Sequence[str], time: str) -> DataFrame:
    """Exponential averages of several columns in one scan.

    ``specs`` holds ``(input, output, alpha, min_periods)``; an output is null until its
    input has had ``min_periods`` non-null values.
    """
    staged = df
    terms = []
    for x, out, alpha, _ in specs:
        staged, term = ewma_terms(x, out, alpha, keys, time, staged)
        terms.append(term)
    scanned = affine_scan(staged, keys, time, terms)
    for x, out, _, min_periods in specs:
        seen = F.col(f"_n_{out}")
        scanned = scanned.withColumn(
            out, F.when((seen >= max(min_periods, 1)), F.col(out)))
        scanned = scanned.drop(f"_n_{out}")
    return scanned
