"""Scalar column expressions shared by the analyses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, null when the divisor is zero or null (no ANSI error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ceil_units(c: ColumnOrName, unit: float = 1) -> Column:
    """Round up to whole units (minutes, gigabytes); 0 stays 0 and null stays null."""
    value = _col(c) if unit == 1 else _col(c) / F.lit(unit)
    return F.ceil(value).cast("bigint")


def overage(used: ColumnOrName, included: ColumnOrName) -> Column:
    """``used - included`` floored at zero; null propagates (``greatest`` would hide it)."""
    diff = _col(used) - _col(included)
    return F.when(diff < 0, F.lit(0)).otherwise(diff)


def round_half_even(c: ColumnOrName, digits: int = 0) -> Column:
    """Banker's rounding of a double, as numpy/pandas round."""
    return F.bround(_col(c), digits)


def round_half_up(c: ColumnOrName, digits: int = 0) -> Column:
    """SQL-style rounding: halves move away from zero."""
    return F.round(_col(c), digits)


def format_percent(c: ColumnOrName, digits: int = 2) -> Column:
    """A rate in [0, 1] as text such as ``7.54%``."""
    return F.concat(F.format_number(_col(c) * 100, digits), F.lit("%"))


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date or timestamp (keyed on year and month)."""
    return F.trunc(_col(c).cast("date"), "month")


def weekday_monday0(c: ColumnOrName) -> Column:
    """Day of the week with Monday as 0 and Sunday as 6."""
    return F.weekday(_col(c))


def in_range(c: ColumnOrName, lo=None, hi=None, keep_null: bool = False) -> Column:
    """Inclusive bounds; a null fails the test unless ``keep_null``."""
    col = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    if keep_null:
        return col.isNull() | cond
    return col.isNotNull() & cond


def not_in(c: ColumnOrName, values: Iterable) -> Column:
    """Rows whose value is not listed; nulls are kept (as a pandas ``~isin`` mask does)."""
    col = _col(c)
    return col.isNull() | ~col.isin(list(values))


def band_values(c: ColumnOrName, bands: Sequence[tuple[float, str]], top_label: str) -> Column:
    """Label a number by inclusive upper bounds, in ascending order; above the last bound is
    ``top_label``. Negative values and null give null."""
    col = _col(c)
    expr = F.when(col.isNull() | (col < 0), F.lit(None).cast("string"))
    for upper, label in bands:
        expr = expr.when(col <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(top_label))


def classify_keywords(c: ColumnOrName, rules: Sequence[tuple[Sequence[str], str]],
                      default: str | None = None) -> Column:
    """First rule with a case-sensitive substring match wins; no match gives ``default``."""
    col = _col(c)
    expr = None
    for stems, label in rules:
        cond = None
        for stem in stems:
            hit = col.contains(stem)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def position_class(pos: ColumnOrName, total: ColumnOrName, first: str, last: str, other: str) -> Column:
    """First when the position is 1, else last when it equals the total, else other."""
    p, t = _col(pos), _col(total)
    return (F.when(p == 1, F.lit(first))
            .when(p.isNotNull() & t.isNotNull() & (p == t), F.lit(last))
            .otherwise(F.lit(other)))


def encode_ordinal(c: ColumnOrName, mapping: dict) -> Column:
    """Map labels to codes through a literal map; unknown labels give null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def normalize_locality(c: ColumnOrName, fold_capital: bool = True) -> Column:
    """Settlement name clean-up: fold ``ё`` to ``е`` (and ``Ё`` to ``Е`` when ``fold_capital``),
    then drop every character before the first capital letter А-Я (a settlement-type prefix
    such as ``посёлок``).  A name with no such letter is kept whole."""
    folded = F.translate(_col(c), "ёЁ", "еЕ") if fold_capital else F.translate(_col(c), "ё", "е")
    return F.regexp_replace(folded, r"^[^А-Я]+(?=[А-Я])", "")
