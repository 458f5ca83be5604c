"""Scalar column expressions built only from Spark's native functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Text such as 'NaN', 'Infinity', '1.5d' or '0x1A', which
# Spark's cast would accept, is rejected.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim``
    only removes the space character)."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def parse_decimal(c: str | Column) -> Column:
    """Read text as a double when it is a plain decimal number after stripping
    white space; anything else gives null."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def truncate_to_int(c: str | Column) -> Column:
    """Truncate a double toward zero to an int; out-of-range gives null."""
    return _col(c).try_cast("int")


def parse_truncated_int(c: str | Column) -> Column:
    """Decimal text truncated toward zero to an int: ' 40.5' gives 40."""
    return truncate_to_int(parse_decimal(c))


def nan_to_null(c: str | Column) -> Column:
    """Normalise floating NaN to null so that every missing value is null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clip(c: str | Column, lower=None, upper=None) -> Column:
    """Clip to ``[lower, upper]`` (either may be None); null stays null.

    Uses ``when`` rather than ``greatest``/``least``, which skip nulls."""
    c = _col(c)
    out = c
    if lower is not None and upper is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).when(c > F.lit(upper), F.lit(upper)).otherwise(c)
    elif lower is not None:
        out = F.when(c < F.lit(lower), F.lit(lower)).otherwise(c)
    elif upper is not None:
        out = F.when(c > F.lit(upper), F.lit(upper)).otherwise(c)
    return out


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round as pandas does: scale in double precision, round half to even,
    scale back. 1.015 gives 1.01 and 2.675 gives 2.68."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def band(c: str | Column, bands: Sequence[tuple[float | None, float | None, str]]) -> Column:
    """Label a number by the first band ``(low, high, label)`` that holds it,
    both ends inclusive; None leaves that end open. No band gives null."""
    c = _col(c)
    out = None
    for lo, hi, label in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def is_missing(c: str | Column, floating: bool) -> Column:
    """True for null, and for NaN when the column is floating point."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def unsigned_hash_fraction(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) determined only by the seed and the given
    key columns, independent of partitioning and row order."""
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def map_columns_of_type(df, types: tuple, fn):
    """Apply ``fn(column)`` to every column whose type is one of ``types``, in
    one projection built from the schema."""
    from pyspark.sql import types as T

    wanted = tuple(getattr(T, t) if isinstance(t, str) else t for t in types)
    return df.withColumns({f.name: fn(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, wanted)})
