"""Column expressions: parsing, clipping, banding, rounding and hashing."""

from tabforge.functions.columns import (
    band,
    clip,
    is_missing,
    map_columns_of_type,
    nan_to_null,
    parse_decimal,
    parse_truncated_int,
    round_half_even,
    strip_ws,
    truncate_to_int,
    unsigned_hash_fraction,
)

__all__ = [
    "band",
    "clip",
    "is_missing",
    "map_columns_of_type",
    "nan_to_null",
    "parse_decimal",
    "parse_truncated_int",
    "round_half_even",
    "strip_ws",
    "truncate_to_int",
    "unsigned_hash_fraction",
]
