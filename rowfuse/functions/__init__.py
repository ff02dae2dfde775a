"""Column expressions: row-level derivations and vector helpers."""

from .scalar import (
    case_recode,
    guarded_log,
    missing_as_null,
    parse_top_coded,
    person_type,
    positive,
    spend_flags,
    split_pair,
)
from .vectors import pack_doubles, pack_floats, valid_vector

__all__ = [
    "guarded_log",
    "missing_as_null",
    "parse_top_coded",
    "person_type",
    "positive",
    "spend_flags",
    "split_pair",
    "pack_doubles",
    "pack_floats",
    "valid_vector",
]
