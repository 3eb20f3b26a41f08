"""Column-level expressions used by the cleaning and modelling steps."""

from quartermart.functions.parsing import (
    flag_inverted_range,
    flag_parsed,
    flag_positive,
    normalize_category,
    parse_date,
    parse_flag,
    parse_int,
    parse_money,
    parse_double,
)
from quartermart.functions.keys import surrogate_key

__all__ = [
    "flag_inverted_range",
    "flag_parsed",
    "flag_positive",
    "normalize_category",
    "parse_date",
    "parse_double",
    "parse_flag",
    "parse_int",
    "parse_money",
    "surrogate_key",
]
