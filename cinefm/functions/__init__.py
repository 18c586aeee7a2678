"""Column expressions shared by the operators: parsing, hashing and FM math."""

from cinefm.functions.hashing import draw_key, uniform01
from cinefm.functions.parsing import (ascii_trim, is_blank, parse_decimal, parse_feature_ids,
                                      parse_feature_values)
from cinefm.functions.fmmath import logistic_multiplier, sigmoid

__all__ = [
    "draw_key", "uniform01", "ascii_trim", "is_blank", "parse_decimal", "parse_feature_ids",
    "parse_feature_values", "logistic_multiplier", "sigmoid",
]
