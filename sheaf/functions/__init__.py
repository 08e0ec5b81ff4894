"""Column helpers used by the operators."""

from sheaf.functions.random import keyed_uniform, keyed_normal, keyed_beta_half, UNIFORM_SQL_MACRO
from sheaf.functions.text import (
    parse_comma_decimal,
    format_comma_decimal,
    parse_duration,
    format_duration,
    format_progress,
    parse_int_list,
    yes_no,
)
from sheaf.functions.arrays import argmax, softmax, sigmoid, clip_prob, array_mean

__all__ = [
    "keyed_uniform",
    "keyed_normal",
    "keyed_beta_half",
    "UNIFORM_SQL_MACRO",
    "parse_comma_decimal",
    "format_comma_decimal",
    "parse_duration",
    "format_duration",
    "format_progress",
    "parse_int_list",
    "yes_no",
    "argmax",
    "softmax",
    "sigmoid",
    "clip_prob",
    "array_mean",
]
