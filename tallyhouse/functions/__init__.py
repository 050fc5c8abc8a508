"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from tallyhouse.functions.text import (
    ascii_contains,
    capitalize_first,
    nonblank,
    strip_unicode,
    title_words,
)
from tallyhouse.functions.numbers import money, parse_plain_number, sum_money

__all__ = [
    "ascii_contains",
    "capitalize_first",
    "nonblank",
    "strip_unicode",
    "title_words",
    "money",
    "parse_plain_number",
    "sum_money",
]
