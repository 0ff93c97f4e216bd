"""Column expressions shared by the operators: number parsing, display text, scaling."""

from panelspark.functions.numbers import NUMBER_PATTERN, is_plain_number, parse_number
from panelspark.functions.scale import bar_length, intensity, subtract_fill_zero

__all__ = [
    "NUMBER_PATTERN", "is_plain_number", "parse_number",
    "bar_length", "intensity", "subtract_fill_zero",
    
]
