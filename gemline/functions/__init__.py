"""Column functions: cleaning, strict parsing and money arithmetic."""

from gemline.functions.money import catalogue_price, line_amount, line_profit, sum_amount
from gemline.functions.parse import (
    digits_to_long,
    epoch_year,
    from_epoch,
    has_separator,
    is_decimal_text,
    is_integer_text,
    month_key,
    parse_iso_timestamp,
    to_cents,
    to_int,
    to_long,
)
from gemline.functions.text import NULL_TOKENS, clean_string, clean_strings, folder_of, is_blank

__all__ = [
    "NULL_TOKENS",
    "catalogue_price",
    "clean_string",
    "clean_strings",
    "digits_to_long",
    "epoch_year",
    "folder_of",
    "from_epoch",
    "has_separator",
    "is_blank",
    "is_decimal_text",
    "is_integer_text",
    "line_amount",
    "line_profit",
    "month_key",
    "parse_iso_timestamp",
    "sum_amount",
    "to_cents",
    "to_int",
    "to_long",
]
