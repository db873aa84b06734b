"""Column -> Column helpers: parsers for raw export text and text normalisers."""

from sales_refinery.functions.parsing import (
    parse_id,
    parse_id_strict,
    parse_money,
    parse_money_thousands,
    serial_to_date,
    serial_to_date_strict,
)
from sales_refinery.functions.text import fold_name, leading_reason, normalize_name, trim_spaces

__all__ = [
    "parse_id",
    "parse_id_strict",
    "parse_money",
    "parse_money_thousands",
    "serial_to_date",
    "serial_to_date_strict",
    "fold_name",
    "leading_reason",
    "normalize_name",
    "trim_spaces",
]
