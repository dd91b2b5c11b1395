"""Column expressions shared by the operators."""

from beanstack.functions.codes import (BASKET_TYPES, COFFEE_CODES, COFFEE_NAMES,
                                       ROAST_NAMES, decode)
from beanstack.functions.dates import (calendar_columns, date_key, is_weekend,
                                       month_name, parse_order_date, weekday_name)
from beanstack.functions.numeric import fits_decimal, round_half_up, round_int
from beanstack.functions.text import (NA_TOKENS, char_length, normalize_ratio, null_sentinels,
                                      null_tokens, parse_plain_decimal, strip_edges)

__all__ = [
    "BASKET_TYPES", "COFFEE_CODES", "COFFEE_NAMES", "NA_TOKENS", "ROAST_NAMES",
    "calendar_columns", "char_length", "date_key", "decode", "fits_decimal",
    "is_weekend", "month_name", "normalize_ratio", "null_sentinels", "null_tokens",
    "parse_order_date", "parse_plain_decimal",
    "round_half_up", "round_int", "strip_edges", "weekday_name",
]
