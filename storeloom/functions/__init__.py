"""Column expressions: id parsing, value parsing, money, dates and bands."""

from storeloom.functions.bands import band
from storeloom.functions.dates import date_parts, month_start, quarter_start
from storeloom.functions.delivery import delivery_columns, on_time_with_grace
from storeloom.functions.ids import first_number, has_digit, is_valid_key, lenient_id, strict_id
from storeloom.functions.money import mean_price_amount, percent, ratio, round_money
from storeloom.functions.values import parse_arrival, parse_quantity

__all__ = [
    "band", "date_parts", "month_start", "quarter_start", "delivery_columns",
    "on_time_with_grace", "first_number", "has_digit", "is_valid_key", "lenient_id",
    "strict_id", "mean_price_amount", "percent", "ratio", "round_money",
    "parse_arrival", "parse_quantity",
]
