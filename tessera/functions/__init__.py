"""Column expressions: hash keys, strict text casts, date parsing and exact sums."""

from tessera.functions.dates import delivery_date, parse_calendar_date, parse_short_date
from tessera.functions.keys import hash_diff, hash_key, normalize
from tessera.functions.sums import exact_sum
from tessera.functions.text import rescued_json, strict_decimal_text, strict_integer_text

__all__ = [
    "delivery_date", "exact_sum", "hash_diff", "hash_key", "normalize", "parse_calendar_date",
    "parse_short_date", "rescued_json", "strict_decimal_text", "strict_integer_text",
]
