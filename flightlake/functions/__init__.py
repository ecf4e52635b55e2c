"""Column expressions: native Spark SQL functions only, so they stay in whole-stage codegen."""

from flightlake.functions.columns import finite, nan_to_null, parse_decimal_text, parse_integer_text, round_half_away, utc_date

__all__ = [
    "finite",
    "nan_to_null",
    "parse_decimal_text",
    "parse_integer_text",
    "round_half_away",
    "utc_date",
]
