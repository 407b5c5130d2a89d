"""Column expressions shared by the jobs: ids, parsing, keys, rounding, text and JSON."""

from tradewind.functions.columns import (
    first_by_order,
    parse_utc_timestamp,
    pad_zip,
    round_half_away,
    round_half_even_exact,
    stable_id,
)
from tradewind.functions.json import (
    attr_is_number,
    attr_number_double,
    attr_text,
    attr_value,
    attr_value_type,
    is_json_object,
    json_path,
)
from tradewind.functions.text import fold_accents, jaccard, search_tokens, trigrams

__all__ = [
    "attr_is_number",
    "attr_number_double",
    "attr_text",
    "attr_value",
    "attr_value_type",
    "first_by_order",
    "fold_accents",
    "is_json_object",
    "jaccard",
    "json_path",
    "pad_zip",
    "parse_utc_timestamp",
    "round_half_away",
    "round_half_even_exact",
    "search_tokens",
    "stable_id",
    "trigrams",
]
