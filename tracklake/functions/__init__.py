"""Column expressions: cleaning of decoded values and display formatting."""

from tracklake.functions.cleaning import (
    clean_number,
    clean_text,
    clean_year,
    decode_text,
    join_key,
    to_number,
)
from tracklake.functions.display import (
    DISPLAY_DEFAULTS,
    KEY_NAMES,
    band_label,
    band_start,
    fill_display,
    key_label,
    mode_label,
    round_half_even,
    safe_share,
    time_signature_label,
    to_minutes,
)

__all__ = [
    "DISPLAY_DEFAULTS",
    "KEY_NAMES",
    "band_label",
    "band_start",
    "clean_number",
    "clean_text",
    "clean_year",
    "decode_text",
    "fill_display",
    "join_key",
    "key_label",
    "mode_label",
    "round_half_even",
    "safe_share",
    "time_signature_label",
    "to_minutes",
    "to_number",
]
