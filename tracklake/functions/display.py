"""Display formatting: placeholders, pandas-compatible rounding and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders shown for missing text in the catalog and the rankings.
DISPLAY_DEFAULTS = {
    "title": "Untitled",
    "artist_name": "Unknown artist",
    "release": "Unknown release",
    "artist_location": "Unknown location",
}

# Pitch-class names for key values 0 to 11, in order.
KEY_NAMES = ["C", "C#/Db", "D", "D#/Eb", "E", "F", "F#/Gb", "G", "G#/Ab", "A", "A#/Bb", "B"]

# Names of the two mode values: 0 is minor, 1 is major.
MODE_NAMES = {0: "Minor", 1: "Major"}

UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_display(c: Column | str, name: str | None = None) -> Column:
    """Replace NULL text by the column's placeholder (by name or explicit)."""
    key = name if name is not None else c
    return F.coalesce(_col(c), F.lit(DISPLAY_DEFAULTS[key]))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round x * 10^d half to even, as pandas/NumPy do; NULL stays NULL.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal
    representation, so both disagree with NumPy on binary ties.
    """
    scale = float(10**digits)
    return F.rint(_col(c).cast("double") * scale) / scale


def to_minutes(seconds: Column | str) -> Column:
    """Seconds rounded to 1 decimal, divided by 60, rounded to 2 decimals."""
    return round_half_even(round_half_even(seconds, 1) / 60.0, 2)


def key_label(c: Column | str) -> Column:
    """0..11 to the pitch-class name; anything else or NULL is 'Unknown'."""
    col = _col(c)
    names = F.array(*[F.lit(n) for n in KEY_NAMES])
    return F.when(col.between(0, 11), F.element_at(names, col.cast("int") + 1)).otherwise(UNKNOWN)


def mode_label(c: Column | str) -> Column:
    """0 'Minor', 1 'Major', anything else or NULL 'Unknown'."""
    col = _col(c)
    return F.when(col == 0, MODE_NAMES[0]).when(col == 1, MODE_NAMES[1]).otherwise(UNKNOWN)


def time_signature_label(c: Column | str) -> Column:
    """n to 'n/4', including '0/4'."""
    return F.concat(_col(c).cast("string"), F.lit("/4"))


def band_start(c: Column | str, width: int) -> Column:
    """Lower edge of the fixed-width bucket holding the value."""
    return (F.floor(_col(c) / width) * width).cast("int")


def band_label(start: Column | str, kind: str, width: int) -> Column:
    """'120-139 BPM' for a 20-BPM tempo band, '3-4 min' for a band of 60 seconds."""
    s = _col(start)
    if kind == "tempo":
        return F.format_string("%d-%d BPM", s, s + (width - 1))
    if kind == "duration":
        minutes = F.floor(s / 60).cast("int")
        return F.format_string("%d-%d min", minutes, F.floor((s + width) / 60).cast("int"))
    raise ValueError(f"unknown band kind {kind!r}")


def safe_share(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 (no ANSI divide error)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def exact_mean(c: Column | str) -> Column:
    """Mean summed as decimals, so the result is independent of row order.

    Floating-point sums depend on the order partitions are combined in, and a
    mean that is rounded for display can flip on a tie; decimal sums cannot.
    """
    return F.avg(_col(c).cast("decimal(38,12)")).cast("double")
