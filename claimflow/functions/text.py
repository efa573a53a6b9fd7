"""Scalar text, date and money expressions over whole columns.

All functions take and return :class:`pyspark.sql.Column` objects built from
Spark's built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation except the ampersand, as a Java character class.
_PUNCT_BUT_AMP = r"[\p{Punct}&&[^&]]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_blanks(c: Column | str) -> Column:
    """Trim and turn every whitespace run into one space."""
    return F.trim(F.regexp_replace(col_of(c), r"\s+", " "))


def normalize_address_text(c: Column | str) -> Column:
    """Upper-case, hyphens as spaces, trimmed, blanks collapsed."""
    return collapse_blanks(F.regexp_replace(F.upper(col_of(c)), "-", " "))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def strip_punctuation(c: Column | str) -> Column:
    """ASCII punctuation other than ``&`` becomes a space; blanks collapse."""
    return collapse_blanks(F.regexp_replace(col_of(c), _PUNCT_BUT_AMP, " "))


def words(c: Column | str) -> Column:
    """Space-separated words of already collapsed text (empty text: no words)."""
    c = col_of(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def cut_before_word(c: Column | str, stop_words: Sequence[str]) -> Column:
    """Keep the words before the first word found in ``stop_words``.

    ``c`` must already be blank-collapsed.  A leading stop word leaves ''.
    """
    ws = words(c)
    stops = F.array(*[F.lit(w) for w in stop_words])
    pos = F.array_position(F.transform(ws, lambda w: F.array_contains(stops, w)), True)
    return (F.when(pos > 1, F.array_join(F.slice(ws, F.lit(1), (pos - 1).cast("int")), " "))
            .when(pos == 1, F.lit(""))
            .otherwise(col_of(c)))


def cut_after_word(c: Column | str, stop_words: Sequence[str]) -> Column:
    """Keep the words up to and including the first word in ``stop_words``."""
    ws = words(c)
    stops = F.array(*[F.lit(w) for w in stop_words])
    pos = F.array_position(F.transform(ws, lambda w: F.array_contains(stops, w)), True)
    return F.when(pos > 0, F.array_join(F.slice(ws, F.lit(1), pos.cast("int")), " ")).otherwise(col_of(c))


def dedupe_words(c: Column | str) -> Column:
    """Remove repeated words, keeping first occurrences."""
    return F.array_join(F.array_distinct(words(c)), " ")


def trim_space(c: Column | str) -> Column:
    """Text without white space of any ASCII kind at its ends."""
    return F.btrim(col_of(c), F.lit(" \t\n\r\x0b\x0c"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session zone."""
    local = col_of(ts).cast("timestamp_ntz")
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local))


def round_whole(c: Column | str, precision: int = 18) -> Column:
    """Round a decimal half away from zero to whole units, as ``decimal(p,0)``."""
    return F.round(col_of(c).cast("decimal(38,6)"), 0).try_cast(f"decimal({precision},0)")


def format_date(c: Column | str) -> Column:
    """'' without a digit; else the first space-separated token, with an
    exact ``MM/DD/YYYY`` token reordered to ``YYYYMMDD`` (values unchecked)."""
    c = col_of(c)
    token = F.substring_index(c, " ", 1)
    reordered = F.regexp_replace(token, r"^(\d{2})/(\d{2})/(\d{4})$", "$3$1$2")
    return F.when(c.isNull(), F.lit(None)).when(~c.rlike(r"\d"), F.lit("")).otherwise(reordered)


def format_money(c: Column | str) -> Column:
    """Drop leading zeros before a non-zero digit or a point, restore ``0.``,
    keep a leading minus; '' stays '' and ``000`` stays ``000``."""
    c = col_of(c)
    no_zeros = F.regexp_replace(c, r"^(-?)0+(?=[1-9.])", "$1")
    return F.regexp_replace(F.regexp_replace(no_zeros, r"^\.", "0."), r"^-\.", "-0.")


def hour_minute(c: Column | str) -> Column:
    """Digits of a time: six or fourteen give the four before the seconds,
    four give themselves, anything else is returned unchanged."""
    c = col_of(c)
    d = digits_only(c)
    n = F.length(d)
    return F.when(n.isin(6, 14), F.substring(d, -6, 4)).when(n == 4, d).otherwise(c)


def join_nonempty(parts: Iterable[Column], sep: str = ",") -> Column:
    """Join the non-NULL, non-'' parts in order ('' when none)."""
    return F.array_join(F.filter(F.array(*parts), lambda x: x.isNotNull() & (x != "")), sep)


def format_amount(c: Column | str, width: int = 8) -> Column:
    """``$`` style amount text: rounded, comma thousands, right-aligned; NULL without an amount."""
    text = F.format_number(round_whole(c), 0)
    return F.when(text.isNotNull(), F.format_string(f"%{width}s", text))


def sorted_distinct_join(values: Column, sep: str) -> Column:
    """Distinct non-NULL values sorted by code point and joined; NULL if none."""
    arr = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def date_digits(c: Column | str) -> Column:
    """Digits of the first space-separated token."""
    return digits_only(F.substring_index(col_of(c), " ", 1))


def run_stamp(ts: Column | str, tz: str = "America/New_York", pattern: str = "yyyyMMdd") -> Column:
    """Date stamp (``yyyyMMdd`` or ``MMdd``) of a run time in a business time zone,
    used to name daily inputs and outputs."""
    return F.date_format(F.from_utc_timestamp(col_of(ts), tz), pattern)
