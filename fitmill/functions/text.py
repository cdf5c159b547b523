"""Cleaning, case conversion and padding of Unicode text. Lengths are measured in code points."""

from __future__ import annotations

import codecs
import string
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"
_CASED = r"[\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}]"
_CASE_IGNORABLE = r"['.:·’\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}]"
_FINAL_SIGMA = rf"({_CASED}{_CASE_IGNORABLE}*+)Σ(?!{_CASE_IGNORABLE}*+{_CASED})"
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 and strip a leading byte-order mark; malformed bytes become U+FFFD."""
    text = F.make_valid_utf8(content.cast("string"))
    has_bom = F.substring(content, 1, 3) == F.lit(codecs.BOM_UTF8)
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def capitalize(text: Column) -> Column:
    """Convert the first character to title case and the rest to lowercase."""
    first = F.substring(text, 1, 1)
    titled = F.when(F.octet_length(first) > 1, F.initcap(first)).otherwise(
        F.upper(first)
    )
    # Lowercase the whole string before slicing, since the form of a Greek sigma depends on context.
    return F.concat(titled, F.substr(F.lower(text), F.length(F.lower(first)) + 1))


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters; ``initcap`` treats only spaces as word boundaries."""
    runs = F.regexp_extract_all(
        _lowercase_sigmas(text), F.lit(rf"{_CASED}++|[^{_CASED}]++"), 0
    )
    return F.array_join(F.transform(runs, capitalize), "")


def swap_case(text: Column) -> Column:
    """Invert the case of every letter."""

    def swap_char(char: Column, contextual_char: Column) -> Column:
        return (
            F.when(char.rlike(r"\p{IsUppercase}"), F.lower(contextual_char))
            .when(char.rlike(r"\p{IsLowercase}"), F.upper(char))
            .otherwise(char)
        )

    swapped_chars = F.zip_with(
        F.split(text, ""), F.split(_lowercase_sigmas(text), ""), swap_char
    )
    return F.when(
        F.octet_length(text) == F.length(text),
        F.translate(text, string.ascii_letters, string.ascii_letters.swapcase()),
    ).otherwise(F.array_join(swapped_chars, ""))


def find(text: Column, substring: str) -> Column:
    """Return the 0-based index of the first occurrence of ``substring``, or -1 if not found."""
    return F.instr(text, substring) - 1


def pad(text: Column, width: int, align: str = "left", fill: str = " ") -> Column:
    """Pad text to ``width`` without truncating. When centring, any extra fill goes on the right."""
    if align not in ("left", "right", "centre"):
        raise ValueError(f"align must be 'left', 'right' or 'centre', not {align!r}")
    padding = F.greatest(width - F.length(text), F.lit(0))
    n_left = {"left": F.lit(0), "right": padding, "centre": F.shiftright(padding, 1)}[
        align
    ]
    return F.concat(
        F.repeat(F.lit(fill), n_left), text, F.repeat(F.lit(fill), padding - n_left)
    )


def escape_html(text: Column) -> Column:
    """Escape text for use between HTML tags."""
    for character, entity in _HTML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date; return null if it is invalid."""
    pattern = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
    parsed_date = F.regexp_replace(text, pattern, "$1-$2-$3").try_cast("date")
    return F.when(
        text.rlike(pattern) & (F.year(parsed_date) >= date.min.year), parsed_date
    )


def parse_compact_time(text: Column) -> Column:
    """Reformat HHmmss as 'HH:mm:ss'. The result stays a string to avoid time zone conversion."""
    pattern = r"\A([01][0-9]|2[0-3])([0-5][0-9])([0-5][0-9])\z"
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, "$1:$2:$3"))


def _lowercase_sigmas(text: Column) -> Column:
    """Lowercase Greek sigmas before the text is split, since their form depends on context."""
    lowered = F.translate(F.regexp_replace(text, _FINAL_SIGMA, "$1ς"), "Σ", "σ")
    return F.when(text.contains("Σ"), lowered).otherwise(text)
