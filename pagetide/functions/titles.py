"""Normalisation and decoding of percent-encoded page titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The URL decoder substitutes this character for invalid UTF-8 bytes.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_REPLACEMENT_CHAR_PATTERN = f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}"
_STRAY_PERCENT = r"%(?!\p{XDigit}{2})"
_NON_ASCII_ESCAPE_OR_STRAY_PERCENT = r"%(?:[89A-Fa-f]\p{XDigit}|(?!\p{XDigit}{2}))"
_WHOLLY_NON_LATIN = r"\A(?:%[89A-F][0-9A-F]|_)*+\z"


def clean_title(raw: Column) -> Column:
    """Normalise a requested title to lowercase ASCII words so that its variants share one key.

    Each escaped byte counts as one character, and anything other than ASCII letters and digits
    becomes a space. Runs of spaces are halved twice rather than collapsed, so consecutive spaces
    can remain inside a title. A title with no ASCII letters or digits becomes the empty string.
    """
    spaced = _replace_double_spaces(
        F.replace(_unescape_ascii(raw), F.lit("_"), F.lit(" "))
    )
    no_mask = F.lit(None).cast("string")
    words = F.mask(
        spaced,
        upperChar=no_mask,
        lowerChar=no_mask,
        digitChar=no_mask,
        otherChar=F.lit(" "),
    )
    return F.lower(F.trim(_replace_double_spaces(words)))


def _replace_double_spaces(text: Column) -> Column:
    return F.replace(text, F.lit("  "), F.lit(" "))


def _unescape_ascii(raw: Column) -> Column:
    """Decode `+` and ASCII escapes, replacing non-ASCII escapes and characters with `?`.

    Regex searches dominate the cost, so titles that do not need one take a fast path.
    """
    is_ascii = F.octet_length(raw) == F.length(raw)
    text = F.when(is_ascii, raw).otherwise(F.regexp_replace(raw, r"\P{ASCII}", "?"))
    return F.url_decode(
        F.when(~raw.contains("%"), text)
        .when(raw.rlike(_WHOLLY_NON_LATIN), "?")
        .otherwise(F.regexp_replace(text, _NON_ASCII_ESCAPE_OR_STRAY_PERCENT, "?"))
    )


def decode_title(raw: Column) -> Column:
    """Decode a title to the Unicode form used in page dumps, or return `raw` on invalid UTF-8.

    `+` becomes a space. Case, underscores and any `%` that does not start an escape are preserved.
    """
    return F.when(is_decodable(raw), _unescape_utf8(raw)).otherwise(raw)


def is_decodable(raw: Column) -> Column:
    """Return whether a title's percent escapes form valid UTF-8."""
    may_be_invalid = raw.contains("%") & _unescape_utf8(raw).contains(_REPLACEMENT_CHAR)
    without_replacement_chars = F.regexp_replace(raw, _REPLACEMENT_CHAR_PATTERN, "?")
    return ~(
        may_be_invalid
        & _unescape_utf8(without_replacement_chars).contains(_REPLACEMENT_CHAR)
    )


def _unescape_utf8(raw: Column) -> Column:
    is_well_formed = raw.rlike(r"\A(?:[^%]++|%\p{XDigit}{2})*+\z")
    return F.url_decode(
        F.when(is_well_formed, raw).otherwise(
            F.regexp_replace(raw, _STRAY_PERCENT, "%25")
        )
    )
