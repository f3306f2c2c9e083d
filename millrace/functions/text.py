"""Column expressions for text decoding, length calculation and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_payload(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD. Nothing is stripped and nulls are preserved."""
    return F.make_valid_utf8(payload.cast("string"))


def has_invalid_utf8(payload: Column) -> Column:
    """Return whether the payload contains invalid UTF-8 that ``decode_payload`` would replace."""
    return ~F.is_valid_utf8(payload.cast("string"))


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, so a character above U+FFFF counts as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def tokens(text: Column) -> Column:
    """Split text into tokens on single spaces.

    Trailing empty tokens are dropped and all others are kept. An empty string yields one empty
    token, while null or text containing only spaces yields null.
    """
    trimmed = F.rtrim(text)
    return F.when((text == "") | (trimmed != ""), F.split(trimmed, " "))


def is_hashtag(token: Column) -> Column:
    """Return whether a token starts with ``#``, including a bare ``#``."""
    return token.startswith("#")


def extract_hashtags(text: Column) -> Column:
    """Extract an array of lowercased hashtags, keeping duplicates."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("(?<![^ ])#[^ ]*+"), 0),
        lambda tag: F.lower(tag),
    )
