"""Term, word and field extraction as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A term is a maximal run of ASCII letters, ASCII digits and underscore; every
# other character, non-ASCII letters included, separates terms.
TERM_PATTERN = "[A-Za-z0-9_]+"

# Words of the word count: maximal runs of anything but space, tab, LF, CR and
# form feed. Vertical tab and Unicode spaces stay inside words.
WORD_PATTERN = "[^ \\t\\n\\r\\f]+"

# Field separators of the stored text layouts and the raw log lines: runs of
# space, tab, LF, CR, vertical tab and form feed.
FIELD_SEPARATOR = "[ \\t\\n\\r\\x0B\\f]+"


def term_matches(text: Column) -> Column:
    """Array of the maximal ASCII word runs of ``text``, in order, case as written.

    Null text gives null, which ``explode`` turns into no rows. Lower-case each
    run afterwards with :func:`normalize_term`.
    """
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def normalize_term(run: Column) -> Column:
    """Lower-case a matched run. The run is pure ASCII, so only A-Z change; lowering
    after matching keeps U+0130 and the Kelvin sign out of the terms."""
    return F.lower(run)


def terms(text: Column) -> Column:
    """Array of the terms of ``text``, lower-cased after matching.

    For one row per term prefer ``explode(term_matches(...))`` followed by
    :func:`normalize_term`: the lambda here is evaluated without code generation.
    """
    return F.transform(term_matches(text), normalize_term)


def words(text: Column) -> Column:
    """Array of whitespace-delimited words of ``text``, case and punctuation kept."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


FIELD_SEPARATOR_CHARS = " \\t\\n\\r\\x0B\\f"


def split_fields(line: Column) -> Column:
    """Split a stored or raw line into fields the way Java's ``String.split`` does.

    Trailing separators give no field and a leading separator gives an empty first
    field; a line without any non-separator character gives fewer fields than any
    layout needs. The fields are the maximal runs of non-separators, found with
    ``regexp_extract_all``, whose compiled pattern Spark keeps for the whole task.
    """
    runs = F.regexp_extract_all(line, F.lit(f"[^{FIELD_SEPARATOR_CHARS}]+"), 0)
    leading = F.when(line.rlike(f"^[{FIELD_SEPARATOR_CHARS}]"), F.array(F.lit(""))).otherwise(
        F.array().cast("array<string>"))
    return F.concat(leading, runs)


def is_blank(line: Column) -> Column:
    """True when the line holds no character other than field separators."""
    return line.rlike("^[ \\t\\n\\r\\x0B\\f]*\\z")


def strict_int(text: Column, type_name: str = "int", signed: bool = True) -> Column:
    """Parse ASCII digits with an optional sign into ``type_name``; null otherwise.

    Spark's cast alone would accept ``5.0`` or padded text, so the shape is
    checked first; the cast then rejects values outside the type's range.
    """
    pattern = "^[+-]?[0-9]+\\z" if signed else "^[0-9]+\\z"
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def is_hidden_name(name: Column) -> Column:
    """Names starting with '_' or '.' are markers and hidden files, not documents."""
    return name.startswith("_") | name.startswith(".")


def utf8_byte_sum(text: Column) -> Column:
    """Sum of the UTF-8 bytes of ``text`` as unsigned values."""
    hexed = F.hex(F.encode(text, "UTF-8"))
    summed = F.aggregate(
        F.sequence(F.lit(0), F.octet_length(text) - 1),
        F.lit(0).cast("bigint"),
        lambda acc, i: acc + F.conv(F.substr(hexed, i * 2 + 1, F.lit(2)), 16, 10).cast("bigint"),
    )
    return F.when(F.octet_length(text) > 0, summed).otherwise(F.lit(0).cast("bigint"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
