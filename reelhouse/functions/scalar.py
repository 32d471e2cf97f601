"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical lower-case UUID text, 8-4-4-4-12 hex digits.
CANONICAL_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
HYPHENATED_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# Accepted UUID spellings: 32 hex digits in either case, hyphens either all in
# their standard places or absent, optionally wrapped in braces.  \z is the very
# end; $ would also match before a final newline.
_LOOSE_HYPHENATED = r"^\{?[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\}?\z"
_LOOSE_BARE = r"^\{?[0-9a-fA-F]{32}\}?\z"
_BRACES_BALANCED = r"^(\{.*\}|[^{}]*)\z"


def is_canonical_uuid(c: Column) -> Column:
    """True when the text already is canonical UUID form (NULL gives false)."""
    return F.coalesce(c.rlike(CANONICAL_UUID), F.lit(False))


def normalize_uuid(c: Column) -> Column:
    """Canonical lower-case UUID text, or NULL when the text is no UUID."""
    valid = (c.rlike(_LOOSE_HYPHENATED) | c.rlike(_LOOSE_BARE)) & c.rlike(_BRACES_BALANCED)
    hexes = F.regexp_replace(F.lower(c), r"[{}\-]", "")
    canonical = F.concat_ws(
        "-",
        F.substring(hexes, 1, 8),
        F.substring(hexes, 9, 4),
        F.substring(hexes, 13, 4),
        F.substring(hexes, 17, 4),
        F.substring(hexes, 21, 12),
    )
    return F.when(valid, canonical)


def rating_or_null(c: Column) -> Column:
    """The read API's rating: zero (either sign) or missing becomes NULL."""
    return F.when(c != F.lit(0.0), c)


# Text forms of stored sync marks: ISO date and time, a space or "T" between
# them, optional fraction of a second, and a UTC offset.
MARK_PATTERNS = (
    "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd HH:mm:ssXXX",
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
)

MARK_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_mark(c: Column) -> Column:
    """Read mark text with its offset as an instant; NULL when unreadable."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in MARK_PATTERNS])


def mark_text(c: Column) -> Column:
    """An instant as ``YYYY-MM-DD HH:MM:SS.ffffff+00:00`` (session zone is UTC)."""
    return F.when(c.isNotNull(), F.concat(F.date_format(c, MARK_TEXT_FORMAT), F.lit("+00:00")))


def contains_ignore_case(field: Column, needle: Column) -> Column:
    """Substring test ignoring case; ``%`` and ``_`` are ordinary characters.

    Both sides are Unicode upper-cased.  ``contains`` is a plain substring
    test, never a LIKE pattern, so wildcards only match themselves.  A NULL
    field gives NULL, which a filter treats as no match.
    """
    return F.upper(field).contains(F.upper(needle))


# Splits search text into terms: a double-quoted phrase is one term (its
# quotes removed), anything else splits on white space.
SEARCH_TERM_PATTERN = r'"[^"]*"|\S+'


def search_terms(text: Column) -> Column:
    """Array of search terms; NULL, empty or blank text gives []."""
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SEARCH_TERM_PATTERN), 0)
    unquoted = F.transform(
        raw,
        lambda t: F.when(
            t.startswith('"') & t.endswith('"') & (F.length(t) >= 2),
            t.substr(F.lit(2), F.length(t) - 2),
        ).otherwise(t),
    )
    return F.filter(unquoted, lambda t: F.length(t) > 0)


def matches_all_terms(terms: Column, fields: list[Column]) -> Column:
    """True when every term occurs, ignoring case, in at least one field.

    No term matches every row.  NULL fields never match.
    """

    def hit(term: Column) -> Column:
        found = F.lit(False)
        for f in fields:
            found = found | F.coalesce(contains_ignore_case(f, term), F.lit(False))
        return found

    return F.forall(terms, hit)


def exact_time(value: datetime | None) -> datetime | None:
    """A datetime without a zone as the instant it means on this machine.

    Rows come back from Spark in local time.  In the hour that clocks repeat in
    autumn only the ``fold`` of such a value tells which instant it was, and
    Spark would ignore that when it takes the value back.
    """
    return value if value is None or value.tzinfo else value.astimezone(timezone.utc)
