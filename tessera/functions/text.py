"""Column expressions for cleaning and comparing text.

All of these are built from JVM-side Spark SQL functions, so they stay inside
whole-stage code generation and never leave the executor's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding whitespace when normalising emails:
# space, tab, carriage return and line feed.
SURROUNDING_WHITESPACE = " \t\r\n"

# Whitespace characters collapsed inside statement texts: space, tab, line
# feed, carriage return, form feed and vertical tab.
_WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CRs and LFs."""
    return F.btrim(c, F.lit(SURROUNDING_WHITESPACE))


def email_key(c: Column) -> Column:
    """Trimmed, lower-cased email; NULL for NULL or empty results."""
    key = F.lower(strip_whitespace(c))
    return F.when(key != F.lit(""), key)


def email_domain(normalised: Column) -> Column:
    """Text after the last ``@`` of a normalised email; NULL without ``@``."""
    return F.when(
        normalised.contains("@"),
        F.substring_index(normalised, "@", -1),
    )


def normalised_status(c: Column) -> Column:
    """Status without surrounding spaces, upper-cased; NULL becomes UNKNOWN."""
    return F.coalesce(F.upper(F.trim(c)), F.lit("UNKNOWN"))


def full_name(first: Column, last: Column) -> Column:
    """``first || ' ' || last``, NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def statement_fingerprint(text: Column) -> Column:
    """Statement text with its literals removed.

    Lower-cases, turns every single-quoted literal and every run of ASCII
    digits into ``?``, collapses whitespace runs to one space and strips both
    ends, so that statements differing only in their constants group together.
    """
    out = F.lower(text)
    out = F.regexp_replace(out, "'[^']*'", "?")
    out = F.regexp_replace(out, "[0-9]+", "?")
    out = F.regexp_replace(out, _WHITESPACE_RUN, " ")
    return F.btrim(out, F.lit(" "))
