"""Column expressions for the book corpus and the tab-separated revision dump."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, CR and LF.
TOKEN_PATTERN = "[^ \t\r\n]+"
# Everything that is not a Unicode letter is deleted from a lower-cased token.
NON_LETTER_PATTERN = "[^\\p{L}]"


def words_of(text: Column) -> Column:
    """Array of the normalised words of a line: tokens lower-cased, non-letters deleted.

    A token with no letters becomes the empty word ''. Lower-casing is per character: a capital
    sigma always becomes the same letter, also at the end of a word.
    """
    tokens = F.regexp_extract_all(F.lower(F.replace(text, F.lit("Σ"), F.lit("σ"))), F.lit(TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda t: F.regexp_replace(t, NON_LETTER_PATTERN, ""))


def tsv_fields(line: Column) -> Column:
    """All tab-separated fields of a line (no quoting rules)."""
    return F.split(line, "\t", -1)


def tsv_field(line: Column, index: int = 2) -> Column:
    """The ``index``-th (0-based) tab-separated field, NULL when the line has fewer fields."""
    return F.get(tsv_fields(line), index)


def month_of_stamp(stamp: Column) -> Column:
    """yyyy-MM month of a dump stamp: the text before the first space, then its first two
    dash-separated parts. NULL when that text has no dash. No calendar check ('2006-13')."""
    head = F.substring_index(stamp, " ", 1)
    return F.when(F.instr(head, "-") > 0, F.substring_index(head, "-", 2))


def day_of_stamp(stamp: Column) -> Column:
    """First ten characters when the stamp starts with dddd-dd-dd (no calendar check), else NULL."""
    return F.when(stamp.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(stamp, 1, 10))
