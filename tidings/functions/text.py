"""Column expressions for cleaning and splitting post text.

Every function here takes and returns a ``Column`` built only from Spark
built-ins, so the work stays inside the JVM and inside whole-stage codegen.
The patterns follow Java regular-expression rules, which Spark uses: ``\\s``
is exactly space, tab, line feed, vertical tab, form feed and carriage
return, so a no-break space is *not* white space for cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the raw word splitters: space, tab, line feed, carriage
# return and form feed (vertical tab and no-break space belong to words).
RAW_WORD_PATTERN = r"[^ \t\n\r\f]+"

# Leading/trailing white space as Python's str.strip() sees it: Unicode
# white space plus the information separators U+001C to U+001F.
UNICODE_EDGE_SPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_retweet_prefix(c: Column | str) -> Column:
    """Remove an upper-case ``RT`` and the white space after it, at the very start only."""
    return F.regexp_replace(_col(c), r"^RT\s+", "")


def strip_hash_marks(c: Column | str) -> Column:
    """Delete every ``#`` and keep the tag's word."""
    return F.translate(_col(c), "#", "")


def strip_mentions(c: Column | str) -> Column:
    """Delete each ``@`` with the run of non-white-space after it, even mid-word."""
    return F.regexp_replace(_col(c), r"@\S+", "")


def strip_urls(c: Column | str) -> Column:
    """Delete ``http://``/``https://`` links (lower case only), then ``www.`` runs."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"https?://\S+", ""), r"www\.\S+", "")


def strip_markup(c: Column | str) -> Column:
    """The markup steps shared by both cleanings, in their required order."""
    return strip_urls(strip_mentions(strip_hash_marks(strip_retweet_prefix(c))))


def normalize_letters(c: Column | str) -> Column:
    """Turn every run of non-ASCII-letters into one space, then lower-case."""
    return F.lower(F.regexp_replace(_col(c), r"[^a-zA-Z]+", " "))


def normalize_alnum(c: Column | str) -> Column:
    """The older normalisation: also keeps ASCII digits and hyphens."""
    return F.lower(F.regexp_replace(_col(c), r"[^a-zA-Z0-9-]+", " "))


def clean_text(c: Column | str) -> Column:
    """The current cleaning: markup removed, ASCII letters only, lower case."""
    return normalize_letters(strip_markup(c))


def clean_text_alnum(c: Column | str) -> Column:
    """The older cleaning, keeping digits and hyphens."""
    return normalize_alnum(strip_markup(c))


def letter_words(cleaned: Column | str) -> Column:
    """Maximal runs of letters of a cleaned text, in order (empty array for none)."""
    return F.filter(F.split(_col(cleaned), " "), lambda w: w != "")


def split_on_spaces(c: Column | str) -> Column:
    """Split on every space character the way ``String.split(" ")`` does.

    Trailing empty pieces are dropped, other empty pieces are kept: an empty
    string gives ``['']`` and a string of only spaces gives ``[]``.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def raw_words(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and FF."""
    return F.regexp_extract_all(_col(c), F.lit(RAW_WORD_PATTERN), 0)


def flatten_newlines(c: Column | str) -> Column:
    """Each pair of line feeds, then each remaining line feed, becomes one space;
    then both ends are stripped of Unicode white space."""
    one_line = F.regexp_replace(F.regexp_replace(_col(c), "\n\n", " "), "\n", " ")
    return F.regexp_replace(one_line, UNICODE_EDGE_SPACE, "")


def join_tokens(tokens: Column | str, prefix: Column | str | None = None) -> Column:
    """Rebuild a line from tokens, optionally after a leading field such as the date."""
    if prefix is None:
        return F.array_join(_col(tokens), " ")
    return F.concat_ws(" ", _col(prefix), F.array_join(_col(tokens), " "))
