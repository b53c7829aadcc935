"""Text rules of a post, as native Spark column expressions.

Whitespace in these rules is the ASCII set space, tab, LF, VT, FF and CR: the
`\\s` class of Java regular expressions, which Spark's regex functions use.
No-break and zero-width spaces are therefore ordinary characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII whitespace characters the text rules treat as separators.
WHITESPACE = " \t\n\u000b\f\r"

# A hashtag: every maximal run of non-whitespace directly after a '#'.
HASHTAG_PATTERN = r"#(\S+)"
# A mention: an '@' followed by a maximal run of non-whitespace.
MENTION_PATTERN = r"@(\S+)"
# The exact, case-sensitive prefix of a retweet.
RETWEET_PREFIX = "RT @"
# Separator of the joined hashtag text held by the store and the SQL table.
HASHTAG_SEPARATOR = ", "


def hashtags(text: Column) -> Column:
    """Every hashtag of `text`, in order, with case, repeats and punctuation kept; [] for null."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), F.array().cast("array<string>")
    )


def is_retweet(text: Column) -> Column:
    """True when the text starts with exactly 'RT @'; null text gives false."""
    return F.coalesce(text.startswith(RETWEET_PREFIX), F.lit(False))


def first_mention(text: Column) -> Column:
    """The first @-token minus the '@' and minus its last character; null when there is none.

    'RT @bob: hi' gives 'bob' (the colon is dropped), 'hi @bob' gives 'bo' and '@x' gives ''.
    """
    # A match always has at least one character, so '' means no match.
    token = F.regexp_extract(text, MENTION_PATTERN, 1)
    return F.when(token != "", token.substr(F.lit(1), F.char_length(token) - 1))


def join_hashtags(tags: Column) -> Column:
    """Tags joined by ', '; an empty list gives ''."""
    return F.coalesce(F.array_join(tags, HASHTAG_SEPARATOR), F.lit(""))


def split_hashtags(joined: Column) -> Column:
    """Inverse of join_hashtags: '' or null give an empty list."""
    return F.when(
        joined.isNull() | (joined == ""), F.array().cast("array<string>")
    ).otherwise(F.split(joined, HASHTAG_SEPARATOR, -1))


def is_blank(value: Column) -> Column:
    """True when a non-empty value holds only ASCII whitespace."""
    return value.rlike(r"\A\s+\z")


def normalize_text(text: Column) -> Column:
    """Trim ASCII whitespace, collapse inner runs to one space and lower-case the letters."""
    collapsed = F.regexp_replace(text, r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"\A | \z", ""))


def fold_case(value: Column) -> Column:
    """Locale-independent Unicode default lower-casing."""
    return F.lower(value)
