"""Column functions for review text.

All functions map ``Column -> Column`` and use only built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as the corpus cleaning and the post tokenizer see it:
# space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Characters trimmed from both ends of raw markup before cleaning:
# space, tab, line feed, carriage return, NUL and vertical tab.
MARKUP_TRIM_CHARS = " \t\n\r\x00\x0b"

# A tag is '<' followed by a character that is neither white space nor '>',
# running through the next '>'.
TAG_PATTERN = "<[^\\s>][^>]*>"

# Runs of what the tokenizer drops from lower-case text: all but ASCII letters, digits
# and space.  Java matches these ranges several times faster than "[^a-z0-9 ]".
NOT_TOKEN_CHARS = "[\\x00-\\x1F!-/:-`{-\\x{10FFFF}]+"


def as_text(col: Column | str) -> Column:
    """Treat a null text as the empty string."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def collapse_whitespace(col: Column) -> Column:
    """Replace every run of ASCII white space with one space (no trimming)."""
    return F.regexp_replace(col, WHITESPACE_CLASS + "+", " ")


#: The ``&`` of a numeric reference to no character: above U+10FFFF or half of a
#: surrogate pair (U+D800 to U+DFFF), decimal or hex.
NO_CHARACTER = (
    r"&(?=#0*(?:5529[6-9]|55[3-9][0-9]{2}|56[0-9]{3}|57[0-2][0-9]{2}|573[0-3][0-9]|5734[0-3])(?![0-9]))"
    r"|&(?=#[xX]0*[dD][89a-fA-F][0-9a-fA-F]{2}(?![0-9a-fA-F]))|"
    r"&(?=#0*(?:[1-9][0-9]{7,}|(?:[2-9][0-9]{6}|1[2-9][0-9]{5}|11[2-9][0-9]{4}|111[5-9][0-9]{3}"
    r"|1114[2-9][0-9]{2}|11141[2-9][0-9]|111411[2-9])(?![0-9])))"
    r"|&(?=#[xX]0*(?:[1-9a-fA-F][0-9a-fA-F]{6,}|(?:[2-9a-fA-F][0-9a-fA-F]|1[1-9a-fA-F])[0-9a-fA-F]{4}))"
)


def decode_entities(col: Column) -> Column:
    """Decode HTML 4 named entities and decimal or hex character references once.

    Uses the JVM's HTML 4 unescaper through ``reflect``; unknown entities are
    left as they are, and so are references to characters that do not exist.
    Null stays null.
    """
    col = F.regexp_replace(col, NO_CHARACTER, "&amp;")
    decoded = F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"),
                        F.lit("unescapeHtml4"), col)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(decoded)


def strip_tags(col: Column) -> Column:
    """Delete simple tags (``<`` + non-space, non-``>`` character ... ``>``)."""
    return F.regexp_replace(col, TAG_PATTERN, "")


def clean_markup(col: Column) -> Column:
    """Turn a title or body fragment into the one-line text the corpus stores.

    Order: trim markup white space and NUL at both ends, decode entities once,
    delete tags, turn ``"`` into ``'``, collapse white space runs to one space.
    There is no final trim, and a decoded no-break space is kept.
    """
    trimmed = F.btrim(col, F.lit(MARKUP_TRIM_CHARS))
    text = strip_tags(decode_entities(trimmed))
    return collapse_whitespace(F.replace(text, F.lit('"'), F.lit("'")))


def normalize(col: Column) -> Column:
    """Lower-case and delete every character outside ``a-z``, ``0-9`` and space."""
    return F.regexp_replace(F.lower(as_text(col)), NOT_TOKEN_CHARS, "")


def tokenize_normalized(norm: Column) -> Column:
    """Split normalized text into tokens, keeping leading and inner empty tokens.

    ``''`` gives ``['']``, text of only spaces gives ``[]``, otherwise the text
    without trailing spaces is split at every single space.
    """
    stripped = F.rtrim(norm)
    empty = F.array().cast("array<string>")
    return (F.when(norm == "", F.array(F.lit("")))
            .when(stripped == "", empty)
            .otherwise(F.split(stripped, " ")))


def tokens(col: Column) -> Column:
    """Tokens of a title as the model counts them (normalize, then split)."""
    return tokenize_normalized(normalize(col))


def post_tokens(col: Column) -> Column:
    """Tokens of free text such as a post: white space runs become one space first."""
    return tokenize_normalized(normalize(collapse_whitespace(as_text(col))))


def hashtags(col: Column) -> Column:
    """Distinct lower-cased hashtags: '#' and a maximal run of letters, digits, '_'."""
    found = F.regexp_extract_all(as_text(col), F.lit("#([\\p{L}\\p{Nd}_]+)"), 1)
    return F.array_distinct(F.transform(found, lambda t: F.lower(t)))


def tag_key(col: Column) -> Column:
    """Canonical form of a tracked tag: trimmed, one leading '#' removed, lower case."""
    trimmed = F.regexp_replace(col, "\\A\\s+|\\s+\\z", "")
    return F.lower(F.regexp_replace(trimmed, "\\A#", ""))


def one_decimal(col: Column) -> Column:
    """Render a class label with one decimal, as in ``3.0``."""
    return F.format_string("%.1f", col.cast("double"))


def result_line(text: Column, prediction: Column) -> Column:
    """The human-readable line ``Result for '<text>': <label>``."""
    return F.concat(F.lit("Result for '"), as_text(text), F.lit("': "),
                    one_decimal(prediction))
