"""Column expressions for text: tweet tokens, n-grams, date parts, corpus
tokens, stop-word lines and sentence splitting.

Everything here is a native Spark expression (regular expressions and array
higher-order functions), so it runs inside the JVM next to the scan and never
ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space as the tweet and stop-word rules define it: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE_RUN = r"[ \t\n\r\f\x0B]+"

# A token of the corpus tokenizer: a run of letters, a run of decimal digits,
# or a run of one repeated character that is neither letter, digit nor space.
CLASS_TOKEN = r"\p{L}+|\p{Nd}+|([^\p{L}\p{Nd}\s])\1*"

WEEKDAYS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]



def empty_strings() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tweet_tokens(text, min_chars: int = 2) -> Column:
    """Tokens of a tweet.

    White space runs become one space, the text is lower-cased and split on
    spaces; tokens shorter than ``min_chars`` code points or starting with
    ``@`` are dropped, tokens starting with ``http`` become ``URL``, and ASCII
    punctuation is deleted afterwards (a token may become empty and is kept).
    NULL text gives an empty array.
    """
    pieces = F.split(F.lower(F.regexp_replace(_col(text), WHITESPACE_RUN, " ")), " ")
    kept = F.filter(pieces, lambda t: (F.char_length(t) >= min_chars) & ~t.startswith("@"))
    masked = F.transform(
        kept, lambda t: F.when(t.startswith("http"), F.lit("URL")).otherwise(t)
    )
    stripped = F.transform(masked, lambda t: F.regexp_replace(t, r"\p{Punct}", ""))
    return F.coalesce(stripped, empty_strings())


def with_ngrams(tokens, n: int = 2) -> Column:
    """The tokens followed by the space-joined runs of ``n`` neighbours.

    ``n = 1`` returns the tokens unchanged; arrays shorter than ``n`` add
    nothing.
    """
    toks = _col(tokens)
    if n <= 1:
        return toks
    grams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(toks) - (n - 1), F.lit(1))),
        lambda i: F.array_join(F.slice(toks, i, n), " "),
    )
    return F.concat(toks, F.when(F.size(toks) >= n, grams).otherwise(empty_strings()))


def date_parts(date) -> dict[str, Column]:
    """Hour, weekday and month strings found in a free-form date text.

    ``hour`` is the first two digits of the first ``dd:dd:dd``; ``dayofweek``
    and ``month`` the first English three-letter abbreviation found. Each is
    ``''`` when absent and NULL when the date is NULL.
    """
    d = _col(date)
    return {
        "hour": F.regexp_extract(d, r"(\d\d):\d\d:\d\d", 1),
        "dayofweek": F.regexp_extract(d, "(" + "|".join(WEEKDAYS) + ")", 1),
        "month": F.regexp_extract(d, "(" + "|".join(MONTHS) + ")", 1),
    }


def class_tokens(text) -> Column:
    """Split text at changes of character class, keeping case.

    Letters, digits and runs of one repeated symbol become tokens; white space
    separates and vanishes.
    """
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(CLASS_TOKEN), 0), empty_strings())


def stop_words_of_line(line) -> Column:
    """The lower-cased words of one stop-word file line.

    A leading byte-order mark goes, the line is split on white space runs
    (carriage returns included) and empty pieces are dropped.
    """
    cleaned = F.regexp_replace(_col(line), "^\ufeff", "")
    pieces = F.split(F.trim(F.regexp_replace(cleaned, WHITESPACE_RUN, " ")), " ")
    return F.transform(F.filter(pieces, lambda w: w != ""), lambda w: F.lower(w))


def sentences(text) -> Column:
    """Sentences of a text with punctuation spaced out.

    The text is cut after each ``.``, ``!`` or ``?`` followed by white space or
    ending the text; each piece becomes its class tokens joined by one space,
    and pieces without tokens are dropped.
    """
    pieces = F.split(_col(text), r"(?<=[.!?])(?=\s)")
    spaced = F.transform(
        pieces, lambda p: F.array_join(F.regexp_extract_all(p, F.lit(CLASS_TOKEN), 0), " ")
    )
    return F.coalesce(F.filter(spaced, lambda s: s != ""), empty_strings())
