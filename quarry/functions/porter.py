"""Porter's suffix-stripping stemmer, from M. F. Porter, "An algorithm for
suffix stripping", Program 14(3), 1980.

The rules follow the paper's five steps. Only words of lower-case ASCII
letters are stemmed; anything else is returned as it is. ``stem_tokens`` is
the Arrow-batched Spark wrapper: it stems whole token arrays per batch and
stems each distinct term of a batch once, so no shuffle is needed to stem
only distinct terms.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, StringType

# The stemmer ships to Python workers with the UDF itself, so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOWER_ASCII = re.compile(r"^[a-z]+$")


def _is_consonant(w: str, i: int) -> bool:
    first = i
    while first > 0 and w[first] == "y":
        first -= 1
    # In a run of y each letter is the opposite of the one before it.
    return (w[first] not in "aeiou") == ((i - first) % 2 == 0)


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]: the number of vowel-to-consonant changes."""
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        vowel = not _is_consonant(stem, i)
        if prev_vowel and not vowel:
            m += 1
        prev_vowel = vowel
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _ends_double_consonant(stem: str) -> bool:
    return len(stem) >= 2 and stem[-1] == stem[-2] and _is_consonant(stem, len(stem) - 1)


def _ends_cvc(stem: str) -> bool:
    n = len(stem)
    return (
        n >= 3
        and _is_consonant(stem, n - 3)
        and not _is_consonant(stem, n - 2)
        and _is_consonant(stem, n - 1)
        and stem[-1] not in "wxy"
    )


# Suffix replacements of steps 2, 3 and 4 of the 1980 paper, in the paper's
# order; each applies when the measure of the remaining stem is above zero
# (steps 2 and 3) or above one (step 4).
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
]
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _longest(word: str, suffixes):
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _ends_double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _ends_cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace_rules(w: str, rules, min_measure: int) -> str:
    suffix = _longest(w, [s for s, _ in rules])
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) > min_measure:
        return stem + dict(rules)[suffix]
    return w


def _step4(w: str) -> str:
    suffix = _longest(w, STEP4_SUFFIXES)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _ends_cvc(stem)):
            w = stem
    if _measure(w) > 1 and _ends_double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """The Porter stem of a lower-case ASCII word; other strings unchanged."""
    if word is None or not _LOWER_ASCII.match(word) or len(word) <= 2:
        return word
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace_rules(w, STEP2_RULES, 0)
    w = _replace_rules(w, STEP3_RULES, 0)
    w = _step4(w)
    return _step5(w)


def _stem_arrays(tokens: pd.Series) -> pd.Series:
    # Each distinct term of an Arrow batch is stemmed once.
    cache: dict[str, str] = {}

    def one(t):
        hit = cache.get(t)
        if hit is None:
            hit = cache[t] = stem(t)
        return hit

    return tokens.map(lambda arr: None if arr is None else [one(t) for t in arr])


_stem_udf = F.pandas_udf(_stem_arrays, ArrayType(StringType()))


def stem_tokens(tokens) -> Column:
    """Stem every token of an ``array<string>`` column, keeping order."""
    col = F.col(tokens) if isinstance(tokens, str) else tokens
    return _stem_udf(col)
