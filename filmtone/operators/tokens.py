"""Token rewrites: negation marking and suffix stripping (Porter 1980, step 1).

Negation is a pure array expression.  Stemming is applied to *distinct terms*
only (a vocabulary-sized table) through an Arrow-batched pandas UDF, then
joined back to the term counts, so the Python work grows with the vocabulary,
not with the corpus.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Negation cues, as they look after normalization (apostrophes removed).
NEGATION_CUES = ["not", "no", "never", "isnt", "arent", "wasnt", "werent", "dont", "doesnt",
                 "didnt", "cant", "cannot", "wont", "wouldnt", "shouldnt", "couldnt", "aint",
                 "hasnt", "havent", "hadnt"]

NEGATED_PREFIX = "not_"


def negate(tokens: Column, cues: list[str] | None = None) -> Column:
    """Fuse each cue with the following token into ``not_<token>``.

    Left to right, a cue followed by a token that is neither empty nor a cue
    is replaced, together with that token, by ``not_`` plus the token.  Since
    the fused token is never a cue, this equals a local rule on neighbours.
    """
    cue_set = F.array(*[F.lit(c) for c in (cues or NEGATION_CUES)])

    def is_cue(t: Column) -> Column:
        return F.array_contains(cue_set, t)

    def fusable(t: Column) -> Column:
        return t.isNotNull() & (t != "") & ~is_cue(t)

    def rewrite(t: Column, i: Column) -> Column:
        nxt = F.get(tokens, i + 1)
        prev = F.get(tokens, i - 1)
        starts = is_cue(t) & fusable(nxt)
        consumed = (i > 0) & is_cue(prev) & fusable(t)
        return F.struct(F.when(starts, F.concat(F.lit(NEGATED_PREFIX), nxt)).otherwise(t)
                        .alias("t"), consumed.alias("drop"))

    marked = F.transform(tokens, rewrite)
    return F.transform(F.filter(marked, lambda m: ~m["drop"]), lambda m: m["t"])


# ---------------------------------------------------------------------------------------
# Porter stemmer, steps 1a, 1b and 1c (M. F. Porter, "An algorithm for suffix
# stripping", Program 14(3), 1980).  Plain per-word helpers used by the UDF.

_VOWELS = set("aeiou")


def _is_consonant(word: str, i: int) -> bool:
    ch = word[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _is_consonant(word, i - 1)
    return True


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    m = 0
    prev_vowel = False
    for i in range(len(stem)):
        cons = _is_consonant(stem, i)
        if cons and prev_vowel:
            m += 1
        prev_vowel = not cons
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _is_consonant(stem, i) for i in range(len(stem)))


def _double_consonant(word: str) -> bool:
    return (len(word) >= 2 and word[-1] == word[-2] and _is_consonant(word, len(word) - 1))


def _cvc(word: str) -> bool:
    if len(word) < 3:
        return False
    n = len(word)
    return (_is_consonant(word, n - 3) and not _is_consonant(word, n - 2)
            and _is_consonant(word, n - 1) and word[-1] not in "wxy")


def porter_step1(word: str) -> str:
    """Apply steps 1a, 1b (with its clean-up rules) and 1c to one lower-case word."""
    if word is None:
        return None
    w = word
    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # Step 1b
    cleanup = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w = w[:-2]
        cleanup = True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w = w[:-3]
        cleanup = True
    if cleanup:
        if w.endswith(("at", "bl", "iz")):
            w = w + "e"
        elif _double_consonant(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w = w + "e"
    # Step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    return w


@F.pandas_udf(StringType())
def _stem_udf(words: pd.Series) -> pd.Series:
    return words.map(porter_step1)


def stem_table(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """(term, stem) for distinct terms; ``not_x`` stems to ``not_`` + stem(x)."""
    distinct = terms.select(term_col).distinct()
    negated = F.col(term_col).startswith(NEGATED_PREFIX)
    base = F.when(negated, F.substring(F.col(term_col), len(NEGATED_PREFIX) + 1, 1 << 30)
                  ).otherwise(F.col(term_col))
    return distinct.select(
        F.col(term_col).alias("term"),
        F.when(negated, F.concat(F.lit(NEGATED_PREFIX), _stem_udf(base)))
        .otherwise(_stem_udf(base)).alias("stem"))
