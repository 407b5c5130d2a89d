"""Text features for search: trigram sets for similarity and folded word tokens.

Everything here is a built-in column expression, so it runs inside whole-stage code
generation with no Python in the task.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"

# Stop words dropped from text-search tokens.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from",
    "in", "is", "it", "of", "on", "or", "the", "to", "with",
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trigrams(col) -> Column:
    """Distinct 3-grams of the lower-cased text, each letter/digit run padded '  ' + run + ' '.

    An empty array when the text has no letters or digits; NULL text gives an empty array.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(_c(col), F.lit(""))), F.lit(WORD), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def jaccard(a, b) -> Column:
    """Shared elements over elements in either set; 0.0 when both are empty."""
    a, b = _c(a), _c(b)
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


@functools.lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus combining marks.

    Built from the Unicode database by rule: each such character maps to its base, and
    every combining mark maps to nothing, which is what decomposing and dropping the
    marks does character by character.
    """
    source, target, marks = [], [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and not unicodedata.combining(nfd[0]) and all(unicodedata.combining(m) for m in nfd[1:]):
            source.append(ch)
            target.append(nfd[0])
    return "".join(source) + "".join(marks), "".join(target)


def fold_accents(col) -> Column:
    """Remove accents: decomposed marks are dropped, so 'diseño' becomes 'diseno'."""
    source, target = _accent_table()
    return F.translate(_c(col), source, target)


def search_tokens(col) -> Column:
    """Distinct lower-cased, accent-folded letter/digit runs, without stop words."""
    text = fold_accents(F.lower(F.coalesce(_c(col), F.lit(""))))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    return F.array_except(words, F.array(*[F.lit(w) for w in STOP_WORDS]))
