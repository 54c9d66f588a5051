"""Column expressions for text: trimming, title case, word search, hashed keys.

All are built-in Spark expressions, so they stay inside whole-stage codegen
(title case uses a higher-order function, which Spark evaluates in place).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakat.schemas import SURROGATE_NULL_TOKEN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and non-breaking spaces stay."""
    return F.trim(_col(c))


def title_case(c, delimiters: str = r"\s-") -> Column:
    """Upper-case the first character of every maximal run of non-delimiters and
    lower-case the rest ('bielsko-biała' gives 'Bielsko-Biała').

    Spark's ``initcap`` only starts words after white space, so a hyphenated
    province would keep a lower-case second half.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(f"[^{delimiters}]+|[{delimiters}]"), 0)
    cased = F.transform(runs, lambda p: F.concat(F.upper(F.left(p, F.lit(1))), F.lower(F.substr(p, F.lit(2)))))
    return F.array_join(cased, "")


def cleanse_place(c) -> Column:
    """Trim spaces, then title-case: the cleansed form of a city or province."""
    return title_case(trim_spaces(c))


def word_pattern(words) -> str:
    """Regex matching any of ``words`` bounded by the string's ends or by a
    character that is neither a letter nor a digit.

    ``\\b`` is not used: it misbehaves next to non-ASCII letters and after
    symbols such as ``c++``.
    """
    alternatives = "|".join(words)
    return rf"(^|[^\p{{L}}\p{{N}}])({alternatives})($|[^\p{{L}}\p{{N}}])"


def contains_word(c, words) -> Column:
    """True when the lower-cased text contains one of ``words`` as a whole word."""
    return F.lower(_col(c)).rlike(word_pattern(words))


def surrogate_key(*cols) -> Column:
    """Deterministic key: lower-case hex MD5 of the parts as text joined by '-',
    each NULL part replaced by a fixed token first (``concat_ws`` alone would
    skip NULLs and let ``(NULL, 'x')`` and ``('x', NULL)`` collide)."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def code_points(c) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts characters)."""
    return F.length(_col(c))
