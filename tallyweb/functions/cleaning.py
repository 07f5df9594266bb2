"""Column helpers that turn raw survey text into typed values.

All of them are built from JVM-side expressions, so they stay inside whole-stage
codegen and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV extracts use for "no value"; a cell exactly equal to one of these
# (case-sensitive, untrimmed) is treated as missing. These are pandas' default NA tokens.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Unicode white space as Python's str.strip() sees it (str.isspace), in code point order:
# U+0009..U+000D, U+001C..U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number (optional sign, digits with optional point and fraction, or a
# point and fraction, optional exponent), or an infinity in any case.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_WORDS: tuple[str, ...] = ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity")

# Yes/no vocabulary of the access question, after trimming and lower-casing.
YES_WORDS: tuple[str, ...] = ("yes", "y", "true", "1", "available", "provided")
NO_WORDS: tuple[str, ...] = ("no", "n", "false", "0", "none", "not available")

# Text stress levels and their ordinal codes (matched exactly, case-sensitive).
STRESS_LEVELS: dict[str, int] = {"Low": 1, "Medium": 2, "High": 3}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The cell, or NULL when it equals one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def strip_unicode(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (tab and no-break space included).

    A character-set trim, not a regular expression, so it stays cheap in the hot path.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def fold_label(c: Column | str) -> Column:
    """Trimmed and lower-cased label, the key used to match free-text categories."""
    return F.lower(strip_unicode(c))


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number or an infinity."""
    s = strip_unicode(c)
    return s.rlike(DECIMAL_PATTERN) | F.lower(s).isin(list(INFINITY_WORDS))


def coerce_numeric(c: Column | str) -> Column:
    """Parse number text to double; anything that is not a plain decimal or infinity is NULL.

    The regex guard keeps Spark's lenient cast from accepting forms such as ``1d``, and
    ``try_cast`` keeps ANSI mode from raising. Infinity words are matched as a set
    after lower-casing; the sign decides which infinity.
    """
    s = strip_unicode(c)
    inf = F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))
        .when(F.lower(s).isin(list(INFINITY_WORDS)), inf)
    )


def clamp(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Limit a value to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    c = _col(c)
    out = c
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    return F.when(c.isNotNull(), out)


def normalize_flag(
    c: Column | str,
    yes: Iterable[str] = YES_WORDS,
    no: Iterable[str] = NO_WORDS,
) -> Column:
    """Map yes/no text to 1/0 after trimming and lower-casing; other text is NULL."""
    s = fold_label(c)
    return F.when(s.isin(list(yes)), F.lit(1)).when(s.isin(list(no)), F.lit(0)).cast("int")


def encode_ordinal(c: Column | str, levels: Mapping[str, int] = STRESS_LEVELS) -> Column:
    """Exact (case-sensitive, untrimmed) lookup of a text level; unknown text is NULL."""
    pairs = []
    for k, v in levels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c)).cast("int")
