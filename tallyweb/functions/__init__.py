"""Column-level helpers (JVM-side expressions, plus one vectorised UDF for p-values)."""

from tallyweb.functions.arrays import (
    HIPHOP_KEYWORDS,
    join_tags,
    linear_scale,
    matches_keywords,
    nonempty,
    pluck,
    unordered_pairs,
)
from tallyweb.functions.cleaning import (
    MISSING_TOKENS,
    NO_WORDS,
    STRESS_LEVELS,
    YES_WORDS,
    clamp,
    coerce_numeric,
    encode_ordinal,
    fold_label,
    is_number_text,
    normalize_flag,
    null_missing,
    strip_unicode,
)
from tallyweb.functions.numeric import chi2_pvalue, chi2_upper_tail, percent, round_even

__all__ = [
    "HIPHOP_KEYWORDS", "MISSING_TOKENS", "NO_WORDS", "STRESS_LEVELS", "YES_WORDS",
    "chi2_pvalue", "chi2_upper_tail", "clamp", "coerce_numeric", "encode_ordinal",
    "fold_label", "is_number_text", "join_tags", "linear_scale", "matches_keywords",
    "nonempty", "normalize_flag", "null_missing", "percent", "pluck", "round_even",
    "strip_unicode", "unordered_pairs",
]
