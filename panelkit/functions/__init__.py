"""Column expressions built from Spark's own functions (JVM-side, codegen'd)."""

from panelkit.functions.numeric import (
    exact_mean_rounded,
    parse_int,
    parse_number,
    rmsle,
    round_half_even,
    truncate_toward_zero,
)
from panelkit.functions.text import (
    clean_name,
    collapse_spaces,
    drop_suffix,
    first_tokens,
    nfc,
    period_label,
    replace_tags,
    strip_markers,
)

__all__ = [
    "clean_name", "collapse_spaces", "drop_suffix", "exact_mean_rounded",
    "first_tokens", "nfc", "parse_int", "parse_number", "period_label", "replace_tags",
    "rmsle", "round_half_even", "strip_markers", "truncate_toward_zero",
]
