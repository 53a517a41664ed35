"""Column-level helpers. Every helper returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never leaves the JVM."""

from tessera.functions.scalar import (band_values, ceil_units, classify_keywords, encode_ordinal,
                                      format_percent, in_range, month_start, normalize_locality,
                                      not_in, overage, position_class, round_half_even,
                                      round_half_up, safe_div, weekday_monday0)
from tessera.functions.pvalues import chi2_upper_p, erfc_p, normal_two_sided_p, student_t_two_sided_p

__all__ = ["band_values", "ceil_units", "classify_keywords", "encode_ordinal", "format_percent",
           "in_range", "month_start", "normalize_locality", "not_in", "overage", "position_class",
           "round_half_even", "round_half_up", "safe_div", "weekday_monday0", "chi2_upper_p", "erfc_p",
           "normal_two_sided_p", "student_t_two_sided_p"]
