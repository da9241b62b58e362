"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from cohortml.functions.encoding import gender_code, outcome_label
from cohortml.functions.hashing import draw_number, unit_interval_hash
from cohortml.functions.parsing import (
    MISSING_SCORE,
    decimal_or_marker,
    lenient_chart_time,
    lenient_stay_time,
    strict_decimal,
    text_or_empty,
)
from cohortml.functions.vectors import array_dot, dot, literal_array, standardized

__all__ = [
    "MISSING_SCORE",
    "array_dot",
    "decimal_or_marker",
    "dot",
    "draw_number",
    "gender_code",
    "lenient_chart_time",
    "lenient_stay_time",
    "literal_array",
    "outcome_label",
    "standardized",
    "strict_decimal",
    "text_or_empty",
    "unit_interval_hash",
]
