"""Column expressions: names, grades, patterns, white space and seeded draws."""

from lectern.functions.columns import (
    contains_ci,
    full_name,
    grade_points,
    in_set,
    like_pattern,
    strip_ws,
    utc_date,
)

__all__ = [
    "contains_ci",
    "full_name",
    "grade_points",
    "in_set",
    "like_pattern",
    "strip_ws",
    "utc_date",
]
