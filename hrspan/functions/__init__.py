"""Column-level building blocks: pure ``Column -> Column`` helpers that stay inside
whole-stage code generation (no Python UDFs)."""

from hrspan.functions.dates import (
    OPEN_END,
    EXPORT_OPEN_END,
    calendar_years,
    exact_years,
    normalise_open_end,
)
from hrspan.functions.text import strip_ws, is_blank, title_case_runs, gender_code, name_or_unknown

__all__ = [
    "OPEN_END",
    "EXPORT_OPEN_END",
    "calendar_years",
    "exact_years",
    "normalise_open_end",
    "strip_ws",
    "is_blank",
    "title_case_runs",
    "gender_code",
    "name_or_unknown",
]
