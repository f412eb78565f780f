"""Text standardisation for person names and codes, all JVM-side regex work."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separator controls that Python's str.strip removes.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"
# A run of letters, or a run of anything else.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space (spaces, tabs, any Unicode white space) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after :func:`strip_ws`; null stays null."""
    return F.length(strip_ws(c)) == 0


def title_case_runs(c: Column | str) -> Column:
    """Give every run of letters an upper-case first letter and a lower-case rest.

    ``"o'neil mary-jane"`` becomes ``"O'Neil Mary-Jane"``; non-ASCII letters count."""
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 1)
    return F.array_join(
        F.transform(runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        "",
    )


def standard_name(c: Column | str) -> Column:
    """Strip white space and title-case the runs of letters."""
    return title_case_runs(strip_ws(c))


def name_or_unknown(c: Column | str) -> Column:
    """Standard name, or ``'Unknown'`` when null, empty or white space only."""
    c = _col(c)
    return F.when(c.isNull() | is_blank(c), F.lit("Unknown")).otherwise(standard_name(c))


def gender_code(c: Column | str) -> Column:
    """Trimmed, upper-cased gender; anything but 'M' or 'F' (null included) becomes 'U'."""
    g = F.upper(strip_ws(c))
    return F.when(g.isin("M", "F"), g).otherwise(F.lit("U"))
