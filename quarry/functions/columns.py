"""Column expressions that type scraped text, all native Spark expressions.

These are ``Column -> Column`` functions; none of them leaves the JVM.  They
never raise on bad input: text that does not fit the rule gives null, so the
caller can quarantine the row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal: optional sign, digits, optional fraction.  No exponent,
# no leading dot, no thousands separators.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Plain integer: optional sign and digits.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Unicode white space at either end of a text.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space (newlines and no-break spaces included) at both ends."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def plain_double(c, trim: bool = True) -> Column:
    """Text read as a plain decimal; commas are not removed, so '1,200.5' is null."""
    t = strip_text(c) if trim else _col(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def plain_long(c, trim: bool = True) -> Column:
    """Text read as a plain integer; a fraction such as '12.0' is null."""
    t = strip_text(c) if trim else _col(c)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def without_commas(c) -> Column:
    return F.translate(_col(c), ",", "")


def grouped_double(c) -> Column:
    """'13,350.00' -> 13350.0: trim, drop thousands commas, read a plain decimal."""
    return plain_double(without_commas(strip_text(c)), trim=False)


def grouped_long(c) -> Column:
    """'13,274' -> 13274: trim, drop thousands commas, read a plain integer."""
    return plain_long(without_commas(strip_text(c)), trim=False)


def ordinal(c) -> Column:
    """'12.' -> 12: every dot removed, then digits only."""
    t = F.translate(_col(c), ".", "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def digits_long(c) -> Column:
    """Text made of digits only, as bigint; anything else is null."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def first_int(c) -> Column:
    """First run of digits: '(II) (2019)' -> 2019; null when there is none."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast("bigint")


def strip_units(c, *units: str) -> Column:
    """'142 min' -> 142: remove each unit text, then digits only."""
    t = _col(c)
    for u in units:
        t = F.replace(t, F.lit(u), F.lit(""))
    return digits_long(t)


def nth_line(c, i: int) -> Column:
    """Line ``i`` (0-based) of a text block split on newlines; null past the end."""
    return F.get(F.split(_col(c), "\n"), i)


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in ``fmt`` to a date; anything else (other layouts, impossible dates) is null."""
    t = _col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, fmt))
    return F.try_to_date(t, fmt)


def split_list(c, sep: str = ",") -> Column:
    """'Action, Drama' -> ['Action', 'Drama']: parts trimmed, empty parts dropped, order kept."""
    parts = F.transform(F.split(_col(c), sep), lambda p: strip_text(p))
    return F.filter(parts, lambda p: p != "")
