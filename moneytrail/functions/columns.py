"""Column expressions shared by the operators.

All money is decimal; ratios are rounded with exact integer arithmetic, so the
result never depends on floating point or on the order rows were summed in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from moneytrail.config import DEFAULT, Thresholds


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column | str, b: Column | str | int) -> Column:
    """Exact integral division truncated toward zero (SQL ``div``), as long."""
    b = F.lit(b) if isinstance(b, int) else _col(b)
    return F.call_function("div", _col(a), b)


def div_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer quotient of two integral values, rounded half away from zero.

    ``div`` on decimals is exact (no intermediate scale), so this holds for any
    count of rows.  Null when the denominator is null or 0.
    """
    num = _col(numerator).cast(DecimalType(38, 0))
    den = _col(denominator).cast(DecimalType(38, 0))
    mag = idiv(F.abs(num) * 2 + den, den * 2)
    return F.when(den != 0, F.when(num < 0, -mag).otherwise(mag))


def mean_cents(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """``total / count`` rounded half up to ``scale`` decimals, as decimal(18|28, scale).

    ``total`` is a decimal with two decimals; null when ``count`` is 0 or null.
    """
    units = _col(total) * F.lit(10**scale)
    q = div_half_up(units, count)
    return (q.cast(DecimalType(38, 0)) / F.lit(10**scale)).cast(DecimalType(28, scale))


def percent_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as text: two decimals rounded half up, trailing
    zero dropped but one decimal kept, then '%' (``12.5%``, ``50.0%``, ``0.33%``)."""
    hundredths = div_half_up(_col(part) * 1000000, _col(whole) * 100)
    sign = F.when(hundredths < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(hundredths)
    whole_part = idiv(mag, 100).cast("string")
    frac = mag % 100
    frac_txt = F.when(frac % 10 == 0, idiv(frac, 10).cast("string")).otherwise(
        F.lpad(frac.cast("string"), 2, "0")
    )
    return F.when(hundredths.isNotNull(), F.concat(sign, whole_part, F.lit("."), frac_txt, F.lit("%")))


# Characters that count as white space at the ends of an id: ASCII white space,
# Unicode space, line and paragraph separators, the C0 separators 1C-1F and NEL.
UNICODE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def unicode_strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines,
    no-break and ideographic spaces included); inner characters are kept."""
    return F.regexp_replace(F.regexp_replace(_col(c), "^" + UNICODE_SPACE + "+", ""), UNICODE_SPACE + "+$", "")


def risk_level(score: Column | str, t: Thresholds = DEFAULT) -> Column:
    s = _col(score)
    return (
        F.when(s >= t.level_high, F.lit("HIGH"))
        .when(s >= t.level_medium, F.lit("MEDIUM"))
        .when(s.isNotNull(), F.lit("LOW"))
    )


def thousands(c: Column | str) -> Column:
    """Whole number with comma thousands separators, rounded half to even."""
    return F.format_number(_col(c), 0)


def money(c: Column | str) -> Column:
    """Amount with comma thousands separators and two decimals (``187,341.93``)."""
    return F.format_number(_col(c), 2)
