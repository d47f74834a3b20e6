"""Column expressions for keys, money, ratios and text tests.

Money is carried as decimal(18,2) so that sums and "gap > 0.01" tests are exact;
ratios are rounded half up on exact decimals, never on binary doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Unicode White_Space, as a Java regular-expression class.
_NON_BLANK = r"[^\p{IsWhite_Space}]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def money_sum0(c: str | Column) -> Column:
    """Sum of money, 0 when there is no row."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY)


def date_key(c: str | Column) -> Column:
    """yyyymmdd integer key of a date or timestamp; NULL stays NULL."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(c: str | Column) -> Column:
    """Date of a yyyymmdd key."""
    k = col(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def year_month(c: str | Column) -> Column:
    return F.date_format(F.to_date(col(c)), "yyyy-MM")


def round_half_up(c: str | Column, places: int) -> Column:
    """Round half up to `places` decimals and return a double.

    A double input is first read as its shortest decimal form at 12 places, so
    1.005 rounds to 1.01 as written, not to its binary neighbour."""
    return F.round(col(c).cast("decimal(38,12)"), places).cast("double")


def ratio(num: str | Column, den: str | Column, scale: int = 1, places: int | None = None) -> Column:
    """scale * num / den, NULL when den is 0 or NULL.

    With `places`, the quotient is computed on exact decimals and rounded half up;
    without, it is a plain double."""
    n, d = col(num), col(den)
    if places is None:
        return F.when(d != 0, F.lit(float(scale)) * n.cast("double") / d.cast("double"))
    q = (n.cast("decimal(18,0)") * F.lit(scale).cast("decimal(3,0)")) / d.cast("decimal(18,0)")
    return F.when(d != 0, F.round(q, places).cast("double"))


def money_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """Money divided by a count, rounded half up; NULL when the count is 0."""
    n, d = col(num), col(den)
    q = n.cast("decimal(18,2)") / d.cast("decimal(20,0)")
    return F.when(d != 0, F.round(q, places).cast("double"))


def has_text(c: str | Column) -> Column:
    """True when the string holds a character other than Unicode white space."""
    return F.coalesce(col(c).rlike(_NON_BLANK), F.lit(False))


def zip_int(c: str | Column) -> Column:
    """Zip prefix read as an integer: '01037' and '1037' are one zip."""
    return col(c).cast("int")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed (later - earlier) in seconds / 86400, NULL when either side is NULL."""
    return F.timestamp_diff("SECOND", col(earlier), col(later)).cast("double") / F.lit(86400.0)


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
