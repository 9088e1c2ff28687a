"""Column expressions that turn delivered text into typed values.

Every source column arrives as text. These expressions implement the staging
rules once, so staging, profiling and quality checks agree on what counts as
missing and what counts as a failed cast. All of them are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text that means "no value" in a delivery, compared after trimming and lower-casing.
MISSING_TOKENS = ("", "na", "n/a", "nan", "null", "none")

# Holiday flag spellings, compared after trimming and lower-casing.
TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

WHITE_SPACE = " \t\n\x0b\f\r"

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_missing(c: str | Column) -> Column:
    """True when the text is null, blank, or one of the null tokens in any case."""
    c = _col(c)
    return c.isNull() | F.lower(strip(c)).isin(*MISSING_TOKENS)


def parse_int(c: str | Column) -> Column:
    """Optional sign and digits within int range, else null ('1.0' and '151,315' are null)."""
    t = strip(c)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Optional sign, digits, optional fraction; rounded half up to ``scale``.

    Null when the text has another form (thousands separators included) or the
    integer part does not fit ``precision - scale`` digits.
    """
    t = strip(c)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast(DecimalType(precision, scale)))


def parse_date(c: str | Column) -> Column:
    """A real calendar date written yyyy-MM-dd, else null ('2020-02-30' is null)."""
    t = strip(c)
    return F.when(t.rlike(_DATE_PATTERN), t.try_cast("date"))


def parse_bool(c: str | Column) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case, else null."""
    t = F.lower(strip(c))
    return F.when(t.isin(*TRUE_TOKENS), F.lit(True)).when(t.isin(*FALSE_TOKENS), F.lit(False))


def parse_text(c: str | Column) -> Column:
    """Trimmed text with case and inner text kept; missing gives null."""
    return F.when(~is_missing(c), strip(c))


def failed(raw: str | Column, typed: Column) -> Column:
    """1 when a present value did not survive its cast, else 0."""
    return F.when(~is_missing(raw) & typed.isNull(), 1).otherwise(0)


def date_key(d: str | Column) -> Column:
    """Integer yyyymmdd key of a date: 2019-02-01 gives 20190201."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def band(c: str | Column, width: int) -> Column:
    """Lower edge of the band of ``width`` holding the value, as an integer (-3.5 gives -10 at width 10)."""
    return (F.floor(_col(c) / F.lit(width)) * F.lit(width)).cast("int")


def verdict(violations: str | Column) -> Column:
    """PASS when there are no violations, otherwise REVIEW."""
    return F.when(_col(violations) == 0, F.lit("PASS")).otherwise(F.lit("REVIEW"))


def percent(n: str | Column, total: str | Column) -> Column:
    """100 * n / total as an unrounded double, 0 when the total is 0."""
    return F.coalesce(F.try_divide(_col(n).cast("double") * 100.0, _col(total)), F.lit(0.0))
