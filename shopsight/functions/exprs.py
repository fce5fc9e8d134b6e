"""Expression helpers: whole-day differences, exact money sums, rounding,
strict text-to-number and text-to-time parsing, and timestamp literals.

Everything here returns a native Spark ``Column`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000

# Money is summed as a wide decimal so totals do not depend on row order.
MONEY = "decimal(38,9)"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Sale-time layouts accepted for uploaded dates, in order of preference; without a time
# they mean midnight.
SALE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy")
# Layouts that the exports of different till systems use: day, month and year in one of three
# ways, alone or followed by a time of day.
TILL_FORMATS = tuple(f"{day}[{mark}HH:mm[:ss]]" for mark in (" ", "T")
                     for day in ("yyyy-MM-dd", "MM/dd/yyyy", "dd MMM yyyy"))

_MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
_DATE_PARTS = {"yyyy": "([0-9]{4})", "MMM": f"({'|'.join(re.findall('...', _MONTHS))})", "MM": "([0-9]{2})",
               "dd": "([0-9]{2})", "HH": "([0-9]{2})", "mm": "([0-9]{2})", "ss": "([0-5][0-9])"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``: the floor of the elapsed time in days.

    23:00 to 01:00 the next day is 0; the reverse is -1. Null if either is null.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(DAY_MICROS)).cast("bigint")


def micros_since_epoch(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), _col(ts))


def money(c: Column | str) -> Column:
    """Cast a measure to the exact decimal type used for sums."""
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Sum as an exact decimal (order-independent); null when all inputs are null."""
    return F.sum(money(c))


def bround2(c: Column | str) -> Column:
    """Round half to even to 2 decimals and return a double.

    Decimal inputs (exact sums) round exactly; doubles round their shortest decimal text.
    """
    return F.bround(_col(c), 2).cast("double")


def ratio2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to 2 decimals, as a double; null if ``den`` is 0 or null.

    The quotient is rounded once, from its exact remainder: a decimal division would round
    to its own scale first, which can turn 1.2349999996 into 1.235 and then 1.24.
    """
    n = num.cast("decimal(28,9)") * F.lit(100)
    d = F.nullif(den.cast("decimal(28,9)"), F.lit(0).cast("decimal(28,9)"))
    whole = F.call_function("div", n, d)
    twice = 2 * F.abs(n - whole.cast("decimal(20,0)") * d)
    up = (twice > F.abs(d)) | ((twice == F.abs(d)) & (whole % 2 != 0))
    step = (F.signum(n.cast("double")) * F.signum(d.cast("double"))).cast("bigint")
    return (whole + F.when(up, step).otherwise(F.lit(0))).cast("double") / 100


def ts_ntz(value: dt.date | dt.datetime | str) -> Column:
    """A zone-less timestamp literal, so comparisons with ``Date`` reach the Parquet scan."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def date_lit(value: dt.date | str) -> Column:
    """A date literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.expr(f"DATE '{value:%Y-%m-%d}'")


def plain_number(c: Column | str) -> Column:
    """Text as a double when, outer white space removed, it is a plain decimal number.

    ``' 2 '``, ``-12``, ``3.5`` and ``.5`` parse; ``1,299.00``, ``NaN``, ``inf``, ``1d``,
    ``two`` and empty text become null.
    """
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.cast("double"))


def numeric_text(c: Column | str) -> Column:
    """True where the text is a plain decimal number (see ``plain_number``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "").rlike(PLAIN_NUMBER)


def _iso_text(text: Column, layout: str) -> Column:
    """Text in a date layout as ``yyyy-MM-dd HH:mm:ss``, absent time parts left out; else null."""
    tokens = re.findall("|".join(_DATE_PARTS) + "|.", layout)
    marks = {"[": "(?:", "]": ")?"}
    pattern = "^" + "".join(_DATE_PARTS.get(t) or marks.get(t) or re.escape(t) for t in tokens) + r"\z"
    groups = {t: f"${i}" for i, t in enumerate([t for t in tokens if t in _DATE_PARTS], 1)}

    def part(template: str) -> Column:
        return F.regexp_replace(text, pattern, re.sub("[A-Za-z]+", lambda m: groups.get(m[0], ""), template))

    if "MMM" in groups:
        month = ((F.call_function("instr", F.lit(_MONTHS), part("MMM")) + 2) / 3).cast("int").cast("string")
        iso = F.concat(part("yyyy-"), F.lpad(month, 2, "0"), part("-dd HH:mm:ss"))
    else:
        iso = part("yyyy-MM-dd HH:mm:ss")
    return F.when(text.rlike(pattern), F.btrim(iso, F.lit(" :")))


def parse_sale_time(c: Column | str, formats: Sequence[str] = SALE_TIME_FORMATS) -> Column:
    """Parse sale-time text into a zone-less timestamp; impossible dates and other text are null.

    ``formats`` are tried in order. They are made of ``yyyy``, ``MM``, ``MMM`` (English short
    name), ``dd``, ``HH``, ``mm`` and ``ss``, with ``[...]`` around what may be absent; other
    characters stand for themselves. Absent time parts are 0.
    """
    text = _col(c)
    return F.coalesce(*[_iso_text(text, layout) for layout in formats]).try_cast("timestamp_ntz")


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every column ``what`` needs that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs column(s) {', '.join(missing)}; "
                         f"available: {', '.join(df.columns)}")
