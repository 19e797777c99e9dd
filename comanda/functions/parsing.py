"""Lenient readers for the loosely typed text of the order snapshots.

Every reader is a ``Column -> Column`` expression built from Spark's native
functions, so it runs inside whole-stage codegen and never raises under ANSI
mode: text that cannot be read becomes ``NULL`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,3)"
SUM_TYPE = "decimal(28,3)"

# A signed decimal number: optional sign, digits with an optional fraction, or a bare fraction.
SIGNED_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# ISO date-time with ``T`` or a space, optional fraction and an optional offset that is ignored.
ISO_DATETIME_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)(Z|[+-][0-9]{2}:?[0-9]{2})?$"

# Day-first date and time as typed in the back office, e.g. ``27/02/2024 08:20``.
DAY_FIRST_RE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})$"

# Clock times that exist: ``H:mm`` or ``H:mm:ss``, and ``h:mm AM``/``h:mm pm``.
CLOCK_RE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?$"
CLOCK_12H_RE = r"^(0?[1-9]|1[0-2]):([0-5][0-9])\s*([AaPp][Mm])$"

# Spanish month names, January to December, as the exports label them.
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: Column | str, scale: int = 3, type_: str = MONEY_TYPE) -> Column:
    """Trimmed text read as a signed decimal, rounded half-even to ``scale`` places.

    ``'12.500'`` is twelve and a half, ``' 300 '`` is 300; ``'abc'``, ``'NaN'``,
    ``'1,000'``, ``''`` and values too large for ``type_`` are null.
    """
    text = F.trim(_col(c).cast("string"))
    wide = text.try_cast("decimal(38,20)")
    return F.when(text.rlike(SIGNED_DECIMAL_RE), F.bround(wide, scale).try_cast(type_))


def money(c: Column | str) -> Column:
    """A money amount: decimal text to 3 places, half-even; unreadable is null."""
    return decimal_text(c, 3, MONEY_TYPE)


def _exact_decimal(c: Column | str) -> Column:
    """Trimmed signed-decimal text as decimal(38,20), unrounded; anything else is null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(SIGNED_DECIMAL_RE), text.try_cast("decimal(38,20)"))


def whole_number(c: Column | str) -> Column:
    """Decimal text that is exactly a whole number, as a long; fractions and junk are null."""
    d = _exact_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def truncated_quantity(c: Column | str) -> Column:
    """A count read from text or JSON, truncated toward zero; unreadable is 0."""
    return F.coalesce(_exact_decimal(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def order_timestamp(c: Column | str) -> Column:
    """Wall-clock timestamp of an order field.

    Accepts ISO date-times with ``T`` or a space and an optional fraction (an offset
    is ignored, the written time kept) and ``dd/MM/yyyy HH:mm``. Impossible dates,
    other layouts and junk give null.
    """
    s = _col(c)
    iso = F.when(
        s.rlike(ISO_DATETIME_RE),
        F.concat_ws(" ", F.regexp_extract(s, ISO_DATETIME_RE, 1), F.regexp_extract(s, ISO_DATETIME_RE, 2)),
    ).try_cast("timestamp_ntz")
    day_first = F.when(
        s.rlike(DAY_FIRST_RE),
        F.regexp_replace(s, DAY_FIRST_RE, "$3-$2-$1 $4:00"),
    ).try_cast("timestamp_ntz")
    return F.coalesce(iso, day_first)


def order_date(c: Column | str) -> Column:
    """Calendar date of :func:`order_timestamp`."""
    return F.to_date(order_timestamp(c))


def day_first_date(c: Column | str, strict: bool = False) -> Column:
    """A ``dd/mm/yyyy`` date (one- or two-digit day and month); impossible dates are null.

    With ``strict`` an unreadable non-null value raises instead, for inputs that
    must be clean.
    """
    c = _col(c)
    return F.to_date(c, "d/M/yyyy") if strict else F.try_to_date(c, "d/M/yyyy")


def month_bounds(as_of) -> tuple[Column, Column]:
    """First and last day of ``as_of``'s calendar month."""
    start = F.trunc(F.lit(as_of).cast("date"), "month")
    return start, F.last_day(start)


def pickup_time(c: Column | str) -> Column:
    """A pickup time shown as ``HH:mm:ss``.

    Reads ``H:mm``, ``H:mm:ss`` and ``h:mm AM/PM`` (any case); failing those, the
    time of a timestamp as :func:`order_timestamp` reads it; else null.
    """
    s = _col(c)
    # Put together from the text's own digits: formatting numbers costs many times more per row.
    seconds = F.regexp_extract(s, CLOCK_RE, 3)
    clock = F.concat(F.lpad(F.regexp_extract(s, CLOCK_RE, 1), 2, "0"), F.lit(":"), F.regexp_extract(s, CLOCK_RE, 2),
                     F.when(seconds == "", ":00").otherwise(seconds))
    hour = F.regexp_extract(s, CLOCK_12H_RE, 1).try_cast("int") % 12
    hour = hour + F.when(F.lower(F.regexp_extract(s, CLOCK_12H_RE, 3)) == "pm", 12).otherwise(0)
    clock12 = F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.regexp_extract(s, CLOCK_12H_RE, 2), F.lit(":00"))
    return F.when(s.rlike(CLOCK_RE), clock).when(s.rlike(CLOCK_12H_RE), clock12).otherwise(
        F.date_format(order_timestamp(s), "HH:mm:ss"))


def day_label(d: Column | str) -> Column:
    """A date shown day-first, ``dd/MM/yyyy``."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def period(d: Column | str) -> Column:
    """The ``yyyy-MM`` month a date falls in."""
    return F.date_format(_col(d), "yyyy-MM")


def spanish_month_label(d: Column | str, with_year: bool = True) -> Column:
    """Spanish month name, capitalised, optionally followed by the year: ``Noviembre 2024``."""
    d = _col(d)
    name = F.initcap(F.element_at(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.month(d)))
    return F.concat_ws(" ", name, F.year(d).cast("string")) if with_year else name


def safe_label(c: Column | str, width: int = 31) -> Column:
    """Keeps Unicode letters, digits, space and underscore, then the first ``width`` characters."""
    return F.substring(F.regexp_replace(_col(c), r"[^\p{L}\p{N} _]", ""), 1, width)


def name_key(c: Column | str) -> Column:
    """Comparison key for typed names: trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def phone_key(c: Column | str) -> Column:
    """Last ten digits of a phone number in any layout; null when fewer than ten digits."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def takeaway_label(c: Column | str) -> Column:
    """``Para Llevar`` for takeaway, ``En Sitio`` for eat-in, null when unknown."""
    c = _col(c)
    return F.when(c, F.lit("Para Llevar")).when(~c, F.lit("En Sitio"))


def is_completed(status: Column | str) -> Column:
    """Status equals ``completada`` in any letter case; no trimming, null fails."""
    return F.coalesce(F.lower(_col(status)) == F.lit("completada"), F.lit(False))


def is_cancelled(status: Column | str) -> Column:
    """Status, trimmed and lower-cased, equals ``cancelada``."""
    return F.coalesce(F.lower(F.trim(_col(status))) == F.lit("cancelada"), F.lit(False))
