"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so that the surrounding plan
stays inside whole-stage code generation; none of them calls into Python per
row. Time helpers work on ``timestamp_ntz`` values and never consult the session
time zone, so results do not move when a cluster runs in another zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five funnel steps, in funnel order.
FUNNEL_STEPS = ("page_view", "signup", "add_to_cart", "checkout_start", "checkout_complete")

_EPOCH = "1970-01-01"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000

# Leading or trailing characters of Unicode category Zs (space separators):
# the ASCII space, no-break space, thin spaces and the like, but not tabs.
# \z is the very end; $ would also match before a final newline.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing Unicode space separators (not tabs)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACES, "")


def normalise_label(c: str | Column) -> Column:
    """Trim Unicode space separators, then lower-case; null stays null."""
    return F.lower(trim_spaces(c))


def week_start(c: str | Column) -> Column:
    """Monday on or before the calendar date of a date or timestamp_ntz value."""
    return F.trunc(col_of(c).cast("date"), "week")


def hour_start(c: str | Column) -> Column:
    """A timestamp_ntz truncated to the hour, computed from its fields (no zone applied)."""
    ts = col_of(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_index(c: str | Column) -> Column:
    """Days since 1970-01-01 of the calendar date of ``c``."""
    return F.datediff(col_of(c).cast("date"), F.lit(_EPOCH).cast("date"))


def minute_index(c: str | Column) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a timestamp_ntz, truncating to the minute.

    The difference of two indexes counts minute boundaries crossed, which is the
    session gap rule; it is not the elapsed time.
    """
    ts = col_of(c)
    return day_index(ts).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)


def ntz_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz, with no zone applied."""
    ts = col_of(c)
    return (
        day_index(ts).cast("long") * _MICROS_PER_DAY
        + F.hour(ts).cast("long") * _MICROS_PER_HOUR
        + F.minute(ts).cast("long") * _MICROS_PER_MINUTE
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional seconds, as a double."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / 1_000_000


def round_half_up(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    The value is scaled first and rounded to a whole number, so a tie is judged
    on the scaled double itself (12.345 scaled by 100 is 1234.4999..., not a tie).
    """
    scale = float(10**digits)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even (6.25 gives 6.2)."""
    scale = float(10**digits)
    return F.bround(x * F.lit(scale), 0) / F.lit(scale)


def percent(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` in double; null when the denominator is 0 or null."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def normal_upper_tail(z: Column) -> Column:
    """Upper tail ``1 - Phi(|z|)`` of the standard normal, as a pure column expression.

    Hart's rational approximation (algorithm 5666, as given by West, "Better
    approximations to cumulative normal functions", 2005) below |z| = 7.07 and
    a continued fraction above it; relative error under 1e-8, absolute under
    1e-14, so small p-values keep their digits instead of cancelling in ``1 - Phi``.
    """
    a = F.abs(z)
    density = F.exp(-a * a / F.lit(2.0))
    # Numerator and denominator coefficients of the rational fit, highest order first.
    numerator = (
        0.0352624965998911, 0.700383064443688, 6.37396220353165, 33.912866078383,
        112.079291497871, 221.213596169931, 220.206867912376,
    )
    denominator = (
        0.0883883476483184, 1.75566716318264, 16.064177579207, 86.7807322029461,
        296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
    )

    def horner(coefficients):
        acc = F.lit(coefficients[0])
        for c in coefficients[1:]:
            acc = acc * a + F.lit(c)
        return acc

    fraction = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        fraction = a + F.lit(k) / fraction
    return (
        F.when(z.isNull(), None)
        .when(a > 37, F.lit(0.0))
        .when(a < 7.07106781186547, density * horner(numerator) / horner(denominator))
        .otherwise(density / fraction / F.lit(2.506628274631))
    )


def normal_cdf(z: Column) -> Column:
    """Standard normal distribution function Phi(z)."""
    tail = normal_upper_tail(z)
    return F.when(z >= 0, F.lit(1.0) - tail).otherwise(tail)


def two_sided_p_value(z: Column) -> Column:
    """Two-sided normal tail probability ``2 * (1 - Phi(|z|))``; null with z."""
    return F.lit(2.0) * normal_upper_tail(z)


def chi_square_1df_p_value(chi_square: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom.

    With one degree of freedom the statistic is a squared standard normal, so
    the tail equals the two-sided normal tail at ``sqrt(chi_square)``.
    """
    return two_sided_p_value(F.sqrt(chi_square))
