"""Hour and month labels, and exact arithmetic on volumes.

Labels are computed in the session time zone, which every job pins to UTC
(see ``meterflow.session.prepare``).
"""

from __future__ import annotations

import calendar
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from meterflow.model import HOUR_FORMAT

# Volumes are summed as decimals so that totals do not depend on the order in
# which partial sums are combined; doubles would make bills differ in the last
# bits between runs.
EXACT_TYPE = "decimal(38,6)"
# Larger volumes are added as doubles. Below this bound, sums of a trillion
# volumes still fit the decimal type.
EXACT_BELOW = 1e20

_LABEL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}$"


def hour_label(ts: Column) -> Column:
    """The ``yyyy-MM-dd-HH`` label of the hour containing ``ts``."""
    return F.date_format(ts, HOUR_FORMAT)


def parse_hour_label(label: Column) -> Column:
    """Start of the hour named by ``label``, or null unless the whole label is an hour."""
    return F.when(
        label.rlike(_LABEL_PATTERN), F.try_to_timestamp(label, F.lit(HOUR_FORMAT))
    )


def month_of(label: Column) -> Column:
    """The ``yyyy-MM`` month of an hour label."""
    return F.substring(label, 1, 7)


def is_finite(x: Column) -> Column:
    """True when ``x`` is a number other than NaN and the infinities."""
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def exact(x: Column) -> Column:
    """A volume as an exact decimal; null for NaN, infinities and volumes that are far too large."""
    return F.when(F.abs(x) < EXACT_BELOW, x.try_cast(EXACT_TYPE))


def beyond_exact(x: Column) -> Column:
    """What the decimal of a finite volume leaves out: nothing, unless it is huge or has over six decimals."""
    return F.when(is_finite(x), F.coalesce(x - exact(x).cast("double"), x))


def exact_sum(x: Column, over: WindowSpec | None = None) -> Column:
    """Sum of volumes as a double, in exact decimal arithmetic as far as decimals reach.

    What they leave out is added as doubles. For ordinary volumes that is zero,
    so their totals don't depend on the order of the rows.
    """
    whole, rest = F.sum(exact(x)), F.sum(beyond_exact(x))
    if over is not None:
        whole, rest = whole.over(over), rest.over(over)
    return F.coalesce(whole.cast("double"), F.when(rest.isNotNull(), 0.0)) + F.coalesce(rest, F.lit(0.0))


def exact_mean(x: Column) -> Column:
    """Mean of the finite volumes, from their exact sum."""
    return F.try_divide(exact_sum(x), F.count(F.when(is_finite(x), x)).cast("double"))


def floor_hour_label(value: datetime | str) -> str:
    """Floor a timestamp, ISO text or hour label to its hour and return the label."""
    if isinstance(value, str):
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}", value):
            return value
        value = datetime.fromisoformat(value)
    return utc(value).strftime("%Y-%m-%d-%H")


def utc(value: datetime) -> datetime:
    """``value`` without its offset, as UTC; a time without one is UTC already."""
    return value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value


def _label_time(label: str) -> datetime:
    return datetime.strptime(label, "%Y-%m-%d-%H")


def hour_labels_between(start_label: str, end_label: str) -> list[str]:
    """Labels of the hours ``start_label <= h < end_label``."""
    t, end = _label_time(start_label), _label_time(end_label)
    out = []
    while t < end:
        out.append(t.strftime("%Y-%m-%d-%H"))
        t += timedelta(hours=1)
    return out


def month_start_label(label: str) -> str:
    """Label of the first hour of the month holding ``label``."""
    return label[:7] + "-01-00"


def month_end_label(label: str) -> str:
    """Label of the last hour of the month holding ``label``."""
    year, month = int(label[:4]), int(label[5:7])
    last_day = calendar.monthrange(year, month)[1]
    return f"{label[:7]}-{last_day:02d}-23"


def next_month_start(month_start: Column) -> Column:
    """First instant of the month after the one starting at ``month_start``."""
    return F.add_months(month_start, 1).cast("timestamp")
