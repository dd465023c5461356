"""Assigning fact rows to analysis windows without a join.

Period metrics run over one window, period comparisons over four (current, day, week,
month) and daily backfills over one window per day.  Instead of joining facts to a window
table (a nested-loop join), each fact row gets the ids of the windows that contain its
timestamp from a projection: a short ``array(when …)`` for a few explicit windows, or the
day offset for daily windows.  The window table itself is generated from parameters, so
its size is bounded by them, never by the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import col_or_name

MAX_EXPLICIT_WINDOWS = 64
MAX_DAILY_WINDOWS = 100_000


def parse_time(value: str | date | datetime) -> datetime:
    """Accept ISO dates or datetimes (space or 'T' separated)."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value).strip())


def fmt(value: datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S.%f")


def check_period(start, end) -> tuple[datetime, datetime]:
    s, e = parse_time(start), parse_time(end)
    if s >= e:
        raise ValueError(f"start must be before end: {s} >= {e}")
    return s, e


def minus_months(value: datetime, months: int) -> datetime:
    """Calendar-month shift clamped to the last day of the target month (03-31 -> 02-28)."""
    month_index = value.year * 12 + (value.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    next_month = datetime(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - timedelta(days=1)).day
    return value.replace(year=year, month=month, day=min(value.day, last_day))


@dataclass(frozen=True)
class Window:
    wid: int
    label: str
    start: datetime
    end: datetime


class WindowSet:
    """Either a few explicit windows or a run of consecutive days."""

    def __init__(self, windows: list[Window] | None = None, days: tuple[date, date] | None = None):
        if (windows is None) == (days is None):
            raise ValueError("give explicit windows or a day range")
        self.windows = windows
        self.days = days
        if windows is not None and not 0 < len(windows) <= MAX_EXPLICIT_WINDOWS:
            raise ValueError("between 1 and 64 explicit windows are supported")
        if days is not None:
            n = (days[1] - days[0]).days
            if not 0 < n <= MAX_DAILY_WINDOWS:
                raise ValueError("day range must hold between 1 and 100000 days")

    @classmethod
    def single(cls, start, end, label: str = "current") -> "WindowSet":
        s, e = check_period(start, end)
        return cls(windows=[Window(0, label, s, e)])

    @classmethod
    def baselines(cls, start, end) -> "WindowSet":
        """Current window plus the day, week and month baselines."""
        s, e = check_period(start, end)
        length = e - s
        week = timedelta(days=7)
        return cls(windows=[
            Window(0, "current", s, e),
            Window(1, "day", s - length, s),
            Window(2, "week", s - week, e - week),
            Window(3, "month", minus_months(s, 1), minus_months(e, 1)),
        ])

    @classmethod
    def daily(cls, start, end) -> "WindowSet":
        s, e = check_period(start, end)
        return cls(days=(s.date(), e.date()))

    @property
    def is_daily(self) -> bool:
        return self.days is not None

    def latest_end(self) -> datetime:
        if self.is_daily:
            return datetime.combine(self.days[1], datetime.min.time())
        return max(w.end for w in self.windows)

    def earliest_start(self) -> datetime:
        if self.is_daily:
            return datetime.combine(self.days[0], datetime.min.time())
        return min(w.start for w in self.windows)

    def bounds_filter(self, ts: Column | str) -> Column:
        """A range predicate covering all windows, so the scan can skip the rest."""
        c = col_or_name(ts)
        return (c >= F.lit(fmt(self.earliest_start())).cast("timestamp_ntz")) & (
            c < F.lit(fmt(self.latest_end())).cast("timestamp_ntz")
        )

    def assign(self, df: DataFrame, ts: str, name: str = "wid") -> DataFrame:
        """Rows of ``df`` that fall into some window, one row per containing window."""
        c = F.col(ts)
        df = df.where(self.bounds_filter(c))
        if self.is_daily:
            return df.withColumn(name, F.to_date(c))
        hits = [
            F.when((c >= F.lit(fmt(w.start)).cast("timestamp_ntz")) & (c < F.lit(fmt(w.end)).cast("timestamp_ntz")), F.lit(w.wid))
            for w in self.windows
        ]
        if len(hits) == 1:
            return df.withColumn(name, F.lit(self.windows[0].wid))
        return df.withColumn(name, F.explode(F.filter(F.array(*hits), lambda x: x.isNotNull())))

    def end_of(self, wid: Column) -> Column:
        """End timestamp of the window named by ``wid``."""
        if self.is_daily:
            return F.date_add(wid, 1).cast("timestamp_ntz")
        expr = None
        for w in self.windows:
            value = F.lit(fmt(w.end)).cast("timestamp_ntz")
            expr = F.when(wid == w.wid, value) if expr is None else expr.when(wid == w.wid, value)
        return expr

    def frame(self, spark: SparkSession, name: str = "wid") -> DataFrame:
        """The window table: id, label, start and end, one row per window."""
        if self.is_daily:
            s, e = self.days
            days = spark.range(1).select(
                F.explode(F.sequence(F.lit(s), F.lit(e - timedelta(days=1)), F.expr("interval 1 day"))).alias(name)
            )
            return days.select(
                F.col(name),
                F.col(name).cast("string").alias("label"),
                F.col(name).cast("timestamp_ntz").alias("window_start"),
                F.date_add(F.col(name), 1).cast("timestamp_ntz").alias("window_end"),
            )
        rows = [(w.wid, w.label, w.start, w.end) for w in self.windows]
        return spark.createDataFrame(
            rows, f"{name} int, label string, window_start timestamp_ntz, window_end timestamp_ntz"
        )
