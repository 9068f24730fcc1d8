"""Calendar columns, fixed holiday windows and the US federal holiday calendar.

The holiday calendar is generated from rules with Spark date functions, one
small row per holiday date, so it can be broadcast to any panel: its size is
bounded by the number of years, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormpanel.functions.weather import flag

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Fixed holiday windows by (month, first day, last day), the same every year.
# They are fixed dates, not the moving holidays their names suggest.
HOLIDAY_WINDOWS = {
    "thanksgiving_window": (11, 25, 26),
    "christmas_window": (12, 24, 26),
    "newyear_window": (1, 1, 2),
    "july4_window": (7, 3, 5),
    "laborday_window": (9, 1, 2),
    "memday_window": (5, 27, 28),
}


def dow(d: str | Column = "invoice_date") -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(F.col(d) if isinstance(d, str) else d).cast("int")


def window_flag(name: str, d: str | Column = "invoice_date") -> Column:
    """0/1 flag for a fixed holiday window, by month and day of month."""
    month, first, last = HOLIDAY_WINDOWS[name]
    dc = F.col(d) if isinstance(d, str) else d
    return flag((F.month(dc) == month) & F.dayofmonth(dc).between(first, last))


def season(d: str | Column = "invoice_date") -> Column:
    """Meteorological season: Dec-Feb winter, Mar-May spring, Jun-Aug summer, Sep-Nov fall."""
    m = F.month(F.col(d) if isinstance(d, str) else d)
    return (F.when(m.isin(12, 1, 2), "winter").when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer").otherwise("fall"))


def calendar_columns(d: str = "invoice_date") -> dict[str, Column]:
    """Calendar parts, weekday flags, season and the fixed holiday windows."""
    dc = F.col(d)
    wd = dow(dc)
    cols = {
        "dow": wd,
        "day_name": F.date_format(dc, "EEEE"),
        "month": F.month(dc).cast("int"),
        "year": F.year(dc).cast("int"),
        "day_of_year": F.dayofyear(dc).cast("int"),
        "week_of_year": F.weekofyear(dc).cast("int"),
        "quarter": F.quarter(dc).cast("int"),
        "is_weekend": flag(wd >= 5),
        "is_monday": flag(wd == 0),
        "is_friday": flag(wd == 4),
        "is_saturday": flag(wd == 5),
        "season": season(dc),
    }
    for name in HOLIDAY_WINDOWS:
        cols[name] = window_flag(name, dc)
    return cols


# US federal holiday rules as (name, month, day, weekday, n, first year):
# a fixed date when `day` is set, else the n-th given weekday of the month
# (Monday = 0; n = -1 for the last one).
US_FEDERAL_HOLIDAYS = [
    ("New Year's Day", 1, 1, None, None, 0),
    ("Martin Luther King Jr. Day", 1, None, 0, 3, 0),
    ("Washington's Birthday", 2, None, 0, 3, 0),
    ("Memorial Day", 5, None, 0, -1, 0),
    ("Juneteenth National Independence Day", 6, 19, None, None, 2021),
    ("Independence Day", 7, 4, None, None, 0),
    ("Labor Day", 9, None, 0, 1, 0),
    ("Columbus Day", 10, None, 0, 2, 0),
    ("Veterans Day", 11, 11, None, None, 0),
    ("Thanksgiving", 11, None, 3, 4, 0),
    ("Christmas Day", 12, 25, None, None, 0),
]


def us_federal_holidays(spark: SparkSession, first_year: int = 2018, last_year: int = 2022) -> DataFrame:
    """US federal holidays with observed days, one row per date.

    A fixed-date holiday on a Saturday is also observed the Friday before, on
    a Sunday the Monday after; both the date and the observed date count.
    Built from one small range and two explodes, so it is a single stage.
    """
    rules = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(m).alias("m"),
                               F.lit(d).cast("int").alias("d"), F.lit(wd).cast("int").alias("wd"),
                               F.lit(k).cast("int").alias("k"), F.lit(y0).alias("since"))
                      for n, m, d, wd, k, y0 in US_FEDERAL_HOLIDAYS])
    base = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
            .select("year", F.explode(rules).alias("r"))
            .filter(F.col("year") >= F.col("r.since")))
    first = F.make_date(F.col("year"), F.col("r.m"), F.lit(1))
    last = F.last_day(first)
    nth = F.date_add(first, ((F.col("r.wd") - F.weekday(first) + 7) % 7 + 7 * (F.col("r.k") - 1)).cast("int"))
    last_wd = F.date_sub(last, ((F.weekday(last) - F.col("r.wd") + 7) % 7).cast("int"))
    day = (F.when(F.col("r.d").isNotNull(), F.make_date(F.col("year"), F.col("r.m"), F.col("r.d")))
           .when(F.col("r.k") == -1, last_wd).otherwise(nth))
    dated = base.select(F.col("r.name").alias("name"), day.alias("day"), F.col("r.d").isNotNull().alias("fixed"))
    wd = F.weekday("day")  # Monday = 0
    observed = (F.when(F.col("fixed") & (wd == 5), F.date_sub("day", 1))
                .when(F.col("fixed") & (wd == 6), F.date_add("day", 1)))
    out = dated.select("name", F.explode(F.array(F.col("day"), observed)).alias("holiday_date")) \
        .filter(F.col("holiday_date").isNotNull())
    return out.groupBy("holiday_date").agg(F.min("name").alias("holiday_name"))


def holiday_flag_table(holidays: DataFrame) -> DataFrame:
    """Per date: is a holiday, is the day before one, is the day after one.

    Built from a holiday calendar of one row per date; small and bounded by
    the calendar's years, so it is safe to broadcast.
    """
    h = holidays.select(F.col("holiday_date").alias("d"))
    rows = h.select(F.explode(F.array(
        F.struct(F.col("d").alias("date"), F.lit(1).alias("hol"), F.lit(0).alias("before"), F.lit(0).alias("after")),
        F.struct(F.date_sub("d", 1).alias("date"), F.lit(0).alias("hol"), F.lit(1).alias("before"),
                 F.lit(0).alias("after")),
        F.struct(F.date_add("d", 1).alias("date"), F.lit(0).alias("hol"), F.lit(0).alias("before"),
                 F.lit(1).alias("after")),
    )).alias("r")).select("r.*")
    return rows.groupBy("date").agg(
        F.max("hol").alias("is_holiday"),
        F.max("before").alias("is_day_before_holiday"),
        F.max("after").alias("is_day_after_holiday"),
    )


def add_holiday_flags(df: DataFrame, holidays: DataFrame, d: str = "invoice_date") -> DataFrame:
    """Left-join holiday, day-before and day-after flags (0/1) on the date column."""
    flags = F.broadcast(holiday_flag_table(holidays).withColumnRenamed("date", "_hdate"))
    out = df.join(flags, F.col(d) == F.col("_hdate"), "left").drop("_hdate")
    return out.fillna(0, subset=["is_holiday", "is_day_before_holiday", "is_day_after_holiday"])


def calendar_risk(is_holiday="is_holiday", day_before="is_day_before_holiday", day_after="is_day_after_holiday",
                  d: str = "invoice_date") -> Column:
    """Forward-usable abnormal-day risk from the calendar alone.

    1.0 in the Christmas window when the next day is a holiday; 0.7 on a
    holiday, the day after one, or in the Thanksgiving, Christmas or New Year
    window; else 0.
    """
    xmas = window_flag("christmas_window", d) == 1
    tg = window_flag("thanksgiving_window", d) == 1
    ny = window_flag("newyear_window", d) == 1
    return (F.when(xmas & (F.col(day_before) == 1), F.lit(1.0))
            .when((F.col(is_holiday) == 1) | (F.col(day_after) == 1) | tg | xmas | ny, F.lit(0.7))
            .otherwise(F.lit(0.0)))
