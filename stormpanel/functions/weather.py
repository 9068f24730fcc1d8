"""Weather flag, severity and label expressions.

Three generations of thresholds are kept side by side because different
reports are defined on different ones: the production flags and 0-4 severity
score, the bucketed labels, and the side-study condition label. The serving
classifier reuses the production thresholds without a heat term.

All flags are 0/1 integers; a comparison with a NULL operand gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """0/1 integer from a boolean condition; NULL counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def c(name: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(name) if isinstance(name, str) else name


# Production thresholds: tavg band edges (°C, upper edge included), rain (mm),
# snow depth (mm, only below 2 °C), wind (km/h).
TAVG_FREEZING = 0.0
TAVG_VERY_COLD = 7.0
TAVG_COLD = 16.0
TAVG_COMFORTABLE = 27.0
TAVG_HOT = 35.0
RAIN = 0.1
HEAVY_RAIN = 10.0
SNOW = 0.0
HEAVY_SNOW = 150.0
SNOW_MAX_TAVG = 2.0
HIGH_WIND = 30.0


def production_flags(tavg="tavg", tmin="tmin", tmax="tmax", prcp="prcp", snow="snow", wspd="wspd") -> dict[str, Column]:
    """Production weather flags and the temperature range, as named columns."""
    t, p, s, w = c(tavg), c(prcp), c(snow), c(wspd)
    cold_enough = t <= SNOW_MAX_TAVG
    return {
        "is_freezing": flag(t <= TAVG_FREEZING),
        "is_very_cold": flag((t > TAVG_FREEZING) & (t <= TAVG_VERY_COLD)),
        "is_cold": flag((t > TAVG_VERY_COLD) & (t <= TAVG_COLD)),
        "is_comfortable": flag((t > TAVG_COLD) & (t <= TAVG_COMFORTABLE)),
        "is_hot": flag((t > TAVG_COMFORTABLE) & (t <= TAVG_HOT)),
        "is_extreme_heat": flag(t > TAVG_HOT),
        "has_rain": flag(p > RAIN),
        "has_heavy_rain": flag(p > HEAVY_RAIN),
        "has_snow": flag((s > SNOW) & cold_enough),
        "has_heavy_snow": flag((s > HEAVY_SNOW) & cold_enough),
        "has_high_wind": flag(w > HIGH_WIND),
        "temp_range": c(tmax) - c(tmin),
    }


def severity_score(count_heat: bool = True, cap: int | None = 4) -> Column:
    """0-4 severity from production flag columns already on the frame.

    Temperature adds 2 for freezing (or extreme heat when `count_heat`), else
    1 for very cold (or hot); snow adds 2 for heavy snow, else 1; heavy rain
    and high wind add 1 each. The serving classifier uses `count_heat=False`
    and no cap.
    """
    if count_heat:
        temp = (F.when((F.col("is_freezing") == 1) | (F.col("is_extreme_heat") == 1), 2)
                .when((F.col("is_very_cold") == 1) | (F.col("is_hot") == 1), 1).otherwise(0))
    else:
        temp = F.when(F.col("is_freezing") == 1, 2).when(F.col("is_very_cold") == 1, 1).otherwise(0)
    snow = F.when(F.col("has_heavy_snow") == 1, 2).when(F.col("has_snow") == 1, 1).otherwise(0)
    total = temp + snow + F.col("has_heavy_rain") + F.col("has_high_wind")
    if cap is not None:
        total = F.least(total, F.lit(cap))
    return total.cast("int")


# Serving weather classes in first-match order, with their display labels.
WEATHER_CLASSES = [
    ("severe", "Severe Weather"),
    ("heavy_snow", "Heavy Snow"),
    ("any_snow", "Snow"),
    ("heavy_rain", "Heavy Rain"),
    ("light_rain", "Light Rain"),
    ("high_wind", "High Wind"),
    ("freezing", "Freezing"),
    ("very_cold", "Very Cold"),
    ("hot", "Hot"),
    ("clear", "Clear"),
]


def serving_class_columns(tavg="tavg", prcp="prcp", snow="snow", wspd="wspd") -> dict[str, Column]:
    """Serving classifier: heat-free uncapped severity, class and display label.

    NULL precipitation, snow and wind count as 0. Heavy snow can never win:
    it needs tavg <= 2, which already scores at least 3 and reads as severe.
    """
    t = c(tavg)
    p = F.coalesce(c(prcp), F.lit(0.0))
    s = F.coalesce(c(snow), F.lit(0.0))
    w = F.coalesce(c(wspd), F.lit(0.0))
    heavy_rain = p > HEAVY_RAIN
    rain = p > RAIN
    heavy_snow = (s > HEAVY_SNOW) & (t <= SNOW_MAX_TAVG)
    any_snow = (s > SNOW) & (t <= SNOW_MAX_TAVG)
    freezing = t <= TAVG_FREEZING
    very_cold = (t > TAVG_FREEZING) & (t <= TAVG_VERY_COLD)
    hot = (t > TAVG_COMFORTABLE) & (t <= TAVG_HOT)
    high_wind = w > HIGH_WIND
    sev = (F.when(freezing, 2).when(very_cold, 1).otherwise(0)
           + F.when(heavy_snow, 2).when(any_snow, 1).otherwise(0)
           + flag(heavy_rain) + flag(high_wind)).cast("int")
    preds = {
        "severe": sev >= 3, "heavy_snow": heavy_snow, "any_snow": any_snow, "heavy_rain": heavy_rain,
        "light_rain": rain, "high_wind": high_wind, "freezing": freezing, "very_cold": very_cold, "hot": hot,
    }
    cls = F.lit("clear")
    label = F.lit("Clear")
    for name, text in reversed(WEATHER_CLASSES[:-1]):
        cls = F.when(preds[name], F.lit(name)).otherwise(cls)
        label = F.when(preds[name], F.lit(text)).otherwise(label)
    return {"severity": sev, "weather_class": cls, "label": label}


def bucket_columns(prcp="prcp", snow="snow", tmax="tmax", tmin="tmin") -> dict[str, Column]:
    """Bucketed-generation weather buckets and the single severity label.

    Rain and snow NULL count as 0; missing tmax and tmin have their own bucket.
    """
    r = F.coalesce(c(prcp), F.lit(0.0))
    s = F.coalesce(c(snow), F.lit(0.0))
    hi, lo = c(tmax), c(tmin)
    rain_bucket = (F.when(r <= 0, "rain_0").when(r < 5, "rain_light").when(r < 15, "rain_med")
                   .otherwise("rain_heavy"))
    snow_bucket = (F.when(s <= 0, "snow_0").when(s < 2, "snow_light").when(s < 5, "snow_med")
                   .otherwise("snow_heavy"))
    heat_bucket = (F.when(hi.isNull(), "heat_na").when(hi < 30, "heat_ok").when(hi < 35, "heat_hot")
                   .otherwise("heat_extreme"))
    cold_bucket = (F.when(lo.isNull(), "cold_na").when(lo <= -10, "cold_vcold").when(lo <= -5, "cold_cold")
                   .when(lo <= 0, "cold_freezing").otherwise("cold_ok"))
    label = (F.when(snow_bucket == "snow_heavy", "sev_snow_heavy")
             .when(rain_bucket == "rain_heavy", "sev_rain_heavy")
             .when(heat_bucket == "heat_extreme", "sev_heat_extreme")
             .when(cold_bucket == "cold_vcold", "sev_cold_extreme")
             .when(lo <= 0, "sev_freezing")
             .otherwise("sev_normal"))
    return {"rain_bucket": rain_bucket, "snow_bucket": snow_bucket, "heat_bucket": heat_bucket,
            "cold_bucket": cold_bucket, "severity_label": label}


# Side-study condition labels in first-match order; the last is the baseline.
SIDE_CONDITIONS = [
    "Heavy Rain", "Heavy Snow", "Any Snow", "Light Rain",
    "Freezing (≤0°C)", "Hot (27–35°C)", "Very Cold (0–7°C)", "Clear / Mild (baseline)",
]
SIDE_BASELINE = "Clear / Mild (baseline)"


def side_condition_columns(tavg="tavg", tmin="tmin", prcp="prcp", snow="snow") -> dict[str, Column]:
    """Side-study single condition label and the prototype severe flag.

    NULL rain and snow count as 0; a NULL tavg fails every temperature test.
    """
    t = c(tavg)
    p = F.coalesce(c(prcp), F.lit(0.0))
    s = F.coalesce(c(snow), F.lit(0.0))
    cond = (F.when(p >= 10, SIDE_CONDITIONS[0])
            .when(s >= 5, SIDE_CONDITIONS[1])
            .when(s > 0, SIDE_CONDITIONS[2])
            .when(p > 0, SIDE_CONDITIONS[3])
            .when(t <= 0, SIDE_CONDITIONS[4])
            .when((t >= 27) & (t <= 35), SIDE_CONDITIONS[5])
            .when((t > 0) & (t <= 7), SIDE_CONDITIONS[6])
            .otherwise(SIDE_CONDITIONS[7]))
    severe = flag((c(tmin) <= -5) | (s >= 5) | (p >= 15))
    return {"condition": cond, "proto_severe": severe}


def prototype_flags(tmin="tmin", prcp="prcp", snow="snow") -> dict[str, Column]:
    """Prototype flags: rain, snow, freezing, heavy rain, heavy snow and severe."""
    p = F.coalesce(c(prcp), F.lit(0.0))
    s = F.coalesce(c(snow), F.lit(0.0))
    lo = c(tmin)
    return {
        "rain_flag": flag(p > 0), "snow_flag": flag(s > 0), "freeze_flag": flag(lo <= 0),
        "heavy_rain_flag": flag(p >= 10), "heavy_snow_flag": flag(s >= 5),
        "severe_flag": flag((lo <= -5) | (s >= 5) | (p >= 15)),
    }
