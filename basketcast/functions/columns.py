"""Column expressions shared by training, scoring and reporting.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The verdict texts of the scoring service, by predicted class.
WILL_BUY = "Will buy"
WONT_BUY = "Won't buy"
UNKNOWN = "Unknown"
NEVER_PURCHASED = "This customer never purchased this product."

MONTHS_PER_YEAR = 12


def month_sin(month: Column) -> Column:
    """Seasonal sine of a month of year: sin(2*pi*month/12)."""
    return F.sin(F.lit(2 * math.pi) * month.cast("double") / F.lit(MONTHS_PER_YEAR))


def month_cos(month: Column) -> Column:
    """Seasonal cosine of a month of year: cos(2*pi*month/12)."""
    return F.cos(F.lit(2 * math.pi) * month.cast("double") / F.lit(MONTHS_PER_YEAR))


def month_label(month: Column) -> Column:
    """Two-digit month text, '01'..'12'."""
    return F.lpad(month.cast("string"), 2, "0")


def pair_key(customer_id: Column, product_id: Column) -> Column:
    """Text key of a customer-product pair: customer, underscore, product in decimal.

    ``concat`` (not ``concat_ws``) so that a null id gives a null key instead of
    silently dropping the missing part.
    """
    return F.concat(customer_id, F.lit("_"), product_id.cast("string"))


def verdict(prediction: Column) -> Column:
    """The service's answer for a predicted class; null means no usable history."""
    return (
        F.when(prediction.isNull(), F.lit(NEVER_PURCHASED))
        .when(prediction == 1, F.lit(WILL_BUY))
        .when(prediction == 0, F.lit(WONT_BUY))
        .otherwise(F.lit(UNKNOWN))
    )


def rule_prediction(rolling: Column, prev: Column) -> Column:
    """Model-free rule: bought within the recent window but not last month."""
    return F.when((rolling > 0) & (prev == 0), F.lit(1)).otherwise(F.lit(0)).cast("int")


# ISO calendar date, optionally followed by 'T' and a time of day.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2})?$"


def month_of_date_text(text: Column) -> Column:
    """Month of an ISO date text ``yyyy-MM-dd`` or ``yyyy-MM-ddTHH:mm:ss``.

    Impossible dates, padding, empty or other text give null (``try_to_date`` never
    raises, even with ANSI mode on).
    """
    day = F.substring(text, 1, 10)
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    well_formed = text.rlike(ISO_DATE_TEXT)
    time_ok = (F.length(text) == 10) | F.try_to_timestamp(
        text, F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()
    return F.when(well_formed & time_ok, F.month(parsed)).cast("int")
