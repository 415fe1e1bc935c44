"""What an address did on earlier days, as further features of its records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAST_COLUMNS = ["n_past", "days_since_last", "past_income"]


def record_date() -> Column:
    """1 January of the record's year plus day - 1 days; null without a year or day."""
    return F.when(F.col("year").between(1, 9999), F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("day") - 1))


def with_past(records: DataFrame) -> DataFrame:
    """Adds n_past, days_since_last and past_income.

    They describe all rows of the same address with an earlier date: how many there are, the days since the latest, and
    the mean of their known incomes. Labels, the same day and later days play no part. An address's rows are first
    reduced to one per day, so even the busiest one leaves only its days to be put in order.
    """
    dated = records.withColumn("_date", record_date())
    income = F.when(~F.isnan("income"), F.col("income"))
    days = dated.where("address IS NOT NULL AND _date IS NOT NULL").groupBy("address", "_date").agg(
        F.count("*").alias("n"), F.sum(income).alias("income"), F.count(income).alias("incomes")
    )
    earlier = Window.partitionBy("address").orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select(
        "address", "_date", F.sum("n").over(earlier).alias("n_past"), F.datediff("_date", F.max("_date").over(earlier)).alias("days_since_last"),
        F.try_divide(F.sum("income").over(earlier), F.sum("incomes").over(earlier)).alias("past_income"),
    )
    return dated.join(past, ["address", "_date"], "left").fillna(0, ["n_past"]).select(*records.columns, *PAST_COLUMNS)
