"""Forecast each enterprise's daily cycle count over a one-week horizon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import date_literal, comparable_weekdays
from spindlebook.functions.numbers import integer_divide
from spindlebook.plans.models.holdout import TEST_DAYS, is_test_day
from spindlebook.plans.report.cycles import REPORT_KEY, count_cycles
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize


def forecast_last_week(tables: Tables) -> DataFrame:
    """Forecast the last week of history from all earlier days, alongside the actual output and a mean baseline.

    The forecast is the median output for the same day type: weekday, Saturday or Sunday. The median is
    robust to holidays, and days without cycles count as 0.
    """
    daily_output = materialize(
        count_cycles(tables).groupBy(*REPORT_KEY).agg(F.sum("count").alias("actual"))
    )
    first_day, last_day = daily_output.agg(
        F.min("report_date"), F.max("report_date")
    ).first()
    start_date = date_literal(first_day)
    end_date = date_literal(last_day)
    day_type = comparable_weekdays(F.col("report_date"))
    training = daily_output.where(
        ~is_test_day(F.col("report_date"), last_day)
    ).withColumn("kind", day_type)

    training_days = F.datediff(end_date, start_date) + 1 - TEST_DAYS
    days_of_type = F.aggregate(
        F.transform(
            "kind",
            lambda weekday: integer_divide(
                training_days + 6 - F.pmod(weekday - F.weekday(start_date), 7), 7
            ),
        ),
        F.lit(0).cast("bigint"),
        lambda acc, days: acc + days,
    )
    # Represent the zero-output days of each type as one weighted row, so a bad date in the distant past adds no cost.
    active_days = training.groupBy("ent_id", "kind").count()
    zero_output_days = active_days.select(
        "ent_id",
        "kind",
        F.lit(0).alias("actual"),
        (days_of_type - F.col("count")).alias("days"),
    )
    medians = (
        zero_output_days.union(training.select("ent_id", "kind", "actual", F.lit(1)))
        .groupBy("ent_id", "kind")
        .agg(F.percentile("actual", 0.5, F.col("days")).alias("median"))
    )
    forecast = F.when(days_of_type == 0, F.col("baseline")).otherwise(
        F.coalesce("median", F.lit(0.0))
    )
    return (
        training.groupBy("ent_id")
        .agg((F.sum("actual") / training_days).alias("baseline"))
        .withColumn(
            "report_date",
            F.explode(F.sequence(F.date_sub(end_date, TEST_DAYS - 1), end_date)),
        )
        .withColumn("kind", day_type)
        .join(medians, ["ent_id", "kind"], "left")
        .join(daily_output, list(REPORT_KEY), "left")
        .select(
            *REPORT_KEY,
            F.coalesce("actual", F.lit(0)).alias("actual"),
            "baseline",
            forecast.alias("forecast")
        )
    )


def daily_output_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each enterprise's daily cycle count for the last week from the preceding weeks."""
    return forecast_last_week(Tables.read(spark, data_dir))
