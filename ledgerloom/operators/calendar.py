"""Gap filling for daily time series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(
    daily_df: DataFrame, day_column: str, through: date | None = None
) -> DataFrame:
    """Add zero-filled rows for missing days from the first day to the last, or to ``through`` if given.

    ``daily_df`` has one row per day, so its size is bounded by the date range, not the source row count.
    """
    day = F.col(day_column)
    if through is not None:
        daily_df = daily_df.filter(day <= through)
    day_before_next = F.date_sub(F.lead(day).over(Window.orderBy(day)), 1)
    gap_end = F.coalesce(day_before_next, day if through is None else F.lit(through))
    measures = [name for name in daily_df.columns if name != day_column]
    return (
        daily_df.withColumn("_gap_end", gap_end)
        .withColumn("_day", F.explode(F.sequence(day, "_gap_end")))
        .select(
            F.col("_day").alias(day_column),
            *(
                F.when(F.col("_day") == day, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
