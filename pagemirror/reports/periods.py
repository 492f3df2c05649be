"""Reports on project date ranges, inclusive of both start and end dates.

Both reports use a sweep-line algorithm: each project emits only boundary events, which are
combined with running sums. The cost per project is independent of its duration and overlap count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagemirror.operators.skew import salted_join
from pagemirror.runtime.frames import unpivot_entries
from pagemirror.runtime.scratch import materialise


def _filter_valid_periods(base: DataFrame) -> DataFrame:
    return base.where(F.col("start_date") <= F.col("end_date")).fillna(
        0, ["award_amount"]
    )


def summarise_active_by_month(base: DataFrame) -> DataFrame:
    """Summarise active and started projects, and awards prorated by day, per department and month."""
    start = F.col("start_date")
    end = F.col("end_date")
    # Use decimals so that adding a rate and later subtracting it cancels exactly.
    rate = F.col("award_amount").cast("decimal(28, 18)") / (F.datediff(end, start) + 1)

    def build_event(day: Column, delta: int, idle_days: Column) -> dict[str, Column]:
        return {
            "month": F.trunc(day, "month"),
            "step": F.lit(delta),
            "idle_days": idle_days,
        }

    # Count whole months, then subtract the inactive days in the project's first and last month.
    events = {
        "first": build_event(start, 1, F.dayofmonth(start) - 1),
        "last": build_event(end, 0, F.datediff(F.last_day(end), end)),
        "over": build_event(F.add_months(end, 1), -1, F.lit(0)),
    }
    delta, daily_rate = F.col("step"), F.col("daily")
    monthly_deltas = (
        _filter_valid_periods(base)
        .withColumn("daily", rate.cast("decimal(28, 18)"))
        .select("department", daily_rate, unpivot_entries("mark", events))
        .groupBy("department", "month")
        .agg(
            F.sum(delta).alias("step"),
            F.count_if(delta == 1).alias("n_started"),
            F.sum(daily_rate * delta.cast("byte")).alias("daily"),
            F.sum(daily_rate * F.col("idle_days").cast("byte"))
            .cast("double")
            .alias("idle_award"),
        )
    )

    department_window = Window.partitionBy("department").orderBy("month")
    month = F.col("month_start")
    is_event_month = month == F.col("month")
    idle_award = F.when(is_event_month, F.col("idle_award")).otherwise(0)
    return (
        monthly_deltas.withColumns(
            {
                "n_active": F.sum(delta).over(department_window),
                "daily": F.sum(daily_rate).over(department_window).cast("double"),
                "until": F.add_months(F.lead("month").over(department_window), -1),
            }
        )
        .where(F.col("n_active") > 0)
        .withColumn(
            "month_start", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)"))
        )
        .select(
            "department",
            month,
            "n_active",
            F.when(is_event_month, F.col("n_started")).otherwise(0).alias("n_started"),
            (daily_rate * F.dayofmonth(F.last_day(month)) - idle_award).alias(
                "spread_award"
            ),
        )
    )


def summarise_overlapping_grants(base: DataFrame) -> DataFrame:
    """For each project, count the overlapping projects with the same leader and sum their awards.

    Overlaps are the projects started by its end date, minus those ended before its start date and
    the project itself. A leader's window partition has one row per day, regardless of project count.
    """
    leader_key = "leader_member_id"
    is_start = F.col("is_start")
    amount = F.col("award_amount")
    event_date = F.when(is_start, F.col("start_date")).otherwise(F.col("end_date"))
    events = materialise(
        _filter_valid_periods(base)
        .where(F.col(leader_key).isNotNull())
        .withColumn("is_start", F.explode(F.lit([True, False])))
        .select(
            "project_key",
            leader_key,
            amount.cast("long"),
            is_start,
            event_date.alias("day"),
        )
    )
    measures = {"n_overlapping": F.lit(1), "overlapping_award": amount}

    leader_window = Window.partitionBy(leader_key).orderBy("day")
    running_sums = []
    for name, value in measures.items():
        started_sum = F.sum(F.when(is_start, value).otherwise(0))
        ended_sum = F.sum(F.when(is_start, 0).otherwise(value))
        running_sums.append(
            F.sum(started_sum).over(leader_window).alias(f"{name}_started")
        )
        running_sums.append(
            (F.sum(ended_sum).over(leader_window) - ended_sum).alias(f"{name}_ended")
        )
    cumulative_totals = events.groupBy(leader_key, "day").agg(*running_sums)

    def sum_overlaps(name: str, own_value: Column) -> Column:
        signed_total = F.when(is_start, -F.col(f"{name}_ended")).otherwise(
            F.col(f"{name}_started") - own_value
        )
        return F.sum(signed_total).alias(name)

    return (
        salted_join(
            events, cumulative_totals, [leader_key, "day"], spread_by=["project_key"]
        )
        .groupBy("project_key", leader_key)
        .agg(*(sum_overlaps(name, own_value) for name, own_value in measures.items()))
    )
