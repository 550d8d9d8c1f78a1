"""Attribute reached goals to their meetings when both inputs are streams.

Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state to
retain every meeting. Both sides are stored in date-partitioned tables instead. A goal only matches
within an attribution window around its meeting, so each batch reads just a few daily partitions.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coachtally.functions.dates import in_date_range
from coachtally.operators.joins import lookup_join
from coachtally.session import run_concurrently
from coachtally.sources.dated_table import DatePartitionedTable, days_in
from coachtally.streaming.runtime import SinkConfig

# Staff mark a goal as reached from a day before its meeting until two weeks after it.
MAX_DAYS_EARLY = 1
MAX_DAYS_LATE = 14

GOAL_COLUMNS = ("goal_id", "meeting_id", "category", "reached_ts")
MEETING_COLUMNS = ("meeting_id", "meeting_ts", "customer_id", "coach_id")


def union_goals_and_meetings(goals: DataFrame, meetings: DataFrame) -> DataFrame:
    """Union the joinable rows of both streams into one stream with the output schema."""
    goals_df = goals.select("id", "meeting_id", "category_c", "reached_date").toDF(
        *GOAL_COLUMNS
    )
    meetings_df = meetings.select("id", "date_time_c", "customer_c", "coach_met_with_c")
    return goals_df.filter(
        F.col("meeting_id").isNotNull() & in_date_range("reached_ts")
    ).unionByName(
        meetings_df.toDF(*MEETING_COLUMNS).filter(in_date_range("meeting_ts")),
        allowMissingColumns=True,
    )


def attribute_goals_to_meetings(goals: DataFrame, meetings: DataFrame) -> DataFrame:
    """Join goals to their meetings, keeping those reached within the attribution window."""
    meeting_ts = F.col("meeting_ts")
    in_window = F.col("reached_ts").between(
        meeting_ts - timedelta(MAX_DAYS_EARLY), meeting_ts + timedelta(MAX_DAYS_LATE)
    )
    matched = lookup_join(goals, meetings, "meeting_id", row_id="goal_id").filter(
        in_window
    )
    return matched.select(*GOAL_COLUMNS, *MEETING_COLUMNS[1:])


def start_crediting(
    destination: SinkConfig, goals: DataFrame, meetings: DataFrame
) -> StreamingQuery:
    """Start the attribution query on the goal and meeting streams."""
    combined_stream = union_goals_and_meetings(goals, meetings)
    return destination.for_each_batch(
        combined_stream, partial(credit_batch, destination)
    )


def credit_batch(destination: SinkConfig, arrivals: DataFrame, batch_id: int) -> None:
    """Write one micro-batch from `union_goals_and_meetings` and the new matches it produces.

    New goals are joined to all meetings so far, and earlier goals to new meetings. A retried batch
    overwrites its own matches. It may append its input rows again, which does not affect matches.
    """
    spark = arrivals.sparkSession
    folder = destination.folder
    batch_df = arrivals.withColumn("batch", F.lit(batch_id).cast("bigint"))
    is_goal = F.col("goal_id").isNotNull()
    is_earlier_batch = F.col("batch") < batch_id
    goals = batch_df.filter(is_goal).select(*GOAL_COLUMNS, "batch")
    meetings = batch_df.filter(~is_goal).select(*MEETING_COLUMNS, "batch")
    goal_history = DatePartitionedTable(
        spark, f"{folder}/goals", goals.schema, "reached_ts"
    )
    meeting_history = DatePartitionedTable(
        spark, f"{folder}/meetings", meetings.schema, "meeting_ts"
    )

    goal_days, meeting_days = run_concurrently(
        spark,
        [
            partial(
                days_in,
                meetings,
                "meeting_ts",
                before=MAX_DAYS_EARLY,
                after=MAX_DAYS_LATE,
            ),
            partial(
                days_in, goals, "reached_ts", before=MAX_DAYS_LATE, after=MAX_DAYS_EARLY
            ),
        ],
    )
    earlier_goals = goal_history.read(goal_days).filter(is_earlier_batch)
    all_meetings = (
        meeting_history.read(meeting_days).filter(is_earlier_batch).union(meetings)
    )
    matches = attribute_goals_to_meetings(goals, all_meetings).union(
        attribute_goals_to_meetings(earlier_goals, meetings)
    )
    run_concurrently(
        spark,
        [
            partial(destination.append_batch, matches.distinct(), batch_id),
            partial(goal_history.append, goals),
            partial(meeting_history.append, meetings),
        ],
    )
