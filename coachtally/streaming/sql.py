"""Batch DuckDB reference queries that the tests compare with the streaming jobs' final output."""

from coachtally.analytics.sql import ATTENDED_MEETINGS, COACHED_MEETINGS
from coachtally.maintenance.sql import EDITED_MEETINGS
from coachtally.plans.sql import AREAS_REACHED, nan_as_null

TRAILING_TOTALS = f"""
SELECT coach, date_trunc('week', ts)::DATE - 7 * back::INT AS window_start,
       count(*) AS total_meetings, sum(areas)::BIGINT AS total_outcomes
FROM ({COACHED_MEETINGS}), range(2) AS weeks(back) GROUP BY ALL
"""

MISSION_STATUS = f"""
SELECT customer_id, count(*) AS total_meetings, min(ts) FILTER (deficit) AS first_deficit_ts,
       min(ts) FILTER (asset) AS first_asset_ts,
       if(bool_or(deficit) AND bool_or(asset), greatest(first_deficit_ts, first_asset_ts), NULL)
           AS achieved_ts
FROM ({ATTENDED_MEETINGS}) WHERE ts IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
"""

DISTINCT_TOUCHPOINTS = f"""
SELECT DISTINCT * REPLACE (
    {nan_as_null("monthly_net_wages")} AS monthly_net_wages,
    {nan_as_null("monthly_nonearned_income")} AS monthly_nonearned_income)
FROM touchpoints
"""

ATTRIBUTED_GOALS = """
SELECT g.id AS goal_id, meeting_id, category_c AS category, reached_date AS reached_ts,
       date_time_c AS meeting_ts, m.customer_c AS customer_id, coach_met_with_c AS coach_id
FROM goals g JOIN meetings m ON m.id = meeting_id
WHERE reached_date BETWEEN date_time_c - INTERVAL 24 HOUR AND date_time_c + INTERVAL 14 DAY
"""

EDITED_TOTALS = f"""
SELECT coach_met_with_c AS coach_id, date_trunc('month', date_time_c)::DATE AS month_start,
       count(*) AS total_meetings, sum(areas)::BIGINT AS total_outcomes
FROM (SELECT *, {AREAS_REACHED} FROM ({EDITED_MEETINGS}) m)
WHERE status_c = 'Attended' AND coach_id IS NOT NULL AND date_time_c IS NOT NULL GROUP BY ALL
"""
