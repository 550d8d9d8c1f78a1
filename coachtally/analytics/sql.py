"""The analyses in DuckDB SQL, for the default settings. The tests compare the two."""

from coachtally.plans.sql import AREAS_REACHED, COUNTED_MEETINGS, days_between_sql

ATTENDED_MEETINGS = f"""
SELECT id, date_time_c AS ts, ts::DATE AS day, customer_c AS customer_id,
       coach_met_with_c AS coach_id, type_c, created_date, {AREAS_REACHED},
       debt + credit > 0 AS deficit, banking + assets + taxes > 0 AS asset
FROM meetings m WHERE status_c = 'Attended'
"""

COACHED_MEETINGS = f"""
SELECT m.*, coach_name AS coach
FROM ({ATTENDED_MEETINGS}) m JOIN coaches USING (coach_id) WHERE ts IS NOT NULL
"""

PAST_VISITS = (
    f"FROM ({ATTENDED_MEETINGS}) WHERE customer_id IS NOT NULL AND ts < '2018-10-15'"
)

_UNPIVOT_AREAS = "UNPIVOT (hit FOR area IN (debt, credit, banking, assets, taxes))"


def _period_start_sql(day: str) -> str:
    return f"DATE '2018-10-01' + 14 * floor(({day} - DATE '2018-10-01') / 14)::INT"


BIWEEKLY_SCORECARD_HISTORY = f"""
WITH dated AS (
    SELECT *, {_period_start_sql("meeting_ts::DATE")} AS period_start,
           min(period_start) OVER (PARTITION BY customer_id) AS first_period
    FROM ({COUNTED_MEETINGS}) WHERE meeting_ts IS NOT NULL
), periods AS (
    SELECT coach, period_start, sum(debt)::BIGINT AS debt, sum(credit)::BIGINT AS credit,
           sum(banking)::BIGINT AS banking, sum(assets)::BIGINT AS assets,
           sum(taxes)::BIGINT AS taxes, sum(areas)::BIGINT AS total_outcomes,
           count(DISTINCT customer_id) AS total_customers, count(*) AS total_meetings,
           count(DISTINCT customer_id) FILTER (period_start = first_period) AS new_customers
    FROM dated GROUP BY coach, period_start
)
SELECT p.*, p.total_meetings - coalesce(earlier.total_meetings, 0) AS meetings_change
FROM periods p
LEFT JOIN periods earlier ON earlier.coach = p.coach AND earlier.period_start = p.period_start - 14
"""

TRAILING_ACTIVITY_BY_DAY = f"""
SELECT coach, day + age::INT AS window_end, count(*) AS total_meetings,
       sum(areas)::BIGINT AS total_outcomes, count(DISTINCT customer_id) AS total_customers
FROM ({COACHED_MEETINGS}), range(14) AS ages(age) GROUP BY ALL
"""

SITE_COACH_ROLLUP = f"""
SELECT CASE grouping(site, coach) WHEN 0 THEN 'coach' WHEN 1 THEN 'site' ELSE 'programme' END
           AS rollup_level,
       site, coach, count(*) AS total_meetings, sum(areas)::BIGINT AS total_outcomes,
       count(DISTINCT customer_id) AS total_customers
FROM ({COUNTED_MEETINGS}) GROUP BY ROLLUP (site, coach) HAVING count(*) > 0
"""

MEETING_TYPE_MIX = """
SELECT coach_name AS coach, date_trunc('month', date_time_c)::DATE AS month_start,
       count(*) FILTER (held = 'In-person') AS in_person,
       count(*) FILTER (held = 'Phone Call') AS phone_call,
       count(*) FILTER (held = 'Taxes') AS taxes,
       count(*) FILTER (held = 'Inquiry') AS inquiry,
       count(*) FILTER (held = 'Workshop') AS workshop,
       count(*) FILTER (held = 'Light-touch') AS light_touch,
       count(held) - in_person - phone_call - taxes - inquiry - workshop - light_touch
           AS other_types,
       count(held) AS attended, count(*) - attended AS no_shows, no_shows / count(*) AS no_show_rate
FROM (SELECT *, CASE status_c WHEN 'Attended' THEN coalesce(type_c, '') END AS held FROM meetings)
JOIN coaches ON coach_id = coach_met_with_c
WHERE status_c IN ('Attended', 'No-show') AND date_time_c IS NOT NULL GROUP BY coach, month_start
"""

MONTHLY_TOP_COACHES = f"""
SELECT *, (rank() OVER (PARTITION BY month_start, area ORDER BY outcome_count DESC))::INT AS place,
       outcome_count / sum(outcome_count) OVER (PARTITION BY month_start, area) AS share
FROM (
    SELECT date_trunc('month', ts)::DATE AS month_start, area, coach, count(*) AS outcome_count
    FROM ({COACHED_MEETINGS}) {_UNPIVOT_AREAS} WHERE hit = 1 GROUP BY ALL
) QUALIFY place <= 3
"""

LATE_ENTRY_RESTATEMENT = f"""
SELECT coach, period_start, count(*) FILTER (NOT late) AS reported_meetings,
       count(*) FILTER (late) AS late_meetings,
       sum(if(late, 0, areas))::BIGINT AS reported_outcomes,
       sum(if(late, areas, 0))::BIGINT AS late_outcomes,
       ((max(created_date) FILTER (late))::DATE - (period_start + 14))::INT AS days_to_complete
FROM (
    SELECT *, {_period_start_sql("day")} AS period_start, created_date >= period_start + 14 AS late
    FROM ({COACHED_MEETINGS})
) GROUP BY coach, period_start
"""

TWO_SYSTEM_COACH_SUMMARY = f"""
FROM (
    SELECT coach, count(*) AS total_meetings, count(DISTINCT customer_id) AS total_customers
    FROM ({COACHED_MEETINGS}) WHERE ts >= '2018-01-01' GROUP BY coach
) FULL JOIN (
    SELECT coach_name AS coach, count(*) AS total_touchpoints,
           count(DISTINCT participant_site_identifier) AS total_participants,
           count(*) FILTER (credit_history_status IN ('thin', 'scored')) AS pulls
    FROM touchpoints
    JOIN (SELECT DISTINCT coach_name, staff_name FROM coaches) ON staff_name = last_updated_by
    WHERE date_taken >= '2018-01-01' GROUP BY coach
) USING (coach)
"""

FIRST_MEETING_PER_CUSTOMER = """
SELECT customer_c AS customer_id, id AS meeting_id, date_time_c AS meeting_ts,
       coach_met_with_c AS coach_id, status_c, type_c
FROM meetings WHERE customer_c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_c ORDER BY date_time_c NULLS LAST, id) = 1
"""

COHORT_RETENTION = f"""
WITH months AS (
    SELECT DISTINCT customer_id, date_trunc('month', ts)::DATE AS month,
           min(date_trunc('month', ts)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ({PAST_VISITS})
), grid AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2018-10-01') + 1))::INT AS since
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM months GROUP BY ALL)
)
SELECT g.cohort_month, since AS months_since, cohort_size, count(customer_id) AS active_customers,
       active_customers / cohort_size AS retention
FROM grid g LEFT JOIN months m
  ON m.cohort_month = g.cohort_month AND date_diff('month', m.cohort_month, month) = since
GROUP BY g.cohort_month, since, cohort_size
"""

TIME_TO_FIRST_OUTCOME = f"""
WITH numbered AS (
    SELECT customer_id, debt, credit, banking, assets, taxes, row_number() OVER history AS place,
           first_value(coach_id) OVER history AS first_coach,
           day - first_value(day) OVER history AS days
    FROM ({PAST_VISITS}) WINDOW history AS (PARTITION BY customer_id ORDER BY ts, id)
), firsts AS (
    SELECT customer_id, first_coach, area, min(place) AS place, min(days) AS days
    FROM numbered {_UNPIVOT_AREAS} WHERE hit = 1 GROUP BY ALL
)
SELECT first_coach AS coach_id, area, count(*) AS total_customers, avg(place) AS mean_meetings,
       list(days ORDER BY days)[(count(*) + 1) // 2]::INT AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM firsts GROUP BY first_coach, area
"""

ENGAGEMENT_EPISODES = f"""
WITH marked AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY customer_id ORDER BY ts, id) > 90, true)
                  AS opens
    FROM ({PAST_VISITS})
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY ts, id) AS episode FROM marked
)
SELECT customer_id, episode::INT AS episode_number, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS total_meetings, sum(areas)::BIGINT AS total_outcomes,
       count(DISTINCT coach_id) AS coach_count
FROM numbered GROUP BY ALL
"""

COACH_HANDOFFS = f"""
SELECT from_coach, to_coach, count(*) AS handoffs, count(DISTINCT customer_id) AS total_customers,
       avg(gap) AS mean_gap_days
FROM (
    SELECT customer_id, lag(coach_name) OVER history AS from_coach, coach_name AS to_coach,
           day - lag(day) OVER history AS gap
    FROM ({PAST_VISITS}) JOIN coaches USING (coach_id)
    WINDOW history AS (PARTITION BY customer_id ORDER BY ts, id)
) WHERE from_coach <> to_coach GROUP BY ALL
"""

LAPSED_CUSTOMERS = f"""
SELECT customer_id, primary_coach_c AS coach_id, max(ts) AS last_meeting_ts,
       (DATE '2018-10-15' - max(day))::INT AS days_lapsed,
       NOT bool_or(deficit) AS needs_deficit, NOT bool_or(asset) AS needs_asset
FROM ({PAST_VISITS}) JOIN customers c ON c.id = customer_id
WHERE NOT fake_customer_c AND NOT EXISTS (
    FROM meetings WHERE customer_c = c.id AND status_c = 'Scheduled' AND date_time_c >= '2018-10-15'
)
GROUP BY customer_id, primary_coach_c HAVING last_meeting_ts < '2018-07-17'
"""

GOAL_COMPLETION = """
SELECT coach_name AS coach, category_c AS category, count(DISTINCT c.id) AS total_customers,
       count(*) AS goals_set, count(meeting_id) AS goals_reached,
       goals_reached / goals_set AS completion_rate
FROM goals JOIN customers c ON c.id = customer_c JOIN coaches ON coach_id = primary_coach_c
WHERE NOT fake_customer_c GROUP BY coach, category
"""

OUTCOME_ASSOCIATION_RULES = f"""
WITH RECURSIVE served AS (
    FROM ({ATTENDED_MEETINGS}) WHERE customer_id IS NOT NULL
), held AS (
    SELECT DISTINCT customer_id, area FROM served {_UNPIVOT_AREAS} WHERE hit = 1
), sets(customer_id, members) AS (
    SELECT customer_id, [area] FROM held
    UNION ALL
    SELECT customer_id, list_append(members, area) FROM sets JOIN held USING (customer_id)
    WHERE area > members[-1]
), holders AS (
    SELECT members, count(*) AS n FROM sets GROUP BY members
), rules AS (
    SELECT members, area, count(*) AS n FROM sets JOIN held USING (customer_id)
    WHERE NOT list_contains(members, area) GROUP BY ALL
)
SELECT array_to_string(r.members, '+') AS antecedent, area AS consequent, r.n AS total_customers,
       r.n / everyone AS support, r.n / given.n AS confidence,
       confidence / (further.n / everyone) AS lift
FROM rules r
JOIN holders given ON given.members = r.members
JOIN holders further ON further.members = [area],
     (SELECT count(DISTINCT customer_id) AS everyone FROM served)
"""

MISSION_SURVIVAL_CURVE = f"""
WITH people AS (
    SELECT year(min(day))::INT AS start_year, bool_or(deficit) AND bool_or(asset) AS achieved,
           (if(achieved, greatest(min(day) FILTER (deficit), min(day) FILTER (asset)), max(day))
               - min(day))::INT AS days
    FROM ({PAST_VISITS}) GROUP BY customer_id
), steps AS (
    SELECT start_year, duration_days, count(*) AS at_risk,
           count(*) FILTER (achieved AND days = duration_days) AS achievers
    FROM (SELECT DISTINCT start_year, days AS duration_days FROM people WHERE achieved)
    JOIN people USING (start_year) WHERE days >= duration_days GROUP BY ALL
)
SELECT *, 1 - product(1 - achievers / at_risk)
              OVER (PARTITION BY start_year ORDER BY duration_days) AS achieved_share
FROM steps
"""

_CONTACTS = """
SELECT participant_site_identifier AS participant_id, date_taken, last_updated_by,
       (credit_history_status IN ('thin', 'scored')) IS TRUE AS is_pull
FROM touchpoints WHERE participant_id IS NOT NULL AND date_taken IS NOT NULL
"""

MONTHLY_PULL_COMPLIANCE = f"""
SELECT check_ts::DATE AS check_date, coach, count(*) AS active_participants,
       count(*) FILTER (is_current) AS current_participants,
       current_participants / active_participants AS compliance
FROM (
    SELECT check_ts,
           first(last_updated_by ORDER BY date_taken DESC, last_updated_by NULLS LAST) AS coach,
           bool_or(is_pull AND date_taken >= check_ts - INTERVAL 6 MONTH) AS is_current
    FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-10-01', INTERVAL 1 MONTH)
        AS checks(check_ts)
    JOIN ({_CONTACTS}) ON date_taken < check_ts
    GROUP BY check_ts, participant_id HAVING max(date_taken) >= check_ts - INTERVAL 90 DAY
) GROUP BY check_date, coach
"""

PULL_AGE_AT_TOUCHPOINT = f"""
SELECT *, {days_between_sql("previous_pull_ts", "contact_ts")} AS days_since_pull,
       NOT pulled AND coalesce(previous_pull_ts::DATE < contact_ts::DATE - INTERVAL 6 MONTH, true)
           AS missed
FROM (
    SELECT *, max(if(pulled, contact_ts, NULL)) OVER (
                  PARTITION BY participant_id ORDER BY contact_ts
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_pull_ts
    FROM (
        SELECT participant_id, date_taken AS contact_ts, bool_or(is_pull) AS pulled
        FROM ({_CONTACTS}) GROUP BY ALL
    )
)
"""

CREDIT_FUNNEL = f"""
SELECT coach, count(*) AS enrolled, count(*) FILTER (came) AS met,
       count(*) FILTER (came AND has_baseline) AS baselined,
       count(*) FILTER (came_back) AS followed_up,
       count(*) FILTER (came_back AND credit_outcome_c) AS reached_outcome,
       reached_outcome / nullif(baselined, 0) AS outcome_rate
FROM (
    SELECT coach_name AS coach, credit_outcome_c,
           credit_score_baseline_meeting_date_c IS NOT NULL AS has_baseline,
           EXISTS (FROM ({ATTENDED_MEETINGS}) WHERE customer_id = c.id) AS came,
           EXISTS (FROM ({ATTENDED_MEETINGS}) WHERE customer_id = c.id
                   AND day > credit_score_baseline_meeting_date_c) AS came_back
    FROM customers c JOIN coaches ON coach_id = primary_coach_c WHERE NOT fake_customer_c
) GROUP BY coach
"""

CREDIT_BAND_MIGRATION = """
SELECT coach, baseline_band, active_band, count(*) AS total_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY coach, baseline_band) AS share,
       avg(newest - baseline) AS mean_change
FROM (
    SELECT coach_name AS coach, credit_baseline_amount_c AS baseline,
           credit_active_meeting_amount_c AS newest,
           floor(baseline)::INT // 50 * 50 AS baseline_band,
           floor(newest)::INT // 50 * 50 AS active_band
    FROM customers JOIN coaches ON coach_id = primary_coach_c
    WHERE NOT fake_customer_c AND baseline BETWEEN 300 AND 850 AND newest BETWEEN 300 AND 850
) GROUP BY coach, baseline_band, active_band
"""

INCOME_CHANGE = """
SELECT participant_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(income, ts) AS first_income, arg_max(income, ts) AS last_income,
       last_income - first_income AS income_change,
       income_change / nullif(first_income, 0) AS change_ratio
FROM (
    SELECT participant_site_identifier AS participant_id, date_taken AS ts,
           max(monthly_net_wages + if(isfinite(monthly_nonearned_income)
               AND monthly_nonearned_income >= 0, monthly_nonearned_income, 0)) AS income
    FROM touchpoints
    WHERE participant_id IS NOT NULL AND ts IS NOT NULL
      AND isfinite(monthly_net_wages) AND monthly_net_wages >= 0
    GROUP BY ALL
) GROUP BY participant_id HAVING readings > 1
"""
