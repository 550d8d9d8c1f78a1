"""Reference DuckDB SQL for the recurring reports, using the default settings.

Each query defines a report's expected output, favouring clarity over performance. The tests
compare the Spark plans against them. Other packages reuse the helpers at the top of the module.
"""

AREAS_REACHED = """
    coalesce(debt_outcomes_c > 0, false)::INT AS debt,
    coalesce(m.credit_outcome_c, false)::INT AS credit,
    coalesce(banking_outcome_c, false)::INT AS banking,
    coalesce(assets_outcome_c, false)::INT AS assets,
    coalesce(taxes_outcomes_c > 0, false)::INT AS taxes,
    debt + credit + banking + assets + taxes AS areas
"""

QUALIFYING_RULE = """(
    type_c = 'In-person' AND status_c = 'Attended'
    OR type_c IN ('Phone Call', 'Taxes', 'Inquiry', 'Workshop')
    OR type_c = 'Light-touch' AND NOT fake_customer_c
)"""


def counted(
    meetings_table: str = "meetings", rule: str = QUALIFYING_RULE, goals: str = "0"
) -> str:
    """Return SQL selecting a table's counted meetings, with non-null indicators."""
    return f"""
    SELECT m.id AS meeting_id, date_time_c AS meeting_ts, m.customer_c AS customer_id,
           coach_name AS coach, site, {AREAS_REACHED}, {goals} AS goals
    FROM {meetings_table} m
    JOIN customers c ON c.id = m.customer_c
    JOIN coaches ON coach_id = coach_met_with_c
    WHERE {rule}
    """


def mission_flags_sql(counted_sql: str, test: str = "= 1") -> str:
    """Return SQL aggregating counted meetings into mission flags per customer."""
    return f"""
    SELECT customer_id,
           sum(debt) {test} OR sum(credit) {test} AS deficit_oriented,
           sum(banking) {test} OR sum(assets) {test} OR sum(taxes) {test} OR sum(goals) {test}
               AS asset_oriented,
           deficit_oriented AND asset_oriented AS achieved
    FROM ({counted_sql}) GROUP BY customer_id
    """


def _scorecard_sql(
    counted_sql: str,
    test: str = "= 1",
    achiever: str = "meeting_id",
    shown: str = "true",
) -> str:
    return f"""
    SELECT coach, sum(debt)::BIGINT AS debt, sum(credit)::BIGINT AS credit,
           sum(banking)::BIGINT AS banking, sum(assets)::BIGINT AS assets,
           sum(taxes)::BIGINT AS taxes, sum(goals)::BIGINT AS goals,
           sum(areas + goals)::BIGINT AS total_outcomes,
           count(DISTINCT {achiever}) FILTER (achieved) AS achieving_mission,
           count(DISTINCT customer_id) AS total_customers, count(*) AS total_meetings
    FROM ({counted_sql}) JOIN ({mission_flags_sql(counted_sql, test)}) USING (customer_id)
    WHERE {shown} GROUP BY coach
    """


def nan_as_null(column: str) -> str:
    """Return a SQL expression replacing NaN with null in a floating-point column."""
    return f"if(isnan({column}), NULL, {column})"


def days_between_sql(start: str, end: str = "TIMESTAMP '2018-10-15'") -> str:
    """Return a SQL expression for the fractional days between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


COUNTED_MEETINGS = counted()

ACTIVE_PULLS = """
SELECT *, participant_site_identifier AS participant_id FROM touchpoints
WHERE credit_history_status IN ('thin', 'scored')
  AND last_updated_by IN (SELECT staff_name FROM coaches WHERE is_active)
"""

MEETING_EXTRACT = f"""
SELECT m.id AS meeting_id, date_time_c AS meeting_ts, customer_c AS customer_id,
       coach_met_with_c AS coach_id, debt_outcomes_c, m.credit_outcome_c, banking_outcome_c,
       assets_outcome_c, taxes_outcomes_c
FROM meetings m JOIN customers c ON c.id = customer_c WHERE {QUALIFYING_RULE}
"""

MEETING_INDICATORS = f"""
SELECT meeting_id, meeting_ts, customer_id, coach_name AS coach,
       coalesce(debt_outcomes_c > 0, false)::INT AS debt, credit_outcome_c::INT AS credit,
       banking_outcome_c::INT AS banking, assets_outcome_c::INT AS assets,
       coalesce(taxes_outcomes_c > 0, false)::INT AS taxes
FROM ({MEETING_EXTRACT}) JOIN coaches USING (coach_id)
"""

CLEANED_MEETINGS = f"""
SELECT *, 0 AS goals, NULL::BOOLEAN AS deficit_oriented, NULL::BOOLEAN AS asset_oriented,
       NULL::BOOLEAN AS achieved
FROM ({MEETING_INDICATORS})
"""

GOAL_OUTCOMES = f"""
SELECT *, (EXISTS (FROM goals g WHERE g.meeting_id = m.meeting_id))::INT AS goals
FROM ({MEETING_INDICATORS}) m
"""

CUSTOMER_MISSION = mission_flags_sql(COUNTED_MEETINGS)

MEETING_MASTER = f"""
SELECT customer_id, m.* EXCLUDE (customer_id), 0 AS goals,
       deficit_oriented, asset_oriented, achieved
FROM ({MEETING_INDICATORS}) m JOIN ({CUSTOMER_MISSION}) USING (customer_id)
"""

COACH_SCORECARD = _scorecard_sql(COUNTED_MEETINGS)

RECENT_SCORECARD = _scorecard_sql(COUNTED_MEETINGS, shown="meeting_ts >= '2018-10-01'")

SCORECARD_WITH_GOALS = _scorecard_sql(
    counted(goals="(EXISTS (FROM goals g WHERE g.meeting_id = m.id))::INT")
)

STRICT_RULE = """
status_c = 'Attended' AND NOT fake_customer_c
AND type_c IN ('In-person', 'Phone Call', 'Taxes', 'Inquiry', 'Workshop', 'Light-touch')
"""

STRICT_SCORECARD = _scorecard_sql(
    counted(rule=STRICT_RULE), test=">= 1", achiever="customer_id"
)

MISSION_ACHIEVED_DATE = f"""
SELECT customer_id, meeting_id, meeting_ts AS achieved_ts, coach, meeting_number
FROM (
    SELECT *, row_number() OVER so_far AS meeting_number,
           max(debt + credit) OVER so_far > 0
               AND max(banking + assets + taxes) OVER so_far > 0 AS achieved
    FROM ({COUNTED_MEETINGS}) WHERE meeting_ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY meeting_ts, meeting_id)
) WHERE achieved
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY meeting_number) = 1
"""

TARGET_PACING = f"""
SELECT coach, total_meetings, total_meetings / (287 / 365 * 640) AS meetings_progress,
       meetings_progress - 1 AS meetings_delta,
       total_outcomes, total_outcomes / (287 / 365 * 235) AS outcomes_progress,
       outcomes_progress - 1 AS outcomes_delta
FROM ({COACH_SCORECARD})
"""

_COUNTED_THIS_YEAR = f"""
FROM ({COUNTED_MEETINGS}) WHERE meeting_ts >= '2018-01-01' AND meeting_ts < '2018-10-15'
"""


def _pacing_by_measure_sql(counted_sql: str) -> str:
    return f"""
    WITH work AS (
        SELECT coach, count(meeting_id) AS met, sum(areas) AS reached,
               count(DISTINCT customer_id) AS served, sum(banking + assets + taxes) AS built
        FROM (SELECT DISTINCT coach_name AS coach FROM coaches)
        LEFT JOIN ({counted_sql}) USING (coach) GROUP BY coach
    )
    SELECT coach, measure_name,
           coalesce(CASE measure_name WHEN 'meetings' THEN met WHEN 'outcomes' THEN reached
                    WHEN 'customers' THEN served ELSE built END, 0)::BIGINT AS actual,
           287 / 365 * annual_target AS expected,
           actual / nullif(expected, 0) AS progress, progress - 1 AS delta
    FROM work, annual_targets
    WHERE measure_name IN ('meetings', 'outcomes', 'customers', 'asset_outcomes')
    """


PERIOD_PACING_BY_MEASURE = _pacing_by_measure_sql(_COUNTED_THIS_YEAR)

ALL_TIME_PACING_BY_MEASURE = _pacing_by_measure_sql(COUNTED_MEETINGS)

PACING_BY_DAY = f"""
WITH calendar AS (
    SELECT DISTINCT coach_name AS coach, elapsed, DATE '2018-01-01' + elapsed::INT AS as_of_date
    FROM coaches, range(288) AS days(elapsed)
)
SELECT c.coach, as_of_date, count(meeting_id) AS meetings_to_date,
       coalesce(sum(areas), 0)::BIGINT AS outcomes_to_date,
       meetings_to_date / nullif(elapsed / 365 * 640, 0) AS meetings_progress,
       outcomes_to_date / nullif(elapsed / 365 * 235, 0) AS outcomes_progress
FROM calendar c LEFT JOIN ({_COUNTED_THIS_YEAR}) m ON m.coach = c.coach AND meeting_ts < as_of_date
GROUP BY c.coach, as_of_date, elapsed
"""

_BASELINE_COLUMNS = f"""
    credit_score_baseline_meeting_date_c,
    {nan_as_null("credit_baseline_amount_c")} AS credit_baseline_amount_c,
    {nan_as_null("credit_active_meeting_amount_c")} AS credit_active_meeting_amount_c,
    {nan_as_null("credit_score_change_c")} AS credit_score_change_c
"""

CREDIT_BASELINE_ROSTER = f"""
SELECT name, coalesce(coach_name, primary_coach_c) AS coach, {_BASELINE_COLUMNS}
FROM customers LEFT JOIN coaches ON coach_id = primary_coach_c
WHERE primary_coach_c = 'K0' AND NOT fake_customer_c
"""

BASELINED_ROSTER = (
    f"{CREDIT_BASELINE_ROSTER} AND credit_score_baseline_meeting_date_c IS NOT NULL"
)

BASELINED_CUSTOMERS = f"""
SELECT id AS customer_id, name, coach_name AS coach, {_BASELINE_COLUMNS}
FROM customers JOIN coaches ON coach_id = primary_coach_c
WHERE NOT fake_customer_c AND credit_score_baseline_meeting_date_c IS NOT NULL
"""

CREDIT_OUTCOME_ROSTER = f"""
SELECT name, coalesce(coach_name, primary_coach_c) AS coach, credit_outcome_c,
       credit_outcome_meeting_number_c, credit_outcome_meeting_date_c,
       credit_score_baseline_meeting_c,
       {nan_as_null("credit_active_meeting_amount_c")} AS credit_active_meeting_amount_c,
       total_meetings_c
FROM customers LEFT JOIN coaches ON coach_id = primary_coach_c
WHERE primary_coach_c = 'K0' AND NOT fake_customer_c AND credit_outcome_c
"""

CREDIT_PULL_RECENCY = f"""
SELECT participant_id, name, last_updated_by AS coach,
       {nan_as_null("monthly_net_wages")} AS monthly_wages,
       {nan_as_null("monthly_nonearned_income")} AS monthly_nonearned_income,
       date_taken AS pull_ts,
       CASE WHEN participant_id IS NOT NULL
            THEN max(date_taken) OVER (PARTITION BY participant_id) END AS last_pull_ts,
       {days_between_sql("last_pull_ts")} AS days_since_last_pull
FROM ({ACTIVE_PULLS})
"""

LAST_PULLS = f"""
SELECT participant_id, date_taken AS last_pull_ts, last_updated_by AS coach,
       credit_history_status AS pull_status
FROM ({ACTIVE_PULLS}) WHERE participant_id IS NOT NULL AND date_taken IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY participant_id ORDER BY date_taken DESC, coach, pull_status) = 1
"""

OVERDUE_PULLS = f"""
SELECT participant_id, coach, last_pull_ts, {days_between_sql("last_pull_ts")} AS days_since_last_pull
FROM ({LAST_PULLS}) WHERE last_pull_ts < '2018-04-15'
"""

OVERDUE_LIST_CHANGES = f"""
SELECT participant_id,
       CASE WHEN last_pull_before < '2018-04-01' AND last_pull_after < '2018-04-15' THEN 'still'
            WHEN last_pull_before < '2018-04-01' THEN 'cleared'
            WHEN last_pull_after < '2018-04-15' THEN 'new' END AS movement,
       last_pull_before, last_pull_after
FROM (
    SELECT participant_id,
           max(date_taken) FILTER (date_entered < '2018-10-01') AS last_pull_before,
           max(date_taken) FILTER (date_entered < '2018-10-15') AS last_pull_after
    FROM ({ACTIVE_PULLS}) WHERE participant_id IS NOT NULL GROUP BY participant_id
) WHERE movement IS NOT NULL
"""

NEVER_PULLED_PARTICIPANTS = """
SELECT participant_site_identifier AS participant_id,
       first(last_updated_by ORDER BY date_taken DESC, last_updated_by NULLS LAST) AS coach,
       min(date_taken) AS first_contact_ts, max(date_taken) AS last_contact_ts
FROM touchpoints WHERE participant_id IS NOT NULL AND date_taken < '2018-10-15'
GROUP BY participant_id
HAVING last_contact_ts >= '2018-07-17'
   AND count(*) FILTER (credit_history_status IN ('thin', 'scored')) = 0
"""

OUTCOME_DATES = """
SELECT subject_unique_identifier AS subject_id, name AS customer_name, last_updated_by AS coach,
       date_taken AS most_recent_meeting_date, autodeduction_date, saved_twice_date,
       credit_outcome_date, debt_outcome_date, goal_outcome_date, tax_outcome_date
FROM outcomes WHERE date_taken >= '2018-01-01'
"""

BANKING_DATES = """
SELECT subject_identifier AS subject_id, banking_outcome_date
FROM cash_value WHERE date_taken >= '2018-01-01'
"""

MERGED_OUTCOMES = f"""
SELECT coalesce(o.subject_id, b.subject_id) AS subject_id, o.* EXCLUDE (subject_id),
       banking_outcome_date
FROM ({OUTCOME_DATES}) o
FULL JOIN ({BANKING_DATES}) b ON o.subject_id IS NOT DISTINCT FROM b.subject_id
"""

OUTCOME_FLAGS = f"""
SELECT subject_id, customer_name, coach, most_recent_meeting_date,
       coalesce(autodeduction_date, saved_twice_date) IS NOT NULL AS asset_outcome,
       credit_outcome_date IS NOT NULL AS credit_outcome,
       debt_outcome_date IS NOT NULL AS debt_outcome,
       goal_outcome_date IS NOT NULL AS goal_outcome,
       tax_outcome_date IS NOT NULL AS tax_outcome,
       banking_outcome_date IS NOT NULL AS banking_outcome
FROM ({MERGED_OUTCOMES})
"""

COACH_OUTCOME_TOTALS = f"""
SELECT coach, count(*) AS merged_rows, count(DISTINCT subject_id) AS subjects,
       count(*) FILTER (asset_outcome) AS asset_outcomes,
       count(*) FILTER (credit_outcome) AS credit_outcomes,
       count(*) FILTER (debt_outcome) AS debt_outcomes,
       count(*) FILTER (goal_outcome) AS goal_outcomes,
       count(*) FILTER (tax_outcome) AS tax_outcomes,
       count(*) FILTER (banking_outcome) AS banking_outcomes
FROM ({OUTCOME_FLAGS}) GROUP BY coach
"""

SUBJECT_OUTCOMES_IN_YEAR = """
WITH cases AS (
    SELECT subject_unique_identifier AS subject_id,
           first(last_updated_by ORDER BY date_taken DESC, last_updated_by NULLS LAST) AS coach,
           bool_or(2018 IN (year(autodeduction_date), year(saved_twice_date))) AS asset,
           bool_or(year(credit_outcome_date) = 2018) AS credit,
           bool_or(year(debt_outcome_date) = 2018) AS debt,
           bool_or(year(goal_outcome_date) = 2018) AS goal,
           bool_or(year(tax_outcome_date) = 2018) AS tax
    FROM outcomes WHERE year(date_taken) = 2018 AND subject_id IS NOT NULL GROUP BY subject_id
), accounts AS (
    SELECT subject_identifier AS subject_id, bool_or(year(banking_outcome_date) = 2018) AS banking
    FROM cash_value WHERE year(date_taken) = 2018 AND subject_id IS NOT NULL GROUP BY subject_id
)
SELECT subject_id, coach, (asset IS TRUE)::INT AS asset_outcome,
       (credit IS TRUE)::INT AS credit_outcome, (debt IS TRUE)::INT AS debt_outcome,
       (goal IS TRUE)::INT AS goal_outcome, (tax IS TRUE)::INT AS tax_outcome,
       (banking IS TRUE)::INT AS banking_outcome,
       asset_outcome + credit_outcome + debt_outcome + goal_outcome + tax_outcome
           + banking_outcome AS total_outcomes
FROM cases FULL JOIN accounts USING (subject_id)
"""
