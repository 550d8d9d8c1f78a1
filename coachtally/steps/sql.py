"""DuckDB reference queries that the tests compare with each step under the default settings."""

from coachtally.plans.sql import MEETING_EXTRACT, days_between_sql, nan_as_null

_OUTCOMES = f"""(
    SELECT * REPLACE ({nan_as_null("debt_active_amount")} AS debt_active_amount) FROM outcomes
)"""
_TOUCHPOINTS = f"""(
    SELECT * REPLACE ({nan_as_null("monthly_net_wages")} AS monthly_net_wages,
                      {nan_as_null("monthly_nonearned_income")} AS monthly_nonearned_income)
    FROM touchpoints
)"""
_DEBT = "((debt_outcomes_c >= 1) IS TRUE)::INT AS debt"
_TAXES = "((taxes_outcomes_c >= 1) IS TRUE)::INT AS taxes"
_FLAGS = """
credit_outcome_c::INT AS credit, banking_outcome_c::INT AS banking, assets_outcome_c::INT AS assets
"""
_PULLED = "(credit_history_status IN ('thin', 'scored')) IS TRUE AS pulled"
_ACTIVE_STAFF_FILTER = (
    "last_updated_by IN (SELECT staff_name FROM coaches WHERE is_active)"
)
_YEAR_FRACTION = "(date_time_c::DATE - DATE '2018-01-01') / 365"

REPORTED_MEETING_COLUMNS = "SELECT * EXCLUDE (created_date, notes_c) FROM meetings"

RENAMED_OUTCOMES = f"""
SELECT * RENAME (subject_unique_identifier AS subject_id, name AS customer_name,
                 last_updated_by AS coach, date_taken AS most_recent_meeting_date)
FROM {_OUTCOMES}
"""

OUTCOMES_WITHOUT_ENROLMENT = f"""
SELECT * EXCLUDE (participant_site_identifier, assigned_staff, total_meetings, max_time_with_coach)
FROM {_OUTCOMES}
"""

OUTCOMES_WITHOUT_CASE_DETAILS = """
SELECT * EXCLUDE (attributed_staff_name, case_notes, debt_active_amount) FROM outcomes
"""

DEBT_INDICATOR_WITH_COUNT = f"""
SELECT id, debt_outcomes_c, {_DEBT}, credit_outcome_c, banking_outcome_c, assets_outcome_c,
       taxes_outcomes_c
FROM meetings
"""

CLASSIFIED_TOUCHPOINTS = f"SELECT *, {_PULLED} FROM {_TOUCHPOINTS}"

MEETING_PLACEHOLDERS = """
SELECT id, customer_c, 0 AS goals, NULL::BOOLEAN AS deficit_oriented,
       NULL::BOOLEAN AS asset_oriented, NULL::BOOLEAN AS achieved
FROM meetings
"""

MEETINGS_WITH_COACH_NAMES = """
SELECT id, date_time_c, coalesce(coach_name, m.coach_met_with_c) AS coach_met_with_c
FROM meetings m LEFT JOIN coaches ON coach_id = m.coach_met_with_c
"""

COACH_CASELOAD = """
SELECT id, name, primary_coach_c FROM customers WHERE primary_coach_c = 'K0' AND NOT fake_customer_c
"""

CREDIT_ACHIEVERS = """
SELECT id, name, primary_coach_c FROM customers WHERE credit_outcome_c AND NOT fake_customer_c
"""

QUALIFYING_MEETING_KEYS = f"SELECT meeting_id, customer_id FROM ({MEETING_EXTRACT})"

ROSTER_MEETINGS = """
SELECT id, date_time_c, customer_c, coach_met_with_c FROM meetings
WHERE coach_met_with_c IN (SELECT coach_id FROM coaches)
"""

MASKED_TOUCHPOINTS = f"""
SELECT if(shown, COLUMNS(* EXCLUDE (shown)), NULL) AS '\\0'
FROM (SELECT *, {_ACTIVE_STAFF_FILTER} AS shown FROM {_TOUCHPOINTS})
"""

UNMASKED_TOUCHPOINTS = f"FROM {_TOUCHPOINTS} WHERE {_ACTIVE_STAFF_FILTER}"

ALL_CREDIT_PULLS = (
    f"FROM {_TOUCHPOINTS} WHERE credit_history_status IN ('thin', 'scored')"
)

BANKING_RECORDS_IN_PERIOD = "FROM cash_value WHERE date_taken >= '2018-01-01'"

RECENT_MEETINGS = """
SELECT id, date_time_c, customer_c, coach_met_with_c FROM meetings WHERE date_time_c >= '2018-10-01'
"""

MEETINGS_WITH_CUSTOMERS = """
SELECT customer_c, m.id, coach_met_with_c, primary_coach_c, fake_customer_c
FROM meetings m JOIN customers c ON c.id = customer_c
"""

MEETING_AND_CUSTOMER_CREDIT = """
SELECT customer_c, id, credit_outcome_c::INT AS credit_meeting,
       if(customer_c IS NULL, NULL,
          count(*) FILTER (credit_outcome_c) OVER (PARTITION BY customer_c)) AS credit_customer
FROM meetings
"""

JOINED_EXPORT_DATES = """
SELECT coalesce(subject_unique_identifier, subject_identifier) AS subject_id,
       o.date_taken AS date_taken_x, b.date_taken AS date_taken_y
FROM outcomes o
FULL JOIN cash_value b ON subject_unique_identifier IS NOT DISTINCT FROM subject_identifier
"""

_BY_COACH_ID = "FROM meetings WHERE coach_id IS NOT NULL GROUP BY coach_id"
_CASELOADS = """(
    SELECT primary_coach_c AS coach_id, count(*) AS caseload
    FROM customers WHERE coach_id IS NOT NULL GROUP BY coach_id
)"""

INDICATOR_SUMS = f"""
SELECT coach_met_with_c AS coach_id, count(*) FILTER (debt_outcomes_c > 0) AS debt,
       count(*) FILTER (credit_outcome_c) AS credit, count(*) FILTER (banking_outcome_c) AS banking,
       count(*) FILTER (assets_outcome_c) AS assets, count(*) FILTER (taxes_outcomes_c > 0) AS taxes
{_BY_COACH_ID}
"""

DISTINCT_COUNTS = f"""
SELECT coach_met_with_c AS coach_id, count(DISTINCT customer_c) AS total_customers,
       count(DISTINCT id) AS total_meetings
{_BY_COACH_ID}
"""

ATTENDANCE_COUNTS = f"""
SELECT coach_met_with_c AS coach_id, count(*) FILTER (status_c = 'Attended') AS attended
{_BY_COACH_ID}
"""

ATTENDANCE_AND_CASELOADS = (
    f"FROM ({ATTENDANCE_COUNTS}) FULL JOIN {_CASELOADS} USING (coach_id)"
)

INDICATOR_SUMS_WITH_CASELOAD = f"""
SELECT coach_id, caseload, debt, credit, banking, assets, taxes
FROM ({INDICATOR_SUMS}) LEFT JOIN {_CASELOADS} USING (coach_id)
"""

SORTED_INDICATOR_SUMS = f"{INDICATOR_SUMS} ORDER BY coach_id"

FIRST_ENTERED_MEETINGS = """
SELECT customer_c, id, created_date, coach_met_with_c FROM meetings WHERE customer_c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_c ORDER BY created_date, id) = 1
"""

CONTACTS_WITH_LATEST = """
SELECT participant_site_identifier, date_taken,
       if(participant_site_identifier IS NULL, NULL,
          max(date_taken) OVER (PARTITION BY participant_site_identifier)) AS latest_contact_ts
FROM touchpoints
"""

COUNTS_AS_INDICATORS = f"""
SELECT id, debt_outcomes_c, taxes_outcomes_c, {_DEBT}, {_TAXES} FROM meetings
"""

FLAGS_AS_INDICATORS = f"""
SELECT id, credit_outcome_c, banking_outcome_c, assets_outcome_c, {_FLAGS} FROM meetings
"""

MEETING_ORIENTATION = f"""
SELECT id, {_DEBT}, {_FLAGS}, {_TAXES}, (1 IN (debt, credit)) IS TRUE AS deficit_oriented,
       (1 IN (banking, assets, taxes)) IS TRUE AS asset_oriented
FROM meetings
"""

MISSION_IN_ONE_MEETING = f"""
SELECT id, deficit_oriented, asset_oriented, deficit_oriented AND asset_oriented AS achieved
FROM ({MEETING_ORIENTATION})
"""

OUTCOMES_PER_MEETING = f"""
SELECT id, {_DEBT}, {_FLAGS}, {_TAXES},
       list_sum([debt, credit, banking, assets, taxes])::INT AS total_outcomes
FROM meetings
"""

SINGLE_DATE_OUTCOMES = """
SELECT subject_unique_identifier, credit_outcome_date IS NOT NULL AS credit_outcome,
       debt_outcome_date IS NOT NULL AS debt_outcome, goal_outcome_date IS NOT NULL AS goal_outcome,
       tax_outcome_date IS NOT NULL AS tax_outcome
FROM outcomes
"""

ASSET_OUTCOME_SOURCES = """
SELECT subject_unique_identifier, autodeduction_date, saved_twice_date,
       coalesce(autodeduction_date, saved_twice_date) IS NOT NULL AS asset_outcome
FROM outcomes
"""

PULL_STATUSES = f"""
SELECT participant_site_identifier, date_taken, credit_history_status, {_PULLED} FROM touchpoints
"""

MEETINGS_AS_OF_RUN = """
SELECT id, date_time_c, DATE '2018-10-15' AS run_date, (date_time_c >= run_date) IS TRUE AS upcoming
FROM meetings
"""

MEETINGS_WITH_PERIOD_FLAG = """
SELECT id, date_time_c, TIMESTAMP '2018-01-01' AS period_start_ts,
       (date_time_c >= period_start_ts) IS TRUE AS in_period
FROM meetings
"""

RECENT_WINDOW_AT_MEETING = """
SELECT id, date_time_c, date_time_c::DATE - 14 AS window_start FROM meetings
"""

CONTACT_AGES = f"""
SELECT participant_site_identifier, date_taken, {days_between_sql("date_taken")} AS age_days
FROM touchpoints
"""

YEAR_ELAPSED_AT_MEETING = (
    f"SELECT id, date_time_c, {_YEAR_FRACTION} AS year_fraction FROM meetings"
)

TARGETS_DUE_AT_MEETING = f"""
SELECT id, date_time_c, {_YEAR_FRACTION} * 640 AS meetings_due,
       {_YEAR_FRACTION} * 235 AS outcomes_due
FROM meetings
"""

ATTENDANCE_PACE = f"""
SELECT *, attended / (287 / 365 * 640) AS progress, progress - 1 AS delta FROM ({ATTENDANCE_COUNTS})
"""
