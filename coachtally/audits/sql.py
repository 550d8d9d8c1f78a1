"""The audits in DuckDB SQL, for the default settings. The tests compare the two."""

from coachtally.audits.wording import PULL_STATUS_VALUES
from coachtally.plans.sql import (
    COACH_SCORECARD,
    COUNTED_MEETINGS,
    MERGED_OUTCOMES,
    STRICT_SCORECARD,
    mission_flags_sql,
)


def within_one_edit_sql(one: str, other: str) -> str:
    """Whether two texts are at most one code point apart. DuckDB's `levenshtein` counts bytes."""
    return f"""(abs(length({one}) - length({other})) <= 1 AND list_bool_or([
        {one}[:i] = {other}[:i] AND ({one}[i + 2:] = {other}[i + 2:]
            OR {one}[i + 1:] = {other}[i + 2:] OR {one}[i + 2:] = {other}[i + 1:])
        FOR i IN range(least(length({one}), length({other})) + 1)]))"""


def _rule_count_sql(table: str, name: str, broken: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS rule_name, count(*) AS checked_rows,
           count(*) FILTER (broken) AS failed_rows
    FROM (SELECT {broken} AS broken FROM {table} t)
    """


QUALITY_RULE_COUNTS = " UNION ALL ".join(
    [
        _rule_count_sql(
            "meetings",
            "unknown_customer",
            "NOT EXISTS (FROM customers c WHERE c.id = customer_c)",
        ),
        _rule_count_sql(
            "meetings",
            "unknown_coach",
            "NOT EXISTS (FROM coaches WHERE coach_id = coach_met_with_c)",
        ),
        _rule_count_sql("meetings", "undated_meeting", "date_time_c IS NULL"),
        _rule_count_sql(
            "meetings", "negative_count", "debt_outcomes_c < 0 OR taxes_outcomes_c < 0"
        ),
        _rule_count_sql("customers", "missing_fake_flag", "fake_customer_c IS NULL"),
        _rule_count_sql(
            "customers",
            "score_out_of_range",
            """isnan(credit_baseline_amount_c) OR isnan(credit_active_meeting_amount_c)
               OR credit_baseline_amount_c NOT BETWEEN 300 AND 850
               OR credit_active_meeting_amount_c NOT BETWEEN 300 AND 850""",
        ),
        _rule_count_sql(
            "customers",
            "outcome_without_baseline",
            "credit_outcome_c AND credit_score_baseline_meeting_date_c IS NULL",
        ),
        _rule_count_sql(
            "touchpoints", "missing_participant", "participant_site_identifier IS NULL"
        ),
        _rule_count_sql(
            "touchpoints",
            "repeated_touchpoint",
            "row_number() OVER (PARTITION BY t) > 1",
        ),
        _rule_count_sql(
            "outcomes",
            "repeated_subject",
            "count(subject_unique_identifier) OVER (PARTITION BY subject_unique_identifier) > 1",
        ),
        _rule_count_sql(
            "cash_value",
            "banking_without_date",
            "banking_binary = 1 AND banking_outcome_date IS NULL",
        ),
    ]
)

MEETING_EXCLUSION_AUDIT = f"""
SELECT m.id AS meeting_id,
       CASE WHEN c.id IS NULL THEN 'unknown_customer'
            WHEN type_c IS NULL OR type_c NOT IN
                ('In-person', 'Phone Call', 'Taxes', 'Inquiry', 'Workshop', 'Light-touch')
                THEN 'unlisted_type'
            WHEN type_c = 'In-person' AND status_c IS DISTINCT FROM 'Attended' THEN 'not_attended'
            WHEN type_c = 'Light-touch' AND fake_customer_c IS NOT FALSE THEN 'fake_customer'
            WHEN coach_id IS NULL THEN 'off_roster'
            WHEN status_c IS DISTINCT FROM 'Attended' THEN 'counted_unattended'
            WHEN fake_customer_c IS NOT FALSE THEN 'counted_fake'
            ELSE 'counted' END AS verdict,
       m.id IN (SELECT meeting_id FROM ({COUNTED_MEETINGS})) AS in_report
FROM meetings m
LEFT JOIN customers c ON c.id = customer_c
LEFT JOIN coaches ON coach_id = coach_met_with_c
"""

REPEATED_OUTCOME_AUDIT = f"""
SELECT customer_id, area, count(*) AS times_reached, min(meeting_ts) AS first_ts,
       max(meeting_ts) AS last_ts, any_value(loose.achieved AND NOT exact.achieved) AS mission_lost
FROM ({COUNTED_MEETINGS}) UNPIVOT (hit FOR area IN (debt, credit, banking, assets, taxes))
JOIN ({mission_flags_sql(COUNTED_MEETINGS)}) exact USING (customer_id)
JOIN ({mission_flags_sql(COUNTED_MEETINGS, ">= 1")}) loose USING (customer_id)
WHERE hit = 1 GROUP BY customer_id, area HAVING count(*) > 1
"""

SCORECARD_RULE_IMPACT = " UNION ALL ".join(
    f"""
    SELECT coach, '{measure}' AS measure, p.{measure} AS published,
           coalesce(s.{measure}, 0) AS strict, strict - published AS difference
    FROM ({COACH_SCORECARD}) p LEFT JOIN ({STRICT_SCORECARD}) s USING (coach)
    """
    for measure in (
        "total_meetings",
        "total_outcomes",
        "total_customers",
        "achieving_mission",
    )
)

DOUBLE_ENTERED_MEETINGS = """
WITH marked AS (
    SELECT id, customer_c, date_time_c AS ts, (customer_c, coach_met_with_c, type_c) AS alike,
           coalesce(ts > lag(ts) OVER (PARTITION BY customer_c, coach_met_with_c, type_c
                                       ORDER BY ts, id) + INTERVAL 300 SECOND, true) AS starts
    FROM meetings
    WHERE customer_c IS NOT NULL AND coach_met_with_c IS NOT NULL AND type_c IS NOT NULL
      AND ts IS NOT NULL
), runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY alike ORDER BY ts, id) AS run FROM marked
)
SELECT id AS meeting_id, first_value(id) OVER one_run AS kept_meeting_id, customer_c AS customer_id,
       (epoch_us(ts) - epoch_us(first_value(ts) OVER one_run)) // 1000000 AS seconds_after
FROM runs WINDOW one_run AS (PARTITION BY alike, run ORDER BY ts, id)
QUALIFY meeting_id <> kept_meeting_id
"""

CUSTOMER_ROLLUP_MISMATCHES = """
FROM (
    SELECT c.id AS customer_id, total_meetings_c AS stored_meetings, count(m.id) AS actual_meetings,
           c.credit_outcome_c AS stored_outcome,
           bool_or(m.credit_outcome_c IS TRUE) AS actual_outcome,
           credit_outcome_meeting_date_c AS stored_outcome_date,
           min(date_time_c::DATE) FILTER (m.credit_outcome_c) AS actual_outcome_date
    FROM customers c LEFT JOIN meetings m ON customer_c = c.id AND status_c = 'Attended'
    GROUP BY ALL
)
WHERE stored_meetings IS DISTINCT FROM actual_meetings
   OR stored_outcome IS DISTINCT FROM actual_outcome
   OR stored_outcome_date IS DISTINCT FROM actual_outcome_date
"""

STALE_OUTCOME_ROWS = """
SELECT participant_site_identifier AS participant_id, exported_date,
       max(date_taken)::DATE AS latest_contact_date,
       (latest_contact_date - exported_date)::INT AS days_behind,
       count(DISTINCT date_taken) AS missed_contacts
FROM touchpoints
LEFT JOIN (
    SELECT participant_site_identifier, max(date_taken) AS exported_date FROM outcomes GROUP BY ALL
) USING (participant_site_identifier)
WHERE participant_id IS NOT NULL AND date_taken < '2018-10-15'
  AND (exported_date IS NULL OR date_taken::DATE > exported_date)
GROUP BY participant_id, exported_date
"""

MERGE_KEY_AUDIT = f"""
FROM (
    SELECT subject_id,
           (SELECT count(*) FROM outcomes WHERE date_taken >= '2018-01-01'
            AND subject_unique_identifier IS NOT DISTINCT FROM subject_id) AS outcome_rows,
           (SELECT count(*) FROM cash_value WHERE date_taken >= '2018-01-01'
            AND subject_identifier IS NOT DISTINCT FROM subject_id) AS banking_rows,
           (SELECT count(*) FROM outcomes WHERE (date_taken >= '2018-01-01') IS NOT TRUE
            AND subject_unique_identifier IS NOT DISTINCT FROM subject_id) AS filtered_outcome_rows,
           merged_rows
    FROM (SELECT subject_id, count(*) AS merged_rows FROM ({MERGED_OUTCOMES}) GROUP BY ALL)
) WHERE merged_rows > 1 OR outcome_rows = 0
"""

STAFF_NAME_MATCHES = f"""
WITH spellings AS (
    SELECT last_updated_by AS spelling, count(*) AS row_count,
           replace(lower(nfc_normalize(spelling)), ' ', '') AS typed
    FROM touchpoints WHERE spelling IS NOT NULL GROUP BY spelling
), roster AS (
    SELECT staff_name, replace(lower(nfc_normalize(staff_name)), ' ', '') AS listed
    FROM coaches WHERE staff_name IS NOT NULL
), matches AS (
    SELECT spelling, staff_name,
           CASE WHEN spelling = staff_name THEN 1 WHEN typed = listed THEN 2 ELSE 3 END AS kind
    FROM spellings, roster WHERE {within_one_edit_sql("typed", "listed")}
    QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY kind, staff_name) = 1
)
SELECT spelling, row_count, coalesce(['exact', 'normalised', 'near'][kind], 'none') AS match_kind,
       staff_name
FROM spellings LEFT JOIN matches USING (spelling)
"""

CREDIT_OUTCOME_EVIDENCE = """
WITH claims AS (
    SELECT DISTINCT participant_site_identifier AS participant_id, credit_outcome_date
    FROM outcomes WHERE participant_id IS NOT NULL AND credit_outcome_date IS NOT NULL
), gaps AS (
    SELECT claims.*, date_taken::DATE AS pull_day, pull_day - credit_outcome_date AS gap
    FROM claims LEFT JOIN touchpoints
      ON participant_site_identifier = participant_id AND credit_history_status = 'scored'
)
SELECT participant_id, credit_outcome_date,
       first(pull_day ORDER BY abs(gap), gap) FILTER (abs(gap) <= 30) AS nearest_pull_date,
       (nearest_pull_date - credit_outcome_date)::INT AS days_apart,
       bool_or((gap < -30) IS TRUE) AS has_baseline,
       has_baseline AND nearest_pull_date IS NOT NULL AS supported
FROM gaps GROUP BY participant_id, credit_outcome_date
"""

FILTER_VALUES = f"""
WITH rules(rule_name, texts) AS (VALUES
    ('meeting_status', ['Attended']),
    ('meeting_type', ['In-person', 'Phone Call', 'Taxes', 'Inquiry', 'Workshop', 'Light-touch']),
    ('pull_code', ['thin', 'scored']), ('pull_sentence', {list(PULL_STATUS_VALUES)})
), counts AS (
    SELECT rule_name, text_value, sum(n)::BIGINT AS row_count
    FROM (SELECT rule_name, unnest(texts) AS text_value, 0 AS n FROM rules
          UNION ALL SELECT 'meeting_status', status_c, 1 FROM meetings
          UNION ALL SELECT 'meeting_type', type_c, 1 FROM meetings
          UNION ALL SELECT 'pull_code', credit_history_status, 1 FROM touchpoints
          UNION ALL SELECT 'pull_sentence', credit_history_status, 1 FROM touchpoints)
    GROUP BY ALL
)
SELECT rule_name, text_value, row_count, list_contains(texts, text_value) IS TRUE AS is_expected,
       CASE WHEN is_expected AND sum(row_count) OVER (PARTITION BY rule_name, is_expected) = 0
            THEN 'nothing_matches'
            WHEN row_count = 0 THEN 'absent'
            WHEN NOT is_expected AND list_contains([replace(lower(t), ' ', '') FOR t IN texts],
                                                   replace(lower(text_value), ' ', ''))
            THEN 'near_miss' END AS warning
FROM counts JOIN rules USING (rule_name)
"""
