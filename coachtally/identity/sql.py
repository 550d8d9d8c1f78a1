"""Brute-force DuckDB reference queries used to test the Spark identity resolution results."""

from coachtally.audits.sql import within_one_edit_sql

DUPLICATE_CUSTOMER_CANDIDATES = f"""
WITH named AS (
    SELECT id, master_record_id, primary_coach_c AS coach_id, replace(lower(name), ' ', '') AS form
    FROM customers WHERE NOT fake_customer_c AND length(form) >= 5
), pairs AS MATERIALIZED (
    SELECT a.id AS customer_id, b.id AS other_id, coach_id, (a.form <> b.form)::INT AS distance,
           (a.master_record_id = b.id OR b.master_record_id = a.id) IS TRUE AS already_linked,
           a.form AS one, b.form AS other
    FROM named a JOIN named b USING (coach_id)
    WHERE a.id < b.id AND (a.form[:2] = b.form[:2] OR a.form[-2:] = b.form[-2:])
)
SELECT * EXCLUDE (one, other) FROM pairs WHERE {within_one_edit_sql("one", "other")}
"""

MERGED_CUSTOMER_SURVIVORS = """
WITH RECURSIVE resolved(customer_id, survivor_id, hops) AS (
    SELECT id, id, 0 FROM customers c
    WHERE NOT EXISTS (FROM customers master WHERE master.id = c.master_record_id)
    UNION ALL
    SELECT id, survivor_id, hops + 1 FROM customers JOIN resolved ON master_record_id = customer_id
), persons AS (
    SELECT survivor_id, count(id) AS person_meetings
    FROM resolved LEFT JOIN meetings ON customer_c = customer_id GROUP BY survivor_id
)
SELECT id AS customer_id, survivor_id, hops, person_meetings
FROM customers LEFT JOIN resolved r ON r.customer_id = id LEFT JOIN persons USING (survivor_id)
"""

SUBJECT_IDENTITY_CLUSTERS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT subject_unique_identifier AS subject_id, participant_site_identifier AS via
    FROM outcomes WHERE subject_id IS NOT NULL
), reach(subject_id, other) AS (
    SELECT subject_id, subject_id FROM links
    UNION
    SELECT r.subject_id, b.subject_id
    FROM reach r JOIN links a ON a.subject_id = other JOIN links b USING (via)
), members AS (
    SELECT subject_id, min(other) AS person_id FROM reach GROUP BY subject_id
), persons AS (
    SELECT person_id, count(DISTINCT subject_id) AS subjects, count(DISTINCT via) AS participants
    FROM members JOIN links USING (subject_id) GROUP BY person_id
)
SELECT subject_id, person_id, subjects, participants FROM members JOIN persons USING (person_id)
"""
