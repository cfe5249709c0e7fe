"""DuckDB reference queries for the privacy jobs."""

from tallylake.plans.shared_sql import PAYMENT_MESSAGES, hashed, utc_date

_REQUEST_IDENTIFIERS = f"(r.national_id, {hashed('r.national_id')})"

PAYMENTS_AFTER_ERASURE = f"""
SELECT * FROM bronze_payments
WHERE sender_national_id_hash NOT IN (
    SELECT unnest([national_id, {hashed("national_id")}]) FROM erasure_requests WHERE national_id IS NOT NULL)"""

ERASURE_RECEIPTS = f"""
SELECT *, payment_rows + risk_version_rows + quarantine_rows > 0 AS was_found
FROM (
    SELECT request_id,
           (SELECT count(*) FROM bronze_payments WHERE sender_national_id_hash IN {_REQUEST_IDENTIFIERS}) AS payment_rows,
           (SELECT count(*) FROM risk_versions WHERE customer_hash IN {_REQUEST_IDENTIFIERS}) AS risk_version_rows,
           (SELECT count(*) FROM (SELECT regexp_extract_all(original_record, '[0-9]+') AS runs FROM bronze_quarantine)
            WHERE list_contains(runs, r.national_id)) AS quarantine_rows
    FROM erasure_requests r)"""

DAILY_SCREENING = f"""
WITH {PAYMENT_MESSAGES},
screened AS (
    SELECT *, rejection_reason IS NULL AS valid,
           EXISTS (FROM erasure_requests WHERE national_id = sender_national_id AND requested_at <= arrived_at)
               AS erased
    FROM payment_fields)
SELECT {utc_date("arrived_at")} AS arrival_date,
       count(*) FILTER (valid AND NOT erased) AS stored_count,
       count(*) FILTER (valid AND erased) AS suppressed_count,
       count(*) FILTER (NOT valid) AS rejected_count,
       count(DISTINCT sender_national_id) FILTER (valid AND erased) AS suppressed_senders
FROM screened GROUP BY ALL"""

_MASK_PATTERN = r"'(?s)\*{4}.{0,4}'"

REMASKED_PAYMENTS = f"""
SELECT * REPLACE (
    CASE WHEN regexp_full_match(sender_national_id_hash, '[0-9a-f]{{64}}') THEN sender_national_id_hash
         ELSE {hashed("sender_national_id_hash")} END AS sender_national_id_hash,
    CASE WHEN regexp_full_match(sender_account_masked, {_MASK_PATTERN}) THEN sender_account_masked
         ELSE '****' || right(sender_account_masked, 4) END AS sender_account_masked,
    CASE WHEN regexp_full_match(receiver_account_masked, {_MASK_PATTERN}) THEN receiver_account_masked
         ELSE '****' || right(receiver_account_masked, 4) END AS receiver_account_masked,
    true AS is_pii_masked)
FROM bronze_payments"""

_NEXT_PII_VALUE_PATTERN = (
    r'(?s)^(.*?"(sender_national_id|sender_account|receiver_account)"[ \t\r\n]*:[ \t\r\n]*)'
    r'(?:"((?:[^"\\]|\\.?)+)|([0-9]+))(.*)$'
)

# Each recursive step redacts the next PII value in the record, from left to right.
REDACTED_QUARANTINE = f"""
WITH RECURSIVE steps AS (
    SELECT '' AS done, original_record AS rest, 0 AS redacted_values, q FROM bronze_quarantine q
    UNION ALL
    SELECT done || m.lead || '"'
               || if(m.field = 'sender_national_id', {hashed("m.text || m.bare")}, '****' || (m.text || m.bare)[-4:])
               || if(m.bare = '', '', '"'),
           m.rest, redacted_values + 1, q
    FROM (SELECT *, regexp_extract(rest, '{_NEXT_PII_VALUE_PATTERN}', ['lead', 'field', 'text', 'bare', 'rest']) AS m FROM steps)
    WHERE m.field <> '')
SELECT done || rest AS redacted_record, redacted_values, q.rejection_reason, q.rejected_at, q.run_id, q.source_topic
FROM steps WHERE NOT regexp_matches(rest, '{_NEXT_PII_VALUE_PATTERN}')"""
