"""DuckDB SQL equivalents of the master file jobs."""

from feedloom.operators.duckdb_sql import (
    CHAT_CTES,
    MASTER_CTES,
    SPACE,
    csv_fields,
    is_blank,
)

SPLIT_BY_FIELD_COUNT = f"""
WITH {MASTER_CTES}
SELECT line_id, CASE len(f) WHEN 5 THEN 'customer' WHEN 2 THEN 'state' ELSE 'reject' END AS kind,
       custid, firstname, lastname, age, profession, statecode, statedesc,
       CASE WHEN kind = 'reject' THEN raw_line END AS rejected_line
FROM master LEFT JOIN customer_lines USING (line_id) LEFT JOIN state_lines USING (line_id)
WHERE NOT {is_blank("raw_line")}"""

SPLIT_BY_NULL_COLUMN = f"""
SELECT line_id, if(f[3] IS NULL, 'state', 'customer') AS kind,
       f[1] AS field1, f[2] AS field2, f[3] AS field3, f[4] AS field4, f[5] AS field5,
       len(f) <> if(kind = 'state', 2, 5) AS suspect
FROM (SELECT line_id, {csv_fields("raw_line")} AS f FROM master_lines WHERE NOT {is_blank("raw_line")})"""

DUPLICATE_KEYS = f"""
WITH {MASTER_CTES},
repeated AS (
    SELECT if(len(f) = 5, 'customer', 'state') AS kind, f[1] AS master_key,
           count(*) AS line_count, count(DISTINCT raw_line) AS variants
    FROM master WHERE len(f) IN (2, 5) AND f[1] IS NOT NULL GROUP BY kind, master_key HAVING count(*) > 1),
uses AS (
    SELECT 'customer' AS kind, custnum AS master_key, record_id FROM insurance_records
    UNION ALL SELECT 'state', statecode, record_id FROM insurance_records)
SELECT repeated.*, count(record_id) AS records, count(record_id) * (line_count - 1) AS extra_rows
FROM repeated LEFT JOIN uses USING (kind, master_key) GROUP BY kind, master_key, line_count, variants"""

KEY_CORRECTIONS = rf"""
WITH {MASTER_CTES},
known AS (
    SELECT 'state' AS kind, statecode AS key FROM state_lines UNION SELECT 'customer', custid FROM customer_lines),
written AS (
    SELECT *, regexp_replace(key, '^{SPACE}+|{SPACE}+$', '', 'g') AS trimmed, count(*) AS records
    FROM (SELECT 'state' AS kind, statecode AS key FROM insurance_records
          UNION ALL SELECT 'customer', custnum FROM insurance_records) ANTI JOIN known USING (kind, key)
    WHERE key IS NOT NULL GROUP BY ALL)
SELECT w.kind, w.key AS written_key, k.key AS repaired_key, records
FROM written w LEFT JOIN known k ON k.kind = w.kind AND k.key = if(
    w.kind = 'state',
    translate(trimmed, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
    regexp_replace(trimmed, '^(?:[A-Za-z]+-?)?0*([0-9]+)$', '\1'))"""

LAST_KNOWN_CUSTOMER_VALUES = f"""
WITH {MASTER_CTES}
SELECT custid, arg_max(firstname, line_id) AS firstname, arg_max(lastname, line_id) AS lastname,
       arg_max(age, line_id) AS age, arg_max(profession, line_id) AS profession,
       count(*) AS versions, max(line_id) AS last_line_id
FROM customer_lines WHERE custid IS NOT NULL GROUP BY custid"""

LAPSED_CUSTOMERS = f"""
WITH {MASTER_CTES}
SELECT custid, profession, count(record_id) AS records, max(businessdate) AS last_businessdate
FROM current_customers LEFT JOIN insurance_records ON custnum = custid
GROUP BY custid, profession HAVING count(*) FILTER (businessdate >= '2019-07-01') = 0"""

CUSTOMER_OVERVIEW = f"""
WITH {MASTER_CTES}, {CHAT_CTES},
insured AS (
    SELECT custid, age, profession, count(record_id) AS records, count(DISTINCT issuerid) AS issuers,
           max(businessdate) AS last_businessdate
    FROM current_customers LEFT JOIN insurance_records ON custnum = custid GROUP BY ALL)
SELECT insured.*, count(id) AS messages, max(received_at) AS last_chat_at
FROM insured LEFT JOIN (FROM messages WHERE type = 'c') ON id::VARCHAR = custid GROUP BY ALL"""


def _build_details_sql(line_filter: str) -> str:
    """Build SQL for each matching record's `details`, using the latest master lines that satisfy `line_filter`."""
    latest_clause = f"WHERE {line_filter} QUALIFY line_id = max(line_id) OVER"
    return f"""
    SELECT record_id, struct_pack(statedesc, age, profession) AS details FROM insurance_records
    JOIN (SELECT * FROM state_lines {latest_clause} (PARTITION BY statecode)) USING (statecode)
    JOIN (SELECT * FROM customer_lines {latest_clause} (PARTITION BY custid)) ON custnum = custid"""


REFRESH_OUTCOMES = f"""
WITH {MASTER_CTES},
early AS (SELECT line_id FROM master_lines QUALIFY row_number() OVER (ORDER BY line_id) <= count(*) OVER () * 4 // 5)
SELECT record_id,
       CASE WHEN later.details IS NULL THEN 'pending' WHEN earlier.details IS NULL THEN 'released'
            WHEN earlier.details IS DISTINCT FROM later.details THEN 'corrected' ELSE 'unchanged' END AS outcome,
       unnest(later.details)
FROM insurance_records
LEFT JOIN ({_build_details_sql("line_id IN (SELECT line_id FROM early)")}) earlier USING (record_id)
LEFT JOIN ({_build_details_sql("true")}) later USING (record_id)"""
