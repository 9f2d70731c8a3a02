"""DuckDB SQL equivalents of the record jobs."""

from feedloom.operators.duckdb_sql import (
    FEED_CTES,
    MASTER_CTES,
    FEED_COLUMNS_SQL,
    clean_name,
    is_blank,
    lower_ascii,
    matches,
    one_edit_pairs,
    protocol,
    ranking,
)
from feedloom.schemas import FEED_COLUMNS

_YEAR_AND_MONTH = "year(businessdate)::INT AS yr, month(businessdate)::INT AS mth"
_KEYS_NOT_NULL = (
    "custnum IS NOT NULL AND issuerid IS NOT NULL AND businessdate IS NOT NULL"
)
_NORMALIZED_NETWORK = lower_ascii(clean_name("networkname"))

CLEANED_NAMES = f"""
SELECT record_id, {clean_name("networkname")} AS clean_name,
       regexp_replace(networkname, '[^a-zA-Z0-9]', ' ', 'g') AS alnum_name
FROM insurance_records"""

MONTHLY_PROTOCOL_COUNTS = f"""
SELECT {_YEAR_AND_MONTH}, sourcename AS srcnm, count(*) FILTER (protocol = 'http') AS http_records,
       count(*) FILTER (protocol = 'https') AS https_records,
       count(*) FILTER (protocol = 'noprotocol') AS noprotocol_records, https_records / count(*) AS https_share
FROM (SELECT *, {protocol("networkurl")} AS protocol FROM insurance_records) GROUP BY yr, mth, srcnm"""

NETWORK_DIRECTORY = f"""
SELECT issuerid, network, first(networkname ORDER BY uses DESC, networkname) AS usual_name,
       count(DISTINCT networkname) AS spellings, count(DISTINCT statecode) AS states, count(*) AS records,
       first(networkurl ORDER BY businessdate DESC NULLS LAST, record_id DESC) FILTER (networkurl IS NOT NULL)
           AS latest_url
FROM (
    SELECT *, {_NORMALIZED_NETWORK} AS network, count(*) OVER (PARTITION BY issuerid, networkname) AS uses FROM insurance_records)
WHERE issuerid IS NOT NULL AND network <> '' GROUP BY issuerid, network"""

NEAR_MATCHING_NAMES = f"""
WITH names AS (SELECT {_NORMALIZED_NETWORK} AS text, count(*) AS records FROM insurance_records WHERE text <> '' GROUP BY text),
{one_edit_pairs("names")}
SELECT one AS name_a, other AS name_b, a.records AS records_a, b.records AS records_b
FROM one_edit_pairs JOIN names a ON a.text = one JOIN names b ON b.text = other WHERE one < other"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) - count(value) AS null_rows,
       count(*) FILTER ({is_blank("value")}) AS blank_rows, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length, first(value ORDER BY uses DESC, value) AS top_value,
       coalesce(max(uses), 0) AS top_rows
FROM (SELECT {name}::VARCHAR AS value, count({name}) OVER (PARTITION BY {name}) AS uses FROM insurance_records)"""
    for name in FEED_COLUMNS
)

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name}::VARCHAR AS value, {table == 'csv_records'} AS is_new FROM {table}"
    for name in FEED_COLUMNS
    for table in ("insurance_records", "csv_records")
)

VALUE_DRIFT = f"""
WITH {FEED_CTES},
shares AS (
    SELECT column_name, value, count(*) FILTER (is_new) / (SELECT nullif(count(*), 0) FROM csv_records) AS new,
           count(*) FILTER (NOT is_new) / (SELECT nullif(count(*), 0) FROM insurance_records) AS old
    FROM ({_UNPIVOTED_VALUES}) WHERE column_name <> 'businessdate' GROUP BY column_name, value)
SELECT column_name, sum(abs(new - old)) / 2 AS distance, sum(if(old = 0, new, 0)) AS unseen_share,
       first(value ORDER BY abs(new - old) DESC, value NULLS FIRST) AS most_shifted_value,
       first(new - old ORDER BY abs(new - old) DESC, value NULLS FIRST) AS shift
FROM shares WHERE new - old IS NOT NULL GROUP BY column_name"""

NULL_PATTERNS = f"""
SELECT sourcename,
       concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in FEED_COLUMNS[:9])})
           AS missing_columns,
       count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY sourcename) AS source_share
FROM insurance_records GROUP BY sourcename, missing_columns"""

UNMATCHED_RECORDS = f"""
WITH {MASTER_CTES}
SELECT * FROM (
    SELECT record_id, statecode, custnum,
           CASE WHEN statecode IS NULL THEN 'missing'
                WHEN statecode IN (SELECT statecode FROM state_lines) THEN 'ok' ELSE 'unknown' END AS state_status,
           CASE WHEN custnum IS NULL THEN 'missing'
                WHEN custnum IN (SELECT custid FROM customer_lines) THEN 'ok' ELSE 'unknown' END AS customer_status
    FROM insurance_records)
WHERE state_status <> 'ok' OR customer_status <> 'ok'"""

EXPORTED_RECORDS = f"SELECT record_id, {FEED_COLUMNS_SQL} FROM insurance_records"

EXPORTED_RECORDS_WITHOUT_EMPTY_TEXT = f"""
SELECT record_id, issuerid, issuerid2, businessdate,
       {", ".join(f"nullif({name}, '') AS {name}" for name in FEED_COLUMNS[3:])}
FROM insurance_records"""

NEW_FEED_RECORDS = f"""
WITH {FEED_CTES}
SELECT feed, line_id, {FEED_COLUMNS_SQL} FROM csv_records c
WHERE NOT EXISTS (
    FROM insurance_records r WHERE {" AND ".join(f"r.{name} IS NOT DISTINCT FROM c.{name}" for name in FEED_COLUMNS)})
QUALIFY row_number() OVER (PARTITION BY {FEED_COLUMNS_SQL} ORDER BY feed, line_id) = 1"""

RESTATED_MONTHS = f"""
WITH {FEED_CTES},
incoming AS (SELECT DISTINCT {FEED_COLUMNS_SQL} FROM csv_records WHERE issuerid IS NOT NULL AND businessdate IS NOT NULL),
events AS (
    SELECT businessdate, 'before' AS kind FROM insurance_records
    UNION ALL SELECT businessdate, 'deleted' FROM insurance_records SEMI JOIN incoming USING (issuerid, businessdate)
    UNION ALL SELECT businessdate, 'inserted' FROM incoming)
SELECT {_YEAR_AND_MONTH}, count(*) FILTER (kind = 'before') AS rows_before,
       count(*) FILTER (kind = 'deleted') AS rows_deleted, count(*) FILTER (kind = 'inserted') AS rows_inserted,
       rows_before - rows_deleted + rows_inserted AS rows_after
FROM events GROUP BY yr, mth"""

DEDUPLICATED_RECORDS = f"""
SELECT record_id, {FEED_COLUMNS_SQL}, loaded_at, count(*) OVER (PARTITION BY {FEED_COLUMNS_SQL}) AS copies FROM insurance_records
QUALIFY row_number() OVER (PARTITION BY {FEED_COLUMNS_SQL} ORDER BY loaded_at, record_id) = 1"""

MERGED_COVERAGE = f"""
WITH {FEED_CTES},
stored AS (
    SELECT custnum, issuerid, struct_pack(businessdate, statecode, networkname, networkurl) AS old
    FROM insurance_records WHERE {_KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY custnum, issuerid ORDER BY businessdate DESC, record_id DESC) = 1),
incoming AS (
    SELECT custnum, issuerid, struct_pack(businessdate, statecode, networkname, networkurl) AS new
    FROM csv_records WHERE {_KEYS_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY custnum, issuerid ORDER BY businessdate DESC, delivered_at DESC, feed DESC, line_id DESC) = 1)
SELECT custnum, issuerid, unnest(if(outcome IN ('inserted', 'updated'), new, old)), outcome
FROM (
    SELECT *, CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'untouched'
                   WHEN new.businessdate < old.businessdate THEN 'stale' ELSE 'updated' END AS outcome
    FROM stored FULL JOIN incoming USING (custnum, issuerid))"""

COVERAGE_PERIODS = f"""
WITH days AS (
    SELECT * FROM insurance_records WHERE {_KEYS_NOT_NULL}
    QUALIFY record_id = max(record_id) OVER (PARTITION BY custnum, issuerid, businessdate)),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY custnum, issuerid ORDER BY businessdate)
            - row_number() OVER (PARTITION BY custnum, issuerid, networkname ORDER BY businessdate) AS run
    FROM days)
SELECT custnum, issuerid, min(businessdate) AS valid_from,
       lead(min(businessdate)) OVER (PARTITION BY custnum, issuerid ORDER BY min(businessdate)) AS valid_to,
       networkname, count(*) AS days_seen
FROM runs GROUP BY custnum, issuerid, networkname, run"""

MONTHLY_RETENTION = f"""
WITH active AS (SELECT DISTINCT issuerid, custnum, {_YEAR_AND_MONTH} FROM insurance_records WHERE {_KEYS_NOT_NULL})
SELECT issuerid, yr, mth, count(*) AS customers, count(*) FILTER (pause IS NULL) AS new_customers,
       count(*) FILTER (pause = 1) AS retained_customers, count(*) FILTER (pause > 1) AS returned_customers
FROM (
    SELECT *, yr * 12 + mth - lag(yr * 12 + mth) OVER (PARTITION BY issuerid, custnum ORDER BY yr, mth) AS pause
    FROM active)
GROUP BY issuerid, yr, mth"""

REFRESHED_RANKING = f"""
WITH {FEED_CTES}, {MASTER_CTES},
all_records AS (
    SELECT {FEED_COLUMNS_SQL}, false AS is_added FROM insurance_records
    UNION ALL SELECT {FEED_COLUMNS_SQL}, true FROM csv_records),
{matches("all_records")} {ranking("count(*) FILTER (is_added) AS added_count,")}"""

AGE_SUBTOTALS = f"""
WITH {MASTER_CTES}, {matches("insurance_records")}
SELECT (3 - grouping(statedesc) - grouping(protocol) - grouping(profession))::INT AS depth,
       statedesc, protocol, profession, count(*) AS records, count(DISTINCT custnum) AS customers, avg(age) AS avgage
FROM matches GROUP BY ROLLUP (statedesc, protocol, profession) HAVING count(*) > 0"""

AGE_QUARTILES = f"""
WITH {MASTER_CTES}, {matches("insurance_records")}
SELECT statedesc, protocol, count(*) AS records, quantile_disc(age, 0.25) AS age_p25,
       quantile_disc(age, 0.5) AS age_p50, quantile_disc(age, 0.75) AS age_p75
FROM matches WHERE age IS NOT NULL GROUP BY statedesc, protocol"""

LARGEST_ISSUERS_PER_STATE = f"""
WITH {MASTER_CTES},
states AS (FROM state_lines QUALIFY line_id = max(line_id) OVER (PARTITION BY statecode)),
served AS (
    SELECT statecode, statedesc, issuerid, count(DISTINCT custnum) AS customers
    FROM insurance_records JOIN states USING (statecode)
    WHERE issuerid IS NOT NULL AND custnum IS NOT NULL GROUP BY ALL)
SELECT statecode, statedesc, row_number() OVER (PARTITION BY statecode ORDER BY customers DESC, issuerid)::INT AS seqno,
       issuerid, customers, customers / sum(customers) OVER (PARTITION BY statecode) AS state_share
FROM served QUALIFY seqno <= 5"""

EXACT_STATE_REACH = f"""
SELECT statecode, {_YEAR_AND_MONTH}, count(*) AS records,
       count(DISTINCT custnum) AS customers, count(DISTINCT networkname) AS networks
FROM insurance_records GROUP BY statecode, yr, mth"""

ISSUER_FAMILIES = """
WITH RECURSIVE
links AS (
    SELECT issuerid AS one, issuerid2 AS other FROM insurance_records
    UNION SELECT issuerid2, issuerid FROM insurance_records),
reached AS (
    SELECT one AS issuerid, one AS origin FROM links WHERE one IS NOT NULL
    UNION SELECT other, origin FROM reached JOIN links ON one = issuerid WHERE other > origin),
members AS (SELECT issuerid, min(origin) AS family_id FROM reached GROUP BY issuerid)
SELECT issuerid, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
       sum(count(record_id)) OVER (PARTITION BY family_id)::BIGINT AS family_records
FROM members LEFT JOIN insurance_records USING (issuerid) GROUP BY issuerid, family_id"""

_FILLABLE_COLUMNS = (
    "issuerid2",
    "statecode",
    "sourcename",
    "networkname",
    "networkurl",
    "marketcoverage",
)

FORWARD_FILLED_RECORDS = f"""
WITH filled AS (
    SELECT * REPLACE ({", ".join(f"last_value({name} IGNORE NULLS) OVER so_far AS {name}" for name in _FILLABLE_COLUMNS)})
    FROM insurance_records WHERE {_KEYS_NOT_NULL}
    WINDOW so_far AS (PARTITION BY custnum, issuerid ORDER BY businessdate, record_id)
    UNION ALL SELECT * FROM insurance_records WHERE NOT ({_KEYS_NOT_NULL}))
SELECT f.* EXCLUDE (loaded_at),
       concat_ws(',', {", ".join(f"if(f.{name} IS DISTINCT FROM r.{name}, '{name}', NULL)" for name in _FILLABLE_COLUMNS)})
           AS filled_columns,
       {" AND ".join(f"f.{name} IS NOT NULL" for name in FEED_COLUMNS[:9])} AS complete
FROM filled f JOIN insurance_records r ON f.record_id = r.record_id"""

LATEST_COVERAGE_VERSIONS = f"""
WITH {FEED_CTES},
days AS (SELECT delivered_at::DATE AS delivery_date FROM feed_lines UNION SELECT NULL),
versions AS (
    SELECT (row_number() OVER (ORDER BY delivery_date NULLS FIRST) - 1)::INT AS version_no, delivery_date
    FROM days ORDER BY version_no DESC LIMIT 3),
kept AS (
    SELECT *, struct_pack(businessdate, statecode, networkname, networkurl) AS held
    FROM versions JOIN (SELECT * FROM insurance_records UNION ALL BY NAME SELECT * FROM csv_records)
    ON delivered_at IS NULL OR delivered_at::DATE <= delivery_date WHERE {_KEYS_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY version_no, custnum, issuerid
        ORDER BY businessdate DESC, delivered_at DESC NULLS LAST, feed DESC, line_id DESC, record_id DESC) = 1)
SELECT version_no, delivery_date, statecode, count(*) AS pairs, max(businessdate) AS last_businessdate,
       count(*) FILTER (held IS DISTINCT FROM newest) AS superseded
FROM (SELECT *, arg_max(held, version_no) OVER (PARTITION BY custnum, issuerid) AS newest FROM kept) GROUP BY ALL"""
