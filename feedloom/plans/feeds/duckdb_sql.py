"""DuckDB SQL equivalents of the feed jobs."""

from feedloom.operators.duckdb_sql import (
    FEED_CTES,
    MASTER_CTES,
    SPACE,
    FEED_COLUMNS_SQL,
    TYPED_FIELDS,
    clean_name,
    csv_fields,
    is_blank,
    lower_ascii,
    matches,
    protocol,
    ranking,
)
from feedloom.schemas import FEED_COLUMNS

_DECLARED_COLUMNS = str(list(FEED_COLUMNS))

_HEADER_NAMES = f"""[{lower_ascii(f"regexp_replace(name, '^{SPACE}+|{SPACE}+$', '', 'g')")}
    FOR name IN string_split(first_line, ',')]"""

_STAGED_COLUMNS = """issuerid, issuerid2, businessdate, statecode AS stcd, sourcename AS srcnm, networkname, networkurl,
    custnum, marketcoverage, issuerid::VARCHAR || issuerid2::VARCHAR AS issueridcomposite"""

_REQUIRED_COLUMNS_NOT_NULL = " AND ".join(
    f"{name} IS NOT NULL" for name in FEED_COLUMNS[:9]
)

DISTINCT_RECORDS = f"""
WITH {FEED_CTES} SELECT DISTINCT ON (raw_line) {FEED_COLUMNS_SQL} FROM plain_records"""

CURATED_ROWS_WITHOUT_TIMESTAMPS = f"""
WITH {FEED_CTES}
SELECT {_STAGED_COLUMNS}, {clean_name("networkname")} AS networknametrimmed FROM csv_records WHERE {_REQUIRED_COLUMNS_NOT_NULL}"""

ENRICHED_ROWS_WITHOUT_TIMESTAMPS = f"""
WITH {FEED_CTES}, {MASTER_CTES}, {matches("csv_records")}
SELECT {_STAGED_COLUMNS}, {clean_name("networkname")} AS cleannetworkname,
       year(businessdate)::INT AS yr, month(businessdate)::INT AS mth, protocol, statedesc, age, profession
FROM matches"""

PROFESSION_RANKING = f"""
WITH {FEED_CTES}, {MASTER_CTES}, {matches("csv_records")} {ranking()}"""

OUTPUT_ROW_COUNTS = f"""
WITH {FEED_CTES}, {MASTER_CTES}, {matches("csv_records")}
SELECT 'rejects' AS output_name, count(reason) AS row_count FROM data_lines
UNION ALL SELECT 'merged', count(*) FROM plain_records
UNION ALL SELECT 'slice_20191001', count(DISTINCT raw_line) FROM plain_records WHERE f[3] = '2019-10-01'
UNION ALL SELECT 'slice_20191002', count(DISTINCT raw_line) FROM plain_records WHERE f[3] = '2019-10-02'
UNION ALL SELECT 'staged', count(*) FROM csv_records
UNION ALL SELECT 'curated', count(*) FROM csv_records WHERE {_REQUIRED_COLUMNS_NOT_NULL}
UNION ALL SELECT 'enriched', count(*) FROM matches
UNION ALL SELECT 'ranking', count(*) FROM (SELECT DISTINCT statedesc, protocol, profession FROM matches)"""

LOADED_FILES = f"""
WITH {FEED_CTES},
files AS (
    SELECT feed, file_name, if(arg_min(delivered_at, line_id) < TIMESTAMP '2019-10-04', 1, 2) AS run_no
    FROM feed_lines GROUP BY ALL)
SELECT feed, file_name, run_no, count(line_id) AS records,
       count(*) FILTER ({_REQUIRED_COLUMNS_NOT_NULL} AND dentalonlyplan IS NOT NULL) AS complete_records
FROM files LEFT JOIN csv_records USING (feed, file_name) GROUP BY ALL"""

REJECTED_LINES = f"""
WITH {FEED_CTES}
SELECT feed, line_id, file_name, raw_line, len(plain)::INT AS field_count, reason
FROM data_lines WHERE reason IS NOT NULL"""

CLEANING_METRICS = f"""
WITH {FEED_CTES}
SELECT feed, l.file_name, count(*) AS raw_lines,
       count(*) FILTER (l.raw_line = l.first_line) AS header_lines,
       count(*) FILTER (l.raw_line <> l.first_line AND d.raw_line IS NULL) AS blank_lines,
       count(*) FILTER (reason <> 'blank_keys') AS rejected_lines,
       count(*) FILTER (reason = 'blank_keys') AS blank_key_lines,
       count(d.raw_line) - count(reason) AS kept_lines,
       raw_lines - kept_lines AS removed_lines
FROM feed_lines l LEFT JOIN data_lines d USING (feed, line_id) GROUP BY feed, l.file_name"""

MERGE_RECONCILIATION = f"""
WITH {FEED_CTES}
SELECT count(*) FILTER (feed = 1) AS feed1_records, count(*) FILTER (feed = 2) AS feed2_records,
       count(*) AS merged_records, feed1_records + feed2_records = merged_records AS counts_match,
       count(DISTINCT raw_line) AS distinct_records, merged_records - distinct_records AS duplicate_records
FROM plain_records"""

DUPLICATE_RECORDS = f"""
WITH {FEED_CTES}
SELECT raw_line, count(*) FILTER (feed = 1) AS feed1_copies, count(*) FILTER (feed = 2) AS feed2_copies,
       count(DISTINCT (feed, file_name)) AS files,
       min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at
FROM plain_records GROUP BY raw_line HAVING count(*) > 1"""

NEW_RECORDS_PER_FILE = f"""
WITH {FEED_CTES}
SELECT feed, file_name, count(*) AS records, count(*) FILTER (copy_no = 1) AS new_records,
       new_records / records AS new_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY raw_line ORDER BY delivered_at, feed, line_id) AS copy_no
    FROM plain_records)
GROUP BY feed, file_name"""

DATE_SLICES = f"""
WITH {FEED_CTES}
SELECT businessdate, count(*) AS records, count(DISTINCT nullif(custnum, '')) AS customers,
       sum(length(raw_line))::BIGINT AS characters
FROM (SELECT DISTINCT raw_line, businessdate, custnum FROM plain_records) GROUP BY businessdate"""

CSV_RECORDS = f"""
WITH {FEED_CTES}
SELECT feed, line_id, {FEED_COLUMNS_SQL},
       len(f) <> 10 OR (f[1] IS NOT NULL AND issuerid IS NULL) OR (f[2] IS NOT NULL AND issuerid2 IS NULL)
           OR (f[3] IS NOT NULL AND businessdate IS NULL) AS malformed
FROM csv_records"""

CAST_FAILURES = f"""
WITH {FEED_CTES}
SELECT * FROM (
    SELECT feed, line_id, 'issuerid' AS column_name, f[1] AS raw_value FROM plain_records WHERE issuerid IS NULL
    UNION ALL SELECT feed, line_id, 'issuerid2', f[2] FROM plain_records WHERE issuerid2 IS NULL
    UNION ALL SELECT feed, line_id, 'businessdate', f[3] FROM plain_records WHERE businessdate IS NULL)
WHERE NOT {is_blank("raw_value")}"""

RECOVERED_REJECTS = f"""
WITH {FEED_CTES}
SELECT feed, line_id, len(plain)::INT AS plain_fields, {FEED_COLUMNS_SQL}
FROM csv_records WHERE len(plain) > 10 AND len(f) = 10"""

RECORDS_WITH_WRONG_DELIMITER = f"""
WITH {FEED_CTES}
SELECT feed, line_id, delimiter, {TYPED_FIELDS}
FROM (
    SELECT *, [mark FOR mark IN [';', '|', chr(9)] IF len(string_split(raw_line, mark)) = 10][1] AS delimiter,
           [nullif(field, '') FOR field IN string_split(raw_line, delimiter)] AS f
    FROM data_lines WHERE len(plain) <> 10)
WHERE delimiter IS NOT NULL"""

HEADER_STATUS = f"""
WITH {FEED_CTES},
files AS (SELECT DISTINCT feed, file_name, {_HEADER_NAMES} AS names FROM feed_lines)
SELECT feed, file_name,
       CASE WHEN names = {_DECLARED_COLUMNS} THEN 'ok'
            WHEN list_sort(names) = list_sort({_DECLARED_COLUMNS}) THEN 'reordered'
            WHEN NOT list_has_any(names, {_DECLARED_COLUMNS}) THEN 'no_header' ELSE 'changed' END AS status,
       coalesce(array_to_string([name FOR name IN {_DECLARED_COLUMNS} IF NOT list_contains(names, name)], ','), '')
           AS missing_columns,
       len([name FOR name IN names IF NOT list_contains({_DECLARED_COLUMNS}, name)])::INT AS unknown_columns,
       (SELECT count(*) FROM data_lines d WHERE d.feed = files.feed AND d.file_name = files.file_name) AS data_lines
FROM files"""

RECORDS_BY_COLUMN_NAME = f"""
WITH {FEED_CTES},
named AS (
    SELECT *, {csv_fields("raw_line")} AS fields, list_has_any(names, {_DECLARED_COLUMNS}) AS has_header
    FROM (SELECT *, {_HEADER_NAMES} AS names FROM feed_lines) WHERE NOT {is_blank("raw_line")})
SELECT feed, line_id, {TYPED_FIELDS}
FROM (SELECT *, if(has_header, [fields[list_position(names, name)] FOR name IN {_DECLARED_COLUMNS}], fields) AS f FROM named)
WHERE NOT (has_header AND raw_line = first_line)"""

FILE_PREVIEWS = f"""
WITH {FEED_CTES}
SELECT feed, file_name, row_number() OVER (PARTITION BY feed, file_name ORDER BY line_id)::INT AS line_no, line_id,
       raw_line, count(*) OVER (PARTITION BY feed, file_name) AS data_lines
FROM data_lines QUALIFY line_no <= 5"""

FEED_RECONCILIATION = f"""
WITH {FEED_CTES}
SELECT businessdate, count(*) FILTER (highest = 1) AS only_feed1, count(*) FILTER (lowest = 2) AS only_feed2,
       count(*) FILTER (lowest < highest) AS in_both
FROM (SELECT raw_line, businessdate, min(feed) AS lowest, max(feed) AS highest FROM plain_records GROUP BY ALL)
GROUP BY businessdate"""

BUSINESS_DAY_DIFF = f"""
WITH {FEED_CTES},
latest AS (
    SELECT * FROM csv_records WHERE custnum IS NOT NULL AND issuerid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY businessdate, custnum, issuerid ORDER BY delivered_at DESC, feed DESC, line_id DESC) = 1)
SELECT custnum, issuerid,
       CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.networkname AS old_networkname, n.networkname AS new_networkname,
       o.networkurl AS old_networkurl, n.networkurl AS new_networkurl
FROM (FROM latest WHERE businessdate = '2019-10-01') o
FULL JOIN (FROM latest WHERE businessdate = '2019-10-02') n USING (custnum, issuerid)
WHERE change_kind <> 'changed' OR o.networkname IS DISTINCT FROM n.networkname
   OR o.networkurl IS DISTINCT FROM n.networkurl"""

LATE_ARRIVALS = f"""
WITH {FEED_CTES}
SELECT feed, delivered_at::DATE AS delivery_date, count(*) AS records, count(*) - count(businessdate) AS undated,
       count(*) FILTER (lag < 0) AS ahead, count(*) FILTER (lag > 1) AS late,
       count(DISTINCT businessdate) FILTER (lag > 1) AS late_dates,
       max(lag)::INT AS max_lag_days, avg(lag) AS avg_lag_days
FROM (SELECT *, delivered_at::DATE - businessdate AS lag FROM csv_records) GROUP BY feed, delivery_date"""

_HAS_UNSEEN_VALUE = " OR ".join(
    f"({name} IS NOT NULL AND {name} NOT IN (SELECT {name} FROM insurance_records WHERE {name} IS NOT NULL))"
    for name in ("statecode", "sourcename", "marketcoverage", "dentalonlyplan")
)

FILE_VALIDATION_RESULTS = f"""
WITH {FEED_CTES},
counts AS (
    SELECT feed, file_name, count(*) AS n, count(*) FILTER (malformed) AS bad, count(*) FILTER (unseen) AS odd
    FROM (SELECT *, {_HAS_UNSEEN_VALUE} AS unseen FROM ({CSV_RECORDS})) JOIN feed_lines USING (feed, line_id) GROUP BY ALL)
SELECT feed, file_name, coalesce(n, 0) AS records, coalesce(bad, 0) AS malformed_records,
       coalesce(odd, 0) AS unseen_records,
       concat_ws(',', if(status <> 'ok', 'header', NULL), if(10 * bad > n, 'malformed', NULL),
                 if(10 * odd > n, 'unseen', NULL)) AS failed_checks,
       if(failed_checks = '', records - malformed_records, 0) AS loaded_records,
       records - loaded_records AS held_records
FROM ({HEADER_STATUS}) LEFT JOIN counts USING (feed, file_name)"""

MARKET_REPORT = f"""
WITH {FEED_CTES}, {MASTER_CTES}, {matches("csv_records")}
SELECT year(businessdate)::INT AS yr, month(businessdate)::INT AS mth, marketcoverage,
       {protocol("networkurl")} AS protocol, count(DISTINCT (feed, line_id)) AS records,
       count(DISTINCT {clean_name("networkname")}) AS networks, count(matched) AS joined_rows,
       count(DISTINCT matched) AS customers, avg(age) AS avgage
FROM csv_records LEFT JOIN (SELECT feed, line_id, custnum AS matched, age FROM matches) USING (feed, line_id)
GROUP BY ALL"""
