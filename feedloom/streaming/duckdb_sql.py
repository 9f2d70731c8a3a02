"""DuckDB reference queries for each streaming job's result once all input has been processed."""

from feedloom.operators.duckdb_sql import (
    CHAT_CTES,
    FEED_CTES,
    MASTER_CTES,
    TOPIC_DELIVERY_CTES,
    TOPIC_RECORD_CTES,
    interval_start,
    matches,
    ranking,
)

KEYWORD_ROWS = f"WITH {CHAT_CTES} SELECT id, chatkeywords AS chat_splits FROM keywords"

TOPIC_KEYWORD_COUNTS = f"""
WITH {TOPIC_DELIVERY_CTES} SELECT chatkeywords, count(*) AS occurance FROM keywords GROUP BY chatkeywords"""

RECONCILED_KEYWORD_COUNTS = f"""
WITH {CHAT_CTES} SELECT chatkeywords, count(*) AS table_rows, count(*) AS json_total FROM keywords GROUP BY chatkeywords"""

RUNNING_KEYWORD_COUNTS = f"""
WITH {CHAT_CTES}
SELECT chatkeywords, count(*) AS occurance, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM keywords GROUP BY chatkeywords"""

INTERVAL_KEYWORD_COUNTS = f"""
WITH {CHAT_CTES}
SELECT {interval_start("received_at")} AS interval_start, chatkeywords, count(*) AS occurance
FROM keywords GROUP BY ALL"""

KEPT_AND_DROPPED_TOKENS = f"""
WITH {CHAT_CTES},
judged AS (
    SELECT chatkeywords, coalesce(
        (SELECT listed FROM stopword_edits
         WHERE stopword = chatkeywords AND edited_at < {interval_start("received_at")} + INTERVAL 50 SECOND
         ORDER BY edited_at DESC, edit_id DESC LIMIT 1),
        chatkeywords IN (SELECT stopword FROM stopwords)) AS is_listed
    FROM tokens)
SELECT chatkeywords, count(*) FILTER (NOT is_listed) AS occurance, count(*) FILTER (is_listed) AS dropped
FROM judged GROUP BY chatkeywords HAVING occurance > 0"""

CHAT_SESSIONS = f"""
WITH {CHAT_CTES},
marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY id ORDER BY received_at) + INTERVAL 30 MINUTE AS is_new
    FROM messages LEFT JOIN (SELECT line_id, count(*) AS uses FROM words GROUP BY line_id) USING (line_id)
    WHERE type = 'c')
SELECT id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS messages,
       coalesce(sum(uses), 0)::BIGINT AS keywords
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY id ORDER BY received_at) AS session_no FROM marked)
GROUP BY id, session_no"""

CUSTOMER_ACTIVITY = f"""
WITH {CHAT_CTES}
SELECT id, count(*) AS messages, min(received_at) AS first_at, max(received_at) AS last_at,
       last(chat ORDER BY received_at, line_id) AS last_chat
FROM messages WHERE type = 'c' GROUP BY id"""

TOPIC_MESSAGES = f"""
WITH {TOPIC_RECORD_CTES} SELECT partition_no, record_offset, created_at, record_key, id, chat, type FROM messages"""

TRENDING_KEYWORDS = f"""
WITH {TOPIC_RECORD_CTES},
windowed AS (
    SELECT {interval_start("created_at", "15 MINUTE")} - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           chatkeywords
    FROM words)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, chatkeywords)::INT AS seqno,
       chatkeywords, count(*) AS occurance
FROM windowed GROUP BY window_start, chatkeywords QUALIFY seqno <= 5"""

DISTINCT_RECORD_TEXTS = (
    f"WITH {FEED_CTES} SELECT DISTINCT raw_line, businessdate FROM plain_records"
)

PROFESSION_LEADERS = f"""
WITH {MASTER_CTES}, {matches("insurance_records")} {ranking()} QUALIFY seqno <= 10"""

HOURLY_LINE_METRICS = f"""
WITH {CHAT_CTES},
kept AS (SELECT line_id, count(*) AS n FROM keywords GROUP BY line_id)
SELECT date_trunc('hour', l.received_at) AS hour_start, count(*) AS raw_lines,
       count(*) FILTER (type = 'c') AS customer_messages, count(*) FILTER (type = 'a') AS agent_messages,
       count(*) FILTER (type NOT IN ('c', 'a')) AS other_messages, count(*) - count(type) AS malformed_lines,
       sum(if(type = 'c', len(pieces) - coalesce(n, 0), 0))::BIGINT AS removed_tokens,
       sum(coalesce(n, 0))::BIGINT AS keywords
FROM chat_lines l LEFT JOIN messages USING (line_id) LEFT JOIN kept USING (line_id) GROUP BY ALL"""

TRANSCRIPTS = f"""
WITH {TOPIC_RECORD_CTES}
SELECT record_key, min(created_at) AS started_at, max(created_at) AS ended_at,
       first(id ORDER BY created_at, partition_no, record_offset) FILTER (type = 'c') AS customer_id,
       count(DISTINCT id) FILTER (type = 'a') AS agents,
       list(type || ':' || chat ORDER BY created_at, partition_no, record_offset) AS transcript
FROM messages WHERE type IN ('c', 'a') AND record_key IS NOT NULL GROUP BY record_key"""
