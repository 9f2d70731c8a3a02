"""DuckDB SQL equivalents of the chat jobs."""

from feedloom.operators.duckdb_sql import (
    CHAT_CTES,
    MASTER_CTES,
    TOPIC_RECORD_CTES,
    is_blank,
    one_edit_pairs,
    to_integer,
)


def _folded(word: str) -> str:
    """Return SQL that strips surrounding punctuation from `word` and lowercases it.

    DuckDB lowercases one character at a time, so U+0130 and word-final U+03A3 need explicit handling.
    """
    stripped = rf"regexp_replace({word}, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g')"
    return rf"lower(replace(regexp_replace({stripped}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))"


KEYWORD_COUNTS = f"""
WITH {CHAT_CTES} SELECT chatkeywords, count(*) AS occurance FROM keywords GROUP BY chatkeywords"""

KEYWORD_COUNTS_PER_REMOVAL_METHOD = f"""
SELECT unnest(['not_listed', 'unmatched']) AS removal_form, * FROM ({KEYWORD_COUNTS})"""

MALFORMED_LINES = f"""
SELECT line_id, received_at, raw_line,
       CASE WHEN {is_blank("rest")} THEN 'blank'
            WHEN len(f) <> 3 THEN 'field_count'
            WHEN {to_integer("f[1]", "BIGINT")} IS NULL THEN 'bad_id'
            WHEN f[3] NOT IN ('c', 'a') THEN 'unknown_type' END AS reason
FROM (SELECT *, rtrim(raw_line, '~') AS rest, string_split(rest, '~') AS f FROM chat_lines) WHERE reason IS NOT NULL"""

MESSAGE_TOKENS = f"""
WITH {CHAT_CTES},
kept AS (SELECT line_id, list(chatkeywords ORDER BY place) AS remaining FROM keywords GROUP BY line_id)
SELECT line_id, id, pieces AS chat_tokens, coalesce(remaining, []) AS keywords
FROM messages LEFT JOIN kept USING (line_id) WHERE type = 'c'"""

TOP_KEYWORDS = f"""
WITH {CHAT_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, chatkeywords)::INT AS seqno, chatkeywords,
       count(*) AS occurance, count(DISTINCT id) AS customers
FROM keywords GROUP BY chatkeywords QUALIFY seqno <= 30"""

STOPWORD_HITS = f"""
WITH {CHAT_CTES}
SELECT stopword, list_entries, count(line_id) AS tokens_removed, count(DISTINCT line_id) AS messages
FROM (SELECT stopword, count(*) AS list_entries FROM stopwords GROUP BY stopword)
LEFT JOIN tokens ON chatkeywords = stopword GROUP BY stopword, list_entries"""

STOPWORD_CANDIDATES = f"""
WITH {CHAT_CTES},
common AS (
    SELECT chatkeywords, count(DISTINCT line_id) AS holding, (SELECT count(*) FROM messages WHERE type = 'c') AS total
    FROM words GROUP BY chatkeywords),
agent_words AS (SELECT DISTINCT line_id, unnest(pieces) AS chatkeywords FROM messages WHERE type = 'a')
SELECT chatkeywords, holding AS messages, holding / total AS message_share, count(line_id) AS agent_messages
FROM common LEFT JOIN agent_words USING (chatkeywords) WHERE 100 * holding >= 2 * total GROUP BY ALL"""

NORMALIZED_KEYWORD_COUNTS = f"""
WITH {CHAT_CTES}
SELECT folded AS chatkeywords, count(*) AS occurance, count(DISTINCT token) AS spellings
FROM (SELECT chatkeywords AS token, {_folded("chatkeywords")} AS folded FROM tokens)
WHERE folded <> '' AND folded NOT IN (SELECT {_folded("stopword")} FROM stopwords) GROUP BY folded"""

SPELLING_CORRECTIONS = f"""
WITH {CHAT_CTES},
counts AS (SELECT chatkeywords AS text, count(*) AS uses FROM words GROUP BY text),
{one_edit_pairs("counts")}
SELECT one AS chatkeywords, a.uses AS occurance, other AS correction, b.uses AS correction_occurance
FROM one_edit_pairs JOIN counts a ON a.text = one JOIN counts b ON b.text = other
WHERE length(one) >= 4 AND b.uses >= 10 * a.uses
QUALIFY row_number() OVER (PARTITION BY one ORDER BY b.uses DESC, other) = 1"""

KEYWORD_BIGRAMS = f"""
WITH {CHAT_CTES}
SELECT chatkeywords AS first_word, lead(chatkeywords) OVER (PARTITION BY line_id ORDER BY place) AS second_word
FROM words QUALIFY second_word IS NOT NULL"""

FREQUENT_BIGRAMS = f"""
SELECT *, occurance * sum(occurance) OVER ()
          / (sum(occurance) OVER (PARTITION BY first_word) * sum(occurance) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT first_word, second_word, count(*) AS occurance FROM ({KEYWORD_BIGRAMS}) GROUP BY ALL)
QUALIFY occurance >= 5"""

FREQUENT_KEYWORD_SETS = f"""
WITH {CHAT_CTES},
total AS (SELECT count(DISTINCT line_id) AS baskets, greatest(2, baskets / 200) AS needed FROM words),
items AS (
    FROM (SELECT DISTINCT line_id, chatkeywords AS word FROM words)
    QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT needed FROM total)),
pairs AS (
    SELECT line_id, a.word || ' ' || b.word AS keyword_set, b.word
    FROM items a JOIN items b USING (line_id) WHERE a.word < b.word
    QUALIFY count(*) OVER (PARTITION BY keyword_set) >= (SELECT needed FROM total)),
sets AS (
    SELECT keyword_set, 2 AS set_size FROM pairs
    UNION ALL SELECT keyword_set || ' ' || c.word, 3 FROM pairs JOIN items c USING (line_id) WHERE pairs.word < c.word)
SELECT keyword_set, set_size, count(*) AS messages, count(*) / (SELECT baskets FROM total) AS support
FROM sets GROUP BY keyword_set, set_size HAVING count(*) >= (SELECT needed FROM total)"""

DAILY_SPIKES = f"""
WITH {CHAT_CTES},
daily AS (SELECT received_at::DATE AS chat_date, chatkeywords, count(*) AS occurance FROM words GROUP BY ALL)
SELECT d.*, coalesce(sum(p.occurance), 0)::BIGINT AS prior_week
FROM daily d LEFT JOIN daily p ON p.chatkeywords = d.chatkeywords AND d.chat_date - p.chat_date BETWEEN 1 AND 7
WHERE d.occurance >= 5 AND d.chat_date >= (SELECT min(received_at)::DATE + 7 FROM chat_lines)
GROUP BY ALL HAVING 7 * d.occurance >= 3 * prior_week"""

EXACT_WEEKLY_REACH = f"""
WITH {CHAT_CTES}
SELECT chat_date, chatkeywords, count(*) AS week_occurance, count(DISTINCT id) AS customers
FROM (SELECT DISTINCT received_at::DATE AS chat_date, chatkeywords FROM words) JOIN words USING (chatkeywords)
WHERE chat_date - received_at::DATE BETWEEN 0 AND 6 GROUP BY ALL"""

RECURRING_CUSTOMER_KEYWORDS = f"""
WITH {CHAT_CTES}
SELECT id, chatkeywords, count(DISTINCT received_at::DATE) AS active_days, count(*) AS occurance,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM words GROUP BY id, chatkeywords HAVING active_days >= 2"""

TOP_TFIDF_KEYWORDS_PER_CUSTOMER = f"""
WITH {CHAT_CTES},
scored AS (
    SELECT id, chatkeywords, count(*) AS occurance,
           count(*) * ln((SELECT count(DISTINCT id) FROM words) / count(*) OVER (PARTITION BY chatkeywords)) AS score
    FROM words GROUP BY id, chatkeywords)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(score, 6) DESC, chatkeywords)::INT AS seqno,
       chatkeywords, occurance, score
FROM scored QUALIFY seqno <= 3"""

TOP_KEYWORDS_PER_PROFESSION = f"""
WITH {CHAT_CTES}, {MASTER_CTES}
SELECT profession, row_number() OVER (PARTITION BY profession ORDER BY count(*) DESC, chatkeywords)::INT AS seqno,
       chatkeywords, count(*) AS occurance, count(DISTINCT id) AS customers
FROM words JOIN current_customers ON custid = id::VARCHAR GROUP BY profession, chatkeywords QUALIFY seqno <= 10"""

TOP_KEYWORDS_PER_ISSUER = f"""
WITH {CHAT_CTES},
current_issuers AS (
    FROM insurance_records WHERE issuerid IS NOT NULL AND businessdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY custnum ORDER BY businessdate DESC, record_id DESC) = 1)
SELECT issuerid, row_number() OVER (PARTITION BY issuerid ORDER BY count(*) DESC, chatkeywords)::INT AS seqno,
       chatkeywords, count(*) AS occurance, count(*) / sum(count(*)) OVER (PARTITION BY issuerid) AS issuer_share
FROM words JOIN current_issuers ON custnum = id::VARCHAR GROUP BY issuerid, chatkeywords QUALIFY seqno <= 10"""

AGENT_REPLY_TIMES = f"""
WITH {TOPIC_RECORD_CTES},
turn_starts AS (
    FROM messages WHERE type IN ('c', 'a') AND record_key IS NOT NULL
    QUALIFY type IS DISTINCT FROM
        lag(type) OVER (PARTITION BY record_key ORDER BY created_at, partition_no, record_offset)),
turns AS (
    SELECT *, lag(created_at) OVER (PARTITION BY record_key ORDER BY created_at, partition_no, record_offset) AS before
    FROM turn_starts)
SELECT id AS agent_id, count(*) AS replies,
       avg(date_diff('microsecond', before, created_at)) / 1e6 AS avg_wait_seconds,
       max(date_diff('microsecond', before, created_at)) / 1e6 AS max_wait_seconds
FROM turns WHERE type = 'a' AND before IS NOT NULL GROUP BY id"""

OFFSET_AUDIT = """
WITH records AS (SELECT partition_no, record_offset, created_at, count(*) AS copies FROM chat_topic GROUP BY ALL)
SELECT partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (created_at < newest - INTERVAL 10 MINUTE) AS late_records
FROM (
    SELECT *, record_offset - lag(record_offset) OVER by_offset - 1 AS skipped, max(created_at) OVER by_offset AS newest
    FROM records WINDOW by_offset AS (PARTITION BY partition_no ORDER BY record_offset))
GROUP BY partition_no"""

UNANSWERED_CONVERSATIONS = f"""
WITH {TOPIC_RECORD_CTES},
turns AS (
    SELECT *, count(*) FILTER (type = 'a') OVER (PARTITION BY record_key) AS agent_messages,
           count(*) FILTER (type = 'a') OVER (
               PARTITION BY record_key ORDER BY created_at DESC, partition_no DESC, record_offset DESC) AS answers_after
    FROM messages WHERE type IN ('c', 'a') AND record_key IS NOT NULL)
SELECT record_key, min(created_at) AS waiting_since, count(*) AS unanswered_messages, agent_messages
FROM turns WHERE answers_after = 0 GROUP BY ALL"""

DUPLICATE_MESSAGES = f"""
WITH {CHAT_CTES}
SELECT line_id, id, type,
       date_diff('microsecond', lag(received_at) OVER same_message, received_at) / 1e6 AS seconds_after
FROM messages WINDOW same_message AS (PARTITION BY id, type, chat ORDER BY received_at, line_id)
QUALIFY seconds_after <= 3"""
