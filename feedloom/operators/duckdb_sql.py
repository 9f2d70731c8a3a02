"""DuckDB common table expressions (CTEs) that derive records, customers, messages and keywords from the input tables.

The `duckdb_sql` modules are reference implementations, written for clarity rather than scale. The jobs never run
them; the tests compare their results with the jobs' output.
"""

SPACE = r"[ \t\n\x0B\f\r]"


def is_blank(text: str) -> str:
    return f"regexp_full_match({text}, '{SPACE}*')"


def to_integer(text: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {sql_type}) END"


def to_day(text: str) -> str:
    has_valid_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {has_valid_format} THEN try_cast({text} AS DATE) END"


def lower_ascii(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def clean_name(name: str) -> str:
    return f"trim(regexp_replace(translate({name}, '0123456789-?,/_()[]', ''), '{SPACE}+', ' ', 'g'), ' ')"


def protocol(url: str) -> str:
    return f"""CASE WHEN regexp_matches({url}, '^https?://') AND NOT regexp_matches({url}, '{SPACE}')
                    THEN split_part({url}, ':', 1) ELSE 'noprotocol' END"""


def csv_fields(line: str) -> str:
    quoted_pattern = '"(?:[^"]|"")*"'
    return f"""[nullif(if(regexp_full_match(field, '{quoted_pattern}'), replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all({line} || ',', '({quoted_pattern}|[^,]*),', 1)]"""


FEED_COLUMNS_SQL = """issuerid, issuerid2, businessdate, statecode, sourcename, networkname, networkurl, custnum,
    marketcoverage, dentalonlyplan"""

TYPED_FIELDS = f"""{to_integer("f[1]")} AS issuerid, {to_integer("f[2]")} AS issuerid2,
    {to_day("f[3]")} AS businessdate, f[4] AS statecode, f[5] AS sourcename, f[6] AS networkname, f[7] AS networkurl,
    f[8] AS custnum, f[9] AS marketcoverage, f[10] AS dentalonlyplan"""

FEED_CTES = f"""
feed_lines AS (
    SELECT *, first_value(raw_line) OVER (PARTITION BY feed, file_name ORDER BY line_id) AS first_line
    FROM (SELECT 1 AS feed, * FROM insurance_feed1 UNION ALL SELECT 2, * FROM insurance_feed2)),
data_lines AS (
    SELECT *, string_split(raw_line, ',') AS plain,
           CASE WHEN len(plain) < 10 THEN 'too_few_fields'
                WHEN len(plain) > 10 THEN 'too_many_fields'
                WHEN feed = 2 AND {is_blank("plain[1]")} AND {is_blank("plain[2]")} THEN 'blank_keys' END AS reason
    FROM feed_lines WHERE raw_line <> first_line AND NOT {is_blank("raw_line")}),
plain_records AS (SELECT *, {TYPED_FIELDS} FROM (SELECT *, plain AS f FROM data_lines WHERE reason IS NULL)),
csv_records AS (SELECT *, {TYPED_FIELDS} FROM (SELECT *, {csv_fields("raw_line")} AS f FROM data_lines))"""

MASTER_CTES = f"""
master AS (SELECT *, [nullif(field, '') FOR field IN string_split(raw_line, ',')] AS f FROM master_lines),
customer_lines AS (
    SELECT line_id, f[1] AS custid, f[2] AS firstname, f[3] AS lastname, {to_integer("f[4]")} AS age, f[5] AS profession
    FROM master WHERE len(f) = 5),
state_lines AS (SELECT line_id, f[1] AS statecode, f[2] AS statedesc FROM master WHERE len(f) = 2),
current_customers AS (
    SELECT * FROM customer_lines WHERE custid IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY custid))"""


def matches(records_table: str) -> str:
    """Build the `matches` CTE, which joins each row of `records_table` to every matching state and customer line."""
    return f"""
matches AS (
    SELECT r.*, {protocol("networkurl")} AS protocol, statedesc, age, profession
    FROM {records_table} r JOIN state_lines s ON r.statecode = s.statecode JOIN customer_lines c ON r.custnum = c.custid)"""


def ranking(extra_columns: str = "") -> str:
    """Build a query that aggregates `matches` and ranks the groups by count within each protocol."""
    return f"""
SELECT row_number() OVER (
           PARTITION BY protocol ORDER BY count(*) DESC, statedesc NULLS FIRST, profession NULLS FIRST)::INT AS seqno,
       avg(age) AS avgage, count(*) AS count, {extra_columns} statedesc, protocol, profession
FROM matches GROUP BY statedesc, protocol, profession"""


def chats(lines_table: str = "chat_lines", column: str = "raw_line") -> str:
    """Build the CTEs `messages`, `tokens` (customers only), `keywords` (with empty strings) and `words` (without)."""
    return f"""
messages AS (
    SELECT * EXCLUDE (f), {to_integer("f[1]", "BIGINT")} AS id, f[2] AS chat, f[3] AS type,
           regexp_split_to_array(f[2], '{SPACE}') AS pieces
    FROM (SELECT *, string_split(rtrim({column}, '~'), '~') AS f FROM {lines_table}) WHERE len(f) = 3 AND id IS NOT NULL),
tokens AS (
    SELECT * EXCLUDE (pieces), unnest(pieces) AS chatkeywords, generate_subscripts(pieces, 1) AS place
    FROM messages WHERE type = 'c'),
keywords AS (SELECT * FROM tokens WHERE chatkeywords NOT IN (SELECT stopword FROM stopwords)),
words AS (SELECT * FROM keywords WHERE chatkeywords <> '')"""


CHAT_CTES = chats()
TOPIC_DELIVERY_CTES = chats("chat_topic", "record_value")
TOPIC_RECORD_CTES = chats("(SELECT DISTINCT * FROM chat_topic)", "record_value")


def interval_start(timestamp: str, duration: str = "50 SECOND") -> str:
    return f"time_bucket(INTERVAL {duration}, {timestamp}, TIMESTAMP '1970-01-01')"


def one_edit_pairs(texts_table: str) -> str:
    """Build the symmetric `one_edit_pairs` CTE over the `text` column. DuckDB's `levenshtein` would count bytes."""
    return f"""
deletions AS (
    SELECT text, place, left(text, place - 1) || substr(text, place + 1) AS rest
    FROM (SELECT text, unnest(generate_series(1, length(text))) AS place FROM {texts_table})),
one_edit_pairs AS (
    SELECT a.text AS one, b.text AS other FROM deletions a JOIN deletions b USING (place, rest) WHERE one <> other
    UNION SELECT text, rest FROM deletions WHERE rest IN (SELECT text FROM {texts_table})
    UNION SELECT rest, text FROM deletions WHERE rest IN (SELECT text FROM {texts_table}))"""
