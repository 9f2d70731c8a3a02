"""Compare every query that has a SQL equivalent with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedloom.plans.chat import duckdb_sql as chat_sql
from feedloom.plans.chat import queries as chat
from feedloom.plans.feeds import duckdb_sql as feeds_sql
from feedloom.plans.feeds import queries as feeds
from feedloom.plans.master import duckdb_sql as master_sql
from feedloom.plans.master import queries as master
from feedloom.plans.records import duckdb_sql as records_sql
from feedloom.plans.records import queries as records
from feedloom.streaming import duckdb_sql as streaming_sql
from feedloom.streaming import queries as streaming
from tests.helpers import make_sql_parity_check

SQL_BY_QUERY = {
    feeds.feed_curation_job: feeds_sql.CURATED_ROWS_WITHOUT_TIMESTAMPS,
    feeds.feed_enrichment_job: feeds_sql.ENRICHED_ROWS_WITHOUT_TIMESTAMPS,
    feeds.feed_clean_merge_job: feeds_sql.DISTINCT_RECORDS,
    feeds.profession_ranking_job: feeds_sql.PROFESSION_RANKING,
    feeds.insurance_batch_run: feeds_sql.OUTPUT_ROW_COUNTS,
    feeds.feed_incremental_load: feeds_sql.LOADED_FILES,
    feeds.enriched_sql_views_job: feeds_sql.MARKET_REPORT,
    feeds.feed_gated_load: feeds_sql.FILE_VALIDATION_RESULTS,
    feeds.feed_rejects: feeds_sql.REJECTED_LINES,
    feeds.feed_cleaning_metrics: feeds_sql.CLEANING_METRICS,
    feeds.feed_merge_check: feeds_sql.MERGE_RECONCILIATION,
    feeds.feed_duplicate_records: feeds_sql.DUPLICATE_RECORDS,
    feeds.feed_file_novelty: feeds_sql.NEW_RECORDS_PER_FILE,
    feeds.feed_date_slices: feeds_sql.DATE_SLICES,
    feeds.feed_csv_load: feeds_sql.CSV_RECORDS,
    feeds.feed_cast_failures: feeds_sql.CAST_FAILURES,
    feeds.feed_reject_recovery: feeds_sql.RECOVERED_REJECTS,
    feeds.feed_delimiter_recovery: feeds_sql.RECORDS_WITH_WRONG_DELIMITER,
    feeds.feed_header_check: feeds_sql.HEADER_STATUS,
    feeds.feed_schema_migration: feeds_sql.RECORDS_BY_COLUMN_NAME,
    feeds.feed_file_preview: feeds_sql.FILE_PREVIEWS,
    feeds.feed_reconciliation: feeds_sql.FEED_RECONCILIATION,
    feeds.feed_day_changes: feeds_sql.BUSINESS_DAY_DIFF,
    feeds.feed_late_arrivals: feeds_sql.LATE_ARRIVALS,
    master.master_split: master_sql.SPLIT_BY_FIELD_COUNT,
    master.master_csv_split: master_sql.SPLIT_BY_NULL_COLUMN,
    master.master_repeated_keys: master_sql.DUPLICATE_KEYS,
    master.master_key_repairs: master_sql.KEY_CORRECTIONS,
    master.customer_master_upsert: master_sql.LAST_KNOWN_CUSTOMER_VALUES,
    master.enrichment_master_refresh: master_sql.REFRESH_OUTCOMES,
    master.lapsed_customers: master_sql.LAPSED_CUSTOMERS,
    master.customer_overview: master_sql.CUSTOMER_OVERVIEW,
    records.network_name_cleaning: records_sql.CLEANED_NAMES,
    records.protocol_monthly_mix: records_sql.MONTHLY_PROTOCOL_COUNTS,
    records.network_directory: records_sql.NETWORK_DIRECTORY,
    records.network_name_near_matches: records_sql.NEAR_MATCHING_NAMES,
    records.records_column_profile: records_sql.COLUMN_PROFILE,
    records.records_value_drift: records_sql.VALUE_DRIFT,
    records.records_missing_patterns: records_sql.NULL_PATTERNS,
    records.records_gap_fill: records_sql.FORWARD_FILLED_RECORDS,
    records.records_join_losses: records_sql.UNMATCHED_RECORDS,
    records.records_json_export: records_sql.EXPORTED_RECORDS,
    records.records_tilde_csv_export: records_sql.EXPORTED_RECORDS_WITHOUT_EMPTY_TEXT,
    records.records_append_new: records_sql.NEW_FEED_RECORDS,
    records.records_restatement: records_sql.RESTATED_MONTHS,
    records.records_dedup_rewrite: records_sql.DEDUPLICATED_RECORDS,
    records.coverage_upsert: records_sql.MERGED_COVERAGE,
    records.coverage_version_retention: records_sql.LATEST_COVERAGE_VERSIONS,
    records.coverage_spells: records_sql.COVERAGE_PERIODS,
    records.issuer_monthly_retention: records_sql.MONTHLY_RETENTION,
    records.ranking_incremental_refresh: records_sql.REFRESHED_RANKING,
    records.age_subtotals: records_sql.AGE_SUBTOTALS,
    records.approx_age_quantiles: records_sql.AGE_QUARTILES,
    records.issuer_state_share: records_sql.LARGEST_ISSUERS_PER_STATE,
    records.issuer_families: records_sql.ISSUER_FAMILIES,
    chat.chat_keyword_batch_job: chat_sql.KEYWORD_COUNTS,
    chat.chat_sql_views_job: chat_sql.KEYWORD_COUNTS_PER_REMOVAL_METHOD,
    chat.chat_rejects: chat_sql.MALFORMED_LINES,
    chat.chat_message_tokens: chat_sql.MESSAGE_TOKENS,
    chat.keyword_topk: chat_sql.TOP_KEYWORDS,
    chat.stopword_hits: chat_sql.STOPWORD_HITS,
    chat.stopword_candidates: chat_sql.STOPWORD_CANDIDATES,
    chat.keyword_normalized_counts: chat_sql.NORMALIZED_KEYWORD_COUNTS,
    chat.keyword_spelling_fixes: chat_sql.SPELLING_CORRECTIONS,
    chat.keyword_phrases: chat_sql.FREQUENT_BIGRAMS,
    chat.frequent_keyword_sets: chat_sql.FREQUENT_KEYWORD_SETS,
    chat.keyword_daily_spikes: chat_sql.DAILY_SPIKES,
    chat.customer_recurring_keywords: chat_sql.RECURRING_CUSTOMER_KEYWORDS,
    chat.customer_distinctive_keywords: chat_sql.TOP_TFIDF_KEYWORDS_PER_CUSTOMER,
    chat.keywords_by_profession: chat_sql.TOP_KEYWORDS_PER_PROFESSION,
    chat.keywords_by_issuer: chat_sql.TOP_KEYWORDS_PER_ISSUER,
    chat.agent_reply_times: chat_sql.AGENT_REPLY_TIMES,
    chat.unanswered_conversations: chat_sql.UNANSWERED_CONVERSATIONS,
    chat.chat_double_sends: chat_sql.DUPLICATE_MESSAGES,
    chat.topic_offset_audit: chat_sql.OFFSET_AUDIT,
    streaming.chat_keyword_stream_job: streaming_sql.KEYWORD_ROWS,
    streaming.chat_topic_stream_job: streaming_sql.TOPIC_KEYWORD_COUNTS,
    streaming.chat_stream_restart: streaming_sql.RECONCILED_KEYWORD_COUNTS,
    streaming.chat_stream_monitor: streaming_sql.HOURLY_LINE_METRICS,
    streaming.stream_keyword_running_counts: streaming_sql.RUNNING_KEYWORD_COUNTS,
    streaming.stream_keyword_interval_counts: streaming_sql.INTERVAL_KEYWORD_COUNTS,
    streaming.stream_stopword_reload: streaming_sql.KEPT_AND_DROPPED_TOKENS,
    streaming.stream_chat_sessions: streaming_sql.CHAT_SESSIONS,
    streaming.stream_customer_activity_upsert: streaming_sql.CUSTOMER_ACTIVITY,
    streaming.stream_topic_dedup: streaming_sql.TOPIC_MESSAGES,
    streaming.stream_conversation_archive: streaming_sql.TRANSCRIPTS,
    streaming.stream_trending_keywords: streaming_sql.TRENDING_KEYWORDS,
    streaming.stream_feed_clean_merge: streaming_sql.DISTINCT_RECORD_TEXTS,
    streaming.stream_profession_leaders: streaming_sql.PROFESSION_LEADERS,
}


@pytest.fixture(scope="module")
def comparisons(request, on_all_inputs):
    """Yield a parity check future per selected query. Checks run concurrently, as one alone leaves most cores idle."""
    selected = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    checks = {
        query: make_sql_parity_check(query, SQL_BY_QUERY[query]) for query in selected
    }
    pool = ThreadPoolExecutor(3)
    yield {query: pool.submit(on_all_inputs, check) for query, check in checks.items()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
