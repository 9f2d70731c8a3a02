"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom import schemas
from feedloom.errors import InputError
from feedloom.plans.chat.keyword_job import INTERVAL_SECONDS
from feedloom.sources import files, streams
from feedloom.sources.replay import read_table_stream
from feedloom.storage import Location
from feedloom.streaming import customers, insurance, keywords, topic
from feedloom.streaming.job import DEFAULT_INTERVAL_SECONDS, StreamJob

KEYWORD_JOBS = ("keywords", "monitor")
INTERVAL_JOBS = ("interval-counts", "edited-counts")
LINE_JOBS = (
    *KEYWORD_JOBS,
    *INTERVAL_JOBS,
    "running-counts",
    "heavy-keywords",
    "sessions",
    "activity",
)
TOPIC_JOBS = ("landing", "archive", "trending", "intents")

# Job-specific options and the chat jobs that support them. Other jobs reject these options.
_JOBS_BY_OPTION = {
    "table": (*KEYWORD_JOBS, "landing", "intents"),
    "preview": KEYWORD_JOBS,
    "single_file": KEYWORD_JOBS,
    "count_seconds": INTERVAL_JOBS,
}


def stream_chats(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming chat job on a watched directory, a socket, a Kafka topic or a Parquet table."""
    for option, supported_jobs in _JOBS_BY_OPTION.items():
        if getattr(options, option) and options.job not in supported_jobs:
            raise InputError(
                f"--{option.replace('_', '-')} applies only to {', '.join(supported_jobs)}"
            )
    _run_stream_job(
        _build_chat_job(spark, options), _read_chat_stream(spark, options), options
    )


def _add_stream_chats_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "job",
        choices=LINE_JOBS + TOPIC_JOBS,
        help=f"{', '.join(TOPIC_JOBS)} need a topic",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--folder", help="folder in which text files of chat lines arrive"
    )
    source_group.add_argument("--socket", type=_parse_address, metavar="HOST:PORT")
    source_group.add_argument("--lines-table", help="Parquet table of chat lines")
    source_group.add_argument("--topics", nargs="+", help="Kafka topics")
    source_group.add_argument("--topic-table", help="Parquet table of topic records")
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--start-at",
        default="latest",
        help="where a new job starts: latest, earliest or JSON offsets",
    )
    parser.add_argument(
        "--group-id", help="Kafka consumer group, if the brokers demand a certain one"
    )
    parser.add_argument(
        "--stopwords", help="a text file or Parquet table, read anew for each batch"
    )
    parser.add_argument(
        "--edits", help="Parquet table of stopword edits, for edited-counts"
    )
    parser.add_argument("--model", help="folder that train-intents wrote, for intents")
    parser.add_argument(
        "--preview",
        action="store_true",
        help="print some keywords and counts of every batch",
    )
    parser.add_argument(
        "--single-file", action="store_true", help="one JSON file of counts per batch"
    )
    parser.add_argument(
        "--count-seconds",
        type=int,
        help=f"length of a counted interval; default: {INTERVAL_SECONDS}",
    )
    _add_stream_args(parser)


def stream_feeds(spark: SparkSession, options: Namespace) -> None:
    """Clean, merge and deduplicate both feeds as their files arrive."""
    lines = streams.read_feed_stream(
        spark, options.feed1, options.feed2, files_per_batch=options.files_per_batch
    )
    _run_stream_job(
        insurance.FeedCleanMerge(Location(spark, options.output), options.table),
        lines,
        options,
    )


def _add_stream_feeds_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed1", required=True, help="folder in which the text files of feed 1 arrive"
    )
    parser.add_argument(
        "--feed2", required=True, help="folder in which the text files of feed 2 arrive"
    )
    _add_stream_args(parser)


def stream_leaders(spark: SparkSession, options: Namespace) -> None:
    """Update the top state and profession groups per protocol as records are loaded."""
    records = read_table_stream(
        Location(spark, options.records), schemas.FEED_RECORD, options.files_per_batch
    )
    master_lines = files.MASTER.read(spark, options.master)
    _run_stream_job(
        insurance.ProfessionLeaders(
            Location(spark, options.output), master_lines, table=options.table
        ),
        records,
        options,
    )


def _add_stream_leaders_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--records",
        required=True,
        help="Parquet table of typed records; every new file in it counts",
    )
    parser.add_argument(
        "--master",
        required=True,
        help="customers and states: a text file or a Parquet table of lines",
    )
    _add_stream_args(parser)


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the outputs and the progress"
    )
    parser.add_argument("--table", help="catalog name for the job's table")
    parser.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL_SECONDS,
        help="seconds between two batches",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop after all that the source holds now"
    )
    parser.add_argument(
        "--show", type=int, help="how many rows of the result to print after --drain"
    )


def _run_stream_job(job: StreamJob, stream: DataFrame, options: Namespace) -> None:
    if options.show and not options.drain:
        raise InputError("--show needs --drain; --preview prints while a stream runs")
    if options.drain:
        job.drain(stream)
        if options.show:
            job.result().show(options.show)
    else:
        job.start(stream, options.interval).awaitTermination()


def _build_chat_job(spark: SparkSession, options: Namespace) -> StreamJob:
    output = Location(spark, options.output)
    interval_seconds = options.count_seconds or INTERVAL_SECONDS
    match options.job:
        case "archive":
            return topic.ConversationArchive(output)
        case "activity":
            return customers.CustomerActivity(output)
        case "landing":
            return topic.TopicLanding(output, options.table)
        case "intents":
            return topic.IntentScoring(
                output,
                Location(spark, _require_option(options, "model")),
                options.table,
            )
    read_stopwords = partial(
        files.STOPWORDS.read, spark, _require_option(options, "stopwords")
    )
    match options.job:
        case "running-counts":
            return keywords.RunningKeywordCounts(output, read_stopwords())
        case "interval-counts":
            return keywords.IntervalKeywordCounts(
                output, read_stopwords, interval_seconds
            )
        case "edited-counts":
            read_edits = partial(
                files.read_table,
                spark,
                _require_option(options, "edits"),
                schemas.STOPWORD_EDIT,
            )
            return keywords.DynamicStopwordCounts(
                output, read_stopwords, read_edits, interval_seconds
            )
        case "heavy-keywords":
            return keywords.KeywordHeavyHitters(output, read_stopwords)
        case "sessions":
            return customers.ChatSessions(output, read_stopwords)
        case "trending":
            return topic.TrendingKeywords(output, read_stopwords)
    job_class = (
        keywords.MonitoredKeywordStream
        if options.job == "monitor"
        else keywords.KeywordStream
    )
    return job_class(
        output, read_stopwords, options.table, options.preview, options.single_file
    )


def _read_chat_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.topics or options.topic_table:
        records = _read_topic_stream(spark, options)
        return records if options.job in TOPIC_JOBS else streams.to_chat_lines(records)
    if options.job in TOPIC_JOBS:
        raise InputError(f"{options.job} needs --topics or --topic-table")
    if options.socket:
        return streams.read_chat_socket_stream(spark, *options.socket)
    if options.folder:
        return streams.read_chat_file_stream(
            spark, options.folder, options.files_per_batch
        )
    return read_table_stream(
        Location(spark, options.lines_table), schemas.CHAT_LINE, options.files_per_batch
    )


def _read_topic_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.topic_table:
        return read_table_stream(
            Location(spark, options.topic_table),
            schemas.TOPIC_RECORD,
            options.files_per_batch,
        )
    if options.job in TOPIC_JOBS and len(options.topics) > 1:
        raise InputError(
            f"{options.job} tells records apart by partition and offset, so it takes one topic"
        )
    kafka_options = {"kafka.group.id": options.group_id} if options.group_id else {}
    return streams.chat_topic(
        spark,
        _require_option(options, "brokers"),
        options.topics,
        options.start_at,
        kafka_options,
    )


def _require_option(options: Namespace, name: str) -> str:
    if (value := getattr(options, name)) is None:
        raise InputError(f"--{name} is missing")
    return value


def _parse_address(text: str) -> tuple[str, int]:
    host, port = text.rsplit(":", 1)
    return host, int(port)


COMMANDS = {
    "stream-chats": (_add_stream_chats_args, stream_chats),
    "stream-feeds": (_add_stream_feeds_args, stream_feeds),
    "stream-leaders": (_add_stream_leaders_args, stream_leaders),
}
