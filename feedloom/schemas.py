"""Explicit input schemas. The library never infers a schema from data."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


FEED_RECORD = _schema(
    issuerid=_INT,
    issuerid2=_INT,
    businessdate=_DATE,
    statecode=_TEXT,
    sourcename=_TEXT,
    networkname=_TEXT,
    networkurl=_TEXT,
    custnum=_TEXT,
    marketcoverage=_TEXT,
    dentalonlyplan=_TEXT,
)
FEED_COLUMNS = tuple(FEED_RECORD.names)

LOADED_RECORD = _schema(
    record_id=_LONG,
    **{field.name: field.dataType for field in FEED_RECORD},
    loaded_at=_TIME
)
FEED_LINE = _schema(line_id=_LONG, file_name=_TEXT, delivered_at=_TIME, raw_line=_TEXT)

MASTER_LINE = _schema(line_id=_LONG, raw_line=_TEXT)
CUSTOMER = _schema(
    custid=_TEXT, firstname=_TEXT, lastname=_TEXT, age=_INT, profession=_TEXT
)
STATE = _schema(statecode=_TEXT, statedesc=_TEXT)

CHAT_LINE = _schema(line_id=_LONG, received_at=_TIME, raw_line=_TEXT)
TOPIC_RECORD = _schema(
    record_offset=_LONG,
    partition_no=_INT,
    created_at=_TIME,
    record_key=_TEXT,
    record_value=_TEXT,
)
CHAT_INTENT = _schema(line_id=_LONG, intent=_TEXT)
STOPWORD = _schema(stopword=_TEXT)
STOPWORD_EDIT = _schema(edit_id=_LONG, edited_at=_TIME, stopword=_TEXT).add(
    "listed", "boolean"
)
