"""Deduplication across micro-batches, with no time limit.

Seen keys are persisted in an index, bucketed by a value the key determines, such as a record's date or an offset range.
A batch reads only its own buckets. Unlike streaming `dropDuplicates`, this needs no watermark or state store,
and it removes duplicates within a batch before the shuffle, so a heavily duplicated key doesn't cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.operators.sizing import check_materialized_size
from feedloom.scratch import materialize
from feedloom.sinks.tables import BUCKET, COMPACTION_INTERVAL, BucketedLog
from feedloom.storage import Location

_OFFSET_BITS_PER_BUCKET = 22


class SeenKeyStore:
    """Stores all keys seen so far. `bucket` must be equal for rows with the same key, and valid in a folder name."""

    def __init__(
        self,
        location: Location,
        key_schema: str,
        bucket: Column,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._log = BucketedLog(location, key_schema, fold_every)
        self._key = StructType.fromDDL(key_schema).names
        self._bucket = bucket

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the keys not seen in earlier batches and return one row for each. Idempotent on batch retries."""
        deduped_df = materialize(
            batch_df.dropDuplicates(self._key).withColumn(BUCKET, self._bucket), "batch"
        )
        seen_df = self._log.look_up(deduped_df, before=batch_id).select(*self._key)
        if (
            batch_keys := check_materialized_size(deduped_df.select(*self._key))
        ).is_small:
            seen_df = seen_df.join(
                batch_keys.join_side(batch_keys.rows), self._key, "left_semi"
            )
        new_keys_df = self._log.append(
            deduped_df.join(seen_df, self._key, "left_anti"), batch_id
        )
        return deduped_df.drop(BUCKET).join(new_keys_df, self._key, "left_semi")


def create_topic_key_store(
    location: Location, fold_every: int = COMPACTION_INTERVAL
) -> SeenKeyStore:
    """Create a key store bucketed by partition and offset range, so a batch reads about one bucket per partition."""
    bucket = F.concat_ws(
        "_", "partition_no", F.shiftright("record_offset", _OFFSET_BITS_PER_BUCKET)
    )
    return SeenKeyStore(
        location, "partition_no int, record_offset bigint", bucket, fold_every
    )
