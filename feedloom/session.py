"""SparkSession setup with defaults tuned for the jobs. The jobs also work with any other session."""

import tempfile
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "feedloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit configuration take precedence over `DEFAULTS`.

    The Spark UI is disabled unless enabled in `settings`.
    """
    overrides = {"spark.ui.enabled": "false", **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=overrides).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if key not in overrides and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a session on one machine may do without that setting."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_checkpoint_folder()


@cache
def _get_local_checkpoint_folder() -> str:
    return tempfile.mkdtemp(prefix="feedloom-")
