"""A Spark session with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Use RocksDB because the streaming deduplication state would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    name: str = "ordinal", config: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session. `config` and `spark-submit` settings take precedence over the defaults."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll([(key, str(value)) for key, value in (config or {}).items()])
    )
    active_conf = SparkContext.getOrCreate(conf).getConf()
    missing_defaults = {
        key: value
        for key, value in DEFAULT_CONFIG.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()
