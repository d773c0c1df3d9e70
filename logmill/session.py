"""Spark session and configuration helpers. Any session works; :func:`build_session` applies recommended defaults."""

import re
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on AQE runtime statistics to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Logs compress more than 10x, so much smaller inputs than usual justify a separate task.
    OPEN_COST_KEY: "512k",
    # Capturing the Python call site of every column expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "logmill",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` and any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Spark lists files with one task per directory. In local mode, task startup takes far longer than the listing.
    if is_local(spark) and spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Return a new session with ``conf`` applied over the current configuration, or ``spark`` if ``conf`` is empty."""
    if not conf:
        return spark
    new_session = spark.newSession()
    runtime_overrides = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in {**runtime_overrides, **conf}.items():
        new_session.conf.set(key, value)
    return new_session


def get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the config entries whose keys start with ``prefix``, with the prefix stripped."""
    # This runs on every read, and spark.conf.getAll would make two JVM calls per config entry.
    keys = (
        getattr(spark._jvm, "java.lang.String")
        .join("\n", spark.conf._jconf.getAllAsJava().keySet())
        .split("\n")
    )
    return {
        key.removeprefix(prefix): spark.conf.get(key)
        for key in keys
        if key.startswith(prefix)
    }


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a config value with an optional size unit, such as ``128m``, into a number of bytes."""
    amount, unit = re.fullmatch(
        r"\s*(\d+)([kmgtp]?)b?\s*", spark.conf.get(key).lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so executors do not need this package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
