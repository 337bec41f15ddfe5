"""Jobs over login events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import counts
from keyflow.sources.tables import read_logins

ALERT_THRESHOLD = 3


def login_alerts_from(logins: DataFrame, seq: str = "login_id",
                      threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Each account's records after the ``threshold``-th, with the violation message."""
    counted = counts.arrival_running_counts(logins.select(seq, "state", "received_at"), "state", [seq])
    return counts.threshold_alerts(counted, "state", threshold).select(seq, "state", "n", "message")


def login_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation alert for every account's 4th and later login record."""
    return login_alerts_from(read_logins(spark, data_dir))


def login_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with more than three login records, with their totals."""
    return counts.offenders(read_logins(spark, data_dir).select("state"), "state", ALERT_THRESHOLD)


def login_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per account and channel, with the first and last login time.

    Repeated rows count, as they do for the alerts that this explains.
    """
    return read_logins(spark, data_dir).groupBy("state", "name").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first_login"), F.max("received_at").alias("last_login"))
