"""Jobs over person events and the address dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions import messages
from keyflow.functions.times import epoch_ms
from keyflow.operators import enrich, reports, routing, timers
from keyflow.operators.intervals import since_first, since_previous
from keyflow.operators.sequence import DEFAULT_BUCKET_MS, DEFAULT_MAX_BUCKET_ROWS, next_match, previous_value, with_buckets
from keyflow.session import use_utc
from keyflow.sources.tables import read_addresses, read_people

ALERT_DELAY_MS = 5_000


def person_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person event as ``id:..名字:..性别:..``."""
    return reports.person_descriptions(read_people(spark, data_dir))


def route_people_from(people: DataFrame) -> DataFrame:
    return people.select("event_id", "id", "name", "sex", routing.route_by_sex("sex").alias("route"))


def route_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person event routed to main, fu or suTag by exact sex value."""
    return route_people_from(read_people(spark, data_dir))


def route_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person descriptions labelled with their route."""
    people = read_people(spark, data_dir)
    return people.select("event_id", routing.route_by_sex("sex").alias("route"),
                         messages.person_description("id", "name", "sex").alias("message"))


def address_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One address per person id, as the lookup uses it."""
    return enrich.address_snapshot(read_addresses(spark, data_dir))


def address_lookup_from(people: DataFrame, addresses: DataFrame, id_col: str = "event_id") -> DataFrame:
    enriched = enrich.lookup_address(people, enrich.address_snapshot(addresses))
    return enrich.described_with_address(enriched).select(id_col, "id", "matched", "address", "message")


def address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person event with one address and the description with the address appended."""
    return address_lookup_from(read_people(spark, data_dir), read_addresses(spark, data_dir))


def _timed(people: DataFrame) -> DataFrame:
    return people.withColumn("t", epoch_ms("received_at"))


def elapsed_since_first_from(people: DataFrame, seq: str = "event_id") -> DataFrame:
    later = since_first(_timed(people), "name", "t", ["received_at", seq], name="first_ms")
    return later.select(seq, "name", (F.col("t") - F.col("first_ms")).alias("elapsed_ms"),
                        messages.elapsed_label(messages.ELAPSED_BEFORE, "first_ms").alias("before"),
                        messages.elapsed_label(messages.ELAPSED_AFTER, "t").alias("after"))


def elapsed_since_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event after a name's first, ms since that name's first event."""
    use_utc(spark)
    return elapsed_since_first_from(read_people(spark, data_dir).select("event_id", "name", "received_at"))


def elapsed_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event after a name's first, ms since that name's previous event."""
    use_utc(spark)
    people = _timed(read_people(spark, data_dir).select("event_id", "name", "received_at"))
    later = since_previous(people, "name", "t", [F.col("received_at"), F.col("event_id")],
                           name="prev_ms", lead=F.unix_micros("received_at"), lead_per_ms=1000)
    return later.select("event_id", "name", (F.col("t") - F.col("prev_ms")).alias("elapsed_ms"),
                        messages.elapsed_label(messages.ELAPSED_BEFORE, "prev_ms").alias("before"),
                        messages.elapsed_label(messages.ELAPSED_AFTER, "t").alias("after"))


def cancellable_alerts_from(people: DataFrame, seq: str = "event_id",
                            delay_ms: int = ALERT_DELAY_MS) -> DataFrame:
    """``id, fire_ms`` of the cancellable alert ('man' arms, 'women' cancels)."""
    acting = _timed(people).withColumn("_action", timers.action_column("sex"))
    return timers.cancellable_alerts(acting, "id", "t", seq, "_action", delay_ms)


def cancellable_timer_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing of the per-person cancellable 5 s alert."""
    use_utc(spark)
    alerts = cancellable_alerts_from(read_people(spark, data_dir).select("event_id", "id", "sex", "received_at"))
    return timers.with_alert_message(alerts, "id").select("id", "fire_ms", "message")


def cancellable_alert_with_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellable alerts enriched with the person's address."""
    use_utc(spark)
    alerts = cancellable_alerts_from(read_people(spark, data_dir).select("event_id", "id", "sex", "received_at"))
    snapshot = enrich.address_snapshot(read_addresses(spark, data_dir))
    enriched = enrich.lookup_address(alerts, snapshot)
    return enriched.select(
        "id", "fire_ms", "matched", "address",
        F.concat(messages.timer_alert("fire_ms", "id"),
                 messages.address_suffix("matched", "address")).alias("message"))


def person_history_from(people: DataFrame, max_rows: int = DEFAULT_MAX_BUCKET_ROWS) -> DataFrame:
    events = people.select("event_id", "id", "name", "sex", "received_at").distinct().withColumn("record", F.struct("name", "sex"))
    bucketed = with_buckets(events, ["id"], F.unix_micros("received_at"), DEFAULT_BUCKET_MS * 1000, max_rows)
    order = ["received_at", "event_id"]
    beside = previous_value(bucketed, ["id"], order, "_bucket", "record", "before", monotone=False)
    changed = ~F.col("record").eqNullSafe(F.col("before"))
    versions = next_match(beside, ["id"], order, "_bucket", changed, "following").groupBy("id", "following").agg(
        F.min(F.struct(*order, "name", "sex")).alias("first"), F.count(F.lit(1)).alias("n_events"))
    return versions.select("id", F.col("first.event_id").alias("first_event_id"), "first.name", "first.sex",
                           F.col("first.received_at").alias("valid_from"), F.col("following.received_at").alias("valid_to"), "n_events")


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's records in turn with the time they were valid, to look up any past moment."""
    return person_history_from(read_people(spark, data_dir))
