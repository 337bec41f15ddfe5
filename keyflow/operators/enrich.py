"""Address lookup: one address per person id, joined onto events.

The dimension is reduced to one row per id first (a grouped aggregate, so
repeated rows and several addresses per id collapse map-side). The lookup is
a left join on id: adaptive execution turns it into a broadcast join when the
reduced dimension measures small at run time and keeps a sort-merge join
(splitting hot ids) when it does not, so no unchecked side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions import messages


def address_snapshot(addresses: DataFrame) -> DataFrame:
    """``id, address, n_rows``: the smallest non-null address per id.

    Strings compare by UTF-8 bytes, which is Unicode code-point order; the
    empty string sorts first and addresses are not trimmed. ``address`` is
    null when every row of the id has a null address.
    """
    return addresses.groupBy("id").agg(F.min("address").alias("address"),
                                       F.count(F.lit(1)).alias("n_rows"))


def lookup_address(events: DataFrame, snapshot: DataFrame, key: str = "id") -> DataFrame:
    """Add ``matched`` and ``address``; exactly one output row per event."""
    dim = snapshot.select(F.col("id").alias("_dim_id"), F.col("address").alias("_dim_address"),
                          F.lit(True).alias("_matched"))
    joined = events.join(dim, events[key] == dim["_dim_id"], "left")
    return (joined.withColumn("matched", F.coalesce(F.col("_matched"), F.lit(False)))
            .withColumn("address", F.col("_dim_address"))
            .drop("_dim_id", "_dim_address", "_matched"))


def described_with_address(enriched: DataFrame, key: str = "id", name: str = "name",
                           sex: str = "sex") -> DataFrame:
    """Add the person description with the address appended."""
    return enriched.withColumn(
        "message", F.concat(messages.person_description(key, name, sex),
                            messages.address_suffix("matched", "address")))
