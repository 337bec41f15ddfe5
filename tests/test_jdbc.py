"""Reading the address dimension over JDBC from an in-process Derby database (no server)."""

import uuid

from keyflow.operators import enrich
from keyflow.sources.jdbc import read_addresses_jdbc

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_jdbc_scan_feeds_the_snapshot(spark):
    url = f"jdbc:derby:memory:addr{uuid.uuid4().hex[:8]};create=true"
    rows = [(1, "West"), (1, "East"), (2, None), (5, "北京 "), (9, "")]
    # Upper-case column names are Derby's unquoted identifiers.
    spark.createDataFrame(rows, "ID long, ADDRESS string").write.jdbc(url, "STUDENT3", properties=DRIVER)
    dim = read_addresses_jdbc(spark, url, "STUDENT3", DRIVER, num_partitions=3, column="ID")
    assert dim.rdd.getNumPartitions() == 3
    snap = {r.id: (r.address, r.n_rows) for r in enrich.address_snapshot(dim).collect()}
    assert snap == {1: ("East", 2), 2: (None, 1), 5: ("北京 ", 1), 9: ("", 1)}
