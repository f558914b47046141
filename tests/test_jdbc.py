"""JDBC helpers against an in-memory Derby database inside the test's own JVM."""

import uuid

from clickstream.operators import insert_if_absent, upsert_add
from clickstream.sources.jdbc import read_jdbc_query, write_jdbc

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_counters_and_set_round_trip(spark):
    url = f"jdbc:derby:memory:clicks{uuid.uuid4().hex[:8]};create=true"
    stored = spark.createDataFrame([("2024-01-01", "u1", "a", 19), ("2024-01-01", "u2", "a", 5)],
                                   "dt string, userid string, adid string, n bigint")
    write_jdbc(stored, url, "user_ad_count", mode="overwrite", properties={
        **DRIVER, "createTableColumnTypes": "dt VARCHAR(10), userid VARCHAR(64), adid VARCHAR(64)"})
    # Spark creates quoted lower-case column names, so the queries select all columns.
    back = read_jdbc_query(spark, url, "SELECT * FROM user_ad_count", DRIVER)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in stored.collect())

    delta = spark.createDataFrame([("2024-01-01", "u1", "a", 3), ("2024-01-02", "u3", "b", 1)],
                                  "dt string, userid string, adid string, n bigint")
    # The merged table is materialised before it replaces anything it was read from.
    merged = upsert_add(back, delta, ["dt", "userid", "adid"]).checkpoint()
    write_jdbc(merged, url, "user_ad_count_next", mode="overwrite", properties=DRIVER)
    totals = {(r.userid, r.adid): r.n for r in read_jdbc_query(
        spark, url, "SELECT * FROM user_ad_count_next", DRIVER).collect()}
    assert totals == {("u1", "a"): 22, ("u2", "a"): 5, ("u3", "b"): 1}

    banned = spark.createDataFrame([("u1",)], "userid string")
    write_jdbc(banned, url, "black_list", mode="overwrite", properties=DRIVER)
    listed = read_jdbc_query(spark, url, "SELECT * FROM black_list", DRIVER)
    new = insert_if_absent(listed, spark.createDataFrame([("u1",), ("u2",), ("u2",)], "userid string"), ["userid"])
    write_jdbc(new, url, "black_list", mode="append", properties=DRIVER)
    again = insert_if_absent(read_jdbc_query(spark, url, "SELECT * FROM black_list", DRIVER), new, ["userid"])
    assert again.count() == 0
    assert sorted(r.userid for r in read_jdbc_query(spark, url, "SELECT * FROM black_list", DRIVER).collect()) == ["u1", "u2"]
