"""Header times to UTC timestamps and text, whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from satlake.functions.times import day_text, iso_text, seconds_to_timestamp

# (epoch seconds, UTC text, text with the time of day counted twice)
CASES = [
    (1231006505, "2009-01-03T18:15:05", "2009-01-04T12:30:10"),
    (1230984000, "2009-01-03T12:00:00", "2009-01-04T00:00:00"),
    (1231027200, "2009-01-04T00:00:00", "2009-01-04T00:00:00"),
    (1236479400, "2009-03-08T02:30:00", "2009-03-08T05:00:00"),
    (4294967295, "2106-02-07T06:28:15", "2106-02-07T12:56:30"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_ignore_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in CASES], "t long")
        rows = df.select(iso_text(seconds_to_timestamp("t")).alias("a"),
                         iso_text(seconds_to_timestamp("t", "doubled")).alias("b"),
                         day_text(seconds_to_timestamp("t")).alias("d"),
                         F.col("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(r.a, r.b) for r in rows] == [(a, b) for _, a, b in CASES]
    assert rows[0].d == "03-01-2009"
