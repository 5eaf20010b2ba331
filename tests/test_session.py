"""What the library sets in a session before it sends rows to Python."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.session import ship_package

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_travel_in_small_batches_and_whole(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)]})

    session = spark.newSession()
    ship_package(session)
    long_one = F.when(F.col("id") == 7, F.repeat(F.lit("y"), 20 << 20)).otherwise(F.repeat(F.lit("x"), 10_000))
    texts = session.range(0, 4000, 1, 1).select(long_one.alias("text"))
    rows = [r["rows"] for r in texts.mapInArrow(sizes, "rows long").collect()]
    assert sum(rows) == 4000 and max(rows) < 1000


def test_a_limit_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(LIMIT, "12345")
    ship_package(session)
    assert session.conf.get(LIMIT) == "12345"
