import pyarrow as pa
from pyspark.sql import functions as F

from adtally.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, map_texts
from adtally.session import overridden

TEXT_BYTES = 100_000


def max_batch_bytes(spark):
    texts = spark.range(200, numPartitions=1).selectExpr(
        f"rpad(id, {TEXT_BYTES}, 'x') AS text"
    )
    batch_row_count = map_texts(
        lambda chunk: pa.array([len(chunk)] * len(chunk)), "LONG", 1 << 30
    )
    return (
        texts.select(batch_row_count.alias("rows")).agg(F.max("rows")).head()[0]
        * TEXT_BYTES
    )


def test_limits_udf_batch_bytes_for_long_texts(spark):
    assert max_batch_bytes(spark) <= BATCH_BYTES + TEXT_BYTES


def test_respects_session_batch_bytes_setting(spark):
    with overridden(spark, {BATCH_BYTES_SETTING: 2 * BATCH_BYTES}):
        assert (
            BATCH_BYTES + TEXT_BYTES
            < max_batch_bytes(spark)
            <= 2 * BATCH_BYTES + TEXT_BYTES
        )
