import pyarrow as pa
from pyspark.sql import functions as F

from terrace.llm.cluster import BATCH_BYTES_SETTING, configure_executors
from terrace.llm.words import SLICE_BYTES, iter_text_slices

TEXT_BYTES = 100_000


def test_slice_ends_with_text_that_reaches_byte_limit():
    texts = pa.array(["ab", None, "cd", "e", "a long one", "", "f"])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 4)
    ] == [
        ["ab", None, "cd"],
        ["e", "a long one"],
        ["", "f"],
    ]


def test_each_arrow_batch_contains_one_slice(spark):
    session = spark.newSession()
    configure_executors(session)

    @F.arrow_udf("long")
    def count_batch_slices(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(list(iter_text_slices(texts))), len(texts))

    df = session.range(0, 3 * SLICE_BYTES // TEXT_BYTES, numPartitions=1)
    text = F.lpad(F.col("id").cast("string"), TEXT_BYTES, "x")
    assert {count for count, in df.select(count_batch_slices(text)).collect()} == {1}


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "123456")
    configure_executors(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "123456"
