"""Tests that texts reach Python workers unsplit in small Arrow batches, unless the user sets another batch size."""

import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.memory import BATCH_BYTES, BATCH_BYTES_SETTING, use_small_batches
from tests.support import collect_tuples


def batch_sizes(spark, n_texts: int, text_bytes: int) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    session = spark.newSession()
    use_small_batches(session)
    texts = session.range(n_texts, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {text_bytes}) AS text"
    )
    return [
        size
        for (size,) in collect_tuples(texts.mapInArrow(measure_batches, "size bigint"))
    ]


def test_batch_exceeds_byte_limit_by_at_most_one_text(spark):
    sizes = batch_sizes(spark, 100, 100_000)
    assert sum(sizes) == 10_000_000 and max(sizes) <= BATCH_BYTES + 100_000


def test_text_larger_than_batch_limit_is_not_split(spark):
    assert batch_sizes(spark, 2, 3 * BATCH_BYTES) == [3 * BATCH_BYTES] * 2


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
