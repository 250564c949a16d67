"""Long texts reach Python in batches that a small executor can hold."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracelink.llm.near import near_components
from tracelink.llm.repeats import cut_repeats
from tracelink.llm.tables import BATCH_BYTES


@pytest.mark.parametrize("operator", [near_components, cut_repeats])
def test_texts_come_in_small_batches(spark, operator):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    operator(spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string"))
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("text "), 1000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    sizes = [r.size for r in sizes.collect()]
    assert sum(sizes) >= 15_000_000 and max(sizes) < 2 * BATCH_BYTES
