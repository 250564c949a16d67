"""Exact duplicates against grouping the texts themselves."""

import hashlib
from collections import defaultdict

import pytest

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm.exact import exact_duplicates


@pytest.mark.parametrize("block_bytes", [7, 4096])
def test_groups_equal_texts(spark, block_bytes):
    rows = [(i, t[:300] if t and block_bytes == 7 else t) for i, t in odd_rows()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    want = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        want.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    docs = spark.createDataFrame(rows, DOC)
    assert sorted(map(tuple, exact_duplicates(docs, block_bytes).collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], DOC)).count() == 0
