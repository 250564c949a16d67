"""Fill-in-middle against a version that works on one text at a time, and the round trip."""

import hashlib
import re

import pytest

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm import infill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def one_text(doc_id, text, seed=42, rate=50, spm_rate=80):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, n, "plain", None, None, text
    if h[3] % 100 < spm_rate:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("group_bytes", [1, 700, 4_000_000])
def test_equals_one_text_at_a_time(spark, group_bytes):
    rows = odd_rows() + [(i, t) for i, t in enumerate(["<P> a", "a <", "P> b", "<", "M>", "x<S>", "<<M", " \t\r\n", " é \x1f", "a"] * 9, 100)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOC + ", output string, h0 int")
    made = infill.fill_in_middle(docs, rate=90, group_bytes=group_bytes)
    got = infill.restored(made, group_bytes).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((one_text(*r, rate=90) for r in rows), key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(((i, t or "") for i, t in rows), key=str)


def test_empty_table(spark):
    assert infill.restored(infill.fill_in_middle(spark.createDataFrame([], DOC))).count() == 0
