"""Token counts and packing against the tokenizer libraries on whole texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import DOC, odd_rows
from tracelink.llm.packing import ChunkTokenizer, pack_documents
from tracelink.llm.piece_counts import count_tokens
from tracelink.llm.tables import file_bytes

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SPECIAL = [(900, "x <|endoftext|> y<s> </s>"), (901, "▁a ▁ b"), (902, "  lead"), (903, "trail  "), (904, "a\n\nb  \n c")]


def test_counts_equal_the_encoder(spark):
    from sentencepiece import SentencePieceProcessor

    model = file_bytes(None, "piece_bpe_32k.model")
    encoder = SentencePieceProcessor(model_proto=model)
    rows = odd_rows() + SPECIAL
    want = []
    for doc_id, text in rows:
        n = len(encoder.encode(text or ""))
        want.append((doc_id, len((text or "").encode()), n, n > 100))
    got = count_tokens(spark.createDataFrame(rows, DOC), model, limit=100).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    definition = file_bytes(None, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition.decode())
    rows = [(i, t) for i, (_, t) in enumerate(odd_rows() + SPECIAL)]
    pieces = pack_documents(spark.createDataFrame(rows, DOC), definition, size=256, windows=3, keep_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == want
        assert {p.doc_tokens for p in own} == {len(want)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = 0
        for p in own:
            assert p.offset == total
            total += p.length
        assert total <= 256 and total & (total - 1) == 0


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOC)
    assert count_tokens(empty, file_bytes(None, "piece_bpe_32k.model")).count() == 0
    assert pack_documents(empty, file_bytes(None, "word_bpe_49k.json")).count() == 0


def test_size_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(spark.createDataFrame([], DOC), b"", size=1000)


def test_every_letter_before_a_mark():
    """Each letter of Unicode, followed by a punctuation mark, gets the ids that the library gives."""
    encoder = ChunkTokenizer(file_bytes(None, "word_bpe_49k.json"))
    letters = [chr(i) for i in range(0x110000) if chr(i).isalpha()]
    for mark in ".,;:!?":
        texts = [f"a{c}{mark}" for c in letters] + [c + mark for c in letters]
        want = [encoder.pack(e.ids) for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for i in range(0, len(texts), 1000):
            assert encoder.encode(" ".join(texts[i : i + 1000])) == b"".join(want[i : i + 1000]), (mark, i)
