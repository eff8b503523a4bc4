import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from telcoflow.llm.packing import pack, pack_documents, tokenise
from tests.llm.corpus import documents, mixed_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_whole_text_encoding(spark):
    texts = mixed_texts() + ["It's <|endoftext|> x<|endoftext|>y", "é Σας ﬁ q"]
    tokenizer = Tokenizer.from_file(FILE)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    found = {}
    for r in tokenise(documents(spark, texts), FILE, 100).orderBy("doc_id", "piece").collect():
        ids = found.setdefault(r.doc_id, [])
        assert (r.start, r.length) == (len(ids), len(r.ids) // 4) and len(ids) == 100 * r.piece
        ids += np.frombuffer(r.ids, "<u4").tolist()
    assert found == expected
    placed = pack_documents(documents(spark, texts), FILE, 100).where("doc_id = 10").orderBy("piece").first()
    assert placed.ids_crc32 == zlib.crc32(np.array(expected[10][:100], "<u4").tobytes())


def check_layout(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_packing_is_whole_gapless_and_tight(spark):
    rng = random.Random(5)
    lengths = [rng.choice([1, 3, rng.randint(1, 400), rng.randint(300, 1000)]) for _ in range(4000)] + [1000] * 20
    items = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    for task_items in (300, 100_000):
        rows = pack(items, 1000, task_items).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
        assert check_layout(rows, 1000) <= 1.02 * sum(lengths) / 1000


def test_items_that_never_share_a_sequence_end_the_rounds(spark):
    items = spark.range(1000).selectExpr("id AS doc_id", "0 AS piece", "600L AS length")
    assert check_layout(pack(items, 1000, 100).collect(), 1000) == 1000
    assert pack(items.where("doc_id < 0"), 1000).count() == 0
