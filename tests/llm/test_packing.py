import os
import random
from collections import defaultdict

import numpy as np
import pytest

from weekmart.llm.packing import in_buckets, pack, piece_lengths

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_piece_lengths():
    assert piece_lengths(0, 8) == []
    assert piece_lengths(29, 8) == [8, 8, 8, 4, 1]
    assert all(sum(piece_lengths(n, 64)) == n for n in range(300))


def test_pieces_give_back_each_documents_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(1)
    words = ["The", "don't", "naïve", "A.b.", "x.́y", "<|ENDoftext|>", "a,́", "re-Do", "it'S", "(É)", "a…", "İstanbul", "ΣΑΣ", "x1234", "é", "́a", "a b", "c d", "<|endoftext|>x", "#!?", "日本語", "\x1cq", "'s", "ﬁ", "´ ́"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" ", "\n", "  ", "\t"]) for _ in range(rng.randrange(400)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "word " * 9000), (None, "no id")]
    pieces = defaultdict(list)
    for r in pack(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, longest=1024).collect():
        pieces[r.doc_id].append(r)
    for doc_id, text in rows:
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.offset == 0 and 4 * r.length == len(r.ids) for r in own)
    ids = [r.sequence_id for own in pieces.values() for r in own]
    assert len(ids) == len(set(ids))


def test_a_batch_of_one_length_reads_its_bucket_alone(spark):
    rows = [(i, "word " * (i % 40)) for i in range(200)]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER)
    bucketed = in_buckets(pieces)
    assert bucketed.schema.simpleString() == pieces.schema.simpleString()
    key = lambda r: (r.doc_id, r.start, r.length, bytes(r.ids))
    assert sorted(map(key, bucketed.collect())) == sorted(map(key, pieces.collect()))
    files = bucketed.where("length = 8").inputFiles()
    assert files and {r.length for r in bucketed.where("length = 8").collect()} == {8}
    assert all("/length=" in name for name in files)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (1, "a b")]])
def test_empty_and_repeated(spark, rows):
    assert len(pack(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER).collect()) == 2 * len(rows)
