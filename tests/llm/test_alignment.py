import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from weekmart.llm.alignment import aligned_texts
from weekmart.llm.queries import aligned_documents, tokenizer_file

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers():
    by_byte = Tokenizer.from_file(tokenizer_file(FILES[0]))
    by_byte.encode_special_tokens = True
    return by_byte, SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))


def tokens(text, tokenizers):
    """Each side's ids with the end of their bytes, by encoding the whole text; none if the bytes differ."""
    by_byte, pieces = tokenizers
    a = by_byte.encode(f" {text}", add_special_tokens=False).ids
    b = pieces.encode(text)
    parts = []
    for ids, of in ((a, lambda i: by_byte.decode([i]).encode()), (b, lambda i: pieces.id_to_piece(i).replace("▁", " ").encode())):
        at, own = 0, []
        for i in ids:
            piece = bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if ids is b and pieces.is_byte(i) else of(i)
            at += len(piece)
            own.append((i, at))
        parts.append(own)
    assert parts[0][-1][1] == parts[1][-1][1] == len(f" {text}".encode())
    return parts


def expected(texts, tokenizers):
    found, counts = [], Counter()
    for text in texts:
        if not text or "▁" in text:
            found.append(((), (), [], []))
            continue
        a, b = tokens(text, tokenizers)
        links = [(i, j) for (i, end), begin in zip(a, [0, *(e for _, e in a)]) for (j, stop), start in zip(b, [0, *(e for _, e in b)]) if max(begin, start) < min(end, stop)]
        counts.update(links)
        groups, begin = [], 0
        for cut in sorted({e for _, e in a} & {e for _, e in b}):
            groups.append("|".join(",".join(str(i) for i, e in side if begin < e <= cut) for side in (a, b)))
            begin = cut
        found.append((a, b, groups, links))
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [(len(a), len(b), len(g), len(k), sum(counts[x] == highest[x[1]] for x in k), sum(counts[x] for x in k), ";".join(g)) for a, b, g, k in found]


def made_up_texts():
    rng = random.Random(1)
    words = ["the", "unhappily", "tokenizers", "  ", "\n", "don't", "<s>", "<|endoftext|>", "x=1;", "(a)", "re-use", "\t\t", "12345", "-"]
    return [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(150)] + [None, "", " ", "  ", "\n", "has ▁ in it", " led", "trails ", "the", "the"]


def test_alignment_equals_whole_texts_aligned_one_by_one(spark, tokenizers):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(5)
    for run_bytes in (1 << 20, 300):
        rows = aligned_texts(docs, *map(tokenizer_file, FILES), run_bytes=run_bytes).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in rows] == expected(texts, tokenizers)


def test_query_columns(spark, tmp_path):
    spark.createDataFrame([(1, "to be or not"), (None, "to be or not"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = aligned_documents(spark, str(tmp_path))
    texts = aligned_texts(spark.read.parquet(f"{tmp_path}/documents.parquet"), *map(tokenizer_file, FILES)).collect()
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    digests = {(r.doc_id, hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "") for r in texts}
    assert {(r.doc_id, r.groups_sha256) for r in rows.collect()} == digests
    # Four words, each one token of either side, in two documents.
    assert {r.count_sum for r in texts} == {0, 8}


def test_long_text(spark):
    row = aligned_texts(spark.createDataFrame([(1, " ".join(["the"] * 50_000))], "doc_id long, text string"), *map(tokenizer_file, FILES)).first()
    assert tuple(row)[1:7] == (50_000,) * 5 + (50_000**2,)
    assert len(set(row.groups.split(";"))) == 1


def test_empty_table(spark):
    assert aligned_texts(spark.createDataFrame([], "doc_id long, text string"), *map(tokenizer_file, FILES)).count() == 0
