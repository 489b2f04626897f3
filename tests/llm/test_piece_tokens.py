"""Piece tokens against the sentencepiece library, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from tessera.llm.piece_tokens import PieceTokenizer, document_piece_tokens, piece_ids, piece_text

ODD = ["", " ", "   ", "\n", "a\tb", "▁x", "▁▁ x", "x  ", " " * 1000 + "x", " " * 33, " " * 31 + "中", "a" * 3000, "ab" * 2000,
       "=" * 999, "ess" * 100, "....x...", "bananananana mississippi", "\x00", "😀😀 ﬁ①２", "a\r\n\r\n   b", "<s>hi</s><unk>", "thequickbrown" * 3000]


@pytest.fixture(scope="module")
def model() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model):
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_file=model)


def _made_up_texts(library) -> list[str]:
    draw = random.Random(7)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    letters = ["".join(draw.choices("abcdestinoing  ,.\n", k=draw.randrange(400))) for _ in range(300)]
    spaced = ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(500)]
    unspaced = ["".join(p.strip() for p in draw.choices(pieces, k=draw.randrange(200))) for _ in range(200)]
    return ODD + letters + spaced + unspaced


def test_ids_and_texts_equal_the_library(model, library):
    texts, tokenizer = _made_up_texts(library), PieceTokenizer(model)
    ids, counts = tokenizer.encode(texts)
    found, at = [], 0
    for count in counts.tolist():
        found.append(ids[at:at + count].tolist())
        at += count
    assert found == [library.encode(t) for t in texts]
    assert [t.decode() for t in tokenizer.decode(ids, counts)] == [library.decode(i) for i in found]


def test_no_texts_and_only_empty_ones(model):
    tokenizer = PieceTokenizer(model)
    for texts in ([], ["", ""]):
        ids, counts = tokenizer.encode(texts)
        assert len(ids) == 0 and counts.tolist() == [0] * len(texts)


def test_columns_with_nulls_repeats_and_no_rows(spark, model, library):
    rows = [(1, "Hello  world", "x"), (1, "Hello  world", "x"), (2, None, "y"), (None, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = docs.select("doc_id", "text", "ids", piece_ids("text", model).alias("found")).withColumn("back", piece_text("found", model))
    assert sorted((r.doc_id or 0, r.ids or "", r.found, bytes(r.back).decode()) for r in found.collect()) == sorted(
        (i or 0, own or "", library.encode(text or "") + [2], text or "") for i, text, own in rows)
    assert found.limit(0).count() == 0


def test_a_model_of_another_kind_is_refused(tmp_path):
    (tmp_path / "other.model").write_bytes(b"\x0a\x05\x0a\x03abc\x12\x02\x18\x01\x1a\x00")  # one piece, unigram
    with pytest.raises(ValueError, match="no byte-fallback BPE model"):
        PieceTokenizer(str(tmp_path / "other.model"))


def test_documents_table(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = document_piece_tokens(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id]) + [2]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
