import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sprig.llm.pieces import PieceEncoder, encode_documents, piece_digest


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


def by_text(encoder, texts):
    ids, sizes = encoder.encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


# Made-up strings of repeated signs, white space, rare letters and markers.
ODD = ["", " ", "  a  b\n\nC ﬁ ①\x00x ▁y 中文日本語 ", " " * 37 + "x" + " " * 5, "a" * 1001, "=-" * 300 + "=" * 77, "　a b\t", "é🎉🎉é", "<0x0A><s></s><unk>"]


def test_ids_are_the_librarys_own(encoder):
    draw = random.Random(5)
    texts = ODD + ["".join(draw.choices("etaonrs  =.\n中", k=draw.randrange(90))) for _ in range(4000)]
    assert by_text(encoder, texts) == encoder.model.encode(texts)
    assert by_text(encoder, texts[::-1]) == encoder.model.encode(texts[::-1])


@given(st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1))
def test_any_text(encoder, texts):
    assert by_text(encoder, texts) == encoder.model.encode(texts)


def test_very_long_words(encoder):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=300_000)), "ha" * 150_000, " " * 100_000]
    assert by_text(encoder, texts) == encoder.model.encode(texts)


def test_odd_rows(spark, model):
    rows = [(1, "rain falls", 9), (1, "rain falls", 9), (None, "no id", 9), (2, None, 9), (3, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted((r.doc_id or 0, r.decoded, r.ids) for r in encode_documents(docs, model).collect())
    ids = SentencePieceProcessor(model_file=model).encode
    assert got == sorted((key or 0, text or "", ids(text or "")) for key, text, _ in rows)
    assert encode_documents(docs.limit(0), model).count() == 0


def test_digest_of_the_documents(spark, data_dir, model):
    library = SentencePieceProcessor(model_file=model)
    rows = {r.doc_id: r for r in piece_digest(spark, f"{data_dir}/sf0.001").collect()}
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    assert len(docs) == len(rows)
    for d in docs:
        ids = library.encode(d.text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert tuple(rows[d.doc_id]) == (d.doc_id, len(ids), *digests)
