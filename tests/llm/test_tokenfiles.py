import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sprig.llm.tokenfiles import Encoder, pack, read_token_files, token_file_index, unpack, write_token_files
from sprig.session import work_path


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_packed_values_come_back(values):
    assert unpack(*pack(np.array(values, np.uint32)), len(values)).tolist() == values


ODD = ["", "  ", "The the THE. the,", "a\x1cb", "don't stop...", "x<|endoftext|>y <|ENDOFTEXT|>", "éte Å ΣΑΣ İx", "12a b3!!", "é,è. ,", "w." * 50, "tab\tnew\nline end"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_the_tokenizers_own(name):
    encoder = Encoder(tokenizer_file(name))
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in ODD]
    assert encoder(ODD) == want and encoder(ODD) == want


def test_files_come_back(spark):
    rows = [(i * 3, f"document {i} " * (i % 50), "x") for i in range(500)] + [(None, "no id", "x"), (6, None, "x"), (6, "twice", "x"), (9, "\x00 0", "x")]
    path = work_path(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(7), tokenizer_file("word_bpe_49k.json"), path, 1)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    encoder, start = Encoder(tokenizer_file("word_bpe_49k.json")), 0
    for r, (i, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or "")), strict=True):
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_index_of_the_documents(spark, data_dir):
    rows = {r.doc_id: r for r in token_file_index(spark, f"{data_dir}/sf0.001").collect()}
    encoder, start = Encoder(tokenizer_file("word_bpe_49k.json")), 0
    for d in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*encoder.tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(rows[d.doc_id]) == (d.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark):
    path = work_path(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("word_bpe_49k.json"), path, 1)
    assert read_token_files(spark, path).count() == 0
