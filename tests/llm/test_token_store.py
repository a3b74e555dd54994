import numpy as np
from tokenizers import Tokenizer

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.token_store import read_document, read_tokenizer, read_tokens, write_tokens


def test_round_trip(spark, scratch):
    texts = [*odd_texts(), "<|endoftext|> inside<|startoftext|>text", "é ́x ΑΣ ΑΣ. ß q", "\tDon't  STOP\n'll", "Ά\u0345 İ\u0301 İ\u0327x."] * 8
    write_tokens(odd_documents(spark, texts), f"{scratch}/store", definition := read_tokenizer())
    rows = sorted(read_tokens(spark, f"{scratch}/store").collect(), key=lambda r: r.doc_id)
    tokenizer, start = Tokenizer.from_str(definition), 0
    assert len(rows) == len(texts)
    for i, (row, text) in enumerate(zip(rows, texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        start += len(ids)
    assert [x.tolist() for x in read_document(spark, f"{scratch}/store", 3)] == [np.frombuffer(bytes(rows[3].ids), "<u4").tolist()]
    assert read_document(spark, f"{scratch}/store", len(texts)) == []


def test_null_and_repeated_ids(spark, scratch):
    docs = spark.createDataFrame([(4, "b"), (None, "a"), (4, "b"), (4, None)], "doc_id long, text string")
    write_tokens(docs, f"{scratch}/store", read_tokenizer())
    rows = sorted((r.start, r.doc_id, r.n_tokens) for r in read_tokens(spark, f"{scratch}/store").collect())
    assert [r[:2] for r in rows][0] == (0, None) and [r[1] for r in rows] == [None, 4, 4, 4]
    assert sorted(r[2] for r in rows) == [1, 2, 2, 2]


def test_empty_table(spark, scratch):
    write_tokens(odd_documents(spark, []), f"{scratch}/store", read_tokenizer())
    assert read_tokens(spark, f"{scratch}/store").count() == 0
