from pyspark.sql import Row

import corpus_pipeline
from txnflow.llm.byte_bpe import load_encoding, read_ranks

# Made-up documents: a clean one, its copy, a near copy, a short one, one with a benchmark passage.
BODY = "\n".join(" ".join(f"w{i}x{j} the" for j in range(20)) for i in range(12))
LEAK = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
TEXTS = {
    1: BODY,
    2: BODY,
    3: BODY.replace("\n", " "),
    4: "too short",
    5: " ".join(f"q{i} of" for i in range(30)) + " " + LEAK,
    6: " ".join(f"z{i} of" for i in range(30)),
    7: None,
}


def write(spark, folder, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_only_good_single_clean_documents_reach_the_tokens(spark, scratch):
    write(spark, scratch, TEXTS)
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {1, 6}
    assert found[1].ids == load_encoding(read_ranks()).encode_ordinary(BODY)


def test_stages_keep_the_columns_and_take_an_empty_table(spark, scratch):
    write(spark, scratch, {})
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns and out.count() == 0, name
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_near_duplicates_are_told_apart_by_id_and_text(spark, scratch):
    # Made-up texts under repeated and missing ids.
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"}
    rows = [
        (3, texts["b"]), (7, texts["b"].replace(" ", "\n")), (7, texts["a"]), (7, texts["c"]),
        (None, texts["d"]), (None, texts["e"]), (None, texts["e"]), (None, texts["a"]), (9, texts["f"]), (9, texts["f"]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch).collect()
    expected = [(3, "b"), (7, "a"), (7, "c"), (None, "d"), (None, "e"), (9, "f")]
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=texts[name])) for i, name in expected)
