from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.line_dedup import drop_repeated_lines


def expected(texts):
    seen, kept = set(), {}
    for i, text in enumerate(texts):
        lines, gone = [] if text is None else text.split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if not "".join(window).strip(" \t\n\x0b\x0c\r"):
                continue
            if window in seen:
                gone |= {k, k + 1, k + 2}
            seen.add(window)
        left = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
        kept[i] = (len(lines), len(gone), left)
    return kept


def result(docs):
    return {r[0]: tuple(r)[1:] for r in drop_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "kept_text").collect()}


def test_later_occurrences_go(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\nc\nd\nb\nc\nd\ny", "a\nb\nc\nd\ne", "b\nc", "p\nq\nr\np\nq\nr\np\nq"]
    assert result(odd_documents(spark, texts)) == expected(texts)
    assert result(odd_documents(spark, texts))[1] == (8, 6, "x\ny")


def test_odd_texts(spark):
    texts = odd_texts()
    texts += texts[::-3]
    assert result(odd_documents(spark, texts)) == expected(texts)


def test_rows_given_twice_stay_alike_and_null_ids_come_first(spark):
    docs = spark.createDataFrame([(5, "a\nb\nc"), (5, "a\nb\nc"), (None, "a\nb\nc"), (6, "k\nl\nm"), (6, "k\nl\nm")], "doc_id long, text string")
    rows = sorted((r.row.doc_id or -1, r.kept_text) for r in drop_repeated_lines(docs).collect())
    assert rows == [(-1, "a\nb\nc"), (5, ""), (5, ""), (6, "k\nl\nm"), (6, "k\nl\nm")]


def test_empty_table(spark):
    assert result(odd_documents(spark, [])) == {}
