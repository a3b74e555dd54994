import re

from tests.llm.samples import odd_documents, odd_texts
from txnflow.llm.quality import RULES, Rule, judge


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    starts = {}
    for i in range(len(words) - 7):
        starts.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for found in starts.values() if len(found) > 1 for i in found for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
        len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def test_measures_match_a_direct_count(spark):
    judged = judge(odd_documents(spark)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    found = {r[0]: tuple(r)[1:] for r in judged.collect()}
    assert found == {i: measures(t) for i, t in enumerate(odd_texts())}


def test_rules_decide_only_where_the_base_rules_pass(spark):
    texts = [f"the {' '.join(f'word{i}' for i in range(40))}", " ".join(f"zq{i}" for i in range(40)), "the end"]
    kept = [r.kept for r in judge(odd_documents(spark, texts)).orderBy("row.doc_id").collect()]
    assert kept == [True, False, False]
    loose = judge(odd_documents(spark, texts), rules=[Rule("any", "n_words", 0, None)])
    assert [r.kept for r in loose.orderBy("row.doc_id").collect()] == [True, True, False]


def test_one_pass_without_user_functions_or_shuffle(spark):
    plan = judge(odd_documents(spark), rules=RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_table(spark):
    assert judge(odd_documents(spark, [])).count() == 0
