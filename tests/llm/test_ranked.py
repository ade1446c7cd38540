import math
from collections import Counter

import pytest

from coverstats.llm import jobs, ranked
from coverstats.session import read_table
from tests.llm.texts import frame, mixed, words


def brute_force(docs, queries, k):
    """Score every document for every query, term by term."""
    counts = {i: Counter(words(t)) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    number, length = len(counts), sum(c.total() for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    found = []
    for item, text in queries:
        scored = []
        for i, own in counts.items():
            m = 100 - 50 + (50 * own.total() * number) // length
            terms = set(words(text)) & set(own)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * ((1000000000 * own[t]) // (1000 * own[t] + 20 * m)) for t in terms)
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(found)


@pytest.mark.parametrize("list_bytes, query_bytes", [(16 << 20, 8 << 20), (400, 50_000)])
def test_ranks_equal_a_plain_search(spark, monkeypatch, list_bytes, query_bytes):
    monkeypatch.setattr(ranked, "LIST_BYTES", list_bytes)
    monkeypatch.setattr(ranked, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked, "_FIRST_READ", 2)
    texts = [*mixed(["one ", "Two ", "two-", "three ", "four ", "é1 ", "ONE.", "rare" + "\n", "漢字 "], 400, 30), "rare " * 3000, "?!", "x" * 100_000]
    queries = [("a", "one two"), ("b", "rare Rare é1"), ("c", None), ("d", "?"), ("e", "unknown"), ("f", "three four one two 漢字"), ("g", "x" * 100_000)]
    docs = frame(spark, texts).selectExpr("*", "1 as rank", "'s' as Score")
    found = ranked.search(docs, spark.createDataFrame(queries, "item_id string, text string"), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == brute_force(enumerate(texts), queries, 7)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "b")], "doc_id long, text string")
    queries = spark.createDataFrame([(None, "a"), (None, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in ranked.search(docs, queries, 5).orderBy("rank").collect()] == [(None, 1, 1), (None, 2, 1)]
    assert ranked.search(docs.limit(0), queries, 5).count() == 0
    assert ranked.search(docs, queries.limit(0), 5).count() == 0


def test_job_equals_a_plain_search_on_stored_tables(spark, odd):
    docs = [tuple(r) for r in read_table(spark, odd, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, odd, "benchmark").select("item_id", "text").collect()]
    if len({i for i, _ in docs}) < len(docs) or len({i for i, _ in items}) < len(items):
        pytest.skip("ids are repeated")
    assert sorted(tuple(r) for r in jobs.ranked_documents(spark, odd).collect()) == brute_force(docs, items, 50)
