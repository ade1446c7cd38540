import random

from coverstats.llm.decontaminate import find_benchmark
from tests.llm.texts import frame, words


def plain(texts, items, window=10):
    passages = {}
    for name, text in items:
        own = words(text)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            passages.setdefault(tuple(own[k : k + size]), set()).add(name)
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for size in {len(p) for p in passages}:
            for k in range(len(own) - size + 1):
                if names := passages.get(tuple(own[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        out.append((len(own), len(hit), sorted(str(n) for n in found if n is not None)))
    return out


def test_hits_equal_a_plain_search_in_one_or_several_passes(spark):
    pick = random.Random(1)
    vocabulary = ["aa", "B", "É", "c1", "the", "漢"]

    def text(sizes):
        return pick.choice([" ", ", "]).join(pick.choice(vocabulary) for _ in range(pick.choice(sizes)))

    texts = [text(range(60)) for _ in range(300)] + [None, "", "aa " * 5000]
    items = [(n, text([3, 4, 9, 10, 12])) for n in range(8)] + [(3, "the the aa"), (None, "aa aa aa"), (9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = frame(spark, texts).selectExpr("*", "'old' as items")
    expected = plain(texts, items)
    for block in (10**6, 60):
        rows = find_benchmark(docs, benchmark, block_chars=block).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == expected


def test_empty_benchmark_and_empty_documents(spark):
    docs, none = frame(spark, ["a b c"]), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark(docs, none).collect()] == [(3, 0)]
    assert find_benchmark(docs.limit(0), none).count() == 0
