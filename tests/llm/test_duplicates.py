import random
import re

import pytest

from coverstats.llm import jaccard, repeats
from tests.llm.texts import frame, words


def grams(text):
    own = words(text)
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def near_copies():
    pick = random.Random(2)
    texts = []
    for size in (12, 60, 200, 200):
        base = [f"w{pick.randrange(500)}" for _ in range(size)]
        for _ in range(130 if size == 60 else 12):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(size)] = f"x{pick.randrange(99)}"
            texts.append(" ".join(copy))
    return [*texts, None, "", "...", "one two", "One, two!", "one"]


def test_links_and_groups_equal_all_pairs(spark):
    texts = near_copies()
    sets = [grams(t) for t in texts]
    links = [{j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        todo = [i] if group[i] == i else []
        while todo:
            for j in links[todo.pop()]:
                if group[j] > i:
                    group[j] = i
                    todo.append(j)
    rows = jaccard.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_links for r in rows] == [len(x) for x in links]
    assert [r.class_id for r in rows] == group


def test_band_layout_reaches_the_recall():
    bands, rows = jaccard.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999
    with pytest.raises(ValueError):
        jaccard.choose_bands(0.001, 0.9999)


def test_near_duplicates_of_an_empty_table_and_repeated_rows(spark):
    docs = frame(spark, ["a b c d e f"])
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0
    assert [tuple(r) for r in jaccard.near_duplicates(docs.unionAll(docs)).collect()] == [(0, 0, 0)]


def plain_repeats(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            own = data[k : k + length]
            if own in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(own)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept))
    return out


def pasted():
    pick = random.Random(5)
    base = ["".join(pick.choice("ab c") for _ in range(400)) for _ in range(5)]
    texts = [None, ""]
    for _ in range(250):
        parts = []
        for _ in range(pick.randint(0, 5)):
            start = pick.randint(0, 300)
            parts += [pick.choice(base)[start : start + pick.randint(50, 260)], pick.choice(["", "", "", "a" * 250, "é" * 130, "ab" * 90])]
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("crowd", [500, 3])
def test_repeats_equal_a_plain_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = pasted()
    rows = repeats.remove_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == plain_repeats(texts)


def test_repeats_of_an_empty_table_and_repeated_rows(spark):
    docs = frame(spark, [" ".join(str(k * k) for k in range(60))])
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert [r.n_removed for r in repeats.remove_repeats(docs.unionAll(docs)).collect()] == [0, 0]
