import itertools
import random
import re

import pytest

from coverstats.llm import repair
from coverstats.llm.digests import ordered_digests

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def plain_repair(rows):
    """Faults and cheapest edits of one conversation of (role, text) pairs, step by step over all edit strings."""
    faults, seen = [], set()
    for role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    # The cheapest (cost, edits, turns) for each sequence state, after each turn; up to two turns are inserted at a time.
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}

    def inserted(ways):
        for _ in range(3):
            for state, (cost, edits, turns) in list(ways.items()):
                for new in "ua":
                    if new in after[state]:
                        way = (cost + 2, edits + "I", (*turns, (ROLES[new], "")))
                        ways[new] = min(ways.get(new, way), way)
        return ways

    for (role, text), fault in zip(rows, faults, strict=True):
        found = {}
        for state, (cost, edits, turns) in inserted(best).items():
            ways = [(state, (cost + 3, edits + "D", turns))]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] and role[0] in after[state]:
                    ways.append((role[0], (cost + extra, edits + "K", (*turns, (role, text)))))
                ways += [(new, (cost + 2 + extra, edits + "R", (*turns, (ROLES[new], text)))) for new in "ua" if new in after[state]]
            for new, way in ways:
                found[new] = min(found.get(new, way), way)
        best = found
    return faults, min(way for state, way in inserted(best).items() if state in ("", "a"))


def conversations():
    pick = random.Random(5)
    texts = ["Yes.", "No!", "cut off", " ", "", "Why?\n", "é."]
    made = [[(pick.choice(["user", "assistant", "user", "assistant", "system", " ", ""]), pick.choice(texts) if pick.random() < 0.3 else f"{i}.") for i in range(pick.randint(1, 9))] for _ in range(300)]
    return [*made, [(pick.choice(["user", "assistant"]), f"{i}" + pick.choice(["", "."])) for i in range(400)]]


def test_edits_equal_a_plain_search(spark):
    chats = conversations()
    rows = [(i, n if n else None, role or None if role != "" else "", text, "x") for i, chat in enumerate(chats) for n, (role, text) in enumerate(chat)]
    found = repair.repair(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, Place string").repartition(5))
    report = {r.conv_id: r for r in found.report.collect()}
    turns = {i: [tuple(r)[3:] for r in own] for i, own in itertools.groupby(found.turns.orderBy("conv_id", "step").collect(), lambda r: r.conv_id)}
    for i, chat in enumerate(chats):
        faults, (cost, audit, expected) = plain_repair(chat)
        initials = [role[:1] for role, _ in chat]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        own = report[i]
        assert (own.cost, own.audit, own.illegal, own.gaps) == (cost, audit, illegal, 0), chat
        assert [own.blank, own.duplicate, own.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert turns.get(i, []) == list(expected)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in turns.get(i, [])))


def test_nulls_gaps_and_no_rows(spark):
    """Made-up turns without a conversation, role or text."""
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 7, "assistant", "Ho."), (1, None, "user", "A."), (1, None, "user", "A.")]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    found = {r.conv_id: r for r in repair.repair(turns).report.collect()}
    assert (found[None].gaps, found[None].blank, found[None].audit, found[None].cost) == (3, 1, "DKK", 3)
    assert (found["1"].gaps, found["1"].duplicate, found["1"].audit, found["1"].cost) == (0, 1, "DKI", 5) or found["1"].audit == "KDI"
    empty = repair.repair(turns.limit(0))
    assert empty.report.count() == empty.turns.count() == 0


def test_long_conversations_need_short_auctions():
    codes = bytes(random.Random(1).choices(range(12), k=20_000))
    cost, edits = repair.cheapest_edits(codes)
    assert cost > 0 and sum(e not in "Ii" for e in edits) == len(codes)


@pytest.mark.parametrize("separator", ["", "\n"])
def test_digests_equal_those_of_joined_texts(spark, separator):
    import hashlib

    rows = [(i % 3 if i % 3 else None, i, None if i % 5 == 0 else f"é{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "k long, n long, t string").repartition(4)
    found = {r.k: r for r in ordered_digests(df, "k", ["n"], {"a": df.t, "b": df.n.cast("string")}, separator).collect()}
    for k in (None, 1, 2):
        text = separator.join(t for own, _, t in rows if own == k and t is not None)
        assert (found[k].a_chars, found[k].a_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())
