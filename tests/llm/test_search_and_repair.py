"""Lexical search, secret scans and conversation repair against brute force; all texts and credentials are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from eventflow.llm import conversations, lexical_search, secrets

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_brute_force(docs: dict, item: str | None, k: int) -> list[tuple[int, int, int]]:
    counts = {doc_id: Counter(terms(text)) for doc_id, text in docs.items()}
    holders = Counter(term for found in counts.values() for term in found)
    n_docs = sum(1 for found in counts.values() if found)
    n_terms = sum(found.total() for found in counts.values())
    scores = {}
    for doc_id, found in counts.items():
        length = 25 + (75 * found.total() * n_docs) // max(1, n_terms)
        scores[doc_id] = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * ((10**9 * found[t]) // (1000 * found[t] + 8 * length))
            for t in terms(item)
            if found[t]
        )
    ranked = sorted((doc_id for doc_id in docs if scores[doc_id] > 0), key=lambda d: (-scores[d], d))
    return [(rank, doc_id, scores[doc_id]) for rank, doc_id in enumerate(ranked[:k], start=1)]


@pytest.mark.parametrize("small", [False, True])
def test_search_matches_brute_force(spark, monkeypatch, small):
    if small:  # several parts of the index, several reads of each list and several groups of items
        monkeypatch.setattr(lexical_search, "PART_ENTRIES", 40)
        monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
        monkeypatch.setattr(lexical_search, "ITEM_BYTES", 60)
    rng = random.Random(4)
    words = ["the", "Of", "anan", "thé", "x", "12", "rare", "never", "éa", "THE"]
    weights = [30, 20, 9, 5, 5, 4, 1, 1, 2, 3]
    docs = dict(enumerate(" ".join(rng.choices(words, weights, k=rng.randrange(40))) for _ in range(300)))
    docs |= {500: None, 501: "", 502: docs[3], 503: docs[3], 504: "the " * 3000, 505: " ,;"}
    rows = spark.createDataFrame([(k, text, "clash") for k, text in docs.items()], "doc_id long, text string, rank string").repartition(3)
    items = {1: "the rare rare x", 2: "unknown", 3: None, 4: "", 5: "Never, never THÉ; the", 6: docs[3], 7: "of"}
    queries = spark.createDataFrame([(k, text, 1) for k, text in items.items()] + [(7, "of", 1)], "item_id long, text string, score int")
    found = defaultdict(list)
    for r in lexical_search.search_documents(rows, queries).orderBy("item_id", "rank").collect():
        found[r.item_id].append((r["rank"], r.doc_id, r.score))
    expected = {k: best_by_brute_force(docs, text, 10) for k, text in items.items()}
    assert found == {k: best for k, best in expected.items() if best}
    if not small:
        assert lexical_search.search_documents(rows.limit(0), queries).count() == 0
        assert lexical_search.search_documents(rows, queries.limit(0)).count() == 0


def test_secrets_are_judged_by_who_holds_them(spark):
    key, digest, mixed = "AKIA" + "Q7" * 8, "0f" * 20, "aB3dE6gH9jK2mN5pQ8sT1vW4"
    texts = [
        (1, f"é password = '{key}' and", "r1", "o1"),
        (2, f"{key} {digest}", "r2", "o2"),
        (3, f"x {key}", "r3", "o3"),
        (4, f"see {mixed}", "r4", "o1"),
        (5, "token=short SECRET:longenough token=secret:notfound1", "r4", "o1"),
        (6, None, "r1", "o1"),
        (7, "", None, None),
        (8, "apiKey\": \"abcd1234\" toKen=abcdefgh", None, "o4"),
        (8, "aB3 " * 50, "r1", "o4"),
        (None, "f" * 31 + "g" + "AKIA123", "r1", "o4"),
        (9, "tUv4Xy7Za0Bc3De6Fg9Hi2Jk twice", "r1", "o5"),
        (10, "tUv4Xy7Za0Bc3De6Fg9Hi2Jk again", "r1", "o6"),
    ]
    docs = spark.createDataFrame([(*row, 0) for row in texts], "doc_id long, text string, repository string, owner string, found int")
    rows = secrets.find_secrets(docs).collect()
    assert len(rows) == len(texts)
    found = defaultdict(list)
    for r in rows:
        found[r.doc_id] += [(s.kind, s.start, s.end, s.repositories, s.owners, s.live) for s in r.secrets]
    assert {k: v for k, v in found.items() if v} == {
        1: [("assign", 2, 34, 3, 3, False), ("access", 14, 34, 3, 3, False)],
        2: [("access", 0, 20, 3, 3, False), ("hex", 21, 61, 1, 1, True)],
        3: [("access", 2, 22, 3, 3, False)],
        4: [("mixed", 4, 28, 1, 1, True)],
        5: [("assign", 12, 29, 1, 1, True)],
        8: [("assign", 0, 18, 1, 1, True)],
    }
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def every_repair(turns: tuple[conversations.Turn, ...]) -> conversations.Repair:
    """Try all edits with up to three insertions in a row."""
    best = []

    def go(used: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 3 * len(turns):
            return
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, audit))
        if inserted < 3:
            for role in "ua":
                go(used, roles + role, cost + 2, audit + "I", inserted + 1)
        if used < len(turns):
            turn = turns[used]
            go(used + 1, roles, cost + 3, audit + "D", 0)
            if not turn.useless:
                go(used + 1, roles + turn.initial, cost + turn.truncated, audit + "K", 0)
                for role in "ua":
                    go(used + 1, roles + role, cost + 2 + turn.truncated, audit + "R", 0)

    go(0, "", 0, "", 0)
    return conversations.Repair(*min(best))


def test_repairs_are_the_cheapest_and_least():
    kinds = [conversations.Turn(r, u, t) for r, u, t in product("suax", (False, True), (False, True)) if not (u and t)]
    rng = random.Random(6)
    cases = [(), *((kind,) for kind in kinds), *product(kinds, repeat=2), *(tuple(rng.choices(kinds, k=n)) for n in (3, 4) for _ in range(60))]
    for turns in cases:
        assert conversations.cheapest_repair(turns) == every_repair(turns), turns


def test_long_conversations_are_repaired():
    turns = tuple(conversations.Turn(r, False, False) for r in "su" + "au" * 10_000)
    assert conversations.cheapest_repair(turns) == (2, "K" * len(turns) + "I")


def test_conversations_with_faults(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 4, "assistant", "cut of"), (2, None, "system", "Rules."),
        (3, 5, "user", None), (3, 6, None, "\t"),
        (None, 0, "human", "What?"), (None, 1, "assistant", "That."),
    ]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn int, role string, text string, cost int")
    found = {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {k: tuple(r[c] for c in columns) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 1, 1, 1, 4, "KKDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 1, 2, "RK"),
    }
    assert [(t.role, t.text) for t in found[2].turns] == [("system", "Rules."), ("user", "One."), ("assistant", "cut of")]
    assert [t.role for t in found[None].turns] == ["user", "assistant"]
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
