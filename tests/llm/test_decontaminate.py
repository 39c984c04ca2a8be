"""Benchmark decontamination: alignment against a plain version, and planted leaks."""

from __future__ import annotations

import random

import numpy as np

from churnframe.llm.decontaminate import align, drop_contaminated, find_leaks


def plain_score(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max()


def test_alignment_scores():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = rng.integers(0, 4, rng.integers(1, 14)), rng.integers(0, 4, rng.integers(1, 25))
        score, first, last = align(a, b)
        assert score == plain_score(a, b)
        if score:
            assert plain_score(a, b[first : last + 1]) == score


def made_up_corpus():
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    items = [(k, text(rng.randint(15, 60))) for k in range(30)]
    docs, leaked = [], {}
    for k in range(300):
        words = text(rng.randint(0, 400))
        if k % 5 == 0:
            item, copy = rng.choice(items)
            copy = [w if rng.random() > 0.12 else "changed" for w in copy]
            del copy[rng.randrange(len(copy))]
            at = rng.randint(0, len(words))
            words[at:at] = copy
            leaked[k] = item
        docs.append((k, " ".join(words)))
    return docs, [(k, " ".join(w).upper()) for k, w in items], leaked


def test_edited_copies_are_found(frame):
    docs, items, leaked = made_up_corpus()
    bench = frame(items, "item_id long, text string")
    got = {r["doc_id"]: [m["item"] for m in r["leaks"]] for r in find_leaks(frame(docs), bench).collect() if r["leaks"]}
    assert got == {k: [i] for k, i in leaked.items()}
    again = find_leaks(frame(docs), bench, block_items=7).where("size(leaks) > 0")
    assert {r["doc_id"] for r in again.collect()} == set(leaked)


def test_widespread_part_of_an_item_is_found(frame):
    """Most copies lack the item's end, whose words are the rarest in the corpus."""
    item = [f"q{k}" for k in range(59)]
    changed = [w if k not in (8, 20, 33, 46) else "changed" for k, w in enumerate(item)]
    copies = [item[:40]] * 60 + [changed] * 60 + [item] * 3
    docs = frame([(k, " ".join(["before", *copy, "after"])) for k, copy in enumerate(copies)] + [(k, "nothing of it") for k in range(200, 300)])
    found = find_leaks(docs, frame([(1, " ".join(item))], "item_id long, text string")).where("size(leaks) > 0")
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(len(copies)))


def test_copies_with_many_changed_words_are_found(frame):
    """Made-up copies with every third or fourth word changed, or a fifth to a quarter of them at random."""
    rng = random.Random(5)
    items = [(k, [f"i{k}w{n}" for n in range(15 + k % 45)]) for k in range(90)]
    docs = []
    for k, words in items:
        for every in (3, 4):
            docs.append((k, [w if (n + 1) % every else "changed" for n, w in enumerate(words)]))
        for share in (0.2, 0.25) * 4:
            changed = set(rng.sample(range(len(words)), round(share * len(words))))
            docs.append((k, [w if n not in changed else "changed" for n, w in enumerate(words)]))
    hashed = {w: n for n, w in enumerate(sorted({w for _, words in docs + items for w in words}))}
    code = lambda words: np.array([hashed[w] for w in words])
    leaks = {n for n, (k, words) in enumerate(docs) if align(code(items[k][1]), code(words))[0] >= 0.8 * len(items[k][1])}
    assert len(leaks) > 0.95 * len(docs)
    found = find_leaks(frame([(n, " ".join(["before", *words, "after"])) for n, (_, words) in enumerate(docs)]), frame([(k, " ".join(w)) for k, w in items], "item_id long, text string"))
    assert {r["doc_id"]: [m["item"] for m in r["leaks"]] for r in found.collect() if r["leaks"]} == {n: [docs[n][0]] for n in leaks}


def test_odd_rows(frame):
    bench = frame([(1, "one two three four five six"), (2, None), (None, "x"), (3, ""), (1, "one two three four five six")], "item_id long, text string")
    docs = frame([(None, "a one two three four five six", 1), (7, None, 2), (7, "", 3), (8, "one two", 4)], "doc_id long, text string, leaks int")
    kept = drop_contaminated(docs, bench)
    assert kept.columns == ["doc_id", "text", "leaks"] and sorted(r["leaks"] for r in kept.collect()) == [2, 3, 4]
    assert drop_contaminated(frame([]), bench).collect() == []
    assert drop_contaminated(docs, bench.limit(0)).count() == 4


def test_short_items_and_empty_blocks(frame):
    """Made-up items of one and two words, each in a block of its own, so that some blocks stay empty."""
    items = [(1, "Zanzibar"), (2, "exact pair"), (3, "one two three four five six")]
    docs = frame([(1, "to zanzibar"), (2, "an exact PAIR of"), (3, "pair exact"), (4, "x one two three four five six"), (5, "")])
    for block_items in (1, 100):
        found = find_leaks(docs, frame(items, "item_id long, text string"), block_items=block_items).collect()
        assert {r["doc_id"]: [tuple(m) for m in r["leaks"]] for r in found} == {
            1: [(1, 1.0, 1, 1)], 2: [(2, 1.0, 1, 2)], 3: [], 4: [(3, 1.0, 1, 6)], 5: []
        }
