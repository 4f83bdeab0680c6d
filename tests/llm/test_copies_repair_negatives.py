"""Exact copies, repaired conversations and hard negatives against brute force on made-up rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import copies, negatives, repair


@pytest.mark.parametrize("counters", [2, 10_000])
def test_one_row_of_each_group_of_equal_texts_stays(spark, counters):
    # Made-up documents: one text fills a third of the table.
    rng = random.Random(3)
    texts = ["Same text", "same TEXT", None, "", "É", "é", "x" * 300_000]
    rows = [(i, rng.choice(texts[:2]) if i % 3 == 0 else rng.choice([*texts, f"text {i}"]), "k") for i in range(400)]
    rows += [(7, "Twice", "k"), (7, "Twice", "k"), (None, "twice", "k"), (None, "no id", None), (None, "No id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    found = copies.exact_copies(docs, counters).collect()

    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    expected = {hashlib.sha256(text).digest(): (max((i for i in ids if i is not None), default=None), len(ids)) for text, ids in groups.items()}
    assert len(found) == len(rows)
    assert all((r.keep_id, r.group_size) == expected[bytes(r.digest)] for r in found)
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert copies.exact_copies(docs.limit(0), counters).count() == 0


def test_counters_keep_frequent_values():
    counts = copies.reduce_counters(copies.Counter({b"a": 9, b"b": 4, b"c": 1, b"d": 1}), 2)
    assert counts == {b"a": 8, b"b": 3}


def cheapest(turns):
    """Cost, audit and repaired text by trying all edits of a conversation, [(role, text, fault)]."""
    found = []

    def go(i, cost, audit, roles, lines):
        if i == len(turns):
            for extra in ("", "u", "a", "ua"):
                if re.fullmatch("(s?(ua)+)?", roles + extra):
                    more = [{"u": "user:", "a": "assistant:"}[x] for x in extra]
                    found.append((cost + 2 * len(extra), audit + "I" * len(extra), "\n".join(lines + more)))
            return
        role, text, fault = turns[i]
        for extra in ("", "u", "a", "ua"):
            before = roles + extra
            said = lines + [{"u": "user:", "a": "assistant:"}[x] for x in extra]
            paid, log = cost + 2 * len(extra), audit + "I" * len(extra)
            go(i + 1, paid + 3, log + "D", before, said)
            if fault in ("blank", "duplicate"):
                continue
            paid += fault == "truncated"
            for edit, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                if re.fullmatch("s?(ua)*u?", before + new[:1]):
                    go(i + 1, paid + price, log + edit, before + new[:1], [*said, f"{new}:{text}"])

    go(0, 0, "", "", [])
    return min(found)


def test_repairs_are_the_cheapest_of_all(spark):
    # Made-up chat turns, some of them without role, number or end.
    rng = random.Random(5)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 4)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No? ", f"Turn {turn}!", f"cut off {turn}", "", " \t", None])
            rows.append((conv_id, rng.choice([turn, turn, turn, 2 * turn, None]), role, text, "?"))
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string")
    report = {r.conv_id: r for r in repair.repair_report(talks).collect()}

    for conv_id, own in itertools.groupby(rows, lambda r: r[0]):
        own = [(turn, role or " ", text if text is not None else " ") for _, turn, role, text, _ in own]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        turns, seen = [], set()
        for _, role, text in own:
            closed = text.strip(" \t\n\v\f\r")
            fault = None if closed[-1:] in tuple(".!?") else "truncated"
            fault = "blank" if not closed else "duplicate" if (role, text) in seen else fault
            seen.add((role, text))
            turns.append((role, text, fault))
        cost, audit, text = cheapest(turns)
        numbers = [turn for turn, *_ in own if turn is not None]
        faults = [fault for *_, fault in turns]
        pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        assert tuple(report[conv_id]) == (
            conv_id,
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs),
            cost,
            audit,
            hashlib.sha256(text.encode()).hexdigest(),
        )


def test_long_conversations_stream_through(spark):
    # A made-up conversation over many batches that begins with the wrong side.
    talk = spark.range(1, 30_002).selectExpr(
        "CAST(NULL AS LONG) AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    repaired = repair.repair_conversations(talk)
    assert repaired.where("edit = 'K'").count() == 30_001
    row = repair.repair_report(talk).first()
    assert (row.conv_id, row.cost, row.audit) == (None, 2, "I" + "K" * 30_001)
    assert repair.repair_report(talk.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 256, 10**6, 10**12])
def test_packed_products_are_exact(size):
    rng = random.Random(size)
    a, b = ([[rng.randint(-size, size) for _ in range(7)] for _ in range(n)] for n in (5, 11))
    found = negatives.exact_products(np.array(a, float), np.array(b, float))
    expected = [[max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(row, other)))) for other in b] for row in a]
    assert found.tolist() == expected


def test_hard_negatives_match_brute_force(spark):
    # Made-up vectors, with ties, two lengths and rows that take no part.
    rng = random.Random(8)
    vectors = {i: (rng.choice([1, 1, 1, 2, 3]), [rng.randint(-8, 9) / 8 for _ in range(6)]) for i in range(300)}
    rows = [(i, label, x) for i, (label, x) in vectors.items()]
    rows += [(4, vectors[4][0], vectors[4][1]), (400, None, [1.0] * 6), (401, 1, None), (402, 1, [None] * 6)]
    rows += [(403, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), (404, 1, [1.0] * 3)]
    given = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit("x"))
    found = negatives.hard_negatives(given, F.col("vec_id") % 4 == 0, positives=3, negatives=4)

    expected = set()
    for anchor in range(0, 300, 4):
        label, own = vectors[anchor]
        score = lambda i: int(sum(256 * x * 256 * y for x, y in zip(own, vectors[i][1])))
        ranked = sorted((i for i in vectors if i != anchor), key=lambda i: (-score(i), i))
        for positive in [i for i in ranked if vectors[i][0] == label][:3]:
            top = score(positive)
            near = [i for i in ranked if vectors[i][0] != label and 30 * top <= 100 * score(i) <= 90 * top]
            expected |= {(anchor, positive, k, i, top, score(i)) for k, i in enumerate(near[:4], 1)}
    assert {tuple(r) for r in found.collect()} == expected and expected
    assert negatives.hard_negatives(given.limit(0), F.lit(True)).count() == 0
