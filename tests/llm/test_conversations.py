"""Conversation repair on made-up turns, against every possible repair of short ones."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from wakat.llm.conversations import (KINDS, cheapest_repairs, conversation_digests, conversation_faults, plan_repairs,
                                     repair_conversations)

ROWS = "conv_id int, turn int, role string, text string"


def every_repair(kinds):
    """Price and letters of all ways with at most three turns put in."""
    initial = lambda kind: "sua "[(kind - 1) % 4] if kind else ""
    for puts in product(range(4), repeat=len(kinds) + 1):
        if sum(puts) > 3:
            continue
        for edits in product(*(["D"] if k == 0 else ["D", "K", "u", "a"] for k in kinds)):
            slots, price, audit = [], 5 * sum(puts), ""
            for put, edit, kind in zip(puts, [*edits, ""], [*kinds, 0]):
                slots += ["ua"] * put
                audit += "I" * put + ("R" if edit in ("u", "a") else edit)
                if edit and edit != "D":
                    slots.append(initial(kind) if edit == "K" else edit)
                    price += (edit != "K") + 5 * (kind > 4)
                price += 2 * (edit == "D")
            if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in product(*slots)):
                yield price, audit


def test_cheapest_repair_is_the_least_of_all():
    rng = random.Random(3)
    sequences = [[rng.randrange(KINDS) for _ in range(rng.randrange(5))] for _ in range(60)]
    sequences = [s for s in sequences if s]
    found = cheapest_repairs(np.array([k for s in sequences for k in s]), np.cumsum([len(s) for s in sequences]))
    assert found == [min(every_repair(s)) for s in sequences]


def test_long_conversation_keeps_its_turns():
    kinds = np.array([1] + [2, 3] * 100_000)
    assert cheapest_repairs(kinds, np.array([len(kinds)])) == [(0, "K" * len(kinds))]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "cut off"), (2, 5, "assistant", "Two.  "),
        (3, None, "system", "Rules."), (3, 0, None, None), (3, 1, "assistant", "Yes."),
        (None, 7, "tool", "x."),
    ]
    return spark.createDataFrame([(*r, "extra") for r in rows], ROWS + ", audit string")


def test_faults(turns):
    found = {(r["conv"], r["turn"]): r["fault"] for r in conversation_faults(turns).collect() if r["fault"]}
    assert found == {(2, 1): "duplicate", (2, 4): "truncated", (3, 0): "blank"}


def test_plan_and_repaired_turns(spark, turns):
    plan = plan_repairs(turns, batch_rows=1)
    rows = {r["conv_id"]: tuple(r)[1:] for r in plan.collect()}
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 2, 4, "KDDK"),
        3: (0, 1, 0, 0, 2, 3, "RDK"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = repair_conversations(turns, plan)
    found = sorted((r["conv_id"], r["position"], r["role"], r["text"]) for r in repaired.collect())
    assert found == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "user", "One."), (2, 1, "assistant", "Two.  "),
                     (3, 0, "user", "Rules."), (3, 1, "assistant", "Yes.")]
    digests = {r[0]: r[1] for r in conversation_digests(repaired).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()
    assert set(digests) == {1, 2, 3}


def test_turns_are_put_in(spark):
    rows = [(1, i, r, f"{i}.") for i, r in enumerate(["user", "assistant", "assistant", "user", "assistant"])]
    rows += [(2, i, "user", f"{i} " * 9000 + ".") for i in range(4)]
    docs = spark.createDataFrame(rows, ROWS)
    plan = plan_repairs(docs)
    assert {r["conv_id"]: (r["cost"], r["audit"]) for r in plan.collect()} == {1: (2, "KDKKK"), 2: (2, "KRKR")}
    assert repair_conversations(docs, plan).count() == 8


def test_no_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    plan = plan_repairs(empty)
    assert plan.count() == 0 and conversation_digests(repair_conversations(empty, plan)).count() == 0
