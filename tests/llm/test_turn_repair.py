"""Cheapest repairs against all repairs, and whole conversations through the operator."""

import hashlib
import random
import re

from reelscope.llm import turn_repair as repair


def best_by_trying_all(turns):
    """Least (cost, edits) over every row-by-row choice, roles spelled out as text."""
    states = {"": (0, "")}

    def inserted(states):
        for _ in range(2):
            for roles, (cost, edits) in list(states.items()):
                for role in "ua":
                    keep(states, roles + role, cost + 5, edits + "I")
        return states

    def keep(states, roles, cost, edits):
        roles = re.sub("(ua)+(?=.)", "ua", roles)  # longer histories allow nothing else
        if re.fullmatch("(s?(ua)*u?)", roles) and (cost, edits) < states.get(roles, (99999, "")):
            states[roles] = cost, edits

    states = inserted(states)
    for initial, fault in turns:
        after = {}
        for roles, (cost, edits) in states.items():
            keep(after, roles, cost + 2, edits + "D")
            if fault in (repair.SOUND, repair.TRUNCATED):
                cost += 5 * (fault == repair.TRUNCATED)
                keep(after, roles + (initial or "?"), cost, edits + "K")
                for role in "ua":
                    keep(after, roles + role, cost + 1, edits + "R")
        states = inserted(after)
    return min(v for roles, v in states.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_cheapest_edits_equal_those_found_by_trying_all():
    rng = random.Random(3)
    for _ in range(1000):
        turns = [(rng.choice("suuuaaax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(9))]
        assert repair.cheapest_edits(turns) == best_by_trying_all(turns), turns


def test_a_long_conversation_is_repaired():
    turns = [("ua"[i % 2], repair.SOUND) for i in range(60000)]
    turns.insert(30000, ("u", repair.BLANK))
    assert repair.cheapest_edits(turns) == (2, "K" * 30000 + "D" + "K" * 30000)


def test_conversations_with_every_fault(spark):
    # Made-up chats: sound, blank, repeated, cut short, without numbers, empty after repair.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 0, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "assistant", " \t"), (2, 5, "assistant", "So."),
        (3, None, "user", None), (3, None, None, "x."),
        (4, 7, "user", "cut"), (4, 8, "assistant", "Fine."), (4, 8, "assistant", "Good."),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id int, turn int, role string, text string, place string, fault int")
    report, repaired = repair.repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 0, 2, 4, "KDDK"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        4: (0, 0, 0, 1, 1, 3, "DRK"),
    }
    turns = {}
    for r in sorted(repaired.collect()):
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert turns[2] == ["user:Why?", "assistant:So."] and turns[4] == ["user:Fine.", "assistant:Good."] and 3 not in turns
    digests = {r.conv_id: r.repaired_sha256 for r in repair.describe_repairs(table).collect()}
    assert digests == {i: hashlib.sha256("\n".join(turns.get(i, [])).encode()).hexdigest() for i in (1, 2, 3, 4)}
    assert repair.describe_repairs(table.limit(0)).count() == 0
