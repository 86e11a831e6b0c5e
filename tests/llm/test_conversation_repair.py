import hashlib
import re
from itertools import product

import pytest

from rentwatch.llm import conversation_repair
from rentwatch.llm.conversation_repair import audit, cheapest_edits, repair, repaired_digests

SOUND = re.compile(r"(s?(ua)+)?")


def by_search(turns):
    """The cheapest, alphabetically first edits among all with few insertions."""
    best = None
    gaps = len(turns) + 1
    for inserted in product(range(3), repeat=gaps):
        for edits in product("DKR", repeat=len(turns)):
            cost, spelled = 2 * sum(inserted), "I" * inserted[0]
            roles = ["?"] * inserted[0]
            for turn, edit, more in zip(turns, edits, inserted[1:]):
                if edit != "D":
                    cost += 1000 * (turn == "-") + turn.isupper() + 2 * (edit == "R")
                    roles.append(turn.lower() if edit == "K" else "?")
                else:
                    cost += 3
                spelled += edit + "I" * more
                roles += ["?"] * more
            if best and (cost, spelled) >= best:
                continue
            # Rerole and Insert may give either role.
            length = len(roles)
            aims = ["ua" * (length // 2)] if length % 2 == 0 else ["s" + "ua" * (length // 2)] if length > 1 else []
            if any(all(r in ("?", x) and not (r == "?" and x == "s") for r, x in zip(roles, aim)) for aim in aims):
                best = cost, spelled
    return best


@pytest.mark.parametrize("modulus", [(1 << 61) - 1, 3])
def test_same_edits_as_trying_all(monkeypatch, modulus):
    # With a modulus of 3 most hashes are equal by chance.
    monkeypatch.setattr(conversation_repair, "_MODULUS", modulus)
    for n in range(4):
        for turns in product("suaxSUAX-" if n < 3 else "suaA-", repeat=n):
            assert cheapest_edits("".join(turns)) == by_search("".join(turns)), turns


def test_long_conversations():
    assert cheapest_edits("ua" * 3000) == (0, "K" * 6000)
    # Turns of one role only: every second one is given to the other role.
    assert cheapest_edits("u" * 3000) == (3000, "KR" * 1500)
    cost, edits = cheapest_edits("s" * 2001)
    assert cost == 4000 and edits == "K" + "R" * 2000


# Made-up turns for the test.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello."),
    (1, 1, "user", "Hello."),
    (1, 4, "assistant", "Good day"),
    (2, None, "assistant", "Who is there?"),
    (2, 3, None, "Nobody."),
    (2, 5, "user", None),
    (3, 1, "user", " \t"),
    (4, 7, "user", "Anyone?"),
    (None, 1, "user", "Lost."),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as audit", "2 as start", "3 as digest")
    audits = audit(turns)
    found = {r[0]: tuple(r[1:]) for r in audits.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"),
        2: (1, 1, 0, 0, 2, 7, "RRD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 0, 2, "KI"),
    }
    repaired = sorted(map(tuple, repair(turns, audits).collect()))
    assert repaired == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello."),
        (1, 2, "assistant", "Good day"),
        (2, 0, "user", "Who is there?"),
        (2, 1, "assistant", "Nobody."),
        (4, 0, "user", "Anyone?"),
        (4, 1, "assistant", ""),
    ]
    digests = dict(map(tuple, repaired_digests(turns, audits).collect()))
    lines = {i: "\n".join(f"{r}:{t}" for j, _, r, t in repaired if j == i) for i in (1, 2, 3, 4)}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in lines.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    audits = audit(turns)
    assert audits.count() == 0 and repair(turns, audits).count() == 0 and repaired_digests(turns, audits).count() == 0
