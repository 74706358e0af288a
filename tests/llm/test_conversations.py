"""Repairs of conversations against a search over all edits.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from fieldlens.llm import conversations, queries

SOUND = re.compile("(s?(ua)+)?")


def plain_repair(roles: str, faults: str) -> tuple[int, str]:
    """The best of all ways to keep, rerole, delete and insert, by exhaustive search."""
    best = (len(roles) * 2, "D" * len(roles))

    def search(i: int, made: str, cost: int, audit: str) -> None:
        nonlocal best
        if (cost, audit) > best and cost >= best[0]:
            return
        if i == len(roles) and SOUND.fullmatch(made):
            best = min(best, (cost, audit))
        if not re.fullmatch("s?(ua)*u?", made):
            return
        if i < len(roles):
            search(i + 1, made, cost + 2, audit + "D")
            if faults[i] in ".t":
                price = 5 * (faults[i] == "t")
                search(i + 1, made + roles[i], cost + price, audit + "K")
                for role in "ua":
                    search(i + 1, made + role, cost + price + 1, audit + "R")
        for role in "ua":
            search(i, made + role, cost + 5, audit + "I")

    search(0, "", 0, "")
    return best


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(4)
    cases = {("".join(draw.choices("suaa-", k=n)), "".join(draw.choices("....tbd", k=n))) for n in range(9) for _ in range(60)}
    for roles, faults in cases:
        assert conversations.cheapest_edits(roles, faults) == plain_repair(roles, faults)


def test_a_long_conversation_is_repaired_in_one_pass():
    roles = "s" + "ua" * 20_000 + "u" * 3000
    cost, edits = conversations.cheapest_edits(roles, "." * len(roles))
    assert (cost, len(edits), edits[:5]) == (1500, len(roles), "KKKKK")


def message(draw: random.Random) -> str | None:
    return draw.choice(["Yes.", "No!", "Why?", "Go on", " ", "", None, "Well. \n", "é ok.", "It broke o"])


def expected(rows: list[tuple]) -> tuple:
    """All columns of the report for the rows of one conversation."""
    order = lambda v: (v is not None, v if v is not None else 0)
    rows = sorted(rows, key=lambda r: (order(r[1]), (r[2] is not None, r[2] or ""), (r[3] is not None, r[3] or "")))
    seen, faults, roles = set(), "", ""
    for _, _, role, text in rows:
        rest = (text or "").rstrip(" \t\n\x0b\x0c\r")
        faults += "b" if not rest else "d" if (role, text) in seen else "." if rest[-1] in ".!?" else "t"
        seen.add((role, text))
        roles += role[0] if role and role[0] in "sua" else "-"
    cost, audit = plain_repair(roles, faults)
    lines, at, made = [], 0, ""
    for edit in audit:
        role = "assistant" if made.endswith("u") else "user"
        if edit != "D":
            role = rows[at][2] if edit == "K" else role
            made += role[0]
            lines.append(f"{role}:{'' if edit == 'I' else rows[at][3]}")
        at += edit != "I"
    turns = [r[1] for r in rows if r[1] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (gaps, *map(faults.count, "bdt"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_and_repaired_messages(spark):
    draw = random.Random(9)
    rows = [(c, draw.choice([None, *range(0, 20_000, 2500), 1, 2, 3]), draw.choice(["user", "assistant", "user", "assistant", "system", None]), message(draw))
            for c in [*range(60), None] for _ in range(draw.randrange(1, 8))]
    rows += rows[::9]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in queries.conversation_repairs(frame).collect()}
    assert found == {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert queries.conversation_repairs(frame.limit(0)).count() == 0
