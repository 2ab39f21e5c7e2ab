"""Conversation repairs against a plain dynamic program. All turns are made up for the test."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quiver.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def cheapest(roles, faults):
    """(cost, edits) by trying every edit at every turn; the alphabetically first of the cheapest."""
    legal = lambda s: re.fullmatch("(s?(ua)+)?", s)
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    ways = {"": (0, "")}  # last role -> best
    for r, f in [*zip(roles, faults), (None, "")]:
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                new = (cost + 5, edits + "I")
                ways[follow[last]] = min(ways.get(follow[last], new), new)
        if r is None:
            break
        after = {}
        for last, (cost, edits) in ways.items():
            options = [(last, 2, "D")]
            if f not in "bd":
                more = 5 * (f == "t")
                options.append((follow[last], 1 + more, "R"))
                if r == follow[last] or (last, r) == ("", "s"):
                    options.append((r, more, "K"))
            for to, extra, edit in options:
                new = (cost + extra, edits + edit)
                after[to] = min(after.get(to, new), new)
        ways = after
    assert legal("ua")
    return min(ways[s] for s in ("", "a") if s in ways)


def cost(edits, faults):
    turns = iter(faults)
    return sum(5 if e == "I" else 2 * (next(turns) != "") if e == "D" else (e == "R") + 5 * (next(turns) == "t") for e in edits)


def test_short_conversations():
    made = np.random.default_rng(4)
    for _ in range(3000):
        n = int(made.integers(0, 12))
        roles, faults = "".join(made.choice([*"suuaa-"], n)), "".join(made.choice([*"....tbd"], n))
        (edits, _), = repair.cheapest_edits(roles, faults, None, True)
        assert (cost(edits, faults), edits) == cheapest(roles, faults), (roles, faults)


def test_extremes():
    for roles in ("u" * 128, "a" * 128, "s" * 128, "-" * 128, "ua" * 64, "au" * 64):
        for fault in ".tb":
            (edits, _), = repair.cheapest_edits(roles, fault * 128, None, True)
            assert (cost(edits, fault * 128), edits) == cheapest(roles, fault * 128)


def plain(rows):
    """{conv_id: (gaps, blank, duplicate, truncated, illegal, cost, audit, lines)}"""
    groups = defaultdict(list)
    for conv_id, turn, role, text in rows:
        groups[conv_id].append((turn, role or "", text or ""))
    out = {}
    for conv_id, turns in groups.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, faults = set(), ""
        for _, role, text in turns:
            bare = text.rstrip(" \t\n\x0b\x0c\r")
            faults += "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "."
            seen.add((role, text))
        roles = "".join(r[:1] if r[:1] in ("s", "u", "a") else "-" for _, r, _ in turns)
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        total, audit = cheapest(roles, faults)
        lines, left, state = [], iter(turns), ""
        for edit in audit:
            _, role, text = (None, None, "") if edit == "I" else next(left)
            if edit != "D":
                role = role if edit == "K" else "assistant" if state == "u" else "user"
                lines.append((role, text))
                state = role[0]
        counts = Counter(faults)
        out[conv_id] = (gaps, counts["b"], counts["d"], counts["t"], illegal, total, audit, lines)
    return out


@pytest.mark.parametrize("block", [2, 5, 128])
def test_tables_match_a_plain_version(spark, block):
    made = np.random.default_rng(block)
    texts = [None, "", " \n", "Yes.", "No", "Why?", "é 😀!", "Long. " * 50, "cut of"]
    rows = []
    for conv_id in [None, *range(25), -3]:
        for turn in range(int(made.integers(1, 30))):
            unsure = made.random() < 0.1
            role = [None, "tool", "system", "assistant"][made.integers(4)] if unsure else ("user", "assistant")[turn % 2]
            text = texts[made.integers(len(texts))] if made.random() < 0.3 else f"Turn {turn} of it."
            rows += [(conv_id, turn + 2 * (turn > 5), role, text)] * (1 + (made.random() < 0.1))
    rows += [(90, None, "user", "a."), (90, None, "assistant", "b."), (91, 2**62, "user", "a."), (91, -2**62, "user", "b.")]
    fixed = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as place", "2 as conversation"), block)
    lines = defaultdict(list)
    audits = defaultdict(str)
    for r in sorted(fixed.turns.collect(), key=lambda r: r.step):
        audits[r.conv_id] += r.edit
        if r.edit != "D":
            lines[r.conv_id].append((r.role, r.text))
    expected = plain(rows)
    got = {r.conv_id: (*tuple(r)[1:], audits[r.conv_id], lines[r.conv_id]) for r in fixed.conversations.collect()}
    assert got.keys() == expected.keys()
    for conv_id, found in got.items():
        assert found == expected[conv_id], conv_id


def test_long_conversation_and_empty_table(spark):
    rows = [(7, i, "user" if i % 3 else "assistant", f"Turn {i % 900}.") for i in range(2000)]
    fixed = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    expected = plain(rows)[7]
    assert fixed.conversations.first().cost == expected[5]
    assert repair.digests(fixed.turns).first().audit == expected[6]
    none = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.conversations.collect() == none.turns.collect() == repair.digests(none.turns).collect() == []
