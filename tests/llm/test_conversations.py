"""Tries and repairs of conversations against plain Python, on turns made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from termlog.llm import repair, trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, place string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def talks_of(rows):
    talks = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: sorted(said) for conv, said in talks.items()}


def plain_trie(talks):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in talks.items():
        path = [(role, text) for _, role, text in said]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
        ends[tuple(path)].append(conv)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(below), sum(c[5] for c in below) or 1, saved + sum(c[6] for c in below),
                     sha(",".join(map(str, sorted(ends[node])))))
    return sorted(out.values(), key=str)


def trie_rows(turns, ids=None):
    nodes, ends = trie.conversation_trie(turns, ids)
    digests = {tuple(r)[:3]: r.ends_sha256 for r in trie.end_digests(ends).collect()}
    return sorted([(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
                    digests.get((r.depth, r.x, r.y), sha(""))) for r in nodes.collect()], key=str)


def made_up_talks():
    """Branching talks, one of them deeper than two levels of bands, with nulls, ties and repeated rows."""
    pick = random.Random(5)
    rows = [(conv, turn, "ua"[turn % 2], pick.choice(["hé", "b", "long text"]) if turn > 1 else "same", "x", "y")
            for conv in range(60) for turn in range(pick.randrange(9))]
    rows += [(conv, turn, "u", str(turn // (conv - 98)), "x", "y") for conv in (100, 101) for turn in range(300)]
    rows += [(200, None, None, None, "x", "y"), (200, 1, "u", "b", "x", "y"), (200, 1, "u", "b", "x", "y"),
             (200, 1, "a", "b", "x", "y"), (201, None, "", "", "x", "y"), (-5, 1, "u", "b", "x", "y")]
    return rows


def test_trie_matches_plain_python(spark):
    rows = made_up_talks()
    turns = spark.createDataFrame([*rows, (None, 1, "u", "b", "x", "y")], SCHEMA)
    talks = talks_of(rows)
    assert trie_rows(turns) == plain_trie(talks)
    ids = spark.createDataFrame([(conv,) for conv in [*talks, 900, 901, None]], "conv_id long")
    assert trie_rows(turns, ids) == plain_trie(talks | {900: [], 901: []})


def test_trie_without_conversations(spark):
    assert trie_rows(spark.createDataFrame([], SCHEMA)) == []


def plain_edits(initials, faults):
    """Cheapest edits by Dijkstra's search over (cost, letters): the first accepted is the answer."""
    # States: START 0, after s 1, after u 2, after a 3.
    waiting, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, row, state = heapq.heappop(waiting)
        if (row, state) in seen:
            continue
        seen.add((row, state))
        if row == len(initials) and state in (0, 3):
            return cost, letters
        then = 3 if state == 2 else 2
        heapq.heappush(waiting, (cost + 2, letters + "I", row, then))
        if row == len(initials):
            continue
        heapq.heappush(waiting, (cost + 3, letters + "D", row + 1, state))
        if faults[row] in "bd":
            continue
        extra = faults[row] == "t"
        heapq.heappush(waiting, (cost + 2 + extra, letters + "R", row + 1, then))
        if initials[row] == "s" and state == 0:
            heapq.heappush(waiting, (cost + extra, letters + "K", row + 1, 1))
        if initials[row] == {2: "a"}.get(state, "u"):
            heapq.heappush(waiting, (cost + extra, letters + "K", row + 1, then))


@pytest.mark.parametrize("roles", ["sua", "ua", "suax ", "ssssua"])
def test_edits_are_the_cheapest_and_first(roles):
    pick = random.Random(roles)
    for _ in range(1500):
        n = pick.randrange(12)
        initials, faults = "".join(pick.choices(roles, k=n)), "".join(pick.choices("----bdt", k=n))
        cost, edits = repair.cheapest_edits(initials, faults)
        assert (cost, "".join(letter for letter, _, _ in edits)) == plain_edits(initials, faults), (initials, faults)


def test_long_conversation_is_repaired():
    pick = random.Random(1)
    initials = "s" + "".join(pick.choice("ua") if pick.random() < 0.1 else "ua"[i % 2] for i in range(20_000))
    faults = "".join(pick.choices("-------------bdt", k=len(initials)))
    cost, edits = repair.cheapest_edits(initials, faults)
    assert cost >= 3 * (faults.count("b") + faults.count("d"))
    kept = "".join(initials[row] if letter == "K" else ".ua"[state - 1] for letter, row, state in edits if letter != "D")
    assert re.fullmatch("(s?(ua)+)?", kept.replace("..", "."))


def plain_report(said):
    """Faults, edits and repaired lines of one conversation, by the definitions."""
    turns = [t[1] for t, _, _ in said if t[0]]
    seen, faults = set(), ""
    for _, role, text in said:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults += "b" if not last else "d" if (role, text) in seen else "-" if last[0] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join((role or " ")[0] for _, role, _ in said)
    cost, letters = plain_edits(initials, faults)
    row, state, lines = 0, 0, []
    for letter in letters:
        if letter in "IR" or (letter == "K" and initials[row] != "s"):
            state = 3 if state == 2 else 2
        name = {2: "user", 3: "assistant"}.get(state)
        if letter == "I":
            lines.append(f"{name}:")
            continue
        if letter != "D":
            lines.append(f"{name if letter == 'R' else said[row][1]}:{said[row][2]}")
        row += 1
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[faults.count(f) for f in "bdt"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters,
            sha("\n".join(lines)))


def test_repair_matches_plain_python(spark):
    pick = random.Random(9)
    texts = ["Fine.", "Well!\n", "cut off", "", " \t", None, "Why?", "Yes. \x0b", "No."]
    rows = [(conv, pick.choice([None, *range(8)]), pick.choice(["user", "assistant", "system", None, "tool"]),
             pick.choice(texts), "x", "y") for conv in range(80) for _ in range(pick.randrange(1, 9))]
    got = {r[0]: tuple(r)[1:] for r in repair.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {conv: plain_report(said) for conv, said in talks_of(rows).items()}
    assert repair.repair_reports(spark.createDataFrame([], SCHEMA)).count() == 0
