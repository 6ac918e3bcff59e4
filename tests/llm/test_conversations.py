"""Repaired conversations against a search over all edits. The chats are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from claimscope.llm.conversations import Endings, repair_report, repaired

TYPES = "conv_id long, turn int, role string, text string, edit int"
EMPTY = hashlib.sha256().hexdigest()


def cheapest(turns):
    """(cost, audit, repaired turns) by trying edits in order of cost, then letters; `turns` are (role, text, fault)."""
    queue = [(0, "", 0, ())]
    done = set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        initials = "".join(r[:1] for r, _ in out)
        if not re.fullmatch("s?(ua)*u?", initials) or any(not r for r, _ in out):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        if (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, (*out, (new, text))))


def expected(rows):
    chats = {}
    for conv, turn, role, text, *_ in rows:
        chats.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in chats.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        seen, marked = set(), []
        for _, role, text in turns:
            last = re.sub("[\x20\x09-\x0d]+$", "", text)[-1:]
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
            seen.add((role, text))
            marked.append((role, text, fault))
        numbers = [t for t, *_ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        faults = [sum(f == x for *_, f in marked) for x in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        cost, audit, kept = cheapest(marked)
        out[conv] = (gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())
    return out


def test_repairs_match_a_search(spark):
    rng = random.Random(8)
    texts = ["Hello there.", "Why?", "No end", "", " \t", "Sure! ", "\u00a0", "Ends.\n", None, "x" * 50_000 + "."]
    rows = [
        (conv, turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""]), rng.choice(texts), 1)
        for conv in range(400) for turn in rng.sample(range(12), rng.randrange(1, 9))
    ]
    rows += [(500, None, "user", "One.", 1), (501, 3, "user", "Same.", 1), (501, 3, "user", "Same.", 1), (None, 1, "user", "No id.", 1), (None, 2, "assistant", "Yes.", 1)]
    rng.shuffle(rows)
    found = repair_report(repaired(spark.createDataFrame(rows, TYPES).repartition(5)))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected(rows)


def test_long_chat_and_its_turns(spark):
    rows = [(1, k, "user" if k % 2 else "assistant", f"Turn {k}.", 0) for k in range(3000)]
    turns = repaired(spark.createDataFrame(rows, TYPES)).collect()
    assert "".join(t.edit for t in turns) == "I" + "K" * 3000 + "I"
    assert [t.text for t in turns] == ["", *(f"Turn {k}." for k in range(3000)), ""]
    assert "".join(t.role[0] for t in turns) == "ua" * 1501


def test_no_conversations(spark):
    assert repair_report(repaired(spark.createDataFrame([], TYPES))).collect() == []


def test_endings_share_nodes():
    endings = Endings()
    edits = {"": "", "ua": "KK", "sua": "KKK", "a": "IK", "u": "KI", "s": "D", "x": "D", "us": "KR", "uaxua": "KKDKK"}
    assert {word: endings.edits(word) for word in edits} == edits
    assert len({node for node in endings.known.values()}) < len(endings.known)
