"""Repair of damaged conversations with the fewest edits, worked out once for all conversations that end alike.

A conversation should hold an optional system turn, then user and assistant turns in pairs. Each turn is one letter, its role
and fault, and a conversation is a word. Words are read from their ends: in order of their endings, every word
shares the nodes of its longest ending with the word before it, and nodes from which all repairs cost alike are one. A
node knows, for each state of the grammar, the cost to go and the first edit of the best repair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import saved

#: What may be a word's white space; other white space counts as text.
SPACE = r"\x20\x09-\x0D"
#: Grammar states: nothing yet, after a system, a user and an assistant turn. Where roles lead, and what may come last.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
LAST = (0, 3)
#: The role that a changed or inserted turn gets in each state, and the state after it.
GIVEN, AFTER = ("user", "user", "assistant", "user"), (2, 2, 3, 2)
#: Keep, rerole, delete, insert; a truncated turn that stays costs as much again as an inserted one.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
#: The letter of a turn that has to go.
GONE = "x"

Node = tuple[tuple[int, ...], str]


def with_inserts(options: list[tuple[int, str]]) -> Node:
    """The best option of each state, once turns may be inserted before going on; equal costs go by letter."""
    for _ in STEPS:
        options = [min(best, (options[AFTER[q]][0] + COSTS["I"], "I")) for q, best in enumerate(options)]
    return tuple(cost for cost, _ in options), "".join(edit for _, edit in options)


class Endings:
    """Nodes of the endings of one word after another; a turn before a node leads to the same node for every word."""

    def __init__(self) -> None:
        end = with_inserts([(0 if q in LAST else 10**6, ".") for q in range(len(STEPS))])
        self.nodes: list[Node] = [end]
        self.word = ""
        self.known: dict[tuple[Node, str], Node] = {}

    def before(self, node: Node, turn: str) -> Node:
        """The node of the ending that starts with `turn` and goes on with `node`. Costs are relative to the cheapest
        state, so that there are few different nodes."""
        if (node, turn) not in self.known:
            costs = node[0]
            options = []
            for q, leads in enumerate(STEPS):
                ways = [(costs[q] + COSTS["D"], "D")]
                if turn != GONE:
                    more = TRUNCATED if turn.isupper() else 0
                    ways.append((costs[AFTER[q]] + COSTS["R"] + more, "R"))
                    if turn.lower() in leads:
                        ways.append((costs[leads[turn.lower()]] + COSTS["K"] + more, "K"))
                options.append(min(ways))
            found, edits = with_inserts(options)
            self.known[node, turn] = tuple(c - min(found) for c in found), edits
        return self.known[node, turn]

    def edits(self, word: str) -> str:
        """The cheapest edits of `word`, the least by letter among equals."""
        ending = word[::-1]
        shared = len(commonprefix([ending, self.word]))
        del self.nodes[shared + 1 :]
        for turn in ending[shared:]:
            self.nodes.append(self.before(self.nodes[-1], turn))
        self.word = ending
        out = []
        state, left = 0, len(word)
        while left or state not in LAST:
            edit = self.nodes[left][1][state]
            out.append(edit)
            if edit in "RI":
                state = AFTER[state]
            elif edit == "K":
                state = STEPS[state][word[-left].lower()]
            left -= edit != "I"
        return "".join(out)


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows together in one task, by turn, role and a hash of the text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "tie")


def with_faults(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, tie, fault (blank, duplicate, truncated or empty) and letter of every row."""
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(again, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise("")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    return rows.select("*", F.xxhash64("text").alias("tie"), fault.alias("fault")).withColumn("letter", letter)


def words(turns: DataFrame) -> DataFrame:
    """conv_id and word: the letters of each conversation's turns, one byte a turn."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: object = None
        letters: list[str] = []
        for batch in batches:
            ids, found = [], []
            for conv, letter in zip(batch["conv_id"].to_pylist(), batch["letter"].to_pylist()):
                if conv != now and letters:
                    ids.append(now)
                    found.append("".join(letters))
                    letters = []
                now = conv
                letters.append(letter)
            yield pa.record_batch([pa.array(ids, batch["conv_id"].type), pa.array(found, pa.string())], ["conv_id", "word"])
            kind = batch["conv_id"].type
        if letters:
            yield pa.record_batch([pa.array([now], kind), pa.array(["".join(letters)])], ["conv_id", "word"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return in_order(turns.select("conv_id", "turn", "role", "tie", "letter")).mapInArrow(join, f"conv_id {id_type}, word string")


def cheapest_edits(found: DataFrame) -> DataFrame:
    """word and edits for every distinct `word`; words with the same ending follow each other in one task."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            yield pa.record_batch([batch["word"], pa.array(map(endings.edits, batch["word"].to_pylist()), pa.string())], ["word", "edits"])

    ordered = found.select("word").distinct().repartitionByRange(F.reverse("word")).sortWithinPartitions(F.reverse("word"))
    return ordered.mapInArrow(repair, "word string, edits string")


def repaired(conversations: DataFrame) -> DataFrame:
    """All turns with the edit that repairs their conversation: conv_id, turn, old_role, role, text, fault and edit.

    Edits are K (keep), R (another role), D (delete: the row is listed but gone) and I (an inserted turn without
    text; turn and old_role are NULL). Blank turns and those whose role and text came before have to go; truncated
    ones, which do not end in `.`, `!` or `?`, cost more to keep. Of equally cheap repairs, that whose edits
    come first by letter is taken. Rows of a conversation are in order and in one partition, and stay so in narrow steps.

    A NULL role or text counts as one space. A NULL turn comes first, equal turns go by role and text hash. NULL is a
    conv_id of its own. A role is told by its first letter: s, u or a.
    """
    turns = saved(with_faults(conversations), "turns")
    found = saved(words(turns), "turn-words")
    edits = found.join(saved(cheapest_edits(found), "turn-edits"), "word").select("conv_id", "edits")
    rows = turns.select("conv_id", "turn", "role", "tie", "text", "fault", F.lit(1).alias("part"), F.lit(None).cast("string").alias("edits"))
    # Each conversation's edits come as a row ahead of its turns.
    heads = edits.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "role", "tie", "text", "fault")], F.lit(0).alias("part"), "edits")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, todo, at, state = None, "", 0, 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, state
            while todo[at : at + 1] == "I":
                yield now, None, None, GIVEN[state], "", "", "I"
                at, state = at + 1, AFTER[state]

        kinds = None
        for batch in batches:
            out: list[tuple] = []
            kinds = [batch[c].type if c in ("conv_id", "turn") else pa.string() for c in names]
            for conv, turn, role, text, fault, part, given in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "part", "edits"))):
                if not part:
                    now, todo, at, state = conv, given, 0, 0
                    out += inserted()
                    continue
                step, new = todo[at], role
                at += 1
                if step == "R":
                    new, state = GIVEN[state], AFTER[state]
                elif step == "K":
                    state = STEPS[state][role[0]]
                out.append((conv, turn, role, new, text, fault, step))
                out += inserted()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(names), kinds)], names)

    names = ["conv_id", "turn", "old_role", "role", "text", "fault", "edit"]
    types = {c: conversations.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return in_order(rows.unionByName(heads), "part").mapInArrow(edit, ", ".join(f"{c} {types.get(c, 'string')}" for c in names))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns`, as `repaired` gives them.

    conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate, truncated (turns with
    that fault); illegal (neighbours whose roles may not follow each other); cost and audit (the edits in order);
    repaired_sha256 (of the repaired turns as `role:text`, joined by line feeds).
    """
    legal = {"su", "ua", "au"}
    faults = ("blank", "duplicate", "truncated")

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}

        def told() -> tuple:
            gaps = held["last"] - held["first"] + 1 - held["turns"] if held["turns"] else 0
            return held["conv"], gaps, *(held[f] for f in faults), held["illegal"], held["cost"], "".join(held["audit"]), held["hash"].hexdigest()

        def batched(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names)

        for batch in batches:
            kind = batch["conv_id"].type
            done = []
            for conv, turn, old, role, text, fault, edit in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "old_role", "role", "text", "fault", "edit"))):
                if not held or conv != held["conv"]:
                    if held:
                        done.append(told())
                    held = {"conv": conv, "turns": 0, "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(), "before": None, "empty": True} | dict.fromkeys(faults, 0)
                held["audit"].append(edit)
                held["cost"] += COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if edit != "D":
                    held["hash"].update(f"{'' if held['empty'] else chr(10)}{role}:{text}".encode("utf-8", "replace"))
                    held["empty"] = False
                if edit == "I":
                    continue
                if fault:
                    held[fault] += 1
                held["illegal"] += held["before"] is not None and held["before"] + old[:1] not in legal
                held["before"] = old[:1]
                if turn is not None:
                    held["turns"] += not held["turns"] or turn != held["last"]
                    held.setdefault("first", turn)
                    held["last"] = turn
            yield batched(done)
        if held:
            yield batched([told()])

    names = ["conv_id", "gaps", *faults, "illegal", "cost", "audit", "repaired_sha256"]
    id_type = turns.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in names[1:-2])
    return turns.mapInArrow(tell, f"conv_id {id_type}, {longs}, audit string, repaired_sha256 string")
