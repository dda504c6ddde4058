"""Conversation repair: the cheapest edits that make a damaged conversation alternate again.

A conversation becomes one signature, a letter per row for its role and fault. Signatures are read from the
end, where conversations are most alike: a node of the shared automaton stands for one ending, whatever comes
before it, and leads to the ending that is one row shorter. For each node and each state of the role grammar, the
lowest cost to go and the first letter of the best audit are worked out once, for all conversations with that
ending; following the letters from node to node gives the audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
RUINED, RUINED_COST, NEW_ROLE_COST, CUT_COST = "x", 3, 2, 1
#: Grammar of role initials: nothing, or an optional s and then ua once or more. For each state, where initials lead.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
#: The role that a new or changed row takes in each state.
NEXT_ROLE = ("u", "u", "a", "u")
FAR = 1 << 60

#: For each state: cost to go and first letter of the best audit.
Node = tuple[tuple[int, str], ...]


def _with_inserts(options: list[tuple[int, str]]) -> Node:
    """The best of each state's own option and of rows inserted before it."""
    for _ in STEPS:
        options = [min(own, (options[STEPS[s][NEXT_ROLE[s]]][0] + NEW_ROLE_COST, INSERT)) for s, own in enumerate(options)]
    return tuple(options)


LAST_NODE = _with_inserts([(0, "") if s in ENDS else (FAR, "~") for s in range(len(STEPS))])


def node_before(letter: str, rest: Node) -> Node:
    """The node of an ending that has one more row, ``letter``, before ``rest``."""
    role, cut = letter.lower(), CUT_COST * letter.isupper()
    options = []
    for state, steps in enumerate(STEPS):
        ways = [(rest[state][0] + RUINED_COST, DELETE)]
        if letter != RUINED:
            ways.append((rest[steps[NEXT_ROLE[state]]][0] + NEW_ROLE_COST + cut, REROLE))
            if role in steps:
                ways.append((rest[steps[role]][0] + cut, KEEP))
        options.append(min(ways))
    return _with_inserts(options)


def best_audit(signature: str, nodes: list[Node]) -> str:
    """The edits' letters; ``nodes`` has the end's node first and that of the whole signature last."""
    state, row, audit = 0, 0, []
    while letter := nodes[len(signature) - row][state][1]:
        audit.append(letter)
        if letter in (INSERT, REROLE):
            state = STEPS[state][NEXT_ROLE[state]]
        elif letter == KEEP:
            state = STEPS[state][signature[row].lower()]
        row += letter != INSERT
    return "".join(audit)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and audit of signatures that come sorted from their ends, so that only one path of nodes is held."""
    before, nodes = "", [LAST_NODE]
    for batch in batches:
        costs, audits = [], []
        for signature in batch["signature"].to_pylist():
            shared, most = 0, min(len(signature), len(before))
            while shared < most and signature[-1 - shared] == before[-1 - shared]:
                shared += 1
            del nodes[shared + 1:]
            for letter in reversed(signature[:len(signature) - shared]):
                nodes.append(node_before(letter, nodes[-1]))
            before = signature
            costs.append(nodes[-1][0][0])
            audits.append(best_audit(signature, nodes))
        yield pa.RecordBatch.from_arrays([batch["signature"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["signature", "cost", "audit"])


def audited(signatures: DataFrame) -> DataFrame:
    """``signature``, ``cost`` and ``audit`` of each different signature."""
    n_parts = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ending = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(n_parts, ending).sortWithinPartitions(ending)
            .mapInArrow(_audits, "signature string, cost long, audit string"))


class Repair:
    """Replays an audit over one conversation's rows and hashes the repaired text as it goes."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, 0
        self.hash, self.empty = hashlib.sha256(), True

    def _say(self, role: str, text: str, initial: str) -> None:
        self.state = STEPS[self.state][initial]
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == INSERT:
            initial = NEXT_ROLE[self.state]
            self._say(ROLES[initial], "", initial)
            self.at += 1

    def row(self, role: str, text: str) -> None:
        self.insert()
        letter = self.audit[self.at]
        self.at += 1
        if letter == KEEP:
            self._say(role, text, role[0])
        elif letter == REROLE:
            initial = NEXT_ROLE[self.state]
            self._say(ROLES[initial], text, initial)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: ``facts`` and the hash. Its first row brings the facts and the audit, the others its rows."""
    facts, repair = None, None

    def result(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f for f, _ in rows], kind), pa.array([h for _, h in rows], pa.string())],
                                          ["facts", "repaired_sha256"])

    for batch in batches:
        kind, done = batch.schema.field("facts").type, []
        for new, role, text in zip(batch["facts"], batch["role"], batch["text"], strict=True):
            if new.is_valid:
                if repair:
                    repair.insert()
                    done.append((facts, repair.hash.hexdigest()))
                facts, repair = new.as_py(), Repair(text.as_py())
            else:
                repair.row(role.as_py(), text.as_py())
        yield result(done)
    if repair:
        repair.insert()
        yield result([(facts, repair.hash.hexdigest())])


def last_sign(text: Column) -> Column:
    """The last character that isn't white space; empty if there is none."""
    return F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1))


def repair_conversations(rows: DataFrame, ids: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Faults and cheapest repair of each conversation; ``ids`` adds conversations that have no rows left.

    Rows go by turn, null first, then by role and by a digest of their text. Each row's first fault counts: blank, a
    ``duplicate`` of an earlier row's role and text, or ``truncated``, which ends without . ! or ?. ``gaps`` counts the turns
    missing between the first and the last, ``illegal`` the neighbours whose roles don't follow each other. An audit has
    one letter per edit: Keep costs 0, Rerole 2, Delete 3 (blank and duplicate rows must go) and Insert 2; truncated rows that
    stay cost 1. Of the cheapest audits the first in ASCII order is taken. A null role or text counts as one space, a null key
    as a conversation of its own. Other columns are ignored. Audit and signature hold one letter per row, so a
    conversation's letters, though not its texts, are in memory at once.
    """
    said = rows.select(F.col(key).alias("id"), F.col(turn).cast("long").alias("turn"),
                       F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    said = said.withColumn("digest", F.unhex(F.md5("text")))
    earlier = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn"))
    last = last_sign(F.col("text"))
    marked = said.select("id", "turn", "role", "digest", last.alias("last"), F.left("role", F.lit(1)).alias("initial")) \
        .withColumn("copy", earlier)
    fault = (F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise(""))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    marked = marked.select("id", F.struct("turn", "role", "digest", "copy", fault.alias("fault"), known.alias("initial")).alias("row"))
    if ids is not None:
        marked = marked.unionByName(ids.select(F.col(key).alias("id")).distinct(), allowMissingColumns=True)
    letter = lambda r: (F.when(r["fault"].isin("blank", "duplicate"), RUINED)
                        .when(r["fault"] == "truncated", F.upper(r["initial"])).otherwise(r["initial"]))
    count = lambda name: F.size(F.filter("rows", lambda r: r["fault"] == name)).cast("long").alias(name)
    turns = F.array_compact(F.transform("rows", lambda r: r["turn"]))
    followed = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    facts = (marked.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
             .withColumn("initials", F.array_join(F.transform("rows", lambda r: r["initial"]), ""))
             .select("id", F.array_join(F.transform("rows", letter), "").alias("signature"),
                     F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns)), F.lit(0)).alias("gaps"),
                     count("blank"), count("duplicate"), count("truncated"),
                     F.greatest(F.length("initials") - 1 - followed, F.lit(0)).cast("long").alias("illegal")))
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    repaired = (facts.join(audited(facts), "signature")
                .select("id", F.struct("id", *names).alias("facts"), F.col("audit").alias("text"))
                .unionByName(said.select("id", "turn", "role", "digest", "text"), allowMissingColumns=True)
                .repartition("id").sortWithinPartitions("id", F.col("facts").isNull(), "turn", "role", "digest")
                .select("facts", "role", "text"))
    result = repaired.mapInArrow(_repaired, repaired.select("facts", F.lit("").alias("repaired_sha256")).schema)
    return result.select(F.col("facts.id").alias(key), *[f"facts.{n}" for n in names], "repaired_sha256")
