"""Conversations brought back to a regular order of roles by the fewest edits."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crema.llm.common import stored

# A regular conversation is a system turn, if any, and then user and assistant in
# turn. For each role's initial: the state that a turn leads to from each state
# it may follow. States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
ORDER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
MUST_GO = "-"  # stands for a blank or repeated turn
DELETE, INSERT, CHANGE_ROLE, LEFT_TRUNCATED = 3, 2, 2, 1
# Solved signatures are sent to every executor up to this many characters, and dealt by signature beyond.
SENT_CHARACTERS = 20_000_000
SPREAD = 64

SOLVED = "signature string, cost long, audit string, sources array<int>, roles array<string>"


class _Node:
    """What is left of a conversation, for each state it may be met in: the least
    cost to its end, the first edit on that way, and the state after it."""

    def __init__(self, turn: str, rest: _Node | None):
        self.rest = rest
        best = [(float("inf"), "", 0)] * 4
        for state in range(4):
            options = []
            if rest is None:
                if state in COMPLETE:
                    options.append((0, "", state))
            else:
                options.append((DELETE + rest.best[state][0], "D", state))
                if turn != MUST_GO:
                    extra = LEFT_TRUNCATED if turn.isupper() else 0
                    for role, after in ORDER.items():
                        if state in after and role == turn.lower():
                            options.append((extra + rest.best[after[state]][0], "K", after[state]))
                        elif state in after and role in ROLES:
                            options.append((CHANGE_ROLE + extra + rest.best[after[state]][0], "R", after[state]))
            best[state] = min(options, default=best[state])
        # At most three turns are ever added in a row, as each state then has had its turn.
        for _ in range(3):
            for role in ROLES:
                for state, after in ORDER[role].items():
                    best[state] = min(best[state], (INSERT + best[after][0], "I", after))
        self.best = best


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each signature. Signatures come sorted from their ends.

    Signatures with a common ending share its nodes, and in this order all that
    share one follow each other. So each node is worked out once, and only
    those of the signature at hand are kept.
    """
    nodes, known = [_Node("", None)], ""
    for batch in batches:
        rows = []
        for signature in batch["signature"].to_pylist():
            backwards = signature[::-1]
            shared = next((i for i, (a, b) in enumerate(zip(backwards, known)) if a != b), min(len(backwards), len(known)))
            del nodes[shared + 1 :]
            for turn in backwards[shared:]:
                nodes.append(_Node(turn, nodes[-1]))
            known = backwards
            node, state, at = nodes[-1], 0, 0
            audit, sources, roles = [], [], []
            while edit := node.best[state][1]:
                state = node.best[state][2]
                audit.append(edit)
                if edit != "I":
                    node, at = node.rest, at + 1
                if edit != "D":
                    sources.append(0 if edit == "I" else at)
                    roles.append(None if edit == "K" else ROLES["u" if state == 2 else "a"])
            rows.append((signature, nodes[-1].best[0][0], "".join(audit), sources, roles))
        columns = list(zip(*rows)) if rows else [[]] * 5
        types = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.string())]
        names = ["signature", "cost", "audit", "sources", "roles"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def solve_signatures(signatures: DataFrame) -> DataFrame:
    """The cheapest edits for each distinct ``signature``, a letter per turn (see ``repair_conversations``)."""
    from_end = F.reverse("signature")
    in_order = signatures.select("signature").distinct().repartitionByRange(from_end).sortWithinPartitions(from_end)
    return in_order.mapInArrow(_solve, SOLVED)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that give it a regular order of roles.

    ``turns`` has conv_id, turn, role and text. A turn is blank (white space only), a
    duplicate (role and text came before), truncated (it does not end in
    ``.``, ``!`` or ``?``), or sound; the first that holds counts. Roles go by
    their first letter. Edits are Keep (free), Rerole (2), Delete (3) and
    Insert of an empty turn (2). Blank and duplicate turns must be deleted, and
    a truncated turn that stays costs 1. Of equally cheap ways the one whose
    audit, the edits' initials, comes first in ASCII order is taken.

    Returns conv_id, gaps (numbers missing between the first and last turn),
    blank, duplicate, truncated, illegal (neighbours that may not follow each
    other), cost, audit and repaired, an array of role and text.

    Turns go by number, NULL first, then role and text. A NULL role or text
    counts as one space; rows with a NULL conv_id are one conversation; other
    columns are ignored. ``ids`` may list further conversations in a column
    conv_id; those without turns come with zeros and nothing repaired.

    Each conversation is first written as one letter per turn. Far fewer of
    these signatures exist than conversations, and each is solved once. A
    conversation must fit into one row, as its repaired form does.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", space("role"), space("text"), F.lit(True).alias("real"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(False).alias("real")).distinct(), allowMissingColumns=True)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "real", "role", "text").orderBy("turn")) > 1
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(*".!?"), "truncated").otherwise("")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin(*ORDER), initial).otherwise("o")
    marked = (
        rows.repartition("conv_id")
        .withColumn("fault", fault)
        .withColumn(
            "sign",
            F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(letter))
            .otherwise(letter),
        )
    )
    count = lambda name: F.count_if(F.col("real") & (F.col("fault") == name)).alias(name)
    spanned = F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn")
    listed = F.array_sort(F.collect_list(F.when(F.col("real"), F.struct("turn", "role", "text", (F.col("sign") == MUST_GO).alias("goes"), "sign"))))
    gathered = marked.groupBy("conv_id").agg(
        F.coalesce(spanned, F.lit(0)).alias("gaps"),
        *map(count, ("blank", "duplicate", "truncated")),
        listed.alias("turns"),
    )
    first_letter = lambda i: F.substring(F.element_at("turns", i)["role"], 1, 1)
    follows = lambda i: F.concat(first_letter(i), first_letter(i + 1)).isin("su", "ua", "au")
    neighbours = F.when(F.size("turns") > 1, F.sequence(F.lit(1), F.size("turns") - 1)).otherwise(F.array().cast("array<int>"))
    conversations = stored(
        gathered.withColumn("illegal", F.size(F.filter(neighbours, lambda i: ~follows(i))).cast("long")).withColumn(
            "signature", F.array_join(F.transform("turns", lambda t: t["sign"]), "")
        )
    )
    solved = stored(solve_signatures(conversations))
    characters = solved.agg(F.sum(F.length("signature") + F.length("audit"))).first()[0] or 0
    if characters <= SENT_CHARACTERS:
        joined = conversations.join(F.broadcast(solved), "signature")
    else:
        part = F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)).cast("int")
        parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
        joined = conversations.withColumn("part", part).join(solved.withColumn("part", parts), ["signature", "part"])
    source = lambda at: F.try_element_at("turns", F.nullif(at, F.lit(0)))
    repaired = F.zip_with(
        "sources",
        "roles",
        lambda at, role: F.struct(
            F.coalesce(role, source(at)["role"]).alias("role"), F.coalesce(source(at)["text"], F.lit("")).alias("text")
        ),
    )
    return joined.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", repaired.alias("repaired")
    )
