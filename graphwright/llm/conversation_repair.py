"""Repair the turn order of conversations at the least cost, by weighted interval parsing.

A sound conversation is empty, or an optional system turn and then pairs of a user's
and an assistant's turn. Turns may be kept, given another role, deleted, or inserted.
The repair grammar is in Chomsky normal form: a symbol ``(p, q)`` stands for all
repaired spans that lead from state ``p`` of the turn order to state ``q``, so its only
rules are ``(p, q) -> (p, r) (r, q)``. Each span of turns has a cell with the cheapest
edits for every symbol, the first in byte order on a tie. Cells of single turns include
any insertions around them, and are combined bottom-up by span length. As there is a
symbol for every pair of states, each split of a span gives the same cell, so one
split suffices and a conversation of n turns needs n - 1 combinations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphwright.session import cut_lineage

#: States after nothing, a system turn, a user's turn and an assistant's turn, and the turns that may follow.
NEXT = {"-": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SOUND_ENDS = ("-", "a")
RULES = [((p, q), (p, r), (r, q)) for p in NEXT for r in NEXT for q in NEXT]
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\f\r"
#: Spans of up to this many turns recur often; their cells are remembered.
SHORT = 8

#: The cheapest (cost, edits) for each symbol that can span some turns.
Cell = dict[tuple[str, str], tuple[int, str]]


def _combine(left: Cell, right: Cell) -> Cell:
    out: Cell = {}
    for symbol, first, second in RULES:
        if first in left and second in right:
            (a, x), (b, y) = left[first], right[second]
            if symbol not in out or (a + b, x + y) < out[symbol]:
                out[symbol] = a + b, x + y
    return out


@lru_cache(1)
def _insertions() -> Cell:
    """The cell of no turns at all: whatever insertions alone can span."""
    one = {(p, p): (0, "") for p in NEXT}
    one |= {(p, q): (INSERT_COST, "I") for p in NEXT for x, q in NEXT[p].items() if x in ROLES}
    cell = one
    while (wider := _combine(cell, one)) != cell:
        cell = wider
    return cell


@lru_cache(1 << 16)
def _short_cell(letters: str) -> Cell:
    if len(letters) > 1:
        half = len(letters) // 2
        return _combine(_short_cell(letters[:half]), _short_cell(letters[half:]))
    role, extra = letters.lower(), TRUNCATED_COST * letters.isupper()
    cell: Cell = {(p, p): (DELETE_COST, "D") for p in NEXT}
    for p in NEXT if role != "x" else ():
        for x, q in NEXT[p].items():
            if x == role:
                cell[p, q] = extra, "K"
            elif x in ROLES:
                cell[p, q] = extra + RENAME_COST, "R"
    return _combine(_combine(_insertions(), cell), _insertions())


def cheapest_repair(letters: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: K keeps, R gives another role, D deletes, I inserts a turn.

    ``letters`` has one letter for each turn: ``s``, ``u`` or ``a`` for its role, ``o``
    for another role, upper case if its text is cut off, and ``x`` if it has to go.
    """
    cells = [_short_cell(letters[k : k + SHORT]) for k in range(0, len(letters), SHORT)]
    while len(cells) > 1:
        cells = [_combine(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return min(cells[0][end] for end in (("-", e) for e in SOUND_ENDS) if end in cells[0]) if cells else (0, "")


def _turns(turns: DataFrame, conversation: str) -> DataFrame:
    """The columns that count, null roles and texts as empty ones."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select(F.col(f"`{conversation}`").alias("id"), "turn", role.alias("role"), text.alias("text"))


def diagnose(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Faults of each conversation, and the cheapest edits that put its turn order right; one row each.

    ``turns`` holds turn, role and text; the order within a conversation is by turn,
    nulls first, then role and text. Returns the id and, as longs: ``gaps``, numbers
    missing between the first and last turn; ``blank`` turns; ``duplicate`` ones, whose
    role and text came before; ``truncated`` ones, which end without ``.``, ``!`` or
    ``?``, each turn counted under its first fault; ``illegal``, neighbours whose roles
    can't follow each other; and ``cost``; then the edits as ``audit``. Blank and
    duplicate turns have to be deleted. An empty table has no conversations.
    """
    rows = _turns(turns, conversation)
    order = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    seen = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    body, initial = F.rtrim("text", F.lit(WHITE)), F.substring("role", 1, 1)
    last = F.substring(body, -1, 1)
    fault = F.when(body == "", "blank").when(F.row_number().over(seen) > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    judged = rows.withColumn("fault", fault).select(
        "id", "turn", "fault",
        F.row_number().over(order).alias("place"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter).alias("letter"),
        (~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")).alias("illegal"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
    )
    count = lambda wanted: F.count(F.when(wanted, 1))
    span = F.max("turn") - F.min("turn") + 1 - count(F.col("turn").isNotNull() & F.col("new_turn"))
    found = judged.groupBy("id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("letters"),
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [cheapest_repair(x) for x in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [*batch.columns[:-1], pa.array([c for c, _ in best], pa.int64()), pa.array([a for _, a in best], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "cost", "audit"])

    kind = rows.schema["id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return found.mapInArrow(repair, f"id {kind}, {counts}, audit string").withColumnRenamed("id", conversation)


def repaired_turns(turns: DataFrame, diagnosis: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns after the edits that ``diagnose`` found: (id, place from 1, edit, role, text).

    Each conversation's turns lie together and in order. They pass by as a stream, so
    a long conversation needs no more memory than its edits, one letter a turn.
    """
    rows = _turns(turns, conversation).withColumn("audit", F.lit(None).cast("string"))
    edits = diagnosis.select(F.col(f"`{conversation}`").alias("id"), "audit")
    together = rows.unionByName(edits, allowMissingColumns=True).repartition("id")
    together = together.sortWithinPartitions("id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, edits, before, place = None, iter(()), "", 0
        out: list[tuple] = []

        def insert() -> str | None:
            """Adds the turns to insert here and gives the edit that follows."""
            for step in edits:
                if step != "I":
                    return step
                add("I", None, "")
            return None

        def add(step: str, role: str | None, text: str) -> None:
            nonlocal before, place
            role = role if role is not None else ROLES["a" if before == "u" else "u"]
            before, place = role[:1], place + 1
            out.append((own, place, step, role, text))

        def batch_of(schema: pa.Schema) -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 5
            kinds = (schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string())
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "place", "edit", "role", "text"])

        schema = None
        for batch in batches:
            schema = batch.schema
            for key, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text", "audit"))):
                if audit is not None:
                    insert()
                    own, edits, before, place = key, iter(audit), "", 0
                elif (step := insert()) != "D":
                    add(step, role if step == "K" else None, text)
            yield batch_of(schema)
        if schema is not None:
            insert()
            yield batch_of(schema)

    kind = rows.schema["id"].dataType.simpleString()
    found = together.select("id", "role", "text", "audit").mapInArrow(edit, f"id {kind}, place long, edit string, role string, text string")
    return found.withColumnRenamed("id", conversation)


def transcript_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(id, repaired_sha256)``: SHA-256 of each conversation's ``role:text`` lines, for turns as ``repaired_turns`` leaves them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, running = None, None
        for batch in batches:
            ids, digests = [], []
            for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 1:
                    if running is not None:
                        ids.append(own)
                        digests.append(running.hexdigest())
                    own, running = key, hashlib.sha256()
                running.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            last = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array(ids, last), pa.array(digests, pa.string())], names=names)
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own], last), pa.array([running.hexdigest()])], names=names)

    names = [conversation, "repaired_sha256"]
    rows = repaired.select(f"`{conversation}`", "place", "role", "text")
    return rows.mapInArrow(digest, f"`{conversation}` {rows.schema[0].dataType.simpleString()}, repaired_sha256 string")


def repair_summary(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What ``diagnose`` returns, and the digest of each conversation after repair; that of the empty text if nothing is left."""
    diagnosis = cut_lineage(diagnose(turns, conversation))
    digests = transcript_digests(repaired_turns(turns, diagnosis, conversation), conversation)
    digests = digests.select(F.col(f"`{conversation}`").alias("__own"), "repaired_sha256")
    found = diagnosis.join(digests, F.col(f"`{conversation}`").eqNullSafe(F.col("__own")), "left").drop("__own")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
