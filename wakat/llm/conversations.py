"""Repairing the order of speakers in conversations.

A sound conversation is empty or has an optional system turn and then pairs of a user's
and an assistant's turn.  Rows can be kept, given another role, deleted, or have empty
turns put between them, each at a price; the cheapest way wins, and of equally cheap ones
the first in alphabetical order of its letters.

What can be done with a row depends only on its kind: its role's first letter and its
fault.  So each conversation is a sequence of kinds.  Re-Pair (:mod:`wakat.llm.grammar`)
puts these into rules that many conversations share.  A rule's table says, for each two
states of the pattern, what leading from one to the other costs and with which letters.
Two tables are joined by taking the least sums, so each rule is worked out once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from wakat.llm.grammar import compress

DELETE, INSERT, KEEP, REROLE = "DIKR"
PRICES = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Price of leaving a truncated row in.
TRUNCATED = 5

#: States: nothing yet, after a system turn, after a user's, after an assistant's.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
SOUND = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = "sua"
#: Kinds of rows: those that must go, then each initial (or another) without and with truncation.
MUST_GO, KINDS = 0, 9

#: A way through some rows: its price and its letters.  Letters are a rope, nested pairs
#: of strings, so that joining ways copies none.
Way = tuple[int, object]
Table = dict[tuple[int, int], Way]


def letters(rope) -> str:
    """The text of a rope."""
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += [part[1], part[0]]
    return "".join(parts)


def _better(a: Way, b: Way | None) -> bool:
    if b is None or a[0] != b[0]:
        return b is None or a[0] < b[0]
    return a[1] is not b[1] and letters(a[1]) < letters(b[1])


def joined(first: Table, second: Table) -> Table:
    """The table of rows of ``first`` followed by those of ``second``.  Equally cheap ways
    between the same states are never one the beginning of the other, so joining keeps
    their order."""
    best: Table = {}
    for (i, k), (price, rope) in first.items():
        for j in NEXT:
            if (k, j) in second:
                more, rest = second[k, j]
                way = (price + more, (rope, rest) if rope and rest else rope or rest)
                if _better(way, best.get((i, j))):
                    best[i, j] = way
    return best


@cache
def inserted() -> Table:
    """Any number of turns put in."""
    best: Table = {(i, i): (0, "") for i in NEXT}
    for _ in NEXT:
        for (i, k), (price, rope) in list(best.items()):
            for role, j in NEXT[k].items():
                way = (price + PRICES[INSERT], rope + INSERT)
                if role in ROLES and _better(way, best.get((i, j))):
                    best[i, j] = way
    return best


def kind_table(kind: int) -> Table:
    """One row of a kind, with what is put in before it."""
    best: Table = {(i, i): (PRICES[DELETE], DELETE) for i in NEXT}
    if kind != MUST_GO:
        truncated, initial = divmod(kind - 1, 4)
        for i, moves in NEXT.items():
            for role, j in moves.items():
                same = role == INITIALS[initial:initial + 1]
                if same or role in ROLES:
                    way = (PRICES[KEEP if same else REROLE] + TRUNCATED * truncated, KEEP if same else REROLE)
                    if _better(way, best.get((i, j))):
                        best[i, j] = way
    return joined(inserted(), best)


def cheapest_repairs(kinds: np.ndarray, ends: np.ndarray) -> list[tuple[int, str]]:
    """Price and letters of the best repair of each conversation ``kinds[ends[i - 1]:ends[i]]``."""
    grammar = compress(kinds, ends, KINDS)
    tables = [kind_table(k) for k in range(KINDS)]
    for left, right in zip(grammar.left.tolist(), grammar.right.tolist()):
        tables.append(joined(tables[left], tables[right]))
    known: dict[bytes, tuple[int, str]] = {}
    out, first = [], 0
    for last in grammar.ends.tolist():
        symbols = grammar.symbols[first:last]
        same = symbols.tobytes()
        if same not in known:
            level = [tables[s] for s in symbols.tolist()] + [inserted()]
            while len(level) > 1:  # halves are joined first, so that ropes stay shallow
                level = [joined(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
            price, rope = min((level[0][0, j][0], letters(level[0][0, j][1])) for j in SOUND if (0, j) in level[0])
            known[same] = price, rope
        out.append(known[same])
        first = last
    return out


def _rows(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows with NULL roles and texts as one space, and each row's fault."""
    named = rows.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return named.withColumn("last", last)


def _digest():
    return F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))


def conversation_faults(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """Columns conv, turn, initial, fault and digest (of role and text) of each row.

    A row is blank without any character but ASCII white space, a duplicate if its
    conversation had its role and text before, and truncated if it does not end with a
    full stop, exclamation or question mark.  The first that holds is its fault."""
    # The digest leaves the text behind, so that few bytes are shuffled.
    narrow = _rows(rows, conversation, turn, role, text).select(
        "conv", "turn", F.substring("role", 1, 1).alias("initial"), "last",
        _digest().alias("digest"))
    again = F.row_number().over(Window.partitionBy("conv", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", "blank").when(again, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated").otherwise("")
    return narrow.select("conv", "turn", "initial", fault.alias("fault"), "digest")


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", batch_rows: int = 1_000_000) -> DataFrame:
    """One row for each conversation: gaps in its turn numbers, its blank, duplicate and
    truncated rows, neighbours that may not follow each other, and the cheapest repair's
    cost and audit, the letters of its edits in order (K keep, R other role, D delete, I
    insert).

    Rows are taken by turn, NULL first, and at the same turn by the role's initial and a
    digest of role and text.  NULL roles and texts count as one space; NULL turns count for
    no gap.  Rows with a NULL conversation form one conversation.  Other columns are not
    read.  A task holds ``batch_rows`` rows, or one longer conversation, without texts: its
    audit, a letter for each row, is a single value anyway."""
    faults = conversation_faults(rows, conversation, turn, role, text)
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("initial"), F.col("digest"), F.col("fault") == "duplicate"]
    narrow = (faults.repartition("conv").sortWithinPartitions(*order)
              .select("conv", F.col("turn").cast("long").alias("turn"), "initial", "fault"))
    name, kind = conversation, faults.schema["conv"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, "conv", batch_rows):
            ends, turns = _ends(part.column("conv")), part.column("turn")
            first = np.zeros(part.num_rows, bool)
            first[0], first[ends[:-1]] = True, True
            owner = np.cumsum(first) - 1
            initial = pc.fill_null(pc.index_in(part.column("initial"), pa.array(list(INITIALS))), 3).to_numpy(zero_copy_only=False)
            fault = pc.index_in(part.column("fault"), pa.array(FAULTS)).to_numpy(zero_copy_only=False)
            count = lambda flags: np.bincount(owner[flags], minlength=len(ends))
            number = np.asarray(pc.fill_null(turns, 0))
            known = np.asarray(pc.is_valid(turns))
            distinct = known & (first | (number != np.roll(number, 1)) | ~np.roll(known, 1))
            lowest, highest = np.full(len(ends), np.iinfo(np.int64).max), np.full(len(ends), np.iinfo(np.int64).min)
            np.minimum.at(lowest, owner[known], number[known])
            np.maximum.at(highest, owner[known], number[known])
            some = count(known) > 0
            gaps = np.where(some, np.where(some, highest, 0) - np.where(some, lowest, 0) + 1 - count(distinct), 0)
            before = np.roll(initial, 1)
            follows = ((before == 0) & (initial == 1)) | ((before == 1) & (initial == 2)) | ((before == 2) & (initial == 1))
            kinds = np.where((fault == 1) | (fault == 2), MUST_GO, 1 + initial + 4 * (fault == 3))
            best = cheapest_repairs(kinds, ends)
            yield pa.RecordBatch.from_arrays(
                [part.column("conv").take(pa.array(ends - 1)), *(pa.array(c, pa.int64()) for c in
                 (gaps, count(fault == 1), count(fault == 2), count(fault == 3), count(~first & ~follows), [b[0] for b in best])),
                 pa.array([b[1] for b in best], pa.string())],
                names=[name, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return narrow.mapInArrow(repair, f"`{name}` {kind}, {_REPORT}")


def _ends(keys: pa.Array) -> np.ndarray:
    """Where each group of equal neighbours ends."""
    differ = pc.run_end_encode(keys)
    return np.asarray(differ.run_ends).astype(np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Gather sorted batches to at least ``rows`` rows that end with the end of a group."""
    gathered = lambda: pa.Table.from_batches(held).combine_chunks().to_batches()[0]
    held, size, limit = [], 0, rows
    for batch in batches:
        if not batch.num_rows:
            continue
        held, size = held + [batch], size + batch.num_rows
        if size >= limit:
            table = gathered()
            ends = _ends(table.column(key))
            if len(ends) > 1:
                yield table.slice(0, int(ends[-2]))
                table = table.slice(int(ends[-2]))
            held, size = [table], table.num_rows
            limit = max(rows, 2 * size)  # one long group isn't looked through again for each batch
    if held:
        yield gathered()


def repair_conversations(rows: DataFrame, plan: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The repaired conversations, given the ``plan`` that ``plan_repairs`` made for ``rows``:
    ``conversation``, position (from 0), role and text of each turn, those of a
    conversation one after the other.  Turns put in have an empty text.

    Texts stream through the tasks in order, after their conversation's audit, so no
    conversation is held in memory."""
    texts = _rows(rows, conversation, turn, role, text).select(
        "conv", F.lit(1).alias("part"), "turn", F.substring("role", 1, 1).alias("initial"), _digest().alias("digest"), "role", "text")
    audits = plan.select(F.col(conversation).alias("conv"), F.lit(0).alias("part"), F.col("audit").alias("text"))
    stream = (texts.unionByName(audits, allowMissingColumns=True).repartition("conv")
              .sortWithinPartitions("conv", "part", F.col("turn").asc_nulls_first(), "initial", "digest").select("conv", "part", "role", "text"))
    schema = pa.schema([("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, 0, 0
        for batch in batches:
            source, out = [], ([], [], [])

            def put(i, name, value):
                nonlocal state, position
                state = NEXT[state][name[0]]
                source.append(i)
                for column, v in zip(out, (position, name, value)):
                    column.append(v)
                position += 1

            def insert(i):
                nonlocal at
                while at < len(audit) and audit[at] == INSERT:
                    put(i, ROLES["a" if state == 2 else "u"], "")
                    at += 1

            columns = (batch.column(c) for c in ("part", "role", "text"))
            for i, (part, name, value) in enumerate(zip(*(c.to_pylist() for c in columns))):
                if part == 0:
                    audit, at, state, position = value, 0, 0, 0
                else:
                    edit_of_row, at = audit[at], at + 1
                    if edit_of_row != DELETE:
                        put(i, name if edit_of_row == KEEP else ROLES["a" if state == 2 else "u"], value)
                insert(i)
            keys = batch.column("conv").take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, t) for c, t in zip(out, schema.types))],
                                             names=[conversation, *schema.names])

    return stream.mapInArrow(edit, f"`{conversation}` {texts.schema['conv'].dataType.simpleString()}, position long, role string, text string")


def conversation_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation that has turns, written as lines of role, colon and
    text.  ``repaired`` must be as ``repair_conversations`` returns it, in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            keys, done = batch.column(conversation), []
            lines = zip(batch.column("position").to_pylist(), batch.column("role").to_pylist(), batch.column("text").to_pylist())
            for i, (position, name, value) in enumerate(lines):
                if position == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = keys[i], hashlib.sha256()
                running.update(("\n" * (position > 0) + name + ":" + value).encode())
            yield _digest_batch(done, keys.type)
        if running:
            yield _digest_batch([(current, running.hexdigest())], current.type)

    def _digest_batch(done, kind):
        return pa.RecordBatch.from_arrays([pa.array([k.as_py() for k, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=[conversation, "repaired_sha256"])

    kind = repaired.schema[conversation].dataType.simpleString()
    return repaired.mapInArrow(digest, f"`{conversation}` {kind}, repaired_sha256 string")
