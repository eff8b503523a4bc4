"""Cheapest repair of conversations, with one transfer matrix for each repeated pattern of roles and faults.

Every turn becomes a symbol for its role and fault. Re-Pair replaces the most frequent pairs of symbols by new ones, over all
conversations at once. A symbol has a min-plus matrix: the least cost, and the edits, that lead from one state of the dialogue to
another. The matrix of a pair is the product of its parts' matrices, so a pattern is worked out once for all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcoflow.llm.common import stored

BLANKS = " \t\n\x0b\f\r"
#: Turns whose symbols form one sequence, and pairs that the grammar names at most; other symbols are used as they are.
BLOCK_TURNS, MAX_RULES = 1024, 48
FIRST_RULE = 0xE000

#: Cost of a deleted, inserted or reassigned turn, and of a truncated one that stays.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: States: nothing said, and the role that spoke last. A repaired dialogue ends in one of ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES, ENDS = range(4), (START, ASSISTANT)

#: An entry holds the cost, the place of its edits in ASCII order among those of its row, and the edits as a rope of pairs.
Entry = tuple[int, int, object]
Matrix = list[list[Entry | None]]


def _answer(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _ranked(row: list[tuple | None]) -> list[Entry | None]:
    order = sorted(entry[1] for entry in row if entry)
    return [entry and (entry[0], order.index(entry[1]), entry[2]) for entry in row]


def _insertions(state: int) -> Iterator[tuple[int, int, str]]:
    """State, cost and edits after none to three inserted turns; more would only come back to a state."""
    for n in range(4):
        yield state, n * INSERT, "I" * n
        state = _answer(state)


def turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, with any turns inserted before it.

    Symbols are the initials s, u and a, o for other roles, in upper case for truncated turns, and x for turns that must go.
    """
    extra = TRUNCATED if symbol.isupper() else 0
    kept = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}.get(symbol.lower(), {})
    rows = []
    for start in STATES:
        best: list[tuple | None] = [None] * 4
        for state, cost, edits in _insertions(start):
            ways = [(state, DELETE, "D")]
            if symbol != "x":
                ways.append((_answer(state), REROLE + extra, "R"))
                ways += [(kept[state], extra, "K")] if state in kept else []
            for end, more, edit in ways:
                way = (cost + more, edits + edit, edits + edit)
                best[end] = min(best[end] or way, way)
        rows.append(_ranked(best))
    return rows


def product(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product; of equal costs, the edits that come first in ASCII order win.

    Equally dear edits of the same turns never begin with one another, so comparing their parts compares them whole.
    """
    rows = []
    for row in a:
        best: list[tuple | None] = [None] * 4
        for x, onward in zip(row, b):
            for end, y in enumerate(onward):
                if x and y:
                    way = (x[0] + y[0], (x[1], y[1]), (x[2], y[2]))
                    best[end] = way if best[end] is None or way[:2] < best[end][:2] else best[end]
        rows.append(_ranked(best))
    return rows


def flatten(rope: object) -> str:
    parts, left = [], [rope]
    while left:
        piece = left.pop()
        if isinstance(piece, str):
            parts.append(piece)
        else:
            left += [piece[1], piece[0]]
    return "".join(parts)


class Grammar:
    """Pairs of symbols with names of their own, and the matrix of every symbol, worked out from the parts upward."""

    def __init__(self, pairs: list[str]) -> None:
        self.rules = [(pair, chr(FIRST_RULE + i)) for i, pair in enumerate(pairs)]
        self.matrices = {symbol: turn_matrix(symbol) for symbol in "suaoSUAOx"}
        for pair, name in self.rules:
            self.matrices[name] = product(self.matrices[pair[0]], self.matrices[pair[1]])

    def repair(self, sequences: tuple[str, ...]) -> tuple[int, str]:
        """Least cost and edits for the turns of one conversation, given as sequences of symbols."""
        found: Matrix = [[(0, 0, ""), None, None, None]]
        for sequence in sequences:
            for pair, name in self.rules:
                sequence = sequence.replace(pair, name)
            found = reduce(product, map(self.matrices.__getitem__, sequence), found)
        ways = [
            (entry[0] + cost, entry[1], edits, entry[2])
            for state, entry in enumerate(found[0])
            if entry
            for end, cost, edits in _insertions(state)
            if end in ENDS
        ]
        cost, _, edits, rope = min(ways, key=lambda way: way[:3])
        return cost, flatten((rope, edits))


def frequent_pairs(sequences: DataFrame, max_rules: int = MAX_RULES) -> list[str]:
    """Pairs of symbols for a `Grammar`, most frequent first, from the column `sequence`.

    Each pass counts all neighbours in Spark and takes the most frequent pairs that cannot overlap, until none occurs twice.
    """
    pairs: list[str] = []
    coded = sequences.select(F.col("sequence").alias("code"))
    while len(pairs) < max_rules:
        places = F.sequence(F.lit(1), F.length("code") - 1)
        met = coded.where(F.length("code") > 1).select(F.explode(F.transform(places, lambda i: F.substr("code", i, F.lit(2)))).alias("pair"))
        counts = met.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair")
        chosen: list[str] = []
        for (pair, _) in counts.limit(max_rules).collect():
            if all(pair[0] != p[1] and pair[1] != p[0] for p in chosen) and len(pairs) + len(chosen) < max_rules:
                chosen.append(pair)
        if not chosen:
            break
        for pair in chosen:
            coded = coded.select(F.replace("code", F.lit(pair), F.lit(chr(FIRST_RULE + len(pairs)))).alias("code"))
            pairs.append(pair)
    return pairs


def _sum(condition: Column) -> Column:
    return F.sum(condition.cast("long"))


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Symbols and fault counts of each block of a conversation's turns, in the order of `repair_conversations`."""
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    initial, said = F.substring("role", 1, 1), F.rtrim("text", F.lit(BLANKS))
    rows = turns.select("*", F.row_number().over(ordered).alias("position"), F.lag(initial).over(ordered).alias("before"), F.lag("turn").over(ordered).alias("last"))
    repeated = F.row_number().over(alike) > 1
    fault = F.when(said == "", "blank").when(repeated, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("none")
    rows = rows.select("conv_id", "turn", "position", "before", "last", initial.alias("initial"), fault.alias("fault"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    symbols = F.transform(F.array_sort(F.collect_list(F.struct("position", symbol.alias("symbol")))), lambda s: s["symbol"])
    return rows.groupBy("conv_id", F.floor((F.col("position") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.array_join(symbols, "").alias("sequence"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        _sum(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last"))).alias("turns"),
        *(_sum(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        _sum(F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")).alias("illegal"),
    )


def _planner(grammar: Grammar):
    """Cost and edits of each conversation; equal sequences of one batch of tasks are repaired once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = lru_cache(maxsize=4096)(grammar.repair)
        for batch in batches:
            plans = [repair(tuple(s)) if len(s) == 1 else grammar.repair(tuple(s)) for s in batch["sequences"].to_pylist()]
            columns = [*batch.columns[:-1], pa.array([p[0] for p in plans], pa.int64()), pa.array([p[1] for p in plans], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "cost", "audit"])

    return run


class Transcript:
    """Digest of a repaired conversation, whose turns arrive one by one."""

    def __init__(self, audit: str) -> None:
        self.edits, self.digest, self.last = iter(audit), hashlib.sha256(), None

    def _say(self, role: str | None, text: str) -> None:
        role = role or ("assistant" if self.last == "u" else "user")
        self.digest.update(f"{'' if self.last is None else chr(10)}{role}:{text}".encode())
        self.last = role[0]

    def add(self, role: str, text: str) -> None:
        for edit in self.edits:
            if edit != "I":
                if edit != "D":
                    self._say(role if edit == "K" else None, text)
                return
            self._say(None, "")

    def end(self) -> str:
        for _ in self.edits:
            self._say(None, "")
        return self.digest.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A conversation's plan comes first, then its turns. Nothing but the digest is kept of them."""
    plan, transcript = None, None
    for batch in batches:
        done = []
        for summary, role, text in zip(batch["summary"], batch["role"], batch["text"]):
            if summary.is_valid:
                if plan:
                    done.append(plan | {"repaired_sha256": transcript.end()})
                plan = summary.as_py()
                transcript = Transcript(plan["audit"])
            else:
                transcript.add(role.as_py(), text.as_py())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if plan:
        yield pa.RecordBatch.from_pylist([plan | {"repaired_sha256": transcript.end()}])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of `turns` (`conv_id, turn, role, text`): its faults and cheapest repair.

    Turns are taken in order of `turn` (missing ones first), then role and text. A missing role or text reads as one blank.
    A turn is blank, or repeats role and text of an earlier one, or is truncated: it ends without `.`, `!` or `?`. The first of
    these counts. Repair makes the roles an optional system turn and then pairs of user and assistant, or nothing. `audit` has a
    letter for each edit: Keep, Rerole, Delete, Insert. Of equally cheap repairs it is the least in ASCII order.
    `repaired_sha256` is the digest of the repaired lines `role:text`.

    `conversations` may list more `conv_id`s; those without turns need no repair. Other columns are ignored. The turns of one
    conversation are read by one task in the end, as SHA-256 needs them in order, but are never held together.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    blocks = stored(turn_sequences(turns))
    grammar = Grammar(frequent_pairs(blocks.select("sequence").distinct()))
    counts = ("blank", "duplicate", "truncated", "illegal")
    gaps = F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0))
    sequences = F.transform(F.array_sort(F.collect_list(F.when(F.col("block").isNotNull(), F.struct("block", "sequence")))), lambda s: s["sequence"])
    if conversations is not None:
        blocks = blocks.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = blocks.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), sequences.alias("sequences"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    columns = f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    plans = whole.mapInArrow(_planner(grammar), columns)

    heads = plans.select("conv_id", F.struct("*").alias("summary"))
    told = heads.unionByName(turns, allowMissingColumns=True).repartition("conv_id")
    told = told.sortWithinPartitions("conv_id", F.col("summary").isNull(), F.col("turn").asc_nulls_first(), "role", "text")
    return told.select("summary", "role", "text").mapInArrow(_digests, f"{columns}, repaired_sha256 string")
