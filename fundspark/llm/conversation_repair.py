"""Cheapest repair of damaged conversations.

A conversation is well formed if it is empty or an optional system turn is
followed by user and assistant turns in strict alternation. A repair is a list
of edits, written as one letter each:

* ``K`` keeps a turn (free), ``R`` gives it the role that is due (3), ``D``
  deletes it (4; blank and repeated turns must go), ``I`` inserts an empty turn
  of the role that is due (3). A cut-off turn that stays costs 3 more.

Of equally cheap repairs the one whose letters come first in ASCII order counts.
Both wishes fit one whole number: its high digits hold the cost and each letter
has a digit of its own below, from the first letter down, with zeros after the
last. The smallest number then is the answer, so the search is a plain shortest
path over (turns done, role seen last).

Two different ways of the same cost to one point of the search are never a
prefix of each other, since a longer one would hold a further insertion. The
best way to each point is therefore part of the best whole, which lets long
conversations be worked on in blocks, by many tasks, and joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What may follow: state -> {role initial: next state}. A conversation may end in "" or "a".
GRAMMAR = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}
LETTERS = "DIKR"
DIGIT_BITS = 3
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
# Longer runs of turns are cut into blocks of this many, whose numbers stay short.
BLOCK = 64
# Faults of a turn: blank, repeated, cut off. The first two have to go.
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
FITTING_PAIRS = {"su", "ua", "au"}
# Visible characters, for faults: anything but ASCII white space.
VISIBLE = r"[^\x20\x09-\x0D]"

Way = tuple[int, str]


def find_ways(turns: str, starts: str | list[str]) -> dict[tuple[str, str], Way]:
    """The cheapest ways through some turns, by state before and after them.

    ``turns`` holds two characters a turn: the role's initial and its fault, see
    ``FAULTS``. A way is its cost and its letters.
    """
    count = len(turns) // 2
    # Before each turn, more than two insertions would only come back to the same state.
    top = DIGIT_BITS * 3 * count
    cost_of = [cost << top for cost in range(REROLE + DELETE + 1)]
    code = {letter: place + 1 for place, letter in enumerate(LETTERS)}
    found = {}
    for start in starts:
        # State -> the smallest number that leads there and the place of its next digit.
        best = {start: (0, top - DIGIT_BITS)}
        for at in range(0, 2 * count, 2):
            initial, fault = turns[at], turns[at + 1]
            for _ in range(2):
                for state, (weight, place) in list(best.items()):
                    for role, after in GRAMMAR[state].items():
                        if role in ROLES:
                            _offer(best, after, weight + cost_of[INSERT] + (code["I"] << place), place - DIGIT_BITS)
            following: dict[str, tuple[int, int]] = {}
            extra = CUT_OFF if fault == "t" else 0
            for state, (weight, place) in best.items():
                below = place - DIGIT_BITS
                _offer(following, state, weight + cost_of[DELETE] + (code["D"] << place), below)
                if fault in "bd":
                    continue
                for role, after in GRAMMAR[state].items():
                    if role == initial:
                        _offer(following, after, weight + cost_of[KEEP + extra] + (code["K"] << place), below)
                    elif role in ROLES:
                        _offer(following, after, weight + cost_of[REROLE + extra] + (code["R"] << place), below)
            best = following
        for state, (weight, place) in best.items():
            found[start, state] = weight >> top, _letters(weight, top, place)
    return found


def _offer(best: dict[str, tuple[int, int]], state: str, weight: int, place: int) -> None:
    if state not in best or weight < best[state][0]:
        best[state] = weight, place


def _letters(weight: int, top: int, place: int) -> str:
    """The letters whose digits stand above ``place``."""
    digits = f"{(weight & ((1 << top) - 1)) >> (place + DIGIT_BITS):o}" if place + DIGIT_BITS < top else ""
    return "".join(LETTERS[int(digit) - 1] for digit in digits)


def join_ways(first: dict[tuple[str, str], Way], then: dict[tuple[str, str], Way]) -> dict[tuple[str, str], Way]:
    """The cheapest ways through two runs of turns, one after the other."""
    joined: dict[tuple[str, str], Way] = {}
    for (start, middle), (cost, letters) in first.items():
        for (entry, end), (more, further) in then.items():
            if entry == middle and (start, end) not in joined or entry == middle and (
                cost + more, letters + further) < joined[start, end]:
                joined[start, end] = cost + more, letters + further
    return joined


def join_all(parts: list[dict[tuple[str, str], Way]]) -> dict[tuple[str, str], Way]:
    """All of ``parts`` joined in order, neighbours first, so that long ways are copied seldom."""
    while len(parts) > 1:
        pairs = [join_ways(*parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(parts) - len(parts) % 2 :]
    return parts[0]


# What may still be inserted after the last turn.
ENDINGS: dict[tuple[str, str], Way] = {("", ""): (0, ""), ("a", ""): (0, ""), ("u", ""): (INSERT, "I"), ("s", ""): (2 * INSERT, "II")}


def ways_through(turns: str) -> dict[tuple[str, str], Way]:
    """``find_ways`` from every state, for any number of turns."""
    return join_all([find_ways(turns[i : i + 2 * BLOCK], list(GRAMMAR)) for i in range(0, len(turns), 2 * BLOCK)])


def best_edits(turns: str) -> Way:
    """Cost and letters of the best repair of one whole conversation."""
    if len(turns) <= 2 * BLOCK:
        return join_ways(find_ways(turns, [""]), ENDINGS)["", ""]
    return join_ways(ways_through(turns), ENDINGS)["", ""]


def missing_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """``key`` and ``gaps``: how many numbers between a conversation's first and last turn are absent."""
    span = F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)
    return turns.groupBy(key).agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"))


def _placed(turns: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """``key``, ``role``, ``text`` and ``_at``, which sorts the turns of a conversation."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))
    return turns.select(
        F.col(key).alias("_key"), F.struct(*order, content.alias("content")).alias("_at"), role.alias("role"), text.alias("text")
    )


def plan_repairs(turns: DataFrame, key: str = "conv_id", order: tuple[str, ...] = ("turn",)) -> DataFrame:
    """The best edits of every conversation, and what is wrong with it.

    Columns: ``key``, ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault), ``illegal`` (neighbouring turns whose roles may not follow each
    other), ``cost`` and ``audit`` (the edits' letters). See ``repair`` for odd rows.

    Texts are not shuffled, only their digests, and equal turns are counted
    first. The turns are dealt out by ranges, so a conversation that holds a large
    part of all rows is worked on by many tasks.
    """
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(~F.col("text").rlike(VISIBLE), "b").when(~last.isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    marks = _placed(turns, key, order).select("_key", "_at", initial.alias("initial"), fault.alias("fault"))
    marks = marks.groupBy("_key", "_at", "initial", "fault").agg(F.count(F.lit(1)).alias("copies"))
    first = marks.groupBy("_key", "_at.content").agg(F.min("_at").alias("_at"))
    first = first.select(F.struct("_key", "_at").alias("_row"), F.lit(True).alias("_first"))
    marks = marks.withColumn("_row", F.struct("_key", "_at")).join(first, "_row", "left")
    repeated = F.col("_first").isNull() & (F.col("fault") != "b")
    marks = marks.select("_key", "_at", "initial", F.when(repeated, "d").otherwise(F.col("fault")).alias("fault"), "copies")
    marks = marks.repartitionByRange("_key", "_at").sortWithinPartitions("_key", "_at")
    marks = marks.select("_key", F.spark_partition_id().alias("part"), "initial", "fault", "copies")
    kind = turns.schema[key].dataType.simpleString()
    pieces = marks.mapInArrow(_pieces, f"_key {kind}, {PIECE}")
    whole = pieces.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("part", "ends", "counts", "ways"))).alias("pieces"))
    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    found = whole.mapInArrow(_joined_pieces, f"_key {kind}, {counts}, cost bigint, audit string")
    return found.withColumnRenamed("_key", key)


COUNTS = (*FAULTS.values(), "illegal")
PIECE = (
    "part int, ends string, counts array<bigint>, "
    "ways array<struct<start: string, end: string, cost: bigint, letters: string>>"
)


def _illegal(initials: str) -> int:
    return sum(a + b not in FITTING_PAIRS for a, b in zip(initials, initials[1:]))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ways through each run of turns of one conversation within a task's range."""

    def piece(key, part, turns, whole_start):
        initials, faults = turns[::2], turns[1::2]
        ways = find_ways(turns, [""]) if whole_start and len(faults) <= BLOCK else ways_through(turns)
        return {
            "_key": key,
            "part": part,
            "ends": initials[0] + initials[-1],
            "counts": [*(faults.count(fault) for fault in FAULTS), _illegal(initials)],
            "ways": [{"start": s, "end": e, "cost": c, "letters": way} for (s, e), (c, way) in ways.items()],
        }

    current, turns, part, begun = None, [], 0, False
    for batch in batches:
        done = []
        for key, number, initial, fault, copies in zip(*(column.to_pylist() for column in batch.columns)):
            if turns and key != current:
                # What comes first in a range may have begun in the one before.
                done.append(piece(current, part, "".join(turns), begun or part == 0))
                turns, begun = [], True
            current, part = key, number
            turns.append(initial + fault + (initial + ("b" if fault == "b" else "d")) * (copies - 1))
        if done:
            yield _as_batch(done, batch.schema.field(0).type)
    if turns:
        yield _as_batch([piece(current, part, "".join(turns), begun or part == 0)], batch.schema.field(0).type)


def _as_batch(rows: list[dict], key: pa.DataType) -> pa.RecordBatch:
    way = pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("letters", pa.string())])
    kinds = {"_key": key, "part": pa.int32(), "ends": pa.string(), "counts": pa.list_(pa.int64()), "ways": pa.list_(way)}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))


def _joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pieces in batch.column(1).to_pylist():
            ways = [{(w["start"], w["end"]): (w["cost"], w["letters"]) for w in piece["ways"]} for piece in pieces]
            cost, audit = join_ways(join_all(ways), ENDINGS)["", ""]
            counts = [sum(column) for column in zip(*(piece["counts"] for piece in pieces))]
            counts[-1] += sum(_illegal(a["ends"][1] + b["ends"][0]) for a, b in zip(pieces, pieces[1:]))
            rows.append([*counts, cost, audit])
        columns = [pa.array(column) for column in zip(*rows)]
        if rows:
            yield pa.record_batch([batch.column(0), *columns], ["_key", *COUNTS, "cost", "audit"])


def repair(
    turns: DataFrame, plans: DataFrame, key: str = "conv_id", order: tuple[str, ...] = ("turn",)
) -> DataFrame:
    """The repaired conversations: ``key``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (``K``, ``R`` or ``I``).

    ``plans`` comes from ``plan_repairs`` of the same turns. A conversation's turns
    come in the order of the columns ``order`` (nulls first), ties by a digest of
    role and text. A null role or text counts as empty; a role other than system,
    user and assistant, told by its initial, has to be changed; rows with a null
    ``key`` are one conversation. One of which nothing is left has no rows; an
    empty table gives an empty one. Other columns are left out.

    The rows of a conversation follow one another within one partition. They
    stream past the edits, so a task holds a batch of texts and one audit.
    """
    rows = _placed(turns, key, order).select("_key", "_at", F.lit(None).cast("string").alias("audit"), "role", "text")
    nothing = F.lit(None)
    heads = plans.select(
        F.col(key).alias("_key"), nothing.cast(rows.schema["_at"].dataType).alias("_at"), "audit",
        nothing.cast("string").alias("role"), nothing.cast("string").alias("text"),
    )
    together = heads.unionByName(rows).repartition("_key").sortWithinPartitions("_key", "_at")
    kind = turns.schema[key].dataType.simpleString()
    edited = together.drop("_at").mapInArrow(_edited, f"_key {kind}, place bigint, role string, text string, edit string")
    return edited.withColumnRenamed("_key", key)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, letters, place, before, out = None, iter(""), 0, "", []

    def write(role, text, edit):
        nonlocal place, before
        out.append((key, place, role, text, edit))
        place, before = place + 1, role[:1]

    def due():
        return "assistant" if before == "u" else "user"

    def flush():
        columns = list(zip(*out)) or [()] * 5
        kinds = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string())
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        out.clear()
        return pa.record_batch(arrays, ["_key", "place", "role", "text", "edit"])

    batch = None
    for batch in batches:
        for row_key, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                for _ in letters:
                    write(due(), "", "I")
                key, letters, place, before = row_key, iter(audit), 0, ""
                continue
            while (letter := next(letters)) == "I":
                write(due(), "", "I")
            if letter != "D":
                write(role if letter == "K" else due(), text, letter)
        yield flush()
    if batch is not None:
        for _ in letters:
            write(due(), "", "I")
        yield flush()


def conversation_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``sha256`` of each conversation of ``repair`` written as lines ``role:text``.

    A digest needs its lines in order, so they are read as ``repair`` leaves them.
    """

    def digest(batches):
        current, running = None, None
        for batch in batches:
            done = []
            for row_key, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = row_key, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield written(done, batch)
        if running:
            yield written([(current, running.hexdigest())], batch)

    def written(done, batch):
        keys, digests = zip(*done) if done else ((), ())
        return pa.record_batch([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())], ["_key", "sha256"])

    kind = repaired.schema[key].dataType.simpleString()
    lines = repaired.select(key, "place", "role", "text")
    return lines.mapInArrow(digest, f"_key {kind}, sha256 string").withColumnRenamed("_key", key)
