"""Conversations made fit for training by the cheapest edits.

A training conversation alternates between user and assistant, perhaps after a system
turn. Damaged logs have blank, repeated and cut-off turns, wrong roles and gaps. For each
length there is one well-formed sequence of roles; the turns are aligned to each with a
weighted edit distance, within the band that the best cost found so far leaves, and the
traced edits of equally cheap lengths are compared. Long conversations are aligned in
segments, for every state in which a segment can begin and end, and then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import NOT_SPACE, staged

#: Costs: removing a turn, adding an empty one, changing a role, and leaving a cut-off text.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
#: Turns aligned at once, and turn numbers whose turns a task handles together.
SEGMENT, PART_TURNS = 16, 256

#: A letter for each turn: the initial of its role (o: another); a capital if its text is
#: cut off; a digit instead if it must go.
ROLES, CUT, GONE = "suao", "SUAO", "0123"
_INITIALS = str.maketrans(CUT + GONE, ROLES + ROLES)
_NAMES = {"u": "user", "a": "assistant"}
_NEVER = 1 << 60


def _use(turn: str, role: str) -> tuple[int, str]:
    """Cost and name of the edit that lets ``turn`` stand where ``role`` is due."""
    if turn in GONE or role == "s" and turn.lower() != "s":
        return _NEVER, ""
    cost = CUT_OFF * turn.isupper()
    return (cost, "K") if turn.lower() == role else (cost + REROLE, "R")


def align(turns: str, roles: str, most: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``roles``, the first in ASCII order
    of several, or None if they cost more than ``most``."""
    n, m = len(turns), len(roles)
    apart = lambda d: INSERT * d if d > 0 else -DELETE * d
    band = [d for d in range(-n, m + 1) if apart(d) + apart(m - n - d) <= most]
    if not band:
        return None
    left: dict[tuple[int, int], int] = {(n, m): 0}
    cost = lambda i, j: left.get((i, j), _NEVER)

    def steps(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """Edits at turn i and role j in ASCII order, with what they and the rest cost."""
        if i < n:
            yield DELETE + cost(i + 1, j), "D", i + 1, j
        if j < m and roles[j] != "s":
            yield INSERT + cost(i, j + 1), "I", i, j + 1
        if i < n and j < m:
            price, edit = _use(turns[i], roles[j])
            yield price + cost(i + 1, j + 1), edit, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            if (i, j) != (n, m):
                left[i, j] = min((s[0] for s in steps(i, j)), default=_NEVER)
    if cost(0, 0) > most:
        return None
    at, audit = (0, 0), ""
    while at != (n, m):
        edit, *at = next(s[1:] for s in steps(*at) if s[0] == left[tuple(at)])
        at, audit = tuple(at), audit + edit
    return left[0, 0], audit


def _well_formed(before: str, length: int) -> list[str]:
    """Sequences of ``length`` roles that may follow the role ``before`` (none: at the start)."""
    plain = ("au" if before == "u" else "ua") * (length // 2 + 1)
    return [plain[:length], *(["s" + plain[: length - 1]] if not before and length else [])]


@lru_cache(maxsize=100_000)
def _segment(turns: str, before: str, ends: frozenset[str]) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a segment that follows the role ``before``, for each last role in ``ends``."""
    gone = sum(t in GONE for t in turns)
    alive = len(turns) - gone
    found: dict[str, tuple[int, str]] = {}
    #: Likely lengths come first, so that the band narrows soon.
    for length in sorted(range(2 * len(turns) + 3), key=lambda x: abs(x - alive)):
        least = DELETE * gone + max(INSERT * (length - alive), DELETE * (alive - length))
        for roles in _well_formed(before, length):
            end = roles[-1:] or before
            most = found[end][0] if end in found else _NEVER - 1
            if end in ends and least <= most and (edits := align(turns, roles, most)):
                found[end] = min(found.get(end, edits), edits)
    return found


Chain = tuple[str, "Chain"] | None


def _first(a: Chain, b: Chain) -> bool:
    """Whether the text in the links of ``a`` comes before that of ``b``."""
    x = y = ""
    while True:
        if not x and a:
            x, a = a
        if not y and b:
            y, b = b
        size = min(len(x), len(y))
        if x[:size] != y[:size]:
            return x < y
        x, y = x[size:], y[size:]
        if a is b and x == y:
            return False
        if (not x and not a) or (not y and not b):
            return not x and not a


def repair(turns: str) -> tuple[int, str]:
    """Cost and edits, a letter each (Keep, Rerole, Delete, Insert), that make a conversation well-formed.

    Segments are chained from the last to the first: for each role before a segment, the
    cheapest way to the end.
    """
    ahead: dict[str, tuple[int, Chain]] = {"": (0, None), "a": (0, None)}
    for at in reversed(range(0, max(len(turns), 1), SEGMENT)):
        here: dict[str, tuple[int, Chain]] = {}
        for before in ["", *"sua"] if at else [""]:
            for end, (cost, audit) in _segment(turns[at : at + SEGMENT], before, frozenset(ahead)).items():
                cost, chain = cost + ahead[end][0], (audit, ahead[end][1])
                if before not in here or cost < here[before][0] or cost == here[before][0] and _first(chain, here[before][1]):
                    here[before] = cost, chain
        ahead = here
    cost, chain = ahead[""]
    audit = []
    while chain:
        piece, chain = chain
        audit.append(piece)
    return cost, "".join(audit)


def illegal_pairs(turns: str) -> int:
    """Neighbours whose roles may not follow each other."""
    roles = turns.translate(_INITIALS)
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))


def _numbered(turns: DataFrame) -> DataFrame:
    """Each turn with its part, its place there, its first fault and its letter."""
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62))).alias("part")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).select("*", part, F.md5(F.concat_ws("\0", "role", "text")).alias("digest"))
    #: Texts that occur in several parts; a conversation of ordinary length has one part.
    spread = rows.groupBy("conv_id", "digest").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    spread = staged(spread.select(F.col("conv_id").alias("c"), F.col("digest").alias("d"), "first"), "turn_repair")
    rows = rows.join(spread, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")), "left")

    copy = F.row_number().over(Window.partitionBy("conv_id", "part", "digest").orderBy("turn"))
    rows = rows.withColumn("copy", copy)
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "digest", "copy"))
    fault = (
        F.when(~F.col("text").rlike(NOT_SPACE), "blank")
        .when((F.col("copy") > 1) | F.coalesce(F.col("part") > F.col("first"), F.lit(False)), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    rows = rows.select("conv_id", "part", place.alias("place"), "turn", "role", "text", fault.alias("fault"))
    healthy = F.col("fault").isNull()
    letter = lambda k: F.when(healthy, ROLES[k]).when(F.col("fault") == "truncated", CUT[k]).otherwise(GONE[k])
    initial = F.substring("role", 1, 1)
    return rows.withColumn("letter", F.when(initial == "s", letter(0)).when(initial == "u", letter(1)).when(initial == "a", letter(2)).otherwise(letter(3)))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest edits of every conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by turn number, null first; those that share a number by content. Null
    roles and texts count as empty, and rows with a null conv_id are one conversation.
    Blank turns, and those equal in role and text to an earlier one, must go. Other columns
    are ignored.

    Returns a report and the edited turns. The report has a row for each conversation:
    conv_id, gaps (turn numbers missing), blank, duplicate, truncated (turns whose first
    fault that is), illegal (neighbours whose roles can't follow each other), cost and audit
    (a letter for each edit). The edited turns have a row for each edit: conv_id, at (its
    place in the audit), edit, role and text. The text of an added turn is empty.

    One task sees no more of a conversation than a letter for each turn, as the audit has,
    and the texts of 256 turn numbers.
    """
    rows = staged(_numbered(turns), "turn_repair")
    faults = ["blank", "duplicate", "truncated"]
    count = [F.count_if(F.col("fault") == f).alias(f) for f in faults]
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "")
    parts = rows.groupBy("conv_id", "part").agg(letters.alias("letters"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("numbers"), *count)
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps")
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "letters"))).alias("parts"), gaps, *[F.sum(f).alias(f) for f in faults])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = ["".join(p["letters"] for p in parts) for parts in batch.column("parts").to_pylist()]
            cost, audit = zip(*map(repair, lines), strict=True) if lines else ((), ())
            columns = [pa.array(map(illegal_pairs, lines), pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "illegal", "cost", "audit"])

    kept = "conv_id long, parts array<struct<part:long,letters:string>>, gaps long, blank long, duplicate long, truncated long"
    judged = staged(whole.mapInArrow(judge, f"{kept}, illegal long, cost long, audit string"), "turn_repair")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each edit: which turn of which part it is for, and the role due there."""
        for batch in batches:
            for conv_id, parts, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "parts", "audit")), strict=True):
                yield from _edits(conv_id, parts, audit)

    edits = judged.select("conv_id", "parts", "audit").mapInArrow(spell, "conv_id long, part long, place int, at long, edit string, due string")
    found = rows.select(F.col("conv_id").alias("c"), F.col("part").alias("p"), F.col("place").alias("k"), "role", "text")
    edited = edits.join(found, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p")) & (F.col("place") == F.col("k")), "left")
    role = F.when(F.col("edit").isin("R", "I"), F.col("due")).otherwise(F.col("role"))
    report = judged.select("conv_id", "gaps", *faults, "illegal", "cost", "audit")
    return report, edited.select("conv_id", "at", "edit", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _edits(conv_id: int | None, parts: list[dict], audit: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("place", pa.int32()), ("at", pa.int64()), ("edit", pa.string()), ("due", pa.string())])
    places = ((p["part"], k + 1) for p in parts for k in range(len(p["letters"])))
    system = (len(audit) - audit.count("D")) % 2
    made, held = 0, []
    for at, edit in enumerate(audit):
        part, place = (None, None) if edit == "I" else next(places)
        due = None if edit == "D" else _NAMES["ua"[(made - system) % 2]]
        made += edit != "D"
        held.append({"conv_id": conv_id, "part": part, "place": place, "at": at, "edit": edit, "due": due})
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


def text_digests(turns: DataFrame, line: Column) -> DataFrame:
    """(conv_id, sha256): the hash of each conversation's lines in the order of ``at``,
    joined by new lines. They stream through a task, which never holds a conversation."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, so_far = None, None
        show = lambda: pa.RecordBatch.from_arrays([pa.array([open_[0]], pa.int64()), pa.array([so_far.hexdigest()])], names=["conv_id", "sha256"])
        for batch in batches:
            for conv_id, text in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if open_ != (conv_id,):
                    if open_:
                        yield show()
                    open_, so_far = (conv_id,), hashlib.sha256(text.encode())
                else:
                    so_far.update(b"\n" + text.encode())
        if open_:
            yield show()

    rows = turns.select("conv_id", "at", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return rows.select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string")
