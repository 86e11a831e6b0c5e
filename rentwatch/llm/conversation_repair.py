"""Finding and repairing faults in the structure of conversations.

A sound conversation is an optional system turn followed by pairs of a user's and
an assistant's turn. The cheapest edits that make a conversation sound are found
by dynamic programming over its turns. Candidates share their earlier edits as
linked nodes, so each new edit costs one node, and equally cheap candidates are
told apart by the first edit in which they differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, LEAVE_TRUNCATED = 0, 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
# Short conversations follow few patterns, so their edits are remembered.
REMEMBERED_TURNS = 24
_FACTOR, _MODULUS = 1_000_003, (1 << 61) - 1


class Edits:
    """A sequence of edits: its last one, and its ancestors 1, 2, 4, ... edits earlier."""

    __slots__ = ("edit", "length", "code", "earlier")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit, self.length, self.code, self.earlier = edit, 0, 0, []
        if before:
            self.length = before.length + 1
            self.code = (before.code * _FACTOR + ord(edit)) % _MODULUS
            self.earlier.append(before)
            while len(self.earlier[-1].earlier) >= len(self.earlier):
                self.earlier.append(self.earlier[-1].earlier[len(self.earlier) - 1])

    def first(self, length: int) -> Edits:
        """The sequence of the first ``length`` edits."""
        found = self
        while found.length > length:
            found = found.earlier[(found.length - length).bit_length() - 1]
        return found

    def same(self, other: Edits) -> bool:
        """Whether two sequences of one length are equal; equal hashes are checked edit by edit."""
        if self.code != other.code:
            return False
        a, b = self, other
        while a is not b:
            if a.edit != b.edit:
                return False
            a, b = a.earlier[0], b.earlier[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        """Alphabetical order, by searching for the longest common prefix."""
        length = min(self.length, other.length)
        a, b = self.first(length), other.first(length)
        if a.same(b):
            return self.length < other.length
        for k in reversed(range(len(a.earlier))):
            if k < len(a.earlier) and not a.earlier[k].same(b.earlier[k]):
                a, b = a.earlier[k], b.earlier[k]
        return a.edit < b.edit

    def __str__(self) -> str:
        letters, at = [], self
        while at.length:
            letters.append(at.edit)
            at = at.earlier[0]
        return "".join(reversed(letters))


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a sound conversation and the initials of its edits, alphabetically first among equals.

    ``turns`` has a letter per turn: ``s``, ``u`` or ``a`` for its role, ``x`` for any other role,
    a capital if the text is truncated, and ``-`` if the turn has to go. Edits are Keep, Rerole, Delete and Insert.
    """

    def offer(best: dict, last: str, cost: int, before: Edits, edit: str) -> None:
        if last in best and cost > best[last][0]:
            return
        edits = Edits(before, edit)
        if last not in best or (cost, edits) < best[last]:
            best[last] = cost, edits

    def with_inserts(best: dict) -> dict:
        for last, role in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if last in best:
                offer(best, role, best[last][0] + INSERT, best[last][1], "I")
        return best

    # The cheapest edits so far by the initial of the last role they leave.
    best = with_inserts({"": (0, Edits())})
    for turn in turns:
        role, found = turn.lower(), {}
        left = LEAVE_TRUNCATED if turn.isupper() else 0
        for last, (cost, edits) in best.items():
            offer(found, last, cost + DELETE, edits, "D")
            if turn == "-":
                continue
            due = "a" if last == "u" else "u"
            if role == due or role == "s" and not last:
                offer(found, role, cost + KEEP + left, edits, "K")
            if role != due:
                offer(found, due, cost + REROLE + left, edits, "R")
        best = with_inserts(found)
    cost, edits = min(best[last] for last in ("", "a") if last in best)
    return cost, str(edits)


@lru_cache(maxsize=1 << 16)
def _remembered_edits(turns: str) -> tuple[int, str]:
    return cheapest_edits(turns)


def _in_order(turns: DataFrame) -> DataFrame:
    """The columns that put a conversation's rows in order, beside each row's role and text."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    known = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return known.select("*", F.left("text", F.lit(64)).alias("start"), F.unhex(F.md5("text")).alias("digest"))


_ORDER = ["turn", "role", "start", "digest"]


def audit(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated`` turns, each counted for its first fault: no visible
    character, role and text seen earlier, or no final ``.!?``; ``illegal`` neighbours by role;
    and ``cost`` and ``audit`` of the cheapest edits.

    Rows go by turn, NULL first; rows of one turn go by role, the first 64 characters of the
    text and its digest. NULL roles and texts are empty. Rows without conv_id are left out, and
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, seen, letters, counts, before = None, [], set(), [], {}, None

        def result() -> list:
            spelled = "".join(letters)
            find = _remembered_edits if len(spelled) <= REMEMBERED_TURNS else cheapest_edits
            cost, edits = find(spelled)
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return [known, gaps, *counts.values(), cost, edits]

        def rows(found: list[list]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), [*[pa.int64()] * 7, pa.string()])], names)

        found = []
        for batch in batches:
            for conv, turn, role, digest, blank, truncated in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != known:
                    if known is not None:
                        found.append(result())
                    known, numbers, seen, letters, before = conv, [], set(), [], None
                    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                if turn is not None:
                    # Least, greatest and number of distinct turn numbers.
                    numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
                fault = "blank" if blank else "duplicate" if (role, digest) in seen else "truncated" if truncated else None
                seen.add((role, digest))
                if fault:
                    counts[fault] += 1
                initial = role[:1]
                counts["illegal"] += before is not None and before + initial not in LEGAL_NEIGHBOURS
                before = initial
                letter = initial if initial in ("s", "u", "a") else "x"
                letters.append({None: letter, "truncated": letter.upper()}.get(fault, "-"))
            if found:
                yield rows(found)
                found = []
        if known is not None:
            yield rows([result()])

    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    visible = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    narrow = _in_order(turns).select(
        "conv_id", *_ORDER, (visible == "").alias("blank"), (~F.right(visible, F.lit(1)).isin(*".!?")).alias("truncated")
    )
    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER)
    return ordered.select("conv_id", "turn", "role", "digest", "blank", "truncated").mapInArrow(
        run, ", ".join(f"{n} long" for n in names[:-1]) + ", audit string"
    )


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Every conversation's audit followed by its rows in order, each conversation within one partition."""
    rows = _in_order(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *_ORDER, "text")
    heads = audits.select("conv_id", "audit")
    both = heads.unionByName(rows, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_ORDER)
    return ordered.select("conv_id", "audit", "role", "text")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, str]]:
    """``(conv_id, None, "")`` at the start of each conversation, then role and text of each of its repaired turns."""
    conv, edits, at, last = None, "", 0, ""

    def inserted() -> Iterator[tuple[int, str, str]]:
        nonlocal at, last
        while edits[at : at + 1] == "I":
            at, last = at + 1, "a" if last == "u" else "u"
            yield conv, ROLES[last], ""

    for batch in batches:
        for conv_id, audited, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if audited is not None:
                conv, edits, at, last = conv_id, audited, 0, ""
                yield conv, None, ""
            else:
                edit, at = edits[at], at + 1
                if edit == "R":
                    role = ROLES["a" if last == "u" else "u"]
                if edit != "D":
                    last = role[:1]
                    yield conv, role, text
            yield from inserted()


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` (from 0), ``role`` and ``text`` after the edits of ``audits``, which ``audit`` gave for ``turns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, turn = [], 0
        for conv, role, text in _repaired(batches):
            turn = turn + 1 if role is not None else -1
            if role is not None:
                found.append({"conv_id": conv, "turn": turn, "role": role, "text": text})
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema({"conv_id": pa.int64(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()})
    return _with_audits(turns, audits).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, of the repaired turns as lines of ``role:text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, digest, between = [], None, b""
        for conv, role, text in _repaired(batches):
            if role is None:
                if digest:
                    found[-1]["repaired_sha256"] = digest.hexdigest()
                if len(found) == 1000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
                found.append({"conv_id": conv})
                digest, between = hashlib.sha256(), b""
            else:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        if digest:
            found[-1]["repaired_sha256"] = digest.hexdigest()
        yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema({"conv_id": pa.int64(), "repaired_sha256": pa.string()})
    return _with_audits(turns, audits).mapInArrow(run, "conv_id long, repaired_sha256 string")
