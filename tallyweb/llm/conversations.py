"""Repair of chat logs whose messages are missing, empty, doubled, cut off or under the wrong role.

A good conversation is empty or an optional system message followed by one or more pairs of user
and assistant. The cheapest edits that make one are found for all messages at once: keep a message,
give it the other role, delete it, or insert an empty one. Among equally cheap ways the one whose
edit letters (Delete, Insert, Keep, Rerole) come first in the alphabet is taken.

Both aims are in one whole number. Its high digits carry the cost. Below them every message has two
octal digits, at a fixed place, for the letters written there: an insertion and what happens to the
message, padded at the end with a zero. No such pair is the beginning of another, so numbers compare
like the texts of letters, and the least sum along the messages is the answer.

Conversations of any length are cut into segments. Each gets a small matrix, the least number from
every state of the pattern to every other; matrices are joined in order, and only numbers and
letters of a conversation meet in one task, never its messages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweb.llm.common import written

SEGMENT = 512
KEEP_CUT_OFF, REROLE, DELETE, INSERT = 3, 3, 4, 3
# Octal digits of the letters, in their order as text.
LETTERS = str.maketrans({"0": None, "1": "D", "2": "I", "3": "K", "4": "R"})
D, I, K, R = 1, 2, 3, 4
SLOT = 6  # bits for the two digits of a message
BLANKS = " \t\n\v\f\r"
ENDS = (".", "!", "?")
# States: nothing written, after system, after user, after assistant.
STATES = range(4)
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {"u": "user", "a": "assistant"}

Step = dict[tuple[int, int], tuple[int, int]]


def _steps(initial: str, forced: bool, cut_off: bool) -> Step:
    """Least cost and digits between states for a message, with at most one insertion before it.

    More insertions in a row never pay, nor does one before a deletion, as it can stand after it.
    """
    found = {(q, q): (DELETE, D << 3) for q in STATES}
    if forced:
        return found
    own = KEEP_CUT_OFF * cut_off
    for role, cost, letter in ((initial, own, K), ("u", own + REROLE, R), ("a", own + REROLE, R)):
        for q in STATES:
            ways = [(FOLLOWS.get((q, role)), cost, letter << 3)]
            ways += [(FOLLOWS.get((FOLLOWS.get((q, put)), role)), cost + INSERT, I << 3 | letter) for put in "ua"]
            for to, *weight in ways:
                if to is not None:
                    found[q, to] = min(found.get((q, to), (99, 0)), tuple(weight))
    return found


STEPS = {(i, forced, cut): _steps(i, forced, cut) for i in ("s", "u", "a", "") for forced in (False, True) for cut in (False, True)}
# What the end of a conversation costs in each state: nothing, or the insertions that complete it.
END = {0: (0, 0), 1: (2 * INSERT, I << 3 | I), 2: (INSERT, I << 3), 3: (0, 0)}


def least_weights(steps: list[Step]) -> dict[tuple[int, int], int]:
    """Least number over all ways through the messages of a segment, from each state to each."""
    low = SLOT * len(steps)
    best = {(q, q): 0 for q in STATES}
    for i, step in enumerate(steps):
        place = low - SLOT * (i + 1)
        leaving: dict[int, list[tuple[int, int]]] = {q: [] for q in STATES}
        for (q, to), (cost, digits) in step.items():
            leaving[q].append((to, (cost << low) + (digits << place)))
        reached: dict[tuple[int, int], int] = {}
        for (start, q), so_far in best.items():
            for to, weight in leaving[q]:
                total = so_far + weight
                if (start, to) not in reached or total < reached[start, to]:
                    reached[start, to] = total
        best = reached
    return best


def followed(a: int, low_a: int, b: int, low_b: int) -> int:
    """The number of two stretches in a row, of which the low bits hold the digits."""
    return (b >> low_b << low_a + low_b) + (a << low_b) + (b & (1 << low_b) - 1)


def cheapest(segments: list[tuple[int, dict[tuple[int, int], int]]]) -> tuple[int, list[tuple[int, str]]]:
    """Least cost of a conversation, and the first state and the digits of each of its segments.

    ``segments`` holds the number of messages and the least weights of each. The digits of the last
    one end with the insertions after the last message.
    """
    done = 4
    end = {(q, done): (cost << SLOT) + digits for q, (cost, digits) in END.items()}
    low, best, before = 0, {0: 0}, []
    for n, weights in [*segments, (1, end)]:
        reached: dict[int, tuple[int, int]] = {}
        for (q, to), weight in weights.items():
            if q in best:
                total = followed(best[q], low, weight, SLOT * n)
                reached[to] = min(reached.get(to, (total, q)), (total, q))
        best = {to: total for to, (total, _) in reached.items()}
        before.append({to: q for to, (_, q) in reached.items()})
        low += SLOT * n
    digits = format(best[done] & (1 << low) - 1, "o").zfill(low // 3)
    state, states = done, []
    for came_from in reversed(before):
        state = came_from[state]
        states.append(state)
    parts, at = [], 0
    for state, (n, _) in zip(reversed(states), segments):
        parts.append((state, digits[at:at + 2 * n]))
        at += 2 * n
    state, last = parts.pop()
    return best[done] >> low, [*parts, (state, last + digits[at:])]


def rewritten(state: int, digits: str, roles: list[str], texts: list[str]) -> list[tuple[str, str]]:
    """Roles and texts of a segment after its edits."""
    out: list[tuple[str, str]] = []
    messages = iter(zip(roles, texts))
    for letter in map(int, digits):
        role, text = next(messages) if letter in (D, K, R) else ("", "")
        if letter in (I, K, R):
            put = role[:1] if letter == K else "a" if state == 2 else "u"
            state = FOLLOWS[state, put]
            out.append((role if letter == K else ROLES[put], text))
    return out


# ------------------------------------------------------------------ tables

def segments(turns: DataFrame, size: int = SEGMENT) -> DataFrame:
    """Messages in order, up to ``size`` in a row: ``conv_id``, ``part``, which rises, roles and texts.

    They are dealt by ranges of conversation and turn, so a long conversation is spread over tasks.
    Messages without a turn come first, and messages of one turn are ordered by role and text. A
    null role or text counts as one space; messages without a conversation are left out.
    """
    place = ("conv_id", F.asc_nulls_first("turn"), "role", "text")
    space = F.lit(" ")
    kept = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    dealt = kept.repartitionByRange(*place[:3], F.xxhash64("text")).sortWithinPartitions(*place, F.xxhash64("text"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() << 40
        rows = (row for f in frames for row in zip(f.conv_id, f.role, f.text))
        waiting: list[tuple] = []
        for conv, messages in groupby(rows, key=lambda row: row[0]):
            while stretch := list(islice(messages, size)):
                waiting.append((conv, part, [m[1] for m in stretch], [m[2] for m in stretch]))
                part += 1
                if len(waiting) == 64:
                    yield pd.DataFrame(waiting, columns=names)
                    waiting = []
        if waiting:
            yield pd.DataFrame(waiting, columns=names)

    names = ["conv_id", "part", "roles", "texts"]
    return dealt.drop("turn").mapInPandas(cut, f"conv_id {_type(turns)}, part long, roles array<string>, texts array<string>")


def _type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()


def _said_before(parts: DataFrame) -> DataFrame:
    """For each segment the digests of its messages that an earlier segment has too."""
    said = parts.select("conv_id", "part", F.explode(F.array_distinct(F.expr(
        "transform(arrays_zip(roles, texts), m -> md5(concat(m.roles, '\n', m.texts)))"))).alias("digest"))
    first = F.min("part").over(Window.partitionBy("conv_id", "digest"))
    return said.withColumn("first", first).where("first < part").groupBy("conv_id", "part").agg(F.collect_list("digest").alias("before"))


COUNTS = ("blank", "duplicate", "truncated", "illegal")


def weighed(parts: DataFrame) -> DataFrame:
    """Faults of each segment, counted, and its least weights; without the messages."""

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for conv, part, roles, texts, before in zip(f.conv_id, f.part, f.roles, f.texts, f.before):
                earlier = set() if before is None else set(before)
                seen: set[tuple[str, str]] = set()
                steps, faults = [], [0, 0, 0]
                for message in zip(roles, texts):
                    role, text = message
                    end = text.rstrip(BLANKS)[-1:]
                    again = message in seen or (earlier and hashlib.md5(f"{role}\n{text}".encode()).hexdigest() in earlier)
                    seen.add(message)
                    fault = 0 if not end else 1 if again else 2 if end not in ENDS else None
                    if fault is not None:
                        faults[fault] += 1
                    steps.append(STEPS[role[:1] if role[:1] in ("s", "u", "a") else "", fault in (0, 1), fault == 2])
                initials = "".join(role[:1] or " " for role in roles)
                illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))
                weights = least_weights(steps)
                out.append((conv, part, len(steps), *faults, illegal, initials[0], initials[-1],
                            [f"{q}{to}{weight:x}" for (q, to), weight in weights.items()]))
            yield pd.DataFrame(out, columns=names)

    names = ["conv_id", "part", "n", *COUNTS, "first", "last", "weights"]
    fields = ", ".join(f"{c} long" for c in names[1:7])
    with_earlier = parts.join(_said_before(parts), ["conv_id", "part"], "left").select(*parts.columns, "before")
    return with_earlier.mapInPandas(weigh, f"conv_id {_type(parts)}, {fields}, first string, last string, weights array<string>")


def _in_order(parts: DataFrame) -> DataFrame:
    """Each conversation in one task, as a stream of its segments."""
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def decisions(weights: DataFrame) -> DataFrame:
    """First state and edit digits of each segment; the last of a conversation has its totals and edits."""

    def decide(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for f in frames for row in f.itertuples(index=False))
        waiting: list[tuple] = []
        for conv, parts in groupby(rows, key=lambda row: row.conv_id):
            parts = list(parts)
            cost, edits = cheapest([(p.n, {(int(w[0]), int(w[1])): int(w[2:], 16) for w in p.weights}) for p in parts])
            totals = [sum(getattr(p, name) for p in parts) for name in COUNTS]
            totals[3] += sum(a.last + b.first not in ("su", "ua", "au") for a, b in pairwise(parts))
            audit = "".join(digits for _, digits in edits).translate(LETTERS)
            waiting += [(conv, p.part, *edit, *(None,) * 6) for p, edit in zip(parts[:-1], edits)]
            waiting.append((conv, parts[-1].part, *edits[-1], *totals, cost, audit))
            if len(waiting) >= 1000:
                yield pd.DataFrame(waiting, columns=names).astype({name: "Int64" for name in names[4:9]})
                waiting = []
        if waiting:
            yield pd.DataFrame(waiting, columns=names).astype({name: "Int64" for name in names[4:9]})

    names = ["conv_id", "part", "state", "digits", *COUNTS, "cost", "audit"]
    counts = ", ".join(f"{name} long" for name in names[4:9])
    return _in_order(weights).mapInPandas(decide, f"conv_id {_type(weights)}, part long, state int, digits string, {counts}, audit string")


def repaired(turns: DataFrame, size: int = SEGMENT) -> DataFrame:
    """Repaired conversations in segments: ``conv_id``, ``part``, which rises, and ``messages``.

    ``messages`` is an array of (role, text); inserted messages have an empty text. The last segment
    of a conversation also holds its counts of faults, the cost and the letters of all edits.
    """
    parts = written(segments(turns, size), "conversation-segments")
    chosen = decisions(weighed(parts))

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def rewrite(state: pd.Series, digits: pd.Series, roles: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in rewritten(*row)] for row in zip(state, digits, roles, texts)], dtype=object)

    return parts.join(chosen, ["conv_id", "part"]).select(
        "conv_id", "part", rewrite("state", "digits", "roles", "texts").alias("messages"), *COUNTS, "cost", "audit")


def repair_report(turns: DataFrame, size: int = SEGMENT) -> DataFrame:
    """One row per conversation: missing turns, faults, cost and letters of the edits, and a digest.

    The digest is taken over the repaired messages, ``role:text`` joined by line ends.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for f in frames for row in f.itertuples(index=False))
        waiting = []
        for _, parts in groupby(rows, key=lambda row: row.conv_id):
            sha, between = hashlib.sha256(), b""
            for part in parts:
                if part.text is not None:
                    sha.update(between + part.text.encode())
                    between = b"\n"
            waiting.append((part.conv_id, *(int(getattr(part, c)) for c in (*COUNTS, "cost")), part.audit, sha.hexdigest()))
            if len(waiting) == 1000:
                yield pd.DataFrame(waiting, columns=names)
                waiting = []
        if waiting:
            yield pd.DataFrame(waiting, columns=names)

    names = ["conv_id", *COUNTS, "cost", "audit", "repaired_sha256"]
    text = F.when(F.size("messages") > 0, F.expr("array_join(transform(messages, m -> m.role || ':' || m.text), '\n')"))
    done = repaired(turns, size).select("conv_id", "part", text.alias("text"), *COUNTS, "cost", "audit")
    counts = ", ".join(f"{c} long" for c in (*COUNTS, "cost"))
    report = _in_order(done).mapInPandas(digest, f"conv_id {_type(turns)}, {counts}, audit string, repaired_sha256 string")
    turn = F.col("turn").cast("long")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0).cast("long")).alias("gaps"))
    return report.join(gaps, "conv_id").select("conv_id", "gaps", *names[1:])
