"""Quality ledger, periodic runs and conversation repair against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from tallyweb.llm import conversations, periodic, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# ------------------------------------------------------------------ quality ledger

def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {j for places in windows.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(not any(c.isalpha() for c in w) for w in words),
            sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    few = [" ".join(rng.choices(["aa", "b", "é|", "7", "#c"], k=n)) for n in (7, 8, 9, 40, 300)]
    line = "one two three four five six seven eight nine"
    return [None, "", " \t\n\x0b ", "word", "\n" + line, f"{line}\n{line}\r\n\n{line}\n", "a " * 50, "   x \x85y", "x" * 40_000,
            "\n".join(few), *few, " ".join(rng.choices("abcdefgh", k=30_000)), f"z {line} y {line} nine {line}"]


def test_measures_of_odd_texts(spark, texts):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, failures string")
    got = {r.doc_id: tuple(r)[1:] for r in quality.measured(docs).collect()}
    assert got == {i: plain_measures(t) for i, t, _ in rows}
    assert quality.ledger(docs.limit(0)).count() == 0
    assert quality.ledger(docs).columns == ["doc_id", *quality.MEASURES, "failures"]


def test_policies_and_ablations(spark, texts):
    ledger = quality.ledger(spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string"))
    failed = [{name for name, bit in zip(quality.RULES, bin(r.failures)[:1:-1]) if bit == "1"} for r in ledger.orderBy("doc_id").collect()]
    for r in quality.ablations(ledger).collect():
        rules = set(quality.POLICIES[r.policy])
        assert r.n_failed == sum(r.rule in f for f in failed)
        assert r.n_only == sum(f & rules == {r.rule} for f in failed)
        assert r.n_kept == sum(not f & rules for f in failed) == ledger.where(quality.passes(quality.POLICIES[r.policy])).count()
    assert failed[1] == {"few_words"} and "repeated_words" in failed[6] and not failed[4] - {"few_words"}


def test_prose_is_kept_and_junk_is_not(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality is not null")
    judged = quality.document_quality(spark, sf01).where("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.selectExpr("quality", "cast(kept as int) k").groupBy("quality").avg("k").toDF("quality", "kept").collect()}
    assert share[1] > 0.98 and share[0] < 0.1


# ------------------------------------------------------------------ periodic runs

def plain_runs(w, shortest):
    found = []
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            length = i - start + q
            smaller = any(w[start:start + length - r] == w[start + r:start + length] for r in range(1, q))
            if i > start and length >= max(shortest, 2 * q) and not smaller:
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def numbered(words):
    numbers = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        w = rng.choices(range(rng.choice([1, 2, 2, 3, 4])), k=rng.randint(0, 60))
        if len(w) > 5 and rng.random() < 0.6:  # repeat the tail
            a, p = rng.randrange(len(w)), rng.randint(1, len(w))
            w = w[:a] + (w[a:a + p] * len(w))[:len(w) - a]
        shortest = rng.choice([4, 7, 12, 12])
        assert periodic.periodic_runs(numbered(w), shortest) == plain_runs(w, shortest), (w, shortest)


def test_run_report(spark):
    texts = [None, "", "one", "la " * 12, "la " * 11, "a b c\n" * 40 + "a b x", "x y " * 6 + "z " * 12, "ü  b " * 9, "no repeats here at all " + " ".join(map(str, range(300)))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, "a b c " * 20_000])], "doc_id long, text string, runs int")
    for r in periodic.run_report(docs).collect():
        words = WORD.findall((texts + ["a b c " * 20_000])[r.doc_id] or "")
        runs = [(0, 60_000, 3)] if r.doc_id == len(texts) else plain_runs(words, 12)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        want = (len(runs), *((*best, 1000 * best[1] // best[2]) if best else (None,) * 4),
                hashlib.sha256("".join(f"{a},{n},{q}\n" for a, n, q in runs).encode()).hexdigest(),
                hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest())
        assert tuple(r)[1:] == want
    assert periodic.run_report(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ conversation repair

def plain_repair(messages):
    """Cheapest edits by trying all: cost, letters and repaired messages."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    other = (("u", "user"), ("a", "assistant"))

    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(messages) and last in ("", "a") else []
        if inserted < 2:
            ways += [add(3, "I", (role, ""), best(i, put, inserted + 1)) for put, role in other if put in follows[last]]
        if i < len(messages):
            role, text, fault = messages[i]
            ways.append(add(4, "D", None, best(i + 1, last, 0)))
            if fault not in ("blank", "duplicate"):
                own = 3 * (fault == "truncated")
                if role and role[0] in follows[last]:
                    ways.append(add(own, "K", (role, text), best(i + 1, role[0], 0)))
                ways += [add(own + 3, "R", (name, text), best(i + 1, put, 0)) for put, name in other if put in follows[last]]
        return min(ways, key=lambda w: w[:2], default=(10**6, "", ()))

    def add(cost, letter, message, rest):
        return cost + rest[0], letter + rest[1], ((message,) if message else ()) + rest[2]

    return best(0, "", 0)


def plain_report(messages):
    seen, faults = set(), []
    for _, role, text in messages:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] or " " for _, role, _ in messages]
    turns = {t for t, _, _ in messages if t is not None}
    cost, letters, out = plain_repair(tuple((r, t, f) for (_, r, t), f in zip(messages, faults)))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, letters,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


@pytest.mark.parametrize("size", [512, 3])
def test_repairs_equal_brute_force(spark, size):
    # Made-up messages with every kind of fault.
    rng = random.Random(3)
    by_conv = {}
    for c in range(150):
        rows = [(rng.choice([None, t, t, t + 1]), rng.choice(["system", "user", "assistant", "assistant", "user", "tool", "", None]),
                 rng.choice(["", " \n", None, "a.", "b!", "cut", "x? ", f"{t}.", f"{t}.", f"{t}"])) for t in range(rng.choice([1, 2, 3, 5, 8, 30]))]
        by_conv[c] = rows
    flat = [(c, *row, "x") for c, rows in by_conv.items() for row in rows]
    turns = spark.createDataFrame([*flat, (None, 1, "user", "nobody's.", "x")], "conv_id long, turn int, role string, text string, part string")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, size).collect()}
    assert len(got) == len(by_conv)
    for c, rows in by_conv.items():
        spaced = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
        assert got[c] == plain_report(sorted(spaced, key=lambda m: (m[0] is not None, m[0] or 0, *m[1:])))
    assert conversations.repair_report(turns.limit(0), size).count() == 0


def test_long_conversation_is_repaired_in_segments(spark):
    # Made-up chat of 5,000 turns of which every seventh is missing.
    rows = [("c", t, ("user", "assistant")[t % 2], f"turn {t}.") for t in range(5000) if t % 7]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    fixed = conversations.repaired(turns).orderBy("part").collect()
    roles = [m.role for part in fixed for m in part.messages]
    assert len(fixed) > 5 and roles == ["user", "assistant"] * (len(roles) // 2)
    assert fixed[-1].cost == 3 * (fixed[-1].audit.count("I") + fixed[-1].audit.count("R")) + 4 * fixed[-1].audit.count("D")
