"""Quality rules for texts: a ledger of measurements and failure bits, and policies over it.

Every rule is evaluated once for each document. ``ledger`` keeps the measurements and one number,
``failures``, in which bit ``i`` is set if rule ``i`` fails. A policy is a named, versioned set of
rules, so a bit mask: a document passes if it shares no bit with its failures. Policies are thus
changed, compared and audited without reading the texts again.

Texts are measured by Spark expressions on one row at a time, without a shuffle. A null or empty text
has no words. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import table, written

WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_letterless", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
# What fails a text. The order gives each rule its bit: add new rules at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "letterless_words": "5 * n_letterless > n_words",
    "repeated_lines": "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines",
}
BASE = ("few_words", "repeated_words")
# Rules that a version of a policy enforces. A version never changes once it is in use.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE,
    "prose-1": (*BASE, "symbols", "word_length", "letterless_words"),
    "prose-2": tuple(RULES),
}
CURRENT = "prose-2"


def _shifted_hash(hashes: str, by: int) -> Column:
    """Hash of every element with the one ``by`` places after it."""
    n = f"greatest(size({hashes}) - {by}, 0)"
    return F.expr(f"zip_with(slice({hashes}, 1, {n}), slice({hashes}, {by + 1}, {n}), (a, b) -> xxhash64(a, b))")


def measured(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and the measurements of each text.

    Words in repeated windows are counted from window hashes. Only a text in which some window
    occurs again has its windows sorted; each then covers up to ``WINDOW`` words that the next
    repeated one does not.
    """
    words = docs.select(key, F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        key, F.expr("transform(words, w -> xxhash64(w))").alias("h"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda w: ~w.rlike(r"\p{L}"))).cast("long").alias("n_letterless"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"), lines.alias("lines"))
    counted = counted.withColumns({
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")}).drop("lines")
    step = 1
    while step < WINDOW:
        counted = counted.withColumn("h", _shifted_hash("h", step))
        step *= 2
    again = F.size(F.array_distinct("h")) < F.size("h")
    placed = counted.withColumn("h", F.when(again, F.expr("array_sort(transform(h, (x, i) -> struct(x, i)))")))
    # A window is repeated if a neighbour in sorted order has the same hash.
    same_as_next = "zip_with(h, slice(h, 2, size(h)), (a, b) -> coalesce(a.x = b.x, false))"
    placed = placed.withColumn("same", F.expr(same_as_next))
    starts = F.expr("array_sort(transform(filter(zip_with(zip_with(h, same, (a, s) -> struct(a.i, s)), "
                    "concat(array(false), slice(same, 1, size(same) - 1)), (a, p) -> struct(a.i, a.s or p as s)), a -> a.s), a -> a.i))")
    covered = F.expr(f"aggregate(zip_with(starts, slice(starts, 2, size(starts)), (a, b) -> least(b - a, {WINDOW})), 0L, (n, w) -> n + w)")
    return placed.withColumn("starts", starts).withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).select(key, *MEASURES)


def ledger(docs: DataFrame, key: str = "doc_id", rules: Mapping[str, str] = RULES) -> DataFrame:
    """``key``, the measurements and ``failures``, a number with one bit for each rule that fails.

    The ledger is stored, so that filters on it don't evaluate the rules again.
    """
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(0).cast("long") for i, fails in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return written(measured(docs, key).withColumn("failures", failures), "quality-ledger")


def mask(names: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the named rules."""
    order = list(rules)
    return sum(1 << order.index(name) for name in set(names))


def passes(names: Sequence[str], failures: str = "failures") -> Column:
    """True where none of the named rules fails."""
    return F.col(failures).bitwiseAND(F.lit(mask(names))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule of each policy does: one row per policy and rule.

    ``n_failed`` documents fail the rule, ``n_only`` of them no other rule of the policy, so that
    many more would pass without it; ``n_kept`` pass the policy as it is. The ledger is first
    counted by its failure bits, which take few values.
    """
    patterns = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    order = list(RULES)
    uses = F.explode(F.array(*[
        F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"), F.lit(1 << order.index(rule)).cast("long").alias("bit"),
                 F.lit(mask(rules)).cast("long").alias("mask")) for policy, rules in policies.items() for rule in rules]))
    failed = F.col("failures").bitwiseAND(F.col("u.mask"))
    counts = {"n_failed": failed.bitwiseAND(F.col("u.bit")) != 0, "n_only": failed == F.col("u.bit"), "n_kept": failed == 0}
    return patterns.select("failures", "n", uses.alias("u")).groupBy("u.policy", "u.rule").agg(
        *(F.sum(F.when(is_so, F.col("n")).otherwise(0)).alias(name) for name, is_so in counts.items()))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of every document, its failed rules and whether the current policy keeps it."""
    return ledger(table(spark, base_dir, "documents")).select("doc_id", *MEASURES, "failures", (~passes(BASE)).alias("base_failed"), passes(POLICIES[CURRENT]).alias("kept"))
