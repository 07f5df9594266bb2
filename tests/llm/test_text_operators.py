"""Corpus operators on texts, against plain versions of the same rules. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyweb.llm import decontamination, language, pii, repeats, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars int, row string, key long"


def made_words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def odd_rows():
    """Null and empty texts, missing and repeated ids, copies, near copies and a long text."""
    rng = random.Random(5)
    base = made_words(rng, 120)
    near = [base.replace(" ", " \t", 1), base.upper(), base + " end"]
    return [(1, base), (2, base), (2, base), *((10 + i, t) for i, t in enumerate(near)), (20, None), (21, ""), (22, "one"),
            (23, "two words"), (None, base), (None, made_words(rng, 50)), (24, made_words(rng, 30_000)), (25, "x" * 50_000)]


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, odd_rows):
    rows = odd_rows[:-2]
    got = simhash.near_duplicates(docs_of(spark, rows)).collect()
    want = [(i, plain_fingerprint(t)) for i, t in rows]
    assert sorted((str(r.doc_id), r.fingerprint % 2**64) for r in got) == sorted((str(i), p) for i, p in want)
    group = {p: {p} for _, p in want}
    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    for r in got:
        ids = [i for i, p in want if p in group[r.fingerprint % 2**64] and i is not None]
        assert r.component_id == min(ids, default=None)


@pytest.mark.parametrize("paired", [1, 1000])
def test_crowded_blocks_link_the_same_groups(spark, paired):
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:8]:
        prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    links = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame(signed, "f long"), paired=paired).collect()}

    def roots(pairs):
        up = {p: p for p, in signed}
        for a, b in pairs:
            ra, rb = a, b
            while up[ra] != ra:
                ra = up[ra]
            while up[rb] != rb:
                rb = up[rb]
            up[max(ra, rb)] = min(ra, rb)
        out = {}
        for p in up:
            r = p
            while up[r] != r:
                r = up[r]
            out[p] = r
        return out

    close = [(a, b) for a, in signed for b, in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert roots(links) == roots(close)


def test_one_document_of_each_group_stays(spark, odd_rows):
    docs = docs_of(spark, odd_rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 1 in ids and 2 not in ids and ids.count(None) == 1
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    rng = random.Random(6)
    rows = [(1, made_words(rng, 80)), (1, made_words(rng, 80)), (2, made_words(rng, 80))]
    kept = simhash.drop_near_duplicates(docs_of(spark, [*rows, rows[0], (3, rows[1][1])]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(rows)


def plain_repeats(texts, size=400):
    seen = defaultdict(list)
    for k, b in enumerate(texts):
        for a in range(len(b) - size + 1):
            seen[b[a:a + size]].append((k, a))
    gone = [np.zeros(len(b), bool) for b in texts]
    for places in seen.values():
        for k, a in places if len(places) > 1 else ():
            gone[k][a:a + size] = True
    return gone


def test_repeated_passages(spark):
    rng = random.Random(1)
    p, q = made_words(rng, 150), made_words(rng, 100)[:401]
    texts = [made_words(rng, 90) + p + made_words(rng, 60), p + "é" * 30, "a" * 900, "b" + "a" * 450, q, q, None, "",
             q[1:], "x" + p[:399] + "y" * 200, p[200:650] + "z", "repeat " * 200, "ab" * 230, made_words(rng, 500), "é" * 350]
    rows = [(i if i != 3 else None, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in repeats.without_repeats(docs_of(spark, rows)).collect()}
    raw = [(t or "").encode() for t in texts]
    for (i, _), data, gone in zip(rows, raw, plain_repeats(raw)):
        r = got[i]
        spans = np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), gone.sum(), spans)
        assert bytes(r.kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
    assert repeats.without_repeats(docs_of(spark, rows).limit(0)).count() == 0


def test_contained_items(spark):
    rng = random.Random(3)
    items = [(n, made_words(rng, n)) for n in (3, 5, 9, 24, 60)] + [(None, "a b c d e f"), (70, None)]
    full = dict(items)
    words = full[60].split()
    docs = [(1, made_words(rng, 3000) + " " + full[24].upper().replace(" ", "... ") + " " + made_words(rng, 2000)),
            (2, " ".join(words[:51])), (3, " ".join(words[:40])), (4, full[5]), (5, full[3]), (6, None), (None, full[9]), (8, full[9]), (8, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(docs_of(spark, docs), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 24), (2, 60), (4, 5), (None, 9), (8, 9)}
    assert next(r.containment for r in found if r.doc_id == 2) == pytest.approx(47 / 56)
    kept = decontamination.drop_contaminated(docs_of(spark, docs), table)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 8]
    assert "lang" in kept.columns
    assert decontamination.contained_items(docs_of(spark, docs), table.limit(0)).count() == 0


def plain_spans(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(d) <= 19 and sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(d)) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return sorted(out)


def test_plain_personal_data_follows_its_rules():
    # Made-up strings that only look like personal data.
    rng = random.Random(9)
    parts = ["a@b.c", "x@y", "@", ".", "%", " ", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (743) 555-3824", "+", "7", "-", "é", "0"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        got = sorted((s, pii.KINDS.index(k), e) for s, e, k in pii.base_spans(text))
        assert got == plain_spans(text), text


@pytest.mark.parametrize("before,span,kind", [
    # Made-up secrets and an invented address.
    ("token = ", "a1B2" * 128 + "c", "secret"), ("key: ", "Zz9/" * 50_000 + "==", "secret"),
    ("WRITE TO ", "JOHN [AT] EXAMPLE [DOT] COM", "hidden_email")])
def test_long_secrets_and_addresses_in_capitals_are_candidates(before, span, kind):
    found = [s for s, _ in pii.candidates(before + span, [])]
    assert found == [(len(before), len(before + span), kind)]


def test_voted_spans_and_masking(spark):
    # Made-up secrets and numbers for the test.
    secret = hashlib.sha1(b"made up").hexdigest()
    rows = [(i, f'number {i} token = "{secret}" and words') for i in range(30)] + [(50, None), (51, ""), (52, "mail a@b.com now")]
    docs = docs_of(spark, rows)
    model = pii.train(docs)
    out = {r.doc_id: r for r in pii.masked(docs, model).collect()}
    assert out[3].text == 'number 3 token = "<SECRET>" and words' and out[3].n_chars == len(out[3].text)
    assert out[50].text is None and out[51].text == "" and out[52].text == "mail <EMAIL> now"
    assert pii.masked(docs.limit(0), pii.train(docs.limit(0))).count() == 0


def test_partitions_without_candidates(spark):
    # A made-up secret among plain texts, each in a partition of its own.
    rows = [(1, "only plain words"), (2, f'token = "{hashlib.sha1(b"made up").hexdigest()}"'), (3, ""), (4, None)]
    parts = docs_of(spark, rows).repartitionByRange(4, "doc_id")
    assert {r.doc_id: r.text for r in pii.masked(parts, pii.train(parts)).collect()}[1] == "only plain words"


def test_toxicity_learns_words_and_leaves_out_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_words(rng, 40) + (" badword " if i % 4 == 0 else " ") + made_words(rng, 40)) for i in range(1500)]
    docs = docs_of(spark, [*rows, (5000, None), (5001, "")])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, _ in rows] + [(None, 1, 1), (7, 1, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels)
    assert len(model.slots) < 200
    scored = {r.doc_id: r.score for r in toxicity.with_score(docs, model).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i, _ in rows)
    assert 0 <= scored[5000] == scored[5001] < 0.5
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 1127
    assert 0 < toxicity.train(docs.limit(0), labels).score(toxicity.pd.Series(["x"]))[0] < 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    roots = {"aa": ["kala", "mero", "tilu", "sona"], "bb": ["grun", "stolz", "wicht", "drapf"]}
    text = {k: lambda n, v=v: " ".join("".join(rng.choices(v, k=2)) for _ in range(n)) for k, v in roots.items()}
    rows = [(i, text[k](60), k) for i, k in enumerate(["aa", "bb", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language.learn_dictionaries(docs.where("doc_id < 120"))
    more = docs.where("doc_id >= 120").unionByName(spark.createDataFrame([(900, None, "aa"), (901, "12 !?", "bb")], docs.schema))
    out = {r.doc_id: r for r in language.with_language(more, known).collect()}
    assert all(out[i].lang_pred == k and 0.5 <= out[i].score <= 1 for i, _, k in rows[120:])
    assert {out[900].lang_pred, out[901].lang_pred} == {"und"}
    nobody = language.with_language(more, language.learn_dictionaries(docs.limit(0)))
    assert {r.lang_pred for r in nobody.collect()} == {"und"}


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.document_languages(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
