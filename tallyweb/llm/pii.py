"""Personal data in text: labelers that vote, and a classifier trained on what they agree on.

Emails, IP addresses, card and phone numbers in their plain form follow fixed rules and always
count. Other spans are only candidates: hidden emails, phone numbers without a country code,
national ids and secrets. Three labelers vote on each candidate, one by a strict pattern, one
by a list of known names, prefixes and endings, and one by the words before it; each may also
abstain. Expectation-maximisation estimates from all votes in the corpus how often each
labeler is right, without any labelled data. A logistic classifier is then trained on the
resulting probabilities and the look of the span, and it makes the decision.

Votes and looks take few different values, so tasks count combinations and only those counts,
of a bounded size, are gathered for the training. They cover every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "hidden_email", "local_phone", "national_id", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Forms of the candidates.
_CANDIDATES = {
    "hidden_email": re.compile(
        r"\b[A-Za-z0-9._%+-]{1,64} ?[\[({] ?at ?[\])}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[({] ?dot ?[\])}]) ?[A-Za-z0-9-]{1,63}){1,8}", re.I),
    "local_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "national_id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "secret": re.compile(r"(?<![\w+/=-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{20,}+={0,2}(?![\w+/-])"),
}
# What the strict-pattern labeler asks of each kind.
_STRICT = {
    "hidden_email": re.compile(r".*[\[({] ?dot ?[\])}] ?[a-z]{2,6}", re.I | re.S),
    "local_phone": re.compile(r"\(?[2-9][0-9]{2}\)?[ .-]?[2-9].*", re.S),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "secret": re.compile(r"(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{24,})", re.S),
}
# Endings and prefixes that the list labeler knows, by kind; where it has none it abstains.
_KNOWN = {
    "hidden_email": re.compile(r".*(?:com|org|net|edu|gov|io|de|fr|es|uk)", re.I | re.S),
    "local_phone": re.compile(r"\(?(?:800|888|877|866|212|213|312|415|617|202|555)\b.*", re.S),
    "secret": re.compile(r"(?:AKIA|ASIA|ghp_|gho_|github_pat_|xox[abp]-|sk-|sk_live_|pk_live_|AIza|eyJ|glpat-).*", re.S),
}
# Words before a span that speak for it, and words that speak against any.
_FOR = {
    "hidden_email": re.compile(r"mail|contact|write|reach", re.I),
    "local_phone": re.compile(r"phone|tel|call|mobile|cell|fax|dial", re.I),
    "national_id": re.compile(r"ssn|social|security|tax|national", re.I),
    "secret": re.compile(r"token|secret|passw|api.?key|credential|auth|bearer|private", re.I),
}
_AGAINST = re.compile(r"isbn|issn|order|invoice|version|part|serial|commit|sha|md5|checksum|figure|http|://|path", re.I)
CONTEXT_CHARS = 32

Span = tuple[int, int, str]
Look = tuple[int, ...]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Plain emails, IP addresses, card and phone numbers: start, end and kind, unordered.

    Each kind is found on its own from left to right; a match that fails its test is dropped.
    """
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            end = m.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return found


def candidates(text: str, base: list[Span]) -> Iterator[tuple[Span, Look]]:
    """Candidate spans that touch no base span, with their kind, votes and look as numbers."""
    for kind, pattern in _CANDIDATES.items():
        if kind == "hidden_email" and not any(at in text for at in ("at", "AT", "At", "aT")):
            continue
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(s < end and start < e for s, e, _ in base):
                continue
            before = text[max(0, start - CONTEXT_CHARS):start]
            known = _KNOWN.get(kind)
            votes = (1 if _STRICT[kind].fullmatch(m[0]) else -1,
                     0 if known is None else 1 if known.fullmatch(m[0]) else 0,
                     1 if _FOR[kind].search(before) else -1 if _AGAINST.search(before) else 0)
            look = (min(4, (end - start) // 10), int(before.rstrip(" \"'")[-1:] in ("=", ":")))
            yield (start, end, kind), (KINDS.index(kind), *votes, *look)


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row of votes (1, 0 or -1 per labeler) is personal data.

    Expectation-maximisation over the chance of each vote given the truth. It starts from the
    majority and adds one pseudo-count to every vote, so labelers who never differ stay finite.
    """
    p = np.clip(0.5 + votes.sum(1) / (2 * votes.shape[1]), 0.05, 0.95)
    one_hot = votes[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        truth = np.stack([counts * (1 - p), counts * p])
        seen = np.einsum("tr,rlv->tlv", truth, one_hot) + 1
        chance = np.log(seen / seen.sum(2, keepdims=True))
        score = np.log(truth.sum(1) + 1) + np.einsum("rlv,tlv->rt", one_hot, chance)
        p = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -35, 35)))
    return p


@dataclass
class SpanClassifier:
    """Logistic weights over kind, votes and look."""

    weights: np.ndarray

    @staticmethod
    def inputs(looks: np.ndarray) -> np.ndarray:
        kind = looks[:, :1] == np.arange(len(BASE_KINDS), len(KINDS))
        votes = (looks[:, 1:4, None] == np.array([-1, 1])).reshape(len(looks), 6)
        return np.hstack([np.ones((len(looks), 1)), kind, votes, looks[:, 4:5] / 4, looks[:, 5:]]).astype(float)

    @classmethod
    def train(cls, looks: np.ndarray, p: np.ndarray, counts: np.ndarray, rounds: int = 30) -> SpanClassifier:
        """Newton's method on the probabilities, each look weighted by how often it occurs."""
        x = cls.inputs(looks)
        w, share = np.zeros(x.shape[1]), counts / max(1, counts.sum())
        for _ in range(rounds):
            q = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
            hessian = (x * (share * q * (1 - q))[:, None]).T @ x + 1e-3 * np.eye(len(w))
            w = w + np.linalg.solve(hessian, x.T @ (share * (p - q)) - 1e-3 * w)
        return cls(w)

    def accepts(self, looks: list[Look]) -> np.ndarray:
        return self.inputs(np.array(looks)) @ self.weights > 0


def train(docs: DataFrame) -> SpanClassifier:
    """Train on the votes for every candidate in every text of ``docs``."""

    def count(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[Look, int] = {}
        for f in texts:
            for text in f.text:
                for _, look in candidates(text, base_spans(text)):
                    seen[look] = seen.get(look, 0) + 1
        if seen:  # an empty frame would have no types
            yield pd.DataFrame({"look": [list(k) for k in seen], "count": list(seen.values())})

    rows = docs.where("text is not null").select("text").mapInPandas(count, "look array<int>, count long").groupBy(
        "look").agg(F.sum("count").alias("count")).orderBy("look").collect()
    looks = np.array([r["look"] for r in rows], int).reshape(-1, 6)
    counts = np.array([r["count"] for r in rows], float)
    return SpanClassifier.train(looks, reliabilities(looks[:, 1:4], counts), counts)


def spans_of(text: str | None, classifier: SpanClassifier) -> list[Span]:
    """All spans of personal data in a text, by start and then kind; a null text has none."""
    if not text:
        return []
    found = base_spans(text)
    more = list(candidates(text, found))
    if more:
        found += [s for (s, _), yes in zip(more, classifier.accepts([look for _, look in more])) if yes]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def with_spans(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``pii``, an array of (start, end, kind) in characters, ends exclusive, to ``docs``."""

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in spans_of(t, classifier)] for t in texts])

    return docs.withColumn("pii", find("text"))


def masked(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace personal data in ``text`` by its kind, such as ``<EMAIL>``; other columns stay.

    Where spans overlap, one mark with the kind of the first replaces them all. A column
    ``n_chars`` is brought up to date.
    """

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, end = [], 0
            for start, to, kind in spans_of(text, classifier):
                if start >= end:
                    parts += [text[end:start], f"<{kind.upper()}>"]
                end = max(end, to)
            out.append(text if not parts else "".join(parts) + text[end:])
        return pd.Series(out, dtype=object)

    done = docs.withColumn("text", mask("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        done = done.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return done


def document_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain kinds, and all spans."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = with_spans(docs, train(docs)).select("doc_id", "pii")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(pii, s -> s.kind in {BASE_KINDS})"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(pii, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(F.expr(listed.format(base)), 256).alias("base_sha256"), F.expr(listed.format("pii")).alias("spans"))
