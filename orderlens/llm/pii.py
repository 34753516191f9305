"""Find private data in texts with weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers; what
they find is always kept.  Looser patterns propose further candidates: other long numbers,
keys and passwords, and spelled-out addresses.  Three labelers vote on every candidate, or
abstain: a format regex, a gazetteer of cue words just before it, and its surroundings.
Expectation-maximisation over the counts of vote patterns estimates how far each labeler
can be trusted, and a classifier trained on the resulting probabilities decides.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, stored, texts

KINDS = ("email", "ip", "card", "phone")
#: The patterns that need care with long runs are anchored, so every text is read in linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER_CHARACTERS = re.compile(r"[0-9().\x20/-]{7,}+")
KEY = re.compile(r"(?<![A-Za-z0-9_/+=-])[A-Za-z0-9_/+=-]{16,}+")
SPELLED = re.compile(r"\b[\w.-]{1,64}\s?[(\[]at[)\]]\s?[\w-]{1,64}(?:\s?(?:\.|[(\[]dot[)\]])\s?[\w-]{1,64}){1,4}")
FORMAT = re.compile(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{4}[A-Z0-9]{16}|(?:\w{3,12}=)?(?=[0-9]*[A-Fa-f])(?:[0-9a-f]{16,64}|[0-9A-F]{16,64})|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|.*[(\[]at[)\]].*")
#: Words that announce private data, and words that announce other numbers.
CUES = frozenset("account address api call card contact email fax iban id key login mail mobile passport password phone pin secret ssn tel token".split())
OTHER = frozenset("chapter doi figure isbn issn license page section table version volume year".split())
WORD = re.compile(r"[a-z]+")
DIGITS = str.maketrans("", "", " ().-/")


def emails(text: str) -> list[tuple[int, int]]:
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        if at > done and (right := DOMAIN.match(text, at)):
            left = at
            while left > done and (part := LOCAL_PART.search(text, max(done, left - 256), left)):
                left = part.start()
                if left > max(done, part.end() - 256):
                    break
            if left < at:
                found.append((left, right.end()))
                done = right.end()
        at = text.find("@", max(at + 1, done))
    return found


def numbers(text: str) -> list[tuple[int, int]]:
    """Runs of number characters from the first digit or opening bracket to the last digit, seven at least."""
    found = []
    for m in NUMBER_CHARACTERS.finditer(text):
        part = m[0].lstrip(").\x20/-")
        start, part = m.end() - len(part), part.rstrip("().\x20/-")
        if len(part) >= 7:
            found.append((start, start + len(part)))
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches per kind, in the order of ``KINDS``, then of their start."""
    ip = [m.span() for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    cards = [(m.span(), m[0].translate(DIGITS)) for m in CARD.finditer(text) if m.end() - m.start() >= 13]
    card = [s for s, d in cards if 13 <= len(d) <= 19 and passes_luhn(d)]
    phone = [m.span() for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(kind, *s) for kind, spans in zip(KINDS, (emails(text), ip, card, phone)) for s in spans]


def votes(text: str, start: int, end: int) -> tuple[int, int, int]:
    """What the format, the gazetteer and the surroundings say: 1 private, 0 not, -1 nothing."""
    before = WORD.findall(text[max(0, start - 24):start + 12].lower())
    cue = 1 if CUES & {*before} else 0 if OTHER & {*before} else -1
    around = text[max(0, start - 3):start] + text[end:end + 3]
    alone = 0 if any(c.isdigit() or c in "|;\t" for c in around) else 1 if any(map(str.isalpha, around)) else -1
    return int(FORMAT.fullmatch(text[start:end].strip('"')) is not None), cue, alone


def describe(part: str, vote: tuple[int, int, int]) -> list[float]:
    """Features of a candidate for the classifier."""
    digits = sum(map(str.isdigit, part)) / len(part)
    counts = np.array(list(Counter(part).values())) / len(part)
    return [1.0, *(float(v == k) for v in vote for k in (0, 1)), digits, min(len(part), 64) / 64, float(-(counts * np.log2(counts)).sum()) / 6]


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int, tuple[int, int, int]]]:
    """Spans of the looser patterns that touch neither ``taken`` nor each other, with their votes."""
    loose = [m.span() for m in KEY.finditer(text) if any(map(str.isdigit, m[0])) and any(map(str.isalpha, m[0]))]
    loose += [(a, b) for a, b in numbers(text) if sum(map(str.isdigit, text[a:b])) >= 7]
    if "at)" in text or "at]" in text:
        loose += [m.span() for m in SPELLED.finditer(text)]
    busy, out = sorted((a, b) for _, a, b in taken), []
    for a, b in sorted(loose, key=lambda s: (s[0], -s[1])):
        while busy and busy[0][1] <= a:
            busy.pop(0)
        if not (busy and busy[0][0] < b) and not (out and out[-1][1] > a):
            out.append((a, b, votes(text, a, b)))
    return out


def estimate_votes(counts: dict[tuple[int, ...], int], steps: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of "private" for each vote pattern, by expectation-maximisation.

    Each labeler has a distribution over its three answers for either truth, and starts as
    mostly right; the prior starts at one half.
    """
    patterns = np.array([*counts]) + 1
    n = np.array([*counts.values()], float)
    answers = np.array([[[.25, .6, .15], [.25, .15, .6]]] * patterns.shape[1])  # labeler, truth, answer
    prior = 0.5
    for _ in range(steps):
        odds = np.stack([np.full(len(n), 1 - prior), np.full(len(n), prior)])
        for k in range(patterns.shape[1]):
            odds *= answers[k][:, patterns[:, k]]
        share = odds / odds.sum(0)
        prior = float((share[1] * n).sum() / n.sum())
        for k in range(patterns.shape[1]):
            seen = np.stack([np.bincount(patterns[:, k], share[t] * n, 3) for t in (0, 1)]) + 1
            answers[k] = seen / seen.sum(1, keepdims=True)
    return dict(zip(counts, share[1].tolist()))


def fit_classifier(rows: np.ndarray, aims: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on probabilities as labels."""
    w = np.zeros(rows.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-rows @ w))
        hessian = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * len(rows) ** 0.5 * np.eye(len(w))
        step = np.linalg.solve(hessian, rows.T @ (aims - p) - 0.01 * len(rows) ** 0.5 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, max_rows: int = 20_000, text: str = "text") -> list[float]:
    """Weights of the span classifier, learnt without labels.

    Vote patterns are counted over all documents; the classifier sees a sample of about
    ``max_rows`` candidates.  Without candidates there are no weights.
    """
    def prepare():
        def work(batch):
            rows = []
            for t in texts(batch, text):
                rows.append([(list(v), describe(t[a:b], v)) for a, b, v in candidates(t, strict_spans(t))])
            return ([[{"votes": v, "features": f} for v, f in r] for r in rows],)

        return work

    found = add_columns(docs.select(text), prepare, "found array<struct<votes:array<int>,features:array<double>>>", drop=(text,))
    each = stored(found.select(F.explode("found").alias("c")).select("c.votes", "c.features"))
    grouped = each.groupBy("votes").count().collect()
    if not grouped:
        return []
    private = estimate_votes({tuple(r[0]): r[1] for r in grouped})
    share = max_rows / sum(r[1] for r in grouped)
    rows = each.where(F.rand(7) < share).collect() or each.limit(max_rows).collect()
    return fit_classifier(np.array([r.features for r in rows]), np.array([private[tuple(r.votes)] for r in rows])).tolist()


def all_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """Strict spans, then accepted candidates as kind ``other``."""
    spans = strict_spans(text)
    if len(weights):
        spans = spans + [("other", a, b) for a, b, v in candidates(text, spans) if np.dot(describe(text[a:b], v), weights) > 0]
    return spans


def find_private_data(docs: DataFrame, weights: list[float], text: str = "text", drop: tuple = ()) -> DataFrame:
    """Add ``spans``: kind, start and end (exclusive) in code points, by kind, then start.

    Null and empty texts have none.
    """
    def prepare():
        w = np.array(weights)
        return lambda batch: ([[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t, w)] for t in texts(batch, text)],)

    return add_columns(docs, prepare, "spans array<struct<kind:string,start:bigint,end:bigint>>", drop)


def mask(text: str, weights: np.ndarray) -> str:
    """Replace private data by its kind in brackets, until none is found."""
    while spans := sorted((a, b, kind) for kind, a, b in all_spans(text, weights)):
        out, done = [], 0
        for a, b, kind in spans:
            if a >= done:
                out += [text[done:a], f"[{kind}]"]
            done = max(done, b)
        text = "".join(out) + text[done:]
    return text


def mask_private_data(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Documents with private data masked in ``text`` and ``n_chars`` set to the new length; null texts stay null."""
    def prepare():
        w = np.array(weights)
        return lambda batch: ([t and mask(t, w) for t in batch.column("text").to_pylist()],)

    masked = add_columns(docs, prepare, "text string")
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)
