"""Token counts of texts for a sentencepiece model, without encoding every text.

Words repeat, so most token counts can be looked up.  A text is cut into pre-tokens where
the model never merges, and the counts of its pre-tokens are added.  Two tiers hold known
counts: a table of the corpus's most frequent pre-tokens, sent to all tasks once, and what
each Python process has met itself.  Only what neither knows is encoded.  No pre-token is
ever shuffled, and both tiers only save time: the counts are the library's own.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import add_columns, texts

SPACE = "▁"  # how the models write a space
#: A line break and what follows it, or spaces and what follows them.
PRE_TOKEN = re.compile(rf"\n[^{SPACE}\n]*|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
LONGEST_KEPT = 40  # characters of a pre-token worth remembering


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text that is not empty.  Those that do not start with a line break
    have one more space before them than is written; the library adds one to the text."""
    if text[0] == " " or "  " in text or SPACE in text:
        return [x if x[0] == "\n" else x[1:] for x in PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE))]
    return text.replace("\n", " \n").split(" ")


class TokenCounter:
    """``counts(texts)`` equals the lengths of ``SentencePieceProcessor.encode(texts)``.

    ``frequent`` counts stay; the others are forgotten when they are more than ``remember``.
    Models that merge across pre-tokens, or change characters before they encode, are given
    whole texts.
    """

    def __init__(self, path: str, frequent: dict[str, int] | None = None, remember: int = 500_000):
        self.model = m = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [m.id_to_piece(i) for i in range(m.get_piece_size()) if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i))]
        probe = " ﬁ½  Å\t é "
        self.separable = m.normalize(probe) == SPACE + probe.replace(" ", SPACE) and all(PRE_TOKEN.fullmatch(x) for x in pieces)
        self.frequent, self.remember = frequent or {}, remember
        self.met: dict[str, int] = dict(self.frequent)

    def encode_new(self, parts: set[str]) -> None:
        """Learn the counts of pre-tokens."""
        whole = list(parts)
        # The library puts a space first, which is a token of its own before a line break.
        for part, ids in zip(whole, self.model.encode(whole, num_threads=1)):
            self.met[part] = len(ids) - (part[0] == "\n") if part else 1

    def counts(self, texts: list[str]) -> list[int]:
        if not self.separable:
            return [len(x) for x in self.model.encode(texts, num_threads=1)]
        if len(self.met) > len(self.frequent) + self.remember:
            self.met = dict(self.frequent)
        parts = [pre_tokens(t) if t else [] for t in texts]
        new = set().union(*parts).difference(self.met)
        self.encode_new(new)
        counts = [sum(map(self.met.__getitem__, x)) for x in parts]
        for part in new:
            if len(part) > LONGEST_KEPT:
                del self.met[part]
        return counts


def frequent_counts(docs: DataFrame, path: str, text: str = "text", id_column: str = "doc_id",
                    sample_rows: int = 2_000, size: int = 30_000) -> dict[str, int]:
    """Token counts of the ``size`` most frequent pre-tokens of about ``sample_rows`` documents.

    The documents are chosen by a hash of their id and counted where they lie.  Both bounds keep
    the table small; what it lacks is encoded where it occurs, so they change no count.
    """
    def count_parts(batches):
        seen = Counter()
        for batch in batches:
            for t in texts(batch, text):
                seen.update(x for x in pre_tokens(t or " ") if len(x) <= LONGEST_KEPT)
        top = dict(seen.most_common(size))
        yield pa.RecordBatch.from_pydict({"part": pa.array(top, pa.string()), "n": pa.array(top.values(), pa.int64())})

    chosen = F.pmod(F.xxhash64(id_column, F.lit("frequent")), F.lit(1_000_000)) * docs.count() <= 1_000_000 * sample_rows
    seen = Counter()
    found = docs.where(chosen).select(text).mapInArrow(count_parts, "part string, n bigint").toArrow()
    for part, n in zip(found["part"].to_pylist(), found["n"].to_pylist()):
        seen[part] += n
    counter = TokenCounter(path)
    counter.encode_new({x for x, _ in seen.most_common(size)})
    return counter.met


_in_process: dict[str, TokenCounter] = {}


def _shared_counter(key: str, path: str, frequent: Broadcast) -> TokenCounter:
    """One counter per Python process: the next task of a job starts with what the last has met."""
    if key not in _in_process:
        _in_process.clear()
        _in_process[key] = TokenCounter(path, frequent.value)
    return _in_process[key]


def count_tokens(docs: DataFrame, path: str, text: str = "text", id_column: str = "doc_id",
                 name: str = "n_tokens", drop: tuple = ()) -> DataFrame:
    """Add the number of tokens of every text, as the sentencepiece model at ``path`` gives them.

    No begin, end or special tokens are added.  Null and empty texts have none.  All rows
    stay, repeated ones too; a column called ``name`` is replaced and ``drop`` removed.
    """
    key, frequent = uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast(frequent_counts(docs, path, text, id_column))

    def prepare():
        counter = _shared_counter(key, path, frequent)
        return lambda batch: [counter.counts(texts(batch, text))]

    return add_columns(docs, prepare, f"{name} bigint", drop)
