"""Fast exact encoding with files of the ``tokenizers`` library.

Byte-pair encodings never merge across the boundaries set by their split pattern, and a
single space before a visible character is always such a boundary.  So a text's ids are
the ids of its chunks in a row, and a chunk seen before need not be encoded again.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPACE_BEFORE_VISIBLE = re.compile(r" (?=\S)")
#: A word of Latin letters and the marks behind it are separate pieces for the split patterns.
LATIN_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-^`{-~]{0,8})").fullmatch
#: Behind one of these characters, a closing mark is a piece of its own at the end of a chunk.
LATIN = pa.array(re.findall("[0-9A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))), pa.large_string())
CLOSING = ".,;:!?)"
#: Byte-level models read bytes as visible characters: those that aren't visible move behind U+0100.
VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
MOVED = {b: 0x100 + i for i, b in enumerate(x for x in range(256) if x not in VISIBLE)}
SEEN = [chr(MOVED.get(b, b)) for b in range(256)]


class TextEncoder:
    """``encode(text)`` and ``encode_all(texts)`` give the ids as little-endian unsigned 32-bit integers.

    They equal ``Tokenizer.encode(text, add_special_tokens=False).ids``.  At most twice
    ``remember`` chunks stay in memory: when as many are new, those that have not been used
    since the last time are forgotten.  Tokenizers whose rules are neither of
    the two known kinds encode every text whole.
    """

    def __init__(self, path: str, remember: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        split = rules["pre_tokenizer"] or {}
        first = (split.get("pretokenizers") or [{}])[0]
        plain = not any(rules.get(k) for k in ("truncation", "padding"))
        self.spaced = plain and not rules["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        #: White space only separates: the pattern keeps its matches and drops the rest.
        self.dropped = plain and first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
        self.prefix, self.space = (" ", SEEN[0x20]) if self.spaced else ("", "")
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.remember = remember
        self.marks = {x: self.whole(x) for x in ("", "\n")}
        # Special strings are found before anything is split, so their characters stay where they are.
        special = "".join([t["content"] for t in rules["added_tokens"]])
        closing = [x for x in CLOSING if x not in special]
        self.closing = pa.array(closing, pa.large_string())
        self.closing_ids = pa.array([*map(self.whole, closing), b""], pa.large_binary())

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str, prefix: str) -> bytes:
        """Ids of a word of Latin letters."""
        word = word if self.spaced else word.lower()
        seen = word if word.isascii() else "".join([SEEN[b] for b in word.encode()])
        return array("I", [t.id for t in self.model.tokenize(prefix + seen)]).tobytes()

    def chunk(self, chunk: str) -> bytes:
        """Ids of a chunk: a line break starts it, or else a space if the split pattern keeps that."""
        if chunk.isascii() and chunk.isalpha():
            return self.word(chunk, self.space)
        if not (m := LATIN_WORD(chunk)):
            return self.whole(chunk if chunk[:1] == "\n" else self.prefix + chunk)
        line, word, marks = m.groups()
        if marks not in self.marks:
            self.marks[marks] = self.whole(marks)
        base = line + word
        known = marks and (self.known.get(base) or self.older.get(base)) or self.marks[line] + self.word(word, "" if line else self.space)
        return known + self.marks[marks]

    def learn(self, chunks: list[str]) -> list[bytes]:
        """The chunks' ids, from memory where they are known."""
        ids = list(map(self.known.get, chunks))
        new = [i for i, x in enumerate(ids) if x is None]
        if len(self.known) + len(new) > self.remember:
            self.older, self.known = self.known, {}
        for i in new:
            c = chunks[i]
            ids[i] = self.known[c] = self.known.get(c) or self.older.get(c) or self.chunk(c)
        return ids

    def encode(self, text: str) -> bytes:
        if self.spaced:
            first, *chunks = SPACE_BEFORE_VISIBLE.split(text)  # runs of white space stay in one chunk
            return self.whole(first) + b"".join(self.learn(chunks))
        return b"".join(self.learn(text.replace("\n", " ").split(" "))) if self.dropped else self.whole(text)

    def encode_all(self, texts: pa.Array, at_once: int = 1_000_000) -> list[bytes]:
        """``encode`` for every text of an Arrow array; a null counts as an empty text.

        A chunk is looked up once for all texts that hold it, about ``at_once`` bytes of them at a time.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        if not (self.spaced or self.dropped):
            return [self.whole(t) for t in texts.to_pylist()]
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // at_once
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return [ids for a, b in zip(cuts, cuts[1:]) for ids in self._encode_together(texts.slice(a, b - a))]

    def _encode_together(self, texts: pa.Array) -> list[bytes]:
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n" if self.spaced else " "), " ")
        seen, at = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        chunks, single = seen.dictionary, np.zeros(len(texts), bool)
        if self.spaced and len(texts):
            # Texts with runs of white space have other chunks, and are encoded one by one.
            start = pc.utf8_slice_codeunits(chunks, 0, 2).dictionary_encode()
            odd = np.array([not c or c[0].isspace() and (c[0] != "\n" or not c[1:] or c[1].isspace()) for c in start.dictionary.to_pylist()])
            odd = odd[start.indices.to_numpy()]
            if odd.any():
                single = np.logical_or.reduceat(odd[seen.indices.to_numpy()], at[:-1])
                chunks = pc.if_else(pa.array(odd), pa.scalar("", chunks.type), chunks)
        ids = self._ids_of_chunks(chunks).take(seen.indices)
        ends, data = np.frombuffer(ids.buffers()[1], np.int64), memoryview(ids.buffers()[2] or b"")
        out = []
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            if single[i]:
                out.append(self.encode(texts[i].as_py()))
            elif self.spaced:  # no space stands before the first chunk
                out.append(self.whole(chunks[seen.indices[a].as_py()].as_py()) + data[ends[a + 1]:ends[b]])
            else:
                out.append(bytes(data[ends[a]:ends[b]]))
        return out

    def _ids_of_chunks(self, chunks: pa.Array) -> pa.Array:
        """The ids of different chunks.  A word is looked up once, with or without a closing mark behind it."""
        last = pc.index_in(pc.utf8_slice_codeunits(chunks, -1), self.closing)
        marked = pc.and_(last.is_valid(), pc.is_in(pc.utf8_slice_codeunits(chunks, -2, -1), LATIN))
        words = pc.if_else(marked, pc.utf8_slice_codeunits(chunks, 0, -1), chunks).dictionary_encode()
        ids = pa.array(self.learn(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        marks = self.closing_ids.take(pc.if_else(marked, last, len(self.closing)))
        return pc.binary_join_element_wise(ids.take(words.indices), marks, pa.scalar(b"", pa.large_binary()))


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """One encoder per Python process: the next task in it starts with the chunks known so far."""
    return TextEncoder(path)
