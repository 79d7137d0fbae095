"""Token counts of every prefix of a text, under a tokenizer of byte pairs.

How many tokens do the first n characters take? Where must a text be cut to fit a
budget? Both are lookups once each prefix has its exact count. The counts come from
dynamic programming over characters: the last token of an encoded prefix is the only
token that ends there and stands beside the last token before it without merging,
so a prefix takes one token more than the prefix that this token begins at. Words do
not influence each other; each different word is worked out once and looked up after.

Words are found with array operations over about ``CHUNK_CHARS`` characters at a time,
and a long text is cut at white space, so only its counts take memory in proportion.
Nothing is shuffled. Texts are prepared as the tokenizer does it: canonical
composition, lower case, no white space, words of letters, single digits, runs of
other characters. A special token's string in a text is one token. Positions inside
a character of several code points, or inside such a string, have the count of the
whole, so no budget ever cuts there.

Null and empty texts have no prefixes and no tokens. Equal rows give equal counts.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from accesslens.llm.tables import documents, vocabulary_file
from accesslens.llm.words import ByteHashes

CHUNK_CHARS = 1 << 19
CACHED_WORDS = 600_000
CACHED_PAIRS = 1_000_000
SCHEMA = "doc_id long, n_bytes long, prefix_tokens array<int>"

#: Classes of characters. SPECIAL stands for a special token's string.
UNKNOWN, SPACE, LETTERS, DIGIT, OTHER, SPECIAL = range(6)
_SPECIAL = 0x110000
_BLANK = re.compile(r"[\x20\t-\r]")
#: A character with all code points that may be composed with it.
_COMPOSED = regex.compile(r".[\p{M}\u1160-\u11FF]*", regex.S)


class PrefixCounter:
    """Counts under one tokenizer file, with a bounded memory of words seen."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary = frozenset(model["vocab"])
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocabulary)
        self.inner = models.BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]])
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.classes = np.zeros(_SPECIAL + 1, np.uint8)
        self.classes[_SPECIAL] = SPECIAL
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))  # byte-level vocabularies write other bytes as these characters
        self.symbols = {b: chr(b if b in printable else next(others)) for b in range(256)}
        self._forget()

    def _forget(self) -> None:
        #: For each token those known to follow it unmerged, inside a word and at its end.
        self.neighbours: dict[str, tuple[str, set[str], set[str]]] = {}
        self.pairs = 0
        #: The last word worked out: its last tokens, and inner and whole counts of its prefixes.
        self.before = "", [("", set(), set())], [0], []
        self.places: dict[int, int] = {}
        self.known = np.empty(1 << 20, np.int32)
        self.used = 0

    def _last_token(self, text: str, i: int, last: list, ends: bool) -> int:
        """Where the last token of ``text[:i]`` begins, asked of the tokenizer: the token
        that stays as it is beside the one before it. Remembers the two as neighbours."""
        model, mark = (self.tokenizer.model, self.end) if ends else (self.inner, "")
        for at in range(i - 1, -1, -1):
            left, token = last[at][0], text[at:i]
            if token + mark in self.vocabulary:
                made = model.tokenize(left + token)
                if len(made) == 1 + bool(left) and made[-1].value == token + mark:
                    last[at][1 + ends].add(token)
                    self.pairs += 1
                    return at
        raise ValueError("the vocabulary lacks a byte")

    def word(self, word: str) -> list[int]:
        """Tokens of each prefix of a word, the last character ending the word. What the
        word shares with the one before it is not worked out again."""
        plain = word.isascii() and word.isprintable()
        text = word if plain else "".join([self.symbols[b] for b in word.encode()])
        before, last, counts, whole = self.before
        shared, most = 0, min(len(before), len(text))
        while shared < most and before[shared] == text[shared]:
            shared += 1
        del last[shared + 1:], counts[shared + 1:], whole[shared:]
        neighbours, longest = self.neighbours, self.longest
        for i in range(shared + 1, len(text) + 1):
            lowest = max(0, i - longest) - 1
            for start in range(i - 1, lowest, -1):
                if text[start:i] in last[start][2]:
                    break
            else:
                start = self._last_token(text, i, last, True)
            for at in range(i - 1, lowest, -1):
                if text[at:i] in last[at][1]:
                    break
            else:
                at = self._last_token(text, i, last, False)
            token = text[at:i]
            if token not in neighbours:
                neighbours[token] = token, set(), set()
            last.append(neighbours[token])
            counts.append(counts[at] + 1)
            whole.append(counts[start] + 1)
        self.before = text, last, counts, whole
        out = whole.copy() if plain else [whole[e - 1] for e in accumulate([len(c.encode()) for c in word])]
        if word in ("'re", "'ve", "'ll"):
            out[1] = 2  # cut short, these are a quote and a letter
        return out

    def _class(self, character: str) -> int:
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{character}a")
        if len(found) < 3:
            return LETTERS if len(found) == 1 else SPACE
        return OTHER if len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f"!{character}")) == 1 else DIGIT

    def _prepared(self, text: str) -> tuple[np.ndarray, np.ndarray | None]:
        """The text as the tokenizer prepares it, and where each original character
        ends in it; None where nothing moved."""
        def lowered(x: str) -> str:
            return unicodedata.normalize("NFC", x).replace("Σ", "σ").lower()

        def codes(x: str) -> np.ndarray:
            return np.frombuffer(x.encode("utf-32-le"), np.uint32)

        whole = self.special.search(text) is None
        if whole and (text.isascii() or (unicodedata.is_normalized("NFC", text) and len(lowered(text)) == len(text))):
            return codes(lowered(text)), None
        parts, ends, at, size = [], [], 0, 0
        while at < len(text):
            found = self.special.search(text, at)
            for c in _COMPOSED.findall(text, at, found.start() if found else len(text)):
                parts.append(codes(lowered(c)))
                size += len(parts[-1])
                ends += [size] * len(c)
            at = len(text)
            if found:
                parts.append(np.array([_SPECIAL], np.uint32))
                size += 1
                ends += [size] * (found.end() - found.start())
                at = found.end()
        return np.concatenate(parts), np.array(ends)

    def _words(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and which characters are white space."""
        kind = self.classes[codes]
        if not kind.all():
            for c in np.unique(codes[kind == UNKNOWN]).tolist():
                self.classes[c] = self._class(chr(c))
            kind = self.classes[codes]
        size = len(codes)
        start = np.ones(size + 1, bool)
        start[1:size] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT) | (kind[1:] == SPECIAL)
        start[offsets] = True
        quote = np.flatnonzero((codes == ord("'")) & start[:-1] & np.append(kind[1:] == LETTERS, False))
        quote = quote[~np.isin(quote + 1, offsets)]
        for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
            here = quote[quote + len(ending) < size]
            for k, c in enumerate(ending, 1):
                here = here[(codes[here + k] == ord(c)) & ((k == 1) | ~start[here + k])]
            start[here + 1] = False
            start[here + len(ending) + 1] = True
        at = np.flatnonzero(start)
        word = kind[at[:-1]] != SPACE
        return at[:-1][word], at[1:][word], kind == SPACE

    def counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of every prefix of the texts, one after another, and the texts' offsets in it."""
        prepared = [self._prepared(t) for t in texts]
        codes = np.concatenate([np.empty(0, np.uint32), *(c for c, _ in prepared)])
        offsets = np.cumsum([0, *(len(c) for c, _ in prepared)])
        start, end, blank = self._words(codes, offsets)
        hashes, first, same = np.unique(ByteHashes(codes).of(start, end), return_index=True, return_inverse=True)
        if len(self.places) > CACHED_WORDS or self.pairs > CACHED_PAIRS:
            self._forget()
        places = self.places
        unseen = []
        for h, k in zip(hashes.tolist(), first.tolist(), strict=True):
            if h not in places:
                own = codes[start[k]:end[k]]
                unseen.append(("" if own[0] == _SPECIAL else own.tobytes().decode("utf-32-le"), h))
        for word, h in sorted(unseen):
            new = self.word(word) if word else [1]
            if self.used + len(new) > len(self.known):
                self.known = np.append(self.known, np.empty(max(len(new), len(self.known)), np.int32))
            self.known[self.used:self.used + len(new)] = new
            places[h] = self.used
            self.used += len(new)
        place = np.fromiter(map(places.__getitem__, hashes.tolist()), np.int64, len(hashes))[same]
        size = end - start
        before = np.append(0, np.cumsum(self.known[place + size - 1]))
        out = np.empty(len(codes), np.int64)
        out[~blank] = np.repeat(before[:-1], size) + self.known[np.repeat(place - start, size) + np.flatnonzero(~blank)]
        out[blank] = before[np.searchsorted(start, np.flatnonzero(blank))]
        out -= np.repeat(before[np.searchsorted(start, offsets[:-1])], np.diff(offsets))
        if any(ends is not None for _, ends in prepared):
            own = [out[a:b] if ends is None else out[a:b][ends - 1]
                   for a, b, (_, ends) in zip(offsets[:-1], offsets[1:], prepared, strict=True)]
            out, offsets = np.concatenate(own), np.cumsum([0, *map(len, own)])
        return out.astype(np.int32), offsets


@lru_cache(maxsize=1)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end with white space."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + CHUNK_CHARS)
        end = blank.end() if blank else len(text)
        yield text[start:end]
        start = end


def token_prefixes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, UTF-8 bytes, and for each document the tokens of its first 1, 2, 3...
    characters. ``tokenizer`` is the content of a tokenizer file."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)

        def rows(batch: pa.RecordBatch, values: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), lists], names=["doc_id", "n_bytes", "prefix_tokens"])

        for batch in batches:
            ends = np.cumsum(batch.column("n_bytes").to_numpy())
            first = 0
            while first < len(ends):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_CHARS, "right")))
                own = batch.slice(first, last - first)
                texts = own.column("text").to_pylist()
                if len(texts[0]) > CHUNK_CHARS:
                    done, total = [], 0
                    for part in _parts(texts[0]):
                        done.append(counter.counts([part])[0] + np.int32(total))
                        total = int(done[-1][-1])
                    yield rows(own, np.concatenate(done), np.array([0, len(texts[0])]))
                else:
                    yield rows(own, *counter.counts(texts))
                first = last

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")).mapInArrow(count, SCHEMA)


def tokens_within(prefix_tokens: Column, n_chars: Column) -> Column:
    """Tokens of the first ``n_chars`` characters; of the whole text if it is shorter."""
    last = F.least(n_chars, F.size(prefix_tokens))
    return F.when(last < 1, 0).otherwise(F.get(prefix_tokens, last - 1))


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that takes at most ``budget`` tokens."""
    fitting = F.transform(prefix_tokens, lambda tokens, i: F.when(tokens <= budget, i + 1))
    return F.coalesce(F.array_max(fitting), F.lit(0))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed ``limit``. The tokenizer file
    lies in the folder that TOKENIZER_DIR names, unless its path is absolute."""
    prefixes = token_prefixes(documents(spark, tables_dir), vocabulary_file(tokenizer))
    tokens = tokens_within(F.col("prefix_tokens"), F.size("prefix_tokens")).cast("long")
    return prefixes.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))
