"""Byte-pair encoding of whole corpora, and the way back.

Text is encoded with a public tokenizer file, exactly as its own library does it,
but not text by text. Words repeat, so a partition encodes a word once. And its new
words are merged together: an index maps every pair of neighbouring symbols to all
its positions in them. Pairs are then taken by rank, lowest first; all positions of
one are merged at once, and only the lists of the pairs beside them change. No word
is ever searched for its next pair.

The tokenizer's library cleans and splits a new word; white space never joins two.
A special token's own text stands for that token.

A null text, and a null list of tokens, counts as empty. Texts of any length are
encoded whole. Rows may repeat; other columns are kept, but for those named like a
new one, which are replaced. An empty table gives no rows.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: A partition forgets its words when it knows this many, which bounds its memory.
WORDS_KEPT = 300_000
#: About this many bytes of text are encoded together.
TEXT_AT_ONCE = 8_000_000

#: Between two pieces, and where a symbol was merged into the one before it.
BORDER, GONE = -1, -2


class PairMerger:
    """Merges symbols by the ranked pairs of a tokenizer file."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        made = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(made.get(part, -1) > rank for rank, pair in enumerate(merges) for part in pair):
            raise ValueError("a pair is merged before one of its parts is made")
        self.base = max(vocabulary.values(), default=0) + 1
        self.left = np.array([vocabulary[left] for left, _ in merges], np.int64)
        self.right = np.array([vocabulary[right] for _, right in merges], np.int64)
        self.merged = [vocabulary[left + right] for left, right in merges]
        codes = self.left * self.base + self.right
        self.by_code = np.argsort(codes)
        self.codes = codes[self.by_code]

    def note(self, places: dict[int, list], symbols: np.ndarray, at: np.ndarray, after: np.ndarray) -> None:
        """Put each position whose symbol forms a pair with the one after it, and
        the pair has a rank, into the list of that rank."""
        left, right = symbols[at].astype(np.int64), symbols[after]
        codes = left * self.base + right
        found = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = np.flatnonzero((self.codes[found] == codes) & (left >= 0) & (right >= 0))
        if len(known):
            ranks = self.by_code[found[known]]
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[known[order]]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
                places[rank].append(at[start:end])

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols after all merges. They begin and end with a BORDER, and have
        one between pieces. A merge makes no pair of a lower rank than its own, so
        each rank is taken once."""
        symbols = symbols.astype(np.int32)
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        places: dict[int, list] = defaultdict(list)
        if len(self.codes) and len(symbols) > 1:
            self.note(places, symbols, np.arange(len(symbols) - 1, dtype=np.int32), after[:-1])
        for rank in range(len(self.merged)) if places else ():
            if rank not in places:
                continue
            lists = places.pop(rank)
            at = np.concatenate(lists) if len(lists) > 1 else lists[0]
            left, right = self.left[rank], self.right[rank]
            # An earlier merge may have taken either symbol.
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:  # in a run of one symbol, every second pair
                at = np.sort(at)
                new_run = np.concatenate([[True], after[at[:-1]] != at[1:]])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(new_run, place, 0))) % 2 == 0]
            if not len(at):
                continue
            taken = after[at]
            beyond = after[taken]
            symbols[at], symbols[taken] = self.merged[rank], GONE
            after[at], before[beyond] = beyond, at
            changed = np.unique(np.concatenate([before[at], at]))
            self.note(places, symbols, changed, after[changed])
        return symbols[symbols != GONE]


class WordEncoder:
    """Turns the words of a text into tokens and remembers them: `tokens` holds
    those of all known words, one after another, `ends` where each word's end."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(parts["pre_tokenizer"]):
            raise ValueError("needs a byte-level BPE tokenizer")
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        names = {k: name for name, k in (model["vocab"] | special).items()}
        self.names = pa.array([names.get(k) for k in range(max(names, default=0) + 1)], pa.string())
        # All that the library has to do is to clean and split words, and to join names.
        self.library = Tokenizer.from_str(
            json.dumps(parts | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}})
        )
        self.merger = PairMerger(model["vocab"], pairs)
        end = model.get("end_of_word_suffix") or ""
        letters = {ord(name): token for name, token in model["vocab"].items() if len(name) == 1}
        # Special tokens are written as letters beyond those of the vocabulary.
        self.special = {name: chr(max(letters) + 1 + k) for k, name in enumerate(special)}
        self.inner = np.full(max(letters) + 1 + len(special), GONE, np.int32)
        self.final = self.inner.copy()
        for letter, token in letters.items():
            self.inner[letter] = token
            self.final[letter] = model["vocab"].get(chr(letter) + end, GONE)
        for name, letter in self.special.items():
            self.final[ord(letter)] = special[name]
        longest_first = sorted(map(re.escape, special), key=len, reverse=True)
        self.marks = re.compile(f"({'|'.join(longest_first or ['$^'])})")
        self.index = None

    def forget(self) -> None:
        self.index = defaultdict()
        self.index.default_factory = self.index.__len__  # a new word gets the next number
        self.tokens, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def pieces(self, word: str) -> Iterator[str]:
        """The parts of a word that are merged by themselves."""
        normalizer, splitter = self.library.normalizer, self.library.pre_tokenizer
        for part in self.marks.split(word):
            if part in self.special:
                yield self.special[part]
            elif part:
                clean = normalizer.normalize_str(part) if normalizer else part
                yield from (piece for piece, _ in splitter.pre_tokenize_str(clean))

    def learn(self) -> None:
        """Find the tokens of the words that are in the index only."""
        index: dict[str, int] = defaultdict()
        index.default_factory = index.__len__
        used, ends = [], [0]
        for word in islice(self.index, len(self.ends) - 1, None):
            used += [index[piece] for piece in self.pieces(word)]
            ends.append(len(used))
        letters = np.frombuffer("\n".join(["", *index, ""]).encode("utf-32-le"), np.uint32)
        border = letters == ord("\n")
        symbols = np.where(np.append(border[1:], True), self.final[letters], self.inner[letters])
        symbols[border] = BORDER
        merged = self.merger.merge(symbols)
        borders = np.flatnonzero(merged == BORDER)
        piece_ends = borders - np.arange(len(borders))
        tokens, offsets = joined(merged[merged != BORDER], piece_ends, np.array(used, np.int64))
        self.ends = np.append(self.ends, self.ends[-1] + offsets[ends[1:]])
        self.tokens = np.append(self.tokens, tokens)

    def encode(self, texts: list[str]) -> pa.ListArray:
        if self.index is None or len(self.index) > WORDS_KEPT:
            self.forget()
        used, ends = [], [0]
        for text in texts:
            for space in "\t\n\r":
                text = text.replace(space, " ")
            used += map(self.index.__getitem__, text.split(" "))
            ends.append(len(used))
        self.learn()
        tokens, offsets = joined(self.tokens, self.ends, np.array(used, np.int64))
        return pa.ListArray.from_arrays(pa.array(offsets[ends], pa.int32()), pa.array(tokens))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        names = pa.ListArray.from_arrays(tokens.offsets, self.names.take(tokens.values))
        if self.library.decoder:
            return pa.array([self.library.decoder.decode(some) for some in names.to_pylist()], pa.string())
        return pc.binary_join(names, " ")


def joined(values: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given runs of values, one after another, and where each begins. Run k
    lies between ends[k] and ends[k + 1]."""
    lengths = ends[runs + 1] - ends[runs]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(offsets[-1]) + np.repeat(ends[runs] - offsets[:-1], lengths)], offsets


#: A new column: its name, its type, and what computes it from the one before.
Step = tuple[str, str, Callable[[pa.Array], pa.Array]]


def in_place(table: DataFrame, old: str, empty: Column, steps: list[Step]) -> DataFrame:
    """The table with new columns in the place of the column `old`, texts or lists,
    null counting as `empty`. The first is computed from it, for some rows at a time,
    and all in one pass through Python, which holds long texts once."""
    new = [name for name, *_ in steps]
    kept = [c for c in table.columns if c not in (old, *new)]
    added = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind, _ in steps))
    schema = T.StructType([*table.select(*kept).schema.fields, *added])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
            part = np.cumsum(length(column).to_numpy()) // TEXT_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for start, end in zip(cuts, cuts[1:]):
                some = batch.slice(start, end - start)
                found = [some.column(len(kept))]
                for *_, compute in steps:
                    found.append(compute(found[-1]))
                yield pa.RecordBatch.from_arrays([*some.columns[: len(kept)], *found[1:]], schema.names)

    return table.select(*kept, F.coalesce(old, empty).alias("__old")).mapInArrow(rows, schema)


def sent_encoder(table: DataFrame, tokenizer: str):
    """The encoder for a tokenizer file that the driver can read. Each Python worker
    keeps its copy, and with it the words, from task to task."""
    return table.sparkSession.sparkContext.broadcast(WordEncoder(Path(tokenizer).read_text("utf-8")))


def encode_texts(docs: DataFrame, tokenizer: str, round_trip: bool = False) -> DataFrame:
    """The documents with `tokens` in the place of `text`, and for a round trip also
    with the text that these are `decoded` to. Tokens that mark the ends of a text are
    not added."""
    encoder = sent_encoder(docs, tokenizer)
    encode = lambda texts: encoder.value.encode(texts.to_pylist())
    decode = lambda tokens: encoder.value.decode(tokens)
    steps = [("tokens", "array<int>", encode), ("decoded", "string", decode)]
    return in_place(docs, "text", F.lit(""), steps if round_trip else steps[:1])


def decode_tokens(table: DataFrame, tokenizer: str) -> DataFrame:
    """The table with `decoded` text in the place of `tokens`, special tokens included."""
    encoder = sent_encoder(table, tokenizer)
    decode = lambda tokens: encoder.value.decode(tokens)
    none = F.array().cast("array<int>")
    return in_place(table, "tokens", none, [("decoded", "string", decode)])
