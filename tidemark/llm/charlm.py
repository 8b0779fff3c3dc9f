"""Class-conditional Kneser-Ney character models over words.

One model per class (toxic and ordinary, or one per language) predicts each
letter of a word from the letters before it.  The longest context is counted
per class.  Every shorter context uses continuation counts (in how many
different contexts a letter sequence occurs) that all classes share, so a rare
expression falls back to the same estimate in every class and moves a
comparison of classes only as far as the evidence goes.

Counting runs as one Spark aggregation over all training rows.  Letter
sequences are hashed to ``2 ** bits`` cells per order, which bounds the model,
and with it what the driver receives and broadcasts, whatever the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"
DISCOUNT = 0.75
ALPHABET = 1 << 12
MEMO_WORDS = 400_000
REMEMBERED = 1 << 20  # places for the scores of tokens
COUNTED_WORDS = 20_000  # whose letter sequences are held at a time
# First code point of each Unicode script range, in order.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2C00, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
    (0xF900, "Han"), (0xFB00, "Other"),
]


def letters_of(token: str) -> str:
    """The word in a token between white space: its letters, lower-cased."""
    lowered = token.lower()
    return lowered if lowered.isalpha() else "".join(LETTERS.findall(lowered))


def scripts_of(words: list[str]) -> np.ndarray:
    """Number of the script of each word's first letter, -1 for an empty word."""
    names = sorted({name for _, name in SCRIPTS})
    numbers = np.array([names.index(name) for _, name in SCRIPTS])
    first = np.fromiter((ord(w[0]) if w else -1 for w in words), np.int64, len(words))
    ranges = np.searchsorted([start for start, _ in SCRIPTS], first, side="right") - 1
    return np.where(first < 0, -1, numbers[ranges])


@dataclass(frozen=True)
class Shape:
    """Longest letter sequence counted, and the hash size of each order."""

    order: int = 6
    bits: int = 18


class _Sequences:
    """Cells of the letter sequences that end in each letter of some words."""

    def __init__(self, words: list[str], shape: Shape):
        joined = START + (END + START).join(words) + END
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        starts = np.flatnonzero(codes == ord(START))
        lengths = np.diff(np.append(starts, len(codes)))
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        codes += np.uint64(1)
        self.shape = shape
        self.rolled = [np.zeros(len(codes), np.uint64)]
        for _ in range(shape.order):
            longer = codes.copy()
            longer[1:] += self.rolled[-1][:-1]
            longer *= np.uint64(0xD6E8FEB86659FD93)
            longer ^= longer >> np.uint64(32)
            self.rolled.append(longer)
        self.at = np.flatnonzero(place > 0)  # the letters to predict, and each word's end
        self.reach = np.minimum(place[self.at] + 1, shape.order)
        self.lengths = lengths - 1

    def cells(self, order: int, at: np.ndarray) -> np.ndarray:
        """Cell of the ``order`` letters ending at each place."""
        hashed = self.rolled[order][at] * np.uint64(0x9E3779B97F4A7C15)
        return (hashed >> np.uint64(64 - self.shape.bits)).astype(np.int64)

    def longest(self) -> tuple[np.ndarray, np.ndarray]:
        """Cell of the longest sequence that each place allows, and of its context."""
        hashed = np.empty(len(self.at), np.uint64)
        before = np.empty(len(self.at), np.uint64)
        for order in range(2, self.shape.order + 1):
            own = self.reach == order
            hashed[own] = self.rolled[order][self.at[own]]
            before[own] = self.rolled[order - 1][self.at[own] - 1]
        mix, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - self.shape.bits)
        return ((hashed * mix) >> shift).astype(np.int64), ((before * mix) >> shift).astype(np.int64)


def _count_tokens(counts: dict[int, Counter], shape: Shape) -> Iterator[pd.DataFrame]:
    """Rows (level, cell, context, shorter, cls, n) of some token counts.

    Level -1 counts the words of each script.  Level 0 holds the longest
    sequences by class.  Level ``o`` lists the
    sequences of order ``o`` seen, each with its context and with the sequence
    one letter shorter; their number gives the continuation counts.
    """
    cells = 1 << shape.bits
    for cls, counted in counts.items():
        tokens = list(counted)
        scripts = np.zeros(len(SCRIPTS), np.int64)
        sums, contexts = np.zeros(cells), np.zeros(cells, np.int64)
        # By order, the context of the sequence in each cell (-1: none seen), and the sequence one letter shorter.
        shared = {order: np.full((2, cells), -1) for order in range(shape.order - 1, 0, -1)}
        for low in range(0, len(tokens), COUNTED_WORDS):
            part = tokens[low : low + COUNTED_WORDS]
            words = [letters_of(t) for t in part]
            times = np.fromiter(map(counted.__getitem__, part), np.float64, len(part))
            scripts += np.bincount(scripts_of(words) + 1, times, len(SCRIPTS) + 1)[1:].astype(np.int64)
            found = _Sequences(words, shape)
            top, context = found.longest()
            sums += np.bincount(top, np.repeat(times, found.lengths), cells)
            contexts[top] = context
            for order, table in shared.items():
                at = found.at[found.reach >= order]
                table[:, found.cells(order, at)] = found.cells(order - 1, at - 1), found.cells(order - 1, at)
        yield pd.DataFrame({"level": -1, "cell": np.arange(len(scripts)), "context": 0, "shorter": 0, "cls": cls, "n": scripts})
        seen = np.flatnonzero(sums)
        yield pd.DataFrame(
            {"level": 0, "cell": seen, "context": contexts[seen], "shorter": 0, "cls": cls, "n": sums[seen].astype(np.int64)}
        )
        for order, (context, shorter) in shared.items():
            seen = np.flatnonzero(context >= 0)
            yield pd.DataFrame(
                {"level": order, "cell": seen, "context": context[seen], "shorter": shorter[seen], "cls": -1, "n": 1}
            )


class TokenScores:
    """Scores of tokens that a Python worker has met lately.

    A token's hash names its place.  A newer token at the same place replaces
    it, so memory has a fixed size, whatever the vocabulary.
    """

    def __init__(self, width: int):
        self.keys = np.arange(REMEMBERED) ^ 1  # no token's: each belongs to another place
        self.values = np.zeros((REMEMBERED, width), np.float32)

    def look_up(self, tokens: list[str], score: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """The score row of each token; ``score`` gets the words of those not remembered."""
        keys = np.fromiter(map(hash, tokens), np.int64, len(tokens))
        at = keys & (REMEMBERED - 1)
        found = self.values[at]
        missing = np.flatnonzero(self.keys[at] != keys)
        if len(missing):
            new, first, same = np.unique(keys[missing], return_index=True, return_inverse=True)
            scored = score([letters_of(tokens[i]) for i in missing[first]])
            found[missing] = scored[same]
            places, kept = np.unique(new & (REMEMBERED - 1), return_index=True)
            self.keys[places], self.values[places] = new[kept], scored[kept]
        return found


@dataclass
class CharModels:
    """Trained tables; ``log_likelihoods`` scores words under every class.

    A Python worker keeps the scores of its tokens with the model, from task to
    task.  They go with it when a later job no longer needs the model.
    """

    shape: Shape
    top: np.ndarray  # (cells, classes) counts of the longest sequences
    context: np.ndarray  # (cells, classes) totals of their contexts
    kinds: np.ndarray  # (cells, classes) different letters after each context
    scripts: np.ndarray  # (scripts, classes) words counted
    shared: list[tuple[np.ndarray, np.ndarray]]  # by order: probability of a sequence (0: never seen), weight left for shorter ones
    scores: TokenScores | None = None

    def look_up(self, tokens: list[str], score: Callable[[list[str]], np.ndarray], width: int) -> np.ndarray:
        """The ``width`` values that ``score`` gives each token's word, remembered from earlier calls."""
        if self.scores is None:
            self.scores = TokenScores(width)
        return self.scores.look_up(tokens, score)

    def log_likelihoods(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(words, classes) log-likelihoods, and the letters predicted in each word."""
        if not words:
            return np.zeros((0, self.top.shape[1]), np.float32), np.zeros(0, np.int64)
        found = _Sequences(words, self.shape)
        shared = np.ones(len(found.at), np.float32)
        open_ = np.arange(len(found.at))
        for order in range(self.shape.order - 1, 0, -1):
            inside = found.reach[open_] >= order
            known = np.zeros(len(open_), np.float32)
            at = found.at[open_[inside]]
            known[inside] = self.shared[order][0][found.cells(order, at)]
            new = known == 0
            shared[open_[~new]] *= known[~new]
            left = np.ones(len(open_), np.float32)
            left[inside] = self.shared[order][1][found.cells(order - 1, at - 1)]
            open_, left = open_[new], left[new]
            shared[open_] *= left
        shared[open_] /= ALPHABET
        top, context = found.longest()
        whole = self.context[context]
        own = np.maximum(self.top[top] - DISCOUNT, 0) + DISCOUNT * self.kinds[context] * shared[:, None]
        each = np.log(np.where(whole > 0, own / np.maximum(whole, 1), shared[:, None]) + np.float32(1e-12))
        first = np.cumsum(found.lengths) - found.lengths
        return np.add.reduceat(each, first, axis=0), found.lengths


def train(rows: DataFrame, classes: int, shape: Shape = Shape(), once_per_text: bool = False) -> CharModels:
    """Count all ``rows`` (text, cls) and build the models.

    ``cls`` is the class number from 0.  With ``once_per_text`` a word counts
    once for each text that holds it, so a text cannot dominate by repetition.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter] = {}
        for batch in batches:
            for text, cls in zip(batch["text"], batch["cls"], strict=True):
                tokens = (text or "").split()
                counts.setdefault(int(cls), Counter()).update(set(tokens) if once_per_text else tokens)
            if sum(map(len, counts.values())) > MEMO_WORDS:
                yield from _count_tokens(counts, shape)
                counts = {}
        yield from _count_tokens(counts, shape)

    table = (
        rows.select("text", "cls")
        .mapInPandas(count, "level int, cell int, context int, shorter int, cls int, n long")
        .groupBy("level", "cell", "cls")
        .agg(F.min("context").alias("context"), F.min("shorter").alias("shorter"), F.sum("n").alias("n"))
        .toArrow()
    )
    return assemble({name: table.column(name).to_numpy() for name in table.column_names}, classes, shape)


def assemble(table: dict[str, np.ndarray], classes: int, shape: Shape) -> CharModels:
    """Models from the summed counts, as columns: at most ``classes + order`` rows a cell."""

    def rows(level: int, *columns: str) -> list[np.ndarray]:
        own = np.flatnonzero(table["level"] == level)
        return [table[c][own] for c in columns]

    cells = 1 << shape.bits
    top, context, kinds = (np.zeros((cells, classes), np.float32) for _ in range(3))
    cell, before, cls, n = rows(0, "cell", "context", "cls", "n")
    top[cell, cls] = n
    np.add.at(context, (before, cls), n)
    np.add.at(kinds, (before, cls), 1)
    shared = [(np.full(cells, 1 / ALPHABET, np.float32), np.ones(cells, np.float32))]
    for order in range(1, shape.order):
        at, before, shorter = rows(order, "cell", "context", "shorter")
        seen = np.bincount(*rows(order + 1, "shorter"), minlength=cells)[at].clip(1)
        total, different = np.bincount(before, seen, cells), np.bincount(before, minlength=cells)
        left = np.where(total > 0, DISCOUNT * different / total.clip(1), 1).astype(np.float32)
        known = np.zeros(cells, np.float32)
        known[at] = (seen - DISCOUNT) / total[before] + left[before] * shared[-1][0][shorter]
        shared.append((known, left))
    scripts = np.zeros((len(SCRIPTS), classes))
    cell, cls, n = rows(-1, "cell", "cls", "n")
    scripts[cell, cls] = n
    return CharModels(shape, top, context, kinds, scripts, shared)


def slices(texts: Iterable[str | None], chars: int = 3_000_000) -> Iterator[list[list[str]]]:
    """The tokens of each text, some texts at a time, so a batch of long ones needs little memory."""
    part: list[list[str]] = []
    size = 0
    for text in texts:
        part.append(text.split() if text else [])
        size += len(text) if text else 0
        if size > chars:
            yield part
            part, size = [], 0
    if part:
        yield part
