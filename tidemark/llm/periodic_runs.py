"""Runs of words that repeat with a period, as in looping or templated text.

Positions are selected at dyadic scales by the hashes of the words that follow,
so that equal passages are selected at equal places.  Inside a run, a selected
position and the next one with the same context lie exactly one period apart.
Each such pair proposes a period, which is then extended word by word as far as
it holds.  Periods below the smallest scale are found apart, by comparing every
word with those a few places on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.stages import text_slices

LEAST_LENGTH = 24
LEAST_EXPONENT = 3
SMALL_PERIOD = LEAST_LENGTH // LEAST_EXPONENT  # the scales take over above it
ODD = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each passage in ``left`` followed by the one in ``right``."""
    x = (left ^ (left >> np.uint64(29))) * ODD + right
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _spread(values: np.ndarray, scale: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``scale`` neighbours, a power of two."""
    width = 1
    while width < scale:
        values = pick(values[:-width], values[width:])
        width *= 2
    return values


def synchronised(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose hash is the least of some ``scale`` neighbouring ones.

    Whether a position is selected depends only on the words around it, and any
    ``scale`` neighbours hold a selected one.
    """
    if len(hashes) < scale:
        return np.zeros(0, np.int64)
    least = _spread(hashes, scale, np.minimum)
    edge = np.zeros(scale - 1, np.uint64)
    return np.flatnonzero(hashes == _spread(np.concatenate([edge, least, edge]), scale, np.maximum))


def _next_equal(places: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance to the next place with an equal context)."""
    order = np.argsort(contexts, kind="stable")
    same = np.flatnonzero(contexts[order[1:]] == contexts[order[:-1]])
    first = places[order[same]]
    return first, places[order[same + 1]] - first


def _reach(words: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``place`` in which words ``period`` apart are equal."""
    end, step = place, 64
    while end < len(words) - period:
        differ = words[end : end + step][: len(words) - period - end] != words[end + period : end + period + step]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = end + len(differ), step * 2
    start, step = place, 64
    while start:
        low = max(0, start - step)
        differ = words[low:start] != words[low + period : start + period]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = low, step * 2
    return start, end + period


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in ``words``, by start and period.

    A run is a stretch of words with this smallest period, at least 24 words and
    three periods long, that no neighbouring word extends.  ``longest`` is the
    most words that a run can have.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(SMALL_PERIOD, len(words) - 1) + 1):
        breaks = np.flatnonzero(np.concatenate([[True], words[:-period] != words[period:], [True]]))
        for i in np.flatnonzero(np.diff(breaks) - 1 + period >= LEAST_LENGTH):
            found.setdefault((int(breaks[i]), int(breaks[i + 1]) - 1 + period), period)
    # Hashes of 1, 2, 4, ... words.  At each scale, contexts of 5 and 8 times its
    # length find the periods from 4 to 5 and from 5 to 8 times its length.
    levels = [_joined(words.astype(np.uint64), np.full(len(words), ODD))]
    scale = 1
    while 4 * scale * LEAST_EXPONENT < longest:
        while len(levels) < 4:
            width = scale << (len(levels) - 1)
            levels.append(_joined(levels[-1][:-width], levels[-1][width:]))
        if 8 * scale > SMALL_PERIOD:
            places = synchronised(levels[0], scale)
            proposed = []
            for part, low, context in ((levels[0], 4 * scale, 5 * scale), (levels[2], 5 * scale, 8 * scale)):
                own = places[places < len(words) - context + 1]
                first, period = _next_equal(own, _joined(levels[2][own], part[own + 4 * scale]))
                fits = (period > low) & (period <= context)
                # The words of both contexts repeat: a place within the one before belongs to the same stretch.
                order = np.lexsort((first[fits], period[fits]))
                first, period = first[fits][order], period[fits][order]
                new = np.ones(len(first), bool)
                new[1:] = (period[1:] != period[:-1]) | (first[1:] - first[:-1] > context)
                proposed += zip(first[new].tolist(), period[new].tolist(), strict=True)
            for place, period in proposed:
                start, end = _reach(words, place, period)
                if end - start >= LEAST_EXPONENT * period:
                    found[start, end] = min(period, found.get((start, end), period))
        levels.pop(0)
        scale *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items() if end - start >= LEAST_LENGTH)


def _looped(texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int, int]]], list[bytes]]:
    """The number of words and the runs of each text, and its words without their repetitions."""
    split = [text.split() for text in texts]
    # A mark of its own after each text keeps runs from crossing into the next one.
    lengths = np.array([len(words) for words in split])
    codes, known = pd.factorize(np.array([word for words in split for word in [*words, b""]], dtype=object))
    starts = np.cumsum(lengths + 1) - lengths - 1
    codes[starts + lengths] = np.arange(len(texts)) + len(known)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped = np.zeros(len(codes) + 1, np.int64)
    for start, length, period in find_runs(codes, int(lengths.max())):
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = dropped.cumsum() == 0
    collapsed = [
        b" ".join(words if not own else [w for w, keep in zip(words, kept[start : start + len(words)].tolist(), strict=True) if keep])
        for words, own, start in zip(split, runs, starts.tolist(), strict=True)
    ]
    return lengths, runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its words ``n_words``, its ``runs``, and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space, counted from 0, and joined by one
    space in ``collapsed``.  A run's words after its first period are dropped.
    A null or empty text has no words.  Repeated rows and ids each have a row,
    other columns are ignored, and an empty table gives no rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            words, runs, collapsed = _looped(texts)
            listed = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words, pa.int64()), pa.array(listed, pa.list_(run_type)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    runs = "runs array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, n_words long, {runs}, collapsed string")
