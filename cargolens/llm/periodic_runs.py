"""Periodic runs of words, found through string synchronising sets, and texts without their repetitions.

A run is a longest stretch of words with smallest period q that holds three
periods and 24 words or more. At each dyadic scale t some positions are
selected by hashes of the t words behind them: those whose hash is smallest in
a window that begins or ends there. The choice depends on the nearest 2t words
alone, so within a run it repeats after q words. Two selected positions with
equal context that follow each other at a distance of q propose a period, and
comparing words extends it to the whole run. Regions with a period below t/3
are left out of the selection, since hardly anything tells their positions
apart; runs found at smaller scales name these regions, and periods up to 8
are found by comparing words directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.words import EXACT_CODE, byte_set, mix, power_tables, scan, slices

MIN_WORDS, MIN_PERIODS = 24, 3
DIRECT = MIN_WORDS // MIN_PERIODS
WORD = byte_set((0x20, 0x20), (0x09, 0x0D))
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _same(code: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words from ``i`` on equal those from ``j > i`` on, going by ``step`` 1 or -1."""
    most, done, width = len(code) - j if step > 0 else i + 1, 0, 64
    while done < most:
        width = min(width, most - done)
        a, b = i + step * done, j + step * done
        if step > 0:
            differs = code[a : a + width] != code[b : b + width]
        else:
            differs = (code[a - width + 1 : a + 1] != code[b - width + 1 : b + 1])[::-1]
        at = int(differs.argmax())
        if differs[at]:
            return done + at
        done, width = done + width, 2 * width
    return most


def _direct(code: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of the runs with a period up to DIRECT."""
    runs = []
    for period in range(1, min(DIRECT, len(code) - 1) + 1):
        equal = np.zeros(len(code) - period + 2, np.int8)
        equal[1:-1] = code[period:] == code[:-period]
        edge = np.diff(equal)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + period
        long = end - start >= MIN_WORDS
        runs += [(b, e, period) for b, e in zip(start[long].tolist(), end[long].tolist())]
    return runs


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    rest = width - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _proposals(code: np.ndarray, scale: int, regular: np.ndarray) -> Iterator[tuple[int, int]]:
    """(position, period) for runs with a period from 1.5 to below 3 times ``scale``; ``regular`` marks positions left out."""
    n = len(code)
    up, down = power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(code * up[:n], out=total[1:])
    name = mix((total[scale:] - total[:-scale]) * down[: n - scale + 1])
    name[regular[: len(name)]] = _NEVER
    least = _window_minimum(name, scale + 1)
    chosen = np.flatnonzero((least != _NEVER) & ((least == name[: len(least)]) | (least == name[scale:])))
    # A selected position lies within ``reach`` of a run's start, so contexts
    # of a length up to 2q - reach repeat inside the run. A context of q words
    # or more does not come back sooner than after q.
    lowest, longest = -(-3 * scale // 2), 3 * scale - 1
    while longest >= lowest:
        reach = scale if scale < MIN_WORDS or 3 * longest < 8 * scale - 3 else 4 * scale // 3 + 2
        shortest = max(lowest, -(-(longest + reach) // 2))
        at = chosen[chosen + longest <= n]
        context = mix((total[at + longest] - total[at]) * down[at])
        order = np.argsort(context, kind="stable")
        at, context = at[order], context[order]
        period = np.diff(at)
        near = np.flatnonzero((context[1:] == context[:-1]) & (period >= shortest) & (period <= longest))
        at, period = at[near], period[near]
        order = np.lexsort((at, period))
        at, period = at[order], period[order]
        again = np.zeros(len(at), bool)  # the position before proposes the same run
        again[1:] = (period[1:] == period[:-1]) & (np.diff(at) <= longest)
        yield from zip(at[~again].tolist(), period[~again].tolist())
        longest = shortest - 1


def find_runs(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    ``code`` has the words of all texts as numbers, ``first`` where each text
    begins, and the end. Texts are searched together, a word of its own after each.
    """
    sizes = np.diff(first)
    found: dict[tuple[int, int], int] = {}  # (start, end) in ``code`` to smallest period
    scale = 0
    while True:
        texts = np.flatnonzero(sizes >= max(MIN_WORDS, MIN_PERIODS * -(-3 * scale // 2)))
        if not len(texts):
            break
        # Place of each word of the remaining texts, shifted by one for each text before it.
        held = sizes[texts]
        moved = np.cumsum(held + 1) - held - 1
        slot = np.repeat(moved - first[texts], held)
        source = np.arange(held.sum()) + np.repeat(first[texts] - (np.cumsum(held) - held), held)
        line = mix(np.arange(1, held.sum() + len(texts) + 1, dtype=np.uint64) ^ _NEVER)
        line[source + slot] = code[source]
        back = dict(zip(texts.tolist(), (moved - first[texts]).tolist()))
        if not scale:
            runs = _direct(line)
        else:
            regular = np.zeros(len(line) + 1, np.int32)
            if scale >= MIN_WORDS:
                for (b, e), period in found.items():
                    text = int(np.searchsorted(first, b, "right")) - 1
                    if 3 * period <= scale <= e - b and text in back:
                        regular[b + back[text]] += 1
                        regular[e + back[text] - scale + 1] -= 1
            runs = []
            for at, period in _proposals(line, scale, np.cumsum(regular) > 0):
                start = at - _same(line, at - 1, at + period - 1, -1) if at else 0
                end = at + period + _same(line, at, at + period, 1)
                if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                    runs.append((start, end, period))
        owner = np.searchsorted(moved, [b for b, _, _ in runs], "right") - 1
        for (b, e, period), text in zip(runs, texts[owner].tolist() if runs else []):
            key = b - back[text], e - back[text]
            found[key] = min(period, found.get(key, period))
        scale = 2 * scale or -(-2 * (DIRECT + 1) // 3)
    rows = np.array([(b, e - b, q) for (b, e), q in found.items()], np.int64).reshape(-1, 3)
    text = np.searchsorted(first, rows[:, 0], "right") - 1
    rows = np.column_stack([text, rows[:, 0] - first[text], rows[:, 1:]])
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    words = text.split()  # at the same characters as WORD
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int32)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return b" ".join(words)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for part in slices(batch, "text"):
            words = scan(part.column("text"), WORD, EXACT_CODE)
            runs = find_runs(words.code, words.first)
            cut = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
            each = [runs[b:e, 1:] for b, e in zip(cut[:-1], cut[1:])]
            texts = [_collapsed((t.as_py() or "").encode(), r).decode() for t, r in zip(part.column("text"), each)]
            lists = [[dict(zip(("start", "length", "period"), run)) for run in r.tolist()] for r in each]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(lists, kind), pa.array(texts, pa.string())], ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` of every document.

    Words are what lies between ASCII white space, told apart by case, and
    numbered from 0. ``runs`` are all runs as ``(start, length, period)``, by
    start, then period. ``collapsed`` is the text without the words that a run
    holds after its first period, joined by one space. Null and empty texts
    have no runs and an empty ``collapsed``. Every row gives one, in place:
    nothing is shuffled. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(_search, f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return out.withColumnRenamed("id", id_col)
