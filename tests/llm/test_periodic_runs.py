"""Periodic runs against a search of every period, on made-up repetitive texts."""

import random
import re

from cargolens.llm.periodic_runs import periodic_runs


def all_runs(words):
    """Every run with its smallest period, by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        begin = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and begin is None:
                begin = i
            if not same and begin is not None:
                end = i + period
                if end - begin >= max(24, 3 * period):
                    found.setdefault((begin, end), period)
                begin = None
    return sorted((b, e - b, q) for (b, e), q in found.items())


def nested(rng, depth):
    """Repetitions of repetitions, cut off at any word."""
    if not depth or rng.random() < 0.2:
        return [f"w{rng.randrange(rng.choice([1, 2, 5, 50]))}" for _ in range(rng.randrange(1, 40))]
    base = nested(rng, depth - 1) + (nested(rng, depth - 1) if rng.random() < 0.5 else [])
    words = base * rng.choice([1, 3, 4, 9])
    return words[: len(words) - rng.randrange(len(base))]


def test_runs_and_collapsed_texts_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [" ".join(nested(rng, rng.choice([1, 2, 3]))[:700]) for _ in range(150)]
    texts += [None, "", " \n", "Ab " * 23, "Ab\t\n" * 24, "ab AB " * 30, "é ü ß " * 20, "x" * 100_000, " ".join(f"u{i}" for i in range(400)) + " tail"]
    texts.append(" ".join([f"v{i}" for i in range(2000)] * 3))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs int").repartition(4)
    rows = periodic_runs(table).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = all_runs(words) if len(words) < 5000 else [(0, 6000, 2000)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs(table.limit(0)).count() == 0
