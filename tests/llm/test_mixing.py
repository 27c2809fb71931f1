"""The mix of sources against its laws and a plain filling of targets. Texts are made up."""

from __future__ import annotations

import random

import pytest

from quotewin.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, target int, uses int"


def documents(sizes: dict[str | None, list[int]]) -> list[tuple]:
    rows, rng = [], random.Random(3)
    for source, counts in sizes.items():
        for count in counts:
            rows.append((len(rows), " \n".join(["wörd"] * count) if count else rng.choice([None, "", " \t\n"]), source, "x", 1, 2))
    return rows


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Deals out the mix by weight, round after round, while sources are full."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        others = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in others) for s in others}
        over = [s for s in others if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 2.0 * sizes[s] for s in over}


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    rng = random.Random(1)
    sizes = {"b": [rng.randint(0, 40) for _ in range(150)], "a": [3, 0], None: [9000], "é": [7] * 30, "Z": [0, 0], "": [1] * 50}
    docs = spark.createDataFrame([*documents(sizes), *documents({"b": [5]}) * 2], SCHEMA).repartition(3)
    return docs, mixing.mix(docs, str(tmp_path_factory.mktemp("mix") / "m")).collect()


def test_targets_and_taken_words(mixed):
    docs, rows = mixed
    assert len(rows) == docs.count()
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        words = sum(u.words for u in r.uses)
        assert words <= 2 * r["size"] and all(0 <= u.position <= 1 for u in r.uses)
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + words
    want = expected_targets(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in want)


def test_words_come_up_as_the_schedule_says(spark, tmp_path):
    docs = spark.createDataFrame(documents({"a": [10] * 600, "b": [10] * 600, "c": [10] * 600}), SCHEMA)
    order = mixing.training_order(mixing.mix(docs, str(tmp_path / "m"), ramps=(-1, 0, 1), weights=(1, 1, 1))).collect()
    positions = [r.position for r in order]
    assert positions == sorted(positions)
    early = {s: sum(r.words for r in order if r.source == s and r.position < 0.5) / 9000 for s in "abc"}
    assert early == {"a": pytest.approx(0.75, abs=0.01), "b": pytest.approx(0.5, abs=0.01), "c": pytest.approx(0.25, abs=0.01)}


def test_reruns_agree_whatever_the_partitions(mixed, tmp_path):
    docs, rows = mixed
    again = mixing.mix(docs.repartition(7), str(tmp_path / "m")).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_nothing_to_mix(spark, tmp_path):
    assert mixing.mix(spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).count() == 0
    blank = mixing.mix(spark.createDataFrame(documents({"a": [0, 0]}), SCHEMA), str(tmp_path / "blank")).collect()
    assert [(r.target, r.uses) for r in blank] == [(0.0, [])] * 2
