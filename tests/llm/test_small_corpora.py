"""Operators on small made-up corpora, against brute force. The texts are invented and
include null, blank, repeated, odd and very long ones."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quotewin.llm import (
    byte_bpe,
    contamination,
    language_id,
    line_dedup,
    near_duplicates,
    quality,
    sharding,
    token_rollup,
    vector_search,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


def texts() -> list[str | None]:
    shared = prose(99, 60)
    long = prose(5, 9000)
    base = prose(1, 200).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in (3, 50, 120)]
    return [
        None, "", " \n\t ", "a", "a b", "A B", " ".join(base), *near, " ".join(base), long, long + " end", "ß日本 😀 é",
        f"{prose(2, 30)}\n{shared}\n{prose(3, 30)}", f"{prose(4, 10)} {shared}", "\n".join([prose(6, 12)] * 3), "ab" * 400, "ab" * 300,
        prose(6, 12).upper(), "\r\n\r\n", "x" * 49, "x" * 50, "x" * 51,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", None, "extra") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards(docs, none, scratch):
    measured = sharding.measure(docs, 64)
    placed = sharding.assign(measured, sharding.edit_map(measured, scratch, 1, 64, 3)).collect()
    for shard in {r.shard for r in placed}:
        own = sorted(r.position for r in placed if r.shard == shard)
        assert own == list(range(len(own)))
    assert {r.doc_id: r.size for r in placed} == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts())}
    more = sharding.edit_map(measured, scratch, 2, 64, 4).collect()
    before = {r.virtual_slot: r.shard for r in sharding.read_map(docs.sparkSession, scratch, 1).collect()}
    assert {r.shard for r in more} == {0, 1, 2, 3} and any(before[r.virtual_slot] == r.shard for r in more)
    empty = sharding.measure(none, 8)
    assert sharding.assign(empty, sharding.edit_map(empty, scratch + "-none", 1, 8, 2)).count() == 0


def test_rebalancing_evens_out_bytes():
    sizes = [random.Random(i).randint(1, 1000) for i in range(500)]
    shards = sharding.rebalance(sizes, [0] * 500, 8)
    loads = [sum(s for s, at in zip(sizes, shards) if at == k) for k in range(8)]
    # No slot of the fullest shard is small enough to narrow the gap by moving.
    smallest = min(s for s, at in zip(sizes, shards) if loads[at] == max(loads))
    assert max(loads) - min(loads) <= smallest


def test_languages(spark, none):
    vowels = {"aa": "aou", "bb": "eiy"}
    rows = [(i, "".join(random.Random(i).choices("kst " + vowels[lang], k=300)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    learned = language_id.learn(spark.createDataFrame([*rows, (99, None, "aa"), (98, "zzz", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "soka tuko"), (2, "seki tiye"), (3, None), (4, "12 !"), (5, ""), (6, "soka " * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in language_id.identify(asked, learned).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.learn(none)
    assert {r.lang_pred for r in language_id.identify(asked, nothing).collect()} == {"und"}


def test_nearest_vectors(spark, scratch):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist(), "x") for i in range(300)] + [(300 + i, [0.5] * 6, "x") for i in range(50)]
    odd = [(900, None, "x"), (901, [None] * 6, "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"), (904, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    vectors = vector_search.whole_vectors(table)
    found = vector_search.PivotIndex(vectors, scratch).search(vectors.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(1024 * np.array([r[1] for r in rows]))
    for q in range(0, 350, 50):
        scores = whole @ whole[q]
        want = [(int(scores[i]), i) for i in np.lexsort((np.arange(350), -scores)) if i != q][:5]
        assert sorted(((r.score, r.vec_id) for r in found if r.query_id == q), key=lambda x: (-x[0], x[1]))[:5] == want
    none = vector_search.whole_vectors(table.where("vec_id > 899"))
    assert vector_search.PivotIndex(none, scratch + "-none").search(none, 5).count() == 0


def test_nearest_vectors_when_index_files_are_read_out_of_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOTS", 1)
    rng = np.random.default_rng(2)
    near_copies = np.repeat(rng.normal(size=(150, 6)), 20, axis=0) + rng.normal(size=(3000, 6)) / 100
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near_copies)], "vec_id long, embedding array<double>")
    vectors = vector_search.whole_vectors(table)
    index = vector_search.PivotIndex(vectors, scratch)
    rows = spark.read.parquet(f"{scratch}/index").orderBy("pivot", "distance", "vec_id").toArrow()
    # The far file comes first, and one batch holds the end of it and the start of the near one.
    swapped = pa.concat_tables([rows.slice(1300), rows.slice(0, 1300)]).combine_chunks()
    whole = np.floor(1024 * near_copies)
    found = pa.Table.from_batches(index._task(np.arange(3000), whole, 5)(iter(swapped.to_batches()))).to_pandas()
    scores = whole @ whole.T
    np.fill_diagonal(scores, -np.inf)
    best = found.sort_values(["query_id", "score"], ascending=[True, False]).groupby("query_id")["score"].apply(list)
    assert [best.get(q) for q in range(3000)] == np.sort(scores, axis=1)[:, :-6:-1].astype(int).tolist()


def shingles(text: str | None, width: int) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates(docs, none):
    sets = [shingles(t, 5) for t in texts()]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    want = {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicates(docs).collect()} == want
    assert near_duplicates.near_duplicates(none).count() == 0


def test_byte_pairs_round_trip(docs, none):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    ranks = byte_bpe.read_ranks()
    own = byte_bpe.ByteBpe(ranks)
    table = {t: i for i, t in enumerate(own.tokens)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect():
        text = texts()[r.doc_id] or ""
        assert bytes(r.data) == text.encode()
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == known.encode_ordinary(text)
    spans = own.offsets("It's 😀 fine")
    assert b"".join("It's 😀 fine".encode()[a:b] for _, a, b in spans) == "It's 😀 fine".encode()
    assert byte_bpe.encode(none, ranks).count() == 0


def test_repeated_lines(docs, none):
    want, before = set(), []
    for i, text in enumerate(texts()):
        for n, line in enumerate((text or "").lower().split("\n")):
            words = {w for w in re.split("[ \t\r\f\x0b]+", line) if w}
            if words:
                if any(10 * len(words & o) >= 8 * len(words | o) for o in before):
                    want.add((i, n))
                before.append(words)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == want
    left = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left[0].text is None and left[16].text == prose(6, 12) and left[16].n_removed == 2
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_benchmark_passages(spark, none):
    items = [(i, prose(100 + i, 20 + i)) for i in range(12)] + [(50, None), (51, "")]
    words = items[3][1].split()
    loose = " ".join(words[:4] + ["other"] * 4 + words[8:])
    rows = [(1, f"{prose(1, 90)} {items[7][1]} {prose(2, 40)}"), (2, prose(3, 200)), (3, f"{prose(4, 33)} {loose}"), (4, None), (5, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.item_id for r in contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()}
    assert found == {1: 7, 2: None, 3: 3, 4: None, 5: None}
    assert contamination.contaminated(none, table).count() == 0


def test_long_benchmark_passages(spark, monkeypatch):
    monkeypatch.setattr(contamination, "DIMENSIONS", 50)
    monkeypatch.setattr(contamination, "PASSAGES", 50)
    items = [(i, prose(1000 + i, 400)) for i in range(20)] + [(20, prose(2000, 900))]
    # Each document holds one item, not in step with the blocks of words.
    rows = [(i, f"{prose(3000 + i, 8)} {text} {prose(4000 + i, 30)}") for i, text in items] + [(99, prose(5000, 500))]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert {r.doc_id: r.item_id for r in found} == {i: i for i, _ in items} | {99: None}


def test_quality(spark, none):
    good = [(i, prose(i, 60), "en", "s", 1) for i in range(300)]
    bad = [(1000 + i, prose(i, 30) + " vilething " + prose(i + 1, 30), None, "s", 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, source string, label int")
    model = quality.fit(rows.drop("label"), rows.where("doc_id % 3 <> 0").select("doc_id", "label"))
    asked = [(1, prose(7000, 60), "en", None), (2, prose(7001, 40) + " vilething", None, "s"), (3, None, None, None), (4, " ", "en", "s")]
    found = {r.doc_id: r.kept for r in quality.score(spark.createDataFrame(asked, "doc_id long, text string, lang string, source string"), model).collect()}
    assert found == {1: True, 2: False, 3: False, 4: False}
    assert quality.score(none, model).count() == 0


def test_token_totals_follow_changes(spark, scratch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    ranks, rollup = byte_bpe.read_ranks(), token_rollup.TokenRollup(spark, scratch)

    def changes(*rows):
        frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, live boolean")
        return token_rollup.count_tokens(frame, ranks, "v1")

    assert rollup.totals().count() == 0
    first = changes((1, "one two", "s", "en", True), (2, None, None, None, True), (3, "x", "s", "en", True))
    assert rollup.commit(1, first) and not rollup.commit(1, first)
    assert rollup.commit(2, changes((1, "one", "t", "en", True), (3, None, "s", "en", False)))
    totals = {(r.source, r.lang): (r.n_docs, r.n_tokens, r.n_bytes) for r in rollup.totals().collect()}
    assert totals == {("t", "en"): (1, 1, 3), (None, None): (1, 0, 0)}
