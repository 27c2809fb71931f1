"""Spelling groups against a brute-force comparison of all words. The texts are made up for
the test and hold misspelt, accented, repeated and very long words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from quotewin.llm import spelling


def texts() -> list[str | None]:
    rng = random.Random(7)
    stems = ["".join(rng.choices("abdeilnorst", k=rng.randint(6, 9))) for _ in range(60)]
    out: list[str | None] = [None, "", " \n", "1234567 7654321", "abcdefg", "Aéroport aéroport AÉROPORT aérœport", "x" * 5000 + " " + "x" * 5001]
    for _ in range(300):
        word = list(rng.choice(stems[: rng.randint(1, 60)]))
        if rng.random() < 0.2:
            word[rng.randrange(len(word))] = rng.choice("aeiouÀ")
        out.append(" ".join(["".join(word)] * rng.randint(1, 9)) + rng.choice(["", ".", "’s", "×tail"]))
    return [*out, *out[:30]]


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def expected(docs: list[tuple[int | None, str | None]], slip_every: int) -> dict[str, tuple]:
    counts: Counter[str] = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            mark = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if mark % slip_every == 0:
                word = word[: mark % len(word)] + word[mark % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_groups_equal_brute_force(spark, scratch):
    docs = [(None if i == 9 else i, text) for i, text in enumerate(texts())]
    # Columns named like the operator's own do no harm.
    rows = spark.createDataFrame([(*d, "k", 1) for d in docs], "doc_id long, text string, key string, n int").repartition(3)
    for slip_every in (31, 3):
        got = spelling.spelling_groups(rows, f"{scratch}/{slip_every}", slip_every=slip_every).collect()
        want = expected(docs, slip_every)
        assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)
        assert any(form for form, *_ in want.values())


def test_chains_of_forms_lead_to_their_end(spark, scratch):
    chain = ["abcdefg", "abcdefgh", "abcdefghi", "abcdefghij"]
    text = " ".join(w for i, w in enumerate(chain) for _ in range(2 * 10**i))
    got = {r.word: r for r in spelling.spelling_groups(spark.createDataFrame([(1, text)], "doc_id long, text string"), scratch, slip_every=1 << 40).collect()}
    assert [got[w].form for w in chain] == [*chain[1:], None]
    assert {r.root for r in got.values()} == {chain[-1]}


def test_no_words(spark, scratch):
    assert spelling.spelling_groups(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
