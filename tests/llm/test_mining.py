"""Phrases, exact duplicates and whitening against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from demandlake.llm import exact_dedup, phrases, symmetric, whitening

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, limit):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= frequent[p[i:j]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, limit", [(2, 2000), (5, 7)])
def test_phrases_equal_a_plain_count(spark, least, limit):
    rng = random.Random(1)
    rows = [("The cat sat on the mat. The cat sat; the cat\tsat  on", "en"), (None, None), ("", "xx"), ("É é b c, É é", None), ("a " * 3000, "en"),
            *[(" ".join(rng.choice(["a", "b", "C", "d", "e,", "f.", "\n", "||"]) for _ in range(60)), rng.choice(["en", "de", None])) for _ in range(40)]]
    rows += rows[-3:]
    table = spark.createDataFrame([(*r, 7, 7, 7) for r in rows], "text string, lang string, words int, n int, route int").repartition(5)
    got = phrases.collocations(table, least=least, limit=limit)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, least, limit)


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_a_full_table_of_pairs_changes_no_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TABLE_BITS", 7)
    rng = random.Random(2)
    rows = [(" ".join(str(int(rng.expovariate(0.2))) for _ in range(80)), "en") for _ in range(30)]
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=3)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 3, 2000)


def test_counts_add_up_over_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 5)
    rows = [("a b c d e f g", "en"), ("x y z x y z x y z", "en"), ("a b c e", "de")] * 4
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=3)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 3, 2000)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_exact_duplicates_equal_a_plain_grouping(spark, keep, best):
    texts = ["Same TEXT", "same text", "same  text", "É", "é", None, "", "a" * 200_000, "A" * 200_000]
    rows = [(i, texts[i % len(texts)] if i % 3 else "a text that fills a third of the table", "x", 1) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, part string, hash int").repartition(6)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[(text or "").translate(FOLD)].append(i)
    want = {(i, best(ids), len(ids), i == best(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    got = exact_dedup.exact_duplicates(table, keep=keep).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == want


def test_exact_duplicates_without_ids_and_with_repeated_rows(spark):
    rows = [(None, "a"), (None, "a"), (4, "b"), (4, "B"), (None, "b"), (2, "c")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = sorted((r.text_sha256, r.id) for r in got.where("kept").collect())
    assert kept == sorted([(sha256(b"a").hexdigest(), None), (sha256(b"b").hexdigest(), 4), (sha256(b"c").hexdigest(), 2)])
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        exact_dedup.exact_duplicates(got, keep="first")


@pytest.mark.parametrize("kind", ["random", "clustered", "one direction", "zero"])
def test_leading_vectors_solve_the_eigenproblem(kind):
    rng = np.random.default_rng(4)
    q, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    values = {"random": rng.random(40), "clustered": [3, 3, 3 - 1e-10, 3] + [1] * 36, "one direction": [2] + [0] * 39, "zero": [0] * 40}[kind]
    matrix = q @ np.diag(values) @ q.T
    found, vectors = symmetric.leading_vectors((matrix + matrix.T) / 2, 4)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)


def test_whitening_equals_a_dense_fit(spark):
    rng = np.random.default_rng(8)
    dense = rng.standard_normal((200, 6)) * [5, 4, 3, 2, 1, 1]
    nan, inf = float("nan"), float("inf")
    rows = [(i, x.tolist(), 0) for i, x in enumerate(dense)] + [(900, dense[7].tolist(), 0), (901, dense[7].tolist(), 0), (902, None, 0)]
    rows += [(903, [1.0, None], 0), (904, [1.0, nan], 0), (905, [inf], 0), (906, [], 0), (907, [1.0, 2.0], 0), (908, [1.0, 2.0], 0)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(7)).toPandas()
    x = np.floor(256 * dense).astype(np.int64)
    assert sorted(got["id"].unique()) == [*range(200), 900, 901] and (got["n"] == 200).all() and (got["identity_error"] < 1e-9).all()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for component, rows in got.groupby("component"):
        rows = rows.set_index("id").loc[range(200)]
        want = (x - x.mean(axis=0)) @ vectors[:, -component] / values[-component] ** 0.5
        assert np.allclose(rows["whitened"] * np.sign(rows["whitened"][0] * want[0]), want)
        assert np.allclose(rows["explained"], values[-component] / values.sum())
        assert [int(d) for d in rows["deviation"]] == ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_empty_and_wide_ranging_tables(spark):
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 3.0]), (3, [5.0, 1e9])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("component = 1").collect()
    x = np.floor(np.array([r[1] for r in rows]) * 256).astype(object).astype(int).astype(object)
    assert {r.id: int(r.deviation) for r in got} == {i: sum((3 * a - b) ** 2 for a, b in zip(row, x.sum(axis=0))) for i, row in zip((1, 2, 3), x)}
