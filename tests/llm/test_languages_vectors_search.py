"""Language labels, whitening and ranked search against plain Python on small made-up rows.

The words and languages are invented; rows include null, empty and long texts,
repeated rows and columns whose names an operator uses itself.
"""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import jobs, language_id, ranked_search, whitening

SYLLABLES = {"aa": ["ka", "lo", "mi", "ñu"], "bb": ["ber", "sch", "ön", "gat"], "cc": ["tion", "eau", "qui", "pré"]}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_words(rng: random.Random, language: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(n))


def test_forward_backward_equals_word_by_word_sums():
    rng = np.random.default_rng(1)
    for n in (1, 2, 7, 333):
        scores, transitions, opens = rng.normal(size=(n, 3)) * 3, rng.normal(size=(3, 3)), rng.random(n) < 0.1
        opens[0] = True
        forward, backward = np.zeros((n, 3)), np.ones((n, 3))
        emit, link = np.exp(scores), np.exp(transitions)
        for t in range(n):
            forward[t] = emit[t] * (1 if opens[t] else forward[t - 1] @ link)
            forward[t] /= forward[t].sum()
        for t in range(n - 2, -1, -1):
            backward[t] = 1 if opens[t + 1] else link @ (emit[t + 1] * backward[t + 1])
            backward[t] /= backward[t].sum()
        chances = lambda a, b: a * b / (a * b).sum(axis=1, keepdims=True)
        assert np.allclose(chances(*language_id.forward_backward(scores, transitions, opens)), chances(forward, backward))


def test_languages_of_unseen_and_code_switched_texts(spark):
    rng = random.Random(3)
    names = list(SYLLABLES)
    rows = [(i, made_up_words(rng, names[i % 3], rng.randint(3, 90)), names[i % 3], 1.0) for i in range(600)]
    rows += [(None, "ka", "aa", 1.0), (600, None, "aa", 1.0), (601, "kalo", None, 1.0), (0, *rows[0][1:])]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language_id.fit(table.filter("doc_id < 400"))
    assert model.languages == names
    found = language_id.label_languages(table.filter("doc_id between 400 and 599"), model).collect()
    assert len(found) == 200 and all(r.language == names[r.doc_id % 3] and 0.5 < r.score <= 1 for r in found)

    mixed = " ".join(made_up_words(rng, name, n) for name, n in (("aa", 9), ("cc", 20), ("bb", 12)))
    odd = [(1, mixed), (2, None), (3, ""), (4, "12 +-"), (5, "… 😀"), (6, "Ñ"), (7, made_up_words(rng, "bb", 40_000)), (None, "kalomi"), (1, mixed)]
    labelled = language_id.label_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    got = {r.doc_id: r for r in labelled}
    assert [tuple(x) for x in got[1].runs] == [("aa", 9), ("cc", 20), ("bb", 12)] and got[1].language == "cc"
    assert all((got[i].language, got[i].score, got[i].runs) == ("und", 0, []) for i in (2, 3, 4, 5))
    assert got[6].language in names and (got[7].language, got[None].language) == ("bb", "aa") and len(labelled) == len(odd)

    none = language_id.fit(table.limit(0))
    assert {r.language for r in language_id.label_languages(table, none).collect()} == {"und"}
    assert language_id.label_languages(table.limit(0), model).isEmpty()


def test_leading_components_of_a_wide_operator():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(900, 150)) * np.linspace(3, 1, 150)
    matrix = rows.T @ rows / len(rows)
    found = whitening.leading_components(lambda block: matrix @ block, 150)
    assert np.allclose(found.values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-13)
    assert np.linalg.norm(matrix @ found.vectors - found.vectors * found.values, axis=0).max() < 1e-13 * found.values[0]


def test_whitened_vectors_equal_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(v)) for v in rng.normal(size=12) * np.arange(12, 0, -1)], "x") for i in range(300)]
    odd = [(900, None, "x"), (901, [1.0] * 11 + [None], "x"), (902, [math.nan] + [0.0] * 11, "x"), (903, [math.inf] + [0.0] * 11, "x"), (904, [1.0], "x")]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<float>, n string")
    found = whitening.whiten(whitening.fixed_point(table)).collect()

    kept = [*rows, rows[0]]
    x = np.array([[math.floor(1024 * v) + 100_000 for v in r[1]] for r in kept])
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    by_row = collections.defaultdict(dict)
    for r in found:
        by_row[r.vec_id][r.component] = r
    assert len(found) == 8 * n and set(by_row) == set(range(300))
    got = np.array([[by_row[r[0]][c].whitened for c in range(1, 9)] for r in kept])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    spread = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [by_row[r[0]][1].deviation for r in kept] == spread.tolist()
    assert np.allclose([by_row[0][c].explained for c in range(1, 9)], values[::-1][:8] / values.sum())
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9


def test_vectors_without_variance_and_large_entries(spark):
    schema = "vec_id long, embedding array<double>"
    whiten = lambda rows: whitening.whiten(whitening.fixed_point(spark.createDataFrame(rows, schema))).collect()
    assert whiten([]) == whiten([(1, [1.0, 2.0])]) == whiten([(i, [0.5, 0.5]) for i in range(4)]) == whiten([(1, []), (2, None)]) == []
    found = whiten([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 0.0])])
    assert {(r.vec_id, r.component, r.deviation) for r in found} == {(1, 1, None), (2, 1, None), (3, 1, 0)}


def brute_force_ranking(docs: list, items: list, top: int = 10) -> list:
    counts = [(i, collections.Counter(TERM((t or "").translate(ASCII_LOWER)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = collections.Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            norm = 25 + 75 * c.total() * n_docs // max(n_terms, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t, times in collections.Counter(TERM((text or "").translate(ASCII_LOWER))).items() if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top])]
    return out


@pytest.mark.parametrize("cells", [4_000_000, 50])
def test_ranking_equals_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "_CELLS", cells)
    rng = random.Random(9)
    docs = [(i, made_up_words(rng, rng.choice(list(SYLLABLES)), rng.randint(0, 60)).replace(" ", rng.choice([" ", ".", "\n", "_"]))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "KALO kalo"), (203, "KALO kalo"), (204, "ka" * 30_000), (205, " \x7f--")]
    items = [(i, made_up_words(rng, name, 12) + " kalo kalo") for i, name in enumerate([*SYLLABLES] * 3)] + [(50, ""), (51, None), (52, "nothing-known")]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    want = brute_force_ranking(docs, items)
    assert len(want) > 60 and sorted(map(tuple, found.collect())) == want


def test_items_in_several_passes_rank_alike(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (None, "c"), (3, "d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (2, "b c"), (3, "c"), (4, "e")], "item_id long, text string")
    once = sorted(map(str, ranked_search.rank_documents(docs, items).collect()))
    monkeypatch.setattr(ranked_search, "PASS_ITEMS", 1)
    assert sorted(map(str, ranked_search.rank_documents(docs, items).collect())) == once
    assert ranked_search.rank_documents(docs.limit(0), items).isEmpty() and ranked_search.rank_documents(docs, items.limit(0)).isEmpty()


def test_jobs_return_their_columns(spark, scratch):
    rng = random.Random(1)
    docs = [(i, made_up_words(rng, name, 30), name) for i, name in enumerate([*SYLLABLES] * 40)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = jobs.languages(spark, scratch)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.collect()
    assert 5 < sum(r.held_out for r in rows) < 60 and all(r.lang_pred == docs[r.doc_id][2] for r in rows)
