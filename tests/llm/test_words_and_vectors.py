"""Whitened embeddings, document fingerprints and spelling variants against plain Python versions."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rosterlab.llm import fingerprints, spelling, whitening

VECTORS = "vec_id long, embedding array<float>, fit string, x string"


@pytest.mark.parametrize("rows_per_block", [7, 1024])
def test_whitened_rows_match_numpy(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(whitening, "TASK_BYTES", 1000)
    entries = np.random.default_rng(3).normal(size=(60, 5)).astype("f4") * [1, 2, 3, 4, 5]
    entries[40:] = entries[0]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, [float(c) for c in v], "own", "own") for i, v in enumerate(entries)] + [(100 + i, v, None, None) for i, v in enumerate(odd)]
    found = whitening.whitened(spark.createDataFrame([*rows, rows[1]], VECTORS), rows_per_block=rows_per_block).toPandas()
    assert len(found) == 61 * 4 and set(found["vec_id"]) == set(range(60))

    x = np.floor(np.array([v for _, v, *_ in rows[:60]]) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    for part in range(1, 5):
        own = found[found["component"] == part].drop_duplicates("vec_id").set_index("vec_id").sort_index()
        expected = (x - fit.mean(axis=0)) @ directions[:, -part] / np.sqrt(values[-part])
        assert np.allclose(own["whitened"] * np.sign(own["whitened"][0] * expected[0]), expected)
        assert np.allclose(own["explained"], values[-part] / values.sum())
        assert (own["deviation"] == np.square(len(fit) * x - fit.sum(axis=0)).sum(axis=1)).all()
    assert (found["n"] == len(fit)).all() and (found["identity_error"] < 1e-9).all()


def test_vectors_without_variance_and_without_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)], VECTORS)
    found = whitening.whitened(same).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in found] == [(1, 0, None, None)] * 4
    assert whitening.whitened(same.where("vec_id > 5")).count() == 0


def test_edited_texts_come_from_the_next_document(docs_of, shared_texts, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_BYTES", 4000)
    texts = {k: t or "" for k, t in shared_texts if k is not None}
    found = {r["doc_id"]: r for r in fingerprints.half_replaced(docs_of(*texts.items())).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for key, after in zip(order, [*order[1:], order[0]]):
        half = len(texts[key]) // 2
        assert found[key]["edited"] == texts[key][: len(texts[key]) - half] + texts[after][:half]
        assert found[key]["next_own"] == found[after]["own"]
    assert found[1]["own"] == found[3]["own"] and found[4]["own"] == [0] * fingerprints.COMPONENTS
    assert fingerprints.half_replaced(docs_of()).count() == 0
    assert fingerprints.half_replaced(docs_of(*shared_texts)).count() == len(shared_texts)


def test_likeness_follows_edits_and_order(docs_of):
    words = [f"w{i}" for i in random.Random(1).sample(range(10_000), 900)]
    edited = [w if i % 100 else "new" for i, w in enumerate(words)]
    moved = [w for i in range(0, 900, 30) for w in reversed(words[i : i + 30])]
    docs = docs_of((1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(moved)), (4, " ".join(words[450:] + words[:450])), (5, "a b " * 300), (6, "a b " * 150))
    own = {r["doc_id"]: np.array(r["own"]) for r in docs.select("doc_id", fingerprints.order_minhash(docs["text"]).alias("own")).collect()}
    near = {i: (own[1] == own[i]).mean() for i in own}
    assert near[1] == 1 and near[2] > 0.75 and near[3] < 0.1 and 0.3 < near[4] < 0.8
    assert 0.1 < (own[5] == own[6]).mean() < 0.9  # repeats count


def plain_variants(counts):
    """Form, root and number of near words of every word, by trying all edits."""
    letters = set("".join(counts))
    near = {w: {w[:i] + c + w[j:] for i in range(len(w) + 1) for j in (i, i + 1) for c in (letters | {""} if j > i else letters)} & set(counts) - {w}
            for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts[forms[w]] if w in forms else None) for w, n in counts.items()}


def test_spelling_variants_match_all_edits(spark):
    dice, counts = random.Random(2), {"letter": 900, "better": 100, "bitter": 20, "bittter": 4, "biter": 2, "ÿétéé÷": 3, "ÿété÷": 30}
    for _ in range(600):
        counts["".join(dice.choices("aabé", k=dice.randint(6, 9)))] = dice.choice([1, 2, 5, 30, 200, 1000])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.variants(words).collect()} == plain_variants(counts)
    assert spelling.variants(words.limit(0)).count() == 0


def test_words_and_planted_misspellings(docs_of):
    texts = [(1, "Crème brûlée CRÈME crème-brûlée"), (2, "seventeen " * 50 + "Σabcdefg×"), (None, "seventeen"), (3, None), (4, ""), (5, "x" * 50_000)]
    texts += [(i, "several common words") for i in range(10, 900)]
    expected = Counter()
    for key, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            checksum = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            at = checksum % len(run) if checksum % 199 == 0 else len(run)
            expected[run[:at] + run[at + 1 :]] += 1
    found = spelling.word_counts(docs_of(*texts), 1, 1, typo_rate=199).collect()
    assert {r["word"]: r["n"] for r in found} == dict(expected)
    assert spelling.word_counts(docs_of()).count() == 0
