"""Deduplication, decontamination and packing against brute force on small corpora."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterlab.llm import components, decontamination, jaccard, line_dedup, packing, sentence_dedup, substring_dedup


def test_repeated_lines_go_and_first_ones_stay(docs_of):
    block = "first line\nsecond line\n\nthird line"
    docs = docs_of((1, "own\n" + block), (2, block + "\nother"), (3, "first line\nsecond line"), (4, None), (5, ""),
                   (6, "x\ny\nz\nx\ny\nz"), (7, None), (7, None))
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}
    assert found == {1: "own\n" + block, 2: "\nother", 3: "first line\nsecond line", 4: None, 5: "", 6: "x\ny\nz", 7: None}
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns
    assert line_dedup.without_repeated_lines(docs_of()).count() == 0


def test_repeated_passages_go(docs_of):
    passage = "This sentence opens the shared passage with some words. It goes on for a second sentence. A third one ends the matter here. "
    docs = docs_of((1, "Own start. " + passage), (2, passage + "Own end."), (3, "Own text only. Nothing shared."), (4, None))
    found = {r["doc_id"]: r["text"] for r in sentence_dedup.drop_repeated_sentences(docs).select("doc.doc_id", "text").collect()}
    assert found == {1: "Own start. " + passage, 2: "Own end.", 3: "Own text only. Nothing shared.", 4: None}


def test_passages_of_tiny_and_of_long_sentences_go_whole(docs_of):
    tiny = "".join(f"Go {i}. " for i in range(40))
    long = "This one sentence " + "runs on and on " * 12 + "and ends at last. "
    pair = "Two sentences " + "share this " * 5 + "here. And the second " + "has that " * 5 + "too. "
    docs = docs_of((1, "First own. " + tiny + long + "Own again. " + pair), (2, tiny + "Own end."), (3, "Other. " + long + "Own close."),
                   (4, "Else. " + pair + "Fine."), (5, "Go 1. Go 2. Go 3. Stay."), (6, "\n" * 300), (7, "\n" * 300 + "x"), (8, None))
    found = {r["doc_id"]: r["text"] for r in sentence_dedup.drop_repeated_sentences(docs).select("doc.doc_id", "text").collect()}
    assert [found[i] for i in range(2, 9)] == [
        "Own end.", "Other. Own close.", "Else. Fine.", "Go 1. Go 2. Go 3. Stay.", "\n" * 300, "\n" * 300 + "x", None]


def test_repeated_bytes_match_brute_force(docs_of, shared_texts):
    seen, expected = defaultdict(lambda: float("inf")), {}
    rows = [(k, (t or "").encode()) for k, t in shared_texts]
    for key, data in rows:
        for i in range(len(data) - 49 if key is not None else 0):
            seen[data[i : i + 50]] = min(seen[data[i : i + 50]], key)
    for key, data in rows:
        gone = set()
        for i in range(len(data) - 49 if key is not None else 0):
            if seen[data[i : i + 50]] < key:
                gone.update(range(i, i + 50))
        expected[key] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(data) if i not in gone))
    found = substring_dedup.drop_repeated_bytes(docs_of(*shared_texts)).select("doc.doc_id", "cut.*").collect()
    assert len(found) == len(rows)
    for row in found:
        assert (*tuple(row)[1:4], bytes(row["kept"])) == expected[row["doc_id"]]


@pytest.mark.parametrize("similarity", [jaccard.Similarity(3, 90), jaccard.Similarity()])
def test_near_duplicates_match_brute_force(docs_of, shared_texts, similarity):
    words = [f"t{i}" for i in range(120)]
    edited = [(100 + i, " ".join(words[:i] + ["new"] + words[i + 1 :])) for i in range(0, 120, 7)]
    far = [(200 + i, " ".join(words[: 60 + 3 * i])) for i in range(20)]
    rows = [(k, t) for k, t in shared_texts if k is not None] + edited + far
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        n = min(similarity.words, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= similarity.percent * len(a | sets[j]):
                parent[top(i)] = top(j)
    least = defaultdict(lambda: 10**9)
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(least[top(i)], key)
    expected = sorted((key, len(sets[i]), least[top(i)]) for i, (key, _) in enumerate(rows))
    found = jaccard.near_duplicates(docs_of(*rows), similarity).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == expected
    kept = {r["doc_id"] for r in jaccard.keep_one(docs_of(*rows), similarity).collect()}
    assert kept == {c for _, n, c in expected if n} | {k for k, n, _ in expected if not n}


def test_one_row_of_each_group_stays(docs_of):
    text = " ".join(f"t{i}" for i in range(100))
    rows = [(1, text), (1, text), (1, text + " more"), (2, text), (None, "a b c d e f g"), (None, "a b c d e f g"), (3, ""), (3, ""), (4, None)]
    kept = jaccard.keep_one(docs_of(*rows))
    assert kept.columns == docs_of(*rows).columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(k or 0 for k, _ in found) == [0, 1, 3, 4]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, components.components(edges).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


TOM = "Tom has 12 red apples. Tom buys 7 more pears. Tom eats 3 of them. How many are left?"


def test_changed_questions_are_found_only_if_consistent(spark, docs_of):
    item = "If Anna has 3 apples and gives 2 pounds of them to Tom, how many apples does Anna have left today?"
    changed = item.replace("Anna", "Mary").replace("Tom", "Bob").replace("3", "12").replace("pounds", "kg")
    docs = docs_of((1, "Intro. " + item), (2, "Intro. " + changed + " More."), (3, changed.replace("does Mary", "does Joan")),
                   (4, None), (5, ""), (6, "1 2 3 4 5 6 7 8 9 10 11 12"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (None, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert sorted((r["item_id"], r["changed"]) for r in decontamination.leaks(docs, benchmark).collect()) == [(7, False), (7, True)]
    assert decontamination.without_leaks(docs, benchmark.limit(0)).count() == 6


@pytest.mark.parametrize(("item", "text", "held"), [
    (TOM, TOM.replace("Tom", "Ann"), True),
    ("Mix 2 eggs and 2 cups of flour, then bake the dough for an hour.", "Mix 3 eggs and 4 cups of flour, then bake the dough for an hour.", True),
    (TOM + " Please give the answer as a whole number and say how you found it.",
     TOM.replace("Tom eats", "Ann eats") + " Please give the answer as a whole number and say how you found it.", True),
    ("What is the capital of France?", "Quiz. What is the capital of France? Paris.", True),
    ("Add 3 5 7 9 11 13 15 17 19", "Now add 3 5 7 9 11 13 15 17 19 up.", True),
    ("Add 3 5 7 9 11 13 15 17 19", "Now add 4 6 8 9 12 14 16 18 20 up.", False),
    ("Visit New York", "We visit New Zealand.", False),
])
def test_renamed_renumbered_and_short_items(spark, docs_of, item, text, held):
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.leaks(docs_of((1, text)), benchmark).count() == held


def test_plan_covers_every_length_near_the_bound():
    lengths = np.clip(np.random.default_rng(5).lognormal(6, 1, 20_000).astype(int) + 1, 1, packing.SEQUENCE)
    counts = np.bincount(lengths, minlength=packing.SEQUENCE + 1)
    plan, used = packing.solve(counts), np.zeros_like(counts)
    for amount, config in plan:
        assert sum(length * many for length, many in config.items()) <= packing.SEQUENCE
        for length, many in config.items():
            used[length] += amount * many
    assert (used == counts).all()
    assert sum(amount for amount, _ in plan) <= 1.005 * lengths.sum() / packing.SEQUENCE + 1


def test_packed_pieces_rebuild_every_document(docs_of, shared_texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = [*shared_texts, (30, "odd\x1cblank and\u0085line Σας ½"), (31, "word, " * 9000)]
    expected = []
    for key, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        expected += [(key or 0, i // 4096, i, len(ids[i : i + 4096]), zlib.crc32(ids[i : i + 4096].tobytes())) for i in range(0, len(ids), 4096)]
    found = packing.pack(docs_of(*rows), path).collect()
    assert sorted((r["doc_id"] or 0, r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == sorted(expected)
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert packing.pack(docs_of(), path).count() == 0
