"""Operators that compare documents with one another, against brute force."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from vigilo.llm import decontamination, repeats, similar
from vigilo.llm.words import buffers, word_hashes


def _grams(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: originals, chains of edited copies, short and empty ones, and a passage that many share."""
    random.seed(5)
    word = lambda: f"w{random.randrange(5000)}"
    passage, texts = [word() for _ in range(60)], [None, "", "a b", "a b", "A  b", "c"]
    for i in range(40):
        text = [word() for _ in range(random.choice([5, 30, 200]))]
        for _ in range(4):
            texts.append(" ".join(text + passage if i % 3 == 0 else text))
            text = text[:]
            for _ in range(random.choice([0, 1, 3])):
                text[random.randrange(len(text))] = word()
    return list(enumerate(texts))


@pytest.mark.parametrize("part", [2000, 20])
def test_similar_documents_match_brute_force(docs, corpus, monkeypatch, part):
    monkeypatch.setattr(similar, "PART", part)
    monkeypatch.setattr(similar, "PIVOTS", 4)
    sets = {k: _grams(t, 4) for k, t in corpus}
    label = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    found = similar.similar_documents(docs(corpus)).collect()
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(s) for k, s in sets.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == label


def test_shingles_travel_in_few_bytes():
    """Invented texts of 150 words each, all of whose shingles are looked up in other slices."""
    texts = [" ".join(f"w{k}-{i}" for i in range(150)) for k in range(2000)]
    rows = pa.RecordBatch.from_arrays([pa.array(range(2000), pa.int64()), pa.array(texts)], names=["doc", "text"])
    assert sum(batch.nbytes for batch in similar._scanner(4, 85)([rows])) < 14 * 2000 * 147


def test_regions_inside_an_earlier_one_are_left_out(spark):
    members = [(1, 1), (1, 2), (1, 3), (2, 2), (2, 3), (2, 3), (3, 3), (3, 4), (4, 4), (4, 5), (4, 5)]
    left = similar.without_covered(spark.createDataFrame(members, "region long, doc long")).collect()
    assert sorted(map(tuple, left)) == [(1, 1), (1, 2), (1, 3), (3, 3), (3, 4), (4, 4), (4, 5)]


def test_a_widespread_passage_forms_no_region(spark, monkeypatch):
    """Made-up sets of 100 shingles, of which all share the first 20."""
    monkeypatch.setattr(similar, "PART", 8)
    sets = [np.r_[np.arange(20), 1000 * (doc + 1) + np.arange(80)].astype(np.uint64) for doc in range(30)]
    rows = [(doc, 100, [int(v) for v in s[:16]], bytearray(s.tobytes())) for doc, s in enumerate(sets)]
    keys = similar._region_keys(spark.createDataFrame(rows, "doc long, n long, keys array<long>, shingles binary"), 85)
    assert keys.groupBy("key").count().where("count > 8").isEmpty() and keys.count() == 30 * 16


@pytest.mark.parametrize("percent", [75, 80, 95])
def test_voronoi_cells_lose_no_link(monkeypatch, percent):
    """Clusters of edited sets, in cells of a few sets and all at once."""
    rng, sets = np.random.default_rng(percent), []
    for _ in range(12):
        base = rng.integers(0, 2**63, 60).astype(np.uint64)
        for _ in range(20):
            changed = base.copy()
            changed[rng.integers(0, 60, rng.integers(0, 12))] = rng.integers(0, 2**63)
            sets.append(np.unique(changed))
    compared, common = [], similar._common
    monkeypatch.setattr(similar, "_common", lambda some: compared.append(len(some)) or common(some))
    whole = similar.join_region(sets, percent)
    monkeypatch.setattr(similar, "CELL", 10)
    assert similar.join_region(sets, percent).tolist() == whole.tolist()
    assert compared[0] == len(sets) and len(compared) > 2 and max(compared[1:]) < len(sets)


def test_long_near_copies_meet_across_parts(docs, monkeypatch):
    monkeypatch.setattr(similar, "PART", 20)
    monkeypatch.setattr(similar, "PIVOTS", 1)
    rows = []
    for k in range(6):
        text = [f"w{k}-{i}" for i in range(11_000)]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(text[:-1] + ["other"]))]
    found = similar.similar_documents(docs(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 2 for k, _ in rows}


def test_groups_joined_by_one_link_across_parts_are_one(docs, monkeypatch):
    """Two equal groups whose only link lies between documents of different parts, for many places of the documents."""
    monkeypatch.setattr(similar, "PART", 8)
    monkeypatch.setattr(similar, "PIVOTS", 4)
    rows = []
    for k in range(0, 1200, 12):
        text = [f"w{k}-{i}" for i in range(200)]
        chain = [" ".join([f"x{i}" for i in range(n)] + text[n:]) for n in (0, 12, 24, 36)]
        rows += [(k + i, chain[(0, 0, 0, 0, 0, 1, 2, 3, 3, 3, 3, 3)[i]] + f" end{i}") for i in range(12)]
    found = similar.similar_documents(docs(rows)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k - k % 12 for k, _ in rows}


def _with_shared_parts():
    """Invented texts: pairs share 60 words whose middle 40 other texts have too, in other surroundings."""
    random.seed(6)
    word = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    texts = []
    for _ in range(30):
        middle = word(40)
        passage = word(10) + middle + word(10)
        texts += [" ".join(word(30) + part + word(30)) for part in (middle, passage, middle, passage, middle, passage)]
    return list(enumerate(texts))


@pytest.mark.parametrize("shared", [False, True])
def test_repeats_match_brute_force(docs, corpus, shared):
    corpus = _with_shared_parts() if shared else corpus
    seen, expected = {}, set()
    for k, text in corpus:
        words = (text or "").lower().split()
        for i in range(len(words) - 49):
            if tuple(words[i:i + 50]) in seen:
                expected |= {(k, j) for j in range(i, i + 50)}
            seen.setdefault(tuple(words[i:i + 50]), k)
    found = repeats.find_repeats(docs(corpus)).collect()
    assert {(r["doc_id"], j) for r in found for j in range(r["start_word"], r["end_word"])} == expected
    kept = repeats.drop_repeats(docs(corpus))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sum(len((r["text"] or "").split()) for r in kept.collect()) == sum(len((t or "").split()) for _, t in corpus) - len(expected)


def test_edited_test_items_are_found(docs, spark):
    random.seed(8)
    words = [f"t{i}" for i in range(30)]
    edited = words[:10] + ["other"] + words[11:20] + words[22:]
    filler = [f"f{random.randrange(900)}" for _ in range(200)]
    rows = docs([(1, " ".join(filler + words)), (2, " ".join(filler[:50] + edited + filler)), (3, " ".join(filler)), (4, None), (5, ""), (6, " ".join(words[:6] + filler))])
    items = spark.createDataFrame([(7, " ".join(words)), (7, " ".join(words)), (8, None), (9, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_leaks(rows, items).collect()}
    assert set(found) == {1, 2} and found[1]["score"] == 1 and found[1]["start_word"] == 200 and found[1]["end_word"] == 230
    assert {r["doc_id"] for r in decontamination.drop_contaminated(rows, items).collect()} == {3, 4, 5, 6}
    assert decontamination.find_leaks(rows, items.limit(0)).count() == 0


def test_operators_take_empty_tables(docs):
    none = docs([])
    assert similar.similar_documents(none).count() == repeats.find_repeats(none).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, folder)
        assert new.columns == docs.columns
        docs = corpus_pipeline.stored(new, "test")
    assert 700 < docs.count() < 950
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def test_one_changed_word_ends_a_repeat_even_if_codes_collide(docs):
    hashes, _ = word_hashes(*buffers(pa.array([" ".join(f"v{i}" for i in range(3000))])))
    codes = (hashes >> np.uint64(48)).tolist()
    first = next(i for i, c in enumerate(codes) if codes.index(c) != i)
    pair = f"v{first}", f"v{codes.index(codes[first])}"
    words = [f"w{i}" for i in range(60)]
    rows = docs([(k, " ".join(words[:15] + [word] + words[15:])) for k, word in enumerate(pair)])
    assert repeats.find_repeats(rows).count() == 0


def test_short_items_are_listed_and_not_looked_for(docs, spark):
    items = spark.createDataFrame([(1, "what is the capital of france"), (2, "yes"), (3, " "), (4, None), (5, "one two three four five six seven eight")], "item_id long, text string")
    rows = docs([(1, "they asked what is the problem here today yes"), (2, "so one two three four five six seven eight nine"), (3, "one two three four five six seven")])
    assert [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(rows, items).collect()] == [(2, 5)]
    assert {r["item_id"] for r in decontamination.too_short(items).collect()} == {1, 2}
