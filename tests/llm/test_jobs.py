"""The corpus jobs and the pipeline on small folders of tables with odd rows."""

import random
import zlib

import pytest

import corpus_pipeline
from vigilo.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def write(spark, tmp_path_factory):
    def make(rows):
        folder = str(tmp_path_factory.mktemp("corpus"))
        tables = {"documents": (rows, DOCUMENTS), "labels": ([(r[0], 1, int("zork" in (r[1] or ""))) for r in rows], "doc_id long, quality int, toxic int"),
                  "benchmark": ([(1, " ".join(f"q{i}" for i in range(20))), (2, None)], "item_id long, text string")}
        for name, (values, schema) in tables.items():
            spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return make


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: "zork" marks toxic ones; null, empty and very long texts, a null language, two equal texts, a benchmark item."""
    random.seed(11)
    text = lambda n: " ".join(f"w{random.randrange(400)}" for _ in range(n))
    texts = [text(40) + (" zork zork" if i % 4 == 0 else "") for i in range(120)]
    texts += [None, "", " ", text(9000), texts[1], "so " + " ".join(f"q{i}" for i in range(20))]
    return [(i, t, None if i % 9 == 0 else "aa", "s", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(write, corpus):
    return write(corpus)


def test_models_hold_a_fifth_of_the_documents_out(spark, folder, corpus):
    expected = {k: zlib.crc32(str(k).encode()) % 5 == 0 for k, *_ in corpus}
    scores = jobs.toxicity_scores(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in scores} == expected and all(0 <= r["score"] <= 1 for r in scores)
    assert {r["doc_id"] for r in scores if r["predicted"]} == {k for k, t, *_ in corpus if "zork" in (t or "")}
    languages = jobs.document_languages(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in languages} == expected
    assert {r["doc_id"] for r in languages if r["lang_pred"] == "und"} == {k for k, t, *_ in corpus if not (t or "").strip()}


def test_documents_over_the_training_context_are_marked(spark, folder, corpus):
    rows = jobs.document_tokens(spark, folder).collect()
    assert len(rows) == len(corpus) and {r["doc_id"] for r in rows if r["over_limit"]} == {k for k, t, *_ in corpus if len(t or "") > 20_000}


def test_shards_by_key_grow_by_one(spark, folder, corpus):
    rows = {r["doc_id"]: r for r in jobs.document_shards(spark, folder).collect()}
    assert {k: (r["size"], r["text_crc32"]) for k, r in rows.items()} == {k: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t, *_ in corpus}
    assert all(r["law"] == "key" and r["grown_shard"] in (r["shard"], jobs.SHARDS) for r in rows.values())
    for shard in range(jobs.SHARDS):
        slots = sorted(r["slot"] for r in rows.values() if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_pipeline_packs_all_clean_documents(spark, folder, corpus):
    last = len(corpus) - 1
    gone = {k for k, t, *_ in corpus if "zork" in (t or "")} | {last - 1, last}  # toxic ones, the second of two equal texts, the benchmark item
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in packed} == {k for k, *_ in corpus} - gone
    assert {r["doc_id"]: r["doc_tokens"] for r in packed}[120] == 1


def test_jobs_take_empty_tables(spark, write):
    none = write([])
    for job in (jobs.toxicity_scores, jobs.document_tokens, jobs.document_languages, jobs.document_shards, jobs.packed_sequences, jobs.repeated_passages,
                jobs.similar_groups, jobs.benchmark_leaks, jobs.phrase_collocations, corpus_pipeline.run):
        assert job(spark, none).count() == 0
