"""Operators that look at each document by itself, against plain Python or the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest

from vigilo.llm import fingerprints, language, main_text, packing, shards, token_counts, toxicity

# Invented odd texts: null, empty, white space only, special strings, repeated rows.
ODD = [None, "", " ", "a", "  two  spaces ", "tab\tand\nline\n\n\nbreaks \n x", "<s> ▁ </s>", "<|endoftext|> x", "中文 é\u00a0ß", "the same", "the same", "x" * 5000]


def test_token_counts_equal_the_library(docs, tokenizers_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs(enumerate(ODD)), path).collect()}
    assert {k: r["n_tokens"] for k, r in rows.items()} == {k: len(model.encode(t or "")) for k, t in enumerate(ODD)}
    assert {k: r["n_bytes"] for k, r in rows.items()} == {k: len((t or "").encode()) for k, t in enumerate(ODD)}


def test_packing_is_an_exact_round_trip(docs, tokenizers_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts = ODD + ["word " * n for n in range(1, 900, 37)]
    pieces = packing.pack_documents(docs(enumerate(texts)), path, capacity=64).toPandas()
    for k, text in enumerate(texts):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own, at = pieces[pieces.doc_id == k].sort_values("start"), 0
        for p in own.itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 64


def test_differencing_gives_nearly_equal_windows():
    sizes = np.random.default_rng(3).integers(1, 500, 600)
    loads = np.bincount(packing.pack(sizes, 2000), sizes)
    assert loads.max() <= 2000 and loads.min() > 1850


def test_languages_of_unseen_texts(docs, spark):
    words = {"aa": ["lorem", "dolor", "amet"], "bb": ["zug", "schwer", "über"]}
    random.seed(1)
    rows = [(i, " ".join(random.choices(words[x], k=9)), x) for i, x in enumerate(["aa", "bb"] * 20)]
    profiles = language.learn_profiles(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r for r in language.identify(docs([(1, "Dolor LOREM"), (2, "schwer zug"), (3, None), (4, "12 !"), (5, "")]), profiles).collect()}
    assert [found[k]["lang_pred"] for k in (1, 2, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify(docs([(1, "x")]), {}).first()["lang_pred"] == "und"


def test_toxic_words_are_learnt(docs, spark):
    # Made-up words; "zork" marks the texts that the labels call toxic.
    random.seed(2)
    text = lambda bad: " ".join(random.choices(["la", "mi", "so", "re"], k=30) + ["zork"] * bad)
    rows = docs([(i, text(i % 4 == 0)) for i in range(200)] + [(500, None), (501, "")])
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i in range(160)), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn(rows, labels)
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score(rows, model).collect()}
    assert all(found[i] == (i % 4 == 0) for i in range(200)) and found[500] == found[501] == 0
    assert toxicity.keep_ordinary(rows, model).count() == 152 and toxicity.keep_ordinary(rows, model).columns == rows.columns
    nothing = toxicity.learn(rows, labels.where("toxic = 0"))
    assert toxicity.score(rows, nothing).agg({"predicted": "max"}).first()[0] == 0


def test_a_toxic_word_of_few_texts_changes_a_score(docs, spark):
    # Made-up words; "blorp" stands in three of the texts that the labels call toxic, "zork" in all others.
    random.seed(4)
    text = lambda *bad: " ".join([*random.choices(["la", "mi", "so", "re"], k=30), *bad])
    rows = docs([(i, text(*([["zork"], ["blorp"]][i < 30] if i % 10 == 0 else []))) for i in range(600)] + [(900, text("blorp")), (901, text("other"))])
    model = toxicity.learn(rows, spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(600)], "doc_id long, toxic int"))
    found = {r["doc_id"]: r["score"] for r in toxicity.score(rows, model).collect()}
    assert found[900] > found[901] and len(model.words) == 2


def test_main_text_of_odd_pages(spark):
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy now.</div><article><h1>Name</h1><p>One &amp;\n  two<br>three'
            '<p><b>Four. Five, six and seven.</article><div class="comments"><p>First!</p></div><footer>&copy; us</footer>')
    pages = spark.createDataFrame([(1, "u", page, 0), (2, "u", None, 0), (3, None, "", 0), (4, "u", "<p", 0)], "page_id long, url string, html string, text int")
    found = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    assert found[1]["text"] == "Name\n\nOne & two three\n\nFour. Five, six and seven." and found[1]["n_chars"] == len(found[1]["text"])
    assert found[2]["text"] == found[3]["text"] == ""


@pytest.mark.parametrize("before", [
    "<html><head><title>T</title><meta charset=utf-8><script>x</script>", "<html><head><title>T</head>", "<div><button>Menu</div>", "<button>Menu", "<div><button>Menu</div><button>Share</button>",
    "<select><option>One<option>Two", "<object data=x>", "<svg><g><path d=x /></g>", "<noscript>", "<button><div>Menu</div></button>", "<object><p>Old</p><object><p>x</p></object></object>"])
def test_text_behind_silent_elements_stays(before):
    page = main_text.parse(before + "<article><p>One two three.</p></article><button>Share</button>")
    assert [text for _, text in page.blocks] == ["One two three."]


def test_marginals_are_exact():
    model, page = main_text.MainTextModel(), main_text.parse("<div>a, b.<p>Text</p><ul><li>x</li></ul></div>")
    weights = {}
    own = [[0.0, -20.0 if i == 0 else sum(model.odds.get(f, 0) for f in main_text._features(n))] for i, n in enumerate(page.nodes)]
    for code in range(2 ** len(page.nodes)):
        state = [code >> i & 1 for i in range(len(page.nodes))]
        weights[code] = np.exp(sum(own[i][s] + (model.tie[state[page.nodes[i].parent]][s] if i else 0) for i, s in enumerate(state)))
    for i, p in enumerate(model.marginals(page)):
        assert p == pytest.approx(sum(w for c, w in weights.items() if c >> i & 1) / sum(weights.values()))


def test_new_shards_take_rows_only_for_themselves(docs):
    rows = docs([*((i, "t") for i in range(3000)), (None, "a"), (None, "b"), (5, "t")])
    old = shards.assign_shards(rows, "doc_id", [1, 1, 2]).toPandas()
    new = shards.assign_shards(rows, "doc_id", [1, 1, 2, 1]).toPandas().drop_duplicates("doc_id").set_index("doc_id").shard
    assert len(old) == 3003 and abs((old.shard == 2).mean() - 0.5) < 0.05
    moved = [(r.shard, new[r.doc_id]) for r in old.dropna().itertuples() if r.shard != new[r.doc_id]]
    assert moved and {b for _, b in moved} == {3}
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in old.groupby("shard"))


def test_fingerprints_estimate_jaccard(docs):
    words = [f"w{i}" for i in range(400)]
    rows = docs([(1, " ".join(words)), (2, " ".join(words[:360] + ["new"] * 5)), (3, " ".join(reversed(words))), (4, None), (5, ""), (6, " ".join(words))])
    prints = fingerprints.fingerprint(rows.select("doc_id", "text"), {"text": "print"})
    pairs = prints.join(prints.selectExpr("doc_id as other", "print as theirs")).select("doc_id", "other", fingerprints.likeness(prints["print"], "theirs").alias("p"))
    found = {(r[0], r[1]): r[2] for r in pairs.collect()}
    assert abs(found[1, 2] - 356 / 401) < 0.12 and found[1, 3] < 0.05 and found[1, 6] == 1 and found[1, 4] == 0
    links = {(r["doc_id"], r["first"]) for r in fingerprints.near_duplicates(rows).collect()}
    assert links == {(2, 1), (6, 1)}


def test_near_duplicates_match_brute_force(docs):
    """Invented texts: many lack a different part of one text each, so none is similar enough to it, but its near copy is."""
    random.seed(3)
    word = lambda n: [f"w{random.randrange(10**6)}" for _ in range(n)]
    text, rows = word(400), []
    for k in range(80):
        at = random.randrange(335)
        rows.append((k, " ".join(text[:at] + word(65) + text[at + 65:])))
    rows += [(80, " ".join(text)), (81, " ".join(text[:-5] + word(5)))]
    grams = {k: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for k, t in rows}
    like = lambda a, b: len(grams[a] & grams[b]) / len(grams[a] | grams[b])
    expected = {b for b in grams for a in grams if a < b and like(a, b) >= 0.8}
    found = fingerprints.near_duplicates(docs(rows)).collect()
    assert {r["doc_id"] for r in found} == expected == {81}
    assert all(r["first"] < r["doc_id"] and abs(r["similarity"] - like(r["first"], r["doc_id"])) < 1e-9 for r in found)


def test_forms_footers_and_stray_quotes_leave_the_article_whole():
    said = "The council voted on Monday to keep the old library open, and three members spoke against the plan at length."
    inner = f'<h1>Name</h1><p class="a" b">{said}</p><form action="/s"><label>Your mail</label></form><p title="x > y">{said}</p><footer><p>Filed under council</p></footer>'
    model = main_text.MainTextModel()
    whole = f"Name\n\n{said}\n\n{said}"
    assert model.extract(f"<body><article>{inner}</article></body>") == whole
    assert model.extract(f'<body><form id="page"><article>{inner.replace("form", "div", 1).replace("/form", "/div")}</article></form></body>').startswith(f"Name\n\n{said}")
    assert model.extract("<p " + "a='b\" " * 20_000) == ""  # an unfinished tag costs no time
