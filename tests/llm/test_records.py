"""Embeddings, token store, archives, URL rules and personal data on small made-up rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from demandlake.llm import embedding_dedup, mixing, pii, scratch, token_store, url_filter, warc, word_ids
from demandlake.llm.scratch import new_folder, written, written_order


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 16))
    x[200:] = x[rng.integers(0, 40, 100)] + 0.1 * rng.standard_normal((100, 16))
    x[250:260] = x[0]
    odd = [(400, None), (401, [0.0] * 16), (402, [None] + [1.0] * 15), (403, [float("nan")] * 16), (404, [1.0]), (405, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    got = {r.id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1)[:, None]
    near = u @ u.T >= 0.9
    label = np.arange(300)
    for _ in range(20):
        label = np.array([label[near[i]].min() for i in range(300)])
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= near.sum(axis=1) - 1).all() and found.sum() >= 0.99 * (near.sum() - 300)
    assert np.mean([got[i].component_id == label[i] for i in range(300)]) > 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


def test_vectors_are_compared_at_every_length(spark):
    rng = np.random.default_rng(2)
    long, short = rng.standard_normal((40, 16)), rng.standard_normal((3, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(long)] + [(100 + i, v.tolist()) for i, v in enumerate([*short, 2 * short[1], short[2]])] + [(200, [3.0]), (201, [5.0]), (202, [-1.0])]
    got = {r.id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    linked = {101: (1, 101), 103: (1, 101), 102: (1, 102), 104: (1, 102), 200: (1, 200), 201: (1, 200)}
    assert {i: got[i] for i in got if got[i][0]} == linked and len(got) == 48


def test_vectors_are_stored_once_however_many_cells_they_search(spark, tmp_path, monkeypatch):
    """Random vectors search most cells, yet the tables in between take little more room than the vectors."""
    monkeypatch.setattr(scratch, "checkpoint_dir", lambda _: str(tmp_path))
    x = np.random.default_rng(3).standard_normal((4_000, 32))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicate_vectors(rows).where("kept").count() == 4_000
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 2 * x.nbytes


TEXTS = [(3, "Hello, World! It's <|endoftext|> fine."), (1, None), (2, ""), (7, "ÉLAN é́ naïve x 12.5% a—b \x1c c don't"), (7, "again"), (None, "no key"), (9, "word " * 20_000)]


def test_token_store_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_folder(spark, "tokens")
    token_store.write_store(spark.createDataFrame(TEXTS, "doc_id long, text string"), folder, path)
    encode = lambda t: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1]
    got = sorted(token_store.read_store(spark, folder).collect(), key=lambda r: r.start)
    assert [r.key for r in got] == [None, 1, 2, 3, 7, 7, 9]
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()
    crc = lambda t: zlib.crc32(np.array(encode(t), dtype="<u4").tobytes())
    assert sorted(r.ids_crc32 for r in got) == sorted(crc(t) for _, t in TEXTS)
    for key in (1, 2, 3, 9):
        assert token_store.lookup(spark, folder, key).tolist() == encode(dict(TEXTS)[key])
    assert token_store.lookup(spark, folder, 7).tolist() in [encode(t) for k, t in TEXTS if k == 7]
    assert token_store.lookup(spark, folder, 5) is None


ODD_WORDS = ["don't don's' it's. it's's' l'm'' '", "é### ##é %%% x's&&& e\u0301*** 12%% \u00bd!! \u4e09,, \u0338. <\u0338 _a_ a_", "<|ENDOFTEXT|> <|endoftext|>. x<|startoftext|>Y, \u0130stanbul, \u00df.",
             ". , ab. ab, 1. 1.5, <|foo|>.", "ab\x00c \x0bd", "   ", None, "x" * 5_000 + " " + "!?" * 3_000]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="abE .,'&<|>1\t\n\u00e9\u0301\u2014\u0130", max_size=40), max_size=5))
def test_ids_equal_the_tokenizers(texts):
    encoder = word_ids.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = texts + ODD_WORDS
    got = [part.tolist() for ids, ends in encoder.encode(pa.array(texts)) for part in np.split(ids, ends)[:-1]]
    assert got == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_stay_right_when_the_word_table_grows_and_restarts(monkeypatch):
    monkeypatch.setattr(word_ids, "SLOTS", 16)
    monkeypatch.setattr(word_ids, "CACHED_WORDS", 50)
    encoder = word_ids.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for k in range(4):
        text = " ".join(f"w{i * k}, Word{i}" for i in range(200))
        ids, _ = next(encoder.encode(pa.array([text])))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_keep_the_training_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, " ".join(["word"] * (i * 7 % 40 + 1)), "abc"[i % 3]) for i in range(300)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "70")
    try:
        docs = written(mixed, "mixed")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    want = [r.doc_id for r in mixed.collect()]
    assert len(docs.inputFiles()) > 1 and want != sorted(want)
    assert [r.doc_id for r in sorted(corpus_pipeline.encode(spark, docs, "").collect(), key=lambda r: r.start)] == want
    token_store.write_store(docs, folder := new_folder(spark, "tokens"), path, order=written_order())
    assert all(len(token_store.lookup(spark, folder, i)) == i * 7 % 40 + 2 for i in (want[0], want[-1], min(want), max(want)))


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(2).choice(10**9, 5_000, replace=False).astype(np.uint64)
    assert sorted(token_store.PerfectHash.build(keys).find(keys)) == list(range(5_000))


def test_archives_round_trip(spark):
    long = "é" * 80
    rows = [(5, "http://a/b c\r\nX: y", long), (2, None, long), (3, "http://a", "short"), (4, "http://b", "short"), (6, "u", None), (7, "u", "\r\n\r\n" + long), (8, "u", long)]
    folder = new_folder(spark, "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 5: ("revisit", 2), 8: ("revisit", 2), 3: ("response", None), 4: ("response", None), 6: ("response", None), 7: ("response", None)}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert got[i].record_type == "revisit" or bytes(got[i].payload) == data


def test_url_rules_and_trees(spark):
    assert url_filter.split_url("https://A.Org/x/Y?q=/#f") == ("a.org", "/x/Y")
    assert url_filter.split_url("http://É.com#a") == ("É.com", "") and url_filter.split_url("a/b") == url_filter.split_url(None) == ("", "")
    rules = [("allow", "org/"), ("block", "x.org/en/1")]
    urls = [(1, "http://a.x.org/en/12"), (2, "http://x.org/e"), (3, "http://x.org"), (4, "http://borg/"), (5, None)]
    df = spark.createDataFrame(urls, "page_id long, url string")
    got = {r.id: (r.rule, r.verdict) for r in url_filter.judge(df, rules).collect()}
    assert got == {1: ("x.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, None), 4: (None, None), 5: (None, None)}
    labelled = spark.createDataFrame([(i, f"http://{'buy-now-' * (i % 2)}site{i}.com/a", i % 2 == 1) for i in range(600)], "page_id long, url string, blocked boolean")
    judged = url_filter.judge(labelled.where("page_id >= 400"), [], url_filter.fit(labelled.where("page_id < 400"))).collect()
    assert np.mean([(r.verdict == "block") == (r.id % 2 == 1) for r in judged]) > 0.95


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


@settings(max_examples=2_000, deadline=None)
@given(st.text("a1@. +-(25é", max_size=40))
def test_patterns_match_plain_expressions(text):
    digits = lambda t: len(re.sub("[^0-9]", "", t))
    fits = {"email": lambda t: True, "ip": lambda t: all(int(p) <= 255 for p in t.split(".")),
            "card": lambda t: 16 <= digits(t) <= 19 and pii.luhn(re.sub("[^0-9]", "", t)), "phone": lambda t: 8 <= digits(t) <= 15}
    assert pii.pattern_spans(text) == [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if fits[k](m[0])]


def test_tagger_finds_held_out_spellings():
    """Made-up card numbers and addresses; the held-out ones are written as no pattern knows them."""
    rng = np.random.default_rng(3)
    filler = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))

    def card():
        d = "4" + "".join(map(str, rng.integers(0, 10, 14)))
        return next(d + str(c) for c in range(10) if pii.luhn(d + str(c)))

    def passage(i):
        left, value = filler(4) + " ", card() if i % 2 else f"{filler(1)}@mail{i % 9}.example.com"
        return left + value + " " + filler(4), [(("email", "card")[i % 2], len(left), len(left) + len(value))]

    tagger = pii.fit([passage(i) for i in range(300)] + [(filler(14), []) for _ in range(60)])
    dotted = [".".join(re.findall("....", card())) for _ in range(40)]
    found = pii.find_spans([f"{filler(3)} {c} {filler(3)}" for c in dotted], tagger)
    assert np.mean([m == [("card", 18, 37)] for _, m in found]) > 0.8
    clean = pii.find_spans([filler(40), "", "x" * 50_000], tagger)
    assert clean == [([], [])] * 3 and pii.fit([]) is None


def test_long_urls_and_rare_suffixes_count_in_full(spark):
    tail = "a" * 3_000
    rows = [(f"http://site{i}.net/{tail}{'7' * 2_000 if i % 2 else 'b' * 2_000}", i % 2 == 1) for i in range(400)]
    model = url_filter.fit(spark.createDataFrame(rows, "url string, blocked boolean"))
    assert len(model.suffix_rate) == 401
    unseen = [(u, *url_filter.split_url(u)) for u in (f"http://other.org/{tail}{c * 2_000}" for c in "7b")]
    blocked = model.blocked(unseen)
    assert blocked[0] > 0.9 and blocked[1] < 0.1
    assert url_filter.fit(spark.createDataFrame([], "url string, blocked boolean")).blocked(unseen).tolist() == [0.5, 0.5]
