"""Corpus operators against brute force, exact round trips or held-out quality, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rarewatch.llm import language_model, mixing, packing, page_text, quotations, secrets, token_files, tokens, vector_search

SCHEMA = "doc_id long, text string, source string, copy_of int"


def made_up_docs(spark, n: int = 120):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioubcdst", k=rng.randrange(2, 8))) for _ in range(300)]
    texts = [None, "", "  \n\n  b  c\td ", "\x1c odd\x1fwhite  ", "é ü \U0001f600 <|endoftext|> don't", "x " * 4000]
    texts += [" ".join(rng.choices(words, k=rng.randrange(5, 300))) for _ in range(n)]
    rows = [(i, t, "big" if i % 3 else f"s{i % 7}", 0) for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, "no id", None, 0)], spark.createDataFrame([*rows, rows[9], (None, "no id", None, 0)], SCHEMA)


def plain_ids(name: str, text: str | None, end: int) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_id_code_round_trip():
    for ids in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7]):
        x = np.array(ids, np.uint32)
        assert tokens.unpack_ids(*tokens.pack_ids(x), len(x)).tolist() == ids


def test_distinct_ids_of_each_text():
    for texts in ([[5, 2, 5], [0], [], [2, 2]], [[2**32 - 1, 7, 7], [7]], [[0, 0], [0]], [[]]):
        flat = np.array([i for x in texts for i in x], np.uint32)
        ids, uses, distinct = tokens.distinct_ids(flat, np.array([len(x) for x in texts]))
        assert ids.tolist() == [i for x in texts for i in sorted(set(x))] and distinct.tolist() == [len(set(x)) for x in texts]
        assert uses.tolist() == [x.count(i) for x in texts for i in sorted(set(x))]


def test_words_are_encoded_once_whatever_sign_follows():
    path = tokens.vocabulary_path("byte_bpe_50k.json")
    texts = pa.array(["x the, the. the! the", None, "", "it's\u00a0  a\u3000 b\u0301 \u201cc\u201d d\x1c e"], pa.string())
    tokens._opened.cache_clear()
    tokens.encode_texts(texts[:1], path, 1)
    assert set(tokens._opened(path)[1]) == {"x", " the", ",", ".", "!"}
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ids, sizes = tokens.encode_texts(texts, tokens.vocabulary_path(name), 1)
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [plain_ids(name, t, 1) for t in texts.to_pylist()]


def test_latin_words_go_straight_to_the_model(monkeypatch):
    class Watched:
        """A tokenizer that lists the pieces which it has to search for words."""

        def __init__(self, tokenizer):
            self.tokenizer, self.model, self.searched = tokenizer, tokenizer.model, []

        def encode_batch_fast(self, pieces, **settings):
            self.searched += pieces
            return self.tokenizer.encode_batch_fast(pieces, **settings)

    letters = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
    texts = pa.array([f"The caf\u00e9 \u00c9t\u00e9 {letters} x{letters}\nand, \u0107a 12"], pa.string())
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer, _, _, seen = tokens._opened(tokens.vocabulary_path(name))
        watched = Watched(tokenizer)
        monkeypatch.setattr(tokens, "_opened", lambda path, opened=(watched, {}, [0], seen): opened)
        ids, _ = tokens.encode_texts(texts, name, 1)
        monkeypatch.undo()
        assert ids.tolist() == plain_ids(name, texts[0].as_py(), 1)
        assert sorted(watched.searched) == ["\nand", " 12", " \u0107a", ","]


def test_documents_are_placed_many_at_a_time():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 40, n).astype(np.uint32) for n in (1, 2, 3, 50, 1, 200, 7)]
    documents = np.bincount(np.concatenate([np.unique(x) for x in docs]), minlength=40)
    weight, mean = np.log1p(7 / (documents + 0.5)).astype(np.float32), float(np.mean([len(x) for x in docs]))
    got = packing.places(np.concatenate(docs), np.array([len(x) for x in docs]), weight, documents, 3, mean).to_pylist()
    for place, doc in zip(got, docs, strict=True):
        found, uses = np.unique(doc, return_counts=True)
        score = dict(zip(found.tolist(), packing.token_scores(weight[found], uses, len(doc), mean) * (documents[found] > 1)))
        first = max(score, key=lambda t: (score[t] * (documents[t] >= 3), -t))
        rest = sorted(score.keys() - {first}, key=lambda t: (-score[t], t))
        assert np.frombuffer(place, ">u4").tolist() == [first, *rest][:3]


def test_token_files_hold_plain_ids_in_order(spark, tmp_path):
    rows, docs = made_up_docs(spark)
    token_files.write_token_files(docs, str(tmp_path / "t"), tokens.vocabulary_path("word_bpe_49k.json"), 2)
    got = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda x: -1 if x is None else x)
    texts, start = {r[0]: r[1] for r in rows}, 0
    for r in got:
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == plain_ids("word_bpe_49k.json", texts[r.doc_id], 2)
        start += r.n_tokens


def test_packed_pieces_cover_every_id_once(spark):
    rows, docs = made_up_docs(spark)
    got = packing.pack_documents(docs, tokens.vocabulary_path("byte_bpe_50k.json"), 1, sequence_tokens=256).collect()
    want = sorted(zlib.crc32(np.array(plain_ids("byte_bpe_50k.json", r[1], 1), "<u4").tobytes()) for r in rows if r[0] != 9)
    whole: dict = {}
    for r in sorted((r for r in got if r.doc_id != 9), key=lambda r: r.start):
        assert r.start == len(whole.get(r.doc_id, b"")) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    assert sorted(map(zlib.crc32, whole.values())) == want
    sequences: dict = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert sorted(sequences.values())[1:] == [256] * (len(sequences) - 1)


def test_similar_documents_meet_in_a_corpus_of_many_shards(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_TOKENS", 4000)
    rng = random.Random(4)
    common, own = ["".join(rng.choices("aeioubcdst", k=5)) for _ in range(200)], [["".join(rng.choices("klmnprvwxz", k=7)) for _ in range(8)] for _ in range(40)]
    rows = [(i, " ".join(rng.choices(common, k=20) + rng.choices(own[i % 40], k=20))) for i in range(800)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), tokens.vocabulary_path("byte_bpe_50k.json"), 1, sequence_tokens=512).collect()
    assert sum(r.length for r in got) == sum(r.doc_tokens for r in got if r.start == 0) and len({r.doc_id for r in got}) == 800
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append(r.doc_id % 40)
    pairs = [a == b for x in sequences.values() for i, a in enumerate(x) for b in x[:i]]
    assert len({r.sequence_id >> 32 for r in got}) > 5 and sum(pairs) > 0.5 * len(pairs)


def test_mixture_reaches_target_weights(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 10 = 0, 'small', IF(id % 10 = 1, NULL, 'big')) AS source", "1 AS rate")
    target = spark.createDataFrame([("small", 1.0), ("big", 1.0)], "source string, weight double")
    got = {r.source: r.n for r in mixing.mix_sources(docs, target).groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert set(got) == {"small", "big"} and all(abs(n - 10000) < 500 for n in got.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixture_leaves_columns_of_any_name_alone(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "'t' AS text", "'s' AS source", "'mine' AS copy", "id AS _copies", "-id AS _place", "'x' AS `a.b`")
    got = mixing.mix_sources(docs)
    assert got.columns == [*docs.columns, "copy_number"]
    rows = got.collect()
    assert rows and all(r["copy"] == "mine" and r["_copies"] == r.doc_id == -r["_place"] and r.copy_number >= 1 for r in rows)


def test_search_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    data = [(i, rng.normal(0, 1, 20).round(1).tolist()) for i in range(300)]
    data += [(900, None), (901, [1.0, float("nan")] * 10), (902, [None] * 20), (903, data[0][1]), (None, data[1][1])]
    rows = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = vector_search.top_k_neighbours(rows, rows.where("vec_id % 50 = 0")).collect()
    v = {i: np.floor(256 * np.array(x)) for i, x in data if i is not None and (i < 900 or i == 903)}
    want = {(q, k + 1, i, int(s)) for q in range(0, 300, 50) for k, (s, i) in enumerate(sorted(((-(v[q] @ v[i]), i) for i in v if i != q))[:5]) for s in [-s]}
    assert {tuple(r) for r in got} == want
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 4)
    assert {tuple(r) for r in vector_search.top_k_neighbours(rows, rows.where("vec_id % 50 = 0")).collect()} == want
    assert vector_search.top_k_neighbours(rows, rows.limit(0)).count() == 0


def test_secrets_by_rule_and_network(spark):
    # All credentials here are invented.
    rng = random.Random(4)
    secret = lambda: "".join(rng.choices("ABCDEFGHJKabcdefghjk0123456789", k=32))
    word = lambda: "".join(rng.choices("aeiouhrstnw", k=rng.randrange(2, 8)))
    around = lambda x: f"{word()} {word()} {x} {word()} {word()}"
    texts = ['Password = "hunter22" and é token: abc', "key AKIA" + "Q7" * 10, "sum " + "0a" * 12, None, ""]
    texts += [around(f"api_key={secret()}") for _ in range(600)] + [around(f"page-number-{i}-of-the-long-report") for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    network = secrets.train_network(secrets.labelled_findings(docs, 10_000))
    got = {r.doc_id: r for r in secrets.find_secrets(docs, network).collect()}
    assert [got[i].rule_spans for i in range(5)] == ["assign:0:20", "access:4:28", "hex:4:28", "", ""]
    new = spark.createDataFrame([(i, around(secret())) for i in range(100)] + [(100 + i, around(f"page-number-{i + 700}-of-the-long-report")) for i in range(100)], docs.schema)
    found = {r.doc_id for r in secrets.find_secrets(new, network).where("n_learned > 0").collect()}
    assert len([i for i in found if i < 100]) >= 80 and len([i for i in found if i >= 100]) <= 10
    assert secrets.redact_secrets(docs, network).where("doc_id = 0").first().text == "[secret]\" and é token: abc"


def test_model_beats_word_counts_on_held_out_text(spark):
    rng = random.Random(3)
    follow = {w: rng.sample(range(60), 3) for w in range(60)}
    def text() -> str:
        w, out = rng.randrange(60), []
        for _ in range(200):
            out.append(f"w{w}")
            w = rng.choice(follow[w])
        return " ".join(out)
    docs = spark.createDataFrame([(i, text()) for i in range(200)] + [(500, None), (501, "never seen")], "doc_id long, text string")
    got = language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    assert len(got) == 202 and {r.n_tokens for r in got if r.doc_id > 400} == {1, 3}
    held = [r for r in got if r.held_out and r.doc_id < 400]
    # Three equally likely successors leave log10(3) a word; the model closes over half of the way from the word counts.
    least = -sum(r.n_tokens for r in held) * np.log10(3)
    assert sum(r.score for r in held) - least > 0.5 * (sum(r.base_score for r in held) - least)


def test_frequent_words_stay_within_their_limit(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), 1000 // (i + 1)) for i in range(500)], "word binary, n long")
    got = [r.n for r in language_model.frequent_words(counts, 100)]
    assert 80 < len(got) <= 100 and got == [1000 // (i + 1) for i in range(len(got))]
    assert len(language_model.frequent_words(counts, 500)) == 500 and language_model.frequent_words(counts.limit(0)) == []


def test_main_text_of_unmarked_pages(spark):
    story = "<p>A first paragraph with text, and more of it. It goes on &amp; on for a while, as text does.<p>Second part, also long, with\n several words in it."
    page = '<html><body><nav><ul><li><a href="/x">Home</a><li><a href="/y">News</a></ul></nav>{}<footer>&copy; us</footer></body></html>'
    comment = '<div class="comments"><p>I do not agree with this, said a reader of the page, at some length.</p></div>'
    rows = [(i, page.format(f"<article><h1>Title {i}</h1>{story * (1 + i % 4)}</article>")) for i in range(60)]
    rows += [(100, page.format(f"<div id=c>{story}</div>{comment}")), (101, None), (102, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.page_texts(pages, page_text.train_page_model(pages)).collect()}
    first, second = "A first paragraph with text, and more of it. It goes on & on for a while, as text does.", "Second part, also long, with several words in it."
    assert got[0] == f"Title 0\n\n{first}\n\n{second}" and got[100] == f"{first}\n\n{second}" and got[101] == got[102] == ""


def test_threads_follow_quotes(spark):
    rows = [(1, 0, "user", "How are you?\n\nSecond part."), (1, 1, "user", "Other thread."), (1, 2, "assistant", "> how ARE\n> you?\nFine."), (1, 3, "user", ">> How are you?\n> Fine.\nGood."), (1, 4, None, None), (None, 5, "user", "x")]
    got = {r.turn: (r.thread, r.depth, r.parent, r.text) for r in quotations.reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {0: (0, 0, None, "How are you?\n\nSecond part."), 1: (1, 0, None, "Other thread."), 2: (0, 1, 0, "Fine."), 3: (0, 2, 2, "Good."), 4: (4, 0, None, ""), 5: (5, 0, None, "x")}


def test_every_distinct_message_stays_in_its_thread(spark):
    # Made-up chat turns: two messages share a position, and three lack a position or conversation.
    rows = [(1, 0, "user", "First."), (1, 0, "user", "Second."), (1, 0, "user", "Second."), (1, 1, "assistant", "> First.\nA."), (1, 1, "assistant", "> Second.\nB."), (1, None, "user", "> First.\nC."), (1, None, "user", "D."), (None, 3, "user", "E.")]
    got = quotations.reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    by_id, by_text = {r.message_id: r.text for r in got}, {r.text: r for r in got}
    assert len(got) == len(by_id) == 7
    assert {t: (by_id.get(r.parent_id), by_id[r.thread_id]) for t, r in by_text.items()} == {
        "First.": (None, "First."), "Second.": (None, "Second."), "A.": ("First.", "First."), "B.": ("Second.", "Second."), "C.": (None, "C."), "D.": (None, "D."), "E.": (None, "E.")}


def test_deeper_quotes_find_the_thread(spark):
    # Made-up chat turns: the last two quote the first one at level 2, one of them with a direct quote as well.
    rows = [(1, 0, "user", "A long first message."), (1, 1, "user", "Other."), (1, 2, "user", ">> A long first message.\nYes."), (1, 3, "user", ">> A long first message.\n> Other.\nNo.")]
    got = {r.turn: (r.thread, r.parent) for r in quotations.reply_threads(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {0: (0, None), 1: (1, None), 2: (0, 0), 3: (1, 1)}


def test_threshold_is_set_on_unseen_secrets():
    class Watched(secrets.SecretNetwork):
        read, held = set(), set()

        def _forward(self, rows):
            self.read |= {x[x >= 128].tobytes() for x in rows}
            return super()._forward(rows)

        def score(self, rows):
            self.held = {x[x >= 128].tobytes() for x in rows} & self.read or self.held
            self.scored = len(rows)
            return super().score(rows)

    # Invented credentials, each in two places.
    rng = random.Random(6)
    runs = [("".join(rng.choices("ABCdef0123456789", k=20)), True) for _ in range(60)] + [(f"page-number-{i}-of-it", False) for i in range(60)]
    rows = [(secrets.symbols(f"{a} {x} end", len(a) + 1, len(a) + 1 + len(x)), y) for a in ("one", "other") for x, y in runs]
    network = Watched()
    network.fit([x for x, _ in rows], np.array([y for _, y in rows]), 0.95, epochs=1)
    assert network.scored > 0 and not network.held and np.isfinite(network.threshold)


def test_short_secrets_with_a_name_or_in_a_url(spark):
    # All credentials here are invented.
    rng = random.Random(8)
    short = lambda: "".join(rng.choices("ABCDEFGHJKabcdefghjk0123456789", k=10))
    words = lambda n: " ".join("".join(rng.choices("aeiouhrstnw", k=rng.randrange(6, 10))) for _ in range(n))
    docs = spark.createDataFrame([(i, f"{words(4)} token={short()} {words(9)}") for i in range(800)], "doc_id long, text string")
    network = secrets.train_network(secrets.labelled_findings(docs, 10_000))
    new = [(i, f"{words(3)} {('pwd: {}', 'ftp://me:{}@host/x')[i % 2].format(short())} {words(3)}") for i in range(100)]
    new += [(100 + i, f"{words(3)} pwd: {words(1)} {words(3)}") for i in range(100)]
    found = {r.doc_id for r in secrets.find_secrets(spark.createDataFrame(new, docs.schema), network).where("n_learned > 0").collect()}
    assert len([i for i in found if i < 100]) >= 80 and len([i for i in found if i >= 100]) <= 20


def test_unclosed_tags_and_quotes_leave_no_markup():
    read = lambda html: (lambda p: p.text(np.ones(len(p.tags), bool)))(page_text.Page(html))
    # Deliberately broken pages, made up for the test.
    assert read('<p>One <a title="two>three</a> four</p><p>five') == "One three four\n\nfive"
    assert read('<p>One <a title="a > b" href=x>two</a></p>') == "One two"
    assert read("<p>One</p><script src='x>var a;</script><p>two</p>") == "One\n\ntwo"
    assert read("<p>3 < 4 and more</p>") == "3 < 4 and more"
    for piece in ("<a ", "<!x", "<script ", "<a '", '<a "\'>', "<" + "a"):
        start = time.process_time()
        page_text.Page("<p>text</p>" + piece * 100_000)
        assert time.process_time() - start < 8, piece


def test_end_tag_finds_its_start_at_any_depth():
    page = page_text.Page("<nav>" + "<div>" * 300 + "menu</nav><article>story</article>")
    article = page.tags.index("article")
    assert page.parents[article] == 0
