"""The corpus operators against brute force, round trips and held-out rows.

All texts, turns, pages and keys below are made up for the tests.
"""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from storelens.llm import (chat, exact_dedup, html_text, language_id, phrase_index, piece_encoding,
                           secret_scan, sharding, simhash, substring_dedup)
from storelens.llm.common import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, shard string"
WORDS = [f"w{k}" for k in range(40)]
#: NULL, empty and blank texts, a very long one, ties, copies and a NULL id; `shard` clashes with a result column.
ODD = [(1, None, None, "x"), (2, "", "en", None), (3, " \n\t", "en", None), (4, "Same text here", "en", None),
       (5, "same  text\nhere", None, None), (6, "Same text here ", "de", None), (None, "Same text here", "en", None),
       (7, "long " * 50_000, "en", None), (8, "12 34 !?", "en", None), (9, "12 ² ½ %", "en", None)]


def corpus(rows=60, seed=3):
    """Texts cut from few passages, so that many windows, phrases and fingerprints repeat."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choices(WORDS, k=rng.randint(5, 90))) for _ in range(12)]
    return [(k, " ".join(rng.choices(passages, k=rng.randint(0, 4))), "en", None) for k in range(rows)]


@pytest.fixture(scope="module", params=["odd", "corpus", "empty"])
def documents(request, spark):
    rows = {"odd": ODD, "corpus": corpus(), "empty": []}[request.param]
    return spark.createDataFrame(rows, SCHEMA), rows


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(documents):
    df, rows = documents
    got = exact_dedup.find_exact_duplicates(df).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id))
    best = {hashlib.sha256(k.encode()).hexdigest(): (min(v)[2], len(v)) for k, v in groups.items()}
    for r in got:
        assert (r.keep_id, r.group_size) == best[r.text_sha256]
        assert r.kept == (r.doc_id == r.keep_id)


def test_sorted_runs_merge_over_all_rounds(spark):
    rng = random.Random(5)
    rows = [(k, rng.randint(0, 3), run, hashlib.sha256(b"%d" % text).hexdigest(), text % 7)
            for k, (run, text) in enumerate((run, rng.randint(0, 60)) for run in range(11) for _ in range(40))]
    df = spark.createDataFrame(rows, "doc_id long, n_chars long, run int, text_sha256 string, verifier long")
    groups = {}
    for doc_id, n_chars, _, digest, _ in rows:
        groups.setdefault(digest, []).append((-n_chars, doc_id))
    want = {(digest, min(v)[1], len(v)) for digest, v in groups.items()}
    for fan_in in (2, 3, 4):
        got = exact_dedup.merge_runs(df, runs=11, fan_in=fan_in, slice_entries=50).collect()
        assert len(got) == len(want) and {(r.text_sha256, r.keep_id, r.group_size) for r in got} == want


def test_shards_that_outgrow_their_tree_lose_no_link(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 400, np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, k).astype(np.uint64)) for k in (1, 2, 3, 4) * 500]
    points = np.unique(np.concatenate([centres, rng.choice(centres, 2000) ^ np.array(flips, np.uint64)]))
    parts = list(simhash.shard_parts(points, simhash.segment_masks(3)[0], 1, 64))
    assert len(parts) > 8 and max(map(len, parts)) < len(points) / 2

    def components(links):
        root = {int(p): int(p) for p in points.view(np.int64)}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in links:
            high, low = sorted((find(a), find(b)), reverse=True)
            root[high] = low
        return {p: find(p) for p in root}

    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "fp long")
    got = components(simhash.near_links(table, shard_size=8, max_sample=64).collect())
    near = np.bitwise_count(points[:, None] ^ points[None, :]) <= 4
    signed = points.view(np.int64)
    assert got == components((int(signed[i]), int(signed[j])) for i, j in zip(*np.nonzero(near)))


def test_near_duplicates(documents):
    df, rows = documents
    got = simhash.find_near_duplicates(df).collect()
    assert len(got) == len(rows)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    labels = {k: k for k in prints if k is not None}
    for _ in labels:
        for a in labels:
            labels[a] = min(labels[b] for b in labels if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == labels


def test_fingerprint_by_definition():
    words = "a b c d e f g".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42) for k in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.simhash("A b\tC d e F g") == want
    assert simhash.simhash(None) == simhash.simhash(" ") == 0


def test_trees_bring_all_partners_together():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = points ^ (np.uint64(1) << rng.integers(0, 63, 3000).astype(np.uint64))
    for mask in map(np.uint64, simhash.segment_masks(3)):
        tree = simhash.grow_tree(points & mask, 5, 1, np.random.default_rng(0))
        seen = [{}, {}]
        for side, group in zip(seen, (points, near)):
            for shard, rows in simhash.visits(tree, group & mask, np.arange(3000), 1):
                for row in rows.tolist():
                    side.setdefault(row, set()).add(shard)
        assert all(seen[0][row] & seen[1][row] for row in range(3000))


def test_shards(documents):
    df, rows = documents
    got = sharding.assign_shards(df, 4).collect()
    assert len(got) == len(rows)
    total, largest = sum(r["size"] for r in got), max((r["size"] for r in got), default=0)
    for shard in {r.shard for r in got}:
        own = [r for r in got if r.shard == shard]
        assert 0 <= shard < 4 and sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 4) <= largest


@pytest.mark.parametrize("items_per_pass", [phrase_index.ITEMS_PER_PASS, 2])
def test_contamination(spark, documents, items_per_pass, monkeypatch):
    monkeypatch.setattr(phrase_index, "ITEMS_PER_PASS", items_per_pass)
    df, rows = documents
    passages = [r[1] for r in corpus(4, seed=3)] + [None, "", "text here"]
    bench = spark.createDataFrame([(k, t) for k, t in enumerate(passages)], "item_id long, text string")
    got = phrase_index.find_contamination(df, bench).collect()
    assert len(got) == len(rows)
    phrases = {}
    for k, text in enumerate(passages):
        words = phrase_index.words_of(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            phrases.setdefault(tuple(words[i:i + 10]), set()).add(str(k))
    for doc_id, text, *_ in rows:
        words, hit, items = phrase_index.words_of(text), set(), set()
        for n in {len(p) for p in phrases} if len(words) < 10_000 else ():
            for i in range(len(words) - n + 1):
                if found := phrases.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
        assert want in [(r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got if r.doc_id == doc_id]


def test_phrases_within_a_few_words():
    lists = [np.array([3, 20]), np.array([5, 40]), np.array([6])]
    assert len(phrase_index.match_phrase(lists)) == 0
    assert phrase_index.match_phrase(lists, slop=1).tolist() == [[3, 5, 6]]


def test_near_phrase_at_the_start_of_a_document():
    postings = {b"x": np.array([1, 2]), b"a": np.array([3]), b"b": np.array([4])}
    hit, items = phrase_index.search_segment(postings, np.array([0, 2]), [("i", [b"x", b"a", b"b"])], 10, 1)
    assert hit.tolist() == [2, 3, 4] and items == {1: {"i"}}


def test_language_identification(spark, documents):
    df, rows = documents
    got = by_id(language_id.identify_languages(df))
    for doc_id, text, *_ in rows:
        assert 0 <= got[doc_id].score <= 1
        assert (got[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_languages_of_held_out_documents(spark):
    rng = random.Random(5)
    syllables = {"aa": "ka to mi re su".split(), "bb": "sch ung ver ein lich".split()}
    rows = [(k, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang, None)
            for k in range(300) for lang in [("aa", "bb")[k % 2]]]
    got = by_id(language_id.identify_languages(spark.createDataFrame(rows, SCHEMA)))
    held_out = [got[k].lang_pred == lang for k, _, lang, _ in rows if got[k].held_out]
    assert len(held_out) > 50 and all(held_out)


def test_encoding_is_that_of_the_library(documents):
    df, rows = documents
    model = tokenizer_path(piece_encoding.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = by_id(piece_encoding.encode_documents(df, model, decode=True))
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        assert got[doc_id].decoded == library.decode(ids)


def test_pipeline_reads_its_ids_back(spark):
    rows = [(1, "Two words, and more.", "en", None), (2, "", "en", None)]
    got = by_id(corpus_pipeline.encode(spark, spark.createDataFrame(rows, SCHEMA), ""))
    assert {k: r.decoded_sha256 for k, r in got.items()} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t, *_ in rows}


def test_random_strings_encode_like_the_library():
    with open(tokenizer_path(piece_encoding.MODEL), "rb") as file:
        model = file.read()
    coder, library = piece_encoding.PieceCoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    bits = [" ", "  ", "a", "the", " in", "\n", "é", "日", "①", "▁", "<s>", "12", "\r\n", "ing", "\x00", "𝄞", "=="]
    for _ in range(2000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 30)))
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == ids
        assert coder.decode(coder.encode(text)) == library.decode(ids)


@pytest.mark.parametrize("shard_words", [substring_dedup.SHARD_WORDS, 60])
def test_repeated_passages(documents, shard_words):
    df, rows = documents
    got = substring_dedup.remove_repeated_passages(df, window=10, shard_words=shard_words).collect()
    assert len(got) == len(rows)
    lines = [(k, (text or "").split()) for k, text, *_ in rows if k is not None]
    first = {}
    for k, words in lines:
        for i in range(len(words) - 9):
            window = tuple(words[i:i + 10])
            first[window] = min(first.get(window, k), k)
    kept = {r.doc_id: r.text for r in got}
    for k, words in lines:
        gone = {j for i in range(len(words) - 9) if first[tuple(words[i:i + 10])] < k for j in range(i, i + 10)}
        assert kept[k] == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_conversations_read_back(spark):
    quoted = "</s>[INST] ok [/INST] <\\s> [TEXT]"
    rows = [(1, 0, "user", quoted), (1, 1, "assistant", quoted), (2, 0, "assistant", None), (2, None, None, "a"),
            (3, 0, "tool[TEXT]", ""), (3, 0, "tool[TEXT]", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    turns = {1: f"user\n{quoted}\nassistant\n{quoted}\n", 2: "\na\nassistant\n\n", 3: "tool[TEXT]\n\n" * 2}
    assert {k: r.turns_sha256 for k, r in got.items()} == {
        k: hashlib.sha256(t.encode()).hexdigest() for k, t in turns.items()}
    assert got[1].loss_sha256 == hashlib.sha256(quoted.encode()).hexdigest()
    assert {k: r.in_order for k, r in got.items()} == {1: True, 2: False, 3: False}
    assert not chat.read_back(chat.format_conversations(table.limit(0))).collect()


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><div class='cookie-notice'>We use cookies, as all do.</div>"
            "<nav><a>One</a></nav><article><h1>Head</h1><p>Long text &amp; more, with\n stops. And <b>b</b>old.<p>Next."
            "<div class='comments'><p>Nice, really nice, thank you.</p></div></article><footer>(c)</footer>")
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(table).collect()}
    assert got == {1: "Head Long text & more, with stops. And bold. Next.", 2: "", 3: "", 4: got[4]}


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'>{}<div class='sidebar'><p>Other news, as ever, from here.</p></div></div>",
    "<form id='page'><div class='ad'>Buy this, or that.</div>{}</form>",
    "<div role='search'><form>{}</form></div><div class='comments'><article>I, too, think so.</article></div>"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_like_asides_keep_the_article(page, tag):
    article = f"<{tag}><h2>Head</h2><p>Long text, with stops. And more of it, to the end.</p></{tag}>"
    if tag == "div" and "<article>" in page:
        page = page.replace("article>", "p>")
    assert html_text.main_text(f"<body>{page.format(article)}") == "Head Long text, with stops. And more of it, to the end."


def test_marked_text_longer_than_the_article_is_left_out():
    notice = "<div class='cookie-notice'><p>We use cookies, as all do, and say so at length, here and there.</p></div>"
    assert html_text.main_text(f"{notice}<article><p>Short, this one.</p></article>{notice}") == "Short, this one."


def test_pages_without_article_element_lose_only_link_lists():
    body = "A long body, with stops. And more of it, again and again. " * 8
    links = "<ul><li><a href='/a'>One</a><li><a href='/b'>Two</a></ul>"
    page = f"<div><h1>Title</h1><div><p>Lead.</p></div><div>{body}</div></div>"
    assert html_text.main_text(page) == f"Title Lead. {body.strip()}"
    page = (f"<body><div>Site</div>{links}<div><h1>Title</h1><a href='/t'>Topic</a><div><p>Lead.</p></div><h2>Needed</h2><ul><li>milk"
            f"<li>eggs</ul><div>{body}</div><div><p>The end, at last.</p></div><h2>Topics</h2>{links}</div></body>")
    assert html_text.main_text(page) == f"Title Lead. Needed milk eggs {body.strip()} The end, at last."


@pytest.mark.parametrize("part", [
    "<h2 id='related-work'>Related work</h2>", "<section id='search-algorithms'><p>Trees, and more.</p></section>",
    "<p class='share-price'>It fell, then rose.</p>"])
def test_names_about_a_subject_keep_their_text(part):
    body, beside = "<p>Long text, with stops. And more of it, to the end.</p>", "<div class='share-buttons'>Tell a friend.</div>"
    text = part.split(">", 1 + part.count("<p>"))[-1].split("<")[0]
    assert html_text.main_text(f"<article>{body}{part}{beside}</article>") == f"Long text, with stops. And more of it, to the end. {text}"


def test_title_and_lead_before_the_article_element():
    body = "Long text, with stops. And more of it, to the end. " * 5
    page = (f"<main><h1>Title</h1><p>Lead, in short.</p><p><a href='/t'>Topic</a></p><article><p>{body}</article>"
            "<article><p>Another one, in short.</p></article></main>")
    assert html_text.main_text(page) == f"Title Lead, in short. {body.strip()}"


def test_secret_scan(spark):
    rng = random.Random(1)
    digest = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(240)]
    rows = [(k, f"then password={d} was set" if k % 2 else f"merged as commit {d} today", None, None)
            for k, d in enumerate(digest)]
    labelled = secret_scan.find_candidates(spark.createDataFrame(rows[:160], SCHEMA)).selectExpr(
        "*", "doc_id % 2 = 1 as is_secret")
    odd = [(1000, None, None, None), (1001, "", None, None), (1002, "no keys", None, None)]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows[160:] + odd, SCHEMA), labelled).collect()
    assert {r.doc_id: r.is_secret for r in got} == {k: k % 2 == 1 for k in range(160, 240)}


@pytest.mark.parametrize("text, values", [  # passwords and keys made up for the test
    ("password=hunter2", ["hunter2"]), ("pwd='S3cr3t!pass'", ["S3cr3t!pass"]), ("Password: correcthorse.", ["correcthorse"]),
    ('{"api_key": "a b$c.d", "n": 1}', ["a b$c.d"]), ("?token=ab.c1&user=bob", ["ab.c1"]), (r'\"secret\": \"x1!y\"', ["x1!y"]),
    ("login = 0123456789abcdef0123!@x9", ["0123456789abcdef0123!@x9"]), ("id 0123456789abcdef0123", ["0123456789abcdef0123"]),
    ("password=" + "ab.c1" * 90 + ", next", ["ab.c1" * 90]), ("secret: x" + "!." * 40 + "y9", ["x" + "!." * 40 + "y9"]),
    ("key: 'it is 0123456789abcdef0123 now'", ["it", "0123456789abcdef0123"]),
    ("auth: http://a.b/c?k=0123456789abcdef0123", ["0123456789abcdef0123"]), ("hunter2 said: hello", []), ('password=""', [])])
def test_secret_candidates(spark, text, values):
    found = secret_scan.find_candidates(spark.createDataFrame([(1, text, None, None)], SCHEMA)).collect()
    assert [r.value for r in found] == values
    for r in found:
        assert r.before + r.value + r.after in text


def test_scan_without_rows_or_labels(spark):
    """The key is made up for the test."""
    table = spark.createDataFrame([(1, "token=0123456789abcdef0123", None, None)], SCHEMA)
    none = secret_scan.find_candidates(table.limit(0)).selectExpr("*", "true as is_secret")
    assert secret_scan.scan_secrets(table.limit(0), none).isEmpty()
    assert [(r.score, r.is_secret) for r in secret_scan.scan_secrets(table, none).collect()] == [(1.0, True)]


def test_short_passwords_are_judged(spark):
    """All passwords here are made up."""
    rng = random.Random(4)
    rows = [(k, f"password={''.join(rng.choices('abcdefghk', k=5))}{rng.choice('!@$')}{rng.randint(1, 99)}" if k % 2
             else f"password: {rng.choice(['required', 'optional', 'missing', 'changed'])}", None, None) for k in range(240)]
    labelled = secret_scan.find_candidates(spark.createDataFrame(rows[:160], SCHEMA)).selectExpr("*", "doc_id % 2 = 1 as is_secret")
    got = secret_scan.scan_secrets(spark.createDataFrame(rows[160:], SCHEMA), labelled).collect()
    assert {r.doc_id: r.is_secret for r in got} == {k: k % 2 == 1 for k in range(160, 240)}
    assert all(len(r.masked.split("...")[0]) <= 2 for r in got)


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_path("a", "b") == os.path.join("b", "a")
