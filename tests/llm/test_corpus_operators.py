"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, addresses and numbers here are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from farebox.llm import (exact_dedup, main_text, near_dedup, packing, personal_data, quality, repeated_passages, top_k,
                         url_rules)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def corpus():
    """Copies, near copies, shared passages, repetition inside a text, nulls and empty texts."""
    base, passage = sentence(1, 120), sentence(2, 60)
    near = [" ".join(w if i % 90 != k else "changed" for i, w in enumerate(base.split())) for k in range(6)]
    texts = [base, base, base.replace(" ", "\n", 3), *near, passage + " " + sentence(3, 80), sentence(4, 50) + " " + passage,
             "For " * 200, "short", "short ", None, "", " \t", "Up Case five words here", "up case FIVE words here", sentence(5, 3000)]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark):
    """The corpus with columns whose names clash with those the operators use inside."""
    rows = [(i, t, "x", i) for i, t in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, component long").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_exact_copies(docs, nothing):
    groups = collections.defaultdict(list)
    for i, t in corpus():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.mark_copies(docs).collect()} == expected
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, e in expected.items() if e[2])
    assert exact_dedup.mark_copies(nothing).count() == 0


def test_full_filter_changes_no_result(docs):
    prints = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as d")
    bits, blocks = exact_dedup.repeat_filter(prints, "d", max_blocks=1)
    flagged = {r.doc_id for r in exact_dedup.may_repeat(prints, "d", bits, blocks, "f").where("f").collect()}
    counts = collections.Counter(t or "" for _, t in corpus())
    assert flagged >= {i for i, t in corpus() if counts[t or ""] > 1}


def shingle_set(text):
    words = WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_by_brute_force(rows):
    """n_shingles, component_id and kept of every row, from a comparison of all pairs."""
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def test_near_groups(docs, nothing):
    expected = near_by_brute_force(corpus())
    assert {r[0]: tuple(r[1:]) for r in near_dedup.near_groups(docs).collect()} == expected
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if e[2]}
    assert near_dedup.near_groups(nothing).count() == 0


def test_near_groups_in_a_crowd_that_quotes_one_passage(spark):
    passage = sentence(90, 60)
    own = [sentence(100 + i, 30) for i in range(60)]
    texts = [f"{passage} {o}" for o in own] + [f"{passage} {o} more" for o in own[::7]]
    rows = list(enumerate(texts, 1))
    found = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == near_by_brute_force(rows)


def test_repeated_passages(docs, nothing):
    counts = collections.Counter()
    data = {i: (t or "").encode() for i, t in corpus()}
    for b in data.values():
        counts.update(b[i:i + 200] for i in range(len(b) - 199))
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - 199):
            if counts[b[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected[i] = (len(b), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    got = repeated_passages.remove_repeats(docs).drop("kept_text")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_personal_data(spark):
    texts = ["a@b.c@d.e x_y@z.co._q@r.st", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +1 (017) 555-7713).", "\U0001F600 me@x.org", None, "", "9" * 3000, "a." * 3000, "12.34.56.78 " * 200]
    expected = {0: "email:0:5,email:10:18,email:18:26", 1: "ip:0:7,ip:8:15,ip:26:36", 2: "card:0:19", 3: "phone:5:22", 4: "email:2:10",
                5: "", 6: "", 7: "", 8: "", 9: ",".join(f"ip:{12 * i}:{12 * i + 11}" for i in range(200))}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal_data.span_report(rows).collect()
    assert {r.doc_id: r.spans for r in got} == expected
    assert all(r.base_sha256 == hashlib.sha256(expected[r.doc_id].encode()).hexdigest() for r in got)
    masked = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert masked[3] == "call [PHONE])." and masked[4] == "\U0001F600 [EMAIL]" and masked[5] is None and masked[9] == "[IP] " * 200


def test_personal_data_in_other_spellings_is_selected(spark):
    """A made-up corpus in which many phone numbers have no country prefix."""
    rng, texts = random.Random(4), []
    for i in range(1500):
        phone = f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        name = "".join(rng.choice("abcdefgh") for _ in range(6))
        texts.append([f"so call +1 {phone} now", f"so call {phone} now", f"write to {name}@{name}.example soon",
                      f"write to {name} at {name} dot example soon", f"order {rng.randint(10**6, 10**8)} of 2024-01-{i % 28 + 1:02} 10:00 came",
                      f"+1 {phone} or code {rng.randint(10**15, 10**16)}x"][i % 6])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in personal_data.span_report(rows).collect()}
    assert all(spans[i] == "phone:8:20" for i in range(1, 1500, 6))
    assert all(spans[i] == "email:9:37" for i in range(3, 1500, 6))
    assert not any(spans[i] for i in range(4, 1500, 6))


def test_rare_kind_is_learnt_among_many_others(spark):
    """A made-up corpus with 60,000 mail addresses and few phone numbers."""
    rng, texts = random.Random(5), [" ".join(f"u{i}x{j}@host.example" for j in range(200)) for i in range(300)]
    for i in range(450):
        phone = f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        texts.append([f"so call +1 {phone} now", f"so call {phone} now", f"order {rng.randint(10**6, 10**8)}x of 2024-01-{i % 28 + 1:02} came"][i % 3])
    spans = {r.doc_id: r.spans for r in personal_data.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(spans[i] == "phone:8:20" for i in range(301, 750, 3))


def test_quality_separates_junk_on_held_out_rows(spark):
    rows = [(i, sentence(i, 60) if i % 3 else sentence(i, 60).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*rows, (300, None, None), (301, "", None)], "doc_id long, text string, quality int")
    got = {r.doc_id: r for r in quality.score_documents(table.drop("quality"), table.drop("text")).collect()}
    held = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i, r in got.items() if r.held_out} >= set(held) and len(got) == 302
    assert np.mean([got[i].predicted == int(i % 3 > 0) for i in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(v) for v in rng.normal(0, 0.1, 16)]) for i in range(400)]
    vectors += [(400 + i, vectors[50][1]) for i in range(20)] + [(500, None), (501, [None] * 16), (502, [float("nan")] * 16)]
    rows = top_k.quantised(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    x = {i: np.floor(256 * np.array(v, "f4").astype(float)) for i, v in vectors[:420]}
    got = collections.defaultdict(list)
    for r in top_k.top_k(rows.where("vec_id % 50 = 0"), rows, 5, block_rows=100, query_rows=4).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in (i for i in x if i % 50 == 0):
        best = sorted(((i, int(x[q] @ v)) for i, v in x.items() if i != q), key=lambda p: (-p[1], p[0]))[:5]
        assert got[q] == best


def test_packing_places_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t for _, t in corpus()] + ["a\x1cb \x85c ΑΣ DON'T it's. <|endoftext|> <|EndOfText|>! é x\u200bz ﬁ 한국어!!"] + ["a"] * 700
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = [*plain.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for rows in sequences.values():
        ends = list(itertools.accumulate(r.length for r in sorted(rows, key=lambda r: r.offset)))
        assert sorted(r.offset for r in rows) == [0, *ends[:-1]] and ends[-1] <= 2048 and len(rows) <= 512


def test_uncut_examples_keep_all_limits():
    closed, rng = [], random.Random(5)
    packer = packing.Packer(100, 4, 50, False, closed.append)
    items = [(i, 0, b"abcd" * rng.randint(1, 60), 0, rng.randint(0, 30)) for i in range(60)]
    for item in items:
        packer.add(item)
    packer.finish()
    assert sorted(p[0] for s in closed for p in s) == list(range(60))
    assert all(sum(len(p[2]) // 4 for p in s) <= 100 and len(s) <= 4 and sum(p[4] for p in s) <= 50 for s in closed)
    with pytest.raises(ValueError):
        packer.add((99, 0, b"abcd" * 101, 0, 0))


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1", "https://b.net/x?y", "x://net/", "http://fr.org/fr/2#a", "http://org.com/fr/", "nothing", None,
            "http://notexample.com/de/1", "http://example.com/de/1"]
    pages = [(i, u) for i, u in enumerate(urls)]
    teach = [(f"http://h{i}.test/{'pills' if i % 4 == 0 else 'news'}/{i}", i % 4 == 0) for i in range(200)]
    labelled = spark.createDataFrame(teach, "url string, bad boolean")
    more = spark.createDataFrame([*pages, (90, "http://new.test/pills/7"), (91, "http://new.test/news/7")], "page_id long, url string")
    got = {r.page_id: tuple(r[1:]) for r in url_rules.judge(more, labelled, url_rules.LISTED).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and got[1] == ("b.net", "/x", "net/", "block")
    assert got[2][2:] == ("net/", "block") and got[3][2:] == ("org/fr/", "allow") and got[4][2:] == (None, "allow")
    assert got[5] == ("", "", None, "allow") == got[6] and got[7][2] is None and got[8][2:] == ("example.com/de/", "block")
    assert got[90][3] == "block" and got[91][3] == "allow"


def test_url_labels_come_from_the_document_that_the_url_names(spark):
    urls = ["http://a.test/en/7", "http://a.test/en/8.html?page=2", "http://a.test/en/9/#top", "http://a.test/en/x", "http://a.test/10?n=7", None,
            "http://a.test/" + "9" * 30]
    pages = spark.createDataFrame(list(enumerate(urls, 7)), "page_id long, url string")
    labels = spark.createDataFrame([(7, 0, 0), (8, 1, 0), (9, 1, 1), (11, 0, 0)], "doc_id long, quality int, toxic int")
    got = {tuple(r) for r in url_rules.labelled_urls(pages, labels).collect()}
    assert got == {(urls[0], True), (urls[1], False), (urls[2], True)}


def test_chance_makes_no_url_rules(spark):
    rng = random.Random(8)
    teach = [(f"http://h{rng.randrange(300)}.test/{rng.choice('abcdef')}/{i}", rng.random() < 0.25) for i in range(1000)]
    teach += [(f"http://h{i}.test/pills/{i}", i % 10 > 0) for i in range(40)]
    rules = url_rules.mine(spark.createDataFrame(teach, "url string, bad boolean")).collect()
    assert [r.rule for r in rules] == ["path=pills"]
    assert url_rules.mine(spark.createDataFrame([], "url string, bad boolean")).count() == 0


def test_main_text(spark):
    body = "A paragraph of the article, with commas, that is long enough. " * 2
    page = (f'<html><body><nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div><article><h1>Fish &amp;  chips</h1><p><b>{body}<br><p>{body}'
            f'</article><div class="comments"><p>{body}</p></div><script>var a="</p>"</script><footer>&copy; me</footer>')
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    got = {r.page_id: r for r in main_text.main_text(rows).collect()}
    assert got[1].text == " ".join(f"Fish & chips {body} {body}".split()) and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == ""


def test_raw_elements_end_at_their_own_closing_tag():
    body = "A paragraph of the article, with commas, that is long enough. " * 2
    for raw in ("<script>for(i=0;i<n;i++){a('<b')}</SCRIPT >", "<style>a<b{}</style>", '<svg class="icon"/>', "<svg><path/></svg>",
                "<script><!-- if(a<b){} </script>"):
        page = f"<body><article><h1>Fish</h1>{raw}<p>{body}</p><p>{body}</p></article></body>"
        assert main_text.extract(page) == " ".join(f"Fish {body} {body}".split())
    assert main_text.extract(f"<article><p>{body}</p><script>a<b") == body.strip()


def test_marginals_equal_enumeration():
    nodes, _ = main_text.parse("<div class=main><p>Some words</p><nav><a>Home</a></nav></div>")
    odds, pair = main_text.default_model()
    belief = [-2.0] + [sum(odds.get(f, 0.0) for f in main_text._features(n)) for n in nodes[1:]]
    weight = np.zeros((len(nodes), 2))
    for states in itertools.product((0, 1), repeat=len(nodes)):
        score = sum(b * s for b, s in zip(belief, states)) + sum(pair[states[n.parent]][s] for n, s in list(zip(nodes, states))[1:])
        for i, s in enumerate(states):
            weight[i, s] += np.exp(score)
    assert np.allclose(main_text.marginals(nodes, main_text.default_model()), np.log(weight[:, 1] / weight[:, 0]))
