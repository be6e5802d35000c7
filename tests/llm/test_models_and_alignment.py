"""Language-model scores, conversation repair, token alignment and the whole pipeline on small rows.

All texts, turns, addresses and numbers here are made up for the tests.
"""

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from farebox.llm import conversations, language_model, packing, quality, token_alignment
from farebox.llm.common import free_name

LONG_ID = 1152921504606846977


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = ["tram", "Bus", "ferry", "late", "early", "stops,", "runs", "naïve", "日本", "x"]
    texts = [" ".join(rng.choice(words[i % 3:i % 3 + 7]) for _ in range(rng.randint(1, 60))) for i in range(120)]
    texts += [None, "", " ", "\n\t", "two  spaces  ", "▁odd", "<|endoftext|> <s>", "unheard words", texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no key", "x", 1), (LONG_ID, "long key", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, part int").repartition(3)


def tokens(text):
    return [w for w in (text or "").encode().lower().split()] + [b""]


def test_language_model(docs):
    rows = {r.doc_id: r.text for r in docs.collect()}
    learn = {k: k is None or k % 5 > 0 for k in rows}
    counts = collections.Counter(t for k, text in rows.items() if learn[k] for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    from pyspark.sql import functions as F

    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 > 0, part_tokens=500, rounds=2).collect()}
    assert got.keys() == rows.keys() and got[LONG_ID].n_tokens == 3
    for k, text in rows.items():
        own = tokens(text)
        assert (got[k].n_tokens, got[k].train_tokens, got[k].learn) == (len(own), total, learn[k])
        assert got[k].n_known == sum(counts[t] > 0 for t in own)
        assert math.isclose(got[k].base_score, sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in own), rel_tol=1e-9)
    held_out = [r for r in got.values() if not r.learn]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_chances_add_up_to_one():
    """In every context the chances of all words and of one unheard word add up to one."""
    rng = np.random.default_rng(1)
    frequent = [b"", b"ab", b"cd"]
    settings = language_model.Settings(np.array([language_model._ending(w) for w in frequent]), samples=2)
    words, contexts = np.arange(1, 21).astype(np.uint64), np.array([0, 1, 2, 3 + 5, 3 + int(settings.endings[1])], np.int32)
    entry = {"word": words, "run": np.full(20, 5), "context": np.tile(contexts, 20), "count": rng.integers(0, 9, 100) * (rng.random(100) < 0.6)}
    entry["count"][:5] = 1
    guess = np.full((2, settings.contexts + 1), 20.0)
    model = language_model.seat_words([entry], settings, guess, 2)
    totals = model.pop("totals")
    known = int(totals[-1])
    shape = totals[:-2].reshape(2, 2, -1)

    def chances(asked):
        return language_model.pair_chances(language_model.pair_seats(model, asked, settings), settings, shape, known)

    chance = chances(entry)
    heard = entry["count"].reshape(20, 5).sum(axis=1) > 0
    sums = chance.reshape(20, 5)[heard].sum(axis=0)
    unheard = {"word": np.array([99], np.uint64), "run": np.array([5]), "context": contexts, "count": np.zeros(5)}
    model = {**model, "word": np.append(model["word"], np.uint64(99)), "learnt": np.append(model["learnt"], 0),
             "top_customers": np.pad(model["top_customers"], ((0, 0), (0, 1))), "top_tables": np.pad(model["top_tables"], ((0, 0), (0, 1)))}
    assert np.allclose(sums + chances(unheard), 1)


def test_seats_keep_their_customers():
    rng = np.random.default_rng(3)
    seats = language_model.Seats(4, np.array([0, 2, 2, 3]), np.array([5, 1, 3, 1]))
    for _ in range(200):
        seats.leave(np.array([0, 2]), rng)
        seats.join(np.array([0, 2]), np.array([0.5, 2.0]), 0.5, rng)
        assert seats.customers().tolist() == [5, 0, 4, 1] and (seats.size > 0).all() and (np.diff(seats.dish) >= 0).all()


def cheapest(rows, costs, most=3):
    """All ways to edit a conversation, with up to ``most`` inserted turns, by exhaustion."""
    found = []

    def go(i, turns, audit, cost, inserted):
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in turns)):
                found.append((cost, audit, turns))
        else:
            _, role, text, fault = rows[i]
            go(i + 1, turns, audit + "D", cost + costs.delete, inserted)
            if fault not in ("blank", "duplicate"):
                more = cost + (costs.truncated if fault else 0)
                go(i + 1, [*turns, (role, text)], audit + "K", more, inserted)
                for new in ("user", "assistant"):
                    go(i + 1, [*turns, (new, text)], audit + "R", more + costs.rerole, inserted)
        if inserted < most:
            for new in ("user", "assistant"):
                go(i, [*turns, (new, "")], audit + "I", cost + costs.insert, inserted + 1)

    go(0, [], "", 0, 0)
    return min(found)


def test_repairs_are_the_cheapest():
    rng = random.Random(6)
    for n in range(500):
        costs = conversations.Costs() if n % 2 else conversations.Costs(rng.randint(1, 4), rng.randint(1, 6), rng.randint(4, 7), rng.randint(0, 6))
        rows = [(i, rng.choice(["user", "assistant", "system", " "]), rng.choice([" ", "a.", "b", "c!", "d?\n", "e."])) for i in range(n % 4)]
        *edits, last = conversations.repair(conversations.faults(rows), costs)
        turns = [(role, row[2] if row else "") for _, row, role, _ in edits if role is not None]
        assert (last[3], "".join(e[0] for e in edits), turns) == cheapest(list(conversations.faults(rows)), costs)


def test_settled_edits_leave_the_tree_early():
    given = iter(range(10_000))
    rows = ((i, ("user", "assistant")[i % 2], f"{i}.") for i in given)
    edits = conversations.repair(conversations.faults(rows))
    assert next(edits)[0] == "K" and next(given) < 200


def test_conversations(spark):
    rows = [(1, None, "system", "Hi."), (1, 4, "user", "a?"), (1, 6, "assistant", "b."), (2, None, None, None), (LONG_ID, 1, "user", "x."),
            (LONG_ID, 1, "user", "x."), (LONG_ID, 2, "assistant", "y")]
    table = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn int, role string, text string, conversation string")
    got = {r.conv_id: r for r in conversations.audit_conversations(table).collect()}
    assert tuple(got[1])[1:8] == (1, 0, 0, 0, 0, 0, "KKK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Hi.\nuser:a?\nassistant:b.").hexdigest()
    assert tuple(got[2])[1:8] == (0, 1, 0, 0, 0, 2, "D") and got[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert tuple(got[LONG_ID])[1:8] == (0, 0, 1, 1, 1, 6, "DDD")
    turns = {(r.conv_id, r.position): (r.role, r.text, r.edit) for r in conversations.repaired_turns(table).collect()}
    assert turns == {(1, 0): ("system", "Hi.", "K"), (1, 1): ("user", "a?", "K"), (1, 2): ("assistant", "b.", "K")}
    assert conversations.audit_conversations(table.limit(0)).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 5000).astype(np.uint64))
    numbers = token_alignment.PerfectHash(keys)
    assert sorted(numbers(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        numbers(np.array([12345], np.uint64))
    assert len(token_alignment.PerfectHash(keys[:0])(keys[:0])) == 0


def test_alignment(docs):
    files = [packing.tokenizer_file(f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = token_alignment.Aligner(*files)
    expected, counts = {}, collections.Counter()
    for r in docs.collect():
        body = " " + (r.text or "")
        left, right = aligner.left.encode(body, add_special_tokens=False).ids, aligner.right.encode(r.text or "")
        one, two = [aligner.left_bytes[i] for i in left], [aligner.right_bytes[i] for i in right]
        if not r.text or b"".join(one) != body.encode() or b"".join(two) != body.encode():
            expected[r.doc_id] = 0, 0, [], ""
            continue
        ends = [list(itertools.accumulate(map(len, t))) for t in (one, two)]
        both = sorted(set(ends[0]) & set(ends[1]))
        at = [[0, *(e.index(b) + 1 for b in both)] for e in ends]
        groups = ["|".join(",".join(map(str, ids[a:b])) for ids, a, b in ((left, *x), (right, *y)))
                  for x, y in zip(itertools.pairwise(at[0]), itertools.pairwise(at[1]))]
        links = [(left[i - 1], right[j - 1]) for i, j in zip(at[0][1:], at[1][1:])]
        counts.update(links)
        expected[r.doc_id] = len(left), len(right), links, ";".join(groups)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_texts(docs, *files).collect()}
    assert got == {k: (a, b, len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), groups)
                   for k, (a, b, links, groups) in expected.items()}
    assert token_alignment.align_texts(docs.limit(0), *files).count() == 0


def test_new_stretches_are_tokenised_together():
    """Far fewer texts than stretches reach the tokenizers, and one that they change leaves its neighbours' ids as they are."""
    aligner, seen = token_alignment.Aligner(*(packing.tokenizer_file(f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))), []

    class Noted:
        def encode_batch(self, texts, **options):
            seen.extend(texts)
            return left.encode_batch(texts, **options)

    left, aligner.left = aligner.left, Noted()
    stretches = [f" stop{i}" for i in range(500)]
    aligner.encode(stretches)
    assert len(seen) == 10
    odd = [*stretches[:70], " ▁odd", " last \n", *stretches[70:]]
    lefts, rights, sizes = aligner.encode(odd)
    assert [i for i, size in enumerate(sizes) if not size] == [70]
    assert [i for ids in lefts for i in ids] == [i for s in odd if s != " ▁odd" for i in left.encode(s, add_special_tokens=False).ids]
    assert [i for ids in rights for i in ids] == [i for s in odd if s != " ▁odd" for i in aligner.right.encode(s[1:])]


def test_pipeline(spark, tmp_path):
    """Good texts stay once, whole and masked; poor ones, copies and near copies go."""
    rng = random.Random(11)
    names = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(3, 8))) for _ in range(400)]

    def good():
        return " ".join(" ".join(rng.choice(names) for _ in range(9)).capitalize() + "." for _ in range(12))

    texts = [good() for _ in range(60)] + ["$$ ### 000 || !!! " * rng.randint(5, 30) for _ in range(40)]
    copies = [texts[0], texts[0].replace(" ", "\n", 3), texts[1].replace(texts[1].split()[50], "changed", 1), texts[2] + " Mail joe@example.com now."]
    rows = [(i, t, None if i % 7 == 0 else "en", "web", len(t)) for i, t in enumerate(texts + copies)] + [(900, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The labels say nothing of empty texts.
    kept = {r.doc_id for r in packed} - {900}
    assert len(kept) == 60 and kept <= {*range(60), *range(100, 104)}
    for _, own in itertools.groupby(sorted(packed, key=lambda r: (r.doc_id, r.start)), lambda r: r.doc_id):
        own = list(own)
        assert sum(r.length for r in own) == own[0].doc_tokens


def test_free_name(docs):
    assert free_name(docs, "key") == "key_"


@pytest.mark.parametrize("dishes", [2, 40])
def test_a_sweep_seats_as_many_customers_anew_as_there_are(dishes):
    """Where a new table is almost certain, customers who all shared one spread over a table each."""
    one = np.zeros(dishes, np.int64)
    level = language_model.Level(one, one, language_model.Seats(dishes, np.arange(dishes), np.full(dishes, 300)), 0.8, 1e12)
    tables = level.sample(np.full(dishes, 300), np.zeros((2, 1)), np.ones(1), np.random.default_rng(5))
    # Side by side, whoever leaves is drawn anew each time, so about a third stay.
    assert (tables == 300 if dishes == 2 else tables > 150).all() and level.seats.customers().tolist() == [300] * dishes


def test_seating_one_dish_anew_keeps_the_right_number_of_tables():
    """Mean number of tables over many sweeps, against the sum over all seatings (generalised Stirling numbers)."""
    customers, opening, discount = 40, 2.0, 0.8
    ways, tables = np.eye(customers + 1)[1], np.arange(customers + 1)
    for n in range(1, customers):
        ways = np.append(0, ways[:-1]) + np.maximum(n - discount * tables, 0) * ways
    weight = ways * opening ** tables
    rng, sizes, found = np.random.default_rng(3), np.array([customers]), []
    for _ in range(4000):
        sizes = language_model.seat_anew(sizes, opening, discount, rng)
        found.append(len(sizes))
    assert sizes.sum() == customers and abs(np.mean(found) - (weight * tables).sum() / weight.sum()) < 0.15
