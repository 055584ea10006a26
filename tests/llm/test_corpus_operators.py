"""Every corpus operator against a plain recomputation, on small rows that include odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mix_domains
from costlens.llm.jaccard_join import jaccard_join, one_of_each_group
from costlens.llm.mixing import mixed_documents, mixing_rates
from costlens.llm.packing import Bm25, distinct, pack_documents
from costlens.llm.passage_dedup import HASHES, compact_windows, dense_run, passage_groups, repeated_passages, shared_passages
from costlens.llm.personal_data import masked, personal_data
from costlens.llm.quality_classifier import good_documents, quality_scores
from costlens.llm.quality_rules import quality_rules
from costlens.llm.sharding import write_shards
from costlens.llm.suffix_array import common_prefixes, suffix_array
from costlens.llm.suffix_dedup import remove_repeats
from costlens.llm.text import chunks
from costlens.llm.tokens import Encoder
from costlens.llm.vector_join import vector_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefghij") + pick.choice("klmnopq") + pick.choice("rstuv") + str(pick.randrange(9)) for _ in range(n))


def rows() -> list[tuple]:
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split()
    near = " ".join(words[:150] + ["changed"] + words[151:])
    texts = [base, base, near, None, "", " \n ", "one two", "ONE two", prose(3, 80) + " " + passage, passage + " " + prose(4, 90), "é " * 200, "x" * 3000, prose(5, 4000), base]
    return [(k, t) for k, t in enumerate(texts)] + [(None, base), (9, "another text for a repeated id"), (12, prose(5, 4000))]


@pytest.fixture(scope="module")
def docs(spark):
    found = spark.createDataFrame(rows(), "doc_id long, text string")
    return found.withColumns({"score": F.lit("a"), "shard": F.lit("b"), "chances": F.lit("c"), "spans": F.lit("d")})  # names that operators use


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_jaccard_join_matches_all_pairs(docs):
    data = [(i, WORD.findall((t or "").lower())) for i, t in rows()]
    sets = [{tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set() for _, w in data]
    group = list(range(len(data)))
    for a in range(len(data)):
        for b in range(a):
            if data[a][0] is not None and data[b][0] is not None and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    lowest = defaultdict(list)
    for k, g in enumerate(group):
        lowest[g].append(data[k][0])
    want = Counter((data[k][0], len(sets[k]), data[k][0] if data[k][0] is None else min(lowest[g])) for k, g in enumerate(group))
    assert Counter(map(tuple, jaccard_join(docs, 3, 90).collect())) == want
    kept = one_of_each_group(docs, 3, 90)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 8, 9, 9, 10, 11, 12]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_remove_repeats_matches_every_start(docs, shard_bytes):
    texts, length = [(i, (t or "").encode()) for i, t in rows()], 100
    seen = Counter(b[k : k + length] for _, b in texts for k in range(len(b) - length + 1))
    want = Counter()
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        want[i, len(b), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(b, np.uint8)[~gone])).hexdigest()] += 1
    assert Counter(map(tuple, remove_repeats(docs, length, shard_bytes).drop("kept").collect())) == want


def test_suffix_array_and_prefixes():
    pick = np.random.default_rng(5)
    for n in (1, 2, 50, 300):
        data = np.tile(pick.integers(97, 99, n).astype(np.uint8), 2)
        text = data.tobytes()
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = [0] + [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])]
        assert common_prefixes(data, order, 40).tolist() == [min(x, 40) for x in shared]


def test_quality_rules_counts(docs):
    text = "a b c\na b c\n\na b c d # |"
    junk = " ".join(f"{w.upper()}!!" for w in prose(8, 90).split())
    found = {r.doc_id: r for r in quality_rules(docs.sparkSession.createDataFrame([(1, text), (2, prose(7, 100)), (3, junk), (4, None)], "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:7] == (12, 12, 2, 1, 9, True)
    assert found[2].kept and not found[3].kept and not found[3].base_failed and tuple(found[4])[1:6] == (0, 0, 0, 0, 0)
    assert quality_rules(docs).count() == len(rows())


def test_quality_classifier_held_out_accuracy(spark):
    made = [(k, prose(k, 80) if k % 3 else " | ".join(prose(k, 80).split()), int(k % 3 > 0)) for k in range(600)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    found = quality_scores(table.drop("quality"), table.drop("text")).join(table, "doc_id").where("held_out")
    assert found.count() > 60 and found.where("predicted = quality").count() == found.count()
    assert good_documents(table, table).count() == 400


def test_personal_data_spans(docs):
    text = "é a@b.com_x@y.org, 10.0.0.1 and 1.2.3.256; 4111 1111 1111 1111 +1 (456) 555-2186 GB82 WEST 1234 5698 7654 32 tel 555-123-4567"
    table = docs.sparkSession.createDataFrame([(1, text), (2, None), (3, "9" * 30_000), (4, "a" * 100_000 + "@")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, r.text[s.start : s.end]) for s in r.spans] for r in personal_data(table).collect()}
    assert found[1] == [("email", "a@b.com"), ("email", "_x@y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (456) 555-2186"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "555-123-4567")]
    assert found[2] == found[3] == found[4] == []
    assert masked(table).first()["text"].startswith("é <email><email>, <ip> and 1.2.3.256; <card> <phone> <iban>")
    assert masked(docs).columns == docs.columns


def test_repeated_passages_finds_the_shared_one(docs):
    found = {(r.doc_id, r.other_doc_id): r for r in repeated_passages(docs).collect()}
    one = found.get((8, 9)) or found[9, 8]
    assert one.n_words >= 55 and one.similarity >= 0.8
    assert (1, 0) in found and (2, 0) in found or (0, 2) in found
    pick = np.random.default_rng(2)
    values, at = pick.integers(0, 1 << 63, 40).astype(np.uint64), np.array([0, 25, 25, 40])
    got = set(zip(*(x.tolist() for x in compact_windows(values, at, 4))))
    want = set()
    for k in range(3):
        own = values[at[k] : at[k + 1]].tolist()
        for c, v in enumerate(own):
            left = max([i + 1 for i in range(c) if own[i] < v], default=0)
            right = min([i - 1 for i in range(c + 1, len(own)) if own[i] < v], default=len(own) - 1)
            if right - left + 1 >= 4:
                want.add((k, left, c, right))
    assert got == want


def test_passages_with_one_changed_word_are_shared():
    pick = np.random.default_rng(3)
    for words in range(50, 91, 5):
        for place in range(words):
            passage = pick.integers(0, 1 << 30, words - 4)
            near = passage.copy()
            near[max(0, place - 4) : place + 1] = pick.integers(1 << 30, 1 << 31, len(near[max(0, place - 4) : place + 1]))
            line = np.full(70, passage[0])  # a repeated line that the passage holds once
            one = np.concatenate([pick.integers(1 << 31, 1 << 32, 40), passage, pick.integers(1 << 31, 1 << 32, 60)])
            two = np.concatenate([line, pick.integers(1 << 32, 1 << 33, 90), near, pick.integers(1 << 32, 1 << 33, 20)])
            (found,) = shared_passages(one, two, 46, 0.8)
            assert found[4] >= 0.8 and min(found[1] - found[0], found[3] - found[2]) >= 46, (words, place)


def test_remains_too_short_for_a_passage_are_not_searched(monkeypatch):
    """What is left beside a shared passage is only searched if a passage fits in it."""
    searched = []

    def run(hit, share, least):
        searched.append(len(hit))
        return dense_run(hit, share, least)

    monkeypatch.setattr("costlens.llm.passage_dedup.dense_run", run)
    a = np.arange(200)
    b = np.concatenate([np.arange(1000, 1030), a[20:180], np.arange(2000, 2030)])
    assert shared_passages(a, b, 46, 0.8) == [(20, 180, 30, 190, 1.0)]
    assert min(searched) >= 46


def test_passages_are_found_among_texts_that_share_a_phrase(spark):
    texts = []
    for k in range(8):  # two texts hold a whole passage, and many hold a phrase of it
        passage = prose(100 + k, 56).split()
        texts += [f"{prose(1000 + k, 30)} {' '.join(passage)} {prose(2000 + k, 30)}", f"{prose(3000 + k, 30)} {' '.join(passage)} {prose(4000 + k, 30)}"]
        texts += [f"{prose(9000 + 500 * k + n, 30)} {' '.join(passage[n % 2 * 28 :][:28])} {prose(19000 + 500 * k + n, 30)}" for n in range(80)]
    found = repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted({(min(r.doc_id, r.other_doc_id), max(r.doc_id, r.other_doc_id)) for r in found}) == [(k, k + 1) for k in range(0, len(texts), 82)]


def test_texts_are_linked_though_each_repeats_another_there(spark):
    texts = []
    for k in range(60):  # a chain: each text is near the next one only, as changes add up
        chain = [prose(500 + k, 60).split()]
        for place in (15, 30, 45):
            chain.append([f"new{k}" if at == place else w for at, w in enumerate(chain[-1])])
        texts += [" ".join([prose(9000 + 10 * k + n, 30), *words, prose(19000 + 10 * k + n, 30)]) for n, words in enumerate(chain)]
    found = passage_groups(spark.createDataFrame([*enumerate(texts), (900, None), (None, texts[0])], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k // 4 * 4 for k in range(len(texts))} | {900: 900, None: None}
    assert all((r.n_passages > 0) == (r.doc_id in range(len(texts))) for r in found)


def test_similar_passages_rarely_miss_each_other():
    assert sum(math.comb(HASHES, k) * 0.8**k * 0.2 ** (HASHES - k) for k in range(2)) < 1e-4


def test_vector_groups_match_all_pairs(spark):
    pick = np.random.default_rng(4)
    base = pick.normal(size=(5, 8))
    made = [(k, [float(x) for x in base[k % 5] + pick.normal(size=8) * 0.25]) for k in range(60)]
    odd = [(100, None), (101, []), (102, [0.0] * 8), (103, [float("nan")] * 8), (104, [None] * 8), (105, made[0][1])]
    found = {r.vec_id: r for r in vector_groups(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")).collect()}
    sound = [*made, odd[-1]]
    unit = np.array([x for _, x in sound])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    ids = np.array([k for k, _ in sound])
    low = ids.copy()
    for _ in ids:
        low = np.array([low[row].min() for row in near])
    assert [(found[k].n_links, found[k].component_id) for k in ids] == list(zip((near.sum(1) - 1).tolist(), low.tolist()))
    assert all(found[k].n_links == 0 and found[k].kept for k in range(100, 105))


def test_shards_hold_all_rows_evenly(docs, tmp_path):
    found = write_shards(docs, str(tmp_path / "shards"), shards=4).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows())
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_meets_its_targets(spark):
    made = [(k, prose(k, 50) + (" insult" if k % 4 == 0 else ""), "rude" if k % 4 == 0 else "plain") for k in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, domain string")
    found = mixing_rates(table, table, {"plain": 0.9, "rude": 0.1}).collect()
    total = sum(r.n_tokens * r.rate * np.array(r.chances) for r in found)
    assert total / total.sum() == pytest.approx([0.9, 0.1], abs=1e-3) and min(r.rate for r in found) >= 0
    written = Counter(r.domain for r in mixed_documents(table, table, {"plain": 0.9, "rude": 0.1}).collect())
    assert written["plain"] == pytest.approx(300, abs=3) and written["rude"] == pytest.approx(33, abs=15)  # three deviations of the draw
    assert mixed_documents(table, table, {"plain": 0.9, "rude": 0.1}, drawn=False).groupBy("domain").count().collect() == [("plain", 300)]


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    names = ["score", "predicted", "n_tokens", "chances", "copies", "row", "draw", "bucket", "first", "order"]
    made = [(k, prose(k, 80) if k % 2 else None, k % 2, "plain" if k % 2 else None) for k in range(60)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int, domain string")
    wide = table.select("doc_id", "text", *[F.concat(F.lit(x), F.col("doc_id")).alias(x) for x in names])
    kept = [good_documents(wide, table, threshold=0.0), mixed_documents(wide, table, {"plain": 1.0}), write_shards(wide, str(tmp_path / "shards")).drop("shard", "slot")]
    for found in kept:
        assert found.columns == wide.columns
        assert sorted(found.collect(), key=lambda r: r.doc_id) == wide.orderBy("doc_id").collect()


def test_words_that_plain_texts_also_hold_tell_toxic_ones(spark):
    made = [(k, f"{prose(k, 20)} {'vile' if k < 100 or k % 50 == 0 else ''}", "toxic" if k < 100 else "plain") for k in range(1000)]  # made up for the test
    table = spark.createDataFrame(made, "doc_id long, text string, domain string")
    found = mixing_rates(table, table, {"plain": 0.99, "toxic": 0.01}).where("doc_id < 100").collect()
    assert all(r.chances[1] > 0.5 for r in found)


@pytest.mark.parametrize("toxic", [3, 10, 100])
def test_pipeline_mix_drops_toxic_documents_at_every_share(spark, tmp_path, toxic):
    made = [(k, f"{prose(k, 20)} {'vile nasty awful' if k < toxic else 'kind calm gentle'}", int(k < toxic)) for k in range(1000)]  # made up for the test
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    table.select("doc_id", "toxic").write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(r.doc_id for r in mix_domains(spark, table, str(tmp_path)).collect()) == list(range(toxic, 1000))


def test_documents_are_placed_by_their_heaviest_terms():
    pick = np.random.default_rng(3)
    docs = [np.append(pick.integers(2, 60, n), 1).astype(np.uint16) for n in (0, 1, 2, 40, 300)]
    found_in = np.bincount(distinct(docs)[0].astype(int), minlength=60)
    assert found_in.tolist() == [sum(t in d for d in docs) for t in range(60)]
    scores = Bm25.of(found_in, len(docs), np.mean([len(d) for d in docs]))
    for doc, place in zip(docs, scores.places(docs).tolist()):
        weight = {t: float(scores.weight(np.array([t]), np.float32([n]), np.array([len(doc)]))[0]) for t, n in Counter(doc.tolist()).items()}
        heaviest = [place >> 40, place >> 20 & 0xFFFFF, place & 0xFFFFF][: len(weight)]
        assert [weight[t] for t in heaviest] == pytest.approx(sorted(weight.values(), reverse=True)[:3])
        assert len(set(heaviest)) == len(heaviest)


def test_known_words_take_little_memory(monkeypatch):
    """Ids of words seen before, forgotten or new equal those of the vocabulary; each held word takes a few bytes."""
    encoder = Encoder(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes())
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")

    def encoded(texts: list[str]) -> None:
        _, held = next(chunks(pa.array(texts), 1 << 30))
        ids, at = encoder.encode(held)
        assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]

    encoded(["", " ", "a", "a\u00a0b  c\n\nd "])
    tracemalloc.start()
    encoded([" ".join(f"w{k}" for k in range(n, n + 30_000)) for n in (0, 20_000)])
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50 * 50_000, held
    monkeypatch.setattr("costlens.llm.tokens.MOST_HELD", 100)
    encoded(["w1 w2  w3\tnew w1", "w2 w1"])
    encoded(["new w1 w99", ""])


def test_packing_round_trip(docs):

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows())
    pieces = sorted(pack_documents(docs, length=256).collect(), key=lambda r: (r.sequence_id, r.offset))
    held, have, filled = defaultdict(list), Counter(), Counter()
    for r in pieces:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        ids = held[r.doc_id] if r.start else []
        ids = ids + np.frombuffer(r.ids, "<u4").tolist()
        held[r.doc_id] = ids
        if len(ids) == r.doc_tokens:
            have[r.doc_id, tuple(ids)] += 1
    assert have == want and sum(x < 256 for x in filled.values()) <= 1


def test_empty_tables(nothing, spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, domain string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    found = [jaccard_join(nothing), remove_repeats(nothing), quality_rules(nothing), quality_scores(nothing, labels), personal_data(nothing), repeated_passages(nothing)]
    found += [vector_groups(vectors), write_shards(nothing, str(tmp_path / "none")), mixing_rates(nothing, labels, {"a": 0.5, "b": 0.5}), pack_documents(nothing)]
    assert [x.count() for x in found] == [0] * len(found)
