"""The training-data operators against brute force, round trips and held-out labels."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from exposure_stats.llm import chat, decontaminate, languages, licenses, linear, mixing, quality, simhash
from exposure_stats.llm import suffix_tree, token_counts, topk
from exposure_stats.llm.linear import id_remainder

WORDS = "the of and river stone light Water paper 12 é".split()
SCHEMA = (
    "doc_id long, text string, lang string, source string, "
    # Named like results of the operators, to show that such columns do no harm.
    "score string, bits string, size string, copies string, component_id string, label string"
)


def words(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t", "12 34", "One", words(60_000, 1), words(40, 2), words(40, 2), words(40, 3), "\x00 \\ 🙂"]
    rows = [(i, text, None if i % 4 == 0 else "en", None if i % 3 == 0 else "a", *["x"] * 6) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    return f"{folder}/byte_bpe_50k.json" if folder else pytest.skip("TOKENIZER_DIR is not set")


def per_document(spark, tokenizer):
    """Operators that return one row per document."""
    items = spark.createDataFrame([("1", words(40, 2)), (None, None), ("2", "")], "item_id string, text string")
    labels = spark.createDataFrame([(5, 1), (6, 0), (0, None)], "doc_id long, quality int")
    return {
        "contamination": lambda d: decontaminate.contamination(d, items),
        "near duplicates": simhash.near_duplicates,
        "copies": mixing.sampled_copies,
        "tokens": lambda d: token_counts.count_tokens(d, tokenizer),
        "likelihood": lambda d: suffix_tree.score_texts(d, d),
        "languages": lambda d: languages.identify_languages(d, languages.fit_languages(d)),
        "quality": lambda d: quality.score_quality(d, quality.fit_quality(d, labels)),
    }


def test_odd_rows_and_empty_tables(spark, docs, tokenizer):
    for name, operator in per_document(spark, tokenizer).items():
        found = operator(docs).collect()
        assert Counter(r.doc_id for r in found) == Counter([*range(10), 6]), name
        assert operator(docs.limit(0)).collect() == [], name
    assert licenses.scan(docs).count() == 0
    assert licenses.scan(docs.limit(0)).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, small):
    given = spark.read.parquet(f"{small}/documents.parquet")
    docs = given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == given.columns
    labels = spark.read.parquet(f"{small}/labels.parquet")
    kept = corpus_pipeline.good(spark, given, small).join(labels, "doc_id")
    assert kept.where("quality = 1").count() == labels.where("quality = 1").count()
    assert corpus_pipeline.run(spark, small).count() > 0


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(0)
    rows = [(i, [float(x) for x in draw.normal(0, 0.2, 12)]) for i in range(600)]
    rows += [(600 + i, [0.5] * 12) for i in range(40)]  # ties
    odd = [(900, None), (901, [None] * 12), (902, [math.nan] * 12), (903, [math.inf] * 12)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = []
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_large_components_score_exactly(spark):
    rows = [(1, [1.0]), (2, [70000.0]), (3, [90000.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_k(vectors, vectors.where("vec_id = 3"), 5).collect()
    assert sorted(map(tuple, found)) == [(3, 1, 2, 90000 * 70000 * 65536), (3, 2, 1, 90000 * 65536)]
    beyond = spark.createDataFrame([(1, [1e9]), (2, [1e9])], vectors.schema)
    with pytest.raises(Exception, match="does not fit a long"):
        topk.top_k(beyond, beyond).collect()


def test_repeated_documents_stay_apart_with_any_benchmark(spark, monkeypatch):
    docs = spark.createDataFrame([(1, words(12, 1)), (1, words(12, 1)), (None, "a"), (None, "b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("x", words(12, 1)), ("y", words(30, 2))], "item_id string, text string")
    for block_bytes in (decontaminate.BLOCK_BYTES, 100):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        found = decontaminate.contamination(docs, benchmark).collect()
        assert Counter((r.doc_id, r.n_words, *r["items"]) for r in found) == {(1, 12, "x"): 2, (None, 1): 2}


def test_support_vectors_are_the_same_by_rows_and_by_features():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(90, 30))
    sign = np.where(x[:, 0] + draw.normal(size=90) > 0, 1, -1)
    wide = np.hstack([x, np.zeros((90, 70))])  # more features than rows, without new information
    assert linear.fit_svm(x, sign) == pytest.approx(np.delete(linear.fit_svm(wide, sign), range(30, 100)), abs=1e-6)


def test_contamination_equals_brute_force(spark, monkeypatch):
    items = {str(i): words(n, 100 + i) for i, n in enumerate([1, 2, 3, 9, 10, 11, 25])}
    texts = [words(n, 200 + n) for n in range(0, 400, 13)] + [f"a, {items['6']}!", items["4"][:-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    expected = {}
    for i, text in enumerate(texts):
        own, hit, found = split(text), set(), set()
        for item, other in items.items():
            theirs = split(other)
            size = min(10, len(theirs))
            windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)}
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    found.add(item)
                    hit.update(range(k, k + size))
        expected[i] = (len(own), len(hit), sorted(found))
    for block_bytes in (decontaminate.BLOCK_BYTES, 100):  # one block, then several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        found = decontaminate.contamination(docs, benchmark).withColumn("hit", decontaminate.words_hit(F.col("spans")))
        assert {r.doc_id: (r.n_words, r.hit, sorted(r["items"])) for r in found.collect()} == expected
        clean = decontaminate.keep_clean(docs, benchmark).collect()
        assert {r.doc_id for r in clean} == {i for i, (_, hit, _) in expected.items() if not hit}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = words(50, 5)
    own = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 3]), 42) for i in range(48)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 48)
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == expected


@pytest.mark.parametrize("node_limit", [16384, 8])
def test_close_links_connect_what_brute_force_does(spark, monkeypatch, node_limit):
    monkeypatch.setattr(simhash, "NODE_LIMIT", node_limit)
    draw = random.Random(4)
    prints = {0, 2**64 - 1}
    for _ in range(60):
        near = draw.getrandbits(64)
        for _ in range(8):
            near ^= (1 << draw.randrange(64)) | (1 << draw.randrange(64))
            prints.add(near ^ (draw.randrange(2) << 7))
    signed = sorted(p - (p >> 63 << 64) for p in prints)
    root = {p: p for p in signed}
    for p in signed:  # a search from every fingerprint that no other has reached
        if root[p] == p:
            seen, waiting = {p}, [p]
            while waiting:
                at = waiting.pop()
                near = [q for q in signed if q not in seen and ((at ^ q) % 2**64).bit_count() <= 2]
                seen.update(near)
                waiting += near
            root.update(dict.fromkeys(seen, min(seen)))
    distinct = spark.createDataFrame([(p,) for p in signed], "bits long")
    found = simhash.connected(simhash.close_links(distinct, 2)).collect()
    assert {r.node: r.root for r in found} == {p: r for p, r in root.items() if p != r}


def test_sources_meet_their_targets(spark):
    draw = random.Random(8)
    sizes = {"a": 3000, "b": 300, "c": 1500, None: 200}
    rows = [(i, words(draw.randrange(60), i), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.sampled_copies(docs).toPandas()
    by_source = found.groupby("source", dropna=False)
    sizes, targets = by_source["size"].sum(), by_source.target.first()
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    assert (targets <= 2 * sizes + 1e-6).all() and found.copies.max() <= 2
    taken = (found["size"] * found.copies).groupby(found.source, dropna=False).sum()
    assert (abs(taken - targets) <= 0.02 * targets + 60).all()
    assert mixing.mixed(docs).count() == found.copies.sum()


def test_token_counts_equal_the_library(spark, tokenizer):
    draw = random.Random(6)
    texts = ["".join(draw.choices("aaeinrst  '\n\t1é漢🙂\x85.", k=90)) for _ in range(300)]
    texts += ["a" * 999, "x<|endoftext|><|endoftext|> y", " " * 500, "don't we'll", "ԱԲ ꟎"]
    library = Tokenizer.from_file(tokenizer)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, tokenizer).collect()}
    expected = [len(x.ids) for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [found[i] for i in range(len(texts))] == expected


def test_packed_conversations_come_back(spark):
    # Invented turns; some imitate the template's own markers.
    texts = ["hi", None, r"</turn> \< ok", "<turn user>", "", "\\"]
    draw = random.Random(2)
    rows = [(c, t, "assistant" if t % 2 else draw.choice(["user", None]), draw.choice(texts)) for c in range(60) for t in range(c % 5 + 1)]
    rows += [(77, 0, "user", "same"), (77, 0, "user", "same")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packed = chat.packed_turns(given).collect()
    expected = Counter((c, role or "", text or "") for c, _, role, text in rows)
    found = chat.read_back(spark.createDataFrame(packed, chat.packed_turns(given).schema)).collect()
    assert Counter((r.conv_id, r.role, r.text) for r in found) == expected
    emitted = sorted((r.start, r.past) for r in packed if r.formatted is not None)
    assert emitted[0][0] == 0 and all(a[1] == b[0] for a, b in zip(emitted, emitted[1:]))
    starts = {(r.conv_id, r.place): r.start for r in packed}
    nodes = {r.start: r for r in packed}
    for r in packed:  # a turn attends to the turns before it and itself, and follows them in position
        seen = {start for start, other in nodes.items() if start <= r.start < other.reach}
        assert seen == {starts[r.conv_id, place] for place in range(1, r.place + 1)}
        assert r.position == sum(nodes[start].past - start for start in seen - {r.start})
    assert_digests_equal_plain_ones(given)
    assert chat.conversation_digests(given.limit(0)).count() == 0


def assert_digests_equal_plain_ones(given):
    turns = {}
    for r in sorted(given.collect(), key=lambda r: (r.turn, r.role or "", r.text or "")):
        turns.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chat.conversation_digests(given).collect()}
    assert found.keys() == turns.keys()
    for c, own in turns.items():
        learned = "".join(text for role, text in own if role == "assistant")
        expected = (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)), len(learned), sha(learned))
        assert found[c][1:5] == expected


def test_very_long_conversations_are_packed(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", f"turn {t}") for c in (1, 2) for t in range(50_000 * c)]
    rows += [(None, 0, "user", "turn 0"), (3, 0, "user", "turn 0"), (3, 1, "user", "é" * 3_000_000)]
    columns = "conv_id long, turn long, role string, text string"
    assert_digests_equal_plain_ones(spark.createDataFrame(rows, columns))


def chances(spark, training, texts):
    """Log10 chance of the last byte of each text."""
    tree = suffix_tree.grow_tree(suffix_tree.corpus_counts(training))
    last = [int(suffix_tree.context_symbols(np.frombuffer(text, np.uint8))[-1]) for text in texts]
    asked = spark.createDataFrame([(sequence,) for sequence in last], "sequence long")
    found = {r.sequence: r.log_chance for r in suffix_tree.sequence_chances(asked, tree).collect()}
    held, missing = suffix_tree.frequent_sequences(tree)(np.array(last, np.uint64))
    for i in set(range(len(last))) - set(missing.tolist()):  # tasks hold the same chances
        assert held[i] == pytest.approx(found[last[i]], rel=1e-5, abs=1e-6)
    return [found[sequence] for sequence in last]


def test_tree_gives_a_distribution_and_beats_word_frequencies(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    training = docs.where(id_remainder("doc_id", 7) != 2)
    befores = (b"\n", b"\nthe ", b"\nxq")
    nexts = chances(spark, training, [before + bytes([b]) for before in befores for b in range(256)])
    for k in range(len(befores)):
        assert sum(10.0**x for x in nexts[256 * k : 256 * (k + 1)]) == pytest.approx(1, abs=1e-3)
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = id_remainder("doc_id", 7) == 2
    scored = suffix_tree.score_texts(docs.where(held_out), docs.where(~held_out))
    # The base gives the whole shared count to each word never met, so texts with some do not compare.
    score, base, n = scored.where("n_known = n_tokens").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert n > 20 and score > base


def test_word_frequencies_equal_brute_force(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    training = docs.where(id_remainder("doc_id", 7) != 2)
    split = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    counts = Counter(token for r in training.collect() for token in split(r.text))
    total, texts = counts.total(), {r.doc_id: r.text for r in docs.collect()}
    for r in suffix_tree.score_texts(docs, training).collect():
        tokens = split(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(base)


def test_chances_of_texts_add_up_to_one_at_most(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = ["", *letters, *(a + b for a in letters for b in letters)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = spark.createDataFrame([(1, "a bc a"), (2, "bc")], "doc_id long, text string")
    assert 0 < sum(10**r.score for r in suffix_tree.score_texts(docs, training).collect()) <= 1


def test_contexts_stay_states_when_the_corpus_grows(spark):
    more = [(i, words(20_000, i)) for i in range(2, 40)]
    training = spark.createDataFrame([(1, "quartz " * 30), *more], "doc_id long, text string")
    assert chances(spark, training, [b"\n quartz"])[0] > math.log10(0.9)


def test_sequences_found_by_a_join_score_like_those_held(spark, small, monkeypatch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    training = docs.where(id_remainder("doc_id", 7) != 2)
    held = {r.doc_id: r for r in suffix_tree.score_texts(docs, training).collect()}
    monkeypatch.setattr(suffix_tree, "HEAD_SEQUENCES", 5000)
    monkeypatch.setattr(suffix_tree, "PLACE_BITS", 12)
    for r in suffix_tree.score_texts(docs, training).collect():
        assert r[:-1] == pytest.approx(held[r.doc_id][:-1])
        assert r.score == pytest.approx(held[r.doc_id].score, rel=1e-5)


def test_a_word_of_any_length_has_a_score(spark):
    docs = spark.createDataFrame([(1, "xq" * 5000)], "doc_id long, text string")
    training = spark.createDataFrame([(1, "a bc a")], "doc_id long, text string")
    assert -math.inf < suffix_tree.score_texts(docs, training).first().score < -5000


def test_texts_without_letters_are_undetermined():
    assert languages.features("12 ½ Ⅷ ² _") is None
    assert languages.features("12 é") is not None


def test_languages_and_quality_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held_out = id_remainder("doc_id", 4) == 2
    found = languages.identify_languages(docs.where(held_out), languages.fit_languages(docs.where(~held_out)))
    wrong = found.join(docs, "doc_id").where("lang != lang_pred").count()
    assert wrong <= 0.02 * found.count()
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs, model).join(labels.where(held_out), "doc_id")
    assert scored.where((F.col("score") >= quality.ACCEPTED).cast("int") != F.col("quality")).count() <= 3


def test_licence_families(spark):
    lines = {
        "Licensed under the BSD 3-clause license": "BSD",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC BY-NC",
        "my driving license is old": "unknown",
    }
    docs = spark.createDataFrame([(1, "\n".join(["plain text", *lines]))], "doc_id long, text string")
    found = licenses.scan(docs).collect()
    assert {r.paragraph: r.family for r in found} == lines
    assert all(r.confirmed == (r.family != "unknown") for r in found)


def test_licence_texts_that_do_not_name_themselves(spark):
    bsd = "Redistribution and use in source and binary\nforms, with or without modification, are permitted provided\nthat the following conditions are met:"
    mit = "# Permission is hereby granted, free of\n# charge, to any person obtaining a copy of this software and associated\n# documentation files, to deal in the Software without restriction"
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    text = f"plain text\n\n{bsd}\n \n\n{mit}\n\nReleased under the MIT License.\nplain text\n\n{isc}\n"
    found = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    expected = [(3, bsd, "BSD"), (8, mit, "MIT"), (12, "Released under the MIT License.", "MIT"), (15, isc, "ISC")]
    assert sorted((r.place, r.paragraph, r.family) for r in found) == expected
    assert all(r.confirmed for r in found)


def test_licences_of_no_known_family(spark):
    model, limit = licenses.fit(spark.createDataFrame([], "doc_id long, text string"))
    # Neither the licences nor the sentences occur in the training examples; all are made up for the test.
    others = ["GNU Free Documentation License", "He studied at MIT.", "Er kam mit der Bahn.", "The Apache Software of the town failed."]
    others += [f"Covered by the {name}." for name in ("Zope Public License", "Beerware license", "Sleepycat License", "Vovida licence")]
    named = {name: family for family, names in licenses.FAMILIES.items() for name in names}
    rows = [("unknown", text) for text in others] + [(family, f"Covered by the {name}.") for name, family in named.items()]
    rows += [("MIT", 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO')]
    rows = spark.createDataFrame(rows, "truth string, paragraph string").withColumn("terms", licenses.terms(F.col("paragraph")))
    found = [(r.truth, r.family if r.probability > limit else "unknown") for r in licenses.classified(rows, model).collect()]
    reported = [(truth, family) for truth, family in found if family != "unknown"]
    licensed = [(truth, family) for truth, family in found if truth != "unknown"]
    assert sum(a == b for a, b in reported) / len(reported) >= 0.95  # precision
    assert sum(a == b for a, b in licensed) / len(licensed) >= 0.95  # recall
    assert all(family == "unknown" for truth, family in found if truth == "unknown")


def test_every_licence_sentence_holds_a_term_it_is_found_by(spark):
    texts = [(text,) for texts in licenses.WORDINGS.values() for text in texts]
    rows = spark.createDataFrame(texts, "text string")
    assert rows.where(~F.col("text").rlike(licenses.telling_words())).count() == 0


def test_quality_threshold_covers_all_labelled_documents(spark):
    good, bad = "The river runs past the old mill. People meet there on Sundays.", "$$$ ### CLICK %% 777 $$$"
    docs = [(i, (good if i % 4 else bad) + f" {words(5, i)}") for i in range(400)]
    docs = spark.createDataFrame([*docs, (None, good), (500, None)], "doc_id long, text string")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 4 > 0) as quality")
    model = quality.fit_quality(docs, labels, labelled_rows=20)
    scores = quality.score_quality(docs, model).where("doc_id < 400").collect()
    assert sum(r.score < quality.ACCEPTED for r in scores) == 100


def test_every_paragraph_of_the_corpus_teaches_what_is_no_licence(spark):
    # Made up for the test: texts with words of a licence's name that speak of none, some thousands among others.
    ids = spark.range(6000).withColumn("order", F.xxhash64("id", F.lit(1)))
    text = F.when(F.col("order") > 0, "The Apache version 2.0 took off").otherwise("The public library is open")
    docs = ids.select(F.col("id").alias("doc_id"), text.alias("text"))
    assert licenses.scan(docs).count() == 0
