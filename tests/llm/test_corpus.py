"""Corpus operators against brute force on small made-up tables with odd rows, and laws on the document table."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridescope.llm import conversations, exact_duplicates, fingerprints, language_model, near_duplicates, packing, repeated_passages
from ridescope.llm import secrets, sentencepiece_codec, toxicity
from ridescope.llm.common import prepare
from ridescope.llm.shingles import BLOCK, shingle_set, word_hashes
from ridescope.llm.tokens import PartTokenizer

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _id string, rank int, band int"


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles_of(text, size):
    words = words_of(text)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, copies, near copies, empty, blank, missing, very long, with odd characters."""
    rng = random.Random(3)
    made = [" ".join(rng.choice("red green blue one two three sun moon star É ß 中文 x1").strip() + str(rng.randrange(40)) for _ in range(60)) for _ in range(12)]
    near = [text.split() for text in made[:4]]
    for words in near:
        words[30] = "other"
    return [*made, *made[:3], *[" ".join(w) for w in near], "", None, " \n\t ", "one", "One", "a b", "long " * 40_000 + "end", "y" * (BLOCK + 9) + " z", made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    prepare(spark)
    rows = [(i, text, None, "s", len(text or ""), "clash", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[1], None, None, None, None, None, None)], SCHEMA)


def test_shingles_match_brute_force(texts):
    for text in texts:
        assert len(word_hashes(text)) == len(words_of(text))
        assert len(shingle_set(text, 3)) == len(shingles_of(text, 3))
    assert word_hashes("ÀB b").tolist() == word_hashes("Àb\x0bB").tolist() and word_hashes("à") != word_hashes("À")


def test_near_duplicates_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect()}
    sets, group = [shingles_of(text, 3) for text in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    for i, own in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(own), group[i], group[i] == i)
    assert got[None].component_id in (None, 1)


def test_near_duplicates_with_leading_null_texts_and_a_shared_doc_id(spark, texts):
    """Made-up rows, one to a partition: two different texts share doc_id 5, and a copy with a word more belongs to one of them."""
    prepare(spark)
    rows = [(9, None), (8, None), (5, texts[0]), (5, texts[1]), (1, texts[0] + " more"), (7, ""), (5, texts[0])]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7), words=3).collect()
    assert sorted((r.doc_id, r.component_id, r.n_shingles) for r in got) == sorted(
        (i, 1 if text and text.startswith(texts[0]) else i, len(shingles_of(text, 3))) for i, text in rows)


def test_near_duplicates_find_pairs_among_many_texts_of_one_template(spark):
    """Made-up texts with four words of a template replaced each; only those that share three of the places are similar enough."""
    prepare(spark)
    rng, places = random.Random(8), []
    while len(places) < 600:
        twin = len(places) % 20 == 0 and len(places) > 0
        new = {*rng.sample(sorted(places[-1]), 3), rng.randrange(1, 67)} if twin else set(rng.sample(range(1, 67), 4))
        if len(new) == 4 and all(len(new & old) < 3 for old in places[:len(places) - twin]) and (not twin or new != places[-1]):
            places.append(new)
    made = [" ".join(f"new{i}x{w}" if w % 3 == 0 and w // 3 in own else f"word{w}" for w in range(202)) for i, own in enumerate(places)]
    order = rng.sample(range(600), 600)
    docs = spark.createDataFrame([(order[i], text) for i, text in enumerate(made)], "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=3, percent=85).collect()}
    pairs = {order[i]: min(order[i], order[i - 1]) for i in range(20, 600, 20)} | {order[i - 1]: min(order[i], order[i - 1]) for i in range(20, 600, 20)}
    assert got == {i: pairs.get(i, i) for i in range(600)}


def test_exact_duplicates_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    groups[texts[1]].append(None)
    for text, ids in groups.items():
        largest = max(i for i in ids if i is not None)
        for i in ids:
            assert got[i][1:] == (largest, len(ids), i == largest, hashlib.sha256(text.encode()).hexdigest())


def test_toxicity_learns_stems_and_pairs(spark):
    """The insults are made up for the test; half of the texts to score use endings not seen in training."""
    prepare(spark)
    rng, rows, labels = random.Random(1), [], []
    for i in range(900):
        words = [rng.choice(["sky", "tree", "road", "song", "lamp"]) + rng.choice("abcdefgh") for _ in range(30)]
        toxic = i % 3 == 0
        if toxic:
            words[5:7] = ["grumf" + rng.choice("abcdefghij"), "zorkel" + rng.choice("klmnopq")]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id bigint, text string")
    got = toxicity.toxicity(docs, spark.createDataFrame([*labels, (5000, None)], "doc_id bigint, toxic int")).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 901
    aside = [r for r in got if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 3 == 1 for r in aside)
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in aside]) > 0.98
    alone = toxicity.toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert alone.where("predicted = 1").count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    cases = Counter((labels[r.doc_id], r.predicted) for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels)
    assert cases[1, 1] / (cases[1, 1] + cases[1, 0]) > 0.8 and cases[0, 1] / (cases[0, 0] + cases[0, 1]) < 0.01


def test_packing_is_a_round_trip(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces, own = packing.pack(docs, file, end_id=2, window=512).collect(), PartTokenizer(file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    assert set(by_doc) == {None, *range(len(texts))}
    for i, text in enumerate(texts):
        ids, at = np.array([*own.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in sorted(by_doc[i], key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + piece.length].tobytes()))
            at += piece.length
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for piece in sorted(members, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 512


def test_packing_repeated_rows_and_padding(spark):
    """Made-up texts, some in repeated rows: every row is packed once, and few sequences are not full."""
    prepare(spark)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(11)
    rows = [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 700)))) for i in range(150)]
    rows += [rows[3]] * 9 + [rows[40], (None, rows[5][1]), (None, rows[5][1]), (0, rows[5][1]), (None, None), (None, "")]
    tokens = [len(ids) + 1 for ids in PartTokenizer(file).encode([text or "" for _, text in rows])]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5), file, end_id=2, window=512).toPandas()
    assert pieces.length.sum() == sum(tokens)
    assert pieces[pieces.start == 0].groupby("doc_id", dropna=False).size().to_dict().get(3) == 10
    sizes = pieces.groupby("sequence_id").length.sum()
    assert (pieces.groupby("sequence_id").apply(lambda p: sorted(zip(p.offset, p.length)), include_groups=False)
            .map(lambda p: all(a + n == b for (a, n), (b, _) in zip(p, p[1:])) and p[0][0] == 0)).all()
    padded = sum(0 if n & (n - 1) == 0 else 512 - n for n in sizes)
    assert padded <= 0.02 * sum(tokens)


def test_packing_plan_uses_nothing_twice():
    histogram = np.random.default_rng(0).integers(0, 400, 65)
    histogram[0] = 9
    lengths, repeats, counts = packing.plan(histogram)
    used = np.bincount(lengths.ravel(), (repeats * counts[:, None]).ravel(), 65)
    assert ((lengths * repeats).sum(axis=1) == 64).all() and (used[1:] <= histogram[1:]).all() and len(counts) > 20


def test_exact_duplicates_find_wanted_texts_without_shuffling_them(spark):
    prepare(spark)
    rows = spark.range(2000).select(F.col("id").alias("id_key"), F.xxhash64("id").alias("text_key"), F.repeat(F.lit("long "), 9).alias("text"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_duplicates._marked(rows, rows.where("id_key % 10 = 0").select("text_key"))
        kept = {r.id_key for r in found.collect()}
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert kept >= set(range(0, 2000, 10)) and len(kept) < 210


def test_secret_rules_and_masking(spark):
    """All credentials here are made up for the test."""
    prepare(spark)
    key = "0123456789abcdef0123456789"
    cases = {f"x token = \"{key}\" y": 2, "PASSWORD:hunter22!": 1, "password = token: abcdefgh": 0, "\u017Fecret=abcdefgh": 0, "to\u212Aen=abcdefgh": 0,
             "AKIA" + "Z9" * 8: 1, "AKIAZ9": 0, "é" * 9 + key: 1, "": 0, "plain text": 0}
    docs = spark.createDataFrame([(i, text, len(text), "kept") for i, text in enumerate(cases)] + [(99, None, None, None)], "doc_id bigint, text string, n_chars bigint, starts string")
    for text, number in cases.items():
        assert len(secrets.rule_spans(text)) == number, text
    got = {r.doc_id: r for r in secrets.secret_spans(docs).collect()}
    assert [len(got[i].starts) for i in range(len(cases))] == list(cases.values()) and got[99].starts == []
    masked = {r.doc_id: r for r in secrets.without_secrets(docs).collect()}
    assert masked[0].text == "x [SECRET]\" y" and masked[0].n_chars == 13 and masked[0].starts == "kept" and masked[99].text is None


def test_character_network_separates_held_out_findings():
    """Keys and ordinary numbers, both made up for the test."""
    rng = random.Random(5)
    keys = [secrets.snippet(t := f"the value {''.join(rng.choice('0123456789abcdef') for _ in range(40))}", 10, len(t)) for _ in range(400)]
    mails = [secrets.snippet(t := f"write to {''.join(rng.choice('klmnopq') for _ in range(8))}.{rng.randrange(99)}@mail.example.com", 9, len(t)) for _ in range(400)]
    codes, labels = secrets.encode([x for pair in zip(keys, mails) for x in pair]), np.tile([1.0, 0.0], 400)
    order = np.random.default_rng(0).permutation(800)
    net = secrets.fit(codes[order[:600]], labels[order[:600]])
    found = net.probabilities(codes[order[600:]]) >= net.threshold
    assert (found == (labels[order[600:]] == 1)).mean() > 0.97


def test_secrets_behind_long_names_are_found(spark):
    """Names and values are made up for the test. No rule covers the last name."""
    prepare(spark)
    rng = random.Random(6)
    values = ["".join(rng.choice("0123456789ABCDEFGHJK") for _ in range(24)) for _ in range(401)]
    parts = ["DATABASE", "CONNECTION", "PRIMARY", "SERVICE", "ORDER", "CACHE", "PASSPHRASE", "REGION"]
    names = ["_".join(rng.sample(parts, 3)) for _ in range(800)]
    texts = [f"set {a}_TOKEN={value} and {b}=disabled, or token: {value[::-1]} here" for a, b, value in zip(names, names[400:], values[:400])]
    long = "DATABASE_CONNECTION_PRIMARY_PASSPHRASE="
    net = secrets.learn(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"))
    assert secrets._spans(f"set {long}{values[400]} here", net) == [(4, 28 + len(long), 3)]


@pytest.mark.parametrize("more", [{}, {"lesson_rows": 500}])
def test_secrets_are_learned_from_all_texts(spark, more):
    """Secrets made up for the test. One in thirty looks like a word, too few for the windows that the network starts from."""
    prepare(spark)
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(9)) for _ in range(6000)]
    texts = [f"{words[i]} {words[-i]} token: {words[i // 2] if i % 30 == 0 else ''.join(rng.choice('0123456789XYZ') for _ in range(20))} ends" for i in range(3000)]
    net = secrets.learn(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string"), sample_rows=60, **more)
    values = [secrets.snippet(f"{value} ends", 0, len(value)) for value in (text.split()[3] for text in texts)]
    assert (net.probabilities(secrets.encode(values)) >= net.threshold).mean() >= secrets.RECALL - 0.001


def test_windows_of_running_text_are_read_as_single_ones():
    """Made-up texts with candidates at both ends, long ones, and none."""
    texts = ["abcdef", "", "é x " + "k1" * 90 + "\n" + "Z" * 33, "to a@b.example, 12345", "9" * 23 + " \U0001F600 secret_name"]
    codes, offsets = secrets.lay_out(texts)
    starts, ends = secrets.runs_of_candidates(codes)
    wanted = [(at + a, at + b) for text, at in zip(texts, offsets) for a, b in secrets.candidates(text)]
    assert [*zip(starts, ends)] == wanted
    owner, at, stops = secrets.windows(starts, ends)
    assert len(set(owner)) == len(wanted) and all(stops[owner == i].max() == end for i, end in enumerate(ends))
    of = np.searchsorted(offsets, at, side="right") - 1
    single = secrets.encode([secrets.snippet(texts[i], a - offsets[i], ends[n] - offsets[i]) for i, a, n in zip(of, at, owner)])
    found = secrets.snippets(codes, at, stops)
    inside = [n for n, stop in enumerate(stops) if stop == ends[owner[n]] or stop - at[n] == secrets.WITHIN]
    assert len(inside) == len(at) and (found == single).all()
    random_net = np.random.default_rng(4)
    net = secrets.CharacterNetwork(*(random_net.normal(size=shape) for shape in ((len(secrets._ALPHABET) + 2, 8), (40, 16), 16, 48, 1)))
    assert np.allclose(net.text_logits(codes, at, stops), net.logits(single), atol=1e-4)


def test_secret_threshold_keeps_the_stated_recall():
    """A tenth of the made-up secrets look like ordinary words."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(8)) for _ in range(900)]
    made = [(word, 0.0) for word in words[:800]] + [(word, 1.0) for word in words[800:840]] + [("".join(rng.choice("0123456789XYZ") for _ in range(20)), 1.0) for _ in range(360)]
    rng.shuffle(made)
    codes, labels = secrets.encode([secrets.snippet(s, 0, len(s)) for s, _ in made]), np.array([label for _, label in made])
    net = secrets.fit(codes, labels)
    aside = (np.arange(len(made)) % 4 == 0) & (labels == 1)
    assert (net.probabilities(codes[aside]) >= net.threshold).mean() >= secrets.RECALL
    assert secrets.candidates("my hunterxyz") == [(3, 12)]


def test_fingerprints_estimate_likeness(docs, texts):
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    rows = [*sorted(enumerate(texts), reverse=True), (None, texts[1])]
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles_of(text, 5), shingles_of(edited, 5)
        assert abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.12
    assert got[0].fingerprint == got[12].fingerprint


def test_fingerprints_are_kept_in_half_a_byte_a_bin():
    assert len(fingerprints.packed(fingerprints.fingerprint("one two three"))) == fingerprints.BINS // 2


def test_language_scores_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in language_model.language_scores(docs).collect()}
    corpus = [words_of(text) for text in [*texts, texts[1]]]
    one, two = Counter(w for ws in corpus for w in ws), Counter(p for ws in corpus for p in zip(ws, ws[1:]))
    total = sum(one.values())
    for i, words in enumerate(corpus[:-1]):
        own_one, own_two, score = Counter(words), Counter(zip(words, words[1:])), 0.0
        for before, word in zip([None, *words], words):
            pair = two[before, word] - own_two[before, word]
            if before is not None and pair > 0:
                score += math.log(pair / (one[before] - own_one[before]))
            else:
                score += math.log(max(one[word] - own_one[word], 0.5) / max(1, total - len(words))) + (math.log(0.4) if before is not None else 0)
        assert got[i].words == len(words) and got[i].log_score == pytest.approx(score, abs=1e-6)


def test_repeated_passages_keep_the_first(spark):
    prepare(spark)
    passage = " ".join(f"word{i} goes here." for i in range(20))
    rows = [(3, f"Intro three. {passage} Outro three."), (1, f"Begin one.\n{passage.upper()}\nEnd one."), (2, "Begin one. Short repeat."), (4, None), (5, ""), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    assert len(got) == 6 and all(got[i].starts == [] for i in (1, 2, 4, 5, None))
    assert rows[0][1][got[3].starts[0]:got[3].ends[0]] == passage and got[3].first_doc_ids == [[1]] and got[3].removed_chars == len(passage)


def test_sentencepiece_parity_and_round_trip(docs, texts):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original, ids = SentencePieceProcessor(model_file=file), sentencepiece_codec.encode(docs, file)
    got, back = {r.doc_id: r.ids for r in ids.collect()}, {r.doc_id: r.text for r in sentencepiece_codec.decode(ids, file).collect()}
    for i, text in enumerate(texts):
        assert got[i] == original.encode(text or "") and back[i] == (text or "")
    assert sentencepiece_codec.token_report(docs, file).where("not round_trip").count() == 0


def test_only_whole_conversations_stay(spark):
    """Chat turns made up for the test: logs 1 and 2 are beginnings of 3, log 4 equals it, log 5 differs."""
    prepare(spark)
    turns = [("user", "Hi"), ("assistant", "Hello"), ("user", None), (None, "Bye")]
    logs = {1: turns[:1], 2: turns[:3], 3: turns, 4: turns, 5: [("user", "Hi"), ("assistant", "Hey")], None: turns[:1]}
    rows = [(conv, i, *turn) for conv, log in logs.items() for i, turn in enumerate(log)]
    frame = spark.createDataFrame([*rows, rows[0]], "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in conversations.formatted_conversations(frame).collect()}
    assert set(got) == {3, 5} and (got[3].turns, got[3].copies) == (4, 2)
    assert got[5].text == "<|user|>\nHi<|end|>\n<|assistant|>\nHey<|end|>\n"


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_root, docs):
    folder = f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0
    pieces = corpus_pipeline.run(spark, folder)
    assert 0.7 * 200 < pieces.select("doc_id").distinct().count() < 200
