"""Per-document text operators against plain Python on small rows made for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from apotheca.llm import chat_format, license_match, mixing, quality, secret_scan, template_leaks, token_counts, toxicity

SCHEMA = "doc_id long, text string"
PROSE = "It was a bright cold day in spring and the clocks were all striking one after another while we walked home slowly"
#: Odd texts; the credentials in them are made up.
ODD = [
    None,
    "",
    " \n\t",
    PROSE,
    f"{PROSE}\n{PROSE}\nNew line | with # symbols\n\n",
    "Éa b " * 40,
    "x token=abc token: token: abcdefghijk ñ😀 PassWord=\"abcd1234=\" AKIAABCDEFGHIJKL1 " + "0a" * 20,
    "secret = deadbeefdeadbeefdeadbeefdeadbeefdead, aZ9kQ2mB7xW4tR8yL1nC5vP3 api_KEY:x",
    "under the mit license version 2 cc-by-nc CC BY NC under the under the MIT license. Apache License, Version 2",
    "word " * 30_000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(ODD), (3, PROSE)], SCHEMA)


def test_quality_counts(spark, docs):
    judged = docs.withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit("web"))
    for row in quality.judge_quality(judged).collect():
        text, found = row.text or "", row.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert found.n_dup_lines == sum(lines.values()) - len(lines)
        assert found.n_repeat_words == len(repeated)
        assert found.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (found.base_failed and found.kept)


def test_secrets_and_masks(docs):
    assigned = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    rows = secret_scan.find_secrets(docs).collect()
    for row in rows:
        text = row.text or ""
        named = [(m.start(), 0, "assign", m.end()) for m in assigned.finditer(text) if len(m[2]) >= 8]
        named += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        named += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [tuple(s) for s in row.secrets if s.kind != "entropy"] == sorted(named)
    assert ["aZ9kQ2mB7xW4tR8yL1nC5vP3"] == [r.text[s.start : s.end] for r in rows for s in r.secrets if s.kind == "entropy"]
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[7] == "[secret], [secret] api_KEY:x" and masked[0] is None and masked[4] == ODD[4]


def test_window_entropy_equals_recounting(spark):
    value = "aabbccddeeff00112233445566778899zzzzzzzzzzzz"  # made up
    entropy = lambda w: -sum(n / len(w) * np.log2(n / len(w)) for n in Counter(w).values())
    expected = max(entropy(value[i : i + 24]) for i in range(len(value) - 23))
    highest = lambda values: [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(secret_scan.highest_window_entropy(F.col("v"))).collect()]
    assert highest([value]) == pytest.approx([expected])
    rng = np.random.default_rng(6)
    values = ["".join(rng.choice(list("abcdefgh0123456789XYZ")[: 3 + n % 19], n)) for n in range(1, 120)]  # made up
    each = [max(entropy(v[i : i + 24]) for i in range(max(1, len(v) - 23))) for v in values]
    assert highest(values) == pytest.approx(each)


def test_long_strings_take_time_in_proportion(spark):
    rng = np.random.default_rng(7)
    long = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJ0123456789+/"), 300_000))  # made up, like an embedded image
    began = time.monotonic()
    found = secret_scan.find_secrets(spark.createDataFrame([(1, f"see {long} there")], SCHEMA)).first().secrets
    assert [(s.start, s.end) for s in found if s.kind == "entropy"] == [(4, 300_004)]
    assert time.monotonic() - began < 60


def test_columns_that_clash_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "token: abcdefghijk", 5, 6, "en", "web")], "doc_id long, text string, Secrets int, _secrets int, lang string, source string")  # a made-up credential
    assert secret_scan.mask_secrets(docs).first()[1:4] == ("[secret]", 5, 6)
    assert secret_scan.find_secrets(docs).columns == ["doc_id", "text", "_secrets", "lang", "source", "secrets"]
    assert quality.judge_quality(docs.withColumnRenamed("Secrets", "Quality")).columns.count("quality") == 1
    none = docs.limit(0)
    model = toxicity.fit_toxicity([], [])
    results = [
        secret_scan.find_secrets(none), secret_scan.mask_secrets(none), quality.keep_good_documents(none), license_match.find_licenses(none),
        template_leaks.find_leaks(none, none.withColumnRenamed("doc_id", "item_id")), toxicity.score_toxicity(none, model),
        chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_token_counts_equal_the_tokenizer(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    more = spark.createDataFrame([(90, "a <|endoftext|> b<|endoftext|>"), (91, "長い文章" * 500), (92, "長い文章" * 500)], SCHEMA)
    for row in token_counts.count_tokens(docs.union(more), path).collect():
        assert row.n_tokens == len(whole.encode(row.text or "", add_special_tokens=False).ids)


def test_license_phrases_and_notices(docs):
    for row in license_match.find_licenses(docs).collect():
        words = license_match.split_words(row.text or "")
        places = [(i, b) for p, b in license_match.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert row.licenses.n_words == len(words)
        assert sorted((p.start, p.label) for p in row.licenses.places) == sorted(places)
        assert not (row.licenses.spans and row.doc_id != 8)


def test_chats_read_back(spark):
    # turns made up to clash with the template's own marks
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[\\INST] ok"), (1, 2, None, None), (2, 5, "to[INST]ol", "<\\\\/s>"), (None, 1, "assistant", "x")]
    rows = {r.conv_id: r for r in chat_format.chat_digests(chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        learned = "".join(t for r, t in own if r == "assistant")
        assert rows[conversation].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in own))
        assert (rows[conversation].loss_chars, rows[conversation].loss_sha256) == (len(learned), digest(learned))


def test_reworded_benchmark_question_is_found(spark):
    question = "A train leaves Boston at 7 and travels 120 miles in 3 hours before it meets Anna at the old station"
    other = "So. " + question.replace("Boston", "Paris").replace("120", "95").replace("Anna", "Omar") + " today"
    docs = spark.createDataFrame([(1, other), (2, None), (3, ""), (4, PROSE), (None, question)], SCHEMA)
    asked = spark.createDataFrame([(1, question), (2, None), (3, "two words")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_changed) for r in template_leaks.find_leaks(docs, asked).collect()} == {(1, 1, 3), (None, 1, 0)}
    assert {r.doc_id for r in template_leaks.drop_leaks(docs, asked).collect()} == {2, 3, 4}


def test_short_benchmark_questions_are_found_inside_documents(spark):
    words = "Which old river runs past Anna and her small quiet house near town".split()
    questions = [(n, " ".join(words[:n])) for n in range(1, 14)]
    reworded = " ".join(words).replace("Anna", "Omar")
    docs = [(1, f"{PROSE}. {reworded} {PROSE}"), (2, f"{PROSE} {reworded} {PROSE}"), (3, PROSE), (4, f"{PROSE} 41 43 {PROSE}"), (5, "Then Anna old river runs")]
    asked = spark.createDataFrame([*questions, (20, "41 43"), (21, "43 41"), (22, " ".join(words) + " unlike the rest of it")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in template_leaks.find_leaks(spark.createDataFrame(docs, SCHEMA), asked).collect()}
    assert found == {(d, n) for d in (1, 2) for n in [*range(1, 14), 22]} | {(4, 20)}


def test_poisson_inversion_and_target_shares(spark):
    chance = (np.arange(20_000) + 0.5) / 20_000
    for mean in (0.2, 3.0, 900.0):
        counts = mixing.invert_poisson(np.full(len(chance), mean), chance)
        assert counts.mean() == pytest.approx(mean, rel=0.01) and counts.var() == pytest.approx(mean, rel=0.05)
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 5000, "big").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    shares = {r.source: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert shares["big"] == pytest.approx(3000, rel=0.1) and shares[None] == pytest.approx(3000, rel=0.15)
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_toxicity_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(docs.where(~held), labels.where(~held))
    # in this table, only English texts differ by their label
    scored = toxicity.score_toxicity(docs.where(held & (F.col("lang") == "en")), model).join(labels, "doc_id").select("toxicity", "toxic").toPandas()
    ranks, toxic = scored.toxicity.rank(), scored.toxic == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.9
    caught, left_alone = (scored.toxicity[toxic] >= 0.5).mean(), (scored.toxicity[~toxic] < 0.5).mean()
    assert caught > 0.8 and left_alone > 0.9


def test_toxicity_in_everyday_words_that_ordinary_texts_use_too(spark):
    # made-up texts: the same words in both classes, some of them more often in toxic ones
    rng = np.random.default_rng(4)
    words = [a + b for a in ("ba", "ko", "ri", "tu", "se", "mo") for b in ("lan", "der", "mit", "sog", "fen", "pur", "wick", "")]
    prose = lambda share: " ".join(rng.choice(words[:6] if rng.random() < share else words[6:]) for _ in range(60))
    toxic, ordinary = [prose(0.3) for _ in range(300)], [prose(0.02) for _ in range(300)]
    model = toxicity.fit_toxicity(toxic[100:], ordinary[100:])
    rows = spark.createDataFrame([*enumerate(toxic[:100] + ordinary[:100])], SCHEMA)
    scores = np.array([r.toxicity for r in toxicity.score_toxicity(rows, model).orderBy("doc_id").collect()])
    above, level = (compare(scores[:100, None], scores[None, 100:]).mean() for compare in (np.greater, np.equal))
    assert above + level / 2 > 0.9


def test_a_source_with_much_junk_does_not_set_its_own_limits(spark):
    # made-up junk: every third text is full of symbols
    texts = [" ".join(f"w{k}x{i}{' #' * (k % 3 == 0)}" for i in range(40)) for k in range(600)]
    rows = spark.createDataFrame([(k, t, "en", "web") for k, t in enumerate(texts)], SCHEMA + ", lang string, source string")
    assert {r.doc_id for r in quality.keep_good_documents(rows).collect()} == {k for k in range(600) if k % 3}


def test_random_strings_in_one_letter_case_and_short_ones_are_secrets(spark):
    # made-up credentials
    secrets = ["k3v9x2m7q4w8z1t6b5n0", "JBSW4Y3DPEHK7PXQ2TMN", "key-3ax6xnjp29jd6fds4gc373sg", "aZ9kQ2mB7xW4tR8yL1nC"]
    usual = ["some-article-about-spring-2024-edition", "internationalization2024", "2024-05-17-release-notes-v2", "CHAPTER-12-THE-OLD-HOUSE-1999"]
    rows = spark.createDataFrame([*enumerate(f"see {t} there" for t in secrets + usual)], SCHEMA)
    found = {r.doc_id: [r.text[s.start : s.end] for s in r.secrets] for r in secret_scan.find_secrets(rows).collect()}
    assert [found[k] for k in range(8)] == [[s] for s in secrets] + [[]] * 4


def test_licenses_that_differ_by_one_word(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "are made available under the terms of the Eclipse Public License 2.0": "epl",
        "Creative Commons CC0 1.0 Universal": "cc0",
    }
    notices |= {
        "Creative Commons Attribution 3.0 Unported License": "cc-by",
        "This work is licensed under the Creative Commons Attribution 3.0 Unported License": "cc-by",
        "Licensed under CC BY 3.0": "cc-by",
        "GNU General Public License v3": "gpl-3",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991": "gpl-2",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "lgpl",
        "BSD 3-Clause License": "bsd",
        "Mozilla Public License Version 2.0": "mpl-2",
        "Licensed under the Apache License, Version 1.0": "apache-1",
        "Licensed under the Apache License, Version 1.1": "apache-1.1",
    }
    rows = spark.createDataFrame([*enumerate(("This program is free software: " if "redistribute it" in n else "This program and the accompanying materials " if "Eclipse" in n else "") + n for n in notices)], SCHEMA)
    found = {r.doc_id: [s.label for s in r.licenses.spans] for r in license_match.find_licenses(rows).collect()}
    assert [found[k] for k in range(len(notices))] == [[label] for label in notices.values()]


def test_a_word_alone_removes_no_document(spark):
    docs = spark.createDataFrame([(1, "Do you know why the sky is blue"), (2, f"{PROSE} which old river runs past her quiet house")], SCHEMA)
    asked = spark.createDataFrame([(1, "Why?"), (2, "Which old river runs past her quiet house")], "item_id long, text string")
    assert {r.doc_id for r in template_leaks.drop_leaks(docs, asked).collect()} == {1}
    assert {(r.doc_id, r.item_id) for r in template_leaks.find_leaks(docs, asked).collect()} == {(1, 1), (2, 2)}


def test_numbers_alone_match_only_as_written(spark):
    asked = " ".join(str(n * n) for n in range(20, 40))
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"The table reads {asked} and ends."), (2, " ".join(str(7 * n + 1) for n in range(400)))], "doc_id long, text string"
    )
    assert [(r.doc_id, r.item_id) for r in template_leaks.find_leaks(docs, items).collect()] == [(1, 1)]
