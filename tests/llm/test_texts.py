"""Operators on single texts: secrets, licences, languages, quality and fingerprints. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.llm import credentials, fingerprints, language, licenses, quality

DOC = "doc_id long, text string, lang string, source string, spans int, score string"


def documents(spark, texts, lang="en"):
    """Rows with ids from 1, and columns that operators make themselves."""
    return spark.createDataFrame([(n, text, lang, "s", 0, "x") for n, text in enumerate(texts, 1)], DOC)


def test_guesses_prefer_structure():
    cost = credentials.guesses_log10
    assert cost("") == 0
    assert cost("password") < 1 < cost("password1987") < cost("x9$Qv!2mZr")
    assert cost("aaaaaaaaaaaa") < 3 and cost("qwertyuiop") < 3 and cost("2024-05-17") < 6
    assert cost("x9$Qv!2mZr" * 3000) > 1000  # long values are scored whole


def test_secrets_by_kind(spark):
    texts = [
        'x token = "24be64439e3e49cf46b2d7c90f3602a3" y',  # an invented token
        "pwd: x9$Qv!2mZr(7", "pwd: changeme", "password=abc", "é AKIA" + "A1" * 8, "toKen:abcdef ſecret=abcdefgh", None, "",
    ]
    rows = [r for r in credentials.scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert [r.spans for r in rows] == [
        "assign:2:43,hex:11:43", "guess:5:17", "", "", "access:2:22", "assign:0:12", "", ""]
    assert [r.n_assign for r in rows] == [1, 0, 0, 0, 0, 1, 0, 0]
    assert credentials.mask_secrets(texts[0]) == 'x [SECRET]" y'


def test_secrets_reach_to_the_end_of_their_value():
    # Invented credentials whose start alone fits a fixed pattern.
    texts = {'password="correct horse battery staple" x': '[SECRET]" x', "token: abcdef9#Horse!battery x": "[SECRET] x"}
    assert {text: credentials.mask_secrets(text) for text in texts} == texts
    assert credentials.joined_spans(credentials.find_secrets([*texts][1])) == "assign:0:14,guess:7:28"


@pytest.mark.parametrize("before", [
    "SECRET_KEY = '", "aws_secret_access_key = ", "access_key: ", "secretKey=", "SecretAccessKey: ", "SECRETKEY=", "Secret access key: ",
    "password_value:\t", "pwd" + " " * 20 + "=" + " " * 20, '"client_secret"\t: "', "url: db.password=", "api-key: ", "token2=",
])
def test_names_that_announce_a_credential(before):
    value = "x9$Qv!2mZr(7"  # an invented credential
    quote = before[-1] if before[-1] in "\"'" else ""
    assert value not in credentials.mask_secrets(before + value + quote)


def test_other_names_announce_nothing():
    for text in ("Credentials: https://www.example.org/about, see there", "secretary: x9$Qv!2mZr(7", "tokenizer = x9$Qv!2mZr(7", "the secret is x9$Qv!2mZr(7", "key: x9$Qv!2mZr(7"):
        assert credentials.mask_secrets(text) == text


def test_links_with_a_user_or_parameters_may_hold_a_secret():
    for link in ("https://user:x9$Qv2mZr7@example.org/", "https://example.org/?key=x9$Qv2mZr7"):  # invented credentials
        assert credentials.mask_secrets(f"credentials: {link}") == "credentials: [SECRET]"


def test_licences(spark):
    texts = ["All RIGHTS reserved. This work is licensed under the GNU General Public License, version 3! all rights reserved",
             "Code was released under the MIT License today", "the mit is under a tree", "cc by", None]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in rows] == [
        (18, 3, 0, 15), (8, 0, None, None), (6, 0, None, None), (2, 1, 0, 0), (0, 0, None, None)]
    assert [(r.base_labels, r.labels) for r in rows][1:4] == [("", "mit"), ("", ""), ("cc-by", "cc-by")]
    assert rows[0].base_labels == "gpl,reserved" and "gpl-3.0" in rows[0].labels


def test_every_statement_of_a_long_file_counts(spark):
    file = " ".join(f"{text}. Some words between." for _, text, _ in licenses.TEMPLATES)
    notices = [text for label, text, _ in licenses.TEMPLATES if label in ("mit", "bsd")]
    prose = ["it is licensed under the version of this work", "apache license"] * 20
    rows = licenses.scan_licenses(documents(spark, [file, " ".join([*notices, licenses.TEMPLATES[2][1]]), *prose])).orderBy("doc_id").take(2)
    assert {label for label, _, _ in licenses.TEMPLATES} <= set(rows[0].labels.split(","))
    assert rows[1].labels == "apache-2.0,bsd,mit"


def longest_match_phrases(text: str, sample: str) -> int:
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_equal_a_search_in_the_sample():
    rng = random.Random(3)
    sample = "".join(rng.choices("abcde ", k=700))
    parser = language.LanguageParser(sample)
    for text in ("".join(rng.choices("abcde z", k=300)) for _ in range(10)):
        blocks = np.full((language.BLOCK, 1), -1, np.int32)
        blocks[:len(text), 0] = language._codes(text)
        assert parser.phrases(blocks)[0] == longest_match_phrases(text, sample)


def test_languages_of_held_out_documents(spark, sf_mid):
    found = language.document_languages(spark, sf_mid).where("held_out")
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where("lang is not null")
    assert found.join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    samples = (("a", "abab" * 100), ("b", "xyxy" * 100))
    rows = language.identify_languages(documents(spark, ["abba", "123 !", "", None, "xyx" * 9000]), samples).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["a", "und", "und", "und", "b"]
    assert language.identify_languages(documents(spark, ["abba"]), ()).first().lang_pred == "und"


def test_short_titles_in_a_script_of_many_characters(spark):
    rng = random.Random(5)
    han = [chr(0x4E00 + n) for n in range(2000)]  # invented texts: characters at random, some far commoner than others
    weights = [1 / (n + 1) for n in range(len(han))]
    samples = (("de", "der schnelle Fuchs läuft über die Straße und grüßt den Hund. " * 8), ("zh", "".join(rng.choices(han, weights, k=3000))))
    titles = ["".join(rng.choices(han, weights, k=8)) for _ in range(300)]
    found = language.identify_languages(documents(spark, titles), samples).groupBy("lang_pred").count().collect()
    assert {r.lang_pred: r["count"] for r in found} == {"zh": 300}


def test_quality_on_labels_left_out(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_quality_model(docs, labels.where("doc_id % 3 <> 0"))
    found = quality.score_quality(docs, model).join(labels.where("doc_id % 3 = 0").withColumnRenamed("quality", "label"), "doc_id")
    counts = {(r.label, r.accepted): r["count"] for r in found.groupBy("label", "accepted").count().collect()}
    assert counts[1, True] >= 0.97 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.85 * (counts[0, False] + counts.get((0, True), 0))


def test_samples_keep_their_size_at_any_scale(spark):
    ids = spark.range(10_000_000).withColumnRenamed("id", "doc_id")
    assert 2 <= ids.where(quality.in_sample(6_000, 6_600_000_000)).count() <= 25  # 9 are expected
    assert ids.where(quality.in_sample(6_000, 10)).count() == 10_000_000


def test_quality_without_labels_keeps_worded_texts(spark):
    docs = documents(spark, ["some words", " ", None], lang=None)
    empty = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, empty)
    assert model is None
    assert [r.accepted for r in quality.score_quality(docs, model).orderBy("doc_id").collect()] == [True, False, False]
    assert quality.keep_good_documents(docs, model).count() == 1


def test_anchors_are_closed_syncmers(spark):
    words = "one two three four five six seven eight nine ten".split()
    df = fingerprints.with_anchors(documents(spark, [" ".join(words), "a b", ""]), "text", "anchors")
    pairs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:]))], "i int, a string, b string")
    hashes = [r[0] for r in pairs.orderBy("i").select(F.xxhash64(F.xxhash64("a"), F.xxhash64("b"))).collect()]
    expected = [i for i in range(len(words) - 3) if min(hashes[i], hashes[i + 2]) <= hashes[i + 1]]
    found = [r.anchors for r in df.orderBy("doc_id").collect()]
    assert [a.position for a in found[0]] == expected
    assert [len(a) for a in found[1:]] == [1, 0]


@pytest.mark.parametrize("per_range", [3, 2000])
def test_next_text_follows_descending_ids(spark, monkeypatch, per_range):
    monkeypatch.setattr(fingerprints, "RANGE_DOCUMENTS", per_range)
    docs = spark.createDataFrame([(n * n, f"text {n}") for n in range(30)], "doc_id long, text string")
    found = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert found == {n * n: f"text {(n - 1) % 30}" for n in range(30)}
    close = docs.select((F.lit(2**60) + F.sqrt("doc_id").cast("long")).alias("doc_id"), "text")  # as doubles many are equal
    found = {r.doc_id - 2**60: r.next_text for r in fingerprints.with_next_text(close).collect()}
    assert found == {n: f"text {(n - 1) % 30}" for n in range(30)}


def test_fingerprints_survive_edits(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").where("n_chars > 500")
    means = fingerprints.compare_with_edits(docs).agg(F.avg("near_edited"), F.avg("near_next")).first()
    assert means[0] > 0.25 and means[1] < 0.05
    odd = spark.createDataFrame([(1, None), (2, "a b c d e f"), (2, "a b c d e f"), (None, "")], "doc_id long, text string")
    rows = fingerprints.compare_with_edits(odd).collect()
    assert len(rows) == 4 and len({r.fingerprint for r in rows if r.doc_id == 2}) == 1


def test_likeness_sees_order_and_small_edits(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(20_000)]
    unspaced = "".join(rng.choices("abcdefghijklmnop", k=1000))
    pairs = [(words, words), (words, words[10_000:] + words[:10_000]), (words, words[:9_000] + words[:50] + words[9_050:]),
             (words, ["new"] + words), ([unspaced], [unspaced[:500] + "z" + unspaced[501:]]), ([], []), (["a"], [])]
    df = spark.createDataFrame([(n, " ".join(a), " ".join(b)) for n, (a, b) in enumerate(pairs)], "n int, a string, b string")
    for name in ("a", "b"):
        df = fingerprints.with_sketch(fingerprints.with_anchors(df, name, "anchors"), "anchors", f"{name}_sketch").drop("anchors")
    rows = fingerprints.with_likeness(df, "a_sketch", "b_sketch", "likeness").orderBy("n").collect()
    same, swapped, replaced, shifted, one_character, empty, one_empty = (r.likeness for r in rows)
    assert same == empty == 1 and one_empty == 0
    assert 0.4 < swapped < 0.6 and 0.98 < replaced < 1 and 0.99 < shifted < 1 and 0.95 < one_character <= 1
    assert len(rows[0].a_sketch) > 1000


def test_likeness_equals_a_comparison_of_sets(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    df = spark.createDataFrame(list(zip(texts, texts[1:] + texts[:1])), "a string, b string")
    for name in ("a", "b"):
        df = fingerprints.with_anchors(df, name, f"{name}_anchors")
        df = fingerprints.with_sketch(df, f"{name}_anchors", f"{name}_sketch")
    for row in fingerprints.with_likeness(df, "a_sketch", "b_sketch", "likeness").collect():
        a, b = ({h.hash >> 32: h.position for h in reversed(anchors)} for anchors in (row.a_anchors, row.b_anchors))
        span = max([1, *a.values(), *b.values()])
        expected = sum(1 - abs(a[h] - b[h]) / span for h in a.keys() & b.keys()) / len(a | b) if a | b else 1
        assert row.likeness == pytest.approx(expected)
