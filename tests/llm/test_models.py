"""Toxicity classifier, fill-in-the-middle examples and whitening. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.llm import infill, toxicity, whitening


def test_toxicity_of_held_out_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    found = toxicity.document_toxicity(spark, sf_mid).where("held_out").join(labels, "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[0, 0] >= 0.98 * (counts[0, 0] + counts.get((0, 1), 0))
    assert counts[1, 1] >= 0.6 * (counts[1, 1] + counts.get((1, 0), 0))


def mild_and_rude(rng):
    """Invented texts; rude ones hold one insult, glued to other letters."""
    rows = []
    for n in range(400):
        words = ["".join(rng.choices("aeioulmnrst", k=5)) for _ in range(30)]
        if n % 4 == 0:
            words[rng.randrange(30)] = "zwonk" + rng.choice("aeiou") * 2
        rows.append((n, " ".join(words), int(n % 4 == 0)))
    return rows


def test_toxicity_finds_parts_of_words(spark):
    rows = mild_and_rude(random.Random(5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("score", F.lit("x"))
    labels = docs.select("doc_id", F.col("label").alias("toxic"), "text")
    model = toxicity.fit_toxicity_model(docs.where("doc_id < 300"), labels)
    found = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [row[2] for row in rows]
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "x"), (2, "la " * 70_000 + "ZWONKII"), (3, "la " * 70_000)], "doc_id long, text string")
    assert [r.predicted for r in toxicity.score_toxicity(odd, model).collect()] == [0, 0, 0, 1, 0]


def test_toxicity_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for toxic in (None, 0, 1):
        labels = spark.createDataFrame([(1, toxic), (2, toxic)], "doc_id long, toxic int")
        assert toxicity.fit_toxicity_model(docs, labels) is None
    assert [r.score for r in toxicity.score_toxicity(docs, None).collect()] == [0, 0]
    assert toxicity.score_toxicity(docs.limit(0), None).count() == 0


def test_ngrams_do_not_depend_on_chunks(monkeypatch):
    text = "Some  words\nand É more " * 9
    whole = set(np.concatenate(list(toxicity.ngrams(text))))
    monkeypatch.setattr(toxicity, "CHUNK", 7)
    assert set(np.concatenate(list(toxicity.ngrams(text)))) == whole
    assert len(whole) <= sum(len(" " + " ".join(text.split()) + " ") - n + 1 for n in toxicity.LENGTHS)


@pytest.mark.parametrize("pattern", [None, r"\w+", r"(?s:.)", "zz"])
def test_index_finds_every_unit(pattern):
    rng, unit = random.Random(1), re.compile(pattern) if pattern else None
    for _ in range(200):
        text = "".join(rng.choices("ab é\n<P", k=rng.randrange(60)))
        starts = [m.start() for m in unit.finditer(text)] if unit else range(len(text))
        ends = [0, *starts[1:], len(text)] if starts else [0]
        index = infill.TextIndex(text, unit, block=rng.choice([1, 3, 7, 100]))
        assert [index.end(n) for n in range(index.size + 1)] == ends


def test_infills_restore_their_text(spark):
    rng, marks = random.Random(2), infill.InfillFormat(plain_percent=5, suffix_first_percent=50)
    texts = ["".join(rng.choices("<PSM> é\n", k=rng.randrange(12))) for _ in range(500)] + [None, "", "long text " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "a b"), (3, texts[3])], "doc_id long, text string")
    made = infill.infill_documents(docs.withColumn("form", F.lit(1)), marks, unit=r"\S+").collect()
    assert len(made) == len(texts) + 2
    for row, text in zip(sorted(made, key=lambda r: (r.doc_id is None, r.doc_id)), sorted([*texts[:4], texts[3]], key=texts.index) + texts[4:] + ["a b"]):
        text = text or ""
        assert marks.restore(row.text, row.form) == text
        if row.form != "plain":
            assert row.text.endswith(f"<M>{text[row.prefix_chars:row.prefix_chars + row.middle_chars]}")
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert infill.infill_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("aba", "c", "d"), ("xa", "ab", "d"), ("", "b", "c"), ("b", "abc", "d")])
def test_marks_must_not_overlap(marks):
    with pytest.raises(ValueError, match="overlap"):
        infill.InfillFormat(*marks)


def test_eigenpairs_of_close_values():
    rng = np.random.default_rng(3)
    values = np.sort(np.concatenate([[3, 2.99, 2.98, 2.98], rng.uniform(0, 2.97, 146)]))[::-1]
    axes = np.linalg.qr(rng.normal(size=(150, 150)))[0]
    matrix = (axes * values) @ axes.T
    found, vectors = whitening.leading_eigenpairs(lambda v: matrix @ v, 150, 4)
    assert np.abs(found - values[:4]).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13
    assert np.abs(np.abs(axes[:, :2].T @ vectors[:, :2]) - np.eye(2)).max() < 1e-11


def test_whitening_equals_a_dense_solution(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, .5, .1]).round(3)
    vectors[50:150] = vectors[7]  # copies count once in means and components
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)] + [(900, None, ""), (901, [1.0, None], ""), (902, [float("nan")] * 6, "")]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")).toPandas()
    whole = np.floor(vectors * 256)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (whole - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    made = found.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(300, 4)
    assert np.abs(np.abs(made) - np.abs(white)).max() < 1e-10
    assert np.abs(np.abs((made * white).sum(axis=0)) - (white * white).sum(axis=0)).max() < 1e-7  # one sign for all rows
    assert (found["n"] == len(fit)).all() and found["identity_error"].iloc[0] < 1e-10
    exact = ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert (found[found["component"] == 1].sort_values("vec_id")["deviation"] == exact).all()
    assert np.abs(found.groupby("component")["explained"].first() - values[::-1][:4] / values.sum()).max() < 1e-12


def test_whitening_of_odd_tables(spark):
    kind = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, []), (3, [float("inf")])], kind)).count() == 0
    alone = whitening.whiten(spark.createDataFrame([(1, [0.5]), (1, [0.5])], kind)).collect()
    assert [(r.n, r.deviation, r.whitened) for r in alone] == [(1, 0, None)] * 2
    huge = whitening.whiten(spark.createDataFrame([(None, [1e30, 2.0]), (2, [1.0])], kind)).collect()
    assert [r.deviation for r in huge] == [None] * 4
    assert sorted(round(r.whitened, 9) for r in huge if r.component == 1) == [-1, 1]
