"""Operators on whole corpora: mixture, token files, packing, search and near duplicates. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.llm import curriculum, near_duplicates, packing, token_files, topk
from churnforge.llm.components import connected_components
from churnforge.llm.tokens import text_encoder, tokenizer_path


def words(rng, n):
    return [rng.choice("ka lo mi ru te so".split()) + rng.choice("ba do fi gu".split()) + str(rng.randrange(40)) for _ in range(n)]


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice(["a", "b", "b", "b", None]), rng.randrange(0, 50)) for n in range(500)]
    rows += rows[:3] + [(None, "a", 7)]
    found = curriculum.plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["target"] <= 2 * by["size"]).all() and abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1e-6
    assert (abs(by["target"] - by["taken"]) <= 1).all()


def test_due_moment_inverts_the_integrated_schedule(spark):
    schedule = (2.0, 0.5, 1.0)
    times = np.linspace(0, 1, 21)
    fine = np.linspace(0, 1, 20_001)
    delivered = np.concatenate([[0], np.cumsum(np.interp((fine[1:] + fine[:-1]) / 2, [0, .5, 1], schedule))])
    shares = np.interp(times, fine, delivered / delivered[-1])
    df = spark.createDataFrame([(float(t), float(s)) for t, s in zip(times, shares)], "t double, share double")
    assert df.where(F.abs(curriculum.due_moment(F.col("share"), schedule) - F.col("t")) > 1e-3).count() == 0


def test_small_sources_are_spread_over_training(spark):
    rows = [(n, f"source {n:04}", 20) for n in range(1500)]
    found = curriculum.plan_mixture(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    moments = np.sort([moment for row in found.select("moments").collect() for moment in row.moments])
    assert len(moments) >= 1500 and len(set(moments)) == len(moments)
    assert max(np.histogram(moments, 10, (0, 1))[0]) < 0.2 * len(moments) and 0 < moments[0] and moments[-1] < 1


def test_mixture_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert curriculum.mix_documents(empty).count() == 0


TEXTS = ["a b", None, "", "Don't, stop.\nNow  twice \t x", "É" * 50 + " <|endoftext|> 12,5 İ.", "word " * 3000]


@pytest.mark.parametrize("plain_names", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_give_the_tokenizers_ids(name, plain_names):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path(name))
    whole.encode_special_tokens = plain_names
    for text in filter(None, [*TEXTS, "a <|endoftext|> b"]):
        assert np.frombuffer(text_encoder(tokenizer_path(name), plain_names)(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_small_caches_hold_few_words_and_give_the_same_ids():
    path, text = tokenizer_path("byte_bpe_50k.json"), " ".join(["É one", "two,", "three.\nfour"] * 3)
    assert text_encoder(path, cached_words=2)(text) == text_encoder(path)(text)


def test_token_files_round_trip(spark, tmp_path):
    encode = text_encoder(path := tokenizer_path("word_bpe_49k.json"))
    docs = spark.createDataFrame([(10 - n, t) for n, t in enumerate(TEXTS)] + [(None, "x")], "doc_id long, text string")
    index = token_files.write_token_files(docs, str(tmp_path / "files"), path, end_id=2, id_bytes=2)
    found = sorted(token_files.read_token_files(index).collect(), key=lambda r: r.start)
    start = 0
    for row, text in zip(found, ["x", *TEXTS[::-1]], strict=True):
        ids = encode(text or "") + (2).to_bytes(4, "little")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    assert [r.doc_id for r in found] == [None, 5, 6, 7, 8, 9, 10]


def test_bins_keep_every_limit():
    rng = np.random.default_rng(5)
    demands = np.column_stack([rng.integers(1, 101, 800), np.ones(800, int), rng.integers(0, 61, 800)])
    limits = np.array([100, 4, 60])
    bins, ranks = packing.fill_bins(demands, limits)
    sums = np.array([demands[bins == b].sum(axis=0) for b in range(bins.max() + 1)])
    assert (sums <= limits).all() and (sums[:, 1] > 0).all()
    assert all(sorted(ranks[bins == b]) == list(range((bins == b).sum())) for b in range(bins.max() + 1))
    assert len(sums) <= 1.15 * (demands / limits).sum(axis=0).max()


def test_every_token_lies_in_one_piece(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 3)), "doc_id long, text string")
    found = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1).toPandas()
    for _, doc in found.sort_values("start").groupby("doc_id"):
        assert doc["start"].tolist() == [0, *doc["length"].cumsum()[:-1]] and doc["length"].sum() == doc["doc_tokens"].iloc[0]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048


def test_sequences_follow_the_curriculum(spark):
    rng = random.Random(4)
    rows = [(n, "abc"[n % 3], " ".join(words(rng, rng.randrange(20, 200)))) for n in range(600)]
    mixed = curriculum.mix_documents(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    found = packing.pack_documents(mixed, tokenizer_path("byte_bpe_50k.json"), end_id=1, moment="moment").toPandas()
    assert found["length"].groupby(found["sequence_id"]).sum().max() <= 2048
    assert found["sequence_id"].rank().corr(found["moment"].rank()) > 0.95
    place = found["sequence_id"].rank(pct=True).groupby(found["doc_id"] % 3).mean()
    assert place[0] < place[2] - 0.05  # the first source fades out, the third comes in late
    passes = found[found["start"] == 0].groupby("doc_id")["sequence_id"].agg(["size", "nunique"])
    assert passes["size"].max() == 2 and (passes["size"] == passes["nunique"]).all()


def test_search_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 60)
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.2, (301, 9)).astype(np.float32)
    vectors[20:60] = vectors[100]  # ties beyond the rank that is asked for
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 9), (None, [1.0] * 9)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").createOrReplaceTempView("made_up_vectors")
    found = topk.quantised(spark.table("made_up_vectors"))
    blocks = found.count() // topk.BLOCK_VECTORS + 1
    result = defaultdict(list)
    for r in topk.search(topk.build_index(found, blocks), found.where("vec_id % 50 = 0"), blocks, 5).orderBy("query_id", "rank").collect():
        result[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    for query in range(0, 301, 50):
        scores = whole @ whole[query]
        order = [v for v in np.lexsort((np.arange(301), -scores)) if v != query][:5]
        assert result[query] == [(v, scores[v]) for v in order]
    assert len(result) == 7


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 140)] + [(7, n) for n in range(200, 260)] + [(7, 100), (3, 4), (4, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 7 for n in [7, *range(100, 141), *range(200, 260)]} | {3: 3, 4: 3}


def brute_force(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {n: {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if (w := (t or "").lower().split()) else set()
            for n, t in texts.items()}
    group = {n: n for n in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n", 4: "one two", 5: "One TWO", 6: "one"}
    for _ in range(6):
        base = words(rng, rng.choice([30, 80, 200]))
        for _ in range(25):  # copies of copies, so that some links lead through others
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(5))
            texts[len(texts) + 1] = " ".join(copy)
            base = copy if rng.random() < 0.3 else base
    docs = spark.createDataFrame([(n, t, 0) for n, t in texts.items()], "doc_id long, text string, band int")
    found = near_duplicates.near_duplicates(docs, shingle_words=3, percent=85).collect()
    expected = brute_force(texts, 3, 85)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert {r.doc_id for r in found if r.kept} == set(expected.values())


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(random.Random(2), 60))
    rows = [(1, text, "a"), (2, text, "b"), (3, "other words", "c"), (3, "other words", "c"), (None, text, "d"), (9, None, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    assert sorted((r.doc_id or 0, r.kept or "") for r in kept.collect()) == [(0, "d"), (1, "a"), (3, "c"), (9, "")]
