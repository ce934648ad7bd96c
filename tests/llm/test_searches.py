import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwatch.llm.components import connected_components
from barwatch.llm.jaccard_join import COORDINATES, describe_sets, first_pairs, least_difference, parity, plausible, remaining_pairs, similar_groups
from barwatch.llm.nearest_vectors import nearest_vectors
from barwatch.llm.sharding import balance, best_fit, shard_documents
from barwatch.session import BATCH_BYTES, small_batches
from corpus_pipeline import keep_one_of_each_group


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def plain_groups(texts):
    group = list(range(len(texts)))
    sets = [plain_set(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_groups_equal_all_pairs(spark, odd_docs, no_docs):
    # Made up: families of texts that drift away from each other word by word.
    chooser = random.Random(5)
    texts = [r.text for r in odd_docs.orderBy("doc_id").collect()]
    for _ in range(12):
        words = [chooser.choice("abcdefgh") * chooser.randrange(1, 4) + str(chooser.randrange(60)) for _ in range(chooser.randrange(20, 200))]
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(chooser.randrange(1, 4)):
                words[chooser.randrange(len(words))] = str(chooser.random())
    # Long ones shrink past the sizes at which sets are counted in fewer groups.
    for length in (540, 1070):
        words = [str(chooser.randrange(10_000)) for _ in range(length)]
        for _ in range(10):
            texts.append(" ".join(words))
            words = words[: -chooser.randrange(4, 12)]
            for _ in range(chooser.randrange(1, 20)):
                words[chooser.randrange(len(words))] = str(chooser.random())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("component", F.lit(1))
    assert sorted(tuple(r) for r in similar_groups(docs).collect()) == plain_groups(texts)
    assert similar_groups(no_docs).count() == 0


@pytest.mark.parametrize("every", [False, True])
def test_texts_that_share_many_sequences_meet_once(spark, every):
    point = bytearray(np.ones(COORDINATES, np.uint16).tobytes())
    trees = {1: [-7, 5, 9], 2: [-7, 5, 9], 3: [5, 9], 4: [11]}
    rows = [(i, COORDINATES, point, i, own, tree) for i, own in trees.items() for tree in own]
    members = spark.createDataFrame(rows, "_id bigint, n bigint, point binary, component bigint, trees array<bigint>, tree bigint")
    assert sorted(tuple(r) for r in remaining_pairs(members, 80, every).collect()) == [(1, 2), (1, 3), (2, 3)]


def test_parities_rule_out_texts_that_are_not_similar(spark):
    # Made up: texts that keep from half to all of the words of the first.
    chooser = random.Random(8)
    words = [str(k) for k in range(450)]
    texts = [" ".join(words[:kept] + [str(chooser.random()) for _ in range(450 - kept)]) for kept in range(220, 451, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "_id bigint, _text string")
    last = len(texts) - 1
    pairs = spark.createDataFrame([(k, last) for k in range(last)], "a bigint, b bigint")
    left = {r.a for r in plausible(pairs, describe_sets(docs, 5, 80, "bigint"), 80).collect()}
    whole = plain_set(texts[last])
    alike = [len(plain_set(t) & whole) / len(plain_set(t) | whole) for t in texts[:-1]]
    assert left >= {k for k, share in enumerate(alike) if share >= 0.8}
    assert not left & {k for k, share in enumerate(alike) if share < 0.7}


def test_parities_never_overstate_a_difference():
    chooser = np.random.default_rng(4)
    for n, m in [(0, 3), (1, 1), (30, 40), (32, 33), (500, 520), (2000, 2500)]:
        members = chooser.integers(0, 1 << 63, n + m).astype(np.uint64)
        one, two = members[: n + m // 2], members[m // 2 :]
        assert least_difference(parity(one), parity(two)) <= len(np.setxor1d(one, two))


def test_trees_without_other_pairs_are_finished(spark):
    point = bytearray(np.ones(COORDINATES, np.uint16).tobytes())
    # Two texts have one pair; of three equal points, two pairs connect all and one is left.
    rows = [(i, COORDINATES, point, i, None, tree) for tree, own in {5: [1, 2], 9: [1, 2, 3]}.items() for i in own]
    members = spark.createDataFrame(rows, "_id bigint, n bigint, point binary, component bigint, trees array<bigint>, tree bigint")
    looked = first_pairs(members, 80)
    assert [r.tree for r in looked.where("tree is not null").collect()] == [9]
    assert {(r.a, r.b) for r in looked.where("tree is null").collect()} == {(1, 2), (1, 3)}


def test_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        yield from (b.select(["size"]).slice(0, 1) for b in batches)

    before = spark.conf.get(BATCH_BYTES)
    with small_batches(spark, 1 << 20):
        rows = spark.range(0, 5000, 1, 1).select(F.lit(1).alias("size"), F.repeat(F.lit("x"), 1000).alias("text"))
        assert rows.mapInArrow(sizes, "size int").count() >= 4
    assert spark.conf.get(BATCH_BYTES) == before


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 200)] + [(300, 301), (301, 300), (400, 400)]
    random.Random(1).shuffle(chain)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 201)} | {300: 300, 301: 300}


@pytest.mark.parametrize("share", [0.75, 1.0])
def test_nearest_vectors_against_all_products(spark, share):
    random_values = np.random.default_rng(2)
    vectors = random_values.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24), (9060, [None] * 24), (9080, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, share=share).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    exact = vectors.astype(float)
    hits = 0
    for query, answers in found.items():
        scores = exact @ exact[query]
        best = [int(i) for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert len(answers) == 20 and answers == sorted(answers, key=lambda a: (-a[1], a[0]))
        assert all(abs(scores[i] - s) < 1e-9 for i, s in answers)
        hits += len(set(best) & {i for i, _ in answers})
    assert hits >= (0.9 if share < 1 else 0.98) * 20 * len(found)
    few = nearest_vectors(table.where("vec_id < 5 or vec_id > 8000"), F.lit(True))
    assert few.count() == 20 and nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_best_fit_never_overfills():
    chooser = random.Random(6)
    for _ in range(100):
        sizes = {chooser.randrange(1, 50): chooser.randrange(1, 9) for _ in range(12)}
        filled = {}
        for size, n, shard in best_fit(sizes, 60):
            filled[shard] = filled.get(shard, 0) + size * n
        assert max(filled.values()) <= 60 and sum(filled.values()) == sum(s * n for s, n in sizes.items())
        assert max(shard for *_, shard in balance(sizes, 4)) < 4


def test_shards_are_even_and_keep_equal_texts_together(spark, sf001, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = shard_documents(docs.union(docs.limit(30)), 8).collect()
    assert len(rows) == docs.count() + 30
    by_shard, of_text = {}, {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
        of_text.setdefault(r.text_crc32, set()).add(r.shard)
    loads = [sum(r.size for r in own) for own in by_shard.values()]
    assert len(loads) == 8 and max(loads) <= 1.01 * min(loads)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    assert all(len(shards) == 1 for shards in of_text.values())
    assert shard_documents(no_docs).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made up for the test: missing and repeated ids.
    a, b, c = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abc")
    rows = [(None, a), (None, b), (2, b), (1, b), (1, b), (3, c), (3, c), (3, a + c), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (1, b), (3, c), (3, a + c), (None, None)], key=str)
