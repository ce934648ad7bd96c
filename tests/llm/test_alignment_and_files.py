import hashlib
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from barwatch.llm.byte_bpe import byte_characters
from barwatch.llm.hard_negatives import mine_negatives, score_bounds
from barwatch.llm.hilbert import curve_places
from barwatch.llm.token_alignment import align_tokens, common_ends
from barwatch.llm.token_files import FrameReader, FrameWriter, read_token_files, write_token_files

# Made up for the test: texts that spell tokens of their own or that one tokenizer changes.
ODD_TOKENS = ["a▁b", "<|endoftext|> <s></s> <0x41>", "é" * 50, " two  spaces ", "word " * 40]


def library_tokenizer(folder, name):
    own = Tokenizer.from_file(os.path.join(folder, name))
    own.no_truncation()
    own.no_padding()
    return own


def plain_alignment(rows, folder):
    """Every link of every text, one by one."""
    left = library_tokenizer(folder, "byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = byte_characters()
    linked, found = {}, {}
    for doc, text in rows:
        found[doc] = (0, 0, 0, 0, "")
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in left.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(right.id_to_piece(i)[1:-1], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            continue
        groups, links = [([], [])], Counter()
        i = j = left_end = right_end = 0
        while i < len(a) or j < len(b):
            if left_end <= right_end:
                groups[-1][0].append(a[i])
                left_end += len(a_bytes[i])
                i += 1
            else:
                groups[-1][1].append(b[j])
                right_end += len(b_bytes[j])
                j += 1
            if left_end == right_end and i < len(a):
                groups.append(([], []))
        for one, two in groups:
            links.update((x, y) for x in one for y in two)
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        linked[doc] = links
        found[doc] = (len(a), len(b), len(groups), sum(links.values()), hashlib.sha256(written.encode()).hexdigest())
    texts = Counter(pair for links in linked.values() for pair in links)
    best = Counter()
    for (x, _), n in texts.items():
        best[x] = max(best[x], n)
    out = []
    for doc, (*counts, digest) in found.items():
        links = linked.get(doc, {})
        n_best = sum(n for (x, y), n in links.items() if texts[x, y] == best[x])
        out.append((doc, *counts, n_best, sum(n * texts[p] for p, n in links.items()), digest))
    return sorted(out)


def test_alignment_against_single_links(spark, odd_docs, no_docs, tokenizers, sf0001):
    some = spark.read.parquet(f"{sf0001}/documents.parquet").select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    odd = spark.createDataFrame([(i + 100, t) for i, t in enumerate(ODD_TOKENS)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(odd).union(some).withColumn("block", F.lit(1)).withColumn("pair", F.lit(2))
    files = [os.path.join(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = align_tokens(docs, *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_alignment([(r.doc_id, r.text) for r in docs.collect()], tokenizers)
    assert align_tokens(no_docs, *files).count() == 0


def test_common_ends_of_random_rows():
    chooser = random.Random(4)
    for _ in range(300):
        most = chooser.randrange(1, 80)
        left, right = (np.array(sorted({most, *(chooser.randrange(1, most + 1) for _ in range(chooser.randrange(60)))})) for _ in "ab")
        at, other = common_ends(left, right)
        assert left[at].tolist() == right[other].tolist() == sorted({*left.tolist()} & {*right.tolist()})


def test_files_hold_what_the_library_encodes(spark, odd_docs, no_docs, tokenizers):
    folder = tempfile.mkdtemp(prefix="barwatch-files-") + "/tokens"
    tokenizer = os.path.join(tokenizers, "word_bpe_49k.json")
    write_token_files(odd_docs.repartition(3), tokenizer, 1, folder)
    own, start = library_tokenizer(tokenizers, "word_bpe_49k.json"), 0
    expected = []
    for r in odd_docs.orderBy("doc_id").collect():
        ids = np.array([*own.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((r.doc_id, start, ids.tobytes()))
        start += len(ids)
    assert [(r.doc_id, r.start, bytes(r.ids)) for r in read_token_files(spark, folder).orderBy("doc_id").collect()] == expected
    wanted = odd_docs.where("doc_id % 5 = 0")
    assert [r.start for r in read_token_files(spark, folder, wanted).orderBy("doc_id").collect()] == [e[1] for e in expected[::5]]
    empty = tempfile.mkdtemp(prefix="barwatch-files-") + "/tokens"
    write_token_files(no_docs, tokenizer, 1, empty)
    assert read_token_files(spark, empty).count() == 0


def test_single_frames_are_read_and_checked(tmp_path):
    path = tmp_path / "frames.zst"
    contents = [b"first", b"", b"third" * 1000]
    with open(path, "wb") as file:
        writer = FrameWriter(file)
        assert [writer.add(c) for c in contents] == [0, 1, 2]
        writer.close()
    with open(path, "rb") as file:
        reader = FrameReader(file)
        assert reader.read(np.array([0, 2])) == [contents[0], contents[2]]
        reader.table = reader.table.copy()
        reader.table["checksum"][2] = zlib.crc32(b"something else")
        with pytest.raises(ValueError, match="damaged"):
            reader.read(np.array([2]))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    places = [p.tobytes() for p in curve_places(points, bits)]
    order = sorted(range(len(points)), key=places.__getitem__)
    assert len(set(places)) == len(points)
    assert set(np.abs(np.diff(points[order], axis=0)).sum(axis=1)) == {1}


def plain_negatives(rows, positives=5, negatives=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points = np.floor(256 * np.array([r[1] for r in rows], float)).astype(np.int64)
    found = []
    for anchor in np.flatnonzero(ids % 100 == 0):
        scores = points @ points[anchor]
        order = [int(i) for i in np.lexsort((ids, -scores)) if ids[i] != ids[anchor]]
        for p in [i for i in order if labels[i] == labels[anchor]][:positives]:
            hard = [i for i in order if labels[i] != labels[anchor] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(ids[anchor], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(hard[:negatives], 1)]
    return sorted(tuple(map(int, f)) for f in found)


def test_negatives_against_all_scores(spark):
    random_values = np.random.default_rng(3)
    centres = random_values.normal(size=(12, 8))
    vectors = (centres[random_values.integers(0, 12, 6000)] + random_values.normal(size=(6000, 8)) / 4).astype(np.float32)
    vectors[500:2500] = vectors[7]
    rows = [(i, v.tolist(), int(random_values.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(9000, None, 1), (9100, [0.5] * 8, None), (9200, [float("nan")] * 8, 1), (9300, [None] * 8, 1), (9400, [1.0], 2), (9500, [], 2)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").withColumn("curve", F.lit(1))
    found = mine_negatives(table, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert mine_negatives(table.where("false"), F.lit(True)).count() == 0
    # Alone with its label, an anchor has no positives; alone with it in the table, no negatives.
    few = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2), (3, [1.0], 2)], table.drop("curve").schema)
    assert mine_negatives(few, F.lit(True)).count() == 0


def test_bounds_hold_for_every_point_of_a_box():
    random_values = np.random.default_rng(5)
    points = random_values.integers(-50, 50, (200, 6))
    anchors = random_values.integers(-50, 50, (20, 6))
    low, high = score_bounds(anchors, points.min(axis=0)[None], points.max(axis=0)[None])
    scores = anchors @ points.T
    assert (low <= scores).all() and (scores <= high).all()
