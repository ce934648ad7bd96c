import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barwatch.llm.byte_bpe import decode_ids, encode_in_pieces, encode_texts, load_byte_tokenizer
from barwatch.llm.packing import pack_documents, pack_histogram, pattern_slots
from barwatch.llm.token_counts import count_tokens
from barwatch.llm.word_tokens import load_word_tokenizer

ALPHABETS = ["ab", "strevmld", "ab  '<|>\n\t", "the quick  ", "éß中 á \x85\x1c", "0123 ١!?"]


def made_up_texts(n, length, seed=1):
    chooser = random.Random(seed)
    return ["".join(chooser.choices(ALPHABETS[i % len(ALPHABETS)], k=chooser.randrange(length))) for i in range(n)]


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_fast_encoders_give_the_library_s_ids(tokenizers):
    texts = made_up_texts(1500, 60) + ["a <|endoftext|>  <|endoftext|>b", "<|ENDOFTEXT|> x"]
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    own = load_byte_tokenizer(path)
    assert [own.encode(t).tolist() for t in texts] == library_ids(path, texts)
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    ids, starts = load_word_tokenizer(path).encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == library_ids(path, texts)


def test_joined_pieces_equal_the_whole(tokenizers):
    own = load_byte_tokenizer(os.path.join(tokenizers, "byte_bpe_50k.json"))
    for text in [t for t in made_up_texts(300, 3000, seed=2) if t] + ["<|endoftext|>" * 200]:
        for size in (150, 700):
            pieces = [text[i : i + size] for i in range(0, len(text), size)]
            assert encode_in_pieces(own, [(p, own.encode(p)) for p in pieces]).tolist() == own.encode(text).tolist()


def test_encoding_round_trip_of_odd_texts(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    encoded = encode_texts(odd_docs, path, piece_chars=1000)
    found = {r.doc_id: r for r in encoded.withColumn("decoded", decode_ids("ids", path)).collect()}
    rows = odd_docs.collect()
    assert len(found) == len(rows)
    for row, ids in zip(rows, library_ids(path, [r.text for r in rows])):
        assert found[row.doc_id].ids == ids and found[row.doc_id].decoded == (row.text or "")
    assert encode_texts(no_docs, path).count() == 0


def test_counts_come_from_the_cache_once_stored(spark, odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    cache = tempfile.mkdtemp(prefix="counts-") + "/cache"
    rows = odd_docs.collect()
    expected = {(r.doc_id, len((r.text or "").encode()), len(ids)) for r, ids in zip(rows, library_ids(path, [r.text for r in rows]))}
    assert {tuple(r) for r in count_tokens(odd_docs, path, cache).collect()} == expected
    stored = spark.read.parquet(cache).count()
    assert stored == len({r.text or "" for r in rows})
    assert {tuple(r) for r in count_tokens(odd_docs, path, cache).collect()} == expected
    assert spark.read.parquet(cache).count() == stored
    assert count_tokens(no_docs, path, cache + "-new").count() == 0


def test_histogram_packing_uses_every_piece_once():
    chooser = random.Random(4)
    for _ in range(50):
        counts = {chooser.randrange(1, 65): chooser.randrange(1, 30) for _ in range(chooser.randrange(1, 40))}
        patterns = pack_histogram(counts, 64)
        assert all(sum(pattern) <= 64 for _, pattern in patterns)
        for length, n in counts.items():
            taken = sorted((first, last) for size, first, last, *_ in pattern_slots(patterns) if size == length)
            assert [r for first, last in taken for r in range(first, last + 1)] == list(range(n))


def test_packed_documents_hold_every_id_once(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = odd_docs.collect()
    ids = {r.doc_id: [*i, 1] for r, i in zip(rows, library_ids(path, [r.text for r in rows]))}
    pieces = pack_documents(odd_docs, path, end_id=1, room=256).collect()
    covered = {d: [] for d in ids}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and p.doc_tokens == len(ids[p.doc_id])
        ends[p.sequence_id] = p.offset + p.length
        assert zlib.crc32(np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")) == p.ids_crc32
        covered[p.doc_id] += range(p.start, p.start + p.length)
    assert max(ends.values()) <= 256
    assert all(sorted(covered[d]) == list(range(len(i))) for d, i in ids.items())
    assert pack_documents(no_docs, path, end_id=1).count() == 0
