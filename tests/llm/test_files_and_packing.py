"""Packing, vectors, token files and archives: exact checks and round trips on made-up rows."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyweb.llm import embeddings, packing, range_coder, token_files, warc
from tallyweb.llm.token_ids import WordEncoder, tokenizer_json
from tallyweb.session import fresh_run_dir

# Made-up texts with unusual white space, marks and symbols.
TEXTS = ["a  b", "a   b \n c  ", "\n \n x", " a", "a ", "  ", "", None, "Foo's   BAR \x1c x\x1cy", "a\t b \t", "é é ́x",
         "ΑΣ ΣΑΣ.", "don't I'LL ''s 's 're'RE it’s", "12a3 ²½ª×÷ÿß É.É... \r\n\v漢字🙂", "end.\nNext!!\n\n 'S\x85\xa0x\x00 \x7f", "<|endoftext|> x", "12 345  6\r\n\r\n", "word " * 3000, "abc" * 4000, " x"]


@pytest.mark.parametrize("name,keep_space", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_words_encode_like_whole_texts(name, keep_space):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole.encode_special_tokens = True
    got = WordEncoder(tokenizer_json(name), keep_space).encode(TEXTS, 0)
    for text, ids in zip(TEXTS, got):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids + [0], text


def test_plan_uses_every_length_once_and_fills_sequences():
    rng = random.Random(1)
    histogram = Counter(rng.randint(1, 100) for _ in range(5000)) + Counter({100: 400})
    patterns = packing.plan(histogram, 100)
    used = Counter()
    for times, lengths in patterns:
        assert 0 < sum(n * c for n, c in lengths.items()) <= 100
        used.update({n: c * times for n, c in lengths.items()})
    assert used == histogram
    least = -(-sum(n * c for n, c in histogram.items()) // 100)
    assert sum(t for t, _ in patterns) <= 1.01 * least + 1


def test_two_documents_replace_the_smallest():
    # 6 + 3 leaves a gap of one; 2 + 2 instead of 3 fills it.
    assert packing.plan({6: 1, 3: 1, 2: 2}, 10)[0] == (1, {6: 1, 2: 2})


def test_packed_pieces(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokenizer_json(packing.TOKENIZER), capacity=64)
    packed = packing.pack(pieces, capacity=64).toPandas()
    assert len(packed) == pieces.count()
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 64
    for doc, p in packed.dropna().sort_values("piece").groupby("doc_id"):
        if doc != 3:
            assert p.start.tolist() == [0, *p.length.cumsum()[:-1]] and set(p.length[:-1]) <= {64}
    assert packing.pack(pieces.limit(0), capacity=64).count() == 0


def test_pipeline_ends_with_the_tokens_of_each_sequence(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    packed = corpus_pipeline.pack_sequences(spark, docs, "").toPandas().sort_values("start")
    want = WordEncoder(tokenizer_json(packing.TOKENIZER), False).encode(TEXTS, packing.END_ID)
    assert {doc: b"".join(p.ids) for doc, p in packed.groupby("doc_id")} == dict(enumerate(want))
    assert (packed.ids.map(len) == 4 * packed.length).all() and {"sequence_id", "offset"} <= set(packed.columns)


def test_vector_groups_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 24))
    rows = [(i, (centre[i % 6] + rng.normal(size=24) * (0.02 if i % 2 else 0.12)).tolist(), i % 3) for i in range(400)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(50)]
    rows += [(2000, None, 0), (2001, [0.0] * 24, 0), (2002, [float("nan")] * 24, 0), (2003, rows[0][1], None), (2004, [None] * 24, 0), (2005, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embeddings.near_duplicates(vectors, block=64).collect()}
    assert len(got) == len(rows)
    good = [r for r in rows if r[0] < 2000]
    v = np.array([r[1] for r in good])
    v /= np.linalg.norm(v, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    links = (v @ v.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    root = np.arange(len(good))
    for _ in range(len(good)):
        root = np.minimum(root, np.where(links, root, len(good)).min(1))
    assert links.sum() > 1000
    for i, r in enumerate(good):
        assert (got[r[0]].n_links, got[r[0]].component_id) == (links[i].sum(), good[root[i]][0])
    assert all(got[i].kept and got[i].n_links == 0 for i in range(2000, 2006))


def test_sparse_links_in_one_block_connect(spark):
    # Directions in a plane of their own by group: a pair, a chain of five and a star of four.
    def at(plane, degrees):
        v = np.zeros(16)
        v[2 * plane:2 * plane + 2] = np.cos(np.radians(degrees)), np.sin(np.radians(degrees))
        return v.tolist()

    star = [np.eye(16)[8] + 0.19 * np.eye(16)[9 + i] for i in range(3)]
    rows = [(1, at(0, 0)), (2, at(0, 8)), *((10 + i, at(1, 10 * k)) for i, k in enumerate([3, 0, 4, 1, 2])),
            (23, np.eye(16)[8].tolist()), *((20 + i, v.tolist()) for i, v in enumerate(star)), (30, at(2, 0))]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(vectors).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False),
                   10: (2, 10, True), 11: (1, 10, False), 12: (1, 10, False), 13: (2, 10, False), 14: (2, 10, False),
                   20: (1, 20, True), 21: (1, 20, False), 22: (1, 20, False), 23: (3, 20, False), 30: (0, 30, True)}


@pytest.mark.parametrize("ids", [[0], [5] * 9000, list(range(50_000)), [7, 8, 9] * 5000 + [50256]])
def test_coder_returns_the_ids(ids):
    data = range_coder.encode_chunk(np.array(ids))
    assert range_coder.decode_chunk(data).tolist() == ids
    damaged = bytearray(data)
    damaged[-len(data) // 8 or -1] ^= 255
    if len(ids) > 20_000:
        with pytest.raises(ValueError):
            range_coder.decode_chunk(bytes(damaged))


def test_token_files_round_trip(spark):
    rows = [(100 - i, t) for i, t in enumerate(TEXTS)] + [(None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    json = tokenizer_json(token_files.TOKENIZER)
    segments = token_files.write_tokens(docs, json, fresh_run_dir(spark, "tokens-test"))
    got = {r.doc_id: r for r in token_files.read_tokens(segments).collect()}
    start = 0
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = WordEncoder(json, True).encode([text], 0)[0]
        assert (got[doc].start, bytes(got[doc].ids)) == (start, ids)
        start += len(ids) // 4


def test_records_survive_one_stream_and_many_members():
    records = [warc.record(i, "http://x.example/é\r\n", b"\r\n\r\n" * i * 997, None if i % 3 else 0) for i in range(60)]
    squeeze = zlib.compressobj(9, zlib.DEFLATED, 31)
    archive, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise_file(io.BytesIO(squeeze.compress(b"".join(records)) + squeeze.flush()), archive, index) == 60
    for line, want in zip(index.getvalue().splitlines(), records):
        at, size, _ = line.split(b" ")
        assert zlib.decompress(archive.getvalue()[int(at):int(at) + int(size)], 31) == want
    with pytest.raises(ValueError):
        list(warc.records_of(io.BytesIO(zlib.compress(records[1][:-9], wbits=31))))


def test_archived_pages(spark):
    rows = [(3, "http://a", "same"), (1, "http://b", "same"), (2, None, "same"), (4, "", None), (5, "u", ""), (6, "u", "é" * 9), (1, "http://b", "same")]
    folder = fresh_run_dir(spark, "warc-test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(warc.normalise(warc.write_archives(pages, folder), folder)).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to or 0) for r in got) == [
        (1, 4, "response", 0), (1, 4, "response", 0), (2, 4, "revisit", 1), (3, 4, "revisit", 1),
        (4, 0, "response", 0), (5, 0, "revisit", 4), (6, 18, "response", 0)]
    assert all(r.payload_digest == warc.sha1_base32("é".encode() * 9) for r in got if r.page_id == 6)
    assert warc.write_archives(pages.limit(0), folder).count() == 0
