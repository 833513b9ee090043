"""Training rows made from documents and vectors: packing, moved middles, vector codes."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayline.llm import fill_in_middle, packing, vector_codes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _check_pieces(rows, texts, capacity=2048):
    """Every id lies in one piece and sequences have no gaps; returns the share of padding."""
    tokenizer, documents, sequences = Tokenizer.from_file(VOCABULARY), {}, {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents.keys() == texts.keys()
    for doc_id, pieces in documents.items():
        ids = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start))
        want = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert all(p.doc_tokens == len(want) for p in pieces)
    padding = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        padding += capacity - end
    return padding / (len(sequences) * capacity)


def test_packed_pieces_hold_every_token_once(spark, make_prose, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 1 << 14)
    texts = {k: make_prose(k, 10 + k * k % 900) for k in range(150)}
    texts |= {200: None, 201: "", 202: make_prose(5, 9000), 203: "a<|endoftext|> b", 204: "Żółw 🐢\r\n\t" * 40}
    docs = spark.createDataFrame([(k, t, 7) for k, t in texts.items()], "doc_id long, text string, length int")
    assert _check_pieces(packing.packed_pieces(docs.coalesce(1), RANKS).collect(), texts) < 0.05


def test_little_padding_in_a_group_of_usual_size():
    lengths = np.exp(np.random.default_rng(2).normal(6.5, 1, 900)).astype(int) + 1
    loose = np.array([p for n in lengths for p in packing.piece_lengths(int(n)) if p < 2048])
    assert 1 - loose.sum() / 2048 / (packing.near_equal_windows(loose).max() + 1) < 0.01


def test_packing_takes_odd_rows(spark, odd_documents, no_documents):
    rows = packing.packed_pieces(odd_documents, RANKS).collect()
    assert packing.packed_pieces(no_documents, RANKS).count() == 0
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)
    assert sum(r.doc_id == 7 and r.start == 0 for r in rows) == 2
    assert len({r.sequence_id for r in rows if r.doc_id is None}) == 1


def test_differencing_gives_near_equal_windows():
    rng = np.random.default_rng(5)
    for _ in range(20):
        sizes = rng.integers(1, 300, rng.integers(60, 200))
        windows = int(rng.integers(1, 20))
        sums = np.bincount(packing.differencing(sizes, windows), sizes, windows)
        assert sums.sum() == sizes.sum() and np.ptp(sums) <= sizes.max() / 4
    assert sorted(np.bincount(packing.differencing(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]


@pytest.mark.parametrize("size, count", [(1100, 300), (700, 300), (2047, 40), (1, 5)])
def test_windows_rise_until_all_fit(size, count):
    window = packing.near_equal_windows(np.full(count, size))
    assert np.bincount(window, np.full(count, size)).max() <= 2048
    assert window.max() + 1 == -(-count // (2048 // size))


def _middle_moved(doc_id, text):
    """The contract of a moved middle, unit by unit."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_moved_middles_equal_plain_cuts_and_can_be_undone(spark, make_prose, odd_documents, no_documents):
    texts = [make_prose(k, k * 3) for k in range(80)] + ["a <M> b", None, "", "🐢é\r\nab<<S" * 60, "x", "<", "\n", make_prose(2, 20_000)]
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, fim string")
    restored = fill_in_middle.original_text(fill_in_middle.F.col("text"), fill_in_middle.F.col("fim.form"))
    rows = fill_in_middle.fill_in_middle(docs).withColumn("restored", restored).collect()
    assert {r.fim.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.fim.units, r.fim.form, r.fim.prefix_chars, r.fim.middle_chars, r.text) == _middle_moved(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")
    odd = fill_in_middle.fill_in_middle(odd_documents)
    assert odd.columns == [*odd_documents.columns, "fim"] and odd.count() == odd_documents.count()
    assert fill_in_middle.fill_in_middle(no_documents).count() == 0


def _plain_codes(vectors, parts, entries, rounds):
    whole = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].copy()

    def assign():
        distances = ((whole[:, None] - books[None]) ** 2).sum(3)
        return distances.argmin(1), distances.min(1).sum(1)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in np.unique(code[:, p]):
                books[e, p] = whole[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    return *assign(), books.transpose(1, 0, 2)


@pytest.mark.parametrize("count, rounds, steps", [(900, 2, 0), (900, 6, 3), (700, 4, 40), (20, 2, 0), (1, 1, 0)])
def test_vector_codes_equal_full_comparison(spark, count, rounds, steps):
    """Coarse steps make many equal distances."""
    rng = np.random.default_rng(count + rounds)
    centres = rng.normal(size=(30, 32))
    vectors = (centres[rng.integers(0, 30, count)] + rng.normal(size=(count, 32)) * 0.3).astype(np.float32)
    vectors = np.round(vectors * steps) / steps if steps else vectors
    df = spark.createDataFrame([(k, v.tolist(), k % 3) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.vector_codes(df.repartition(3), 8, 64, rounds)
    code, error, want = _plain_codes(vectors.astype(np.float32), 8, 64, rounds)
    rows = sorted(codes.collect())
    assert np.array_equal(books, want)
    assert [list(r.code) for r in rows] == code.tolist() and [r.error for r in rows] == error.tolist()


def test_vectors_that_cannot_be_compared_are_dropped(spark):
    good = [float(k) for k in range(16)]
    rows = [(0, good, 1), (1, None, 1), (2, [], 1), (3, [*good[:-1], None], 1), (4, [*good[:-1], float("nan")], 1),
            (5, [*good[:-1], float("-inf")], 1), (6, good[:8], 1), (7, good, None), (7, good, None), (None, good[::-1], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    codes, _ = vector_codes.vector_codes(df)
    assert sorted((r.vec_id or -1, r.error) for r in codes.collect()) == [(-1, 0), (-1, 0), (7, 0), (7, 0)]
    empty, books = vector_codes.vector_codes(df.limit(0))
    assert empty.count() == 0 and books.size == 0
