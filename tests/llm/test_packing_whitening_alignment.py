"""Tight packing, whitening and tokenizer alignment against plain versions on made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import packing, slack_packing, token_alignment, token_ids, whitening

WORDS = "the of and harbour unbelievable x9 3,14 don't naïve größer 東京都 \U0001f600 (see) token".split()


def _tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(_tokenizer_path("byte_bpe_50k.json")) as file:
        return file.read()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts, odd ones, a repeated row and rows without an id."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([1, 4, 30, 300, 900]))) for _ in range(60)]
    texts += [None, "", " ", "  two  spaces ", "\n\nlines \n end\n", "ends with<|endoftext|> a mark", "low▁line", "y" * 9000, " ".join(rng.choices(WORDS, k=9000))]
    return [*enumerate(texts), (3, texts[3]), (None, texts[5]), (None, texts[5])]


@pytest.fixture
def docs(spark, rows):
    # A column of another name and one that clashes with a result's.
    return spark.createDataFrame([(*r, 1, "a") for r in rows], "doc_id long, text string, length int, part string")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _check_pieces(pieces, rows, tokenizer_json, end_id):
    """Every document's ids lie in its pieces, each once for every time its row occurs."""
    coder, found = Tokenizer.from_str(tokenizer_json), Counter((p["doc_id"], p["start"], p["length"], p["ids_crc32"]) for p in pieces)
    for doc_id, text in rows:
        ids, at = np.array([*coder.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"), 0
        for piece in sorted(p for p in found if p[0] == doc_id and found[p]):
            _, start, length, crc = piece
            if start == at and zlib.crc32(ids[at:at + length].tobytes()) == crc:
                found[piece] -= 1
                at += length
        assert at == len(ids)
    assert not any(found.values())


def _check_sequences(pieces, window=2048):
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= window
    return len(sequences)


def test_tight_packing_places_every_id_once(docs, rows, tokenizer_json, no_docs):
    pieces = slack_packing.pack_tightly(docs, tokenizer_json).collect()
    _check_pieces(pieces, rows, tokenizer_json, 0)
    used = _check_sequences(pieces)
    assert used <= -(-sum(p["length"] for p in pieces) // 2048) + 1
    assert all(p["length"] == 2048 for p in pieces if p["piece"])
    assert slack_packing.pack_tightly(no_docs, tokenizer_json).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        lengths, room = [rng.randint(1, 30) for _ in range(rng.randint(0, 10))], rng.randint(1, 60)
        counts = [lengths.count(n) for n in range(room + 31)]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        chosen = slack_packing.fullest_combination(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_combinations_use_every_piece_once():
    rng = random.Random(4)
    counts = [0] + [rng.choice([0, 0, 1, 7, 5000]) for _ in range(64)]
    left = list(counts)
    for chosen, times in slack_packing.minimum_slack_bins(counts, 64):
        assert times > 0 and sum(n * k for n, k in chosen.items()) <= 64
        for n, k in chosen.items():
            left[n] -= k * times
    assert left == [0] * 65


def test_related_packing_takes_repeated_rows_and_special_tokens(docs, rows, tokenizer_json):
    pieces = packing.pack_documents(docs, tokenizer_json).collect()
    coder = Tokenizer.from_str(tokenizer_json)
    total = sum(len(coder.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in rows)
    assert sum(p["length"] for p in pieces) == total
    _check_sequences(pieces)
    marked = next(i for i, t in rows if t and "<|endoftext|>" in t)
    ids = [*coder.encode(rows[marked][1], add_special_tokens=False).ids, 1]
    assert 50256 in ids
    own = sorted((p["start"], p["length"], p["ids_crc32"]) for p in pieces if p["doc_id"] == marked)
    assert [zlib.crc32(np.array(ids[a:a + n], "<u4").tobytes()) for a, n, _ in own] == [crc for *_, crc in own]


def _vectors(seed=1, count=300, size=40):
    rng = np.random.default_rng(seed)
    return (rng.standard_normal((count, size)) @ rng.standard_normal((size, size)) / 8).astype(np.float32)


def test_whitening_equals_a_plain_eigen_decomposition(spark):
    vectors = _vectors()
    odd = [(900, None), (901, [1.0] * 39 + [None]), (902, [float("nan")] * 40), (903, [float("-inf")] + [0.0] * 39), (904, [])]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(0, vectors[0].tolist()), (None, vectors[1].tolist())]
    table = [(*row, i) for i, row in enumerate(table)]
    result = whitening.whiten(spark.createDataFrame(table, "vec_id long, embedding array<float>, component int")).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[:2]]).astype(float)).astype(int) + 1_000_000
    n = len(x)
    assert set(result["n"]) == {n} and len(result) == 32 * n and result["vec_id"].isna().sum() == 32
    deviations = n * x - x.sum(axis=0)
    own = result[result["vec_id"] == 7].sort_values("component")
    assert int(own["deviation"].iloc[0]) == int((deviations[7].astype(object) ** 2).sum())
    centred = deviations / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    assert np.allclose(own["explained"], values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert np.allclose(np.abs(own["whitened"]), np.abs(centred[7] @ directions / np.sqrt(values)), atol=1e-8)
    assert 0 <= result["identity_error"].iloc[0] < 1e-9 and result["identity_error"].nunique() == 1


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    one_direction = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0]) for i in range(5)], schema)).collect()
    assert len(one_direction) == 5 and {r["component"] for r in one_direction} == {1}
    huge = whitening.whiten(spark.createDataFrame([(1, [3e9, 0.0]), (2, [-3e9, 1.0]), (3, [1e30, 0.0])], schema)).collect()
    assert {r["vec_id"] for r in huge} == {1, 2} and huge[0]["n"] == 2
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


def test_close_eigenvalues_have_orthogonal_components():
    rng = np.random.default_rng(3)
    basis, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    matrix = basis @ np.diag([4.0] * 6 + [4 - 1e-12] * 6 + [1.0] * 18) @ basis.T
    values, vectors = whitening.leading_components((matrix + matrix.T) / 2, 20)
    assert np.allclose(values, [4.0] * 12 + [1.0] * 8) and np.allclose(vectors.T @ vectors, np.eye(20), atol=1e-12)


def _plain_alignment(text, coder, pieces):
    """Groups and links of one text by comparing every pair of tokens."""
    letters = token_ids.byte_letters()
    whole = f" {text or ''}".encode()
    coder.encode_special_tokens = True
    coded = coder.encode(f" {text or ''}", add_special_tokens=False)
    a = [(i, len(bytes(letters[c] for c in coder.id_to_token(i)))) for i in coded.ids]
    b = []
    for i in pieces.encode(text or ""):
        name = pieces.id_to_piece(i)
        b.append((i, bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()))
    if not text or b"".join(raw for _, raw in b) != whole:
        return 0, 0, "", []
    a_ends, b_ends = np.cumsum([n for _, n in a]), np.cumsum([len(raw) for _, raw in b])
    links = [(i, j) for (i, n), end in zip(a, a_ends) for (j, raw), stop in zip(b, b_ends) if end - n < stop and stop - len(raw) < end]
    groups, start = [], 0
    for end in sorted(set(a_ends.tolist()) & set(b_ends.tolist())):
        own_a = [str(i) for (i, _), e in zip(a, a_ends) if start < e <= end]
        own_b = [str(i) for (i, _), e in zip(b, b_ends) if start < e <= end]
        groups.append(f"{','.join(own_a)}|{','.join(own_b)}")
        start = end
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("frequent", [1_000_000, 40])
def test_alignment_equals_brute_force(spark, rows, tokenizer_json, no_docs, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    with open(_tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = [r for r in rows if len(r[1] or "") < 3000]
    coder, pieces = Tokenizer.from_str(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [_plain_alignment(text, coder, pieces) for _, text in rows]
    counts = Counter(link for *_, links in plain for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    expected = Counter()
    for (doc_id, _), (n_a, n_b, groups, links) in zip(rows, plain):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        expected[doc_id, n_a, n_b, groups.count("|"), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest] += 1
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, pairs int")
    assert Counter(map(tuple, token_alignment.align_tokenizers(docs, tokenizer_json, model).collect())) == expected
    assert token_alignment.align_tokenizers(no_docs, tokenizer_json, model).count() == 0
