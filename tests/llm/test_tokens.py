"""Token jobs against the public tokenizer libraries and by exact round trips."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from stormpanel.llm import byte_bpe, packing, token_files
from stormpanel.llm.tokens import ID_TYPE, file_encoder, tokenizer_path

TEXTS = ["", "  ", "a  b", "it's  ok'", "  x\n\n y", "end.\nThe  \n", "a\0b c", "\x1c x \x1cy", "x   y" * 30,
         "a" * 3000 + "b" * 77, "日本語" * 50, "é İ, x", "क़, K", " .,!; 12%% 3", "a <|endoftext|> b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_equals_library(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    for text, ids in zip(TEXTS, file_encoder(tokenizer_path(name)).encode(TEXTS), strict=True):
        assert np.frombuffer(ids, ID_TYPE).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_segment_tree_equals_library_and_decodes():
    coder, encoder = byte_bpe.load(tokenizer_path(byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for text, ids in zip(TEXTS, encoder.encode(TEXTS), strict=True):
        assert np.frombuffer(ids, ID_TYPE).tolist() == library.encode_ordinary(text), text
        assert coder.decode(ids) == text.encode()


def test_encode_documents_keeps_every_row(documents):
    path = tokenizer_path(byte_bpe.RANK_FILE)
    rows = documents([(1, "one two"), (1, "one two"), (None, None), (3, "")])
    found = byte_bpe.decode_documents(byte_bpe.encode_documents(rows, path), path).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in found) == [(0, b""), (1, b"one two"), (1, b"one two"), (3, b"")]
    assert byte_bpe.encode_documents(documents([]), path).count() == 0


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 5000])
@pytest.mark.parametrize("high", [1, 2, 50_000, 2**32])
def test_blocks_round_trip(count, high):
    ids = np.random.default_rng(count).integers(0, high, count, dtype=np.uint64).astype(ID_TYPE)
    assert (token_files.unpack_ids(token_files.pack_ids(ids), count) == ids).all()


def test_token_files_hold_documents_in_order(spark, documents, tmp_path):
    rows = documents([(5, "five"), (None, None), (2, "two " * 400), (2, "two " * 400), (9, "")])
    path = str(tmp_path / "ids")
    token_files.write_token_files(rows, path, tokenizer_path(token_files.TOKENIZER_FILE), 2)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 2, 2, 5, 9]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert all(np.frombuffer(r.ids, ID_TYPE)[-1] == 2 for r in found)


def test_windows_are_full_and_hold_every_token_once(spark):
    texts = [(i, None if i == 7 else f"word{i} " * (i * 7 % 90), None if i % 11 == 0 else f"s{i % 3}") for i in range(90)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, source string")
    path = tokenizer_path(packing.TOKENIZER_FILE)
    found = packing.pack_documents(rows, path, 1, window=64).collect()
    ids = {i: x + np.array([1], ID_TYPE).tobytes()
           for (i, *_), x in zip(texts, file_encoder(path).encode([t or "" for _, t, _ in texts]), strict=True)}
    windows, of_document, sources = {}, {}, {}
    for r in found:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
        of_document.setdefault(r.doc_id, []).append((r.start, r.length))
        sources[r.source] = sources.get(r.source, 0) + r.length
    gapless = lambda pieces: all(a + n == b for (a, n), (b, _) in zip(sorted(pieces), sorted(pieces)[1:]))
    assert all(gapless(p) and min(p)[0] == 0 for p in [*windows.values(), *of_document.values()])
    assert all(sum(n for _, n in of_document[i]) == len(x) // 4 for i, x in ids.items())
    assert sorted(windows) == list(range(len(windows)))
    assert all(sum(n for _, n in windows[w]) == 64 for w in range(len(windows) - 1))
    total = sum(sources.values())
    for w in range(len(windows) - 1):  # a window is within two tokens of the target proportions
        for source, n in sources.items():
            inside = sum(r.length for r in found if r.sequence_id == w and r.source == source)
            assert abs(inside - 64 * n / total) < 2


def test_many_small_sources_share_queues():
    lengths, place = packing.queues_of([(f"s{i}", 1 + i % 3) for i in range(500)], 32)
    assert sum(lengths) == sum(1 + i % 3 for i in range(500)) and min(lengths) * 32 >= sum(lengths)
    rounds = packing.Rounds(lengths, 32)
    assert all(rounds.served(q, w + 1) >= rounds.served(q, w) for q in range(len(lengths)) for w in range(40))
    assert len(place) == 500
