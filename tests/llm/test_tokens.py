"""Token ids, sequences, shards and pieces: exact round trips against the libraries."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from historize.llm import packing, pieces, wavelet
from texts import ODD, made_up, table

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = made_up(1) + ["it's 3.14, don't!! <|endoftext|> A  b\n\n c\t", "x" * 5000, "long text, " * 3000, "İstanbul, İ."]
TEXTS += ["<|endoftext|>", "a <|ENDOFTEXT|>, b<|endoftext|>c", "x <|startoftext|>\n <|endoftext|> <b>\n<| y"]


def ids_of(name, end):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in TEXTS]


def test_shards_give_back_all_ids_in_order(spark, tmp_path):
    path = str(tmp_path / "shards")
    wavelet.write_shards(table(spark, TEXTS), os.path.join(FOLDER, "byte_bpe_50k.json"), path, shard_tokens=3000)
    before = 0
    found = wavelet.read_documents(spark, path).orderBy("doc_id").collect()
    for i, (row, ids) in enumerate(zip(found, ids_of("byte_bpe_50k.json", 0), strict=True)):
        assert (row.doc_id, row.start) == (i - 3, before)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        before += len(ids)


def test_no_documents_give_no_shards(spark, tmp_path):
    path = str(tmp_path / "shards")
    wavelet.write_shards(table(spark, ["x"]).limit(0), os.path.join(FOLDER, "byte_bpe_50k.json"), path)
    assert wavelet.read_documents(spark, path).count() == 0


@pytest.mark.parametrize(("length", "highest"), [(0, 1), (1, 0), (1500, 5), (3000, 70_000)])
def test_wavelet_matrix_answers_like_a_list(length, highest):
    rnd = random.Random(length)
    ids = [rnd.randint(0, highest) for _ in range(length)]
    matrix = wavelet.WaveletMatrix.build(np.array(ids, np.uint32))
    assert matrix.ids().tolist() == ids
    for token in {*ids[:20], highest, highest + 1, 2**20}:
        assert matrix.count(token) == ids.count(token)
        where = [i for i in range(length // 3, length) if ids[i] == token]
        assert list(matrix.occurrences(token, length // 3)) == where
    assert [matrix[i] for i in range(0, length, 37)] == ids[::37]


def test_packed_pieces_hold_every_token_once(spark):
    found = packing.pack(table(spark, TEXTS), os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    documents, sequences = {}, {}
    for row in found:
        documents.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.ids) // 4))
    for i, ids in enumerate(ids_of("word_bpe_49k.json", 1)):
        parts = sorted(documents.pop(i - 3), key=lambda r: r.start)
        assert b"".join(p.ids for p in parts) == np.array(ids, "<u4").tobytes()
        assert {p.doc_tokens for p in parts} == {len(ids)}
        assert [p.start for p in parts] == [sum(len(q.ids) // 4 for q in parts[:k]) for k in range(len(parts))]
    assert not documents
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048


def test_windows_are_nearly_equal_and_rise_in_number():
    rnd = random.Random(3)
    sizes = [rnd.randint(1, 256) for _ in range(2000)]
    windows = packing.fitting_windows(sizes, 2048)
    assert sorted(i for _, members in windows for i in members) == list(range(2000))
    assert all(size == sum(sizes[i] for i in members) <= 2048 for size, members in windows)
    assert windows[0][0] - windows[-1][0] <= 8
    assert len(packing.fitting_windows([6, 6, 6], 10)) == 3  # two windows would do by size alone
    assert packing.fitting_windows([], 10) == []


def best_score(model, scores, text):
    """The best sum over all ways to cut ``text`` into pieces, by trying every one."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        cuts = [best[s] + scores[text[s:end]] for s in range(end) if text[s:end] in scores]
        if text[end - 1] not in scores:
            cuts.append(best[-1] + model._unknown)
        best.append(max(cuts))
    return best[-1]


def test_pieces_decode_to_the_text_and_are_the_best_cut(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model, library = pieces.UnigramModel(path), SentencePieceProcessor(model_file=path)
    found = pieces.decode(pieces.encode(table(spark, TEXTS), model), model).orderBy("doc_id").collect()
    assert [r.text for r in found] == [t or "" for t in TEXTS]
    ordinary = [i for i in range(library.get_piece_size()) if not library.is_control(i) and not library.is_unknown(i) and not library.is_byte(i)]
    scores = {library.id_to_piece(i): model._scores[i] for i in ordinary}
    for text in [*filter(None, ODD[:9]), "unbelievable misunderstandings, re-examined"]:
        if pieces.MARKER in text:
            continue
        marked = pieces.MARKER + text.replace(" ", pieces.MARKER)
        ids = np.frombuffer(model.encode(text), "<u4").tolist()
        got, unknown = 0.0, b""
        for i in ids:
            if library.is_byte(i):
                unknown += bytes([int(library.id_to_piece(i)[3:5], 16)])
            else:
                got += model._scores[i]
        got += len(unknown.decode()) * model._unknown
        assert got == pytest.approx(best_score(model, scores, marked))


def test_ids_do_not_depend_on_memory():
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    once, again = pieces.UnigramModel(path), pieces.UnigramModel(path)
    first = [zlib.crc32(once.encode(t or "")) for t in TEXTS]
    assert [zlib.crc32(again.encode(t or "")) for t in reversed(TEXTS)] == first[::-1]
