"""Aligned tokens of two vocabularies against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from historize.llm import alignment
from texts import made_up, table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
MORE = [
    " leading", "trailing ", "two  spaces", "tab\tand \n\n line", "\n", " ", "a\nb c", "x ▁ y",
    "<|endoftext|> and <s> </s> <unk>", " no-break  space", "é ́x ﬁ", "\U0001f469‍\U0001f4bb \x00 \x1c z",
    "don't we'll I'M", "1234567 3.14", "中文 ไทย text", "the cat the cat the cat sat on the mat",
]


def _plain(texts):
    """Per text (a ids, b ids, groups, linked pairs), each encoded as a whole."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    single = {}  # byte-level characters, as the library itself decodes them
    for code in [*range(33, 127), *range(161, 324)]:
        found = decoders.ByteLevel().decode([chr(code)])
        if found != "�":
            single[chr(code)] = found.encode()
    out = []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False)
        b = b_model.encode(text or "")
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        a_sizes = [len(t) for t in a.tokens]
        if all(c in single for t in a.tokens for c in t):
            assert b"".join(single[c] for t in a.tokens for c in t) == whole
        if not text or b"".join(b_bytes) != whole:
            out.append(([], [], [], []))
            continue
        groups, links, i, j, a_end, b_end = [], [], 0, 0, 0, 0
        group_a, group_b = [], []
        while i < len(a.ids) or j < len(b):
            if a_end <= b_end and i < len(a.ids):
                group_a.append(a.ids[i])
                a_end += a_sizes[i]
                i += 1
            else:
                group_b.append(b[j])
                b_end += len(b_bytes[j])
                j += 1
            if a_end == b_end:
                groups.append((group_a, group_b))
                links.append((group_a[-1], group_b[-1]))
                group_a, group_b = [], []
        out.append((a.ids, b, groups, links))
    return out


@pytest.mark.parametrize("block_links", [300, alignment.BLOCK_LINKS])
def test_tokens_groups_and_scores_equal_the_plain_version(spark, monkeypatch, block_links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    texts = [*made_up(6), *MORE]
    found = alignment.index(table(spark, texts), *FILES)
    pairs = alignment.pair_counts(found)
    rows = {r.doc_id: r for r in alignment.document_scores(found, pairs).collect()}
    plain = _plain(texts)
    links, documents = Counter(), defaultdict(set)
    for i, (*_, linked) in enumerate(plain):
        links.update(linked)
        for pair in linked:
            documents[pair].add(i)
    top = Counter()
    for (_, b), n in links.items():
        top[b] = max(top[b], n)
    assert {(r.a_id, r.b_id): (r.documents, r.links, r.best) for r in pairs.collect()} == {
        p: (len(documents[p]), n, n == top[p[1]]) for p, n in links.items()
    }
    assert len(rows) == len(texts)
    for i, (a, b, groups, linked) in enumerate(plain):
        row = rows[i - 3]
        told = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert row.groups_sha256 == (hashlib.sha256(told.encode()).hexdigest() if told else ""), texts[i]
        assert (row.n_a, row.n_b, row.n_groups) == (len(a), len(b), len(groups))
        assert row.n_best == sum(links[p] == top[p[1]] for p in linked)
        assert row.count_sum == sum(links[p] for p in linked)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(None, "a b"), (2, None)], "doc_id long, text string")
    found = alignment.index(docs, *FILES)
    scores = alignment.document_scores(found, alignment.pair_counts(found)).collect()
    assert Counter((r.doc_id, r.n_best, r.count_sum) for r in scores) == {(1, 2, 8): 3, (None, 2, 8): 1, (2, 0, 0): 1}
    none = alignment.index(docs.limit(0), *FILES)
    assert alignment.document_scores(none, alignment.pair_counts(none)).collect() == []
