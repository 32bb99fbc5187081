from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

import obsflow.llm.alignment as alignment
from obsflow.llm.alignment import BytePieces, align_tokens
from tests.llm.rows import texts

FOLDER = os.environ["TOKENIZER_DIR"]
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write bytes without a printed form as U+0100 and on.
BYTES = {chr(b): b for b in PRINTED} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


def groups(text: str | None, byte_level, pieces) -> list[tuple[list[int], list[int]]]:
    """The groups of one text, from the tokenizer files themselves."""
    if not text:
        return []
    a = [(i, bytes(BYTES[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = [
        (i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode())
        for i in pieces.encode(text)
    ]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == b" " + text.encode():
        return []
    found, left, right, a_end, b_end = [], [], [], 0, 0
    b = iter(b)
    for i, token in a:
        left.append(i)
        a_end += len(token)
        while b_end < a_end:
            j, token = next(b)
            right.append(j)
            b_end += len(token)
        if a_end == b_end:
            found.append((left, right))
            left, right = [], []
    return found


def expected(rows: list[tuple[int, str | None]]) -> tuple[list[tuple], dict]:
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    found = [(key, groups(text, byte_level, pieces)) for key, text in rows]
    links = [Counter((a, b) for left, right in gs for a in left for b in right) for _, gs in found]
    docs = Counter(pair for counted in links for pair in counted)
    top = defaultdict(int)
    for (a, _), n in docs.items():
        top[a] = max(top[a], n)
    out = []
    for (key, gs), counted in zip(found, links):
        listed = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in gs)
        out.append((
            key, sum(len(left) for left, _ in gs), sum(len(right) for _, right in gs), len(gs), counted.total(),
            hashlib.sha256(listed.encode()).hexdigest() if gs else "",
            sum(n for pair, n in counted.items() if docs[pair] == top[pair[0]]), sum(n * docs[pair] for pair, n in counted.items()),
        ))
    total = sum(links, Counter())
    return out, {(a, b): (n, total[a, b], n == top[a]) for (a, b), n in docs.items()}


def check(spark, docs) -> None:
    aligned, pairs = align_tokens(docs, "doc_id", "text")
    rows, links = expected([(r.doc_id, r.text) for r in docs.collect()])
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, aligned.collect()), key=order) == sorted(rows, key=order)
    assert {(r.a, r.b): (r.documents, r.links, r.is_best) for r in pairs.collect()} == links


ODD = [
    "▁", "a▁b", "<s> </s> <unk> <0x41> <|endoftext|>", "a  b\t\tc   ", " leading", "　 x", "漢字かな交じり文 한국어 ภาษา", "👩‍👩‍👧 🇩🇪",
    "﻿x​‍é é", "\x00\x01", "aaaa" * 2000, "\n" * 700, "ab" * 999, "12345678901234567890", "𝔘𝔫𝔦", "\U0010fffd",
]


def test_documents(spark, docs_folder):
    check(spark, spark.read.parquet(f"{docs_folder}/documents.parquet"))


def test_odd_texts_in_small_blocks(spark, monkeypatch):
    """Blocks of a few tokens: postings of many blocks, and links in many parts."""
    monkeypatch.setattr(alignment, "BLOCK", 50)
    rows = [(i % 30 if i else None, t) for i, t in enumerate([*ODD, *texts(), *ODD])]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string").coalesce(2))


def test_frequent_pairs_use_bits(spark):
    check(spark, spark.createDataFrame([(i, "the river and the moss " * (i % 9)) for i in range(400)], "doc_id long, text string").coalesce(1))


def test_no_documents(spark):
    aligned, pairs = align_tokens(spark.createDataFrame([], "doc_id long, text string, n_a string"), "doc_id", "text")
    assert aligned.isEmpty() and pairs.isEmpty()


def test_rank_file_equals_the_vocabulary():
    byte_level = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    every = ["".join(map(chr, range(start, start + 64))) for start in range(0, 0xD800, 64)]
    for text, ids in zip([*ODD, *every], BytePieces().encode([*ODD, *every])):
        assert ids == byte_level.encode(" " + text, add_special_tokens=False).ids, ascii(text)
