"""Token pieces against the tokenizers library, and packing against its rules."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.packing import pack, sweep, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_equal_the_tokenizers_library(spark):
    rng = random.Random(6)
    odd = ["", None, "a", "<|endoftext|> x <|endoftext|>", " <|endoftext|>\n", "é́   \x85 x\x1c\x1fy", "'s'LL don't  \n\n  12٣½x", "日本語 \U0001f600\U0001f468‍\U0001f469", "a" * 5000, " " * 3000, "x" + " " * 2_000_000 + "\n", "\x00﻿"]
    chars = [chr(c) for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000]
    texts = odd + ["".join(rng.choices(chars, k=300)) for _ in range(30)] + [" ".join(rng.choices(["alpha", "Beta,", "γ", "1999", "\n"], k=4000))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    library = Tokenizer.from_file(PATH)
    got = defaultdict(list)
    for r in token_pieces(docs, PATH).collect():
        got[r.doc_id].append(r)
    for i, t in enumerate(texts):
        want = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        pieces = sorted(got[i], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert all(p.length == 1024 for p in pieces[1:])


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(7)
    lengths = [min(1024, int(rng.expovariate(1 / 400)) + 1) for _ in range(3000)] + [300] * 1500 + [1] * 40
    table = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    rows = pack(table.repartition(7)).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.02 * -(-sum(lengths) // 1024) + 1


def test_sweep_places_each_rank_once():
    places = sweep({1: 5, 3: 7, 10: 2}, 10)
    for length, count in ((1, 5), (3, 7), (10, 2)):
        assert sorted(r for n, a, b, *_ in places if n == length for r in range(a, b)) == list(range(count))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, PATH)).count() == 0


def test_checksum_is_of_little_endian_ids(spark):
    row = token_pieces(spark.createDataFrame([(1, None)], "doc_id long, text string"), PATH).selectExpr("crc32(ids) c").first()
    assert row.c == zlib.crc32(b"\x02\x00\x00\x00")
