"""The rebuilt tokenizer against the SentencePiece library."""

import os
import random

import numpy as np
import sentencepiece

from ledgerline.llm.pieces import Encoder, decode_pieces, encode_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(13)
    odd = [None, "", " ", "   ", "a", " a  b   c ", "\n\n\t", "<s> </s> <0x41> <unk>", "日本語のテキスト\U0001f600 \U0001f9ff", "x" * 300, " " * 40 + "y", "12 345,6", "\x00\x01 é́"]
    chars = [chr(c) for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000 and c != 0x2581]
    return odd + ["".join(rng.choices(chars, k=200)) for _ in range(50)] + [" ".join("".join(rng.choices("etaoinshr,.-'", k=rng.randint(1, 12))) for _ in range(400)) for _ in range(20)]


def test_ids_equal_the_library_and_decode_back(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, PATH), PATH).collect()}
    for i, t in enumerate(texts):
        assert list(got[i].ids) == library.encode(t or ""), repr(t)
        assert got[i].n_tokens == len(got[i].ids)
        assert got[i].decoded == (t or ""), repr(t)
    verified = encode_pieces(docs, PATH, verify=True).collect()
    assert all(r.round_trip and r.ids == got[r.doc_id].ids for r in verified) and len(verified) == len(texts)


def test_the_libraries_agree_word_by_word():
    with open(PATH, "rb") as file:
        encoder = Encoder(file.read())
    texts = [t or "" for t in made_up_texts()]
    ids = [np.frombuffer(x, np.int32).tolist() for x in encoder.encode(texts)]
    assert encoder.differing == 1  # forty spaces: pieces of spaces have equal scores, and the libraries break the tie differently
    assert encoder.tokenizer.decode_batch(ids, skip_special_tokens=False) == [encoder.decode(x) for x in ids]


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
