"""SentencePiece models on the tokenizers library: same ids, encoded in threaded batches.

The model file (a protobuf) gives the normaliser, pieces with scores, and byte
fallback, from which the tokenizer is rebuilt. In most models no piece goes on
past a word into the next space, so a text's ids are those of its words one after
the other. Tasks then encode each different word once, and compare it with the
SentencePiece library itself as they do; where the two differ, that library's ids
count.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from ledgerline.llm.packing import tokenizer_bytes
from ledgerline.llm.texts import flat

SPACE = "▁"
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NORMAL, UNKNOWN, USER_DEFINED, BYTE, UNIGRAM, BPE = 1, 2, 4, 6, 1, 2
#: Words that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 1_000_000, 32


def rebuilt(content: bytes) -> tuple[Tokenizer, sentencepiece_model_pb2.ModelProto]:
    """The tokenizer that a SentencePiece model file describes."""
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(content)
    trainer, rules = model.trainer_spec, model.normalizer_spec
    if trainer.treat_whitespace_as_suffix:
        raise ValueError("models with spaces at word ends are not supported")
    pieces = [(p.piece, p.score) for p in model.pieces]
    fallback = any(p.type == BYTE for p in model.pieces)
    if trainer.model_type == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram(pieces, unk_id=trainer.unk_id, byte_fallback=fallback))
    elif trainer.model_type == BPE:
        ids = {p.piece: k for k, p in enumerate(model.pieces)}
        whole = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        splits = [(-score, ids[p[:k]], ids[p[k:]], p[:k], p[k:]) for p, score in whole.items() for k in range(1, len(p)) if p[:k] in whole and p[k:] in whole]
        merges = [(left, right) for *_, left, right in sorted(splits)]
        tokenizer = Tokenizer(models.BPE(ids, merges, unk_token=trainer.unk_piece, fuse_unk=True, byte_fallback=fallback))
    else:
        raise ValueError(f"model type {trainer.model_type} is neither unigram nor BPE")
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    strip = [decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer, model


class Encoder:
    """Encodes batches of texts, remembering words; ``differing`` counts words on which the two libraries disagreed."""

    def __init__(self, content: bytes):
        self.tokenizer, model = rebuilt(content)
        self.by_word = not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        plain = not (model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces)
        normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, None
        start = SPACE if self.prefixed else ""
        self.normalize = (lambda text: text and start + text.replace(" ", SPACE)) if plain else normalizer.normalize_str
        self.pieces = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.piece_table = pa.array(self.pieces, pa.large_binary())
        self.library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.known: dict[str, bytes] = {}
        self.differing = 0

    def _encode(self, units: list[str]) -> Iterator[bytes]:
        """Ids of normalised strings, packed; those that begin with a space mark are checked."""
        plain = [u[1:].replace(SPACE, " ") if self.prefixed else u.replace(SPACE, " ") for u in units]
        theirs = self.library.encode(plain, num_threads=1) if plain else []
        for unit, made, own in zip(units, self.tokenizer.encode_batch_fast(units, add_special_tokens=False), theirs, strict=True):
            ids = made.ids
            if own != ids and (unit[0] == SPACE) >= self.prefixed and unit != SPACE:
                self.differing += 1
                ids = own
            yield array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, packed as 32-bit numbers."""
        split = [UNIT.findall(t) if self.by_word else [t] * bool(t) for t in map(self.normalize, texts)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [u for u in set(chain.from_iterable(split)) if u not in self.known]
        found = dict(zip(new, self._encode(new), strict=True))
        long = {u: ids for u, ids in found.items() if len(u) > LONGEST}
        self.known.update(found)
        out = [b"".join(map(self.known.__getitem__, units)) for units in split]
        for u in long:
            del self.known[u]
        return out

    def decode(self, ids: list[int]) -> str:
        """The pieces' bytes end to end; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.prefixed else text


@cache
def encoder(content: bytes) -> Encoder:
    """One encoder for all tasks of a worker, so that words are remembered between them."""
    return Encoder(content)


def encode_pieces(docs: DataFrame, model: str, text: str = "text", verify: bool = False) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` to documents, as the SentencePiece model at this path encodes them.

    A null or empty text has no ids. No begin or end marks are added. With
    ``verify``, the ids are decoded again, and ``round_trip`` says whether that
    gives the same text (an empty one for null). Input columns with a result's
    name are replaced.
    """
    if verify:
        return _mapped(docs, text, model, "ids array<int>, n_tokens int, round_trip boolean", _verified)
    return _mapped(docs, text, model, "ids array<int>, n_tokens int", _encoded)


def decode_pieces(docs: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null or empty ids give an empty text."""
    return _mapped(docs, ids, model, "decoded string", _decoded)


def _encoded(encoder: Encoder, texts: pa.Array) -> list[pa.Array]:
    packed = encoder.encode([t or "" for t in texts.to_pylist()])
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32)), pa.array(np.diff(ends))]


def _verified(encoder: Encoder, texts: pa.Array) -> list[pa.Array]:
    ids, counts = _encoded(encoder, texts)
    # the pieces' bytes end to end are the decoded texts, each with its first space
    data, bounds = flat(encoder.piece_table.take(ids.flatten()))
    ends, (own, marks) = bounds[ids.offsets.to_numpy()], flat(texts)
    skip = encoder.prefixed * (np.diff(ends) > 0)
    same = [np.array_equal(data[a:b], own[c:d]) for a, b, c, d in zip(ends[:-1] + skip, ends[1:], marks[:-1], marks[1:], strict=True)]
    return [ids, counts, pa.array(same, pa.bool_())]


def _decoded(encoder: Encoder, ids: pa.Array) -> list[pa.Array]:
    return [pa.array([encoder.decode(x or []) for x in ids.to_pylist()], pa.string())]


def _mapped(docs: DataFrame, column: str, model: str, results: str, apply) -> DataFrame:
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_bytes(model))
    names, place = [part.split()[0] for part in results.split(",")], docs.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("row"), *apply(own, pc.struct_field(part.column("row"), place))], ["row", *names])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns), F.lit(True).alias("_")).alias("row"))
    out = packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, {results}")
    return out.select(*(f"row.`{c}`" for c in docs.columns if c not in names), *names)


def pieces_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of each of the folder's ``documents``, and whether they decode to the same text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, model, verify=True).select("doc_id", "n_tokens", "ids", "round_trip")
