"""Secret scans: strings that look like credentials, and a random forest that removes false findings.

The scan takes every value assigned to a credential's name, every password in a
URL, and every long run of letters, digits and a few signs that has a digit or an
inner capital. The forest judges each by its length, the transitions between its
characters, how much of it the corpus's own vocabulary covers, the document's path
and the words beside it. The vocabulary is counted over all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.secret_examples import HARMLESS, NO_VALUES, labelled_findings
from ledgerline.llm.storage import stored
from ledgerline.llm.texts import Names, flat, runs

RUN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}={0,2}")
UNLIKE_WORDS = re.compile(r"[0-9]|[a-z][A-Z]")
URL_PASSWORD = re.compile(r'://[^\s/:"<>]*:([^\s/"<>]+)@')
#: What stands between a name and its value; the name is sought before it, since these signs are rarer than letters.
ASSIGNS = re.compile(r":=|=[=>]?|[:>]")
NAME = re.compile(
    r"(?i:passw(?:or[dt]|d)|passphrase|passcode|pwd|kennwort|contraseña|mot de passe|secret|token|credential|authorization"
    r"|(?:api|access|auth|private|secret|account|signing|encryption)[ _.-]?key|(?<![a-z])(?:pass|pw))s?(?:[A-Z0-9_.-][\w.-]*)?[\\\"'`\])]*[ \t]*$"
)
#: A quoted value up to its closing quote.
QUOTED = re.compile(r"""[ \t]*(?:(?i:bearer|basic)[ \t]+)?\\?(["'`])(?P<value>(?:\\.|(?!\1)[^\\\n])+?)\\?\1""")
#: A bare value up to a space, the next name with a value or a closing tag, without closing signs.
BARE = re.compile(
    r"""[ \t]*(?:(?i:bearer|basic)[ \t]+)?\\?["'`]?(?P<value>[^\s"'`]\S*?)"""
    r"""(?=["'`,;.)\]}>]{0,8}(?:\s|$)|[&,;][\w.-]{1,80}[:=]|</|["'`][,;)\]}>])"""
)
BEFORE_VALUE = 80
BESIDE = 32
#: Findings that a task hands on at a time.
FINDINGS = 10_000
MARK = "[SECRET]"
SECRETS = "secrets array<struct<start: long, length: long, candidate: string, probability: double>>"
LETTERS = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8))


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value that is assigned to a credential's name.

    A bare value ends before the next such name at the latest, so that no part of a
    text without spaces is looked at for more than one of them.
    """
    names = []
    for sign in ASSIGNS.finditer(text):
        first = max(0, sign.start() - BEFORE_VALUE)
        if name := NAME.search(text[first : sign.start()]):
            names.append((first + name.start(), sign.end()))
    for (_, at), (next_name, _) in pairwise([*names, (len(text), 0)]):
        value = QUOTED.match(text, at) or BARE.match(text, at, next_name if next_name > at else len(text))
        if value:
            yield value.span("value")


def find_candidates(text: str) -> Iterator[dict]:
    """Every candidate of a text, with its place in characters and what stands beside it; one may lie within another."""
    spans = {*_assigned(text), *(m.span(1) for m in URL_PASSWORD.finditer(text)), *(m.span() for m in RUN.finditer(text) if UNLIKE_WORDS.search(m[0]))}
    for i, j in sorted(spans):
        yield {"start": i, "length": j - i, "candidate": text[i:j], "before": text[max(0, i - BESIDE) : i], "after": text[j : j + BESIDE]}


def without_overlaps(secrets: list[dict]) -> list[dict]:
    """Secrets in order of place, those that overlap joined to one."""
    out: list[dict] = []
    for s in sorted(secrets, key=lambda s: (s["start"], -s["length"])):
        end = out[-1]["start"] + out[-1]["length"] if out else 0
        if s["start"] >= end:
            out.append(dict(s))
            continue
        beyond = max(0, s["start"] + s["length"] - end)
        out[-1]["candidate"] += s["candidate"][s["length"] - beyond :]
        out[-1]["length"] += beyond
        out[-1]["probability"] = max(out[-1]["probability"], s["probability"])
    return out


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-case words of 3 to 12 plain letters in each stretch of text, with their numbers."""
    for batch in batches:
        data, bounds = flat(batch.column("body"))
        for i, j in runs(bounds):
            for at in range(bounds[i], bounds[j], 1 << 20):
                part = data[at : min(at + (1 << 20), bounds[j])]
                letter = np.concatenate([[False], LETTERS[part], [False]])
                starts, ends = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
                own = (ends - starts >= 3) & (ends - starts <= 12)
                starts, ends = starts[own], ends[own]
                _, first, n = np.unique(Names(part).at(starts, ends - starts), return_index=True, return_counts=True)
                plain = part.tobytes()
                words = [plain[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": n.astype(np.int64)})


def vocabulary(docs: DataFrame, text: str, size: int = 5000) -> frozenset[str]:
    """The corpus's most frequent words of plain letters, counted over all documents."""
    counts = docs.select(F.col(text).alias("body")).mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return frozenset(r.word for r in counts.orderBy(F.desc("n"), "word").limit(size).collect())


def features(candidate: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    """What the forest sees of a finding."""
    kinds = "".join("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in candidate)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(candidate)
    steps = sum(abs(ord(a) - ord(b)) <= 1 for a, b in zip(candidate, candidate[1:], strict=False)) / len(candidate)
    lower, covered, at = candidate.lower(), 0, 0
    while at < len(lower):
        reach = next((n for n in range(12, 2, -1) if lower[at : at + n] in words and at + n <= len(lower)), 0)
        covered += reach
        at += reach or 1
    beside = re.findall(r"[a-z0-9_]+", before.lower())[-1:]
    unquoted = before.rstrip("\\\"'` ")
    in_url = after[:1] == "@" and before[-1:] == ":"
    name = not in_url and bool(NAME.search(re.sub(r"(?i)(?:bearer|basic)$", "", unquoted).rstrip(" :=>")))
    harmless = any(w in HARMLESS for w in beside)
    trial = any(w in path.lower() for w in ("test", "example", "fixture", "demo"))
    return [
        len(candidate), changes, steps, covered / len(candidate), len(set(candidate)) / len(candidate), *(kinds.count(k) / len(candidate) for k in "aA0-"),
        float(set(lower) <= set("0123456789abcdef")), float(candidate[:4] in ("AKIA", "ASIA", "AIza", "ghp_", "xoxb", "sk_l")),
        float(name), float(harmless), float(unquoted[-1:] in ("=", ":", ">")), float(after[:1] in ('"', "'")), float(trial),
        float(in_url), float(unquoted[-1:] == "="), float(before[-1:] in ('"', "'", "`")), sum(c in "()[]{}<>$." for c in candidate) / len(candidate),
        float(re.sub(r"[^a-z]+", "", lower) in NO_VALUES), float(" " in candidate),
    ]


def _with_features(findings: DataFrame, words: frozenset[str]) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = [features(c, b, a, p or "", words) for c, b, a, p in zip(frame["candidate"], frame["before"], frame["after"], frame["path"], strict=True)]
            yield frame.assign(values=values)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in findings.schema)
    return findings.mapInPandas(run, f"{kinds}, values array<double>").withColumn("features", array_to_vector("values")).drop("values")


def train_forest(findings: DataFrame, words: frozenset[str], trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Fit on labelled findings (candidate, before, after, path, label)."""
    table = _with_features(findings, words).coalesce(2)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=19).fit(table)


def _judgeable(docs: DataFrame, words: frozenset[str]) -> DataFrame:
    """The findings of (key, path, body) rows as places and features: no text leaves the task."""

    def findings(batch: pa.RecordBatch) -> Iterator[tuple]:
        for at in range(batch.num_rows):
            key, path, text = (c[at].as_py() for c in batch.columns)
            for f in find_candidates(text or ""):
                yield key, f["start"], f["length"], features(f["candidate"], f["before"], f["after"], path or "", words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = findings(batch)
            while part := list(islice(found, FINDINGS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), kinds, strict=True)], ["key", "start", "length", "values"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.float32())]
    return docs.mapInArrow(run, "key long, start long, length long, values array<float>")


def _with_secrets(docs: DataFrame, text: str) -> DataFrame:
    """Fill in the text of the secrets found in (row, found), joined where they overlap, and the row's text without them."""
    place = docs.schema["row"].dataType.names.index(text)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("candidate", pa.string()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("row").field(place), batch.column("found")
            secrets, clean = [[] for _ in range(batch.num_rows)], [None] * batch.num_rows
            for at in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)).tolist():
                whole = texts[at].as_py()
                secrets[at] = without_overlaps([{**f, "candidate": whole[f["start"] : f["start"] + f["length"]]} for f in found[at].as_py()])
                ends = [0, *(s["start"] + s["length"] for s in secrets[at])]
                clean[at] = MARK.join(whole[i:j] for i, j in zip(ends, [*(s["start"] for s in secrets[at]), len(whole)], strict=True))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(secrets, kind), pa.array(clean, pa.string())], ["row", "secrets", "clean"])

    return docs.mapInArrow(run, f"row {docs.schema['row'].dataType.simpleString()}, {SECRETS}, clean string")


def scan(docs: DataFrame, text: str = "text", path: str = "source", labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Add to each document the array ``secrets`` of (start, length, candidate, probability), in order of place, and ``clean``.

    Places are in characters; findings that overlap are one. ``clean`` is the text
    with ``[SECRET]`` in place of each. ``labelled`` findings replace the built-in
    ones, which follow public credential formats. A null or empty text has none;
    input columns named like the results are replaced. Only places and features of
    findings are stored on the way, never a secret itself.
    """
    spark = docs.sparkSession
    words = vocabulary(docs, text)
    forest = train_forest(spark.createDataFrame(labelled_findings()) if labelled is None else labelled, words)
    # equal documents share a key and their findings
    own = F.xxhash64(F.col(text), F.col(path))
    found = _judgeable(docs.select(own.alias("key"), F.col(path).cast("string").alias("path"), F.col(text).alias("body")), words)
    found = stored(found.dropDuplicates(["key", "start", "length"])).withColumn("features", array_to_vector(F.col("values").cast("array<double>")))
    judged = forest.transform(found).withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= threshold)
    secrets = judged.groupBy("key").agg(F.collect_list(F.struct("start", "length", "probability")).alias("found"))
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns), F.lit(True).alias("_")).alias("row"), own.alias("key"))
    whole = _with_secrets(packed.join(secrets, "key", "left").select("row", "found"), text)
    rest = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("secrets", "clean")]
    return whole.select(*rest, "secrets", F.coalesce("clean", F.col(f"row.`{text}`")).alias("clean"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each secret in the folder's ``documents``: its place, how sure the forest is, and a digest instead of the secret."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    found = scan(docs).select("doc_id", F.explode("secrets").alias("s"))
    return found.select("doc_id", "s.start", "s.length", "s.probability", F.sha2("s.candidate", 256).alias("secret_sha256"))
