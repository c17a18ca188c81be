"""Find secrets in texts: candidate strings, then a random forest that removes false positives.

A candidate is what stands after the name of a credential and an equals sign or
colon, whatever it looks like, or else a long run of key characters that holds a
digit.
The forest sees its length, its changes of character class, how much of it are
words of the text around it, whether it stands in a path, and the words before
it.  It learns from labelled findings: by default from candidates whose context
settles the matter, so that it can judge the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.components import keep

MIN_LENGTH = 16
#: Labelled findings to learn from, at most about this many.
LEARN_FINDINGS = 20_000
_KEY_BYTE = np.zeros(256, dtype=bool)
_KEY_BYTE[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-")] = True
#: The name of a credential and its value: all up to the closing quote, or without quotes up to the next space,
#: bracket, comma or semicolon, or a letter of a script written without spaces (bytes from E0 on).
#: ``null`` and the like are no values, nor is the name of a function that is called.
#: The value is only looked at, as it may be the next name (``credentials:`` above ``password: ...``).
_CREDENTIAL = re.compile(
    rb"(?i)(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|credential)s?[\"']?\s*[:=]+>?\s*"
    rb"(?=\"((?:[^\"\\\n]|\\.)+)\"|'((?:[^'\\\n]|\\.)+)'|[\"']?((?!(?:null|nil|none|true|false|undefined)\b)[^\s\"',;(){}\[\]<>\xe0-\xf4]++)(?!\())")
#: Closing punctuation after a value without quotes.
_CLOSING = b",;)]}>\"'"
_PLACEHOLDER = re.compile(r"(?i)example|placeholder|your|xxxx|0000|1234|test|dummy")
_NEIGHBOURS = 16
_WORD = re.compile(r"(?<![a-z0-9+/=_-])[a-z]{3,}(?![a-z0-9+/=_-])")


def features(candidate: str, before: str, after: str, known: set[str]) -> list[float]:
    """Numbers that describe a candidate in its place; ``known`` are the words that stand alone in its text."""
    kinds = [("d" if c.isdigit() else "l" if c.islower() else "u" if c.isupper() else "s") for c in candidate]
    size = len(candidate)
    parts = re.findall(r"[a-z]{3,}", candidate.lower())
    coded = np.frombuffer(candidate.encode(), np.uint8)
    chance = np.bincount(coded) / len(coded)
    chance = chance[chance > 0]
    neighbours = [0.0] * _NEIGHBOURS
    for word in re.findall(r"[a-z]+|[=:/]", before.lower())[-3:]:
        neighbours[int(words.mix(np.array([hash_text(word)], np.uint64))[0] % np.uint64(_NEIGHBOURS))] = 1.0
    return [float(size), sum(a != b for a, b in zip(kinds, kinds[1:])) / size, float(-(chance * np.log2(chance)).sum()),
            kinds.count("d") / size, sum(len(p) for p in parts if p in known and len(p) < size) / size,
            float("/" in candidate or before.endswith(("/", ".")) or after.startswith((".", "/"))),
            float(before.endswith(('"', "'"))), *neighbours]


def hash_text(word: str) -> int:
    """A number for a word, the same in every task."""
    return int.from_bytes(word.encode()[:8], "little")


def _values(data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every value after the name of a credential; none crosses the end of a row or another one."""
    text, out = data.tobytes(), []
    for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
        before = first
        for found in _CREDENTIAL.finditer(text, first, last):
            start, end = found.span(found.lastindex)
            if found.lastindex == 3:
                end = start + len(found[3].rstrip(_CLOSING))
            if start < before:
                out[-1] = (out[-1][0], max(before, end))
            elif start < end:
                if out and found.start() == out[-1][0]:
                    out.pop()
                out.append((start, end))
            before = max(before, end)
    return out


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate: ``doc_id``, ``text_hash``, ``start``, ``length`` (in code points), ``features``, ``label``.

    ``label`` is 0 for placeholders and, away from credential names, for plain
    numbers.  It is 1 for others with a digit that are not mostly
    words of the text, after the name of a credential and an equals sign or
    colon.  It is null for all that the context does not
    settle, such as a number or a word after such a name.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            data, bounds = words.text_bytes(batch.column("text"))
            values, inside = _values(data, bounds), _KEY_BYTE[data]
            for a, b in values:
                inside[a:b] = False
            start, end = words.stretches(inside, bounds)
            long = end - start >= MIN_LENGTH
            spans = [(a, b, False) for a, b in zip(start[long].tolist(), end[long].tolist())]
            out: dict[str, list] = {k: [] for k in ("doc_id", "text_hash", "start", "length", "features", "label")}
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            ids, hashes, last, known = batch.column("doc_id"), batch.column("text_hash"), -1, set()
            for a, b, named in sorted(spans + [(a, b, True) for a, b in values]):
                row = int(np.searchsorted(bounds, a, side="right")) - 1
                own = data[a:b].tobytes().decode("utf-8", "replace")
                digit = any(map(str.isdigit, own))
                if not digit and not named:
                    continue
                if row != last:
                    text = data[bounds[row]:bounds[row + 1]].tobytes()
                    known, last = set(_WORD.findall(text.decode("utf-8", "replace").lower())), row
                before = data[max(bounds[row], a - 60):a].tobytes().decode("utf-8", "ignore")
                after = data[b:min(bounds[row + 1], b + 20)].tobytes().decode("utf-8", "ignore")
                seen = features(own, before, after, known)
                label = None
                if _PLACEHOLDER.search(own) or own.isdigit() and not named:
                    label = 0.0
                elif named and digit and not own.isdigit() and seen[4] <= 0.5:
                    label = 1.0
                out["doc_id"].append(ids[row].as_py())
                out["text_hash"].append(hashes[row].as_py())
                out["start"].append(int(chars[a] - chars[bounds[row]]))
                out["length"].append(int(chars[b] - chars[a]))
                out["features"].append(seen)
                out["label"].append(label)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int64(), pa.int64(), pa.int64(),
                                                               pa.list_(pa.float64()), pa.float64()))], names=list(out))

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(
        find, "doc_id long, text_hash long, start long, length long, features array<double>, label double")


def find_secrets(documents: DataFrame, labelled: DataFrame | None = None,
                 learn_findings: int = LEARN_FINDINGS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start``, ``length``, ``score`` and ``secret`` of every candidate in the texts.

    ``labelled`` holds ``features`` and ``label`` (1 for a true secret) of
    reviewed findings; without it, candidates labelled by their context are
    used.  With labels of one kind only, or none, there is nothing to learn and
    a candidate's own label decides, true without one.  A null text has no
    candidates; rows keep their null ``doc_id``.
    """
    found = keep(candidates(documents))
    known = (found if labelled is None else labelled).where("label is not null").select("features", "label")
    count = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(count) < 2:
        score = F.coalesce("label", F.lit(1.0))
        return found.select("doc_id", "text_hash", "start", "length", score.alias("score"),
                            (score > 0.5).alias("secret"))
    # Equal numbers of both labels, as far as there are any, within the bound.
    share = F.when(F.col("label") > 0.5, learn_findings / 2 / count[1.0]).otherwise(learn_findings / 2 / count[0.0])
    # Each row is drawn for itself, so a value leaked thousands of times is neither left out nor takes over.
    sample = known.where(F.rand(11) < share)
    weight = F.when(F.col("label") > 0.5, 1 / count[1.0]).otherwise(1 / count[0.0]) * max(count.values())
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=11, weightCol="weight", featuresCol="vector")
    model = forest.fit(sample.select(array_to_vector("features").alias("vector"), "label", weight.alias("weight")))
    score = vector_to_array("probability")[1]
    return (model.transform(found.withColumn("vector", array_to_vector("features")))
            .select("doc_id", "text_hash", "start", "length", score.alias("score"), (score > 0.5).alias("secret")))


def redact(documents: DataFrame, findings: DataFrame, mark: str = "<secret>") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; other columns stay.

    Findings belong to an id and a text, so rows that share an id, or have none, keep apart.
    """
    keys = F.col("doc_id").alias("secret_id"), F.col("text_hash").alias("secret_hash")
    spans = findings.where("secret").groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct("start", "length")), asc=False).alias("secret_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("secret_id")) & (F.xxhash64("text") == F.col("secret_hash"))
    clean = F.aggregate("secret_spans", F.col("text"), lambda text, s: F.concat(
        F.substring(text, F.lit(1), s["start"].cast("int")), F.lit(mark),
        F.substring(text, (s["start"] + s["length"] + 1).cast("int"), F.length(text))))
    return documents.join(spans, same, "left").select(*(
        (F.when(F.col("secret_spans").isNull(), F.col("text")).otherwise(clean).alias("text")
         if c == "text" else F.col(f"`{c}`")) for c in documents.columns))
