"""Quality rules for texts, run as a short-circuit cascade.

Each rule has a column expression and says when a text fails it.  On a bounded
sample of rows the rules' costs and rejection rates are measured; the cascade
then runs them by rejections per second, and a text that fails one rule is not
tested by the rest.  The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotestream.llm import words

#: Rows on which costs and rejection rates are measured.
SAMPLE_ROWS = 500
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Texts:
    """A batch of texts with the measures that rules share, each computed once when first asked for."""

    def __init__(self, texts: pa.Array):
        self.rows = len(texts)
        self.found = words.find_words(texts)
        self.n_words = self._per_row(self.found.row)
        self._known: dict = {}

    def _per_row(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(rows, minlength=self.rows)

    def _sums(self, marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[self.found.bounds[1:]] - total[self.found.bounds[:-1]]

    def __getattr__(self, name: str) -> np.ndarray:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._known:
            self._known[name] = getattr(self, "_" + name)()
        return self._known[name]

    def _word_chars(self) -> np.ndarray:
        data = self.found.data
        return self._sums(((data & 0xC0) != 0x80) & ~words._SPACE[data])

    def _n_symbols(self) -> np.ndarray:
        return self._sums(_SYMBOL[self.found.data])

    def _n_dup_lines(self) -> np.ndarray:
        return self.lines[0]

    def _n_lines(self) -> np.ndarray:
        return self.lines[1]

    def _lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the same text, and all lines with a word."""
        data, bounds = self.found.data, self.found.bounds
        out = np.stack([np.zeros(self.rows, np.int64), np.minimum(self.n_words, 1)])
        raw = data.tobytes()
        for i in np.flatnonzero(self._sums(data == 10)):
            lines = [x for x in raw[bounds[i]:bounds[i + 1]].split(b"\n") if x.strip(b" \t\n\r\x0b\x0c")]
            out[:, i] = len(lines) - len(set(lines)), len(lines)
        return out

    def _n_repeat_words(self) -> np.ndarray:
        """Words inside five-word windows that occur twice or more in the text."""
        key, first = words.runs(self.found, 5)
        row = self.found.row[first]
        order = np.lexsort((key, row))
        new = np.r_[True, (key[order[1:]] != key[order[:-1]]) | (row[order[1:]] != row[order[:-1]])][:len(order)]
        first = first[order[~new | ~np.r_[new[1:], True][:len(order)]]]
        step = np.bincount(first, minlength=len(self.found.row) + 1)
        step -= np.bincount(first + 5, minlength=len(step))[:len(step)]
        return self._per_row(self.found.row[np.cumsum(step[:-1]) > 0])

    def _n_letters(self) -> np.ndarray:
        data = self.found.data
        return self._sums(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3))

    def _n_capitals(self) -> np.ndarray:
        return self._sums((self.found.data >= 65) & (self.found.data <= 90))


class Rule(NamedTuple):
    """``fails`` tells for each text of a batch whether it fails."""

    name: str
    fails: Callable[[Texts], np.ndarray]


RULES = (
    Rule("few_words", lambda t: t.n_words < 10),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 10 * t.n_dup_lines > 3 * t.n_lines),
    Rule("few_letters", lambda t: 10 * t.n_letters < 6 * t.word_chars),
    Rule("capitals", lambda t: 2 * t.n_capitals > t.n_letters),
)


def cascade_order(sample: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[str]:
    """Rule names by texts rejected per second on the sample, the best first."""
    score = {}
    for rule in rules:
        texts = Texts(sample)
        began = time.perf_counter()
        rejected = int(np.count_nonzero(rule.fails(texts)))
        score[rule.name] = rejected / (time.perf_counter() - began + 1e-9)
    return sorted(score, key=lambda name: -score[name])


def apply_cascade(texts: pa.Array, rules: list[Rule]) -> np.ndarray:
    """Position of the first rule that each text fails, or -1; later rules see only what is left."""
    verdict = np.full(len(texts), -1)
    left = np.arange(len(texts))
    batch = Texts(texts)
    for k, rule in enumerate(rules):
        failed = rule.fails(batch)
        verdict[left[failed]] = k
        left = left[~failed]
        if not len(left):
            break
        if 4 * np.count_nonzero(failed) > len(failed):
            batch = Texts(texts.take(pa.array(left)))
        elif failed.any():
            batch = _Rest(batch, ~failed)
    return verdict


class _Rest:
    """The texts of a batch that no rule has rejected, reading its measures."""

    def __init__(self, batch, chosen: np.ndarray):
        self._batch, self._chosen = batch, chosen

    def __getattr__(self, name: str) -> np.ndarray:
        return getattr(self._batch, name)[self._chosen]


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS,
          measures: tuple[str, ...] = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
          ) -> DataFrame:
    """``doc_id``, ``n_words``, the named measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 10 words or with over 20% of their
    words in repeated passages; ``kept`` is true for texts that no rule
    rejects.  A null or blank text has no words and fails.  ``documents``
    needs ``doc_id`` and ``text``; every row comes back once.
    """
    sample = pa.array([r.text for r in documents.select("text").limit(sample_rows).collect()], pa.string())
    named = {rule.name: rule for rule in rules}
    ordered = [named[name] for name in cascade_order(sample, rules)]
    columns = ["n_words", *measures]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            texts = Texts(batch.column("text"))
            base = RULES[0].fails(texts) | RULES[1].fails(texts)
            kept = ~base
            kept[kept] = apply_cascade(batch.column("text").filter(pa.array(~base)), ordered) < 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(getattr(texts, c).astype(np.int64)) for c in columns),
                 pa.array(base), pa.array(kept)],
                names=["doc_id", *columns, "base_failed", "kept"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, " + "".join(f"{c} long, " for c in columns) + "base_failed boolean, kept boolean")
