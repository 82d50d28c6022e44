"""Licence notices in texts, by a trained paragraph classifier and its templates."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.licence_texts import COMMON, DENIALS, IDENTIFIERS, OTHER, TEMPLATES

WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Comment marks made of letters; WORD passes over all others.
MARK = re.compile(r"\s*(?:rem|dnl)\b")
UNKNOWN = "unknown"


def ngrams(words: list[str], most: int = 3) -> set[str]:
    """Runs of up to ``most`` words that hold a word beyond the common ones."""
    return {" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1) if not COMMON.issuperset(words[i : i + n])}


class Template:
    """One wording of a licence: its words, their n-grams and how many of these a text must hold."""

    def __init__(self, text: str, share: float):
        words = WORD.findall(text.lower())
        self.length, self.grams = len(words), ngrams(words)
        self.least = share * len(self.grams)


class LicenceClassifier:
    """Multinomial logistic regression over sparse word n-grams of paragraphs, with a calibrated unknown class.

    Half of a sentence is enough to compare it with a template. An SPDX line
    must be held whole, since such lines differ in nothing but the identifier.
    """

    def __init__(self) -> None:
        self.families = [*TEMPLATES, UNKNOWN]
        self.lines = [[f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS.get(family, "").split()] for family in TEMPLATES]
        self.templates = [[*(Template(t, 0.5) for t in texts), *(Template(t, 1.0) for t in lines)] for texts, lines in zip(TEMPLATES.values(), self.lines)]
        self.wordings = [template for family in self.templates for template in family]
        self.rows = {gram: i for i, gram in enumerate(sorted(set().union(*(template.grams for template in self.wordings))))}
        self.signals = {gram for gram in self.rows if " " not in gram}
        self.holders = {gram: [i for i, template in enumerate(self.wordings) if gram in template.grams] for gram in self.rows}
        self.weights = np.zeros((len(self.rows) + 1, len(self.families)))
        self.temperature = 1.0

    def features(self, words: list[str]) -> list[int]:
        return [len(self.rows), *sorted(self.rows[gram] for gram in ngrams(words) if gram in self.rows)]

    def samples(self, rng: np.random.Generator, count: int) -> tuple[list[list[int]], np.ndarray]:
        """Made-up paragraphs: notices with words lost and others around them, and text that only sounds alike."""
        known = sorted(self.signals | COMMON)
        rows, labels = [], []
        for _ in range(count):
            label = int(rng.integers(len(self.families))) if rng.random() < 0.6 else len(self.families) - 1
            texts = OTHER if label == len(self.families) - 1 else [*TEMPLATES[self.families[label]], *rng.permutation(self.lines[label])[:1]]
            words = WORD.findall(str(rng.choice(texts)).lower())
            if texts is OTHER and rng.random() < 0.6:
                words = [str(word) for word in rng.choice(known, rng.integers(1, 12))]
            elif texts is not OTHER and len(words) > 8:
                words = [word for word in words if rng.random() > 0.05]
            around = [f"_{x}" for x in rng.integers(0, 999, rng.integers(0, 30))]
            at = int(rng.integers(len(around) + 1))
            rows.append(self.features([*around[:at], *words, *around[at:]]))
            labels.append(label)
        return rows, np.array(labels)

    def logits(self, rows: list[list[int]]) -> np.ndarray:
        counts = np.array([len(row) for row in rows])
        return np.add.reduceat(self.weights[np.concatenate(rows)], np.cumsum(counts) - counts, axis=0)

    def fit(self, count: int = 6_000, rounds: int = 300, seed: int = 4) -> LicenceClassifier:
        """Gradient descent on one set of samples; a second one sets the temperature that makes chances honest."""
        rng = np.random.default_rng(seed)
        rows, labels = self.samples(rng, count)
        flat, owner = np.concatenate(rows), np.repeat(np.arange(count), [len(row) for row in rows])
        order = np.argsort(flat, kind="stable")
        held, first = np.unique(flat[order], return_index=True)
        scale = np.zeros_like(self.weights)
        for _ in range(rounds):
            slope = chances(self.logits(rows))
            slope[np.arange(count), labels] -= 1
            gradient = np.zeros_like(self.weights)
            gradient[held] = np.add.reduceat(slope[owner[order]] / count, first)
            gradient += 1e-5 * self.weights
            scale += gradient**2
            self.weights -= 0.3 * gradient / (np.sqrt(scale) + 1e-9)
        rows, labels = self.samples(rng, count // 2)
        found = self.logits(rows)
        loss = lambda t: -np.log(chances(found / t)[np.arange(len(labels)), labels] + 1e-12).mean()
        self.temperature = min((0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 4.0), key=loss)
        return self

    def classify(self, words: list[str], least: float = 0.5) -> tuple[str, float] | None:
        """Family and chance of the licence that words state, if any."""
        chance = chances(self.logits([self.features(words)]) / self.temperature)[0]
        best, grams = int(np.argmax(chance)), ngrams(words)
        if self.families[best] == UNKNOWN or chance[best] < least:
            return None
        if not any(len(template.grams & grams) >= template.least for template in self.templates[best]):
            return None
        return self.families[best], float(chance[best])

    def stretches(self, words: list[str]) -> list[tuple[int, int, int]]:
        """Start, end and template of word runs that hold enough of a template, the fullest first.

        A run has room for a quarter more words than the template.
        """
        hits: dict[int, dict[tuple[int, int], str]] = defaultdict(dict)
        for at in (i for i, word in enumerate(words) if word in self.signals):
            for n in (1, 2, 3):
                for start in range(max(0, at - n + 1), min(at, len(words) - n) + 1):
                    gram = " ".join(words[start : start + n])
                    for template in self.holders.get(gram, ()):
                        hits[template][start, start + n] = gram
        found = []
        for template, places in hits.items():
            wording = self.wordings[template]
            if len(places) < wording.least:
                continue
            ordered = sorted(places.items())
            for i, ((start, _), _) in enumerate(ordered):
                if i and ordered[i - 1][0][0] == start:
                    continue
                held, end, last = set(), start, start + wording.length + wording.length // 4
                for j in range(i, len(ordered)):
                    (first, after), gram = ordered[j]
                    if first >= last:
                        break
                    if after <= last and gram not in held:
                        held.add(gram)
                        end = max(end, after)
                if len(held) >= wording.least:
                    found.append((-len(held) / len(wording.grams), end - start, start, end, template))
        return [stretch[2:] for stretch in sorted(found)]

    def notices(self, text: str) -> list[tuple[int, str, float]]:
        """First line, family and chance of each notice of a text.

        Lines up to one without words are read as one paragraph, so a notice
        may be wrapped anywhere. Where possible notices overlap, the one that
        holds most of a template decides. Other wording of the same licence on
        the same or the next line belongs to the notice before it.
        """
        lines = [WORD.findall(MARK.sub("", line, count=1)) for line in text.lower().split("\n")]
        notices = []
        for filled, block in groupby(enumerate(lines), key=lambda line: bool(line[1])):
            if not filled:
                continue
            placed = [(word, i) for i, line in block for word in line]
            words = [word for word, _ in placed]
            if self.signals.isdisjoint(words):
                continue  # no n-gram has a weight, so the class is unknown
            taken, hits = bytearray(len(words)), []
            for start, end, template in self.stretches(words):
                if not any(taken[start:end]):
                    taken[start:end] = b"\1" * (end - start)
                    hit = self.classify(words[start:end])
                    if hit and DENIALS.isdisjoint(words[max(0, start - 2) : start]):
                        hits.append((start, placed[start][1], placed[end - 1][1], template, *hit))
            near, seen = None, set()
            for _, first, last, template, family, chance in sorted(hits):
                if near and near[0] == family and first <= near[1] + 1 and template not in seen:
                    notices[-1] = (*notices[-1][:2], min(notices[-1][2], chance))
                else:
                    notices.append((first, family, chance))
                    seen = set()
                near = family, last
                seen.add(template)
        return notices


def chances(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licences that documents state.

    Every paragraph (lines up to a blank one, comment marks aside) of the
    whole text is searched for wording that holds half of a template or more.
    Its word n-grams then classify it into a licence family or unknown; a
    prediction counts only if half of one of that family's templates is held, or
    an SPDX line whole. Denied licences ("not under the MIT license") do not count.
    Known are the families of ``licence_texts.TEMPLATES``; others give no notice.

    Returns one row per input row: ``doc_id``, ``licences`` (distinct
    families in order, joined by commas; empty if none), ``n_notices``,
    ``first_line`` of a notice (from 0, null if none) and ``confidence`` (the
    least chance among them, null if none). A null text has no notices; an empty
    table gives no rows.
    """
    classifier = LicenceClassifier().fit()

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, text in zip(frame["id"], frame["text"]):
                found = classifier.notices(text)
                rows.append((doc, ",".join(sorted({f[1] for f in found})), len(found), found[0][0] if found else None, min((f[2] for f in found), default=None)))
            yield pd.DataFrame(rows, columns=["doc_id", "licences", "n_notices", "first_line", "confidence"]).astype({"first_line": "Int64", "confidence": "float64"})

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return source.mapInPandas(scan, "doc_id long, licences string, n_notices long, first_line long, confidence double")
