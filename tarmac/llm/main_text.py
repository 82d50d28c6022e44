"""Main text of web pages, chosen by a recurrent block labeller."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.page_blocks import page_blocks
from tarmac.llm.sample_pages import sample_page

PATH_SLOTS, WORD_SLOTS = 2048, 2048
INPUTS, HIDDEN, NUMBERS = 24, 20, 5
REMEMBERED = 300_000


class Slots(dict):
    """Hashed slot of a path step or word, remembered."""

    def __init__(self, size: int, first: int):
        super().__init__()
        self.size, self.first = size, first

    def __missing__(self, key: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = slot = self.first + xxhash.xxh32_intdigest(key.encode("utf-8", "replace")) % self.size
        return slot


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """Bidirectional LSTM over a page's blocks: each gets the chance that it is main text."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"slots": rng.normal(0, 0.3, (PATH_SLOTS + WORD_SLOTS, INPUTS)).astype(np.float32), "numbers": draw(NUMBERS, INPUTS), "out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
        for way in ("on", "back"):
            self.weights |= {f"{way}_in": draw(INPUTS, 4 * HIDDEN), f"{way}_state": draw(HIDDEN, 4 * HIDDEN), f"{way}_bias": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}
        self.slots = Slots(PATH_SLOTS, 0), Slots(WORD_SLOTS, PATH_SLOTS)

    def read(self, pages: list[list[tuple]]) -> tuple:
        """Bags of path and word slots, a few numbers per block, and blocks per page."""
        path_slots, word_slots = self.slots
        paths, words, numbers, path_counts, word_counts = [], [], [], [], []
        for page in pages:
            for i, (path, text, linked) in enumerate(page):
                found = text.split() or [""]
                paths.extend(map(path_slots.__getitem__, path))
                words.extend(map(word_slots.__getitem__, found))
                path_counts.append(len(path))
                word_counts.append(len(found))
                numbers.append((1, linked / max(1, len(text)), text[-1:] in ".!?", 1 / (1 + i)))
        lengths = np.array(word_counts, np.int64)
        columns = np.column_stack([np.array(numbers, np.float32).reshape(-1, NUMBERS - 1), np.log1p(lengths) / 4]).astype(np.float32)
        return (np.array(paths, np.int32), np.array(path_counts, np.int64)), (np.array(words, np.int32), lengths), columns, np.array([len(page) for page in pages])

    def inputs(self, paths: tuple, words: tuple, numbers: np.ndarray) -> np.ndarray:
        """One vector per block: the sum of its path's slots, the mean of its words' slots, and its numbers."""
        total = numbers @ self.weights["numbers"]
        for (slots, counts), scale in ((paths, 1), (words, counts_of(words))):
            total += np.add.reduceat(self.weights["slots"][slots], np.cumsum(counts) - counts, axis=0) / scale
        return total

    def run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States of one direction over padded (step, page, input) vectors, with what its gradient needs."""
        w_in, w_state, bias = (self.weights[f"{way}_{part}"] for part in ("in", "state", "bias"))
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "on" else range(len(x) - 1, -1, -1):
            gates = x[t] @ w_in + h @ w_state + bias
            i, f, o = (sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            cell = f * c + i * g
            kept.append((t, h, c, i, f, o, g, cell, m))
            c, h = np.where(m, cell, 0), np.where(m, o * np.tanh(cell), 0)
            states[t] = h
        return states, kept

    def scores(self, vectors: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit per block of pages whose block vectors are laid end to end."""
        step = np.arange(len(vectors)) - np.repeat(np.cumsum(counts) - counts, counts)
        page = np.repeat(np.arange(len(counts)), counts)
        x = np.zeros((counts.max(initial=0), len(counts), INPUTS), np.float32)
        mask = np.zeros(x.shape[:2], bool)
        x[step, page], mask[step, page] = vectors, True
        runs = [self.run(way, x, mask) for way in ("on", "back")]
        states = np.concatenate([run[0] for run in runs], axis=2)[step, page]
        return (states @ self.weights["out"])[:, 0] + self.weights["bias"][0], (x, step, page, states, runs)

    def gradients(self, slope: np.ndarray, memory: tuple, paths: tuple, words: tuple, numbers: np.ndarray) -> dict[str, np.ndarray]:
        x, step, page, states, runs = memory
        found = {"out": states.T @ slope[:, None], "bias": slope.sum(keepdims=True)}
        above = np.zeros((*x.shape[:2], 2 * HIDDEN), np.float32)
        above[step, page] = slope[:, None] * self.weights["out"][:, 0]
        d_x = np.zeros_like(x)
        for k, (way, (_, kept)) in enumerate(zip(("on", "back"), runs)):
            w_in, w_state = self.weights[f"{way}_in"], self.weights[f"{way}_state"]
            g_in, g_state, g_bias = np.zeros_like(w_in), np.zeros_like(w_state), np.zeros(4 * HIDDEN, np.float32)
            d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, cell, m in reversed(kept):
                d_h = (d_h + above[t, :, k * HIDDEN : (k + 1) * HIDDEN]) * m
                bent = np.tanh(cell)
                d_cell = d_c * m + d_h * o * (1 - bent**2)
                gates = np.concatenate([d_cell * g * i * (1 - i), d_cell * c * f * (1 - f), d_h * bent * o * (1 - o), d_cell * i * (1 - g**2)], axis=1)
                g_in += x[t].T @ gates
                g_state += h.T @ gates
                g_bias += gates.sum(0)
                d_x[t] += gates @ w_in.T
                d_h, d_c = gates @ w_state.T, d_cell * f
            found |= {f"{way}_in": g_in, f"{way}_state": g_state, f"{way}_bias": g_bias}
        d_vectors = d_x[step, page]
        found["numbers"] = numbers.T @ d_vectors
        found["slots"] = np.zeros_like(self.weights["slots"])
        for (slots, counts), scale in ((paths, 1), (words, counts_of(words))):
            np.add.at(found["slots"], slots, np.repeat(d_vectors / scale, counts, axis=0))
        return found

    def fit(self, pages: int = 6_000, batch: int = 50, rate: float = 0.01, seed: int = 9) -> BlockLabeller:
        """Train by Adam on made-up pages, each seen once."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, pages // batch + 1):
            samples = [sample for sample in (sample_page(rng) for _ in range(batch)) if sample[0]]
            *features, counts = self.read([blocks for blocks, _ in samples])
            labels = np.concatenate([marks for _, marks in samples])
            logits, memory = self.scores(self.inputs(*features), counts)
            slope = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
            for name, g in self.gradients(slope, memory, *features).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                pace = rate * min(1, 3 * (1 - step * batch / (pages + batch)))
                self.weights[name] -= pace * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
        return self

    def label(self, pages: list[list[tuple]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        *features, counts = self.read(pages)
        if not counts.sum():
            return [np.zeros(0, bool)] * len(pages)
        vectors, ends = self.inputs(*features), np.cumsum(counts)
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        # Pages of similar length share a batch, so little of it is padding.
        order = [p for p in np.argsort(counts, kind="stable") if counts[p]]
        for at in range(0, len(order), 128):
            chosen = order[at : at + 128]
            rows = np.concatenate([np.arange(ends[p] - counts[p], ends[p]) for p in chosen])
            logits, _ = self.scores(vectors[rows], counts[chosen])
            for p, part in zip(chosen, np.split(logits > 0, np.cumsum(counts[chosen])[:-1])):
                found[p] = part
        return found


def counts_of(bag: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return bag[1][:, None].astype(np.float32)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page.

    Pages are split into blocks at block-level tags. A bidirectional LSTM,
    trained here on made-up pages, reads the tag path, words and a few numbers
    of every block of a page and labels each with the whole page as context.
    Blocks of main text are joined in order by line feeds.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and
    ``n_chars`` (code points). Null, empty and text-free pages give an empty
    text. Repeated rows are repeated.
    """
    labeller = BlockLabeller().fit()

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for at in range(0, len(whole), 1000):
                frame = whole.iloc[at : at + 1000]
                blocks = [[(b.path, b.text, b.linked) for b in page_blocks(page)] for page in frame["html"]]
                texts = ["\n".join(b[1] for b, keep in zip(page, chosen) if keep) for page, chosen in zip(blocks, labeller.label(blocks))]
                yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(text) for text in texts]})

    source = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html")
    )
    return source.mapInPandas(extract, "page_id long, url string, text string, n_chars long")
