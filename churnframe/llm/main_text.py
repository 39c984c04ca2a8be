"""Main text of web pages, by a recurrent block labeller.

A page is a sequence of text blocks.  Each becomes a vector of its hashed tag path, its
hashed words and a few sizes; a bidirectional LSTM in numpy reads the sequence both ways
and judges every block in the context of the whole page.

There are no hand-made labels.  Pages that mark their article and their navigation with
the elements or class names meant for it teach the model; their blocks are also dressed in
other layouts, where the names are missing or differ, so that the words, sizes and places
of blocks count as well.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnframe.llm.html_blocks import Block, page_blocks
from churnframe.llm.tables import bounded_sample, text_bytes

PATH, WORDS, HIDDEN = 96, 48, 24
WIDTH = PATH + WORDS + 5

LAYOUTS = {
    "main": ["article", "main", "div content", "div post", "div article-body", "section entry-content", "div story", "td text", "div", "section"],
    "menu": ["nav", "div menu", "ul navigation", "header", "div breadcrumbs", "div"],
    "side": ["aside", "div sidebar", "div widget", "div related", "div ad", "div promo", "div cookie notice", "form search", "form newsletter", "div alert"],
    "comments": ["section comments", "div comment", "ol comment-list", "div replies"],
    "footer": ["footer", "div footer", "div contentinfo", "div"],
}


def looks_like(block: Block) -> int | None:
    """1 for prose, 0 for links and scraps, None for what lies between; for pages whose names tell nothing."""
    words = len(block.text.split())
    if block.linked * 2 > len(block.text) or words < 4:
        return 0
    return 1 if words >= 15 else None


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    paths: dict[tuple[str, ...], np.ndarray] = {}
    for row, block in zip(out, blocks):
        if block.path not in paths:
            own = np.zeros(PATH, np.float32)
            for name in block.path:
                for part in name.split():
                    own[crc32(part.encode()) % PATH] = 1
            paths[block.path] = own
        row[:PATH] = paths[block.path]
        words = block.text.lower().encode().split()
        row[PATH : PATH + WORDS] = np.bincount([crc32(w) % WORDS for w in words], minlength=WORDS) / np.sqrt(len(words) or 1)
        size = len(block.text)
        stops = sum(block.text.count(c) for c in ".!?,;")
        row[-5:] = np.log1p(size) / 5, min(len(words), 50) / 50, block.linked / size, stops / (len(words) or 1), 1
    return out


@dataclass
class Labeller:
    """A bidirectional LSTM and the reading of its two states.  Weights by name; gates are stacked as in, forget, out, new."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(seed: int = 0) -> Labeller:
        rng = np.random.default_rng(seed)
        weights = {}
        for way in ("on", "back"):
            weights[f"{way}_x"] = rng.normal(0, WIDTH**-0.5, (WIDTH, 4 * HIDDEN)).astype(np.float32)
            weights[f"{way}_h"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        return Labeller(weights | {"read": rng.normal(0, 0.2, 2 * HIDDEN + WIDTH).astype(np.float32)})

    @staticmethod
    def keeping_all() -> Labeller:
        """Takes every block for main text."""
        weights = {name: np.zeros_like(w) for name, w in Labeller.fresh().weights.items()}
        weights["read"][-1] = 10
        return Labeller(weights)

    def _run(self, x: np.ndarray, way: str, keep: bool):
        """States for pages (batch, block, feature)."""
        steps = (x.reshape(-1, WIDTH) @ self.weights[f"{way}_x"]).reshape(*x.shape[:2], -1)
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        states, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            z = steps[:, t] + h @ self.weights[f"{way}_h"]
            gate = 1 / (1 + np.exp(-z[:, : 3 * HIDDEN]))
            i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN : 2 * HIDDEN], gate[:, 2 * HIDDEN :]
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, was = c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            states[:, t] = h
            if keep:
                trace.append((i, f, o, g, before, was, c))
        return states, trace

    @staticmethod
    def _flip(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each page's blocks in reverse; the padding stays behind."""
        t = np.arange(x.shape[1])
        at = np.where(t < sizes[:, None], sizes[:, None] - 1 - t, t)
        return x[np.arange(len(x))[:, None], at]

    def scores(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of being main text, per page and block."""
        on, _ = self._run(x, "on", False)
        back, _ = self._run(self._flip(x, sizes), "back", False)
        return 1 / (1 + np.exp(-np.concatenate([on, self._flip(back, sizes), x], axis=2) @ self.weights["read"]))

    def slopes(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss; labels below 0 don't count."""
        on, on_trace = self._run(x, "on", True)
        turned = self._flip(x, sizes)
        back, back_trace = self._run(turned, "back", True)
        joined = np.concatenate([on, self._flip(back, sizes), x], axis=2)
        p = 1 / (1 + np.exp(-joined @ self.weights["read"]))
        off = np.where(labels >= 0, p - labels, 0).astype(np.float32) / max(1, (labels >= 0).sum())
        out = {"read": np.einsum("bt,btk->k", off, joined)}
        state = off[:, :, None] * self.weights["read"][: 2 * HIDDEN]
        for way, data, trace, down in (("on", x, on_trace, state[:, :, :HIDDEN]), ("back", turned, back_trace, self._flip(state[:, :, HIDDEN:], sizes))):
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            wx, wh = np.zeros_like(self.weights[f"{way}_x"]), np.zeros_like(self.weights[f"{way}_h"])
            for t in range(x.shape[1] - 1, -1, -1):
                i, f, o, g, before, was, c = trace[t]
                dh = dh + down[:, t]
                curve = np.tanh(c)
                dc = dc + dh * o * (1 - curve**2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * curve * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                wx += data[:, t].T @ dz
                wh += was.T @ dz
                dh, dc = dz @ self.weights[f"{way}_h"].T, dc * f
            out |= {f"{way}_x": wx, f"{way}_h": wh}
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), max(1, sizes.max()), WIDTH), np.float32)
    for row, page in zip(x, pages):
        row[: len(page)] = page
    return x, sizes


def _dressed(pages: list[list[tuple[Block, int]]], rng: random.Random) -> list[tuple[Block, int]]:
    """The texts of taught pages in another layout."""
    article = [b for b, label in rng.choice(pages) if label == 1]
    if len(article) > 60:
        start = rng.randrange(len(article) - 59)
        article = article[start : start + 60]
    short = [b for page in rng.sample(pages, min(4, len(pages))) for b, label in page if label == 0]
    talk = [b for b, label in rng.choice(pages) if label == 1]
    out: list[tuple[Block, int]] = []

    def part(kind: str, blocks: list[Block], label: int, inner: str, linked: bool = False) -> None:
        outer = ("html", "body", *rng.choice([(), ("div",), ("div wrap", "div")]), rng.choice(LAYOUTS[kind]))
        out.extend((Block((*outer, b.path[-1] if label and b.path else inner), b.text, len(b.text) if linked else 0), label) for b in blocks)

    def some(blocks: list[Block], most: int) -> list[Block]:
        return rng.sample(blocks, min(len(blocks), rng.randint(0, most)))

    part("menu", some(short, 8), 0, "li", linked=True)
    if rng.random() < 0.5:
        part("side", some(short + talk, 3), 0, "p")
    part("main", article, 1, "p")
    if rng.random() < 0.5:
        part("side", some(short + talk, 4), 0, rng.choice(["p", "li"]), linked=rng.random() < 0.5)
    if rng.random() < 0.4:
        part("comments", some(talk, 6), 0, "p")
    part("footer", some(short, 3), 0, "p")
    return out


def train_labeller(htmls: Iterable[str], layouts: int = 700, rounds: int = 12, batch: int = 32, longest: int = 150, pieces: int = 3000) -> Labeller:
    """Learn from pages whose names tell their parts, as they are and in other layouts.

    Where no page has such names, prose is told from links and scraps by its looks.  Where
    all blocks look alike there is nothing to leave out, and every block counts as main
    text.  Long pages are learned in pieces of ``longest`` blocks, of which ``pieces`` at most are drawn.
    """
    rng, model = random.Random(0), Labeller.fresh()
    blocks = [page_blocks(html) for html in htmls]
    for judge in (lambda block: block.named, looks_like):
        labelled = [[(b, judge(b)) for b in page] for page in blocks]
        pages = [page for page in labelled if {0, 1} <= {label for _, label in page}]
        if pages:
            break
    else:
        return Labeller.keeping_all()
    examples = pages + [_dressed(pages, rng) for _ in range(layouts)]
    cut = [page[at : at + longest] for page in examples for at in range(0, len(page), longest)]
    if len(cut) > pieces:
        cut = rng.sample(cut, pieces)
    data = [(block_features([b for b, _ in page]), np.array([-1 if label is None else label for _, label in page])) for page in cut]
    first, second = ({k: np.zeros_like(w) for k, w in model.weights.items()} for _ in range(2))
    step = 0
    for k in range(rounds):
        rng.shuffle(data)
        for at in range(0, len(data), batch):
            x, sizes = _padded([f for f, _ in data[at : at + batch]])
            labels = np.full(x.shape[:2], -1)
            for row, (_, own) in zip(labels, data[at : at + batch]):
                row[: len(own)] = own
            step += 1
            for name, slope in model.slopes(x, sizes, labels).items():
                slope = np.clip(slope, -1, 1)
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                rate = 0.01 if k < rounds * 2 // 3 else 0.002
                model.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)
    return model


def main_texts(htmls: list[str], model: Labeller, cells: int = 20_000) -> list[str]:
    """The main text of each page: its chosen blocks in page order, an empty line between them."""
    blocks = [page_blocks(h) for h in htmls]
    out = [""] * len(htmls)
    order = sorted((k for k in range(len(htmls)) if blocks[k]), key=lambda k: len(blocks[k]))
    while order:
        # The longest pages first; a group is padded to its longest page and holds a bounded number of blocks.
        width = len(blocks[order[-1]])
        group = order[-max(1, cells // width) :]
        del order[-len(group) :]
        x, sizes = _padded([block_features(blocks[k]) for k in group])
        for k, score in zip(group, model.scores(x, sizes)):
            out[k] = "\n\n".join(b.text for b, s in zip(blocks[k], score) if s >= 0.5)
    return out


def fit_labeller(pages: DataFrame, max_pages: int = 300, id_col: str = "page_id", html_col: str = "html") -> Labeller:
    """Train on the driver, on a repeatable random sample of ``max_pages`` pages of any length that arrive one by one."""
    filled = pages.where(F.length(html_col) > 0).select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    return train_labeller(r["html"] for r in bounded_sample(filled, "id", max_pages).toLocalIterator())


def extract_main_text(pages: DataFrame, model: Labeller, html_col: str = "html") -> DataFrame:
    """Return ``pages`` with ``html_col`` replaced by ``text``, the page's main text.

    A null, empty or blank page has an empty text.  A column named ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(*rest, F.lit("").cast("string").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts([t.decode() for t in text_bytes(batch, html_col)], model)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(texts, pa.string())], names=[*rest, "text"])

    return pages.select(*rest, html_col).mapInArrow(run, schema)
