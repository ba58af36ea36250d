"""Main text of web pages, chosen block by block by a bidirectional LSTM.

A page becomes the sequence of its text blocks.  Each block is described by the
tags, classes and ids around it and by its words, all hashed to short vectors;
the network reads the sequence both ways, so every block is judged in the light
of the whole page.  It is trained on pages put together from the corpus' own
sentences and link texts inside containers.  The names of most containers tell their
role; others mean nothing, so that it also learns to go by links, lengths and order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 24
INPUTS = PATH_SIZE + WORD_SIZE + 2

# Tags that stay inside a line of text, tags whose content is never shown as text, and tags without an end.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
SILENT = frozenset("head script style noscript template textarea select option button iframe object svg canvas title".split())
# What stands in the head of a page; anything else begins its body, also where the tags that say so are left out.
HEAD = frozenset("head title meta link style script base noscript template".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Usual containers of articles and of everything else on a page.
MAIN = ("article", "main", "section.post", "div.content", "div.article-body", "div.entry-content", "div#main", "div.story", "div.post-text", "section#article")
OTHER = ("nav", "header", "footer", "aside", "form", "div.ad", "div.ads", "div.advert", "div.advertisement", "div.banner", "div.sponsored", "div.promo",
         "div.sidebar", "div#sidebar", "div.widget", "div.menu", "ul.menu", "div.nav", "div.navbar", "div.header", "div.footer", "div#header", "div#footer",
         "div.notice", "div.cookie", "div.cookie-notice", "div.consent", "div.popup", "div.newsletter", "div.subscribe", "div.login", "div.search",
         "div.comments", "section#comments", "section.comments", "div.comment", "ol.comment-list", "div.replies", "div.related", "div.share", "div.social",
         "div.breadcrumb", "div.pagination", "div.copyright", "div.legal")


class Blocks(HTMLParser):
    """Text blocks of a page: (path of open tags with classes and ids, text, characters inside links)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.pieces: list[str] = []
        self.linked = self.silent = self.links = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((tuple(name for _, name in self.open if name), text, self.linked))
            self.pieces, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self.end_head()
        if tag == "body":
            self.open, self.silent = [], 0
        if tag not in INLINE:
            self.end_block()
        if tag in EMPTY:
            return
        # A new block ends an open paragraph, and an item the one before it.
        if tag not in INLINE and any(name == "p" for name, _ in self.open):
            self.handle_endtag("p")
        if tag == "li" and self.open and self.open[-1][0] == "li":
            self.handle_endtag("li")
        if tag in SILENT:
            self.silent += 1
        self.links += tag == "a"
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.open.append((tag, f"{tag} {names.lower()}" if tag not in INLINE else ""))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        at = next((k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag), None)
        if at is not None:
            for name, _ in self.open[at:]:
                self.silent -= name in SILENT
                self.links -= name == "a"
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.silent:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


class Features:
    """Block vectors; what a path or a word hashes to is remembered."""

    def __init__(self):
        self.paths: dict[tuple[str, ...], np.ndarray] = {}

    def of(self, blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
        out = np.zeros((len(blocks), INPUTS), np.float32)
        for row, (path, text, linked) in zip(out, blocks):
            if path not in self.paths:
                if len(self.paths) > 50_000:
                    self.paths.clear()
                own = np.zeros(PATH_SIZE, np.float32)
                for name in path:
                    tag, *names = re.findall(r"[a-z]+[0-9]*", name) or [""]
                    own[[crc32(x.encode()) % PATH_SIZE for x in (f"<{tag}", *names) if x != "<"]] = 1
                self.paths[path] = own
            row[:PATH_SIZE] = self.paths[path]
            words = text.lower().encode().split()
            row[PATH_SIZE:-2] = np.bincount([crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE) / len(words)
            row[-2:] = np.log1p(len(text)) / 8, min(1.0, linked / len(text))
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as one array [step, page, input] and which steps are real."""
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    real = np.zeros((*x.shape[:2], 1), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], real[:len(page), k] = page, 1
    return x, real


def read_one_way(w: np.ndarray, x: np.ndarray, real: np.ndarray, steps: range, keep: list | None = None) -> np.ndarray:
    """Hidden states of an LSTM with the weights ``w`` [input + hidden + 1, 4 gates]; ``keep`` collects what training needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
    given = x @ w[:INPUTS] + w[-1]
    for t in steps:
        z = given[t] + h @ w[INPUTS:-1]
        i, f, o = (_sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        if keep is not None:
            keep.append((t, h, c, i, f, o, g, np.tanh(new)))
        c = np.where(real[t] > 0, new, c)
        h = np.where(real[t] > 0, o * np.tanh(new), h)
        out[t] = h
    return out


def _gradient(w: np.ndarray, x: np.ndarray, real: np.ndarray, keep: list, wanted: np.ndarray) -> np.ndarray:
    total, dh, dc = np.zeros_like(w), 0.0, 0.0
    for t, h, c, i, f, o, g, squashed in reversed(keep):
        dh = dh + wanted[t]
        own, cell = dh * real[t], dc * real[t]
        cell = cell + own * o * (1 - squashed ** 2)
        dz = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), own * squashed * o * (1 - o), cell * i * (1 - g ** 2)], axis=1)
        total[:INPUTS] += x[t].T @ dz
        total[INPUTS:-1] += h.T @ dz
        total[-1] += dz.sum(axis=0)
        dh = dh * (1 - real[t]) + dz @ w[INPUTS:-1].T
        dc = dc * (1 - real[t]) + cell * f
    return total


def label(weights: list[np.ndarray], x: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Probability [step, page] that a block belongs to the main text."""
    ways = range(len(x)), range(len(x) - 1, -1, -1)
    both = np.concatenate([read_one_way(w, x, real, way) for w, way in zip(weights, ways)], axis=2)
    return _sigmoid(both @ weights[2][:-1] + weights[2][-1])


def train(pages: list[tuple[np.ndarray, np.ndarray]], passes: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 7) -> list[np.ndarray]:
    """Weights of both directions and of the output, fitted with Adam to pages of (vectors, labels)."""
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.1, (INPUTS + HIDDEN + 1, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
    weights.append(random.normal(0, 0.1, 2 * HIDDEN + 1).astype(np.float32))
    first, second, step = [0.0] * 3, [0.0] * 3, 0
    for done in range(passes):
        order = random.permutation(len(pages))
        for k in range(0, len(pages), batch):
            own = [pages[i] for i in order[k:k + batch]]
            x, real = padded([v for v, _ in own])
            truth = np.zeros(x.shape[:2], np.float32)
            for j, (_, y) in enumerate(own):
                truth[:len(y), j] = y
            keeps: list[list] = [[], []]
            ways = range(len(x)), range(len(x) - 1, -1, -1)
            both = np.concatenate([read_one_way(w, x, real, way, keep) for w, way, keep in zip(weights, ways, keeps)], axis=2)
            error = (_sigmoid(both @ weights[2][:-1] + weights[2][-1]) - truth) * real[:, :, 0] / real.sum()
            wanted = error[:, :, None] * weights[2][:-1]
            gradients = [_gradient(weights[d], x, real, keeps[d], wanted[:, :, d * HIDDEN:(d + 1) * HIDDEN]) for d in range(2)]
            gradients.append(np.append(np.einsum("tb,tbh->h", error, both), error.sum()))
            step += 1
            for j, g in enumerate(gradients):
                first[j] = 0.9 * first[j] + 0.1 * g
                second[j] = 0.999 * second[j] + 0.001 * g * g
                weights[j] = weights[j] - rate * (1 - done / passes) * (first[j] / (1 - 0.9 ** step) / (np.sqrt(second[j] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return weights


def composed_pages(sentences: list[str], count: int, seed: int = 7, links: list[str] | None = None) -> list[tuple[list, list[int]]]:
    """Training pages as blocks with labels: one article among other parts, some of them inside it.

    A third of the articles and of the link lists are in containers whose names mean nothing.
    """
    random = np.random.default_rng(seed)
    pick = lambda options: options[int(random.integers(len(options)))]
    named = lambda name: re.sub(r"[.#]", " ", name)
    plain = ("div", "div wrapper", "div container", "section", "div row", "div page")

    def text(least: int, most: int) -> str:
        return " ".join(pick(sentences) for _ in range(int(random.integers(least, most))))

    def nameless() -> str:
        return f"{pick(('div', 'div', 'section'))} {''.join(pick('abcdefghijklmnopqrstuvwxyz') for _ in range(int(random.integers(1, 9))))}{pick(('', int(random.integers(100))))}"

    def part(outer: tuple[str, ...]) -> list[tuple[tuple, int]]:
        if random.random() < 0.3:
            path = (*outer, nameless(), *pick((("ul", "li"), ("ul", "li"), ("p",), ())))
            shown = [pick(links or sentences)[:60] for _ in range(int(random.integers(2, 9)))]
            return [((path, own, len(own)), 0) for own in (shown if len(path) > len(outer) + 1 else [" ".join(shown)])]
        name = pick(OTHER)
        path = (*outer, named(name), *([pick(plain)] if random.random() < 0.3 else []))
        items = int(random.integers(1, 7))
        inner = pick((("ul", "li"), ("p",), (), ("h3",), ("div",)))
        made = []
        for _ in range(items):
            own = text(1, 4) if "comment" in name or random.random() < 0.3 else " ".join(text(1, 2).split()[:int(random.integers(1, 7))])
            made.append((((*path, *inner), own, len(own) if "li" in inner and random.random() < 0.8 else 0), 0))
        return made

    pages = []
    for _ in range(count):
        outer = pick((("html", "body"), ("html",), ("body",), ())) + tuple(pick(plain) for _ in range(int(random.integers(0, 3))))
        blocks = [b for _ in range(int(random.integers(0, 4))) for b in part(outer)]
        body = (*outer, nameless() if random.random() < 0.35 else named(pick(MAIN)), *([pick(plain)] if random.random() < 0.3 else []))
        for k in range(int(random.integers(1, 80 if random.random() < 0.1 else 12))):
            inner = (pick((("h1",), ("header", "h1"), ("h2",))) if k == 0 else pick((("p",), ("p",), ("p",), (), ("h2",), ("ul", "li"), ("blockquote",), ("table", "tr", "td"))))
            blocks.append((((*body, *inner), text(1, 2 if "h2" in inner else 6), 0), 1))
            if k and random.random() < 0.12:
                blocks += part(body)
        blocks += [b for _ in range(int(random.integers(0, 4))) for b in part(outer)]
        pages.append(([b for b, _ in blocks], [y for _, y in blocks]))
    return pages


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              sample_pages: int = 200, composed: int = 1200, sample_chars: int = 20_000) -> DataFrame:
    """One row per page: (id, url, text), the blocks of the main text joined by single spaces.

    The network learns from ``composed`` pages made of the sentences and link texts in
    the first ``sample_chars`` characters of at most ``sample_pages`` pages, those with
    the smallest id hashes, and then reads all pages as a whole.  Null and empty pages and pages without main text give an
    empty text; repeated rows give equal results; other columns are ignored.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    ids = source.select("id").distinct().orderBy(F.xxhash64(F.col("id").cast("string")), "id").limit(sample_pages)
    sample = source.join(F.broadcast(ids), "id").select(F.substring("html", 1, sample_chars).alias("html")).filter("html is not null").collect()
    blocks = [(text, linked >= len(text) / 2) for r in sample for _, text, linked in Blocks(r["html"]).blocks]
    sentences = sorted({s for text, link in blocks if not link for s in re.findall(r"[^.!?]+[.!?]*", text) if s.strip()})
    features = Features()
    made = composed_pages(sentences or ["text"], composed, links=sorted({text for text, link in blocks if link}))
    weights = train([(features.of(blocks), np.array(labels)) for blocks, labels in made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Features()
        for batch in batches:
            for k in range(0, len(batch), 64):
                some = batch.slice(k, 64)
                blocks = [Blocks(h or "").blocks for h in some.column(2).to_pylist()]
                texts = [""] * len(blocks)
                # Pages of like length are read together, so that a long one does not stretch the others.
                order = sorted((j for j, b in enumerate(blocks) if b), key=lambda j: len(blocks[j]))
                for a in range(0, len(order), 16):
                    group = order[a:a + 16]
                    chance = label(weights, *padded([own.of(blocks[j]) for j in group]))
                    for column, j in enumerate(group):
                        texts[j] = " ".join(text for (_, text, _), p in zip(blocks[j], chance[:, column]) if p >= 0.5)
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, url string, text string")
