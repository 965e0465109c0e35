"""A recurrent network that tells article text from the rest of a page.

Every block is a vector of hashed names of the tags, classes and ids around it, of hashed words and of a few
measures.  A bidirectional LSTM in numpy reads a page's blocks from both ends, so that each is judged in
the context of the whole page.  It learns from pages composed here, whose parts are known.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from ridelens.llm.page_blocks import Block, page_blocks

NAMES, WORDS, MEASURES, HIDDEN = 192, 24, 5, 12
MARK = "\x02"

# Tags, classes and ids that pages use for their parts, as "tag.class" or "tag".
ARTICLE = "article main div.content div.post div.entry div.story div.article section.main div.text td.content div.body".split()
MENU = "nav ul.menu div.nav div.navbar div.breadcrumb ul.navigation div.menu div.toc".split()
HEADER = "header div.header div.masthead div.top div.banner div.branding".split()
FOOTER = "footer div.footer div.bottom div.copyright div.colophon".split()
SIDEBAR = "aside div.sidebar div.widget div.related div.recommended div.popular section.teaser div.tags".split()
NOTICE = "div.cookie div.consent div.notice div.alert div.popup div.newsletter div.modal div.disclaimer".split()
ADVERT = "div.ad div.ads div.advert div.advertisement div.sponsor div.sponsored div.promo div.adbox".split()
FORM = "form form.search form.login div.subscribe form.contact div.form".split()
COMMENTS = "div.comments section.comments ol.comment div.comment div.replies div.respond ul.discussion".split()
SHARE = "div.share div.social ul.sharing div.byline div.meta div.toolbar".split()
# What pages often append to such names.
SUFFIXES = "box wrap area inner text col list item body slot".split()


@lru_cache(1 << 14)
def _hash(text: str, n: int) -> int:
    return zlib.crc32(text.encode("utf-8", "replace")) % n


def features(block: Block) -> np.ndarray:
    """The block's vector: hashed names and words, length, share of links, and how the text ends."""
    x = np.zeros(NAMES + WORDS + MEASURES, np.float32)
    for name in block.names:
        x[_hash(name, NAMES)] = 1
    words = [_hash(word, WORDS) for word in block.text.split(" ")]
    x[NAMES : NAMES + WORDS] = np.bincount(words, minlength=WORDS) / len(words)
    size = len(block.text)
    x[-MEASURES:] = (np.log1p(size) / 8, block.linked / size, block.text[-1] in ".!?", size < 40, 1)
    return x


def _compose(rng: np.random.Generator, words: list[str]) -> str:
    """A made-up page; its article text carries :data:`MARK`."""

    def say(least: int, most: int, mark: str = "") -> str:
        n = int(rng.integers(least, most))
        text = " ".join(words[i] for i in rng.integers(0, len(words), n)).capitalize()
        return mark + text + ("." if rng.random() < 0.8 else "")

    def pick(kinds: list[str]) -> str:
        return kinds[int(rng.integers(len(kinds)))]

    def wrap(kind: str, inner: str, unknown: float = 0.0) -> str:
        tag, _, name = kind.partition(".")
        if rng.random() < unknown:
            # A name that says nothing: only what is inside and around it tells the part.
            tag, name = "div", "".join(chr(97 + i) for i in rng.integers(0, 26, rng.integers(0, 8)))
        elif name and rng.random() < 0.3:
            name += "-" + pick(SUFFIXES)
        attribute = f' {pick(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(n: int) -> str:
        made = "".join(f'<li><a href="/{i}">{say(1, 4)}</a></li>' for i in range(n))
        return f"<ul>{made}</ul>"

    def loose(kinds: list[str], chance: float) -> str:
        if rng.random() > chance:
            return ""
        inner = pick(["text", "paragraphs", "links", "both"])
        made = {"text": say(2, 25), "paragraphs": "".join(f"<p>{say(3, 40)}</p>" for _ in range(rng.integers(1, 4)))}
        if kinds is HEADER and rng.random() < 0.4:
            made["text"] = made["paragraphs"] = f"<h1>{say(1, 5)}</h1>"
        listed = inner in ("links", "both")
        if listed and rng.random() < 0.3:
            made[inner] = " ".join(f'<a href="/{i}">{say(1, 4)}</a>' for i in range(rng.integers(1, 7)))
        content = made.get(inner) or (f"<h3>{say(1, 5)}</h3>" if inner == "both" else "") + links(rng.integers(2, 7))
        return wrap(pick(kinds), content, 0.35 if listed else 0.0)

    def paragraph() -> str:
        kind = rng.random()
        if kind < 0.08:
            return f"<h2>{say(1, 8, MARK)}</h2>"
        if kind < 0.14:
            return "<ul>" + "".join(f"<li>{say(2, 15, MARK)}</li>" for _ in range(rng.integers(2, 5))) + "</ul>"
        if kind < 0.18:
            return f"<blockquote>{say(4, 40, MARK)}</blockquote>"
        if kind < 0.24:
            return f"<p><b>{say(1, 9, MARK)}<br>"
        if kind < 0.28:
            return f"<div>{say(4, 80, MARK)}</div>"
        return f"<p>{say(1, 6 if rng.random() < 0.15 else 120, MARK)}" + "</p>" * (rng.random() < 0.9)

    body = [paragraph() + loose(ADVERT + SIDEBAR + NOTICE + SHARE + FORM, 0.05) for _ in range(rng.integers(1, 14))]
    title = f"<h1>{say(2, 14, MARK)}</h1>" if rng.random() < 0.9 else ""
    inside = loose(COMMENTS, 0.15)
    parts = [loose(HEADER, 0.5), loose(MENU, 0.8), loose(NOTICE, 0.3), loose(ADVERT, 0.5), loose(SIDEBAR, 0.25)]
    rng.shuffle(parts)
    after = [loose(SIDEBAR, 0.4), loose(FORM, 0.3), loose(COMMENTS, 0.4), loose(NOTICE, 0.15), loose(ADVERT, 0.2)]
    rng.shuffle(after)
    before, behind = "".join(parts), "".join(after) + loose(FOOTER, 0.8)
    layout = rng.random()
    if layout < 0.1:
        cells = [before, title + "".join(body), behind]
        page = "<table><tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr></table>"
    elif layout < 0.18:
        page = before + title + "".join(body) + behind
    elif layout < 0.3:
        cut = int(rng.integers(0, len(body)))
        first, rest = title + "".join(body[:cut]), "".join(body[cut:]) + inside
        page = before + wrap(pick(ARTICLE), first, 0.6) + wrap(pick(ARTICLE), rest, 0.6) + behind
    else:
        page = before + wrap(pick(ARTICLE), title + loose(SHARE, 0.2) + "".join(body) + inside, 0.4) + behind
    return f"<html><body>{wrap('div.page', page) if rng.random() < 0.3 else page}</body></html>"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of the two directions and of the output; :meth:`label` judges whole pages."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(rng: np.random.Generator) -> Labeller:
        """Small random weights; gates start open for remembering."""
        size = NAMES + WORDS + MEASURES
        w = {}
        for side in "lr":
            w["x" + side] = rng.normal(0, size**-0.5, (size, 4 * HIDDEN)).astype(np.float32)
            w["h" + side] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            w["b" + side] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)
            w["o" + side] = rng.normal(0, HIDDEN**-0.5, HIDDEN).astype(np.float32)
        return Labeller(w | {"direct": np.zeros(size, np.float32)})

    def _run(self, side: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every step; where ``there`` is 0 they don't change."""
        w, steps = self.weights, range(len(x)) if side == "l" else range(len(x) - 1, -1, -1)
        given = x @ w["x" + side] + w["b" + side]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, trace = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in steps:
            z = given[t] + h @ w["h" + side]
            gate = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = gate[:, :HIDDEN], gate[:, HIDDEN : 2 * HIDDEN], gate[:, 2 * HIDDEN :]
            g, m = np.tanh(z[:, 3 * HIDDEN :]), there[t][:, None]
            new = f * c + i * g
            trace.append((t, h, c, i, f, o, g, new, m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            states[t] = h
        return states, trace

    def scores(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Log odds of every block being article text; ``x`` is (blocks, pages, features)."""
        w = self.weights
        return self._run("l", x, there)[0] @ w["ol"] + self._run("r", x, there)[0] @ w["or"] + x @ w["direct"]

    def gradient(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, by going back through time in both directions."""
        w, runs = self.weights, {side: self._run(side, x, there) for side in "lr"}
        z = runs["l"][0] @ w["ol"] + runs["r"][0] @ w["or"] + x @ w["direct"]
        dz = ((_sigmoid(z) - y) * there / max(1, there.sum())).astype(np.float32)
        grad = {"direct": np.einsum("tb,tbd->d", dz, x)}
        for side, (states, trace) in runs.items():
            grad["o" + side] = np.einsum("tb,tbh->h", dz, states)
            d_given, d_rec = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(w["h" + side])
            dh = dc = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, c, i, f, o, g, new, m in reversed(trace):
                dh = dh + dz[t][:, None] * w["o" + side]
                squashed = np.tanh(new)
                dn = m * (dc + dh * o * (1 - squashed**2))
                d_gate = [dn * g * i * (1 - i), dn * c * f * (1 - f), m * dh * squashed * o * (1 - o), dn * i * (1 - g**2)]
                d = d_given[t] = np.concatenate(d_gate, axis=1)
                d_rec += h.T @ d
                dh, dc = d @ w["h" + side].T + (1 - m) * dh, dn * f + (1 - m) * dc
            grad |= {"h" + side: d_rec, "b" + side: d_given.sum((0, 1)), "x" + side: np.einsum("tbd,tbg->dg", x, d_given, optimize=True)}
        return grad

    def label(self, pages: list[list[Block]], batch: int = 128) -> list[np.ndarray]:
        """Per page, which of its blocks are article text."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        at = 0
        while at < len(order):
            room = max(1, min(batch, 200_000 // max(1, len(pages[order[min(at + batch, len(order)) - 1]]))))
            chosen = order[at : at + room]
            at += room
            x, there = _stack([np.array([features(b) for b in pages[i]]) for i in chosen])
            z = self.scores(x, there)
            for column, i in enumerate(chosen):
                out[i] = z[: len(pages[i]), column] > 0
        return out


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(1, *map(len, pages)) if len(pages) > 1 else max(1, len(pages[0]))
    x = np.zeros((longest, len(pages), NAMES + WORDS + MEASURES), np.float32)
    there = np.zeros(x.shape[:2], np.float32)
    for i, page in enumerate(pages):
        if len(page):
            x[: len(page), i], there[: len(page), i] = page, 1
    return x, there


def train_labeller(words: list[str], pages: int = 2000, epochs: int = 6, seed: int = 0) -> Labeller:
    """Fit on ``pages`` composed pages that speak in ``words``; equal arguments give equal weights."""
    rng = np.random.default_rng(seed)
    data = []
    for _ in range(pages):
        blocks = page_blocks(_compose(rng, words or ["a"]))
        truth = np.float32([MARK in b.text for b in blocks])
        clean = [Block(b.text.replace(MARK, ""), b.names, b.linked) for b in blocks]
        data.append((np.array([features(b) for b in clean if b.text]), truth))
    model = Labeller.fresh(rng)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), 30):
            chosen = [data[i] for i in order[at : at + 30]]
            x, there = _stack([c[0] for c in chosen])
            y = np.zeros(there.shape, np.float32)
            for i, (_, truth) in enumerate(chosen):
                y[: len(truth), i] = truth
            step += 1
            rate = 0.02 * (1 - epoch / epochs)
            for k, g in model.gradient(x, there, y).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                model.weights[k] = model.weights[k] - np.float32(rate) * change
    return model
