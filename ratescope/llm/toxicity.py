"""Toxic-text filter: a support vector machine on a subsequence string kernel.

The kernel of two words counts the letter sequences of length four that they share,
also with up to two other letters in between, so ``id-i.ot`` or ``idxiot`` stay close
to the word they hide. Landmark words (Nyström's method) turn the kernel into features
for a linear machine. Its weights are then folded back onto the subsequences, which
makes scoring a word a sum of table entries, however many landmarks there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.llm.logistic import fit_logistic

PIECE, OVERLAP = 24, 8
GAPS = [(0, *middle, last) for last in (3, 4, 5) for middle in combinations(range(1, last), 2)]
DECAY = 0.8
BINS = 1 << 16
_SENTENCE = re.compile(r"[.!?\n]+")
_SPELLED = re.compile(r"(?<!\S)(?:\w\W+){3,}\w(?!\S)")
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def strings(text: str) -> set[bytes]:
    """The distinct words of a text in lower case without ASCII marks, in pieces of 24 bytes.

    Longer words give overlapping pieces, and letters spelled one by one
    (``i d i o t``) also count as the word they form.
    """
    text = text.lower()
    found = set(text.encode("utf-8", "replace").translate(None, _MARKS).split())
    for spelled in _SPELLED.findall(text):
        if max(map(len, spelled.split())) <= 2:
            found.add(re.sub(r"\W", "", spelled).encode())
    for word in [w for w in found if len(w) > PIECE]:
        found.remove(word)
        found.update(word[i:i + PIECE] for i in range(0, len(word) - OVERLAP, PIECE - OVERLAP))
    return found


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each word its subsequences as table indices, and their weights (norm 1)."""
    width = max(map(len, words)) + 2
    padded = np.array([b"^" + w + b"$" for w in words], f"S{width + 6}")
    letters = padded.view(np.uint8).reshape(len(words), width + 6).astype(np.uint32)
    index, weight = [], []
    for gap in GAPS:
        code = np.zeros((len(words), width), np.uint32)
        for at in gap:
            code = (code ^ letters[:, at:at + width]) * np.uint32(0x9E3779B1)
        index.append((code ^ code >> np.uint32(15)) % np.uint32(BINS))
        weight.append(np.where(letters[:, gap[-1]:gap[-1] + width] > 0, DECAY ** (gap[-1] - 3), 0.0))
    index, weight = np.concatenate(index, 1), np.concatenate(weight, 1).astype(np.float32)
    return index, weight / np.maximum(np.sqrt((weight**2).sum(1, keepdims=True)), 1e-6)


def kernel(words: list[bytes], tables: np.ndarray) -> np.ndarray:
    """Product of each word's subsequences with each table; words of like length go together."""
    out = np.zeros((len(words), len(tables)), np.float32)
    order = np.argsort([len(w) for w in words], kind="stable")
    for i in range(0, len(words), 2048):
        rows = order[i:i + 2048]
        index, weight = subsequences([words[r] for r in rows])
        for j, table in enumerate(tables):
            out[rows, j] = np.einsum("ij,ij->i", table[index], weight)
    return out


def disguised(word: bytes, rng: np.random.Generator) -> bytes:
    """The word with one letter put in between."""
    at = rng.integers(1, max(2, len(word)))
    return word[:at] + bytes([rng.integers(97, 123)]) + word[at:]


class ToxicityModel:
    """Weights by subsequence, an offset, and the slope and offset that make a probability."""

    def __init__(self, table: np.ndarray, offset: float, slope: float = 1.0, shift: float = 0.0):
        self.table, self.offset, self.slope, self.shift = table.astype(np.float32), offset, slope, shift

    def margins(self, words: list[bytes]) -> np.ndarray:
        return kernel(words, self.table[None])[:, 0] + self.offset

    def probability(self, margin: np.ndarray) -> np.ndarray:
        """Margins beyond 1 are sure already; they all count as 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * np.minimum(margin, 1) + self.shift, -30, 30)))


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Linear support vector machine with squared hinge loss by Newton steps; the last weight is the offset."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(a.T @ x[active] + ridge * cost.sum() * np.eye(x.shape[1]), a.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(texts: list[str], toxic: np.ndarray, landmarks: int = 200, rounds: int = 4, seed: int = 1) -> ToxicityModel:
    """Learn from labelled texts, whose sentences inherit the label.

    A toxic text needs only one insulting word, so training alternates: the machine
    learns from the suspect words of each toxic text against words of clean sentences, and
    then points out the most suspect words of each toxic text anew. The first
    suspects are the words that occur most unevenly between toxic and clean sentences.
    """
    rng = np.random.default_rng(seed)
    number: dict[bytes, int] = {}
    bags = []
    for text in texts:
        found = strings(text).union(*map(strings, _SENTENCE.split(text)))
        bags.append(np.array([number.setdefault(w, len(number)) for w in sorted(found)], np.int32))
    words = list(number)
    del number
    bad_bags = [b for b, label in zip(bags, toxic, strict=True) if label and len(b)]
    clean_bags = [b for b, label in zip(bags, toxic, strict=True) if not label and len(b)]
    if not bad_bags or not clean_bags:
        return ToxicityModel(np.zeros(BINS), 1.0 if bad_bags else -1.0)

    def rows_with(parts: list[np.ndarray], size: int) -> np.ndarray:
        return np.bincount(np.concatenate(parts), minlength=size)

    bad, clean = rows_with(bad_bags, len(words)), rows_with(clean_bags, len(words))
    # Beginnings join the inflected forms of one word.
    stem = np.unique(np.array([w[:5] for w in words], "S5"), return_inverse=True)[1]
    bad_stems, clean_stems = (rows_with([np.unique(stem[b]) for b in part], stem.max() + 1) for part in (bad_bags, clean_bags))
    odds = np.log((bad_stems + 0.1) / (clean_stems * len(bad_bags) / len(clean_bags) + 1))[stem]
    sure = np.median([odds[b].max() for b in bad_bags]) - 0.7
    suspects = np.concatenate([b[odds[b] >= min(sure, odds[b].max())] for b in bad_bags])
    common = np.flatnonzero(clean)
    weight = np.sqrt(clean[common])
    ordinary = rng.choice(common, min(len(common), 6_000), False, weight / weight.sum())
    model = None
    for _ in range(rounds):
        if model:
            margins = model.margins(words)
            suspects = np.concatenate([b[(margins[b] >= margins[b].max()) | (margins[b] >= 0.5) & (odds[b] >= sure)] for b in bad_bags])
            ordinary = np.union1d(ordinary, common[np.argsort(-margins[common], kind="stable")[:3_000]])
        found = Counter({words[i]: n for i, n in zip(*np.unique(suspects, return_counts=True), strict=True) if clean[i] <= bad[i]})
        if not found:
            break
        for w, n in list(found.items()):
            found.update({disguised(w, rng): n / 2 for _ in range(3) if len(w) > 3})
        insults, others = sorted(found), [words[i] for i in ordinary]
        chosen = [*sorted(found, key=lambda w: (-found[w], w))[:landmarks // 2],
                  *(others[i] for i in rng.choice(len(others), min(len(others), landmarks // 2), False))]
        index, share = subsequences(chosen)
        features = np.zeros((len(chosen), BINS), np.float32)
        np.add.at(features, (np.arange(len(chosen))[:, None], index), share)
        values, vectors = np.linalg.eigh((features @ features.T).astype(float))
        keep = values > 1e-6
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        y = np.r_[np.ones(len(insults)), -np.ones(len(others))]
        cost = np.r_[np.sqrt([found[w] for w in insults]), np.ones(len(others))]
        cost[:len(insults)] *= len(others) / cost[:len(insults)].sum()
        w = _machine(kernel(insults + others, features) @ whiten, y, cost)
        model = ToxicityModel((whiten @ w[:-1]).astype(np.float32) @ features, w[-1])
    if model is None:
        return ToxicityModel(np.zeros(BINS), -1.0)
    margins = model.margins(words)
    best = np.array([margins[b].max() if len(b) else -2.0 for b in bags])
    slope, shift = fit_logistic(np.minimum(best, 1)[:, None], toxic)
    model.slope, model.shift = float(slope), float(shift)
    return model


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", documents: int = 6000) -> ToxicityModel:
    """Train on labelled rows, at most ``documents`` of either label, chosen by text hash.

    Null labels are left out; without any label, or with one kind only, every text
    scores on the side of the labels there are (clean, if there are none).
    """
    chosen = [labelled.where(F.col(label) == value).select(text, F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(text), text).limit(documents // 2) for value in (1, 0)]
    rows = chosen[0].unionAll(chosen[1]).toPandas()
    return train(rows[text].fillna("").tolist(), rows["label"].to_numpy(int) == 1)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity",
                   keep: list[str] | None = None) -> DataFrame:
    """Add the probability that a text is toxic, from the most insulting word anywhere in it.

    A column named ``score`` is replaced.
    Null and empty texts get the score of a text without words. Each task remembers the
    margins of words it has met, up to a fixed number.
    """
    keep = [c for c in df.columns if c != score] if keep is None else keep

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, float] = {}
        for frame in frames:
            best = np.full(len(frame), -2.0)
            for at in range(0, len(frame), 256):
                bags = [strings(t or "") for t in frame[text].iloc[at:at + 256]]
                if len(known) > 1_000_000:
                    known.clear()
                new = list(set().union(*bags).difference(known))
                known.update(zip(new, model.margins(new).tolist(), strict=True))
                best[at:at + 256] = [max(map(known.__getitem__, b), default=-2.0) for b in bags]
            yield frame[keep].assign(**{score: model.probability(best)})

    fields = df.select(text, *(c for c in keep if c != text))
    schema = df.select(*keep, F.lit(0.0).alias(score)).schema
    return fields.mapInPandas(add, schema)
