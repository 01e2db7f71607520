"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel compares words by their subsequences of three characters, gaps allowed and weighted
down, so an insult with inserted or missing characters stays close to the plain one. Nyström
landmarks turn the kernel into features. Labels belong to whole texts, so training picks the most
toxic word of each toxic sentence by turns with fitting (multiple-instance learning). As the
decision is a weighted sum of kernels with the landmarks, it folds into one weight for each
subsequence, and scoring a corpus needs no landmark at all.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm import words

#: Labelled texts that the classifier is fitted on, at most, of either label.
SAMPLE = 2000
LANDMARKS = 256
ROUNDS = 6
#: Distances between the three characters of a subsequence, and the weight of each character skipped.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
DECAY = 0.5
#: Runs of this many single characters are read as one spelled-out word.
SPELLED = 4
CODES = 64
#: Words whose subsequences are in memory together.
WORDS_AT_ONCE = 20_000


def character_codes() -> np.ndarray:
    """Letters a-z are 1 to 26, digits 27, marks 28; further characters share 29 to 61."""
    codes = 29 + np.arange(0x110000) % 33
    codes[:128] = 28
    codes[ord("0") : ord("9") + 1] = 27
    codes[ord("a") : ord("z") + 1] = range(1, 27)
    return codes.astype(np.int32)


CHARACTERS = character_codes()


def subsequences(distinct: list[str], steps: tuple = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index, subsequence and kernel weight of all subsequences; each word's weights have length one."""
    plain = [word.strip(".,;:!?\"'()[]*#$%&|") for word in distinct]
    sizes = np.fromiter(map(len, plain), np.int64, len(plain)) + 2
    flat = np.frombuffer("".join(f"\0{w}\1" for w in plain).lower()[: sizes.sum()].encode("utf-32-le", "replace"), "<u4")
    if len(flat) != sizes.sum():  # a character's lower case is longer than itself
        flat = np.frombuffer("".join(f"\0{w}\1" for w in plain).encode("utf-32-le", "replace"), "<u4")
    codes = CHARACTERS[flat]
    ends = np.cumsum(sizes)
    codes[ends - sizes], codes[ends - 1] = 62, 63
    owner = np.repeat(np.arange(len(plain)), sizes)
    end = np.repeat(ends, sizes)
    place = np.arange(len(codes))
    parts = []
    for a, b in steps:
        i = place[place + a + b < end]
        gram = (codes[i] * CODES + codes[i + a]) * CODES + codes[i + a + b]
        parts.append((owner[i], gram, np.full(len(i), DECAY ** (a + b - 2))))
    owner, gram, weight = (np.concatenate(c) for c in zip(*parts, strict=True))
    norm = np.sqrt(np.bincount(owner, weight**2, len(plain)))
    return owner, gram, weight / np.maximum(norm, 1e-9)[owner]


@dataclass
class ToxicityModel:
    """Weight of each subsequence, the bias, and the line that turns a text's margin into a score."""

    weights: np.ndarray
    bias: float
    slope: float = 4.0
    middle: float = 0.0

    def margins(self, distinct: list[str]) -> np.ndarray:
        out = np.full(len(distinct), self.bias)
        for start in range(0, len(distinct), WORDS_AT_ONCE):
            part = distinct[start : start + WORDS_AT_ONCE]
            owner, gram, weight = subsequences(part)
            out[start : start + len(part)] += np.bincount(owner, weight * self.weights[gram], len(part))
        return out

    def text_margins(self, texts: pa.Array) -> np.ndarray:
        """The margin of each text's most toxic word; -inf without words."""
        split = words.split_words(texts)
        out = np.full(len(texts), -np.inf)
        if len(split.codes):
            full = np.flatnonzero(np.diff(split.offsets))
            distinct = split.distinct.to_pylist()
            out[full] = np.maximum.reduceat(self.margins(distinct)[split.codes], split.offsets[full])
            owner, spelled = spelled_words(split, distinct)
            if spelled:
                np.maximum.at(out, owner, self.margins(spelled))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * np.clip(self.text_margins(texts) - self.middle, -9, 9)))


def spelled_words(split: words.Words, distinct: list[str]) -> tuple[list[int], list[str]]:
    """Words spelled out as single characters with spaces between, and the texts that have them."""
    single = np.fromiter((len(w) == 1 for w in distinct), bool, len(distinct))[split.codes]
    text = np.repeat(np.arange(len(split.offsets) - 1), np.diff(split.offsets))
    run = np.cumsum(np.concatenate([[True], (single[1:] != single[:-1]) | (text[1:] != text[:-1])])) if len(single) else single
    starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    ends = np.concatenate([starts[1:], [len(run)]])
    long = np.flatnonzero(single[starts] & (ends - starts >= SPELLED))
    joined = ["".join(distinct[c] for c in split.codes[starts[k] : ends[k]]) for k in long]
    return text[starts[long]].tolist(), joined


def fit_svm(features: np.ndarray, labels: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Newton steps on the squared hinge loss; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-9
    for _ in range(25):
        active = labels * (x @ w) < 1
        xa = x[active] * weight[active, None]
        new = np.linalg.solve(xa.T @ x[active] + ridge, xa.T @ labels[active])
        if np.allclose(new, w, atol=1e-7):
            break
        w = 0.5 * (w + new) if np.any(w) else new
    return w


def fit_words(positive: list[str], negative: list[str], landmarks: list[str]) -> ToxicityModel:
    """Fit the machine on single words through Nyström features of the landmarks."""
    size = CODES**3
    owner, gram, weight = subsequences(landmarks)
    used, column = np.unique(gram, return_inverse=True)
    basis = np.zeros((len(landmarks), len(used)))
    np.add.at(basis, (owner, column), weight)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    good = values > 1e-6 * values[-1]
    project = vectors[:, good] / np.sqrt(values[good])

    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    folded = basis.T @ project
    examples = positive + negative
    features = np.zeros((len(examples), folded.shape[1]))
    for start in range(0, len(examples), 2000):
        part = examples[start : start + 2000]
        owner, gram, weight = subsequences(part)
        known = place[gram] >= 0
        dense = np.zeros((len(part), len(used)))
        np.add.at(dense, (owner[known], place[gram[known]]), weight[known])
        features[start : start + 2000] = dense @ folded
    labels = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    balance = np.where(labels > 0, 0.5 / max(len(positive), 1), 0.5 / max(len(negative), 1))
    w = fit_svm(features, labels, balance)
    weights = np.zeros(size)
    weights[used] = folded @ w[:-1]
    return ToxicityModel(weights, float(w[-1]))


def first_witnesses(suspects: list[list[str]], toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """The word of each toxic text whose character runs are most typical of toxic texts against clean ones."""
    held = []
    for bags in (toxic, clean):
        texts_with = np.full(CODES**3, 2.0)  # so that a few chance finds count little
        for bag in bags:
            texts_with[np.unique(subsequences(list(bag), STEPS[:1])[1])] += 1
        held.append(texts_with / len(bags))
    contrast = np.maximum(np.log(held[0] / held[1]) - max(np.log(len(clean) / len(toxic)), 0) - 1, 0)
    out = []
    for bag in suspects:
        owner, gram, _ = subsequences(bag, STEPS[:1])
        out.append(bag[int(np.argmax(np.bincount(owner, contrast[gram], len(bag))))])
    return out


def fit(texts: list[tuple[str | None, int]]) -> ToxicityModel:
    """Fit on labelled texts (text, 1 if toxic); with one label only, every score is that of no evidence."""
    bags: dict[int, set[str]] = {}
    for k, (text, _) in enumerate(texts):
        for sentence in re.split(r"[.!?\n]+", text or ""):
            bags.setdefault(k, set()).update(map(sys.intern, sentence.lower().split()))
    toxic = [bags[k] for k, (_, label) in enumerate(texts) if label == 1 and bags.get(k)]
    clean = [bags[k] for k, (_, label) in enumerate(texts) if label == 0 and bags.get(k)]
    if not toxic or not clean:
        return ToxicityModel(np.zeros(CODES**3), -1.0)
    random = np.random.default_rng(5)
    harmless = Counter(w for bag in clean for w in bag)
    suspects = [sorted(bag - harmless.keys()) for bag in toxic]
    suspects = [s for s in suspects if s]
    if not suspects:
        return ToxicityModel(np.zeros(CODES**3), -1.0)
    pick = lambda pool, n: [pool[i] for i in random.permutation(len(pool))[:n]]
    negative = pick(sorted(harmless), 12_000)
    counts = Counter(w for bag in suspects for w in bag)
    positive = first_witnesses(suspects, toxic, clean)
    landmarks = pick(sorted(set(positive)), LANDMARKS * 3 // 4) + pick(negative, LANDMARKS // 4)
    everything = sorted(harmless)
    hard: set[str] = set()
    pool = sorted(counts)
    for _ in range(ROUNDS):
        model = fit_words(positive, negative + sorted(hard), sorted(set(landmarks)))
        margin = dict(zip(pool, model.margins(pool), strict=True))
        witnesses = [max(bag, key=margin.get) for bag in suspects]
        positive = witnesses
        wrong = model.margins(everything)
        hard.update(everything[i] for i in np.argsort(-wrong)[:500])
        landmarks = pick(sorted(set(positive)), LANDMARKS * 3 // 4) + pick(sorted(hard), LANDMARKS // 4)
    low = np.quantile([max(model.margins(sorted(bag))) for bag in pick(clean, 500)], 0.99)
    high = np.quantile([max(model.margins(bag)) for bag in pick(suspects, 500)], 0.1)
    gap = max(high - low, 0.05)
    model.middle, model.slope = float(low + 0.35 * gap), float(6 / gap)
    return model


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on up to SAMPLE texts of either label; ``labels`` has doc_id and toxic (1, 0 or null)."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select("doc_id", "text", "toxic").collect()
    return fit([(r.text, r.toxic) for r in sorted(rows, key=lambda r: (r.doc_id, r.toxic, r.text or ""))])


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and toxicity (0 to 1) of every text: that of its most toxic word. Null and empty texts score near 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            scores = pa.array(shared.value.scores(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
