"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are alike if they share many subsequences of four letters; each
letter skipped inside a subsequence lowers its weight, so insults with gaps or
inserted characters stay close to their plain form.  The machine learns from
words of labelled texts, and a text is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.storage import stored

# Labelled texts that are used for training, at most about this many.
TRAINING_TEXTS = 20_000
# Words used for training: toxic ones, clean ones, and clean ones that an earlier machine took for toxic.
TOXIC_WORDS = 3_000
CLEAN_WORDS = 6_000
HARD_WORDS = 4_000
ROUNDS = 3
LANDMARKS = 384
# Different neighbours that a toxic word must have had; copies of one text always give the same.
LEAST_NEIGHBOURS = 3
DECAY = 0.8
REACH = 5
LETTERS = 40
LONGEST = 24
# Training words whose features are worked on at a time.
BLOCK_WORDS = 2048
# Words whose values a task keeps before it starts anew.
REMEMBERED = 400_000
_SPELLED = re.compile(r"(?<!\S)(?:\S[ \t]+){3,}\S(?!\S)")
_OTHER = re.compile(r"[\W_]+")


def bare(word: str) -> list[str]:
    """The letters and digits of a word, in overlapping pieces if they are many."""
    word = word if word.isalnum() else _OTHER.sub("", word)
    if len(word) <= LONGEST:
        return [word] if word else []
    return [word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def encode(words: list[str], longest: int = LONGEST) -> np.ndarray:
    """Letter codes of words, one row each, with a mark at both ends; 0 fills the rest."""
    points = np.array([f"\x01{w}\x01" for w in words], dtype=f"U{max(longest, REACH) + 2}").view(np.uint32).reshape(len(words), -1).astype(np.int64)
    letter, digit = (points >= 97) & (points <= 122), (points >= 48) & (points <= 57)
    return np.where(letter, points - 95, np.where(digit, 28, np.where(points > 1, 29 + points % 11, points)))


def patterns(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Numbers of the four-letter subsequences of each word and their weight, for each pattern of gaps.

    A subsequence that runs past the end of its word has a number that is a multiple of ``LETTERS``.
    """
    width = codes.shape[1]
    for last in range(3, REACH + 1):
        for second, third in combinations(range(1, last), 2):
            number = codes[:, : width - last]
            for at in (second, third, last):
                number = number * LETTERS + codes[:, at : width - last + at]
            yield number, DECAY ** (last - 3)


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As ``patterns``, with a weight of 0 for subsequences that run past the end."""
    for number, factor in patterns(codes):
        yield number, np.where(number % LETTERS > 0, factor, 0.0)


def lengths(codes: np.ndarray) -> np.ndarray:
    """Length of each word's vector of subsequence weights."""
    return np.sqrt(np.maximum(sum((weight * weight).sum(axis=1) for _, weight in subsequences(codes)), 1e-12))


def kernel(codes: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel values between words and landmarks."""
    parts = list(subsequences(landmarks))
    used = np.unique(np.concatenate([number[weight > 0] for number, weight in parts]))
    place = np.zeros(LETTERS**4, dtype=np.int32)
    place[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(used) + 1, len(landmarks)), dtype=np.float32)
    for number, weight in parts:
        np.add.at(table, (place[number], np.arange(len(landmarks))[:, None]), weight)
    table[0] = 0
    out = np.zeros((len(codes), len(landmarks)), dtype=np.float32)
    for number, weight in subsequences(codes):
        row, column = np.nonzero((place[number] > 0) & (weight > 0))
        for i in range(0, len(row), 1 << 15):
            r, c = row[i : i + (1 << 15)], column[i : i + (1 << 15)]
            np.add.at(out, r, weight[r, c][:, None].astype(np.float32) * table[place[number[r, c]]])
    return out / lengths(codes)[:, None] / lengths(landmarks)


def fit_machine(toxic: list[str], times: list[int], clean: list[str], cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights of all subsequences and the offset of a linear support vector machine on Nyström features.

    Toxic words are also learned with inserted characters.  ``times`` says how
    often each toxic word was seen; it is the weight of its error.  Landmarks are the toxic words seen most and clean words spread over
    the list.
    """
    varied = [(v[:LONGEST], n / len(w)) for w, n in zip(toxic, times, strict=True) for v in spread_out(w)]
    landmark_words = len(toxic)
    toxic, times = toxic + [v for v, _ in varied], [*times, *(n for _, n in varied)]
    codes, sign = encode(toxic + clean), np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    chosen = np.unique(np.linspace(0, len(clean) - 1, LANDMARKS // 2).astype(int)) if clean else np.empty(0, int)
    pick = np.concatenate((np.arange(landmark_words)[: LANDMARKS // 2], len(toxic) + chosen))
    landmarks = codes[pick]
    level, base = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64) + 1e-4 * np.eye(len(pick)))
    root = base / np.sqrt(np.maximum(level, 1e-4))
    features = np.ones((len(codes), len(pick) + 1), dtype=np.float32)
    blocks = [slice(i, i + BLOCK_WORDS) for i in range(0, len(codes), BLOCK_WORDS)]
    for rows in blocks:
        features[rows, :-1] = kernel(codes[rows], landmarks) @ root
    weight = np.minimum(np.array(times, dtype=np.float64), 50)
    balance = cost * np.concatenate((weight / max(weight.mean(), 1e-9), np.ones(len(clean))))
    weights = np.zeros(features.shape[1])
    for _ in range(30):  # Newton steps of the squared hinge loss, summed over blocks of words
        curve, slope = np.eye(len(weights)), np.zeros(len(weights))
        for rows in blocks:
            held = features[rows].astype(np.float64)
            scaled = held * (balance[rows] * (sign[rows] * (held @ weights) < 1))[:, None]
            curve += held.T @ scaled
            slope += scaled.T @ sign[rows]
        new = np.linalg.solve(curve, slope)
        if np.allclose(new, weights, atol=1e-7):
            break
        weights = new
    # The machine is linear in the landmarks, so their subsequences add up to one weight each.
    table, share = np.zeros(LETTERS**4), (root @ weights[:-1]) / lengths(landmarks)
    for number, part in subsequences(landmarks):
        np.add.at(table, number, part * share[:, None])
    return table.astype(np.float32), float(weights[-1])


def spread_out(word: str) -> list[str]:
    """The word with one character inserted at each of its inner places."""
    return [f"{word[:i]}{'x1'[i % 2]}{word[i:]}" for i in range(1, len(word))]


@dataclass
class ToxicityModel:
    """Subsequence weights, offset, and the slope and offset that turn a text's highest value into a probability.

    ``known`` holds values of words met before.
    """

    table: np.ndarray
    offset: float
    slope: float = 1.0
    middle: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def parameters(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "known"}

    def values(self, words: list[str]) -> np.ndarray:
        """The machine's value for each word, worked out for words of similar length together."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        out = np.empty(len(words))
        order = np.argsort(sizes, kind="stable")
        norms = lengths(encode(["a" * n for n in range(LONGEST + 1)]))
        for start in range(0, len(words), 4096):
            part = order[start : start + 4096]
            codes = encode([words[i] for i in part], int(sizes[part[-1]]))
            total = np.zeros(len(part))
            for number, factor in patterns(codes):
                total += factor * self.table[number].sum(axis=1)
            out[part] = total / norms[sizes[part]] + self.offset
        return out

    def highest(self, texts: list[str]) -> np.ndarray:
        """The value of each text's most toxic word; that of an empty word if it has none."""
        floor = -10.0
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, units, new = self.known, [], set()
        for text in texts:
            text = text.lower()
            found = set(text.split())
            found.update("".join(m[0].split()) for m in _SPELLED.finditer(text))
            units.append(found)
            new.update(found.difference(known))
        words = list(new)
        pieces = [bare(word) for word in words]
        flat, at = self.values([p for ps in pieces for p in ps]).tolist(), 0
        for word, ps in zip(words, pieces, strict=True):
            known[word] = flat[at] if len(ps) == 1 else max(flat[at : at + len(ps)], default=floor)
            at += len(ps)
        return np.array([max(map(known.__getitem__, found), default=floor) for found in units])

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.highest(texts) - self.middle), -50, 50)))


def _instances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different pair of a word and the word before it in a batch, with the text's label."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            seen: set[tuple] = set()
            for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist(), strict=True):
                before = ""
                for word in text.lower().split():
                    seen.add((word, before, toxic))
                    before = word
            rows = [(piece, before, toxic) for word, before, toxic in seen for piece in bare(word)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["word", "before", "toxic"])


def _highest(model):
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(**model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(fitted.highest(part["text"].to_pylist()))], ["toxic", "value"])

    return highest


def train(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (boolean) of about ``TRAINING_TEXTS`` rows, chosen by hash.

    Toxic words are those that follow several different words in toxic texts
    and hardly any in clean ones.  After each fit, the clean words with the
    highest values join the training words.  Without toxic words to learn
    from, every text scores low.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("text is not null and toxic is not null").select("text", "toxic")
    share = min(1.0, TRAINING_TEXTS / max(labelled.count(), 1))
    sample = stored(labelled.where(F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1_000_000)) < share * 1_000_000), "labelled-sample")
    seen = sample.mapInArrow(_instances, "word string, before string, toxic boolean").distinct()
    words = stored(seen.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")), "labelled-words")
    odds = sample.agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).first()
    ratio = F.col("bad") * max(odds["good"], 1) / ((F.col("good") + 0.2) * max(odds["bad"], 1))
    toxic = words.where((F.col("bad") >= LEAST_NEIGHBOURS) & (ratio > 20)).orderBy(F.desc("bad"), "word").limit(TOXIC_WORDS)
    found = toxic.select("word", "bad").collect()
    toxic, times = [r["word"] for r in found], [r["bad"] for r in found]
    if not toxic:
        return ToxicityModel(np.zeros(LETTERS**4, dtype=np.float32), -1.0, 10.0, 0.0)
    clean = words.where("good > 0").orderBy(F.xxhash64("word"), "word").limit(CLEAN_WORDS)
    clean = {r["word"] for r in clean.select("word").collect()} - set(toxic)

    for _ in range(ROUNDS):
        model = ToxicityModel(*fit_machine(toxic, times, sorted(clean)))
        shared = spark.sparkContext.broadcast(model.parameters())

        def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch["word"], pa.array(ToxicityModel(**shared.value).values(batch["word"].to_pylist()))], ["word", "value"])

        hard = words.where("good > 0").select("word").mapInArrow(valued, "word string, value double").orderBy(F.desc("value"), "word").limit(HARD_WORDS)
        new = {r["word"] for r in hard.collect()} - set(toxic)
        shared.destroy()
        if new <= clean:
            break
        clean |= new
    model = ToxicityModel(*fit_machine(toxic, times, sorted(clean)))
    shared = spark.sparkContext.broadcast(model.parameters())
    pairs = sample.mapInArrow(_highest(shared), "toxic boolean, value double").toArrow()
    shared.destroy()
    value, label = pairs["value"].to_numpy(), pairs["toxic"].to_numpy(zero_copy_only=False).astype(bool)
    # The border is where errors are fewest, in the middle of the gap.
    order = np.argsort(value, kind="stable")
    errors = np.concatenate(([0], np.cumsum(np.where(label[order], 1, -1)))) + np.count_nonzero(~label)
    best = np.flatnonzero(errors == errors.min())
    cut = int(best[len(best) // 2])
    ordered = value[order]
    model.middle = float((ordered[max(cut - 1, 0)] + ordered[min(cut, len(ordered) - 1)]) / 2)
    model.slope = 4.0
    return model


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for the whole of each ``text``.

    NULL and empty texts score low.  Other columns are kept; ``score`` and
    ``predicted`` in the input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.parameters())

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = ToxicityModel(**shared.value)
        for texts in batches:
            parts = [fitted.scores([t or "" for t in texts[i : i + 1000]]) for i in range(0, len(texts), 1000)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    scored = docs.withColumn("score", score(F.col("text").cast("string")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
