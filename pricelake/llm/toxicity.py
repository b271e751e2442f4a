"""Toxicity of whole texts, by a small recurrent network over overlapping windows.

A bidirectional gated recurrent network reads windows of words; attention pools its
states into one score for the window, and a text scores as its worst window does. Each
word enters by itself and by its characters: trained weights of its beginnings and of all
character sequences in it tell inflected and compound insults from other words.
Everything is trained here with numpy, from labelled texts alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 32, 16
INPUTS = 3
HIDDEN = 8
FOLDS = 4
BEGINNINGS = range(3, 8)
SEQUENCES = range(3, 7)
MARKS = ".,;:!?\"'()[]{}<>*#$%&-_"
SURE = 3.5
ORDINARY_TEXTS = 8
REJECTED_CLEAN = 0.01
REMEMBERED_WORDS = 1_000_000
# Thai to Burmese, Khmer, kana and Han: scripts without spaces between words.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+")
Evidence = dict[str, float]


def words_of(text: str) -> list[str]:
    """What stands between white space; in scripts without it, every two neighbouring characters."""
    if not text.isascii():
        text = SPACELESS.sub(lambda run: " " + " ".join(map("".join, zip(run[0], run[0][1:] + " "))) + " ", text)
    return text.lower().split()


def beginnings(word: str) -> set[str]:
    """The first three to seven characters of a longer word."""
    return {word[:n] for n in BEGINNINGS if n < len(word)}


def evidence(counts: dict[int, Counter], without: dict[int, Counter], n_toxic: int, n_clean: int) -> Evidence:
    """How many deviations more often than by chance something occurs in toxic texts.

    ``counts`` are numbers of texts by label, less those of ``without``.
    """
    share = n_toxic / max(1, n_toxic + n_clean)
    found = {}
    for what, total in counts[1].items():
        if total > 1 and (toxic := total - without[1][what]) > 1:
            expected = (toxic + counts[0][what] - without[0][what]) * share
            if (score := (toxic - expected) / (expected + 1) ** 0.5) >= SURE:
                found[what] = min(score, 12.0) / 4
    return found


def ordinary(counts: dict[int, Counter], without: dict[int, Counter], known: Evidence) -> Evidence:
    """Words that enough clean texts use to speak for themselves: they have no evidence."""
    return {word: 0.0 for word, n in counts[0].items() if n - without[0][word] >= ORDINARY_TEXTS and word not in known}


def sequences(word: str) -> set[str]:
    """All runs of three to six characters of a word."""
    return {word[i : i + n] for n in SEQUENCES for i in range(len(word) - n + 1)}


class Spelling:
    """A logistic model of the parts of words that set insults apart; ``parts`` lists those of a word."""

    def __init__(self, parts: Callable[[str], set[str]], weights: Evidence | None = None, base: float = 0.0) -> None:
        self.parts, self.weights, self.base = parts, weights or {}, base

    def suspicion(self, word: str) -> float:
        """0 for a word that looks harmless, up to 3 for one that looks like an insult."""
        found = [self.weights[s] for s in self.parts(word) if s in self.weights]
        return min(max(self.base + sum(found), 0.0), 6.0) / 2 if found else 0.0

    @classmethod
    def fit(cls, parts: Callable[[str], set[str]], insults: Evidence, others: Iterable[str], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Spelling:
        """Adam on the logistic loss; an insult weighs as much as its evidence."""
        place = {s: i for i, s in enumerate(sorted(set().union(*map(parts, insults))))}
        if not place:
            return cls(parts)
        # A word without any part of an insult teaches nothing but the base.
        words = [[place[s] for s in parts(word) if s in place] for word in (*insults, *sorted(others))]
        owner = np.repeat(np.arange(len(words)), [len(known) for known in words])
        column = np.array([i for known in words for i in known], dtype=np.int64)
        wanted = np.arange(len(words)) < len(insults)
        weigh = np.ones(len(words))
        weigh[: len(insults)] = list(insults.values())
        weigh[wanted] *= (max(1, len(words) - len(insults)) / weigh[wanted].sum()) ** 0.5
        weigh /= weigh.sum()
        weights, first, second = (np.zeros(len(place) + 1) for _ in range(3))
        for step in range(1, steps + 1):
            logit = np.bincount(owner, weights[column], len(words)) + weights[-1]
            error = (0.5 + 0.5 * np.tanh(0.5 * logit) - wanted) * weigh
            grad = np.append(np.bincount(column, error[owner], len(place)) + decay * weights[:-1] / len(place), error.sum())
            first = 0.9 * first + 0.1 * grad
            second = 0.99 * second + 0.01 * grad**2
            weights -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return cls(parts, {s: float(weights[i]) for s, i in place.items()}, float(weights[-1]))


class WordInputs(dict):
    """Row number of each word's input vector; new words are added as they are met."""

    def __init__(self, words: Evidence, spellings: tuple[Spelling, ...]) -> None:
        super().__init__()
        self.words, self.spellings = words, spellings
        self.table = np.zeros((1 << 12, INPUTS), dtype=np.float32)
        self.used = 2  # row 0 fills short windows, row 1 is any word without evidence

    def __missing__(self, piece: str) -> int:
        word = piece.strip(MARKS)
        own = self.words.get(word)
        # Characters speak only where nothing is known of the word itself.
        values = (0.0, *(spelling.suspicion(word) for spelling in self.spellings)) if own is None else (own, 0.0, 0.0)
        row = 1
        if any(values):
            if self.used == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[self.used] = values
            row, self.used = self.used, self.used + 1
        self[piece] = row
        return row


def windows(n_words: int) -> np.ndarray:
    """First word of each window; windows overlap by half and cover every word."""
    return np.arange(0, max(1, n_words - STRIDE), STRIDE)


class WindowNetwork:
    """Gated recurrent units in both directions, attention pooling and a logistic output."""

    def __init__(self, inputs: int = INPUTS, hidden: int = HIDDEN, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        shape = {"read": (2, inputs, 3 * hidden), "keep": (2, hidden, 3 * hidden), "bias": (2, 1, 3 * hidden), "look": (2 * hidden,), "out": (2 * hidden,), "base": (1,)}
        self.hidden = hidden
        self.weights = {name: (draw.normal(0, 0.3, size) if name not in ("bias", "base") else np.zeros(size)).astype(np.float32) for name, size in shape.items()}

    def forward(self, x: np.ndarray, real: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Logit of each window. ``x``: windows, words, inputs. ``real``: whether a word is there."""
        w, n = self.weights, self.hidden
        both = np.stack([x, x[:, ::-1]]).transpose(2, 0, 1, 3)  # words, directions, windows, inputs
        state = np.zeros((2, len(x), n), dtype=np.float32)
        states = np.empty((len(both), 2, len(x), n), dtype=np.float32)
        for t, now in enumerate(both):
            read, kept = now @ w["read"] + w["bias"], state @ w["keep"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (read[..., : 2 * n] + kept[..., : 2 * n]))
            hold, reset = gates[..., :n], gates[..., n:]
            new = np.tanh(read[..., 2 * n :] + reset * kept[..., 2 * n :])
            if tape is not None:
                tape.append((now, state, kept[..., 2 * n :], hold, reset, new))
            states[t] = state = new + hold * (state - new)
        joined = np.concatenate([states[:, 0], states[::-1, 1]], axis=-1).transpose(1, 0, 2)
        look = np.where(real, joined @ w["look"], -1e9)
        focus = np.exp(look - look.max(axis=1, keepdims=True))
        focus /= focus.sum(axis=1, keepdims=True)
        pooled = (focus[..., None] * joined).sum(axis=1)
        if tape is not None:
            tape.append((joined, focus, pooled))
        return pooled @ w["out"] + w["base"][0]

    def gradients(self, tape: list, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its gradient by each window's logit."""
        w, n = self.weights, self.hidden
        joined, focus, pooled = tape.pop()
        pull = error[:, None] * w["out"]
        along = (joined * pull[:, None]).sum(axis=-1)
        by_look = focus * (along - (focus * along).sum(axis=1, keepdims=True))
        by_state = focus[..., None] * pull[:, None] + by_look[..., None] * w["look"]
        grads = {"out": pooled.T @ error, "base": error.sum(keepdims=True), "look": np.einsum("bt,bth->h", by_look, joined)}
        grads |= {name: np.zeros_like(w[name]) for name in ("read", "keep", "bias")}
        by_state = by_state.transpose(1, 0, 2)
        outer = np.stack([by_state[..., :n], by_state[::-1, :, n:]], axis=1)
        carried = np.zeros_like(outer[0])
        for t in range(len(tape) - 1, -1, -1):
            now, before, kept, hold, reset, new = tape[t]
            total = carried + outer[t]
            by_new = total * (1 - hold) * (1 - new**2)
            by_gates = np.concatenate([total * (before - new) * hold * (1 - hold), by_new * kept * reset * (1 - reset)], axis=-1)
            by_read, by_kept = np.concatenate([by_gates, by_new], axis=-1), np.concatenate([by_gates, by_new * reset], axis=-1)
            grads["read"] += now.transpose(0, 2, 1) @ by_read
            grads["bias"] += by_read.sum(axis=1, keepdims=True)
            grads["keep"] += before.transpose(0, 2, 1) @ by_kept
            carried = total * hold + by_kept @ w["keep"].transpose(0, 2, 1)
        return grads

    def fit(self, x: np.ndarray, real: np.ndarray, toxic: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.01) -> None:
        """Adam on the logistic loss; the rarer label weighs more, by the root of its rarity."""
        draw = np.random.default_rng(3)
        weigh = np.where(toxic == 1, ((1 - toxic.mean()) / toxic.mean()) ** 0.5, 1.0).astype(np.float32)
        first, second, step = {k: 0.0 for k in self.weights}, {k: 0.0 for k in self.weights}, 0
        for _ in range(max(epochs, 400 * batch // len(x))):
            for some in np.array_split(draw.permutation(len(x)), -(-len(x) // batch)):
                tape: list = []
                score = 0.5 + 0.5 * np.tanh(0.5 * self.forward(x[some], real[some], tape))
                step += 1
                for name, grad in self.gradients(tape, (score - toxic[some]) * weigh[some] / len(some)).items():
                    first[name] = 0.9 * first[name] + 0.1 * grad
                    second[name] = 0.99 * second[name] + 0.01 * grad**2
                    self.weights[name] -= (rate * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


class ToxicityModel:
    """The trained network and the evidence that its inputs are made from."""

    def __init__(self, words: Evidence, spellings: tuple[Spelling, ...], network: WindowNetwork | None) -> None:
        self.words, self.spellings, self.network = words, spellings, network

    def inputs(self) -> WordInputs:
        return WordInputs(self.words, self.spellings)

    def scores(self, texts: list[str | None], inputs: WordInputs, most_windows: int = 4096) -> list[float]:
        """Score from 0 to 1 of each text: that of its most toxic window."""
        if self.network is None:
            return [0.0] * len(texts)
        worst = np.full(len(texts), -np.inf)
        rows, owners, count = [], [], 0
        for i, text in enumerate(texts):
            rows.append(word_windows(text or "", inputs))
            owners.append(np.full(len(rows[-1]), i))
            count += len(rows[-1])
            if count >= most_windows or i == len(texts) - 1:
                all_rows, all_owners = np.concatenate(rows), np.concatenate(owners)
                # Full windows in which no word has evidence are all equal, so one of them is read for all.
                plain = (all_rows == 1).all(axis=1)
                differ = np.flatnonzero(~plain)
                if plain.any():
                    differ = np.append(differ, np.argmax(plain))
                logits = np.empty(count, dtype=np.float32)
                for at in range(0, len(differ), most_windows):
                    some = differ[at : at + most_windows]
                    logits[some] = self.network.forward(inputs.table[all_rows[some]], all_rows[some] > 0)
                logits[plain] = logits[np.argmax(plain)]
                np.maximum.at(worst, all_owners, logits)
                rows, owners, count = [], [], 0
        return (0.5 + 0.5 * np.tanh(0.5 * worst)).tolist()


def word_windows(text: str, inputs: WordInputs) -> np.ndarray:
    """Input rows of a text's words, one line for each window; 0 where a text has ended."""
    words = words_of(text)
    begins = windows(len(words))
    rows = np.zeros(int(begins[-1]) + WINDOW, dtype=np.int64)
    rows[: len(words)] = list(map(inputs.__getitem__, words))
    return rows[begins[:, None] + np.arange(WINDOW)]


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts; without texts of both labels, every score will be 0.

    A word's inputs for training come from the other texts' labels only, so that rare
    words of a text don't give its own label away.
    """
    if len(set(toxic)) < 2:
        return ToxicityModel({}, (), None)
    fold_of = [i % FOLDS for i in range(len(texts))]
    # Numbers of texts with each word, by fold and label.
    words = [{0: Counter(), 1: Counter()} for _ in range(FOLDS + 1)]
    for text, fold, label in zip(texts, fold_of, toxic):
        distinct = {piece.strip(MARKS) for piece in words_of(text)}
        for place in (fold, FOLDS):
            words[place][label].update(distinct)

    def inputs_without(fold: int) -> WordInputs:
        n = [sum(y == label and f != fold for f, y in zip(fold_of, toxic)) for label in (1, 0)]
        without = words[fold]
        known = evidence(words[FOLDS], without, *n)
        others = [word for word, count in words[FOLDS][0].items() if count > without[0][word] and word not in known]
        spellings = tuple(Spelling.fit(parts, known, others) for parts in (beginnings, sequences))
        return WordInputs(known | ordinary(words[FOLDS], without, known), spellings)

    x, real, labels, owners = [], [], [], []
    draw = np.random.default_rng(1)
    for fold in range(FOLDS):
        inputs = inputs_without(fold)
        # The same words as if none had been met in a toxic text, so that the network learns to go by spelling too.
        unmet = WordInputs({word: 0.0 for word, known in inputs.words.items() if not known}, inputs.spellings)
        for number in range(fold, len(texts), FOLDS):
            text, label = texts[number], toxic[number]
            rows = word_windows(text, inputs)
            values = inputs.table[rows]
            # A toxic text is so in its most suspicious window; a clean one is clean in all.
            weight = values.sum(axis=(1, 2))
            worst = np.argsort(-weight)
            if label and not weight[worst[0]]:
                continue  # nothing in it that other toxic texts share
            chosen = [worst[0]] if label else {worst[0], worst[min(1, len(worst) - 1)], int(draw.integers(len(rows)))}
            for k in chosen:
                x.append(values[k])
                real.append(rows[k] > 0)
                labels.append(label)
                owners.append(number)
                by_spelling = unmet.table[word_windows(text, unmet)[k]]
                # And as if they stood inside longer words.
                for seen in (by_spelling, by_spelling * [0, 0, 1]):
                    if seen.any() and (not label or (values[k, :, 0] > 1).any()):
                        x.append(seen)
                        real.append(rows[k] > 0)
                        labels.append(label)
                        owners.append(number)
    if len(set(labels)) < 2:
        return ToxicityModel({}, (), None)
    network = WindowNetwork()
    x, real, labels = np.array(x, dtype=np.float32), np.array(real), np.array(labels, dtype=np.float32)
    network.fit(x, real, labels)
    # Few clean texts may pass for toxic. Their inputs come from other texts' labels, so this holds for new texts too.
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owners, network.forward(x, real))
    network.weights["base"] -= max(0.0, float(np.quantile(worst[np.array(toxic) == 0], 1 - REJECTED_CLEAN)))
    # Evidence of as many texts as in training: more texts would make chance finds look surer than the network knows them.
    final = inputs_without(0)
    return ToxicityModel(final.words, final.spellings, network)


def labelled_sample(documents: DataFrame, labels: DataFrame, most_toxic: int = 800, most_clean: int = 1600) -> DataFrame:
    """``text`` and ``toxic`` of the training rows, a bounded number of each label.

    Rows are chosen by the hash of their ``doc_id``. Those with a null label or id, and
    those whose ``doc_id`` has a checksum divisible by five, are never used.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled_id"), "toxic")
    parts = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most) for label, most in ((1, most_toxic), (0, most_clean))]
    chosen = parts[0].unionByName(parts[1])
    # At most the two limits' rows are sent to every task.
    return documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("labelled_id", "toxic", F.coalesce("text", F.lit("")).alias("text"))


def held_out(doc_id) -> F.Column:
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def train_on(documents: DataFrame, labels: DataFrame, most_toxic: int = 800, most_clean: int = 1600) -> ToxicityModel:
    rows = sorted(labelled_sample(documents, labels, most_toxic, most_clean).collect(), key=lambda row: (row["labelled_id"], row["text"]))
    return train([row["text"] for row in rows], [row["toxic"] for row in rows])


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of 0.5 or more) of every row.

    All windows of the whole text are scored. A null text counts as empty, and an empty
    text is scored as a window without words. Repeated rows are each scored, and rows
    without ``doc_id`` too. Other columns are ignored.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = model.inputs()
        for batch in batches:
            if len(inputs) > REMEMBERED_WORDS:
                inputs = model.inputs()
            scores = model.scores(batch.column("text").to_pylist(), inputs)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
