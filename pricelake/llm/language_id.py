"""Language of whole texts, from a recurrent network that labels every byte of every word.

A bidirectional gated recurrent network reads the UTF-8 bytes of one word at a time and
gives each position a probability for every language; a text's language is the one its
positions agree on. States don't pass from word to word, so the labels of a word are
worked out once, however often it occurs. The network is trained here with numpy, by
backpropagation through time, on words of labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 24
HIDDEN = 16
REMEMBERED_WORDS = 500_000
UNDETERMINED = "und"
_ASCII_LETTER = re.compile("[A-Za-z]")
# UTF-8 bytes: A to Z in lower case, other letters and all beyond ASCII kept, the rest are spaces.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def pieces_of(text: bytes) -> list[bytes]:
    """Words of a text; what has more than ``LONGEST`` bytes is read in pieces of that size."""
    words = text.translate(_WORDS).split()
    if max(map(len, words), default=0) > LONGEST:
        words = [word[at : at + LONGEST] for word in words for at in range(0, len(word), LONGEST)]
    return words


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


def as_rows(words: list[bytes]) -> np.ndarray:
    """Bytes of each word in a line that is as long as the longest word; 0 where a word has ended."""
    width = max(map(len, words))
    return np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), dtype=np.uint8).reshape(len(words), width)


class ByteLabeller:
    """Gated recurrent units in both directions over bytes, with a softmax over languages at every position."""

    def __init__(self, languages: int, hidden: int = HIDDEN, seed: int = 2) -> None:
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        shapes = {"read": (2, 256, 3 * hidden), "keep": (2, hidden, 3 * hidden), "out": (2 * hidden, languages), "base": (languages,)}
        self.weights = {name: draw.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}

    def probabilities(self, rows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """For each word and position, the probability of each language."""
        w, n = self.weights, self.hidden
        length = rows.shape[1]
        real = (rows > 0).astype(np.float32)[..., None]
        state = np.zeros((2, len(rows), n), dtype=np.float32)
        states = np.empty((2, length, len(rows), n), dtype=np.float32)
        for t in range(length):
            at = (t, length - 1 - t)  # where the forward and the backward unit read
            read = np.stack([w["read"][side][rows[:, at[side]]] for side in (0, 1)])
            there = np.stack([real[:, at[0]], real[:, at[1]]])
            kept = state @ w["keep"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (read[..., : 2 * n] + kept[..., : 2 * n]))
            hold, reset = gates[..., :n], gates[..., n:]
            new = np.tanh(read[..., 2 * n :] + reset * kept[..., 2 * n :])
            if tape is not None:
                tape.append((at, there, state, kept[..., 2 * n :], hold, reset, new))
            # Beyond its end a word leaves the state as it is.
            state = state + there * (1 - hold) * (new - state)
            states[0, at[0]], states[1, at[1]] = state
        joined = np.concatenate([states[0], states[1]], axis=-1).transpose(1, 0, 2)
        logits = joined @ w["out"] + w["base"]
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        if tape is not None:
            tape.append(joined)
        return odds / odds.sum(axis=-1, keepdims=True)

    def gradients(self, rows: np.ndarray, tape: list, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its gradient by every position's logits."""
        w, n = self.weights, self.hidden
        joined = tape.pop()
        by_state = (error @ w["out"].T).transpose(1, 0, 2)
        grads = {"out": np.tensordot(joined, error, axes=([0, 1], [0, 1])), "base": error.sum(axis=(0, 1)), "read": np.zeros_like(w["read"]), "keep": np.zeros_like(w["keep"])}
        carried = np.zeros((2, len(rows), n), dtype=np.float32)
        for at, there, before, kept, hold, reset, new in reversed(tape):
            total = carried + np.stack([by_state[at[0], :, :n], by_state[at[1], :, n:]])
            moved = total * there
            by_new = moved * (1 - hold) * (1 - new**2)
            by_gates = np.concatenate([moved * (before - new) * hold * (1 - hold), by_new * kept * reset * (1 - reset)], axis=-1)
            by_read, by_kept = np.concatenate([by_gates, by_new], axis=-1), np.concatenate([by_gates, by_new * reset], axis=-1)
            for side in (0, 1):
                np.add.at(grads["read"][side], rows[:, at[side]], by_read[side])
            grads["keep"] += before.transpose(0, 2, 1) @ by_kept
            carried = total - moved * (1 - hold) + by_kept @ w["keep"].transpose(0, 2, 1)
        return grads

    def fit(self, words: list[bytes], language: np.ndarray, weight: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.01) -> None:
        """Adam on every position's logarithmic loss; words are drawn in proportion to ``weight``."""
        draw = np.random.default_rng(4)
        first, second = {k: 0.0 for k in self.weights}, {k: 0.0 for k in self.weights}
        for step in range(1, steps + 1):
            chosen = draw.choice(len(words), batch, p=weight)
            rows = as_rows([words[i] for i in chosen])
            tape: list = []
            error = self.probabilities(rows, tape)
            error[np.arange(batch), :, language[chosen]] -= 1
            error *= (rows > 0)[..., None] / np.float32(np.count_nonzero(rows))
            now = rate * (1 - 0.9 * step / steps)
            for name, grad in self.gradients(rows, tape, error).items():
                first[name] = 0.9 * first[name] + 0.1 * grad
                second[name] = 0.99 * second[name] + 0.01 * grad**2
                self.weights[name] -= (now * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


class WordLabels(dict):
    """Row of each word in ``table``, which has the sums of its positions' log-probabilities and their number."""

    def __init__(self, network: ByteLabeller, languages: int) -> None:
        super().__init__()
        self.network, self.new = network, []
        self.table = np.zeros((0, languages + 1), dtype=np.float64)

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = row = len(self)
        return row

    def work_out(self, at_once: int = 4096) -> None:
        """Label the words met since the last call, those of like length together."""
        found = np.empty((len(self.new), self.table.shape[1]))
        order = sorted(range(len(self.new)), key=lambda i: len(self.new[i]))
        for begin in range(0, len(order), at_once):
            some = order[begin : begin + at_once]
            rows = as_rows([self.new[i] for i in some])
            real = rows > 0
            logs = np.log(self.network.probabilities(rows) + 1e-6)
            found[some, :-1] = (logs * real[..., None]).sum(axis=1)
            found[some, -1] = real.sum(axis=1)
        self.table, self.new = np.concatenate([self.table, found]), []


class LanguageModel:
    def __init__(self, languages: list[str], network: ByteLabeller | None) -> None:
        self.languages, self.network = languages, network


def held_out(doc_id) -> F.Column:
    """Rows that are never learned from: the checksum of their ``doc_id`` leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def train_on(documents: DataFrame, texts: int = 1000, words: int = 20_000) -> LanguageModel:
    """Train on the documents' ``lang``, from up to ``texts`` texts and ``words`` distinct words of each language.

    Both are chosen by hash. Rows without ``lang``, ``text`` or ``doc_id`` and held-out
    ones are not used. Without any labelled word, every text is undetermined.
    """
    labelled = documents.where("lang is not null and text is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= texts).select(F.col("doc_id").alias("chosen_id"), F.col("lang").alias("chosen_lang"))
    sample = labelled.join(chosen, (F.col("doc_id") == F.col("chosen_id")) & (F.col("lang") == F.col("chosen_lang"))).select("lang", "text")

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                found = pieces_of(bytes(text.as_buffer()))
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found, pa.binary())], names=["lang", "word"])

    counts = sample.mapInArrow(split, "lang string, word binary").groupBy("lang", "word").count()
    by_hash = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("word"), "word"))
    rows = counts.withColumn("place", by_hash).where(F.col("place") <= words).collect()
    rows.sort(key=lambda row: (row["lang"], bytes(row["word"])))
    if not rows:
        return LanguageModel([], None)
    languages = sorted({row["lang"] for row in rows})
    language = np.array([languages.index(row["lang"]) for row in rows])
    weight = np.array([row["count"] for row in rows], dtype=np.float64)
    weight /= np.bincount(language, weight)[language] * len(languages)
    network = ByteLabeller(len(languages))
    network.fit([bytes(row["word"]) for row in rows], language, weight / weight.sum())
    return LanguageModel(languages, network)


def languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every row, from its whole text.

    The score is the probability of the predicted language at a typical position: the
    geometric mean over all positions, scaled so that those of all languages add up to
    1. Null texts and those without a letter are ``und`` with score 0. Repeated rows are
    each labelled, and so are rows without ``doc_id``. Other columns are ignored.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordLabels(model.network, len(model.languages))
        for batch in batches:
            if len(known) > REMEMBERED_WORDS:
                known = WordLabels(model.network, len(model.languages))
            placed = [words_in(text, known) for text in batch.column(1)]
            known.work_out()
            names, scores = [], []
            for words in placed:
                sums = known.table[words].sum(axis=0) if words is not None and len(words) else None
                if sums is None:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                odds = np.exp((sums[:-1] - sums[:-1].max()) / sums[-1])
                names.append(model.languages[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    def words_in(text: pa.StringScalar, known: WordLabels) -> np.ndarray | None:
        if model.network is None or not text.is_valid or not has_letter(text.as_py()):
            return None
        return np.array(list(map(known.__getitem__, pieces_of(bytes(text.as_buffer())))), dtype=np.int32)

    kind = documents.schema["doc_id"].dataType.simpleString()
    labelled = documents.select("doc_id", "text").mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")
    return labelled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
