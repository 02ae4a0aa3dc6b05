"""Language of documents from a linear-chain conditional random field over their words.

Every word of a text gets a label, so texts that switch between languages are labelled piece by
piece. A word's features are its affixes, its letter n-grams and the word itself (the lexicon), all
hashed; weights of labels that follow each other are learned too. Probabilities come from the
forward-backward algorithm over the whole text, and a document's language is the label with the
largest mean probability over its words.

The model is fitted on a bounded number of labelled documents. Their texts are cut into passages of
varying length and strung together across languages, so that the weights for staying with or
leaving a language are learned from text that does switch.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Documents per language that the model is fitted on, chosen by seeded hash.
TRAIN_DOCS = 150
# Parts of a language that are searched for these on their own before the language as a whole.
PARTS = 16
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS
ROUNDS = 40
# Words labelled at a time.
BATCH_WORDS = 1_000_000

# Runs of word characters other than digits; of these, only runs with a letter are words.
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Model:
    """Labels, weights per hashed feature and label, and log weights of label pairs."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray


def find_words(text: str) -> list[str]:
    """The words of a text in lower case. Numerals such as those in circles are no letters."""
    return [w for w in WORD.findall(text.lower()) if w.isalpha() or any(map(str.isalpha, w))]


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of all ``words``, word by word: features, their word's number, first place of each word.

    A word counts with its n-grams of 2 to 4 bytes, its first and last five bytes, and as a whole.
    """
    marked = [f"<{w}>".encode() for w in words]
    sizes = np.array([len(m) for m in marked])
    letters = np.frombuffer(b"".join(marked) + bytes(4), np.uint8).astype(np.uint64)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    left = ends[owner] - np.arange(len(owner))
    found, real = np.empty((len(owner), 3), np.int64), np.empty((len(owner), 3), bool)
    for column, n in enumerate((2, 3, 4)):
        gram = sum(letters[k : k + len(owner)] << np.uint64(8 * k) for k in range(n)) + np.uint64(n << 40)
        found[:, column] = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS)
        real[:, column] = left >= n
    # No n-gram starts at a word's last byte: its three places hold the affixes and the word.
    affixes = [zlib.crc32(part) for m in marked for part in (b"p" + m[:5], b"s" + m[-5:], b"w" + m)]
    found[ends - 1] = np.array(affixes).reshape(-1, 3) % FEATURES
    real[ends - 1] = True
    word = np.repeat(owner, 3)[real.reshape(-1)]
    return found[real], word, np.searchsorted(word, np.arange(len(words)))


def _word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Summed feature weights of each word (words x labels)."""
    feature, _, starts = _features(words)
    return np.add.reduceat(weights[feature], starts)


class _Chains:
    """Word sequences laid out by position, so that one step serves all sequences at once."""

    def __init__(self, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        ranked = sizes[self.order]
        steps = int(ranked[0]) if len(ranked) else 0
        self.alive = np.searchsorted(-ranked, -np.arange(steps), side="left")
        self.at = np.concatenate([[0], np.cumsum(self.alive)])
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1][self.order]
        step = np.repeat(np.arange(steps), self.alive)
        rank = np.arange(self.at[-1]) - np.repeat(self.at[:-1], self.alive)
        self.source = starts[rank] + step
        self.owner = self.order[rank]

    def marginals(self, scores: np.ndarray, moves: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
        """Label probabilities of every word in laid-out order; expected label pairs are added to ``pairs``."""
        local = np.exp(scores - scores.max(axis=1, keepdims=True))
        step, n = np.exp(moves).astype(local.dtype), moves.shape[0]
        forward, ones = np.empty_like(local), np.ones((n, 1), local.dtype)
        for t, alive in enumerate(self.alive):
            here = slice(self.at[t], self.at[t] + alive)
            now = local[here] if t == 0 else (forward[self.at[t - 1] : self.at[t - 1] + alive] @ step) * local[here]
            forward[here] = now / now.dot(ones)
        after = np.ones((0, n), local.dtype)
        for t in range(len(self.alive) - 1, -1, -1):
            here = slice(self.at[t], self.at[t] + self.alive[t])
            following = after @ step.T
            if pairs is not None and len(after):
                before = forward[here][: len(after)]
                pairs += step * ((before / (before * following).dot(ones)).T @ after)
            following /= following.dot(ones)
            after = local[here].copy()
            after[: len(following)] *= following
            forward[here][: len(following)] *= following
        return forward / np.maximum(forward.dot(ones), 1e-30)


def fit(texts: list[tuple[str, str]], seed: int = 0) -> Model:
    """A model from (text, language) pairs, by gradient steps on the log-likelihood."""
    rng = np.random.default_rng(seed)
    labels = sorted({language for _, language in texts})
    passages = []
    for text, language in texts:
        found = find_words(text)
        while found:
            cut = int(rng.integers(5, 80))
            passages.append((found[:cut], labels.index(language)))
            found = found[cut:]
    passages = [passages[i] for i in rng.permutation(len(passages))]
    known: dict[str, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for words, _ in passages for w in words], np.int64)
    truth = np.repeat([label for _, label in passages], [len(words) for words, _ in passages]).astype(np.int64)
    n = len(labels)
    weights, moves = np.zeros((FEATURES, n), np.float32), np.zeros((n, n))
    if not len(ids):
        return Model(labels, weights, moves)
    feature, word, starts = _features(list(known))
    # Sequences of 200 words, each over several passages.
    chains = _Chains(np.diff(np.append(np.arange(0, len(ids), 200), len(ids))))
    real_pairs = np.zeros((n, n))
    inside = np.arange(1, len(ids)) % 200 != 0
    np.add.at(real_pairs, (truth[:-1][inside], truth[1:][inside]), 1)
    real = np.stack([np.bincount(ids, truth == k, len(known)) for k in range(n)], axis=1)
    # Places of the same feature side by side, to sum them in one pass.
    together = np.argsort(feature, kind="stable")
    used, first = np.unique(feature[together], return_index=True)
    word = word[together]
    past, past_moves = np.full((len(used), n), 1e-6), np.full((n, n), 1e-6)
    laid = ids[chains.source]
    for _ in range(ROUNDS):
        scores = np.add.reduceat(weights[feature], starts)
        pairs = np.zeros((n, n))
        found = chains.marginals(scores[laid], moves, pairs)
        expected = np.stack([np.bincount(laid, found[:, k], len(known)) for k in range(n)], axis=1)
        slope = np.add.reduceat((real - expected)[word], first) - 0.1 * weights[used]
        past += slope**2
        weights[used] += (0.2 * slope / np.sqrt(past)).astype(np.float32)
        slope_moves = real_pairs - pairs - 0.1 * moves
        past_moves += slope_moves**2
        moves += 0.2 * slope_moves / np.sqrt(past_moves)
    return Model(labels, weights, moves)


def label_texts(texts: Iterable[str | None], model: Model) -> np.ndarray:
    """Mean label probabilities of every text (texts x labels); zeros for a text without letters."""
    shares: list[np.ndarray] = []
    words: list[str] = []
    sizes: list[int] = []

    def settle() -> None:
        mean = np.zeros((len(sizes), len(model.labels)))
        if words:
            coded = pa.array(words).dictionary_encode()
            scores = _word_scores(coded.dictionary.to_pylist(), model.weights)
            chains = _Chains(np.array(sizes))
            found = chains.marginals(scores[coded.indices.to_numpy()[chains.source]], model.moves)
            for k in range(found.shape[1]):
                mean[:, k] = np.bincount(chains.owner, found[:, k], len(sizes)) / np.maximum(sizes, 1)
        shares.append(mean)
        words.clear()
        sizes.clear()

    for text in texts:
        found = find_words(text or "")
        words += found
        sizes.append(len(found))
        if len(words) > BATCH_WORDS:
            settle()
    settle()
    return np.concatenate(shares)


def training_texts(labelled: DataFrame, per_language: int = TRAIN_DOCS) -> list[tuple[str, str]]:
    """At most ``per_language`` different whole texts of each language of ``labelled`` (``text``, ``lang``)."""
    some = labelled.filter(F.length("text") > 0).dropna(subset=["text", "lang"])
    some = some.select("text", "lang", F.xxhash64("text").alias("draw"))
    # Copies count once: hashes are made distinct before they are ranked, and texts after they are found.
    # The lowest ones are first taken of many parts of a language, as one language may hold most documents.
    drawn = some.select("lang", "draw").distinct().withColumn("part", F.pmod("draw", F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        drawn = drawn.withColumn("place", place).filter(F.col("place") <= per_language)
    drawn = drawn.select("lang", "draw")
    texts = some.join(F.broadcast(drawn), ["lang", "draw"], "left_semi").select("text", "lang").distinct()
    return [(r["text"], r["lang"]) for r in texts.orderBy("lang", "text").collect()]


def identify_languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every row of ``docs``, judged by its text alone.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score`` (mean probability of that
    language over all words, 0 to 1). A text that is null or has no letters gets ``und`` and 0, and so
    does every text if the model knows no language. Other columns are ignored, repeated rows are
    judged alike, and an empty table gives an empty result.
    """
    kind = docs.select(F.col(id_col)).schema[0].dataType.simpleString()

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.labels, "und"], pa.string())
        for batch in batches:
            best, top = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            if model.labels:
                shares = label_texts((text.as_py() for text in batch.column("text")), model)
                best, top = shares.argmax(axis=1), shares.max(axis=1)
            best[top == 0] = len(model.labels)
            columns = [batch.column("doc_id"), names.take(pa.array(best)), pa.array(np.clip(top, 0, 1))]
            yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score"])

    slim = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(label, f"doc_id {kind}, lang_pred string, score double")
