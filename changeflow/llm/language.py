"""Language identification by segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary. A word's probability is
the sum over all ways to cut it into pieces, found by a forward pass, so no single segmentation has
to be right. The probabilities are learned by expectation maximisation on a bounded sample of
labelled texts; every text is then scored as a whole.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, table

VOCABULARY_FILE = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Labelled texts to learn from, about, for each language.
SAMPLE_TEXTS = 400
ROUNDS, SMOOTHING = 3, 0.05
#: Longer words are scored in parts of this many characters; longer pieces aren't used.
WORD_CHARS, PIECE_CHARS = 20, 10
LETTERS = re.compile(r"[^\W\d_]+")


def vocabulary(folder: str | None = None) -> dict[str, int]:
    """Numbers of the vocabulary's text pieces, from 1; 0 stands for an unknown character."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return {p: i for i, p in enumerate((p for p in pieces if len(p) <= PIECE_CHARS), 1)}


class PieceModel:
    """Piece probabilities per language and the forward algorithm over them."""

    def __init__(self, pieces: dict[str, int], languages: list[str]):
        self.pieces, self.languages = pieces, languages
        self.chance = np.full((len(pieces) + 2, len(languages)), 1 / (len(pieces) + 1))
        self.chance[-1] = 0  # for runs that are no piece
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def _runs(self, words: list[str]) -> list[tuple[list[int], np.ndarray]]:
        """Words of equal length together: their places, and the piece number of every run of characters."""
        by_length, get, none = defaultdict(list), self.pieces.get, len(self.pieces) + 1
        for k, word in enumerate(words):
            by_length[len(word)].append(k)
        out = []
        for n, places in by_length.items():
            spans = [(i, j) for j in range(1, n + 1) for i in range(max(0, j - PIECE_CHARS), j)]
            out.append((places, np.array([[get(words[k][i:j], 0 if j - i == 1 else none) for i, j in spans] for k in places], np.int32)))
        return out

    def _forward(self, ids: np.ndarray, n: int) -> np.ndarray:
        ahead, column = np.zeros((n + 1, len(ids), len(self.languages))), 0
        ahead[0] = 1
        for j in range(1, n + 1):
            for i in range(max(0, j - PIECE_CHARS), j):
                ahead[j] += ahead[i] * self.chance[ids[:, column]]
                column += 1
        return ahead

    def learn(self, words: list[str], counts: np.ndarray) -> None:
        """Expectation maximisation from the words' counts per language."""
        runs = self._runs(words)
        for _ in range(ROUNDS):
            seen = np.full(self.chance.shape, SMOOTHING)
            for places, ids in runs:
                n = len(words[places[0]])
                ahead, behind, column = self._forward(ids, n), np.zeros((n + 1, len(ids), len(self.languages))), ids.shape[1]
                behind[n] = counts[places] / ahead[n]
                for j in range(n, 0, -1):
                    for i in range(j - 1, max(0, j - PIECE_CHARS) - 1, -1):
                        column -= 1
                        used = self.chance[ids[:, column]] * behind[j]
                        behind[i] += used
                        for k in range(len(self.languages)):
                            seen[:, k] += np.bincount(ids[:, column], (ahead[i] * used)[:, k], len(seen))
            seen[-1] = 0
            self.chance = seen / seen.sum(axis=0)

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of a word sequence in each language."""
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)

    def remember(self, words: set[str], most: int = 1_000_000) -> None:
        """Score words not seen yet; the memory is emptied when it holds ``most`` words."""
        if len(self.known) > most:
            self.known, self.scores = {}, self.scores[:0]
        new = list(words.difference(self.known))
        if new:
            fresh = np.zeros((len(new), len(self.languages)))
            for places, ids in self._runs(new):
                fresh[places] = np.log(self._forward(ids, len(new[places[0]]))[-1])
            start = len(self.known)
            if start + len(new) > len(self.scores):
                self.scores = np.concatenate([self.scores[:start], fresh, np.zeros((start + len(new), len(self.languages)))])
            self.scores[start : start + len(new)] = fresh
            self.known.update(zip(new, range(start, start + len(new))))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability among those learned."""
        words = [words_of(t) for t in texts]
        self.remember(set().union(*words))
        out = []
        for some in words:
            if not some or not self.languages:
                out.append((UNKNOWN, 0.0))
                continue
            score = self.score(some)
            out.append((self.languages[int(score.argmax())], float(1 / np.exp(score - score.max()).sum())))
        return out


def words_of(text: str | None) -> list[str]:
    """Lower-case letter runs with the vocabulary's word mark; none if the text has no letter."""
    found = ["▁" + w for w in LETTERS.findall((text or "").lower())]
    if found and not any(map(str.isalpha, "".join(found[:50]))) and not any(map(str.isalpha, "".join(found))):
        return []
    if found and max(map(len, found)) > WORD_CHARS:
        found = [w[i : i + WORD_CHARS] for w in found for i in range(0, len(w), WORD_CHARS)]
    return found


def learn_languages(labelled: DataFrame, pieces: dict[str, int], sample_texts: int = SAMPLE_TEXTS) -> PieceModel:
    """Fit a model on ``text, lang`` rows. Of a language with more than ``sample_texts`` texts about that
    many are taken, by a hash of their text, each whole."""
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return PieceModel(pieces, [])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_texts / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003).toPandas()
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for text, lang in zip(sample["text"], sample["lang"]):
        for word in words_of(text):
            counts[word][languages.index(lang)] += 1
    model = PieceModel(pieces, languages)
    if counts:
        model.learn(list(counts), np.array(list(counts.values())))
    return model


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1). Null texts and texts without a letter are
    ``und`` with score 0. Existing columns of these names are replaced; all others stay."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema) + ", lang_pred string, score double"

    def make():
        def predict(batch):
            found = []
            texts = batch.column(kept.index("text"))
            for i in range(0, len(batch), 256):
                found += model.predict(texts[i : i + 256].to_pylist())
            return {c: batch.column(k) for k, c in enumerate(kept)} | {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}
        return predict

    return map_batches(docs.select(*kept), schema, make)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Predicted language of every document; a held-out quarter takes no part in learning."""
    docs = table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))), vocabulary(vocabulary_dir))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
