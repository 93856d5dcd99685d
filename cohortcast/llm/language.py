"""Language identification by averaged hashed subwords and a linear softmax.

Every run of three and four bytes of the lower-cased text picks an embedding by
its hash; the text is their average, and a softmax over a linear map gives the
languages. As everything before the softmax is linear, prediction adds up one
precomputed row per subword. Temperature and rejection threshold are set on
labelled texts that took no part in the training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.columns import with_text_columns

BUCKETS = 1 << 15
SIZE = 16
AT_ONCE = 1 << 16
UNKNOWN = "und"
LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def subwords(raw: np.ndarray) -> np.ndarray:
    """Bucket of each run of three and of four bytes."""
    wide = raw.astype(np.uint32)
    three = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
    four = (wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]) * np.uint32(2246822519)
    return np.concatenate([three, four]) >> np.uint32(17)


def letter_bytes(text: str) -> np.ndarray:
    return np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS) + b"  ", np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # embeddings times the linear map: a row of logits per bucket
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        raw, total, n = letter_bytes(text), np.zeros(len(self.languages)), 0
        for at in range(0, len(raw) - 3, AT_ONCE):
            found = subwords(raw[at:at + AT_ONCE + 3])
            total += self.table.take(found, axis=0).sum(0)
            n += len(found)
        return total / n + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, whether it passes the rejection threshold)."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        chances = softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max())
    return e / e.sum()


def train(texts: list[str], languages: list[str], epochs: int = 6, rate: float = 8.0, precision: float = 0.99,
          seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient descent on four fifths of the texts, calibrate on the rest."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    number = {name: i for i, name in enumerate(names)}
    truth = np.array([number[x] for x in languages], int)
    order = rng.permutation(len(texts))
    kept, rest = order[len(order) // 5:], order[:len(order) // 5]
    embed = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    out = rng.normal(0, 0.1, (SIZE, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    found = [subwords(letter_bytes(t)) for t in texts]
    steps, done = epochs * len(kept), 0
    for _ in range(epochs):
        for i in rng.permutation(kept):
            speed, ids = rate * (1 - done / steps), found[i]
            if done % 3 == 0 and len(ids) > 80:  # short stretches too, as short texts are to be told as well
                at = rng.integers(0, len(ids) - 40)
                ids = ids[at:at + rng.integers(20, 40)]
            mean = embed[ids].mean(0)
            wrong = softmax(mean @ out + bias)
            wrong[truth[i]] -= 1
            np.subtract.at(embed, ids, (speed / len(ids)) * (out @ wrong))
            out -= 0.1 * speed * np.outer(mean, wrong)
            bias -= 0.001 * speed * wrong
            done += 1
    model = LanguageModel(names, (embed @ out).astype(np.float32), bias)
    if len(rest):
        logits = np.array([model.logits(texts[i]) for i in rest])
        loss = lambda t: -np.mean([np.log(softmax(x / t)[y] + 1e-12) for x, y in zip(logits, truth[rest])])
        model.temperature = float(min(np.geomspace(0.1, 10, 25), key=loss))
        chances = np.array([softmax(x / model.temperature) for x in logits])
        top, right = chances.max(1), chances.argmax(1) == truth[rest]
        passing = [t for t in np.unique(top) if right[top >= t].mean() >= precision]
        model.least = float(min(passing, default=top.max()))
    return model


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", learn: Column | None = None,
                 key_col: str = "doc_id", per_language: int = 500) -> LanguageModel:
    """Learn every language of the labelled documents where ``learn`` holds.

    About ``per_language`` documents of each label are chosen by a hash of their key
    and learned as whole texts; labels with fewer documents give all of them.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = rows.where(learn) if learn is not None else rows
    counts = rows.groupBy(lang_col).count().collect()
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0, np.float32))
    # One row per language, as many as the model has.
    rates = docs.sparkSession.createDataFrame([(r[0], min(1.0, per_language / r[1])) for r in counts], "label string, rate double")
    draw = F.pmod(F.xxhash64(F.col(key_col)), F.lit(1_000_003))
    chosen = rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("label"), draw.alias("draw")) \
        .join(F.broadcast(rates), "label").where("draw < rate * 1000003").select("text", "label").collect()
    chosen = sorted(tuple(r) for r in chosen if any(map(str.isalpha, r[0])))
    return train([t for t, _ in chosen], [x for _, x in chosen])


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_name: str = "lang_pred",
                  score_name: str = "score", accepted_name: str = "accepted") -> DataFrame:
    """``docs`` with the predicted language, its probability and whether it passes the rejection threshold.

    Null texts and texts without a letter are ``und`` with score 0, not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [(lang_name, T.StringType()), (score_name, T.DoubleType()), (accepted_name, T.BooleanType())]
    return with_text_columns(docs, text_col, fields,
                             lambda: lambda texts: list(zip(*map(shared.value.predict, texts))) or ([], [], []))
