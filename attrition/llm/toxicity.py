"""Toxicity scores from a subsequence string kernel, learnt from labelled documents."""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from attrition.llm.encoding import text_slices
from attrition.session import cut_lineage
from attrition.sources.tables import read_table

TRAINING_DOCUMENTS = 12_000  # labelled documents that a model learns from, at most
ORDER, DECAY = 3, 0.7        # letters in a subsequence, and what each letter of its span costs
FRAME, STEP = 12, 6          # longer words are read in frames of so many letters
INSULTS, PLAIN = 48, 96      # landmark strings of either kind
EDGES = ".,;:!?\"'()[]{}<>«»“”„¿¡…"
CACHED_WORDS = 400_000
SLICE_BYTES = 500_000  # text whose words a task holds at once
NO_WORDS = -2.0  # decision value of a text without words
# Places of every subsequence in a frame, and what its span makes of it.
TRIPLES = np.array(list(itertools.combinations(range(FRAME), ORDER)))
SPANS = DECAY ** (TRIPLES[:, -1] - TRIPLES[:, 0] + 1.0)


def words_of(text: str) -> list[str]:
    """Lower-case words without the punctuation around them.

    Letters written apart ("i d i o t") also count as the word they spell.
    """
    words = [w.strip(EDGES) for w in text.lower().split()]
    spelt, run = [], []
    for word in [*words, ""]:
        if len(word) == 1:
            run.append(word)
        else:
            if len(run) > ORDER:
                spelt.append("".join(run))
            run = []
    return [w for w in words if len(w) > ORDER] + spelt


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of at most ``FRAME`` letters, padded with zeros."""
    return np.array(words, f"U{FRAME}").view("<u4").reshape(len(words), FRAME)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Weighted count of the ``ORDER``-letter subsequences that words share.

    ``a`` and ``b`` hold padded code points and broadcast against each other. A
    subsequence counts ``DECAY`` to the power of the letters it spans in both
    words, so letters put in between weaken a match but do not break it.
    """
    shape = np.broadcast_shapes(a.shape[:-1], b.shape[:-1])
    match = [[((a[..., i] == b[..., j]) & (a[..., i] != 0)).astype("f4") for j in range(FRAME)] for i in range(FRAME)]
    ends = match
    for level in range(ORDER):
        if level == ORDER - 1:
            return sum(sum(row) for row in ends) * np.float32(DECAY ** 2)
        # Sum of what ends before (i, j), each letter in between costing one decay.
        above = [np.zeros(shape, "f4")] * FRAME
        following = []
        for i in range(FRAME):
            row, carry = [], np.zeros(shape, "f4")
            for j in range(FRAME):
                row.append(match[i][j] * above[j - 1] * np.float32(DECAY ** 2) if i and j else np.zeros(shape, "f4"))
            for j in range(FRAME):
                carry = np.float32(DECAY) * carry + ends[i][j]
                above = above[:j] + [np.float32(DECAY) * above[j] + carry] + above[j + 1:]
            following.append(row)
        ends = following
    return ends


def frames(word: str) -> list[str]:
    return [word[i:i + FRAME] for i in range(0, max(len(word) - FRAME + STEP, 1), STEP)]


@dataclass
class ToxicityModel:
    """A linear SVM over kernel similarities to landmark strings.

    A word's decision value is a weighted sum of kernels with the landmarks. It
    is read from ``table``, which holds the summed weight of each subsequence;
    letters that no landmark has share code 0, which weighs nothing.
    """

    letters: np.ndarray  # sorted code points of the landmarks
    table: np.ndarray    # weight by the codes of three letters
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def from_landmarks(cls, landmarks: np.ndarray, weights: np.ndarray, bias: float) -> ToxicityModel:
        letters = np.unique(np.append(landmarks, 0))
        model = cls(letters, np.zeros((len(letters) + 1,) * ORDER), bias)
        for codes, weight in zip(landmarks, weights):
            np.add.at(model.table, tuple(model._letter_codes(codes[None])[:, TRIPLES[:, i]] for i in range(ORDER)),
                      weight * SPANS)
        model.table[0] = model.table[:, 0] = model.table[:, :, 0] = 0
        return model

    def _letter_codes(self, codes: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.letters, codes).clip(max=len(self.letters) - 1)
        return np.where((self.letters[place] == codes) & (codes != 0), place + 1, 0)

    def margins(self, words: list[str]) -> np.ndarray:
        """Decision value of each word: that of its most toxic frame."""
        if not words:
            return np.empty(0)
        cut = [frames(w) for w in words]
        flat, values = [f for own in cut for f in own], []
        for start in range(0, len(flat), 4096):
            codes = _codes(flat[start:start + 4096])
            known = self._letter_codes(codes)
            found = self.table[tuple(known[:, TRIPLES[:, i]] for i in range(ORDER))] @ SPANS
            values.append(found / np.sqrt(np.maximum(subsequence_kernel(codes, codes), 1e-9)))
        return np.maximum.reduceat(np.concatenate(values), np.cumsum([0] + [len(c) for c in cut[:-1]])) + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def fit_svm(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, rounds: int = 30) -> np.ndarray:
    """Weights of an L2 support vector machine (the last one is the bias), by Newton steps.

    Both classes count the same in total.
    """
    x, y = np.column_stack([features, np.ones(len(features))]), np.where(labels, 1.0, -1.0)
    share = np.where(labels, 0.5 / max(labels.sum(), 1), 0.5 / max((~labels).sum(), 1))
    ridge, weights = penalty * np.eye(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ weights) < 1
        part = x[inside] * share[inside, None]
        after = np.linalg.solve(part.T @ x[inside] + ridge, part.T @ y[inside])
        if np.allclose(after, weights, atol=1e-9):
            break
        weights = after
    return weights


def fit_scale(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by logistic regression."""
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (labels - p) - 1e-2 * beta)
        beta = beta + np.clip(step, -5, 5)
    return float(beta[0]), float(beta[1])


def _word_evidence(sample: DataFrame) -> DataFrame:
    """In how many different contexts (words before it) each word stands, by label.

    Contexts, unlike occurrences, do not multiply with copies of a document.
    """

    def run(batches):
        for labels, texts in text_slices(batches, SLICE_BYTES):
            seen = set()
            for label, text in zip(labels, texts):
                words = words_of(text)
                seen.update(zip(words, ["", *words], [label] * len(words)))
            columns = list(zip(*seen)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.bool_()))],
                                             ["word", "before", "toxic"])

    contexts = sample.select("toxic", "text").mapInArrow(run, "word string, before string, toxic boolean").distinct()
    return contexts.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))


def _string_evidence(words: DataFrame) -> DataFrame:
    """The same counts for every string of four to seven letters inside the words."""

    def run(batches):
        for batch in batches:
            counts = {}
            for word, toxic, clean in zip(*(c.to_pylist() for c in batch.columns)):
                for string in {word[i:i + n] for n in range(4, 8) for i in range(len(word) - n + 1)}:
                    before = counts.get(string, (0, 0))
                    counts[string] = (before[0] + toxic, before[1] + clean)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.string()), pa.array([c[0] for c in counts.values()], pa.int64()),
                 pa.array([c[1] for c in counts.values()], pa.int64())], ["string", "toxic", "clean"])

    return (words.select("word", "toxic", "clean").mapInArrow(run, "string string, toxic long, clean long")
            .groupBy("string").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _insult_strings(words: DataFrame) -> list[str]:
    """Strings that give toxic documents away, strongest first, none a variant of another."""
    strings = cut_lineage(_string_evidence(words))
    total = strings.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total.toxic or not total.clean:
        return []
    share = total.toxic / (total.toxic + total.clean)
    least = (np.log(total.n) + 4.6) / -np.log(share)  # so often in toxic texts alone is no chance among n strings
    found = (strings.filter((F.col("toxic") >= float(least)) & (F.col("toxic") >= 9 * F.col("clean")))
             .orderBy(F.desc("toxic"), F.desc(F.length("string")), "string").limit(5_000).collect())
    chosen, parts = [], set()
    for row in found:
        own = {row.string[i:i + 4] for i in range(len(row.string) - 3)}
        if not own & parts:
            chosen.append(row.string)
            parts |= own
    return chosen[:INSULTS]


def _text_margins(model: ToxicityModel) -> Callable[[list[str]], list[float]]:
    """Gives the decision value of each text's most toxic word, and remembers words."""
    known = {}

    def judge(texts: list[str]) -> list[float]:
        cut = [set(words_of(t)) for t in texts]
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list(set().union(*cut).difference(known))
        known.update(zip(new, model.margins(new).tolist()))
        return [max(map(known.__getitem__, words), default=NO_WORDS) for words in cut]

    return judge


def _document_margins(docs: DataFrame, model: ToxicityModel, key: str) -> DataFrame:
    """``key`` and ``margin``: the decision value of each text's most toxic word."""

    def run(batches):
        judge = _text_margins(model)
        for keys, texts in text_slices(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(keys, key_type), pa.array(judge(texts), pa.float64())], [key, "margin"])

    key_type = to_arrow_type(docs.schema[key].dataType)
    return docs.select(key, "text").mapInArrow(run, T.StructType([docs.schema[key], T.StructField("margin", T.DoubleType())]))


def _fit_words(landmarks: list[str], toxic: list[str], plain: list[str]) -> ToxicityModel:
    """Support vector machine over the words' Nyström features."""
    codes, marks = _codes([w[:FRAME] for w in toxic + plain]), _codes(landmarks)
    norms = np.sqrt(subsequence_kernel(marks, marks))
    similar = np.concatenate([subsequence_kernel(codes[i:i + 128, None], marks[None]) for i in range(0, len(codes), 128)])
    similar = similar / (np.sqrt(subsequence_kernel(codes, codes))[:, None] * norms)
    among = subsequence_kernel(marks[:, None], marks[None]) / np.outer(norms, norms)
    values, vectors = np.linalg.eigh(among.astype(float))
    to_features = vectors / np.sqrt(np.maximum(values, 1e-4))
    weights = fit_svm(similar @ to_features, np.arange(len(codes)) < len(toxic))
    return ToxicityModel.from_landmarks(marks, to_features @ weights[:-1] / norms, float(weights[-1]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from documents (``doc_id``, ``text``) with labels (``doc_id``, ``toxic`` 0 or 1).

    At most about ``max_documents`` labelled documents are read, chosen by a hash
    of their ids. Strings that stand out in toxic documents, and plain words, are
    the landmarks; words around them are the examples of the support vector
    machine. Null labels are left out. Without both kinds of label, every text
    scores the share of toxic labels (0 without any).
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    part = int(1e6 * min(1.0, max_documents / max(labels.count(), 1)))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"))
    words = cut_lineage(_word_evidence(sample))
    insults = _insult_strings(words)
    if not insults:
        share = sample.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
        return ToxicityModel(np.zeros(1, "u4"), np.zeros((2,) * ORDER), 0.0, 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    telling = F.lit(False)
    for string in insults:
        telling |= F.contains("word", F.lit(string))
    toxic = [r.word for r in words.filter(telling & (F.col("toxic") > 9 * F.col("clean")))
             .orderBy(F.desc("toxic"), "word").limit(1_500).collect()]
    harmless = words.filter("clean > 0 AND toxic < clean").select("word", F.col("word").alias("text"))
    plain = [r.word for r in harmless.orderBy(F.xxhash64("word")).limit(6_000).collect()]
    whole = [next((w for w in toxic if string in w), string) for string in insults]
    landmarks = list(dict.fromkeys(w[:FRAME] for w in insults + whole + plain[:PLAIN]))
    model = _fit_words(landmarks, toxic, plain)
    # Harmless words that look most like insults teach the second fit the difference.
    close = _document_margins(harmless, model, "word").orderBy(F.desc("margin"), "word").limit(3_000).collect()
    model = _fit_words(landmarks, toxic, plain + [r.word for r in close])
    judged = _document_margins(sample, model, "toxic").toPandas()
    model.slope, model.offset = fit_scale(judged.margin.to_numpy(), judged.toxic.to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text; null and empty ones count as harmless.

    Rows are scored one by one, repeated ones and those without an id too.
    """
    probability = 1 / (1 + F.exp(-(F.col("margin") * model.slope + model.offset)))
    return _document_margins(docs, model, "doc_id").select("doc_id", probability.alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns.

    Each row is judged by its own text, whatever its id.
    """
    model, place = train_toxicity_model(docs, labels), docs.columns.index("text")

    def run(batches):
        judge = _text_margins(model)
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), batch.column(place)], ["row", "text"])
            margins = np.array([m for _, part in text_slices([texts], SLICE_BYTES) for m in judge(part)], float)
            yield batch.filter(pa.array(model.probability(margins) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of one fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity_model(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
