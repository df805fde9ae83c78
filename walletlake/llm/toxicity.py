"""Toxicity categories predicted by a chain of linear classifiers."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.tables import labelled_sample, settled, whole_text
from walletlake.llm.text_models import logistic

SAMPLE_ROWS = 20_000  # labelled documents that the models are fitted on
FOLDS = 3
WORD = re.compile(r"[^\W_]+")
BEGINNINGS = range(3, 9)  # letters of the word beginnings that count as signs, so that new forms of a word are known
LEAST_TEXTS = 5  # different labelled texts that a sign must occur in; fewer cannot tell a category from chance
FALSE_SIGNS = 0.05  # share of a category's signs that may be there by chance
MOST_SIGNS = 5_000  # signs of one category, the strongest first
REMEMBERED = 500_000  # words whose signs a task remembers


def signs_of(word: str) -> list[str]:
    """A word and its beginnings."""
    return [word, *(f"{word[:size]}*" for size in BEGINNINGS if size < len(word))]


def words_of(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


class Signs:
    """Finds which of some signs a text has, each once."""

    def __init__(self, wanted: set[str]):
        self.wanted, self.known = wanted, {}

    def within(self, text: str) -> set[str]:
        found: set[str] = set()
        for word in words_of(text):
            signs = self.known.get(word)
            if signs is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                signs = self.known[word] = tuple(sign for sign in signs_of(word) if sign in self.wanted)
            found.update(signs)
        return found


@dataclass
class LinearModel:
    """Weights of the signs and of the earlier categories' probabilities."""

    signs: dict[str, float]
    earlier: list[float]
    intercept: float

    def chance(self, held: set[str], earlier: list[float]) -> float:
        total = self.intercept + sum(self.signs.get(sign, 0.0) for sign in held) + sum(w * p for w, p in zip(self.earlier, earlier, strict=True))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))


def chain_chances(models: list[LinearModel | None], held: set[str]) -> list[float | None]:
    """The probability of every category; each model sees those before it."""
    chances, known = [], []
    for model in models:
        chances.append(model and model.chance(held, known))
        known += [chances[-1]] if model else []
    return chances


@dataclass
class ToxicityChain:
    """One fitted model per category, in chain order; a category without labels has none."""

    categories: list[str]
    models: list[LinearModel | None]

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """The rows with a double column ``<category>_probability`` per category.

        Every row keeps its columns; input columns with these names are
        replaced. NULL and empty texts are scored as texts without words.
        The probability is NULL where the category had no labelled rows.
        """
        models = self.models

        @F.pandas_udf("array<double>")
        def chances(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            signs = Signs({sign for model in models if model for sign in model.signs})
            for texts in batches:
                yield pd.Series([chain_chances(models, signs.within(text)) for text in texts], dtype="object")

        scored = chances(whole_text(text_column))
        return docs.withColumns({f"{category}_probability": F.get(scored, F.lit(place)) for place, category in enumerate(self.categories)})


def telling_signs(sample: DataFrame, labels: list[str]) -> list[list[str]]:
    """For each label, the signs that depend on it by a chi-squared test."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[dict[float, Counter]] = [{0.0: Counter(), 1.0: Counter()} for _ in labels]
        for batch in batches:
            rows = batch.to_pydict()
            for text, *values in zip(rows["text"], *(rows[label] for label in labels), strict=True):
                signs = {sign for word in words_of(text) for sign in signs_of(word)}
                for place, value in enumerate(values):
                    if value is not None:
                        counts[place][value].update(signs)
        for place, by_value in enumerate(counts):
            for value, counter in by_value.items():
                yield pa.RecordBatch.from_pydict({"place": [place] * len(counter), "sign": list(counter), "n": list(counter.values()), "n_true": [n * int(value) for n in counter.values()]}, COUNTS)

    counted = sample.mapInArrow(count, "place int, sign string, n bigint, n_true bigint").groupBy("place", "sign").agg(F.sum("n").alias("n"), F.sum("n_true").alias("n_true"))
    counted = settled(counted.where(F.col("n") >= LEAST_TEXTS))
    totals = sample.agg(*[f(F.col(label)) for label in labels for f in (F.count, F.sum)]).first()
    chosen = []
    for place in range(len(labels)):
        own, texts, true = counted.where(F.col("place") == place), totals[2 * place], totals[2 * place + 1] or 0
        with_true, without_true = F.col("n_true"), true - F.col("n_true")
        with_false, without_false = F.col("n") - F.col("n_true"), texts - true - F.col("n") + F.col("n_true")
        spread = (F.col("n") * (texts - F.col("n"))).cast("double") * true * (texts - true)
        strength = F.when(spread > 0, texts * F.pow((with_true * without_false - with_false * without_true).cast("double"), 2) / spread).otherwise(0.0)
        best = own.select("sign", strength.alias("strength")).orderBy(F.desc("strength"), "sign").limit(MOST_SIGNS).collect()
        tested = own.count()
        # Of the strongest signs, as many as keep the expected share of false ones low.
        within = [rank for rank, row in enumerate(best, 1) if math.erfc(math.sqrt(row["strength"] / 2)) <= FALSE_SIGNS * rank / tested]
        chosen.append([row["sign"] for row in best[: max(within, default=1)]])
    return chosen


COUNTS = pa.schema({"place": pa.int32(), "sign": pa.string(), "n": pa.int64(), "n_true": pa.int64()})


def held_signs(text: Column, wanted: set[str]) -> Column:
    @F.pandas_udf("array<string>")
    def held(texts: pd.Series) -> pd.Series:
        signs = Signs(wanted)
        return pd.Series([sorted(signs.within(text)) for text in texts], dtype="object")

    return held(text)


def fit_linear(known: DataFrame, signs: list[str], label: str, earlier: list[str]) -> LinearModel:
    """A ridge logistic model of the signs in ``held`` and the earlier probabilities."""
    vectors = CountVectorizerModel.from_vocabulary(signs, "held", "signs").setBinary(True).transform(known) if signs else known
    inputs = VectorAssembler(inputCols=[*(["signs"] if signs else []), *earlier], outputCol="inputs").transform(vectors)
    model = logistic(inputs, label, "inputs")
    weights = model.coefficients.toArray().tolist()
    return LinearModel(dict(zip(signs, weights, strict=False)), weights[len(signs) :], model.intercept)


def unseen_chance(models: list[LinearModel], earlier: list[str]) -> Column:
    """Each row's probability by the model of its fold."""

    @F.pandas_udf("double")
    def chance(folds: pd.Series, held: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([models[fold].chance(set(signs), list(values)) for fold, signs, values in zip(folds, held, known, strict=True)], dtype="float64")

    return chance("fold", "held", F.array(*[F.col(name) for name in earlier]).cast("array<double>"))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS, folds: int = FOLDS) -> ToxicityChain:
    """Fits one linear model per category, each seeing the earlier categories' probabilities.

    ``labels`` has the id and one 0/1 column per category. At most
    ``sample_rows`` labelled documents are used, with their whole texts. Copies
    of a text count once, with the label that most of them have. Signs are
    words and the first letters of words. An earlier category enters the
    training rows of the later ones as an out-of-fold prediction: made by a
    model that has not seen the row. Rows with a NULL label are left out of
    that category's model.
    """
    names = [f"y{place}" for place in range(len(categories))]
    wanted = labels.select(F.col(id_column), *[F.col(c).cast("double").alias(n) for c, n in zip(categories, names, strict=True)])
    sample = labelled_sample(docs.select(F.col(id_column), F.col(text_column)), wanted, sample_rows, id_column)
    majority = [F.round(F.avg(name)).alias(name) for name in names]
    fold = F.pmod(F.xxhash64(F.min(id_column), F.lit("fold")), F.lit(folds)).cast("int").alias("fold")
    sample = settled(sample.groupBy(whole_text(text_column).alias("text")).agg(fold, *majority))
    if sample.isEmpty():
        return ToxicityChain(categories, [None] * len(categories))
    chosen = telling_signs(sample, names)
    frame = settled(sample.select(*names, "fold", held_signs(F.col("text"), {sign for signs in chosen for sign in signs}).alias("held")))
    earlier, models = [], []
    for label, signs in zip(names, chosen, strict=True):
        known = frame.where(F.col(label).isNotNull()).persist()
        if known.isEmpty() or not (signs or earlier):
            models.append(None)
            continue
        models.append(fit_linear(known, signs, label, earlier))
        if label != names[-1]:
            parts = [known.where(F.col("fold") != part) for part in range(folds)]
            unseen = [models[-1] if part.isEmpty() else fit_linear(part, signs, label, earlier) for part in parts]
            frame = frame.withColumn(f"p{label}", unseen_chance(unseen, earlier))
            earlier.append(f"p{label}")
        known.unpersist()
    return ToxicityChain(categories, models)
