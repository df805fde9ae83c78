"""Document rates that bring a corpus to target shares of its domains."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.tables import labelled_sample, settled, whole_text
from walletlake.llm.text_models import hashed, logistic, packed

log = logging.getLogger(__name__)

BUCKETS = 1 << 14
SAMPLE_ROWS = 10_000  # labelled documents that the classifier is fitted on


def word_features(docs: DataFrame, text_column: str) -> DataFrame:
    """Rows packed beside the hashed word shares of their whole text; ``text`` holds the words."""
    return hashed(packed(docs, F.split(whole_text(text_column), r"\s+")), "text", BUCKETS, present_only=False)


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], id_column: str = "doc_id", text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> LogisticRegressionModel | None:
    """A classifier of the domains, in the given order, from a table of id and ``domain``.

    At most ``sample_rows`` labelled documents are used, with their whole
    texts. Labels outside the domains are left out. None without labels.
    """
    known = labelled.where(F.col("domain").isin(domains)).select(id_column, "domain")
    sample = labelled_sample(docs.select(id_column, text_column), known, sample_rows, id_column)
    place = F.array_position(F.array(*map(F.lit, domains)), F.col("row.domain")) - 1
    frame = word_features(sample, text_column).select("features", place.cast("double").alias("label")).persist()
    model = None if frame.isEmpty() else logistic(frame, "label", penalty=1e-4)
    frame.unpersist()
    return model


def domain_posteriors(docs: DataFrame, model: LogisticRegressionModel | None, domains: list[str], text_column: str = "text") -> DataFrame:
    """Packed ``row``, its number of white-space ``tokens`` and the ``posterior`` chance of each domain.

    Without a model, and for domains without labels, the chances are equal or 0.
    """
    frame = word_features(docs, text_column)
    tokens = F.size(F.filter("text", lambda word: word != "")).cast("double").alias("tokens")
    if model is None:
        return frame.select("row", tokens, F.array(*[F.lit(1.0 / len(domains))] * len(domains)).alias("posterior"))
    missing = len(domains) - model.numClasses
    chances = F.concat(vector_to_array("likely"), F.array(*[F.lit(0.0)] * missing).cast("array<double>"))
    return model.transform(frame).select("row", tokens, chances.alias("posterior"))


def rate(steps: list[list[float]], least: float) -> Column:
    """A document's rate after the given gradient steps, each projected to ``least`` or more."""
    if not steps:
        return F.lit(max(1.0, least))
    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])

    def move(value: Column, step: Column) -> Column:
        slope = F.aggregate(F.zip_with("posterior", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)
        return F.greatest(F.lit(float(least)), value - slope)

    return F.aggregate(taken, F.lit(max(1.0, float(least))), move)


def fit_rates(members: DataFrame, weights: list[float], least: float = 0.0, tolerance: float = 1e-3, most_steps: int = 40) -> list[list[float]]:
    """Gradient steps after which the expected domain token totals match the target weights.

    Minimises the squared gap between the expected tokens per domain and the
    targets over one rate per document, each at least ``least``. The
    gap is whitened by the domains' own token matrix, which makes a unit step
    safe, and each step is one distributed sum over all documents: the driver
    sees a number per domain. The target total is the smallest at which no
    domain has to shrink. Stops when every domain is within ``tolerance`` of
    its target, when steps no longer help, or after ``most_steps``. A target
    that is missed by then is logged as a warning.
    """
    size = range(len(weights))
    moments = members.agg(*[F.sum(F.col("tokens") * F.col("posterior")[a] * F.col("posterior")[b]) for a in size for b in size], *[F.sum(F.col("tokens") * F.col("posterior")[a]) for a in size]).first()
    if moments[0] is None:
        return []
    gram = np.array(moments[: len(weights) ** 2], dtype=float).reshape(len(weights), -1)
    totals = np.array(moments[len(weights) ** 2 :], dtype=float)
    shares = np.array(weights, dtype=float) / sum(weights)
    wanted = shares * max((have / share for have, share in zip(totals, shares, strict=True) if share > 0), default=0.0)
    whiten, steps, last = np.linalg.pinv(gram, rcond=1e-9), [], np.inf
    for _ in range(most_steps):
        sums = members.select("tokens", "posterior", rate(steps, least).alias("rate")).agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[a]) for a in size]).first()
        gap = np.array(sums, dtype=float) - wanted
        worst = np.abs(gap / np.maximum(wanted, 1.0)).max()
        if worst < tolerance:
            return steps
        if worst > last * 0.999:
            break
        last = worst
        steps.append((whiten @ gap).tolist())
    log.warning("domain targets missed by up to %.1f %% after %d steps", 100 * min(worst, last), len(steps))
    return steps


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text_column: str = "text", least: float = 0.0) -> DataFrame:
    """Packed ``row``, ``tokens``, ``posterior`` and ``rate`` of every document, without its text.

    ``targets`` maps each domain to its wanted share of the tokens. Rates are
    how often a document should be read; a rate of 1.4 means once, and again
    for two in five such documents.
    """
    domains = list(targets)
    model = fit_domains(docs, labelled, domains, text_column=text_column)
    members = domain_posteriors(docs, model, domains, text_column).withColumn("row", F.col("row").dropFields(text_column))
    members = settled(members)
    return members.withColumn("rate", rate(fit_rates(members, list(targets.values()), least), least))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text_column: str = "text", least: float = 1.0, seed: int = 5) -> DataFrame:
    """The rows repeated by their rates, with unchanged columns.

    The fraction of a rate is settled by a hash of the row and the seed. With
    ``least`` at 1, every document stays and only domains short of their
    target are repeated. NULL and empty texts have no tokens and keep a rate.
    """
    domains = list(targets)
    model = fit_domains(docs, labelled, domains, text_column=text_column)
    members = domain_posteriors(docs, model, domains, text_column)
    steps = fit_rates(settled(members.select("tokens", "posterior")), list(targets.values()), least)
    chance = F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(rate(steps, least) + chance).cast("int")
    return members.select("row", F.explode(F.array_repeat(F.lit(1), times))).select("row.*")
