"""Resample a corpus to target domain weights using predicted domains. Uses DataFrame functions only.

A naive Bayes classifier, fitted on a labelled table, gives each document a posterior over the domains. A document
of t tokens sampled at rate r then adds t * r * posterior[d] expected tokens to domain d. Projected gradient
descent fits one nonnegative rate per document so that these totals match the targets in the least-squares sense.
Tokens are whitespace-delimited.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    pmod,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from casemill.llm.frames import DOCUMENT_KEY, document_key, store, join_document_results

WORD_BUCKETS = 1 << 16

_SMOOTHING = 0.1
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes domain classifier.

    ``word_weights`` has at most ``WORD_BUCKETS`` rows, each with a ``bucket`` and its per-domain ``log_likelihoods``.
    """

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    word_weights: DataFrame


def fit_domains(labelled_df: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit the classifier on the ``text`` of all rows whose ``domain`` is in ``domains``.

    Domains without training examples cannot be predicted and are dropped. If no domain has examples, all are kept
    and every document gets a uniform posterior.
    """
    examples = labelled_df.select("text", "domain").filter(
        col("domain").isin(list(domains))
    )
    doc_counts = dict(examples.groupBy("domain").count().collect()) or dict.fromkeys(
        domains, 1
    )
    known_domains = tuple(domain for domain in domains if domain in doc_counts)

    words = examples.select("domain", explode(_split_words()).alias("word")).filter(
        "word != ''"
    )
    counts = array(
        *(count_if(col("domain") == domain) for domain in known_domains)
    ).alias("counts")
    bucket_counts = store(words.groupBy(_word_bucket().alias("bucket")).agg(counts))
    smoothed = [
        col("counts")[index] + _SMOOTHING for index in range(len(known_domains))
    ]
    totals = bucket_counts.agg(*map(F.sum, smoothed)).first()
    log_likelihoods = array(
        *(
            log(count / (total or 1))
            for count, total in zip(smoothed, totals, strict=True)
        )
    )
    log_priors = tuple(
        math.log(doc_counts[domain] / sum(doc_counts.values()))
        for domain in known_domains
    )
    return DomainModel(
        known_domains,
        log_priors,
        bucket_counts.select("bucket", log_likelihoods.alias("log_likelihoods")),
    )


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return the row count (``n_rows``), ``n_tokens`` and ``posteriors`` (in model order) for each document key.

    Words in a text are far from independent, so the summed log-likelihood is divided by the square root of the token
    count. Texts without words get the priors. Words are aggregated map-side and never shuffled.
    """
    tokenized = docs.select(*document_key(), _split_words().alias("words"))
    # With a plain explode, Spark would infer a filter on the array and split each text again to evaluate it.
    words = tokenized.select(
        *DOCUMENT_KEY, posexplode_outer("words").alias("place", "word")
    )
    weighted = words.withColumn("bucket", _word_bucket()).join(
        broadcast(model.word_weights), "bucket", "left"
    )
    log_likelihoods = (
        coalesce(F.sum(col("log_likelihoods")[index]), lit(0))
        for index in range(len(model.domains))
    )
    doc_totals = weighted.groupBy(*DOCUMENT_KEY).agg(
        count_if(col("place") == 0).alias("n_rows"),
        F.count("bucket").alias("all_tokens"),
        array(*log_likelihoods).alias("evidence"),
    )

    with_token_counts = doc_totals.withColumn("n_tokens", expr("all_tokens div n_rows"))
    temperature = col("n_rows") * sqrt(greatest("n_tokens", lit(1)))
    logits = zip_with(
        "evidence",
        lit(list(model.log_priors)),
        lambda log_lik, log_prior: log_lik / temperature + log_prior,
    )
    exp_logits = transform("logits", lambda logit: exp(logit - array_max("logits")))
    posteriors = transform("odds", lambda x: x / _array_sum(col("odds"))).alias(
        "posteriors"
    )
    scored = with_token_counts.withColumn("logits", logits).withColumn(
        "odds", exp_logits
    )
    return scored.select(*DOCUMENT_KEY, "n_rows", "n_tokens", posteriors)


def fit_sampling_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    budget_share: float = 1.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Add a sampling ``rate`` to the materialized output of ``domain_posteriors``.

    The token budget, ``budget_share`` times the corpus size, is split into targets by ``weights``. Each domain's
    squared error is normalized by its token count, which makes 1 a safe step size. Steps are accelerated (Beck and
    Teboulle 2009) and each runs one aggregation that returns a value per domain. Fitting stops when the totals are
    within ``tolerance`` times the budget of their targets, or stall because no nonnegative rates can reach them.
    """
    state = posteriors_df.withColumn(
        "rates", array(lit(float(budget_share)), lit(float(budget_share)))
    )
    available_tokens = _domain_totals(posteriors_df, lit(1.0), len(weights))
    budget = budget_share * sum(available_tokens)
    targets = [budget * weight / sum(weights) if weight else 0.0 for weight in weights]
    totals = prev_totals = [budget_share * tokens for tokens in available_tokens]

    steps: list[Column] = []
    for iteration in range(max_steps):
        stalled = (
            iteration > 0 and math.dist(totals, prev_totals) <= tolerance * budget / 100
        )
        if stalled or math.dist(totals, targets) <= tolerance * budget:
            break
        if len(steps) == _CHECKPOINT_INTERVAL:
            state = store(state.withColumn("rates", _apply_gradient_steps(steps)))
            steps = []
        momentum = iteration / (iteration + 3)
        residuals = [
            (target - current - momentum * (current - previous)) / max(tokens, 1.0)
            for target, current, previous, tokens in zip(
                targets, totals, prev_totals, available_tokens, strict=True
            )
        ]
        steps.append(
            struct(lit(momentum).alias("momentum"), lit(residuals).alias("pulls"))
        )
        prev_totals, totals = totals, _domain_totals(
            state, _apply_gradient_steps(steps)[0], len(weights)
        )
    return state.withColumn("rate", _apply_gradient_steps(steps)[0]).drop("rates")


def build_mixing_plan(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    budget_share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens``, ``posteriors`` by domain name, ``rate`` and ``copies`` per document key.

    ``copies`` is the rate stochastically rounded by a hash of the document, so its expectation is the rate. Weights
    are normalized over the model's domains. Rows with the same ``doc_id`` and text, including nulls, share one plan
    row and all count towards the totals. A null or blank text has no tokens. Other columns are ignored.
    """
    if budget_share < 0 or min(weights.values()) < 0:
        raise ValueError("Neither the budget nor a weight may be negative")
    posteriors_df = store(domain_posteriors(docs, model))
    rates_df = fit_sampling_rates(
        posteriors_df,
        [weights.get(domain, 0.0) for domain in model.domains],
        budget_share,
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY), 11) / 2**53
    posteriors_by_domain = map_from_arrays(lit(list(model.domains)), "posteriors")
    return rates_df.withColumns(
        {
            "posteriors": posteriors_by_domain,
            "copies": floor(col("rate") + uniform_draw),
        }
    )


def sample_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to the plan's ``copies``, preserving all columns."""
    sampled = join_document_results(
        docs, plan.filter("copies > 0").select(*DOCUMENT_KEY, "copies"), "inner"
    )
    return sampled.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc.*"
    )


def _apply_gradient_steps(steps: list[Column]) -> Column:
    """Return a row's last two rates after ``steps``. Each applies momentum, descends and projects onto r >= 0."""

    def apply_step(rates: Column, step: Column) -> Column:
        lookahead = rates[0] + step["momentum"] * (rates[0] - rates[1])
        descent = _array_sum(
            zip_with(
                "posteriors",
                step["pulls"],
                lambda posterior, residual: posterior * residual,
            )
        )
        return array(greatest(lookahead + descent, lit(0.0)), rates[0])

    return aggregate(array(*steps), "rates", apply_step) if steps else col("rates")


def _domain_totals(
    posteriors_df: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    expected_tokens = posteriors_df.select(
        "posteriors", (rate * col("n_rows") * col("n_tokens")).alias("tokens")
    )
    totals = expected_tokens.agg(
        *(
            F.sum(col("tokens") * col("posteriors")[index])
            for index in range(num_domains)
        )
    ).first()
    return [total or 0.0 for total in totals]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _split_words() -> Column:
    return split(coalesce("text", lit("")), r"\s+")


def _word_bucket() -> Column:
    return when(col("word") != "", pmod(F.hash(lower("word")), WORD_BUCKETS))
