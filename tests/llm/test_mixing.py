import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from casemill.llm import queries
from casemill.llm.labels import is_held_out
from casemill.llm.mixing import (
    domain_posteriors,
    sample_mixture,
    fit_domains,
    fit_sampling_rates,
    build_mixing_plan,
)
from tests.llm.support import make_documents_df, make_edge_case_texts, generate_text
from tests.support import make_df, rows


def fitted(spark, token_counts, posteriors, weights, **options):
    columns = {
        "n_rows": np.ones(len(token_counts), int),
        "n_tokens": token_counts,
        "posteriors": posteriors.tolist(),
    }
    rate_rows = fit_sampling_rates(
        spark.createDataFrame(pa.table(columns)).coalesce(2), weights, **options
    ).collect()
    domain_tokens = sum(
        row.rate * row.n_tokens * np.array(row.posteriors) for row in rate_rows
    )
    return np.array([row.rate for row in rate_rows]), domain_tokens / token_counts.sum()


def test_soft_assignments_meet_target_shares_with_nonnegative_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 300)
    posteriors = rng.dirichlet([1.2, 0.6, 0.3], 300)
    rates, shares = fitted(
        spark, token_counts, posteriors, [1, 1, 2], budget_share=0.5, tolerance=1e-3
    )
    assert shares == pytest.approx([0.125, 0.125, 0.25], abs=1e-3)
    assert rates.min() == 0


def test_infeasible_targets_yield_least_squares_rates(spark):
    posteriors = np.array([[0.9, 0.1], [0.3, 0.7]])
    rates, _ = fitted(spark, np.array([100, 100]), posteriors, [0, 1], tolerance=1e-2)
    domain_tokens = 100 * posteriors.sum(axis=0)
    assert rates == pytest.approx(
        [
            0,
            (70 * 200 / domain_tokens[1])
            / (30**2 / domain_tokens[0] + 70**2 / domain_tokens[1]),
        ],
        abs=0.01,
    )


def test_mixing_handles_edge_cases_and_preserves_columns(spark):
    examples = [
        (generate_text(1, 500, "abc"), "early"),
        (generate_text(2, 500, "xyz"), "late"),
        (None, "late"),
        ("ab", None),
    ]
    weights = {"early": 1, "late": 3, "absent": 5}
    model = fit_domains(
        make_df(spark, "text string, domain string", examples), list(weights)
    )
    assert model.domains == ("early", "late")
    docs_df = make_documents_df(
        spark,
        [
            (1, generate_text(3, 9000, "abc")),
            (2, generate_text(4, 9000, "xyz")),
            *make_edge_case_texts(),
        ],
    )
    plan_df = build_mixing_plan(docs_df, model, weights, budget_share=2)
    assert rows(plan_df.where("doc_id IN (900, 902, 903)"), "n_rows", "n_tokens") == [
        (1, 0),
        (1, 0),
        (2, 60),
    ]
    sampled_df = sample_mixture(docs_df, plan_df)
    assert sampled_df.columns == docs_df.columns
    assert (
        sampled_df.where("copies = 'mine'").count()
        == plan_df.agg(F.sum(col("copies") * col("n_rows"))).first()[0]
    )
    for df in (domain_posteriors(docs_df, model), sampled_df):
        assert not re.search(
            "Python|InArrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )


def test_sampled_corpus_matches_language_weights(spark, large_dir):
    plan_df = queries.language_mix(spark, large_dir).join(
        queries.read_documents(spark, large_dir).drop("text"), "doc_id"
    )
    is_correct = (col("posteriors")[col("lang")] > 0.5).cast("int")
    assert plan_df.where(is_held_out()).agg(avg(is_correct)).first()[0] > 0.97
    sampled_tokens = dict(
        plan_df.groupBy("lang").agg(F.sum(col("copies") * col("n_tokens"))).collect()
    )
    shares = {
        language: tokens / sum(sampled_tokens.values())
        for language, tokens in sampled_tokens.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.02)
