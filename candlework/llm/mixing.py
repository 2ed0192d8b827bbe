"""Resample a corpus to match target domain weights, given soft domain memberships.

A document with n tokens, posterior p and sampling rate r contributes an expected r * n * p[d] tokens to domain d.
Per-document rates are fitted by least squares so that the domain totals match the targets. The solver is
accelerated projected gradient descent (Beck and Teboulle, 2009): each step applies a gradient update to every rate
and clips it to the allowed range. Rates stay on the executors; each step collects one sum per domain to the driver.
Everything runs in the JVM.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.corpus import broadcast_if_small, deduplicate_by_id
from candlework.llm.domains import DomainMemberships
from candlework.scratch import ScratchTable

MAX_RATE = 4.0
TOLERANCE = 1e-4
MAX_STEPS = 500
_CHECKPOINT_INTERVAL = 8


class MixingConvergenceError(RuntimeError):
    """Raised when the sampling rates do not converge within the maximum number of steps."""


def fit_rates(
    memberships: DomainMemberships,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return each document's ``n_tokens``, ``posterior`` map, ``rate`` (0 to ``max_rate``) and sampled ``copies``.

    A domain's target is its normalized weight times ``total_tokens``, which defaults to the corpus size, capped
    by what the scarcest domain can supply at ``max_rate``. Domains missing from ``weights`` have a target of
    zero, and the weight of a domain with no tokens is redistributed to the others. If no weighted domain has
    tokens, all documents get the same rate. Infeasible targets are approximated as closely as possible.

    ``copies`` is the rate after stochastic rounding: its integer part, plus one with probability equal to its
    fractional part, determined by a hash of the id and ``seed``. Documents with equal posteriors get equal rates,
    and documents with no tokens do not affect the fit. Empty input returns an empty result.
    Raises :class:`MixingConvergenceError` if the rates do not converge within ``max_steps``.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "The greatest rate must be above zero, and no weight may be below zero."
        )
    domains = memberships.domains
    df = memberships.rows
    corpus_tokens, *domain_tokens = _sum_over_tokens(
        df, F.lit(1.0), *(F.col("posterior")[i] for i in range(len(domains)))
    )
    active_weights = [
        weights.get(name, 0.0) if tokens > 0 else 0.0
        for name, tokens in zip(domains, domain_tokens, strict=True)
    ]
    if any(active_weights):
        shares = [weight / sum(active_weights) for weight in active_weights]
        max_budget = min(
            max_rate * tokens / share
            for tokens, share in zip(domain_tokens, shares, strict=True)
            if share
        )
        budget = (
            min(corpus_tokens, max_budget) if total_tokens is None else total_tokens
        )
        df = _optimize_rates(
            df,
            domain_tokens,
            [budget * share for share in shares],
            max_rate,
            tolerance,
            max_steps,
        )
    else:
        df = df.withColumn("rate", F.lit(min(1.0, float(max_rate))))
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2.0**53
    return df.select(
        "doc_id",
        "n_tokens",
        F.map_from_arrays(F.lit(domains).cast("array<string>"), "posterior").alias(
            "posterior"
        ),
        "rate",
        (F.floor("rate") + (uniform_draw < F.col("rate") % 1).cast("long")).alias(
            "copies"
        ),
    )


def resample(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each document according to its ``copies`` in ``rates``, preserving all columns."""
    df = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("document"))
    joined = df.join(broadcast_if_small(rates.select("doc_id", "copies")), "doc_id")
    explode_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return joined.select("document", explode_copies).select("document.*")


def _optimize_rates(
    df: DataFrame,
    domain_tokens: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Add the ``rate`` column that minimises the sum over domains of ``(total - target) ** 2 / domain_tokens``.

    With errors scaled by domain token count and rates weighted by document token count, the gradient's Lipschitz
    constant is one, so a step size of one is safe on any corpus.
    """
    corpus_tokens = sum(domain_tokens)
    uniform_rate = min(sum(targets) / corpus_tokens, float(max_rate))
    df = df.withColumns({"rate": F.lit(uniform_rate), "last_rate": F.lit(uniform_rate)})
    totals = prev_totals = [uniform_rate * tokens for tokens in domain_tokens]
    checkpoint = None
    for step in range(max_steps):
        momentum = step / (step + 3)
        scaled_residuals = [
            (
                (target - total - momentum * (total - prev_total)) / tokens
                if tokens
                else 0.0
            )
            for target, total, prev_total, tokens in zip(
                targets, totals, prev_totals, domain_tokens, strict=True
            )
        ]
        rate_delta = F.col("rate") - F.col("last_rate")
        updated_rate = (
            F.col("rate") + momentum * rate_delta + _dot_posterior(scaled_residuals)
        )
        clipped_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        df = df.withColumns({"rate": clipped_rate, "last_rate": F.col("rate")})
        domain_rates = (
            F.col("rate") * F.col("posterior")[i] for i in range(len(domain_tokens))
        )
        prev_totals, (squared_delta, *totals) = totals, _sum_over_tokens(
            df, rate_delta**2, *domain_rates
        )
        max_error = max(
            abs(total - target) for total, target in zip(totals, targets, strict=True)
        )
        if (
            max_error <= tolerance * sum(targets)
            or squared_delta <= (tolerance * uniform_rate) ** 2 * corpus_tokens
        ):
            return df
        if (step + 1) % _CHECKPOINT_INTERVAL == 0:
            prev_checkpoint = checkpoint
            checkpoint = ScratchTable(df)
            df = checkpoint.rows
            if prev_checkpoint:
                prev_checkpoint.discard()
    raise MixingConvergenceError(
        f"The rates still move after {max_steps} steps. Allow more steps or a wider tolerance."
    )


def _dot_posterior(values: Sequence[float]) -> Column:
    return sum(
        (F.col("posterior")[i] * value for i, value in enumerate(values)), F.lit(0.0)
    )


def _sum_over_tokens(df: DataFrame, *exprs: Column) -> list[float]:
    """Return the sum of each expression, weighted by ``n_tokens``."""
    return [
        total or 0.0
        for total in df.agg(
            *(F.sum(expr * F.col("n_tokens")) for expr in exprs)
        ).first()
    ]
