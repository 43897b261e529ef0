"""Score document quality with weak supervision, estimating each rule's accuracy without labelled data.

Each rule votes good, votes bad, or abstains. Expectation-maximisation estimates each rule's accuracy
on good and on bad documents (Dawid and Skene, 1979), and documents are filtered on their posterior
probability of being good. One negative vote from an unreliable rule therefore doesn't reject a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.text_signals import measure

# The model is fitted to document counts per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12
# Assume rules pass most good documents. This keeps the two classes identifiable even if a corpus contains only one.
MIN_ACCURACY_ON_GOOD = 0.9
# Pseudo-count used to smooth every estimate, which stabilises it on a small corpus.
PRIOR_DOCUMENTS = 10
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.3
MAX_ITERATIONS, TOLERANCE = 500, 1e-9

# Documents matching this condition are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling rule defined by two SQL predicates on a document's signals. It abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), -1)
            .when(F.expr(self.good), 1)
            .otherwise(0)
            .cast("byte")
        )


RULES = (
    Rule("length", good="n_words >= 50", bad="n_words < 10"),
    Rule(
        "word length",
        good="word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
    ),
    Rule("symbols", good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "plain words",
        good="n_plain_words > 0.9 * n_words",
        bad="n_plain_words < 0.7 * n_words",
    ),
    Rule(
        "capitals",
        good="n_upper_words < 0.1 * n_words",
        bad="n_upper_words > 0.4 * n_words",
    ),
    Rule(
        "emphasis",
        good="n_emphatic_words < 0.01 * n_words",
        bad="n_emphatic_words > 0.1 * n_words",
    ),
    Rule(
        "stop words",
        good="n_stop_words > 0.1 * n_words",
        bad="n_words >= 50 AND n_stop_words < 0.04 * n_words",
    ),
    Rule(
        "sentences",
        good="n_sentence_lines > 0.7 * n_lines",
        bad="n_sentence_lines < 0.3 * n_lines",
    ),
    Rule(
        "repeated lines",
        good="n_lines > 2 AND n_dup_lines < 0.1 * n_lines",
        bad="n_dup_lines > 0.4 * n_lines",
    ),
    Rule(
        "repeated passages",
        good="n_words >= 50 AND n_repeat_words < 0.1 * n_words",
        bad="n_repeat_words > 0.2 * n_words",
    ),
    Rule(
        "echoes",
        good="n_echo_words < 0.05 * n_words",
        bad="n_echo_words > 0.25 * n_words",
    ),
    Rule(
        "variety",
        good="n_distinct_words > pow(n_words, 0.85) AND n_top_word < 0.15 * n_words",
        bad="n_words >= 10 AND (n_distinct_words <= pow(n_words, 0.75) OR n_top_word > 0.3 * n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's log-odds weights for positive and negative votes."""
        tpr = self.accuracy_on_good
        tnr = self.accuracy_on_bad
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(tpr / (1 - tnr)),
            np.log((1 - tpr) / tnr),
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        prior, pos_weights, neg_weights = self.weights()
        log_odds = F.lit(prior)
        for rule, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            log_odds += (
                F.when(F.expr(rule.bad), neg_weight)
                .when(F.expr(rule.good), pos_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(signals_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all documents. Empty input returns the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"between 1 and {MAX_RULES} rules are needed, not {len(rules)}"
        )
    vote_cols = [rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules)]
    patterns = signals_df.groupBy(*vote_cols).count().toArrow()
    patterns = patterns.sort_by([(name, "ascending") for name in patterns.column_names])
    *votes, doc_counts = (column.to_numpy() for column in patterns.columns)
    pos_votes = np.column_stack(votes) > 0
    neg_votes = np.column_stack(votes) < 0

    # Initialise EM by labelling a document good only if it has no negative votes.
    p_good = 1.0 - neg_votes.any(axis=1)
    for _ in range(MAX_ITERATIONS):
        model = _estimate_model_parameters(
            rules, pos_votes, neg_votes, doc_counts * p_good, doc_counts * (1 - p_good)
        )
        prior, pos_weights, neg_weights = model.weights()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-(prior + pos_votes @ pos_weights + neg_votes @ neg_weights))
        )
        if np.abs(p_good - prev_p_good).max(initial=0) < TOLERANCE:
            break
    return model


def _estimate_model_parameters(
    rules: Sequence[Rule],
    pos_votes: np.ndarray,
    neg_votes: np.ndarray,
    n_good: np.ndarray,
    n_bad: np.ndarray,
) -> LabelModel:
    def smooth_rate(hits, trials, prior: float):
        return (hits + PRIOR_DOCUMENTS * prior) / (trials + PRIOR_DOCUMENTS)

    voted = pos_votes | neg_votes
    tpr = np.maximum(
        smooth_rate(n_good @ pos_votes, n_good @ voted, PRIOR_ACCURACY_ON_GOOD),
        MIN_ACCURACY_ON_GOOD,
    )
    # A rule may be uninformative, but its negative vote must never raise a document's score.
    tnr = np.maximum(
        smooth_rate(n_bad @ neg_votes, n_bad @ voted, PRIOR_ACCURACY_ON_BAD), 1 - tpr
    )
    return LabelModel(
        rules,
        smooth_rate(n_good.sum(), n_good.sum() + n_bad.sum(), PRIOR_GOOD_SHARE),
        tpr,
        tnr,
    )


def score_quality(
    signals_df: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``base_failed``, ``kept`` and ``quality`` (probability of being good) columns.

    A document is kept if it passes the base check and its quality is at least the threshold. Null
    and empty texts fail the base check. Duplicate rows each count in the fit and get the same result.
    """
    failed = F.expr(BASE_FAILURE_CONDITION)
    quality = model.probability()
    return signals_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (quality >= threshold),
            "quality": quality,
        }
    )


def filter_by_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept. The full texts are scanned twice and never shuffled.

    Other columns are preserved regardless of their names and values. Empty input produces empty output.
    """
    signals_df = measure(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    )
    return (
        score_quality(signals_df, fit_label_model(signals_df, rules), threshold)
        .filter("kept")
        .select("row.*")
    )
