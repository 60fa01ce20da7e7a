"""Quality filtering by weak supervision.

Each rule votes for a document, votes against it, or abstains. No labels are needed: each rule's
accuracy is estimated from the agreement between rules over the whole corpus, using
expectation-maximisation (Dawid and Skene, "Maximum likelihood estimation of observer error-rates").
A document is scored by its posterior probability of being good. One negative vote from an
unreliable rule therefore does not remove it, as it would if all rules had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import get_unused_column_name, with_struct_fields
from claimloom.llm.text_signals import compute_text_signals
from claimloom.workspace import materialize

# Shorter or more repetitive documents fail regardless of the votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5

# Vote patterns are counted on the cluster and collected to the driver: up to 3^n for n rules.
MAX_LABELING_RULES = 13
# Prior rule accuracies, and their weight as a pseudo-count of documents. Each rule targets one
# kind of low-quality text, so it is expected to miss most bad documents.
PRIOR_ON_GOOD = 0.95
PRIOR_ON_BAD = 0.3
PRIOR_WEIGHT = 5.0
MAX_ITERATIONS = 500
TOLERANCE = 1e-9

_ABSTAIN, _FOR, _AGAINST = range(3)


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes on the ratio of two text signals, `count / per`.

    It votes for a document within the `usual` range, against one outside the `tolerable` range,
    and abstains in between. It also abstains on texts too short for the ratio to be reliable.
    """

    name: str
    count: str
    per: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        ratio = F.try_divide(signals[self.count], signals[self.per])
        return (
            F.when(signals.n_words < MIN_WORDS, _ABSTAIN)
            .when(ratio.between(*self.usual), _FOR)
            .when(~ratio.between(*self.tolerable), _AGAINST)
            .otherwise(_ABSTAIN)
        )


LABELING_RULES = (
    LabelingRule(
        "symbols", "n_symbols", "n_words", usual=(0, 0.03), tolerable=(0, 0.1)
    ),
    LabelingRule(
        "letters", "n_letters", "word_chars", usual=(0.9, 1), tolerable=(0.7, 1)
    ),
    LabelingRule(
        "letter_words", "n_letter_words", "n_words", usual=(0.9, 1), tolerable=(0.8, 1)
    ),
    LabelingRule(
        "word_length", "word_chars", "n_words", usual=(3.5, 7), tolerable=(2.5, 10)
    ),
    LabelingRule(
        "function_words",
        "n_short_words",
        "n_words",
        usual=(0.12, 0.7),
        tolerable=(0.05, 0.9),
    ),
    LabelingRule(
        "top_word", "n_top_word", "n_words", usual=(0, 0.15), tolerable=(0, 0.3)
    ),
    LabelingRule(
        "capitals", "n_capitals", "n_letters", usual=(0, 0.1), tolerable=(0, 0.4)
    ),
    LabelingRule(
        "digits", "n_digits", "word_chars", usual=(0, 0.05), tolerable=(0, 0.3)
    ),
    LabelingRule(
        "stutter", "n_stutters", "n_words", usual=(0, 0.05), tolerable=(0, 0.2)
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines", "n_lines", usual=(0, 0.1), tolerable=(0, 0.3)
    ),
    LabelingRule(
        "repeated_words",
        "n_repeat_words",
        "n_words",
        usual=(0, 0.1),
        tolerable=(0, 0.3),
    ),
    LabelingRule(
        "closed_lines", "n_closed_lines", "n_lines", usual=(0.8, 1), tolerable=(0.3, 1)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents, and each rule's accuracy on good and bad ones."""

    rules: Sequence[LabelingRule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratios of good versus bad, indexed by rule and vote."""
        weights = np.zeros((len(self.rules), 3))
        weights[:, _FOR] = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        weights[:, _AGAINST] = np.log(
            (1 - self.accuracy_on_good) / self.accuracy_on_bad
        )
        # Ignore rules that perform worse than chance rather than inverting their votes.
        return weights * (weights[:, [_FOR]] > 0)

    def prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a document with these signals is good."""
        log_odds = F.lit(self.prior_log_odds())
        for rule, weights in zip(self.rules, self.evidence().tolist()):
            log_odds += F.lit(weights)[rule.vote(signals)]
        return 1 / (1 + F.exp(-log_odds))


def assess_quality(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each row's `doc_id`, text signals, `base_failed`, `kept` and `quality_probability`.

    A null or empty text has no words and fails. Duplicate rows each count towards the estimate.
    The `min_probability` threshold is inclusive.
    """
    signals_df = materialize(
        documents.select("doc_id", compute_text_signals("text").alias("signals"))
    )
    signals = F.col("signals")
    assessment = _build_quality_assessment(
        signals, fit_label_model(signals_df, signals, rules), min_probability
    )
    return with_struct_fields(signals_df.select("*", "signals.*"), assessment).drop(
        "signals"
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged.

    Signals are computed twice, for fitting and filtering, to avoid shuffling or staging the texts.
    """
    signals_col = get_unused_column_name(documents, "signals")
    signals_df = documents.withColumn(signals_col, compute_text_signals("text"))
    model = fit_label_model(signals_df, F.col(signals_col), rules)
    return signals_df.filter(
        _build_quality_assessment(F.col(signals_col), model, min_probability).kept
    ).drop(signals_col)


def fit_label_model(
    df: DataFrame, signals: Column, rules: Sequence[LabelingRule] = LABELING_RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows, collecting only vote pattern counts to the driver."""
    if not 0 < len(rules) <= MAX_LABELING_RULES:
        raise ValueError(f"give between 1 and {MAX_LABELING_RULES} rules")
    pattern = sum(rule.vote(signals) * 3**index for index, rule in enumerate(rules))
    pattern_counts = (
        df.groupBy(pattern.alias("pattern")).count().toArrow().sort_by("pattern")
    )
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(rules)) % 3
    )
    return estimate_accuracies(rules, votes, pattern_counts["count"].to_numpy())


def estimate_accuracies(
    rules: Sequence[LabelingRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on `votes` (0 abstain, 1 for, 2 against) weighted by `counts`."""
    votes_for = votes == _FOR
    votes_against = votes == _AGAINST

    def compute_accuracy(
        weights: np.ndarray, is_correct: np.ndarray, prior: float
    ) -> np.ndarray:
        total_votes = weights @ (votes_for | votes_against)
        return (weights @ is_correct + prior * PRIOR_WEIGHT) / (
            total_votes + PRIOR_WEIGHT
        )

    # Penalise negative votes initially to break symmetry and fix which class represents "good".
    prob_good = 0.3 ** votes_against.sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        model = LabelModel(
            rules,
            good_share=(counts @ prob_good + 1) / (counts.sum() + 2),
            accuracy_on_good=compute_accuracy(
                counts * prob_good, votes_for, PRIOR_ON_GOOD
            ),
            accuracy_on_bad=compute_accuracy(
                counts * (1 - prob_good), votes_against, PRIOR_ON_BAD
            ),
        )
        evidence = model.evidence()[np.arange(len(rules)), votes].sum(axis=1)
        prev_prob_good = prob_good
        prob_good = 1 / (1 + np.exp(-model.prior_log_odds() - evidence))
        if np.abs(prob_good - prev_prob_good).max(initial=0) < TOLERANCE:
            break
    return model


def _build_quality_assessment(
    signals: Column, model: LabelModel, min_probability: float
) -> Column:
    is_repetitive = 100 * signals.n_repeat_words > MAX_REPEAT_PERCENT * signals.n_words
    base_failed = (signals.n_words < MIN_WORDS) | is_repetitive
    probability = model.probability(signals)
    return F.struct(
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= min_probability)).alias("kept"),
        probability.alias("quality_probability"),
    )
