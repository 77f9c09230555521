"""Document quality scoring with weak supervision.

Each rule is a labeling function that votes good, votes bad or abstains. No labeled data is needed:
expectation-maximization (Dawid and Skene, 1979) estimates each rule's per-class accuracy from rule agreement across the
corpus. Texts are scored by their posterior probability of being good, so a single noisy rule cannot reject one alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.llm.batches import TokenizedTexts, map_slices, factorize, split_words
from brinkwatch.llm.tables import texts
from brinkwatch.runtime import written

REPEAT_WINDOW = 8
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Fitting collects one count per vote pattern, so this caps the collected result at 3 ** 12 rows.
MAX_RULES = 12

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it of on that the this to was with
    au avec dans de des du en est et la le les pour que qui sur un une
    auf das dem den der die ein eine für ist mit nicht sich und von zu
    con del el es las lo los no para por se una y
""".split()

_CLOSING_PUNCTUATION = r"[\p{Pe}\p{Pf}\"']*"
_PLAIN_WORD = rf"^[\p{{Ps}}\p{{Pi}}\"'¿¡]*[\pL\pM\pN]+(?:['’.-][\pL\pM\pN]+)*{_CLOSING_PUNCTUATION}[.,;:!?]?{_CLOSING_PUNCTUATION}$"

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_plain_words",
    "n_stop_words",
    "n_shouted_words",
    "n_mark_runs",
    "n_echo_words",
)


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL conditions over ``QUALITY_METRICS``. It abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 for abstain."""
        return F.expr(
            f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    Rule(
        "plain_words", "n_plain_words > 0.85 * n_words", "n_plain_words < 0.7 * n_words"
    ),
    Rule(
        "stop_words",
        "n_stop_words > 0.1 * n_words",
        "n_words >= 40 AND n_stop_words < 0.05 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.15 * n_words"),
    Rule(
        "shouting", "n_shouted_words < 0.1 * n_words", "n_shouted_words > 0.3 * n_words"
    ),
    Rule(
        "runs_of_marks", "n_mark_runs < 0.05 * n_words", "n_mark_runs > 0.2 * n_words"
    ),
    Rule("echoes", "n_echo_words < 0.08 * n_words", "n_echo_words > 0.25 * n_words"),
    Rule(
        "repeated_passages",
        "n_repeat_words < 0.1 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "word_length",
        "n_words > 0 AND word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
)


def _repeated_ngram_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within its text. Prefix doubling gives collision-free n-gram ids."""
    ngram_ids = factorize(words.rows << 32 | words.codes)
    width = 1
    while width < REPEAT_WINDOW:
        ngram_ids = factorize(ngram_ids[:-width] << 32 | ngram_ids[width:])
        width = 2 * width
    # Word ids differ between texts, so an n-gram that crosses a text boundary occurs only once.
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered


def _local_repeat_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag words that equal either of the two preceding words."""
    keys = words.rows << 32 | words.codes
    is_repeat = np.zeros(len(keys), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= keys[lag:] == keys[:-lag]
    return is_repeat


def _count_lines(doc_texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(doc_texts, "\n")
    is_nonblank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    rows = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    codes = lines.flatten().filter(is_nonblank).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(rows, minlength=len(lines))
    n_distinct = np.bincount(np.unique(rows << 32 | codes) >> 32, minlength=len(lines))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _compute_batch_metrics(docs: pa.RecordBatch) -> dict:
    words = split_words(docs["text"])
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary)
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "word_chars": words.per_text(lengths),
        "n_symbols": words.per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        "n_repeat_words": words.total(_repeated_ngram_mask(words)),
        "n_plain_words": words.per_text(
            pc.match_substring_regex(vocabulary, _PLAIN_WORD)
        ),
        "n_stop_words": words.per_text(
            pc.is_in(pc.utf8_lower(vocabulary), pa.array(STOP_WORDS))
        ),
        "n_shouted_words": words.per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1))
        ),
        "n_mark_runs": words.per_text(
            pc.match_substring_regex(vocabulary, "[!?#*$%&|<>=~]{2}")
        ),
        "n_echo_words": words.total(_local_repeat_mask(words)),
        **_count_lines(docs["text"]),
    }


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``QUALITY_METRICS`` of each full text. Words are split on ASCII whitespace."""
    return map_slices(
        texts(docs),
        _compute_batch_metrics,
        dict.fromkeys(("doc_id", *QUALITY_METRICS), "bigint"),
    )


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each rule's accuracy on good and bad texts when it does not abstain."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood ratios (good vs. bad) of each rule's positive and negative votes."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return np.log(sensitivity / (1 - specificity)), np.log(
            (1 - sensitivity) / specificity
        )

    def probability(self) -> Column:
        """Return the posterior probability that a text is good, given its quality metrics."""
        log_odds = F.lit(float(_logit(self.good_share)))
        for rule, pos_llr, neg_llr in zip(
            self.rules, *(ratios.tolist() for ratios in self.evidence())
        ):
            log_odds += F.lit([neg_llr, 0.0, pos_llr])[rule.vote() + 1]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    metrics: DataFrame,
    rules: Sequence[Rule] = RULES,
    prior_accuracy: float = 0.8,
    pseudocount: float = 5.0,
    tolerance: float = 1e-8,
) -> LabelModel:
    """Run expectation-maximization on the votes for all texts until every posterior changes by less than ``tolerance``.

    Each estimate is smoothed toward ``prior_accuracy`` with a weight of ``pseudocount`` texts. This keeps estimates
    away from 0 and 1, and well defined when the corpus is empty or homogeneous.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    vote_patterns = sorted(
        metrics.groupBy(*(rule.vote().alias(rule.name) for rule in rules))
        .count()
        .collect()
    )
    vote_table = np.array(vote_patterns, float).reshape(-1, len(rules) + 1)
    positive = vote_table[:, :-1] > 0
    negative = vote_table[:, :-1] < 0
    counts = vote_table[:, -1]

    def estimate_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + prior_accuracy * pseudocount) / (trials + pseudocount)

    # Most defects trigger only a few rules, so initialize from the negative vote count rather than a majority vote.
    p_good = 0.5 ** negative.sum(axis=1)
    while True:
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        model = LabelModel(
            rules,
            float(estimate_rate(n_good.sum(), counts.sum())),
            estimate_rate(n_good @ positive, n_good @ (positive | negative)),
            estimate_rate(n_bad @ negative, n_bad @ (positive | negative)),
        )
        pos_llr, neg_llr = model.evidence()
        previous = p_good
        p_good = 1 / (
            1
            + np.exp(
                -_logit(model.good_share) - positive @ pos_llr - negative @ neg_llr
            )
        )
        if np.abs(p_good - previous).max(initial=0) < tolerance:
            return model


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's metrics, ``base_failed``, ``kept``, ``quality`` and ``objections`` (the rules that voted bad).

    A text is kept if ``BASE_FAILURE_CONDITION`` is false and its posterior, ``quality``, is at least ``min_probability``.
    Null and blank texts have no words and fail, and texts are never truncated. Duplicate rows each count toward the fit
    and are each scored, other columns are ignored, and empty input returns no rows.
    """
    metrics = written(compute_quality_metrics(docs))
    quality = fit_label_model(metrics, rules).probability()
    base_failed = F.expr(BASE_FAILURE_CONDITION)
    return metrics.select(
        "*",
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        F.concat_ws(",", *(F.when(rule.vote() < 0, rule.name) for rule in rules)).alias(
            "objections"
        ),
    )
