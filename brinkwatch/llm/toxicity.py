"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

Token features are the surface form, subwords and bigrams with adjacent tokens. The tagger is trained on token labels.
When only document labels are available, ``cues`` induces token labels first, and the fitted CRF then refines them
using the constraint that every toxic document contains at least one toxic token.

Training uses a sample of bounded size. Tagging processes every token of every text and needs no shuffle.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs
from brinkwatch.llm import crf
from brinkwatch.llm.batches import (
    TokenizedTexts,
    to_bytes_and_offsets,
    lengths_to_offsets,
    outside_punctuation,
    slice_batches,
    split_words,
)
from brinkwatch.llm.cues import (
    extract_lexical_features,
    induce_tags,
    has_previous_token,
    hash_bigrams,
)
from brinkwatch.llm.tables import to_valid_utf8, texts
from brinkwatch.runtime import written

log = logging.getLogger(__name__)

THRESHOLD = 0.3

_BIAS, _UNKNOWN = 0, -1

# A bigram becomes a feature if it occurs this often with both tokens toxic. Rarer bigrams would cause overfitting.
_MIN_TOXIC_BIGRAM_COUNT = 2

# Marginals below this are noise. Summing them would make every long text look toxic.
_MIN_TOKEN_PROBABILITY = 0.1

# Before calibration on labelled documents, a text scores 0.007 with no toxic tokens and 0.79 with one.
_DEFAULT_CALIBRATION = (-5.0, 9.1)

_RESULT_SCHEMA = "struct<score: double, spans: array<struct<start: bigint, end: bigint, probability: double>>>"


def _unigram_feature_indices(
    vocabulary: pa.Array, feature_vocabs: Sequence[pa.Array]
) -> np.ndarray:
    """Return the bias index and the lexical feature indices of each word, looked up in ``feature_vocabs``."""
    offsets = 1 + lengths_to_offsets(
        [len(feature_vocab) for feature_vocab in feature_vocabs]
    )
    indices = (
        pc.add(pc.index_in(values, feature_vocab), offset)
        .fill_null(_UNKNOWN)
        .to_numpy()
        for values, feature_vocab, offset in zip(
            extract_lexical_features(vocabulary), feature_vocabs, offsets
        )
    )
    return np.stack([np.full(len(vocabulary), _BIAS), *indices], axis=1, dtype=np.int32)


def _bigram_feature_indices(
    words: TokenizedTexts, feature_vocabs: Sequence[pa.Array], bigrams: pa.Array
) -> np.ndarray:
    """Return the feature index of the known bigram ending at each token. The bigram's first token uses index + 1."""
    if not len(bigrams):
        return np.full(len(words.codes), _UNKNOWN)
    indices = pc.index_in(hash_bigrams(words), bigrams).fill_null(_UNKNOWN).to_numpy()
    return np.where(
        has_previous_token(words) & (indices != _UNKNOWN),
        1 + sum(map(len, feature_vocabs)) + 2 * indices,
        _UNKNOWN,
    )


def _extract_features(
    words: TokenizedTexts, feature_vocabs: Sequence[pa.Array], bigrams: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of feature indices and each token's row in it. Tokens outside known bigrams share a row per word."""
    unigram_features = _unigram_feature_indices(words.vocabulary, feature_vocabs)
    bigram_end_features = _bigram_feature_indices(words, feature_vocabs, bigrams)
    bigram_start_features = np.roll(
        np.where(bigram_end_features == _UNKNOWN, _UNKNOWN, bigram_end_features + 1), -1
    )
    bigram_tokens = np.flatnonzero(
        (bigram_end_features != _UNKNOWN) | (bigram_start_features != _UNKNOWN)
    )
    row_indices = words.codes.copy()
    row_indices[bigram_tokens] = len(unigram_features) + np.arange(len(bigram_tokens))
    bigram_rows = np.column_stack(
        [
            unigram_features[words.codes[bigram_tokens]],
            bigram_end_features[bigram_tokens],
            bigram_start_features[bigram_tokens],
        ]
    )
    unigram_rows = np.pad(unigram_features, ((0, 0), (0, 2)), constant_values=_UNKNOWN)
    return np.concatenate([unigram_rows, bigram_rows], dtype=np.int32), row_indices


def _code_point_bounds(
    raw_texts: pa.Array, words: TokenizedTexts, token_indices: np.ndarray
) -> np.ndarray:
    """Return the start and end offsets of the given tokens, in code points."""
    data, text_offsets = to_bytes_and_offsets(raw_texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts = text_offsets[words.rows[token_indices]]
    token_starts = words.byte_starts[token_indices]
    byte_bounds = np.array(
        [
            token_starts,
            token_starts
            + pc.binary_length(words.vocabulary).to_numpy()[words.codes[token_indices]],
        ]
    )
    return (
        byte_bounds
        - np.searchsorted(continuation_offsets, text_starts + byte_bounds)
        + np.searchsorted(continuation_offsets, text_starts)
    )


def _log_expected_toxic_count(
    words: TokenizedTexts, marginals: np.ndarray
) -> np.ndarray:
    """Return ``log1p`` of each text's expected toxic token count, excluding noise but floored at its largest marginal."""
    max_marginals = np.zeros(len(words.counts))
    np.maximum.at(max_marginals, words.rows, marginals)
    expected_counts = np.bincount(
        words.rows, marginals * (marginals >= _MIN_TOKEN_PROBABILITY), len(words.counts)
    )
    return np.log1p(np.maximum(max_marginals, expected_counts))


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF: the lexical features and bigrams of toxic tokens, their weights and a bias, and the coupling weight.

    ``calibration`` holds the intercept and slope that map a text's log expected toxic count to its toxicity log-odds.
    """

    known: Sequence[pa.Array]
    pairs: pa.Array
    weights: np.ndarray
    coupling: float
    calibration: tuple[float, float] = _DEFAULT_CALIBRATION

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each token is toxic."""
        features, row_indices = _extract_features(words, self.known, self.pairs)
        emission = np.append(self.weights, 0.0)[features].sum(axis=1)
        return crf.forward_backward(
            emission[row_indices], self.coupling, has_previous_token(words)
        ).tokens

    def tag(self, raw_texts: pa.Array, threshold: float = THRESHOLD) -> pa.StructArray:
        """Return each text's ``score`` and ``spans``, the runs of tokens with marginals of at least ``threshold``."""
        words = split_words(raw_texts, outside_punctuation)
        has_previous = has_previous_token(words)
        marginals = self.marginals(words)
        intercept, slope = self.calibration
        scores = 1 / (
            1 + np.exp(-intercept - slope * _log_expected_toxic_count(words, marginals))
        )

        toxic_indices = np.flatnonzero(marginals >= threshold)
        is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | ~has_previous[
            toxic_indices
        ]
        starts, ends = _code_point_bounds(raw_texts, words, toxic_indices)
        max_marginals = np.maximum.reduceat(
            marginals[toxic_indices], np.flatnonzero(is_span_start)
        )
        is_span_end = np.roll(is_span_start, -1)
        spans = pa.StructArray.from_arrays(
            [starts[is_span_start], ends[is_span_end], max_marginals],
            ["start", "end", "probability"],
        )
        span_offsets = lengths_to_offsets(
            np.bincount(
                words.rows[toxic_indices[is_span_start]], minlength=len(raw_texts)
            )
        )
        return pa.StructArray.from_arrays(
            [scores, pa.ListArray.from_arrays(span_offsets, spans)], ["score", "spans"]
        )

    def verdict(self, text: Column, threshold: float = THRESHOLD) -> Column:
        """Apply ``tag`` to a non-null text column as an Arrow UDF."""

        @F.arrow_udf(_RESULT_SCHEMA)
        def tag_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in slice_batches(
                pa.record_batch({"text": batch}) for batch in batches
            ):
                yield self.tag(chunk["text"], threshold)

        return tag_toxicity(text)


def _fit(words: TokenizedTexts, tags: np.ndarray, penalty: float) -> Tagger:
    toxic_vocab = words.vocabulary.take(np.unique(words.codes[tags]))
    feature_vocabs = [
        values.unique().sort() for values in extract_lexical_features(toxic_vocab)
    ]
    has_previous = has_previous_token(words)
    toxic_bigrams, bigram_counts = np.unique(
        hash_bigrams(words)[tags & np.roll(tags, 1) & has_previous], return_counts=True
    )
    bigrams = pa.array(toxic_bigrams[bigram_counts >= _MIN_TOXIC_BIGRAM_COUNT])
    if not tags.any():
        log.warning(
            "The labels of %d texts reveal no toxic token, so no text will be found toxic",
            len(words.counts),
        )
        return Tagger(feature_vocabs, bigrams, np.array([-np.inf]), 0.0)
    features, row_indices = _extract_features(words, feature_vocabs, bigrams)
    features, inverse_indices = np.unique(features, axis=0, return_inverse=True)
    n_features = 1 + sum(map(len, feature_vocabs)) + 2 * len(bigrams)
    return Tagger(
        feature_vocabs,
        bigrams,
        *crf.fit(
            features,
            inverse_indices.take(row_indices, out=row_indices),
            tags,
            has_previous,
            n_features,
            penalty,
        ),
    )


def fit_on_spans(
    examples: Sequence[tuple[str, Sequence[tuple[int, int]]]], penalty: float = 0.5
) -> Tagger:
    """Fit a tagger on hand-annotated texts, each paired with the start and end code point offsets of its toxic spans."""
    raw_texts = pa.array([text for text, _ in examples], pa.string())
    words = split_words(raw_texts, outside_punctuation)
    starts, ends = _code_point_bounds(raw_texts, words, np.arange(len(words.codes)))
    tags = [
        any(
            start < span_end and span_start < end
            for span_start, span_end in examples[row][1]
        )
        for row, start, end in zip(words.rows, starts, ends)
    ]
    return _fit(words, np.array(tags, bool), penalty)


def _fit_calibration(
    log_counts: np.ndarray, is_toxic: np.ndarray, penalty: float = 0.3
) -> tuple[float, float]:
    """Fit a logistic regression on ``log_counts`` using damped Newton steps, with weak L2 regularisation to the default."""
    design = np.column_stack([np.ones(len(log_counts)), log_counts])
    coefficients = np.array(_DEFAULT_CALIBRATION)
    while True:
        scores = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (is_toxic - scores) - penalty * (
            coefficients - _DEFAULT_CALIBRATION
        )
        step = np.linalg.solve(
            design.T * (scores * (1 - scores)) @ design + penalty * np.eye(2), gradient
        )
        if (max_logit_change := np.abs(design @ step).max()) < 1e-6:
            return tuple(coefficients.tolist())
        coefficients += step * np.log1p(max_logit_change) / max_logit_change


def _infer_toxic_tokens(
    words: TokenizedTexts, marginals: np.ndarray, needs_tags: np.ndarray
) -> np.ndarray:
    """Flag tokens in ``needs_tags`` texts whose toxic probability exceeds 0.5, given that the text has a toxic token."""
    p_any_toxic = -np.expm1(
        np.bincount(
            words.rows, np.log1p(-np.minimum(marginals, 1 - 1e-12)), len(words.counts)
        )
    )
    return needs_tags[words.rows] & (marginals > p_any_toxic[words.rows] / 2)


def _fit_on_document_labels(
    raw_texts: pa.Array, is_toxic: np.ndarray, min_lift: float, penalty: float
) -> Tagger:
    words = split_words(raw_texts, outside_punctuation)
    tags = induce_tags(words, is_toxic, min_lift)
    tagger = _fit(words, tags, penalty)
    if not tags.any():
        return tagger
    if (
        inferred_tags := _infer_toxic_tokens(
            words, tagger.marginals(words), is_toxic & (words.total(tags) == 0)
        )
    ).any():
        tagger = _fit(words, tags | inferred_tags, penalty)
    return replace(
        tagger,
        calibration=_fit_calibration(
            _log_expected_toxic_count(words, tagger.marginals(words)), is_toxic
        ),
    )


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Take a stratified sample of labelled texts by id hash, reserving a third of each limit for toxic texts."""
    class_fractions = {True: 1 / 3, False: 2 / 3}
    deduplicated_labels = labels.groupBy("doc_id").agg(
        *exprs("max(boolean(toxic)) AS toxic", "xxhash64(doc_id) AS draw")
    )
    toxic_labels, clean_labels = (
        deduplicated_labels.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(int(fraction * max_texts))
        for label, fraction in class_fractions.items()
    )
    sampled_df = written(
        texts(docs)
        .join(F.broadcast(toxic_labels.unionByName(clean_labels)), "doc_id")
        .where(F.octet_length("text") <= max_bytes // 20)
        .groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
    )
    sizes = sorted(sampled_df.select("draw", "toxic", F.octet_length("text")).collect())
    within_byte_limit = F.lit(False)
    for label, fraction in class_fractions.items():
        id_hashes, lengths = (
            np.array(
                [
                    (id_hash, size)
                    for id_hash, is_toxic, size in sizes
                    if is_toxic == label
                ],
                int,
            )
            .reshape(-1, 2)
            .T
        )
        for cutoff_hash in id_hashes[np.cumsum(lengths) <= fraction * max_bytes][
            -1:
        ].tolist():
            within_byte_limit |= (F.col("toxic") == label) & (
                F.col("draw") <= cutoff_hash
            )
    return sampled_df.where(within_byte_limit).toArrow().sort_by("draw")


def fit_on_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 9000,
    max_bytes: int = 10 << 20,
    min_lift: float = 8.0,
    penalty: float = 0.5,
) -> Tagger:
    """Fit a tagger on documents whose ``doc_id`` has a ``toxic`` flag in ``labels``, using only text features.

    The sample is capped at ``max_texts`` texts and ``max_bytes``, and excludes texts over ``max_bytes // 20``. Null
    ids and flags are ignored, and conflicting flags resolve to toxic. A cue must be ``min_lift`` times as frequent in
    toxic texts as in others. If no cues are found, for example on empty input, a warning is logged and the tagger
    tags nothing. Other columns are ignored.
    """
    sample = _sample_labeled_texts(docs, labels, max_texts, max_bytes)
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    return _fit_on_document_labels(
        sample["text"].combine_chunks(), is_toxic, min_lift, penalty
    )


def score_toxicity(
    docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for the full text of each row.

    Texts that are null or have no tokens get the lowest score, and length alone does not raise it. ``threshold`` is
    inclusive. Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", tagger.verdict(to_valid_utf8(), threshold).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep only the rows whose full text scores strictly below ``threshold``.

    Texts that are null or have no tokens get the lowest score and are kept. Duplicate rows are scored independently,
    other columns pass through regardless of name, and empty input gives an empty result.
    """
    return docs.where(tagger.verdict(to_valid_utf8(), threshold).score < threshold)
