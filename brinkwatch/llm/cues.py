"""Induce token-level toxicity tags from text-level labels.

A cue is a word, affix or bigram that is far more frequent in toxic texts than in others, across enough distinct
contexts to be statistically significant. Cues are mined in stages. Bigrams count only where neither word is a cue by
itself. Toxic texts that already contain a cue are then excluded, which exposes weaker cues in the remaining texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brinkwatch.llm.batches import TokenizedTexts, hash_strings, mix64, factorize

# Prefix and suffix slices used as features in addition to the whole word.
_AFFIX_SLICES = ((0, 3), (0, 4), (0, 5), (0, 6), (0, 7), (0, 8), (-4, None))
_MIN_TEXTS_PER_CUE = 3

# Expected number of false positive cues per feature type.
_EXPECTED_FALSE_CUES = 0.1


def extract_lexical_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the lowercased vocabulary, followed by one array per affix slice."""
    lowercased = pc.utf8_lower(vocabulary)
    return [
        lowercased,
        *(
            pc.utf8_slice_codeunits(lowercased, start, stop)
            for start, stop in _AFFIX_SLICES
        ),
    ]


def has_previous_token(tokens: TokenizedTexts) -> np.ndarray:
    """Return a mask of the tokens that follow another token in the same text."""
    return np.diff(tokens.rows, prepend=-1) == 0


def hash_bigrams(tokens: TokenizedTexts) -> np.ndarray:
    """Hash each lowercased token together with the preceding one."""
    hashes = hash_strings(pc.utf8_lower(tokens.vocabulary))
    return np.roll(mix64(hashes)[tokens.codes], 1) + hashes[tokens.codes]


def _has_novel_context(
    tokens: TokenizedTexts,
    ngram_ids: np.ndarray,
    ngram_size: int,
    in_toxic_text: np.ndarray,
) -> np.ndarray:
    """Return a mask of the n-gram occurrences whose left and right neighbours are both new for that n-gram and label.

    This ensures that duplicated passages count only once.
    """
    n_novel_sides = np.zeros(len(ngram_ids), np.int8)
    for shift in (ngram_size, -1):
        context_keys = (
            ngram_ids << 32 | np.roll(tokens.codes, shift) << 1 | in_toxic_text
        )
        n_novel_sides[np.unique(context_keys, return_index=True)[1]] += 1
    return n_novel_sides == 2


def _select_significant_features(
    features: np.ndarray,
    rows: np.ndarray,
    is_toxic: np.ndarray,
    n_features: int,
    min_lift: float,
) -> np.ndarray:
    """Return a mask of the features that are cues, given the feature id and text row of each occurrence."""
    base_rate = np.clip(is_toxic[rows].sum() / max(1, len(rows)), 1e-9, 1 - 1e-9)
    counts = np.bincount(features, minlength=n_features)
    n_texts = np.bincount(
        np.unique((rows << 32 | features)[is_toxic[rows]]) % (1 << 32),
        minlength=n_features,
    )
    is_cue = n_texts >= _MIN_TEXTS_PER_CUE
    n_tests = n_features - np.searchsorted(np.sort(counts), counts[is_cue])
    counts = counts[is_cue]
    n_toxic = np.bincount(features[is_toxic[rows]], minlength=n_features)[is_cue]
    precision = np.clip(n_toxic / counts, 1e-9, 1 - 1e-9)
    # Chernoff bound on the p-value of the toxic count, Bonferroni-corrected for the features at least as frequent.
    log_likelihood_ratio = n_toxic * np.log(precision / base_rate) + (
        counts - n_toxic
    ) * np.log((1 - precision) / (1 - base_rate))
    lift = precision / (1 - precision) * (1 - base_rate) / base_rate
    is_cue[np.flatnonzero(is_cue)] = (
        n_tests * np.exp(-log_likelihood_ratio) <= _EXPECTED_FALSE_CUES
    ) & (lift >= min_lift)
    return is_cue


def _find_unigram_cues(
    tokens: TokenizedTexts,
    evidence_mask: np.ndarray,
    is_toxic: np.ndarray,
    min_lift: float,
    repeats: bool,
) -> np.ndarray:
    """Return a mask of the tokens that contain a cue. Each word counts once per text unless ``repeats`` is set."""
    occurrences = tokens.rows[evidence_mask] << 32 | tokens.codes[evidence_mask]
    rows, word_ids = np.divmod(
        occurrences if repeats else np.unique(occurrences), 1 << 32
    )
    has_cue = np.zeros(len(tokens.vocabulary), bool)
    for feature_values in extract_lexical_features(tokens.vocabulary):
        feature_ids = feature_values.dictionary_encode().indices.to_numpy()
        has_cue |= _select_significant_features(
            feature_ids[word_ids], rows, is_toxic, len(feature_ids), min_lift
        )[feature_ids]
    return has_cue[tokens.codes]


def _find_bigram_cues(
    tokens: TokenizedTexts,
    is_candidate: np.ndarray,
    is_toxic: np.ndarray,
    min_lift: float,
) -> np.ndarray:
    """Return a mask of the tokens that are part of a bigram cue. Only bigrams of two candidate tokens are tested."""
    bigram_ids = factorize(hash_bigrams(tokens))
    ends_bigram = is_candidate & np.roll(is_candidate, 1) & has_previous_token(tokens)
    evidence_mask = ends_bigram & _has_novel_context(
        tokens, bigram_ids, 2, is_toxic[tokens.rows]
    )
    is_cue = _select_significant_features(
        bigram_ids[evidence_mask],
        tokens.rows[evidence_mask],
        is_toxic,
        bigram_ids.max() + 1,
        min_lift,
    )
    ends_cue = ends_bigram & is_cue[bigram_ids]
    return ends_cue | np.roll(ends_cue, -1)


def induce_tags(
    tokens: TokenizedTexts, is_toxic: np.ndarray, min_lift: float
) -> np.ndarray:
    """Tag the tokens in toxic texts that contain a cue at least ``min_lift`` times as frequent there as elsewhere."""
    in_toxic_text, tags = is_toxic[tokens.rows], np.zeros(len(tokens.codes), bool)
    if in_toxic_text.all() or not in_toxic_text.any():
        return tags
    evidence_mask = _has_novel_context(tokens, tokens.codes, 1, in_toxic_text)

    def in_untagged_text() -> np.ndarray:
        return (tokens.total(tags) == 0)[tokens.rows]

    tags |= in_toxic_text & _find_unigram_cues(
        tokens, evidence_mask, is_toxic, min_lift, repeats=False
    )
    if (in_toxic_text & in_untagged_text()).any():
        tags |= in_toxic_text & _find_bigram_cues(tokens, ~tags, is_toxic, min_lift)
    # A word repeated within a text may just be its topic, so repeats count only for texts that have no tags yet.
    while (in_toxic_text & in_untagged_text()).any():
        new_tags = in_toxic_text & _find_unigram_cues(
            tokens, evidence_mask & in_untagged_text(), is_toxic, min_lift, repeats=True
        )
        if not new_tags.any():
            break
        tags |= new_tags
    return tags
