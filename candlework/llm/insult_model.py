"""An SVM insult classifier using a subsequence kernel with the Nystrom approximation.

The model is trained on labelled sentences using multiple-instance learning (Andrews et al., 2002): a sentence is a
bag of words and its margin is the maximum word margin, so surrounding words don't dilute an insult. Labels may also
apply to whole texts. Every sentence of a clean text is then treated as clean, and a toxic text's label is attributed
to the sentences that best explain it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlework.llm.batches import (
    build_list_array,
    find_run_boundaries,
    split_words,
    iter_text_slices,
)
from candlework.llm.string_kernel import SubsequenceKernel, compute_nystrom_basis

NUM_LANDMARKS = 1024
KERNEL = SubsequenceKernel()
HINGE_PENALTY = 2.0

_MAX_WORD_LENGTH = 256
_MIN_SPELLED_LETTERS = 3
_MIN_MARGIN = -0.75
# Rounds of hard negative mining on clean sentences. The SVM is refitted after each round.
_SEARCH_ROUNDS = 3
_WORDS_PER_CLASS = 1500
_SOLVER_TOLERANCE = 0.01

_CAUSE_NGRAM_LENGTH = 5
# A noisy-OR cause is a candidate if it occurs in multiple toxic texts and more than this fraction of its texts are toxic.
_SUSPECT_RATIO = 0.7
# Pseudocount of clean texts added to every cause, and the baseline probability that any text is toxic.
_CLEAN_PSEUDOCOUNT = 3.0
_LEAK_PROBABILITY = 0.01
# Stop early on purpose: at convergence, an insult that only occurs alongside others would lose all its attribution.
_EM_ITERATIONS = 25
_MIN_ATTRIBUTION = 0.5

_PRIOR_CALIBRATION = (-1.5, 3.0, 3.0, -1.0)
_RIDGE_PENALTY = 0.3


def extract_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize texts into lowercase words without punctuation. Return each word's text index, and the words.

    A run of three or more single-character tokens also yields the word that it spells.
    """
    text_ids, words = split_words(texts)
    if (pc.max(pc.binary_length(words)).as_py() or 0) > 4 * _MAX_WORD_LENGTH:
        text_ids, words = split_words(
            pc.replace_substring_regex(texts, rf"\S{{{_MAX_WORD_LENGTH}}}", r"\0 ")
        )
    raw_words = words.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words.dictionary), r"[^\pL\pN]+", ""
    )
    word_ids = raw_words.indices.to_numpy()
    letter_idx = np.flatnonzero((pc.utf8_length(normalized).to_numpy() == 1)[word_ids])
    bounds = find_run_boundaries(
        text_ids[letter_idx], letter_idx - np.arange(len(letter_idx))
    )
    is_spelled = np.diff(bounds) >= _MIN_SPELLED_LETTERS
    spelled = pc.binary_join(
        build_list_array(normalized.take(word_ids[letter_idx]), np.diff(bounds)).filter(
            is_spelled
        ),
        "",
    )
    encoded = pa.concat_arrays([normalized, spelled]).dictionary_encode()
    indices = np.concatenate(
        [word_ids, len(normalized) + np.arange(len(spelled), dtype=np.int32)]
    )
    return np.concatenate(
        [text_ids, text_ids[letter_idx[bounds[:-1][is_spelled]]]]
    ), encoded.take(indices)


@dataclass(frozen=True)
class InsultModel:
    """A word-level kernel SVM with text-level probability calibration.

    A word's margin is the dot product of ``coefficients`` and its kernel values against ``landmarks``, minus one.
    ``calibration`` holds the logistic regression weights that convert a text's word margins into a probability.
    """

    landmarks: Sequence[str] = ()
    coefficients: Sequence[float] = ()
    calibration: Sequence[float] = _PRIOR_CALIBRATION

    @classmethod
    def fit(
        cls, texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int = NUM_LANDMARKS
    ) -> "InsultModel":
        """Train on labelled sentences or longer texts. If no word explains the toxic labels, all texts score as clean."""
        sentences = pc.split_pattern_regex(texts, r"[.!?]\s+|\n")
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), sentences.value_lengths()
        )
        sentence_ids, words = extract_words(sentences.flatten())
        vocabulary = words.dictionary
        word_ids = words.indices.to_numpy()
        toxic_mask = is_toxic[text_ids][sentence_ids]

        def count_top_words(
            mask: np.ndarray, scores: np.ndarray, threshold: float
        ) -> np.ndarray:
            """For each word, count the sentences in which it has the highest score and exceeds ``threshold``."""
            idx = np.flatnonzero(mask & (scores > threshold)[word_ids])
            idx = idx[np.lexsort([-scores[word_ids[idx]], sentence_ids[idx]])]
            return np.bincount(
                word_ids[idx[find_run_boundaries(sentence_ids[idx])[:-1]]],
                minlength=len(vocabulary),
            )

        toxic_counts = count_top_words(
            toxic_mask,
            _attribute_toxicity(vocabulary, text_ids[sentence_ids], word_ids, is_toxic),
            _MIN_ATTRIBUTION,
        )
        if not toxic_counts.any():
            return cls()
        clean_counts = np.zeros(len(vocabulary), np.int64)
        for _ in range(_SEARCH_ROUNDS + 1):
            model = cls(*_fit_svm(vocabulary, toxic_counts, clean_counts, n_landmarks))
            margins = model.margins(vocabulary)
            clean_counts = np.maximum(
                clean_counts, count_top_words(~toxic_mask, margins, _MIN_MARGIN)
            )
        features = _build_calibration_features(
            text_ids[sentence_ids], margins[word_ids], len(texts)
        )
        return cls(
            model.landmarks, model.coefficients, _fit_calibration(features, is_toxic)
        )

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's margin, which is positive for insults. Strongly negative margins are clipped to a floor."""
        batches = (words[rows].to_pylist() for rows in iter_text_slices(words, 2**18))
        return (
            np.concatenate(
                [
                    [],
                    *(
                        KERNEL.expand(batch, self._folded, _MIN_MARGIN + 1)
                        for batch in batches
                    ),
                ]
            )
            - 1
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text, as a whole, is toxic."""
        text_ids, words = extract_words(texts)
        features = _build_calibration_features(
            text_ids,
            self.margins(words.dictionary)[words.indices.to_numpy()],
            len(texts),
        )
        return _sigmoid(features @ self.calibration)

    @cached_property
    def _folded(self) -> np.ndarray:
        return KERNEL.fold(self.landmarks, np.asarray(self.coefficients))


def _attribute_toxicity(
    vocabulary: pa.Array,
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Estimate how many toxic texts each word explains, using a noisy-OR model fitted by expectation-maximisation.

    The causes are whole words and their character n-grams. A cause that accounts for many texts explains away the
    other words in them, even when a toxic text has many duplicates.
    """
    texts, words = np.divmod(
        np.unique(text_ids.astype(np.int64) * len(vocabulary) + word_ids),
        len(vocabulary),
    )
    cause_ids, cause_word_ids = _index_causes(vocabulary)
    n_causes = cause_ids.max(initial=0) + 1
    total_counts, toxic_counts = (
        np.bincount(
            cause_ids,
            np.bincount(subset, minlength=len(vocabulary))[cause_word_ids],
            n_causes,
        )
        for subset in (words, words[is_toxic[texts]])
    )
    is_candidate = (toxic_counts > np.maximum(total_counts * _SUSPECT_RATIO, 1))[
        cause_ids
    ]
    cause_ids, cause_word_ids = cause_ids[is_candidate], cause_word_ids[is_candidate]
    occurrences = pa.table({"text": texts, "word": words}).filter(is_toxic[texts])
    joined = occurrences.join(
        pa.table({"word": cause_word_ids, "cause": cause_ids}),
        "word",
        join_type="inner",
        use_threads=False,
    )
    texts, active_causes = joined["text"].to_numpy(), joined["cause"].to_numpy()
    cause_probs = np.full(n_causes, 0.01)
    for _ in range(_EM_ITERATIONS):
        text_probs = _LEAK_PROBABILITY - np.expm1(
            np.bincount(texts, np.log1p(-cause_probs[active_causes]))
        )
        cause_probs *= np.bincount(active_causes, 1 / text_probs[texts], n_causes) / (
            total_counts + _CLEAN_PSEUDOCOUNT
        )
    return np.bincount(
        cause_word_ids,
        (cause_probs * (total_counts + _CLEAN_PSEUDOCOUNT))[cause_ids],
        len(vocabulary),
    )


def _index_causes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a cause id for every word and character n-gram, and the id of the word each one came from."""
    suffixes = pc.binary_join_element_wise(" ", vocabulary, " ", "")
    word_ids = np.arange(len(vocabulary))
    chunks = [(suffixes, word_ids)]
    while (
        has_ngram := pc.utf8_length(suffixes).to_numpy() >= _CAUSE_NGRAM_LENGTH
    ).any():
        suffixes = suffixes.filter(has_ngram)
        word_ids = word_ids[has_ngram]
        chunks.append(
            (pc.utf8_slice_codeunits(suffixes, 0, _CAUSE_NGRAM_LENGTH), word_ids)
        )
        suffixes = pc.utf8_replace_slice(suffixes, 0, 1, "")
    causes, word_ids = zip(*chunks, strict=True)
    return pa.concat_arrays(
        causes
    ).dictionary_encode().indices.to_numpy(), np.concatenate(word_ids)


def _fit_svm(
    vocabulary: pa.Array,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    n_landmarks: int,
) -> tuple[list[str], np.ndarray]:
    """Fit the SVM from per-word counts of toxic and clean sentences. Return the landmarks and their coefficients."""
    positive, negative = (
        np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)][
            :_WORDS_PER_CLASS
        ]
        for counts in (toxic_counts, clean_counts)
    )
    landmark_ids = np.concatenate(
        [positive[: max(n_landmarks // 2, n_landmarks - len(negative))], negative]
    )[:n_landmarks]
    landmarks = vocabulary.take(np.unique(landmark_ids)).to_pylist()
    basis = compute_nystrom_basis(KERNEL, landmarks)
    features = (
        KERNEL.matrix(
            vocabulary.take(np.concatenate([positive, negative])).to_pylist(), landmarks
        )
        @ basis
    )
    labels = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    costs = HINGE_PENALTY * np.sqrt(
        np.concatenate([toxic_counts[positive], clean_counts[negative]])
    )
    return landmarks, basis @ _solve_squared_hinge(features, labels, costs)


def _solve_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the L2-regularised squared hinge loss, using dual coordinate descent."""
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(features))
    hessian_diag = (features**2).sum(axis=1) + 0.5 / costs
    rng, max_step = np.random.default_rng(0), np.inf
    while max_step > _SOLVER_TOLERANCE:
        max_step = 0.0
        for i in rng.permutation(len(features)):
            gradient = (
                labels[i] * (features[i] @ weights - 1) - 1 + 0.5 * duals[i] / costs[i]
            )
            if step := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += step
                weights += np.float32(step * labels[i]) * features[i]
                max_step = max(max_step, abs(step))
    return weights


def _build_calibration_features(
    text_ids: np.ndarray, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return per-text features: intercept, maximum margin, log insult count and log word count."""
    above_floor = margins > _MIN_MARGIN
    max_margins = np.full(n_texts, _MIN_MARGIN)
    np.maximum.at(max_margins, text_ids[above_floor], margins[above_floor].clip(max=1))
    insult_counts = np.bincount(
        text_ids[above_floor], (margins[above_floor] + 0.25).clip(0, 1), n_texts
    )
    scaled_word_counts = np.bincount(text_ids, minlength=n_texts) / 100
    return np.column_stack(
        [
            np.ones(n_texts),
            max_margins,
            np.log1p(insult_counts),
            np.log1p(scaled_word_counts),
        ]
    )


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularised so that it stays near the prior weights when labels are scarce.

    Updates use a fixed upper bound on the Hessian, which guarantees convergence.
    """
    inv_hessian = np.linalg.inv(
        features.T @ features / 4 + _RIDGE_PENALTY * np.eye(features.shape[1])
    )
    weights = np.array(_PRIOR_CALIBRATION)
    delta = np.inf
    while np.abs(delta).max() > 1e-4:
        residuals = is_toxic - _sigmoid(features @ weights)
        delta = inv_hessian @ (
            features.T @ residuals + _RIDGE_PENALTY * (_PRIOR_CALIBRATION - weights)
        )
        weights = weights + delta
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
