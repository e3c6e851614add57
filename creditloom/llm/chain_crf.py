"""Linear-chain conditional random field (CRF) that labels lines as bad (0) or good (1)."""

from dataclasses import dataclass

import numpy as np

from creditloom.llm.learning import minimise, noisy_log_loss
from creditloom.llm.lines import LINE_FEATURE_NAMES, LineFeatures

# Log odds are clipped to this magnitude, beyond which a line's state is effectively certain.
_MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class LineCrf:
    """CRF with feature weights for the previous, current and next line, plus ``transitions[from, to]`` weights."""

    centre: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def good_probabilities(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good, given all lines of its text."""
        return forward_backward(
            self.line_scores(lines), self.transitions, lines.follows
        )[0]

    def line_scores(self, lines: LineFeatures) -> np.ndarray:
        as_previous, as_current, as_next = (
            self.weights @ lines.figures.T - (self.weights @ self.centre)[:, None]
        )
        has_previous = lines.follows
        return (
            self.bias
            + as_current
            + np.roll(as_previous, 1) * has_previous
            + np.roll(as_next * has_previous, -1)
        )


def good_line_fraction(
    lines: LineFeatures, good_probs: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the mean of ``good_probs`` per text, weighted by line length, or 0 for a text with no lines."""
    text_lengths = np.maximum(np.bincount(lines.owner, lines.length, num_texts), 1)
    return np.clip(
        np.bincount(lines.owner, good_probs * lines.length, num_texts) / text_lengths,
        0,
        1,
    )


def fit_crf(lines: LineFeatures, labels: np.ndarray, ridge: float) -> LineCrf:
    """Fit the CRF so that each text's :func:`good_line_fraction` predicts its label.

    Line states are latent, so a bad text may contain good lines and vice versa. The gradient is a finite
    difference of the expected features, with the line scores perturbed along the loss gradient
    (Domke, 2010). This costs one extra forward-backward pass.
    """
    num_features = len(LINE_FEATURE_NAMES)
    if not len(lines.owner):
        return LineCrf(
            np.zeros(num_features), np.zeros((3, num_features)), 0.0, np.zeros((2, 2))
        )
    lines = LineFeatures(
        lines.owner, lines.number, lines.length, lines.figures.astype(float)
    )
    centre = lines.figures.mean(axis=0)
    scale = np.maximum(lines.figures.std(axis=0), 0.1)
    line_weights = lines.length / np.bincount(lines.owner, lines.length)[lines.owner]
    has_previous = lines.follows

    def build_crf(parameters: np.ndarray) -> LineCrf:
        weights = parameters[:-5].reshape(3, num_features) / scale
        return LineCrf(centre, weights, parameters[-5], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        crf = build_crf(parameters)
        scores = crf.line_scores(lines)
        good_probs, transition_counts = forward_backward(
            scores, crf.transitions, has_previous
        )
        loss, loss_grad = noisy_log_loss(
            good_line_fraction(lines, good_probs, len(labels)), labels
        )

        eps = 1e-7
        perturbed = forward_backward(
            scores + eps * loss_grad[lines.owner] * line_weights,
            crf.transitions,
            has_previous,
        )
        score_grad = (perturbed[0] - good_probs) / eps
        transition_grad = (perturbed[1] - transition_counts) / eps
        context_grad = np.stack(
            [
                np.roll(score_grad * has_previous, -1),
                score_grad,
                np.roll(score_grad, 1) * has_previous,
            ]
        )
        weight_grad = (
            context_grad @ lines.figures - np.outer(context_grad.sum(axis=1), centre)
        ) / scale
        gradient = np.concatenate(
            [weight_grad.ravel(), [score_grad.sum()], transition_grad.ravel()]
        )
        return (
            loss + ridge * (parameters @ parameters),
            gradient + 2 * ridge * parameters,
        )

    return build_crf(
        minimise(objective, np.zeros(3 * num_features + 5), tolerance=1e-3)
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good and the expected transition counts.

    ``scores`` holds the per-line log odds. All texts are concatenated into one chain, with zero transition
    weights where ``has_previous`` is false, that is, at the first line of each text.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    potentials = np.where(has_previous, np.exp(transitions)[:, :, None], 1.0)
    potentials[:, 1] *= np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    max_lines = np.diff(np.flatnonzero(~has_previous), append=len(has_previous)).max()
    forward = _compute_messages(potentials, max_lines)
    backward = _compute_messages(potentials.transpose(1, 0, 2)[:, :, ::-1], max_lines)[
        :, ::-1
    ]
    pair_marginals = forward[:, None] * potentials * backward[None]
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    return pair_marginals[:, 1].sum(axis=0), pair_marginals @ has_previous


def _compute_messages(potentials: np.ndarray, max_lines: int) -> np.ndarray:
    """Return the incoming message (relative state weights) at each position in the chain.

    A prefix scan doubles the span of the matrix products, so even long texts need few vectorised passes.
    """
    products, span = potentials.copy(), 1
    while span < max_lines:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return np.concatenate([np.ones((2, 1)), products.sum(axis=0)[:, :-1]], axis=1)
