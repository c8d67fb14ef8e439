"""NumPy reference implementations used to validate the distributed ML algorithms."""

import numpy as np

L1_RATIO = 0.8


def sigmoid(margins):
    return 0.5 * (1 + np.tanh(margins / 2))


def fit_standard_scaler(features, sample_weights=None):
    """Return each feature's mean and standard deviation (1 for constant features)."""
    mean = np.average(features, axis=0, weights=sample_weights)
    std = np.sqrt(np.cov(features.T, aweights=sample_weights).diagonal())
    return mean, np.where(np.ptp(features, axis=0) > 0, std, 1)


def _fit_elastic_net(
    features, targets, inverse_link, reg_param, sample_weights, n_steps
):
    """Fit by accelerated proximal gradient and return a margin function and the coefficients."""
    sample_weights = (
        np.full(len(features), 1 / len(features))
        if sample_weights is None
        else sample_weights
    )
    mean, std = fit_standard_scaler(features, sample_weights)

    def build_design_matrix(rows):
        return np.column_stack([np.ones(len(rows)), (rows - mean) / std])

    matrix = build_design_matrix(features)
    step_size = 2 / np.linalg.norm(matrix * np.sqrt(sample_weights)[:, None], 2) ** 2
    coefs = lookahead = np.zeros((matrix.shape[1], targets.shape[1]))
    for step in range(n_steps):
        updated = lookahead - step_size * (
            matrix.T
            @ (sample_weights[:, None] * (inverse_link(matrix @ lookahead) - targets))
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * reg_param * L1_RATIO, 0
        )
        updated[1:] = thresholded[1:] / (1 + step_size * reg_param * (1 - L1_RATIO))
        coefs, lookahead = updated, updated + step / (step + 3) * (updated - coefs)
    return lambda rows: build_design_matrix(rows) @ coefs, coefs


def fit_logistic(features, labels, reg_param=0.02, sample_weights=None):
    """Fit logistic regression and return a probability function and standardised coefficients."""
    predict_margins, coefs = _fit_elastic_net(
        features, labels[:, None], sigmoid, reg_param, sample_weights, 1_500
    )
    return lambda rows: sigmoid(predict_margins(rows)[:, 0]), coefs[1:, 0]


def fit_multinomial(features, labels, reg_param=0.02):
    """Fit multinomial logistic regression and return a function that predicts class labels."""

    def softmax(margins):
        exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
        return exp_margins / exp_margins.sum(axis=1, keepdims=True)

    classes = np.unique(labels)
    predict_margins, _ = _fit_elastic_net(
        features, labels[:, None] == classes, softmax, reg_param, None, 800
    )
    return lambda rows: classes[predict_margins(rows).argmax(axis=1)]


def compute_objective(probabilities, labels, scaled_coefs, reg_param=0.02):
    loss = -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    l1 = np.abs(scaled_coefs).sum()
    squared_l2 = (scaled_coefs**2).sum()
    penalty = L1_RATIO * l1 + (1 - L1_RATIO) / 2 * squared_l2
    return loss + reg_param * penalty


def hard_auc(labels, predictions):
    return (predictions[labels == 1].mean() + 1 - predictions[labels == 0].mean()) / 2


def count_gini_tree_correct(features, labels, max_depth):
    """Count training rows correctly classified by a greedy Gini tree with exact thresholds."""
    n_rows, n_positive = len(labels), labels.sum()
    if max_depth == 0 or n_positive in (0, n_rows):
        return max(n_positive, n_rows - n_positive)
    sort_indices = features.argsort(axis=0)
    sorted_features = np.take_along_axis(features, sort_indices, axis=0)
    n_left = np.arange(1, n_rows)[:, None]
    n_pos_left = labels[sort_indices].cumsum(axis=0)[:-1]
    n_pos_right = n_positive - n_pos_left
    impurity = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / (n_rows - n_left)
    )
    impurity[sorted_features[:-1] == sorted_features[1:]] = np.inf
    split_index, feature_index = np.unravel_index(impurity.argmin(), impurity.shape)
    left_mask = (
        features[:, feature_index] <= sorted_features[split_index, feature_index]
    )
    child_masks = left_mask, ~left_mask
    return sum(
        count_gini_tree_correct(features[mask], labels[mask], max_depth - 1)
        for mask in child_masks
    )


def squared_distances(points, centroids):
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def k_means_cost(points, k, seed):
    """Run Lloyd's algorithm with k-means++ initialisation and return the total squared distance."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        min_sq_dists = squared_distances(points, centroids).min(axis=1).clip(min=0)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
        )
    assignments = None
    while not np.array_equal(
        assignments, nearest := squared_distances(points, centroids).argmin(axis=1)
    ):
        assignments = nearest
        centroids = np.array(
            [
                points[assignments == cluster_id].mean(axis=0)
                for cluster_id in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()
