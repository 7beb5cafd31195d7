"""Brute-force reference implementations of the library's computations, in plain Python and NumPy."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence

import numpy as np

WHITESPACE_PATTERN = "[ \t\n\v\f\r]+"
PUNCTUATION = ".,;:!?*-()\"'"


def word_count(text: str) -> int:
    return 1 + len(re.findall(WHITESPACE_PATTERN, text))


def tokens(text: str) -> list[str]:
    result = []
    for raw_token in re.split(WHITESPACE_PATTERN, text):
        word = raw_token.strip(PUNCTUATION)
        start = len(raw_token) - len(raw_token.lstrip(PUNCTUATION))
        result += [raw_token[:start], word, raw_token[start + len(word) :]]
    return [token for token in result if token]


def extract_terms(text: str | None, lemmas: Mapping[str, str]) -> list[str]:
    words = (
        raw_token.strip(PUNCTUATION)
        for raw_token in re.split(WHITESPACE_PATTERN, text or "")
    )
    cleaned = (
        re.sub("[^a-zA-Z.-]", "", lemmas.get(word, word)).strip(".-").lower()
        for word in words
    )
    return [term for term in cleaned if term]


def mean_vector(
    words: Sequence[str], vectors: Mapping[str, Sequence[float]]
) -> np.ndarray:
    zeros = np.zeros(len(next(iter(vectors.values()))))
    return np.mean([vectors.get(word, zeros) for word in words], axis=0)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def log_loss(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        np.mean(
            np.logaddexp.reduce(scores, axis=1) - scores[np.arange(len(labels)), labels]
        )
    )


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intercepts and weights that minimise log loss, using Newton's method with step halving."""
    design = np.c_[np.ones(len(features)), features]
    coefficients = np.zeros((3, design.shape[1]))
    for _ in range(30):
        probs = softmax(design @ coefficients.T)
        gradient = (probs - np.eye(3)[labels]).T @ design
        curvature = [
            [probs[:, a] * ((a == b) - probs[:, b]) for b in range(3)] for a in range(3)
        ]
        hessian = np.block(
            [[design.T * weights @ design for weights in row] for row in curvature]
        )
        step = np.linalg.solve(
            hessian + 1e-9 * np.eye(len(hessian)), gradient.ravel()
        ).reshape(3, -1)
        candidates = [coefficients - step / 2**halvings for halvings in range(10)]
        coefficients = min(
            coefficients,
            *candidates,
            key=lambda candidate: log_loss(design @ candidate.T, labels)
        )
    return coefficients[:, 0], coefficients[:, 1:]


def weighted_f1(labels: Sequence[int], predictions: Sequence[int]) -> float:
    actual = Counter(labels)
    predicted = Counter(predictions)
    correct = Counter(
        label for label, prediction in zip(labels, predictions) if label == prediction
    )
    return sum(
        2 * correct[label] / (count + predicted[label]) * count
        for label, count in actual.items()
    ) / len(labels)


def solve_factors(
    ratings: Sequence[tuple], fixed_factors: Mapping, regularisation: float
) -> dict:
    """Solve for each id's least-squares factors, given (id, other id, rating) rows and the other side's factors."""
    observed = defaultdict(list)
    for key, other_key, rating in ratings:
        observed[key].append((fixed_factors[other_key], rating))
    factors = {}
    for key, pairs in observed.items():
        design, targets = map(np.array, zip(*pairs))
        penalty = regularisation * len(pairs) * np.eye(design.shape[1])
        factors[key] = np.linalg.solve(design.T @ design + penalty, design.T @ targets)
    return factors


def rmse(ratings: Sequence[tuple], customers: Mapping, products: Mapping) -> float:
    errors = [
        np.dot(customers[customer], products[product]) - rating
        for customer, product, rating in ratings
    ]
    return float(np.sqrt(np.mean(np.square(errors))))


def als_train_error(
    ratings: Sequence[tuple], rank: int = 10, regularisation: float = 0.01
) -> float:
    """Return the training RMSE after five ALS iterations on (customer, product, rating) rows."""
    rng = np.random.default_rng(1)
    initial_factors = {
        customer: rng.normal(size=rank)
        for customer in sorted({row[0] for row in ratings})
    }
    customers = {
        customer: vector / np.linalg.norm(vector)
        for customer, vector in initial_factors.items()
    }
    by_product = [(product, customer, rating) for customer, product, rating in ratings]
    for _ in range(5):
        products = solve_factors(by_product, customers, regularisation)
        customers = solve_factors(ratings, products, regularisation)
    return rmse(ratings, customers, products)


def top_products(
    customers: Mapping, products: Mapping, k: int, seen: Collection[tuple] = ()
) -> list[tuple]:
    """Score every pair and return each customer's top ``k`` unseen products as (customer, rank, product) rows."""
    recommendations = []
    for customer, factors in sorted(customers.items()):
        scores = {
            product: sum(a * b for a, b in zip(factors, vector))
            for product, vector in products.items()
        }
        ranked = sorted(
            (-score, product)
            for product, score in scores.items()
            if (customer, product) not in seen
        )
        recommendations += [
            (customer, rank, product) for rank, (_, product) in enumerate(ranked[:k], 1)
        ]
    return recommendations
