"""Multi-label text classification with one logistic regression per labelled defect.

Features are computed over the full text: a few text-shape statistics, plus hashed words and word stems. Each hashed
feature is scaled by its log-count ratio for the defect (Wang and Manning, "Baselines and bigrams"). The scale is zero
unless a likelihood-ratio test finds the feature significantly more frequent in texts with that defect.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import blocks

FEATURE_BITS = 24
STEM_BYTES = 4
# Chi-squared critical value for p = 0.001 with one degree of freedom.
CHI_SQUARED_THRESHOLD = 10.83
_PROSE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    "!?",
    _PROSE_MARKS,
    "".join(set(punctuation) - set(_PROSE_MARKS + "!?")),
)
_SHAPES = len(_CHARACTER_CLASSES) + 3
_RIDGE = 0.003
# Count repeated bigrams within chunks of this many words, since the whole-text repetition rate grows with length.
_CHUNK_WORDS = 128


class _Features:
    """Feature extractor for a block of texts, using hashed words and stems."""

    def __init__(self, block: pa.Table) -> None:
        self.texts = blocks.get_texts(block)
        words, offsets = blocks.split_words(self.texts)
        encoded = words.dictionary_encode()
        self.tokens = encoded.indices.to_numpy()
        self.owners = blocks.offsets_to_run_ids(offsets)
        self.sizes = np.diff(offsets)
        normalized = pc.ascii_trim(pc.ascii_lower(encoded.dictionary), punctuation)
        forms = normalized, pc.binary_slice(normalized.cast(pa.binary()), 0, STEM_BYTES)
        shift = np.uint64(64 - FEATURE_BITS)
        self.hashes = [
            (blocks.hash_strings(form, seed) >> shift).view(np.int64)
            for seed, form in enumerate(forms)
        ]

    def occurrences(
        self, features: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, feature id, count) arrays, optionally restricted to ``features``."""
        keys = []
        for hashes in self.hashes:
            selected = (
                slice(None)
                if features is None
                else np.isin(hashes, features)[self.tokens]
            )
            keys.append(
                self.owners[selected] << FEATURE_BITS | hashes[self.tokens[selected]]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return keys >> FEATURE_BITS, keys & (1 << FEATURE_BITS) - 1, counts

    def design(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the design matrix in COO format (rows, columns, values): shape features, then term frequencies."""
        doc_idx, feature_ids, counts = self.occurrences(features)
        rows, columns = np.divmod(np.arange(len(self.texts) * _SHAPES), _SHAPES)
        return (
            np.concatenate([rows, doc_idx]),
            np.concatenate([columns, _SHAPES + np.searchsorted(features, feature_ids)]),
            np.concatenate(
                [self._shapes().ravel(), _bucketize_ratio(counts, self.sizes[doc_idx])]
            ),
        )

    def _shapes(self) -> np.ndarray:
        """Compute ratios of character classes, consecutive duplicate words and repeated bigrams, plus an intercept."""
        data, offsets = blocks.to_byte_buffer(self.texts)
        ratios = []
        for char_class in _CHARACTER_CLASSES:
            positions = np.flatnonzero(
                np.isin(np.arange(256), list(char_class.encode()))[data]
            )
            ratios.append(
                _bucketize_ratio(
                    np.diff(np.searchsorted(positions, offsets)),
                    np.diff(offsets),
                    damping=50,
                )
            )
        bigram_starts = np.flatnonzero(self.owners[1:] == self.owners[:-1])
        doc_idx = self.owners[bigram_starts]
        first = self.tokens[bigram_starts]
        second = self.tokens[bigram_starts + 1]
        chunk_idx = (
            bigram_starts - blocks.lengths_to_offsets(self.sizes)[doc_idx]
        ) // _CHUNK_WORDS
        hashes = blocks.hash_pairs(
            chunk_idx, first.astype(np.int64) << 32 | second
        ) >> np.uint64(24)
        bigram_keys = np.sort(doc_idx << 40 | hashes.view(np.int64))
        for repeat_doc_idx in (
            doc_idx[first == second],
            bigram_keys[~blocks.run_start_mask(bigram_keys)] >> 40,
        ):
            ratios.append(
                _bucketize_ratio(
                    np.bincount(repeat_doc_idx, minlength=len(self.sizes)), self.sizes
                )
            )
        return np.column_stack([*ratios, np.ones(len(self.sizes))])


@dataclass(frozen=True)
class DefectClassifier:
    """A fitted classifier. Its size is bounded by the number of hashed features.

    Attributes:
        features: Hashed feature ids selected for at least one defect, in ascending order.
        weights: One row of coefficients per defect: shape features first, then hashed features.
        sound_rate: Smoothed fraction of training texts with no defect.
    """

    defects: Sequence[str]
    features: np.ndarray
    weights: np.ndarray
    sound_rate: float

    @classmethod
    def fit(cls, train_df: DataFrame, defects: Sequence[str]) -> "DefectClassifier":
        """Fit on a materialized DataFrame of bounded size, with ``text`` and a boolean label column per defect.

        A defect with no positive training examples is never predicted.
        """
        count_exprs = [
            f"count_if({defect})"
            for defect in (*defects, f"NOT ({' OR '.join(defects)})")
        ]
        total, *positive_counts, num_clean = train_df.selectExpr(
            "count(*)", *count_exprs
        ).first()
        features, scales = _select_significant_features(
            train_df, defects, positive_counts, total
        )

        def featurize_block(_: int, block: pa.Table) -> pa.Table:
            rows, columns, values = _Features(block).design(features)
            order = np.argsort(rows, kind="stable")
            offsets = blocks.lengths_to_offsets(np.bincount(rows))
            entries = pa.StructArray.from_arrays(
                [np.int32(columns[order]), np.float32(values[order])], ["col", "value"]
            )
            return block.select(defects).append_column(
                "cells", pa.ListArray.from_arrays(offsets, entries)
            )

        schema = ", ".join(
            [
                *(f"{name} boolean" for name in defects),
                "cells array<struct<col: int, value: float>>",
            ]
        )
        matrix = blocks.map_blocks(train_df, featurize_block, schema).toArrow()
        rows = np.repeat(
            np.arange(total, dtype=np.int32),
            pc.list_value_length(matrix["cells"]).to_numpy(),
        )
        columns, values = (
            field.to_numpy() for field in pc.list_flatten(matrix["cells"]).flatten()
        )
        weights = np.zeros((len(defects), _SHAPES + len(features)))
        weights[:, _SHAPES - 1] = -30
        for defect_weights, defect, num_positive, scale in zip(
            weights, defects, positive_counts, scales, strict=True
        ):
            if num_positive:
                scale = np.concatenate([np.ones(_SHAPES), scale])
                nonzero_idx = np.flatnonzero(scale[columns])
                entries = (
                    rows[nonzero_idx],
                    columns[nonzero_idx],
                    values[nonzero_idx] * scale[columns[nonzero_idx]],
                )
                defect_weights[:] = scale * _fit_logistic(
                    *entries, matrix[defect].to_numpy(), len(scale)
                )
        return cls(tuple(defects), features, weights, (num_clean + 1) / (total + 2))

    def log_odds(self, block: pa.Table) -> np.ndarray:
        """Return the predicted log odds, with one row per defect and one column per text."""
        rows, columns, values = _Features(block).design(self.features)
        return np.array(
            [
                np.bincount(rows, values * defect_weights[columns])
                for defect_weights in self.weights
            ]
        )


def _bucketize_ratio(
    counts: np.ndarray, totals: np.ndarray, damping: int = 10
) -> np.ndarray:
    """Return the ratio scaled by 10, damped towards zero for very short texts, where it is noisy."""
    return 10 * counts / (totals + damping)


def _select_significant_features(
    train_df: DataFrame,
    defects: Sequence[str],
    positive_counts: Sequence[int],
    total: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features significantly overrepresented in at least one defect, and their log ratios per defect."""

    def count_doc_frequencies(_: int, block: pa.Table) -> pa.Table:
        doc_idx, feature_ids, _ = _Features(block).occurrences()
        features, inverse, counts = np.unique(
            feature_ids, return_inverse=True, return_counts=True
        )
        defect_counts = {
            name: np.bincount(
                inverse[block[name].to_numpy()[doc_idx]], minlength=len(counts)
            )
            for name in defects
        }
        return pa.table({"feature": features, "texts": counts, **defect_counts})

    def build_log_ratio_expr(defect: str, num_positive: int) -> str:
        negative_freq = f"(texts - {defect})"
        num_negative = total - num_positive
        contingency_cells = (
            (defect, f"texts * {num_positive}D"),
            (negative_freq, f"texts * {num_negative}D"),
            (f"({num_positive} - {defect})", f"({total} - texts) * {num_positive}D"),
            (
                f"({num_negative} - {negative_freq})",
                f"({total} - texts) * {num_negative}D",
            ),
        )
        g_statistic = " + ".join(
            f"IF({n} > 0, 2 * {n} * ln({n} * {total} / ({margin_product})), 0)"
            for n, margin_product in contingency_cells
        )
        log_ratio = f"ln(({defect} + 0.5D) / {num_positive + 1}) - ln(({negative_freq} + 0.5D) / {num_negative + 1})"
        return f"IF({g_statistic} >= {CHI_SQUARED_THRESHOLD}, greatest({log_ratio}, 0), 0) AS {defect}"

    schema = ", ".join(f"{name} long" for name in ("feature", "texts", *defects))
    sum_aggs = [F.sum(name).alias(name) for name in ("texts", *defects)]
    counts_df = (
        blocks.map_blocks(train_df, count_doc_frequencies, schema)
        .groupBy("feature")
        .agg(*sum_aggs)
    )
    scales_df = counts_df.selectExpr(
        "feature", *map(build_log_ratio_expr, defects, positive_counts)
    )
    significant = (
        scales_df.filter(" OR ".join(f"{defect} > 0" for defect in defects))
        .toArrow()
        .sort_by("feature")
    )
    return significant["feature"].to_numpy(), [
        significant[defect].to_numpy() for defect in defects
    ]


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> np.ndarray:
    """Minimize the L2-regularized log loss with Newton's method, until the relative improvement is negligible."""

    def matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * vector[columns], len(labels))

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * vector[rows], num_features)

    def compute_loss(vector: np.ndarray) -> float:
        return (
            np.logaddexp(0, np.where(labels, -1, 1) * matvec(vector)).sum()
            + _RIDGE / 2 * vector @ vector
        )

    weights = np.zeros(num_features)
    while True:
        probabilities = np.exp(-np.logaddexp(0, -matvec(weights)))
        curvature = probabilities * (1 - probabilities)
        residual = rmatvec(labels - probabilities) - _RIDGE * weights
        # Approximate the Newton step with the conjugate gradient method.
        step = np.zeros(num_features)
        direction = residual.copy()
        squared_norm = residual @ residual
        tolerance = squared_norm / 100
        while squared_norm > tolerance:
            hessian_product = (
                rmatvec(curvature * matvec(direction)) + _RIDGE * direction
            )
            step_size = squared_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / squared_norm * direction
            squared_norm = residual @ residual
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss <= 1e-4 * prev_loss:
            return weights
