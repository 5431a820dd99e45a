"""A naive Bayes classifier over binned features.

Training is a single count aggregation, so it needs no caching and produces the same model regardless
of partitioning. The model compiles to a SQL expression, so scoring needs no joins or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from beaconry.operators.relational import aggregate


@dataclass(frozen=True)
class Feature:
    """A numeric expression with equal-width bins from ``low`` to ``high``, plus underflow, overflow and null bins."""

    value: str
    low: float
    high: float
    bins: int

    @property
    def slots(self) -> int:
        return self.bins + 3

    @property
    def slot(self) -> str:
        bin_expr = f"width_bucket(double({self.value}), {self.low}D, {self.high}D, {self.bins})"
        return f"int(coalesce({bin_expr}, {self.slots - 1}))"


@dataclass(frozen=True)
class NaiveBayes:
    features: Sequence[Feature]
    labels: Sequence[int]
    log_priors: np.ndarray
    log_likelihoods: Sequence[np.ndarray]

    @classmethod
    def train(
        cls, examples: DataFrame, features: Sequence[Feature], label: str
    ) -> NaiveBayes:
        """Fit the model. Labels must fit in a byte, which together with the bins bounds the rows collected to the driver."""
        binned = examples.selectExpr(
            f"tinyint({label}) AS label",
            f"posexplode(array({', '.join(f.slot for f in features)})) AS (feature, slot)",
        )
        counts = aggregate(
            binned, ["label", "feature", "slot"], "count(*) AS examples"
        ).collect()
        labels = sorted({row.label for row in counts})
        count_tables = [np.zeros((len(labels), feature.slots)) for feature in features]
        for row in counts:
            count_tables[row.feature][labels.index(row.label), row.slot] = row.examples
        label_counts = count_tables[0].sum(axis=1)
        # Additive smoothing: spread one pseudocount per label over all bins so unseen values have non-zero likelihood.
        likelihoods = [
            (table + 1 / table.shape[1]) / (label_counts[:, None] + 1)
            for table in count_tables
        ]
        return cls(
            features,
            labels,
            np.log(label_counts),
            [np.log(table) for table in likelihoods],
        )

    def with_evidence(self, df: DataFrame) -> DataFrame:
        """Add the bin index columns required by :meth:`best_label` and :meth:`probability`."""
        return df.selectExpr(
            "*",
            *(f"{feature.slot} AS slot_{i}" for i, feature in enumerate(self.features)),
        )

    def best_label(self) -> str:
        """Return a SQL expression for the most likely label (the lowest on ties), or null if the model is empty."""
        if not self.labels:
            return "int(NULL)"
        candidates = ", ".join(
            f"struct(-({self._log_score(label)}) AS cost, {label} AS label)"
            for label in self.labels
        )
        return f"array_min(array({candidates})).label"

    def probability(self, label: int) -> str:
        """Return a SQL expression for a label's posterior probability, or 0 if it was not seen in training."""
        if label not in self.labels:
            return "0D"
        posterior_ratios = [
            f"exp({self._log_score(other)} - ({self._log_score(label)}))"
            for other in self.labels
            if other != label
        ]
        return f"1 / ({' + '.join(['1D', *posterior_ratios])})"

    def _log_score(self, label: int) -> str:
        label_index = self.labels.index(label)
        terms = [
            f"array({', '.join(f'{weight:.6f}D' for weight in table[label_index])})[slot_{i}]"
            for i, table in enumerate(self.log_likelihoods)
        ]
        return " + ".join([f"{self.log_priors[label_index]:.6f}D", *terms])
