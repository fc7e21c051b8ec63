"""Reduce correlated features with principal component analysis (PCA)."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from labtrail.models.moments import Moments
from labtrail.sources.layouts import STUDENT


@dataclass(frozen=True)
class PrincipalComponents:
    """The leading eigenvectors of the feature correlation matrix, stored as columns of `weights`."""

    moments: Moments
    weights: np.ndarray
    variance_shares: list[float]

    @classmethod
    def fit(cls, matrix: DataFrame, min_explained_variance: float = 0.95) -> Self:
        """Fit PCA on `feature_values`, keeping the fewest components that reach the variance target.

        `min_explained_variance` is the required cumulative explained variance ratio. Constant
        features are excluded, so there are no components if all features are constant. Each
        component's sign is chosen so that its largest-magnitude weight is positive.
        """
        if not 0 < min_explained_variance <= 1:
            raise ValueError("The variance to keep is a share above 0 and up to 1.")
        moments = Moments.of(matrix, "feature_values")
        if not moments.places:
            return cls(moments, np.zeros((0, 0)), [])
        eigenvalues, eigenvectors = np.linalg.eigh(moments.correlations)
        variance_ratios = eigenvalues[::-1] / eigenvalues.sum()
        num_components = 1 + np.count_nonzero(
            np.cumsum(variance_ratios)[:-1] < min_explained_variance
        )
        weights = eigenvectors[:, ::-1][:, :num_components]
        signs = np.sign(weights[np.abs(weights).argmax(axis=0), range(num_components)])
        return cls(moments, weights * signs, variance_ratios[:num_components].tolist())

    @property
    def columns(self) -> list[str]:
        """Component column names, in descending order of explained variance."""
        return [f"component_{i + 1}" for i in range(len(self.variance_shares))]

    def project(self, matrix: DataFrame) -> DataFrame:
        """Return each student's component `columns`, standardising with the fitted statistics."""
        if not self.columns:
            return matrix.select(STUDENT)
        feature_indices = self.moments.places
        means = self.moments.means
        weights = self.weights / self.moments.deviations[:, None]

        # Use a UDF because Spark SQL has no matrix product and would interpret each multiplication.
        @arrow_udf("array<double>")
        def project_batch(rows: pa.Array) -> pa.Array:
            values = rows.flatten().to_numpy().reshape(len(rows), -1)
            product = (values[:, feature_indices] - means) @ weights
            offsets = np.arange(0, product.size + 1, product.shape[1], np.int32)
            return pa.ListArray.from_arrays(offsets, product.ravel())

        projected_df = matrix.select(
            STUDENT, project_batch("feature_values").alias("coordinates")
        )
        component_exprs = (
            f"coordinates[{i}] AS {name}" for i, name in enumerate(self.columns)
        )
        return projected_df.selectExpr(STUDENT, *component_exprs)
