"""Z-score standardization and its inverse transform."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_columns(num_features: int) -> list[Column]:
    """Return one column per element of the ``features`` array."""
    return [F.get("features", axis) for axis in range(num_features)]


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each column's mean and population standard deviation."""

    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[Column]) -> "Scaler | None":
        """Compute the statistics of ``columns`` in one pass. Return ``None`` for empty input."""

        def compute_stats(column: Column) -> Column:
            # Rounding error must not give a constant column a tiny standard deviation, which scaling would amplify.
            is_constant = F.min(column) == F.max(column)
            return F.when(is_constant, F.array(F.min(column), F.lit(0.0))).otherwise(
                F.array(F.avg(column), F.stddev_pop(column))
            )

        means, stddevs = zip(
            *df.agg(*map(compute_stats, columns)).collect()[0], strict=True
        )
        return None if means[0] is None else cls(list(means), list(stddevs))

    def standardize(
        self, columns: Sequence[Column], drop_constants: bool = False
    ) -> list[Column]:
        """Convert columns to z-scores. Constant columns are only centered, or set to zero with ``drop_constants``."""
        return [
            (
                F.lit(0.0)
                if drop_constants and not stddev
                else (column - mean) / (stddev or 1.0)
            )
            for column, mean, stddev in zip(
                columns, self.means, self.deviations, strict=False
            )
        ]

    def restore(self, standardized: Column, index: int) -> Column:
        """Convert a standardized column back to its original units, using the statistics at ``index``."""
        return standardized * (self.deviations[index] or 1.0) + self.means[index]
