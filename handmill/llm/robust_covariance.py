"""Per-group minimum covariance determinant (MCD) estimation, using only built-in expressions.

A group's estimate is the mean and covariance of the fixed-size subset of its vectors with the
smallest covariance determinant. It is found by concentration steps (Rousseeuw and Van Driessen,
1999) from two deterministic initial estimates, then reweighted. Each step is one aggregation over
all groups, with map-side partial sums per distance bin, so no group is ever sorted or collected.

Every covariance is regularised by adding the identity matrix. Scale the vectors so that 1 is the
smallest meaningful standard deviation; near-constant features are then handled safely.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from handmill.functions.columns import named_exprs
from handmill.llm.chi_square import chi_square_cdf, chi_square_quantile
from handmill.operators.salting import salted_join
from handmill.storage.scratch import materialize

# Each estimate takes a few hundred bytes. Above this limit, a salted join replaces the broadcast.
MAX_BROADCAST_GROUPS = 20_000

_BINS_PER_LOG_UNIT = 50
_REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class CovarianceEstimates:
    """The `centre`, inverse covariance (`precision`) and `log_det` for each `scope`."""

    rows: DataFrame
    dimensions: int
    groups: int

    def with_distance(self, vectors: DataFrame, how: str = "inner") -> DataFrame:
        """Join estimates on `scope` and add the squared Mahalanobis `distance` of each `vector`."""
        if self.groups <= MAX_BROADCAST_GROUPS:
            joined = vectors.join(broadcast(self.rows), "scope", how)
        else:
            joined = salted_join(vectors, self.rows, ["scope"], vectors.columns, how)
        terms = [
            f"{1 if i == j else 2} * precision[{i * self.dimensions + j}]"
            f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(range(self.dimensions), 2)
        ]
        return joined.withColumn("distance", expr(" + ".join(terms)))


@dataclass(frozen=True)
class MinimumCovarianceDeterminant:
    """MCD estimator that tolerates an outlier fraction of up to 1 - `support` in each group.

    Groups with fewer than `min_rows` vectors get no estimate. Iteration stops when no log
    determinant decreases by more than `tolerance`.
    """

    dimensions: int
    support: float = 0.6
    min_rows: int = 100
    tolerance: float = 0.02

    def fit(self, vectors: DataFrame) -> CovarianceEstimates:
        """Fit an estimate per `scope` from the `vector` column. Materialize `vectors` first."""
        initial = materialize(self._starts(vectors))
        n_groups = initial.where("start = 0").count()
        current = CovarianceEstimates(initial, self.dimensions, n_groups)
        while not current.rows.where(f"gain > {self.tolerance}").isEmpty():
            current = CovarianceEstimates(
                materialize(self._step(vectors, current)), self.dimensions, n_groups
            )

        has_min_determinant = (
            "row_number() OVER (PARTITION BY scope ORDER BY log_det, start) = 1"
        )
        best = current.rows.withColumn("is_best", expr(has_min_determinant)).where(
            "is_best"
        )
        inliers = (
            CovarianceEstimates(best, self.dimensions, n_groups)
            .with_distance(vectors)
            .where(
                f"distance <= {chi_square_quantile(_REWEIGHTING_QUANTILE, self.dimensions)}D"
            )
        )
        sums = inliers.groupBy("scope").agg(*named_exprs(**self._sums()))
        reweighted = self._estimate(sums, _REWEIGHTING_QUANTILE, "scope")
        return CovarianceEstimates(materialize(reweighted), self.dimensions, n_groups)

    def _starts(self, vectors: DataFrame) -> DataFrame:
        """Build two median-centred initial estimates: one spherical and one scaled by the IQR."""
        # Rounding limits the number of distinct values the exact percentile has to count.
        quartiles = ", ".join(
            f"percentile(rint(10 * vector[{i}]) / 10, array(0.25, 0.5, 0.75))"
            for i in range(self.dimensions)
        )
        inverse_variances = [
            (
                f"1 / (1 + start * pow(quartiles[{i}][2] - quartiles[{i}][0], 2))"
                if i == j
                else "0D"
            )
            for i, j in product(range(self.dimensions), repeat=2)
        ]
        return (
            vectors.groupBy("scope")
            .agg(*named_exprs(quartiles=f"array({quartiles})", size="count(*)"))
            .where(f"size >= {self.min_rows}")
            .selectExpr("*", "explode(array(0, 1)) AS start")
            .selectExpr(
                "scope",
                "start",
                "transform(quartiles, three -> three[1]) AS centre",
                f"array({', '.join(inverse_variances)}) AS precision",
                "double('inf') AS log_det",
                "double('inf') AS gain",
            )
        )

    def _step(self, vectors: DataFrame, current: CovarianceEstimates) -> DataFrame:
        """Refit on the nearest vectors, giving the boundary bin a fractional weight."""
        group_keys = ("scope", "start", "last_log_det")
        sum_exprs = self._sums()
        bins = (
            current.with_distance(vectors)
            .withColumnRenamed("log_det", "last_log_det")
            .groupBy(
                *group_keys,
                *named_exprs(bin=f"floor({_BINS_PER_LOG_UNIT} * log1p(distance))"),
            )
            .agg(*named_exprs(**sum_exprs))
        )
        window_spec = f"PARTITION BY {', '.join(group_keys)}"
        preceding_count = f"sum(n) OVER ({window_spec} ORDER BY bin) - n"
        support_size = f"{self.support}D * sum(n) OVER ({window_spec})"
        support_sums = (
            bins.selectExpr(
                "*", f"least(1, ({support_size} - ({preceding_count})) / n) AS part"
            )
            .where("part > 0")
            .groupBy(*group_keys)
            .agg(*named_exprs(**{name: f"sum(part * {name})" for name in sum_exprs}))
        )
        estimates = self._estimate(support_sums, self.support, *group_keys)
        return estimates.withColumn("gain", expr("last_log_det - log_det")).drop(
            "last_log_det"
        )

    def _sums(self) -> dict[str, str]:
        """Return the aggregate expressions needed to compute a mean and covariance."""
        pairs = combinations_with_replacement(range(self.dimensions), 2)
        return {
            "n": "count(*)",
            **{f"sum_{i}": f"sum(vector[{i}])" for i in range(self.dimensions)},
            **{f"sum_{i}_{j}": f"sum(vector[{i}] * vector[{j}])" for i, j in pairs},
        }

    def _estimate(self, sums: DataFrame, fraction: float, *keys: str) -> DataFrame:
        """Compute estimates from the sums over the nearest `fraction` of each group's vectors."""
        size = self.dimensions
        # Trimming the farthest vectors shrinks the covariance of normal data by this factor.
        shrinkage = (
            chi_square_cdf(chi_square_quantile(fraction, size), size + 2) / fraction
        )
        covariance = ", ".join(
            f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n / {shrinkage}D"
            f" + {int(i == j)}"
            for i, j in product(range(size), repeat=2)
        )
        centre = ", ".join(f"sum_{i} / n" for i in range(size))
        inverse = _invert_matrix(f"array({covariance})", size)
        return sums.select(
            *keys, *named_exprs(centre=f"array({centre})", inverse=inverse)
        ).selectExpr(*keys, "centre", "inverse.cells AS precision", "inverse.log_det")


def _invert_matrix(matrix: str, size: int) -> str:
    """Build SQL that inverts a row-major, positive definite matrix by Gauss-Jordan elimination."""
    row = f"(place DIV {size})"
    column = f"(place % {size})"
    pivot = f"m.cells[k * {size + 1}]"
    pivot_column_cell = f"m.cells[int({row}) * {size} + k]"
    pivot_row_cell = f"m.cells[k * {size} + {column}]"
    return f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', {matrix}, 'log_det', 0D),
        (m, k) -> named_struct(
            'cells', transform(m.cells, (cell, place) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / cell
                WHEN {row} = k THEN cell / {pivot}
                WHEN {column} = k THEN -cell / {pivot}
                ELSE cell - {pivot_column_cell} * {pivot_row_cell} / {pivot} END),
            'log_det', m.log_det + ln({pivot})))"""
