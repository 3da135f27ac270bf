"""Logistic regression adjusted by each player's label history in the same situation."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from handmill.functions.columns import flag, named_exprs
from handmill.operators.salting import salted_join
from handmill.session import run_concurrently
from handmill.storage.scratch import materialize
from handmill.storage.warehouse import LEARNED, Warehouse


@dataclass(frozen=True)
class Classifier:
    """Predicts a `label` from 0 to `classes` - 1 for rows with a `player_id` and a `situation`.

    `situation` is an index below `situations`. `features` are SQL expressions with a small value
    range; nulls are treated as 0. Features are quantised to `resolution` steps per unit, so the
    training set aggregates to a bounded number of weighted rows and the cost of each iteration
    (at most `max_iterations`) does not grow with the data.

    The regression's odds for each class are then multiplied by the player's rate for that class
    relative to the situation's base rate. Player counts are smoothed with `prior_examples`
    pseudo-observations at the base rate; use a large value when labels are noisy.

    The fitted model is stored as two tables in the learned layer: weights and per-player counts.
    """

    name: str
    classes: int
    situations: int
    features: Mapping[str, str]
    prior_examples: int
    regularisation: float
    resolution: int = 4
    max_iterations: int = 20

    def fit(self, examples: DataFrame, warehouse: Warehouse) -> None:
        """Fit the model on labelled examples and save it. `examples` is scanned twice."""
        model, base_rates = run_concurrently(
            warehouse.spark,
            [
                lambda: self._regress(examples),
                lambda: self._store_records(examples, warehouse),
            ],
        )
        weights = {
            "inputs": list(self._inputs),
            "intercepts": model.interceptVector.toArray().tolist(),
            "coefficients": model.coefficientMatrix.toArray().tolist(),
            "base_rates": base_rates,
        }
        warehouse.table(LEARNED, f"{self.name}_weights").replace(
            warehouse.spark.createDataFrame(pa.Table.from_pylist([weights]))
        )

    def score(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Add per-class `probabilities` using the saved model. `df` is scanned twice."""
        weights = warehouse.table(LEARNED, f"{self.name}_weights").read().first()
        if weights.inputs != list(self._inputs):
            raise ValueError(
                f"the stored {self.name} model was fitted with other features"
            )
        player_counts = warehouse.table(LEARNED, f"{self.name}_records").read()

        def odds_expr(label: int) -> str:
            coefficients = zip(weights.inputs, weights.coefficients[label])
            terms = (f"{coefficient}D * _{name}" for name, coefficient in coefficients)
            base_rate = f"{_sql_array(f'{rates[label]}D' for rates in weights.base_rates)}[situation]"
            player_factor = (
                f"coalesce(record[{label}], 0) / {base_rate} + {self.prior_examples}"
            )
            return f"exp({weights.intercepts[label]}D + {' + '.join(terms)}) * ({player_factor})"

        labels = range(self.classes)
        total_odds = " + ".join(f"odds[{label}]" for label in labels)
        probabilities = _sql_array(
            f"odds[{label}] / ({total_odds})" for label in labels
        )
        return (
            salted_join(
                df, player_counts, ["player_id", "situation"], df.columns, "left"
            )
            .selectExpr(
                "*", *(f"{expr} AS _{name}" for name, expr in self._inputs.items())
            )
            .selectExpr("*", f"{_sql_array(map(odds_expr, labels))} AS odds")
            .selectExpr(*df.columns, f"{probabilities} AS probabilities")
        )

    @property
    def _inputs(self) -> dict[str, str]:
        indicators = {
            f"situation_{s}": flag(f"situation = {s}") for s in range(self.situations)
        }
        return {
            name: f"coalesce(rint(({feature}) * {self.resolution}D), 0) * {1 / self.resolution}D"
            for name, feature in {**indicators, **self.features}.items()
        }

    def _regress(self, examples: DataFrame) -> LogisticRegressionModel:
        weighted_df = examples.groupBy(
            "label", *named_exprs(inputs=_sql_array(self._inputs.values()))
        ).count()
        # Add one all-zero example per class so the fit is defined even with little or no data.
        padding_df = examples.sparkSession.range(
            self.classes, numPartitions=1
        ).selectExpr("int(id)", f"array_repeat(0D, {len(self._inputs)})", "1L")
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=self.regularisation,
            maxIter=self.max_iterations,
            tol=1e-4,
        )
        train_df = materialize(weighted_df).union(padding_df)
        return estimator.fit(
            train_df.withColumn("features", array_to_vector(col("inputs")))
        )

    def _store_records(
        self, examples: DataFrame, warehouse: Warehouse
    ) -> list[list[float]]:
        """Save per-player class counts and return smoothed class base rates for each situation."""
        labels = range(self.classes)
        player_counts = warehouse.table(LEARNED, f"{self.name}_records").replace(
            examples.groupBy("player_id", "situation").agg(
                *named_exprs(
                    record=_sql_array(f"count_if(label = {label})" for label in labels)
                )
            )
        )
        sums = _sql_array(f"sum(record[{label}])" for label in labels)
        totals = dict(
            player_counts.groupBy("situation").agg(*named_exprs(counts=sums)).collect()
        )
        counts = [
            totals.get(situation, [0] * self.classes)
            for situation in range(self.situations)
        ]
        return [[(n + 1) / (sum(row) + self.classes) for n in row] for row in counts]


def _sql_array(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"
