"""Feature scaling and encoding using statistics fitted on the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import finite_or_null
from fitmill.functions.vectors import indicators
from fitmill.models.base import FEATURES, Fitted, Learner
from fitmill.operators.encoding import category_position, vocabulary


@dataclass(eq=False)
class Preparation(Learner):
    """Builds a feature vector from standardised, min-max scaled, one-hot and passthrough columns.

    Unlike MLlib's scalers, it uses the population standard deviation, maps constant columns to 0
    and ignores non-finite values. Categories are sorted by their native data type.

    ``remainder`` is 'drop', or 'passthrough' to append all columns that are neither listed nor in
    ``ignore``. ``unseen`` is 'zeros', or 'error' to fail on categories not seen during training.
    """

    standardize: Sequence[str] = ()
    min_max: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    unchanged: Sequence[str] = ()
    remainder: str = "drop"
    ignore: Sequence[str] = ()
    unseen: str = "zeros"

    def _fit(self, df: DataFrame) -> PreparationModel:
        if self.remainder not in ("drop", "passthrough"):
            raise ValueError(
                f"remainder must be 'drop' or 'passthrough', not {self.remainder!r}"
            )
        if self.unseen not in ("zeros", "error"):
            raise ValueError(f"unseen must be 'zeros' or 'error', not {self.unseen!r}")
        passthrough = list(self.unchanged)
        if self.remainder == "passthrough":
            listed = {
                *self.standardize,
                *self.min_max,
                *self.one_hot,
                *passthrough,
                *self.ignore,
            }
            passthrough += [name for name in df.columns if name not in listed]
        categories = {name: vocabulary(df, name) for name in self.one_hot}
        if not all(categories.values()):
            raise ValueError("there are no training rows to learn the categories from")
        return PreparationModel(
            self._scalings(df), categories, passthrough, self.unseen
        )

    def _scalings(self, df: DataFrame) -> dict[str, list]:
        """Compute the offset and scale of each scaled column in a single aggregation."""
        agg_exprs = []
        for name in [*self.standardize, *self.min_max]:
            value = finite_or_null(name)
            low, high = F.min(value), F.max(value)
            use_zscore = name in self.standardize
            offset, scale = (
                (F.avg(value), F.stddev_pop(value)) if use_zscore else (low, high - low)
            )
            params = F.when(low < high, F.array(offset, scale)).otherwise(
                F.array(low, F.lit(1.0))
            )
            agg_exprs.append(params.alias(name))
        return df.agg(*agg_exprs).first().asDict() if agg_exprs else {}


@dataclass(eq=False)
class PreparationModel(Fitted):
    """Adds the ``features`` vector using fitted scaling parameters and category vocabularies."""

    scalings: dict[str, list]
    categories: dict[str, list]
    unchanged: list[str]
    unseen: str = "zeros"

    def scaled(self, name: str) -> Column:
        """Scale a column, returning null if the value or every training value is non-finite."""
        offset, scale = self.scalings[name]
        return (finite_or_null(name) - F.lit(offset)) / (scale or 1.0)

    def values(self) -> Column:
        """Return the prepared features as a double array, which unlike a vector can hold nulls."""
        arrays = [
            indicators(self._code(c), len(vocab))
            for c, vocab in self.categories.items()
        ]
        if self.scalings:
            arrays.insert(0, F.array(*map(self.scaled, self.scalings)))
        if self.unchanged:
            arrays.append(F.array(*(F.col(c).cast("double") for c in self.unchanged)))
        return F.concat(*arrays) if len(arrays) > 1 else arrays[0]

    def _code(self, name: str) -> Column:
        """Return the category index. Unseen values map to -1 or raise, depending on ``unseen``."""
        index = category_position(name, self.categories[name])
        if self.unseen == "zeros":
            return index
        error = F.raise_error(
            F.format_string("unseen category of %s: %s", F.lit(name), name)
        )
        return F.when(index < 0, error).otherwise(index)

    def _transform(self, df: DataFrame) -> DataFrame:
        df = df.drop(FEATURES)
        scaled_cols = {
            f"_scaled_{i}": self.scaled(name) for i, name in enumerate(self.scalings)
        }
        prepared_df = df.withColumns(scaled_cols)
        input_cols = list(scaled_cols)
        for i, (name, vocab) in enumerate(self.categories.items()):
            # Unseen values map to the last index, which is dropped. The category count metadata
            # saves the encoder a scan, and its sparse vectors make fitting several times faster.
            attrs = {"ml_attr": {"type": "nominal", "num_vals": len(vocab) + 1}}
            index = F.pmod(self._code(name), len(vocab) + 1).alias(
                f"_level_{i}", metadata=attrs
            )
            prepared_df = prepared_df.select("*", index)
            encoder = OneHotEncoder(
                inputCol=f"_level_{i}", outputCol=f"_indicators_{i}"
            )
            prepared_df = encoder.fit(prepared_df).transform(prepared_df)
            input_cols.append(encoder.getOutputCol())
        vec_assembler = VectorAssembler(
            inputCols=[*input_cols, *self.unchanged], outputCol=FEATURES
        )
        temp_cols = prepared_df.columns[len(df.columns) :]
        return vec_assembler.transform(prepared_df).drop(*temp_cols)


def rescaler(divisors: Mapping[str, float]) -> PreparationModel:
    """Create a stage that divides each column by a constant and assembles the feature vector."""
    return PreparationModel(
        {name: [0.0, divisor] for name, divisor in divisors.items()}, {}, []
    )


def assembler(columns: Sequence[str]) -> PreparationModel:
    """Create a stage that assembles columns into the feature vector unchanged."""
    return PreparationModel({}, {}, list(columns))
