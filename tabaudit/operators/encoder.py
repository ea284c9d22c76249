"""An encoder of categorical levels that is fitted once, saved, and applied to later deliveries.

Estimator and model are ``pyspark.ml`` stages: they work in a Pipeline and are kept with ``save`` and ``load``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabaudit.sources.tables import collect_small

#: Most levels that an encoder may hold, over all columns.
MAX_LEVELS = 200_000


def indicators_of(levels: Column, value: Column) -> Column:
    """One number per level: 1 where it equals ``value``, else 0."""
    return F.transform(levels, lambda level: level.eqNullSafe(value).cast("double"))


class _Columns(Params):
    """Parameters shared by the estimator and its model."""

    categorical = Param(Params._dummy(), "categorical", "columns encoded as one indicator per level", TypeConverters.toListString)
    numeric = Param(Params._dummy(), "numeric", "columns passed on as numbers, after the indicators", TypeConverters.toListString)


class LevelEncoder(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the levels of each categorical column: all distinct non-null texts, in code-point order."""

    def __init__(self, categorical: list[str] | None = None, numeric: list[str] | None = None):
        super().__init__()
        self._set(categorical=categorical or [], numeric=numeric or [])

    def _fit(self, dataset: DataFrame) -> LevelEncoderModel:
        columns = self.getOrDefault("categorical")
        levels: list[list[str]] = [[] for _ in columns]
        if columns:
            cells = dataset.select(F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in columns])).alias("at", "level"))
            for row in collect_small(cells.where("level is not null").distinct(), MAX_LEVELS):
                levels[row["at"]].append(row.level)
        return LevelEncoderModel(columns, self.getOrDefault("numeric"), [sorted(found) for found in levels])


class LevelEncoderModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features`` and ``unseen`` to rows with the fitted columns.

    features holds a 1 at the row's level of each column and 0 at its others, then the numbers.  unseen names the
    categorical columns whose value is null or was not there when the encoder was fitted; their indicators are all 0.
    """

    levels = Param(Params._dummy(), "levels", "levels of each categorical column, in the order of their indicators", TypeConverters.toList)

    def __init__(self, categorical: list[str] | None = None, numeric: list[str] | None = None, levels: list[list[str]] | None = None):
        super().__init__()
        self._set(categorical=categorical or [], numeric=numeric or [], levels=levels or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicators: list[Column] = []
        unseen: list[Column] = []
        for column, levels in zip(self.getOrDefault("categorical"), self.getOrDefault("levels")):
            known = F.array(*[F.lit(level) for level in levels]).cast("array<string>")
            value = F.col(f"`{column}`").cast("string")
            indicators.append(indicators_of(known, value))
            unseen.append(F.when(~F.coalesce(F.array_contains(known, value), F.lit(False)), F.lit(column)))
        numbers = F.array(*[F.col(f"`{c}`").cast("double") for c in self.getOrDefault("numeric")]).cast("array<double>")
        return dataset.withColumns({"features": F.concat(*indicators, numbers),
                                    "unseen": F.array_compact(F.array(*unseen).cast("array<string>"))})
