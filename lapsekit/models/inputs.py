"""Model inputs: features on scales that suit linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from lapsekit.functions.times import SECONDS_PER_DAY
from lapsekit.operators.features import feature_name
from lapsekit.spec import ChurnSpec


@dataclass(frozen=True)
class ModelInput:
    """One feature column, and the SQL expression that puts it on the scale a model sees."""

    action: str
    family: str
    lookback: int | None
    template: str

    @property
    def name(self) -> str:
        return feature_name(self.action, self.family, self.lookback)

    @property
    def expression(self) -> str:
        return self.template.format(
            value=self.name, count=feature_name(self.action, "count", self.lookback)
        )


_LOG_VALUE = "log1p({value})"
# A mean time grows with the calendar, so models get its distance from the labelled day instead.
_LOG_AGE_IN_DAYS = (
    f"IF({{count}} > 0, log1p(unix_date(day) - {{value}} / {SECONDS_PER_DAY}), 0)"
)
_LOG_DEVIATION_IN_DAYS = f"log1p(sqrt({{value}}) / {SECONDS_PER_DAY})"


def _build_inputs(
    spec: ChurnSpec, templates: Mapping[str, str], lookbacks: Sequence[int | None]
) -> list[ModelInput]:
    return [
        ModelInput(action, family, lookback, template)
        for action in spec.actions
        for family, template in templates.items()
        for lookback in lookbacks
    ]


def build_count_inputs(spec: ChurnSpec) -> list[ModelInput]:
    """``ln(1 + count)`` for each action and lookback."""
    return _build_inputs(spec, {"count": _LOG_VALUE}, spec.lookbacks)


def build_recency_inputs(spec: ChurnSpec) -> list[ModelInput]:
    """Whether the user has done each action, and the logarithm of the days since."""
    return _build_inputs(
        spec, {"has_done": "{value}", "days_since": _LOG_VALUE}, [None]
    )


def build_all_inputs(spec: ChurnSpec) -> list[ModelInput]:
    """Counts, recency, and the age and spread of the events in each window. They need true, not legacy, features."""
    timing = _build_inputs(
        spec,
        {"mean": _LOG_AGE_IN_DAYS, "variance": _LOG_DEVIATION_IN_DAYS},
        spec.lookbacks,
    )
    return build_count_inputs(spec) + build_recency_inputs(spec) + timing


def fit_on_inputs(
    estimator: Estimator, inputs: Sequence[ModelInput], training: DataFrame
) -> PipelineModel:
    """Fit ``estimator`` to the vector of ``inputs``. The model builds that vector itself, also once it is reloaded."""
    scaled = ", ".join(f"{item.expression} AS scaled_{item.name}" for item in inputs)
    scaling = SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__")
    assembling = VectorAssembler(
        inputCols=[f"scaled_{item.name}" for item in inputs], outputCol="features"
    )
    return PipelineModel(
        [
            scaling,
            assembling,
            estimator.fit(assembling.transform(scaling.transform(training))),
        ]
    )
