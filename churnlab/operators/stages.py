"""Base classes for saveable pipeline stages whose fitted state is small.

Fitted state (medians, modes, vocabularies, group statistics) is held in one
JSON param, so ``Pipeline.save`` / ``PipelineModel.load`` round-trip it with
Spark's own default param writer.  Transforms are projections built from that
state, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column
from pyspark.sql import functions as F


class JsonState(Params):
    """A single JSON-encoded param holding a stage's configuration or fitted state."""

    state = Param(Params._dummy(), "state", "JSON-encoded configuration and fitted state",
                  typeConverter=TypeConverters.toString)

    def get_state(self) -> dict:
        return json.loads(self.getOrDefault(self.state)) if self.isDefined(self.state) else {}

    def set_state(self, value: dict):
        return self._set(state=json.dumps(value, sort_keys=True))


class StateTransformer(Transformer, JsonState, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer configured entirely by its JSON state."""

    def __init__(self, state: dict | None = None):
        super().__init__()
        self._setDefault(state="{}")
        if state is not None:
            self.set_state(state)


class StateModel(Model, JsonState, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted model configured entirely by its JSON state."""

    def __init__(self, state: dict | None = None):
        super().__init__()
        self._setDefault(state="{}")
        if state is not None:
            self.set_state(state)


class StateEstimator(Estimator, JsonState, DefaultParamsReadable, DefaultParamsWritable):
    """An estimator configured by its JSON state; ``_fit`` returns a ``StateModel``."""

    def __init__(self, state: dict | None = None):
        super().__init__()
        self._setDefault(state="{}")
        if state is not None:
            self.set_state(state)


def lookup(column: str | Column, mapping: dict, default=None) -> Column:
    """Map a column's values through a small fitted dictionary (a literal map).

    The dictionary is one entry per group, learned by an aggregate; it becomes
    a literal ``map`` so the lookup is a projection with no join.
    """
    c = F.col(column) if isinstance(column, str) else column
    if not mapping:
        return F.lit(default)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    # a NULL key is never looked up; a key missing from the map gives NULL
    out = F.when(c.isNotNull(), F.try_element_at(F.create_map(*pairs), c))
    return F.coalesce(out, F.lit(default)) if default is not None else out
