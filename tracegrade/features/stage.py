"""Base classes that add keyword configuration and persistence to this package's Spark ML stages."""

from __future__ import annotations

from types import SimpleNamespace
from typing import Any

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class NamedParam(Param):
    """A ``Param`` with a default value, named after its class attribute. Values must be JSON-serializable."""

    def __init__(self, doc: str, default: Any = None) -> None:
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class PipelineStageMixin(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Mixin that lets an ``Estimator`` or ``Model`` be built from keyword arguments and saved in a ``Pipeline``."""

    def __init__(self, **settings: Any) -> None:
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    @property
    def settings(self) -> SimpleNamespace:
        """The current param values, exposed as attributes."""
        return SimpleNamespace(
            **{param.name: value for param, value in self.extractParamMap().items()}
        )
