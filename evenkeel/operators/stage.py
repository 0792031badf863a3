"""Base classes and helpers for the library's ``pyspark.ml`` stages."""

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def declare_param(name: str, doc: str) -> Param:
    """Declare a parameter in a stage's class body."""
    return Param(Params._dummy(), name, doc)


class KeywordParams(Params):
    """Base class that accepts parameters as keyword arguments, with defaults from ``DEFAULTS``."""

    DEFAULTS: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.DEFAULTS)
        self._set(**params)


class PersistableStage(KeywordParams, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that stores all its state in JSON-serializable parameters, so ``save`` and ``load`` preserve it."""
