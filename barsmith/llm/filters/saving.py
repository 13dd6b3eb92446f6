"""Save and load fitted classifiers to score later crawls without labels. Uses JSON to avoid code execution on load."""

import json
from dataclasses import fields

import numpy as np
from pyspark.sql import SparkSession

from barsmith.folders import Folder
from barsmith.llm.filters.label_model import LabelModel
from barsmith.llm.filters.network import Network
from barsmith.llm.filters.quality import QualityModel
from barsmith.llm.filters.terms import LinearClassifier
from barsmith.llm.filters.toxicity import ToxicityModel
from barsmith.llm.filters.voters import Lexicon, Pattern
from barsmith.llm.filters.word_vectors import WordVectors

_MODEL_FILE = "model.json"
# Type discriminator key, chosen so that it cannot collide with a classifier term.
_TYPE_KEY = "@type"
_SERIALIZABLE_TYPES = (
    QualityModel,
    WordVectors,
    Network,
    ToxicityModel,
    Lexicon,
    Pattern,
    LabelModel,
    LinearClassifier,
)
_CONSTRUCTORS = {cls.__name__: cls for cls in _SERIALIZABLE_TYPES} | {"array": np.array}


def save_model(
    spark: SparkSession, model: QualityModel | ToxicityModel, path: str
) -> None:
    """Write the model to a directory on any cluster file system. Fails if the directory already contains a model."""
    folder = Folder(spark, path)
    if folder.exists(_MODEL_FILE):
        raise FileExistsError(f"{path} already holds a model")
    folder.write_text(_MODEL_FILE, json.dumps(model, default=_as_json))


def load_model(spark: SparkSession, path: str) -> QualityModel | ToxicityModel:
    """Load a saved model. It produces exactly the same scores as the original."""
    return json.loads(
        Folder(spark, path).read_text(_MODEL_FILE), object_hook=_from_json
    )


def _as_json(part: object) -> dict:
    if isinstance(part, np.ndarray):
        return {_TYPE_KEY: "array", "object": part.tolist(), "dtype": part.dtype.name}
    return {_TYPE_KEY: type(part).__name__} | {
        field.name: getattr(part, field.name) for field in fields(part)
    }


def _from_json(members: dict) -> object:
    return (
        _CONSTRUCTORS[members.pop(_TYPE_KEY)](**members)
        if _TYPE_KEY in members
        else members
    )
