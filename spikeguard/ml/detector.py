"""The anomaly detector as a ``pyspark.ml`` Estimator and Model.

``IsolationForestDetector.fit(df)`` trains one forest per group (for example per
symbol) and returns an ``IsolationForestDetectorModel``. ``transform(df)`` appends
``mean_path``, ``raw_score``, ``norm_score`` and ``anomaly_label``. By default the
scores are normalised within the batch being transformed, per group, so every
group whose scores differ gets at least one anomaly; ``normalization='train'``
uses the training bounds instead, and ``'none'`` labels raw scores.

A features column may hold a number, or a vector or array of numbers of one length.
Rows with a feature that is missing or not finite are left out of training and get a null
score and label, and so do rows of a group that the detector was not trained on.

Both stages work inside a ``Pipeline``, copy with their params, and save/load
as folders: params as ML metadata, the forest and the training bounds as Parquet.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.functions.columns import all_finite, join_groups
from spikeguard.operators import isolation_kernels as K
from spikeguard.operators.forest import ForestModel, ForestSpec, fit_forest
from spikeguard.operators.scoring import fit_and_score_rows, normalize_and_label, score_bounds, score_rows
from spikeguard.session import reliable

SCORES = ["mean_path", "raw_score"]


def _with_features(dataset: DataFrame, columns: list[str], lengths: dict[str, int]) -> tuple[DataFrame, list[str]]:
    """``dataset`` with one numeric column per component of its vector and array columns, and all feature names."""
    names: list[str] = []
    for column in columns:
        if column not in lengths:
            names.append(column)
            continue
        kind = dataset.schema[column].dataType
        values = vector_to_array(column) if isinstance(kind, VectorUDT) else F.col(column)
        parts = [f"_{column}_{i}" for i in range(lengths[column])]
        dataset = dataset.withColumns({n: F.get(values, F.lit(i)).cast("double") for i, n in enumerate(parts)})
        names += parts
    return dataset, names


def _vector_lengths(dataset: DataFrame, columns: list[str]) -> dict[str, int]:
    """The length of each vector or array column, from its longest value."""
    lengths = {}
    for column in columns:
        kind = dataset.schema[column].dataType
        if isinstance(kind, (VectorUDT, T.ArrayType)):
            values = vector_to_array(column) if isinstance(kind, VectorUDT) else F.col(column)
            lengths[column] = dataset.where(F.col(column).isNotNull()).agg(F.max(F.size(values))).first()[0] or 0
    return lengths


class _DetectorParams(Params):
    featuresCols = Param(Params._dummy(), "featuresCols", "numeric feature columns", TypeConverters.toListString)
    groupCols = Param(Params._dummy(), "groupCols", "one forest per value of these columns", TypeConverters.toListString)
    keyCols = Param(Params._dummy(), "keyCols", "columns identifying a row within its group", TypeConverters.toListString)
    numTrees = Param(Params._dummy(), "numTrees", "trees per forest", TypeConverters.toInt)
    subsampleSize = Param(Params._dummy(), "subsampleSize", "rows sampled per tree", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the hash draws", TypeConverters.toInt)
    variant = Param(Params._dummy(), "variant", "raw (the detector) or standard", TypeConverters.toString)
    normalization = Param(Params._dummy(), "normalization", "batch, train or none", TypeConverters.toString)
    threshold = Param(Params._dummy(), "threshold", "label -1 at or above this score", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(
            featuresCols=["open"], groupCols=["symbol"], keyCols=["ts"], numTrees=200, subsampleSize=512,
            seed=42, variant=K.RAW, normalization="batch", threshold=0.5,
        )

    def spec(self, features: list[str]) -> ForestSpec:
        return ForestSpec(
            features=tuple(features),
            by=tuple(self.getOrDefault(self.groupCols)),
            key=tuple(self.getOrDefault(self.keyCols)),
            trees=self.getOrDefault(self.numTrees),
            subsample=self.getOrDefault(self.subsampleSize),
            variant=self.getOrDefault(self.variant),
            seed=self.getOrDefault(self.seed),
        )


class IsolationForestDetector(Estimator, _DetectorParams, MLWritable, MLReadable):
    """Fits per-group isolation forests; defaults: 200 trees of 512 rows, per symbol on open."""

    @keyword_only
    def __init__(self, *, featuresCols=None, groupCols=None, keyCols=None, numTrees=None, subsampleSize=None,
                 seed=None, variant=None, normalization=None, threshold=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, featuresCols=None, groupCols=None, keyCols=None, numTrees=None, subsampleSize=None,
                  seed=None, variant=None, normalization=None, threshold=None):
        return self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IsolationForestDetectorModel":
        columns = self.getOrDefault(self.featuresCols)
        lengths = _vector_lengths(dataset, columns)
        rows, features = _with_features(dataset, columns, lengths)
        spec = self.spec(features)
        # Only what the forest reads is kept, so other columns of any type do no harm.
        rows = rows.where(all_finite(rows, features)).select(*dict.fromkeys([*spec.by, *spec.key, *features]))
        rows = reliable(rows, "training-rows")
        model = IsolationForestDetectorModel()
        self._copyValues(model)
        model._forest = fit_forest(rows, spec)
        model._training_rows = rows
        model._lengths = lengths
        return model

    def write(self) -> MLWriter:
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)


class IsolationForestDetectorModel(Model, _DetectorParams, MLWritable, MLReadable):
    """A fitted detector: the node table and, per group, the training score bounds."""

    def __init__(self):
        super().__init__()
        self._forest: ForestModel | None = None
        self._training_rows: DataFrame | None = None
        self._lengths: dict[str, int] = {}

    @property
    def forest(self) -> ForestModel:
        if self._forest is None:
            raise RuntimeError("the detector has no fitted forest")
        return self._forest

    @property
    def nodes(self) -> DataFrame:
        return self.forest.public_nodes()

    @property
    def trainingBounds(self) -> DataFrame | None:
        """Per group, the smallest and largest score of the training rows, which are scored when first asked for."""
        forest = self.forest
        if forest.bounds is None and self._training_rows is not None:
            if forest.spec.by and forest.forest_bytes() > forest.spec.broadcast_limit_bytes:
                # Growing the trees again beside the rows costs less than moving all their nodes there.
                scored = fit_and_score_rows(self._training_rows, forest.spec)
            else:
                scored = score_rows(self._training_rows, forest, n_rows=forest.n_rows)
            forest.bounds = reliable(score_bounds(scored, list(forest.spec.by)), "training-bounds")
        return forest.bounds

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forest = self.forest
        mode = self.getOrDefault(self.normalization)
        rows, features = _with_features(dataset, self.getOrDefault(self.featuresCols), self._lengths)
        usable = all_finite(rows, features)
        # Only usable rows go through Python, where a NaN inside a vector or array would be lost.
        scored, unscored = score_rows(rows.where(usable), forest), rows.where(~usable)
        by = list(forest.spec.by)
        if by:
            trained = forest.nodes.select(*by).distinct()
            unscored = unscored.unionByName(join_groups(rows.where(usable), trained, by, "left_anti"))
        scored = scored.unionByName(unscored.withColumns({c: F.lit(None).cast("double") for c in SCORES}))
        if mode == "batch":
            scored = reliable(scored)
        bounds = self.trainingBounds if mode == "train" else None
        labelled = normalize_and_label(scored, by, mode, bounds, self.getOrDefault(self.threshold))
        return labelled.drop(*[f for f in features if f not in dataset.columns])

    def copy(self, extra=None) -> "IsolationForestDetectorModel":
        that = super().copy(extra)
        that._forest = self._forest
        that._training_rows = self._training_rows
        that._lengths = self._lengths
        return that

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: IsolationForestDetectorModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        forest, bounds = self.instance.forest, self.instance.trainingBounds
        extra = {
            "n_groups": forest.n_groups,
            "features": list(forest.spec.features),
            "lengths": self.instance._lengths,
            "has_bounds": bounds is not None,
        }
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession, extraMetadata=extra)
        forest.nodes.write.mode("overwrite").parquet(f"{path}/nodes")
        if bounds is not None:
            bounds.write.mode("overwrite").parquet(f"{path}/bounds")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> IsolationForestDetectorModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls()
        DefaultParamsReader.getAndSetParams(model, metadata)
        spark = self.sparkSession
        nodes = spark.read.parquet(f"{path}/nodes")
        bounds = spark.read.parquet(f"{path}/bounds") if metadata["has_bounds"] else None
        model._lengths = metadata["lengths"]
        model._forest = ForestModel(model.spec(metadata["features"]), nodes, bounds, n_groups=metadata["n_groups"])
        return model
