"""Feature stages that save with a model: sorted category codes and population scaling.

Both are ``pyspark.ml`` estimators, so they chain in a ``Pipeline`` and persist
with ``PipelineModel.save``.  Fitting aggregates on the cluster; only the
vocabulary (distinct values) or the means and deviations reach the driver.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _HandleInvalid(Params):
    handleInvalid = Param(
        Params._dummy(),
        "handleInvalid",
        "what to do with a value outside the vocabulary: 'skip' drops the row, "
        "'keep' gives a NULL code, 'error' fails",
        typeConverter=TypeConverters.toString,
    )

    def getHandleInvalid(self) -> str:
        return self.getOrDefault(self.handleInvalid)


class SortedCategoryEncoder(
    Estimator, HasInputCols, HasOutputCols, _HandleInvalid, DefaultParamsReadable, DefaultParamsWritable
):
    """Codes 0..n-1 in ascending binary order of each column's distinct non-NULL values."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SortedCategoryModel":
        cols = self.getInputCols()
        long = dataset.select(
            F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])).alias("e")
        ).select("e.*").where(F.col("v").isNotNull()).distinct()
        vocab = [[] for _ in cols]
        for row in long.collect():
            vocab[row.i].append(row.v)
        # Sort by UTF-8 bytes, the order Spark uses to compare strings.
        vocab = [sorted(v, key=lambda s: s.encode("utf-8")) for v in vocab]
        model = SortedCategoryModel(
            inputCols=cols, outputCols=self.getOutputCols(), handleInvalid=self.getHandleInvalid(), vocabularies=vocab
        )
        return model


class SortedCategoryModel(
    Model, HasInputCols, HasOutputCols, _HandleInvalid, DefaultParamsReadable, DefaultParamsWritable
):
    vocabularies = Param(
        Params._dummy(), "vocabularies", "sorted distinct values per input column", typeConverter=TypeConverters.identity
    )

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, handleInvalid="error", vocabularies=None):
        super().__init__()
        self._setDefault(handleInvalid="error", vocabularies=[])
        self._set(**self._input_kwargs)

    def getVocabularies(self) -> list[list[str]]:
        return self.getOrDefault(self.vocabularies)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        mode = self.getHandleInvalid()
        unseen = None
        for c, o, vocab in zip(self.getInputCols(), self.getOutputCols(), self.getVocabularies()):
            pairs = []
            for i, v in enumerate(vocab):
                pairs += [F.lit(v), F.lit(i)]
            lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,int>")
            code = lookup[F.col(c).cast("string")]
            if mode == "error":
                code = F.when(code.isNull() & F.col(c).isNotNull(), F.raise_error(F.lit(f"unseen value in {c}"))).otherwise(code)
            out = out.withColumn(o, code.cast("int"))
            miss = F.col(o).isNull()
            unseen = miss if unseen is None else (unseen | miss)
        if mode == "skip" and unseen is not None:
            out = out.where(~unseen)
        return out


class PopulationStandardScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """z = (x - mean) / sd with the population deviation; a constant column gives 0."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationStandardScalerModel":
        cols = self.getInputCols()
        row = dataset.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        sds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(cols))]
        return PopulationStandardScalerModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, stds=sds)


class PopulationStandardScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "column means", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for c, o, m, s in zip(
            self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds)
        ):
            z = F.lit(0.0) if s == 0.0 else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            out = out.withColumn(o, F.when(F.col(c).isNotNull(), z))
        return out
