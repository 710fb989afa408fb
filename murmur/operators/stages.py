"""Pipeline stages that make a fitted model self-contained.

A sentiment model is saved as one ``PipelineModel``: text normalisation,
n-gram terms, the fitted vocabulary and idf, L2 normalisation, the
classifier and a probability stage. The custom stages below hold only small
parameters (rules, dictionaries, constants) and compile to built-in Column
expressions, so a loaded model scores entirely inside the JVM.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.functions.dictionaries import RuleSet


class TextNormalizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-case, rule chain and optional stemming (see ``normalize_text``)."""

    rules = Param(Params._dummy(), "rules", "ordered rules as JSON", typeConverter=TypeConverters.toString)
    stems = Param(Params._dummy(), "stems", "stem dictionary as JSON; empty for none", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="text", outputCol="text_norm", rules="[]", stems=""):
        super().__init__()
        self._setDefault(rules="[]", stems="")
        self._set(**self._input_kwargs)

    @staticmethod
    def of(rule_set: RuleSet, stems: dict | None, inputCol="text", outputCol="text_norm") -> "TextNormalizer":
        return TextNormalizer(
            inputCol=inputCol, outputCol=outputCol, rules=json.dumps(rule_set.to_json()),
            stems=json.dumps(stems) if stems is not None else "",
        )

    def _transform(self, dataset):
        rs = RuleSet.from_json("model", json.loads(self.getOrDefault(self.rules)))
        st_text = self.getOrDefault(self.stems)
        st = json.loads(st_text) if st_text else None
        return dataset.withColumn(self.getOutputCol(), tx.normalize_text(F.col(self.getInputCol()), rs, st))


class WordNGrams(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Vectoriser terms: n-grams of lower-cased word-character runs."""

    minN = Param(Params._dummy(), "minN", "smallest n", typeConverter=TypeConverters.toInt)
    maxN = Param(Params._dummy(), "maxN", "largest n", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="text_norm", outputCol="terms", minN=1, maxN=2):
        super().__init__()
        self._setDefault(minN=1, maxN=2)
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        out = self.getOutputCol()
        toks = tx.tokenize_words(F.col(self.getInputCol()))
        with_grams = tx.add_ngrams(dataset, toks, self.getOrDefault(self.minN), self.getOrDefault(self.maxN), out)
        return with_grams.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>")))


class WhitespaceTokens(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """White-space tokens (empty array for null text)."""

    @keyword_only
    def __init__(self, inputCol="text_norm", outputCol="tokens"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        toks = tx.tokenize_whitespace(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), F.coalesce(toks, F.array().cast("array<string>")))


class ClipAtZero(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Clip vector elements below zero (unseen rows can fall below the train minimum)."""

    @keyword_only
    def __init__(self, inputCol="scaled", outputCol="features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        arr = vector_to_array(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.transform(arr, lambda x: F.greatest(x, F.lit(0.0)))))


class PositiveProbability(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``p1`` (class-1 probability) and a matching 0/1 ``pred``.

    ``source`` says where the probability comes from: 'probability' (the
    classifier's own), 'raw' (a two-class log-posterior vector whose log
    prior odds are shifted by ``shift``, used to give naive Bayes unsmoothed
    class priors) or 'none' (label-only models, whose probability is null).
    """

    source = Param(Params._dummy(), "source", "probability, raw or none", typeConverter=TypeConverters.toString)
    shift = Param(Params._dummy(), "shift", "log prior odds correction", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, source="probability", shift=0.0):
        super().__init__()
        self._setDefault(source="probability", shift=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset):
        src = self.getOrDefault(self.source)
        if src == "probability":
            p1 = vector_to_array(F.col("probability"))[1]
        elif src == "raw":
            raw = vector_to_array(F.col("rawPrediction"))
            logit = raw[1] - raw[0] - F.lit(self.getOrDefault(self.shift))
            p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
        else:
            p1 = F.lit(None).cast("double")
        out = dataset.withColumn("p1", p1)
        if src == "none":
            return out.withColumn("pred", F.col("prediction").cast("int"))
        return out.withColumn("pred", (F.col("p1") > 0.5).cast("int"))
