"""foldwise: Spark jobs for the data work around image-classification models.

The package turns a labelled photo collection, an experiment tracker's run log,
held-out model outputs, a model registry and serving uploads into DataFrame
jobs: dataset sampling and splitting, cross-validated model selection,
one-vs-rest ROC evaluation, champion/challenger lifecycle, and batch and
streaming top-k inference.

Layout:
  sources/    readers of the input tables, file layouts and class lists
  functions/  column expressions (array maths, text, hashing, pixel helpers)
  operators/  DataFrame -> DataFrame operators, one concern per module
  plans/      jobs of (spark, data_dir): read tables, chain operators, write sinks
  streaming/  Structured Streaming jobs with checkpointed, restartable sinks
"""

__version__ = "0.1.0"
