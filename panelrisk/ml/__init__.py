"""Feature transformers and models for packed features.

Every fitted object is a ``pyspark.ml`` Transformer, so it can be used and saved in a ``PipelineModel``
alongside MLlib models. Only model-sized results are collected to the driver: moments, category levels,
weights and trial scores.
"""
