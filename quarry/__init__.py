"""quarry: passenger registry, model training, vector search, text spans,
conversation and feed processing as Spark jobs.

Every job is a plain function over DataFrames; the named queries in
``quarry.plans`` bind them to the project's tables.
"""

__version__ = "0.1.0"
