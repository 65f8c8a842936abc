"""Jobs that apply operators to the input tables and persisted datasets.

Every job is a function ``job(spark, inputs, ...)`` that returns a DataFrame. ``inputs`` is the directory
of the input tables, or a ``ChainSource``. Jobs that write tables also take ``target``, a dataset directory
that defaults to a new directory in the shared scratch space.
"""
