"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and column names, and runs as Spark jobs.
Each module also holds the job ``(spark, data_dir)`` that applies its
operator to the corpus tables (``documents``, ``pages``, ``embeddings``,
``benchmark``).
"""
