"""Preparing a text corpus for language-model training, as Spark jobs.

One module per operator.  Each takes DataFrames with its columns named by
arguments and returns a DataFrame; ``reelhouse.llm.jobs`` runs them over a
folder of tables with production parameters.
"""
