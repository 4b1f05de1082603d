"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame and the names of the columns it works on and
returns a DataFrame; the functions taking ``(spark, sf_dir)`` at the end of
each module apply it to the tables of a folder with production parameters.
"""
