"""Jobs that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a thin job of the form
``(spark, data_dir)`` that applies it to a whole table.
"""
