"""Training-data operators: filter, deduplicate, decontaminate, tokenise, pack, index and search a text corpus.

Each module holds one operator with a general interface over DataFrames, and
thin queries ``f(spark, tables_dir)`` that apply it to a whole table.  Nothing
outside this package imports it.
"""
