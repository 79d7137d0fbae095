"""Preparation of text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and the query that
applies it to a folder of tables with production settings. Operators that need
Python read whole texts as Arrow buffers and work on them with numpy, a few
megabytes at a time; everything between documents is a Spark shuffle or join.
"""
