"""filmtone: movie-review sentiment analytics on Spark.

Stored web pages become a labelled review corpus, review titles become term
counts, a multinomial Naive Bayes model is fitted and kept as ordinary tables,
and short public posts are scored in batch or as a stream.  Every step is a
DataFrame transformation planned by Catalyst; nothing is gathered on the driver
except small, size-checked model constants.
"""

__version__ = "0.1.0"
