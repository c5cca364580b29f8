"""Spark analytics for question-and-answer forum dumps.

The package turns forum dump files into Parquet tables, keeps the current
version of every post, ranks tags, links questions to answers and comments,
strips HTML, scores sentiment with the VADER rules over whole tables, and
reports sentiment by tag, by subject expert and by reputation.  It also
prepares a labelled measurement table (bean shapes) for classification.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except bounded lookup tables whose size is checked.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
