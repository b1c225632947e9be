"""Text preprocessing for language-model training: filtering, deduplication, mixing, tokenization and search.

Nothing else in Weirworks imports this package. Its operators take and return DataFrames, and `queries` applies each
of them to the tables in a data directory.
"""
