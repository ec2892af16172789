"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and archiving.

The operators take and return DataFrames, and ``plans`` applies each one to a directory of tables. This subpackage
requires the ``mailcellar[llm]`` extra; nothing else in the library depends on it.
"""
