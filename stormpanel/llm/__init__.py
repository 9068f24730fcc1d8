"""Text-corpus jobs for training data: filtering, deduplication, extraction, tokenising, packing, storage, search.

Each module holds one operator with a general interface and one report
`(spark, data_dir) -> DataFrame` over the landed text tables. Nothing else in
the library imports this subpackage.
"""
