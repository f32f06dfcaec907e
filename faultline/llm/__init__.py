"""Training-data preparation: operators over documents, web pages and embeddings.

Nothing else in `faultline` imports this subpackage. Each operator takes and
returns DataFrames; `queries` applies them to the tables of a corpus folder.
"""
