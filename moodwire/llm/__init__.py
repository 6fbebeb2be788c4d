"""Text corpus preprocessing for language model training: extract, filter, clean and pack.

Documents are rows with an integer `doc_id` column and a `text` column. Nothing else in the library
depends on this package.
"""
