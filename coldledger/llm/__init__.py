"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing.

The operators share these conventions:

* Documents have an integer ID column and a text column, both with configurable names.
* IDs may be duplicated or null. Each row is treated as a separate document.
* A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return.
* Operators that preserve input columns overwrite any that share a name with an output column.
"""
