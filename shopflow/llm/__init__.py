"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies each of them to a folder of tables.  Nothing else in the
package imports this subpackage.
"""
