"""Text corpus preprocessing for language model training.

Each operator documents its required input columns, usually ``doc_id`` and ``text``. Reports ignore
all other columns, regardless of name; filters pass them through.
Nothing else in the library depends on this subpackage.
"""
