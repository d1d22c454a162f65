"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators read only their documented input columns, so extra columns never cause name collisions.
"""

from tallyfold.session import register_module_by_value

register_module_by_value(__name__)
