"""Operators that prepare language-model training data: counting, packing, searching,
de-duplicating, screening and mixing documents."""
