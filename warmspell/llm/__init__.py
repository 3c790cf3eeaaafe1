"""Operations for preparing language-model training text: scoring, formatting, de-duplication,
decontamination, filtering, packing and compact token storage.

Each module holds one operation as a function over DataFrames; ``queries`` applies them to the
``documents``, ``benchmark``, ``labels`` and ``conversations`` tables of a folder.
"""
