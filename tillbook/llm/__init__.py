"""Operations for preparing language-model training data at corpus scale.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of a folder with production parameters.  Nothing
outside this package imports it.
"""
