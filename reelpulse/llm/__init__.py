"""Operations for preparing text corpora: near-copies, repeated passages, languages, quality, tokens.

Every operator takes DataFrames and column names, keeps all rows and texts, and defines what it does
with null ids, null or empty texts and repeated rows in its docstring.
"""
