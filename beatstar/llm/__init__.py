"""Operators that prepare text documents for language-model training.

Each module holds one operator over a DataFrame of documents (an integer id and a text
column); ``beatstar.llm.queries`` applies each to a folder of tables.  Operators select
the columns they need and return their own, so extra columns never clash.
"""
