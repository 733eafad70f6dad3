"""Operators that turn raw documents, vectors and chats into training data.

Each module holds one operator with its own interface and, at its end, a short
function of ``(spark, folder)`` that applies it to the tables of a folder.
"""
