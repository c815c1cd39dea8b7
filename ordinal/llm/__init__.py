"""Operators that transform a table of raw documents into training data for language models.

Documents have an integer `doc_id` and a `text`. In operators that return their input columns, an added column
overwrites any input column of the same name, and the rest pass through unchanged. All other operators ignore
extra columns. Texts are never split for processing, so each one must fit in a task's memory.
"""
