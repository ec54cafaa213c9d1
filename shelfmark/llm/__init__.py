"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator on DataFrames: near-duplicate search
(near_vectors, simhash), benchmark decontamination, text quality and toxicity
scoring, HTML and WARC handling, chat formatting and repair, SentencePiece
encoding, token counts, whitening of vectors and sharding. ``jobs`` applies them to the stored tables.
"""
